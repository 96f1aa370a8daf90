-- Every valid quarter with its number.
SELECT printf('Q%dFY%02d', q, yy) AS roadmap_quarter, (4 * yy + q)::INTEGER AS quarter_no
FROM range(100) AS years(yy), range(1, 5) AS quarters(q)
