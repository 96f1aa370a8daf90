-- The items with a product in each inventory's newest snapshot.
SELECT * FROM ${item_states} WHERE next_ts IS NULL AND product <> ''
