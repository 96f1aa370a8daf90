"""Edge-case rows for every table: blanks, ties, duplicates and boundary values.

All data is synthetic, including the truncated JSON and the log lines.
"""

import json

from certloom.model import LONG_HEADINGS
from tests.builders import june, line, make_log, make_record, make_run, make_sheet

KNOWN, OTHER = "QNS 4100", "Règle Sûre N1"
HEADINGS = list(LONG_HEADINGS.values())

SHEET_ROWS = [
    *make_sheet(
        1,
        [KNOWN, f"\u00a0{OTHER}\x1c", "X", "X", "X.1", None, "", "New ", "qns 4100"],
        line("", "✓", feature="orphan"),
        line(
            "P",
            " Yes ",
            "  ",
            None,
            "Q3FY26 to Q3FY26",
            "Q1FY٢٧",
            "n/a",
            "q2 fy27",
            "✔",
            "\u200bYes",
            "beyond",
        ),
        [],
        line("P", "No", feature=" ", area=None, infrastructure=""),
        line("Q", "Not Applicable", feature="", area="", infrastructure=None),
    ),
    *(
        (1, row_idx, line(None, "✓", feature=None, area=None))
        for row_idx in (30, 31, 500, 10**12)
    ),
    *make_sheet(
        2, [KNOWN, "New"], line("P", "Q4FY26"), line("P", "✓"), line("R", "Yes")
    ),
    *make_sheet(
        3,
        [KNOWN],
        line("P", "✓", feature="own"),
        line("", "", feature=""),
        leading=["", "Product", "a", "b", "c"],
    ),
    *make_sheet(
        4,
        [KNOWN],
        line("P", "✓"),
        leading=["", "product", "Feature", "Product_Area", "Infrastructure"],
    ),
    *make_sheet(5, [KNOWN, "Unused", "QNS 4120", "RÈGLE SÛRE N😀"]),
    *make_sheet(6, [], line("P"), leading=[]),
    *make_sheet(
        7,
        ["Unfetched"],
        line("P", "✓"),
        leading=["Product", "Product", "Infrastructure", "Feature", None],
    ),
    (8, 4, line("No header", "yes")),
]
SHEET_FETCHES = [
    (sheet_id, 1, "odd.xlsx", fetched_at)
    for sheet_id, fetched_at in {
        2: june(1, 0),
        1: june(1, 0),
        3: june(1, 23, 59, 59.999),
        4: june(2),
        5: june(3),
        6: june(4),
        8: june(5),
        9: june(6),
    }.items()
]

GRID_BODIES = [
    json.dumps(
        {
            "values": [
                ["Product", "Product", "Region ", "Feature"],
                ["a", "b", "c", None],
                [],
                [7, 1, 1, True],
            ]
        }
    ),
    json.dumps({"values": [HEADINGS]}),
    json.dumps({"values": [["Product"], ["a", "b"]]}),
    json.dumps({"values": [["Product"], None]}),
    json.dumps({"values": [["Product"], "a"]}),
    json.dumps({"values": [[]]}),
    json.dumps({"values": "none"}),
    json.dumps([{"values": [["Product"], ["a"]]}]),
    '{"values": [["Product"], ["a"]]} and more',
    '{"values": [["Product"], ["a"',
    "null",
    "",
    None,
]
DOCUMENTS = [
    '{"data": [{"Product": NaN, "Feature": "N/A", "Region": "NaN", "Category": 12}, {}], "metadata": {"source": "s"}}',
    '{"metadata": "none", "data": [{"Product": "caf\\u00e9 \\"5\\", 6]", "product": "x", "Feature": false}]}',
    '{"data": []}',
    '{"data": [{"Product": "a"}, 3]}',
    '{"data": [{"Product": "a"}, null]}',
    '{"data": {"Product": "a"}}',
    '{"data": [{"Product": "a"}',
]

# Item P is delayed, removed, re-added, marked compliant and then put back on the roadmap; the fifth snapshot duplicates the fourth.
INVENTORY_RECORDS = [
    make_record(1, june(1), 5, "P", "On Roadmap", "Q4FY26", certification=KNOWN),
    make_record(1, june(1), 9, "P", "Compliant", certification=KNOWN),
    make_record(
        1, june(1), 10, None, None, None, certification=None, region=None, notes=None
    ),
    make_record(
        1,
        june(2, 0),
        0,
        "P",
        "On Roadmap",
        "Q1FY27",
        certification=KNOWN,
        notes='say "when",\r\nor not ',
    ),
    make_record(
        1,
        june(2, 23),
        3,
        "Q",
        "compliant",
        "Q1FY27\n",
        certification=f" {KNOWN}",
        region="Mars",
    ),
    make_record(
        1,
        june(4, second=0.25),
        1,
        "P",
        "On Roadmap",
        "Q1FY27",
        certification=KNOWN,
        notes=None,
    ),
    make_record(
        1, june(4, second=0.75), 7, "P", "On Roadmap", "Q1FY27", certification=KNOWN
    ),
    make_record(1, june(5), 0, "P", "Compliant", certification=KNOWN),
    make_record(1, june(6), 0, "P", "On Roadmap", "Q3FY26", certification=KNOWN),
    make_record(
        1,
        june(6),
        10**15,
        "P",
        "Compliant",
        certification=KNOWN,
        infrastructure="Other",
    ),
    make_record(
        1,
        june(6),
        2,
        "Tied",
        "Compliant",
        certification=OTHER,
        feature=None,
        region="(all)",
    ),
    make_record(
        1, june(6), 3, "Tied", "On Roadmap", "Q2FY٢٨", certification=OTHER, feature=""
    ),
    make_record(
        1, june(6), 4, "Exempt", "Not Applicable", certification="My CivGate", notes=" "
    ),
    make_record(
        2,
        june(6),
        0,
        None,
        None,
        None,
        certification=None,
        region=None,
        infrastructure=None,
    ),
    *(
        make_record(3, june(7), 3 * i, f"Product {i % 7}", certification=KNOWN)
        for i in range(205)
    ),
]
DELIVERY_ATTEMPTS = [
    (1, 3, june(7), 0, june(7, 7), 200),
    (1, 3, june(7), 0, june(7, 7), 200),
    (2, 3, june(7), 0, june(7, 8), 503),
    (3, 3, june(7), 300, june(7, 7), 202),
    (4, 3, june(7), 300, june(7, 7), None),
    (5, 3, june(7), 600, june(7, 7), 200),
    (6, 3, june(7), 600, june(7, 9), 200),
    (7, 3, june(7), 1, june(7, 7), 200),
    (8, 1, june(5), 99, june(7, 7), 200),
    (9, 4, june(7), 0, june(7, 7), 200),
]

# Function "storm" has 301 slow failed runs per minute for five minutes spanning midnight, then exactly 300 in the sixth.
FUNCTION_RUNS = [
    *(
        make_run(
            1000 + 400 * minute + i,
            june(1, 23, 57 + minute, i % 60),
            "error",
            300_000.0 + i,
            "storm",
        )
        for minute, error_count in enumerate([301] * 5 + [300])
        for i in range(error_count)
    ),
    *(make_run(i, june(2), "error", float("nan")) for i in range(1, 6)),
    make_run(6, june(2, minute=5), "error", float("inf"), retry_of=1, delay=600),
    make_run(
        7,
        june(2, minute=4, second=59.999999),
        "error",
        None,
        retry_of=1,
        delay=600.000001,
    ),
    make_run(8, june(2, minute=15), retry_of=6),
    make_run(8, june(2, minute=15), retry_of=6),
    make_run(9, june(2, minute=15), "ERROR", -5.0, retry_of=8),
    make_run(10, june(5, 5, 59, 59), duration_ms=300_000.0, retry_of=10),
    make_run(11, june(5), "timeout", 0.0, retry_of=999),
    *(
        make_run(
            20 + i, june(6), "success" if i else None, 290_000.0 if i else 500_000.0
        )
        for i in range(20)
    ),
]
RECORD_COUNTS = [9, 11] * 9 + [4, 5]
RUN_LOGS = [
    *(
        make_log(i, 20 + i, june(6), f"✅ Generated {record_count} compliance records")
        for i, record_count in enumerate(RECORD_COUNTS)
    ),
    make_log(30, 8, june(2), "✅ Sent 3/4 events to collector"),
    make_log(30, 8, june(2), "✅ Sent 3/4 events to collector"),
    make_log(31, 8, june(2), "✅ Sent 4/4 events to collector\n", level=None),
    make_log(32, 8, june(2), "✅ Generated 1234567890123 compliance records", level=""),
    make_log(33, 11, june(5, 5, 45), None, level="ERROR"),
    make_log(34, 11, june(5, 5, 44, 59.999), "❌❌ Twice: marked", level="Error"),
    make_log(35, 11, june(5), "❌ Sign-in failed\nagain: yes", level="error"),
    make_log(36, None, june(5), "❌ : nothing", level="error"),
]

EDGE_CASE_ROWS = {
    "sheet_rows": SHEET_ROWS,
    "sheet_fetches": SHEET_FETCHES,
    "grid_responses": [
        (i, june(1, 0, second=0.5), 200, body) for i, body in enumerate(GRID_BODIES)
    ]
    + [(50, june(2), None, GRID_BODIES[0]), (51, june(2), 202, GRID_BODIES[0])],
    "bucket_objects": [
        (i, "odd", f"{i}.json", june(1, 0, second=i - 1), text)
        for i, text in enumerate(DOCUMENTS)
    ]
    + [(50, "later", "ü.txt", june(30, 23, 61), "ü")],
    "inventory_records": INVENTORY_RECORDS,
    "feed_settings": [(1, "", " ", None), (3, "audit", None, "custom")],
    "delivery_attempts": DELIVERY_ATTEMPTS,
    "function_runs": FUNCTION_RUNS,
    "run_logs": RUN_LOGS,
}
