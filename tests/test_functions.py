"""Test column expressions against truth tables and Python's string, CSV and JSON handling."""

import csv
import io
import itertools
import json
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import concat, lit, struct, transform

from certloom.functions.cells import classify_cells
from certloom.functions.csv_text import format_csv_line, split_fields, split_records
from certloom.functions.json_text import is_object, parse_object, get_parsed_value
from certloom.functions.quarters import (
    parse_quarter_strict,
    parse_quarter,
    format_quarter,
)
from certloom.functions.text import strip
from certloom.functions.times import (
    format_iso_timestamp,
    minute_start,
    snapshot_name,
    parse_snapshot_timestamp,
    utc_date,
)
from certloom.sources.grids import GRID_SCHEMA
from tests.builders import make_df, collect_sorted_rows

CELL_PARSING_CASES = {
    None: ("Not Applicable", "", ""),
    "": ("Not Applicable", "", ""),
    "  ": ("Not Compliant", "", ""),
    "✓": ("Compliant", "", ""),
    "Compliant": ("Compliant", "", ""),
    "\u00a0Yes\x1f": ("Compliant", "", ""),
    "\u200bYes": ("Not Compliant", "", "\u200bYes"),
    "yes": ("Not Compliant", "", "yes"),
    "Not Applicable\n": ("Not Applicable", "", ""),
    "N/A": ("Not Compliant", "", "N/A"),
    "Not Compliant": ("Not Compliant", "", ""),
    "Non-Compliant": ("Not Compliant", "", ""),
    "Q3FY26": ("On Roadmap", "Q3FY26", ""),
    "Target: Q4FY26 (tentative)": ("On Roadmap", "Q4FY26", "Target:  (tentative)"),
    "Q3FY26 / Q4FY26": ("On Roadmap", "Q3FY26", "/ Q4FY26"),
    "Q3FY26 to Q3FY26": ("On Roadmap", "Q3FY26", "to"),
    "XQ3FY267": ("On Roadmap", "Q3FY26", "X7"),
    "Compliant Q3FY26": ("On Roadmap", "Q3FY26", "Compliant"),
    "Q1FY٢٧": ("On Roadmap", "Q1FY٢٧", ""),
    "Q5FY26": ("Not Compliant", "", "Q5FY26"),
    "q3fy26": ("Not Compliant", "", "q3fy26"),
    "x" * 30_000 + " Q2FY27": ("On Roadmap", "Q2FY27", "x" * 30_000),
}


def evaluate(spark, values, expression, data_type="string") -> dict:
    """Evaluate an expression on the `value` column and map each input to its result."""
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        collect_sorted_rows(input_df.select("value", expression.alias("result")))
    )


def test_classify_cells_matches_truth_table(spark):
    classified_df = classify_cells(
        make_df(spark, "cell_text string", [(text,) for text in CELL_PARSING_CASES])
    )
    rows = collect_sorted_rows(
        classified_df, "cell_text", "compliance_status", "roadmap_quarter", "notes"
    )
    assert {text: tuple(parsed) for text, *parsed in rows} == CELL_PARSING_CASES


def test_strip_matches_python_for_all_whitespace_candidates(spark):
    texts = [f"{char}a{char}b{char}" for char in map(chr, [*range(0x3100), 0xFEFF])]
    assert evaluate(spark, texts, strip("value")) == {
        text: text.strip() for text in texts
    }


def test_timestamps_format_in_utc_and_snapshot_names_round_trip(spark):
    dst_transition_ts = datetime(2026, 3, 8, 2, 30, 7, 250, tzinfo=timezone.utc)
    timestamps = [
        dst_transition_ts,
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc),
    ]
    name_col = snapshot_name("value")
    conversions = struct(
        format_iso_timestamp("value"),
        name_col,
        parse_snapshot_timestamp(name_col),
        minute_start("value"),
        utc_date("value"),
    )
    for timestamp, actual in evaluate(
        spark, timestamps, conversions, "timestamp"
    ).items():
        assert list(actual.values()) == [
            timestamp.isoformat(),
            f"Product_Compliance_Infra_Data_{timestamp:%Y%m%d_%H%M%S}.csv",
            timestamp.replace(microsecond=0),
            timestamp.replace(second=0, microsecond=0),
            timestamp.date(),
        ]


def test_parse_snapshot_timestamp_rejects_invalid_names_and_timestamps(spark):
    invalid_timestamps = [
        "20260230_060000",
        "20260101_240000",
        "20260101_060060",
        "00000101_060000",
        "２0260101_060000",
    ]
    valid_name = "Product_Compliance_Infra_Data_20260101_060000.csv"
    names = [
        f"Product_Compliance_Infra_Data_{timestamp}.csv"
        for timestamp in invalid_timestamps
    ]
    names += [
        f"old/{valid_name}",
        f"{valid_name}.tmp",
        f"{valid_name}\n",
        valid_name.lower(),
    ]
    assert set(evaluate(spark, names, parse_snapshot_timestamp("value")).values()) == {
        None
    }


def test_quarters_are_numbered_consecutively(spark):
    quarters = [
        f"Q{quarter}FY{year:02d}" for year in range(100) for quarter in range(1, 5)
    ]
    ordinals = evaluate(
        spark, [*quarters, "Q1FY27\n", "Q0FY27", "Q1FY٢٧", None], parse_quarter("value")
    )
    assert [ordinals.pop(quarter) for quarter in quarters] == list(range(1, 401))
    assert set(ordinals.values()) == {None}
    assert (
        list(evaluate(spark, range(1, 401), format_quarter("value"), "int").values())
        == quarters
    )
    with pytest.raises(ValueError, match="not a quarter"):
        parse_quarter_strict("FY26Q4")


def test_csv_splitting_matches_python_csv_reader(spark):
    tokens = ["a", ",", '"', "\n", "\r\n", "\\"]
    texts = [
        "".join(sequence)
        for length in range(6)
        for sequence in itertools.product(tokens, repeat=length)
    ]

    def parse_csv(text):
        return [
            fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
        ]

    valid_texts = [text for text in texts if parse_csv(text + "\nend")[-1] == ["end"]]
    actual = evaluate(
        spark, valid_texts, transform(split_records("value"), split_fields)
    )
    assert actual == {text: parse_csv(text) for text in valid_texts}


def test_csv_lines_round_trip_regardless_of_field_length(spark):
    values = [
        "",
        " padded ",
        "a,b",
        'say "hi"',
        "two\nlines",
        "cr\ronly",
        "back\\",
        '"",\n' * 50_000,
    ]
    csv_line = format_csv_line([lit("first"), "value", lit(None)])
    actual = evaluate(
        spark,
        values,
        transform(split_records(concat(lit("\ufeff"), csv_line)), split_fields),
    )
    assert actual == {value: [["first", value, ""]] for value in values}


def test_json_parsing_preserves_number_and_boolean_literals(spark):
    text = '{"n": -1, "values": [[1.50, 1e3, -0 ,12345678901234567890123, true, null, "7, 8]\\\\", "\\"9]"]]}'
    (actual,) = evaluate(
        spark, [text], get_parsed_value(parse_object("value", GRID_SCHEMA))["values"]
    ).values()
    assert actual == [
        ["1.50", "1e3", "-0", "12345678901234567890123", "true", None, "7, 8]\\", '"9]']
    ]


def test_is_object_accepts_only_well_formed_json_objects(spark):
    # Synthetic, deliberately malformed JSON.
    valid_json = '{"values": [["a", 1.5], []], "more": {"x": null}}'
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)] + [
        valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))
    ]
    texts += [valid_json + suffix for suffix in ("]", "}", ",", ",{}", " \n", "x")] + [
        "[{}]",
        "{'a': 1}",
        "{1: 2}",
        '{"a": 01}',
    ]

    def parses_as_dict(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    assert evaluate(spark, set(texts), is_object("value")) == {
        text: parses_as_dict(text) for text in texts
    }
