"""Test record validation, heading match suggestions and the stored certification mapping."""

from collections import Counter

import pytest

from certloom.operators.sheets import Sheets
from certloom.plans.quality.defaults import resolve_markets
from certloom.plans.quality.headings import (
    heading_match_suggestions,
    upsert_observed_headings,
    stored_mapping,
)
from certloom.plans.quality.records import record_validation
from certloom.sources.tables import read_table
from tests.builders import (
    CERT_MAPPINGS,
    make_df,
    sort_rows,
    june,
    make_record,
    collect_sorted_rows,
    make_sheet,
    read_input_rows,
)
from tests.compare import edit_distance


def test_union_of_clean_and_quarantined_records_matches_input(spark, odd_dir, output):
    invalid_df = record_validation(spark, odd_dir, output.path)
    clean_df = output.read("clean")
    quarantined_df = output.read("quarantine")
    assert quarantined_df.count() == invalid_df.count()
    assert collect_sorted_rows(
        clean_df.union(quarantined_df.drop("faults"))
    ) == collect_sorted_rows(read_table(spark, odd_dir, "inventory_records"))


def test_validation_reports_missing_columns_and_type_mismatches(spark, tables):
    data_dir = tables(cert_mappings=CERT_MAPPINGS)
    records_df = make_df(spark, "inventory_records", [make_record(1, june(1), 0)])
    invalid_df = records_df.withColumn(
        "row_idx", records_df.row_idx.cast("string")
    ).drop("notes")
    invalid_df.write.parquet(f"{data_dir}/inventory_records.parquet")
    with pytest.raises(
        ValueError, match="row_idx is string, expected bigint; notes is missing"
    ):
        record_validation(spark, data_dir)


def test_resolve_markets_prefers_mapping_then_first_matching_rule(spark):
    certifications_df = make_df(
        spark,
        "certification string",
        [(" Alpha",), ("Alpha Plus",), ("Plus",), ("alpha",)],
    )
    rules = {"Alpha": ("East", "a", "b"), "Plus": ("West", "c", "d")}
    resolved_df = resolve_markets(
        certifications_df, make_df(spark, "cert_mappings", CERT_MAPPINGS), rules
    )
    assert collect_sorted_rows(
        resolved_df, "certification", "resolved_by", "region"
    ) == [
        (" Alpha", "mapping", "Global"),
        ("Alpha Plus", "rule", "East"),
        ("Plus", "rule", "West"),
        ("alpha", "default", "Global"),
    ]


def test_heading_suggestions_match_brute_force_search(spark, odd_dir):
    mappings = read_input_rows(odd_dir, "cert_mappings")
    headers = [
        row["cells"][5:]
        for row in read_input_rows(odd_dir, "sheet_rows")
        if row["row_idx"] == 3
    ]
    heading_counts = Counter(
        heading
        for cells in headers
        for heading in {(cell or "").strip() for cell in cells}
    )
    expected = []
    for heading in heading_counts.keys() - {
        "",
        *(entry["certification"] for entry in mappings),
    }:
        distance, _, name, region = min(
            (edit_distance(heading.lower(), name.lower()), sort_order, name, region)
            for name, sort_order, region, *_ in map(dict.values, mappings)
        )
        expected.append(
            (
                heading,
                heading_counts[heading],
                *((name, distance, region) if distance <= 2 else [None] * 3),
            )
        )
    assert {distance for *_, distance, _ in expected} >= {None, 0, 1}
    assert collect_sorted_rows(heading_match_suggestions(spark, odd_dir)) == sort_rows(
        expected
    )


def test_heading_upsert_is_idempotent_and_order_independent(spark, output):
    sheet_rows_df = make_df(
        spark,
        "sheet_rows",
        [*make_sheet(1, ["Beta 1.2 ", "New", " New"]), *make_sheet(2, ["New", " "])],
    )
    earlier_fetch = (1, 1, "a.xlsx", june(1))
    later_fetch = (2, 1, "a.xlsx", june(2))
    sheets = Sheets.from_rows(sheet_rows_df)
    mappings_df = make_df(spark, "cert_mappings", CERT_MAPPINGS[:2])
    for fetches in ([later_fetch], [earlier_fetch, later_fetch]):
        upsert_observed_headings(
            make_df(spark, "sheet_fetches", fetches), sheets, mappings_df, output
        )
    assert collect_sorted_rows(stored_mapping(output)) == [
        ("Alpha", "Global", "", "", False, 0, None, None),
        ("Beta 1.2", "North", "Public", "Towns", False, 1, june(1), june(1)),
        ("New", "Global", "", "", True, 2, june(1), june(2)),
    ]
