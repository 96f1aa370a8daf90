"""Tests for change detection between versions, using default settings and hand-computed expected rows."""

from certloom.plans.history.changes import (
    matrix_version_changes,
    snapshot_changes,
    unchanged_snapshots,
)
from certloom.plans.history.slippage import roadmap_slippage
from certloom.plans.models.forecast import status_mix_forecast
from tests.builders import (
    CERT_MAPPINGS,
    june,
    line,
    make_record,
    collect_sorted_rows,
    make_sheet,
    make_snapshot,
)


def test_snapshot_changes_compare_only_status_quarter_and_notes_of_first_record_per_key(
    spark, tables
):
    old_snapshot = make_snapshot(
        1,
        june(1),
        *({"product": name} for name in ("Gone", "Noted", "Same", "Slipped"))
    )
    new_snapshot = make_snapshot(
        1,
        june(2),
        {"product": "Same", "notes": None, "region": "North"},
        {"product": "Same", "status": "Not Compliant"},
        {"product": "Noted", "notes": "audited"},
        {"product": "Slipped", "status": "On Roadmap"},
        {"product": "New", "status": None},
    )
    changes_df = snapshot_changes(
        spark, tables(inventory_records=old_snapshot + new_snapshot)
    )
    assert collect_sorted_rows(
        changes_df, "product", "change", "old_status", "new_status", "notes_changed"
    ) == [
        ("Gone", "removed", "Compliant", None, False),
        ("New", "added", None, "", False),
        ("Noted", "changed", "Compliant", "Compliant", True),
        ("Slipped", "changed", "Compliant", "On Roadmap", False),
    ]


def test_version_changes_break_fetch_time_ties_by_id_and_skip_empty_versions(
    spark, tables
):
    rows = [
        *make_sheet(
            1, ["Alpha"], line("Same", "✓"), line("Later", "Q1FY27"), line("Gone", "No")
        ),
        *make_sheet(2, ["Alpha"]),
        *make_sheet(
            3,
            ["Alpha"],
            line("Same", "Yes"),
            line("Same", "No"),
            line("Later", "Q2FY27 maybe"),
        ),
    ]
    fetches = [(sheet_id, 9, "a.xlsx", june(1)) for sheet_id in (3, 2, 1)]
    changes_df = matrix_version_changes(
        spark,
        tables(sheet_fetches=fetches, sheet_rows=rows, cert_mappings=CERT_MAPPINGS),
    )
    assert collect_sorted_rows(
        changes_df, "sheet_id", "product", "change", "old_quarter", "new_quarter"
    ) == [
        (3, "Gone", "removed", "", None),
        (3, "Later", "changed", "Q1FY27", "Q2FY27"),
    ]


def test_snapshot_comparison_ignores_order_and_null_vs_empty_but_counts_duplicates(
    spark, tables
):
    products_by_day = {1: ["a", "a", ""], 2: [None, "a", "a"], 3: ["a", "", ""]}
    records = [
        make_record(1, june(day), row_idx, name)
        for day, names in products_by_day.items()
        for row_idx, name in enumerate(names)
    ]
    assert collect_sorted_rows(
        unchanged_snapshots(spark, tables(inventory_records=records)).drop(
            "inventory_id"
        )
    ) == [
        (june(1), 3, None, None, False, june(1)),
        (june(2), 3, june(1), 3, True, june(1)),
        (june(3), 3, june(2), 3, False, june(3)),
    ]


def test_slippage_counts_target_quarters_later_than_previous_target(spark, tables):
    quarter_history = [None, "Q4FY26", "soon", "Q1FY27", None, "Q1FY27", "Q2FY26"]
    records = [
        make_record(
            1, june(day), 0, "P", "On Roadmap" if quarter else "Compliant", quarter
        )
        for day, quarter in enumerate(quarter_history, start=1)
    ]
    (slippage_row,) = collect_sorted_rows(
        roadmap_slippage(spark, tables(inventory_records=records))
    )
    assert slippage_row[5:] == (june(2), "Q4FY26", "Q2FY26", 1, -2, june(5))


def test_forecast_applies_observed_transition_probabilities_and_leaves_unseen_statuses_unchanged(
    spark, tables
):
    on_roadmap = {"status": "On Roadmap"}
    old_snapshot = make_snapshot(1, june(1), on_roadmap, {"product": "Q", **on_roadmap})
    new_snapshot = make_snapshot(1, june(2), on_roadmap, {"product": "Q"})
    forecast_df = status_mix_forecast(
        spark,
        tables(
            inventory_records=old_snapshot + new_snapshot, cert_mappings=CERT_MAPPINGS
        ),
    )
    statuses = ("Compliant", "Not Applicable", "Not Compliant", "On Roadmap")
    assert collect_sorted_rows(forecast_df) == [
        ("Alpha", step, status, share)
        for step in range(13)
        for status, share in zip(
            statuses, (1 - 0.5 ** (step + 1), 0, 0, 0.5 ** (step + 1))
        )
    ]
