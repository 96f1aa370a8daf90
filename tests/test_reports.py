"""Test reports with default settings against hand-computed results, covering ties and thresholds."""

from certloom.plans.reports.coverage import (
    daily_compliance_trend,
    product_scorecard,
    regional_coverage_rollup,
)
from certloom.plans.reports.gaps import infrastructure_gaps, market_readiness
from certloom.plans.reports.profiles import dataset_summary, value_distributions
from certloom.plans.reports.roadmap import roadmap_coverage_outlook
from tests.builders import (
    CERT_MAPPINGS,
    june,
    make_record,
    collect_sorted_rows,
    make_snapshot,
)

OUTDATED_RECORD = make_record(1, june(1), 0, "Outdated")


def test_rollup_returns_grand_total_for_empty_input(spark, tables):
    totals_df = regional_coverage_rollup(spark, tables(inventory_records=[]))
    assert collect_sorted_rows(totals_df) == [(0, *["(all)"] * 4, 0, 0, 0, 0, 0, None)]


def test_summary_breaks_ties_by_label_and_samples_in_record_order(spark, tables):
    products = ["f", "e", None, "f", "", "c", "b", "a"]
    statuses = [
        "on hold",
        "on hold",
        "On Roadmap",
        "On Roadmap",
        None,
        *["Compliant"] * 3,
    ]
    latest_snapshot = make_snapshot(
        1,
        june(2),
        *(
            {"product": name, "status": status}
            for name, status in zip(products, statuses)
        )
    )
    (summary,) = collect_sorted_rows(
        dataset_summary(
            spark, tables(inventory_records=[OUTDATED_RECORD, *latest_snapshot])
        )
    )
    assert summary[:7] == (1, june(2), 8, 2, 6, 1, 1)
    assert [tuple(entry.values()) for entry in summary[7]] == [
        ("Compliant", 3),
        ("On Roadmap", 2),
        ("on hold", 2),
    ]
    assert summary[9:] == (["f", "e", "", "c", "b"], ["Alpha"])


def test_value_distributions_exclude_nulls_and_break_ties_by_label(spark, tables):
    snapshot = make_snapshot(
        1, june(2), *({"region": region} for region in ("b", "b", "a", None, ""))
    )
    distributions_df = value_distributions(
        spark,
        tables(
            inventory_records=[
                OUTDATED_RECORD,
                *snapshot,
                make_record(2, june(1), 0, region="a"),
            ]
        ),
    )
    expected = [("", 1, 1, 0.2, 3), ("a", 2, 2, 0.4, 1), ("b", 2, 1, 0.4, 2)]
    assert (
        collect_sorted_rows(distributions_df.filter("field = 'region'").drop("field"))
        == expected
    )


def test_products_with_equal_compliance_rates_have_same_rank(spark, tables):
    statuses_by_product = {
        "All": ["Compliant", "compliant"],
        "Half": ["Compliant", "On Roadmap"],
        "Half too": ["Compliant", "Not Compliant"] * 2,
        "None": ["Not Compliant"],
        "Spared": ["Not Applicable", None],
    }
    records = make_snapshot(
        1,
        june(2),
        *(
            {"product": name, "status": status}
            for name in statuses_by_product
            for status in statuses_by_product[name]
        )
    )
    assert collect_sorted_rows(
        product_scorecard(
            spark, tables(inventory_records=[OUTDATED_RECORD, *records])
        ).drop("inventory_id")
    ) == [
        ("All", 1, 0, 0, 0, 1, 100.0, 1),
        ("Half", 1, 1, 0, 0, 0, 50.0, 2),
        ("Half too", 2, 0, 2, 0, 0, 50.0, 2),
        ("None", 0, 0, 1, 0, 0, 0.0, 4),
        ("Spared", 0, 0, 0, 1, 1, None, None),
    ]


def test_market_readiness_requires_one_held_certification_and_keeps_first_duplicate(
    spark, tables
):
    records = make_snapshot(
        1,
        june(2),
        {"status": "Not Applicable"},
        {"status": "Compliant"},
        {"certification": "Beta 1.2"},
        {"certification": "Gamma (Isles)", "status": "Not Applicable"},
        {"product": "Q"},
    )
    readiness_df = market_readiness(
        spark,
        tables(
            inventory_records=[OUTDATED_RECORD, *records], cert_mappings=CERT_MAPPINGS
        ),
    )
    assert collect_sorted_rows(
        readiness_df,
        "product",
        "region",
        "required",
        "held",
        "exempt",
        "missing",
        "ready",
    ) == [
        ("P", "Global", 1, 0, 1, [], False),
        ("P", "North", 2, 1, 1, [], True),
        ("Q", "Global", 1, 1, 0, [], True),
        ("Q", "North", 2, 0, 0, ["Beta 1.2", "Gamma (Isles)"], False),
    ]


def test_gap_requires_both_compliant_and_non_compliant_infrastructure(spark, tables):
    status_rows = [
        ("P", "b", "Compliant"),
        ("P", "B", "Compliant"),
        ("P", "c", "Not Compliant"),
        ("P", "c", "Compliant"),
        ("Q", "a", "Compliant"),
        ("Q", "b", "Not Applicable"),
        ("Q", "", "On Roadmap"),
    ]
    records = make_snapshot(
        1,
        june(2),
        *(
            dict(zip(("product", "infrastructure", "status"), row))
            for row in status_rows
        )
    )
    gaps_df = infrastructure_gaps(spark, tables(inventory_records=records))
    assert collect_sorted_rows(gaps_df) == [
        (1, "P", "F", "Alpha", ["B", "b"], [], ["c"])
    ]


def test_daily_trend_forward_fills_latest_snapshot_of_each_day(spark, tables):
    records = [
        make_record(1, june(1, 0), 0),
        make_record(1, june(1, 23, 59), 0, status="Not Applicable"),
        *make_snapshot(2, june(2, 0), {}, {"status": "On Roadmap"}),
        *make_snapshot(
            1, june(4), {"status": "Not Compliant"}, {"status": "Not Compliant"}
        ),
    ]
    trend_df = daily_compliance_trend(spark, tables(inventory_records=records))
    assert [(day.day, *metrics) for day, *metrics in collect_sorted_rows(trend_df)] == [
        (1, 1, 1, 0, 0, 0, None),
        (2, 2, 3, 1, 1, 0, 50.0),
        (3, 2, 3, 1, 1, 0, 50.0),
        (4, 2, 4, 1, 1, 2, 25.0),
    ]


def test_roadmap_outlook_fills_missing_quarters_across_fiscal_years(spark, tables):
    planned = (
        {"status": "On Roadmap", "quarter": quarter}
        for quarter in ("Q4FY26", "Q2FY27", "soon")
    )
    data_dir = tables(
        inventory_records=[OUTDATED_RECORD, *make_snapshot(1, june(2), {}, *planned)],
        cert_mappings=CERT_MAPPINGS[:2],
    )
    assert collect_sorted_rows(roadmap_coverage_outlook(spark, data_dir)) == [
        ("Alpha", "Q1FY27", 0, 2, 4, 50.0),
        ("Alpha", "Q2FY27", 1, 3, 4, 75.0),
        ("Alpha", "Q4FY26", 1, 2, 4, 50.0),
        *(
            ("Beta 1.2", quarter, 0, 0, 0, None)
            for quarter in ("Q1FY27", "Q2FY27", "Q4FY26")
        ),
    ]
