"""Test synthetic record generation."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from certloom.model import FIELDS, RECORD_KEYS, STATUSES
from certloom.operators.sheets import Sheets
from certloom.operators.snapshots import get_latest_records
from certloom.operators.unpivot import sheets_to_records
from certloom.plans.matrix.reverse import snapshots_to_sheets
from certloom.plans.quality.records import mapping_mismatches, record_validation
from certloom.plans.trials.seed import (
    VOCABULARY,
    generate_records,
    install_sample_inventory,
    generate_records_for_keys,
    sample_dataset,
    seed_inventories,
)
from certloom.sources.tables import read_table
from tests.builders import CERT_MAPPINGS, make_df, june, collect_sorted_rows


@pytest.fixture
def mappings(spark):
    return make_df(spark, "cert_mappings", CERT_MAPPINGS)


def test_generated_statuses_follow_weights_and_have_matching_notes(mappings):
    generated_rows = collect_sorted_rows(
        generate_records(mappings, 20_000),
        "compliance_status",
        "roadmap_quarter",
        "notes",
    )
    status_fractions = {
        status: count / len(generated_rows)
        for status, count in Counter(row[0] for row in generated_rows).items()
    }
    assert status_fractions == pytest.approx(
        dict(zip(STATUSES, (0.4, 0.2, 0.2, 0.2))), abs=0.015
    )
    assert {
        (status, bool(quarter), notes.removesuffix(quarter))
        for status, quarter, notes in generated_rows
    } == {
        ("Compliant", False, ""),
        ("On Roadmap", True, "Target completion: "),
        ("Not Compliant", False, "Remediation in progress"),
        ("Not Applicable", False, "Not applicable for this product/infrastructure"),
    }


def test_generated_records_depend_on_seed_but_not_partitioning(spark, mappings):
    generated_rows = collect_sorted_rows(generate_records(mappings, 50, seed=1))
    assert generated_rows == collect_sorted_rows(
        generate_records_for_keys(
            spark.range(50).toDF("row_idx").repartition(7), mappings, seed=1
        )
    )
    assert generated_rows != collect_sorted_rows(generate_records(mappings, 50, seed=2))


def test_sample_round_trip_through_wide_sheet_keeps_first_record_per_key(mappings):
    sample_df = sample_dataset(mappings, count=200)
    assert sample_df.columns == ["row_idx", *FIELDS]
    compared_columns = (
        "product",
        "certification",
        "compliance_status",
        "roadmap_quarter",
    )
    sample_rows = collect_sorted_rows(sample_df, "row_idx", *compared_columns)
    assert [row[0] for row in sample_rows] == list(range(203))
    assert [row[2:4] for row in sample_rows[:3]] == [
        (entry[0], "Compliant") for entry in CERT_MAPPINGS
    ]

    snapshot_df = sample_df.withColumns(
        {"inventory_id": lit(1), "snapshot_ts": lit(june(1))}
    )
    sheets = Sheets.from_rows(snapshots_to_sheets(snapshot_df, mappings))
    first_record_by_key = {row[1:3]: row[1:] for row in reversed(sample_rows)}
    assert collect_sorted_rows(
        sheets_to_records(sheets, mappings), *compared_columns
    ) == sorted(first_record_by_key.values())


def test_synthetic_inventories_preserve_only_keys_and_pass_validation(
    spark, small_dir, output
):
    synthetic_df = seed_inventories(spark, small_dir, output.path)
    latest_df = get_latest_records(read_table(spark, small_dir, "inventory_records"))
    assert collect_sorted_rows(synthetic_df, *RECORD_KEYS) == collect_sorted_rows(
        latest_df, *RECORD_KEYS
    )
    assert {
        product for (product,) in collect_sorted_rows(synthetic_df, "product")
    } == set(VOCABULARY["product"])
    assert record_validation(spark, output.path).isEmpty()
    assert mapping_mismatches(spark, output.path).isEmpty()


def test_install_sample_inventory_writes_one_snapshot_and_fails_if_table_exists(
    spark, tables
):
    data_dir = tables(cert_mappings=CERT_MAPPINGS)
    assert (
        get_latest_records(install_sample_inventory(spark, data_dir, count=20)).count()
        == len(CERT_MAPPINGS) + 20
    )
    with pytest.raises(AnalysisException, match="already exists"):
        install_sample_inventory(spark, data_dir)
