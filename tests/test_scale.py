"""Test scalability properties: balanced partitions and no redundant scans or shuffles."""

import re
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import arrow_udf, desc, spark_partition_id

from certloom.model import SNAPSHOT_KEYS
from certloom.operators import graphs, tuning
from certloom.operators.blocks import (
    BLOCK_COLUMN,
    with_row_number,
    with_balanced_blocks,
)
from certloom.operators.joins import join_facts, join_stored_facts
from certloom.operators.sheets import Sheets
from certloom.operators.snapshots import get_latest_records
from certloom.operators.tuning import repartition_by_key
from certloom.operators.unpivot import sheets_to_records
from certloom.plans.feed.events import batch_envelopes
from certloom.plans.ingest.datasets import csv_to_dataset_documents
from certloom.plans.ingest.export import snapshot_lines
from certloom.plans.ingest.grids import grid_to_standard_records
from certloom.plans.matrix.backfill import matrix_backfill_resume
from certloom.plans.matrix.convert import matrix_to_records, workbook_to_records
from certloom.plans.matrix.scheduled import scheduled_matrix_run
from certloom.plans.monitoring.alerts import high_error_rate_alert
from certloom.plans.reports.roadmap import roadmap_items
from certloom.sources.tables import read_sheets, read_table
from certloom.streaming.ingest import stream_matrix_refresh
from tests.builders import (
    CERT_MAPPINGS,
    make_arrow_table,
    make_df,
    june,
    line,
    make_record,
    collect_sorted_rows,
    make_sheet,
    read_input_rows,
)
from tests.compare import get_physical_plan

ROW_COUNT = 600


def compute_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition. The tests use three partitions."""
    partition_ids = (
        df.withColumn("partition", spark_partition_id())
        .toArrow()["partition"]
        .to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


@pytest.fixture
def one_snapshot(spark):
    """Return a snapshot with all rows in a single partition."""
    records = [make_record(1, june(1), i, f"P{i}") for i in range(ROW_COUNT)]
    return make_df(spark, "inventory_records", records).repartition("region")


def test_unpivoting_long_merged_cell_avoids_partition_skew(spark, as_if_huge):
    sheet_rows_df = make_df(
        spark, "sheet_rows", make_sheet(1, ["Alpha"], line("P"), *[[]] * ROW_COUNT)
    )
    records_df = sheets_to_records(
        Sheets.from_rows(sheet_rows_df), make_df(spark, "cert_mappings", CERT_MAPPINGS)
    )
    assert collect_sorted_rows(records_df, "product") == [("P",)] * (ROW_COUNT + 1)
    assert compute_max_partition_fraction(records_df) < 0.5


def test_selecting_numbering_and_batching_large_snapshot_avoid_partition_skew(
    spark, one_snapshot, as_if_huge
):
    batches_df = batch_envelopes(
        one_snapshot, make_df(spark, "feed_settings", [(1, "", "", "")]), batch_size=3
    )
    for result_df in (
        get_latest_records(one_snapshot),
        snapshot_lines(one_snapshot),
        batches_df,
    ):
        assert compute_max_partition_fraction(result_df) < 0.5


def test_join_salts_rows_without_row_index(spark, one_snapshot, as_if_huge):
    facts_df = make_df(
        spark, "inventory_id bigint, fact string", [(1, "hot"), (2, "unused")]
    )
    joined_df = join_facts(
        one_snapshot.drop("row_idx"), facts_df, ["inventory_id"], salt_by=["product"]
    )
    assert collect_sorted_rows(joined_df, "product", "fact") == sorted(
        (f"P{i}", "hot") for i in range(ROW_COUNT)
    )
    assert compute_max_partition_fraction(joined_df) < 0.5


def test_balanced_blocks_split_single_timestamp_and_preserve_order(
    one_snapshot, as_if_huge
):
    blocked_df = with_balanced_blocks(one_snapshot, SNAPSHOT_KEYS, [desc("row_idx")])
    assert all(
        size < ROW_COUNT / 2
        for _, size in collect_sorted_rows(blocked_df.groupBy(BLOCK_COLUMN).count())
    )
    numbered_df = with_row_number(
        blocked_df, SNAPSHOT_KEYS, [desc("row_idx")], "number"
    )
    assert collect_sorted_rows(numbered_df, "row_idx", "number") == [
        (i, ROW_COUNT - i) for i in range(ROW_COUNT)
    ]


def test_repartition_by_key_balances_rows_after_shuffle_on_same_key(one_snapshot):
    products_df = repartition_by_key(
        one_snapshot.select("product").distinct(), "product"
    )
    assert (
        compute_max_partition_fraction(
            products_df.mapInArrow(lambda batches: batches, products_df.schema)
        )
        < 0.5
    )


def test_unpivot_scans_and_shuffles_sheets_once_without_shuffling_records(
    spark, small_dir
):
    sheets = read_sheets(spark, small_dir).with_headers_read()
    records_df = sheets_to_records(
        sheets, read_table(spark, small_dir, "cert_mappings")
    )
    records_df.toArrow()
    final_plan, _, details = get_physical_plan(records_df).partition(
        "== Initial Plan =="
    )
    operators_by_id = dict(
        re.findall(r"^\((\d+)\) (.+?)\n\n", details, re.MULTILINE | re.DOTALL)
    )
    executed_operators = [
        operators_by_id[operator_id]
        for operator_id in re.findall(r" \((\d+)\)", final_plan)
    ]

    def count_operators(operator_type, column):
        return sum(
            operator.startswith(operator_type) and f" {column}#" in operator
            for operator in executed_operators
        )

    assert (
        count_operators("Scan parquet", "cells"),
        count_operators("Exchange", "cells"),
        count_operators("Exchange", "notes"),
    ) == (1, 1, 0)


def test_connected_components_avoid_join_skew_on_high_degree_node(
    spark, as_if_huge, monkeypatch
):
    partition_fractions = []

    def join_and_record_skew(*args, **kwargs):
        joined_df = join_stored_facts(*args, **kwargs)
        partition_fractions.append(compute_max_partition_fraction(joined_df))
        return joined_df

    monkeypatch.setattr(graphs, "join_stored_facts", join_and_record_skew)
    star_edges_df = make_df(
        spark,
        "node bigint, neighbour bigint",
        [(node, 0) for node in range(1, ROW_COUNT)],
    )
    assert collect_sorted_rows(graphs.connected_components(star_edges_df)) == [
        (node, 0) for node in range(1, ROW_COUNT)
    ]
    assert max(partition_fractions) < 0.5


@pytest.mark.parametrize(
    "job, table, column, most_reads",
    [
        (partial(matrix_to_records, feed=True), "sheet_rows", "cells", 2),
        (scheduled_matrix_run, "sheet_rows", "cells", 2),
        (workbook_to_records, "workbook_files", "content", 1),
        (grid_to_standard_records, "grid_responses", "body", 1),
        (csv_to_dataset_documents, "bucket_objects", "content", 1),
    ],
)
def test_jobs_avoid_redundant_scans_of_large_columns(
    spark, small_dir, monkeypatch, job, table, column, most_reads
):
    rows_read = spark.sparkContext.accumulator(0)
    original_load = DataFrameReader.load

    def count_reads(values: pa.Array) -> pa.Array:
        rows_read.add(len(values))
        return values

    def load_with_read_counter(reader, path, *args):
        df = original_load(reader, path, *args)
        if path.endswith(f"/{table}.parquet"):
            return df.withColumn(
                column, arrow_udf(count_reads, df.schema[column].dataType)(column)
            )
        return df

    monkeypatch.setattr(DataFrameReader, "load", load_with_read_counter)
    job(spark, small_dir).toArrow()
    assert 0 < rows_read.value <= most_reads * len(read_input_rows(small_dir, table))


@pytest.mark.parametrize(
    "job", [scheduled_matrix_run, matrix_backfill_resume, stream_matrix_refresh]
)
def test_incremental_jobs_scan_only_newly_fetched_sheets(spark, tables, job):
    data_dir = tables(
        sheet_fetches=[(2, 1, "a.xlsx", june(2))], cert_mappings=CERT_MAPPINGS
    )
    table_dir = Path(data_dir, "sheet_rows.parquet")
    table_dir.mkdir()
    for sheet_id in (1, 2):
        pq.write_table(
            make_arrow_table("sheet_rows", make_sheet(sheet_id, ["Alpha"], line("P"))),
            table_dir / f"{sheet_id}.parquet",
        )
    # Corrupt the other sheet's data pages so that scanning them would fail. The Parquet footer stays intact.
    with open(table_dir / "1.parquet", "r+b") as file:
        file.write(b"PAR1" + b"\xff" * 200)
    assert job(spark, data_dir).count() == 1


def test_pushdown_filter_uses_in_list_for_few_values_and_range_for_many(
    spark, tables, monkeypatch
):
    names = ["a", "it's \\ é", "m", "x", "z"]
    data_dir = tables(feed_settings=[(i, name, "", "") for i, name in enumerate(names)])
    settings_df = read_table(spark, data_dir, "feed_settings")
    filter_keys_df = settings_df.filter("inventory_id IN (1, 3)")
    filtered_df = settings_df.filter(
        tuning.pushdown_filter(filter_keys_df, "event_index")
    )
    assert collect_sorted_rows(filtered_df, "inventory_id") == [
        (1,),
        (3,),
    ] and "In(event_index" in get_physical_plan(filtered_df)
    monkeypatch.setattr(tuning, "_MOST_LISTED_VALUES", 1)
    assert collect_sorted_rows(
        settings_df.filter(tuning.pushdown_filter(filter_keys_df, "event_index")),
        "inventory_id",
    ) == [(1,), (2,), (3,)]


@pytest.mark.parametrize(
    "job, pushed, unread",
    [
        (roadmap_items, "EqualTo(compliance_status,On Roadmap)", "notes"),
        (high_error_rate_alert, "EqualTo(status,error)", "duration_ms"),
    ],
)
def test_scans_apply_predicate_pushdown_and_column_pruning(
    spark, small_dir, job, pushed, unread
):
    plan = get_physical_plan(job(spark, small_dir))
    assert pushed in plan and unread not in plan
