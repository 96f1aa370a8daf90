"""Test the current status and history tables with late-arriving, duplicate and interrupted loads."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from certloom.operators.tuning import session_settings
from certloom.plans.history.current import merge_snapshots, read_current
from certloom.plans.history.validity import (
    build_history,
    read_history,
    get_state_as_of,
    update_history,
)
from certloom.sinks.folders import MAX_LOADS_SETTING
from tests.builders import make_df, june, make_record, collect_sorted_rows

SNAPSHOTS = {
    1: [
        make_record(1, june(1), 0, "Kept", "On Roadmap", "Q1FY27", notes="soon"),
        make_record(1, june(1), 1, "Dropped"),
    ],
    2: [make_record(1, june(2), 0, "Dropped"), make_record(2, june(2), 0, "Elsewhere")],
    3: [make_record(1, june(3), 0, "Kept", "On Roadmap", "Q1FY27")],
    4: [
        make_record(1, june(4), 3, "Kept", "Not Compliant"),
        make_record(1, june(4), 2, "Kept", notes=None),
    ],
    5: [make_record(2, june(5), 0, "Elsewhere")],
}


def make_snapshots_df(spark, *days):
    return make_df(
        spark,
        "inventory_records",
        [record for day in days for record in SNAPSHOTS[day]],
    )


def test_merge_snapshots_handles_late_duplicate_and_failed_loads(spark, output):
    merge_snapshots(make_snapshots_df(spark, 2, 4), output)
    rows_before = collect_sorted_rows(read_current(output))
    failing_df = make_snapshots_df(spark, 1, 5).withColumn(
        "notes", raise_error("stopped midway").cast("string")
    )
    with pytest.raises(PySparkException, match="stopped midway"):
        merge_snapshots(failing_df, output)
    assert collect_sorted_rows(read_current(output)) == rows_before

    merge_snapshots(make_snapshots_df(spark, 1, 4), output)
    columns = (
        "product",
        "compliance_status",
        "notes",
        "first_seen",
        "last_seen",
        "active",
    )
    assert collect_sorted_rows(read_current(output), *columns) == [
        ("Dropped", "Compliant", "", june(1), june(2), False),
        ("Elsewhere", "Compliant", "", june(2), june(2), True),
        ("Kept", "Compliant", "", june(1), june(4), True),
    ]


def test_incremental_history_updates_match_full_rebuild(spark, output):
    for days in ([1], [1, 3, 4], [1, 2, 3, 4], [1, 2, 3, 4, 5]):
        snapshots_df = make_snapshots_df(spark, *days)
        update_history(snapshots_df, output)
        history_df = read_history(output)
        assert collect_sorted_rows(history_df) == collect_sorted_rows(
            build_history(snapshots_df)
        )

    assert collect_sorted_rows(
        history_df.filter(col("product") == "Kept"), "version", "valid_from", "valid_to"
    ) == [
        (1, june(1), june(2)),
        (2, june(3), june(4)),
        (3, june(4), None),
    ]
    assert collect_sorted_rows(
        get_state_as_of(history_df, june(2)), "product", "snapshots"
    ) == [("Dropped", 2), ("Elsewhere", 2)]


@pytest.mark.parametrize(
    "update, read, table",
    [
        (merge_snapshots, read_current, "items"),
        (update_history, read_history, "periods"),
    ],
)
def test_load_rewrites_only_affected_inventories_until_compaction(
    spark, output, update, read, table
):
    def get_inventories_by_load():
        return [
            set(collect_sorted_rows(spark.read.parquet(path), "inventory_id"))
            for path in output.paths(table)
        ]

    with session_settings(spark, {MAX_LOADS_SETTING: "2"}):
        update(make_snapshots_df(spark, 1, 2), output)
        update(make_snapshots_df(spark, 5), output)
        assert get_inventories_by_load() == [{(1,), (2,)}, {(2,)}]
        update(make_snapshots_df(spark, 3), output)
        assert get_inventories_by_load() == [{(1,), (2,)}]

    single_load_output = output.subfolder("all at once")
    update(make_snapshots_df(spark, 1, 2, 3, 5), single_load_output)
    assert collect_sorted_rows(read(output)) == collect_sorted_rows(
        read(single_load_output)
    )
