"""Test output folders, named file writes and checkpoint directory resolution."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, format_string

from certloom.operators.tuning import session_settings
from certloom.plans.ingest.retention import stale_outputs
from certloom.sinks.folders import MAX_LOADS_SETTING, OutputFolder
from certloom.sinks.named_files import write_named_files
from certloom.sinks.scratch import get_checkpoint_dir
from tests.builders import list_files, make_df, collect_sorted_rows

SCHEMA = "id int, value string"


def publish(output, rows, **options):
    with output.publish(**options) as load:
        load.write("things", make_df(output.spark, SCHEMA, rows))


def read_raw_output(output, folder):
    """Return the sorted rows of all Parquet files under a folder, ignoring commit markers."""
    return collect_sorted_rows(
        output.spark.read.parquet(f"{output.path}/{folder}", recursiveFileLookup=True)
    )


def test_loads_append_and_keyed_read_returns_latest_rows(output):
    publish(output, [(1, "old"), (2, "kept")])
    publish(output, [(1, "new")])
    assert output.read("things").count() == 3
    assert collect_sorted_rows(output.read("things", key=["id"])) == [
        (1, "new"),
        (2, "kept"),
    ]


def test_uncommitted_load_is_invisible_and_overwrite_retires_previous_loads(
    spark, output
):
    publish(output, [(1, "first")])
    with pytest.raises(InterruptedError), output.publish(replace=True) as load:
        load.write("things", make_df(spark, SCHEMA, [(2, "half-written")]))
        raise InterruptedError
    assert collect_sorted_rows(output.read("things")) == [(1, "first")]
    assert collect_sorted_rows(stale_outputs(spark, output.path)) == []

    rerun_output = OutputFolder(spark, output.path)
    publish(rerun_output, [(3, "replacement")], replace=True)
    publish(rerun_output, [(4, "addition")])
    assert (
        collect_sorted_rows(output.read("things"))
        == read_raw_output(output, "things")
        == [(3, "replacement"), (4, "addition")]
    )
    assert read_raw_output(output, "_retired/*/things") == [
        (1, "first"),
        (2, "half-written"),
    ]

    nested_outputs = [output.subfolder("inner") for _ in range(2)]
    for nested_output in nested_outputs:
        publish(nested_output, [(5, "published on its own")], replace=True)
    assert collect_sorted_rows(stale_outputs(spark, output.path)) == [
        (rerun_output.retired_path,),
        (nested_outputs[1].retired_path,),
    ]


def test_append_uses_tiered_compaction_and_deletes_superseded_loads(spark, output):
    with session_settings(spark, {MAX_LOADS_SETTING: "2"}):
        for row_id, expected_load_count in enumerate([1, 1, 2, 1, 2, 2]):
            with output.publish(appending=True) as load:
                load.write(
                    "things",
                    output.with_absorbed(
                        load, "things", make_df(spark, SCHEMA, [(row_id, "row")])
                    ),
                )
            assert (
                len(list(Path(output.path).glob("things/load=*")))
                == len(output.loads())
                == expected_load_count
            )
    assert read_raw_output(output, "things") == [(row_id, "row") for row_id in range(6)]
    assert sorted(path.name for path in Path(output.path).iterdir()) == [
        "_published",
        "things",
    ]


def test_missing_table_reads_as_empty_with_schema_and_raises_without(output):
    assert output.read("things", SCHEMA).count() == 0
    with pytest.raises(FileNotFoundError, match="things"):
        output.read("things")


def test_named_files_span_arrow_batches_and_can_be_overwritten(spark, tmp_path):
    path = format_string("group=%d/naïve name.txt", floor(col("id") / 10))
    chunks_df = spark.range(25, numPartitions=1).select(
        path.alias("path"), format_string("é%d;", "id").alias("text")
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        for _ in range(2):
            write_named_files(
                chunks_df,
                str(tmp_path / "100% földer"),
                lambda chunks: [b"start;", *chunks],
            )
    assert {
        name: file.read_text("utf-8")
        for name, file in list_files(tmp_path / "100% földer").items()
    } == {
        f"group={group}/naïve name.txt": "start;"
        + "".join(f"é{i};" for i in range(25) if i // 10 == group)
        for group in range(3)
    }


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
