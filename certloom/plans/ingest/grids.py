"""Ingest long-format worksheet grids (one record per row): rename columns, add audit columns and store the result.

Values are not trimmed, forward-filled, classified or mapped, because the worksheet's owner has already done so.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    lit,
    size,
    when,
)

from certloom.functions.csv_text import format_csv_field
from certloom.functions.text import index_of
from certloom.functions.times import format_iso_timestamp, snapshot_name
from certloom.model import FIELDS, LONG_HEADINGS
from certloom.operators.tuning import run_concurrently, spread
from certloom.sinks.folders import OutputFolder
from certloom.sinks.named_files import id_partition_path, write_named_files
from certloom.sinks.scratch import checkpoint, materialize
from certloom.sources.grids import decode_grids, grid_records
from certloom.sources.tables import read_table

SOURCE = "workbook"

# CSV headers for this job's snapshots: the record fields (without spaces) and the two audit columns.
STANDARD_HEADINGS = {
    name: heading.replace(" ", "_") for name, heading in LONG_HEADINGS.items()
} | {"notes": "Notes"}
ADDED_HEADINGS = ("Last_Updated", "Source")


def grid_to_standard_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the records of all valid grids. Each new grid is stored as a CSV snapshot, or quarantined if invalid."""
    responses = spread(read_table(spark, data_dir, "grid_responses"), "response_id")
    grids = decode_grids(responses)
    grids = materialize(
        grids.withColumn("body", when(col("fault").isNotNull(), col("body"))), "grids"
    )
    store_grids(grids, OutputFolder(spark, output_dir))
    return standardize_records(grids)


def grid_run_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each run's row count, columns and file name, or its failure reason, and write the reports as JSON."""
    responses = spread(read_table(spark, data_dir, "grid_responses"), "response_id")
    reports = checkpoint(report_runs(decode_grids(responses)))
    with OutputFolder(spark, output_dir).publish(replace=True) as load:
        load.write_json("reports", reports)
    return reports


def standardize_records(grids: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Extract records from decoded grids, adding the `last_updated` (fetch time) and `source` audit columns."""
    with_audit_columns = grids.withColumns(
        {
            "last_updated": format_iso_timestamp("fetched_at", offset=""),
            "source": lit(SOURCE),
        }
    )
    records = grid_records(
        with_audit_columns,
        "response_id",
        "last_updated",
        "source",
        *passthrough_columns
    )
    return records.select(
        "response_id",
        "row_idx",
        *FIELDS,
        "last_updated",
        "source",
        *passthrough_columns
    )


def rejected_responses(grids: DataFrame) -> DataFrame:
    """Return the invalid responses as received, with the rejection reason in `fault`."""
    return grids.filter(col("fault").isNotNull()).drop("header", "rows")


def report_runs(grids: DataFrame) -> DataFrame:
    """Build one report row per decoded grid. Failed runs have an `error_kind` and null result columns."""
    is_valid = col("fault").isNull()
    return grids.select(
        "response_id",
        when(is_valid, "success").otherwise("error").alias("status"),
        col("fault").alias("error_kind"),
        when(is_valid, size("rows").cast("long")).alias("rows_retrieved"),
        when(is_valid, _output_columns()).alias("output_columns"),
        when(is_valid, snapshot_name("fetched_at")).alias("snapshot_name"),
    )


def store_grids(decoded_grids: DataFrame, output: OutputFolder) -> None:
    """Append snapshots and quarantine entries for decoded grids that have not been processed yet."""
    new_grids = decoded_grids.join(
        output.read("handled", "response_id bigint"), "response_id", "left_anti"
    )
    with output.publish() as load:
        run_concurrently(
            output.spark,
            lambda: write_named_files(
                _snapshot_lines(new_grids), load.path("snapshots")
            ),
            lambda: load.write("quarantine", rejected_responses(new_grids)),
            lambda: load.write("handled", new_grids.select("response_id")),
        )


def _output_columns() -> Column:
    """Return a snapshot's CSV headers: the fields present in the grid, followed by the audit columns."""
    field_headings = (
        when(index_of("header", LONG_HEADINGS[name]) >= 0, STANDARD_HEADINGS[name])
        for name in FIELDS
    )
    return array_compact(array(*field_headings, *map(lit, ADDED_HEADINGS)))


def _snapshot_lines(grids: DataFrame) -> DataFrame:
    """Return each valid grid's CSV lines in order. The header is row 0, so grids without records still get a file."""
    files = grids.withColumns(
        {
            "path": id_partition_path("response_id", snapshot_name("fetched_at")),
            "heading_line": array_join(_output_columns(), ","),
            "rows": array_prepend("rows", col("header")),
        }
    )
    record_line = concat_ws(
        ",", *(format_csv_field(col(name)) for name in FIELDS), "last_updated", "source"
    )
    line = when(col("row_idx") == 0, col("heading_line")).otherwise(record_line)
    return standardize_records(files, "path", "heading_line").select(
        "path", concat(line, lit("\n")).alias("text")
    )
