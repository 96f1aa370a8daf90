"""Export inventory snapshots as timestamped CSV files.

snapshots/   inventory_id=<id>/<snapshot name>/part-<record offset>.csv
exports/     manifest of snapshot file locations; re-exporting a snapshot replaces its entry
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    format_string,
    lit,
    pmod,
    unix_micros,
    when,
)

from certloom.functions.csv_text import format_csv_line
from certloom.functions.times import MICROS_PER_SECOND, snapshot_name
from certloom.model import FIELDS, SNAPSHOT_KEYS
from certloom.operators.blocks import with_row_number, with_block
from certloom.operators.joins import join_stored_facts
from certloom.sinks.folders import OutputFolder
from certloom.sinks.named_files import (
    arrange_for_write,
    move_named_folders,
    id_partition_path,
    write_csv_files,
)
from certloom.sources.tables import read_table


def csv_snapshot_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every snapshot as a CSV file, and return each record's number and CSV text."""
    records = read_table(spark, data_dir, "inventory_records")
    export_snapshots(records, OutputFolder(spark, output_dir))
    return snapshot_lines(records)


def snapshot_lines(records: DataFrame) -> DataFrame:
    """Format each record as CSV text, numbered from 1 within its snapshot."""
    name = snapshot_name("snapshot_ts").alias("snapshot_name")
    return _with_record_numbers(records).select(
        *SNAPSHOT_KEYS, "record_no", name, format_csv_line(FIELDS).alias("csv_text")
    )


def export_snapshots(records: DataFrame, output: OutputFolder) -> None:
    """Publish each snapshot in `records` and retire its previous export, leaving other snapshots unchanged.

    An inventory's snapshots from the same second share a name, so each gets a subfolder to avoid a collision.
    """
    has_name_collision = (
        count("*").over(Window.partitionBy("inventory_id", "snapshot_name")) > 1
    )
    microsecond = pmod(unix_micros("snapshot_ts"), lit(MICROS_PER_SECOND))
    subfolder = when(has_name_collision, format_string("microsecond=%d", microsecond))
    with output.publish() as load:
        manifest = (
            records.select(*SNAPSHOT_KEYS)
            .distinct()
            .withColumns(
                {
                    "snapshot_name": snapshot_name("snapshot_ts"),
                    "written_in": lit(load.name),
                }
            )
            .withColumn(
                "file",
                id_partition_path(
                    "inventory_id", concat_ws("/", subfolder, "snapshot_name")
                ),
            )
        )
        numbered = _with_record_numbers(records).withColumn(
            "records_before", col("record_no") - 1
        )
        with_paths = join_stored_facts(
            numbered, load.write("exports", manifest), SNAPSHOT_KEYS
        )
        output_rows = arrange_for_write(
            with_block(with_paths, "records_before"), SNAPSHOT_KEYS, col("file")
        )
        write_csv_files(output_rows, load.path("snapshots"))
    if load.number > 0:
        superseded = output.read("exports").exceptAll(
            output.read("exports", key=SNAPSHOT_KEYS)
        )
        move_named_folders(
            superseded.select(_relative_path().alias("path")),
            output.path,
            output.retired_path,
        )


def exported_snapshots(output: OutputFolder) -> DataFrame:
    """Return the `inventory_id`, `snapshot_ts`, `snapshot_name` and `path` of each exported snapshot."""
    path = concat_ws("/", lit(output.path), _relative_path()).alias("path")
    return output.read("exports", key=SNAPSHOT_KEYS).select(
        *SNAPSHOT_KEYS, "snapshot_name", path
    )


def _with_record_numbers(records: DataFrame) -> DataFrame:
    return with_row_number(with_block(records), SNAPSHOT_KEYS, ["row_idx"], "record_no")


def _relative_path() -> Column:
    return format_string("snapshots/load=%s/%s", "written_in", "file")
