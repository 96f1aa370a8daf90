"""Apply a 30-day retention policy to stored files. The job maintains its own copy and never modifies its input.

    objects/   the copy, partitioned by each file's UTC creation date
    removed/   audit log of expired files, with the sweep timestamp

Files that have already expired are never copied. A sweep retires fully expired date partitions
and rewrites only the partition that contains the retention cutoff.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, octet_length, unix_micros

from certloom.functions.numbers import floor_div
from certloom.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    to_utc,
    timestamp_literal,
    utc_date,
)
from certloom.operators.joins import join_facts
from certloom.sinks.folders import RETIRED, OutputFolder
from certloom.sinks.paths import list_child_names
from certloom.sources.tables import SCHEMAS, read_table

SWEEP_TIME = datetime(2026, 7, 1, tzinfo=timezone.utc)
RETENTION_DAYS = 30


def snapshot_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sweep_time: datetime = SWEEP_TIME,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Update the stored copy, remove expired files from it, and return each file's retention status."""
    objects = read_table(spark, data_dir, "bucket_objects")
    sweep(objects, OutputFolder(spark, output_dir), sweep_time, retention_days)
    return evaluate_retention(objects, sweep_time, retention_days)


def stale_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the folders under a job's output folder that hold superseded, abandoned or expired data.

    Jobs never delete the output of earlier runs, so cleanup is left to the storage owner.
    """
    output = OutputFolder(spark, data_dir)
    retired_dirs = [
        f"{folder.path}/{RETIRED}"
        for folder in (output, *map(output.subfolder, output.tables()))
    ]
    stale_paths = [
        (f"{folder}/{name}",)
        for folder in retired_dirs
        for name in list_child_names(spark, folder)
    ]
    return spark.createDataFrame(stale_paths, "path string")


def evaluate_retention(
    objects: DataFrame, sweep_time: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return each file's age, size and expiry flag, and whether every file in its bucket has expired."""
    metrics = {
        "age_days": _age_days(sweep_time),
        "size_bytes": octet_length("content").cast("long"),
    }
    with_expiry = objects.withColumns(metrics).withColumn(
        "expired", col("age_days") >= retention_days
    )
    buckets = with_expiry.groupBy("bucket_name").agg(
        bool_and("expired").alias("bucket_emptied")
    )
    return join_facts(
        with_expiry, buckets, ["bucket_name"], salt_by=["object_id"]
    ).select(
        "object_id",
        "bucket_name",
        "object_name",
        "age_days",
        "expired",
        "size_bytes",
        "bucket_emptied",
    )


def sweep(
    objects: DataFrame,
    output: OutputFolder,
    sweep_time: datetime,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Add new files to the copy, then remove and return the expired ones. Removed files are never re-ingested."""
    _retire_swept_partitions(output)
    cutoff_date = (to_utc(sweep_time) - timedelta(days=retention_days)).date()
    stored = output.read("objects", f"{SCHEMAS['bucket_objects']}, created_date date")
    seen_ids = stored.select("object_id").union(
        output.read("removed", "object_id bigint")
    )
    new_objects = objects.withColumn("created_date", utc_date("created_at")).join(
        seen_ids, "object_id", "left_anti"
    )
    candidates = new_objects
    is_expired = _age_days(sweep_time) >= retention_days
    old_partitions = stored.filter(col("created_date") <= cutoff_date)
    with output.publish() as load:
        if not old_partitions.filter(is_expired).isEmpty():
            candidates = new_objects.unionByName(old_partitions)
            load.write("swept_dates", old_partitions.select("created_date").distinct())
        retained = candidates.filter(~is_expired).hint("rebalance", "created_date")
        load.write_partitioned("objects", retained, by="created_date")
        removed = (
            candidates.filter(is_expired)
            .drop("content", "created_date")
            .withColumn("swept_at", timestamp_literal(sweep_time))
        )
        removed = load.write("removed", removed)
    _retire_swept_partitions(output)
    return removed


def _retire_swept_partitions(output: OutputFolder) -> None:
    """Retire the last sweep's date partitions from all earlier loads. This also completes an interrupted sweep."""
    swept_dates = output.read(
        "swept_dates", "created_date date", since=output.next_number() - 1
    )
    partitions = {f"created_date={row.created_date}" for row in swept_dates.collect()}
    for load_name in output.loads()[:-1] if partitions else ():
        for folder in partitions.intersection(
            list_child_names(output.spark, f"{output.path}/objects/load={load_name}")
        ):
            output.retire(f"objects/load={load_name}/{folder}")


def _age_days(sweep_time: datetime) -> Column:
    """Return the whole days between a file's upload and the sweep, ignoring any timestamp in the file name."""
    elapsed_micros = unix_micros(timestamp_literal(sweep_time)) - unix_micros(
        "created_at"
    )
    return floor_div(elapsed_micros, DAY * MICROS_PER_SECOND).cast("int")
