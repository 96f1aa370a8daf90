"""Load stored CSV snapshots and dataset documents as long-format records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from certloom.functions.times import snapshot_name, parse_snapshot_timestamp
from certloom.model import FIELDS
from certloom.operators.joins import broadcast_if_small
from certloom.operators.tuning import spread
from certloom.sinks.folders import OutputFolder
from certloom.sinks.scratch import checkpoint
from certloom.sources.csv_snapshots import NULL_MARKERS, csv_records, decode_csv_files
from certloom.sources.documents import decode_documents, document_records
from certloom.sources.files import read_object_folder
from certloom.sources.tables import read_table


def csv_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: bool = False,
    keep_missing_words: bool = False,
) -> DataFrame:
    """Load records from all stored CSV files, quarantining files that fail validation.

    With `loose_files`, `data_dir` is a folder of CSV files. Null markers such as N/A are read as null
    unless `keep_missing_words` is set.
    """
    files = decode_csv_files(read_objects(spark, data_dir, loose_files))
    with OutputFolder(spark, output_dir).publish(replace=True) as load:
        load.write("quarantine", rejected_files(files))
    return csv_records(
        files, "object_id", missing_words=() if keep_missing_words else NULL_MARKERS
    )


def dataset_document_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: bool = False,
) -> DataFrame:
    """Load records from all stored dataset documents, quarantining malformed documents."""
    documents = decode_documents(read_objects(spark, data_dir, loose_files))
    with OutputFolder(spark, output_dir).publish(replace=True) as load:
        load.write("quarantine", rejected_files(documents))
    records = document_records(documents, "object_id", "source", "generated_at")
    return records.select("object_id", "row_idx", *FIELDS, "source", "generated_at")


def latest_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: bool = False,
) -> DataFrame:
    """Load records from each bucket's latest CSV snapshot, with no fallback to an older file if it is invalid."""
    objects = read_objects(spark, data_dir, loose_files)
    latest = checkpoint(latest_snapshots(objects))
    latest_keys = broadcast_if_small(
        latest.dropna().withColumn("object_name", snapshot_name("snapshot_ts"))
    )
    files = decode_csv_files(objects.join(latest_keys, ["bucket_name", "object_name"]))
    with OutputFolder(spark, output_dir).publish(replace=True) as load:
        load.write_json("unusable_buckets", unusable_buckets(latest, files))
    return csv_records(files, "bucket_name", "object_id", "snapshot_ts")


def read_objects(
    spark: SparkSession, data_dir: str, loose_files: bool = False
) -> DataFrame:
    """Read stored files from the `bucket_objects` table, or directly from `data_dir` if `loose_files` is set."""
    objects = (
        read_object_folder(spark, data_dir)
        if loose_files
        else read_table(spark, data_dir, "bucket_objects")
    )
    return spread(objects, "object_id")


def rejected_files(decoded: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their full content and `fault`."""
    rejected = decoded.filter(col("fault").isNotNull())
    return rejected.select(
        "object_id", "bucket_name", "object_name", "created_at", "content", "fault"
    )


def latest_snapshots(objects: DataFrame) -> DataFrame:
    """Return the latest snapshot_ts per bucket, or null if the bucket has no snapshots.

    Timestamps are parsed from object names, so no file content is shuffled.
    """
    return objects.groupBy("bucket_name").agg(
        F.max(parse_snapshot_timestamp("object_name")).alias("snapshot_ts")
    )


def unusable_buckets(latest: DataFrame, files: DataFrame) -> DataFrame:
    """Return the buckets that have no snapshot or whose latest snapshot was rejected."""
    missing = latest.filter(col("snapshot_ts").isNull()).select(
        "bucket_name", lit("no_snapshot").alias("fault")
    )
    rejected = rejected_files(files).select("bucket_name", "object_id", "fault")
    return rejected.unionByName(missing, allowMissingColumns=True)
