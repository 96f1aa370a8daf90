"""Dataset job: convert each CSV snapshot to a JSON document containing its records and their profile."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, when

from certloom.functions.json_text import to_json_string
from certloom.functions.times import timestamp_literal, format_iso_timestamp
from certloom.model import LONG_HEADINGS
from certloom.operators.profile import (
    DISTRIBUTIONS,
    distributions_as_maps,
    profile_records,
)
from certloom.operators.tuning import run_concurrently
from certloom.plans.ingest.stored_files import read_objects, rejected_files
from certloom.sinks.folders import OutputFolder
from certloom.sinks.named_files import write_named_files
from certloom.sinks.scratch import materialize
from certloom.sources.csv_snapshots import csv_records, decode_csv_files

RUN_TIME = datetime(2026, 7, 1, tzinfo=timezone.utc)
COUNTS = ("total_records", "unique_products", "unique_certifications")


def csv_to_dataset_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    loose_files: bool = False,
) -> DataFrame:
    """Write one dataset document per valid CSV file, and return the documents' metadata."""
    files = decode_csv_files(read_objects(spark, data_dir, loose_files))
    files = materialize(
        files.withColumn("content", when(col("fault").isNotNull(), col("content"))),
        "files",
    )
    records = csv_records(files, "object_id", "object_name")
    with OutputFolder(spark, output_dir).publish(replace=True) as load:
        metadata, _ = run_concurrently(
            spark,
            lambda: load.write(
                "metadata", build_file_metadata(files, records, run_time)
            ),
            lambda: load.write_json(
                "rejected_files", rejected_files(files).drop("content")
            ),
        )
        write_named_files(document_lines(metadata, records), load.path("documents"))
    return metadata


def build_file_metadata(
    files: DataFrame, records: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the document metadata for each valid file. Header-only files get zero counts."""
    valid_files = files.filter(col("fault").isNull())
    return profile_records(
        records, ["object_id", "object_name"], all_groups=valid_files
    ).select(
        "object_id",
        col("object_name").alias("source"),
        timestamp_literal(run_time).alias("generated_at"),
        *COUNTS,
        *DISTRIBUTIONS,
    )


def document_lines(metadata: DataFrame, records: DataFrame) -> DataFrame:
    """Serialize documents as ordered (path, text) rows, one record per line, so none is held fully in memory."""
    metadata_struct = struct(
        "source",
        format_iso_timestamp("generated_at").alias("generated_at"),
        *COUNTS,
        *distributions_as_maps(),
    )
    json_prefix = concat(
        lit('{"metadata":'), to_json_string(metadata_struct), lit(',"data":[')
    )
    record_json = to_json_string(
        struct(*(col(name).alias(heading) for name, heading in LONG_HEADINGS.items()))
    )
    separator = when(col("row_idx") == 0, "\n").otherwise(",\n")
    return (
        records.select(
            "object_id", "row_idx", concat(separator, record_json).alias("text")
        )
        .union(metadata.select("object_id", lit(-1), json_prefix))
        .union(metadata.select("object_id", "total_records", lit("\n]}\n")))
        .repartition("object_id")
        .sortWithinPartitions("object_id", "row_idx")
        .select(
            concat(lit("dataset_"), "object_id", lit(".json")).alias("path"), "text"
        )
    )
