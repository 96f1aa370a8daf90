"""Combine long-format records from all three origins into one table.

Records are appended as received: duplicates are kept, and regions are not recomputed.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from certloom.model import FIELDS, FIELDS_SCHEMA
from certloom.operators.tuning import run_concurrently, spread
from certloom.plans.ingest.stored_files import read_objects
from certloom.sinks.folders import OutputFolder
from certloom.sources.csv_snapshots import csv_records, decode_csv_files
from certloom.sources.documents import decode_documents, document_records
from certloom.sources.grids import decode_grids, grid_records
from certloom.sources.tables import read_table

ORIGINS = ("grid", "csv", "document")
STORED_SCHEMA = (
    f"origin_id bigint, row_idx bigint, loaded_at timestamp, {FIELDS_SCHEMA}"
)


def combined_record_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    origins: Sequence[str] = ORIGINS,
) -> DataFrame:
    """Reload the partitions for `origins`, leaving the others unchanged, and return the full combined table."""
    output = OutputFolder(spark, output_dir)
    store_origins(
        {origin: read_origin(spark, data_dir, origin) for origin in origins}, output
    )
    return read_combined(output)


def read_origin(spark: SparkSession, data_dir: str, origin: str) -> DataFrame:
    """Read one origin's records into the common schema, replacing null strings with ''."""
    if origin == "grid":
        responses = spread(read_table(spark, data_dir, "grid_responses"), "response_id")
        records = grid_records(decode_grids(responses), "response_id", "fetched_at")
    elif origin == "csv":
        records = csv_records(
            decode_csv_files(read_objects(spark, data_dir)), "object_id", "created_at"
        )
    elif origin == "document":
        records = document_records(
            decode_documents(read_objects(spark, data_dir)), "object_id", "created_at"
        )
    else:
        raise ValueError(f"Unknown origin {origin!r}; choose from {', '.join(ORIGINS)}")
    renamed = records.toDF("origin_id", "loaded_at", "row_idx", *FIELDS)
    return renamed.select("origin_id", "row_idx", "loaded_at", *FIELDS).fillna("")


def store_origins(
    records_by_origin: Mapping[str, DataFrame], output: OutputFolder
) -> None:
    """Overwrite the partition for each given origin."""

    def overwrite_partition(origin: str) -> None:
        with output.subfolder(f"origin={origin}").publish(replace=True) as load:
            load.write("records", records_by_origin[origin])

    run_concurrently(
        output.spark,
        *(partial(overwrite_partition, origin) for origin in records_by_origin),
    )


def read_combined(output: OutputFolder) -> DataFrame:
    """Read the stored records of all origins. Filtering on `origin` prunes the other partitions."""
    partitions = (
        output.subfolder(f"origin={origin}")
        .read("records", STORED_SCHEMA)
        .select(lit(origin).alias("origin"), "*")
        for origin in ORIGINS
    )
    return reduce(DataFrame.unionByName, partitions)
