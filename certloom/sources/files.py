"""Read folders of raw files into the schemas of the tables that store whole files."""

import gzip

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    substring_index,
    udf,
    xxhash64,
)

# Matches the path suffix of a CSV snapshot part file and captures its record offset.
_PART_FILE_PATTERN = r"(?<=\.csv)/part-([0-9]+)\.csv(?:\.gz)?\z"


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's xlsx files into the `workbook_files` schema."""
    files_df = _read_binary_files(spark, folder, "*.xlsx")
    return files_df.select(
        _file_id("path").alias("file_id"),
        _file_name("path").alias("file_name"),
        "content",
    )


def read_object_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read CSV and JSON files into the `bucket_objects` schema, treating each subfolder as a bucket.

    A snapshot's part files share its name and ID, and `first_record` holds each part's zero-based
    record offset. Gzipped parts are decompressed.
    """
    decompress_udf = udf(
        lambda compressed: gzip.decompress(compressed), "binary", useArrow=False
    )
    decompressed_df = _read_binary_files(spark, folder, "part-*.csv.gz").withColumn(
        "content", decompress_udf("content")
    )
    files_df = _read_binary_files(spark, folder, "*.{csv,json}").unionByName(
        decompressed_df.filter(col("path").rlike(_PART_FILE_PATTERN))
    )
    object_path = regexp_replace("path", _PART_FILE_PATTERN, "")
    record_offset = coalesce(
        regexp_extract("path", _PART_FILE_PATTERN, 1).try_cast("long"), lit(0)
    )
    return files_df.select(
        _file_id(object_path).alias("object_id"),
        regexp_replace(object_path, "/[^/]*$", "").alias("bucket_name"),
        _file_name(object_path).alias("object_name"),
        col("modificationTime").alias("created_at"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
        record_offset.alias("first_record"),
    )


def _read_binary_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return spark.read.load(
        str(folder), "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )


def _file_id(path: Column | str) -> Column:
    """Hash a path into an ID that is stable across runs."""
    return shiftrightunsigned(xxhash64(path), 2)


def _file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)
