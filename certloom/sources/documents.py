"""Parse long-format records from dataset documents: {"metadata": {...}, "data": [record, ...]}."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    exists,
    from_json,
    isnull,
    lit,
    nullif,
    posexplode,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from certloom.functions.json_text import is_object, parse_object, get_parsed_value
from certloom.model import LONG_HEADINGS
from certloom.operators.tuning import with_column_evaluated_once

RECORD_SCHEMA = StructType(
    [StructField(heading, StringType()) for heading in LONG_HEADINGS.values()]
)

# Read metadata as a string first, so malformed metadata does not cause a document's records to be dropped.
DOCUMENT_SCHEMA = (
    StructType().add("metadata", StringType()).add("data", ArrayType(RECORD_SCHEMA))
)
METADATA_SCHEMA = (
    StructType().add("source", StringType()).add("generated_at", StringType())
)


def decode_documents(objects_df: DataFrame) -> DataFrame:
    """Parse the *.json objects, adding `data`, `source`, `generated_at` and a `fault` error code (null if valid).

    Error codes are 'bad_json' (not a single complete JSON object) and 'no_data' (no array of objects in `data`).
    """
    files_df = objects_df.filter(col("object_name").endswith(".json"))
    files_df = with_column_evaluated_once(
        files_df, "_parsed", parse_object("content", DOCUMENT_SCHEMA, allow_nan=True)
    )
    document = get_parsed_value(col("_parsed"))
    metadata = from_json(document["metadata"], METADATA_SCHEMA)
    files_df = files_df.withColumns(
        {
            "data": document["data"],
            **{name: metadata[name] for name in METADATA_SCHEMA.names},
        }
    )

    data = col("data")
    is_malformed = data.isNull() & ~is_object("content", allow_nan=True)
    error_code = when(is_malformed, "bad_json").when(
        data.isNull() | exists(data, isnull), "no_data"
    )
    return files_df.withColumn("fault", error_code).drop("_parsed")


def document_records(documents_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode valid documents into records with `keep_cols`, row_idx and the eleven fields.

    Missing keys, nulls and NaN values all become null.
    """
    record = col("record")
    fields = (
        nullif(record[heading], lit("NaN")).alias(name)
        for name, heading in LONG_HEADINGS.items()
    )
    return (
        documents_df.filter(col("fault").isNull())
        .select(*keep_cols, posexplode("data").alias("row_idx", "record"))
        .select(*keep_cols, col("row_idx").cast("long"), *fields)
    )
