"""Parse long-format records from stored CSV files, resolving columns by each file's own header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, get, lit, posexplode, size, when

from certloom.functions.csv_text import has_unclosed_quote, split_fields, split_records
from certloom.functions.text import null_to_empty, index_of, string_array
from certloom.model import FIELDS, LONG_HEADINGS
from certloom.operators.joins import join_facts
from certloom.operators.tuning import with_column_evaluated_once
from certloom.sinks.scratch import materialize

# Strings that spreadsheets and data tools commonly use for missing values.
NULL_MARKERS = (
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def decode_csv_files(objects_df: DataFrame) -> DataFrame:
    """Parse the *.csv objects, adding `header`, record `lines` and a `fault` error code (null if valid).

    Error codes are 'unclosed_quote' and 'missing_heading'. If the input has a `first_record` column, its
    rows are part files, and an error in one part is propagated to all parts of the same object.
    """
    files_df = objects_df.filter(col("object_name").endswith(".csv"))
    files_df = with_column_evaluated_once(files_df, "lines", split_records("content"))
    files_df = with_column_evaluated_once(
        files_df, "header", split_fields(null_to_empty(get("lines", 0)))
    )
    missing_headings = array_except(string_array(LONG_HEADINGS.values()), "header")
    error_code = when(has_unclosed_quote("content"), "unclosed_quote").when(
        size(missing_headings) > 0, "missing_heading"
    )
    files_df = files_df.withColumns(
        {"fault": error_code, "lines": F.slice("lines", 2, size("lines"))}
    )
    if "first_record" not in files_df.columns:
        return files_df.withColumn("first_record", lit(0).cast("long"))
    parts_df = materialize(files_df, "parts")
    errors_df = (
        parts_df.filter(col("fault").isNotNull())
        .groupBy("object_id")
        .agg(F.max("fault").alias("fault"))
    )
    return join_facts(
        parts_df.drop("fault"),
        errors_df,
        ["object_id"],
        "left",
        salt_by=["first_record"],
    )


def csv_records(
    files_df: DataFrame, *keep_cols: str, missing_words: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Explode valid files into records with `keep_cols`, row_idx and the eleven fields.

    Missing fields, empty fields and values in `missing_words` become null. Pass an empty sequence to
    preserve literal values, such as a feature named N/A.
    """
    positions = {
        f"{name}_at": index_of("header", heading)
        for name, heading in LONG_HEADINGS.items()
    }
    return (
        files_df.filter(col("fault").isNull())
        .withColumns(positions)
        .select(
            *keep_cols,
            *positions,
            "first_record",
            posexplode("lines").alias("row_idx", "line"),
        )
        .withColumn("fields", split_fields("line"))
        .withColumns({name: get("fields", col(f"{name}_at")) for name in FIELDS})
        .withColumns(
            {
                name: when(~col(name).isin("", *missing_words), col(name))
                for name in FIELDS
            }
        )
        .select(
            *keep_cols, (col("first_record") + col("row_idx")).alias("row_idx"), *FIELDS
        )
    )
