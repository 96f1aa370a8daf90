"""Parse sheet rows from CSV exports of wide-format sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size, when

from certloom.functions.csv_text import has_unclosed_quote, split_fields, split_lines


def validate_exports(objects_df: DataFrame) -> DataFrame:
    """Return the *.csv objects, setting `fault` to 'unclosed_quote' for files truncated inside a quoted field."""
    files_df = objects_df.filter(col("object_name").endswith(".csv"))
    return files_df.withColumn(
        "fault", when(has_unclosed_quote("content"), "unclosed_quote")
    )


def export_rows(files_df: DataFrame) -> DataFrame:
    """Explode valid files into (object_id, row_idx, cells) rows.

    Empty lines are preserved as rows, so the header can be located below blank title rows.
    """
    return (
        files_df.filter(col("fault").isNull())
        .withColumn("lines", split_lines("content"))
        .select(
            "object_id",
            posexplode(F.slice("lines", 1, size("lines") - 1)).alias("row_idx", "line"),
        )
        .select(
            "object_id",
            col("row_idx").cast("long"),
            split_fields("line").alias("cells"),
        )
    )
