"""Parse long-format worksheets from JSON responses: {"values": [header, row, row, ...]}."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    exists,
    get,
    isnull,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from certloom.functions.json_text import is_object, parse_object, get_parsed_value
from certloom.functions.text import null_to_empty, index_of
from certloom.model import HTTP_OK, LONG_HEADINGS
from certloom.operators.tuning import with_column_evaluated_once

GRID_SCHEMA = StructType().add("values", ArrayType(ArrayType(StringType())))


def decode_grids(responses_df: DataFrame) -> DataFrame:
    """Parse each response, adding `header`, data `rows` and a `fault` error code (null if valid).

    Error codes are 'request_failed', 'bad_body' (not a JSON object), 'no_data' (no array of arrays in
    `values`) and 'ragged' (a row longer than the header).
    """
    is_success = col("http_status").eqNullSafe(HTTP_OK)
    parsed_df = with_column_evaluated_once(
        responses_df, "_parsed", when(is_success, parse_object("body", GRID_SCHEMA))
    )
    grids_df = parsed_df.withColumn("_grid", get_parsed_value(col("_parsed"))["values"])

    grid = col("_grid")
    header = get(grid, 0)
    error_code = (
        when(~is_success, "request_failed")
        .when(grid.isNull() & ~is_object("body"), "bad_body")
        .when(header.isNull() | exists(grid, isnull), "no_data")
        .when(array_max(transform(grid, size)) > size(header), "ragged")
    )
    decoded_cols = {
        "fault": error_code,
        "header": header,
        "rows": F.slice(grid, 2, size(grid)),
    }
    return grids_df.withColumns(decoded_cols).drop("_parsed", "_grid")


def grid_records(grids_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode valid grids into records with `keep_cols`, row_idx and the eleven fields.

    Null or missing cells become ''. A field is null only if its column is missing from the grid's header.
    """
    positions = {
        f"{name}_at": index_of("header", heading)
        for name, heading in LONG_HEADINGS.items()
    }
    fields = (
        when(
            col(f"{name}_at") >= 0, null_to_empty(get("cells", col(f"{name}_at")))
        ).alias(name)
        for name in LONG_HEADINGS
    )
    return (
        grids_df.filter(col("fault").isNull())
        .withColumns(positions)
        .select(*keep_cols, *positions, posexplode("rows").alias("row_idx", "cells"))
        .select(*keep_cols, col("row_idx").cast("long"), *fields)
    )
