"""Normalize the headings of wide-format sheets and identify their certification columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    col,
    concat,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from certloom.functions.text import is_blank, strip
from certloom.operators.sheets import FIRST_CERTIFICATION, Sheets


def normalize_headings(header: Column | str) -> Column:
    """Name blank headings by position (e.g. 'Unnamed: 7') and suffix duplicates (X, X, X becomes X, X.1, X.2)."""

    def normalize_heading(cell: Column, position: Column) -> Column:
        prior_occurrences = position - size(
            array_remove(F.slice(header, 1, position), cell)
        )
        return (
            when(is_blank(cell), concat(lit("Unnamed: "), position))
            .when(array_position(header, cell) > position, cell)
            .otherwise(concat(cell, lit("."), prior_occurrences))
        )

    return transform(header, normalize_heading)


def get_sheet_columns(sheets: Sheets) -> DataFrame:
    """Return one row per header cell, with the sheet key, col_idx, raw_heading, heading and stripped_heading."""
    exploded_df = sheets.headers.select(
        "*", posexplode(normalize_headings("header")).alias("col_idx", "heading")
    )
    raw_heading = get("header", col("col_idx")).alias("raw_heading")
    return exploded_df.select(
        *sheets.key,
        "col_idx",
        raw_heading,
        "heading",
        strip("heading").alias("stripped_heading")
    )


def get_certification_columns(sheets: Sheets) -> DataFrame:
    """Filter `get_sheet_columns` to those that produce records. Certifications are identified by position, not name."""
    columns = get_sheet_columns(sheets).filter(col("col_idx") >= FIRST_CERTIFICATION)
    if sheets.options.certifications is None:
        return columns
    return columns.filter(col("stripped_heading").isin(*sheets.options.certifications))


def header_certifications(header: Column | str) -> Column:
    """Return the distinct, stripped, non-empty certification headings in a header."""
    headings = transform(F.slice(header, FIRST_CERTIFICATION + 1, size(header)), strip)
    return array_distinct(F.filter(headings, lambda heading: heading != ""))


def certification_cells(sheets: Sheets) -> DataFrame:
    """Return one row per stored data cell in the certification column range, regardless of the header."""
    cells = sheets.data.select(
        *sheets.key, "row_idx", posexplode("cells").alias("col_idx", "cell_text")
    )
    return cells.filter(col("col_idx") >= FIRST_CERTIFICATION)
