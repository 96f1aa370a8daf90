"""Pivot long records back to wide sheets: one row per product, one column per certification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    map_from_entries,
    min_by,
    struct,
    transform,
    when,
)

from certloom.functions.cells import TICK, format_status_cell
from certloom.functions.text import string_array
from certloom.model import FIELDS, NOT_APPLICABLE, STATUS_COLUMNS
from certloom.operators.blocks import with_row_number, with_block
from certloom.operators.fill import PRODUCT_DETAILS
from certloom.operators.sheets import LEADING_HEADINGS, TITLE_ROWS
from certloom.operators.snapshots import deduplicate_by_key
from certloom.sinks.scratch import materialize


def deduplicate_for_pivot(
    records: DataFrame, sheet_keys: Sequence[str], certifications: Sequence[str]
) -> DataFrame:
    """Keep the first record per sheet, product and certification. Unlisted certifications are grouped under null."""
    known_certification = when(
        col("certification").isin(*certifications), col("certification")
    )
    return deduplicate_by_key(
        records.fillna("", subset=FIELDS).withColumn(
            "certification", known_certification
        ),
        [*sheet_keys, "product", "certification"],
        [*PRODUCT_DETAILS, *STATUS_COLUMNS],
    )


def sheet_header(certifications: Sequence[str]) -> Column:
    """Return the header row as an array of cells."""
    return string_array([*LEADING_HEADINGS, *certifications])


def pivot_to_sheets(
    deduplicated: DataFrame, sheet_keys: Sequence[str], certifications: Sequence[str]
) -> DataFrame:
    """Pivot `deduplicate_for_pivot` output into sheet rows: the header, then products in order of appearance.

    Products are materialized before they are numbered, so the result is cheap to reuse.
    """
    products = materialize(
        _product_cells(deduplicated, sheet_keys, certifications), "products"
    )
    named_products = with_block(products.filter(col("product") != ""), "first_row")
    product_rows = with_row_number(
        named_products, sheet_keys, ["first_row"], "place"
    ).withColumn("row_idx", col("place") + TITLE_ROWS)
    header = {
        "row_idx": lit(TITLE_ROWS).cast("long"),
        "cells": sheet_header(certifications),
    }
    header_rows = products.select(*sheet_keys).distinct().withColumns(header)
    return header_rows.union(product_rows.select(*header_rows.columns))


def _product_cells(
    deduplicated: DataFrame, sheet_keys: Sequence[str], certifications: Sequence[str]
) -> DataFrame:
    """Aggregate each product's records into its lowest row_idx (`first_row`) and the `cells` of its sheet row."""
    status_entry = struct("certification", format_status_cell(*STATUS_COLUMNS))
    status_map = col("held")
    statuses = transform(
        string_array(certifications),
        lambda name: coalesce(status_map[name], lit(NOT_APPLICABLE)),
    )
    return (
        deduplicated.groupBy(*sheet_keys, "product")
        .agg(
            F.min("row_idx").alias("first_row"),
            min_by(array(*PRODUCT_DETAILS), "row_idx").alias("details"),
            map_from_entries(
                collect_list(when(col("certification").isNotNull(), status_entry))
            ).alias("held"),
        )
        .withColumn("cells", concat(array(lit(TICK), "product"), "details", statuses))
        .drop("details", "held")
    )
