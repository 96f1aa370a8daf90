"""Forward-fill merged cells, which store their value only in the top row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, size, struct, when

from certloom.functions.text import blank_to_null, default_if_blank, index_of
from certloom.operators.blocks import (
    BLOCK_COLUMN,
    IS_SPLIT_COLUMN,
    with_previous_non_null,
    with_block,
)
from certloom.operators.joins import join_by_block, join_facts
from certloom.operators.sheets import (
    FIRST_CERTIFICATION,
    LEADING_HEADINGS,
    LINE_HEADINGS,
    Sheets,
)

# Defaults for fields with no value in the current row or any preceding row.
FILL_DEFAULTS = {
    "product": "",
    "feature": "N/A",
    "product_area": "",
    "infrastructure": "",
}
PRODUCT_DETAILS = ("feature", "product_area", "infrastructure")


def forward_fill_merged_cells(sheets: Sheets) -> DataFrame:
    """Return data rows with product, feature, product_area and infrastructure forward-filled within each sheet."""
    product_lines = extract_product_line_cells(sheets)
    if sheets.options.fill_within_product:
        product_lines = with_fill_sources(product_lines, sheets.key)
        fill_values = {
            name: when(
                col(f"{name}_above.row_idx") >= col("product_since"),
                col(f"{name}_above.value"),
            )
            for name in PRODUCT_DETAILS
        }
    else:
        product_lines = with_previous_non_null(
            product_lines,
            sheets.key,
            "row_idx",
            {f"{name}_above": col(name) for name in FILL_DEFAULTS},
        )
        fill_values = {name: col(f"{name}_above") for name in FILL_DEFAULTS}
    return (
        product_lines.withColumns(
            {name: coalesce(name, value) for name, value in fill_values.items()}
        )
        .select(*sheets.key, BLOCK_COLUMN, "row_idx", "cells", *FILL_DEFAULTS)
        .fillna(FILL_DEFAULTS)
    )


def get_product_rows(sheets: Sheets) -> DataFrame:
    """Return forward-filled data rows, dropping those before each sheet's first product."""
    return forward_fill_merged_cells(sheets).filter(col("product") != "")


def filter_sheets_with_records(sheets: Sheets) -> DataFrame:
    """Return the keys of sheets that have a certification column and a product. This needs no forward fill."""
    headers = sheets.headers.filter(size("header") > FIRST_CERTIFICATION)
    positions = headers.select(
        *sheets.key, index_of("header", LINE_HEADINGS["product"]).alias("product_at")
    )
    joined_df = join_facts(sheets.data, positions, sheets.key)
    return (
        joined_df.filter(get("cells", col("product_at")) != "")
        .select(*sheets.key)
        .distinct()
    )


def extract_product_line_cells(sheets: Sheets) -> DataFrame:
    """Extract each data row's product-line cells into columns, skipping sheets without a header.

    Fields that need filling are null. If a sheet has no Feature heading, the feature is read from
    its default column position and is never forward-filled.
    """
    positions = (
        index_of("header", heading).alias(f"{name}_at")
        for name, heading in LINE_HEADINGS.items()
    )
    field_cols = {
        name: blank_to_null(get("cells", col(f"{name}_at"))) for name in LINE_HEADINGS
    }
    fallback_feature = default_if_blank(
        get("cells", LEADING_HEADINGS.index("Feature")), FILL_DEFAULTS["feature"]
    )
    field_cols["feature"] = when(col("feature_at") < 0, fallback_feature).otherwise(
        field_cols["feature"]
    )
    return (
        join_by_block(
            with_block(sheets.data),
            sheets.headers.select(*sheets.key, *positions),
            sheets.key,
        )
        .withColumns(field_cols)
        .select(
            *sheets.key, BLOCK_COLUMN, IS_SPLIT_COLUMN, "row_idx", "cells", *field_cols
        )
    )


def with_fill_sources(product_lines: DataFrame, sheet_keys: Sequence[str]) -> DataFrame:
    """Forward-fill product in the output of `extract_product_line_cells` and add the other fields' fill sources.

    `product_since` is the first row of the current product's consecutive run. `<field>_above` is the
    field's last preceding non-null value, as a (row_idx, value, product) struct.
    """
    product_lines = with_previous_non_null(
        product_lines, sheet_keys, "row_idx", {"product_above": col("product")}
    )
    product_lines = product_lines.withColumn(
        "product", coalesce("product", "product_above")
    )
    source_cols = {
        f"{name}_above": when(
            col(name).isNotNull(),
            struct("row_idx", col(name).alias("value"), "product"),
        )
        for name in PRODUCT_DETAILS
    }
    run_start = when(~col("product").eqNullSafe(col("product_above")), col("row_idx"))
    sources_df = with_previous_non_null(
        product_lines,
        sheet_keys,
        "row_idx",
        {**source_cols, "product_since": run_start},
    )
    return sources_df.withColumn("product_since", coalesce(run_start, "product_since"))
