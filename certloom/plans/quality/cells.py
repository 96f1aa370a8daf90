"""Detect cells that are incorrectly forward-filled or misclassified during conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_extract, when

from certloom.functions.cells import ALL_LABELS, classify_cells, has_status
from certloom.functions.quarters import QUARTER_PATTERN
from certloom.functions.text import (
    WHITE_SPACE,
    ZERO_WIDTH_SPACE,
    ascii_upper,
    null_to_empty,
)
from certloom.model import COMPLIANT, NOT_APPLICABLE, NOT_COMPLIANT, ON_ROADMAP
from certloom.operators.fill import (
    PRODUCT_DETAILS,
    extract_product_line_cells,
    with_fill_sources,
)
from certloom.operators.headings import certification_cells
from certloom.operators.sheets import Sheets
from certloom.operators.tuning import with_column_evaluated_once, spread
from certloom.sources.tables import read_sheets, read_table

# Labels for lenient status matching, compared with uppercased cell text with all whitespace removed.
LOOSE_LABELS = {
    COMPLIANT: ("YES", "COMPLIANT", "✓", "✔"),
    NOT_APPLICABLE: ("", "N/A", "NOTAPPLICABLE"),
}


def fill_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blank cells forward-filled with another product's feature, area or infrastructure."""
    return find_forward_fill_leaks(read_sheets(spark, data_dir).line_columns_only())


def misread_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that count as Not Compliant only because of case, spacing or a look-alike sign."""
    rows = spread(read_table(spark, data_dir, "sheet_rows"), "sheet_id", "row_idx")
    return find_misclassified_cells(Sheets.from_rows(rows))


def find_forward_fill_leaks(sheets: Sheets) -> DataFrame:
    """Return one row per cell forward-filled across a product boundary. `fill_within_product` prevents these."""
    fill_sources = {
        name: when(col(name).isNull(), col(f"{name}_above")) for name in PRODUCT_DETAILS
    }
    return (
        with_fill_sources(extract_product_line_cells(sheets), sheets.key)
        .withColumns(fill_sources)
        .unpivot(
            [*sheets.key, "row_idx", "product", "product_since"],
            list(fill_sources),
            "field",
            "source",
        )
        .filter(col("source.row_idx") < col("product_since"))
        .select(
            *sheets.key,
            "row_idx",
            "field",
            "product",
            col("source.value").alias("inherited_value"),
            col("source.row_idx").alias("source_row_idx"),
            null_to_empty("source.product").alias("source_product"),
        )
    )


def find_misclassified_cells(sheets: Sheets) -> DataFrame:
    """One row per Not Compliant cell that a looser reading would give another status."""
    free_text = certification_cells(sheets).filter(~col("cell_text").isin(*ALL_LABELS))
    non_compliant = with_column_evaluated_once(
        classify_cells(free_text), "fails", has_status(NOT_COMPLIANT)
    ).filter("fails")

    normalized_text = col("loose")
    quarter = regexp_extract(normalized_text, QUARTER_PATTERN, 0)
    label_matches = (
        when(normalized_text.isin(*labels), status)
        for status, labels in LOOSE_LABELS.items()
    )
    likely_status = coalesce(*label_matches, when(quarter != "", ON_ROADMAP))
    return (
        with_column_evaluated_once(
            non_compliant,
            "loose",
            ascii_upper("cell_text", without=WHITE_SPACE + ZERO_WIDTH_SPACE),
        )
        .withColumns({"likely_status": likely_status, "likely_quarter": quarter})
        .filter(col("likely_status").isNotNull())
        .select(
            *sheets.key,
            "row_idx",
            "col_idx",
            "cell_text",
            "likely_status",
            "likely_quarter",
        )
    )
