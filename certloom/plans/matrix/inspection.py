"""Run individual conversion steps to debug how a sheet's records were produced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    greatest,
    lit,
    size,
    when,
)

from certloom.functions.cells import classify_cells
from certloom.functions.text import null_to_empty
from certloom.operators.fill import (
    FILL_DEFAULTS,
    forward_fill_merged_cells,
    get_product_rows,
)
from certloom.operators.headings import certification_cells, get_sheet_columns
from certloom.operators.mapping import with_market
from certloom.operators.sheets import (
    FIRST_CERTIFICATION,
    LINE_HEADINGS,
    TITLE_ROWS,
    Sheets,
)
from certloom.sources.tables import read_sheets, read_table, read_tables


def sheet_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sheet's column names and whether each column is a mapped certification."""
    return describe_headings(
        read_sheets(spark, data_dir), read_table(spark, data_dir, "cert_mappings")
    )


def merged_cell_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data row's product line after forward-filling merged cells."""
    filled = forward_fill_merged_cells(read_sheets(spark, data_dir).line_columns_only())
    return filled.select("sheet_id", "row_idx", *FILL_DEFAULTS)


def cell_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification and occurrence count of each distinct cell value."""
    return classify_distinct_cells(read_sheets(spark, data_dir))


def expansion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input rows, certification columns and output records per sheet, with the reason for any empty output."""
    return audit_expansion(*read_tables(spark, data_dir, "sheet_fetches", "sheet_rows"))


def describe_headings(sheets: Sheets, mappings: DataFrame) -> DataFrame:
    """Return one row per header cell. Certification columns are identified by position, not by name."""
    is_certification = col("col_idx") >= FIRST_CERTIFICATION
    columns = get_sheet_columns(sheets)
    return with_market(columns, "stripped_heading", mappings).select(
        *columns.columns,
        is_certification.alias("is_certification"),
        (is_certification & col("is_mapped")).alias("is_mapped"),
    )


def classify_distinct_cells(sheets: Sheets) -> DataFrame:
    """Count and classify cell values, aggregating first so each is classified once. Null is treated as ''."""
    grouped_cells = certification_cells(sheets).groupBy(
        null_to_empty("cell_text").alias("cell_text")
    )
    value_counts = grouped_cells.agg(count("*").alias("occurrences"))
    return classify_cells(value_counts).select(
        "cell_text", "compliance_status", "roadmap_quarter", "notes", "occurrences"
    )


def audit_expansion(fetches: DataFrame, rows: DataFrame) -> DataFrame:
    """Return one audit row per sheet in either table; `records` is product rows times certification columns."""
    sheets = Sheets.from_rows(rows).line_columns_only()
    row_counts = rows.groupBy("sheet_id").agg(
        count_if(col("row_idx") > TITLE_ROWS).alias("data_rows")
    )
    header_stats = sheets.headers.select(
        "sheet_id",
        size("header").alias("sheet_columns"),
        (array_position("header", LINE_HEADINGS["product"]) > 0).alias(
            "has_product_heading"
        ),
    )
    product_counts = (
        get_product_rows(sheets)
        .groupBy("sheet_id")
        .agg(count("*").alias("product_rows"))
    )

    certification_count = greatest(col("sheet_columns") - FIRST_CERTIFICATION, lit(0))
    verdict = (
        when(col("data_rows").isNull(), "no_rows")
        .when(col("sheet_columns").isNull(), "no_header")
        .when(~col("has_product_heading"), "no_product_heading")
        .when(certification_count == 0, "no_certifications")
        .when(col("product_rows").isNull(), "no_products")
        .otherwise("ok")
    )
    return (
        row_counts.join(header_stats, "sheet_id", "left")
        .join(product_counts, "sheet_id", "left")
        .join(fetches.select("sheet_id"), "sheet_id", "full")
        .withColumns({"certification_columns": certification_count, "verdict": verdict})
        .fillna(0, subset=["data_rows", "sheet_columns", "product_rows"])
        .withColumn("records", col("product_rows") * col("certification_columns"))
        .select(
            "sheet_id",
            "data_rows",
            "sheet_columns",
            "certification_columns",
            "product_rows",
            "records",
            "verdict",
        )
    )
