"""Unpivot wide sheets into long records: one per product line and certification.

Records outnumber lines by about 30 to 1, so all shuffles and sorts run on lines, the mapping is
looked up once per heading, and unpivoting comes last.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    elt,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from certloom.functions.cells import classify_cells
from certloom.functions.csv_text import format_csv_field, format_csv_line
from certloom.functions.numbers import floor_div
from certloom.functions.text import null_to_empty, string_array
from certloom.model import FIELDS, MARKET_COLUMNS, STATUS_COLUMNS
from certloom.operators.blocks import (
    BLOCK_COLUMN,
    get_block_rows,
    store_numbered,
    with_block,
)
from certloom.operators.envelopes import BATCH_SIZE
from certloom.operators.fill import get_product_rows
from certloom.operators.headings import get_certification_columns
from certloom.operators.joins import join_by_block
from certloom.operators.mapping import with_market
from certloom.operators.sheets import LINE_HEADINGS, Sheets
from certloom.operators.tuning import run_concurrently
from certloom.sinks.scratch import checkpoint


def sheets_to_records(sheets: Sheets, mappings: DataFrame) -> DataFrame:
    """Forward-fill, unpivot, classify and map sheets. Returns the sheet key, row_idx, col_idx and record fields."""
    return unpivot_lines(product_lines(sheets, mappings)).select(
        *sheets.key, "row_idx", "col_idx", *FIELDS
    )


def sheet_layouts(sheets: Sheets, mappings: DataFrame) -> DataFrame:
    """Return one row per sheet with certifications, listing its `columns` in order with their names and markets."""
    use_stripped = col("is_mapped") | lit(sheets.options.strip_unknown)
    entry = struct(
        "col_idx",
        when(use_stripped, col("stripped_heading"))
        .otherwise(col("heading"))
        .alias("certification"),
        *MARKET_COLUMNS,
        array_position(string_array(LINE_HEADINGS.values()), col("heading"))
        .cast("int")
        .alias("line_field"),
    )
    columns = with_market(
        get_certification_columns(sheets), "stripped_heading", mappings
    )
    return columns.groupBy(*sheets.key).agg(
        sort_array(collect_list(entry)).alias("columns")
    )


def product_lines(
    sheets: Sheets, mappings: DataFrame, facts: DataFrame | None = None
) -> DataFrame:
    """Return the forward-filled rows that have a product, joined to their sheet's layout and optional `facts` row."""
    layouts = sheet_layouts(sheets, mappings)
    return lines_with_layouts(
        sheets, layouts if facts is None else layouts.join(facts, sheets.key)
    )


def lines_with_layouts(sheets: Sheets, layouts: DataFrame) -> DataFrame:
    """Return `product_lines` for the sheets in the given `sheet_layouts` output."""
    return join_by_block(
        get_product_rows(sheets),
        layouts,
        sheets.key,
        blocks_of=with_block(sheets.data),
        wide=True,
    )


def materialize_lines(sheets: Sheets, layouts: DataFrame) -> DataFrame:
    """Like `lines_with_layouts`, but materialize the filled lines for reuse and add a `records_before` offset.

    Each block holds a multiple of 100 lines, so it contains whole batches regardless of sheet width.
    The events of a batch are therefore already co-located and never need a shuffle.
    """
    spark = layouts.sparkSession
    lines_per_block = max(get_block_rows(spark) // BATCH_SIZE, 1) * BATCH_SIZE
    numbered_lines, layouts = run_concurrently(
        spark,
        partial(
            store_numbered, get_product_rows(sheets), sheets.key, ["row_idx"], "line_no"
        ),
        partial(
            checkpoint,
            layouts.withColumn("csv_columns", transform("columns", _as_csv_column)),
        ),
    )
    line_offset = col("line_no") - 1
    numbered_lines = numbered_lines.withColumn(
        BLOCK_COLUMN, floor_div(line_offset, lines_per_block)
    )
    lines = join_by_block(numbered_lines, layouts, sheets.key, wide=True)
    return lines.withColumn("records_before", line_offset * size("columns")).drop(
        "line_no"
    )


def unpivot_lines(lines: DataFrame) -> DataFrame:
    """Unpivot `product_lines` output into records, preserving its other columns, partitioning and order."""
    passthrough_cols = [
        name
        for name in lines.columns
        if name not in ("cells", "columns", "csv_columns", *FIELDS)
    ]
    return _classified_cells(lines, "columns").select(
        *passthrough_cols, "col_idx", *FIELDS
    )


def unpivot_to_csv(lines: DataFrame) -> DataFrame:
    """Unpivot `materialize_lines` output with a `path` column into (`path`, CSV `text`) per record, preserving order.

    Only the notes are quoted per record. Line fields are quoted once per line and column fields once per
    sheet; statuses and quarters never need quoting.
    """
    cells = _classified_cells(
        lines.withColumn("line_csv", format_csv_line(LINE_HEADINGS)), "csv_columns"
    )
    notes_with_newline = concat(format_csv_field(col("notes")), lit("\n"))
    return cells.select(
        "path",
        concat_ws(
            ",", "line_csv", "column_csv", *STATUS_COLUMNS, notes_with_newline
        ).alias("text"),
    )


def certification_texts() -> Column:
    """Return the cell text for each entry in a `product_lines` row's `columns`, with '' for blank cells."""
    return transform(
        "columns",
        lambda entry: null_to_empty(_cell_text(entry["col_idx"], entry["line_field"])),
    )


def _classified_cells(lines: DataFrame, layout_col: str) -> DataFrame:
    cell = _cell_text(col("col_idx"), col("line_field"))
    return classify_cells(
        lines.select("*", inline(layout_col)).withColumn("cell_text", cell)
    )


def _as_csv_column(entry: Column) -> Column:
    column_csv = format_csv_line(
        entry[name] for name in (*MARKET_COLUMNS, "certification")
    )
    return struct(
        *(entry[name].alias(name) for name in ("col_idx", "line_field")),
        column_csv.alias("column_csv"),
    )


def _cell_text(col_idx: Column, line_field: Column) -> Column:
    """Return a cell's text, using the filled value for a product-line column located among the certifications."""
    filled_value = elt(line_field, *map(col, LINE_HEADINGS))
    return when(line_field > 0, filled_value).otherwise(get("cells", col_idx))
