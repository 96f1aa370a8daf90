"""Reverse job: pivot long-format records into wide sheets and measure the resulting data loss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    count_if,
    format_string,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from certloom.functions.numbers import floor_div, sum_where
from certloom.functions.times import format_iso_timestamp
from certloom.model import SNAPSHOT_KEYS, STATUS_COLUMNS
from certloom.operators.mapping import sheet_certifications
from certloom.operators.pivot import (
    deduplicate_for_pivot,
    pivot_to_sheets,
    sheet_header,
)
from certloom.operators.sheets import TITLE_ROWS, Sheets
from certloom.operators.snapshots import join_snapshots, get_latest_records
from certloom.operators.tuning import run_concurrently
from certloom.operators.unpivot import sheets_to_records
from certloom.sinks.folders import OutputFolder
from certloom.sinks.scratch import materialize
from certloom.sinks.workbooks import write_workbooks
from certloom.sources.tables import read_tables
from certloom.sources.workbooks import INVENTORY_TAB, MAX_ROWS

SHEET_TITLE = "Product certification matrix"
FIRST_PRODUCT_ROW = TITLE_ROWS + 1


def records_to_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot each snapshot into a wide sheet. The output folder can be used as input to the main job."""
    records, mappings = read_tables(
        spark, data_dir, "inventory_records", "cert_mappings"
    )
    sheet_rows = write_sheets(
        snapshots_to_sheets(records, mappings),
        mappings,
        OutputFolder(spark, output_dir),
    )
    return sheet_rows.filter(col("row_idx") >= TITLE_ROWS).drop("sheet_id")


def records_to_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each team's latest inventory as an editable xlsx workbook and return the file manifest."""
    records, mappings = read_tables(
        spark, data_dir, "inventory_records", "cert_mappings"
    )
    sheets = snapshots_to_sheets(get_latest_records(records), mappings)
    return publish_workbooks(sheets, mappings, OutputFolder(spark, output_dir))


def matrix_round_trip_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records lost or changed per snapshot in a pivot/unpivot round trip."""
    return measure_round_trip_losses(
        *read_tables(spark, data_dir, "inventory_records", "cert_mappings")
    )


def snapshots_to_sheets(records: DataFrame, mappings: DataFrame) -> DataFrame:
    """Pivot each snapshot into a header and one row per product, with a column per mapped certification."""
    certifications = sheet_certifications(mappings)
    return pivot_to_sheets(
        deduplicate_for_pivot(records, SNAPSHOT_KEYS, certifications),
        SNAPSHOT_KEYS,
        certifications,
    )


def write_sheets(
    sheets: DataFrame, mappings: DataFrame, output: OutputFolder
) -> DataFrame:
    """Prepend three title rows to each sheet and publish the main job's three input tables.

    Each inventory maps to a workbook and each snapshot to a fetch of it. Returns the written `sheet_rows`.
    """
    fetches = (
        sheets.select(*SNAPSHOT_KEYS)
        .distinct()
        .select(
            monotonically_increasing_id().alias("sheet_id"),
            col("inventory_id").alias("workbook_id"),
            format_string("inventory-%d.xlsx", "inventory_id").alias("file_name"),
            col("snapshot_ts").alias("fetched_at"),
        )
    )
    with output.publish(replace=True) as load:
        stored_fetches, _ = run_concurrently(
            output.spark,
            lambda: load.write("sheet_fetches", fetches),
            lambda: load.write("cert_mappings", mappings),
        )
        sheet_ids = stored_fetches.select("sheet_id", "workbook_id", "fetched_at").toDF(
            "sheet_id", *SNAPSHOT_KEYS
        )
        title_rows = sheet_ids.select(
            "*", posexplode(_titles()).alias("row_idx", "cells")
        )
        return load.write(
            "sheet_rows",
            join_snapshots(sheets, sheet_ids)
            .select(*title_rows.columns)
            .union(title_rows),
        )


def publish_workbooks(
    sheets: DataFrame, mappings: DataFrame, output: OutputFolder
) -> DataFrame:
    """Publish one sheet per inventory to `workbooks` and return the `files` manifest with product counts.

    A sheet that exceeds the xlsx row limit is split across workbooks, each with its own titles and header.
    """
    products_per_part = MAX_ROWS - FIRST_PRODUCT_ROW
    offset = col("row_idx") - FIRST_PRODUCT_ROW
    rows = sheets.withColumn(
        "part", floor_div(greatest(offset, lit(0)), products_per_part) + 1
    )
    rows = rows.withColumn(
        "path", format_string("inventory-%d-part-%d.xlsx", "inventory_id", "part")
    )
    manifest = rows.groupBy(*SNAPSHOT_KEYS, "part", "path").agg(
        count_if(offset >= 0).alias("products")
    )
    product_rows = rows.filter(offset >= 0).select(
        "path", offset % products_per_part + FIRST_PRODUCT_ROW, "cells"
    )

    preamble = array_append(_titles(), sheet_header(sheet_certifications(mappings)))
    with output.publish(replace=True) as load:
        files = load.write("files", manifest)
        preamble_rows = files.select(
            "path", posexplode(preamble).alias("row_idx", "cells")
        )
        write_workbooks(
            preamble_rows.union(product_rows), load.path("workbooks"), INVENTORY_TAB
        )
    return files


def measure_round_trip_losses(records: DataFrame, mappings: DataFrame) -> DataFrame:
    """Pivot snapshots into sheets, unpivot them again, and reconcile the result with the source records.

    Lost records are counted as `no_product`, `unmapped` or `shadowed` (an earlier record has the same
    product and certification). The rest are `unchanged` or `changed`. `added` counts the records
    generated for cells that had no source record.
    """
    certifications = sheet_certifications(mappings)
    deduplicated = materialize(
        deduplicate_for_pivot(records, SNAPSHOT_KEYS, certifications), "firsts"
    )
    sheets = materialize(
        pivot_to_sheets(deduplicated, SNAPSHOT_KEYS, certifications), "sheets"
    )

    join_keys = [*SNAPSHOT_KEYS, "product", "certification"]
    status = struct(*STATUS_COLUMNS)
    original = deduplicated.select(*join_keys, "copies", status.alias("sent"))
    round_tripped = sheets_to_records(Sheets.from_rows(sheets), mappings).select(
        *join_keys, status.alias("returned")
    )
    has_product = col("product") != ""
    is_matched = col("sent").isNotNull() & col("returned").isNotNull()
    return (
        original.join(round_tripped, join_keys, "full")
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.sum("copies").alias("records"),
            sum_where(~has_product, "copies").alias("no_product"),
            sum_where(has_product & col("certification").isNull(), "copies").alias(
                "unmapped"
            ),
            sum_where(is_matched, col("copies") - 1).alias("shadowed"),
            count_if(col("sent") == col("returned")).alias("unchanged"),
            count_if(col("sent") != col("returned")).alias("changed"),
            count_if(col("sent").isNull()).alias("added"),
        )
    )


def _titles() -> Column:
    """Build the cells of a snapshot's three title rows."""
    return array(
        array(lit(SHEET_TITLE)),
        array(format_string("Inventory %d", "inventory_id")),
        array(concat(lit("Generated: "), format_iso_timestamp("snapshot_ts"))),
    )
