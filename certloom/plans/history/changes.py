"""Detect changes between consecutive versions of a dataset, so only the changes need to be sent or reviewed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lag,
    lit,
    map_from_arrays,
    map_zip_with,
    struct,
    when,
    xxhash64,
)

from certloom.functions.cells import classify_cells
from certloom.functions.text import index_of
from certloom.model import (
    FIELDS,
    ITEM_KEYS,
    PRODUCT_LINE_KEYS,
    SNAPSHOT_KEYS,
    STATUS_COLUMNS,
)
from certloom.operators.fill import filter_sheets_with_records
from certloom.operators.sheets import Sheets
from certloom.operators.snapshots import ITEM_STATE, join_snapshots, snapshot_calendar
from certloom.operators.tuning import with_column_evaluated_once
from certloom.operators.unpivot import (
    certification_texts,
    lines_with_layouts,
    sheet_layouts,
)
from certloom.operators.versions import (
    SHEET_VERSIONS,
    changes_between_versions,
    filter_changes,
    status_change_columns,
    workbook_versions,
)
from certloom.sources.tables import read_sheets, read_table, read_tables


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed: items added, removed or changed between consecutive snapshots."""
    return diff_snapshots(read_table(spark, data_dir, "inventory_records"))


def matrix_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status changes between consecutive versions of each workbook, computed from the raw sheets."""
    fetches, mappings = read_tables(spark, data_dir, "sheet_fetches", "cert_mappings")
    return diff_sheets(
        fetches, read_sheets(spark, data_dir).with_headers_read(), mappings
    )


def unchanged_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots that match the previous snapshot, and report when their content last changed."""
    return find_unchanged_snapshots(read_table(spark, data_dir, "inventory_records"))


def diff_snapshots(records: DataFrame) -> DataFrame:
    """Diff items in consecutive snapshots on status, quarter and notes. Null strings are treated as ''."""
    changes = changes_between_versions(
        join_snapshots(
            records, snapshot_calendar(records, "previous_ts", "next_ts")
        ).fillna("", subset=FIELDS),
        item=ITEM_KEYS,
        versions=("previous_ts", "snapshot_ts", "next_ts"),
        order=["row_idx"],
        compared=ITEM_STATE,
    )
    notes_changed = coalesce(col("old.notes") != col("new.notes"), lit(False)).alias(
        "notes_changed"
    )
    key_columns = [*SNAPSHOT_KEYS, "previous_ts", *PRODUCT_LINE_KEYS, "certification"]
    return changes.select(
        *key_columns, "change", *status_change_columns(), notes_changed
    )


def diff_sheets(fetches: DataFrame, sheets: Sheets, mappings: DataFrame) -> DataFrame:
    """Diff consecutive fetches that yield records, ignoring note edits and synonyms such as Yes for a check mark.

    Versions are matched line by line to avoid shuffling unpivoted records. Only changed lines are
    unpivoted, and only changed cells are classified.
    """
    versions = workbook_versions(
        fetches.join(filter_sheets_with_records(sheets), "sheet_id", "left_semi")
    )
    comparable_versions = versions.dropna(
        "all", subset=["previous_sheet_id", "next_sheet_id"]
    )
    layouts = _deduplicate_columns(sheet_layouts(sheets, mappings)).join(
        comparable_versions, "sheet_id"
    )
    changed_lines = changes_between_versions(
        lines_with_layouts(sheets, layouts).withColumn("texts", certification_texts()),
        item=["workbook_id", *PRODUCT_LINE_KEYS],
        versions=SHEET_VERSIONS,
        order=["row_idx"],
        compared=["certifications", "texts"],
    )
    changes = filter_changes(_diff_cells(changed_lines), STATUS_COLUMNS)
    return changes.select(
        "workbook_id",
        "sheet_id",
        *PRODUCT_LINE_KEYS,
        "certification",
        "change",
        *status_change_columns(),
    )


def find_unchanged_snapshots(records: DataFrame) -> DataFrame:
    """Compare consecutive snapshots as multisets: record order is ignored, but duplicate counts matter.

    Each snapshot's fingerprint is its record count and two sums of 64-bit record hashes. The sums are
    order-independent and support partial aggregation, so individual records are never shuffled.
    """
    hash_sums = (
        F.sum(xxhash64(lit(seed), *FIELDS).cast("decimal(28,0)")) for seed in (1, 2)
    )
    inventory_window = Window.partitionBy("inventory_id").orderBy("snapshot_ts")
    comparison_columns = {
        "previous_ts": lag("snapshot_ts").over(inventory_window),
        "previous_records": lag("records").over(inventory_window),
        "unchanged": lag("fingerprint")
        .over(inventory_window)
        .eqNullSafe(col("fingerprint")),
    }
    return (
        records.fillna("", subset=FIELDS)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            count("*").alias("records"),
            struct(count("*"), *hash_sums).alias("fingerprint"),
        )
        .withColumns(comparison_columns)
        .withColumn(
            "content_since",
            F.max(when(~col("unchanged"), col("snapshot_ts"))).over(inventory_window),
        )
        .drop("fingerprint")
    )


def _deduplicate_columns(layouts: DataFrame) -> DataFrame:
    """Keep the leftmost column for each certification, and list the distinct names in `certifications`."""
    names = col("columns.certification")
    unique_columns = F.filter(
        "columns", lambda entry, index: index_of(names, entry["certification"]) == index
    )
    return layouts.withColumns(
        {"columns": unique_columns, "certifications": array_distinct(names)}
    )


def _diff_cells(lines: DataFrame) -> DataFrame:
    """Explode line diffs into one row per changed cell, with its `old` and `new` text parsed as statuses."""
    sides = ("old", "new")
    empty_map = create_map().cast("map<string,string>")
    text_maps = (
        coalesce(map_from_arrays(f"{side}.certifications", f"{side}.texts"), empty_map)
        for side in sides
    )
    text_pairs = map_zip_with(
        *text_maps, lambda _, old, new: struct(old.alias("old"), new.alias("new"))
    )
    cells = (
        lines.select("*", explode(text_pairs).alias("certification", "text"))
        .filter(~col("text.old").eqNullSafe(col("text.new")))
        .drop(*sides)
    )
    for side in sides:
        status_struct = when(col(f"text.{side}").isNotNull(), struct(*STATUS_COLUMNS))
        cells = with_column_evaluated_once(
            classify_cells(cells, f"text.{side}"), side, status_struct
        )
    return cells
