"""Header drift detection, fuzzy matching of unknown headings, and upserts into the certification mapping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    levenshtein,
    lit,
    lower,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from certloom.functions.text import strip
from certloom.model import DEFAULT_MARKET, MARKET_COLUMNS
from certloom.operators.headings import header_certifications
from certloom.operators.joins import broadcast_if_small
from certloom.operators.periods import split_by_time
from certloom.operators.sheets import Sheets
from certloom.operators.versions import (
    SHEET_VERSIONS,
    changes_between_versions,
    workbook_versions,
)
from certloom.sinks.folders import OutputFolder
from certloom.sources.tables import read_sheets, read_table, read_tables

MAX_EDIT_DISTANCE = 2
MAPPING_SCHEMA = (
    "certification string, region string, category string, subcategory string, needs_review boolean, "
    "sheets bigint, first_seen timestamp, last_seen timestamp"
)


def heading_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added or removed between consecutive versions of a workbook."""
    return find_header_drift(
        read_table(spark, data_dir, "sheet_fetches"),
        read_sheets(spark, data_dir).with_headers_read(),
    )


def heading_match_suggestions(
    spark: SparkSession, data_dir: str, *, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Suggest a known name for each unknown certification heading, if one is within `max_edits` edits."""
    return suggest_matches(
        read_sheets(spark, data_dir),
        read_table(spark, data_dir, "cert_mappings"),
        max_edits,
    )


def mapping_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, loads: int = 2
) -> DataFrame:
    """Upsert all fetched headings into the stored mapping, one load per time period, and return the mapping."""
    fetches, mappings = read_tables(spark, data_dir, "sheet_fetches", "cert_mappings")
    sheets = read_sheets(spark, data_dir).with_headers_read()
    store = OutputFolder(spark, output_dir)
    for batch in split_by_time(fetches, "fetched_at", loads):
        upsert_observed_headings(batch, sheets, mappings, store)
    return stored_mapping(store)


def find_header_drift(fetches: DataFrame, sheets: Sheets) -> DataFrame:
    """Diff the sets of stripped headings between workbook versions, skipping fetches without a header."""
    versions = workbook_versions(fetches.join(sheets.headers, "sheet_id", "left_semi"))
    headings = (
        sheets.headers.join(versions, "sheet_id")
        .select(
            *versions.columns,
            posexplode(transform("header", strip)).alias("col_idx", "heading")
        )
        .filter(col("heading") != "")
    )
    changes = changes_between_versions(
        headings,
        item=["workbook_id", "heading"],
        versions=SHEET_VERSIONS,
        order=["col_idx"],
        compared=[],
    )
    col_idx = coalesce("new.col_idx", "old.col_idx").alias("col_idx")
    return changes.select(
        "workbook_id", "sheet_id", "previous_sheet_id", "heading", "change", col_idx
    )


def suggest_matches(
    sheets: Sheets, mappings: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Match each unknown heading to the closest certification by case-insensitive Levenshtein distance.

    Ties are broken by `sort_order` (sheet column order). Names within `max_edits` edits cannot differ
    in length by more than that, so length is used as the join key to limit comparisons.
    """
    unknown_headings = (
        sheets.headers.select(explode(header_certifications("header")).alias("heading"))
        .groupBy("heading")
        .agg(count("*").alias("sheets"))
        .join(
            mappings.select(col("certification").alias("heading")),
            "heading",
            "left_anti",
        )
    )
    length = F.length(lower("certification"))
    mappings_by_length = mappings.withColumn(
        "length", explode(sequence(length - max_edits, length + max_edits))
    )
    distance = levenshtein(lower("heading"), lower("certification"))
    candidate = struct("distance", "sort_order", "certification", "region")
    return (
        unknown_headings.join(
            broadcast_if_small(mappings_by_length),
            F.length(lower("heading")) == col("length"),
            "left",
        )
        .withColumn("distance", distance)
        .groupBy("heading", "sheets")
        .agg(F.min(when(col("distance") <= max_edits, candidate)).alias("best"))
        .select(
            "heading", "sheets", "best.certification", "best.distance", "best.region"
        )
        .toDF("heading", "sheets", "suggestion", "distance", "suggested_region")
    )


def upsert_observed_headings(
    fetches: DataFrame, sheets: Sheets, mappings: DataFrame, store: OutputFolder
) -> None:
    """Upsert certification headings and their counts into the stored mapping, skipping already merged fetches.

    The stored mapping is seeded from the curated mapping, whose markets are never overwritten. Any
    other heading gets the default market and is flagged as `needs_review`.
    """
    with store.publish() as load:
        new_fetches = fetches.join(
            store.read("merged_sheets", "sheet_id bigint"), "sheet_id", "left_anti"
        )
        new_fetches = load.write(
            "merged_sheets", new_fetches.select("sheet_id", "fetched_at")
        )
        occurrences = sheets.headers.join(new_fetches, "sheet_id").select(
            explode(header_certifications("header")).alias("certification"),
            lit(1).alias("sheets"),
            col("fetched_at").alias("first_seen"),
            col("fetched_at").alias("last_seen"),
        )
        heading_stats = (
            occurrences.unionByName(stored_mapping(store).select(*occurrences.columns))
            .groupBy("certification")
            .agg(F.sum("sheets"), F.min("first_seen"), F.max("last_seen"))
            .toDF(*occurrences.columns)
        )
        merged = (
            mappings.join(heading_stats, "certification", "full")
            .withColumn("needs_review", col("sort_order").isNull())
            .fillna({**DEFAULT_MARKET, "sheets": 0})
            .select(
                "certification",
                *MARKET_COLUMNS,
                "needs_review",
                "sheets",
                "first_seen",
                "last_seen"
            )
        )
        load.write("mapping", merged)


def stored_mapping(store: OutputFolder) -> DataFrame:
    """Read the mapping as of the latest upsert."""
    return store.read("mapping", MAPPING_SCHEMA, key=["certification"])
