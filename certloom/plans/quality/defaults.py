"""Default values for missing fields: a market for every certification and a note for every status."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from certloom.functions.cells import get_default_note
from certloom.functions.text import blank_to_null, is_blank, strip, string_array
from certloom.model import MARKET_COLUMNS
from certloom.operators.mapping import with_market
from certloom.operators.snapshots import get_latest_records
from certloom.sources.tables import read_table, read_tables

# Fallback rules: an unmapped certification whose name contains the key is assigned that market.
NAME_RULES = {"CivGate": ("Westland", "Public Sector", "National Agencies")}


def region_rule_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market for each certification in the records and how it was resolved."""
    records, mappings = read_tables(
        spark, data_dir, "inventory_records", "cert_mappings"
    )
    counts = (
        records.filter(col("certification") != "")
        .groupBy("certification")
        .agg(count("*").alias("records"))
    )
    return resolve_markets(counts, mappings).select(
        "certification", "resolved_by", *MARKET_COLUMNS, "records"
    )


def default_status_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest records, replacing blank notes with the default note for their status."""
    filled = fill_notes(
        get_latest_records(read_table(spark, data_dir, "inventory_records"))
    )
    return filled.select(
        "inventory_id", "row_idx", "compliance_status", "notes", "defaulted"
    )


def resolve_markets(
    df: DataFrame,
    mappings: DataFrame,
    rules: Mapping[str, tuple[str, str, str]] = NAME_RULES,
) -> DataFrame:
    """Resolve each certification's market. Precedence is 'mapping', the first matching 'rule', then 'default'."""
    rule_market = lit(None).cast("array<string>")
    for substring, market in rules.items():
        matches_rule = ~col("is_mapped") & col("certification").contains(substring)
        rule_market = coalesce(rule_market, when(matches_rule, string_array(market)))
    resolved = {
        name: coalesce(rule_market[idx], name)
        for idx, name in enumerate(MARKET_COLUMNS)
    }
    resolved["resolved_by"] = (
        when(col("is_mapped"), "mapping")
        .when(rule_market.isNotNull(), "rule")
        .otherwise("default")
    )
    return (
        with_market(df, strip("certification"), mappings)
        .withColumns(resolved)
        .drop("is_mapped")
    )


def fill_notes(records: DataFrame) -> DataFrame:
    """Replace blank notes with the default note and flag those records as `defaulted`."""
    note = coalesce(
        blank_to_null("notes"), get_default_note("compliance_status", "roadmap_quarter")
    )
    return records.withColumn("defaulted", is_blank("notes")).withColumn("notes", note)
