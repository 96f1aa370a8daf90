"""Certification gap analysis: market readiness of product lines and differences between infrastructures."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    col,
    collect_list,
    concat,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from certloom.functions.cells import has_status
from certloom.functions.text import string_array
from certloom.model import (
    COMPLIANT,
    FIELDS,
    ITEM_KEYS,
    MARKET_COLUMNS,
    NOT_APPLICABLE,
    NOT_COMPLIANT,
    ON_ROADMAP,
    PRODUCT_LINE_KEYS,
)
from certloom.operators.mapping import collect_mapping_entries
from certloom.operators.snapshots import deduplicate_by_key, get_latest_records
from certloom.sources.tables import read_table, read_tables

INFRASTRUCTURE_LISTS = {
    "compliant_on": COMPLIANT,
    "planned_on": ON_ROADMAP,
    "failing_on": NOT_COMPLIANT,
}
MARKETS_TYPE = "array<struct<region string, category string, subcategory string, needed array<string>>>"


def market_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readiness and missing certifications for each current product line and market."""
    records, mappings = read_tables(
        spark, data_dir, "inventory_records", "cert_mappings"
    )
    return assess_market_readiness(get_latest_records(records), mappings)


def infrastructure_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features that hold a certification on one infrastructure but lack it on another."""
    return find_infrastructure_gaps(
        get_latest_records(read_table(spark, data_dir, "inventory_records"))
    )


def assess_market_readiness(records: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return one row per product line and market.

    A product line is ready if it holds at least one required certification and is exempt from the rest.
    """
    entries = collect_mapping_entries(mappings)
    required_by_market = defaultdict(list)
    for entry in entries:
        required_by_market[tuple(entry[name] for name in MARKET_COLUMNS)].append(
            entry.certification
        )
    markets = [
        struct(*map(lit, market), string_array(required))
        for market, required in required_by_market.items()
    ]

    def collect_certifications(status: str) -> Column:
        is_mapped = col("certification").isin(
            [entry.certification for entry in entries]
        )
        return collect_list(when(is_mapped & has_status(status), col("certification")))

    group_keys = ["inventory_id", *PRODUCT_LINE_KEYS]
    valid_records = records.filter(col("product") != "").fillna("", subset=FIELDS)
    return (
        deduplicate_by_key(valid_records, ITEM_KEYS, ["compliance_status"])
        .groupBy(*group_keys)
        .agg(
            collect_certifications(COMPLIANT).alias("holds"),
            collect_certifications(NOT_APPLICABLE).alias("spared"),
        )
        .select("*", inline(array(*markets).cast(MARKETS_TYPE)))
        .select(
            *group_keys,
            *MARKET_COLUMNS,
            size("needed").alias("required"),
            size(array_intersect("needed", "holds")).alias("held"),
            size(array_intersect("needed", "spared")).alias("exempt"),
            array_except("needed", concat("holds", "spared")).alias("missing"),
        )
        .withColumn("ready", (size("missing") == 0) & (col("held") > 0))
    )


def find_infrastructure_gaps(records: DataFrame) -> DataFrame:
    """Return one row per feature and certification with a gap between infrastructures.

    A gap means compliant on one infrastructure but on the roadmap or not compliant on another.
    """
    valid_records = records.filter(
        (col("product") != "")
        & (col("infrastructure") != "")
        & (col("certification") != "")
    )
    agg_exprs = (
        sort_array(collect_list(when(has_status(status), col("infrastructure")))).alias(
            name
        )
        for name, status in INFRASTRUCTURE_LISTS.items()
    )
    return (
        deduplicate_by_key(
            valid_records.fillna("", subset=["feature"]),
            ITEM_KEYS,
            ["compliance_status"],
        )
        .groupBy("inventory_id", "product", "feature", "certification")
        .agg(*agg_exprs)
        .filter(
            (size("compliant_on") > 0) & (size("planned_on") + size("failing_on") > 0)
        )
    )
