"""Data quality checks on long-format records. They report or quarantine invalid records without repairing them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_set,
    count,
    count_distinct,
    min_by,
    size,
    sort_array,
    when,
)

from certloom.functions.quarters import is_quarter
from certloom.functions.text import is_blank, null_to_empty, strip
from certloom.model import (
    FIELDS,
    MARKET_COLUMNS,
    ON_ROADMAP,
    PRODUCT_LINE_KEYS,
    RECORD_KEYS,
    SNAPSHOT_KEYS,
    STATUSES,
)
from certloom.operators.mapping import with_market
from certloom.operators.tuning import run_concurrently
from certloom.sinks.folders import OutputFolder
from certloom.sources.tables import read_table, read_tables


def record_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split records into clean and quarantine tables, and return the quarantined records' validation errors."""
    records = read_table(spark, data_dir, "inventory_records", checked=True)
    validated = validate_records(
        records, read_table(spark, data_dir, "cert_mappings", checked=True)
    )
    is_valid = size("faults") == 0
    with OutputFolder(spark, output_dir).publish(replace=True) as load:
        _, quarantined = run_concurrently(
            spark,
            lambda: load.write("clean", validated.filter(is_valid).drop("faults")),
            lambda: load.write("quarantine", validated.filter(~is_valid)),
        )
    return quarantined.select(*RECORD_KEYS, "faults")


def mapping_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions and categories in the records that do not match the certification mapping."""
    return find_market_mismatches(
        *read_tables(spark, data_dir, "inventory_records", "cert_mappings")
    )


def conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that are duplicated within a snapshot, flagging those with conflicting values."""
    return find_duplicates(read_table(spark, data_dir, "inventory_records"))


def validate_records(records: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add a `faults` array listing each record's failed checks. It is empty for valid records."""
    status = null_to_empty("compliance_status")
    checks = {
        "missing_product": is_blank("product"),
        "missing_certification": is_blank("certification"),
        "unknown_certification": ~is_blank("certification") & ~col("is_mapped"),
        "bad_status": ~status.isin(*STATUSES),
        "bad_quarter": (status == ON_ROADMAP) & ~is_quarter("roadmap_quarter"),
        "stray_quarter": (status != ON_ROADMAP) & ~is_blank("roadmap_quarter"),
    }
    failed_checks = array_remove(
        array(*(when(failed, name).otherwise("") for name, failed in checks.items())),
        "",
    )
    enriched = with_market(records, "certification", mappings, prefix="expected_")
    return enriched.select(*records.columns, failed_checks.alias("faults"))


def find_market_mismatches(records: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return one row per mapped certification and mismatched market, with usage counts and last-seen time."""
    expected_cols = [f"expected_{name}" for name in MARKET_COLUMNS]
    usage = (
        records.fillna("", subset=MARKET_COLUMNS)
        .groupBy("certification", *MARKET_COLUMNS, "inventory_id")
        .agg(count("*").alias("records"), F.max("snapshot_ts").alias("last_seen"))
        .withColumn("certification", strip("certification"))
    )
    return (
        with_market(usage, "certification", mappings, prefix="expected_")
        .filter(col("is_mapped") & (array(*MARKET_COLUMNS) != array(*expected_cols)))
        .groupBy("certification", *MARKET_COLUMNS, *expected_cols)
        .agg(
            F.sum("records").alias("records"),
            count_distinct("inventory_id").alias("inventories"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def find_duplicates(records: DataFrame) -> DataFrame:
    """Return one row per duplicated item. Duplicates are `conflicting` if they differ in status or quarter."""
    statuses = sort_array(collect_set("compliance_status"))
    quarters_differ = F.min("roadmap_quarter") != F.max("roadmap_quarter")
    return (
        records.fillna("", subset=FIELDS)
        .groupBy(*SNAPSHOT_KEYS, *PRODUCT_LINE_KEYS, "certification")
        .agg(
            count("*").alias("copies"),
            F.min("row_idx").alias("kept_row_idx"),
            min_by("compliance_status", "row_idx").alias("kept_status"),
            statuses.alias("statuses"),
            ((size(statuses) > 1) | quarters_differ).alias("conflicting"),
        )
        .filter(col("copies") > 1)
    )
