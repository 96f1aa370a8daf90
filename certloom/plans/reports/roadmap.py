"""Roadmap reports: when items are due, and projected coverage assuming on-time delivery."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from certloom.functions.cells import count_status, has_status
from certloom.functions.numbers import percent
from certloom.functions.quarters import (
    parse_quarter_strict,
    parse_quarter,
    format_quarter,
)
from certloom.model import APPLICABLE_STATUSES, COMPLIANT, ON_ROADMAP, PRODUCT_LINE_KEYS
from certloom.operators.mapping import filter_mapped_records
from certloom.operators.snapshots import get_latest_records
from certloom.sinks.scratch import checkpoint
from certloom.sources.tables import read_table, read_tables

CURRENT_QUARTER = "Q4FY26"


def roadmap_items(
    spark: SparkSession, data_dir: str, *, present_quarter: str = CURRENT_QUARTER
) -> DataFrame:
    """Return the current roadmap items, classified as overdue, due, upcoming or undated."""
    return compute_roadmap_timing(
        get_latest_records(read_table(spark, data_dir, "inventory_records")),
        present_quarter,
    )


def roadmap_coverage_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each certification's coverage by quarter, assuming roadmap items are delivered on time."""
    records, mappings = read_tables(
        spark, data_dir, "inventory_records", "cert_mappings"
    )
    return project_coverage(get_latest_records(records), mappings)


def compute_roadmap_timing(
    records: DataFrame, present_quarter: str = CURRENT_QUARTER
) -> DataFrame:
    """Return the On Roadmap records with the number of quarters until each is due."""
    quarters_left = col("quarters_left")
    timing = (
        when(quarters_left < 0, "overdue")
        .when(quarters_left == 0, "due")
        .when(quarters_left > 0, "upcoming")
        .otherwise("undated")
    )
    return (
        records.filter(has_status(ON_ROADMAP))
        .select(
            "inventory_id",
            "row_idx",
            *PRODUCT_LINE_KEYS,
            "certification",
            "roadmap_quarter"
        )
        .withColumn(
            "quarters_left",
            parse_quarter("roadmap_quarter") - parse_quarter_strict(present_quarter),
        )
        .withColumn("timing", timing)
    )


def project_coverage(records: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return projected coverage per mapped certification and quarter, from the first planned quarter to the last."""
    planned_quarter = when(has_status(ON_ROADMAP), parse_quarter("roadmap_quarter"))
    counts = (
        filter_mapped_records(records, mappings)
        .filter(has_status(*APPLICABLE_STATUSES))
        .groupBy("certification", planned_quarter.alias("quarter"))
        .agg(count("*").alias("records"), count_status(COMPLIANT).alias("compliant"))
    )
    counts = checkpoint(counts)
    min_quarter, max_quarter = counts.agg(F.min("quarter"), F.max("quarter")).first()
    quarters = sequence(lit(min_quarter).cast("int"), lit(max_quarter).cast("int"))

    baseline = counts.groupBy("certification").agg(
        F.sum("records").alias("applicable"), F.sum("compliant").alias("held")
    )
    due_counts = counts.select("certification", "quarter", col("records").alias("due"))
    covered = col("held") + F.sum("due").over(
        Window.partitionBy("certification").orderBy("quarter")
    )
    return (
        mappings.select("certification", explode(quarters).alias("quarter"))
        .join(baseline, "certification", "left")
        .join(due_counts, ["certification", "quarter"], "left")
        .fillna(0)
        .withColumns({"roadmap_quarter": format_quarter("quarter"), "covered": covered})
        .select("certification", "roadmap_quarter", "due", "covered", "applicable")
        .withColumn("coverage_pct", percent("covered", "applicable"))
    )
