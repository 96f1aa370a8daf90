"""Compliance coverage of applicable certifications by product, region and date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    grouping_id,
    lag,
    lead,
    lit,
    sequence,
    try_divide,
)

from certloom.functions.cells import count_status
from certloom.functions.numbers import percent
from certloom.functions.text import blank_to_null
from certloom.functions.times import utc_date
from certloom.model import (
    APPLICABLE_STATUSES,
    COMPLIANT,
    MARKET_COLUMNS,
    ON_ROADMAP,
    SNAPSHOT_KEYS,
    STATUSES,
)
from certloom.operators.blocks import BLOCK_COLUMN, with_running_total
from certloom.operators.joins import join_facts
from certloom.operators.snapshots import get_latest_records
from certloom.sinks.scratch import checkpoint
from certloom.sources.tables import read_table

COUNT_NAMES = {status: status.lower().replace(" ", "_") for status in STATUSES}
LEVELS = (*MARKET_COLUMNS, "certification")
SUBTOTAL = "(all)"
SCORE_BLOCKS = 100


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank each inventory's products by the share of applicable certifications they hold."""
    return score_products(
        get_latest_records(read_table(spark, data_dir, "inventory_records"))
    )


def regional_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current compliance by region, category, subcategory and certification, with all subtotals."""
    return roll_up_coverage(
        get_latest_records(read_table(spark, data_dir, "inventory_records"))
    )


def daily_compliance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall daily compliance, using each inventory's latest snapshot as of each date."""
    return compute_daily_trend(read_table(spark, data_dir, "inventory_records"))


def score_products(records: DataFrame) -> DataFrame:
    """Return one ranked row per inventory and product. Ties share a rank; a null score gets a null rank."""
    counts = (
        records.filter(col("product") != "")
        .groupBy("inventory_id", "product")
        .agg(
            *(count_status(status).alias(name) for status, name in COUNT_NAMES.items()),
            (count("*") - count_status(*STATUSES)).alias("unreadable"),
            count_status(*APPLICABLE_STATUSES).alias("applicable"),
        )
    )
    # Use 25 decimal places so that rounding cannot make different ratios tie.
    score = try_divide(col("compliant").cast("decimal(38,25)"), "applicable")
    scored = checkpoint(counts.withColumn("score", score))

    ties = (
        scored.filter(col("score").isNotNull())
        .groupBy("inventory_id", "score")
        .agg(count("*").alias("tied"))
    )
    ties = ties.withColumn(
        BLOCK_COLUMN, -(col("score").cast("double") * SCORE_BLOCKS).cast("int")
    )
    cumulative_counts = with_running_total(
        ties, ["inventory_id"], [desc("score")], "tied", "at_least_as_good"
    )
    return join_facts(
        scored,
        cumulative_counts.drop(BLOCK_COLUMN),
        ["inventory_id", "score"],
        "left",
        salt_by=["product"],
    ).select(
        "inventory_id",
        "product",
        *COUNT_NAMES.values(),
        "unreadable",
        percent("compliant", "applicable").alias("compliance_pct"),
        (col("at_least_as_good") - col("tied") + 1).cast("int").alias("place"),
    )


def roll_up_coverage(records: DataFrame) -> DataFrame:
    """Return one row per combination of the first `depth` levels, using the regions stored on the records."""
    count_exprs = {
        "records": count("*"),
        "applicable": count_status(*APPLICABLE_STATUSES),
        "compliant": count_status(COMPLIANT),
        "on_roadmap": count_status(ON_ROADMAP),
    }
    product_counts = (
        records.fillna("", subset=LEVELS)
        .groupBy(*LEVELS, blank_to_null("product").alias("product"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    total_exprs = [
        *(F.sum(name).alias(name) for name in count_exprs),
        count_distinct("product").alias("products"),
    ]
    grouping_sets = [LEVELS[:depth] for depth in range(1, len(LEVELS) + 1)]
    depth = (len(LEVELS) - bit_count(grouping_id())).alias("depth")
    # Compute the grand total separately because a rollup would omit it for empty input.
    return (
        product_counts.groupingSets(grouping_sets, *LEVELS)
        .agg(depth, *total_exprs)
        .unionByName(product_counts.agg(*total_exprs), allowMissingColumns=True)
        .fillna(SUBTOTAL)
        .fillna(0)
        .select(
            "depth",
            *LEVELS,
            *count_exprs,
            "products",
            percent("compliant", "applicable").alias("compliance_pct"),
        )
    )


def compute_daily_trend(records: DataFrame) -> DataFrame:
    """Return one row of compliance totals per date, from the first snapshot to the last.

    Totals are running sums of the deltas between consecutive snapshots, which avoids generating a row
    per inventory and day. The final, unpartitioned window processes only one row per date.
    """
    count_exprs = {
        "inventories": lit(1),
        "records": count("*"),
        **{COUNT_NAMES[status]: count_status(status) for status in APPLICABLE_STATUSES},
    }
    snapshot_window = Window.partitionBy("inventory_id").orderBy("snapshot_ts")
    daily_deltas = (
        records.groupBy(*SNAPSHOT_KEYS)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .withColumns(
            {
                name: col(name) - lag(name, default=0).over(snapshot_window)
                for name in count_exprs
            }
        )
        .groupBy(utc_date("snapshot_ts").alias("date"))
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    date_window = Window.orderBy("date")
    valid_until = coalesce(date_sub(lead("date").over(date_window), 1), "date")
    applicable = sum(col(COUNT_NAMES[status]) for status in APPLICABLE_STATUSES)
    return (
        daily_deltas.withColumns(
            {
                "until": valid_until,
                **{name: F.sum(name).over(date_window) for name in count_exprs},
            }
        )
        .select(explode(sequence("date", "until")).alias("report_date"), *count_exprs)
        .withColumn("compliance_pct", percent("compliant", applicable))
    )
