"""Dataset profiling: counts, distinct values and distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    xxhash64,
)

from certloom.functions.text import string_array
from certloom.functions.times import utc_date
from certloom.model import FIELDS, PRODUCT_LINE_KEYS, SNAPSHOT_KEYS
from certloom.operators.blocks import with_row_number, with_balanced_blocks
from certloom.operators.profile import (
    PROFILED_FIELDS,
    count_values,
    sample_distinct_values,
    summarize_counts,
)
from certloom.operators.snapshots import get_latest_records
from certloom.sinks.folders import OutputFolder
from certloom.sinks.scratch import checkpoint
from certloom.sources.tables import read_table

SAMPLE_SIZES = {"product": 5, "certification": 10}
PANEL_FIELDS = ("compliance_status", "region", "infrastructure", "certification")

# Maps each approximate distinct count to its key columns.
SKETCH_COLUMNS = {
    "products": ("product",),
    "product_lines": PRODUCT_LINE_KEYS,
    "line_certifications": (*PRODUCT_LINE_KEYS, "certification"),
}
# 2^14 registers: about 8 kB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each inventory's latest snapshot, including its first products and certifications as samples."""
    return summarize_datasets(
        get_latest_records(read_table(spark, data_dir, "inventory_records"))
    )


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest records across all inventories by status, region, infrastructure and certification."""
    return compute_value_distributions(
        get_latest_records(read_table(spark, data_dir, "inventory_records"))
    )


def approx_distinct_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct products, product lines and items per month and overall."""
    with OutputFolder(spark, output_dir).publish(replace=True) as load:
        sketches = load.write(
            "monthly_sketches",
            sketch_months(read_table(spark, data_dir, "inventory_records")),
        )
    return estimate_distinct(sketches)


def summarize_datasets(records: DataFrame) -> DataFrame:
    """Return one summary row per snapshot. Empty strings count as values; nulls do not."""
    counts = checkpoint(
        count_values(records, SNAPSHOT_KEYS, (*PROFILED_FIELDS, "infrastructure"))
    )
    sample_cols = {
        f"sample_{field}s": coalesce(f"sample_{field}s", string_array([]))
        for field in SAMPLE_SIZES
    }
    return (
        summarize_counts(
            counts, SNAPSHOT_KEYS, unique=("product", "certification", "infrastructure")
        )
        .join(
            sample_distinct_values(counts, SNAPSHOT_KEYS, SAMPLE_SIZES),
            list(SNAPSHOT_KEYS),
            "left",
        )
        .withColumns(sample_cols)
    )


def compute_value_distributions(records: DataFrame) -> DataFrame:
    """Return one row per field and value, with its share of the field total and its frequency rank."""
    counts = (
        records.unpivot("inventory_id", list(PANEL_FIELDS), "field", "label")
        .filter(col("label").isNotNull())
        .groupBy("field", "label")
        .agg(
            count("*").alias("records"),
            count_distinct("inventory_id").alias("inventories"),
        )
    )
    frequency_order = [desc("records"), asc("label")]
    blocked_counts = with_balanced_blocks(counts, ["field"], frequency_order)
    field_totals = broadcast(
        blocked_counts.groupBy("field").agg(F.sum("records").alias("total"))
    )
    ranked = with_row_number(
        blocked_counts.join(field_totals, "field"), ["field"], frequency_order, "place"
    )
    share = (col("records") / col("total")).alias("share")
    return ranked.select(
        "field", "label", "records", "inventories", share, col("place").cast("int")
    )


def sketch_months(records: DataFrame) -> DataFrame:
    """Return the record count and a HyperLogLog sketch for each entry in SKETCH_COLUMNS, per UTC month."""
    sketches = (
        hll_sketch_agg(xxhash64(*keys), SKETCH_PRECISION).alias(name)
        for name, keys in SKETCH_COLUMNS.items()
    )
    return (
        records.fillna("", subset=FIELDS)
        .groupBy(trunc(utc_date("snapshot_ts"), "month").alias("period"))
        .agg(count("*").alias("records"), *sketches)
        .withColumn("period", date_format("period", "yyyy-MM"))
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, plus an 'all' row from the union of the monthly sketches."""
    merged_sketches = (hll_union_agg(name).alias(name) for name in SKETCH_COLUMNS)
    total_records = coalesce(F.sum("records"), lit(0)).alias("records")
    overall = sketches.agg(lit("all").alias("period"), total_records, *merged_sketches)
    return sketches.unionByName(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in SKETCH_COLUMNS}
    )
