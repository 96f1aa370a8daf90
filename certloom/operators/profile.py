"""Data profiling: totals, distinct counts and value distributions per dataset."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from certloom.functions.numbers import sum_where
from certloom.model import ON_ROADMAP

PROFILED_FIELDS = ("compliance_status", "region", "product", "certification")
DISTRIBUTIONS = {
    "status_distribution": "compliance_status",
    "region_distribution": "region",
}


def count_values(
    records: DataFrame,
    group_keys: Sequence[str],
    fields: Sequence[str] = PROFILED_FIELDS,
) -> DataFrame:
    """Compute the `records` count and `first_row` per group, `field` and value (`label`, including null).

    All fields are counted in one pass, with partial aggregation before the shuffle.
    """
    return (
        records.unpivot([*group_keys, "row_idx"], list(fields), "field", "label")
        .groupBy(*group_keys, "field", "label")
        .agg(count("*").alias("records"), F.min("row_idx").alias("first_row"))
    )


def summarize_counts(
    counts: DataFrame,
    group_keys: Sequence[str],
    unique: Sequence[str] = ("product", "certification"),
) -> DataFrame:
    """Aggregate `count_values` output to one row per group: totals, `unique_<field>s` and both distributions."""
    is_status_field = col("field") == "compliance_status"
    return counts.groupBy(*group_keys).agg(
        sum_where(is_status_field, "records").alias("total_records"),
        sum_where(is_status_field & (col("label") == ON_ROADMAP), "records").alias(
            "roadmap_items"
        ),
        *(count_if(_is_value_of(field)).alias(f"unique_{field}s") for field in unique),
        *(_distribution(field).alias(name) for name, field in DISTRIBUTIONS.items()),
    )


def profile_records(
    records: DataFrame, group_keys: Sequence[str], all_groups: DataFrame | None = None
) -> DataFrame:
    """Summarize each group's records. Groups in `all_groups` with no records get zeros and empty lists."""
    counts = count_values(records, group_keys)
    if all_groups is not None:
        counts = counts.unionByName(
            all_groups.select(*group_keys), allowMissingColumns=True
        )
    return summarize_counts(counts, group_keys)


def sample_distinct_values(
    counts: DataFrame, group_keys: Sequence[str], limits: Mapping[str, int]
) -> DataFrame:
    """Build `sample_<field>s` from `count_values` output: the first `limits[field]` distinct values in record order."""
    appearance_window = Window.partitionBy(*group_keys, "field").orderBy("first_row")

    def collect_sample(field: str, limit: int) -> Column:
        entry = when(
            (col("field") == field) & (col("place") <= limit), struct("place", "label")
        )
        return sort_array(collect_list(entry))["label"].alias(f"sample_{field}s")

    return (
        counts.filter(col("field").isin(*limits) & col("label").isNotNull())
        .withColumn("place", row_number().over(appearance_window))
        .filter(col("place") <= max(limits.values()))
        .groupBy(*group_keys)
        .agg(*(collect_sample(field, limit) for field, limit in limits.items()))
    )


def distributions_as_maps() -> list[Column]:
    """Convert both distributions to label-to-count maps, the format used in JSON documents."""
    return [map_from_entries(name).alias(name) for name in DISTRIBUTIONS]


def _is_value_of(field: str) -> Column:
    return (col("field") == field) & col("label").isNotNull()


def _distribution(field: str) -> Column:
    """Aggregate a field's (label, records) pairs, sorted by descending count and then by label."""
    entries = collect_list(
        when(_is_value_of(field), struct((-col("records")).alias("rank"), "label"))
    )
    return transform(
        sort_array(entries),
        lambda entry: struct(
            entry["label"].alias("label"), (-entry["rank"]).alias("records")
        ),
    )
