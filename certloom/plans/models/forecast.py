"""Forecast each certification's status distribution from historical transition probabilities."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    element_at,
    explode,
    get,
    lead,
    lit,
    map_from_arrays,
    posexplode,
    transform,
    try_divide,
    when,
)

from certloom.functions.cells import has_status
from certloom.functions.numbers import sum_where
from certloom.functions.text import index_of, string_array
from certloom.model import ITEM_KEYS, STATUSES
from certloom.operators.mapping import filter_mapped_records
from certloom.operators.snapshots import item_states, snapshot_calendar
from certloom.sources.tables import read_tables

STEPS = 12


def status_mix_forecast(
    spark: SparkSession, data_dir: str, *, steps: int = STEPS
) -> DataFrame:
    """Return each certification's status distribution for the current snapshot (step 0) and future snapshots."""
    return forecast_status_distribution(
        count_transitions(
            *read_tables(spark, data_dir, "inventory_records", "cert_mappings")
        ),
        steps,
    )


def count_transitions(records: DataFrame, mappings: DataFrame) -> DataFrame:
    """Count items by certification, status, status in the next snapshot (if any) and `is_current`."""
    item_window = Window.partitionBy(*ITEM_KEYS).orderBy("snapshot_ts")
    in_next_snapshot = lead("snapshot_ts").over(item_window) == col("next_ts")
    statuses = string_array(STATUSES)
    indexed = filter_mapped_records(records, mappings).withColumn(
        "status_no", index_of(statuses, col("compliance_status"))
    )
    return (
        item_states(indexed, ["status_no"], snapshot_calendar(records, "next_ts"))
        .filter(col("status_no") >= 0)
        .withColumn("compliance_status", get(statuses, col("status_no")))
        .withColumn(
            "next_status",
            when(in_next_snapshot, lead("compliance_status").over(item_window)),
        )
        .groupBy(
            "certification",
            "compliance_status",
            "next_status",
            col("next_ts").isNull().alias("is_current"),
        )
        .count()
    )


def forecast_status_distribution(
    transitions: DataFrame, steps: int = STEPS
) -> DataFrame:
    """Run one Markov chain per certification, starting from its current status distribution.

    A status with no observed outgoing transitions is treated as an absorbing state.
    """

    def count_items(status: str, condition: Column) -> Column:
        return sum_where(has_status(status) & condition, "count")

    def transition_prob(source: str, target: str) -> Column:
        next_status = col("next_status")
        prob = try_divide(
            count_items(source, next_status == target),
            count_items(source, next_status.isNotNull()),
        )
        return coalesce(prob, lit(float(source == target)))

    def append_step(acc: Column, _: Column) -> Column:
        distribution = element_at(acc, -1)
        indices = range(len(STATUSES))
        next_distribution = transform(
            "chances_into",
            lambda probs: sum(distribution[i] * probs[i] for i in indices),
        )
        return array_append(acc, next_distribution)

    current_count = sum_where(col("is_current"), "count")
    chains = transitions.groupBy("certification").agg(
        current_count.alias("current"),
        array(
            *(
                try_divide(count_items(status, col("is_current")), current_count)
                for status in STATUSES
            )
        ).alias("mix"),
        array(
            *(
                array(*(transition_prob(source, target) for source in STATUSES))
                for target in STATUSES
            )
        ).alias("chances_into"),
    )
    distributions = aggregate(array_repeat(lit(0), steps), array("mix"), append_step)
    shares = map_from_arrays(string_array(STATUSES), "mix")
    return (
        chains.filter(col("current") > 0)
        .select("certification", posexplode(distributions).alias("step", "mix"))
        .select(
            "certification", "step", explode(shares).alias("compliance_status", "share")
        )
    )
