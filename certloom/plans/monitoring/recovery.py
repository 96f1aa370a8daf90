"""Failure recovery monitoring: missed daily runs and automatic retry chains."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    unix_seconds,
    when,
)

from certloom.functions.times import DAY, HOUR, MINUTE, utc_date
from certloom.operators.executions import (
    SUCCESS,
    has_execution_status,
    deduplicate_executions,
)
from certloom.operators.graphs import find_roots
from certloom.operators.joins import join_facts
from certloom.sinks.scratch import materialize
from certloom.sources.tables import read_table

# The daily run is scheduled for 06:00 UTC and must finish within 15 minutes.
SLOT_START = 6 * HOUR
SLOT_END = SLOT_START + 15 * MINUTE


def missed_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a function's scheduled run was missed or failed, and when it recovered."""
    return find_missed_slots(read_table(spark, data_dir, "function_runs"))


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace retries back to their root execution and report whether any attempt succeeded."""
    return trace_retries(read_table(spark, data_dir, "function_runs"))


def find_missed_slots(runs: DataFrame) -> DataFrame:
    """Return one row per function and date with no successful run in the scheduled slot.

    Only dates from the function's first execution to its last are checked.
    """
    second_of_day = pmod(unix_seconds("ts"), lit(DAY))
    in_slot = (second_of_day >= SLOT_START) & (second_of_day < SLOT_END)
    daily_stats = (
        deduplicate_executions(runs, "status")
        .groupBy("function_name", utc_date("ts").alias("run_date"))
        .agg(
            count_if(in_slot).alias("attempts"),
            F.max(_success_time(in_slot)).alias("success_in_slot"),
            F.max(_success_time(second_of_day < SLOT_START)).alias("success_before"),
            F.min(_success_time(second_of_day >= SLOT_END)).alias("success_after"),
            F.min(_success_time()).alias("first_success"),
            F.max(_success_time()).alias("last_success"),
        )
    )
    date_spine = (
        daily_stats.groupBy("function_name")
        .agg(sequence(F.min("run_date"), F.max("run_date")).alias("dates"))
        .select("function_name", explode("dates").alias("run_date"))
    )

    def preceding_rows_window(order: Column):
        return (
            Window.partitionBy("function_name")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    previous_success = F.max("last_success").over(
        preceding_rows_window(asc("run_date"))
    )
    next_success = F.min("first_success").over(preceding_rows_window(desc("run_date")))
    return (
        date_spine.join(daily_stats, ["function_name", "run_date"], "left")
        .fillna({"attempts": 0})
        .withColumn("outcome", when(col("attempts") == 0, "missed").otherwise("failed"))
        .withColumn("last_success_at", coalesce("success_before", previous_success))
        .withColumn("recovered_at", coalesce("success_after", next_success))
        .filter(col("success_in_slot").isNull())
        .select(
            "function_name",
            "run_date",
            "attempts",
            "outcome",
            "last_success_at",
            "recovered_at",
        )
    )


def trace_retries(runs: DataFrame) -> DataFrame:
    """Return one row per root execution that was retried.

    A `retry_of` link is ignored unless it references a known, strictly earlier execution.
    """
    executions = runs.withColumn("success_at", _success_time())
    parents = deduplicate_executions(executions, "success_at").select(
        col("execution_id").alias("retry_of"),
        struct("function_name", "ts", "success_at").alias("parent"),
    )
    retries = deduplicate_executions(
        executions.filter(col("retry_of").isNotNull()), "success_at", "retry_of"
    )
    retried_parents = parents.join(
        retries.select("retry_of").distinct(), "retry_of", "left_semi"
    )
    retries = join_facts(
        retries, retried_parents, ["retry_of"], salt_by=["execution_id"]
    )
    retries = materialize(retries.filter(col("parent.ts") < col("ts")), "retries")
    roots = find_roots(
        retries.select("execution_id", "retry_of").toDF("node", "parent")
    )
    chains = (
        retries.join(roots, col("execution_id") == col("node"))
        .groupBy(col("root").alias("root_execution_id"))
        .agg(
            min_by("parent", "depth").alias("root"),
            (count("*") + 1).alias("executions"),
            F.max("depth").alias("depth"),
            F.max("ts").alias("ended_at"),
            F.min("success_at").alias("success_at"),
        )
    )
    return chains.select(
        "root_execution_id",
        "root.function_name",
        col("root.ts").alias("started_at"),
        "executions",
        "depth",
        "ended_at",
        least("root.success_at", "success_at").alias("succeeded_at"),
    )


def _success_time(condition: Column | bool = True) -> Column:
    """Return `ts` if the execution succeeded and meets the condition, otherwise null."""
    return when(has_execution_status(SUCCESS) & condition, col("ts"))
