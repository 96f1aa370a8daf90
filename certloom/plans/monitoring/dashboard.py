"""Dashboard time series: execution counts, success rate, error rate and processing time.

Executions are pre-aggregated by minute, so downstream per-function windows process at most one row
per minute regardless of execution volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, percentile_approx, when

from certloom.functions.text import null_to_empty
from certloom.operators.executions import (
    TIME_LIMIT_MS,
    deduplicate_executions,
    outcome_counts,
    aggregate_by_minute,
    aggregate_by_trailing_window,
    get_timed_executions,
    with_rates,
)
from certloom.sources.tables import read_table

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def execution_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return execution counts per function and minute, by outcome and as a running total."""
    return count_executions(read_table(spark, data_dir, "function_runs"))


def success_rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each function's success rate over a trailing five-minute window, banded green, yellow or red."""
    rates = trailing_rates(read_table(spark, data_dir, "function_runs"))
    return rates.select(
        "function_name", "window_end", "executions", "successes", "success_pct", "band"
    )


def error_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each function's errors per second over a trailing five-minute window."""
    rates = trailing_rates(read_table(spark, data_dir, "function_runs"))
    return rates.select("function_name", "window_end", "errors", "errors_per_second")


def duration_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, mean and maximum processing time per function and minute."""
    return aggregate_durations(read_table(spark, data_dir, "function_runs"))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration percentiles and the number of runs that hit the time limit, per function and fleet-wide."""
    return estimate_percentiles(read_table(spark, data_dir, "function_runs"))


def count_executions(runs: DataFrame) -> DataFrame:
    """Count executions per function and minute. `others` counts those that are neither successes nor errors."""
    cumulative_window = Window.partitionBy("function_name").orderBy("minute_start")
    return _minute_counts(runs).withColumns(
        {
            "others": col("executions") - col("successes") - col("errors"),
            "running_total": F.sum("executions").over(cumulative_window),
        }
    )


def trailing_rates(runs: DataFrame) -> DataFrame:
    """Compute success and error rates for each function and non-empty trailing window."""
    sums = (F.sum(name).alias(name) for name in ("executions", "successes", "errors"))
    return with_rates(
        aggregate_by_trailing_window(_minute_counts(runs), "minute_start", *sums)
    )


def aggregate_durations(runs: DataFrame) -> DataFrame:
    """Compute duration statistics for each function and minute with a finite duration."""
    return aggregate_by_minute(
        get_timed_executions(runs),
        count("*").alias("timed_runs"),
        F.min("duration_ms").alias("min_ms"),
        avg("duration_ms").alias("avg_ms"),
        F.max("duration_ms").alias("max_ms"),
    )


def estimate_percentiles(runs: DataFrame) -> DataFrame:
    """Estimate duration percentiles per function, plus a fleet-wide rollup row.

    Each percentile is an observed duration with a rank error of at most 0.01%.
    """
    estimates = percentile_approx("duration_ms", list(PERCENTILES.values()))
    return (
        get_timed_executions(runs)
        .rollup("function_name")
        .agg(
            count("*").alias("timed_runs"),
            count_if(col("duration_ms") >= TIME_LIMIT_MS).alias("at_limit"),
            estimates.alias("estimates"),
        )
        .select(
            when(col("function_name").isNull(), "fleet")
            .otherwise("function")
            .alias("scope"),
            null_to_empty("function_name").alias("function_name"),
            "timed_runs",
            "at_limit",
            *(col("estimates")[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def _minute_counts(runs: DataFrame) -> DataFrame:
    return aggregate_by_minute(
        deduplicate_executions(runs, "status"), *outcome_counts()
    )
