"""Evaluate alert conditions over the full execution history."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from certloom.functions.times import MINUTE, minute_start, period_number, add_seconds
from certloom.operators.blocks import BLOCK_COLUMN, with_running_total
from certloom.operators.executions import (
    ERROR,
    FUNCTION_MINUTE_KEYS,
    HIGH_ERROR_RATE,
    LONG_PROCESSING_TIME,
    DURATION_QUANTILE,
    AlertRule,
    group_by_streak,
    has_execution_status,
    deduplicate_executions,
    aggregate_by_minute,
    get_timed_executions,
    with_alert_state,
)
from certloom.operators.percentiles import exact_percentile
from certloom.sources.tables import read_table

BURST_ERRORS = 5
BURST_SECONDS = 5 * MINUTE
_BLOCK_SECONDS = 10


def high_error_rate_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    errors_per_second: float = HIGH_ERROR_RATE.threshold,
    minutes: int = HIGH_ERROR_RATE.minutes,
) -> DataFrame:
    """Alert on a sustained high error rate (default: more than five errors per second for five minutes)."""
    rule = replace(HIGH_ERROR_RATE, threshold=errors_per_second, minutes=minutes)
    return evaluate_error_rate_alert(read_table(spark, data_dir, "function_runs"), rule)


def error_burst_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    more_than: int = BURST_ERRORS,
    seconds: int = BURST_SECONDS,
) -> DataFrame:
    """Alert on error bursts (default: more than five errors in a trailing five-minute window)."""
    return find_error_bursts(
        read_table(spark, data_dir, "function_runs"), more_than, seconds
    )


def processing_failure_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on any error, grouping consecutive minutes with errors into incidents."""
    return find_failure_incidents(read_table(spark, data_dir, "function_runs"))


def slow_run_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    p95_ms: float = LONG_PROCESSING_TIME.threshold,
    minutes: int = LONG_PROCESSING_TIME.minutes,
) -> DataFrame:
    """Alert on high p95 processing time (default: above five minutes, sustained for five minutes)."""
    rule = replace(LONG_PROCESSING_TIME, threshold=p95_ms, minutes=minutes)
    return evaluate_duration_alert(read_table(spark, data_dir, "function_runs"), rule)


def evaluate_error_rate_alert(
    runs: DataFrame, rule: AlertRule = HIGH_ERROR_RATE
) -> DataFrame:
    """Return the error rate and alert state for each function and minute with at least one error."""
    rates = _errors_per_minute(runs).withColumn(
        "errors_per_second", col("errors") / MINUTE
    )
    return with_alert_state(rates, "errors_per_second", rule)


def evaluate_duration_alert(
    runs: DataFrame, rule: AlertRule = LONG_PROCESSING_TIME
) -> DataFrame:
    """Return the exact p95 and alert state for each function and minute with a finite duration."""
    timed_runs = get_timed_executions(runs).withColumn(
        "minute_start", minute_start("ts")
    )
    percentiles = exact_percentile(
        timed_runs, FUNCTION_MINUTE_KEYS, "duration_ms", DURATION_QUANTILE
    )
    return with_alert_state(
        percentiles.toDF(*FUNCTION_MINUTE_KEYS, "timed_runs", "p95_ms"), "p95_ms", rule
    )


def find_failure_incidents(runs: DataFrame) -> DataFrame:
    """Return one row per incident: a maximal streak of consecutive minutes in which a function had errors."""
    incidents = group_by_streak(_errors_per_minute(runs), "function_name").agg(
        F.min("minute_start").alias("opened_at"),
        add_seconds(F.max("minute_start"), MINUTE).alias("closed_at"),
        F.sum("errors").alias("errors"),
        F.max("errors").alias("peak_errors"),
    )
    return incidents.drop("streak")


def find_error_bursts(
    runs: DataFrame, more_than: int = BURST_ERRORS, seconds: int = BURST_SECONDS
) -> DataFrame:
    """Return errors at which the function's error count over the trailing `seconds` exceeds `more_than`.

    The count includes the current error. Each error emits +1 when it enters the window and -1 when it
    expires. The running total of these deltas gives the sliding-window count without comparing pairs
    of errors.
    """
    errors = deduplicate_executions(runs.filter(has_execution_status(ERROR)))
    increment = struct("ts", lit(1).alias("step"))
    decrement = struct(add_seconds("ts", seconds).alias("ts"), lit(-1).alias("step"))
    deltas = (
        errors.select("function_name", inline(array(increment, decrement)))
        .groupBy("function_name", "ts")
        .agg(F.sum("step").alias("step"))
        .withColumn(BLOCK_COLUMN, period_number("ts", _BLOCK_SECONDS))
    )
    window_counts = with_running_total(
        deltas, ["function_name"], ["ts"], "step", "recent_errors"
    )
    bursts = errors.join(
        window_counts.filter(col("recent_errors") > more_than), ["function_name", "ts"]
    )
    return bursts.select("execution_id", "function_name", "ts", "recent_errors")


def _errors_per_minute(runs: DataFrame) -> DataFrame:
    return aggregate_by_minute(
        deduplicate_executions(runs.filter(has_execution_status(ERROR))),
        count("*").alias("errors"),
    )
