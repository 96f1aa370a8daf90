"""Time-series metrics and alert rules for job executions.

The aggregations support both batch and streaming DataFrames, so batch and live dashboards
share a single definition of each metric.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, window

from certloom.functions.numbers import is_finite, percent
from certloom.functions.times import MINUTE, period_number

SUCCESS = "success"
ERROR = "error"
TIMEOUT = "timeout"
FUNCTION_MINUTE_KEYS = ("function_name", "minute_start")
TRAILING_MINUTES = 5
TIME_LIMIT_MS = 540_000

# Minimum success rate, in percent, for each colour band. Anything lower is red.
SUCCESS_RATE_BANDS = {"green": 95, "yellow": 80}


@dataclass(frozen=True)
class AlertRule:
    """An alert that fires when a metric exceeds `threshold` for `minutes` consecutive minutes."""

    name: str
    threshold: float
    minutes: int


# The first two rules apply to errors per second, the third to p95 duration in milliseconds.
PROCESSING_FAILURE = AlertRule("processing_failure", threshold=0, minutes=1)
HIGH_ERROR_RATE = AlertRule("high_error_rate", threshold=5, minutes=5)
LONG_PROCESSING_TIME = AlertRule("long_processing_time", threshold=300_000, minutes=5)
DURATION_QUANTILE = 0.95


def deduplicate_executions(executions: DataFrame, *columns: str) -> DataFrame:
    """Select execution_id, function_name, ts and `columns`, then deduplicate. Assumes duplicates are exact copies.

    Streaming state holds only the ID and the timestamp, which lets a watermark evict old entries.
    """
    selected_df = executions.select("execution_id", "function_name", "ts", *columns)
    return (
        selected_df.dropDuplicates(["execution_id", "ts"])
        if executions.isStreaming
        else selected_df.distinct()
    )


def get_timed_executions(executions: DataFrame) -> DataFrame:
    """Return deduplicated executions with a finite duration_ms."""
    return deduplicate_executions(
        executions.filter(is_finite("duration_ms")), "duration_ms"
    )


def has_execution_status(*statuses: str) -> Column:
    """Return whether an execution's status exactly matches one of `statuses`."""
    return col("status").isin(*statuses)


def aggregate_by_minute(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate by function and one-minute tumbling window on ts, keyed by `minute_start`."""
    aggregated_df = df.groupBy("function_name", window("ts", "1 minute")).agg(
        *agg_exprs
    )
    return aggregated_df.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "minute_start"
    )


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count executions, successes and errors."""
    return [
        count("*").alias("executions"),
        count_if(has_execution_status(SUCCESS)).alias("successes"),
        count_if(has_execution_status(ERROR)).alias("errors"),
    ]


def aggregate_by_trailing_window(
    df: DataFrame, ts_col: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by function and five-minute window on `ts_col`, sliding every minute and keyed by `window_end`."""
    aggregated_df = df.groupBy(
        "function_name", window(ts_col, f"{TRAILING_MINUTES} minutes", "1 minute")
    ).agg(*agg_exprs)
    return aggregated_df.withColumn("window", col("window.end")).withColumnRenamed(
        "window", "window_end"
    )


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add success_pct, its colour `band` and errors_per_second to the `outcome_counts` of trailing windows."""
    band_exprs = (
        when(col("successes") * 100 >= col("executions") * min_pct, band)
        for band, min_pct in SUCCESS_RATE_BANDS.items()
    )
    return counts_df.withColumns(
        {
            "success_pct": percent("successes", "executions"),
            "band": coalesce(*band_exprs, lit("red")),
            "errors_per_second": col("errors") / (TRAILING_MINUTES * MINUTE),
        }
    )


def with_alert_state(
    per_minute_df: DataFrame, metric_col: str, rule: AlertRule
) -> DataFrame:
    """Add `breaching` and `firing` flags to a per-minute series. A missing minute resets the breach streak."""
    function_window = Window.partitionBy("function_name").orderBy(
        period_number("minute_start", MINUTE)
    )
    breach_count = count_if("breaching").over(
        function_window.rangeBetween(1 - rule.minutes, 0)
    )
    flagged_df = per_minute_df.withColumn("breaching", col(metric_col) > rule.threshold)
    return flagged_df.withColumn("firing", breach_count == rule.minutes)


def group_by_streak(per_minute_df: DataFrame, *series_keys: str) -> GroupedData:
    """Group each series into maximal runs of consecutive minutes (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy(*series_keys).orderBy("minute_start")
    )
    return per_minute_df.withColumn(
        "streak", period_number("minute_start", MINUTE) - row_number
    ).groupBy(*series_keys, "streak")
