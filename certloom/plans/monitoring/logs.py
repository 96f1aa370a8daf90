"""Log-based monitoring: gauges, error types, volume drops and execution traces."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    count_if,
    get,
    lag,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from certloom.functions.log_lines import (
    extract_error_type,
    extract_events_sent,
    extract_events_total,
    is_error_level,
    extract_records_generated,
)
from certloom.functions.numbers import floor_div
from certloom.functions.times import utc_date
from certloom.operators.blocks import with_balanced_blocks, with_bounded_window
from certloom.operators.executions import (
    SUCCESS,
    has_execution_status,
    deduplicate_executions,
    aggregate_by_minute,
)
from certloom.sources.tables import read_table, read_tables

LINE_ORDER = ("ts", "log_id")
CREDENTIAL_ERRORS = ("Sign-in failed", "Secret lookup failed")
BASELINE_READINGS = 7
MIN_READINGS = 3


def records_processed_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last reported record count per function and minute."""
    return compute_record_gauge(read_table(spark, data_dir, "run_logs"))


def events_sent_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last reported sent and total event counts per function and minute."""
    return compute_event_gauge(read_table(spark, data_dir, "run_logs"))


def error_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines, executions and functions per day and error type, flagging credential errors."""
    return count_error_types(read_table(spark, data_dir, "run_logs"))


def record_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that produced less than half of their function's baseline record count."""
    return find_volume_drops(read_table(spark, data_dir, "run_logs"))


def run_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged execution's status, duration, record count, events sent and first error."""
    return trace_runs(*read_tables(spark, data_dir, "run_logs", "function_runs"))


def extract_record_counts(logs: DataFrame) -> DataFrame:
    """Return deduplicated log lines that report a record count, parsed into `records_processed`."""
    record_count = extract_records_generated("message").alias("records_processed")
    lines = logs.select("log_id", "execution_id", "function_name", "ts", record_count)
    return lines.dropna(subset="records_processed").distinct()


def last_value(value: str) -> Column:
    """Build an aggregate expression for a column's last non-null value in log order."""
    return max_by(value, when(col(value).isNotNull(), struct(*LINE_ORDER))).alias(value)


def compute_record_gauge(logs: DataFrame) -> DataFrame:
    """Return one row per function and minute with a reading. The gauge is the last value, not a sum."""
    return aggregate_by_minute(
        extract_record_counts(logs),
        F.count("*").alias("readings"),
        last_value("records_processed"),
        F.max("ts").alias("read_at"),
    )


def compute_event_gauge(logs: DataFrame) -> DataFrame:
    """Return one row per function and minute with a reading. `short_readings` counts those with unsent events."""
    sent = col("events_sent")
    total = col("events_total")
    readings = (
        logs.withColumns(
            {
                "events_sent": extract_events_sent("message"),
                "events_total": extract_events_total("message"),
            }
        )
        .filter(sent.isNotNull())
        .select("log_id", "function_name", "ts", sent, total)
        .distinct()
    )
    gauges = aggregate_by_minute(
        readings,
        F.count("*").alias("readings"),
        count_if(sent < total).alias("short_readings"),
        last_value("events_sent"),
        last_value("events_total"),
    )
    return gauges.withColumn("events_failed", total - sent)


def count_error_types(logs: DataFrame) -> DataFrame:
    """Count errors by UTC date and error type, keeping the earliest full message as an example."""
    return (
        logs.filter(is_error_level("log_level"))
        .select("log_id", "execution_id", "function_name", "ts", "message")
        .distinct()
        .groupBy(
            utc_date("ts").alias("log_date"),
            extract_error_type("message").alias("error_type"),
        )
        .agg(
            F.count("*").alias("lines"),
            count_distinct("execution_id").alias("executions"),
            count_distinct("function_name").alias("functions"),
            min_by("message", struct(*LINE_ORDER)).alias("example"),
        )
        .withColumn("is_credential", col("error_type").isin(*CREDENTIAL_ERRORS))
    )


def find_volume_drops(logs: DataFrame) -> DataFrame:
    """Return readings below half the rolling median of up to seven previous readings (at least three required)."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        lags = (
            lag("records_processed", offset).over(window)
            for offset in range(1, BASELINE_READINGS + 1)
        )
        return {"earlier": array(*lags)}

    readings = with_balanced_blocks(
        extract_record_counts(logs), ["function_name"], LINE_ORDER
    )
    count = size("earlier")
    middle_values = [
        get("earlier", floor_div(position, 2).cast("int"))
        for position in (count - 1, count)
    ]
    return (
        with_bounded_window(
            readings,
            ["function_name"],
            LINE_ORDER,
            BASELINE_READINGS,
            build_lag_columns,
        )
        .withColumn("earlier", sort_array(array_compact("earlier")))
        .withColumn(
            "usual_records", when(count >= MIN_READINGS, sum(middle_values) / 2)
        )
        .filter(col("records_processed") < col("usual_records") / 2)
        .select("log_id", "function_name", "ts", "records_processed", "usual_records")
    )


def trace_runs(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per logged execution. `silent_loss` flags successful runs that did not send all events."""
    metrics = {
        "records_processed": extract_records_generated("message"),
        "events_sent": extract_events_sent("message"),
        "events_total": extract_events_total("message"),
    }
    error = when(is_error_level("log_level"), struct(*LINE_ORDER, "message"))
    traces = (
        logs.filter(col("execution_id").isNotNull())
        .withColumns(metrics)
        .select("execution_id", *LINE_ORDER, *metrics, error.alias("error"))
        .distinct()
        .groupBy("execution_id")
        .agg(
            F.count("*").alias("log_lines"),
            F.min("ts").alias("started_at"),
            *map(last_value, metrics),
            F.min("error")["message"].alias("first_error"),
        )
    )
    silent_loss = coalesce(
        has_execution_status(SUCCESS) & (col("events_sent") < col("events_total")),
        lit(False),
    )
    return traces.join(
        deduplicate_executions(runs, "status", "duration_ms"), "execution_id", "left"
    ).select(
        "execution_id",
        "function_name",
        "status",
        "duration_ms",
        "log_lines",
        "started_at",
        "records_processed",
        "events_sent",
        "first_error",
        silent_loss.alias("silent_loss"),
    )
