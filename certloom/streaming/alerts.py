"""Streaming alerts: detect incidents for the three alert conditions and match failures to their error logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from certloom.functions.log_lines import is_error_level
from certloom.functions.numbers import is_finite
from certloom.functions.times import MINUTE, add_seconds
from certloom.operators.executions import (
    ERROR,
    FUNCTION_MINUTE_KEYS,
    HIGH_ERROR_RATE,
    LONG_PROCESSING_TIME,
    PROCESSING_FAILURE,
    DURATION_QUANTILE,
    TIMEOUT,
    group_by_streak,
    has_execution_status,
    deduplicate_executions,
    aggregate_by_minute,
)
from certloom.operators.tuning import pushdown_filter
from certloom.sinks.folders import Load, OutputFolder
from certloom.sinks.scratch import materialize
from certloom.streaming.arrivals import REPLAY, Intake, run_from_tables
from certloom.streaming.batches import (
    CATCH_UP,
    Pace,
    append_stream,
    merge_by_key,
    start_batch_writer,
    upsert,
)

ALERTS = (PROCESSING_FAILURE, HIGH_ERROR_RATE, LONG_PROCESSING_TIME)
SERIES_KEY = ("alert_name", "function_name")
EVALUATION_KEY = (*SERIES_KEY, "minute_start")
INCIDENT_KEY = (*SERIES_KEY, "started_at")

CAUSE_WINDOW = timedelta(minutes=15)
CAUSE_SALT_BUCKETS = 8


def stream_alert_incidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: Intake = REPLAY,
) -> DataFrame:
    """Stream incidents for the failure, error-rate and slow-run alerts, correcting them as late data arrives."""
    output = OutputFolder(spark, output_dir)
    run_from_tables(keep_incidents, data_dir, ["function_runs"], output, intake)
    return read_incidents(output)


def stream_failure_causes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: Intake = REPLAY,
) -> DataFrame:
    """Join failed executions to the error logs from their last 15 minutes, regardless of arrival order."""
    output = OutputFolder(spark, output_dir)
    run_from_tables(
        keep_failure_causes, data_dir, ["function_runs", "run_logs"], output, intake
    )
    return output.read("causes")


def keep_incidents(
    runs: DataFrame, output: OutputFolder, pace: Pace = CATCH_UP
) -> list[StreamingQuery]:
    """Maintain the `incidents` table, and track every minute that has ever breached in `verdicts`.

    Each micro-batch reads stored rows only for its own functions, and recomputes incidents only for series
    where a minute's breach status changed. This extends and merges incidents, and retracts invalidated ones.
    """

    def update_incidents(batch: DataFrame, load: Load) -> None:
        batch = materialize(batch, "minutes")
        evaluations = batch.unpivot(
            list(FUNCTION_MINUTE_KEYS),
            [alert.name for alert in ALERTS],
            "alert_name",
            "breaching",
        )
        batch_functions = batch.select("function_name").distinct()
        function_filter = pushdown_filter(batch, "function_name")
        stored = output.read("verdicts", evaluations.schema, EVALUATION_KEY).filter(
            function_filter
        )
        stored = stored.join(batch_functions, "function_name", "left_semi")
        compared = evaluations.join(
            stored.withColumnRenamed("breaching", "before"),
            list(EVALUATION_KEY),
            "left",
        )
        changed = compared.filter(
            col("breaching") != coalesce("before", lit(False))
        ).drop("before")
        changed = upsert(
            output, load, "verdicts", changed, EVALUATION_KEY, sort_by="function_name"
        )

        affected_series = changed.select(*SERIES_KEY).distinct()
        minutes = merge_by_key(
            stored.join(affected_series, list(SERIES_KEY), "left_semi"),
            changed,
            EVALUATION_KEY,
        )
        current_incidents = detect_incidents(minutes.filter("breaching")).withColumn(
            "withdrawn", lit(False)
        )
        previous_incidents = output.read(
            "incidents", current_incidents.schema, INCIDENT_KEY
        ).filter(function_filter)
        previous_incidents = previous_incidents.join(
            affected_series, list(SERIES_KEY), "left_semi"
        )
        updates = merge_by_key(
            previous_incidents.withColumn("withdrawn", lit(True)),
            current_incidents,
            INCIDENT_KEY,
        )
        upsert(
            output, load, "incidents", updates, INCIDENT_KEY, sort_by="function_name"
        )

    return [
        start_batch_writer(
            evaluate_alerts_per_minute(runs),
            output,
            update_incidents,
            pace,
            updating=True,
        )
    ]


def read_incidents(output: OutputFolder) -> DataFrame:
    """Read the stored incidents, excluding withdrawn ones."""
    return (
        output.read("incidents", key=INCIDENT_KEY)
        .filter(~col("withdrawn"))
        .drop("withdrawn")
    )


def evaluate_alerts_per_minute(runs: DataFrame) -> DataFrame:
    """Return one row per function and minute, with a boolean breach column for each alert.

    The exact percentile can be compared to the threshold without storing every duration in state.
    It exceeds the threshold if its rank falls entirely among the slow runs. If the rank falls between
    the longest fast run and the shortest slow run, it is interpolated from those two durations.
    """
    threshold = LONG_PROCESSING_TIME.threshold
    duration = when(is_finite("duration_ms"), col("duration_ms"))
    max_fast_ms = F.max(when(duration <= threshold, duration))
    min_slow_ms = F.min(when(duration > threshold, duration))
    rank_offset = (count(duration) - 1) * DURATION_QUANTILE - (
        count_if(duration <= threshold) - 1
    )
    is_slow = (
        when(min_slow_ms.isNull(), False)
        .when(rank_offset >= 1, True)
        .otherwise(max_fast_ms + (min_slow_ms - max_fast_ms) * rank_offset > threshold)
    )
    error_rate = count_if(has_execution_status(ERROR)) / MINUTE
    return aggregate_by_minute(
        deduplicate_executions(runs, "status", "duration_ms"),
        *(
            (error_rate > alert.threshold).alias(alert.name)
            for alert in (PROCESSING_FAILURE, HIGH_ERROR_RATE)
        ),
        is_slow.alias(LONG_PROCESSING_TIME.name),
    )


def detect_incidents(breaching_minutes: DataFrame) -> DataFrame:
    """Return the streaks of consecutive breaching minutes that are long enough to fire their alert."""
    required_minutes = coalesce(
        *(when(col("alert_name") == alert.name, alert.minutes) for alert in ALERTS)
    )
    return (
        group_by_streak(breaching_minutes, *SERIES_KEY)
        .agg(F.min("minute_start").alias("started_at"), count("*").alias("minutes"))
        .filter(col("minutes") >= required_minutes)
        .select(
            *INCIDENT_KEY,
            add_seconds("started_at", required_minutes * MINUTE).alias("fired_at"),
            add_seconds("started_at", col("minutes") * MINUTE).alias("ended_at"),
        )
    )


def keep_failure_causes(
    runs: DataFrame,
    logs: DataFrame,
    output: OutputFolder,
    pace: Pace = CATCH_UP,
    lanes: int = CAUSE_SALT_BUCKETS,
) -> list[StreamingQuery]:
    """Join failures to their error logs and append the matches to the `causes` table.

    A looping execution can emit unbounded logs, so the join is salted to avoid skew: log lines are
    hashed into `lanes` salt buckets and each failure is replicated to every bucket.
    """
    failures = (
        deduplicate_executions(
            runs.filter(has_execution_status(ERROR, TIMEOUT)), "status"
        )
        .withColumnRenamed("ts", "failed_at")
        .withColumn("lane", explode(lit(list(range(lanes)))))
    )
    error_logs = (
        logs.filter(is_error_level("log_level") & col("execution_id").isNotNull())
        .select("log_id", "execution_id", col("ts").alias("logged_at"), "message")
        .dropDuplicates(["log_id", "logged_at"])
        .withColumn("lane", pmod(F.hash("log_id"), lit(lanes)))
    )
    causes = (
        error_logs.join(failures, ["execution_id", "lane"])
        .filter(
            col("logged_at").between(col("failed_at") - CAUSE_WINDOW, col("failed_at"))
        )
        .select(
            "log_id",
            "execution_id",
            "function_name",
            "status",
            "failed_at",
            "logged_at",
            "message",
        )
    )
    return [append_stream(causes, output, "causes", pace)]
