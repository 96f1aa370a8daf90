"""Model processing time against record volume and estimate the volume at which a function would time out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_slope, when

from certloom.operators.executions import (
    SUCCESS,
    TIME_LIMIT_MS,
    has_execution_status,
    get_timed_executions,
)
from certloom.plans.monitoring.logs import last_value, extract_record_counts
from certloom.sources.tables import read_tables

MIN_SAMPLES = 3
MIN_SLOPE = 1e-6


def run_duration_model(
    spark: SparkSession, data_dir: str, *, time_limit_ms: int = TIME_LIMIT_MS
) -> DataFrame:
    """Regress duration on record count per function and estimate the record count at the time limit."""
    return fit_durations(
        *read_tables(spark, data_dir, "function_runs", "run_logs"), time_limit_ms
    )


def fit_durations(
    runs: DataFrame, logs: DataFrame, time_limit_ms: int = TIME_LIMIT_MS
) -> DataFrame:
    """Fit a least-squares line per function to successful, timed executions that logged a record count.

    The coefficients are null if there are too few samples or the record count is constant.
    """
    record_counts = (
        extract_record_counts(logs)
        .groupBy("execution_id")
        .agg(last_value("records_processed"))
    )
    can_fit = (count("*") >= MIN_SAMPLES) & (
        F.min("records_processed") < F.max("records_processed")
    )
    slope = col("ms_per_record")
    return (
        get_timed_executions(runs.filter(has_execution_status(SUCCESS)))
        .join(record_counts, "execution_id")
        .groupBy("function_name")
        .agg(
            count("*").alias("samples"),
            when(can_fit, regr_slope("duration_ms", "records_processed")).alias(
                "ms_per_record"
            ),
            when(can_fit, regr_intercept("duration_ms", "records_processed")).alias(
                "base_ms"
            ),
        )
        .withColumn(
            "records_at_limit",
            when(slope > MIN_SLOPE, (time_limit_ms - col("base_ms")) / slope),
        )
    )
