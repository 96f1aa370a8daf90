"""Usage metrics for the document library and collector APIs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, min_by, struct, when

from certloom.functions.times import minute_start, utc_date
from certloom.model import HTTP_OK
from certloom.sources.tables import read_tables

THROTTLED = 429
DENIED = (401, 403)


def api_call_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call counts, failures by type and the peak minute for each API and day."""
    tables = read_tables(
        spark,
        data_dir,
        "sheet_fetches",
        "sheet_rows",
        "grid_responses",
        "delivery_attempts",
    )
    return daily_usage(combine_api_calls(*tables))


def combine_api_calls(
    fetches: DataFrame, rows: DataFrame, responses: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Union all calls with their `api`, timestamp and `failure` type, if any. Empty downloads count as failures."""
    status = col("http_status")
    failure_type = (
        when(status.isNull(), "unanswered")
        .when(status == THROTTLED, "throttled")
        .when(status.isin(*DENIED), "denied")
        .when(status != HTTP_OK, "other")
    )
    downloads = fetches.join(rows.groupBy("sheet_id").count(), "sheet_id", "left")
    collector_calls = attempts.select(
        "attempt_id", "attempted_at", "http_status"
    ).distinct()
    return (
        downloads.select(
            lit("download"), "fetched_at", when(col("count").isNull(), "other")
        )
        .union(responses.select(lit("worksheet"), "fetched_at", failure_type))
        .union(collector_calls.select(lit("collector"), "attempted_at", failure_type))
        .toDF("api", "called_at", "failure")
    )


def daily_usage(calls: DataFrame) -> DataFrame:
    """Aggregate calls per API and day. Ties for the peak minute resolve to the earliest.

    Pre-aggregating by minute limits each daily group to 1,440 rows.
    """
    failure = col("failure")
    counts: dict[str, Column] = {"calls": F.count("*"), "failed": F.count(failure)}
    counts |= {
        kind: count_if(failure == kind)
        for kind in ("throttled", "denied", "unanswered")
    }
    return (
        calls.groupBy("api", minute_start("called_at").alias("minute"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("api", utc_date("minute").alias("call_date"))
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            min_by("minute", struct(-col("calls"), "minute")).alias("peak_minute"),
            F.max("calls").alias("peak_calls"),
        )
    )
