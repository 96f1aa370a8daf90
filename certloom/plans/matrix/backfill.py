"""Backfill the archive of fetched sheets into a date-partitioned table, in resumable steps.

The archive is read once, and the product lines for pending dates are staged, partitioned by step. Each step
then publishes its records together with the completion markers for its dates. Partial output from an
interrupted step is never published and is replaced on restart.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_diff, lit

from certloom.functions.numbers import floor_div
from certloom.functions.times import utc_date
from certloom.model import FIELDS, FIELDS_SCHEMA
from certloom.operators.blocks import BLOCK_COLUMN
from certloom.operators.sheets import Sheets
from certloom.operators.unpivot import product_lines, unpivot_lines
from certloom.sinks.folders import OutputFolder
from certloom.sinks.scratch import checkpoint, materialize
from certloom.sources.tables import read_sheets, read_tables

DATES_PER_STEP = 14
COMPLETED_SCHEMA = "fetch_date date, sheet_id bigint"
RECORD_SCHEMA = f"workbook_id bigint, sheet_id bigint, row_idx bigint, col_idx int, {FIELDS_SCHEMA}, fetch_date date"


def matrix_backfill_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dates_per_step: int = DATES_PER_STEP,
) -> DataFrame:
    """Backfill the record table in two runs, the second resuming the first, and return the stored record counts."""
    fetches, mappings = read_tables(spark, data_dir, "sheet_fetches", "cert_mappings")
    sheets = read_sheets(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    midpoint = len(get_pending_dates(fetches, output)) // 2
    backfill(
        fetches,
        sheets,
        mappings,
        output,
        dates_per_step=dates_per_step,
        stop_after_dates=midpoint,
    )
    backfill(fetches, sheets, mappings, output, dates_per_step=dates_per_step)
    return count_stored_records(output.read("records", RECORD_SCHEMA))


def backfill(
    fetches: DataFrame,
    sheets: Sheets,
    mappings: DataFrame,
    output: OutputFolder,
    *,
    dates_per_step: int = DATES_PER_STEP,
    stop_after_dates: int | None = None,
) -> list[date]:
    """Process pending dates, oldest first, and return the dates completed by this call."""
    dates = get_pending_dates(fetches, output)[:stop_after_dates]
    if not dates:
        return []
    step = floor_div(date_diff("fetch_date", lit(dates[0])), dates_per_step)
    pending = checkpoint(
        _pending_fetches(fetches, output)
        .filter(col("fetch_date") <= dates[-1])
        .withColumn("step", step)
    )
    lines = product_lines(
        sheets.only(pending).with_headers_read(), mappings, facts=pending
    )
    # Rebalance by date to limit the file count, and by block so that a large sheet does not skew one task.
    lines = materialize(
        lines.hint("rebalance", "fetch_date", BLOCK_COLUMN),
        "lines",
        partition_by=["step"],
    )
    for step_idx in sorted({(day - dates[0]).days // dates_per_step for day in dates}):
        in_step = col("step") == step_idx
        records = unpivot_lines(lines.filter(in_step))
        output_records = records.select(
            "workbook_id", "sheet_id", "row_idx", "col_idx", *FIELDS, "fetch_date"
        )
        with output.publish() as load:
            load.write(
                "finished",
                pending.filter(in_step).select("fetch_date", "sheet_id", "workbook_id"),
            )
            load.write_partitioned("records", output_records, by="fetch_date")
    return dates


def get_pending_dates(fetches: DataFrame, output: OutputFolder) -> list[date]:
    """Return the dates with unprocessed sheets. A late-arriving fetch reopens its date for that sheet only."""
    dates = _pending_fetches(fetches, output).select("fetch_date").distinct()
    return sorted(row.fetch_date for row in dates.collect())


def count_stored_records(records: DataFrame) -> DataFrame:
    """Count records, sheets and workbooks by fetch date and compliance status."""
    per_sheet = records.groupBy(
        "fetch_date", "compliance_status", "workbook_id", "sheet_id"
    ).count()
    return per_sheet.groupBy("fetch_date", "compliance_status").agg(
        F.sum("count").alias("records"),
        count("*").alias("sheets"),
        count_distinct("workbook_id").alias("workbooks"),
    )


def _pending_fetches(fetches: DataFrame, output: OutputFolder) -> DataFrame:
    dated_fetches = fetches.withColumn("fetch_date", utc_date("fetched_at"))
    return dated_fetches.join(
        output.read("finished", COMPLETED_SCHEMA),
        ["fetch_date", "sheet_id"],
        "left_anti",
    )
