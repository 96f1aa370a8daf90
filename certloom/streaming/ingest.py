"""Streaming ingestion of fetched sheets and grids into record tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from certloom.functions.cells import count_status
from certloom.functions.times import utc_date
from certloom.model import FIELDS, ON_ROADMAP
from certloom.operators.joins import join_facts
from certloom.operators.tuning import run_concurrently
from certloom.operators.unpivot import product_lines, unpivot_lines
from certloom.plans.ingest.grids import rejected_responses, standardize_records
from certloom.sinks.folders import Load, OutputFolder
from certloom.sinks.scratch import checkpoint
from certloom.sources.grids import decode_grids
from certloom.sources.tables import read_sheets, read_table
from certloom.streaming.arrivals import REPLAY, Intake, run_from_tables
from certloom.streaming.batches import CATCH_UP, Pace, start_batch_writer, upsert


def stream_matrix_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: Intake = REPLAY,
) -> DataFrame:
    """Stream the records of each workbook's latest valid sheet, replacing them when a newer one is fetched."""
    output = OutputFolder(spark, output_dir)
    job = partial(keep_current_records, data_dir=data_dir)
    run_from_tables(job, data_dir, ["sheet_fetches"], output, intake)
    return read_current_records(output)


def stream_grid_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: Intake = REPLAY,
) -> DataFrame:
    """Ingest grids into a date-partitioned record table, and return daily counts from the stored output."""
    output = OutputFolder(spark, output_dir)
    run_from_tables(keep_grid_records, data_dir, ["grid_responses"], output, intake)
    return count_ingested(output)


def keep_current_records(
    fetches: DataFrame, output: OutputFolder, pace: Pace = CATCH_UP, *, data_dir: str
) -> list[StreamingQuery]:
    """Maintain the `records` table, and track each workbook's current sheet in `current_sheets`.

    Both tables are published together, so a workbook's records change atomically. Only sheets that
    become current are converted. Their rows and the mappings are reread from `data_dir` for each batch.
    """
    version = struct("fetched_at", "sheet_id")

    def refresh_records(batch: DataFrame, load: Load) -> None:
        sheets = read_sheets(output.spark, data_dir).only(batch).with_headers_read()
        mappings = read_table(output.spark, data_dir, "cert_mappings")
        latest = (
            batch.join(sheets.headers, "sheet_id", "left_semi")
            .groupBy("workbook_id")
            .agg(F.max(version).alias("version"))
            .select("workbook_id", "version.*")
        )
        stored = output.read("current_sheets", latest.schema, ["workbook_id"])
        stored = stored.select("workbook_id", version.alias("stored"))
        newer = latest.join(stored, "workbook_id", "left").filter(
            col("stored").isNull() | (version > col("stored"))
        )

        sheet_updates = checkpoint(newer.drop("stored"))
        current_sheets = upsert(
            output, load, "current_sheets", sheet_updates, ["workbook_id"]
        )
        records = unpivot_lines(
            product_lines(sheets.only(sheet_updates), mappings, facts=sheet_updates)
        )
        records = records.select(
            "workbook_id", "sheet_id", "row_idx", "col_idx", *FIELDS
        )
        if load.replaces:
            records = records.union(_read_sheet_records(current_sheets, output))
        load.write("records", records)

    return [start_batch_writer(fetches, output, refresh_records, pace, updating=True)]


def read_current_records(output: OutputFolder) -> DataFrame:
    """Read the stored records of each workbook's current sheet."""
    return _read_sheet_records(
        output.read("current_sheets", key=["workbook_id"]), output
    )


def keep_grid_records(
    responses: DataFrame, output: OutputFolder, pace: Pace = CATCH_UP
) -> list[StreamingQuery]:
    """Append to `records` (partitioned by fetch date), `quarantine` and `responses` (a log of all responses)."""

    def ingest_batch(batch: DataFrame, load: Load) -> None:
        dated_batch = batch.withColumn("fetch_date", utc_date("fetched_at"))
        grids = decode_grids(dated_batch).persist()
        records = standardize_records(
            grids.hint("rebalance", "fetch_date"), "fetch_date"
        )
        with_absorbed = partial(output.with_absorbed, load)
        try:
            run_concurrently(
                output.spark,
                lambda: load.write_partitioned(
                    "records", with_absorbed("records", records), by="fetch_date"
                ),
                lambda: load.write(
                    "quarantine", with_absorbed("quarantine", rejected_responses(grids))
                ),
                lambda: load.write(
                    "responses",
                    with_absorbed(
                        "responses", dated_batch.select("response_id", "fetch_date")
                    ),
                ),
            )
        finally:
            grids.unpersist()

    return [start_batch_writer(responses, output, ingest_batch, Pace(pace.every))]


def count_ingested(output: OutputFolder) -> DataFrame:
    """Count responses, rejected responses, stored records and roadmap items per fetch date."""
    responses = (
        output.read("responses", "fetch_date date")
        .groupBy("fetch_date")
        .agg(count("*").alias("responses"))
    )
    rejected = (
        output.read("quarantine", "fetch_date date")
        .groupBy("fetch_date")
        .agg(count("*").alias("rejected"))
    )
    records = (
        output.read("records", "compliance_status string, fetch_date date")
        .groupBy("fetch_date")
        .agg(
            count("*").alias("records"), count_status(ON_ROADMAP).alias("roadmap_items")
        )
    )
    return (
        responses.join(rejected, "fetch_date", "left")
        .join(records, "fetch_date", "left")
        .fillna(0)
    )


def _read_sheet_records(sheets: DataFrame, output: OutputFolder) -> DataFrame:
    records = output.read("records")
    return join_facts(
        records, sheets.select("sheet_id"), ["sheet_id"], "left_semi"
    ).select(*records.columns)
