"""Daily job: convert each fetched sheet into a timestamped CSV snapshot, batched events and a run summary.

Each call appends one incremental load containing only unprocessed fetches, so scheduler retries are
safe. A failed fetch is reprocessed once its header row arrives.

    snapshots/   sheet_id=<id>/<snapshot name>/part-<record offset>.csv.gz, or .csv with `plain_csv`
    envelopes/   compressed JSON envelopes of up to 100 events, if the feed is enabled
    summaries/   one JSON document per run
    runs/        run summaries as a table, also used to track processed fetches
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, lit, size, struct, when

from certloom.functions.cells import is_on_roadmap
from certloom.functions.numbers import ceil_div
from certloom.functions.times import format_iso_timestamp, snapshot_name
from certloom.operators.blocks import BLOCK_COLUMN
from certloom.operators.envelopes import (
    BATCH_SIZE,
    batch_events,
    build_envelope,
    build_record_event,
)
from certloom.operators.sheets import FIRST_CERTIFICATION, SheetOptions, Sheets
from certloom.operators.tuning import run_concurrently
from certloom.operators.unpivot import (
    certification_texts,
    sheet_layouts,
    materialize_lines,
    unpivot_lines,
    unpivot_to_csv,
)
from certloom.sinks.folders import Load, OutputFolder
from certloom.sinks.named_files import (
    arrange_for_write,
    id_partition_path,
    write_csv_texts,
    write_empty_csv_files,
)
from certloom.sources.tables import read_tables

OPTIONS = SheetOptions(strip_unknown=True)
RUN_COUNTS = (
    "total_records",
    "roadmap_items",
    "unique_certifications",
    "unique_products",
)


def scheduled_matrix_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: bool = True,
    plain_csv: bool = False,
) -> DataFrame:
    """Convert the sheets fetched since the last call and return one summary per fetch."""
    tables = read_tables(
        spark, data_dir, "sheet_fetches", "sheet_rows", "cert_mappings"
    )
    return run_fetches(
        *tables, OutputFolder(spark, output_dir), feed=feed, plain_csv=plain_csv
    )


def run_fetches(
    fetches: DataFrame,
    rows: DataFrame,
    mappings: DataFrame,
    output: OutputFolder,
    *,
    feed: bool = True,
    plain_csv: bool = False,
) -> DataFrame:
    """Publish the outputs for pending fetches and return the summaries of all runs to date."""
    processed = output.read("runs", "sheet_id bigint, status string")
    candidates = fetches.join(
        processed.filter(col("status") == "success"), "sheet_id", "left_anti"
    )
    sheets = Sheets.from_rows(rows, OPTIONS).only(candidates).with_headers_read()
    succeeded = sheets.headers.select("sheet_id", lit("success").alias("status"))
    fetch_statuses = candidates.join(succeeded, "sheet_id", "left").fillna(
        {"status": "error"}
    )
    pending = fetch_statuses.join(processed, ["sheet_id", "status"], "left_anti")
    lines = materialize_lines(sheets, _run_layouts(fetches, sheets, mappings))

    with output.publish() as load:
        partitioned_lines = arrange_for_write(
            lines, ["sheet_id"], id_partition_path("sheet_id", "snapshot_name")
        )
        write_tasks = [
            lambda: _write_summaries(
                summarize_runs(pending, lines), load, feed, plain_csv
            ),
            lambda: write_csv_texts(
                unpivot_to_csv(partitioned_lines),
                load.path("snapshots"),
                compress=not plain_csv,
            ),
        ]
        if feed:
            write_tasks.append(
                lambda: load.write_envelopes(
                    "envelopes", _batched_envelopes(lines), BATCH_SIZE
                )
            )
        run_concurrently(output.spark, *write_tasks)
    return output.read("runs", key=["sheet_id"])


def summarize_runs(fetch_statuses: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one summary per fetch. Metrics are null for failed runs and zero for successful runs with no records."""
    roadmap_count = size(F.filter(certification_texts(), is_on_roadmap))
    counts = (
        lines.groupBy("sheet_id", "certifications", "product")
        .agg(
            F.sum(size("columns")).alias("records"),
            F.sum(roadmap_count).alias("planned"),
        )
        .groupBy("sheet_id")
        .agg(
            F.sum("records"),
            F.sum("planned"),
            F.max("certifications").cast("long"),
            count("*"),
        )
        .toDF("sheet_id", *RUN_COUNTS)
    )
    metrics = {
        "snapshot_name": snapshot_name("fetched_at"),
        **{name: col(name) for name in RUN_COUNTS},
        "envelopes": ceil_div("total_records", BATCH_SIZE),
    }
    metric_columns = (
        when(col("status") == "success", value).alias(name)
        for name, value in metrics.items()
    )
    with_counts = fetch_statuses.join(counts, "sheet_id", "left").fillna(
        0, subset=RUN_COUNTS
    )
    return with_counts.select(
        "sheet_id", "workbook_id", "fetched_at", "status", *metric_columns
    )


def _run_layouts(fetches: DataFrame, sheets: Sheets, mappings: DataFrame) -> DataFrame:
    """Return each sheet's layout with the run metadata shared by all of its records."""
    run_metadata = {
        "snapshot_name": snapshot_name("fetched_at"),
        "processed_at": format_iso_timestamp("fetched_at"),
        "certifications": size(array_distinct("columns.certification")),
    }
    layouts = sheet_layouts(sheets, mappings).join(
        fetches.select("sheet_id", "fetched_at"), "sheet_id"
    )
    return layouts.withColumns(run_metadata)


def _batched_envelopes(lines: DataFrame) -> DataFrame:
    """Build envelopes of up to 100 events each, ordered by row and column within a sheet."""
    record_no = col("records_before") + col("col_idx") - FIRST_CERTIFICATION + 1
    records = unpivot_lines(lines).withColumn("record_no", record_no)
    batches = batch_events(
        records,
        ["sheet_id", BLOCK_COLUMN, "fetched_at"],
        build_record_event("processed_at"),
    )
    return batches.select(
        "sheet_id", "batch_no", *build_envelope("fetched_at", "events")
    )


def _write_summaries(runs: DataFrame, load: Load, feed: bool, plain_csv: bool) -> None:
    runs = load.write("runs", runs)
    is_success = col("status") == "success"
    documents = runs.select(
        "sheet_id",
        "workbook_id",
        "status",
        format_iso_timestamp("fetched_at").alias("timestamp"),
        when(~is_success, "The sheet has no header row").alias("error"),
        col("total_records").alias("records_processed"),
        "snapshot_name",
        (is_success & lit(feed)).alias("feed_written"),
        when(is_success, struct(*RUN_COUNTS)).alias("summary"),
    )
    load.write_json("summaries", documents)
    empty_runs = runs.filter(col("total_records") == 0)
    path = id_partition_path("sheet_id", "snapshot_name")
    write_empty_csv_files(
        empty_runs, path, load.path("snapshots"), compress=not plain_csv
    )
