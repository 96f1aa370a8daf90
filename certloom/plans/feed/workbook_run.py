"""End-to-end pipeline: convert each workbook, store its CSV, deliver its feed and report the results.

    converted/   same output as `workbook_to_records`, published before any events are posted
    delivery/    same output as `collector_delivery`; each workbook is sent as a snapshot taken at the run time
    reports/     one JSON document per workbook
    uploads/     the upload response for each CSV, if a library is given

Rerunning with the same run time resumes the delivery.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit, when

from certloom.functions.times import timestamp_literal
from certloom.model import FIELDS, RECORD_KEYS, SNAPSHOT_KEYS
from certloom.operators.joins import join_facts
from certloom.operators.profile import DISTRIBUTIONS
from certloom.operators.sheets import FIRST_CERTIFICATION, TITLE_ROWS, SheetOptions
from certloom.operators.unpivot import unpivot_lines
from certloom.plans.feed.delivery import (
    DEFAULT_DELIVERY_OPTIONS,
    DeliveryOptions,
    deliver_feeds,
    with_delivery_counts,
    open_collector,
    build_record_requests,
)
from certloom.plans.feed.events import SUMMARY_COUNTS, summary_envelopes
from certloom.plans.matrix.convert import (
    RECORDS_FILE,
    Conversion,
    convert_sheets,
    load_workbooks,
    read_workbooks,
)
from certloom.plans.matrix.sync import open_library, upload_csv_files
from certloom.sinks.folders import OutputFolder
from certloom.sinks.remote import CollectorUnreachable
from certloom.sinks.scratch import materialize
from certloom.sources.tables import SCHEMAS, read_table
from certloom.sources.workbooks import INVENTORY_TAB

# Envelopes sent in addition to the records: the start log event, the summary and the end log event.
FRAMING_ENVELOPES = 3


def workbook_delivery_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    posting: DeliveryOptions = DEFAULT_DELIVERY_OPTIONS,
    *,
    workbook_dir: str | None = None,
    tab: str = INVENTORY_TAB,
    title_rows: int = TITLE_ROWS,
    run_time: datetime | None = None,
    collector_url: str | None = None,
    library: str | None = None,
    upload_name: str = RECORDS_FILE,
) -> DataFrame:
    """Convert each workbook, post its records individually, and return a delivery report per workbook.

    Workbooks are read from `workbook_dir` if given, otherwise from the table. Without a `collector_url` this is
    a dry run. If `library` is set, each CSV is uploaded as '<file_id> <file_name> - <upload_name>'.
    """
    files = read_workbooks(spark, data_dir, workbook_dir)
    output = OutputFolder(spark, output_dir)
    with output.subfolder("converted").publish(replace=True) as load:
        rows, load_errors = load_workbooks(files, load, tab, title_rows)
        mappings = read_table(spark, data_dir, "cert_mappings")
        conversion = convert_sheets(
            rows, mappings, load, SheetOptions(title_rows=title_rows)
        )

    snapshots, records = _as_snapshots(conversion, timestamp_literal(run_time))
    empty_settings = spark.createDataFrame([], SCHEMAS["feed_settings"]).limit(0)
    delivery_output = output.subfolder("delivery")
    summaries = materialize(
        summary_envelopes(records, empty_settings, snapshots), "summaries"
    )
    requests = build_record_requests(records, empty_settings, per_record=True)
    collector = open_collector(collector_url)
    try:
        deliver_feeds(requests, summaries, collector, delivery_output, posting)
        status_override = None if collector else "dry_run"
    except CollectorUnreachable:
        status_override = "unreachable"

    reports = materialize(
        _build_reports(
            files,
            load_errors,
            with_delivery_counts(summaries, delivery_output),
            status_override,
        ),
        "reports",
    )
    with output.publish(replace=True) as load:
        if library:
            csv_name = format_string(
                "%d %s - %s", "file_id", "file_name", lit(upload_name)
            ).alias("csv_name")
            lines = join_facts(
                conversion.lines, files.select("file_id", csv_name), ["file_id"]
            )
            load.write("uploads", upload_csv_files(lines, open_library(library)))
        load.write_json("reports", reports)
    return reports


def _as_snapshots(
    conversion: Conversion, run_time: Column
) -> tuple[DataFrame, DataFrame]:
    """Return snapshot keys and sequentially numbered records, treating each workbook with a header as an inventory."""
    snapshot_columns = {"inventory_id": col("file_id"), "snapshot_ts": run_time}
    record_index = col("records_before") + col("col_idx") - FIRST_CERTIFICATION
    records = unpivot_lines(conversion.lines).withColumns(
        {**snapshot_columns, "row_idx": record_index}
    )
    return conversion.sheets.headers.withColumns(snapshot_columns).select(
        *SNAPSHOT_KEYS
    ), records.select(*RECORD_KEYS, *FIELDS)


def _build_reports(
    files: DataFrame,
    load_errors: DataFrame,
    feeds: DataFrame,
    status_override: str | None,
) -> DataFrame:
    total = col("total_records")
    sent = col("sent")
    failed = col("failed")
    error_kind = (
        when(col("fault") == "missing_tab", "no_tab")
        .when(col("fault").isNotNull(), "unreadable")
        .when(total.isNull(), "no_header")
    )
    delivery_status = coalesce(
        lit(status_override), when(sent == total, "complete").otherwise("incomplete")
    )
    feeds = feeds.withColumnRenamed("inventory_id", "file_id").withColumn(
        "delivery", delivery_status
    )
    return (
        files.join(load_errors, "file_id", "left")
        .join(feeds, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            error_kind.alias("error_kind"),
            *SUMMARY_COUNTS,
            *DISTRIBUTIONS,
            (total + FRAMING_ENVELOPES).alias("envelopes"),
            sent.alias("events_sent"),
            failed.alias("events_failed"),
            (total - sent - failed).alias("events_unsent"),
            "delivery",
        )
    )
