"""Main job: unpivot wide sheets into one classified, mapped record per product line and certification.

Sheets are read from a table of rows, xlsx workbooks or CSV exports. Each run publishes the
following, replacing the previous run's output:

    records/                  a folder of CSV parts per sheet
    unknown_certifications/   one JSON file per sheet that has unmapped columns
    skipped_sheets/           sheets without a header
    quarantine/               unreadable files, with their full content and failure reason
    input_files/              the id assigned to each file, when reading from a folder
    *_events/                 record, summary and log envelopes, if the feed is enabled

Envelopes are timestamped with `run_time`, which defaults to the current time. A rerun with the same
`run_time` writes identical envelopes, which `outbox_delivery` does not resend.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, format_string, lit

from certloom.functions.log_lines import format_generated_message
from certloom.functions.times import (
    SNAPSHOT_FILE_PREFIX,
    timestamp_literal,
    format_iso_timestamp,
)
from certloom.model import FIELDS
from certloom.operators.envelopes import (
    build_envelope,
    build_log_envelope,
    build_record_event,
    build_summary_envelope,
)
from certloom.operators.profile import profile_records
from certloom.operators.sheets import DEFAULT_OPTIONS, TITLE_ROWS, SheetOptions, Sheets
from certloom.operators.tuning import run_concurrently, spread
from certloom.operators.unpivot import (
    sheet_layouts,
    materialize_lines,
    unpivot_lines,
    unpivot_to_csv,
)
from certloom.plans.matrix.unknown import unknown_certifications, write_unknown_report
from certloom.sinks.folders import Load, OutputFolder
from certloom.sinks.named_files import (
    arrange_for_write,
    id_partition_path,
    write_csv_texts,
)
from certloom.sinks.scratch import materialize
from certloom.sources.files import read_object_folder, read_workbook_folder
from certloom.sources.sheet_exports import validate_exports, export_rows
from certloom.sources.tables import read_table, read_tables
from certloom.sources.workbooks import INVENTORY_TAB, decode_workbooks

RECORDS_FILE = f"{SNAPSHOT_FILE_PREFIX}.csv"


class Conversion(NamedTuple):
    """Conversion result: sheets with loaded headers, their materialized lines, and sheets skipped as headerless."""

    sheets: Sheets
    lines: DataFrame
    skipped: DataFrame

    def records(self) -> DataFrame:
        """Return the unpivoted records with the sheet key, row_idx, col_idx and the eleven record fields."""
        return unpivot_lines(self.lines).select(
            *self.sheets.key, "row_idx", "col_idx", *FIELDS
        )


def matrix_to_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    title_rows: int = TITLE_ROWS,
    fill_within_product: bool = False,
    aliases: Sequence[str] = (),
    certifications: Sequence[str] = (),
    feed: bool = False,
    run_time: datetime | None = None,
) -> DataFrame:
    """Convert every sheet to long-format records and write them as CSV, partitioned by sheet.

    `aliases` such as 'Product Area=Product_Area' rename headings, and `certifications` selects columns.
    """
    rows, mappings = read_tables(spark, data_dir, "sheet_rows", "cert_mappings")
    options = SheetOptions.parse(
        aliases,
        certifications,
        title_rows=title_rows,
        fill_within_product=fill_within_product,
    )
    with OutputFolder(spark, output_dir).publish(replace=True) as load:
        return _finalize_conversion(
            convert_sheets(rows, mappings, load, options), load, feed, run_time
        )


def workbook_to_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    workbook_dir: str | None = None,
    tab: str = INVENTORY_TAB,
    title_rows: int = TITLE_ROWS,
    aliases: Sequence[str] = (),
    certifications: Sequence[str] = (),
    feed: bool = False,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the main job on xlsx workbooks from the `workbook_files` table, or from `workbook_dir` if given."""
    mappings = read_table(spark, data_dir, "cert_mappings")
    options = SheetOptions.parse(aliases, certifications, title_rows=title_rows)
    files = read_workbooks(spark, data_dir, workbook_dir)
    with OutputFolder(spark, output_dir).publish(replace=True) as load:
        if workbook_dir:
            load.write_json("input_files", files.drop("content"))
        rows, _ = load_workbooks(files, load, tab, title_rows)
        return _finalize_conversion(
            convert_sheets(rows, mappings, load, options), load, feed, run_time
        )


def export_to_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str,
    title_rows: int = TITLE_ROWS,
    aliases: Sequence[str] = (),
    certifications: Sequence[str] = (),
    feed: bool = False,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the main job on wide sheets exported as CSV files in `export_dir`."""
    mappings = read_table(spark, data_dir, "cert_mappings")
    options = SheetOptions.parse(aliases, certifications, title_rows=title_rows)
    files = validate_exports(read_object_folder(spark, export_dir).drop("first_record"))
    with OutputFolder(spark, output_dir).publish(replace=True) as load:
        load.write_json("input_files", files.drop("content", "fault"))
        load.write("quarantine", files.filter(col("fault").isNotNull()))
        rows = materialize(export_rows(files), "exports")
        return _finalize_conversion(
            convert_sheets(rows, mappings, load, options), load, feed, run_time
        )


def read_workbooks(
    spark: SparkSession, data_dir: str, workbook_dir: str | None
) -> DataFrame:
    """Read xlsx files from `workbook_dir` if given, otherwise from the `workbook_files` table."""
    return (
        read_workbook_folder(spark, workbook_dir)
        if workbook_dir
        else read_table(spark, data_dir, "workbook_files")
    )


def load_workbooks(
    files: DataFrame, load: Load, tab: str = INVENTORY_TAB, title_rows: int = TITLE_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Read and decode each workbook once, quarantine failures, and return the sheet rows and the faults."""
    decoded = materialize(
        decode_workbooks(spread(files, "file_id"), tab, title_rows), "workbooks"
    )
    has_fault = col("fault").isNotNull()
    quarantine = load.write(
        "quarantine", decoded.filter(has_fault).drop("row_idx", "cells")
    )
    return decoded.filter(~has_fault).select(
        "file_id", "row_idx", "cells"
    ), quarantine.select("file_id", "fault")


def convert_sheets(
    rows: DataFrame,
    mappings: DataFrame,
    load: Load,
    options: SheetOptions = DEFAULT_OPTIONS,
) -> Conversion:
    """Write records, unknown certifications and skipped sheets to `load`. The sheet key must be a single column.

    Cells are scanned twice, for headers and for data; everything else is derived from the materialized lines.
    """
    sheets = Sheets.from_rows(rows, options).with_headers_read()
    (key_column,) = sheets.key
    lines = materialize_lines(sheets, sheet_layouts(sheets, mappings))
    partitioned_lines = arrange_for_write(
        lines, [key_column], id_partition_path(key_column, lit(RECORDS_FILE))
    )
    unknown_report = unknown_certifications(
        sheets, mappings, lines.select(key_column).distinct()
    )
    skipped = _sheets_without_header(rows, key_column, options)
    run_concurrently(
        rows.sparkSession,
        lambda: write_csv_texts(
            unpivot_to_csv(partitioned_lines), load.path("records")
        ),
        lambda: write_unknown_report(unknown_report, key_column, load),
        lambda: load.write_json("skipped_sheets", skipped),
    )
    return Conversion(sheets, lines, skipped)


def _finalize_conversion(
    conversion: Conversion, load: Load, feed: bool, run_time: datetime | None
) -> DataFrame:
    if feed:
        _write_feed(conversion, load, timestamp_literal(run_time))
    return conversion.records()


def _sheets_without_header(
    rows: DataFrame, key_column: str, options: SheetOptions
) -> DataFrame:
    """Return the non-empty sheets that have no row at the expected header index."""
    return (
        rows.groupBy(key_column)
        .agg(bool_or(col("row_idx") == options.title_rows).alias("has_header"))
        .filter(~col("has_header"))
        .select(key_column, lit("no_header").alias("fault"))
    )


def _write_feed(conversion: Conversion, load: Load, run_ts: Column) -> None:
    """Write one envelope per record, plus a summary and a log line per sheet."""
    sheets = conversion.sheets
    records = conversion.records()
    skipped = conversion.skipped
    (key_column,) = sheets.key
    summaries = materialize(
        profile_records(records, [key_column], all_groups=sheets.headers), "summaries"
    )
    error_message = format_string("❌ Sheet unreadable: no header in %s", key_column)
    error_logs = skipped.select(
        key_column, *build_log_envelope(run_ts, lit("error"), error_message)
    )
    info_logs = summaries.select(
        key_column,
        *build_log_envelope(
            run_ts, lit("info"), format_generated_message("total_records")
        ),
    )
    record_envelope = build_envelope(
        run_ts, build_record_event(format_iso_timestamp(run_ts))
    )
    load.write_envelopes(
        "record_events",
        records.select(key_column, "row_idx", "col_idx", *record_envelope),
    )
    load.write_json(
        "summary_events", summaries.select(key_column, *build_summary_envelope(run_ts))
    )
    load.write_json("log_events", info_logs.unionByName(error_logs))
