"""End-to-end document library sync: download each workbook, convert it and upload the resulting CSV.

Missing or corrupt files are reported without blocking the others.

    downloads/    each download response, with the raw workbook
    quarantine/   unreadable workbooks, with the failure reason
    report/       sync status per workbook
"""

import os
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from certloom.functions.times import timestamp_literal, snapshot_name
from certloom.model import HTTP_OK
from certloom.operators.sheets import TITLE_ROWS, SheetOptions, Sheets
from certloom.operators.tuning import repartition_by_key
from certloom.operators.unpivot import sheet_layouts, materialize_lines, unpivot_to_csv
from certloom.plans.matrix.convert import load_workbooks
from certloom.sinks.folders import OutputFolder
from certloom.sinks.named_files import iter_files, under_long_headings
from certloom.sinks.remote import FolderLibrary, HttpLibrary, Library
from certloom.sources.tables import read_tables
from certloom.sources.workbooks import INVENTORY_TAB

AUTHORIZATION_VARIABLE = "CERTLOOM_LIBRARY_AUTHORIZATION"


def sync_tracked_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    library: str,
    tab: str = INVENTORY_TAB,
    title_rows: int = TITLE_ROWS,
    upload_name: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Sync all previously fetched workbooks with a library: a shared folder or a URL template containing {name}.

    For a URL, the Authorization header is read from CERTLOOM_LIBRARY_AUTHORIZATION. If `upload_name`
    is omitted, uploads are named after the run time to avoid overwriting files in the library.
    """
    fetches, mappings = read_tables(spark, data_dir, "sheet_fetches", "cert_mappings")
    upload_suffix = (
        lit(upload_name) if upload_name else snapshot_name(timestamp_literal(run_time))
    )
    output = OutputFolder(spark, output_dir)
    return sync_workbooks(
        fetches, mappings, open_library(library), output, upload_suffix, tab, title_rows
    )


def open_library(location: str) -> Library:
    """Return a library client for a URL template containing {name} or for a shared folder."""
    is_url = location.startswith(("http://", "https://"))
    return (
        HttpLibrary(location, os.environ[AUTHORIZATION_VARIABLE])
        if is_url
        else FolderLibrary(location)
    )


def sync_workbooks(
    files: DataFrame,
    mappings: DataFrame,
    library: Library,
    output: OutputFolder,
    upload_name: Column,
    tab: str = INVENTORY_TAB,
    title_rows: int = TITLE_ROWS,
) -> DataFrame:
    """Sync each distinct file_name in `files`, uploading '<file_name> - <upload_name>', and return the report."""
    return sync_downloads(
        download_files(files, library),
        mappings,
        library,
        output,
        upload_name,
        tab,
        title_rows,
    )


def sync_downloads(
    downloads: DataFrame,
    mappings: DataFrame,
    library: Library,
    output: OutputFolder,
    upload_name: Column,
    tab: str = INVENTORY_TAB,
    title_rows: int = TITLE_ROWS,
) -> DataFrame:
    """Convert workbooks in the `download_files` output schema, upload their CSV files, and return the report.

    A readable workbook with nothing to upload is reported with the fault 'no_header' or 'no_records'.
    """
    csv_name = concat_ws(" - ", "file_name", upload_name).alias("csv_name")
    is_downloaded = col("download_status") == HTTP_OK
    skip_reason = when(col("header").isNull(), "no_header").when(
        col("records").isNull(), "no_records"
    )
    with output.publish(replace=True) as load:
        downloads = load.write("downloads", downloads)
        rows, faults = load_workbooks(
            downloads.filter(is_downloaded), load, tab, title_rows
        )
        sheets = Sheets.from_rows(
            rows, SheetOptions(title_rows=title_rows)
        ).with_headers_read()
        layouts = sheet_layouts(sheets, mappings).join(
            downloads.select("file_id", csv_name), "file_id"
        )
        lines = materialize_lines(sheets, layouts)
        uploads = load.write("uploads", upload_csv_files(lines, library))
        counts = lines.groupBy("file_id", "csv_name").agg(
            F.sum(size("columns")).alias("records")
        )
        report = (
            downloads.join(faults, "file_id", "left")
            .join(sheets.headers, "file_id", "left")
            .join(counts.join(uploads, "csv_name"), "file_id", "left")
            .withColumn("fault", when(is_downloaded, coalesce("fault", skip_reason)))
            .select(
                "file_name",
                "download_status",
                "fault",
                "records",
                "csv_name",
                "upload_status",
            )
            .fillna({"records": 0})
        )
        return load.write("report", report)


def download_files(files: DataFrame, library: Library) -> DataFrame:
    """Return each file's download_status, content and a generated file_id. Materialize the result before use."""

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "file_name": pa.string(),
                "download_status": pa.int32(),
                "content": pa.binary(),
            }
        )
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                status, content = library.download(name)
                yield pa.record_batch([[name], [status], [content]], schema=schema)

    file_names = repartition_by_key(files.select("file_name").distinct(), "file_name")
    downloads = file_names.mapInArrow(
        download_partition, "file_name string, download_status int, content binary"
    )
    return downloads.withColumn("file_id", monotonically_increasing_id())


def upload_csv_files(lines: DataFrame, library: Library) -> DataFrame:
    """Stream each workbook's records to the library as one CSV file and return csv_name and upload_status."""

    def upload_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"csv_name": pa.string(), "upload_status": pa.int32()})
        for name, chunks in iter_files(batches):
            yield pa.record_batch(
                [[name], [library.upload(name, under_long_headings(chunks))]],
                schema=schema,
            )

    sorted_lines = repartition_by_key(lines, "file_id").sortWithinPartitions(
        "file_id", "row_idx"
    )
    csv_chunks = unpivot_to_csv(sorted_lines.withColumnRenamed("csv_name", "path"))
    return csv_chunks.mapInArrow(upload_partition, "csv_name string, upload_status int")
