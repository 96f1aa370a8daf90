"""Test helpers for building small inputs and reading results."""

import csv
import gzip
import io
import json
import re
from datetime import datetime, timedelta, timezone
from io import BytesIO
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from certloom.model import FIELDS
from certloom.operators.sheets import LEADING_HEADINGS
from certloom.sources.tables import SCHEMAS

CERT_MAPPINGS = [
    ("Alpha", 0, "Global", "", ""),
    ("Beta 1.2", 1, "North", "Public", "Towns"),
    ("Gamma (Isles)", 2, "North", "Public", "Towns"),
]
FIRST_PART = "part-0000000000000.csv"
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def june(day: int, hour: int = 6, minute: float = 0, second: float = 0) -> datetime:
    """Return a UTC timestamp in June 2026."""
    return datetime(2026, 6, day, hour, tzinfo=timezone.utc) + timedelta(
        minutes=minute, seconds=second
    )


def make_sheet(
    sheet_id: int, certifications: list, *data_rows: list, leading=LEADING_HEADINGS
) -> list[tuple]:
    """Build the rows of a sheet: a title, the header at row index 3, then the data rows."""
    indexed_rows = enumerate([[*leading, *certifications], *data_rows], start=3)
    return [
        (sheet_id, 0, ["Title"]),
        *((sheet_id, row_idx, cells) for row_idx, cells in indexed_rows),
    ]


def line(product, *cells, feature="F", area="A", infrastructure="I") -> list:
    """Build the cells of a data row in the default layout."""
    return ["✓", product, feature, area, infrastructure, *cells]


def make_record(
    inventory_id,
    snapshot_ts,
    row_idx,
    product="P",
    status="Compliant",
    quarter="",
    **overrides,
) -> tuple:
    """Build an inventory_records row with valid defaults and optional field overrides."""
    values = (
        dict(
            zip(
                FIELDS,
                (
                    product,
                    "F",
                    "A",
                    "I",
                    "Global",
                    "",
                    "",
                    "Alpha",
                    status,
                    quarter,
                    "",
                ),
            )
        )
        | overrides
    )
    return (inventory_id, snapshot_ts, row_idx, *values.values())


def make_snapshot(inventory_id, snapshot_ts, *row_overrides: dict) -> list[tuple]:
    """Build the rows of one snapshot, each from a dict of overrides to the `make_record` defaults."""
    return [
        make_record(inventory_id, snapshot_ts, row_idx, **fields)
        for row_idx, fields in enumerate(row_overrides)
    ]


def make_run(
    execution_id,
    ts,
    status="success",
    duration_ms=1000.0,
    function="f",
    retry_of=None,
    delay=1,
) -> tuple:
    """Build a function_runs row received `delay` seconds after the execution ended."""
    return (
        execution_id,
        function,
        ts,
        status,
        duration_ms,
        retry_of,
        ts + timedelta(seconds=delay),
    )


def make_log(log_id, execution_id, ts, message, level="info", function="f") -> tuple:
    """Build a run_logs row."""
    return (
        log_id,
        execution_id,
        function,
        ts,
        level,
        message,
        ts + timedelta(seconds=1),
    )


def make_workbook(tabs: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an xlsx file from each tab's <row> elements. Parts are numbered in reverse, as order must not matter."""
    parts = {
        f"xl/worksheets/sheet{len(tabs) - i}.xml": rows
        for i, rows in enumerate(tabs.values())
    }
    entries = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(tabs)
    )
    relationships = [("worksheet", f"/{part}") for part in parts] + [
        ("sharedStrings", "sharedStrings.xml")
    ]
    content = BytesIO()
    with ZipFile(content, "w", ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels",
            _make_relationships_xml([("officeDocument", "xl/workbook.xml")]),
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", _make_relationships_xml(relationships)
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>"
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{entries}</sheets></workbook>',
        )
        for part, rows in parts.items():
            archive.writestr(
                part,
                f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>",
            )
    return content.getvalue()


def make_xlsx_row(row_number: int, texts: list[str], extra_cells_xml: str = "") -> str:
    """Build a <row> of inline strings starting at column A, followed by `extra_cells_xml`."""
    escaped_texts = (
        re.sub("[\x0b-\x1f]", lambda match: f"_x{ord(match[0]):04X}_", escape(text))
        for text in texts
    )
    cells = "".join(
        f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in escaped_texts
    )
    return f'<row r="{row_number}">{cells}{extra_cells_xml}</row>'


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a DDL string or the name of an input table."""
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(", "))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    folder.mkdir(exist_ok=True)
    for name, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_files(*folders: str) -> dict[str, Path]:
    """Return the non-hidden files under the given folders, keyed by relative path. Paths must be unique."""
    found = [
        (folder, path)
        for folder in folders
        for path in sorted(Path(folder).rglob("[!._]*"))
        if path.is_file()
    ]
    files = {str(path.relative_to(folder)): path for folder, path in found}
    assert len(files) == len(found)
    return files


def read_file_bytes(path: Path) -> bytes:
    """Read a file's bytes, decompressing them if its name ends in .gz."""
    return (
        gzip.decompress(path.read_bytes())
        if path.suffix == ".gz"
        else path.read_bytes()
    )


def read_json_lines(*folders: str) -> list[dict]:
    return [
        json.loads(text)
        for path in list_files(*folders).values()
        for text in read_file_bytes(path).splitlines()
    ]


def read_csv_rows(path: Path) -> list[list[str]]:
    return list(
        csv.reader(io.StringIO(read_file_bytes(Path(path)).decode(), newline=""))
    )


def read_csv_records(folder: Path | str) -> list[list[str]]:
    """Read the records of all CSV files under a folder in path order, skipping header rows."""
    return [
        fields
        for part in list_files(folder).values()
        for fields in read_csv_rows(part)[1:]
    ]


def _make_relationships_xml(relationships: list[tuple[str, str]]) -> str:
    entries = (
        f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{''.join(entries)}</Relationships>"
