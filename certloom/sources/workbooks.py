"""Read sheet rows from xlsx workbooks.

Spark has no xlsx data source, so each task unzips the files in its partition and emits the raw cell
text. All layout-dependent processing happens downstream, in Spark.
"""

import posixpath
import re
import zlib
from collections.abc import Iterator
from io import BytesIO
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from certloom.operators.sheets import TITLE_ROWS
from certloom.shipping import register_module_by_value

register_module_by_value(__name__)

INVENTORY_TAB = "Compliance Inventory"

# Worksheet size limits of the xlsx format. A cell outside them marks the file as corrupt.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
_ROWS_PER_BATCH = 4096

# xlsx escape sequences for characters that are invalid in XML, such as _x001F_. Surrogates stay escaped.
_ESCAPE = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    ParseError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)
_DECODED_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "row_idx": pa.int64(),
        "cells": pa.list_(pa.string()),
        "file_name": pa.string(),
        "content": pa.binary(),
        "fault": pa.string(),
    }
)


def decode_workbooks(
    files: DataFrame, tab: str = INVENTORY_TAB, header_row: int = TITLE_ROWS
) -> DataFrame:
    """Decode one tab of each workbook into (file_id, row_idx, cells) rows.

    The header row is padded to the width of the tab's used range; other rows end at their last value.
    An invalid file yields a single row with its file_name and content, and `fault` set to 'no_content',
    'unreadable' or 'missing_tab'.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for i in range(len(batch)):
                for row in _iter_sheet_rows(
                    batch.slice(i, 1).to_pylist()[0], tab, header_row
                ):
                    buffer.append(row)
                    if len(buffer) == _ROWS_PER_BATCH or "fault" in row:
                        yield pa.RecordBatch.from_pylist(buffer, _DECODED_SCHEMA)
                        buffer = []
        yield pa.RecordBatch.from_pylist(buffer, _DECODED_SCHEMA)

    return files.select("file_id", "file_name", "content").mapInArrow(
        decode_batches, from_arrow_schema(_DECODED_SCHEMA)
    )


def _iter_sheet_rows(file: dict, tab: str, header_row: int) -> Iterator[dict]:
    """Yield every row in the tab's used range, or a single error row if the file is invalid."""
    if file["content"] is None:
        yield {**file, "fault": "no_content"}
        return
    try:
        with ZipFile(BytesIO(file["content"])) as archive:
            values = _read_tab(archive, tab)
    except _CORRUPT_WORKBOOK_ERRORS:
        yield {**file, "fault": "unreadable"}
        return
    if values is None:
        yield {**file, "fault": "missing_tab"}
        return
    for row_idx in range(max(values, default=-1) + 1):
        row = values.get(row_idx, {})
        last_column = (
            max(map(max, values.values()))
            if row_idx == header_row
            else max(row, default=-1)
        )
        yield {
            "file_id": file["file_id"],
            "row_idx": row_idx,
            "cells": list(map(row.get, range(last_column + 1))),
        }


def _read_tab(archive: ZipFile, tab: str) -> dict[int, dict[int, str]] | None:
    """Return the tab's non-empty cell text by row and column index, or None if the tab does not exist."""
    workbook = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook)
    for sheet in fromstring(archive.read(workbook)).iterfind("{*}sheets/{*}sheet"):
        attributes = {_get_local_name(key): value for key, value in sheet.items()}
        if attributes["name"] == tab:
            string_items = (
                _iter_elements(archive, parts["sharedStrings"], "si")
                if "sharedStrings" in parts
                else ()
            )
            return _read_cells(
                archive,
                parts[attributes["id"]],
                [_join_text_runs(item) for item in string_items],
            )
    return None


def _read_cells(
    archive: ZipFile, part: str, shared_strings: list[str]
) -> dict[int, dict[int, str]]:
    values: dict[int, dict[int, str]] = {}
    row_idx = -1
    for row in _iter_elements(archive, part, "row"):
        row_idx = int(row.get("r")) - 1 if row.get("r") else row_idx + 1
        col_idx = -1
        for cell in row:
            col_idx = (
                _parse_column_index(cell.get("r")) if cell.get("r") else col_idx + 1
            )
            if not (0 <= row_idx < MAX_ROWS and 0 <= col_idx < MAX_COLUMNS):
                raise ValueError("cell outside the worksheet")
            if text := _get_cell_text(cell, shared_strings):
                values.setdefault(row_idx, {})[col_idx] = text
    return values


def _get_cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    for child in cell:
        name = _get_local_name(child.tag)
        if name == "is":
            return _join_text_runs(child)
        if name == "v" and child.text:
            if cell_type == "s":
                return shared_strings[int(child.text)]
            return str(child.text in ("1", "true")) if cell_type == "b" else child.text
    return None


def _join_text_runs(item: Element) -> str:
    """Concatenate and unescape a string's rich text runs, skipping phonetic hints."""
    nodes = (
        node
        for child in item
        for node in (child if _get_local_name(child.tag) == "r" else (child,))
    )
    text = "".join(
        node.text or "" for node in nodes if _get_local_name(node.tag) == "t"
    )
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths of a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        member = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            member
        )
    return targets


def _iter_elements(archive: ZipFile, part: str, name: str) -> Iterator[Element]:
    """Stream a part's elements with the given local name, clearing each after use to free memory."""
    with archive.open(part) as stream:
        for _, element in iterparse(stream):
            if _get_local_name(element.tag) == name:
                yield element
                element.clear()


def _parse_column_index(cell_ref: str) -> int:
    """Return the zero-based column index of a cell reference, e.g. 0 for A7 and 26 for AA7."""
    column_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


def _get_local_name(tag: str) -> str:
    return tag.rpartition("}")[2]
