"""Write sheet rows to xlsx workbooks. Spark serializes the rows as XML, and tasks stream them into zip archives."""

from collections.abc import Iterable, Iterator
from functools import partial
from io import BytesIO
from xml.sax.saxutils import quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from certloom.functions.text import is_blank
from certloom.operators.tuning import repartition_by_key
from certloom.shipping import register_module_by_value
from certloom.sinks.named_files import write_named_files

register_module_by_value(__name__)

# Office Open XML namespaces and content types for workbook parts.
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_CONTENT_TYPES = (
    f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}.sheet.main+xml"/>'
    f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MEDIA_TYPE_PREFIX}.worksheet+xml"/>'
    "</Types>"
)

# Characters that are invalid in XML or do not round-trip. They are escaped in the form _x001F_.
_UNSAFE_XML_CHARS = r"[\x00-\x08\x0B-\x1F\x{FFFE}\x{FFFF}]"
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}

# Larger worksheets may exceed the standard zip limit, so they use ZIP64, which not all readers support.
_ZIP64_THRESHOLD_BYTES = 128 << 20


def write_workbooks(rows: DataFrame, folder: str, tab: str) -> None:
    """Write (path, row_idx, cells) rows as one workbook per path. Each must fit within the xlsx row limit.

    Every cell is stored as text to prevent formula injection.
    """
    sorted_df = repartition_by_key(rows, "path").sortWithinPartitions("path", "row_idx")
    cells_xml = array_join(transform("cells", _cell_xml), "")
    xml_df = sorted_df.withColumn(
        "text", format_string('<row r="%d">%s</row>', col("row_idx") + 1, cells_xml)
    )
    write_named_files(
        xml_df.withColumn("text", _escape_unsafe_chars(col("text"))),
        folder,
        partial(_zip_workbook, tab=tab),
    )


def _cell_xml(cell: Column) -> Column:
    text = cell
    for character, entity in _ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    inline_string = concat(
        lit('<c t="inlineStr"><is><t xml:space="preserve">'), text, lit("</t></is></c>")
    )
    return when(is_blank(cell), "<c/>").otherwise(inline_string)


def _escape_unsafe_chars(xml: Column) -> Column:
    """Escape XML-unsafe characters, after escaping any literal text that resembles an escape sequence."""
    return aggregate(
        array_distinct(regexp_extract_all(xml, lit(_UNSAFE_XML_CHARS), 0)),
        regexp_replace(xml, "_(?=x[0-9A-Fa-f]{4})", "_x005F_"),
        lambda text, character: replace(
            text, character, format_string("_x%04X_", F.ascii(character))
        ),
    )


def _zip_workbook(rows: Iterable[bytes], tab: str) -> Iterator[bytes]:
    """Build a single-sheet workbook with deterministic output bytes. Runs on executors."""
    sheets = f'<sheets><sheet name={quoteattr(tab)} sheetId="1" r:id="rId1"/></sheets>'
    parts = {
        "[Content_Types].xml": _CONTENT_TYPES,
        "_rels/.rels": _relationship_xml("officeDocument", "xl/workbook.xml"),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{sheets}</workbook>',
        "xl/_rels/workbook.xml.rels": _relationship_xml(
            "worksheet", "worksheets/sheet1.xml"
        ),
    }
    rows = iter(rows)
    row_buffer = bytearray()
    content = BytesIO()
    while (
        len(row_buffer) < _ZIP64_THRESHOLD_BYTES
        and (chunk := next(rows, None)) is not None
    ):
        row_buffer += chunk
    with ZipFile(content, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            with archive.open(name, "w") as part:
                part.write(text.encode())
        with archive.open(
            "xl/worksheets/sheet1.xml",
            "w",
            force_zip64=len(row_buffer) >= _ZIP64_THRESHOLD_BYTES,
        ) as worksheet:
            worksheet.write(
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'.encode()
            )
            worksheet.write(row_buffer)
            worksheet.writelines(rows)
            worksheet.write(b"</sheetData></worksheet>")
    yield content.getvalue()


def _relationship_xml(rel_type: str, target: str) -> str:
    relationship = f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
    return f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{relationship}</Relationships>'
