"""Tests for reading xlsx workbooks from a table, folder or document library, and for writing them."""

import re
from io import BytesIO
from xml.dom.minidom import parseString
from zipfile import BadZipFile, ZipFile

from certloom.operators.sheets import LEADING_HEADINGS
from certloom.plans.matrix import reverse
from certloom.plans.matrix.convert import RECORDS_FILE, workbook_to_records
from certloom.plans.matrix.reverse import records_to_workbooks
from certloom.plans.matrix.sync import sync_tracked_workbooks
from certloom.sinks.workbooks import write_workbooks
from certloom.sources.files import read_workbook_folder
from certloom.sources.workbooks import INVENTORY_TAB, decode_workbooks
from certloom.statements import render_statement
from tests.builders import (
    FIRST_PART,
    CERT_MAPPINGS,
    read_csv_rows,
    list_files,
    make_df,
    june,
    line,
    make_record,
    collect_sorted_rows,
    read_input_rows,
    make_workbook,
    make_xlsx_row,
)
from tests.compare import assert_same_rows, connect

PLAIN_TAB = (
    make_xlsx_row(4, [*LEADING_HEADINGS, "Alpha"])
    + make_xlsx_row(5, line("P", "Yes"))
    + make_xlsx_row(6, line("Q", "No"))
)


def read_with_dom(content: bytes) -> dict[tuple[int, int], str]:
    """Return the inventory tab's non-empty cell values by (row, column), using a naive reference parser."""
    archive = ZipFile(BytesIO(content))

    def find_elements(part, tag):
        return (
            parseString(archive.read(part)).getElementsByTagNameNS("*", tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag):
        return "".join(
            child.data
            for node in element.getElementsByTagNameNS("*", tag)
            for child in node.childNodes
        )

    rel_ids_by_tab = {
        tab.getAttribute("name"): tab.getAttribute("r:id")
        for tab in find_elements("xl/workbook.xml", "sheet")
    }
    parts_by_rel_id = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = {
        str(idx): get_text(item, "t")
        for idx, item in enumerate(find_elements("xl/sharedStrings.xml", "si"))
    }
    lookups_by_cell_type = {"s": shared_strings, "b": {"0": "False", "1": "True"}}
    cell_values = {}
    for cell in find_elements(
        parts_by_rel_id.get(rel_ids_by_tab.get(INVENTORY_TAB)), "c"
    ):
        col_letters, row_number = re.fullmatch(
            "([A-Z]+)([0-9]+)", cell.getAttribute("r")
        ).groups()
        col_number = sum(
            26**power * (ord(letter) - 64)
            for power, letter in enumerate(reversed(col_letters))
        )
        raw_value = get_text(cell, "v") or get_text(cell, "t")
        cell_values[int(row_number) - 1, col_number - 1] = lookups_by_cell_type.get(
            cell.getAttribute("t"), {}
        ).get(raw_value, raw_value)
    return {address: text for address, text in cell_values.items() if text}


def test_stored_workbook_records_match_sql_reference(spark, medium_dir, tables):
    sheet_rows = []
    for file in read_input_rows(medium_dir, "workbook_files"):
        try:
            cell_values = read_with_dom(file["content"] or b"")
        except BadZipFile:
            continue
        height, width = (
            max((address[axis] + 1 for address in cell_values), default=0)
            for axis in (0, 1)
        )
        sheet_rows += [
            (
                file["file_id"],
                row_idx,
                [cell_values.get((row_idx, col_idx)) for col_idx in range(width)],
            )
            for row_idx in range(height)
        ]
    mappings = [
        tuple(entry.values()) for entry in read_input_rows(medium_dir, "cert_mappings")
    ]
    conn = connect(
        tables(sheet_rows=sheet_rows, cert_mappings=mappings),
        ["sheet_rows", "cert_mappings"],
    )

    expected = conn.sql(render_statement("matrix_to_records")).to_arrow_table()
    records_df = workbook_to_records(spark, medium_dir).withColumnRenamed(
        "file_id", "sheet_id"
    )
    assert expected.num_rows > 0
    assert_same_rows(records_df.toArrow(), expected)


def test_decodes_all_cell_types_as_text_within_used_range(spark):
    shared_strings_xml = (
        "<si><t> a </t></si>"
        "<si><r><t>b</t></r><r><rPr><b/></rPr><t>old</t></r><rPh><t>hint</t></rPh></si>"
        "<si><t/></si>"
    )
    tab_xml = (
        '<row r="1"><c r="B1" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AA1" t="s"><v>2</v></c></row>'
        '<row r="3"><c r="A3"><v>1.50</v></c><c r="B3" t="b"><v>1</v></c><c r="C3" t="b"><v>0</v></c></row>'
        '<row><c t="str"><f>A1</f><v>x &amp; y</v></c><c r="D4" t="inlineStr"><is><t>two\nlines</t></is></c></row>'
        '<row r="9"><c r="F9"/></row>'
    )
    content = make_workbook(
        {"Read me": PLAIN_TAB, INVENTORY_TAB: tab_xml}, shared_strings_xml
    )
    files_df = make_df(spark, "workbook_files", [(1, "a.xlsx", content)])
    assert collect_sorted_rows(decode_workbooks(files_df), "row_idx", "cells") == [
        (0, [None, " a ", "bold"]),
        (1, []),
        (2, ["1.50", "True", "False"]),
        (3, ["x & y", None, None, "two\nlines"]),
    ]


def test_outlier_cell_widens_only_header_and_its_own_row(spark):
    outlier_row_xml = '<row r="2000"><c r="XFD2000"><v>1</v></c></row>'
    files_df = make_df(
        spark,
        "workbook_files",
        [(1, "a.xlsx", make_workbook({INVENTORY_TAB: PLAIN_TAB + outlier_row_xml}))],
    )
    widths = {
        row_idx: len(cells)
        for row_idx, cells in collect_sorted_rows(
            decode_workbooks(files_df), "row_idx", "cells"
        )
    }
    assert widths == dict.fromkeys(range(2000), 0) | {
        3: 16_384,
        4: 6,
        5: 6,
        1999: 16_384,
    }


def test_stored_sheets_round_trip_through_xlsx(spark, small_dir):
    rows = read_input_rows(small_dir, "sheet_rows")
    xml_by_sheet_id = dict.fromkeys((row["sheet_id"] for row in rows), "")
    for row in rows:
        xml_by_sheet_id[row["sheet_id"]] += make_xlsx_row(
            row["row_idx"] + 1, [cell or "" for cell in row["cells"]]
        )
    workbooks = [
        (sheet_id, "a.xlsx", make_workbook({INVENTORY_TAB: tab_xml}))
        for sheet_id, tab_xml in xml_by_sheet_id.items()
    ]
    files_df = make_df(spark, "workbook_files", workbooks)

    def index_non_empty_cells(sheet_rows):
        return {
            (sheet_id, row_idx, col_idx): text
            for sheet_id, row_idx, cells in sheet_rows
            for col_idx, text in enumerate(cells)
            if text
        }

    decoded_rows = collect_sorted_rows(
        decode_workbooks(files_df), "file_id", "row_idx", "cells"
    )
    assert index_non_empty_cells(decoded_rows) == index_non_empty_cells(
        row.values() for row in rows
    )


def test_quarantines_invalid_workbooks_and_converts_valid_ones(spark, tables, output):
    # Synthetic files, deliberately corrupted for this test.
    valid_workbook = make_workbook({INVENTORY_TAB: PLAIN_TAB})
    non_workbook_zip = BytesIO()
    with ZipFile(non_workbook_zip, "w") as archive:
        archive.writestr("notes.txt", "no workbook")
    corrupt_workbooks = [
        valid_workbook[:-40],
        b"<html>",
        non_workbook_zip.getvalue(),
        make_workbook({INVENTORY_TAB: PLAIN_TAB + "<row>"}),
    ]
    contents = [
        valid_workbook,
        None,
        make_workbook({f"{INVENTORY_TAB} (2)": PLAIN_TAB}),
        *corrupt_workbooks,
    ]
    files = [
        (file_id, f"{file_id}.xlsx", content)
        for file_id, content in enumerate(contents)
    ]
    records_df = workbook_to_records(
        spark, tables(workbook_files=files, cert_mappings=CERT_MAPPINGS), output.path
    )

    statuses = collect_sorted_rows(
        records_df, "file_id", "row_idx", "col_idx", "compliance_status"
    )
    assert statuses == [(0, 4, 5, "Compliant"), (0, 5, 5, "Not Compliant")]
    assert list(list_files(*output.paths("records"))) == [
        f"file_id=0/{RECORDS_FILE}/{FIRST_PART}"
    ]
    expected_faults = ["no_content", "missing_tab"] + ["unreadable"] * len(
        corrupt_workbooks
    )
    assert collect_sorted_rows(output.read("quarantine")) == [
        (*file, fault) for file, fault in zip(files[1:], expected_faults)
    ]


def test_reads_from_custom_workbook_dir_and_tab(spark, tables, tmp_path):
    (tmp_path / "team a.xlsx").write_bytes(make_workbook({"Ours": PLAIN_TAB}))
    records_df = workbook_to_records(
        spark,
        tables(cert_mappings=CERT_MAPPINGS),
        workbook_dir=str(tmp_path),
        tab="Ours",
    )
    assert collect_sorted_rows(records_df, "product") == [("P",), ("Q",)]


def test_tracked_workbooks_are_downloaded_converted_and_uploaded(
    spark, tables, tmp_path
):
    library = tmp_path / "library"
    library.mkdir()
    xml_by_file_name = {
        "über.xlsx": PLAIN_TAB,
        "title.xlsx": make_xlsx_row(1, ["Title"]),
        "new.xlsx": make_xlsx_row(4, ["Product"]),
    }
    for name, tab_xml in xml_by_file_name.items():
        (library / name).write_bytes(make_workbook({INVENTORY_TAB: tab_xml}))
    (library / "broken.xlsx").write_bytes(b"made up for the test")
    file_names = [
        *xml_by_file_name,
        "über.xlsx",
        "broken.xlsx",
        "gone.xlsx",
        "../outside.xlsx",
        "nul\0.xlsx",
    ]
    fetches = [(idx, idx, name, june(1)) for idx, name in enumerate(file_names)]
    report_df = sync_tracked_workbooks(
        spark,
        tables(sheet_fetches=fetches, cert_mappings=CERT_MAPPINGS),
        library=str(library),
    )

    assert collect_sorted_rows(
        report_df, "file_name", "download_status", "fault", "records", "upload_status"
    ) == [
        ("../outside.xlsx", 400, None, 0, None),
        ("broken.xlsx", 200, "unreadable", 0, None),
        ("gone.xlsx", 404, None, 0, None),
        ("new.xlsx", 200, "no_records", 0, None),
        ("nul\0.xlsx", 400, None, 0, None),
        ("title.xlsx", 200, "no_header", 0, None),
        ("über.xlsx", 200, None, 2, 201),
    ]
    (uploaded_path,) = library.glob("über.xlsx - *.csv")
    assert [fields[0] for fields in read_csv_rows(uploaded_path)] == [
        "Product",
        "P",
        "Q",
    ]


def test_sync_accepts_custom_tab_title_rows_and_upload_name(spark, tables, tmp_path):
    tab_xml = make_xlsx_row(1, [*LEADING_HEADINGS, "Alpha"]) + make_xlsx_row(
        2, line("P", "Yes")
    )
    (tmp_path / "a.xlsx").write_bytes(make_workbook({"Ours": tab_xml}))
    data_dir = tables(
        sheet_fetches=[(1, 1, "a.xlsx", june(1))], cert_mappings=CERT_MAPPINGS
    )
    sync_tracked_workbooks(
        spark,
        data_dir,
        library=str(tmp_path),
        tab="Ours",
        title_rows=0,
        upload_name="long.csv",
    )
    assert [fields[0] for fields in read_csv_rows(tmp_path / "a.xlsx - long.csv")] == [
        "Product",
        "P",
    ]


def test_write_preserves_special_characters_and_is_deterministic(spark, tmp_path):
    cell_values = [
        " padded ",
        "<a>&amp;</a>]]>",
        "cr\r\nlf\t",
        "\x00\x1f\uffff",
        "_x0041_ _x0041\x01",
        "=1+1",
        "確認😀",
    ]
    rows_df = make_df(
        spark,
        "path string, row_idx bigint, cells array<string>",
        [("a.xlsx", 1, [None, "", *cell_values])],
    )
    for run_name in ("first", "second"):
        write_workbooks(rows_df, str(tmp_path / run_name), 'R&D "ours"')

    decoded_df = decode_workbooks(
        read_workbook_folder(spark, tmp_path / "first"), 'R&D "ours"'
    )
    assert collect_sorted_rows(decoded_df, "row_idx", "cells") == [
        (0, []),
        (1, [None, None, *cell_values]),
    ]
    assert (tmp_path / "first/a.xlsx").read_bytes() == (
        tmp_path / "second/a.xlsx"
    ).read_bytes()


def test_current_inventories_round_trip_through_workbooks(
    spark, tables, output, as_if_huge, monkeypatch
):
    current_records = [
        make_record(1, june(2), row_idx, f"P{row_idx}", "On Roadmap", "Q1FY27")
        for row_idx in range(9)
    ]
    excluded_records = [
        make_record(1, june(1), 0, "Outdated"),
        make_record(1, june(2), 99, "P0"),
        make_record(2, june(1), 0, None),
    ]
    data_dir = tables(
        inventory_records=current_records + excluded_records,
        cert_mappings=CERT_MAPPINGS[:1],
    )
    assert collect_sorted_rows(
        records_to_workbooks(spark, data_dir), "part", "products"
    ) == [(1, 0), (1, 9)]
    monkeypatch.setattr(reverse, "MAX_ROWS", 8)
    files_df = records_to_workbooks(spark, data_dir, output.path)

    assert collect_sorted_rows(files_df, "inventory_id", "part", "products") == [
        (1, 1, 4),
        (1, 2, 4),
        (1, 3, 1),
        (2, 1, 0),
    ]
    (workbook_dir,) = output.paths("workbooks")
    assert [(path,) for path in list_files(workbook_dir)] == collect_sorted_rows(
        files_df, "path"
    )
    round_trip_df = workbook_to_records(spark, data_dir, workbook_dir=workbook_dir)
    assert collect_sorted_rows(round_trip_df.drop("file_id", "row_idx", "col_idx")) == [
        record[3:] for record in current_records
    ]
