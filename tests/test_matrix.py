"""Test wide-to-long sheet conversion: options, output files, reruns and crash recovery."""

import csv
import json
from datetime import date

import pytest
from pyspark.sql.functions import col, day, size

from certloom.model import FIELDS, LONG_HEADINGS
from certloom.operators.fill import forward_fill_merged_cells
from certloom.operators.mapping import certification_names, sheet_certifications
from certloom.operators.sheets import LEADING_HEADINGS, SheetOptions, Sheets
from certloom.operators.tuning import session_settings
from certloom.operators.unpivot import sheets_to_records
from certloom.plans.matrix.backfill import backfill
from certloom.plans.matrix.convert import (
    RECORDS_FILE,
    export_to_records,
    matrix_to_records,
)
from certloom.plans.matrix.reverse import records_to_matrix
from certloom.plans.matrix.scheduled import scheduled_matrix_run
from certloom.sinks.folders import Load
from certloom.sources.files import read_object_folder
from certloom.sources.tables import read_table
from tests.builders import (
    FIRST_PART,
    CERT_MAPPINGS,
    read_csv_records,
    read_csv_rows,
    list_files,
    make_df,
    read_json_lines,
    june,
    line,
    make_record,
    collect_sorted_rows,
    make_sheet,
)

HEADINGS = list(LONG_HEADINGS.values())


def make_sheets(spark, rows, **options):
    return Sheets.from_rows(make_df(spark, "sheet_rows", rows), SheetOptions(**options))


def convert_to_records(spark, rows, **options):
    return sheets_to_records(
        make_sheets(spark, rows, **options),
        make_df(spark, "cert_mappings", CERT_MAPPINGS),
    )


def test_forward_fill_can_be_scoped_to_each_product(spark, as_if_huge):
    data = [
        line("P", feature="f"),
        line("", feature=""),
        line("P", feature=None),
        line("Q", feature=""),
        [],
    ]
    filled_df = forward_fill_merged_cells(
        make_sheets(spark, make_sheet(1, [], *data), fill_within_product=True)
    )
    expected = [
        (4, "P", "f"),
        (5, "P", "f"),
        (6, "P", "f"),
        (7, "Q", "N/A"),
        (8, "Q", "N/A"),
    ]
    assert collect_sorted_rows(filled_df, "row_idx", "product", "feature") == expected


def test_column_pruning_keeps_line_column_moved_among_certifications(spark):
    rows = make_sheet(
        1,
        ["Alpha", "Product", "Beta"],
        line("x", "✓", "P", "✓"),
        [],
        leading=list("abcde"),
    )
    pruned = make_sheets(spark, rows).line_columns_only()
    assert collect_sorted_rows(pruned.data.select(size("cells"))) == [(0,), (7,)]
    assert collect_sorted_rows(forward_fill_merged_cells(pruned), "product") == [
        ("P",),
        ("P",),
    ]


def test_options_control_header_row_aliases_columns_and_trimming(spark):
    rows = [
        (
            1,
            0,
            [
                "",
                "Product",
                "Feature",
                "Product Area",
                None,
                "Alpha",
                " New ",
                "Beta 1.2",
            ],
        ),
        (1, 1, line("P")),
    ]
    options = {
        "title_rows": 0,
        "aliases": {"Product Area": "Product_Area"},
        "certifications": ("New", "Beta 1.2"),
    }
    records_df = convert_to_records(spark, rows, strip_unknown=True, **options)
    assert collect_sorted_rows(
        records_df, "col_idx", "product_area", "certification", "region"
    ) == [
        (6, "A", "New", "Global"),
        (7, "A", "Beta 1.2", "North"),
    ]


def test_line_column_shifted_into_certifications_uses_forward_filled_values(spark):
    leading_headers = ["Owner", *LEADING_HEADINGS]
    records_df = convert_to_records(
        spark,
        make_sheet(
            1,
            [],
            ["me", *line("P", infrastructure="Cloud")],
            ["me"],
            leading=leading_headers,
        ),
    )
    assert (
        collect_sorted_rows(records_df, "infrastructure", "certification", "notes")
        == [("Cloud", "Infrastructure", "Cloud")] * 2
    )


def test_matrix_to_records_writes_outputs_and_overwrites_on_rerun(
    spark, tables, output
):
    first_sheet = make_sheet(
        1, ["Alpha ", "New "], line("P, Inc.", "✓", 'Q3FY26 "soon"\nmaybe')
    )
    second_sheet = make_sheet(2, ["Beta 1.2"], line("Q", "No"))
    data_dir = tables(
        sheet_rows=[*first_sheet, *second_sheet, (3, 0, ["Only a title"])],
        cert_mappings=CERT_MAPPINGS,
    )
    matrix_to_records(spark, data_dir, output.path, feed=True)

    files = list_files(*output.paths("records"))
    assert list(files) == [
        f"sheet_id=1/{RECORDS_FILE}/{FIRST_PART}",
        f"sheet_id=2/{RECORDS_FILE}/{FIRST_PART}",
    ]
    assert files[f"sheet_id=1/{RECORDS_FILE}/{FIRST_PART}"].read_text("utf-8") == (
        f"{','.join(HEADINGS)}\n"
        '"P, Inc.",F,A,I,Global,,,Alpha,Compliant,,\n'
        '"P, Inc.",F,A,I,Global,,,New ,On Roadmap,Q3FY26,"""soon""\nmaybe"\n'
    )
    report_files = list_files(*output.paths("unknown_certifications"))
    reports = {
        name: json.loads(file.read_bytes()) for name, file in report_files.items()
    }
    note = "Please update with correct region/category"
    defaults = {"Region": "Global", "Category": "", "Subcategory": "", "Note": note}
    assert reports == {"sheet_id=1/unknown_certifications.json": {"New ": defaults}}
    assert read_json_lines(*output.paths("skipped_sheets")) == [
        {"sheet_id": 3, "fault": "no_header"}
    ]

    events = {
        event_type: [
            envelope["event"]
            for envelope in read_json_lines(*output.paths(f"{event_type}_events"))
        ]
        for event_type in ("record", "summary", "log")
    }
    assert sorted(event["additional_information"] for event in events["record"]) == [
        "",
        '"soon"\nmaybe',
        "No",
    ]
    assert sorted(event["metrics"]["total_records"] for event in events["summary"]) == [
        1,
        2,
    ]
    assert sorted(event["level"] for event in events["log"]) == [
        "error",
        "info",
        "info",
    ]

    matrix_to_records(spark, tables(sheet_rows=second_sheet), output.path)
    assert list(list_files(*output.paths("records"))) == [
        f"sheet_id=2/{RECORDS_FILE}/{FIRST_PART}"
    ]
    assert [fields[0] for fields in read_csv_records(f"{output.path}/records")] == ["Q"]
    assert not list_files(
        f"{output.path}/unknown_certifications", f"{output.path}/record_events"
    )


def test_matrix_to_records_accepts_aliases_certifications_and_run_time(
    spark, tables, output
):
    leading_headers = ["", "Product", "Feature", "Product Area", "Infrastructure"]
    data_dir = tables(
        sheet_rows=make_sheet(1, ["Alpha", "New"], line("P"), leading=leading_headers),
        cert_mappings=CERT_MAPPINGS,
    )
    options = {
        "aliases": ["Product Area=Product_Area"],
        "certifications": ["New"],
        "run_time": june(3),
    }
    records_df = matrix_to_records(spark, data_dir, output.path, feed=True, **options)
    assert collect_sorted_rows(records_df, "product_area", "certification") == [
        ("A", "New")
    ]
    assert [
        envelope["time"] for envelope in read_json_lines(f"{output.path}/record_events")
    ] == [june(3).timestamp()]


def test_csv_output_matches_returned_records_when_fields_need_quoting(
    spark, tables, output
):
    headers = ["Left out", "Alpha", 'New, "draft"', "Two\nlines"]
    cells = ["x", "✓", 'Q3FY26 if "all", goes well', "a\nb"]
    special_chars_row = line(
        'P, "one"', *cells, feature="f,", area='"', infrastructure="\n"
    )
    mappings = [("Alpha", 1, "North, East", 'The "first"', "")]
    data_dir = tables(
        sheet_rows=make_sheet(1, headers, special_chars_row, line("Q")),
        cert_mappings=mappings,
    )
    records_df = matrix_to_records(
        spark, data_dir, output.path, certifications=headers[1:]
    )
    expected = [
        list(row[2:])
        for row in collect_sorted_rows(records_df, "row_idx", "col_idx", *FIELDS)
    ]
    assert len(expected) == 6 and read_csv_records(f"{output.path}/records") == expected


def test_csv_exports_produce_same_records_as_source_sheets(
    spark, tables, tmp_path, output
):
    data = [
        line("P, Inc.", 'Q3FY26 "soon"\r\nmaybe', "N/A"),
        [],
        line("", " ", feature="N/A"),
    ]
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    with open(export_dir / "team.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(
            [["Title"], [], [], [*LEADING_HEADINGS, "Alpha", "New"], *data]
        )
    # Simulate a truncated file.
    (export_dir / "cut off.csv").write_text('Title\n"unfinished')
    records_df = export_to_records(
        spark,
        tables(cert_mappings=CERT_MAPPINGS),
        output.path,
        export_dir=str(export_dir),
    )

    expected_df = convert_to_records(spark, make_sheet(1, ["Alpha", "New"], *data))
    assert collect_sorted_rows(records_df.drop("object_id")) == collect_sorted_rows(
        expected_df.drop("sheet_id")
    )
    assert collect_sorted_rows(output.read("quarantine"), "object_name", "fault") == [
        ("cut off.csv", "unclosed_quote")
    ]
    object_ids = {
        entry["object_name"]: entry["object_id"]
        for entry in read_json_lines(*output.paths("input_files"))
    }
    assert list(list_files(*output.paths("records"))) == [
        f"object_id={object_ids['team.csv']}/{RECORDS_FILE}/{FIRST_PART}"
    ]


def test_scheduled_run_splits_large_sheet_and_preserves_order_and_batches(
    spark, tables, output, as_if_huge
):
    rows = make_sheet(
        1, ["Alpha", " New", "Beta 1.2"], *(line(f"P{i}", "✓") for i in range(235))
    )
    data_dir = tables(
        sheet_fetches=[(1, 1, "a.xlsx", june(1))],
        sheet_rows=rows[::-1],
        cert_mappings=CERT_MAPPINGS,
    )
    runs_df = scheduled_matrix_run(spark, data_dir, output.path)
    expected = [
        (f"P{i}", name) for i in range(235) for name in ("Alpha", "New", "Beta 1.2")
    ]

    parts = list_files(*output.paths("snapshots"))
    assert {name.rpartition("/")[0] for name in parts} == {
        f"sheet_id=1/{runs_df.first().snapshot_name}"
    }
    assert [part.name for part in parts.values()] == [
        f"part-{offset:013d}.csv.gz" for offset in (0, 300, 600)
    ]
    assert [
        (fields[0], fields[7])
        for part in parts.values()
        for fields in read_csv_rows(part)[1:]
    ] == expected

    envelopes = sorted(
        read_json_lines(*output.paths("envelopes")),
        key=lambda envelope: envelope["batch_no"],
    )
    assert [len(envelope["event"]) for envelope in envelopes] == [100] * 7 + [5]
    assert [
        (event["product"], event["certification"])
        for batch in envelopes
        for event in batch["event"]
    ] == expected


def test_scheduled_run_compresses_output_without_changing_content(
    spark, tables, output
):
    rows = make_sheet(
        1,
        ["Alpha", "Beta 1.2"],
        *(line(f"P{i}", "✓", 'Q1FY27, "soon"') for i in range(300)),
    )
    data_dir = tables(
        sheet_fetches=[(1, 1, "a.xlsx", june(1))],
        sheet_rows=rows,
        cert_mappings=CERT_MAPPINGS,
    )
    compressed = output.subfolder("packed")
    uncompressed = output.subfolder("plain")
    scheduled_matrix_run(spark, data_dir, compressed.path)
    with session_settings(spark, {"spark.certloom.envelopeCompression": "none"}):
        scheduled_matrix_run(spark, data_dir, uncompressed.path, plain_csv=True)

    def get_size_bytes(folder, table):
        return sum(
            path.stat().st_size for path in list_files(*folder.paths(table)).values()
        )

    def read_snapshots(folder):
        return collect_sorted_rows(
            read_object_folder(spark, *folder.paths("snapshots")),
            "object_name",
            "first_record",
            "content",
        )

    assert all(
        0 < get_size_bytes(compressed, table) < get_size_bytes(uncompressed, table) / 10
        for table in ("snapshots", "envelopes")
    )
    assert read_json_lines(*compressed.paths("envelopes")) == read_json_lines(
        *uncompressed.paths("envelopes")
    )
    assert read_snapshots(compressed) == read_snapshots(uncompressed) != []


def test_scheduled_run_retry_writes_only_missing_output(
    spark, tables, output, crashing
):
    fetches = [(sheet_id, 1, "a.xlsx", june(sheet_id)) for sheet_id in (1, 2, 3)]
    rows = [*make_sheet(1, ["Alpha"], line("P", "Q1FY27")), *make_sheet(2, ["Alpha"])]
    data_dir = tables(
        sheet_fetches=fetches, sheet_rows=rows, cert_mappings=CERT_MAPPINGS
    )
    with crashing(output, 0):
        scheduled_matrix_run(spark, data_dir, output.path)
    scheduled_matrix_run(spark, data_dir, output.path, feed=False)

    populated_file, header_only_file = list_files(f"{output.path}/snapshots").values()
    assert (
        populated_file.parent.name
        == "Product_Compliance_Infra_Data_20260601_060000.csv"
    )
    assert read_csv_rows(header_only_file) == [HEADINGS]
    assert not list_files(f"{output.path}/envelopes")
    summaries = {
        summary["sheet_id"]: summary
        for summary in read_json_lines(*output.paths("summaries"))
    }
    assert summaries[1]["summary"]["roadmap_items"] == 1
    assert (summaries[3]["status"], summaries[3]["summary"]) == ("error", None)

    tables(sheet_rows=rows + make_sheet(3, ["Alpha"], line("P")))
    runs_df = scheduled_matrix_run(spark, data_dir, output.path, feed=False)
    outcomes = collect_sorted_rows(runs_df, "sheet_id", "status", "total_records")
    assert outcomes == [(1, "success", 1), (2, "success", 0), (3, "success", 1)]
    assert len(list_files(*output.paths("snapshots"))) == 3


def test_backfill_resumes_after_mid_write_crash_without_reprocessing_or_duplicates(
    spark, output, monkeypatch
):
    fetches = [(sheet_id, 1, "a.xlsx", june(sheet_id)) for sheet_id in (1, 2, 3)]
    rows = [
        row
        for sheet_id in (1, 2, 3, 4)
        for row in make_sheet(sheet_id, ["Alpha"], line("P", "✓"))
    ]
    sheets_and_mappings = (
        make_sheets(spark, rows),
        make_df(spark, "cert_mappings", CERT_MAPPINGS),
    )
    inputs = (make_df(spark, "sheet_fetches", fetches), *sheets_and_mappings)
    original_write = Load.write_partitioned

    def crash_in_second_step(*args, **kwargs):
        original_write(*args, **kwargs)
        if output.loads():
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Load, "write_partitioned", crash_in_second_step)
        backfill(*inputs, output, dates_per_step=1)
    assert backfill(*inputs, output) == [date(2026, 6, 2), date(2026, 6, 3)]
    assert backfill(*inputs, output) == []

    late_fetch = (4, 1, "a.xlsx", june(1, 9))
    assert backfill(
        make_df(spark, "sheet_fetches", [*fetches, late_fetch]),
        *sheets_and_mappings,
        output,
    ) == [date(2026, 6, 1)]
    written_df = spark.read.parquet(f"{output.path}/records").select(
        "sheet_id", day("fetch_date").alias("day")
    )
    assert collect_sorted_rows(written_df) == [(1, 1), (2, 2), (3, 3), (4, 1)]


def test_records_round_trip_through_matrix(spark, tables, output):
    beta_fields = {
        "certification": "Beta 1.2",
        "region": "North",
        "category": "Public",
        "subcategory": "Towns",
    }
    records = [
        make_record(7, june(1), 0),
        make_record(7, june(1), 4, "P", "On Roadmap", "Q1FY27", **beta_fields),
        make_record(7, june(2), 0, "Q"),
    ]
    records_to_matrix(
        spark,
        tables(inventory_records=records, cert_mappings=CERT_MAPPINGS),
        output.path,
    )

    assert collect_sorted_rows(
        read_table(spark, output.path, "sheet_rows"), "row_idx"
    ) == [(i // 2,) for i in range(10)]
    reloaded_df = matrix_to_records(spark, output.path).filter(
        col("compliance_status") != "Not Applicable"
    )
    assert collect_sorted_rows(reloaded_df, *FIELDS) == sorted(
        record[3:] for record in records
    )


def test_certification_limit_applies_only_to_sheets(spark):
    mappings_df = make_df(
        spark, "cert_mappings", [(f"C{i}", i, "Global", "", "") for i in range(16_400)]
    )
    assert len(certification_names(mappings_df)) == 16_400
    assert (
        len(sheet_certifications(mappings_df.limit(16_379))) + len(LEADING_HEADINGS)
        == 16_384
    )
    with pytest.raises(ValueError, match="has room for"):
        sheet_certifications(mappings_df.limit(16_380))
