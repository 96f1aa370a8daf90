"""Test reading and writing grids, CSV snapshots and dataset documents against Python's CSV and JSON parsers."""

import csv
import io
import json
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from certloom.model import FIELDS, LONG_HEADINGS
from certloom.plans.ingest.combined import combined_record_sources
from certloom.plans.ingest.datasets import RUN_TIME, csv_to_dataset_documents
from certloom.plans.ingest.export import export_snapshots, exported_snapshots
from certloom.plans.ingest.grids import grid_run_reports, grid_to_standard_records
from certloom.plans.ingest.retention import SWEEP_TIME, snapshot_retention, sweep
from certloom.plans.ingest.stored_files import (
    csv_snapshot_load,
    dataset_document_load,
    latest_snapshot_load,
)
from certloom.sources.csv_snapshots import NULL_MARKERS
from certloom.statements import render_statement
from tests.builders import (
    read_csv_records,
    read_csv_rows,
    list_files,
    make_df,
    sort_rows,
    read_json_lines,
    june,
    make_record,
    collect_sorted_rows,
    read_input_rows,
)
from tests.compare import connect

HEADINGS = list(LONG_HEADINGS.values())
HEADER = ",".join(HEADINGS)

# Synthetic edge-case and deliberately malformed files: (bucket, day in the filename, content).
EDGE_CASE_FILES = [
    (
        "mixed",
        1,
        f'\ufeff{HEADER}\r\n\r\na,N/A,"NULL", b ,"x,""y""\r\nz",c\\\r\n\r\n,\r\n{"v," * 14}',
    ),
    (
        "mixed",
        2,
        f"Extra,{','.join(reversed(HEADINGS))},Product\n{','.join('abcdefghijklm')}\n",
    ),
    ("header only", 1, HEADER),
    ("cut off", 1, f"{HEADER}\nolder"),
    ("cut off", 2, f'{HEADER}\na,"unfinished'),
    ("renamed", 1, HEADER.replace("Product Area", "Product_Area") + "\na"),
    ("impossible date", 31, ""),
]


@pytest.fixture
def objects(small_dir):
    edge_case_objects = [
        (
            object_id,
            bucket,
            f"Product_Compliance_Infra_Data_202606{day:02d}_060000.csv",
            june(9 - object_id),
            content,
        )
        for object_id, (bucket, day, content) in enumerate(EDGE_CASE_FILES)
    ]
    return edge_case_objects + [
        tuple(row.values()) for row in read_input_rows(small_dir, "bucket_objects")
    ]


def read_with_python(objects) -> dict[int, list[tuple]]:
    """Parse valid CSV files with Python and return their eleven-field records, keyed by object ID."""
    records_by_object = {}
    for object_id, _, name, _, content in objects:
        if name.endswith(".csv") and content.count('"') % 2 == 0 and content:
            header, *rows = filter(
                None,
                csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline="")),
            )
            if set(HEADINGS) <= set(header):
                column_indices = [header.index(column) for column in HEADINGS]
                projected_rows = (
                    map(dict(enumerate(fields)).get, column_indices) for fields in rows
                )
                records_by_object[object_id] = [
                    tuple(
                        None if value in ("", *NULL_MARKERS) else value
                        for value in values
                    )
                    for values in projected_rows
                ]
    return records_by_object


def to_indexed_rows(records_by_object: dict[int, list[tuple]]) -> list[tuple]:
    return sort_rows(
        (object_id, row_idx, *fields)
        for object_id, records in records_by_object.items()
        for row_idx, fields in enumerate(records)
    )


def sort_labels_by_frequency(counts: Counter) -> list[dict]:
    labels = sorted(counts, key=lambda label: (-counts[label], label))
    return [{"label": label, "records": counts[label]} for label in labels]


def test_csv_load_matches_python_csv_reader(spark, tables, objects, output):
    records_df = csv_snapshot_load(spark, tables(bucket_objects=objects), output.path)
    assert collect_sorted_rows(records_df) == to_indexed_rows(read_with_python(objects))
    faults = collect_sorted_rows(
        output.read("quarantine").filter(col("object_id") < len(EDGE_CASE_FILES)),
        "object_id",
        "fault",
    )
    assert faults == [
        (4, "unclosed_quote"),
        (5, "missing_heading"),
        (6, "missing_heading"),
    ]


def test_csv_directory_load_can_preserve_null_markers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"\ufeff{HEADER}\nPrüfwerk,N/A,".encode())
    records_df = csv_snapshot_load(
        spark, str(tmp_path), loose_files=True, keep_missing_words=True
    )
    assert collect_sorted_rows(records_df, "product", "feature", "product_area") == [
        ("Prüfwerk", "N/A", None)
    ]


def test_loads_only_latest_snapshot_per_bucket(spark, tables, objects, output):
    latest_by_bucket = {}
    for obj in sorted(objects, key=lambda obj: obj[2]):
        try:
            datetime.strptime(obj[2], "Product_Compliance_Infra_Data_%Y%m%d_%H%M%S.csv")
        except ValueError:
            continue
        latest_by_bucket[obj[1]] = obj
    records_df = latest_snapshot_load(
        spark, tables(bucket_objects=objects), output.path
    )

    assert collect_sorted_rows(
        records_df, "object_id", "row_idx", *FIELDS
    ) == to_indexed_rows(read_with_python(latest_by_bucket.values()))
    assert collect_sorted_rows(
        records_df.filter(col("bucket_name") == "mixed"), "snapshot_ts"
    ) == [(june(2),)]
    reported_faults = {
        entry["bucket_name"]: entry["fault"]
        for entry in read_json_lines(*output.paths("unusable_buckets"))
    }
    expected_faults = {
        "cut off": "unclosed_quote",
        "renamed": "missing_heading",
        "impossible date": "no_snapshot",
    }
    assert reported_faults.items() >= expected_faults.items()
    assert "header only" not in reported_faults


def test_dataset_documents_have_correct_metadata_and_round_trip(
    spark, tables, objects, output
):
    metadata_df = csv_to_dataset_documents(
        spark, tables(bucket_objects=objects), output.path
    )
    returned_metadata = {
        row["object_id"]: row for row in metadata_df.toArrow().to_pylist()
    }
    (documents_dir,) = output.paths("documents")
    documents = {
        int(re.sub(r"\D", "", name)): json.loads(file.read_bytes())
        for name, file in list_files(documents_dir).items()
    }
    expected = read_with_python(objects)
    assert documents.keys() == returned_metadata.keys() == expected.keys()

    for object_id, records in expected.items():
        data, written_metadata = (
            documents[object_id]["data"],
            documents[object_id]["metadata"],
        )
        assert data == [dict(zip(HEADINGS, fields)) for fields in records]
        counts = {
            column: Counter(entry[column] for entry in data if entry[column])
            for column in HEADINGS
        }
        stats = {
            "source": next(obj[2] for obj in objects if obj[0] == object_id),
            "total_records": len(data),
            "unique_products": len(counts["Product"]),
            "unique_certifications": len(counts["Certification"]),
        }
        distributions = {
            "status_distribution": counts["Compliance Status"],
            "region_distribution": counts["Region"],
        }
        assert written_metadata == {
            **stats,
            **distributions,
            "generated_at": "2026-07-01T00:00:00.000000+00:00",
        }
        sorted_distributions = {
            name: sort_labels_by_frequency(distribution)
            for name, distribution in distributions.items()
        }
        assert returned_metadata[object_id] == {
            **stats,
            **sorted_distributions,
            "object_id": object_id,
            "generated_at": RUN_TIME,
        }

    reloaded_df = dataset_document_load(spark, documents_dir, loose_files=True)
    assert collect_sorted_rows(reloaded_df, "row_idx", *FIELDS) == sort_rows(
        row[1:] for row in to_indexed_rows(expected)
    )


def test_malformed_documents_are_quarantined_with_reason(spark, odd_dir, output):
    dataset_document_load(spark, odd_dir, output.path)
    faults = collect_sorted_rows(
        output.read("quarantine").filter(col("bucket_name") == "odd"),
        "object_id",
        "fault",
    )
    assert faults == [(3, "no_data"), (4, "no_data"), (5, "no_data"), (6, "bad_json")]


def test_each_grid_is_stored_or_quarantined_once(spark, tables, output):
    notes_header = LONG_HEADINGS["notes"]
    grids = [
        [[notes_header, "Owner", "Product Area"], ["a,b", "me", None], []],
        [["Product"]],
        [["Product"], ["a", "b"]],
    ]
    responses = [
        (response_id, june(1), 200, json.dumps({"values": grid}))
        for response_id, grid in enumerate(grids)
    ]
    data_dir = tables(grid_responses=responses)
    for _ in range(2):
        grid_to_standard_records(spark, data_dir, output.path)

    audit_values = ["2026-06-01T06:00:00.000000", "workbook"]
    filename = "Product_Compliance_Infra_Data_20260601_060000.csv"
    assert {
        path: read_csv_rows(file)
        for path, file in list_files(*output.paths("snapshots")).items()
    } == {
        f"response_id=0/{filename}": [
            ["Product_Area", "Notes", "Last_Updated", "Source"],
            ["", "a,b", *audit_values],
            ["", "", *audit_values],
        ],
        f"response_id=1/{filename}": [["Product", "Last_Updated", "Source"]],
    }
    assert collect_sorted_rows(output.read("quarantine"), "response_id", "fault") == [
        (2, "ragged")
    ]


def test_written_grid_reports_match_returned_rows(spark, small_dir, output):
    reports_df = grid_run_reports(spark, small_dir, output.path)
    assert sort_rows(
        tuple(report.values()) for report in read_json_lines(*output.paths("reports"))
    ) == collect_sorted_rows(reports_df)


def test_origins_are_unioned_and_overwritten_independently(
    spark, small_dir, tables, output
):
    def run_reference_query(name):
        return [
            row[:13]
            for row in connect(small_dir).sql(render_statement(name)).fetchall()
        ]

    files = [
        tuple(row.values()) for row in read_input_rows(small_dir, "bucket_objects")
    ]
    rows_by_origin = {
        "csv": to_indexed_rows(read_with_python(files)),
        "document": run_reference_query("dataset_document_load"),
        "grid": run_reference_query("grid_to_standard_records"),
    }
    expected = sorted(
        (origin, *("" if value is None else value for value in row))
        for origin in rows_by_origin
        for row in rows_by_origin[origin]
    )
    assert (
        collect_sorted_rows(
            combined_record_sources(spark, small_dir, output.path).drop("loaded_at")
        )
        == expected
    )

    updated_dir = tables(
        grid_responses=[(1, june(1), 200, '{"values": [["Product"], ["P"]]}')]
    )
    combined_df = combined_record_sources(
        spark, updated_dir, output.path, origins=["grid"]
    )
    assert collect_sorted_rows(combined_df.filter(col("origin") == "grid")) == [
        ("grid", 1, 0, june(1), "P", *[""] * 10)
    ]
    written_df = spark.read.parquet(output.path, recursiveFileLookup=True)
    assert (
        combined_df.count()
        == written_df.count()
        == len(expected) - len(rows_by_origin["grid"]) + 1
    )


def test_exports_round_trip_and_overwrite_only_matching_snapshot(
    spark, output, as_if_huge
):
    def read_exports():
        rows_by_snapshot = {}
        for inventory_id, snapshot_ts, name, path in collect_sorted_rows(
            exported_snapshots(output)
        ):
            assert path.endswith(name) and f"inventory_id={inventory_id}/" in path
            parts = [read_csv_rows(part) for part in list_files(path).values()]
            assert all(part[0] == HEADINGS for part in parts)
            rows_by_snapshot[snapshot_ts] = [
                fields for part in parts for fields in part[1:]
            ]
        return rows_by_snapshot

    def to_csv_rows(records):
        return [[value or "" for value in record[3:]] for record in records]

    notes = [
        None,
        " padded ",
        'a "b", c',
        "back\\slash",
        "two\r\nlines",
        "cr\r",
        "確認中",
    ]
    large_snapshot = [
        make_record(1, june(1), 2 * i, notes=text) for i, text in enumerate(notes)
    ]
    same_second_snapshot, corrected_snapshot = (
        [make_record(1, june(1, second=0.5), 0, product)]
        for product in ("Before", "After")
    )
    export_snapshots(
        make_df(
            spark, "inventory_records", large_snapshot[::-1] + same_second_snapshot
        ),
        output,
    )
    assert read_exports() == {
        june(1): to_csv_rows(large_snapshot),
        june(1, second=0.5): to_csv_rows(same_second_snapshot),
    }
    export_snapshots(make_df(spark, "inventory_records", corrected_snapshot), output)
    assert read_exports() == {
        june(1): to_csv_rows(large_snapshot),
        june(1, second=0.5): to_csv_rows(corrected_snapshot),
    }
    assert read_csv_records(f"{output.path}/snapshots") == to_csv_rows(
        large_snapshot + corrected_snapshot
    )


def test_sparse_and_large_snapshots_share_layout_and_each_load_as_one_object(
    spark, output
):
    sparse_snapshot = [
        make_record(1, june(2), row_idx, f"P{i}")
        for i, row_idx in enumerate([0, 9000, 20_000])
    ]
    large_snapshot = [make_record(2, june(2), i, f"P{i}") for i in range(20_000)]
    export_snapshots(
        make_df(
            spark,
            "inventory_records",
            [make_record(1, june(1), 0, "Outdated"), *sparse_snapshot, *large_snapshot],
        ),
        output,
    )
    snapshots_dir = f"{output.path}/snapshots"
    parts = list(list_files(snapshots_dir).values())
    assert [int(part.stem.removeprefix("part-")) for part in parts] == [
        0,
        0,
        0,
        8192,
        16_384,
    ]

    loaded_df = latest_snapshot_load(spark, snapshots_dir, loose_files=True)
    assert collect_sorted_rows(
        loaded_df.groupBy("bucket_name", "object_id").count(), "count"
    ) == [(3,), (20_000,)]
    assert collect_sorted_rows(loaded_df, "row_idx", "product") == sorted(
        (i, f"P{i}") for i in [*range(3), *range(20_000)]
    )
    metadata_df = csv_to_dataset_documents(spark, snapshots_dir, loose_files=True)
    assert collect_sorted_rows(metadata_df, "total_records") == [(1,), (3,), (20_000,)]

    # Simulate a truncated part file.
    parts[-1].write_text(f'{HEADER}\n"unfinished')
    assert csv_snapshot_load(spark, snapshots_dir, loose_files=True).count() == 4


def test_sweep_removes_expired_files_from_copy_idempotently_and_rewrites_one_partition(
    spark, tables, output
):
    def read_copied_objects():
        return collect_sorted_rows(
            spark.read.parquet(f"{output.path}/objects", recursiveFileLookup=True)
        )

    timestamps = [june(1, 0), june(1, 0, second=0.001), june(2, 3), june(2, 9), june(3)]
    files = [
        (i, "b", f"{i}.csv", created_at, "text")
        for i, created_at in enumerate(timestamps)
    ]
    data_dir = tables(bucket_objects=files)
    for _ in range(2):
        report_df = snapshot_retention(spark, data_dir, output.path)
        assert collect_sorted_rows(report_df, "object_id", "age_days", "expired")[
            :2
        ] == [(0, 30, True), (1, 29, False)]
        assert read_copied_objects() == files[1:]
        assert collect_sorted_rows(output.read("removed")) == [
            (*files[0][:4], SWEEP_TIME)
        ]

    (unaffected_file,) = Path(output.path).glob(
        "objects/*/created_date=2026-06-03/*.parquet"
    )
    sweep_args = (make_df(spark, "bucket_objects", files), output, june(4, 6), 2)
    assert collect_sorted_rows(sweep(*sweep_args), "object_id") == [(1,), (2,)]
    assert sweep(*sweep_args).isEmpty()
    assert read_copied_objects() == files[3:] and unaffected_file.exists()
    assert [
        tuple(row.values()) for row in read_input_rows(data_dir, "bucket_objects")
    ] == files
