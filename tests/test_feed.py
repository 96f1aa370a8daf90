"""Tests for envelope serialization, the outbox and queues, and delivery to a collector."""

import json
from contextlib import nullcontext
from functools import partial
from types import SimpleNamespace
from urllib.error import HTTPError, URLError

import pytest

from certloom.model import RECORD_KEYS
from certloom.operators.envelopes import ENVELOPE_COLUMNS
from certloom.operators.sheets import LEADING_HEADINGS
from certloom.plans.feed import delivery, workbook_run
from certloom.plans.feed.accounting import reconcile_runs, undelivered_record_replay
from certloom.plans.feed.delivery import (
    DeliveryOptions,
    collector_delivery,
    deliver_outbox,
    outbox_delivery,
    queued_record_delivery,
)
from certloom.plans.feed.events import (
    batched_event_feed,
    processing_log_events,
    record_event_feed,
    summary_metric_events,
)
from certloom.plans.feed.staleness import collector_stale_statuses
from certloom.plans.feed.workbook_run import workbook_delivery_run
from certloom.plans.matrix.convert import matrix_to_records
from certloom.sinks import folders, remote
from certloom.sources.workbooks import INVENTORY_TAB
from tests.builders import (
    CERT_MAPPINGS,
    read_file_bytes,
    read_csv_records,
    list_files,
    make_df,
    read_json_lines,
    june,
    line,
    make_log,
    make_record,
    collect_sorted_rows,
    make_sheet,
    make_workbook,
    make_xlsx_row,
)
from tests.compare import get_physical_plan

RECORDS = [
    make_record(1, june(1), 0, notes=None),
    make_record(1, june(1), 1, "Q", "On Roadmap", "Q3FY26", region="North"),
]
SETTINGS = [(1, "audit", "", "custom")]


def make_stub_collector(get_status, pause_seconds=0.0):
    """Return a stub collector that responds with an HTTP status based on the envelope key."""
    return SimpleNamespace(
        pause_seconds=pause_seconds, post=lambda body, key: get_status(key)
    )


def make_recording_collector(path, refused):
    """Return a stub collector that appends each envelope to a file and responds 503 to keys ending in `refused`."""

    def post(body, key):
        with open(path, "ab", buffering=0) as request_log:
            request_log.write(body + b"\n")
        return 503 if key.endswith(refused) else 200

    return SimpleNamespace(pause_seconds=0.0, post=post)


def compute_compression_ratio(*paths):
    """Return the ratio of on-disk size to uncompressed size for the files under `paths`."""
    files = list_files(*paths).values()
    return sum(file.stat().st_size for file in files) / sum(
        len(read_file_bytes(file)) for file in files
    )


@pytest.fixture
def connect_to(monkeypatch):
    """Return a function that patches the delivery jobs to post to a stub collector."""

    def patch_collector(collector):
        for module in (delivery, workbook_run):
            monkeypatch.setattr(module, "open_collector", lambda url: collector)

    return patch_collector


def test_record_envelopes_preserve_null_fields_and_apply_overrides(
    spark, tables, output
):
    record_event_feed(
        spark,
        tables(inventory_records=RECORDS[:1], feed_settings=SETTINGS),
        output.path,
    )
    (envelope,) = read_json_lines(*output.paths("envelopes"))
    event = envelope.pop("event")
    routing_fields = {
        "index": "audit",
        "source": "sheet_integration",
        "sourcetype": "custom",
    }
    assert list(envelope) == [*RECORD_KEYS, "time", *routing_fields]
    assert (
        envelope.items()
        >= {
            "inventory_id": 1,
            "row_idx": 0,
            "time": june(1).timestamp(),
            **routing_fields,
        }.items()
    )
    assert len(event) == 13 and event["additional_information"] is None


def test_all_record_envelopes_are_written_to_compressed_files_within_row_limit(
    spark, tables, output, monkeypatch
):
    monkeypatch.setattr(folders, "EVENTS_PER_FILE", 150)
    records = [make_record(1, june(1), i, f"P{i}") for i in range(900)]
    record_event_feed(
        spark, tables(inventory_records=records, feed_settings=SETTINGS), output.path
    )
    paths = output.paths("envelopes")
    assert compute_compression_ratio(*paths) < 0.1
    assert (
        max(
            len(read_file_bytes(file).splitlines())
            for file in list_files(*paths).values()
        )
        == 150
    )
    assert sorted(envelope["row_idx"] for envelope in read_json_lines(*paths)) == list(
        range(900)
    )


def test_batched_feed_reuses_one_shuffle_for_compressed_files_and_result(
    spark, tables, output
):
    records = [make_record(1, june(1), i, f"P{i}") for i in range(250)]
    batches_df = batched_event_feed(
        spark, tables(inventory_records=records, feed_settings=SETTINGS), output.path
    )
    assert "Exchange" not in get_physical_plan(batches_df)
    assert compute_compression_ratio(*output.paths("envelopes")) < 0.1
    expected = [
        (offset // 100 + 1, [row[3] for row in records[offset : offset + 100]])
        for offset in (0, 100, 200)
    ]
    assert collect_sorted_rows(batches_df, "batch_no", "event.product") == expected
    stored_batches = read_json_lines(*output.paths("envelopes"))
    assert (
        sorted(
            (batch["batch_no"], [event["product"] for event in batch["event"]])
            for batch in stored_batches
        )
        == expected
    )


def test_summary_envelope_contains_six_metrics(spark, tables, output):
    summary_metric_events(
        spark, tables(inventory_records=RECORDS, feed_settings=SETTINGS), output.path
    )
    (envelope,) = read_json_lines(*output.paths("envelopes"))
    assert (envelope["index"], envelope["sourcetype"]) == (
        "audit",
        "compliance_summary",
    )
    assert envelope["event"] == {
        "event_type": "compliance_summary",
        "processing_timestamp": "2026-06-01T06:00:00.000000+00:00",
        "metrics": {
            "total_records": 2,
            "roadmap_items": 1,
            "status_distribution": {"Compliant": 1, "On Roadmap": 1},
            "region_distribution": {"Global": 1, "North": 1},
            "unique_certifications": 1,
            "unique_products": 2,
        },
    }


def test_outbox_deduplicates_log_lines(spark, tables, output):
    first_log = make_log(1, 1, june(1), "two\nlines")
    second_log = make_log(2, 1, june(1), None, level=None)
    processing_log_events(spark, tables(run_logs=[first_log, first_log]), output.path)
    processing_log_events(spark, tables(run_logs=[first_log, second_log]), output.path)
    events = [
        envelope["event"] for envelope in read_json_lines(*output.paths("outbox"))
    ]
    assert [(event["level"], event["message"]) for event in events] == [
        ("info", "two\nlines"),
        ("info", None),
    ]


def test_undelivered_records_are_queued_once_with_all_fields(spark, tables, output):
    data_dir = tables(
        inventory_records=RECORDS, delivery_attempts=[(1, 1, june(1), 0, june(2), 503)]
    )
    for _ in range(2):
        undelivered_record_replay(spark, data_dir, output.path)
    assert collect_sorted_rows(output.read("dead_letter")) == [
        (*RECORDS[0], 1, june(2), 503, "refused")
    ]
    assert collect_sorted_rows(output.read("resend")) == [
        (*RECORDS[1], 0, None, None, "untried")
    ]


def test_delivery_throttles_records_responses_and_retries_only_failures(
    spark, tables, output, connect_to
):
    records = [make_record(1, june(1), row_idx) for row_idx in range(250)]
    deliver = partial(
        collector_delivery,
        spark,
        tables(inventory_records=records, feed_settings=SETTINGS),
        output.path,
    )
    connect_to(make_stub_collector(lambda key: 403))
    with pytest.raises(ConnectionError, match="403"):
        deliver()
    assert output.loads() == []

    connect_to(
        make_stub_collector(
            lambda key: {"2": 503, "3": None}.get(key.rpartition("/")[2], 200),
            pause_seconds=0.05,
        )
    )
    responses_df = deliver().filter("kind = 'batch' AND NOT dry_run")
    assert collect_sorted_rows(responses_df, "position", "events", "http_status") == [
        (1, 100, 200),
        (2, 100, 503),
        (3, 50, None),
    ]
    (first_attempt_ts,), _, (last_attempt_ts,) = collect_sorted_rows(
        responses_df, "attempted_at"
    )
    assert (last_attempt_ts - first_attempt_ts).total_seconds() >= 0.1

    connect_to(make_stub_collector(lambda key: 200))
    responses_df = deliver().filter("kind = 'batch'")
    assert collect_sorted_rows(responses_df, "position", "http_status") == [
        (1, 200),
        (2, 200),
        (2, 503),
        (3, None),
        (3, 200),
    ]
    totals_df = reconcile_runs(
        make_df(spark, "inventory_records", records), output.read("delivery_attempts")
    )
    assert collect_sorted_rows(
        totals_df, "sent", "sent_twice", "attempts", "complete"
    ) == [(250, 0, 400, True)]


def test_interrupted_delivery_replays_one_step_and_posts_all_events_in_order(
    spark, tables, tmp_path, output, connect_to, crashing
):
    data_dir = tables(
        inventory_records=[make_record(1, june(1), i, f"P{i}") for i in range(5)],
        feed_settings=[],
    )
    deliver = partial(
        collector_delivery,
        spark,
        data_dir,
        output.path,
        DeliveryOptions(envelopes_per_step=3),
        per_record=True,
    )
    connect_to(make_recording_collector(tmp_path / "posts", refused="record/3"))
    with crashing(output, 1):
        deliver()
    responses_df = deliver()

    posted_events = [
        json.loads(body)["event"]
        for body in (tmp_path / "posts").read_bytes().splitlines()
    ]
    assert [
        event.get("product") or event.get("message") or event["event_type"]
        for event in posted_events
    ] == [
        *[
            "Connection test",
            "Starting data transmission to collector",
            "P0",
            "P1",
            "P2",
            "P3",
            "P4",
        ],
        *[
            "Connection test",
            "P2",
            "P3",
            "P4",
            "compliance_summary",
            "Data transmission complete: 4 sent, 1 failed",
        ],
    ]
    assert collect_sorted_rows(responses_df, "http_status") == [(200,)] * 7 + [(503,)]


def test_workbook_run_writes_delivers_uploads_and_resumes(
    spark, tables, tmp_path, output, connect_to
):
    header = make_xlsx_row(4, [*LEADING_HEADINGS, "Alpha", "Beta 1.2"])
    tabs = [
        header + make_xlsx_row(5, line("P", "Yes", "Q1FY27")),
        header,
        make_xlsx_row(1, ["Title"]),
    ]
    contents = [
        *(make_workbook({INVENTORY_TAB: tab}) for tab in tabs),
        make_workbook({"Other": header}),
        None,
    ]
    files = [(file_id, "a.xlsx", content) for file_id, content in enumerate(contents)]
    data_dir = tables(workbook_files=files, cert_mappings=CERT_MAPPINGS)

    def run_delivery(**options):
        reports_df = workbook_delivery_run(
            spark, data_dir, output.path, run_time=june(1), **options
        )
        assert len(read_csv_records(f"{output.path}/converted/records")) == 2
        assert len(read_json_lines(f"{output.path}/reports")) == len(files)
        rows = collect_sorted_rows(reports_df)
        assert [row[2:] for row in rows[2:]] == [
            (error_type, *[None] * 11)
            for error_type in ("no_header", "no_tab", "unreadable")
        ]
        assert [row[2:7] for row in rows[:2]] == [
            (None, 2, 1, 2, 1),
            (None, 0, 0, 0, 0),
        ]
        return [row[9:] for row in rows[:2]]

    assert run_delivery(library=str(tmp_path / "library")) == [
        (5, 0, 0, 2, "dry_run"),
        (3, 0, 0, 0, "dry_run"),
    ]
    assert len(read_json_lines(f"{output.path}/delivery/dry_run/envelopes")) == 8
    assert list(list_files(tmp_path / "library")) == [
        "0 a.xlsx - Product_Compliance_Infra_Data.csv"
    ]
    connect_to(make_stub_collector(lambda key: None))
    assert run_delivery() == [(5, 0, 0, 2, "unreachable"), (3, 0, 0, 0, "unreachable")]
    connect_to(make_recording_collector(tmp_path / "first", refused="record/1"))
    assert run_delivery() == [(5, 1, 1, 0, "incomplete"), (3, 0, 0, 0, "complete")]
    connect_to(make_recording_collector(tmp_path / "second", refused="record/0"))
    assert run_delivery() == [(5, 2, 0, 0, "complete"), (3, 0, 0, 0, "complete")]
    assert len((tmp_path / "second").read_bytes().splitlines()) == 3


def test_stale_statuses_compare_delivered_records_with_latest_snapshot(spark, tables):
    old_snapshot = [
        make_record(1, june(1), i, name)
        for i, name in enumerate(["Gone", "Moved", "Same", "Never seen"])
    ]
    new_snapshot = [
        make_record(1, june(2), 0, "Moved", None),
        make_record(1, june(2), 1, "Same"),
        make_record(1, june(2), 2, "New"),
    ]
    responses = [
        (june(1), 0, 200),
        (june(1), 1, 200),
        (june(1), 2, 200),
        (june(1), 3, 503),
        (june(2), 0, None),
    ]
    attempts = [
        (i, 1, ts, row_idx, june(3), status)
        for i, (ts, row_idx, status) in enumerate(responses)
    ]
    data_dir = tables(
        inventory_records=[*old_snapshot, *new_snapshot, make_record(2, june(1), 0)],
        delivery_attempts=attempts * 2,
    )
    assert [
        (row[1], *row[5:])
        for row in collect_sorted_rows(collector_stale_statuses(spark, data_dir))
    ] == [
        ("Gone", "withdrawn", june(1), "Compliant", "", june(2), None, None),
        ("Moved", "outdated", june(1), "Compliant", "", june(2), "", ""),
        ("New", "missing", None, None, None, june(2), "Compliant", ""),
    ]


def test_matrix_to_records_envelopes_are_posted_once_without_ids(
    spark, tables, tmp_path, output
):
    outbox = output.subfolder("outbox")
    received_dir = tmp_path / "received"
    with pytest.raises(FileNotFoundError, match="No envelopes"):
        outbox_delivery(spark, outbox.path)
    sheet_with_duplicates = make_sheet(1, ["Alpha"], line("P", "✓"), line("P", "✓"))
    matrix_to_records(
        spark,
        tables(sheet_rows=sheet_with_duplicates, cert_mappings=CERT_MAPPINGS),
        outbox.path,
        feed=True,
    )

    def capture_post(body, key):
        if not key.startswith("test/"):
            (received_dir / key).write_bytes(body)
        return 200

    received_dir.mkdir()
    for _ in range(2):
        responses_df = deliver_outbox(
            outbox,
            SimpleNamespace(pause_seconds=0, post=capture_post),
            output.subfolder("delivery"),
        )
        assert collect_sorted_rows(responses_df, "http_status") == [(200,)] * 4
    assert output.subfolder("delivery").read("delivery_attempts").isEmpty()

    event_dirs = [
        path
        for kind in ("record", "summary", "log")
        for path in outbox.paths(f"{kind}_events")
    ]
    stored_envelopes = [
        {column: envelope[column] for column in ENVELOPE_COLUMNS}
        for envelope in read_json_lines(*event_dirs)
    ]
    serialize = partial(json.dumps, sort_keys=True)
    assert sorted(map(serialize, read_json_lines(received_dir))) == sorted(
        map(serialize, stored_envelopes)
    )


@pytest.mark.parametrize("feed", [record_event_feed, batched_event_feed])
def test_outbox_delivery_logs_one_attempt_per_record(
    spark, tables, output, connect_to, feed
):
    records = [
        make_record(1, june(1).replace(microsecond=micros), row_idx)
        for micros in (1, 2)
        for row_idx in (0, 7)
    ]
    outbox = output.subfolder("outbox")
    delivery_output = output.subfolder("posted")
    feed(spark, tables(inventory_records=records, feed_settings=SETTINGS), outbox.path)
    timestamps = {
        envelope["snapshot_ts"]
        for envelope in read_json_lines(*outbox.paths("envelopes"))
    }
    assert timestamps == {"2026-06-01T06:00:00.000001Z", "2026-06-01T06:00:00.000002Z"}

    connect_to(make_stub_collector(lambda key: 200))
    outbox_delivery(spark, outbox.path, delivery_output.path)
    assert collect_sorted_rows(
        delivery_output.read("delivery_attempts"), *RECORD_KEYS, "http_status"
    ) == [(*row[:3], 200) for row in records]


def test_queued_records_are_posted_once_unless_already_delivered(
    spark, tables, output, connect_to
):
    records = [make_record(1, june(1), row_idx) for row_idx in range(3)]
    attempts = [(1, 1, june(1), 0, june(2), 503), (2, 1, june(1), 2, june(3), 200)]
    queues = output.subfolder("queues")
    delivery_output = output.subfolder("posted")
    undelivered_record_replay(
        spark,
        tables(inventory_records=records, delivery_attempts=attempts[:1]),
        queues.path,
    )
    data_dir = tables(delivery_attempts=attempts, feed_settings=SETTINGS)
    deliver = partial(queued_record_delivery, spark, data_dir, delivery_output.path)
    with pytest.raises(FileNotFoundError, match="No queues"):
        deliver(queue_dir=delivery_output.path)

    connect_to(make_stub_collector(lambda key: 200))
    assert collect_sorted_rows(
        deliver(queue_dir=queues.path), "position", "http_status"
    ) == [(1, 200)]
    deliver(queue_dir=queues.path, dead_letters=True)
    assert collect_sorted_rows(
        delivery_output.read("delivery_attempts"), "row_idx", "http_status"
    ) == [(0, 200), (1, 200)]


def test_dry_run_is_flagged_stores_no_responses_and_writes_deliverable_envelopes(
    spark, tables, output
):
    result_df = collector_delivery(
        spark, tables(inventory_records=RECORDS, feed_settings=[]), output.path
    )
    event_counts = {"batch": 2, "closing": 0, "start": 0, "summary": 0}
    assert collect_sorted_rows(
        result_df, "kind", "events", "http_status", "dry_run"
    ) == [(*kind_and_count, None, True) for kind_and_count in event_counts.items()]
    assert output.paths("answers") == []
    assert collect_sorted_rows(
        outbox_delivery(spark, f"{output.path}/dry_run"), "events"
    ) == [(1,), (1,), (1,), (2,)]


def test_dry_run_writes_entire_feed_to_compressed_files(spark, tables, output):
    records = [make_record(1, june(1), i, f"P{i}") for i in range(450)]
    collector_delivery(
        spark, tables(inventory_records=records, feed_settings=SETTINGS), output.path
    )
    paths = output.subfolder("dry_run").paths("envelopes")
    assert compute_compression_ratio(*paths) < 0.1
    stored_envelopes = read_json_lines(*paths)
    assert sorted(envelope["kind"] for envelope in stored_envelopes) == [
        *["batch"] * 5,
        "closing",
        "start",
        "summary",
    ]
    products = [
        event["product"]
        for envelope in stored_envelopes
        if envelope["kind"] == "batch"
        for event in envelope["event"]
    ]
    assert sorted(products) == sorted(f"P{i}" for i in range(450))


def test_http_calls_are_well_formed_and_never_raise(monkeypatch):
    requests = []
    ok_response = SimpleNamespace(status=200, read=lambda: b"file")
    outcomes = [ok_response] * 3 + [HTTPError("", 429, "", {}, None), URLError("down")]

    def fake_urlopen(request, timeout):
        requests.append(request)
        outcome = outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return nullcontext(outcome)

    monkeypatch.setattr(remote, "urlopen", fake_urlopen)
    # The URLs and token are dummy test values.
    collector = remote.HttpCollector(
        "https://collector.example/events", "Bearer made-up"
    )
    library = remote.HttpLibrary(
        "https://library.example/{name}/content", "Bearer made-up"
    )

    assert library.download("a/b c.xlsx") == (200, b"file")
    assert library.upload("a.csv", [b"x"]) == 200
    assert [collector.post(b"{}", "1/2/3") for _ in range(3)] == [200, 429, None]
    assert [(request.get_method(), request.full_url) for request in requests[:3]] == [
        ("GET", "https://library.example/a%2Fb%20c.xlsx/content"),
        ("PUT", "https://library.example/a.csv/content"),
        ("POST", "https://collector.example/events"),
    ]
    assert all(
        request.unredirected_hdrs == {"Authorization": "Bearer made-up"}
        for request in requests
    )
    assert "made-up" not in repr([collector, library])
