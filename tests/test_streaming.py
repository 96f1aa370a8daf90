"""Test streaming jobs with late data, widely spaced duplicates, restarts and crashes."""

from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from certloom.catalog import JOBS
from certloom.operators.tuning import SHUFFLE_PARTITIONS, session_settings
from certloom.sinks import folders
from certloom.statements import render_statement, list_statement_names
from certloom.streaming import arrivals
from certloom.streaming.alerts import (
    keep_failure_causes,
    keep_incidents,
    stream_alert_incidents,
    stream_failure_causes,
)
from certloom.streaming.arrivals import Intake, read_stream, await_queries
from certloom.streaming.batches import Pace
from certloom.streaming.dashboard import (
    GAUGE_KEY,
    keep_log_gauges,
    keep_success_rate,
    stream_execution_counts,
    stream_log_gauges,
)
from certloom.streaming.delivery import keep_progress, stream_delivery_progress
from certloom.streaming.ingest import stream_grid_ingest, stream_matrix_refresh
from tests.builders import (
    CERT_MAPPINGS,
    make_arrow_table,
    list_files,
    june,
    line,
    make_log,
    collect_sorted_rows,
    make_run,
    make_sheet,
)
from tests.compare import assert_same_rows, connect


@pytest.fixture
def arrive(tmp_path):
    """Return a function that appends a Parquet file to each given table and returns the data directory."""

    def add_files(**rows_by_table):
        for table, rows in rows_by_table.items():
            table_dir = tmp_path / "tables" / f"{table}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(make_arrow_table(table, rows), table_dir / ".draft")
            (table_dir / ".draft").rename(table_dir / f"{uuid4().hex}.parquet")
        return str(tmp_path / "tables")

    return add_files


@pytest.fixture
def catch_up(spark, arrive, output):
    """Yield a function that appends input rows and restarts a job. A two-load limit forces frequent compaction."""
    with session_settings(spark, {folders.MAX_LOADS_SETTING: "2"}):
        yield lambda job, **rows_by_table: job(
            spark, arrive(**rows_by_table), output.path, Intake(follow=True)
        )


def test_execution_counts_deduplicate_runs_and_store_late_runs_separately(
    catch_up, output
):
    on_time_run = make_run(1, june(1), "error", 10.0, delay=600)
    late_run = make_run(2, june(1), "error", 99.0, delay=601)
    catch_up(
        stream_execution_counts,
        function_runs=[on_time_run, late_run, make_run(3, june(28))],
    )
    counts_df = catch_up(
        stream_execution_counts,
        function_runs=[on_time_run, late_run, make_run(4, june(1), duration_ms=30.0)],
    )
    assert collect_sorted_rows(counts_df) == [
        ("f", june(1), 2, 1, 1, 20.0, 30.0),
        ("f", june(28), 1, 0, 0, 1000.0, 1000.0),
    ]
    assert collect_sorted_rows(output.subfolder("late").read("executions")) == [
        late_run
    ]


def test_late_rows_merge_retract_and_restore_incidents(catch_up):
    def ingest_and_get_incidents(*runs):
        return collect_sorted_rows(
            catch_up(stream_alert_incidents, function_runs=runs),
            "alert_name",
            "started_at",
            "ended_at",
        )

    def make_incident(alert_name, start_minute, end_minute):
        return (alert_name, june(1, minute=start_minute), june(1, minute=end_minute))

    slow_runs = [
        make_run(minute, june(1, minute=minute), duration_ms=301_000.0)
        for minute in range(5)
    ]
    failed_runs = {
        minute: make_run(minute, june(1, minute=minute), "error")
        for minute in (19, 20, 21, 22)
    }
    slow_incident = make_incident("long_processing_time", 0, 5)
    failure_incidents = [
        make_incident("processing_failure", 20, 21),
        make_incident("processing_failure", 22, 23),
    ]
    assert ingest_and_get_incidents(*slow_runs, failed_runs[20], failed_runs[22]) == [
        slow_incident,
        *failure_incidents,
    ]
    assert ingest_and_get_incidents(
        failed_runs[21], make_run(50, june(1, minute=2), duration_ms=1.0)
    ) == [make_incident("processing_failure", 20, 23)]
    late_slow_run = make_run(51, june(1, minute=2), duration_ms=400_000.0)
    assert ingest_and_get_incidents(failed_runs[19], late_slow_run) == [
        slow_incident,
        make_incident("processing_failure", 19, 23),
    ]


def test_failure_causes_join_runs_and_logs_in_either_arrival_order(catch_up):
    failed_runs = [make_run(1, june(1), "error"), make_run(2, june(1), "timeout")]
    logs = [
        make_log(log_id, 1 + log_id % 2, june(1, minute=-1), "❌ Made up", "error")
        for log_id in range(20)
    ]
    assert catch_up(
        stream_failure_causes, function_runs=failed_runs[:1], run_logs=logs[1::2]
    ).isEmpty()
    causes_df = catch_up(
        stream_failure_causes, function_runs=failed_runs, run_logs=logs
    )
    assert collect_sorted_rows(causes_df, "log_id", "execution_id") == [
        entry[:2] for entry in logs
    ]


def test_state_partitions_scale_with_square_root_of_large_input_size(
    spark, tables, output, monkeypatch
):
    monkeypatch.setattr(arrivals, "ROWS_PER_STATE_PARTITION", 1)
    logs = [
        make_log(log_id, 1, june(1, minute=-1), "❌ Made up", "error")
        for log_id in range(16)
    ]
    data_dir = tables(function_runs=[make_run(1, june(1), "error")], run_logs=logs)
    with session_settings(spark, {SHUFFLE_PARTITIONS: "200"}):
        causes_df = stream_failure_causes(spark, data_dir, output.path)
    assert collect_sorted_rows(causes_df, "log_id", "execution_id") == [
        entry[:2] for entry in logs
    ]
    assert {
        path.name for path in Path(output.path).glob("_checkpoint/state/*/[0-9]*")
    } == {"0", "1", "2", "3"}


@pytest.mark.parametrize("crash_after_publishing", [False, True])
def test_failed_batch_is_written_exactly_once_after_restart(
    catch_up, monkeypatch, crash_after_publishing
):
    def make_attempt(attempt_id, row_idx, status):
        return (attempt_id, 1, june(1), row_idx, june(2, minute=attempt_id), status)

    original_create_marker = folders.create_marker

    def crash_on_commit(spark, path):
        if crash_after_publishing:
            original_create_marker(spark, path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(folders, "create_marker", crash_on_commit)
        catch_up(
            stream_delivery_progress,
            delivery_attempts=[make_attempt(1, 0, None), make_attempt(2, 1, 200)],
        )
    retries = [
        make_attempt(1, 0, None),
        make_attempt(3, 0, 200),
        make_attempt(4, 1, 503),
        make_attempt(5, 2, 202),
    ]
    progress_df = catch_up(stream_delivery_progress, delivery_attempts=retries)
    assert collect_sorted_rows(progress_df) == [
        (1, june(1), 5, 1, 3, 2, 1, june(2, minute=5))
    ]


def test_workbook_is_replaced_only_by_newer_sheet_with_header(catch_up, tables):
    products_by_sheet = {1: ["Old"], 2: ["New", "Newer"], 4: [], 5: ["Other"]}
    rows = [
        row
        for sheet_id, names in products_by_sheet.items()
        for row in make_sheet(sheet_id, ["Alpha"], *map(line, names))
    ]
    tables(sheet_rows=rows, cert_mappings=CERT_MAPPINGS)

    def refresh_and_get_products(*sheet_ids):
        fetches = [
            (sheet_id, sheet_id // 5, "a.xlsx", june(sheet_id))
            for sheet_id in sheet_ids
        ]
        return [
            product
            for (product,) in collect_sorted_rows(
                catch_up(stream_matrix_refresh, sheet_fetches=fetches), "product"
            )
        ]

    assert refresh_and_get_products(2, 5) == ["New", "Newer", "Other"]
    assert refresh_and_get_products(1, 3) == ["New", "Newer", "Other"]
    assert refresh_and_get_products(4) == ["Other"]


def test_grid_ingest_appends_date_partitions_and_quarantines_failed_responses(
    catch_up, output
):
    body = '{"values": [["Compliance Status"], ["On Roadmap"], ["Compliant"]]}'
    catch_up(stream_grid_ingest, grid_responses=[(1, june(2), 503, None)])
    daily_counts_df = catch_up(
        stream_grid_ingest, grid_responses=[(2, june(1, 0), 200, body)]
    )
    assert collect_sorted_rows(daily_counts_df) == [
        (june(1).date(), 1, 0, 2, 1),
        (june(2).date(), 1, 1, 0, 0),
    ]
    assert {
        path.partition("/")[0] for path in list_files(*output.paths("records"))
    } == {"fetch_date=2026-06-01"}
    assert collect_sorted_rows(output.read("quarantine"), "response_id", "fault") == [
        (1, "request_failed")
    ]


def test_live_query_keeps_latest_reading_and_replay_into_its_output_is_rejected(
    spark, arrive, output
):
    data_dir = arrive(
        run_logs=[make_log(2, 1, june(2), "✅ Generated 7 compliance records")]
    )
    logs_df = read_stream(spark, f"{data_dir}/run_logs.parquet", "run_logs")
    (query,) = keep_log_gauges(logs_df, output, Pace("0.1 seconds"))
    try:
        query.processAllAvailable()
        arrive(run_logs=[make_log(3, 1, june(1), "✅ Generated 5 compliance records")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(output.read("gauges", key=GAUGE_KEY)) == [
        ("f", "records_processed", 2, 7, june(2))
    ]
    with pytest.raises(ValueError, match="new output folder"):
        stream_log_gauges(spark, data_dir, output.path)


@pytest.mark.parametrize(
    "job, names",
    [
        (keep_success_rate, ["function_runs"]),
        (keep_incidents, ["function_runs"]),
        (keep_failure_causes, ["function_runs", "run_logs"]),
        (keep_progress, ["delivery_attempts"]),
    ],
)
def test_caller_watermark_evicts_state_from_all_stateful_operators(
    spark, arrive, output, job, names
):
    days = (1, 20)
    data_dir = arrive(
        function_runs=[make_run(day, june(day), "error") for day in days],
        run_logs=[make_log(day, day, june(day), "❌ Made up", "error") for day in days],
        delivery_attempts=[(day, 1, june(day), 0, june(day), 200) for day in days],
    )
    event_time_column = "snapshot_ts" if job is keep_progress else "ts"
    streams = (read_stream(spark, f"{data_dir}/{name}.parquet", name) for name in names)
    streams = (stream.withWatermark(event_time_column, "7 days") for stream in streams)
    (query,) = job(*streams, output)
    await_queries([query])
    assert all(
        operator.numRowsRemoved > 0 for operator in query.lastProgress.stateOperators
    )


def test_backlog_is_processed_in_micro_batches(spark, arrive, output):
    for day in (1, 2, 3):
        data_dir = arrive(
            run_logs=[
                make_log(day, 1, june(day), f"✅ Generated {day} compliance records")
            ]
        )
    gauges_df = stream_log_gauges(
        spark, data_dir, output.path, Intake(follow=True, files_per_batch=2)
    )
    assert collect_sorted_rows(gauges_df, "readings", "latest_value") == [(3, 3)]
    assert len(output.loads()) == 2


@pytest.mark.parametrize(
    "job", [job for job in JOBS if job.__name__.startswith("stream_")]
)
def test_replay_resumes_on_rerun_after_crash_in_second_batch(
    spark, small_dir, output, crashing, job
):
    with crashing(output, 1):
        job(spark, small_dir, output.path)
    if job.__name__ in list_statement_names():
        expected = (
            connect(small_dir).sql(render_statement(job.__name__)).to_arrow_table()
        )
    else:
        expected = job(spark, small_dir).toArrow()
    assert_same_rows(job(spark, small_dir, output.path).toArrow(), expected)


def test_follow_mode_supports_single_file_table(spark, tables, output):
    data_dir = tables(
        run_logs=[make_log(1, 1, june(1), "✅ Generated 7 compliance records")]
    )
    assert collect_sorted_rows(
        stream_log_gauges(spark, data_dir, output.path, Intake(follow=True)),
        "latest_value",
    ) == [(7,)]
