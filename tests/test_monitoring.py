"""Test alerts and monitoring reports at their thresholds against hand-computed results."""

from certloom.plans.monitoring.alerts import (
    error_burst_alert,
    high_error_rate_alert,
    slow_run_alert,
)
from certloom.plans.monitoring.dashboard import success_rate_bands
from certloom.plans.monitoring.logs import run_trace
from certloom.plans.monitoring.recovery import missed_daily_runs
from certloom.plans.monitoring.usage import api_call_usage
from tests.builders import june, make_log, collect_sorted_rows, make_run


def test_alerts_fire_when_threshold_is_exceeded_for_configured_duration(spark, tables):
    errors_by_minute = {0: 7, 1: 7, 2: 6, 3: 7, 5: 7}
    runs = [
        make_run(
            10 * minute + i,
            june(1, minute=minute),
            "error",
            duration_ms=float(error_count),
        )
        for minute, error_count in errors_by_minute.items()
        for i in range(error_count)
    ]
    data_dir = tables(function_runs=runs + runs)
    expected = [
        (june(1, minute=minute), minute != 2, minute == 1)
        for minute in errors_by_minute
    ]
    for alert_df in (
        high_error_rate_alert(spark, data_dir, errors_per_second=0.1, minutes=2),
        slow_run_alert(spark, data_dir, p95_ms=6, minutes=2),
    ):
        assert (
            collect_sorted_rows(alert_df, "minute_start", "breaching", "firing")
            == expected
        )


def test_error_burst_window_includes_timestamp_ties_and_excludes_lower_bound(
    spark, tables
):
    runs = [
        make_run(i, june(1, second=second), "error")
        for i, second in enumerate([0, 10, 20, 20])
    ]
    bursts_df = error_burst_alert(
        spark, tables(function_runs=runs), more_than=1, seconds=10
    )
    assert collect_sorted_rows(bursts_df, "execution_id", "recent_errors") == [
        (2, 2),
        (3, 2),
    ]


def test_success_rate_bands_use_inclusive_lower_bounds_and_five_sliding_windows(
    spark, tables
):
    runs = [
        make_run(
            100 * successes + i,
            june(1),
            "success" if i < successes else None,
            function=str(successes),
        )
        for successes in (15, 16, 18, 19)
        for i in range(20)
    ]
    expected_bands = {"15": "red", "16": "yellow", "18": "yellow", "19": "green"}
    assert collect_sorted_rows(
        success_rate_bands(spark, tables(function_runs=runs + runs))
    ) == [
        (name, june(1, minute=minute), 20, int(name), 5.0 * int(name), band)
        for name, band in expected_bands.items()
        for minute in range(1, 6)
    ]


def test_run_trace_breaks_timestamp_ties_by_log_id_and_flags_silent_data_loss(
    spark, tables
):
    messages = [
        *(f"✅ Sent {sent}/9 events to collector" for sent in (9, 8)),
        "✅ Generated 9 compliance records!",
    ]
    logs = [make_log(i, 1, june(1), message) for i, message in enumerate(messages)]
    logs += [
        make_log(5, 2, june(1), "second", "error"),
        make_log(4, 2, june(1), "first", "ERROR"),
        make_log(6, None, june(1), ""),
    ]
    assert collect_sorted_rows(
        run_trace(
            spark, tables(run_logs=logs + logs, function_runs=[make_run(1, june(1))])
        )
    ) == [
        (1, "f", "success", 1000.0, 3, june(1), None, 8, None, True),
        (2, None, None, None, 2, june(1), None, None, "first", False),
    ]


def test_daily_run_window_includes_start_and_excludes_end(spark, tables):
    runs = [
        make_run(1, june(1)),
        make_run(2, june(2, minute=15)),
        make_run(3, june(4, minute=14, second=59), "SUCCESS"),
    ]
    assert [
        (day.day, *rest)
        for _, day, *rest in collect_sorted_rows(
            missed_daily_runs(spark, tables(function_runs=runs))
        )
    ] == [
        (2, 0, "missed", june(1), june(2, minute=15)),
        (3, 0, "missed", june(2, minute=15), None),
        (4, 1, "failed", june(2, minute=15), None),
    ]


def test_api_usage_deduplicates_calls_and_reports_earliest_peak(spark, tables):
    attempts = [
        (i, 1, june(1), 0, june(1, minute=i // 2), status)
        for i, status in enumerate([200, 429, 403, None])
    ]
    data_dir = tables(
        sheet_fetches=[
            (sheet_id, 1, "a.xlsx", june(1, minute=sheet_id)) for sheet_id in (1, 2)
        ],
        sheet_rows=[(1, 0, []), (1, 1, [])],
        grid_responses=[(1, june(1, 0), 200, None)],
        delivery_attempts=attempts + attempts[2:],
    )
    assert collect_sorted_rows(api_call_usage(spark, data_dir)) == [
        ("collector", june(1).date(), 4, 3, 1, 1, 1, june(1), 2),
        ("download", june(1).date(), 2, 1, 0, 0, 0, june(1, minute=1), 1),
        ("worksheet", june(1).date(), 1, 0, 0, 0, 0, june(1, 0), 1),
    ]
