"""Tests that approximate aggregates stay within their stated error bounds."""

import math
from collections import defaultdict

from certloom.plans.monitoring.dashboard import approx_duration_percentiles
from certloom.plans.reports.profiles import (
    SKETCH_COLUMNS,
    approx_distinct_profile,
    estimate_distinct,
)
from certloom.streaming.dashboard import stream_duration_p95
from tests.builders import collect_sorted_rows, read_input_rows


def group_durations(data_dir, get_group_keys) -> dict:
    durations_by_group = defaultdict(list)
    for execution in {
        row["execution_id"]: row for row in read_input_rows(data_dir, "function_runs")
    }.values():
        if execution["duration_ms"] is not None and math.isfinite(
            execution["duration_ms"]
        ):
            for group_key in get_group_keys(execution):
                durations_by_group[group_key].append(execution["duration_ms"])
    return durations_by_group


def assert_within_one_percent_by_rank(estimate, quantile, durations):
    assert estimate in durations
    assert sum(duration < estimate for duration in durations) <= (
        quantile + 0.01
    ) * len(durations)
    assert sum(duration <= estimate for duration in durations) >= (
        quantile - 0.01
    ) * len(durations)


def test_duration_percentiles_per_function_and_fleet_wide(spark, odd_dir):
    durations_by_group = group_durations(
        odd_dir,
        lambda execution: [("function", execution["function_name"]), ("fleet", "")],
    )
    for (
        scope,
        function_name,
        timed_runs,
        runs_at_limit,
        *estimates,
    ) in collect_sorted_rows(approx_duration_percentiles(spark, odd_dir)):
        durations = durations_by_group.pop((scope, function_name))
        assert (timed_runs, runs_at_limit) == (
            len(durations),
            sum(duration >= 540_000 for duration in durations),
        )
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_within_one_percent_by_rank(estimate, quantile, durations)
    assert not durations_by_group


def test_streaming_duration_p95_per_minute(spark, odd_dir):
    durations_by_group = group_durations(
        odd_dir,
        lambda row: [
            (row["function_name"], row["ts"].replace(second=0, microsecond=0))
        ],
    )
    for function_name, minute, timed_runs, estimate, breaching in collect_sorted_rows(
        stream_duration_p95(spark, odd_dir)
    ):
        durations = durations_by_group.pop((function_name, minute))
        assert (timed_runs, breaching) == (len(durations), estimate > 300_000)
        assert_within_one_percent_by_rank(estimate, 0.95, durations)
    assert not durations_by_group


def test_approx_distinct_counts_per_month_and_from_stored_sketches(
    spark, medium_dir, output
):
    records_by_period = defaultdict(list)
    for record in read_input_rows(medium_dir, "inventory_records"):
        records_by_period["all"].append(record)
        records_by_period[f"{record['snapshot_ts']:%Y-%m}"].append(record)
    profile = collect_sorted_rows(
        approx_distinct_profile(spark, medium_dir, output.path)
    )

    assert [row[:2] for row in profile] == sorted(
        (period, len(records)) for period, records in records_by_period.items()
    )
    for period, _, *estimates in profile:
        for estimate, fields in zip(estimates, SKETCH_COLUMNS.values(), strict=True):
            exact_count = len(
                {
                    tuple(record[field] or "" for field in fields)
                    for record in records_by_period[period]
                }
            )
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)
    assert (
        collect_sorted_rows(estimate_distinct(output.read("monthly_sketches")))
        == profile
    )
