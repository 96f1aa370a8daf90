"""Test that skew-resistant operators match simple single-task reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, last, lead, row_number

from certloom.operators.blocks import (
    BLOCK_COLUMN,
    with_previous_non_null,
    with_row_number,
    with_running_total,
    with_block,
    with_bounded_window,
)
from certloom.operators.graphs import connected_components, find_roots
from certloom.operators.joins import (
    BROADCAST_ROWS_SETTING,
    is_broadcastable,
    join_facts,
)
from certloom.operators.percentiles import exact_percentile
from certloom.operators.periods import split_by_time
from certloom.operators.tuning import session_settings
from tests.builders import make_df, june, collect_sorted_rows


def make_owner_window():
    return Window.partitionBy("owner").orderBy("row_idx")


@pytest.fixture
def series(spark):
    """Return skewed groups with index gaps, negative indices and long runs of null labels."""
    rng = random.Random(1)
    rows = [
        (
            owner,
            row_idx,
            rng.randint(-3, 3),
            f"v{row_idx}" if rng.random() < 0.1 else None,
        )
        for owner, size in enumerate([1, 2, 9, 300])
        for row_idx in rng.sample(range(-20, 400), size)
    ]
    return make_df(spark, "owner int, row_idx bigint, amount int, label string", rows)


def test_previous_non_null_matches_native_window(series, as_if_huge):
    actual_df = with_previous_non_null(
        with_block(series), ["owner"], "row_idx", {"above": col("label")}
    ).drop(BLOCK_COLUMN)
    previous_label = last("label", ignorenulls=True).over(
        make_owner_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        series.withColumn("above", previous_label)
    )


def test_running_total_and_row_number_match_native_window(series, as_if_huge):
    totals_df = with_running_total(
        with_block(series), ["owner"], ["row_idx"], "amount", "total"
    )
    actual_df = with_row_number(totals_df, ["owner"], ["row_idx"], "number").drop(
        BLOCK_COLUMN
    )
    expected_columns = {
        "total": F.sum("amount").over(make_owner_window()),
        "number": row_number().over(make_owner_window()),
    }
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        series.withColumns(expected_columns)
    )


@pytest.mark.parametrize("block_size", [2, 11, 60])
def test_bounded_window_matches_native_window(series, block_size):
    def build_lag_lead_columns(window):
        return {
            "back": lag("row_idx", 3).over(window),
            "ahead": lead("row_idx", 3).over(window),
        }

    blocked_df = series.withColumn(BLOCK_COLUMN, floor(col("row_idx") / block_size))
    actual_df = with_bounded_window(
        blocked_df, ["owner"], ["row_idx"], 3, build_lag_lead_columns
    ).drop(BLOCK_COLUMN)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        series.withColumns(build_lag_lead_columns(make_owner_window()))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_blockwise_join_matches_native_join(spark, series, as_if_huge, how):
    facts_df = make_df(
        spark, "owner int, fact string", [(1, "few"), (3, "many"), (9, "none")]
    )
    assert collect_sorted_rows(
        join_facts(series, facts_df, ["owner"], how)
    ) == collect_sorted_rows(series.join(facts_df, "owner", how))


def test_broadcast_row_limit_is_inclusive(spark):
    with session_settings(spark, {BROADCAST_ROWS_SETTING: "5"}):
        assert is_broadcastable(spark.range(5)) and not is_broadcastable(spark.range(6))


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.95])
def test_exact_percentile_matches_numpy(spark, as_if_huge, fraction):
    rng = random.Random(2)
    groups = {
        "single": [7.0],
        "pair": [1.0, 1e9],
        "alike": [3.0] * 50,
        "signed": [rng.gauss(0, 1) for _ in range(101)],
        "one band": [1e6 + rng.randrange(40) for _ in range(500)],
    }
    values_df = make_df(
        spark,
        "name string, value double",
        [(name, value) for name in groups for value in groups[name]],
    )
    expected = [
        (name, len(group), pytest.approx(np.quantile(group, fraction), 1e-12))
        for name, group in groups.items()
    ]
    assert collect_sorted_rows(
        exact_percentile(values_df, ["name"], "value", fraction)
    ) == sorted(expected)


def test_find_roots_handles_long_chains_and_wide_trees(spark):
    parents = (
        {node: node - 1 for node in range(1, 70)}
        | {node: 100 for node in range(101, 130)}
        | {200: 120}
    )

    def find_root_and_depth(node, depth=0):
        return (
            find_root_and_depth(parents[node], depth + 1)
            if node in parents
            else (node, depth)
        )

    roots_df = find_roots(
        make_df(spark, "node bigint, parent bigint", list(parents.items()))
    )
    assert collect_sorted_rows(roots_df) == sorted(
        (node, *find_root_and_depth(node)) for node in parents
    )


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(3)
    path = rng.sample(range(1000, 1040), 40)
    edges = [tuple(rng.sample(range(90), 2)) for _ in range(50)] + list(
        zip(path, path[1:])
    )
    reachable = defaultdict(set)
    for src, dst in edges:
        component = reachable[src] | reachable[dst] | {src, dst}
        reachable.update(dict.fromkeys(component, component))
    components_df = connected_components(
        make_df(spark, "node bigint, neighbour bigint", edges)
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(nodes)) for node, nodes in reachable.items() if node != min(nodes)
    )


def test_split_by_time_returns_each_row_once_in_chronological_order(spark):
    timestamp_rows = [
        (june(day, second=second),) for day in range(1, 10) for second in (0, 0, 0.5)
    ]
    periods = [
        collect_sorted_rows(period_df)
        for period_df in split_by_time(
            make_df(spark, "ts timestamp", timestamp_rows), "ts", 3
        )
    ]
    assert all(periods) and sum(periods, []) == timestamp_rows
