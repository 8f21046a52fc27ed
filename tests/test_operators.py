"""Tests that compare large-group operators with equivalent window functions and Python loops."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    first,
    floor,
    lag,
    lit,
    rank,
    row_number,
)

from pitwall.operators import ranking, sequences, skew
from pitwall.operators.graph import connected_components
from pitwall.operators.incremental import get_incremental_rows
from pitwall.operators.interpolation import spread_on_grid
from pitwall.operators.quantiles import median_by_group
from pitwall.session import session_settings
from tests.support import create_df, sort_nulls_first, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(7)
    keys = [1] * 6 + [2, 3, None]
    scores = [None, -1.5, 0.0, 0.0, 2.0, 900.0]
    data = [
        (rng.choice(keys), place, rng.choice(scores), rng.randrange(3))
        for place in [None, *range(300)]
    ]
    return create_df(
        spark, "key bigint, place int, score double, wins int", *data, (4, 0, None, 0)
    )


@pytest.mark.parametrize("descending", [True, False])
def test_rank_within_group_matches_window_rank(rows, descending):
    sort_order = desc_nulls_last if descending else asc_nulls_last
    window = Window.partitionBy("key").orderBy(sort_order("score"), sort_order("wins"))
    ranked_df = ranking.rank_within_group(rows, ["key"], ["score", "wins"], descending)
    assert collect_sorted_tuples(ranked_df) == collect_sorted_tuples(
        rows.withColumn("rank", rank().over(window))
    )


def test_rank_overall_matches_window_rank(rows):
    window = Window.orderBy(desc("score"), desc("place"))
    ranked_df = ranking.rank_overall(rows, ["score", "place"])
    assert collect_sorted_tuples(ranked_df) == collect_sorted_tuples(
        rows.withColumn("rank", rank().over(window))
    )


@pytest.mark.parametrize("places", [2, 5000])
def test_top_n_per_group_keeps_ties(rows, places):
    window = Window.partitionBy("key").orderBy(desc("score"))
    expected = rows.withColumn("rank", rank().over(window)).filter(
        col("rank") <= places
    )
    assert collect_sorted_tuples(
        ranking.get_top_n_per_group(rows, ["key"], ["score"], places)
    ) == collect_sorted_tuples(expected)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("large", [None, "key = 1", "true"])
def test_chunked_scans_match_window_functions(rows, large, descending):
    chunk = floor(col("place") / 7)
    ordering = sequences.Ordering(
        ["key"], ["place"], large and expr(large), chunk, descending
    )
    window = Window.partitionBy("key").orderBy(desc("place") if descending else "place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)

    def build_trailing_sum(window_spec):
        return {"recent": F.sum("wins").over(window_spec.rowsBetween(-5, -1))}

    actual = sequences.with_preceding_sums(
        rows, ordering, {"n": lit(1), "sum": col("score")}
    )
    actual = sequences.with_trailing_window(
        actual, ordering, "n", 5, build_trailing_sum, block_size=3
    )
    actual = sequences.with_first_and_previous(actual, ordering, col("score"))
    expected = rows.select(
        "*",
        row_number().over(window) - 1,
        coalesce(F.sum("score").over(preceding_window), lit(0)),
        *build_trailing_sum(window).values(),
        first("score").over(window),
        lag("score").over(window),
    )
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(expected)


def test_hot_key_predicate_selects_most_frequent_keys_up_to_limit(
    spark, rows, monkeypatch
):
    assert skew.build_hot_key_predicate(rows, "key") is None
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    with session_settings(spark, {skew.HOT_KEY_ROWS_SETTING: "2"}):
        is_hot_key = skew.build_hot_key_predicate(rows, "key")
    assert collect_sorted_tuples(rows.filter(is_hot_key).select("key").distinct()) == [
        (1,)
    ]


def test_split_by_group_size_preserves_rows_and_groups_null_keys(rows):
    small_groups_df, large_groups_df = skew.split_by_group_size(rows, ["key"], 1)
    assert collect_sorted_tuples(small_groups_df, "key") == [(4,)]
    assert collect_sorted_tuples(
        small_groups_df.union(large_groups_df)
    ) == collect_sorted_tuples(rows)
    assert skew.split_by_group_size(rows, ["key"], 1000) == (rows, None)


def test_grid_interpolation_preserves_sum_of_smooth_function(spark):
    rng = random.Random(3)
    values = [0.0, 0.1, -0.1, *(rng.uniform(-3, 3) for _ in range(5000))]
    values_df = create_df(spark, "value double", *((value,) for value in values))
    grid = collect_sorted_tuples(
        spread_on_grid(values_df, [], col("value"), spacing=0.1)
    )
    assert len(grid) < 80
    weighted_sum = sum(weight / (1 + math.exp(point)) for point, weight in grid)
    assert weighted_sum == pytest.approx(
        sum(1 / (1 + math.exp(v)) for v in values), rel=1e-13
    )


@pytest.mark.parametrize("value", ["score", "place"])
def test_median_by_group_matches_exact_median(rows, value):
    groups = {}
    for key, number in collect_sorted_tuples(
        rows.filter(col(value).isNotNull()), "key", value
    ):
        groups.setdefault(key, []).append(number)
    expected = sort_nulls_first(
        (k, len(v), min(v), statistics.median(v)) for k, v in groups.items()
    )
    assert collect_sorted_tuples(median_by_group(rows, ["key"], value)) == expected


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    chain = [(node, node + 1) for node in range(1500)]
    star = [(-1, leaf) for leaf in range(-50, -1)]
    edges_df = create_df(
        spark, "source bigint, target bigint", *chain, *star, *star, (9000, 9000)
    )
    nodes_by_component = {}
    for node, component in collect_sorted_tuples(connected_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(-50, 0)),
        list(range(1501)),
    ]


def test_incremental_load_selects_only_rows_above_watermark(spark):
    schema = "id int, version int"
    target_df = create_df(spark, schema, (1, 4), (2, 5), (2, 5))
    source_df = create_df(spark, schema, (1, 6), (1, 6), (3, 5), (4, 3), (5, None))
    incremental_df = get_incremental_rows(source_df, target_df, "version")
    assert collect_sorted_tuples(incremental_df) == [(1, 6)]
    assert (
        collect_sorted_tuples(
            get_incremental_rows(source_df, target_df.union(incremental_df), "version")
        )
        == []
    )
    assert (
        get_incremental_rows(source_df, create_df(spark, schema), "version").count()
        == 4
    )
