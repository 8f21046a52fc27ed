"""Pairwise teammate comparisons (duels): within a team and race, the better position wins.

A line-up normally has two cars, so there are fewer duels than results. A race run in heats or a
placeholder id can put thousands of drivers in one line-up, which makes the self-join explode.
These skewed line-ups are handled separately, and jobs with per-driver output aggregate their
duels without enumerating the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
)

from pitwall.functions.nulls import select_non_null
from pitwall.operators.joins import join_groups, union_by_name
from pitwall.operators.skew import split_by_group_size
from pitwall.session import materialize

LINE_UP_KEY = ["race_id", "constructor_id"]

# Line-ups with more rows than this threshold are treated as skewed.
LINE_UP_ROWS_SETTING = "spark.pitwall.maxLineUpRows"
DEFAULT_LINE_UP_ROWS = 32
DRIVERS_PER_BLOCK = 32


def split_by_line_up_size(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular and skewed line-ups; the latter is ``None`` if there is no skew."""
    max_rows = int(
        df.sparkSession.conf.get(LINE_UP_ROWS_SETTING, str(DEFAULT_LINE_UP_ROWS))
    )
    return split_by_group_size(df, LINE_UP_KEY, max_rows)


def entries(results: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return each driver's best ``place`` per line-up, split into regular and skewed (if any)."""

    def get_best_places(df: DataFrame) -> DataFrame:
        best_place = F.min("position_order").cast("bigint").alias("place")
        return df.groupBy(*LINE_UP_KEY, "driver_id").agg(best_place)

    valid_results = select_non_null(
        results, *LINE_UP_KEY, "driver_id", "position_order"
    )
    regular, skewed = split_by_line_up_size(valid_results)
    regular = get_best_places(regular.repartition(*LINE_UP_KEY))
    if skewed is None:
        return regular, None
    # Some line-ups are no longer skewed after deduplication.
    newly_regular, skewed = split_by_line_up_size(materialize(get_best_places(skewed)))
    return union_by_name([regular, newly_regular]), skewed


def duels(regular: DataFrame) -> DataFrame:
    """Return all duels. ``driver_a`` has the smaller id, and won if ``margin`` is positive."""
    return _join_driver_pairs(regular, regular, LINE_UP_KEY)


def aggregate_pair_records(all_duels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count duels, wins and draws for each pair of drivers, grouped by ``keys``."""
    margin = col("margin")
    return all_duels.groupBy(*keys, "driver_a", "driver_b").agg(
        count("*").alias("duels"),
        count_if(margin > 0).alias("a_ahead"),
        count_if(margin < 0).alias("b_ahead"),
        count_if(margin == 0).alias("draws"),
    )


def symmetrize_pair_records(records: DataFrame) -> DataFrame:
    """Unpivot each pair record into two rows, one from each driver's perspective."""
    stack = "stack(2, driver_a, driver_b, a_ahead, b_ahead, driver_b, driver_a, b_ahead, a_ahead)"
    return records.selectExpr(
        f"{stack} AS (driver_id, opponent_id, won, lost)", "draws", "duels"
    )


def compute_head_to_head(results: DataFrame) -> DataFrame:
    """Compute the head-to-head record of each pair of teammates, per team.

    The output is per pair, so pairs must be enumerated for skewed line-ups too. Those line-ups are
    salted into blocks of drivers to spread the self-join across tasks.
    """
    regular, skewed = entries(results)
    all_duels = duels(regular)
    if skewed is not None:
        num_blocks = ceil(count("*") / DRIVERS_PER_BLOCK).alias("blocks")
        with_counts = join_groups(
            skewed, skewed.groupBy(*LINE_UP_KEY).agg(num_blocks), LINE_UP_KEY
        )
        # Set the partition count explicitly: the input is small, so AQE would coalesce it.
        num_partitions = int(
            results.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

        def partition_by_block(block: Column) -> DataFrame:
            df = with_counts.repartition(num_partitions, "driver_id").withColumn(
                "block", block
            )
            return df.drop("blocks").repartition(num_partitions, *LINE_UP_KEY, "block")

        replicated = partition_by_block(explode(sequence(lit(0), col("blocks") - 1)))
        salted = partition_by_block(pmod(F.hash("driver_id"), "blocks"))
        all_duels = all_duels.unionByName(
            _join_driver_pairs(replicated, salted, [*LINE_UP_KEY, "block"])
        )
    return aggregate_pair_records(all_duels, ["constructor_id"])


def build_contests(skewed: DataFrame) -> DataFrame:
    """Group the non-drawn duels of skewed line-ups into contests, without enumerating pairs.

    A line-up's range of places is bisected recursively. Each split is a ``contest``, in which every
    driver in the front half beats every driver ``behind``. Exactly one split separates any two
    distinct places, so each non-drawn duel is counted once and an entry is in logarithmically many
    contests. Returns one row per entry and contest, with its number of ``opponents``.
    """
    place_ranges = skewed.groupBy(*LINE_UP_KEY).agg(
        F.min("place").alias("best"),
        length(F.bin(F.max("place") - F.min("place"))).alias("bits"),
    )
    contest_entries = (
        join_groups(skewed, place_ranges, LINE_UP_KEY)
        .withColumn("bit", explode(sequence(lit(0), col("bits") - 1)))
        .withColumn("half", expr("shiftright(place - best, bit)"))
        .select(
            struct(*LINE_UP_KEY, "bit", shiftright("half", 1).alias("cut")).alias(
                "contest"
            ),
            "driver_id",
            (col("half") % 2 == 1).alias("behind"),
        )
    )
    is_behind = col("behind")
    contest_sizes = (
        contest_entries.groupBy("contest")
        .agg(count_if(~is_behind).alias("winners"), count_if(is_behind).alias("losers"))
        .filter("winners > 0 AND losers > 0")
    )
    return join_groups(contest_entries, contest_sizes, ["contest"], "inner").selectExpr(
        "contest", "driver_id", "behind", "if(behind, winners, losers) AS opponents"
    )


def compute_contest_outcomes(contests: DataFrame) -> DataFrame:
    """Return the number of duels each entry ``won`` and ``lost`` per contest."""
    return contests.selectExpr(
        *(f"contest.{key}" for key in LINE_UP_KEY),
        "driver_id",
        "if(behind, 0, opponents) AS won",
        "if(behind, opponents, 0) AS lost",
    )


def _join_driver_pairs(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    a = left.withColumnsRenamed({"driver_id": "driver_a", "place": "place_a"})
    b = right.withColumnsRenamed({"driver_id": "driver_b", "place": "place_b"})
    return (
        a.join(b, join_keys)
        .filter(col("driver_a") < col("driver_b"))
        .selectExpr(*LINE_UP_KEY, "driver_a", "driver_b", "place_b - place_a AS margin")
    )
