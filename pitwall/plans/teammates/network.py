"""Teammate graph analysis: connected components and PageRank dominance scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from pitwall.functions.nulls import select_non_null
from pitwall.operators.graph import connected_components, pagerank
from pitwall.operators.joins import join_groups, union_by_name
from pitwall.plans.teammates import duels
from pitwall.plans.teammates.duels import LINE_UP_KEY
from pitwall.session import materialize


def find_teammate_components(results: DataFrame) -> DataFrame:
    """Return each driver's component, labelled by its smallest id, and direct teammate count."""
    line_ups = select_non_null(results, *LINE_UP_KEY, "driver_id")
    # Linking every driver to one root gives the same connectivity as linking all pairs.
    roots = line_ups.groupBy(*LINE_UP_KEY).agg(F.min("driver_id").alias("target"))
    edges = join_groups(line_ups, roots, LINE_UP_KEY).selectExpr(
        "driver_id AS source", "target"
    )
    components = connected_components(edges).withColumnRenamed("node", "driver_id")

    drivers = (
        select_non_null(results, "driver_id")
        .distinct()
        .join(components, "driver_id", "left")
        .withColumn("component", coalesce("component", "driver_id"))
    )
    groups = drivers.groupBy("component").agg(
        F.min("driver_id").alias("group_id"), count("*").alias("group_size")
    )
    counts = drivers.join(_count_teammates(line_ups), "driver_id", "left").fillna(
        {"teammates": 0}
    )
    return join_groups(counts, groups, ["component"]).select(
        "driver_id", "group_id", "group_size", "teammates"
    )


def compute_dominance_scores(
    results: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank on the duel graph, with edges directed from loser to winner.

    In skewed line-ups each contest is a hub that receives rank from its losers and distributes it
    evenly among its winners.
    """
    regular, skewed = duels.entries(results)
    non_draws = duels.duels(regular).filter(col("margin") != 0)
    records = materialize(
        duels.symmetrize_pair_records(duels.aggregate_pair_records(non_draws, []))
    )
    edges = records.filter(col("lost") > 0).selectExpr(
        "driver_id AS source", "opponent_id AS target", "lost AS weight"
    )
    hubs = None
    if skewed is not None:
        contests = materialize(duels.build_contests(skewed))
        records = union_by_name([records, duels.compute_contest_outcomes(contests)])
        hub_edges = contests.filter("behind").selectExpr(
            "driver_id AS source", "contest AS hub", "opponents AS weight"
        )
        edges = union_by_name([edges, hub_edges])
        winners = contests.filter("NOT behind").selectExpr(
            "contest AS hub", "driver_id AS member"
        )
        shares = winners.groupBy("hub").agg((1 / count("*")).alias("share"))
        hubs = join_groups(winners, shares, ["hub"])

    nodes = records.groupBy(col("driver_id").alias("node")).agg(
        F.sum("won").alias("duels_won"), F.sum("lost").alias("duels_lost")
    )
    scores = pagerank(nodes, edges, iterations, damping, hubs)
    return scores.withColumnRenamed("node", "driver_id")


def _count_teammates(line_ups: DataFrame) -> DataFrame:
    """Count each driver's distinct teammates across all line-ups.

    Line-ups are encoded as sparse bitmaps with 64 ids per word, so their union is a bitwise OR.
    Drivers with the same set of skewed line-ups share one computation of that union. The largest
    line-up in the set contributes only its size; its bitmap is probed only to avoid double-counting
    members of the others.
    """
    bitmaps = line_ups.groupBy(
        *LINE_UP_KEY, shiftright("driver_id", 6).alias("word")
    ).agg(expr("bit_or(shiftleft(1L, CAST(driver_id & 63 AS INT)))").alias("members"))

    def union_bitmaps(memberships: DataFrame, group_key: str) -> DataFrame:
        grouped = join_groups(memberships, bitmaps, LINE_UP_KEY, "inner").groupBy(
            group_key, "word"
        )
        return grouped.agg(bit_or("members").alias("members"))

    def subtract_bitmaps(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        df = left.join(
            right.withColumnRenamed("members", "counted"), [*join_keys, "word"], "left"
        )
        return df.withColumn("members", expr("members & ~coalesce(counted, 0)")).drop(
            "counted"
        )

    regular, skewed = duels.split_by_line_up_size(line_ups)
    regular_bits = union_bitmaps(regular, "driver_id")
    skewed_counts = []
    if skewed is not None:
        skewed = materialize(skewed.distinct())
        representatives = materialize(find_representative_drivers(skewed))
        representative_line_ups = skewed.withColumnRenamed(
            "driver_id", "stand_in"
        ).join(representatives.filter("driver_id = stand_in"), "stand_in", "left_semi")
        line_up_sizes = skewed.groupBy(*LINE_UP_KEY).agg(count("*").alias("drivers"))
        largest = materialize(
            join_groups(representative_line_ups, line_up_sizes, LINE_UP_KEY)
            .groupBy("stand_in")
            .agg(F.max(struct("drivers", *LINE_UP_KEY)).alias("largest"))
            .select("stand_in", "largest.*")
        )

        def subtract_largest(bitmap_words: DataFrame) -> DataFrame:
            joined = join_groups(bitmap_words, largest, ["stand_in"])
            return subtract_bitmaps(joined, bitmaps, LINE_UP_KEY).select(
                *bitmap_words.columns
            )

        remaining = representative_line_ups.join(
            largest, ["stand_in", *LINE_UP_KEY], "left_anti"
        )
        extra_bits = materialize(subtract_largest(union_bitmaps(remaining, "stand_in")))
        regular_bits = subtract_largest(
            regular_bits.join(representatives, "driver_id", "left")
        )
        regular_bits = subtract_bitmaps(regular_bits, extra_bits, ["stand_in"])
        counts = union_by_name(
            [largest, extra_bits.withColumn("drivers", bit_count("members"))]
        )
        totals = counts.groupBy("stand_in").agg(F.sum("drivers").alias("drivers"))
        skewed_counts = [join_groups(representatives, totals, ["stand_in"])]
    subtotals = union_by_name(
        [regular_bits.withColumn("drivers", bit_count("members")), *skewed_counts]
    )
    return subtotals.groupBy("driver_id").agg((F.sum("drivers") - 1).alias("teammates"))


def find_representative_drivers(line_ups: DataFrame) -> DataFrame:
    """Map each driver to a ``stand_in``: the smallest driver id with the same set of line-ups.

    Input rows must be distinct. Sets are compared by a 128-bit fingerprint to avoid collecting them.
    """
    hash_cols = ["low", "high"]
    fingerprints = line_ups.groupBy("driver_id").agg(
        *(bit_xor(xxhash64(lit(name), *LINE_UP_KEY)).alias(name) for name in hash_cols)
    )
    representatives = fingerprints.groupBy(*hash_cols).agg(
        F.min("driver_id").alias("stand_in")
    )
    return join_groups(fingerprints, representatives, hash_cols).select(
        "driver_id", "stand_in"
    )
