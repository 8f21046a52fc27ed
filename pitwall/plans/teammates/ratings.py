"""Elo-style ratings, updated once per season from actual versus expected scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from pitwall.functions.nulls import select_non_null
from pitwall.operators.interpolation import spread_on_grid
from pitwall.operators.joins import join_groups, union_by_name
from pitwall.plans.teammates import duels
from pitwall.plans.teammates.duels import LINE_UP_KEY
from pitwall.session import materialize, new_work_dir, empty_dataframe
from pitwall.sources.writers import write_parquet

INITIAL_RATING = 1500
# A lead of this many rating points means odds of ten to one.
RATING_SCALE = 400
# Maximum rating change per season: the gain for winning every duel with an expected score of zero.
SEASON_K_FACTOR = 200
RATINGS_PER_BLOCK = 512

_HISTORY_SCHEMA = "race_year int, driver_id bigint, duels bigint, rating_before double, rating_after double"
_OWN, _OPPOSING = (
    f"coalesce({name}, {INITIAL_RATING})" for name in ("own", "opposing")
)
_EXPECTED_SCORE_SQL = f"1 / (1 + pow(10, ({_OPPOSING} - {_OWN}) / {RATING_SCALE}))"


def compute_season_ratings(
    results: DataFrame, races: DataFrame, grid_spacing: float | None = None
) -> DataFrame:
    """Compute each driver's rating before and after every season in which they had a duel.

    Each season depends on the previous one, so they are processed sequentially. Records are first
    written partitioned by season, so each iteration reads only its own partition.

    Ratings are exact by default, and the cost of a skewed line-up is quadratic in its number of
    distinct ratings. ``grid_spacing`` makes it linear by interpolation; a spacing of 20 rating
    points is accurate to 13 decimal places.
    """
    race_years = select_non_null(races, "race_id", "race_year")
    regular, skewed = duels.entries(results)
    duels_with_year = duels.duels(regular).join(race_years, "race_id")
    pairs_by_year = _split_by_season(
        duels.aggregate_pair_records(duels_with_year, ["race_year"])
    )
    skewed_by_year = (
        {}
        if skewed is None
        else _split_by_season(_records(skewed).join(race_years, "race_id"))
    )

    spark = results.sparkSession
    seasons = sorted(pairs_by_year.keys() | skewed_by_year.keys())
    empty_df = empty_dataframe(spark, StructType.fromDDL(_HISTORY_SCHEMA))
    if not seasons:
        return empty_df

    history_dir = new_work_dir(spark)
    latest = empty_df
    for season in seasons:
        ratings = latest.selectExpr("driver_id", "rating_after AS rating")
        inputs = [ratings]
        if season in pairs_by_year:
            inputs.append(_compute_pairwise_residuals(pairs_by_year[season], ratings))
        if season in skewed_by_year:
            inputs.append(
                _compute_line_up_residuals(
                    skewed_by_year[season], ratings, grid_spacing
                )
            )
        latest = write_parquet(
            _apply_rating_updates(union_by_name(inputs)),
            f"{history_dir}/race_year={season}",
        )
    return (
        spark.read.schema(_HISTORY_SCHEMA)
        .parquet(history_dir)
        .filter("duels > 0")
        .to(empty_df.schema)
    )


def _split_by_season(records: DataFrame) -> dict[int, DataFrame]:
    partitioned = write_parquet(
        records, new_work_dir(records.sparkSession), ["race_year"]
    )
    seasons = partitioned.select("race_year").distinct().collect()
    return {year: partitioned.filter(f"race_year = {year}") for (year,) in seasons}


def _records(skewed: DataFrame) -> DataFrame:
    """Return the ``duels`` count and ``lead`` (wins minus losses) per entry in skewed line-ups."""
    duel_counts = skewed.groupBy(*LINE_UP_KEY).agg((count("*") - 1).alias("duels"))
    outcomes = duels.compute_contest_outcomes(duels.build_contests(skewed))
    return (
        union_by_name([join_groups(skewed, duel_counts, LINE_UP_KEY), outcomes])
        .groupBy(*LINE_UP_KEY, "driver_id")
        .agg(
            F.max("duels").alias("duels"),
            expr("coalesce(sum(won - lost), 0)").alias("lead"),
        )
    )


def _compute_pairwise_residuals(
    pair_records: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute each driver's actual minus expected score against each teammate."""
    return (
        duels.symmetrize_pair_records(pair_records)
        .join(ratings.toDF("driver_id", "own"), "driver_id", "left")
        .join(ratings.toDF("opponent_id", "opposing"), "opponent_id", "left")
        .selectExpr(
            "driver_id",
            "duels",
            f"won + draws / 2 - duels * {_EXPECTED_SCORE_SQL} AS surplus",
        )
    )


def _compute_line_up_residuals(
    records: DataFrame, ratings: DataFrame, grid_spacing: float | None
) -> DataFrame:
    """Compute each driver's actual minus expected score per skewed line-up.

    Expected scores are computed once per distinct rating, with opponent ratings hashed into blocks
    that are summed in parallel. Scores are relative to a draw, so the driver's own rating, which
    is also in one of the blocks, contributes zero.
    """
    rated = records.join(ratings.toDF("driver_id", "own"), "driver_id", "left")
    rated = materialize(rated.withColumn("own", expr(_OWN)))
    rating_counts = rated.groupBy(*LINE_UP_KEY, "own").count()
    weights = (
        spread_on_grid(rated, LINE_UP_KEY, col("own"), grid_spacing)
        if grid_spacing
        else rating_counts
    )
    weights = weights.toDF(*LINE_UP_KEY, "opposing", "weight")

    block_counts = weights.groupBy(*LINE_UP_KEY).agg(
        ceil(count("*") / RATINGS_PER_BLOCK).alias("blocks")
    )
    opponent_blocks = (
        join_groups(weights, block_counts, LINE_UP_KEY)
        .groupBy(*LINE_UP_KEY, pmod(F.hash("opposing"), "blocks").alias("block"))
        .agg(collect_list(struct("opposing", "weight")).alias("opponents"))
    )
    # Set the partition count explicitly: the input is small, so AQE would coalesce it.
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    expected_scores = (
        join_groups(rating_counts, block_counts, LINE_UP_KEY)
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .repartition(num_partitions, *LINE_UP_KEY, "block")
        .join(opponent_blocks, [*LINE_UP_KEY, "block"])
        .select(*LINE_UP_KEY, "own", inline("opponents"))
        .groupBy(*LINE_UP_KEY, "own")
        .agg(expr(f"sum(weight * ({_EXPECTED_SCORE_SQL} - 0.5))").alias("expected"))
    )
    return join_groups(rated, expected_scores, [*LINE_UP_KEY, "own"]).selectExpr(
        "driver_id", "duels", "lead / 2 - expected AS surplus"
    )


def _apply_rating_updates(ratings_and_residuals: DataFrame) -> DataFrame:
    """Return all ratings before and after a season; ``duels`` is null for inactive drivers."""
    before_sql = f"coalesce(max(rating), {INITIAL_RATING})"
    delta_sql = f"coalesce(try_divide({SEASON_K_FACTOR} * sum(surplus), sum(duels)), 0)"
    return ratings_and_residuals.groupBy("driver_id").agg(
        expr("sum(duels) AS duels"),
        expr(f"{before_sql} AS rating_before"),
        expr(f"{before_sql} + {delta_sql} AS rating_after"),
    )
