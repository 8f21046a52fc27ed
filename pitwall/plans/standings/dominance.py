"""Dominance rankings, based on the mean score of a driver's or team's top-ten finishes.

All functions take the rescored finishes. ``total_races`` therefore counts top-ten finishes, not
starts, and counts each of a team's cars separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
)

from pitwall.operators.joins import join_groups
from pitwall.operators.ranking import get_top_n_per_group


def rank_all_time(scored: DataFrame, name_col: str, min_races: int) -> DataFrame:
    """Rank ``name_col`` values with at least ``min_races`` finishes by descending mean score."""
    return _compute_mean_scores(
        _with_finish_count(scored), [name_col], min_races
    ).orderBy(desc("avg_points"))


def rank_by_era(
    scored: DataFrame, name_col: str, eras: Sequence[tuple[int, int]], min_races: int
) -> DataFrame:
    """Rank by mean score within each era (first and last season), in one pass. Eras may overlap."""
    year = col("race_year")
    era_bounds = array(
        *(
            struct(lit(lo).alias("era_start"), lit(hi).alias("era_end"))
            for lo, hi in eras
        )
    )
    matching_eras = F.filter(
        era_bounds, lambda era: year.between(era.era_start, era.era_end)
    )
    in_year_range = year.between(min(lo for lo, _ in eras), max(hi for _, hi in eras))
    era_rows = (
        _with_finish_count(scored)
        .filter(in_year_range)
        .select("*", inline(matching_eras))
    )
    mean_scores = _compute_mean_scores(
        era_rows, ["era_start", "era_end", name_col], min_races
    )
    return mean_scores.orderBy("era_start", desc("avg_points"))


def rank_by_sliding_era(
    scored: DataFrame,
    races: DataFrame,
    name_col: str,
    era_length: int,
    min_races: int,
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` names for the ``era_length`` seasons ending in each race year.

    Finishes are pre-aggregated by season, so only the season totals are exploded across eras.
    """
    season_totals = scored.groupBy(name_col, "race_year").agg(
        count("*").alias("finishes"),
        F.sum("calculated_points").alias("calculated_points"),
    )
    era_ends = sequence("race_year", col("race_year") + (era_length - 1))
    race_years = races.select(col("race_year").alias("era_end")).distinct()
    era_rows = season_totals.withColumn("era_end", explode(era_ends))
    mean_scores = _compute_mean_scores(era_rows, ["era_end", name_col], min_races)
    valid_era_scores = join_groups(mean_scores, race_years, ["era_end"], "left_semi")
    return get_top_n_per_group(valid_era_scores, ["era_end"], ["avg_points"], top_n)


def _with_finish_count(scored: DataFrame) -> DataFrame:
    return scored.withColumn("finishes", lit(1))


def _compute_mean_scores(
    df: DataFrame, keys: Sequence[str], min_races: int
) -> DataFrame:
    totals = df.groupBy(*keys).agg(
        F.sum("finishes").alias("total_races"),
        F.sum("calculated_points").alias("total_points"),
    )
    eligible = totals.filter(col("total_races") >= min_races)
    return eligible.withColumn("avg_points", col("total_points") / col("total_races"))
