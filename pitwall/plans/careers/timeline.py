"""Career metrics over each driver's ordered starts: rolling form, streaks and team tenures.

A start is one driver in one race with a non-null date, even if the driver used several cars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from pitwall.functions.nulls import all_not_null, select_non_null
from pitwall.functions.scoring import sum_points
from pitwall.operators.sequences import (
    Ordering,
    with_first_and_previous,
    with_preceding_sums,
    with_trailing_window,
)
from pitwall.operators.skew import build_hot_key_predicate
from pitwall.plans.standings.results import distinct_results


def compute_rolling_form(
    results: DataFrame, races: DataFrame, recent_starts: int
) -> DataFrame:
    """Compute rolling average points, career points and days since last race before each start."""
    entries = distinct_results(results, "race_id", "driver_id", "points")
    starts = _starts(entries, races, sum_points().alias("points"))
    ordering = _build_career_ordering(results)
    running_totals = with_preceding_sums(
        starts, ordering, {"starts_before": lit(1), "points_before": col("points")}
    )

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "form": avg("points").over(window.rowsBetween(-recent_starts, -1)),
            "days_since_last": datediff("date", lag("date").over(window)),
        }

    return with_trailing_window(
        running_totals, ordering, "starts_before", recent_starts, build_form_columns
    ).select(
        "driver_id",
        "race_id",
        (col("starts_before") + 1).cast("int").alias("start_no"),
        "points",
        "form",
        "points_before",
        "days_since_last",
    )


def streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Compute each driver's number of scoring streaks, longest streak and current streak."""
    scored = col("scored")
    starts = _starts(results, races, (count_if(col("points") > 0) > 0).alias("scored"))
    # Gaps and islands: grouping by the number of preceding non-scoring starts yields one streak
    # per group, plus the non-scoring start that ended it.
    driver_streaks = (
        with_preceding_sums(
            starts, _build_career_ordering(results), {"blanks": (~scored).cast("int")}
        )
        .groupBy("driver_id", "blanks")
        .agg(
            count_if(scored).alias("length"),
            F.min(when(scored, col("date"))).alias("first_date"),
            F.max(when(scored, col("date"))).alias("last_date"),
            bool_and(scored).alias("unbroken"),
        )
        .filter(col("length") > 0)
    )
    longest_then_earliest = struct("length", -col("blanks"))
    return driver_streaks.groupBy("driver_id").agg(
        count("*").alias("streaks"),
        F.max("length").alias("longest"),
        max_by("first_date", longest_then_earliest).alias("first_date"),
        max_by("last_date", longest_then_earliest).alias("last_date"),
        F.max(when(col("unbroken"), col("length")).otherwise(0)).alias(
            "current_streak"
        ),
    )


def compute_team_tenures(results: DataFrame, races: DataFrame) -> DataFrame:
    """Return one row per tenure: a driver's consecutive starts with the same team.

    If a driver has results for several teams in one race, the smallest constructor id is used.
    """
    team_results = results.filter(all_not_null("constructor_id"))
    starts = _starts(
        team_results, races, F.min("constructor_id").alias("constructor_id")
    )
    ordering = _build_career_ordering(results)
    previous_team = col("previous")
    team_changed = ~previous_team.eqNullSafe(col("constructor_id"))
    flagged_starts = with_first_and_previous(
        starts, ordering, col("constructor_id")
    ).select(
        *starts.columns,
        team_changed.cast("int").alias("move"),
        when(team_changed, previous_team).alias("left"),
    )
    running_totals = with_preceding_sums(
        flagged_starts, ordering, {"moves_before": col("move")}
    )
    tenure_no = (col("moves_before") + col("move")).cast("int").alias("spell_no")
    return running_totals.groupBy("driver_id", tenure_no, "constructor_id").agg(
        F.max("left").alias("previous_constructor_id"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("starts"),
    )


def _starts(results: DataFrame, races: DataFrame, agg_expr: Column) -> DataFrame:
    by_driver_race = results.filter(all_not_null("driver_id")).groupBy(
        "driver_id", "race_id"
    )
    return by_driver_race.agg(agg_expr).join(
        select_non_null(races, "race_id", "date"), "race_id"
    )


def _build_career_ordering(results: DataFrame) -> Ordering:
    """Order starts by date and race id, chunking hot driver ids (e.g. placeholders) by date."""
    is_hot_key = build_hot_key_predicate(results, "driver_id")
    return Ordering(["driver_id"], ["date", "race_id"], is_hot_key, chunk=col("date"))
