"""Predict the probability of a top-ten finish from grid position and historical results."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log,
    rint,
    unix_date,
    when,
)

from pitwall.functions.nulls import all_not_null
from pitwall.functions.scoring import SCORING_PLACES, in_scoring_places
from pitwall.operators.joins import join_groups
from pitwall.plans.standings.results import distinct_results
from pitwall.session import materialize, materialize_with

# Historical features are updated once per period, using only completed periods.
DAYS_PER_PERIOD = 91
RECENT_PERIODS = 4
# Pseudo-count of extra starts that smooths historical odds towards even.
PRIOR_STARTS = 4
LOG_ODDS_STEP = 0.25
# The grid effect is piecewise linear between these positions and constant beyond the last.
GRID_KNOTS = (5, SCORING_PLACES, 15, 25)


def predict(
    results: DataFrame, races: DataFrame, last_training_season: int
) -> DataFrame:
    """Fit a logistic model on seasons through ``last_training_season`` and score later entries."""
    features = _build_grid_features()
    entries = (
        distinct_results(
            results, "race_id", "driver_id", "constructor_id", "grid", "position"
        )
        .join(races.filter(all_not_null("race_year")), "race_id")
        .withColumn("label", coalesce(in_scoring_places(), lit(False)).cast("double"))
        .withColumn("period", floor(unix_date("date") / DAYS_PER_PERIOD))
    )
    examples = entries
    for entity_col in ("driver_id", "constructor_id"):
        examples = join_groups(
            examples,
            _compute_historical_log_odds(entries, entity_col),
            [entity_col, "period"],
        )
        features |= {
            name: col(name) for name in (f"{entity_col}_recent", f"{entity_col}_career")
        }

    is_training = col("race_year") <= last_training_season
    examples, training_stats = materialize_with(
        examples.withColumns(features).select(
            "result_id", "race_year", "label", *features
        ),
        share=avg(when(is_training, col("label"))),
    )
    test_df = examples.filter(~is_training)
    if training_stats["share"] in (None, 0.0, 1.0):
        base_rate = 0.5 if training_stats["share"] is None else training_stats["share"]
        scored = test_df.withColumn("probability", lit(base_rate))
    else:
        scored = _fit_model(examples.filter(is_training), list(features)).transform(
            test_df
        )
    return scored.select(
        "result_id", (col("label") == 1).alias("top_ten"), "probability"
    )


def _fit_model(examples: DataFrame, feature_cols: list[str]) -> PipelineModel:
    """Fit on one weighted row per distinct feature vector, so each iteration scans few rows."""
    weighted_examples = examples.groupBy(*feature_cols).agg(
        avg("label").alias("label"), count("*").alias("n")
    )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="n",
        regParam=1e-3,
        tol=1e-3,
        predictionCol="probability",
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(materialize(weighted_examples))


def _build_grid_features() -> dict[str, Column]:
    grid = col("grid")
    grid_position = when(grid > 0, grid).otherwise(0)
    return {
        **{f"grid_to_{knot}": least(grid_position, lit(knot)) for knot in GRID_KNOTS},
        "pit_lane_start": coalesce(grid <= 0, lit(False)).cast("int"),
        "grid_unknown": grid.isNull().cast("int"),
    }


def _compute_historical_log_odds(entries: DataFrame, entity_col: str) -> DataFrame:
    """Compute top-ten log odds over prior periods, per driver or team and period.

    Entries are pre-aggregated by period, so the window size is bounded by the number of periods.
    Entries with a null id or date have no history and do not contribute to any.
    """
    outcome = when(all_not_null(entity_col, "period"), col("label"))
    period_totals = entries.groupBy(entity_col, "period").agg(
        F.sum(outcome).alias("hits"), F.sum(1 - outcome).alias("misses")
    )
    history_window = Window.partitionBy(entity_col).orderBy("period")

    def compute_log_odds(frame_start: int) -> Column:
        hits, misses = (
            coalesce(
                F.sum(name).over(history_window.rangeBetween(frame_start, -1)), lit(0.0)
            )
            for name in ("hits", "misses")
        )
        odds = (hits + PRIOR_STARTS / 2) / (misses + PRIOR_STARTS / 2)
        return rint(log(odds) / LOG_ODDS_STEP) * LOG_ODDS_STEP

    return period_totals.select(
        entity_col,
        "period",
        compute_log_odds(-RECENT_PERIODS).alias(f"{entity_col}_recent"),
        compute_log_odds(Window.unboundedPreceding).alias(f"{entity_col}_career"),
    )
