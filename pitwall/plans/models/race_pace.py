"""Predict a driver's median race lap time from qualifying."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from pitwall.functions.nulls import all_not_null
from pitwall.operators.joins import join_groups
from pitwall.operators.quantiles import median_by_group
from pitwall.plans.laps import timing
from pitwall.plans.laps.timing import DRIVER_RACE_KEY
from pitwall.session import materialize_with

# Clipping bounds for log ratios, so a bad qualifying lap or a stopped race cannot distort the fit.
MAX_QUALIFYING_GAP = 0.1
MAX_RACE_SLOWDOWN = 0.3
# Fallback used only when a circuit has no valid qualifying time and there is no training data.
TYPICAL_LAP_MS = 90_000.0


def predict(
    lap_times: DataFrame,
    qualifying: DataFrame,
    races: DataFrame,
    last_training_season: int,
) -> DataFrame:
    """Train on seasons through ``last_training_season`` and predict all later ones.

    Lap times vary far more by circuit than by driver. The prediction is therefore the field's
    qualifying time scaled by a learned factor, based on the driver's qualifying gap to that field.
    """
    partitioned_laps, partitioning = timing.partition_by_driver_race(lap_times)
    pace = timing.compute_driver_pace(
        timing.timed_laps(partitioned_laps), partitioning.large, partitioning.tasks
    )
    actuals = pace.selectExpr(*DRIVER_RACE_KEY, "median_ms AS actual_ms")
    is_training = col("race_year") <= last_training_season
    examples, training_stats = materialize_with(
        _build_qualifying_features(qualifying, races).join(actuals, DRIVER_RACE_KEY),
        training_ms=avg(when(is_training, col("actual_ms"))),
    )
    baseline = coalesce(
        "field_ms", lit(training_stats["training_ms"] or TYPICAL_LAP_MS)
    )
    log_slowdown = _clip(log(col("actual_ms") / baseline), MAX_RACE_SLOWDOWN)
    assembler = VectorAssembler(inputCols=["gap", "no_time"], outputCol="features")
    features_df = assembler.transform(examples)

    scored = features_df.withColumn("prediction", lit(0.0))
    if training_stats["training_ms"] is not None:
        train_df = features_df.filter(is_training).withColumn("label", log_slowdown)
        scored = (
            LinearRegression(solver="normal", regParam=1e-6)
            .fit(train_df)
            .transform(features_df)
        )
    predicted_ms = baseline * exp(_clip(col("prediction"), MAX_RACE_SLOWDOWN))
    return scored.filter(~is_training).select(
        *DRIVER_RACE_KEY, "actual_ms", predicted_ms.alias("predicted_ms")
    )


def _build_qualifying_features(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Compute each driver's gap to the race's median qualifying time (or the circuit average)."""
    best_ms = col("best_ms")
    entries = (
        timing.with_best_qualifying_lap(qualifying)
        .groupBy(*DRIVER_RACE_KEY)
        .agg(F.min(when(best_ms > 0, best_ms)).alias("best_ms"))
    )
    field_times = races.filter(all_not_null("race_year")).join(
        median_by_group(entries, ["race_id"], "best_ms"), "race_id", "left"
    )
    circuit_times = field_times.groupBy("circuit_id").agg(
        avg("median").alias("circuit_ms")
    )
    field_times = join_groups(field_times, circuit_times, ["circuit_id"]).select(
        "race_id", "race_year", coalesce("median", "circuit_ms").alias("field_ms")
    )
    gap = coalesce(log(best_ms / col("field_ms")), lit(0.0))
    return join_groups(entries, field_times, ["race_id"], "inner").withColumns(
        {"gap": _clip(gap, MAX_QUALIFYING_GAP), "no_time": best_ms.isNull().cast("int")}
    )


def _clip(value: Column, limit: float) -> Column:
    return greatest(lit(-limit), least(value, lit(limit)))
