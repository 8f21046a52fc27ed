"""Lap-by-lap race traces: positions, elapsed times and gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    struct,
    when,
)

from pitwall.functions.nulls import all_not_null
from pitwall.operators.sequences import (
    Ordering,
    with_first_and_previous,
    with_preceding_sums,
)
from pitwall.operators.sizing import estimate_num_partitions
from pitwall.operators.skew import build_nested_hot_key_predicates
from pitwall.plans.laps.timing import (
    DRIVER_RACE_KEY,
    LAP_KEY,
    partition_by_driver_race,
    partition_keyed_laps,
    timed_laps,
)

HOT_RACE_BUCKET_MS = 250


def get_lap_positions(lap_times: DataFrame) -> DataFrame:
    """Deduplicate to one row per race, driver and lap, keeping the minimum non-null position."""
    valid_laps = lap_times.filter(all_not_null(*LAP_KEY, "position"))
    return valid_laps.groupBy(*LAP_KEY).agg(F.min("position").alias("position"))


def compute_position_changes(lap_times: DataFrame) -> DataFrame:
    """Count laps led and position changes per driver and race. Changes across missing laps are ignored."""
    keyed_laps, lap_ordering = partition_by_driver_race(lap_times)
    is_consecutive = col("lap").cast("bigint") - col("previous.lap") == 1
    positions_gained = col("previous.position").cast("bigint") - col("position")
    return (
        with_first_and_previous(
            get_lap_positions(keyed_laps), lap_ordering, struct("lap", "position")
        )
        .withColumn("gained", when(is_consecutive, positions_gained).otherwise(0))
        .groupBy(*DRIVER_RACE_KEY)
        .agg(
            count("*").alias("laps"),
            count_if(col("position") == 1).alias("laps_led"),
            F.min("position").alias("best_position"),
            F.sum(greatest("gained", lit(0))).alias("places_gained"),
            F.sum(greatest(-col("gained"), lit(0))).alias("places_lost"),
        )
    )


def compute_elapsed_times(
    lap_times: DataFrame, is_hot: Column | None, num_partitions: int
) -> DataFrame:
    """Compute each driver's cumulative race time per lap, stopping at the first untimed lap."""
    keyed_laps, lap_ordering = partition_keyed_laps(
        lap_times.filter(all_not_null(*LAP_KEY)), is_hot, num_partitions
    )
    sum_columns = {"ms_before": col("milliseconds"), "laps_before": lit(1)}
    return (
        with_preceding_sums(
            timed_laps(keyed_laps.filter(col("lap") >= 1)), lap_ordering, sum_columns
        )
        .filter("laps_before = lap - 1")
        .selectExpr(*LAP_KEY, "ms_before + milliseconds AS elapsed_ms")
    )


def build_race_trace(lap_times: DataFrame) -> DataFrame:
    """Compute each driver's gap to the leader and to the car ahead at the end of each lap.

    Each lap of a race is normally sorted in a single window partition. Hot races are bucketed by
    elapsed time so that the sort is spread across tasks.
    """
    elapsed = col("elapsed_ms")
    num_partitions = estimate_num_partitions(lap_times)
    is_hot_race, has_hot_driver = build_nested_hot_key_predicates(
        lap_times, *DRIVER_RACE_KEY
    )
    track_ordering = Ordering(
        keys=["race_id", "lap"],
        by=["elapsed_ms", "driver_id"],
        large=is_hot_race,
        chunk=floor(elapsed / HOT_RACE_BUCKET_MS),
        tasks=num_partitions,
    )
    laps = compute_elapsed_times(lap_times, has_hot_driver, num_partitions)
    return with_first_and_previous(laps, track_ordering, elapsed).selectExpr(
        *LAP_KEY,
        "elapsed_ms",
        "elapsed_ms - first AS gap_ms",
        "elapsed_ms - previous AS interval_ms",
    )
