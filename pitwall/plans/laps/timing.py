"""Lap time statistics: fastest laps, median pace and dispersion."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    collect_list,
    expr,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lead,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from pitwall.functions.nulls import all_not_null, select_non_null
from pitwall.functions.numbers import array_median
from pitwall.functions.parsing import parse_lap_time
from pitwall.operators.joins import join_groups
from pitwall.operators.quantiles import median_by_group
from pitwall.operators.ranking import get_top_n_per_group
from pitwall.operators.sequences import Ordering
from pitwall.operators.sizing import repartition_by_keys, estimate_num_partitions
from pitwall.operators.skew import build_hot_group_predicate

DRIVER_RACE_KEY = ["race_id", "driver_id"]
LAP_KEY = ["race_id", "driver_id", "lap"]
LAPS_PER_CHUNK = 4096

PERCENTILES = {"p10_ms": 0.1, "p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# The rank error of a KLL sketch of this size rarely reaches 0.15 percent.
SKETCH_SIZE = 2048


def partition_by_driver_race(
    lap_times: DataFrame, num_partitions: int | None = None
) -> tuple[DataFrame, Ordering]:
    """Repartition rows with non-null lap keys by race and driver; return them and the lap ordering.

    Downstream steps on the same key reuse this shuffle. ``num_partitions`` defaults to an estimate
    from the row count. If a driver-race key is hot, rows are repartitioned by the full lap key
    instead. If a lap key is also hot, repartitioning is skipped so that the next step can
    aggregate map-side before shuffling.
    """
    keyed_laps = lap_times.filter(all_not_null(*LAP_KEY))
    is_hot = build_hot_group_predicate(keyed_laps, DRIVER_RACE_KEY)
    return partition_keyed_laps(
        keyed_laps, is_hot, num_partitions or estimate_num_partitions(lap_times)
    )


def partition_keyed_laps(
    keyed_laps: DataFrame, is_hot: Column | None, num_partitions: int
) -> tuple[DataFrame, Ordering]:
    """Like ``partition_by_driver_race``, given non-null lap keys and a hot-key predicate."""
    lap_ordering = Ordering(
        DRIVER_RACE_KEY, ["lap"], is_hot, chunk=expr(f"lap div {LAPS_PER_CHUNK}")
    )
    if is_hot is None:
        return keyed_laps.repartition(num_partitions, *DRIVER_RACE_KEY), lap_ordering
    if build_hot_group_predicate(keyed_laps.filter(is_hot), LAP_KEY) is None:
        keyed_laps = keyed_laps.repartition(num_partitions, *LAP_KEY)
    return keyed_laps, replace(lap_ordering, tasks=num_partitions)


def timed_laps(lap_times: DataFrame) -> DataFrame:
    """Deduplicate to one row per race, driver and lap, keeping the minimum positive time."""
    valid_laps = lap_times.filter(col("milliseconds") > 0).filter(
        all_not_null(*LAP_KEY)
    )
    return valid_laps.groupBy(*LAP_KEY).agg(F.min("milliseconds").alias("milliseconds"))


def get_fastest_laps(lap_times: DataFrame, top_n: int) -> DataFrame:
    """Return each race's ``top_n`` fastest laps, including ties."""
    keyed_laps, _ = partition_by_driver_race(lap_times)
    return get_top_n_per_group(
        timed_laps(keyed_laps), ["race_id"], ["milliseconds"], top_n, descending=False
    )


def compute_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Return each daily best lap that set a circuit record, and the date it was beaten."""
    personal_bests = (
        lap_times.filter((col("milliseconds") > 0) & col("driver_id").isNotNull())
        .groupBy(*DRIVER_RACE_KEY)
        .agg(F.min("milliseconds").alias("milliseconds"))
    )
    calendar = select_non_null(races, "race_id", "circuit_id", "date")
    daily_bests = (
        personal_bests.join(calendar, "race_id")
        .groupBy("circuit_id", col("date").alias("record_date"))
        .agg(F.min(struct("milliseconds", "race_id", "driver_id")).alias("best"))
        .select(
            "circuit_id",
            "record_date",
            "best.race_id",
            "best.driver_id",
            "best.milliseconds",
        )
    )
    # Window partitions stay small because each circuit has at most one row per day.
    circuit_window = Window.partitionBy("circuit_id").orderBy("record_date")
    previous_record_ms = F.min("milliseconds").over(
        circuit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_bests.withColumn(
            "improvement_ms", previous_record_ms - col("milliseconds")
        )
        .filter("improvement_ms IS NULL OR improvement_ms > 0")
        .withColumn("beaten_on", lead("record_date").over(circuit_window))
    )


def compute_driver_pace(
    laps: DataFrame, is_hot: Column | None, num_partitions: int | None = None
) -> DataFrame:
    """Compute the median and median absolute deviation of timed laps per driver and race.

    Each group's lap times are collected into an array, unless the group matches ``is_hot``. Pass
    ``num_partitions`` if the laps are not already partitioned by driver and race.
    """
    if is_hot is not None:
        non_hot_pace = compute_driver_pace(laps.filter(~is_hot), None, num_partitions)
        return non_hot_pace.unionByName(_compute_pace_from_counts(laps.filter(is_hot)))
    partitioned_laps = repartition_by_keys(laps, num_partitions, *DRIVER_RACE_KEY)
    driver_times = partitioned_laps.groupBy(*DRIVER_RACE_KEY).agg(
        collect_list("milliseconds").alias("times")
    )
    deviations = transform("times", lambda time: F.abs(time - col("median_ms")))
    return driver_times.withColumn("median_ms", array_median(col("times"))).select(
        *DRIVER_RACE_KEY,
        size("times").cast("bigint").alias("laps"),
        "median_ms",
        array_median(deviations).alias("spread_ms"),
    )


def compare_pace_to_field(lap_times: DataFrame) -> DataFrame:
    """Compare each driver's pace in a race with the median of all laps in that race."""
    num_partitions = estimate_num_partitions(lap_times)
    keyed_laps, lap_ordering = partition_by_driver_race(lap_times, num_partitions)
    laps = timed_laps(keyed_laps)
    race_medians = median_by_group(laps, ["race_id"], "milliseconds", num_partitions)
    race_medians = race_medians.select("race_id", col("median").alias("race_median_ms"))
    driver_pace = compute_driver_pace(laps, lap_ordering.large, lap_ordering.tasks)
    return join_groups(driver_pace, race_medians, ["race_id"]).withColumn(
        "pace_ratio", col("median_ms") / col("race_median_ms")
    )


def estimate_lap_percentiles(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Estimate lap time percentiles per circuit and season, without deduplicating laps.

    Each race is aggregated map-side, so only sketches are shuffled, joined and merged.
    """
    race_sketches = (
        lap_times.filter(col("milliseconds") > 0)
        .groupBy("race_id")
        .agg(kll_sketch_agg_bigint("milliseconds", SKETCH_SIZE).alias("sketch"))
    )
    calendar = select_non_null(races, "race_id", "circuit_id", "race_year")
    grouped_sketches = race_sketches.join(calendar, "race_id").groupBy(
        "circuit_id", "race_year"
    )
    return grouped_sketches.agg(
        kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
    ).select(
        "circuit_id",
        "race_year",
        kll_sketch_get_n_bigint("sketch").alias("laps"),
        *(
            kll_sketch_get_quantile_bigint("sketch", lit(quantile))
            .cast("int")
            .alias(name)
            for name, quantile in PERCENTILES.items()
        ),
    )


def with_best_qualifying_lap(qualifying: DataFrame) -> DataFrame:
    """Add the fastest valid time across Q1 to Q3, and the first session in which it was set."""
    session_times = array(*(parse_lap_time(col(name)) for name in ("q1", "q2", "q3")))
    best_ms = array_min("sessions")
    best_session = array_position("sessions", best_ms).cast("int")
    return (
        qualifying.withColumn("sessions", session_times)
        .withColumns({"best_ms": best_ms, "best_session": best_session})
        .drop("sessions")
    )


def compute_gaps_to_pole(qualifying: DataFrame) -> DataFrame:
    """Compute each entry's best lap and its gap to the race's fastest qualifying lap."""
    entries = (
        with_best_qualifying_lap(qualifying)
        .select("qualify_id", "race_id", "driver_id", "best_ms", "best_session")
        .distinct()
    )
    pole_times = entries.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    gap = when(col("race_id").isNotNull(), col("best_ms") - col("pole_ms"))
    gap_columns = {
        "gap_ms": gap,
        "gap_percent": try_divide(gap * 100.0, col("pole_ms")),
    }
    return (
        join_groups(entries, pole_times, ["race_id"])
        .withColumns(gap_columns)
        .drop("pole_ms")
    )


def _compute_pace_from_counts(laps: DataFrame) -> DataFrame:
    medians = median_by_group(laps, DRIVER_RACE_KEY, "milliseconds")
    deviations = join_groups(laps, medians, DRIVER_RACE_KEY).selectExpr(
        *DRIVER_RACE_KEY,
        "median AS median_ms",
        "abs(milliseconds - median) AS distance",
    )
    return median_by_group(
        deviations, [*DRIVER_RACE_KEY, "median_ms"], "distance"
    ).selectExpr(*DRIVER_RACE_KEY, "count AS laps", "median_ms", "median AS spread_ms")
