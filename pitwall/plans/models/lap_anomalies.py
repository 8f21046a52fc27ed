"""Detect and classify anomalous lap times.

The expected lap time is the driver's baseline time in the race, scaled by the field's pace factor
on that lap. This controls for the circuit, car, fuel load, standing start and any field-wide
slowdown. Residual noise and pit stop time loss are estimated per circuit. All estimates are
quantiles over deduplicated laps, so they are robust to both the anomalies themselves and
duplicate rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log,
    median,
    percentile_approx,
    rint,
    sequence,
    when,
)

from pitwall.functions.nulls import all_not_null, select_non_null
from pitwall.operators.joins import join_groups, can_broadcast, union_by_name
from pitwall.operators.quantiles import median_by_group
from pitwall.operators.sizing import estimate_num_partitions
from pitwall.operators.skew import build_hot_group_predicate
from pitwall.plans.laps.timing import DRIVER_RACE_KEY, LAP_KEY, partition_by_driver_race
from pitwall.session import materialize, materialize_with

# Grouping keys for a field (the cars on track together) and for one lap of that field.
FIELD_KEY = ["race_id", "heat_id"]
FIELD_LAP_KEY = [*FIELD_KEY, "lap"]

# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
# A median of fewer laps than this may itself be an anomaly.
MIN_READINGS = 3
# Lower bound on the noise of normal laps, as a fraction of lap time.
MIN_NOISE = 0.002
# Approximate spread between cars in a field-wide slowdown, as a fraction of the time lost.
SLOWDOWN_SPREAD = 0.05
# Time losses are similar if their logarithms fall in the same or adjacent buckets of this width.
LOSS_BUCKET_WIDTH = 0.15
# Lower bound on the number of cars expected to lose a given time on a lap by chance.
MIN_EXPECTED_CARS = 0.05
# A smaller fraction of laps without such a loss may reflect stoppages and gives no usable rate.
MIN_QUIET_SHARE = 0.25


def detect_anomalies(
    lap_times: DataFrame,
    pit_stops: DataFrame,
    races: DataFrame,
    heats: DataFrame,
    threshold: float = 6.0,
    slowdown_threshold: float = 5.0,
) -> DataFrame:
    """Return anomalous laps, with a ``score`` in standard deviations from the expected time.

    A ``timing_fault`` has the reason ``no_time``, ``too_fast`` or ``conflicting_readings``. An
    ``incident`` is ``time_lost`` beyond ``threshold`` that is not explained by a recorded pit stop,
    a typical pit stop loss in a race without pit stop data, or a shared slowdown.

    Each of the ``heats`` is a separate field. Within a field, a slowdown is shared if the number of
    cars with a similar loss on one lap is more than ``slowdown_threshold`` standard deviations
    above the count expected from the field's size and its baseline rate of such losses.
    """
    lost_ms, score = col("lost_ms"), col("score")
    races_with_stops = pit_stops.selectExpr(
        "race_id", "true AS stops_recorded"
    ).distinct()
    estimated_laps = _with_expected_times(
        materialize(_prepare_laps(lap_times, pit_stops, heats))
    )
    circuits = races.select("race_id", "circuit_id")
    if can_broadcast(races.sparkSession, circuits.count()):
        circuits = broadcast(circuits)
    deviation_cols = _deviation_columns()
    laps, global_stats = materialize_with(
        estimated_laps.join(circuits, "race_id", "left"),
        pit_loss_ms=percentile_approx(
            when(col("pit_stop"), deviation_cols["lost_ms"]), 0.5
        ),
    )
    laps = laps.withColumns(deviation_cols)

    def compute_z_score(noise: Column) -> Column:
        return lost_ms / hypot(noise * col("expected_ms"), "field_error_ms")

    # Nearly all laps are normal even at the minimum noise, so filter them out before further joins.
    is_potential_outlier = F.abs(compute_z_score(lit(MIN_NOISE))) > threshold
    candidates = laps.filter(
        is_potential_outlier | col("conflicting") | col("milliseconds").isNull()
    )
    with_baselines = join_groups(
        candidates, _compute_circuit_baselines(laps), ["circuit_id"]
    )
    scored = with_baselines.withColumn("score", compute_z_score(col("noise")))

    # Also check the driver's own baseline, so avoiding a field-wide slowdown is not a timing fault.
    is_below_baseline = col("milliseconds") < col("usual_ms") * (
        1 - threshold * col("noise")
    )
    fault_reason = (
        when(col("milliseconds").isNull(), "no_time")
        .when((score < -threshold) & is_below_baseline, "too_fast")
        .when(col("conflicting"), "conflicting_readings")
    )
    is_slow = (score > threshold) & ~col("pit_stop")
    loss_bucket = when(is_slow, floor(log(lost_ms) / LOSS_BUCKET_WIDTH))
    outliers = materialize(
        scored.filter(fault_reason.isNotNull() | is_slow).withColumn(
            "band", loss_bucket
        )
    )
    shared_slowdowns = _detect_shared_slowdowns(
        outliers.filter(all_not_null("band")), laps, slowdown_threshold
    )

    pit_loss = coalesce("pit_loss_ms", lit(global_stats["pit_loss_ms"] or 0.0))
    is_unrecorded_stop = col("stops_recorded").isNull() & (
        F.abs(lost_ms - pit_loss) <= pit_loss / 2
    )
    return (
        join_groups(outliers, shared_slowdowns, [*FIELD_LAP_KEY, "band"])
        .join(races_with_stops, "race_id", "left")
        .filter(
            fault_reason.isNotNull() | ~(is_unrecorded_stop | all_not_null("alike"))
        )
        .select(
            *LAP_KEY,
            "milliseconds",
            "expected_ms",
            "score",
            when(fault_reason.isNull(), "incident")
            .otherwise("timing_fault")
            .alias("kind"),
            coalesce(fault_reason, lit("time_lost")).alias("reason"),
        )
    )


def _prepare_laps(
    lap_times: DataFrame, pit_stops: DataFrame, heats: DataFrame
) -> DataFrame:
    """Deduplicate to one row per lap, with its minimum positive time, heat and pit stop flag."""
    valid_time = when(col("milliseconds") > 0, col("milliseconds"))
    events = union_by_name(
        [
            lap_times.selectExpr(*LAP_KEY, "milliseconds", "false AS is_stop"),
            pit_stops.selectExpr(*LAP_KEY, "true AS is_stop"),
        ]
    )
    heats_by_driver = select_non_null(heats, *DRIVER_RACE_KEY, "heat_id").groupBy(
        *DRIVER_RACE_KEY
    )
    partitioned_events, _ = partition_by_driver_race(events)
    return (
        partitioned_events.groupBy(*LAP_KEY)
        .agg(
            F.min(valid_time).alias("milliseconds"),
            (F.min(valid_time) < F.max(valid_time)).alias("conflicting"),
            F.max("is_stop").alias("pit_stop"),
            F.min("is_stop").alias("only_a_stop"),
        )
        .filter("NOT only_a_stop")
        .drop("only_a_stop")
        .join(
            heats_by_driver.agg(F.min("heat_id").alias("heat_id")),
            DRIVER_RACE_KEY,
            "left",
        )
    )


def _with_expected_times(laps: DataFrame) -> DataFrame:
    """Estimate driver baselines and lap pace factors alternately, as in a median polish.

    The second baseline estimate adjusts for the laps that the driver took part in. Non-skewed
    fields are shuffled once for all estimates. Skewed fields use joins to spread work across tasks.
    """
    is_hot_group = build_hot_group_predicate(laps, FIELD_KEY)
    non_skewed_laps = laps if is_hot_group is None else laps.filter(~is_hot_group)
    estimates = _median_polish_with_windows(
        non_skewed_laps.repartition(estimate_num_partitions(laps), *FIELD_KEY)
    )
    if is_hot_group is not None:
        estimates = estimates.unionByName(
            _median_polish_with_joins(materialize(laps.filter(is_hot_group)))
        )
    return estimates.withColumn("sets_the_pace", expr("pace <=> relative")).drop(
        "relative"
    )


def _deviation_columns() -> dict[str, Column]:
    """Return columns derived from ``usual_ms`` and ``pace``, which need not be materialized."""
    baseline_ms = col("usual_ms")
    pace = col("pace")
    expected_ms = when(
        baseline_ms.isNotNull(), greatest(lit(1.0), rint(baseline_ms * pace))
    )
    return {
        "expected_ms": expected_ms,
        "lost_ms": col("milliseconds") - expected_ms,
        "field_error_ms": SLOWDOWN_SPREAD * baseline_ms * F.abs(pace - 1),
    }


def _non_pit_lap_time() -> Column:
    return when(~col("pit_stop"), col("milliseconds"))


def _median_polish_with_windows(laps: DataFrame) -> DataFrame:
    """Compute the same result as ``_median_polish_with_joins`` using windows over each field."""
    field_window = Window.partitionBy(*FIELD_KEY)
    lap_window = Window.partitionBy(*FIELD_LAP_KEY)
    driver_window = Window.partitionBy(*FIELD_KEY, "driver_id")

    def with_baseline(df: DataFrame, lap_time: Column) -> DataFrame:
        driver_stats = {
            "own": median("time").over(driver_window),
            "readings": count("time").over(driver_window),
            "first_lap": F.min("lap").over(driver_window),
        }
        field_median = median(when(expr("lap = first_lap"), rint("own"))).over(
            field_window
        )
        baseline_ms = coalesce(
            when(col("readings") >= MIN_READINGS, col("own")), field_median
        )
        with_stats = df.withColumn("time", lap_time).withColumns(driver_stats)
        return with_stats.withColumn("usual_ms", baseline_ms).drop(
            "time", *driver_stats
        )

    non_pit_time = _non_pit_lap_time()
    normalized_laps = with_baseline(laps, non_pit_time).withColumn(
        "relative", non_pit_time / col("usual_ms")
    )
    with_pace = normalized_laps.withColumn(
        "pace", _field_pace_factor(lambda agg: agg.over(lap_window))
    )
    return with_baseline(with_pace, ceil(non_pit_time / col("pace")))


def _median_polish_with_joins(laps: DataFrame) -> DataFrame:
    """Add each lap's ``relative`` time, its field's ``pace`` and its driver's ``usual_ms``."""
    non_pit_time = _non_pit_lap_time()
    normalized_laps = materialize(
        _with_baseline_time(laps, non_pit_time).withColumn(
            "relative", non_pit_time / col("usual_ms")
        )
    ).drop("usual_ms")
    pace_factors = normalized_laps.groupBy(*FIELD_LAP_KEY).agg(
        _field_pace_factor().alias("pace")
    )
    with_pace = materialize(join_groups(normalized_laps, pace_factors, FIELD_LAP_KEY))
    return _with_baseline_time(with_pace, ceil(non_pit_time / col("pace")))


def _with_baseline_time(laps: DataFrame, lap_time: Column) -> DataFrame:
    """Add ``usual_ms``: the driver's median ``lap_time``, or the field's if laps are too few."""
    driver_medians = median_by_group(
        laps.withColumn("time", lap_time), [*FIELD_KEY, "driver_id"], "time"
    )
    driver_medians = materialize(driver_medians)
    field_medians = median_by_group(
        driver_medians.withColumn("time", rint("median")), FIELD_KEY, "time"
    )
    baselines = driver_medians.filter(col("count") >= MIN_READINGS).selectExpr(
        *DRIVER_RACE_KEY, "median AS own"
    )
    joined = join_groups(
        join_groups(laps, baselines, DRIVER_RACE_KEY),
        field_medians.select(*FIELD_KEY, "median"),
        FIELD_KEY,
    )
    return joined.withColumn("usual_ms", coalesce("own", "median")).drop(
        "own", "median"
    )


def _field_pace_factor(
    apply_window: Callable[[Column], Column] = lambda agg: agg,
) -> Column:
    """Return a field's lap time relative to baseline, optionally windowed by ``apply_window``.

    Uses the lower quartile, which is robust even when most cars are delayed, or the median for
    three or four cars so that no single car determines it. For two cars, uses the value in their
    range closest to 1.0. A single car falls back to its baseline.
    """
    car_count, min_ratio, max_ratio = (
        apply_window(agg("relative")) for agg in (count, F.min, F.max)
    )
    quartiles = apply_window(percentile_approx("relative", [0.25, 0.5]))
    two_car_pace = least(greatest(min_ratio, lit(1.0)), max_ratio)
    pace = (
        when(car_count > 4, quartiles[0])
        .when(car_count > 2, quartiles[1])
        .when(car_count == 2, two_car_pace)
    )
    return pace.otherwise(1.0)


def _compute_circuit_baselines(laps: DataFrame) -> DataFrame:
    """Estimate the relative ``noise`` of non-pit laps and the pit stop time loss per circuit."""
    lost_ms = col("lost_ms")
    is_pit_lap = col("pit_stop")
    # Whole basis points and milliseconds keep the cardinality low when counting values.
    residual_bps = when(
        ~col("sets_the_pace"), rint(F.abs(lost_ms) / col("expected_ms") * 10_000)
    )
    measures = laps.withColumn(
        "measure", when(is_pit_lap, lost_ms).otherwise(residual_bps)
    )
    medians = median_by_group(measures, ["circuit_id", "pit_stop"], "measure")
    noise = F.max(when(~is_pit_lap, col("median"))) * MAD_TO_SIGMA / 10_000
    return medians.groupBy("circuit_id").agg(
        greatest(noise, lit(MIN_NOISE)).alias("noise"),
        F.max(when(is_pit_lap, col("median"))).alias("pit_loss_ms"),
    )


def _detect_shared_slowdowns(
    slow_laps: DataFrame, laps: DataFrame, threshold: float
) -> DataFrame:
    """Find laps and loss buckets whose car count (``alike``) is too high for independent incidents.

    Independent incidents would be Poisson distributed. Shared slowdowns inflate the mean count but
    barely affect the fraction of incident-free laps, so the lower of the two rate estimates is used.
    """
    car_counts = laps.groupBy(*FIELD_LAP_KEY).agg(count("*").alias("cars"))
    field_sizes = car_counts.groupBy(*FIELD_KEY).agg(
        count("*").alias("laps"), avg("cars").alias("mean_cars")
    )
    adjacent_buckets = explode(sequence(col("band") - 1, col("band") + 1)).alias("band")
    bucket_counts = (
        slow_laps.select(*FIELD_LAP_KEY, adjacent_buckets)
        .groupBy(*FIELD_LAP_KEY, "band")
        .count()
    )
    bucket_totals = bucket_counts.groupBy(*FIELD_KEY, "band").agg(
        F.sum("count").alias("losses"), count("*").alias("laps_with_any")
    )
    no_loss_fraction = 1 - col("laps_with_any") / col("laps")
    loss_rate = least(
        expr("losses / laps"),
        when(no_loss_fraction >= MIN_QUIET_SHARE, -log(no_loss_fraction)),
    )
    expected = greatest(
        loss_rate * col("cars") / col("mean_cars"), lit(MIN_EXPECTED_CARS)
    )
    observed = col("count")
    deviance = 2 * (observed * log(observed / expected) - (observed - expected))
    return (
        join_groups(
            join_groups(bucket_counts, bucket_totals, [*FIELD_KEY, "band"]),
            field_sizes,
            FIELD_KEY,
        )
        .transform(join_groups, car_counts, FIELD_LAP_KEY)
        .filter((observed > expected) & (deviance > threshold**2))
        .select(*FIELD_LAP_KEY, "band", observed.alias("alike"))
    )
