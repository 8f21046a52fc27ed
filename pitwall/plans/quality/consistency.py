"""Consistency checks within and across the racing tables."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from pitwall.functions.names import name_key
from pitwall.functions.nulls import all_not_null, select_non_null
from pitwall.operators.joins import join_groups, union_by_name
from pitwall.plans.laps.timing import (
    DRIVER_RACE_KEY,
    LAP_KEY,
    partition_by_driver_race,
    timed_laps,
)
from pitwall.plans.standings.results import MasterData


def deduplicate_laps(lap_times: DataFrame) -> DataFrame:
    """Keep one record per lap, with counts of its copies and distinct versions.

    Positive times take priority. Ties are broken by ascending ``milliseconds``, ``position`` and
    ``time``, nulls last.
    """
    value_cols = ["position", "time", "milliseconds"]
    sort_keys = [~coalesce(col("milliseconds") > 0, lit(False))]
    for name in ("milliseconds", "position", "time"):
        sort_keys += [col(name).isNull(), col(name)]
    partitioned_laps, partitioning = partition_by_driver_race(lap_times)

    if partitioning.large is not None:
        # Slower, but partial aggregation reduces arbitrarily large groups before the shuffle.
        versions = partitioned_laps.groupBy(*LAP_KEY, *value_cols).count()
        laps = versions.groupBy(*LAP_KEY).agg(
            F.min(struct(*sort_keys)).alias("chosen"),
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
        )
        return laps.select(
            *LAP_KEY, *(f"chosen.{name}" for name in value_cols), "copies", "versions"
        )

    # Sort the preferred record last, where the running copy and version counts equal the totals.
    dedup_window = Window.partitionBy(*LAP_KEY).orderBy(
        *(key.desc() for key in sort_keys)
    )
    ranked = partitioned_laps.select(
        *LAP_KEY,
        *value_cols,
        row_number().over(dedup_window).cast("bigint").alias("copies"),
        dense_rank().over(dedup_window).cast("bigint").alias("versions"),
        lead("lap").over(dedup_window).isNull().alias("chosen"),
    )
    return ranked.filter("chosen").drop("chosen")


def compute_race_coverage(
    races: DataFrame,
    circuits: DataFrame,
    facts: Mapping[str, DataFrame],
    due_date: datetime.date,
) -> DataFrame:
    """Return each race with a row count per table in ``facts``, using the keys as column names.

    A race dated on or before ``due_date`` is overdue if it has no ``result_rows``.
    """
    tagged_facts = union_by_name(
        df.select("race_id", lit(index).alias("fact"))
        for index, df in enumerate(facts.values())
    )
    counts = tagged_facts.groupBy("race_id").agg(
        *(
            count_if(col("fact") == index).alias(name)
            for index, name in enumerate(facts)
        )
    )
    is_due = coalesce(col("date") <= lit(due_date), lit(False))
    return (
        races.join(
            circuits.selectExpr("circuit_id", "name AS circuit_name"),
            "circuit_id",
            "left",
        )
        .join(counts, "race_id", "left")
        .fillna(0, list(facts))
        .withColumn("overdue", is_due & (col("result_rows") == 0))
        .select("race_id", "race_year", "circuit_name", *facts, "overdue")
    )


def reconcile_laps(lap_times: DataFrame, results: DataFrame) -> DataFrame:
    """Reconcile timed laps with the official lap count and race time, for races with timed laps."""
    laps = timed_laps(lap_times)
    lap_totals = laps.groupBy(*DRIVER_RACE_KEY).agg(
        count("*").alias("timed_laps"), F.sum("milliseconds").alias("timed_ms")
    )
    timed_races = lap_times.filter(
        all_not_null(*LAP_KEY) & (col("milliseconds") > 0)
    ).select("race_id")
    official_totals = (
        results.filter(all_not_null("driver_id"))
        .groupBy(*DRIVER_RACE_KEY)
        .agg(
            F.min("result_id").alias("result_id"),
            min_by("laps", "result_id").alias("official_laps"),
            min_by("milliseconds", "result_id").alias("official_ms"),
        )
    )
    official_totals = join_groups(
        official_totals, timed_races.distinct(), ["race_id"], "left_semi"
    )
    status = (
        when(col("result_id").isNull(), "no_result")
        .when(col("official_laps") != col("timed_laps"), "lap_count")
        .when(col("official_ms") != col("timed_ms"), "total_time")
        .otherwise("ok")
    )
    joined = lap_totals.join(official_totals, DRIVER_RACE_KEY, "full").fillna(
        0, ["timed_laps", "timed_ms"]
    )
    return joined.withColumn("status", status).drop("result_id")


def reconcile_standings(results: DataFrame, master: MasterData) -> DataFrame:
    """Reconcile source results with the standings for each season.

    The standings drop results with an unknown race, circuit, driver or team, and fan out on
    duplicate result, driver or team rows. ``results`` and ``points`` count each result once; the
    ``published`` columns give the totals in the standings.
    """
    result_counts = results.groupBy(
        "result_id", "race_id", "driver_id", "constructor_id", "points"
    ).count()
    dimensions = {
        "race": master.races.select(
            "race_id", "race_year", "circuit_id", lit(1).alias("count")
        ),
        "circuit": master.circuits.groupBy("circuit_id").count(),
        "driver": master.drivers.groupBy("driver_id").count(),
        "constructor": master.constructors.groupBy("constructor_id").count(),
    }
    fanout = col("count")
    for name, dim_df in dimensions.items():
        result_counts = join_groups(
            result_counts, dim_df.withColumnRenamed("count", name), [f"{name}_id"]
        )
        fanout *= coalesce(name, lit(0))
    status = coalesce(
        *(when(col(name).isNull(), f"unknown_{name}") for name in dimensions),
        when(fanout > 1, "multiplied").otherwise("counted_once"),
    )
    points = coalesce("points", lit(0.0))
    return result_counts.groupBy("race_year", status.alias("fate")).agg(
        count("*").alias("results"),
        F.sum(points).alias("points"),
        F.sum(fanout).alias("published_rows"),
        F.sum(points * fanout).alias("published_points"),
    )


def find_duplicate_driver_names(drivers: DataFrame) -> DataFrame:
    """Find drivers with the same name after normalizing Unicode form, case and whitespace."""
    driver_names = select_non_null(drivers, "driver_id", "full_name").distinct()
    name_variants = (
        driver_names.groupBy("full_name")
        .agg(F.min("driver_id").alias("first_id"), count("*").alias("exact_matches"))
        .withColumn("key", name_key(col("full_name")))
    )
    duplicate_groups = (
        name_variants.groupBy("key")
        .agg(
            F.min("first_id").alias("group_id"),
            F.sum("exact_matches").alias("group_size"),
        )
        .filter(col("group_size") > 1)
    )
    return driver_names.join(
        name_variants.join(duplicate_groups, "key"), "full_name"
    ).select("driver_id", "full_name", "group_id", "group_size", "exact_matches")


def find_duplicate_files(raw_files: DataFrame) -> DataFrame:
    """Find files that duplicate the content of an earlier file in the same dataset.

    Files are compared by their SHA-256 digest, so their content is never shuffled.
    """
    files = raw_files.selectExpr(
        "file_id", "dataset", "file_date", "sha2(content, 256) AS digest"
    )
    dedup_key = ["dataset", "digest"]
    originals = (
        files.groupBy(*dedup_key)
        .agg(
            F.min(struct("file_date", "file_id")).alias("original"),
            count("*").alias("sent"),
        )
        .filter("sent > 1")
    )
    return (
        join_groups(files, originals, dedup_key, "inner")
        .filter("file_id != original.file_id")
        .selectExpr(
            "file_id",
            "dataset",
            "file_date",
            "original.file_id AS original_file_id",
            "datediff(file_date, original.file_date) AS days_later",
        )
    )
