"""Streaming jobs for race results and their corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lag,
    max_by,
    struct,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from pitwall.functions.nulls import all_not_null
from pitwall.functions.parsing import as_utc_instant
from pitwall.operators.joins import union_by_name
from pitwall.operators.merge import merge_into
from pitwall.plans.corrections.results import RESULT_IDS_PER_RANGE, VERSION_ORDER
from pitwall.plans.standings.results import MasterData, build_wide_results
from pitwall.plans.standings.seasons import (
    DRIVER_KEYS,
    POINTS_THEN_WINS,
    rank_by_season,
    standings,
    aggregate_totals,
)
from pitwall.session import checkpoint, empty_dataframe
from pitwall.sources.partitioning import Partitioning
from pitwall.sources.versioned import VersionedTable
from pitwall.streaming.sinks import (
    append_to_parquet,
    upsert_aggregates,
    foreach_update_batch,
    foreach_batch_idempotent,
)


def distinct_results(results_df: DataFrame, location: str) -> DataStreamWriter:
    """Deduplicate results by ``result_id``, appending only the first occurrence."""
    return append_to_parquet(results_df.dropDuplicates(["result_id"]), location)


def driver_standings(
    results_df: DataFrame, master: MasterData, table: VersionedTable
) -> DataStreamWriter:
    """Maintain ranked driver standings, partitioned by season.

    The stored totals serve as the state. Each micro-batch is joined and aggregated as a batch job,
    where Spark can split a skewed race, and then added to the season totals. Affected seasons are
    fully re-ranked, since one result can change every driver's rank.
    """
    empty_df = empty_dataframe(results_df.sparkSession, results_df.schema)
    schema = standings(build_wide_results(empty_df, master), DRIVER_KEYS).schema
    table.create_if_missing(schema, Partitioning.by_column("race_year"))

    def update_standings(batch_df: DataFrame, notes: dict) -> None:
        increments_df = checkpoint(
            aggregate_totals(build_wide_results(batch_df, master), DRIVER_KEYS)
        )
        if affected_partitions := table.partition_sizes(increments_df):
            grouped = union_by_name(
                [table.read(affected_partitions), increments_df]
            ).groupBy(*DRIVER_KEYS)
            totals_df = grouped.agg(
                *(F.sum(name).alias(name) for name in POINTS_THEN_WINS)
            )
            table.replace_partitions(
                rank_by_season(totals_df), affected_partitions, notes
            )

    return foreach_batch_idempotent(results_df, table, update_standings)


def latest_results(
    updates_df: DataFrame, table: VersionedTable, groups: int
) -> DataStreamWriter:
    """Upsert each result's latest version and version count into ``groups`` partitions."""
    version = struct("update_id", "race_id", "driver_id", "position", "points")
    latest_df = (
        updates_df.groupBy("result_id")
        .agg(
            max_by(version, struct(*VERSION_ORDER)).alias("newest"),
            count("*").alias("versions"),
        )
        .select("result_id", "newest.*", "versions")
    )
    partitioning = Partitioning.by_id_groups("result_id", groups, RESULT_IDS_PER_RANGE)
    return upsert_aggregates(latest_df, table, ["result_id"], partitioning)


def correction_sessions(
    updates_df: DataFrame,
    activity_table: VersionedTable,
    sessions_table: VersionedTable,
    groups: int,
    gap_minutes: int = 30,
) -> DataStreamWriter:
    """Sessionize each race's updates, splitting on inactivity longer than ``gap_minutes``.

    Without a watermark, Spark's session window can only emit all sessions on every batch. Instead,
    the stream aggregates into ``activity_table`` using tumbling windows (slots) as long as the gap,
    so no slot spans two sessions. Sessions are then rebuilt for the affected partitions, which
    lets a late row merge two sessions.
    """
    issued = col("issued")
    slots_df = (
        updates_df.withColumn("issued", as_utc_instant(col("issued_at")))
        .filter(all_not_null("race_id", "issued"))
        .withColumn("slot", floor(unix_seconds(issued) / (gap_minutes * 60)))
        .groupBy("race_id", "slot", "result_id")
        .agg(
            F.min(issued).alias("first_issued"),
            F.max(issued).alias("last_issued"),
            count("*").alias("updates"),
        )
    )
    partitioning = Partitioning.by_id_groups("race_id", groups)
    activity_table.create_if_missing(slots_df.schema, partitioning)
    sessions_table.create_if_missing(
        _aggregate_sessions(activity_table.read([]), gap_minutes).schema, partitioning
    )

    def rebuild_sessions(changes_df: DataFrame) -> None:
        if affected_partitions := merge_into(
            activity_table, changes_df, ["race_id", "slot", "result_id"]
        ):
            sessions_table.replace_partitions(
                _aggregate_sessions(
                    activity_table.read(affected_partitions), gap_minutes
                ),
                affected_partitions,
            )

    return foreach_update_batch(slots_df, rebuild_sessions)


def _aggregate_sessions(activity_df: DataFrame, gap_minutes: int) -> DataFrame:
    time_bounds = (
        F.min("first_issued").alias("first_issued"),
        F.max("last_issued").alias("last_issued"),
    )
    # Each race has one row per slot here, so its time span bounds the window partition size.
    race_window = Window.partitionBy("race_id").orderBy("slot")
    gap_micros = unix_micros("first_issued") - unix_micros(
        lag("last_issued").over(race_window)
    )
    session_ids_df = (
        activity_df.groupBy("race_id", "slot")
        .agg(*time_bounds)
        .withColumn("opens", gap_micros > gap_minutes * 60_000_000)
        .select("race_id", "slot", count_if("opens").over(race_window).alias("session"))
    )
    return (
        activity_df.join(session_ids_df, ["race_id", "slot"])
        .groupBy("race_id", "session")
        .agg(
            *time_bounds,
            F.sum("updates").alias("updates"),
            count_distinct("result_id").alias("results_touched"),
        )
        .drop("session")
    )
