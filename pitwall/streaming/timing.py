"""Streaming jobs for lap times and pit stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    expr,
    lit,
    shiftright,
    struct,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from pitwall.functions.nulls import all_not_null, select_non_null
from pitwall.functions.parsing import combine_date_time
from pitwall.operators.audit import with_ingestion_date
from pitwall.operators.joins import union_by_name
from pitwall.operators.merge import merge_into
from pitwall.plans.laps.timing import DRIVER_RACE_KEY, LAP_KEY
from pitwall.session import checkpoint
from pitwall.sources.catalog import Layer, register_external_table
from pitwall.sources.datasets import PARQUET
from pitwall.sources.partitioning import Partitioning
from pitwall.sources.versioned import VersionedTable
from pitwall.streaming.sinks import (
    append_to_parquet,
    upsert_aggregates,
    foreach_update_batch,
    foreach_batch,
)

STREAMED_LAPS = "streamed_lap_times"


def ingest_lap_times(
    laps_df: DataFrame, layer: Layer, data_source: str
) -> DataStreamWriter:
    """Append every lap record to a processed table, adding its micro-batch's ingestion time."""
    enriched_df = with_ingestion_date(
        laps_df.withColumn("data_source", lit(data_source))
    )
    path = layer.path(STREAMED_LAPS)
    schema = enriched_df.schema.toNullable().toDDL()
    register_external_table(
        laps_df.sparkSession, layer, STREAMED_LAPS, path, PARQUET, schema
    )
    return append_to_parquet(enriched_df, path).queryName(layer.table(STREAMED_LAPS))


def live_timing(
    laps_df: DataFrame,
    bucket_table: VersionedTable,
    leaderboard_table: VersionedTable,
    groups: int,
) -> DataStreamWriter:
    """Maintain each driver's latest and best lap per race, regardless of arrival order.

    Each fixed-size state row aggregates a bucket of 64 laps, with a bitmap of the laps seen. The
    rows are upserted into ``bucket_table``, from which the leaderboard is recomputed for the
    drivers with updates.
    """
    position = col("position")
    # Order by lap descending, then by lap time, then by position with nulls last.
    negated_lap = (-col("lap").cast("bigint")).alias("backwards")
    position_is_null = position.isNull()
    buckets_df = (
        _filter_valid_timings(laps_df)
        .groupBy(*DRIVER_RACE_KEY, shiftright("lap", 6).alias("stretch"))
        .agg(
            expr("bit_or(shiftleft(1L, lap & 63))").alias("seen"),
            F.max("lap").alias("last_lap"),
            F.min(
                struct(negated_lap, "milliseconds", position_is_null, position)
            ).alias("latest"),
            F.min(struct("milliseconds", "lap")).alias("best"),
        )
    )
    partitioning = Partitioning.by_id_groups("race_id", groups)
    bucket_table.create_if_missing(buckets_df.schema, partitioning)
    leaderboard_table.create_if_missing(
        _aggregate_leaderboard(bucket_table.read()).schema, partitioning
    )

    def update_leaderboard(updates_df: DataFrame) -> None:
        merged_df = bucket_table.read(
            merge_into(bucket_table, updates_df, [*DRIVER_RACE_KEY, "stretch"])
        )
        affected_df = merged_df.join(
            updates_df.select(*DRIVER_RACE_KEY).distinct(), DRIVER_RACE_KEY, "left_semi"
        )
        merge_into(
            leaderboard_table,
            checkpoint(_aggregate_leaderboard(affected_df)),
            DRIVER_RACE_KEY,
        )

    return foreach_update_batch(buckets_df, update_leaderboard)


def pit_lane_traffic(
    stops_df: DataFrame,
    races_df: DataFrame,
    target_table: VersionedTable,
    groups: int,
    window_minutes: int = 5,
) -> DataStreamWriter:
    """Maintain pit stop counts and durations per race and event-time window.

    All stops in a race share its date, so they are windowed by time of day and only the aggregated
    windows are joined to the race dates. This avoids any shuffle keyed on race alone.
    """
    duration = when(col("milliseconds") > 0, col("milliseconds"))
    start_seconds = unix_date("date").cast("bigint") * 86_400 + unix_seconds(
        "window.start"
    )
    traffic_df = (
        stops_df.withColumn(
            "time_of_day", combine_date_time(lit("1970-01-01"), col("time"))
        )
        .filter(all_not_null("race_id", "time_of_day"))
        .dropDuplicates(stops_df.columns)
        .groupBy("race_id", window("time_of_day", f"{window_minutes} minutes"))
        .agg(
            count("*").alias("stops"),
            F.min(duration).alias("best_ms"),
            avg(duration).alias("mean_ms"),
        )
        .join(select_non_null(races_df, "race_id", "date"), "race_id")
        .withColumn("window_start", timestamp_seconds(start_seconds))
        .select("race_id", "window_start", "stops", "best_ms", "mean_ms")
    )
    partitioning = Partitioning.by_id_groups("race_id", groups)
    return upsert_aggregates(
        traffic_df, target_table, ["race_id", "window_start"], partitioning
    )


def pit_laps(
    stops_df: DataFrame,
    laps_df: DataFrame,
    state_table: VersionedTable,
    target_table: VersionedTable,
    groups: int,
) -> DataStreamWriter:
    """Join each pit stop to its lap time as soon as both records have arrived.

    Rows can arrive arbitrarily late, so a stream-stream join would keep every lap in state forever,
    including duplicates. Instead, ``state_table`` stores the distinct rows of both sides, and each
    micro-batch computes only the matches that involve its own rows.
    """
    combined_df = union_by_name(
        [
            _filter_valid_timings(stops_df).selectExpr(
                *LAP_KEY, "stop", "milliseconds AS stop_ms"
            ),
            _filter_valid_timings(laps_df).selectExpr(
                *LAP_KEY, "milliseconds AS lap_ms"
            ),
        ]
    )
    partitioning = Partitioning.by_id_groups("race_id", groups)
    state_table.create_if_missing(combined_df.schema, partitioning)
    target_table.create_if_missing(
        _join_laps_and_stops(state_table.read(), state_table.read()).schema,
        partitioning,
    )

    def join_batch(batch_df: DataFrame) -> None:
        new_df = checkpoint(batch_df.distinct())
        state_df = state_table.read(
            merge_into(state_table, new_df, combined_df.columns)
        )
        joined_df = (
            _join_laps_and_stops(new_df, state_df)
            .union(_join_laps_and_stops(state_df, new_df))
            .distinct()
        )
        merge_into(target_table, checkpoint(joined_df), combined_df.columns)

    return foreach_batch(combined_df, join_batch)


def _aggregate_leaderboard(buckets_df: DataFrame) -> DataFrame:
    return buckets_df.groupBy(*DRIVER_RACE_KEY).agg(
        F.sum(bit_count("seen")).alias("laps_seen"),
        F.max("last_lap").alias("last_lap"),
        F.min("latest").milliseconds.alias("last_ms"),
        F.min("latest").position.alias("last_position"),
        F.min("best").milliseconds.alias("best_ms"),
        F.min("best").lap.alias("best_lap"),
    )


def _join_laps_and_stops(
    stop_source_df: DataFrame, lap_source_df: DataFrame
) -> DataFrame:
    stops_df = stop_source_df.filter(all_not_null("stop_ms")).drop("lap_ms")
    joined_df = stops_df.join(
        select_non_null(lap_source_df, *LAP_KEY, "lap_ms"), LAP_KEY
    )
    return joined_df.withColumn("net_lap_ms", col("lap_ms") - col("stop_ms"))


def _filter_valid_timings(df: DataFrame) -> DataFrame:
    return df.filter(col("milliseconds") > 0).filter(all_not_null(*LAP_KEY))
