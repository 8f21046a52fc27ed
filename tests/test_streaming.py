"""Tests for streaming jobs, covering restarts between batches, late data and batch replay."""

from __future__ import annotations

import time
from datetime import UTC, date, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unix_seconds

from pitwall.plans.standings.results import MasterData
from pitwall.session import session_settings
from pitwall.sources.archive import Archive
from pitwall.sources.datasets import LAP_TIMES
from pitwall.sources.files import Folder
from pitwall.sources.versioned import VersionedTable
from pitwall.streaming import results, runner, timing
from tests.support import records, collect_sorted_tuples

NOON = datetime(2021, 4, 4, 12)
LAP_COLUMNS = "raceid driverid lap position milliseconds"
PIT_STOP_COLUMNS = "raceid driverid lap stop time duration milliseconds"


class StreamingJobHarness:
    """Writes archive tables to source directories and runs a streaming job on them."""

    def __init__(self, spark, folder, archive_of) -> None:
        self.spark = spark
        self.folder = folder
        self.archive_of = archive_of
        self._tables = count()

    def stream(self, table_name: str):
        source_dir = self.folder / table_name
        source_dir.mkdir()
        schema = getattr(Archive(self.spark, self.archive_of()), table_name).schema
        return self.spark.readStream.schema(schema).parquet(str(source_dir))

    def table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, str(self.folder / f"table-{next(self._tables)}")
        )

    def run(self, job, **tables) -> None:
        archive = Archive(self.spark, self.archive_of(**tables))
        for table_name in tables:
            getattr(archive, table_name).write.parquet(
                str(self.folder / table_name), mode="append"
            )
        with session_settings(self.spark, {"spark.sql.shuffle.partitions": "2"}):
            runner.run_available_now(self.spark, job, str(self.folder / "progress"))

    def replay(self, job, batch: int) -> None:
        """Replay a batch, simulating a crash between the sink write and the checkpoint commit."""
        for commit_file in (self.folder / "progress" / "commits").glob(f"*{batch}*"):
            commit_file.unlink()
        self.run(job)


@pytest.fixture
def feed(spark, tmp_path, archive_of) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path, archive_of)


def test_lap_files_are_ingested_exactly_once(spark, feed, warehouse, tmp_path):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    laps_df = runner.read_inbox(spark, str(source_dir), LAP_TIMES)
    job = timing.ingest_lap_times(laps_df, warehouse.processed, "timing desk")
    for file_name, content in (
        ("a.csv", "1,1,1,1,,9\n1,1,1,1,,9\n"),
        ("b.csv", ",1,2,1,\\N,8\n"),
    ):
        (source_dir / file_name).write_text(content)
        feed.run(job)
    feed.replay(job, batch=1)
    stored_df = spark.table(warehouse.processed.table(timing.STREAMED_LAPS))
    assert collect_sorted_tuples(stored_df, "lap", "time") == [
        (1, None),
        (1, None),
        (2, "\\N"),
    ]
    assert stored_df.select("ingestion_date").dropna().distinct().count() == 2


def test_malformed_lap_file_blocks_ingestion_until_fixed(
    spark, feed, warehouse, tmp_path
):
    source_dir = tmp_path / "inbox"
    table_name = warehouse.processed.table(timing.STREAMED_LAPS)
    source_dir.mkdir()
    laps_df = runner.read_inbox(spark, str(source_dir), LAP_TIMES, line_breaks=True)
    job = timing.ingest_lap_times(laps_df, warehouse.processed, "timing desk")
    (source_dir / "a.csv").write_text('1,1,1,1,"two\nlines",9\n')
    feed.run(job)
    # These malformed lines are synthetic test data.
    for malformed_line in ("ERROR 503", "1,1,two,1,,8"):
        (source_dir / "b.csv").write_text(malformed_line)
        with pytest.raises(StreamingQueryException):
            feed.run(job)
        assert collect_sorted_tuples(
            spark.table(table_name), "time", "milliseconds"
        ) == [("two\nlines", 9)]
    (source_dir / "b.csv").write_text("1,1,2,1,,8\n")
    feed.run(job)
    assert collect_sorted_tuples(spark.table(table_name), "lap") == [(1,), (2,)]


def test_new_batches_are_visible_in_catalog_table_while_job_runs(
    spark, warehouse, tmp_path
):
    source_dir = tmp_path / "inbox"
    table_name = warehouse.processed.table(timing.STREAMED_LAPS)
    source_dir.mkdir()
    laps_df = runner.read_inbox(spark, str(source_dir), LAP_TIMES)
    job = timing.ingest_lap_times(laps_df, warehouse.processed, "timing desk")
    query = runner.start(spark, job, str(tmp_path / "progress"), every="1 second")
    try:
        for lap in (1, 2):
            Folder(spark, str(source_dir)).add_text(f"{lap}.csv", f"1,1,{lap},1,,9\n")
            deadline = time.monotonic() + 60
            while spark.table(table_name).count() < lap:
                assert time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        query.stop()


def test_distinct_results_deduplicates_within_and_across_batches(spark, feed, tmp_path):
    job = results.distinct_results(feed.stream("results"), str(tmp_path / "out"))
    feed.run(job, results=records("resultid", (1,), (1,), (2,)))
    feed.run(job, results=records("resultid", (2,), (3,)))
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")), "result_id"
    ) == [(1,), (2,), (3,)]


def test_new_result_reranks_only_affected_season(spark, feed, archive_of):
    master_data_dir = archive_of(
        circuits=[{"circuitid": 1}],
        constructors=[{"constructorid": 1}],
        races=records("raceid year circuitid", (1, 2020, 1), (2, None, 1)),
        drivers=records("driverid nationality", (1, "a"), (2, "b")),
    )
    columns = "raceid driverid constructorid points"
    table = feed.table()
    master_data = MasterData.of(Archive(spark, master_data_dir))
    job = results.driver_standings(feed.stream("results"), master_data, table)
    feed.run(job, results=records(columns, (1, 1, 1, 5), (1, 2, 1, 3), (2, 1, 1, None)))
    original_files = set(table.read().inputFiles())
    feed.run(job, results=records(columns, (1, 2, 1, 3)))
    feed.replay(job, batch=1)
    assert collect_sorted_tuples(
        table.read(), "race_year", "driver_nationality", "total_points", "rank"
    ) == [
        (None, "a", None, 1),
        (2020, "a", 5.0, 2),
        (2020, "b", 6.0, 1),
    ]
    assert len(original_files & set(table.read().inputFiles())) == 1

    with pytest.raises(StreamingQueryException, match="built from another checkpoint"):
        runner.run_available_now(spark, job, str(feed.folder / "lost-progress"))


def test_stale_update_is_counted_without_overwriting_latest_result(feed):
    columns = "update_id resultid issued_at points"
    table = feed.table()
    job = results.latest_results(feed.stream("result_updates"), table, groups=2)
    feed.run(job, result_updates=records(columns, (1, 7, NOON, None)))
    feed.run(
        job,
        result_updates=records(
            columns, (2, 7, NOON - timedelta(1), 5), (3, 7, None, 6)
        ),
    )
    feed.replay(job, batch=1)
    assert collect_sorted_tuples(table.read(), "update_id", "points", "versions") == [
        (1, None, 3)
    ]


def test_late_update_merges_two_sessions(feed):
    def make_update(result_id: int, minutes: int) -> dict:
        return {
            "raceid": 1,
            "resultid": result_id,
            "issued_at": NOON + timedelta(minutes=minutes),
        }

    sessions_table = feed.table()
    job = results.correction_sessions(
        feed.stream("result_updates"), feed.table(), sessions_table, 2
    )
    feed.run(
        job, result_updates=[make_update(1, 0), make_update(2, 60), make_update(2, 91)]
    )
    assert (
        collect_sorted_tuples(sessions_table.read(), "updates", "results_touched")
        == [(1, 1)] * 3
    )
    feed.run(job, result_updates=[make_update(1, 30)])
    assert collect_sorted_tuples(
        sessions_table.read(), "updates", "results_touched"
    ) == [(1, 1), (3, 2)]


def test_live_timing_handles_out_of_order_laps(feed):
    timing_table = feed.table()
    job = timing.live_timing(
        feed.stream("lap_times"), feed.table(), timing_table, groups=2
    )
    feed.run(job, lap_times=records(LAP_COLUMNS, (1, 1, 3, None, 90), (1, 1, 4, 1, 0)))
    assert collect_sorted_tuples(timing_table.read()) == [(1, 1, 1, 3, 90, None, 90, 3)]
    feed.run(
        job,
        lap_times=records(
            LAP_COLUMNS, (1, 1, 3, 5, 90), (1, 1, 3, 4, 95), (1, 1, 1, 9, 90)
        ),
    )
    assert collect_sorted_tuples(timing_table.read()) == [(1, 1, 2, 3, 90, 5, 90, 1)]
    feed.run(
        job,
        lap_times=records(
            LAP_COLUMNS, *((1, 1, lap, 2, 99) for lap in range(-70, 40_000))
        ),
    )
    feed.replay(job, batch=2)
    assert collect_sorted_tuples(timing_table.read()) == [
        (1, 1, 40_070, 39_999, 99, 2, 90, 1)
    ]


def test_pit_lane_traffic_drops_only_exact_duplicates(spark, feed, archive_of):
    races_df = Archive(
        spark, archive_of(races=[{"raceid": 1, "date": date(2021, 4, 4)}])
    ).races
    table = feed.table()
    pit_stop = (1, 1, 9, 1, "12:04:59", "20", 20)
    job = timing.pit_lane_traffic(feed.stream("pit_stops"), races_df, table, groups=2)
    feed.run(
        job,
        pit_stops=records(PIT_STOP_COLUMNS, pit_stop, (1, 2, 9, 1, "12:05:00", "0", 0)),
    )
    feed.run(
        job,
        pit_stops=records(
            PIT_STOP_COLUMNS, pit_stop, (1, 1, 9, 1, "12:04:59", "20.0", 20)
        ),
    )
    seconds_since_noon = (
        unix_seconds("window_start") - NOON.replace(tzinfo=UTC).timestamp()
    )
    assert collect_sorted_tuples(
        table.read(), seconds_since_noon, "stops", "best_ms"
    ) == [(0, 2, 20), (300, 1, None)]


def test_pit_stops_join_laps_regardless_of_arrival_order(feed):
    state_table = feed.table()
    output_table = feed.table()
    job = timing.pit_laps(
        feed.stream("pit_stops"),
        feed.stream("lap_times"),
        state_table,
        output_table,
        groups=2,
    )
    early_stop = (1, 1, 9, None, "", "", 20)
    late_stop = (1, 2, 40, 1, "", "", 21)
    feed.run(
        job,
        pit_stops=records(PIT_STOP_COLUMNS, early_stop),
        lap_times=records(LAP_COLUMNS, (1, 2, 40, 1, 111)),
    )
    assert output_table.read().isEmpty()
    laps = records(
        LAP_COLUMNS,
        (1, 1, 9, 1, 110),
        (1, 1, 9, 2, 110),
        (1, 1, 9, 1, 112),
        (1, 1, 8, 1, 90),
    )
    feed.run(
        job, pit_stops=records(PIT_STOP_COLUMNS, early_stop, late_stop), lap_times=laps
    )
    feed.replay(job, batch=1)
    assert collect_sorted_tuples(output_table.read()) == [
        (1, 1, 9, None, 20, 110, 90),
        (1, 1, 9, None, 20, 112, 92),
        (1, 2, 40, 1, 21, 111, 90),
    ]
