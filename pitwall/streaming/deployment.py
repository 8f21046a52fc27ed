"""Configure the streaming jobs with their inbox sources and warehouse sinks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pitwall.plans.standings.results import MasterData
from pitwall.sources.archive import Archive
from pitwall.sources.catalog import Warehouse
from pitwall.sources.datasets import (
    LAP_TIMES,
    PIT_STOPS,
    RESULTS,
    RESULT_UPDATES,
    Dataset,
)
from pitwall.sources.versioned import VersionedTable
from pitwall.streaming import results, runner, timing


@dataclass(frozen=True)
class StreamingEnvironment:
    """Source and sink configuration for the streaming jobs.

    Attributes:
        inbox: Landing directory, with one subdirectory named after each dataset.
        warehouse: Stores the jobs' tables and checkpoints.
        archive: Location of the master data archive, for jobs that join against it.
        data_source: Name of the file provider.
        groups: Partition count for new tables. A stream's final size is unknown, and unused
            partitions cost nothing.
        line_breaks: Whether quoted CSV fields may span lines.
    """

    spark: SparkSession
    inbox: str
    warehouse: Warehouse
    archive: str | None = None
    data_source: str = ""
    groups: int = 1024
    line_breaks: bool = False

    def stream(self, dataset: Dataset) -> DataFrame:
        """Read a dataset from the inbox as a stream."""
        path = f"{self.inbox.rstrip('/')}/{dataset.name}"
        return runner.read_inbox(
            self.spark, path, dataset, line_breaks=self.line_breaks
        )

    def table(self, name: str) -> VersionedTable:
        """Return the named live table in the presentation layer."""
        return VersionedTable(
            self.spark, self.warehouse.presentation.path(f"live/{name}")
        )

    def master(self) -> MasterData:
        """Load the master data from the archive."""
        if self.archive is None:
            raise ValueError("This job needs an archive with the master lists")
        return MasterData.of(Archive(self.spark, self.archive))


JOBS: dict[str, Callable[[StreamingEnvironment], DataStreamWriter]] = {
    "ingest_lap_times": lambda env: timing.ingest_lap_times(
        env.stream(LAP_TIMES), env.warehouse.processed, env.data_source
    ),
    "live_timing": lambda env: timing.live_timing(
        env.stream(LAP_TIMES),
        env.table("lap_stretches"),
        env.table("timing_board"),
        env.groups,
    ),
    "pit_lane_traffic": lambda env: timing.pit_lane_traffic(
        env.stream(PIT_STOPS),
        env.master().races,
        env.table("pit_lane_traffic"),
        env.groups,
    ),
    "pit_laps": lambda env: timing.pit_laps(
        env.stream(PIT_STOPS),
        env.stream(LAP_TIMES),
        env.table("stops_and_laps"),
        env.table("pit_laps"),
        env.groups,
    ),
    "distinct_results": lambda env: results.distinct_results(
        env.stream(RESULTS), env.warehouse.processed.path("distinct_results")
    ),
    "driver_standings": lambda env: results.driver_standings(
        env.stream(RESULTS), env.master(), env.table("driver_standings")
    ),
    "latest_results": lambda env: results.latest_results(
        env.stream(RESULT_UPDATES), env.table("latest_results"), env.groups
    ),
    "correction_sessions": lambda env: results.correction_sessions(
        env.stream(RESULT_UPDATES),
        env.table("correction_activity"),
        env.table("correction_sessions"),
        env.groups,
    ),
}


def start(
    env: StreamingEnvironment, job_name: str, every: str | None = None
) -> StreamingQuery:
    """Start one of ``JOBS``, or resume it from its checkpoint in the warehouse."""
    checkpoint_path = env.warehouse.processed.path(f"_progress/{job_name}")
    return runner.start(env.spark, JOBS[job_name](env), checkpoint_path, every)
