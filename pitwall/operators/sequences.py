"""Running sums and lag columns over ordered groups, with handling for skewed keys.

A window function processes each group in a single task. To avoid skew, large groups are split into
consecutive chunks that run in parallel. Each chunk is first aggregated to one row; a window over
those rows computes the state accumulated by earlier chunks, which is prepended to each chunk as a
carry row. The results match a regular window, which is used directly if there are no large groups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    first,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from pitwall.operators.joins import union_by_name
from pitwall.operators.sizing import repartition_by_keys

WindowColumns = Callable[[WindowSpec], dict[str, Column]]

_CHUNK = "_chunk"
_IS_CARRY = "_is_carry"


@dataclass(frozen=True)
class Ordering:
    """Defines how rows are grouped and sorted, and how large groups are split into chunks.

    Attributes:
        keys: Columns that identify a group.
        by: Columns that sort a group's rows, without ties. Null sorts as the smallest value.
        large: Predicate on ``keys`` that selects the groups to split; None if there are none.
        chunk: A coarser-grained sort key, such as a date's month. It must be non-decreasing in
            ``by``.
        descending: Whether to sort in descending order.
        tasks: Number of shuffle partitions; None uses the session default.
    """

    keys: Sequence[str]
    by: Sequence[str]
    large: Column | None
    chunk: Column
    descending: bool = False
    tasks: int | None = None

    def sorted(self, *names: str) -> list[Column]:
        """Return sort expressions for the given columns, in this ordering's direction."""
        return [desc(name) if self.descending else asc(name) for name in names]

    def whole_groups(self) -> WindowSpec:
        """Return the window spec over entire groups, without chunking."""
        return Window.partitionBy(*self.keys).orderBy(*self.sorted(*self.by))


def with_preceding_sums(
    df: DataFrame, ordering: Ordering, sums: Mapping[str, Column]
) -> DataFrame:
    """Add a running sum over the group's preceding rows for each entry in ``sums``; 0 if none."""

    def build_sum_columns(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: coalesce(F.sum(name).over(preceding), lit(0)) for name in sums}

    return _prefix_scan(
        df.withColumns(dict(sums)),
        ordering,
        {n: F.sum(n) for n in sums},
        build_sum_columns,
    )


def with_first_and_previous(
    df: DataFrame, ordering: Ordering, value: Column
) -> DataFrame:
    """Add ``first`` and ``previous``: ``value`` in the group's first row and prior row, if any."""
    sort_key = struct(*ordering.by)
    first_by, last_by = (max_by, min_by) if ordering.descending else (min_by, max_by)

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
        return {
            "first": first("first").over(cumulative),
            "previous": lag("previous").over(window),
        }

    chunk_aggs = {
        "first": first_by("first", sort_key),
        "previous": last_by("previous", sort_key),
    }
    return _prefix_scan(
        df.withColumns({"first": value, "previous": value}),
        ordering,
        chunk_aggs,
        build_columns,
    )


def with_trailing_window(
    df: DataFrame,
    ordering: Ordering,
    row_number_col: str,
    lookback: int,
    build_columns: WindowColumns,
    block_size: int = 4096,
) -> DataFrame:
    """Add window columns over at most ``lookback`` preceding rows, given consecutive row numbers.

    Large groups are processed in overlapping blocks: a block's last rows are copied into the next.
    """
    if ordering.large is None:
        return df.withColumns(build_columns(ordering.whole_groups()))

    def get_block_id(offset: int) -> Column:
        return when(
            ordering.large, floor((col(row_number_col) + offset) / block_size)
        ).otherwise(0)

    exploded = df.withColumn(
        _CHUNK, explode(sequence(get_block_id(0), get_block_id(lookback)))
    )
    window = Window.partitionBy(*ordering.keys, _CHUNK).orderBy(row_number_col)
    return (
        exploded.withColumns(build_columns(window))
        .filter(col(_CHUNK) == get_block_id(0))
        .drop(_CHUNK)
    )


def _prefix_scan(
    df: DataFrame,
    ordering: Ordering,
    chunk_aggs: Mapping[str, Column],
    build_columns: WindowColumns,
) -> DataFrame:
    """Apply ``build_columns`` over each group. ``chunk_aggs`` reduces each chunk to one row."""
    if ordering.large is None:
        repartitioned = repartition_by_keys(df, ordering.tasks, *ordering.keys)
        return repartitioned.withColumns(build_columns(ordering.whole_groups()))

    chunked = df.withColumn(_CHUNK, when(ordering.large, ordering.chunk))
    across_chunks = Window.partitionBy(*ordering.keys).orderBy(*ordering.sorted(_CHUNK))
    carry_rows = (
        chunked.filter(ordering.large)
        .groupBy(*ordering.keys, _CHUNK)
        .agg(*(aggregate.alias(name) for name, aggregate in chunk_aggs.items()))
        .withColumns(
            {
                **build_columns(across_chunks),
                _IS_CARRY: row_number().over(across_chunks) > 1,
            }
        )
        .filter(col(_IS_CARRY))
    )
    within_chunk = Window.partitionBy(*ordering.keys, _CHUNK).orderBy(
        desc_nulls_last(_IS_CARRY), *ordering.sorted(*ordering.by)
    )
    repartitioned = repartition_by_keys(
        union_by_name([chunked, carry_rows]), ordering.tasks, *ordering.keys, _CHUNK
    )
    scanned = repartitioned.withColumns(build_columns(within_chunk))
    return scanned.filter(col(_IS_CARRY).isNull()).drop(_CHUNK, _IS_CARRY)
