"""Pigeonhole blocking: 64-bit fingerprints within a given Hamming distance always share a bucket.

Split the bits into ``max_bits + n`` blocks. Fingerprints that differ in at most ``max_bits`` bits
match on at least ``n`` whole blocks, so they share a bucket in the hash table keyed by those
blocks. A larger ``n`` gives more tables and smaller buckets. It affects the cost, not the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, xxhash64

_MAX_KEY_BLOCKS = 4


@dataclass(frozen=True)
class BlockingScheme:
    """The bit mask of each block, and the blocks that form each hash table's key."""

    masks: tuple[int, ...]
    tables: tuple[tuple[int, ...], ...]

    @property
    def table_masks(self) -> list[int]:
        """The bit mask of each hash table's key."""
        return [sum(self.masks[block] for block in table) for table in self.tables]


def plan_blocks(
    max_bits: int, num_fingerprints: int, rows_per_bucket: int, spare_blocks: int = 0
) -> BlockingScheme:
    """Choose the fewest hash tables that keep buckets to about ``rows_per_bucket`` fingerprints.

    With ``spare_blocks``, near-duplicate fingerprints also match on that many blocks after the last
    key block of their first shared table, so a task can subdivide a bucket without another shuffle.
    """
    if not 0 <= max_bits <= 16:
        raise ValueError(f"max_bits must be between 0 and 16, not {max_bits}")
    for num_key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        num_blocks = max_bits + num_key_blocks + spare_blocks
        if num_fingerprints <= rows_per_bucket * 2 ** (
            64 * num_key_blocks / num_blocks
        ):
            break
    bit_offsets = [64 * block // num_blocks for block in range(num_blocks + 1)]
    masks = tuple((1 << high) - (1 << low) for low, high in pairwise(bit_offsets))
    return BlockingScheme(
        masks, tuple(combinations(range(num_blocks - spare_blocks), num_key_blocks))
    )


def explode_into_buckets(df: DataFrame, scheme: BlockingScheme) -> DataFrame:
    """Emit each row once per hash ``table``, with the ``bucket`` its ``fingerprint`` maps to."""
    masks = array(
        *(lit(mask - (mask >> 63 << 64)).cast("long") for mask in scheme.table_masks)
    )
    exploded = df.select("*", posexplode(masks).alias("table", "mask"))
    bucket = xxhash64("table", col("fingerprint").bitwiseAND(col("mask")))
    return exploded.withColumn("bucket", bucket).drop("mask")
