"""Pack tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from pitwall.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from pitwall.llm.bin_packing import pack
from pitwall.llm.tables import (
    find_skewed_groups,
    select_docs_with_digest,
    store,
    get_unused_column_name,
    salt_skewed_groups,
)
from pitwall.llm.tasks import share, iter_text_chunks
from pitwall.llm.tokens import ID_BYTES, Encoder

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_CHUNK_BYTES = 1 << 22
_PLACEMENT_SCHEMA = "key long, sequence_id long, offset long"


def build_packing_manifest(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 4096,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenise, split and pack documents, replacing token ids with their checksum, ``ids_crc32``.

    The tokenizer defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    tokenizer_file = (
        tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    pieces = tokenize_and_split(docs, tokenizer_file, capacity, eos_id)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split into pieces of up to ``capacity`` ids.

    Returns each piece's ``doc_id``, zero-based ``piece`` index, ``start`` token offset within the
    document, ``length``, and token ``ids`` as little-endian unsigned 32-bit integers.

    A null or empty text produces one piece containing only ``eos_id``. A long text produces full
    pieces and a remainder, without truncation. Every row produces pieces, including duplicates and
    rows with a null id. An empty table produces none, and other columns are ignored.
    """
    encoder = share(
        docs.sparkSession, Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    encoded_eos = eos_id.to_bytes(ID_BYTES, "little")
    piece_bytes = capacity * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                encoded_docs = (ids + encoded_eos for ids in encoder.value(texts))
                pieces = [
                    (row, piece_index, ids[start : start + piece_bytes])
                    for row, ids in enumerate(encoded_docs, rows.start)
                    for piece_index, start in enumerate(range(0, len(ids), piece_bytes))
                ]
                row_indices, piece_indices, ids = zip(*pieces, strict=True)
                doc_ids = batch["doc_id"].take(row_indices)
                piece_indices = pa.array(piece_indices, pa.int32())
                yield pa.record_batch(
                    {"doc_id": doc_ids, "piece": piece_indices, "ids": ids}
                )

    texts = select_docs_with_digest(docs).drop("digest")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, ids binary"
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int = 1 << 15
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Pieces need a ``doc_id``, a ``piece`` index and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. They are hash-partitioned into pools of about ``pool_pieces``, so
    each pool follows the corpus's length distribution, and only keys and lengths are shuffled to
    the pools. Within a pool, combinations that provably belong to an optimal packing are assigned
    first, and the rest are packed by best fit.

    Ties in length are broken by id and piece index, with null ids last. Duplicate rows are packed
    separately, and an empty table stays empty. Other columns pass through; existing ``sequence_id``
    and ``offset`` columns are replaced.
    """
    key_column = get_unused_column_name(pieces, "key")
    keyed = pieces.withColumn(key_column, monotonically_increasing_id())
    materialised = store(keyed.drop("sequence_id", "offset"))
    if not materialised.rows.filter(
        f"(length BETWEEN 1 AND {capacity}) IS NOT TRUE"
    ).isEmpty():
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    num_pools = lit(max(math.ceil(materialised.count / pool_pieces), 1))
    pool_id = pmod(xxhash64("doc_id", "piece"), num_pools).alias("pool")
    lengths = materialised.rows.select(
        col(key_column).alias("key"), "doc_id", "piece", "length", pool_id
    )
    lengths = salt_skewed_groups(
        lengths, find_skewed_groups(lengths, "pool", lit(0.5 / pool_pieces)), "key"
    )
    placements = (
        lengths.withColumn("pool", col("pool") + num_pools * col("slice").cast("long"))
        .drop("slice", "slices")
        .groupBy("pool")
        .applyInArrow(lambda pool: _pack_pool(pool, capacity), _PLACEMENT_SCHEMA)
    )
    return materialised.rows.join(
        store(placements.withColumnRenamed("key", key_column)).for_join, key_column
    ).drop(key_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Merge pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece", "key")]
    )
    bins = pack(np.bincount(pool["length"].to_numpy(), minlength=capacity + 1))
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_offsets = lengths_to_offsets([len(items) for items in bins])
    bin_indices = offsets_to_row_indices(bin_offsets)
    token_offsets = lengths_to_offsets(lengths)
    length_order = np.argsort(lengths, kind="stable")
    return pa.table(
        {
            "key": pool["key"],
            "sequence_id": (pool["pool"][0].as_py() << 32) + bin_indices[length_order],
            "offset": (token_offsets[:-1] - token_offsets[bin_offsets[bin_indices]])[
                length_order
            ],
        }
    )
