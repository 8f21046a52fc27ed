"""Exact k-nearest-neighbour search over labelled examples, by TF-IDF cosine similarity.

Similarities are first bounded using only the boosted terms, which avoids shuffling the text. Only
texts that may still have a toxic neighbour are compared with the example shards, in bounded-size
tasks and toxic examples first. If the bounds prune nothing, the cost is O(texts * examples).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
)

from pitwall.llm.arrays import lengths_to_offsets
from pitwall.llm.tables import (
    MaterialisedTable,
    bounded_sample,
    store,
    with_struct_fields,
)
from pitwall.llm.tasks import to_list_array, share, to_struct_array
from pitwall.llm.tf_idf import (
    CosineIndex,
    TextVectors,
    compute_cosine_bounds,
    build_tfidf_vectors,
    build_partial_vectors,
)
from pitwall.operators.joins import union_by_name

# Cumulative numbers of clean examples probed to set a text's floor. Affects performance only.
_PROBE_SIZES = (0, 128, 512, 2048)
_TEXTS_PER_BATCH = 1 << 10
# Lower the similarity floors slightly so that rounding errors cannot drop a neighbour.
_MARGIN = 1 - 1e-9
_NEIGHBOURS_SCHEMA = (
    "array<struct<cosine: double, example_id: long, toxic: double, digest: long>>"
)
_ROW_BYTES_EXPR = "octet_length(text) + 16 * nvl(array_size(vector.terms), 0)"
_OUTLINE_BYTES_EXPR = "64 + 16 * array_size(vector.terms)"
_BOUNDS_SCHEMA = (
    "digest long, plain double, floor double, least array<double>, "
    "toxic_bound double, clean_bound double"
)


def find_nearest_examples(
    texts: DataFrame,
    examples: MaterialisedTable,
    idf: np.ndarray,
    k: int,
    shard_bytes: int,
) -> MaterialisedTable:
    """Return the ``digest`` and top ``k`` ``neighbours`` of each text with a toxic one among them.

    ``texts`` has a ``digest``, a ``text`` and a nullable ``vector`` of boosted terms.
    ``examples`` maps a subset of the digests to an ``example_id`` and a ``toxic`` label.
    """
    search = _ExampleSearch(share(texts.sparkSession, idf), k, shard_bytes)
    texts = texts.where("text != ''").selectExpr(
        "digest", "text", "vector", f"{_ROW_BYTES_EXPR} AS bytes"
    )
    labelled = store(
        texts.join(examples.for_join, "digest").dropDuplicates(["digest"])
    ).rows
    toxic = labelled.where("toxic > 0")
    clean = labelled.where("toxic = 0")

    bounds = search.bounds(texts, examples, search.reach(toxic), clean)
    queries = store(
        texts.join(bounds.for_join, "digest").dropDuplicates(["digest"])
    ).rows
    nearest_toxic = store(search.nearest(queries, toxic, "toxic_bound"), 32 * k)

    kth_cosine = get("neighbours", k - 1).cosine * _MARGIN
    queries = queries.join(nearest_toxic.for_join, "digest")
    tightened_queries = queries.withColumn("floor", greatest("floor", kth_cosine))
    nearest_clean = search.nearest(tightened_queries, clean, "clean_bound")
    top_k = _merge_top_k(nearest_toxic.rows.union(nearest_clean), k)
    return store(
        top_k.where(exists("neighbours", lambda neighbour: neighbour.toxic > 0)), 32 * k
    )


@dataclass(frozen=True)
class _ExampleSearch:
    rarity: Broadcast[np.ndarray]
    k: int
    shard_bytes: int

    def plain(self) -> Column:
        """Return the norm of the unboosted part of each text's TF-IDF vector."""

        def compute_unboosted_norm(
            texts: pa.Array, boosted_terms: pa.Array
        ) -> pa.Array:
            return pa.array(
                build_tfidf_vectors(texts, boosted_terms, self.rarity.value).plain
            )

        return arrow_udf(compute_unboosted_norm, "double")("text", "vector")

    def reach(self, examples: DataFrame) -> float:
        """Return an upper bound on the examples' similarity to any text without boosted terms."""
        return (
            examples.select(self.plain().alias("plain")).agg(F.max("plain")).first()[0]
            or 0.0
        )

    def bounds(
        self,
        texts: DataFrame,
        examples: MaterialisedTable,
        unboosted_bound: float,
        clean: DataFrame,
    ) -> MaterialisedTable:
        """Compute similarity bounds for each text that may have a toxic neighbour.

        Each row has the text's ``digest`` and unboosted norm (``plain``). At least ``k`` examples
        score above its ``floor``, unless that is 0. No example with boosted terms scores above
        ``toxic_bound`` or ``clean_bound``, according to the example's label.
        """
        has_boosted_terms = col("vector").isNotNull()
        floor = col("floor")
        probed = with_struct_fields(texts, self._probed(clean, unboosted_bound)).drop(
            "text"
        )
        queries = store(
            probed.where(has_boosted_terms | (floor < unboosted_bound)).dropDuplicates(
                ["digest"]
            )
        ).rows
        boosted_examples = store(
            queries.where(has_boosted_terms).join(examples.for_join, "digest")
        ).rows
        default_bounds = {"toxic_bound": lit(0.0), "clean_bound": lit(0.0)}
        query_bounds = queries.select("digest", "plain", "floor").withColumns(
            default_bounds
        )
        if cells := self._cells(
            queries, boosted_examples.withColumn("bytes", expr(_OUTLINE_BYTES_EXPR))
        ):
            shard_bounds = cells.applyInArrow(
                lambda lane, shard: self._bounds_in(lane, shard), _BOUNDS_SCHEMA
            )
            lower_bounds = sort_array(flatten(collect_list("least")), asc=False)
            query_bounds = shard_bounds.groupBy("digest", "plain").agg(
                greatest(F.max(floor), get(lower_bounds, self.k - 1) * _MARGIN).alias(
                    "floor"
                ),
                *(F.max(name).alias(name) for name in default_bounds),
            )
        # A bound of 1 means that some toxic example has no boosted terms.
        may_match_unboosted = lit(unboosted_bound == 1) & (col("plain") > floor)
        return store(
            query_bounds.where((col("toxic_bound") > floor) | may_match_unboosted)
        )

    def _bounds_in(self, texts: pa.Table, shard: pa.Table) -> pa.Table:
        lower_bounds = np.zeros((len(texts), self.k))
        upper_bounds = np.zeros((2, len(texts)))
        if len(texts) and len(shard):
            shard = _sort_by_terms(shard)
            query_vectors, example_vectors = (
                build_partial_vectors(
                    table["vector"].combine_chunks(), table["plain"].to_numpy()
                )
                for table in (texts, shard)
            )
            is_toxic = shard["toxic"].to_numpy() > 0
            for label_index, rows in enumerate(
                map(np.flatnonzero, (is_toxic, ~is_toxic))
            ):
                if len(rows):
                    label_lower_bounds, upper_bounds[label_index] = (
                        compute_cosine_bounds(
                            query_vectors, example_vectors.take(rows), self.k
                        )
                    )
                    lower_bounds = np.sort(
                        np.hstack([lower_bounds, label_lower_bounds])
                    )[:, self.k :]
        bounds = {
            "least": to_list_array(
                lower_bounds.ravel(), np.arange(len(texts) + 1) * self.k
            ),
            "toxic_bound": upper_bounds[0],
            "clean_bound": upper_bounds[1],
        }
        return pa.table(
            {name: texts[name] for name in ("digest", "plain", "floor")} | bounds
        )

    def _probed(self, clean: DataFrame, target_floor: float) -> Column:
        """Return each text's ``plain`` norm and a ``floor`` that ``k`` clean examples reach."""
        sample = bounded_sample(
            clean, _PROBE_SIZES[-1], ["digest"], clean.count()
        ).toArrow()
        batches = (sample[start:stop] for start, stop in pairwise(_PROBE_SIZES))
        indexes = [CosineIndex(self._vectors(batch)) for batch in batches if len(batch)]
        broadcast_indexes = share(clean.sparkSession, indexes)

        def probe(texts: pa.Array, boosted_terms: pa.Array) -> pa.Array:
            query_vectors = build_tfidf_vectors(texts, boosted_terms, self.rarity.value)
            top_cosines = np.zeros((len(texts), self.k))
            rows = np.flatnonzero(query_vectors.plain == 1)
            for index in broadcast_indexes.value:
                rows = rows[top_cosines[rows, 0] * _MARGIN < target_floor]
                _, cosines = index.nearest(
                    query_vectors.take(rows), self.k, top_cosines[rows, 0]
                )
                top_cosines[rows] = np.sort(np.hstack([top_cosines[rows], cosines]))[
                    :, self.k :
                ]
            return to_struct_array(
                plain=query_vectors.plain, floor=top_cosines[:, 0] * _MARGIN
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
        probe_udf = arrow_udf(probe, "plain double, floor double").asNondeterministic()
        return probe_udf("text", "vector")

    def nearest(
        self, queries: DataFrame, examples: DataFrame, bound_column: str
    ) -> DataFrame:
        """Return up to ``k`` nearest examples per query, among those above its ``floor``."""
        has_boosted_terms = col("vector").isNotNull()
        candidates = [
            self._in_shards(
                queries.where(f"{bound_column} > floor"),
                examples.where(has_boosted_terms),
            ),
            self._in_shards(
                queries.where("plain > floor"), examples.where(~has_boosted_terms)
            ),
        ]
        return _merge_top_k(union_by_name(candidates), self.k)

    def _in_shards(self, queries: DataFrame, examples: DataFrame) -> DataFrame:
        if not (cells := self._cells(queries.drop("neighbours"), examples)):
            return queries.limit(0).select(
                "digest", array().cast(_NEIGHBOURS_SCHEMA).alias("neighbours")
            )
        schema = f"digest long, neighbours {_NEIGHBOURS_SCHEMA}"
        return cells.applyInArrow(
            lambda texts, shard: self._in_shard(texts, shard), schema
        )

    def _cells(
        self, queries: DataFrame, examples: DataFrame
    ) -> PandasCogroupedOps | None:
        """Cogroup each query ``lane`` with each example ``shard``; None if either side is empty."""
        if not (num_lanes := self._parts(queries)) or not (
            num_shards := self._parts(examples)
        ):
            return None

        def partition_and_replicate(
            df: DataFrame,
            partition_column: str,
            num_partitions: int,
            replica_column: str,
            num_replicas: int,
        ):
            partition_id = (
                pmod("digest", lit(num_partitions)).cast("int").alias(partition_column)
            )
            replica_id = explode(sequence(lit(0), lit(num_replicas - 1))).alias(
                replica_column
            )
            partitioned = df.select("*", partition_id, replica_id).repartition(
                4 * num_lanes * num_shards, "lane", "shard"
            )
            return partitioned.groupBy("lane", "shard")

        grouped_queries = partition_and_replicate(
            queries, "lane", num_lanes, "shard", num_shards
        )
        return grouped_queries.cogroup(
            partition_and_replicate(examples, "shard", num_shards, "lane", num_lanes)
        )

    def _parts(self, df: DataFrame) -> int:
        return math.ceil((df.agg(F.sum("bytes")).first()[0] or 0) / self.shard_bytes)

    def _in_shard(self, texts: pa.Table, shard: pa.Table) -> pa.Table:
        floors = texts["floor"].to_numpy()
        rows = np.zeros((len(texts), self.k), np.int64)
        cosines = np.zeros((len(texts), self.k))
        if len(texts) and len(shard):
            shard = _sort_by_terms(shard)
            index = CosineIndex(self._vectors(shard))
            for start in range(0, len(texts), _TEXTS_PER_BATCH):
                batch = slice(start, start + _TEXTS_PER_BATCH)
                query_vectors = self._vectors(texts[batch])
                rows[batch], cosines[batch] = index.nearest(
                    query_vectors, self.k, floors[batch]
                )
        above_floor = cosines > floors[:, None]
        matches = shard.select(["example_id", "toxic", "digest"]).take(
            rows[above_floor]
        )
        fields = {name: matches[name].combine_chunks() for name in matches.column_names}
        neighbours = to_list_array(
            to_struct_array(cosine=cosines[above_floor], **fields),
            lengths_to_offsets(above_floor.sum(axis=1)),
        )
        return pa.table({"digest": texts["digest"], "neighbours": neighbours}).filter(
            above_floor[:, 0]
        )

    def _vectors(self, table: pa.Table) -> TextVectors:
        texts, boosted_terms = (
            table[name].combine_chunks() for name in ("text", "vector")
        )
        return build_tfidf_vectors(texts, boosted_terms, self.rarity.value)


def _sort_by_terms(shard: pa.Table) -> pa.Table:
    """Sort so that examples with the same terms are adjacent, which tightens the index's bounds."""
    terms = (
        vector["terms"] if vector else [] for vector in shard["vector"].to_pylist()
    )
    keys = list(zip(terms, shard["digest"].to_pylist(), strict=True))
    return shard.take(sorted(range(len(shard)), key=keys.__getitem__))


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    sorted_neighbours = sort_array(flatten(collect_list("neighbours")), asc=False)
    return candidates.groupBy("digest").agg(
        F.slice(sorted_neighbours, 1, k).alias("neighbours")
    )
