"""Queries that run each operator with production settings on a directory of ``<table>.parquet``.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    xxhash64,
)

from pitwall.llm.decontamination import find_overlaps, flag_contaminated
from pitwall.llm.html_extraction import extract_main_text, train_extractor
from pitwall.llm.language import identify_language, train_language_models
from pitwall.llm.line_dedup import deduplicate_lines
from pitwall.llm.near_duplicates import find_near_duplicate_groups
from pitwall.llm.neighbours import find_nearest_neighbours
from pitwall.llm.packing import build_packing_manifest
from pitwall.llm.secret_scan import PATTERN_KINDS, scan_secrets
from pitwall.llm.sharding import ShardLayout, assign_shards, plan_shards, save_slot_map
from pitwall.llm.tables import read_table
from pitwall.llm.toxicity import score_toxicity
from pitwall.session import materialize, new_work_dir


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, training on 75% and flagging the rest as ``held_out``."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    models = train_language_models(docs.filter(~col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), models).drop(
        "text"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``; count and hash its pattern matches."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    deduplicated = deduplicate_lines(read_table(spark, data_dir, "documents"))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select("doc_id", "text", n_removed, "removed_lines")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 4096-token training sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, training on 80% of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    scored = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    held_out = (_assign_fold(5) == 0).alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted, "evidence")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and list the overlapping items."""
    docs = read_table(spark, data_dir, "documents")
    overlaps = find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(docs, overlaps).select(
        "doc_id", "contaminated", "overlaps"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_extractor(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def slot_sharding(
    spark: SparkSession, data_dir: str, map_folder: str | None = None
) -> DataFrame:
    """Assign documents to 16 shards of similar byte size; ``slot`` is the position in the shard.

    The slot map is saved to ``map_folder``, or to the shared work directory by default. Shards are
    balanced by size rather than fixed by id, so ``grown_shard`` is null until the map is rebalanced.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (length(text_bytes).cast("long") + 1).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            xxhash64(text_bytes).alias("digest"),
        )
    )
    slot_map = plan_shards(
        records, shards=16, layout=ShardLayout(key="digest", size="size")
    )
    save_slot_map(spark, slot_map, map_folder or new_work_dir(spark))
    return assign_shards(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
