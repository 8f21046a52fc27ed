"""DataFrame utilities shared by the operators.

Operators compute their decisions on narrow rows of ids and hashes, then join them back to the
texts as a final step. A document's composite key is its ``doc_id`` and a ``digest`` of its text,
so null and reused ids are safe, and duplicate rows count as one document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from pitwall.llm.tasks import limit_arrow_batch_size
from pitwall.session import materialize_with

# Maximum in-memory size at which a lookup table is broadcast instead of shuffled.
BROADCAST_BYTES_SETTING = "spark.pitwall.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
# Makes Spark delete a query's shuffle files as soon as the query finishes.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

DOCUMENT_KEY_COLUMNS = ("doc_id", "digest")


@dataclass(frozen=True)
class MaterialisedTable:
    """A DataFrame written to shared storage to survive executor loss, with its size statistics."""

    rows: DataFrame
    count: int
    size_bytes: int

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is within the broadcast threshold."""
        conf = self.rows.sparkSession.conf
        threshold = int(conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
        return broadcast(self.rows) if self.size_bytes <= threshold else self.rows


def store(df: DataFrame, variable_bytes: Column | int = 0) -> MaterialisedTable:
    """Materialise a DataFrame and record its row count and estimated size.

    ``variable_bytes`` is the per-row size of variable-length data such as strings and arrays.
    """
    row_bytes = lit(variable_bytes).cast("long") + 8 * len(df.columns) + 32
    stored_df, metrics = materialize_with(df, count=F.count("*"), size=F.sum(row_bytes))
    return MaterialisedTable(stored_df, metrics["count"], metrics["size"] or 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_docs_with_digest(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``digest`` and ``text``, and cap the Arrow batch size for Python tasks."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("digest"), "text"
    )


def attach(
    docs: DataFrame, decisions: MaterialisedTable, how: str = "left"
) -> DataFrame:
    """Join ``decisions`` to ``docs`` on the document key, replacing same-named non-key columns."""
    doc_id_col, digest_col = (
        get_unused_column_name(docs, name) for name in DOCUMENT_KEY_COLUMNS
    )
    value_cols = [
        name for name in decisions.rows.columns if name not in DOCUMENT_KEY_COLUMNS
    ]
    decisions_df = decisions.for_join.withColumnsRenamed(
        {"doc_id": doc_id_col, "digest": digest_col}
    )
    join_condition = col("doc_id").eqNullSafe(col(doc_id_col)) & (
        xxhash64("text") == col(digest_col)
    )
    return (
        docs.drop(*value_cols)
        .join(decisions_df, join_condition, how)
        .drop(doc_id_col, digest_col)
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        continue
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same name."""
    struct_col = get_unused_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def find_skewed_groups(
    df: DataFrame, group_col: str, row_load: Column
) -> MaterialisedTable:
    """Return the groups that need multiple salt buckets, with the bucket count in ``slices``.

    ``row_load`` is the fraction of one bucket's capacity that a row uses.
    """
    bucket_counts_df = df.groupBy(group_col).agg(
        ceil(F.sum(row_load)).cast("int").alias("slices")
    )
    return store(bucket_counts_df.filter("slices > 1"))


def salt_skewed_groups(
    df: DataFrame, skewed_groups: MaterialisedTable, id_col: str
) -> DataFrame:
    """Salt the groups from ``find_skewed_groups``, adding ``slices`` (count) and ``slice`` (salt).

    ``id_col`` distinguishes the rows within a group. The salt also depends on the group key, so a
    row that belongs to several groups shares a bucket with different rows in each.
    """
    if not skewed_groups.count:
        return df.withColumns({"slices": lit(1), "slice": lit(0)})
    group_col = skewed_groups.rows.columns[0]
    df = df.join(skewed_groups.for_join, group_col, "left").fillna({"slices": 1})
    return df.withColumn(
        "slice", pmod(xxhash64(group_col, id_col), "slices").cast("int")
    )


def bounded_sample(
    df: DataFrame, limit: int, key_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Deterministically sample up to ``limit`` of ``row_count`` rows, regardless of partitioning.

    Most rows are filtered out during the scan, so only about twice the limit reach the final sort.
    """
    sample_hash = xxhash64(lit("sample"), *key_cols)
    is_candidate = shiftrightunsigned(sample_hash, 1) <= 2.0**63 * 2 * limit / max(
        row_count, 1
    )
    return df.filter(is_candidate).orderBy(sample_hash, *key_cols).limit(limit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
