"""Connected components of the fingerprint similarity graph.

An oversized bucket usually contains near-duplicates of one text, which need only a few edges each
to be connected. Such buckets are therefore searched in two passes: first within each slice, then
across slices, but only for entries outside the bucket's largest component. Every component is still
complete, and the work is linear rather than quadratic in the number of duplicates. Based on Sutton,
Ben-Nun and Barak, "Optimizing parallel graph connectivity computation via subgraph sampling".
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by

from pitwall.llm.arrays import find_component_roots
from pitwall.llm.tables import MaterialisedTable, store
from pitwall.operators.graph import connected_components

# Maximum number of edges (16 bytes each) to process in one task. Larger graphs use iterative joins.
MAX_EDGES_PER_TASK_SETTING = "spark.pitwall.maxLinksPerTask"
DEFAULT_MAX_EDGES_PER_TASK = 1_000_000

EDGE_SCHEMA = "source long, target long"


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of ``source``, ``target`` edges with its ``component`` representative."""
    edges = store(edges_df.filter("source != target"))
    if edges.count > int(
        edges_df.sparkSession.conf.get(
            MAX_EDGES_PER_TASK_SETTING, str(DEFAULT_MAX_EDGES_PER_TASK)
        )
    ):
        return connected_components(edges.rows)
    return edges.rows.coalesce(1).mapInArrow(
        _label_partition_components, "node long, component long"
    )


def update_connected_components(
    components: MaterialisedTable, edges_df: DataFrame
) -> DataFrame:
    """Extend and merge earlier ``find_connected_components`` results using additional edges."""
    return find_connected_components(
        edges_df.union(components.rows.select("node", "component"))
    )


def with_settled_flag(
    entries_df: DataFrame, node_col: str, components: MaterialisedTable
) -> DataFrame:
    """Add a ``settled`` flag marking nodes in the largest component of their ``bucket``.

    Settled entries in the same bucket are already connected, so they need not be compared.
    """
    labels_df = components.for_join.withColumnRenamed("node", node_col)
    labelled_df = store(entries_df.join(labels_df, node_col, "left")).rows
    sizes_df = (
        labelled_df.filter("component IS NOT NULL")
        .groupBy("bucket", "component")
        .count()
    )
    largest_components = store(
        sizes_df.groupBy("bucket").agg(max_by("component", "count").alias("largest"))
    )
    in_largest_component = expr("(component = largest) IS TRUE").alias("settled")
    return labelled_df.join(largest_components.for_join, "bucket", "left").select(
        *entries_df.columns, in_largest_component
    )


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        nodes, roots = find_component_roots(
            edges["source"].to_numpy(), edges["target"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})
