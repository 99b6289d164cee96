"""Connected components by iterative graph contraction.

Each task computes the components of a bounded subset of the edges. Every node is then labelled
with the first node, in a pseudorandom order, that any task connected it to. Edges between equal
labels are dropped, so the graph shrinks by at least a constant factor per iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.common.steps import store, materialize_lookup
from halfstar.llm.common.tasks import ColumnBatch, map_partitions
from halfstar.llm.kernels.arrays import mix64
from halfstar.llm.kernels.graphs import find_connected_components
from halfstar.operators.joins import Lookup, attach
from halfstar.sources.scratch import release

LINKS_PER_TASK = 1_000_000


def label_components(links: DataFrame, level: int = 0) -> Lookup:
    """Map each ``node`` in a materialized ``(node, other)`` edge list to its component ``label``.

    The label is one of the component's nodes. Nodes without edges are omitted.
    """
    n_tasks = max(1, -(-links.count() // LINKS_PER_TASK))
    local_labels = map_partitions(
        links.select("node", "other").coalesce(n_tasks),
        lambda batches: _label_partition(batches, level),
        "node bigint, label bigint, turn bigint",
    )
    if n_tasks == 1:
        return materialize_lookup(local_labels.drop("turn"), "node")
    min_rank_labels = local_labels.groupBy("node").agg(
        F.min_by("label", "turn").alias("label")
    )
    labels = materialize_lookup(min_rank_labels, "node")
    half_labelled_edges = store(
        attach(links, labels).selectExpr("other AS node", "label AS other")
    )
    endpoints = F.greatest("label", "other").alias("node"), F.least(
        "label", "other"
    ).alias("other")
    contracted_edges = store(
        attach(half_labelled_edges, labels)
        .filter("label != other")
        .select(*endpoints)
        .distinct()
    )
    release(half_labelled_edges)
    contracted_labels = label_components(contracted_edges, level + 1)
    members = labels.rows.select(
        F.col("node").alias("member"), F.col("label").alias("node")
    )
    merged_labels = attach(members, contracted_labels).select(
        F.col("member").alias("node"), F.coalesce("label", "node").alias("label")
    )
    result = labels.with_rows(store(merged_labels))
    release(contracted_edges, labels.rows, contracted_labels.rows)
    return result


def with_component_id(nodes: DataFrame, labels: Lookup) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's component, and ``is_first``.

    ``is_first`` is true for exactly one node per component, whose ``first_id`` is that minimum.
    Null ids sort last.
    """
    sort_key = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "node")
    labelled_df = store(
        attach(nodes, labels).withColumn("label", F.coalesce("label", "node"))
    )
    representatives = labelled_df.groupBy("label").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    joined_df = attach(
        labelled_df,
        materialize_lookup(representatives.filter("n > 1").drop("n"), "label"),
    )
    representative = F.coalesce("first", sort_key)
    return joined_df.select(
        *nodes.columns,
        representative["first_id"].alias("component_id"),
        (representative["node"] == F.col("node")).alias("is_first"),
    )


def _label_partition(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[ColumnBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= LINKS_PER_TASK:
            yield _label_edges(pa.concat_batches(buffer), level)
            buffer, n_buffered = [], 0
    if buffer:
        yield _label_edges(pa.concat_batches(buffer), level)


def _label_edges(links: pa.RecordBatch, level: int) -> ColumnBatch:
    endpoints = np.concatenate([links["node"].to_numpy(), links["other"].to_numpy()])
    hashes = mix64(mix64(endpoints) + np.uint64(level)).view(np.int64)
    ranks, first_indices, dense_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = find_connected_components(len(ranks), *dense_ids.reshape(2, -1))
    nodes = endpoints[first_indices]
    return {"node": nodes, "label": nodes[roots], "turn": ranks[roots]}
