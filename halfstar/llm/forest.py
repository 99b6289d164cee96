"""Near-duplicate embedding detection using a random projection forest.

Identical vectors are deduplicated first. Each distinct vector is routed through every tree, and
vectors in the same leaf are compared exactly. A pair is counted only in the first leaf it shares,
so link counts are aggregated locally and pairs are never materialized as rows. Oversized leaves
are split into tiles.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.common.components import label_components, with_component_id
from halfstar.llm.common.embeddings import is_valid_embedding
from halfstar.llm.common.steps import (
    store,
    materialize_and_clean_up,
    materialize_lookup,
    materialize_with_row_id,
)
from halfstar.llm.common.tasks import (
    ColumnBatch,
    make_arrow_udf,
    map_batches,
    map_groups,
)
from halfstar.llm.kernels.arrays import (
    to_list_array,
    to_padded_matrix,
    counts_to_parent_indices,
    concat_ranges,
    runs,
)
from halfstar.llm.kernels.graphs import find_connected_components
from halfstar.llm.kernels.projection_trees import (
    TREE_SHIFT,
    Forest,
    find_close_pairs,
    shared_leaf_mask,
    l2_normalize,
)
from halfstar.operators.joins import Lookup, attach, union_by_name

THRESHOLD = 0.9
RECALL = 0.998
LEAF_ROWS = 400
BLOCK_ROWS = 768

# Unit vectors are summed in fixed point at this resolution, so the sum is order-independent.
_CENTROID_RESOLUTION = 2.0**-20

_CONTENT_KEY = ("hash_a", "hash_b")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    leaf_rows: int = LEAF_ROWS,
    seed: int = 1,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``.
    ``recall`` is the minimum probability of finding a pair exactly at the threshold; it holds for
    any table size and within large clusters of near duplicates. ``n_links`` counts the pairs found.
    ``component_id`` is the smallest id in the connected component, and rows with that id are kept.

    Vectors that are null, zero, or contain null or non-finite values have no links. Shorter
    vectors are zero-padded. Each row is treated as a separate vector, so duplicate rows link to
    each other. Null ids sort last. Empty input gives an empty result, and other columns are
    ignored.
    """

    def build_result() -> DataFrame:
        hash_cols = [
            F.when(
                is_valid_embedding("embedding"), F.xxhash64(F.lit(name), "embedding")
            ).alias(name)
            for name in _CONTENT_KEY
        ]
        hashed_df = embeddings.select(
            F.col("vec_id").cast("bigint"), "embedding", *hash_cols
        )
        grouped_by_hash = hashed_df.filter(F.isnotnull(_CONTENT_KEY[0])).groupBy(
            *_CONTENT_KEY
        )
        nodes = materialize_with_row_id(
            grouped_by_hash.agg(
                F.first("embedding").alias("embedding"),
                F.count("*").alias("copies"),
                F.min("vec_id").alias("first_id"),
            ),
            "node",
        )
        forest = Forest.design(
            *_compute_count_and_centroid(nodes), threshold, recall, leaf_rows, seed
        )
        links = _links(nodes, forest, threshold)
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes_with_counts = (
            nodes.drop("embedding")
            .join(link_counts, "node", "left")
            .fillna({"n_links": 0})
        )
        labeled_nodes = with_component_id(
            nodes_with_counts, label_components(links.filter("node != other"))
        )
        component_id = F.coalesce("component_id", "vec_id")
        return attach(
            hashed_df.drop("embedding"),
            materialize_lookup(labeled_nodes, *_CONTENT_KEY),
        ).select(
            "vec_id",
            F.coalesce(F.col("n_links") + F.col("copies") - 1, F.lit(0)).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    return materialize_and_clean_up(embeddings.sparkSession, build_result)


def _compute_count_and_centroid(nodes: DataFrame) -> tuple[int, np.ndarray]:
    n_nodes, width = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n_nodes:
        return 0, np.zeros(1)

    def sum_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        quantized = np.rint(
            l2_normalize(to_padded_matrix(batch["embedding"], width))
            / _CENTROID_RESOLUTION
        )
        yield {
            "axis": np.arange(width),
            "grains": quantized.astype(np.int64).sum(axis=0),
        }

    partial_sums = map_batches(
        nodes.select("embedding"), sum_batch, "axis int, grains bigint"
    )
    totals = sorted(partial_sums.groupBy("axis").sum("grains").collect())
    return (
        n_nodes,
        np.array([total for _, total in totals]) * _CENTROID_RESOLUTION / n_nodes,
    )


def _links(nodes: DataFrame, forest: Forest, threshold: float) -> DataFrame:
    """Materialize per-tile rows of ``node``, its ``n_links`` and its component root ``other``."""
    width = len(forest.centre)
    assign_leaves_udf = make_arrow_udf(
        nodes.sparkSession,
        lambda vectors: to_list_array(*forest.leaves(to_padded_matrix(vectors, width))),
        "array<bigint>",
    )
    routed_nodes = store(
        nodes.select(
            "node",
            "copies",
            "embedding",
            assign_leaves_udf("embedding").alias("leaves"),
        )
    )
    leaf_members = routed_nodes.withColumn("leaf", F.explode("leaves"))
    n_blocks = F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("n_blocks")
    oversized_leaves = materialize_lookup(
        leaf_members.groupBy("leaf").agg(n_blocks).filter("n_blocks > 1"), "leaf"
    )
    compare_tiles = partial(_compare, width=width, threshold=threshold)

    def search_tree(tree_index: int) -> DataFrame:
        tree_members = leaf_members.filter(
            F.shiftright("leaf", TREE_SHIFT) == tree_index
        )
        schema = "node bigint, n_links bigint, other bigint"
        return store(
            map_groups(
                _assign_tiles(tree_members, oversized_leaves),
                "tile",
                compare_tiles,
                schema,
            )
        )

    # Process trees sequentially so that only one tree's shuffle data is on disk at a time.
    return union_by_name(*map(search_tree, range(forest.n_trees)))


def _assign_tiles(leaf_members: DataFrame, oversized_leaves: Lookup) -> DataFrame:
    """Assign rows to tiles, each holding one block of a leaf or two blocks to cross-compare."""
    block = F.pmod(F.hash("node"), F.col("n_blocks"))
    partner_block = F.col("partner")
    return (
        attach(leaf_members, oversized_leaves)
        .fillna({"n_blocks": 1})
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select(
            F.xxhash64(
                "leaf", F.least(block, partner_block), F.greatest(block, partner_block)
            ).alias("tile"),
            F.signum(block - partner_block).cast("tinyint").alias("side"),
            F.slice("leaves", 1, F.array_position("leaves", F.col("leaf")) - 1).alias(
                "earlier"
            ),
            "node",
            "copies",
            "embedding",
        )
    )


def _compare(
    batch: pa.RecordBatch, width: int, threshold: float
) -> Iterator[ColumnBatch]:
    vectors = to_padded_matrix(batch["embedding"], width)
    tiles, sides, nodes, copy_counts = (
        batch[name].to_numpy() for name in ("tile", "side", "node", "copies")
    )
    leaves = batch["earlier"].values.to_numpy()
    offsets = batch["earlier"].offsets.to_numpy()
    for start, count in zip(*runs(tiles)):
        indices, adjacency = find_close_pairs(vectors[start : start + count], threshold)
        if not len(indices):
            continue
        indices += start
        n_earlier = offsets[indices + 1] - offsets[indices]
        earlier_leaves = leaves[concat_ranges(offsets[indices], n_earlier)]
        adjacency &= ~shared_leaf_mask(
            len(indices), counts_to_parent_indices(n_earlier), earlier_leaves
        )
        adjacency &= np.outer(sides[indices], sides[indices]) <= 0
        n_links = (adjacency | adjacency.T) @ copy_counts[indices]
        roots = indices[find_connected_components(len(indices), *np.nonzero(adjacency))]
        has_links = n_links > 0
        yield {
            "node": nodes[indices[has_links]],
            "n_links": n_links[has_links],
            "other": nodes[roots[has_links]],
        }
