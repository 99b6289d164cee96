"""Approximate maximum inner product search, using one small-world graph per shard.

Vectors are hash-partitioned into shards by id, so dense regions and duplicate vectors cannot cause
skew. The index is a table with one row of flat arrays per shard. Queries are grouped into blocks,
each block is searched against every shard, and the per-shard results are merged.

The required beam width depends on the data and the shard size, so each shard-block pair measures
recall on its first queries and widens the beam until the target recall is reached.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.common.embeddings import is_valid_embedding
from halfstar.llm.common.steps import store
from halfstar.llm.common.tasks import ColumnBatch, map_partitions
from halfstar.llm.kernels.arrays import (
    to_padded_matrix,
    rescale_by_power_of_two,
    counts_to_offsets,
    concat_ranges,
    runs,
    mix64,
)
from halfstar.llm.kernels.small_world import INSERT_BATCH_SIZE, Graph
from halfstar.operators.ordering import top_rows_per_group
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import release

K = 20
RECALL = 0.96
DEGREE = 16
BUILD_BEAM = 64
SEARCH_BEAM = 128

# Minimum target row count for a shard or query block. The byte limit takes precedence.
PART_ROWS = 8192
PART_BYTES = 64 << 20

# Above this partition count, partition size and count grow at the same rate.
_MIN_PARTS = 32

# Per-row overhead for the id and graph links, excluding the vector.
_ROW_BYTES = 160

# Duplicate vectors share one node; ``ids`` lists each node's ``n_ids`` ids in ascending order.
INDEX_SCHEMA = """shard int, width int, degree int, ids array<bigint>, n_ids array<int>,
    vectors array<double>, links array<int>"""
_QUERY_BLOCK_SCHEMA = "block int, query_ids array<bigint>, queries array<double>"


@dataclass(frozen=True)
class NeighborIndex:
    """A materialized ``INDEX_SCHEMA`` table. To reuse it, save it as Parquet and wrap it on load."""

    shards: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        shard_rows: int | None = None,
        degree: int = DEGREE,
        beam: int = BUILD_BEAM,
    ) -> "NeighborIndex":
        """Index each ``embedding`` by ``vec_id``. The result is independent of the cluster setup.

        Rows are skipped if the id is null, or if the vector is null, zero or contains null or
        non-finite components. Duplicate ids are deduplicated by keeping the minimum vector.
        Shorter vectors are zero-padded. Other columns are ignored.

        If ``shard_rows`` is not set, ``rows_per_part`` derives the shard size from the table size.
        """
        if degree < 2:
            raise ValueError("A graph needs a degree of at least 2")

        def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            if batches := list(batches):
                yield _index_shard(pa.concat_batches(batches), degree, beam)

        vectors, partitioned = _partition_embeddings(embeddings, shard_rows)
        shards = store(map_partitions(partitioned, index_partition, INDEX_SCHEMA))
        release(vectors)
        return cls(shards)

    def search(
        self,
        queries: DataFrame,
        k: int = K,
        beam: int = SEARCH_BEAM,
        block_rows: int | None = None,
        recall: float = RECALL,
    ) -> DataFrame:
        """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries follow the same input rules as ``build`` and never match their own id. The score is
        the double-precision inner product of the original vectors, with ties broken by smaller id.
        If there are fewer than ``k`` candidates, all are returned, so an empty index gives an empty
        result.

        ``beam`` is the minimum beam width. It is increased until a random sample of
        ``INSERT_BATCH_SIZE`` queries from each block reaches the target ``recall``, measured
        against brute-force search within the shard.
        """

        def build_query_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[ColumnBatch]:
            if batches := list(batches):
                rows = pa.concat_batches(batches)
                rows = rows.take(np.argsort(mix64(rows["vec_id"].to_numpy())))
                ids = rows["vec_id"].to_numpy()
                vectors = _to_embedding_matrix(rows).ravel()
                yield {
                    "block": rows["part"][:1],
                    "query_ids": [ids],
                    "queries": [vectors],
                }

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[ColumnBatch]:
            rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
            for _, pair_rows in groupby(rows, key=lambda row: row["visit"][0].as_py()):
                # If the shard or block is empty, the group has only one row and is skipped.
                for shard, block in pairwise(pair_rows):
                    yield from _search_shard(
                        shard, block, k, max(beam, k + 1), recall, rank_probs
                    )

        vectors, partitioned = _partition_embeddings(queries, block_rows)
        blocks = store(
            map_partitions(partitioned, build_query_block, _QUERY_BLOCK_SCHEMA)
        )
        release(vectors)
        n_shards = _count_parts(self.shards, "shard")
        rank_probs = _top_k_probability_by_rank(k + 1, n_shards)
        pairs = _pair_shards_with_blocks(
            self.shards, n_shards, blocks, _count_parts(blocks, "block")
        )
        candidates = map_partitions(
            pairs, search_partition, "query_id bigint, vec_id bigint, score double"
        )
        nearest = top_rows_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k
        )
        return nearest.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )


def rows_per_part(n_rows: int, width: int) -> int:
    """Return the target rows per shard or query block for ``n_rows`` vectors of dimension ``width``.

    Every block is searched against every shard. Scaling both with the square root of the table size
    keeps the number of pairs linear in the table size, until a partition reaches ``PART_BYTES``.
    """
    target_rows = max(PART_ROWS, math.isqrt(n_rows * PART_ROWS // _MIN_PARTS))
    return min(target_rows, max(1, PART_BYTES // (8 * width + _ROW_BYTES)))


def _partition_embeddings(
    embeddings: DataFrame, part_rows: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized valid vectors, and the same rows with one partition per ``part``."""
    valid = embeddings.filter(F.isnotnull("vec_id") & is_valid_embedding("embedding"))
    vec_id = F.col("vec_id").cast("bigint").alias("vec_id")
    vectors = store(valid.groupBy(vec_id).agg(F.min("embedding").alias("embedding")))
    n_rows, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    n_parts = max(1, -(-n_rows // (part_rows or rows_per_part(n_rows, width or 0))))
    with_part_id = vectors.withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)).cast("int")
    )
    return vectors, with_part_id.repartitionById(n_parts, "part")


def _count_parts(df: DataFrame, id_col: str) -> int:
    return (df.agg(F.max(id_col)).first()[0] or 0) + 1


def _top_k_probability_by_rank(k: int, n_shards: int) -> np.ndarray:
    """Return, for each rank within a shard, the probability of being in the global top ``k``."""
    binomial_pmf = np.ones(1)
    for _ in range(k):
        binomial_pmf = np.convolve(binomial_pmf, [1 - 1 / n_shards, 1 / n_shards])
    return np.cumsum(binomial_pmf[::-1])[::-1][1:]


def _pair_shards_with_blocks(
    shards: DataFrame, n_shards: int, blocks: DataFrame, n_blocks: int
) -> DataFrame:
    """Return the shard row followed by the query block row for each pair, keyed by ``visit``."""
    replicated = _replicate_rows(shards, "block", n_blocks).unionByName(
        _replicate_rows(blocks, "shard", n_shards), allowMissingColumns=True
    )
    # Pairs are small but compute-heavy, so partition them round-robin rather than by size.
    n_tasks = min(n_shards * n_blocks, 16 * get_shuffle_partitions(shards.sparkSession))
    return (
        replicated.withColumn(
            "visit", F.col("shard").cast("bigint") * n_blocks + F.col("block")
        )
        .repartitionById(n_tasks, (F.col("visit") % n_tasks).cast("int"))
        .sortWithinPartitions("visit", F.isnull("links"))
    )


def _replicate_rows(df: DataFrame, index_col: str, n_copies: int) -> DataFrame:
    return df.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
    )


def _to_embedding_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return to_padded_matrix(
        batch["embedding"], batch["embedding"].value_lengths().to_numpy().max()
    )


def _to_scaled_float32(vectors: np.ndarray, axis: int | None) -> np.ndarray:
    return rescale_by_power_of_two(vectors, axis).astype(np.float32)


def _index_shard(batch: pa.RecordBatch, degree: int, beam: int) -> ColumnBatch:
    batch = batch.sort_by("vec_id")
    ids = batch["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(batch)
    _, first_indices, inverse = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    order = np.argsort(mix64(ids[first_indices])[inverse], kind="stable")
    starts, n_ids = runs(inverse[order])
    unique_vectors = vectors[order[starts]]
    return {
        "shard": batch["part"][:1],
        "width": [unique_vectors.shape[1]],
        "degree": [degree],
        "ids": [ids[order]],
        "n_ids": [n_ids.astype(np.int32)],
        "vectors": [unique_vectors.ravel()],
        "links": [
            Graph.build(_to_scaled_float32(unique_vectors, None), degree, beam).links
        ],
    }


def _search_shard(
    shard: pa.RecordBatch,
    block: pa.RecordBatch,
    k: int,
    beam: int,
    recall: float,
    rank_probs: np.ndarray,
) -> Iterator[ColumnBatch]:
    """Search the graph in single precision, then rescore candidates with the original vectors."""
    shard_cols = ("ids", "n_ids", "vectors", "links")
    ids, n_ids, vectors, links = (
        shard[name].flatten().to_numpy() for name in shard_cols
    )
    query_ids, queries = (
        block[name].flatten().to_numpy() for name in ("query_ids", "queries")
    )
    width = shard["width"][0].as_py()
    id_offsets = counts_to_offsets(n_ids)
    vectors, queries = (
        vectors.reshape(-1, width),
        queries.reshape(len(query_ids), -1)[:, :width],
    )
    queries = np.pad(queries, [(0, 0), (0, width - queries.shape[1])])
    graph = Graph(_to_scaled_float32(vectors, None), links, shard["degree"][0].as_py())
    sample_nodes = graph.search_with_recall(
        _to_scaled_float32(queries[:INSERT_BATCH_SIZE], 1), beam, recall, rank_probs
    )
    for start in range(0, len(queries), INSERT_BATCH_SIZE):
        query_batch = queries[start : start + INSERT_BATCH_SIZE]
        nodes = (
            graph.search(_to_scaled_float32(query_batch, 1), sample_nodes.shape[1])
            if start
            else sample_nodes
        )
        scores = np.column_stack(
            [(query_batch * vectors[column]).sum(axis=1) for column in nodes.T]
        )
        rows, scores, nodes = (
            np.nonzero(nodes >= 0)[0],
            scores[nodes >= 0],
            nodes[nodes >= 0],
        )
        n_copies = np.minimum(n_ids[nodes], k + 1)
        hit_query_ids = np.repeat(query_ids[start + rows], n_copies)
        scores = np.repeat(scores, n_copies)
        hit_vec_ids = ids[concat_ranges(id_offsets[nodes], n_copies)]
        order = np.lexsort((hit_vec_ids, -scores, hit_query_ids))
        order = order[hit_vec_ids[order] != hit_query_ids[order]]
        top_k = order[concat_ranges(0, runs(hit_query_ids[order])[1]) < k]
        yield {
            "query_id": hit_query_ids[top_k],
            "vec_id": hit_vec_ids[top_k],
            "score": scores[top_k],
        }
