"""Exact Jaccard similarity self-join on word shingles, using partition-based signatures.

The shingle universe is partitioned into segments. See ``kernels.pigeonhole`` for why similar sets
must match exactly, or almost exactly, on at least one segment.

1. Prefilter: index the segments of every document. A document with enough unique segments can
   allocate its entire signature budget at zero cost, so it has no match. This prunes most of them.
2. Select signatures: for the remaining distinct texts, also index the one-deletion neighbourhoods.
   Each text uses the posting list lengths to find the cheapest allocation of its budget.
3. Verify: group the members of the probed lists into cells and compare their actual shingles.
4. Cluster: merge links into connected components. Each task emits one link per text, so pairs are
   materialized as rows only by ``find_similar_pairs``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.common.collisions import find_colliding_entries
from halfstar.llm.common.components import label_components, with_component_id
from halfstar.llm.common.rows import DOCUMENT_KEY, PassthroughColumns, with_document_key
from halfstar.llm.common.steps import (
    store,
    materialize_and_clean_up,
    materialize_lookup,
    materialize_with_row_id,
)
from halfstar.llm.common.tasks import ColumnBatch, map_batches, map_groups
from halfstar.llm.kernels import shingles
from halfstar.llm.kernels.arrays import counts_to_offsets, to_binary_array, runs
from halfstar.llm.kernels.graphs import find_connected_components
from halfstar.llm.kernels.pigeonhole import (
    ENTRY_DTYPE,
    SizeBands,
    SegmentedSets,
    allocate_signature_budget,
)
from halfstar.operators.joins import Lookup, attach
from halfstar.operators.ordering import top_rows_per_group
from halfstar.sources.scratch import release

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Cells are verified in blocks of about BLOCK_BYTES of text. Each text counts as at least
# MIN_TEXT_WEIGHT bytes, which also bounds the number of texts per block.
BLOCK_BYTES = 1 << 20
MIN_TEXT_WEIGHT = 2 << 10

# A few dozen texts are enough to link a near duplicate to its cluster, so the first pass splits
# each block into sub-blocks.
SUB_BLOCKS_PER_BLOCK = 16

_KEY_ONLY_DTYPE = np.dtype([("key", "<u8")])


def find_similar_components(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. No links are missed, and the comparison uses integer arithmetic, so pairs exactly
    at the threshold are included. ``component_id`` is the smallest id in the connected component.

    Texts are not truncated. A text that is null or has no words has no shingles and no links. Each
    row is a separate document, even if its ``doc_id`` is duplicated or null; a component with only
    null ids has a null id. Empty input gives an empty result, and other columns are ignored.
    """
    similarity_join = _SimilarityJoin(SizeBands(threshold), shingle_words)
    return similarity_join.components(documents).select(
        "doc_id", "n_shingles", "component_id"
    )


class SimilarPairs(NamedTuple):
    """Full join result, with each group of exact duplicates represented by its smallest id."""

    pairs: DataFrame  # doc_id, other_id, jaccard
    members: DataFrame  # doc_id, representative_id


def find_similar_pairs(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> SimilarPairs:
    """Return each similar pair of distinct texts once, with the smaller id first.

    Similarity and edge cases follow ``find_similar_components``. Unlike components, pairs can far
    outnumber the documents.
    """
    return _SimilarityJoin(SizeBands(threshold), shingle_words).pairs(documents)


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep exactly one row per component, with the smallest ``doc_id``, preserving all columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated even if the text has no words.
    """
    components = _SimilarityJoin(SizeBands(threshold), shingle_words).components(
        documents
    )
    keys_to_drop = (
        components.filter(~F.col("is_first")).select(*DOCUMENT_KEY).distinct()
    )
    duplicate_keys = (
        components.groupBy(*DOCUMENT_KEY).count().filter("count > 1").drop("count")
    )
    keys_to_drop, duplicate_keys = (
        materialize_lookup(keys, *DOCUMENT_KEY)
        for keys in (keys_to_drop, duplicate_keys)
    )
    release(components)

    passthrough = PassthroughColumns(documents, "doc_id", "text")
    keyed_df = with_document_key(passthrough.rows)
    if duplicate_keys.n_rows:
        row_hash = F.xxhash64(F.to_json(F.struct("*")))
        duplicates_df = attach(keyed_df, duplicate_keys, how="semi").withColumn(
            "content", row_hash
        )
        deduplicated_df = top_rows_per_group(
            duplicates_df, DOCUMENT_KEY, ["content"], 1
        ).select(*keyed_df.columns)
        keyed_df = attach(keyed_df, duplicate_keys, how="anti").unionByName(
            deduplicated_df
        )
    return passthrough.restore(attach(keyed_df, keys_to_drop, how="anti"))


@dataclass(frozen=True)
class _SimilarityJoin:
    bands: SizeBands
    shingle_words: int

    def components(self, documents: DataFrame) -> DataFrame:
        """Materialize the components, including each row's document key and ``is_first`` flag."""
        keyed_df = with_document_key(documents.select("doc_id", "text"))
        return materialize_and_clean_up(
            documents.sparkSession, lambda: self._steps(keyed_df)
        )

    def pairs(self, documents: DataFrame) -> SimilarPairs:
        def emit_pairs(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            nodes = batch["node"].to_numpy()
            for left, right, jaccard in self._compare(batch):
                node, other = np.sort([nodes[left], nodes[right]], axis=0)
                yield {"node": node, "other": other, "jaccard": jaccard}

        doc_metadata, candidates, texts = self._screen(
            with_document_key(documents.select("doc_id", "text"))
        )
        members, large_cells = _join_texts(self._cells(self._probes(texts)), texts)
        sized_members = attach(members, large_cells).fillna({"n_blocks": 1})
        tiles = _cross_join_blocks(sized_members, "n_blocks", sized_members, "n_blocks")
        raw_pairs = map_groups(
            tiles, "tile", emit_pairs, "node bigint, other bigint, jaccard double"
        )
        pairs = raw_pairs.filter("node != other").distinct()
        doc_id_lookup = candidates.keyed_by("node").select("first_id")
        # Each iteration maps one endpoint to its document id and swaps the endpoints.
        for _ in range(2):
            pairs_with_id = attach(store(pairs), doc_id_lookup)
            pairs = pairs_with_id.selectExpr(
                "other AS node", "first_id AS other", "jaccard"
            )
        docs_with_representative = attach(
            doc_metadata, candidates.keyed_by("digest").select("first_id")
        )
        return SimilarPairs(
            pairs.withColumn("ids", F.array_sort(F.array("node", "other"))).selectExpr(
                "ids[0] AS doc_id", "ids[1] AS other_id", "jaccard"
            ),
            docs_with_representative.selectExpr(
                "doc_id", "coalesce(first_id, doc_id) AS representative_id"
            ),
        )

    def _steps(self, documents: DataFrame) -> DataFrame:
        doc_metadata, candidates, texts = self._screen(documents)
        labels = self._verify(self._cells(self._probes(texts)), texts)
        labeled_nodes = with_component_id(
            candidates.rows.select("digest", "node", "first_id"), labels
        )
        is_first = F.col("is_first") & F.col("doc_id").eqNullSafe(F.col("first_id"))
        return attach(doc_metadata, materialize_lookup(labeled_nodes, "digest")).select(
            *DOCUMENT_KEY,
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            (F.isnull("node") | is_first).alias("is_first"),
        )

    def _screen(self, documents: DataFrame) -> tuple[DataFrame, Lookup, DataFrame]:
        """Return each row's shingle count and digest, the candidate nodes, and their texts."""

        def index_segments(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            segments = self._segments(batch)
            keys, counts = segments.filled_keys()
            yield {
                **{name: batch[name].take(segments.sets) for name in id_cols},
                "n_shingles": segments.sizes,
                "in_own_band": self.bands.is_own(segments.sizes, segments.bands),
                "n_spare": counts - self.bands.units(segments.sizes, segments.bands),
                "entries": to_binary_array(keys, counts),
                "n_entries": counts,
            }

        id_cols = (*DOCUMENT_KEY, "doc_id", "digest")
        schema = """doc_order bigint, variant bigint, doc_id bigint, digest binary,
            n_shingles bigint, in_own_band boolean, n_spare bigint, entries binary, n_entries int"""
        hashed_df = documents.withColumn("digest", F.unhex(F.sha2("text", 256)))
        indexed_sets = materialize_with_row_id(
            map_batches(hashed_df, index_segments, schema), "owner"
        )
        collision_counts = (
            find_colliding_entries(indexed_sets, _KEY_ONLY_DTYPE)
            .groupBy("owner")
            .count()
        )
        candidate_sets = indexed_sets.join(collision_counts, "owner", "left").filter(
            (F.col("n_shingles") > 0)
            & (F.coalesce("count", F.lit(0)) > F.col("n_spare"))
        )
        first_doc = F.min(
            F.struct(*DOCUMENT_KEY, F.col("doc_id").alias("first_id"))
        ).alias("first")
        distinct_candidates = (
            candidate_sets.groupBy("digest").agg(first_doc).select("digest", "first.*")
        )
        candidates = Lookup.of_stored(
            materialize_with_row_id(distinct_candidates, "node"), *DOCUMENT_KEY
        )
        doc_metadata = store(
            indexed_sets.filter("in_own_band").select(*id_cols, "n_shingles")
        )
        release(indexed_sets)
        texts = attach(documents, candidates, how="inner").select("node", "text")
        return doc_metadata, candidates, store(texts.dropDuplicates(["node"]))

    def _probes(self, texts: DataFrame) -> DataFrame:
        """Return postings of ``key`` and ``node``, with a ``probes`` flag and total ``cost``."""

        def index_signatures(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            segments = self._segments(batch)
            entries, counts = segments.entries()
            yield {
                "node": batch["node"].take(segments.sets),
                "n_spare": 2 * segments.counts
                - self.bands.units(segments.sizes, segments.bands),
                "entries": to_binary_array(entries, counts),
                "n_entries": counts,
            }

        def select_probes(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            input_cols = (
                "owner",
                "segment",
                "deleted",
                "n_whole",
                "n_deleted",
                "n_spare",
            )
            probes, costs = allocate_signature_budget(
                *(np.asarray(batch[name]) for name in input_cols)
            )
            # A set with zero probe cost has no match, so it can be dropped from the index.
            has_cost = costs > 0
            candidate_batch = batch.filter(has_cost)
            yield {
                "key": candidate_batch["key"],
                "node": candidate_batch["node"],
                "probes": probes[has_cost],
                "cost": costs[has_cost],
            }

        schema = "node bigint, n_spare bigint, entries binary, n_entries bigint"
        indexed_sets = materialize_with_row_id(
            map_batches(texts, index_signatures, schema), "owner"
        )
        entries = store(
            find_colliding_entries(indexed_sets, ENTRY_DTYPE, passive="deleted")
        )
        posting_counts = entries.groupBy("key").agg(
            F.count_if(~F.col("deleted")).alias("n_whole"),
            F.count_if("deleted").alias("n_deleted"),
        )
        posting_counts = materialize_lookup(posting_counts, "key")
        postings = attach(entries, posting_counts).join(
            indexed_sets.select("owner", "node", "n_spare"), "owner"
        )
        schema = "key bigint, node bigint, probes boolean, cost bigint"
        probes = store(map_groups(postings, "owner", select_probes, schema))
        release(indexed_sets, entries, posting_counts.rows)
        return probes

    def _cells(self, probes: DataFrame) -> DataFrame:
        """Return ``cell`` and ``node`` rows such that every similar pair shares a cell.

        Either set in a similar pair would find the other, so only the cheaper probe is needed.
        Near duplicates share most of their posting lists, so lists are merged by their leader (the
        smallest probing node), then again by the smallest leader whose lists contain that leader.
        """
        probes_by_key = probes.filter("probes").groupBy("key")
        leaders = probes_by_key.agg(
            F.min("node").alias("leader"), F.min("cost").alias("least_cost")
        )
        probed_postings = attach(
            probes, materialize_lookup(leaders, "key"), how="inner"
        )
        members = store(
            probed_postings.filter("cost >= least_cost")
            .select("leader", "node")
            .distinct()
        )
        is_leader = F.expr("bool_or(leader = node) AS leads")
        leader_cells = members.groupBy("node").agg(
            F.min("leader").alias("cell"), is_leader
        )
        leader_cells = leader_cells.filter("leads").select(
            F.col("node").alias("leader"), "cell"
        )
        cells = attach(members, materialize_lookup(leader_cells, "leader"))
        return store(cells.select("cell", "node").distinct())

    def _verify(self, cells: DataFrame, texts: DataFrame) -> Lookup:
        """Verify the candidate pairs in each cell and return connected component labels.

        Large cells are first hashed twice into small sub-blocks, which takes linear time and
        connects most of a near-duplicate cluster. Only texts outside the cell's largest component
        are then compared against the whole cell.
        """
        members, large_cells = _join_texts(cells, texts)
        sized_members = attach(members, large_cells).fillna({"n_lots": 1})
        sub_block_ids = F.array_distinct(
            F.array(_assign_block("n_lots", 0), _assign_block("n_lots", 1))
        )
        sub_blocks = _replicate_to_tiles(
            sized_members, sub_block_ids, F.array(F.lit(0))
        )
        labels = label_components(store(self._links(sub_blocks)))
        if not large_cells.n_rows:
            return labels

        large_cell_members = attach(attach(members, large_cells, how="inner"), labels)
        large_cell_members = store(
            large_cell_members.withColumn("label", F.coalesce("label", "node"))
        )
        component_sizes = large_cell_members.groupBy("cell", "label").count()
        largest_components = component_sizes.groupBy("cell").agg(
            F.max_by("label", "count").alias("label")
        )
        outliers = attach(
            large_cell_members,
            materialize_lookup(largest_components, "cell", "label"),
            how="anti",
        )
        outlier_blocks = outliers.groupBy("cell").agg(
            _n_parts(BLOCK_BYTES).alias("n_stray_blocks")
        )
        outlier_blocks = materialize_lookup(outlier_blocks, "cell")
        outliers, all_members = (
            attach(df, outlier_blocks, how="inner")
            for df in (outliers, large_cell_members)
        )
        tiles = _cross_join_blocks(outliers, "n_stray_blocks", all_members, "n_blocks")
        known_links = labels.rows.select("node", F.col("label").alias("other"))
        return label_components(store(known_links.union(self._links(tiles))))

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Link each text to the root of its connected component within each tile."""

        def link_to_roots(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            left, right, _ = map(np.concatenate, zip(*self._compare(batch)))
            nodes = batch["node"].to_numpy()
            roots = nodes[find_connected_components(len(nodes), left, right)]
            yield {"node": nodes[nodes != roots], "other": roots[nodes != roots]}

        return map_groups(tiles, "tile", link_to_roots, "node bigint, other bigint")

    def _compare(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row indices and Jaccard similarities of the similar pairs in each tile."""
        elements, sizes = shingles.encode_shingle_sets(
            batch["text"], self.shingle_words
        )
        offsets = counts_to_offsets(sizes)
        for start, count in zip(*runs(batch["tile"].to_numpy())):
            set_sizes = sizes[start : start + count]
            overlaps = shingles.count_intersections(
                elements[offsets[start] : offsets[start + count]], set_sizes
            )
            left, right = np.nonzero(
                self.bands.are_similar(overlaps, set_sizes[:, None] + set_sizes)
            )
            overlaps = overlaps[left, right]
            yield start + left, start + right, overlaps / (
                set_sizes[left] + set_sizes[right] - overlaps
            )

    def _segments(self, batch: pa.RecordBatch) -> SegmentedSets:
        return SegmentedSets(
            self.bands, *shingles.hash_shingle_sets(batch["text"], self.shingle_words)
        )


def _join_texts(cells: DataFrame, texts: DataFrame) -> tuple[DataFrame, Lookup]:
    """Return cell members with their texts, and the block and sub-block counts of large cells."""
    weight = F.greatest(F.octet_length("text"), F.lit(MIN_TEXT_WEIGHT)).alias("weight")
    members = store(cells.join(texts, "node").select("*", weight))
    block_counts = members.groupBy("cell").agg(
        _n_parts(BLOCK_BYTES).alias("n_blocks"),
        _n_parts(BLOCK_BYTES / SUB_BLOCKS_PER_BLOCK).alias("n_lots"),
    )
    return members, materialize_lookup(block_counts.filter("n_blocks > 1"), "cell")


def _n_parts(target_bytes: float) -> Column:
    """Return a group's block count, targeting ``target_bytes`` and at least two texts per block."""
    return F.least(
        F.ceil(F.sum("weight") / target_bytes), F.ceil(F.count("*") / 2)
    ).cast("int")


def _assign_block(n_blocks: str, salt: int) -> Column:
    return F.pmod(F.hash("cell", "node", F.lit(salt)), F.col(n_blocks))


def _all_block_ids(n_blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_blocks) - 1)


def _cross_join_blocks(
    left: DataFrame, n_left: str, right: DataFrame, n_right: str
) -> DataFrame:
    """Build a tile for every combination of a left block and a right block within each cell."""
    left_tiles = _replicate_to_tiles(
        left, F.array(_assign_block(n_left, 2)), _all_block_ids(n_right)
    )
    return left_tiles.union(
        _replicate_to_tiles(
            right, _all_block_ids(n_left), F.array(_assign_block(n_right, 3))
        )
    )


def _replicate_to_tiles(members: DataFrame, rows: Column, columns: Column) -> DataFrame:
    """Replicate each text to the given rows and columns of its cell's tile grid."""
    exploded_df = members.withColumn("row", F.explode(rows)).withColumn(
        "column", F.explode(columns)
    )
    return exploded_df.select(
        F.xxhash64("cell", "row", "column").alias("tile"), "node", "text"
    )
