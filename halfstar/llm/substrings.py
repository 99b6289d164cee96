"""Removing repeated passages with prefix-partitioned suffix trees (after Mansour et al., 2011).

The suffix tree of a corpus fits no machine, but the subtree under a prefix does if the prefix is
long enough. Its internal nodes at least a window deep are the passages that repeat.

1. Suffixes that cannot begin a maximal repeat are pruned (``kernels.anchors``). Hashes are used
   for this alone; whether words repeat is decided on the words themselves.
2. The others are grouped by their first word. A group too large for a task is split by a longer
   prefix, and so on until all fit.
3. Each group's subtree is walked (``kernels.suffix_trees``). Under every deep node, all branches
   but the one with the earliest suffix repeat as many words as the node is deep.
4. These spans are joined to their documents and cut out.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.common.collisions import find_colliding_entries
from halfstar.llm.common.rows import DOCUMENT_KEY, PassthroughColumns, with_document_key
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
from halfstar.llm.kernels.anchors import (
    NO_CONTEXT,
    WINDOW_RANGE_DTYPE,
    find_anchored_ranges,
    select_suffixes_to_index,
)
from halfstar.llm.kernels.arrays import (
    to_binary_array,
    concat_ranges,
    slice_by_weight,
    sum_per_list,
)
from halfstar.llm.kernels.suffix_trees import (
    POSITION_KEY,
    sort_in_corpus_order,
    merge_repeat_spans,
    compute_repeat_lengths,
)
from halfstar.llm.kernels.words import WordBatch
from halfstar.operators.joins import Lookup, attach, union_by_name
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import release

WINDOW = 20

# Maximum total words across the suffixes of one subtree. Subtrees are also capped at the average
# shuffle partition size, unless they are too small to justify another pass.
GROUP_WORDS = 2_000_000
SMALL_GROUP_WORDS = 100_000

# If an anchor is more frequent than this, each of its windows is indexed as a separate suffix. At
# most this many suffixes then match past their first window, bounding the longest-prefix groups.
MAX_CONTINUATIONS = 2048

_WORDS_PER_BATCH = 500_000
_SPAN_SCHEMA = "doc_order bigint, variant bigint, start int, end int"


def find_repeated_spans(documents: DataFrame, window: int = WINDOW) -> Lookup:
    """Return the word ``spans`` to remove per document key, as zero-based ``[start, end)``."""
    if window < 1:
        raise ValueError("A window has at least one word")
    keyed = with_document_key(documents.select("doc_id", "text")).drop("doc_id")

    def build_spans() -> DataFrame:
        spans = _find_spans_by_prefix(
            _generate_suffixes(keyed, _find_candidate_ranges(keyed, window), window),
            window,
        )
        span = F.struct("start", "end")
        return spans.groupBy(*DOCUMENT_KEY).agg(F.collect_set(span).alias("spans"))

    return Lookup.of_stored(
        materialize_and_clean_up(documents.sparkSession, build_spans), *DOCUMENT_KEY
    )


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove repeats and return ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` for each row.

    ``kept`` holds the remaining words joined by single spaces. A word is removed if it is in a
    window that also starts at an earlier position: in a document with a smaller ``doc_id``, or
    earlier in the same document. Windows are matched against the full, unmodified input texts.

    A null text has no words and an empty ``kept``. Rows with the same ``doc_id`` and text count as
    one document and get the same result. Different texts with the same id are ordered by hash, and
    null ids sort last. Empty input gives an empty result. Other columns are ignored.
    """
    deduplicated = _remove_spans(
        documents.select("doc_id", "text"), window, keep_layout=False
    )
    return deduplicated.select("doc_id", "cut.*")


def strip_repeats_from_text(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove the same words as ``remove_repeats`` from ``text``, preserving all other columns.

    Line breaks between remaining words are preserved. Texts without repeats, including nulls, are
    unchanged. A document is dropped if all of its words are removed.
    """
    passthrough = PassthroughColumns(documents, "doc_id", "text")
    deduplicated = _remove_spans(passthrough.rows, window, keep_layout=True)
    remaining = deduplicated.filter("cut.n_removed = 0 OR cut.n_removed < cut.n_words")
    return passthrough.restore(remaining.withColumn("text", F.col("cut.kept")))


def _find_candidate_ranges(documents: DataFrame, window: int) -> Lookup:
    """Return candidate window ranges per document key, flagged if they ``may_start`` a repeat."""

    def index_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        ranges, counts = find_anchored_ranges(WordBatch(batch["text"]), window)
        keys = {name: batch[name] for name in DOCUMENT_KEY}
        yield keys | {"entries": to_binary_array(ranges, counts), "n_entries": counts}

    def build_ranges() -> DataFrame:
        schema = "doc_order bigint, variant bigint, entries binary, n_entries bigint"
        indexed = materialize_with_row_id(
            map_batches(documents, index_batch, schema), "owner"
        )
        collisions = store(find_colliding_entries(indexed, WINDOW_RANGE_DTYPE))
        context_varies = (F.min("context") != F.max("context")) | (
            F.min("context") == NO_CONTEXT
        )
        may_start = (context_varies | (F.count("*") > MAX_CONTINUATIONS)).alias(
            "may_start"
        )
        start_keys = materialize_lookup(
            collisions.groupBy("key").agg(may_start).filter("may_start"), "key"
        )
        window_range = F.struct(
            "start", "n_windows", F.isnotnull("may_start").alias("may_start")
        )
        per_row = attach(collisions, start_keys).groupBy("owner")
        per_row = per_row.agg(
            F.sort_array(F.collect_list(window_range)).alias("stretches")
        )
        distinct_documents = indexed.groupBy(*DOCUMENT_KEY).agg(
            F.min("owner").alias("owner")
        )
        return per_row.join(distinct_documents, "owner").drop("owner")

    return Lookup.of_stored(
        materialize_and_clean_up(documents.sparkSession, build_ranges), *DOCUMENT_KEY
    )


def _generate_suffixes(
    documents: DataFrame, candidate_ranges: Lookup, window: int
) -> DataFrame:
    """Return the suffixes to shuffle, plus locally resolved spans marked by a null ``head``.

    Each batch builds a local tree first. A suffix that fully repeats an earlier one in the batch
    adds no information, so a frequent substring is shuffled only once per batch.
    """

    def extract_suffixes(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        words = WordBatch(batch["text"])
        range_lists = batch["stretches"]
        fields = (np.asarray(field) for field in range_lists.flatten().flatten())
        doc_indices, starts, tail_lengths = select_suffixes_to_index(
            _list_parent_indices(range_lists), *fields
        )
        for chunk in slice_by_weight(window + tail_lengths, _WORDS_PER_BATCH):
            offsets = words.offsets[doc_indices[chunk]] + starts[chunk]
            chunk_tail_lengths = tail_lengths[chunk]
            head_lengths = np.full(len(offsets), window)
            columns = {
                name: batch[name].take(doc_indices[chunk]) for name in DOCUMENT_KEY
            } | {
                "start": starts[chunk],
                "end": starts[chunk] + window + chunk_tail_lengths,
                "head": words.join(concat_ranges(offsets, head_lengths), head_lengths),
                "tail": words.join(
                    concat_ranges(offsets + window, chunk_tail_lengths),
                    chunk_tail_lengths,
                ),
            }
            suffixes = sort_in_corpus_order(pa.record_batch(columns))
            lengths = suffixes["end"].to_numpy() - suffixes["start"].to_numpy()
            is_full_repeat = compute_repeat_lengths(suffixes, window) == lengths
            yield suffixes.filter(~is_full_repeat)
            spans = merge_repeat_spans(suffixes, lengths * is_full_repeat)
            yield spans | dict.fromkeys(("head", "tail"), pa.nulls(len(spans["end"])))

    candidates = attach(documents, candidate_ranges, how="inner")
    suffixes = store(
        map_batches(
            candidates, extract_suffixes, f"{_SPAN_SCHEMA}, head string, tail string"
        )
    )
    release(candidate_ranges.rows)
    return suffixes


def _find_spans_by_prefix(suffixes: DataFrame, window: int) -> DataFrame:
    """Partition suffixes by progressively longer prefixes and find the repeats in each subtree."""

    def find_subtree_spans(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        leaves = sort_in_corpus_order(batch)
        yield merge_repeat_spans(leaves, compute_repeat_lengths(leaves, window))

    spans = [suffixes.filter(F.isnull("head")).select(*POSITION_KEY, "end")]
    pending = suffixes.filter(F.isnotnull("head"))
    groups = []
    depth = 0
    words_per_partition = (
        suffixes.count() * window // get_shuffle_partitions(suffixes.sparkSession)
    )
    max_group_words = min(GROUP_WORDS, max(words_per_partition, SMALL_GROUP_WORDS))
    while pending is not None and depth < window:
        depth = min(max(1, 2 * depth), window)
        prefixed = pending.withColumn("prefix", F.substring_index("head", " ", depth))
        n_words = F.sum(F.col("end") - F.col("start")).alias("n_words")
        oversized = (
            prefixed.groupBy("prefix")
            .agg(n_words)
            .filter(F.col("n_words") > max_group_words)
        )
        oversized = materialize_lookup(oversized.select("prefix"), "prefix")
        groups.append(attach(prefixed, oversized, how="anti"))
        pending = (
            store(attach(prefixed, oversized, how="semi")) if oversized.n_rows else None
        )
    if pending is not None:
        spans.append(_find_duplicate_windows(pending, window))
        extended_prefix = F.concat_ws(" ", "head", F.substring_index("tail", " ", 1))
        groups.append(
            pending.filter(F.col("tail") != "").withColumn("prefix", extended_prefix)
        )
    grouped = union_by_name(*groups).withColumn("prefix", F.xxhash64("prefix"))
    return union_by_name(
        map_groups(grouped, "prefix", find_subtree_spans, _SPAN_SCHEMA), *spans
    )


def _find_duplicate_windows(suffixes: DataFrame, window: int) -> DataFrame:
    """Return a span for every occurrence of a window after the first.

    Used for subtrees that are still oversized at window depth, where only the earliest leaf is
    needed to identify the duplicates.
    """
    position = F.struct(*POSITION_KEY)
    earliest = materialize_lookup(
        suffixes.groupBy("head").agg(F.min(position).alias("earliest")), "head"
    )
    duplicates = attach(suffixes, earliest).filter(position > F.col("earliest"))
    return duplicates.select(*POSITION_KEY, (F.col("start") + window).alias("end"))


def _remove_spans(documents: DataFrame, window: int, keep_layout: bool) -> DataFrame:
    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words = WordBatch(texts)
        doc_offsets = words.offsets[_list_parent_indices(spans)]
        start_counts, end_counts = (
            np.bincount(doc_offsets + field.to_numpy(), minlength=len(words) + 1)
            for field in spans.flatten().flatten()
        )
        is_kept = np.cumsum(start_counts - end_counts)[:-1] == 0
        n_removed = sum_per_list(~is_kept, words.counts)
        if keep_layout:
            is_kept &= np.repeat(n_removed > 0, words.counts)
            n_kept = sum_per_list(is_kept, words.counts)
            stripped_texts = words.join_with_gaps(np.flatnonzero(is_kept), n_kept)
            output_texts = pc.if_else(n_removed > 0, stripped_texts, texts)
        else:
            output_texts = words.join(np.flatnonzero(is_kept), words.counts - n_removed)
        return pc.make_struct(
            words.counts, n_removed, output_texts, field_names=list(fields)
        )

    fields = {"n_words": "bigint", "n_removed": "bigint", "kept": "string"}
    result_schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    remove_spans_udf = make_arrow_udf(
        documents.sparkSession, remove_batch_spans, result_schema
    ).asNondeterministic()
    with_spans = attach(
        with_document_key(documents), find_repeated_spans(documents, window)
    )
    return with_spans.withColumn("cut", remove_spans_udf("text", "spans"))


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
