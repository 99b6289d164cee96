"""Pack tokenized documents into fixed-capacity sequences by solving a cutting-stock problem.

1. Tokenize documents and split them into chunks no longer than a sequence.
2. Solve a linear program over the chunk length histogram to get packing patterns and their repeat
   counts (``kernels.cutting_stock``). Only the histogram is collected to the driver.
3. Rank chunks by length and assign a range of ranks to each slot in a pattern.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.llm.common.steps import materialize_and_clean_up, materialize_with_row_id
from halfstar.llm.common.tasks import ColumnBatch, map_batches
from halfstar.llm.kernels.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    to_binary_array,
    concat_ranges,
)
from halfstar.llm.kernels.cutting_stock import PackingPlan, plan_sequences
from halfstar.llm.kernels.encoder import BATCH_BYTES, Encoder
from halfstar.llm.tokens import distribute_tokenizer
from halfstar.operators.ordering import weight_before
from halfstar.sources.scratch import release
from halfstar.sources.tables import create_small_df

CAPACITY = 2048
EOS_ID = 1
MAX_PADDING = 0.02
ID_BYTES = 4


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    eos_id: int = EOS_ID,
    max_padding: float = MAX_PADDING,
    id_bytes: int = ID_BYTES,
    ids_as: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Return one row per document chunk, placed in a sequence of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``eos_id``. The output columns are
    ``doc_id``, ``start`` (token offset within the document), ``length``, ``ids`` (little-endian,
    ``id_bytes`` each), ``doc_tokens``, ``sequence_id`` (zero-based) and ``offset`` (position within
    the sequence, contiguous from 0). ``ids_as`` transforms the ids before they are materialized and
    shuffled, for example into a checksum.

    Documents are split only if they exceed ``capacity``, unless the resulting padding would exceed
    ``max_padding``. In that case the maximum chunk length is halved until the limit is met.

    Null or empty text produces only the EOS token. Duplicate rows and rows with a null ``doc_id``
    are packed normally. Length ties are broken by ``doc_id``, start and content, so the result is
    deterministic. Empty input gives an empty result, and other columns are ignored.
    """
    spark = documents.sparkSession
    get_encoder = distribute_tokenizer(spark, tokenizer)

    def materialize_chunks(max_length: int) -> DataFrame:
        chunks = _tokenize_and_chunk(
            documents, get_encoder, max_length, eos_id, id_bytes
        )
        return materialize_with_row_id(
            chunks.withColumn("ids", ids_as(F.col("ids"))), "piece"
        )

    chunks = materialize_chunks(capacity)
    max_length, plan = _plan_within_padding_limit(
        _length_histogram(chunks, capacity), max_padding
    )
    if max_length < capacity:
        release(chunks)
        chunks = materialize_chunks(max_length)
    placements = materialize_and_clean_up(
        spark, lambda: _assign_placements(chunks, plan)
    )
    return chunks.join(placements, "piece").drop("piece")


def assemble_sequences(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    pad_id: int = 0,
    id_bytes: int = ID_BYTES,
) -> DataFrame:
    """Return ``n_tokens``, chunk ``offsets`` and concatenated ``ids`` for each ``sequence_id``.

    The ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(pad_id.to_bytes(id_bytes, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.rpad(concatenated_ids, (padded_length * id_bytes).cast("int"), padding).alias(
            "ids"
        ),
    )


def _tokenize_and_chunk(
    documents: DataFrame,
    get_encoder: Callable[[], Encoder],
    max_length: int,
    eos_id: int,
    id_bytes: int,
) -> DataFrame:
    def chunk_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        ids, counts = get_encoder().ids(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), eos_id)
        counts = counts + 1
        if int(ids.max()) >= 256**id_bytes:
            raise ValueError(f"The id {ids.max()} does not fit {id_bytes} bytes")
        n_chunks = -(-counts // max_length)
        doc_indices = counts_to_parent_indices(n_chunks)
        starts = concat_ranges(0, n_chunks) * max_length
        lengths = np.minimum(counts[doc_indices] - starts, max_length)
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": to_binary_array(ids.astype(f"<u{id_bytes}", copy=False), lengths),
            "doc_tokens": counts[doc_indices],
        }

    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    return map_batches(
        documents.select("doc_id", "text"), chunk_batch, schema, BATCH_BYTES
    )


def _length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n_chunks in chunks.groupBy("length").count().collect():
        histogram[length] = n_chunks
    return histogram


def _plan_within_padding_limit(
    histogram: np.ndarray, max_padding: float
) -> tuple[int, PackingPlan]:
    """Return the max chunk length and plan that meet ``max_padding``, ignoring one final sequence."""
    capacity = len(histogram) - 1
    lengths = np.arange(len(histogram))
    max_sequences = int(histogram @ lengths) / capacity / (1 - max_padding) + 1
    max_length = capacity
    plan = plan_sequences(histogram)
    while plan.repeats.sum() > max_sequences and max_length % 2 == 0:
        max_length //= 2
        split_histogram = np.zeros_like(histogram)
        np.add.at(split_histogram, lengths % max_length, histogram)
        split_histogram[0], split_histogram[max_length] = 0, histogram @ (
            lengths // max_length
        )
        plan = plan_sequences(split_histogram)
    return max_length, plan


def _assign_placements(chunks: DataFrame, plan: PackingPlan) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` without shuffling the token ids."""
    sort_keys = chunks.select(
        "length", "doc_id", "start", F.xxhash64("ids").alias("content"), "piece"
    )
    ranked = weight_before(
        sort_keys, sort_keys.columns, F.lit(1), largest_group=int(plan.demands.sum())
    )
    rank_in_range = F.col("before") - F.col("first_rank")
    # Safe to broadcast: a plan has at most a few rank ranges for each length up to the capacity.
    matched = ranked.join(
        F.broadcast(_build_rank_ranges(chunks.sparkSession, plan)), "length"
    ).filter(rank_in_range.between(0, F.col("n_ranks") - 1))
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", rank_in_range, F.col("per_sequence")
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("before"))
    )
    return matched.withColumn("sequence_id", sequence_id).select(
        "piece", "sequence_id", (end_offset - F.col("length")).alias("offset")
    )


def _build_rank_ranges(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Map each chunk length to the rank ranges that the patterns consume from its size class."""
    n_ranks = plan.patterns.T * plan.repeats
    size_classes, patterns = np.nonzero(n_ranks)
    columns = (
        np.append(0, plan.sizes)[size_classes] + 1,
        plan.sizes[size_classes],
        counts_to_offsets(n_ranks[size_classes, patterns])[:-1],
        n_ranks[size_classes, patterns],
        counts_to_offsets(plan.repeats)[patterns],
        plan.patterns[patterns, size_classes],
    )
    names = (
        "shortest",
        "longest",
        "first_rank",
        "n_ranks",
        "first_sequence",
        "per_sequence",
    )
    schema = ", ".join(f"{name} bigint" for name in names)
    rank_ranges = create_small_df(spark, np.column_stack(columns).tolist(), schema)
    return rank_ranges.withColumn(
        "length", F.explode(F.sequence("shortest", "longest"))
    )
