"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.3 times its size contributes two guaranteed copies of every document. For
the remaining 0.3, each document's inclusion probability is proportional to a size measure.
Documents are ranked by their random odds divided by their inclusion odds, and those ranked first
get one extra copy.

The sample size is fixed in words: the sample ends at the document that brings it closest to the
target, so a source misses its target by at most half a document.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.common.rows import PassthroughColumns
from halfstar.llm.common.steps import (
    store,
    materialize_and_clean_up,
    materialize_lookup,
    materialize_with_row_id,
)
from halfstar.llm.common.tasks import make_arrow_udf
from halfstar.llm.kernels.words import WordBatch
from halfstar.operators.joins import Lookup, attach
from halfstar.operators.ordering import weight_before

# Maps a source's name and zero-based index (in code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]

# Measures are quantized to this many steps per doubling to keep their cardinality per source low.
_STEPS_PER_DOUBLING = 16


def cyclic_weights(*weights: float) -> WeightFunction:
    """Assign ``weights`` to the sources in round-robin order."""
    return lambda _, position: F.lit([float(weight) for weight in weights])[
        position % len(weights)
    ]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Look up weights by source name, falling back to ``default`` for unknown or null sources."""

    def get_weight(source: Column, _: Column) -> Column:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit([float(w) for w in weights.values()])
        )
        return F.coalesce(F.try_element_at(weight_map, source), F.lit(default))

    return get_weight


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    A budget of ``volume`` times the total word count is split across sources by ``weights``. Each
    target is capped at ``max_copies`` times its source's size, and the excess is redistributed to
    the other sources. ``measure`` maps a document's size to a positive sampling weight; the default
    slightly favours longer documents.
    """

    weights: WeightFunction
    volume: float = 1.0
    max_copies: int = 3
    measure: Callable[[Column], Column] = F.sqrt
    seed: int = 1


def allocate_copies(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the number of copies of each input row to include in the mix.

    The output columns are ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (the
    source's target word count), ``taken`` (size times copies), ``copies`` and ``source``.

    A null source is treated like any other. A document with null text or no words has size 0 and is
    never sampled. Duplicate rows are counted and allocated separately; because they tie in rank,
    the cutoff may fall between them. The random draw depends only on the seed, ``doc_id`` (which
    may be null) and text, so reruns are deterministic. Empty input gives an empty result, and other
    columns are ignored.
    """
    sized_df = _with_size_and_random_draw(
        documents.select("doc_id", "source", "text"), config
    ).drop("text")
    words_taken = (F.col("size") * F.col("copies")).alias("taken")
    return _with_copy_counts(sized_df, config).select(
        "doc_id", "size", "source_size", "target", words_taken, "copies", "source"
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each document as often as ``allocate_copies`` specifies, preserving all columns."""
    passthrough = PassthroughColumns(documents, "doc_id", "source", "text")
    allocated_df = _with_copy_counts(
        _with_size_and_random_draw(passthrough.rows, config), config
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return passthrough.restore(allocated_df.withColumn("copy", exploded_copies))


def _with_size_and_random_draw(documents: DataFrame, config: MixConfig) -> DataFrame:
    word_count_udf = make_arrow_udf(
        documents.sparkSession, lambda texts: WordBatch(texts).counts, "bigint"
    )
    step = F.round(F.log2(config.measure(F.col("size"))) * _STEPS_PER_DOUBLING)
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 12
    )
    return documents.withColumn("size", word_count_udf("text")).withColumns(
        {
            # Wrap the source in a struct to make the join key null-safe.
            "stratum": F.struct("source"),
            "measure": F.pow(2.0, step / _STEPS_PER_DOUBLING),
            "draw": (random_bits + 0.5) / 2**52,
        }
    )


def _with_copy_counts(sized_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``copies``, joining back only one cutoff per source to avoid shuffling the texts."""
    df = materialize_with_row_id(sized_df, "row")
    sources_df = materialize_and_clean_up(
        df.sparkSession, lambda: _with_cutoffs(df, _build_sampling_plan(df, config))
    )
    is_sampled = F.coalesce(_pareto_rank() <= F.col("cutoff"), F.lit(False))
    copies = F.when(
        F.col("size") > 0, F.col("certain") + is_sampled.cast("bigint")
    ).otherwise(0)
    return attach(df, Lookup.of_stored(sources_df, "stratum")).withColumn(
        "copies", copies
    )


def _pareto_rank() -> Column:
    inclusion_prob = F.least(F.col("scale") * F.col("measure"), F.lit(1.0))
    draw = F.col("draw")
    odds_ratio = F.try_divide(draw * (1 - inclusion_prob), (1 - draw) * inclusion_prob)
    return F.struct(odds_ratio.alias("odds_ratio"), "row")


def _build_sampling_plan(df: DataFrame, config: MixConfig) -> Lookup:
    """Compute each source's target, guaranteed copies and sampling scale for the remainder."""
    by_measure_df = store(
        df.groupBy("stratum", "measure").agg(F.sum("size").alias("words"))
    )
    sizes_df = by_measure_df.groupBy("stratum").agg(F.sum("words").alias("source_size"))
    base_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources_df = _with_targets(sizes_df, config).withColumns(
        {
            "certain": base_copies,
            "rest": F.col("target") - base_copies * F.col("source_size"),
        }
    )
    # Inclusion probabilities are min(1, scale * measure). Each candidate set of measures capped at
    # 1 gives a scale at which the expected word count equals the remainder; the largest is correct.
    desc_window = Window.partitionBy("stratum").orderBy(F.desc("measure"))
    asc_window = Window.partitionBy("stratum").orderBy("measure")
    candidates_df = by_measure_df.select(
        "stratum",
        (F.sum("words").over(desc_window) - F.col("words")).alias("sure_words"),
        F.sum(F.col("words") * F.col("measure")).over(asc_window).alias("open_mass"),
    )
    scale = F.max(F.try_divide(F.col("rest") - F.col("sure_words"), "open_mass")).alias(
        "scale"
    )
    plan_df = (
        sources_df.join(candidates_df, "stratum")
        .groupBy(*sources_df.columns)
        .agg(scale)
    )
    return materialize_lookup(plan_df, "stratum")


def _with_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute targets by water-filling, redistributing capped sources' excess to the others."""
    n_sources, n_words = sizes_df.agg(F.count("*"), F.sum("source_size")).first()
    source_name = F.col("stratum.source")
    indexed_df = weight_before(
        sizes_df, [source_name.asc_nulls_last()], F.lit(1), largest_group=n_sources
    )
    weighted_df = store(
        indexed_df.withColumn("weight", config.weights(source_name, F.col("before")))
    )
    cap = F.col("source_size") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * F.col("weight")
        capped_words, uncapped_weight = weighted_df.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            # Sum as decimal so that the result does not depend on row order.
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(36, 18)"))),
        ).first()
        if not uncapped_weight:
            break
        next_words_per_weight = (config.volume * n_words - capped_words) / float(
            uncapped_weight
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(cap.cast("double"), words_per_weight * F.col("weight"))
    return weighted_df.select("stratum", "source_size", target.alias("target"))


def _with_cutoffs(df: DataFrame, plan: Lookup) -> DataFrame:
    """Add each source's ``cutoff``: the Pareto rank of the last document in its sample."""
    candidates_df = (
        attach(df.select("stratum", "size", "measure", "draw", "row"), plan)
        .filter((F.col("size") > 0) & (F.col("rest") > 0))
        .select("stratum", "size", "rest", _pareto_rank().alias("rank"))
    )
    ranked_df = weight_before(candidates_df, ["rank"], F.col("size"), keys=["stratum"])
    sample_df = ranked_df.filter(F.col("before") + F.col("size") / 2 <= F.col("rest"))
    cutoffs_df = sample_df.groupBy("stratum").agg(F.max("rank").alias("cutoff"))
    return plan.rows.join(cutoffs_df, "stratum", "left")
