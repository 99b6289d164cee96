"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage and the input table directory.
All stages except the last preserve the input schema.

Run ``corpus_pipeline.py DATA_DIR OUTPUT_DIR`` to write the ``pieces`` and ``sequences`` tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import jaccard, mixing, packing, substrings
from halfstar.llm.common.steps import materialize_and_clean_up
from halfstar.llm.common.tables import read_corpus_table
from halfstar.llm.quality import QualityModel
from halfstar.llm.queries import MIX_CONFIG, training_labels
from halfstar.session import start_session
from halfstar.sources.scratch import release
from halfstar.sources.store import Store

ID_BYTES = 2


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    return QualityModel.fit(docs, training_labels(spark, sf_dir)).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence."""
    deduped_df = substrings.strip_repeats_from_text(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mixing.mix_documents(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents to 16-bit ids and assign each piece a position in a sequence."""
    return packing.pack_documents(docs, id_bytes=ID_BYTES)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize_and_clean_up(spark, lambda: stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir")
    args, spark = parser.parse_args(), start_session()
    pieces = run(spark, args.data_dir)
    sequences = packing.assemble_sequences(pieces, id_bytes=ID_BYTES)
    Store(spark, args.output_dir).publish(pieces=pieces, sequences=sequences)


if __name__ == "__main__":
    main()
