"""Token counting with an Arrow UDF that encodes texts in batches and returns only lengths.

No shuffle is needed, and token ids stay within each task. Batches are sized by bytes, regardless of
text length; see ``kernels.encoder`` for where long texts may be split.
"""

import os
from collections.abc import Callable

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common.tasks import make_arrow_udf
from halfstar.llm.kernels.encoder import BATCH_BYTES, Encoder, load_encoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def count_tokens(
    documents: DataFrame, tokenizer_path: str | None = None, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and an ``over_limit`` flag for each row.

    A null text is treated as empty and has no tokens. Texts are never truncated. Each row is
    counted independently, including duplicates and rows with a null ``doc_id``. Empty input gives
    an empty result. Other columns are ignored.
    """
    counts = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(documents.sparkSession, "text", tokenizer_path).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_count(
    spark: SparkSession, text: Column | str, tokenizer_path: str | None = None
) -> Column:
    """Return the token count of a text column, without BOS/EOS tokens, truncation or padding."""
    get_encoder = distribute_tokenizer(spark, tokenizer_path)
    count_udf = make_arrow_udf(
        spark, lambda texts: get_encoder().lengths(texts), "bigint", BATCH_BYTES
    )
    return count_udf(text)


def distribute_tokenizer(
    spark: SparkSession, path: str | None
) -> Callable[[], Encoder]:
    """Distribute a tokenizer file to the executors and return a function that loads it in a task.

    Accepts a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file. Defaults to
    ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if not path.endswith((".json", ".model")):
        raise ValueError(f"A tokenizer is a .json or a .model file, not {path}")
    spark.sparkContext.addFile(path)
    filename = os.path.basename(path)
    return lambda: load_encoder(SparkFiles.get(filename))
