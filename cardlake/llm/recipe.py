"""Production settings shared by the standalone jobs and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cardlake.llm.mixing import (
    MarginalTarget,
    assign_keyword_topic,
    with_mixture,
    word_count,
)
from cardlake.llm.packing import pack_documents

MIXTURE_FRACTION = 0.5
MIXTURE_TARGETS = (
    MarginalTarget("topic", exponent=0.7),
    MarginalTarget("lang", exponent=0.7),
    MarginalTarget("source", exponent=0.5),
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def mix_corpus(docs: DataFrame, fraction: float = MIXTURE_FRACTION) -> DataFrame:
    """Apply ``with_mixture`` with the production targets, word counts as ``n_tokens`` and a keyword-based ``topic``."""
    enriched_df = docs.withColumns(
        {
            "n_tokens": word_count(col("text")),
            "topic": assign_keyword_topic(col("text")),
        }
    )
    return with_mixture(enriched_df, MIXTURE_TARGETS, fraction=fraction)


def pack_corpus(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack documents into token sequences, with a checksum per piece. The default tokenizer is in ``$TOKENIZER_DIR``."""
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    packed_df = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT, max_tokens)
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )
