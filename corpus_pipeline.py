"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is materialized
to shared storage and read back, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, when

from cardlake.llm import recipe
from cardlake.llm.language_id import fit_languages, filter_by_language_score
from cardlake.llm.line_dedup import remove_common_blocks
from cardlake.llm.simhash_dedup import drop_near_duplicates
from cardlake.sources.scratch import delete_materialized, materialize, temporary_steps

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language, dropping texts that are null, have no letters or score too low."""
    return filter_by_language_score(docs.select(COLUMNS), fit_languages(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and drop documents that become blank as a result."""
    deduped_df = remove_common_blocks(docs.select(COLUMNS))
    is_unchanged = array_size("removed_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one copy of the earliest document in each cluster."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions."""
    return recipe.mix_corpus(docs.select(COLUMNS)).filter("sampled").select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a packed sequence."""
    return recipe.pack_corpus(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Columns other than ``COLUMNS`` are ignored."""
    docs = recipe.read_corpus(spark, sf_dir, "documents")
    previous_outputs: list[DataFrame] = []
    for _, stage in STAGES:
        with temporary_steps(spark):
            docs = materialize(stage(spark, docs, sf_dir), lasting=True)
        delete_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
