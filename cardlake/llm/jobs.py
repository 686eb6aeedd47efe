"""Corpus jobs. Each applies one operator with production settings to a full table in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
)

from cardlake.llm import recipe
from cardlake.llm.embedding_dedup import find_embedding_components
from cardlake.llm.html_extraction import with_main_text
from cardlake.llm.kneser_ney import train_model
from cardlake.llm.language_id import fit_languages, with_language
from cardlake.llm.line_dedup import remove_common_blocks
from cardlake.llm.ngrams import Corpus
from cardlake.llm.quality_classifier import classify_quality, select_trusted_documents
from cardlake.llm.quality_rules import apply_quality_rules, build_rule_metrics
from cardlake.llm.recipe import read_corpus
from cardlake.llm.simhash_dedup import simhash_components
from cardlake.llm.substring_dedup import remove_repeated_text


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = with_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third from training so that accuracy can be measured."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_corpus(spark, data_dir, "documents")
    predictions = with_language(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    max_tokens: int = recipe.SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's position and token id checksum."""
    packed = recipe.pack_corpus(
        read_corpus(spark, data_dir, "documents"), tokenizer_path, max_tokens
    )
    return packed.drop("ids")


def duplicate_embeddings(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.98
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity, and flag one per cluster to keep."""
    return find_embedding_components(
        read_corpus(spark, data_dir, "embeddings"), min_cosine
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, max_distance: int = 3
) -> DataFrame:
    """Compute every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash_components(
        read_corpus(spark, data_dir, "documents"), max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    docs = remove_common_blocks(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs.withColumn("n_removed_lines", array_size("removed_lines"))


def substring_deduplicated(
    spark: SparkSession, data_dir: str, passage_words: int = 50
) -> DataFrame:
    """Deduplicate paragraphs and long passages, keeping the first occurrence."""
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "text", length("text").alias("n_chars")
    )
    return remove_repeated_text(docs, passage_words).select(
        "doc_id",
        "text",
        array_size("removed_paragraphs").alias("n_removed_paragraphs"),
        array_size("removed_passages").alias("n_removed_passages"),
        coalesce(col("n_chars") - length("text"), lit(0)).alias("n_removed_chars"),
    )


def quality_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify document quality by perplexity under a model trained on documents labelled as good."""
    docs = read_corpus(spark, data_dir, "documents")
    return classify_quality(
        docs,
        train_model(
            select_trusted_documents(docs, read_corpus(spark, data_dir, "labels"))
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject documents that are too short, too repetitive, or outside the perplexity range for their language."""
    corpus = Corpus(read_corpus(spark, data_dir, "documents"), build_rule_metrics())
    return apply_quality_rules(corpus, train_model(corpus))


def source_mixture(
    spark: SparkSession, data_dir: str, fraction: float = recipe.MIXTURE_FRACTION
) -> DataFrame:
    """Flag the documents selected for a sample that rebalances sources, languages and topics."""
    mixture = recipe.mix_corpus(read_corpus(spark, data_dir, "documents"), fraction)
    return mixture.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )
