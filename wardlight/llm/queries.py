"""Queries that run each corpus operator on its full table in a data directory, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.chat_formatting import render_perspectives, with_token_masks
from wardlight.llm.embedding_dedup import SubspaceJoin
from wardlight.llm.html_extraction import extract_main_text
from wardlight.llm.jaccard_join import JaccardJoin
from wardlight.llm.mixing import BALANCED_MIXTURE, with_mixing_columns
from wardlight.llm.quality_classifier import fit_classifier, score_documents
from wardlight.llm.quality_rules import evaluate_quality
from wardlight.llm.sentencepiece_coding import SentencePieceTokenizer
from wardlight.llm.substring_dedup import remove_repeated_passages
from wardlight.llm.suffix_dedup import remove_repeated_bytes
from wardlight.llm.tables import CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS, PAGES


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = extract_main_text(PAGES.read(spark, data_dir))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches, connected component and keep flag at a cosine similarity threshold of 0.9."""
    return SubspaceJoin(threshold=0.9).components(EMBEDDINGS.read(spark, data_dir))


def sentencepiece_nbest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four segmentations and whether the best decodes to the original text."""
    encoded_df = SentencePieceTokenizer().encode(
        DOCUMENTS.read(spark, data_dir), n_best=4
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").alias("n_tokens"),
        "ids",
        "score",
        "alternatives",
        "round_trip",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 35-word passages and return each document's removed spans and a hash of the remaining text."""
    return remove_repeated_passages(_texts(spark, data_dir), window=35).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
        "removed",
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, using three-word shingles and a Jaccard threshold of 0.9."""
    return JaccardJoin(shingle_words=3, threshold=0.9).components(
        _texts(spark, data_dir)
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once with each participant as the assistant, and add token masks."""
    return with_token_masks(
        render_perspectives(CONVERSATIONS.read(spark, data_dir))
    ).drop("messages")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents totalling half of the tokens, balanced across sources, languages and topics."""
    return BALANCED_MIXTURE.sample(with_mixing_columns(DOCUMENTS.read(spark, data_dir)))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return the removed spans and a hash of the rest."""
    return remove_repeated_bytes(_texts(spark, data_dir), min_length=50).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a third of the labels held out, then score every document."""
    documents = _texts(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_classifier(documents, LABELS.read(spark, data_dir).filter(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality results, using the thresholds for its language and source."""
    return evaluate_quality(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept outliers".split()
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.read(spark, data_dir).select("doc_id", "text")


def _total_span_length(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
