"""Convert raw documents to token ids: filter, deduplicate, mix and tokenize a training corpus.

Each stage consumes the full output of the previous one. Results are written to Parquet and read back,
so completed stages are never recomputed and losing an executor only reruns part of a single stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.jaccard_join import JaccardJoin
from wardlight.llm.mixing import BALANCED_MIXTURE, with_mixing_columns
from wardlight.llm.quality_rules import filter_documents
from wardlight.llm.sentencepiece_coding import SentencePieceTokenizer
from wardlight.llm.suffix_dedup import remove_repeated_bytes
from wardlight.llm.tables import DOCUMENTS
from wardlight.llm.texts import WORD_PATTERN
from wardlight.sources.scratch import resolve_output_folder
from wardlight.sources.tables import write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules for their language and source."""
    return filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes that occur in an earlier document, and drop documents with no words left."""
    deduped_df = remove_repeated_bytes(docs, min_length=50).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENTS.columns
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics."""
    return BALANCED_MIXTURE.sample(with_mixing_columns(docs)).select(DOCUMENTS.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its best SentencePiece encoding and three alternatives, and check that it decodes."""
    return (
        SentencePieceTokenizer()
        .encode(docs, n_best=4)
        .drop("text")
        .withColumn("n_tokens", F.size("ids"))
    )


PIPELINE_STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_text),
    ("source_mixing", mix_sources),
    ("sentencepiece_nbest", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, writing each result to ``output`` under its stage name."""
    output_dir = resolve_output_folder(spark, output)
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
