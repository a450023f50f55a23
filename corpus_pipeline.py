"""Corpus pipeline: quality filtering, boilerplate removal, near-deduplication, decontamination and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` also contains ``labels`` and ``benchmark``.
All stages except the last preserve the input columns. Stages that run Python code also limit the session's Arrow
batch size, unless a limit is already configured.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from pumpledger.llm.boilerplate import strip_boilerplate
from pumpledger.llm.contamination import benchmark_matches, drop_contaminated
from pumpledger.llm.near_duplicates import drop_near_duplicates
from pumpledger.llm.quality import drop_low_quality_documents
from pumpledger.llm.queries import PIECE_MODEL, read_table, tokenizer_file, train_ranker
from pumpledger.llm.sentence_pieces import with_pieces
from pumpledger.llm.texts import limit_arrow_batches
from pumpledger.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker trained on ``labels``. Null text is treated as empty."""
    limit_arrow_batches(spark)
    return drop_low_quality_documents(docs, train_ranker(docs, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, and drop boilerplate-only documents. Null text stays null.

    Exact duplicates of a document are counted once, so that the next stage can keep one copy intact.
    """
    return strip_boilerplate(docs, mirrors_count_once=True).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the first of each group.

    Documents with no words are always kept.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts never match."""
    return drop_contaminated(
        docs, benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether the round trip is lossless. Null text has no ids."""
    limit_arrow_batches(spark)
    encoded = with_pieces(docs.select("doc_id", "text"), tokenizer_file(PIECE_MODEL))
    lossless = col("decoded") == coalesce("text", lit(""))
    return encoded.select("doc_id", "ids", "n_tokens", lossless.alias("lossless"))


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
