"""Queries that apply each operator to a full table under ``data_dir``. Each takes ``(spark, data_dir)``.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``quality``),
``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``). Tokenizer files are loaded
from ``TOKENIZER_DIR``. Output files are written to the session's shared temp directory.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, crc32, lit, sha2, to_json

from pumpledger.llm.boilerplate import remove_boilerplate
from pumpledger.llm.contamination import benchmark_matches, contamination_report
from pumpledger.llm.cross_entropy import cross_entropy_difference
from pumpledger.llm.fingerprints import fingerprints
from pumpledger.llm.near_duplicates import near_duplicate_groups
from pumpledger.llm.quality import QualityRanker, fit_to_labels, quantile_threshold
from pumpledger.llm.sentence_pieces import with_pieces
from pumpledger.llm.token_files import read_token_files, write_token_files
from pumpledger.llm.warc import read_warc, write_warc
from pumpledger.session import materialize, new_shared_temp_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
LIKELY_GOOD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_ranker(docs_df: DataFrame, data_dir: str) -> QualityRanker:
    """Train the quality ranker on the labels outside the holdout set."""
    return fit_to_labels(
        docs_df,
        read_table(docs_df.sparkSession, data_dir, "labels").where(~is_held_out()),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how much closer each document is to the high-quality documents than to the overall corpus."""
    positive_labels_df = read_table(spark, data_dir, "labels").where("quality = 1")
    return cross_entropy_difference(
        read_table(spark, data_dir, "documents"), positive_labels_df
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as range-coded token files, then read back their metadata."""
    output_dir = new_shared_temp_path(spark, "tokens")
    docs_df = read_table(spark, data_dir, "documents")
    write_token_files(
        docs_df, output_dir, tokenizer_file(BYTE_PAIR_MODEL), END_OF_DOCUMENT
    )
    return read_token_files(spark, output_dir, with_ids=False)


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_pieces(docs_df, tokenizer_file(PIECE_MODEL)).select(
        "doc_id",
        "n_tokens",
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned_df = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "text", "n_lines", "n_removed")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, either verbatim or with substituted values."""
    docs_df = read_table(spark, data_dir, "documents")
    return contamination_report(
        docs_df, benchmark_matches(docs_df, read_table(spark, data_dir, "benchmark"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, then read back each record's metadata with the fault-tolerant reader."""
    output_dir = new_shared_temp_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), output_dir, datetime.now(UTC))
    records_df = read_warc(
        spark, output_dir, f"{output_dir}/_quarantine/gaps", with_content=False
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint for comparison with ``fingerprints.estimate_similarity``."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", fingerprints("text")[0].alias("fingerprint")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label, and whether it meets the quantile threshold."""
    docs_df = read_table(spark, data_dir, "documents")
    score = train_ranker(docs_df, data_dir).score()
    scored_df = materialize(
        docs_df.select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
    )
    return scored_df.withColumns(
        {
            "predicted": (col("score") >= LIKELY_GOOD).cast("int"),
            "kept": col("score") >= quantile_threshold(scored_df),
        }
    )
