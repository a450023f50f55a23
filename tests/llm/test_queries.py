"""Tests for every corpus query and the pipeline on sample data, edge cases and empty tables."""

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from pyarrow import parquet
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from pumpledger.llm import queries, specifications
from pumpledger.session import materialize
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_colliding_columns
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import make_arrow_table, values

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
ONE_ROW_PER_DOC_QUERIES = [
    queries.cross_entropy_scores,
    queries.near_duplicates,
    queries.stored_tokens,
    queries.sentence_piece_digests,
    queries.boilerplate_free_texts,
    queries.benchmark_contamination,
    queries.archived_pages,
    queries.document_fingerprints,
    queries.quality_scores,
]


def write_corpus(data_dir, texts: list) -> str:
    rows_by_table = {
        "documents": list(enumerate(texts)),
        "labels": [(doc_id, None) for doc_id in range(len(texts))],
        "benchmark": [(1, prose(9, 30))] if texts else [],
        "pages": [(page_id, None, text) for page_id, text in enumerate(texts)],
    }
    for name, schema in TABLES.items():
        parquet.write_table(
            make_arrow_table(StructType.fromDDL(schema), rows_by_table[name]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd corpus"),
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:6], prose(9, 30)],
    )


@pytest.fixture(params=["sample_data", "odd_corpus"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def read_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    table = parquet.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(
            zip(table.column(0).to_pylist(), table["text"].fill_null("").to_pylist())
        )
    )


def read_labels(data_dir: str) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in parquet.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["near_duplicates", "boilerplate_free_texts", "archived_pages"]
)
def test_query_matches_sql_specification(spark, data, name):
    tables = {table: parquet.read_table(f"{data}/{table}.parquet") for table in TABLES}
    assert_same_rows(
        getattr(queries, name)(spark, data),
        run_sql(getattr(specifications, name.upper()), tables),
    )


def test_stored_tokens_match_reference_tokenizer_in_doc_id_order(spark, data):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.BYTE_PAIR_MODEL))
    texts = read_texts(data)
    ids_per_doc = [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
    ]
    checksums = (zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids_per_doc)
    expected = zip(
        texts,
        accumulate(map(len, ids_per_doc), initial=0),
        map(len, ids_per_doc),
        checksums,
    )
    assert values(queries.stored_tokens(spark, data)) == list(expected)


def test_piece_digests_match_sentencepiece(spark, data):
    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )
    texts = read_texts(data)
    expected = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(tokenizer.decode(ids) if ids else ""),
        )
        for doc_id, ids in zip(texts, tokenizer.encode(list(texts.values())))
    ]
    assert values(queries.sentence_piece_digests(spark, data)) == expected


def test_contamination_reports_benchmark_items_in_each_document(spark, data):
    items = {
        item_id: text.upper() for item_id, text in read_texts(data, "benchmark").items()
    }
    expected = {
        doc_id: [i for i in items if items[i] in text.upper()]
        for doc_id, text in read_texts(data).items()
    }
    assert any(expected.values())
    assert (
        dict(
            queries.benchmark_contamination(spark, data)
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected
    )


def test_fingerprints_match_if_and_only_if_texts_match(spark, data):
    texts = read_texts(data)
    fingerprints = dict(queries.document_fingerprints(spark, data).collect())
    pairs = {(texts[doc_id], fingerprints[doc_id]) for doc_id in texts}
    assert len(pairs) == len(set(texts.values())) == len(set(fingerprints.values()))


def test_quality_predictions_are_accurate_on_held_out_documents(spark, sample_data):
    labels = read_labels(sample_data)
    rows = queries.quality_scores(spark, sample_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_data, tmp_path):
    labels_df = queries.read_table(spark, sample_data, "labels")
    flipped_df = labels_df.withColumn(
        "quality", labels_df["quality"].bitwiseXOR(queries.is_held_out().cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.read_table(spark, sample_data, "documents")
    assert np.array_equal(
        *(
            queries.train_ranker(docs, data_dir).weights
            for data_dir in (sample_data, str(tmp_path))
        )
    )


def test_high_quality_documents_have_lower_cross_entropy_difference(spark, sample_data):
    scores = dict(
        queries.cross_entropy_scores(spark, sample_data)
        .select("doc_id", "score")
        .collect()
    )
    labels = read_labels(sample_data)
    low_quality_scores, high_quality_scores = (
        [scores[doc_id] for doc_id, label in labels.items() if label == quality]
        for quality in (0, 1)
    )
    assert np.less.outer(high_quality_scores, low_quality_scores).mean() > 0.85


@pytest.mark.parametrize("query", [*ONE_ROW_PER_DOC_QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "query", [queries.boilerplate_free_texts, queries.benchmark_contamination]
)
def test_native_query_plans_have_no_python_udfs_or_nested_loop_joins(
    spark, odd_corpus, capsys, query
):
    query(spark, odd_corpus).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_each_pipeline_stage_produces_expected_output(spark, sample_data):
    docs = source_df = queries.read_table(spark, sample_data, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_data))
        assert docs.dtypes == source_df.dtypes
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    filtered, cleaned, deduplicated, decontaminated = stage_outputs

    assert (
        np.mean(
            [
                (doc_id in filtered) == label
                for doc_id, label in read_labels(sample_data).items()
            ]
        )
        > 0.97
    )
    assert (
        len(cleaned) > 0.99 * len(filtered)
        and 0.9 < sum(map(len, cleaned.values())) / sum(map(len, filtered.values())) < 1
    )
    assert (
        0.95 * len(set(cleaned.values()))
        < len(set(deduplicated.values()))
        == len(deduplicated)
    )
    items = read_texts(sample_data, "benchmark").values()
    assert decontaminated == {
        doc_id: text
        for doc_id, text in deduplicated.items()
        if not any(item in text for item in items)
    }
    encoded_df = corpus_pipeline.encode_pieces(spark, docs, sample_data)
    assert values(encoded_df, "doc_id", "lossless") == [
        (doc_id, True) for doc_id in sorted(decontaminated)
    ]


def test_pipeline_handles_edge_case_rows_and_column_name_collisions(spark, odd_corpus):
    source_df = with_colliding_columns(
        queries.read_table(spark, odd_corpus, "documents")
    )
    docs = source_df.union(source_df.where("doc_id = 4"))
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == source_df.columns
        docs = materialize(stage(spark, docs, odd_corpus))
    assert values(docs, "doc_id") == [
        (doc_id,) for doc_id in range(len(EDGE_CASE_TEXTS) + 4)
    ]
