"""Tests for large-cluster conditions: tasks that fail after writing output, and join inputs too large to broadcast."""

from datetime import UTC, datetime

import pytest
from pyspark import TaskContext

from pumpledger.llm import skew
from pumpledger.llm.boilerplate import remove_boilerplate
from pumpledger.llm.near_duplicates import drop_near_duplicates
from pumpledger.llm.queries import BYTE_PAIR_MODEL, tokenizer_file
from pumpledger.llm.token_files import read_token_files, write_token_files
from pumpledger.llm.warc import scan_warc, write_warc
from pumpledger.session import setting
from tests.llm.support import collect_by_doc_id, make_documents_df, prose
from tests.support.rows import values


@pytest.fixture
def dying_tasks(spark, monkeypatch):
    """Make every mapInArrow task fail at the end of its first attempt."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("task lost")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)


def test_task_retries_do_not_duplicate_documents_in_token_files(
    spark, tmp_path, dying_tasks
):
    write_token_files(
        make_documents_df(spark, ["one two"] * 9),
        str(tmp_path),
        tokenizer_file(BYTE_PAIR_MODEL),
        2,
    )
    assert collect_by_doc_id(read_token_files(spark, str(tmp_path)), "start") == list(
        range(0, 27, 3)
    )


def test_task_retries_do_not_duplicate_pages_in_warc_files(
    spark, tmp_path, dying_tasks
):
    write_warc(
        make_documents_df(spark, map(prose, range(9))).toDF("page_id", "html", "url"),
        str(tmp_path),
        datetime.now(UTC),
    )
    assert values(scan_warc(spark, str(tmp_path)), "page_id") == [
        (page_id,) for page_id in range(9)
    ]


def test_results_unchanged_when_broadcast_joins_are_disabled(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    docs = make_documents_df(
        spark,
        [
            f"{prose(1)}\nfooter",
            f"footer\n{prose(1)} more",
            f"{prose(1)} too",
            prose(2),
        ],
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert collect_by_doc_id(
            drop_near_duplicates(remove_boilerplate(docs, min_sites=2)), "text"
        ) == [prose(1), prose(2)]
