"""Tests for the Bradley-Terry ranker and its score threshold. The low-quality texts are synthetic."""

import numpy as np
import pytest

from pumpledger.llm.quality import (
    drop_low_quality_documents,
    fit_to_labels,
    fit_to_preferences,
    quantile_threshold,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
    with_colliding_columns,
    random_words,
)
from tests.support.rows import make_df, values

LABELS_SCHEMA = "doc_id long, quality int"


def make_uppercase_text(seed: int, fraction: float) -> str:
    return " ".join(
        f"{word.upper()}!!" if i < 200 * fraction else word
        for i, word in enumerate(random_words(seed, 200))
    )


def collect_scores(docs, ranker) -> list[float]:
    return collect_by_doc_id(docs.withColumn("score", ranker.score()), "score")


def test_ranker_fitted_to_preferences_orders_unseen_documents(spark):
    docs = make_documents_df(
        spark, [make_uppercase_text(seed, seed / 30) for seed in range(30)]
    )
    pairs = [
        (winner_id, loser_id)
        for winner_id in range(30)
        for loser_id in range(winner_id + 1, 30, 3)
    ]
    ranker = fit_to_preferences(
        docs,
        make_df(spark, "winner_id long, loser_id long", [*pairs, (None, 1), (99, 1)]),
    )
    scores = collect_scores(
        make_documents_df(
            spark, [make_uppercase_text(50 + step, step / 5) for step in range(1, 5)]
        ),
        ranker,
    )
    assert scores == sorted(set(scores), reverse=True)


def test_ranker_fitted_to_labels_keeps_unseen_clean_documents(spark):
    texts = [
        prose(seed, 200) if seed % 4 else make_uppercase_text(seed, 1)
        for seed in range(120)
    ]
    docs = with_colliding_columns(make_documents_df(spark, texts))
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)]
    ranker = fit_to_labels(
        docs,
        make_df(
            spark,
            LABELS_SCHEMA,
            [*labels, *labels[:9], (80, None), (None, 1), (81, 0), (81, 1)],
        ),
    )
    filtered_df = drop_low_quality_documents(docs, ranker, reject_share=0.25)
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs.columns,
        [(doc_id,) for doc_id in range(120) if doc_id % 4],
    )

    edge_case_scores = collect_scores(make_documents_df(spark, EDGE_CASE_TEXTS), ranker)
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 <= score <= 1 for score in edge_case_scores
    )
    assert edge_case_scores == collect_scores(
        make_documents_df(spark, EDGE_CASE_TEXTS).repartition(5), ranker
    )


@pytest.mark.parametrize(
    ("marks", "score"),
    [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4), ([(0, 0), (7, 1)], 1 / 3)],
)
def test_missing_label_class_gives_constant_scores_and_drops_nothing(
    spark, marks, score
):
    docs = make_documents_df(spark, [prose(1), None])
    ranker = fit_to_labels(docs, make_df(spark, LABELS_SCHEMA, marks))
    assert np.allclose(collect_scores(docs, ranker), score, atol=1e-3)
    assert drop_low_quality_documents(docs, ranker).count() == 2


@pytest.mark.parametrize(
    ("share", "kept"), [(0, 10), (0.2, 8), (0.5, 8), (0.6, 4), (1, 0)]
)
def test_quantile_threshold_caps_rejected_share_without_splitting_ties(
    spark, share, kept
):
    scores = [0.0, 0.1, *[0.5] * 4, 0.7, 0.8, 0.9, 1.0]
    threshold = quantile_threshold(
        make_df(spark, "score double", [(score,) for score in (*scores, None)]), share
    )
    assert sum(score >= threshold for score in scores) == kept
