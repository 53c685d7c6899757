"""Tests for the held-out accuracy of the quality classifier."""

import random

import numpy as np
import pytest

from hearthscore.llm import quality_classifier
from hearthscore.llm.quality_classifier import (
    TrainingConfig,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_words,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def test_detects_low_quality_text_with_unseen_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "PIECE_BYTES", 40_000)
    rng = random.Random(0)
    # Corrupt every fourth text by appending symbols to each word or repeating it.
    templates = ["{0}$$$", "{0}", "{0}", "{0}", "{0} " * 8, "{0}", "{0}", "{0}"] * 50
    texts = [
        " ".join(
            map(template.format, make_random_words(rng, rng.randint(5, 200), 10**9))
        )
        for template in templates
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (1, texts[1]), (None, "a")]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    label_rows = [
        (doc_id, int(doc_id % 4 > 0)) for doc_id in (*range(200), 1, 401, 406)
    ]
    labels_df = spark.createDataFrame(
        [*label_rows, (400, 1), (None, 0), (202, None), (203, 7)], LABEL_SCHEMA
    )
    model = train_quality_model(docs, labels_df, TrainingConfig(max_examples=180))
    scores = dict(score_quality(docs, model).select("doc_id", "score").collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert all((scores[doc_id] > 0.5) == (doc_id % 4 > 0) for doc_id in range(200, 400))
    assert scores[400] == scores[401] == scores[402]

    retrained_model = train_quality_model(
        docs.repartition(5), labels_df, TrainingConfig(max_examples=180)
    )
    assert np.array_equal(model.parameters, retrained_model.parameters)


@pytest.mark.parametrize("known, prior", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, known, prior):
    docs = make_documents_df(spark, enumerate(["a b", "c", None]))
    model = train_quality_model(docs, spark.createDataFrame(known, LABEL_SCHEMA))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [prior] * 3
    )
    assert score_quality(docs.limit(0), model).isEmpty()
