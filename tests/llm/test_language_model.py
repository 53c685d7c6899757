"""Tests for the Pitman-Yor model: exact counts, sampler distribution and held-out likelihood."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthscore.llm.language_model import PitmanYorConfig, score_documents
from hearthscore.llm.seating import sample_table_counts, log_stirling
from hearthscore.llm.shards import Shards
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_words,
    add_conflicting_columns,
    reference_tokenize,
)


def test_weighted_stirling_numbers_sum_to_rising_factorial():
    discount, strength, customers = 0.7, 2.0, 30
    new_table_weights = np.cumprod(strength + discount * np.arange(customers))
    weights = (
        np.exp(log_stirling(customers, discount)[customers, 1:]) * new_table_weights
    )
    assert weights.sum() == pytest.approx(np.prod(strength + np.arange(customers)))


@pytest.mark.parametrize("customers", [2, 40, 900])
@pytest.mark.parametrize("rate", [0.3, 30.0, 600.0, 20_000.0])
def test_sampled_table_counts_follow_conditional_distribution(customers, rate):
    table_counts = np.arange(1, customers + 1)
    log_weights = log_stirling(customers, 0.8)[customers, 1:] + table_counts * math.log(
        rate
    )
    weights = np.exp(log_weights - log_weights.max())
    mean = np.average(table_counts, weights=weights)
    std = np.average((table_counts - mean) ** 2, weights=weights) ** 0.5
    ones = np.ones(20_000, int)
    samples = sample_table_counts(
        customers * ones, math.log(rate) * ones, 0.8, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02, abs=0.1 * std)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.01)


def test_counts_and_base_scores_are_exact(spark):
    rng = random.Random(0)
    texts = [
        " ".join(make_random_words(rng, size)).title() for size in (*range(150), 20_000)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (4, texts[4]), (None, "w1 unseen")]
    tokenized_docs = [[*reference_tokenize(text, lower=True), None] for _, text in rows]
    held_out = [doc_id is None or doc_id % 5 == 1 for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    total, expected = counts.total(), []
    for (doc_id, _), tokens, is_held_out in zip(rows, tokenized_docs, held_out):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(tokens),
                sum(t in counts for t in tokens),
                total,
                base_score,
            )
        )

    docs = add_conflicting_columns(make_documents_df(spark, rows))
    holdout_condition = F.expr("doc_id % 5 = 1")
    scores, rerun_scores = (
        collect_sorted_rows(
            score_documents(docs, holdout_condition, shard_bytes=15_000)
        )
        for _ in range(2)
    )
    assert_same_rows([row[:6] for row in scores], expected)
    assert all(-math.inf < row[6] < 0 for row in scores)
    assert scores == rerun_scores


def test_model_learns_word_order(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a b c", "d e f g", "b a"], k=20)) for _ in range(200)
    ]
    docs = make_documents_df(
        spark, [(-2, "a b c d e f g"), (-1, "g f e d c a b"), *enumerate(texts)]
    )
    scores_df = score_documents(docs, F.expr("doc_id < 0")).filter("held_out")
    ordered, permuted = sorted(scores_df.collect())
    assert ordered.base_score == pytest.approx(permuted.base_score)
    assert (
        ordered.score > ordered.base_score + 2
        and permuted.score < permuted.base_score - 2
    )
    assert ordered.perplexity == pytest.approx(10 ** (-ordered.score / 8))


def test_model_uses_two_word_context(spark):
    held_out_rows = [(-2, "a x b c x d"), (-1, "a x d c x b")]
    texts = ["a x b c x d", "c x d a x b", "a x b a x b", "c x d c x d"] * 200
    docs = make_documents_df(spark, [*held_out_rows, *enumerate(texts)])
    seen, swapped = sorted(
        score_documents(docs, F.expr("doc_id < 0")).filter("held_out").collect()
    )
    assert seen.score > swapped.score + 1


def test_scores_match_closed_form_when_bigrams_are_unique(spark):
    def get_ngrams(words, size):
        tokens = [None, *words, None]
        return [tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]

    # With unique training bigrams, table counts equal customer counts, so sampling is deterministic.
    rng = random.Random(2)
    train_texts = []
    bigram_counts = Counter()
    for words in (make_random_words(rng, 6) for _ in range(600)):
        if max((bigram_counts + Counter(get_ngrams(words, 2))).values()) == 1:
            train_texts.append(words)
            bigram_counts.update(get_ngrams(words, 2))
    trigram_counts = Counter(
        trigram for words in train_texts for trigram in get_ngrams(words, 3)
    )
    unigram_counts = Counter(word for _, word in bigram_counts)
    config = PitmanYorConfig()

    def smoothed_prob(count, customers, tables, backoff_prob):
        backoff_weight = config.strength + config.discount * tables
        return (max(count - config.discount, 0) + backoff_weight * backoff_prob) / (
            config.strength + customers
        )

    def log_prob(*ngram):
        prob = smoothed_prob(
            unigram_counts[ngram[-1]],
            unigram_counts.total(),
            len(unigram_counts),
            1 / (len(unigram_counts) + 1),
        )
        prob = smoothed_prob(
            bigram_counts[ngram[-2:]],
            unigram_counts[ngram[-2]],
            unigram_counts[ngram[-2]],
            prob,
        )
        if len(ngram) == 3:
            prob = smoothed_prob(
                trigram_counts[ngram],
                bigram_counts[ngram[:2]],
                bigram_counts[ngram[:2]],
                prob,
            )
        return math.log10(prob)

    texts = train_texts + [
        words[:4] + make_random_words(rng, 3) for words in train_texts
    ]
    expected = [
        sum(log_prob(*g) for g in get_ngrams(t, 2)[:1] + get_ngrams(t, 3))
        for t in texts
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    scores_df = score_documents(
        docs, F.col("doc_id") >= len(train_texts), shard_bytes=5_000
    )
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(expected)


def test_text_probabilities_sum_to_one(spark):
    train_rows = [(-1, "")] * 900 + [(-2, "a")] * 40 + [(-3, "a a")] * 3
    texts = [[]]
    for text in texts:
        texts += [[*text, word] for word in ("a", "unknown") if len(text) < 9]
    docs = make_documents_df(spark, [*train_rows, *enumerate(map(" ".join, texts))])
    scores_df = score_documents(docs, F.expr("doc_id >= 0")).filter("held_out")
    assert scores_df.agg(F.sum(F.pow(10, "score"))).first()[0] == pytest.approx(
        1, abs=1e-4
    )


def test_peak_task_memory_per_token_is_bounded(spark, monkeypatch, tmp_path):
    original_apply = Shards.apply
    peaks_path = tmp_path / "peaks"

    def profiled_apply(shards, function, *args):
        def record_peak_memory(*inputs):
            tracemalloc.start()
            try:
                return function(*inputs)
            finally:
                with peaks_path.open("a") as file:
                    file.write(f"{tracemalloc.get_traced_memory()[1]}\n")
                tracemalloc.stop()

        return original_apply(shards, record_peak_memory, *args)

    monkeypatch.setattr(Shards, "apply", profiled_apply)
    n_tokens = 600_000
    docs = make_documents_df(
        spark,
        [(1, " ".join(make_random_words(random.Random(3), n_tokens - 1, 50_000)))],
    )
    assert (
        score_documents(docs, F.lit(False), PitmanYorConfig(burn_in=1)).first().n_tokens
        == n_tokens
    )
    assert max(map(int, peaks_path.read_text().split())) < 100 * n_tokens


def test_long_text_score_is_independent_of_doc_id(spark):
    text = " ".join(make_random_words(random.Random(4), 30_000))
    docs = make_documents_df(
        spark, [(1, text), (None, text), (-(2**63), text), (2**63 - 1, text)]
    )
    scores = score_documents(
        docs, F.expr("doc_id < 0"), PitmanYorConfig(burn_in=1)
    ).collect()
    assert {row.doc_id for row in scores} == {1, None, -(2**63), 2**63 - 1}
    assert [row.score for row in scores] == pytest.approx(
        [scores[0].score] * 4, rel=1e-12
    )


def test_sampled_scores_of_null_empty_and_duplicate_rows_are_stable(spark):
    duplicate_rows = [(1, "a b c " * 90)] * 2
    docs = make_documents_df(
        spark, [*duplicate_rows, (1, "b c a b"), (2, None), (3, ""), (None, "c a d")]
    )
    scores_df = score_documents(docs, F.expr("doc_id = 3"), shard_bytes=2_000)
    expected = [
        (None, 4, -3.6865066808237446),
        (1, 5, -2.7581227673357676),
        (1, 271, -54.28880161087979),
        (1, 271, -54.28880161087979),
        (2, 1, -1.0766871347707587),
        (3, 1, -1.0766871347707587),
    ]
    assert_same_rows(scores_df.select("doc_id", "n_tokens", "score"), expected)


def test_scores_are_zero_without_training_rows(spark):
    docs = make_documents_df(spark, [(1, "a b"), (2, None)])
    scores_df = score_documents(docs, F.lit(True)).select(
        "n_tokens", "base_score", "score"
    )
    assert_same_rows(scores_df, [(3, 0.0, 0.0), (1, 0.0, 0.0)])
    assert score_documents(docs.limit(0), F.lit(False)).isEmpty()
