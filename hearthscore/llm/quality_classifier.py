"""A quality classifier on subword embeddings (Joulin et al., 2017).

Words, their character n-grams and word n-grams are hashed into one embedding table. A word n-gram
that already occurred in the same text hashes to a shared "repeat" bucket, since a bag of features
could not capture repetition otherwise. A document is the mean of its embeddings, and a softmax
layer maps that to class probabilities. Tasks run stochastic gradient descent on partitions of the
training examples, and their models are averaged after each round.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.llm.arrays import (
    sizes_to_offsets,
    factorize,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
)
from hearthscore.llm.words import TextArray, TokenizedTexts, iter_slices, split_words
from hearthscore.runtime import stage, repartition_small_scan

PIECE_BYTES = 4 << 20
# Small training sets run extra epochs so that each round has at least this many steps.
MIN_STEPS = 2_000

_CLASSES = 2
_BLOCKS = 8
_PARAMETERS = "block int, parameters binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids.
    """

    max_examples: int = 10_000
    buckets: int = 1 << 17
    dimensions: int = 8
    character_ngrams: tuple[int, ...] = (2, 3, 4)
    word_ngrams: tuple[int, ...] = (2, 3)
    rounds: int = 2
    epochs: int = 2
    learning_rate: float = 0.3
    seed: int = 0


class QualityModel:
    """A classifier whose weights are views of a flat ``parameters`` array sized by ``settings``."""

    def __init__(self, settings: TrainingConfig, parameters: np.ndarray):
        self.settings = settings
        self.parameters = parameters
        self.bias = parameters[:_CLASSES]
        vectors = parameters[_CLASSES:].reshape(-1, settings.dimensions)
        self.output = vectors[:_CLASSES]
        self.embeddings = vectors[_CLASSES:]

    def probabilities(self, texts: TextArray) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        # The output layer is linear, so it can be applied before the embeddings are averaged.
        margins = self.embeddings @ (self.output[1] - self.output[0])
        means = _HashedFeatures(texts, self.settings).means(margins)
        return _softmax(np.column_stack([np.zeros_like(means), means]) + self.bias)[
            :, 1
        ]

    def learn(
        self, features: np.ndarray, weights: np.ndarray, label: int, lr: float
    ) -> None:
        """Take one gradient step on a document's features, weighted by relative frequency."""
        vectors = self.embeddings.take(features, axis=0)
        hidden = weights @ vectors
        error = _softmax(self.output @ hidden + self.bias)
        error[label] -= 1
        # Scale the update so that the change in the mean is independent of document length.
        vectors -= np.outer(weights * (lr / (weights @ weights)), error @ self.output)
        self.embeddings[features] = vectors
        self.output -= np.outer(error, hidden) * (lr / (1 + hidden @ hidden) / 10)
        self.bias -= error * (lr / 10)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the model on the full ``text`` of documents whose ``doc_id`` has a ``label``.

    Labels other than 0 and 1, and null ids, are ignored. Ids are deduplicated, keeping the minimum
    label and the maximum text. Unless both labels occur, the model predicts the add-one smoothed
    prior of label 1 for every text, which is 0.5 without examples.
    """
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id")
        .limit(settings.max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    text = F.make_valid_utf8(F.max("text")).alias("text")
    examples = stage(examples.groupBy("doc_id", "label").agg(text), "examples")
    total_bytes = F.sum(F.octet_length("text"))
    n_examples, n_positive, total_bytes = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1), total_bytes
    ).first()

    model = _init_model(settings, n_positive, n_examples - n_positive)
    if 0 < n_positive < n_examples and total_bytes:
        partition_id = F.pmod(
            F.xxhash64("doc_id"), F.lit(math.ceil(total_bytes / PIECE_BYTES))
        ).cast("int")
        partitioned_df = examples.withColumn("piece", partition_id)
        partitioned_df = partitioned_df.repartitionById(
            math.ceil(total_bytes / PIECE_BYTES), "piece"
        )
        for round_index in range(settings.rounds):
            model = _train_round(partitioned_df, model, round_index)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability of label 1 for the full ``text``, in one pass.

    Rows are scored independently. A null or blank text gets the model's prior.
    """
    settings = model.settings
    parameters = model.parameters

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        scorer = QualityModel(settings, parameters)
        return pa.array(
            np.concatenate([[], *map(scorer.probabilities, iter_slices(texts))])
        )

    return repartition_small_scan(docs, speedup=1).withColumn(
        "score", predict_quality(F.make_valid_utf8("text"))
    )


class _HashedFeatures:
    """Hashed features for a batch of texts. Subwords are computed once per distinct word."""

    def __init__(self, texts: TextArray, settings: TrainingConfig):
        words = split_words(texts)
        first_indices, self.tokens = factorize(words.hashes)
        self.bounds = words.bounds
        subword_hashes, self.word_of = _hash_subwords(
            words, first_indices, settings.character_ngrams
        )
        ngram_hashes, self.text_of = _hash_word_ngrams(words, settings.word_ngrams)
        self.subwords, self.phrases = (
            ((hashes >> 32) * settings.buckets >> 32).astype(np.int32)
            for hashes in (subword_hashes, ngram_hashes)
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over all feature occurrences in each text."""
        sums = self._per_text(values[self.subwords], values[self.phrases])
        return sums / self._per_text(None, None).clip(min=1)

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct features and their relative frequencies."""
        subwords = self.subwords[np.argsort(self.word_of, kind="stable")]
        ngrams = self.phrases[np.argsort(self.text_of, kind="stable")]
        ngram_ends = np.cumsum(
            np.bincount(self.text_of, minlength=len(self.bounds) - 1)
        )
        sizes = np.bincount(self.word_of)
        offsets, bags = sizes_to_offsets(sizes), []
        for tokens, text_ngrams in zip(
            np.split(self.tokens, self.bounds[1:-1]), np.split(ngrams, ngram_ends)
        ):
            occurrences = np.append(
                subwords[concat_ranges(offsets[tokens], sizes[tokens])], text_ngrams
            )
            features, counts = np.unique(occurrences, return_counts=True)
            bags.append(
                (features, (counts / max(len(occurrences), 1)).astype(np.float32))
            )
        return bags

    def _per_text(
        self, subword_weights: np.ndarray | None, ngram_weights: np.ndarray | None
    ) -> np.ndarray:
        n_texts = len(self.bounds) - 1
        token_sums = np.bincount(self.word_of, subword_weights)[self.tokens]
        sums = np.bincount(offsets_to_parent_indices(self.bounds), token_sums, n_texts)
        return sums + np.bincount(self.text_of, ngram_weights, n_texts)


def _hash_subwords(
    words: TokenizedTexts, word_indices: np.ndarray, sizes: Sequence[int]
) -> list[np.ndarray]:
    """Hash the selected words and their character n-grams; return the hashes and their word ids."""
    # Spaces mark where each word begins and ends.
    joined_words = " ".join(["", *words.spell(word_indices).to_pylist(), ""])
    code_points = np.frombuffer(joined_words.encode("utf-32-le"), "<u4")
    word_ids = np.cumsum(code_points == ord(" ")) - 1
    chunks = [(words.hashes[word_indices], np.arange(len(word_indices)))]
    ngram_hashes = mix64(code_points)
    for size in range(2, max(sizes, default=0) + 1):
        ngram_hashes = mix64(ngram_hashes[:-1] + code_points[size - 1 :])
        if size in sizes:
            start_word_ids = word_ids[: len(ngram_hashes)]
            within_word = (
                start_word_ids == word_ids[size - 2 : size - 2 + len(ngram_hashes)]
            )
            chunks.append((ngram_hashes[within_word], start_word_ids[within_word]))
    return [np.concatenate(column) for column in zip(*chunks)]


def _hash_word_ngrams(words: TokenizedTexts, sizes: Sequence[int]) -> list[np.ndarray]:
    """Return word n-gram hashes and their text ids. Repeats in a text share one hash per size."""
    chunks = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for size in sizes:
        counts = (words.counts - size + 1).clip(min=0)
        hashes = words.window_hashes(concat_ranges(words.bounds[:-1], counts), size)
        text_ids = offsets_to_parent_indices(sizes_to_offsets(counts))
        first_indices, _ = factorize(hashes + text_ids.view(np.uint64))
        features = np.repeat(mix64(np.array([size])), len(hashes))
        features[first_indices] = hashes[first_indices]
        chunks.append((features, text_ids))
    return [np.concatenate(column) for column in zip(*chunks)]


def _init_model(
    settings: TrainingConfig, n_positive: int, n_negative: int
) -> QualityModel:
    n_parameters = _CLASSES + (_CLASSES + settings.buckets) * settings.dimensions
    model = QualityModel(settings, np.zeros(n_parameters, np.float32))
    model.output[:] = np.random.default_rng(settings.seed).normal(
        size=model.output.shape
    )
    model.output *= 2 / np.linalg.norm(model.output[1] - model.output[0])
    model.bias[:] = np.log([n_negative + 1, n_positive + 1])
    return model


def _train_round(
    partitioned_df: DataFrame, model: QualityModel, number: int
) -> QualityModel:
    settings = model.settings
    initial_parameters = model.parameters

    def train_partition(examples: pa.Table) -> pa.Table:
        local_model = QualityModel(settings, initial_parameters.copy())
        _run_gradient_descent(local_model, examples.sort_by("doc_id"), number)
        blocks = [
            block.tobytes() for block in np.array_split(local_model.parameters, _BLOCKS)
        ]
        return pa.table(
            {"block": np.arange(_BLOCKS, dtype=np.int32), "parameters": blocks}
        )

    def average_block(replicas: pa.Table) -> pa.Table:
        vectors = [
            np.frombuffer(v, np.float32)
            for v in sorted(replicas["parameters"].to_pylist())
        ]
        mean = np.mean(vectors, axis=0).tobytes()
        return pa.table({"block": replicas["block"][:1], "parameters": [mean]})

    trained_df = partitioned_df.groupBy("piece").applyInArrow(
        train_partition, _PARAMETERS
    )
    blocks = (
        trained_df.groupBy("block").applyInArrow(average_block, _PARAMETERS).collect()
    )
    parameters = b"".join(block["parameters"] for block in sorted(blocks))
    return QualityModel(settings, np.frombuffer(parameters, np.float32))


def _run_gradient_descent(model: QualityModel, examples: pa.Table, number: int) -> None:
    """Run SGD for round ``number``. The learning rate decays linearly to 0 over all rounds."""
    settings = model.settings
    labels = examples["label"].to_pylist()
    batches = iter_slices(examples["text"].combine_chunks())
    bags = [bag for texts in batches for bag in _HashedFeatures(texts, settings).bags()]
    rng = np.random.default_rng([settings.seed, number])
    epochs = max(settings.epochs, math.ceil(MIN_STEPS / len(bags)))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, index in enumerate(order):
        if len(bags[index][0]):
            progress = (number + step / len(order)) / settings.rounds
            model.learn(
                *bags[index], labels[index], settings.learning_rate * (1 - progress)
            )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
