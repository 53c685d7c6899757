"""Document scoring with a hierarchical Pitman-Yor trigram model fitted on the corpus.

The model uses the Chinese restaurant process representation. Each bigram context has a restaurant
whose customers are the tokens that follow it. Each table adds one customer to the backoff
restaurant of the bigram's last word, and each table there adds one to the shared root. The root has
an open vocabulary, so it never draws a word twice and has exactly one table per word. The first
word of a document has only the end-of-text token as its context.

Bigrams and trigrams are hash-partitioned into shards, so frequent contexts do not cause skew. Each
Gibbs sweep has two passes. The upward pass resamples and aggregates table counts, first for
trigrams and then for bigrams. The downward pass resamples each level's word probabilities and, for
each child restaurant, the auxiliary Gamma variable that makes its dishes independent. Only repeated
n-grams are sampled, since a single customer always occupies one table.

Each counting pass and each sweep runs as a separate job, so regardless of the number of sweeps,
disk usage is limited to one job's shuffle files plus the inputs of later jobs. Texts are tokenized
once; later jobs read the token indices. Shard-local state is read from the shard's own bucket, and
messages needed by several steps are written there once, so nothing is shuffled twice.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscore.llm.arrays import (
    sizes_to_offsets,
    factorize,
    mix64,
    find_run_offsets,
    stable_sort_with_indices,
    sum_by_group,
)
from hearthscore.llm.phases import Phases
from hearthscore.llm.seating import sample_table_counts
from hearthscore.llm.shards import (
    SHARD_BYTES,
    Inbox,
    Records,
    Shards,
    get_reply_indices,
)
from hearthscore.llm.words import iter_slices, split_words

# Reserved word hashes, all owned by shard 0. The end-of-text token is also the context of the next
# document's first word. The other two hold the total and distinct training token counts.
_END, _ALL, _DIFFERENT = _RESERVED = (0, 1, 2)
# Initial replies cap n-gram counts at this value: unseen (0), seen once (1) or repeated (2).
_MIN_REPEAT_COUNT = 2

# Tokenize, hash and score in blocks to keep temporary arrays small.
_BLOCK_BYTES = 256 << 10
_BLOCK_TOKENS = 16 << 10

_RESULT_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class PitmanYorConfig:
    """Pitman-Yor hyperparameters and Gibbs sampler settings.

    After ``burn_in`` sweeps, a final sweep is sampled ``samples`` times and the results averaged.
    """

    discount: float = 0.9
    strength: float = 100.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "discount must lie between 0 and 1, and strength must be positive"
            )
        if self.burn_in < 1 or self.samples < 1:
            raise ValueError("burn_in and samples must be positive")


def score_documents(
    docs: DataFrame,
    held_out: Column,
    model: PitmanYorConfig = PitmanYorConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Train on all documents that are not ``held_out``, and score every document.

    Tokens are the ASCII-lowercased words plus one end-of-text token. Returns one row per input row
    with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    the log10 probabilities ``base_score`` (add-one smoothed unigrams) and ``score``, and the
    ``perplexity`` derived from ``score``. Token probabilities are averaged over the sampled seating
    arrangements, which are deterministic for the same input and settings.

    Null text is treated as empty, and a null ``held_out`` as true. With no training rows, all
    scores are 0. IDs are passed through, rows are not deduplicated, and other columns are ignored.
    """
    held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    texts = Shards.of_texts(docs.select("doc_id", "text", held_out), shard_bytes)
    with Phases(docs.sparkSession) as phases:
        return _fit_and_score(replace(texts, compressed=True), model, phases)


def _fit_and_score(texts: Shards, model: PitmanYorConfig, phases: Phases) -> DataFrame:
    words, tokens, rows = phases.keep(
        texts.send_several(partial(_tokenize_texts, texts.count), 3)
    )
    tokens, rows = tokens.returned(), rows.returned()
    word_replies, vocabulary, known = phases.keep(
        words.send_several(_assign_word_ids, 3)
    )
    phases.release(words)
    (word_ids,) = phases.keep(word_replies.delivered())
    requests = tokens.send(_count_bigrams, rows, word_ids)
    bigram_replies, bigrams = phases.keep(
        requests.send_several(partial(_assign_ngram_ids, shared=True), 2)
    )
    (bigram_ids,) = phases.keep(bigram_replies.delivered())
    requests = tokens.send(_count_trigrams, rows, word_ids, bigram_ids)
    trigram_ids, trigrams = phases.keep(requests.send_several(_assign_ngram_ids, 2))
    vocabulary = vocabulary.returned()
    bigrams = bigrams.returned()
    trigrams = trigrams.returned()

    # ``below`` holds the trigram seating counts, and ``seatings`` the bigram seating counts.
    below = trigrams.send(partial(_sample_trigram_seating, model, 0)).delivered()
    state = []
    for sweep, draws in enumerate([1] * model.burn_in + [model.samples], start=1):
        seatings = bigrams.send(
            partial(_sample_bigram_seating, model, sweep - 1), *(state or [below])
        )
        rates = vocabulary.send(
            partial(_sample_word_params, model, sweep, draws), seatings
        ).delivered()
        bigram_params = bigrams.send(
            partial(_sample_bigram_params, model, sweep), below, rates
        )
        if sweep > model.burn_in:
            compute_stats = partial(_compute_trigram_stats, model, sweep)
            sampled = trigram_ids.returned().send_several(
                compute_stats, 2, trigrams, bigram_params
            )
        else:
            sampled = trigrams.send(
                partial(_sample_trigram_seating, model, sweep), bigram_params
            ).delivered()
        rates, below, *trigram_stats = phases.keep(rates, sampled)
        phases.release(*state)
        state = [below, rates]
    phases.release(trigram_ids, trigrams)

    compute_stats = partial(_compute_bigram_stats, model, sweep)
    bigram_outputs = bigrams.send_several(
        compute_stats, 2, *state, bigram_replies.returned()
    )
    seatings, bigram_stats = phases.keep(bigram_outputs)
    phases.release(bigrams, bigram_replies, *state)
    compute_stats = partial(_compute_word_stats, model.samples)
    (word_stats,) = phases.keep(
        word_replies.returned().reply(compute_stats, vocabulary, known, seatings)
    )
    phases.release(word_replies, vocabulary, known, seatings)
    messages = rows, word_ids, bigram_ids, word_stats, bigram_stats, *trigram_stats
    scores = phases.finish(tokens, partial(_score, model), _RESULT_SCHEMA, *messages)
    phases.release(tokens)
    return scores


class _NGrams:
    """A sequence of bigrams or trigrams, stored as (prefix, suffix) indices into sorted ``ids``."""

    def __init__(self, ids: np.ndarray, prefixes: np.ndarray, suffixes: np.ndarray):
        self._ids = ids
        self._bits = len(ids).bit_length()
        self._keys = prefixes.astype(np.int64)
        self._keys <<= self._bits
        self._keys |= suffixes

    def counted(self, train_mask: np.ndarray) -> Records:
        """Return the distinct n-grams in sorted order, with their training counts."""
        keys = self._keys << 1
        keys |= train_mask
        keys.sort()
        cumulative_counts = sizes_to_offsets(keys & 1)
        keys >>= 1
        offsets = find_run_offsets(keys)
        keys = keys.take(offsets[:-1])
        counts = np.diff(cumulative_counts.take(offsets))
        prefixes, suffixes = self._parts(keys)
        return Records(_hash_pairs(prefixes, suffixes), prefixes, [suffixes, counts])

    def places_in(self, replies: Inbox) -> np.ndarray:
        """Return each n-gram's index in the ``replies`` to :meth:`counted`."""
        keys, order = stable_sort_with_indices(self._keys)
        offsets = find_run_offsets(keys)
        indices = np.empty(len(keys), np.uint32)
        keys = keys.take(offsets[:-1]).view(np.int64)
        partition_keys = _hash_in_blocks(
            lambda block: _hash_pairs(*self._parts(block)), keys
        )
        indices[order] = np.repeat(replies.places(partition_keys), np.diff(offsets))
        return indices

    def _parts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._ids.take(keys >> self._bits), self._ids.take(
            keys & (1 << self._bits) - 1
        )


class _ShardTokens:
    """The tokens of one document shard. ``words`` holds each token's index in the word replies."""

    def __init__(self, tokens: Inbox, rows: Inbox):
        (self.words,), (self.lengths, held_out, id_is_null) = (
            tokens.columns,
            rows.values,
        )
        self.doc_ids = pa.array(rows.keys.view(np.int64), mask=id_is_null > 0)
        self.held_out, self.starts = held_out > 0, sizes_to_offsets(self.lengths)[:-1]
        self.learned = np.repeat(~self.held_out, self.lengths)
        # True for every token except the first of each document.
        self.followers = np.ones(len(self.words), bool)
        self.followers[self.starts] = False

    def pairs(self, word_ids: Inbox) -> _NGrams:
        """Return the bigram ending at each token."""
        (ids,) = word_ids.values
        first_indices, ranks = factorize(ids)
        ranks = ranks.astype(np.int32).take(self.words)
        return _NGrams(ids[first_indices], np.roll(ranks, 1), ranks)

    def triples(
        self, bigram_indices: np.ndarray, pair_ids: Inbox
    ) -> tuple[_NGrams, np.ndarray]:
        """Return the trigrams and their end positions. ``bigram_indices`` index into ``pair_ids``.

        A trigram is keyed by its two bigrams. If either has no ID, the trigram is local to this
        shard and occurs at most once in training, so it does not need to be shuffled.
        """
        owner_ranks, _ = pair_ids.columns
        assigned = np.flatnonzero(owner_ranks > 0)
        ids = (
            owner_ranks[assigned].astype(np.int64) - 1
        ) * pair_ids.shards + pair_ids.senders[assigned]
        ranks = np.full(len(owner_ranks), -1, np.int32)
        first_indices, ranks[assigned] = factorize(ids)
        ranks = ranks.take(bigram_indices)
        positions = np.flatnonzero(
            self.followers & (ranks >= 0) & np.roll(ranks >= 0, 1)
        )
        return (
            _NGrams(ids[first_indices], ranks[positions - 1], ranks[positions]),
            positions,
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


class _RepeatedNGrams:
    """The repeated bigrams or trigrams owned by one shard, and the ``ids`` they reference."""

    def __init__(self, repeated: Inbox, *extra_ids: int):
        self.shard = repeated.shard
        self.shards = repeated.shards
        suffixes, self.customers = repeated.values or np.zeros((2, 0), np.int64)
        prefixes = repeated.keys.view(np.int64)
        ids = np.concatenate([np.array(extra_ids, np.int64), prefixes, suffixes])
        first_indices, codes = factorize(ids)
        self.ids = ids[first_indices]
        self.roles = codes[len(extra_ids) :].reshape(2, -1)

    def by_role(self, values: np.ndarray) -> list[np.ndarray]:
        """Sum per-n-gram values by prefix ID and by suffix ID."""
        return [sum_by_group(codes, values, len(self.ids)) for codes in self.roles]


class _ShardTrigrams(_RepeatedNGrams):
    """The trigrams owned by one shard."""

    def joiners(
        self, model: PitmanYorConfig, sweep: int, shares: Inbox | None
    ) -> Iterator[np.ndarray]:
        """Resample table counts for each draw in ``shares`` and yield customers minus tables."""
        if shares is None:
            yield self.customers - _initial_table_counts(model, self.customers)
            return
        rng = np.random.default_rng([model.seed, sweep, self.shard, 3])
        log_weights = [
            _decode_log_weights(bits)
            for bits in shares.answers(self.ids, len(shares.values))
        ]
        for log_new_table, log_base in zip(log_weights[::2], log_weights[1::2]):
            log_rates = log_new_table[self.roles[0]] + log_base[self.roles[1]]
            yield self.customers - sample_table_counts(
                self.customers, log_rates, model.discount, rng
            )

    def report(self, seatings: Iterable[np.ndarray]) -> Records:
        """Sum the counts from :meth:`joiners` by prefix bigram and by suffix bigram."""
        columns = [sums for joiners in seatings for sums in self.by_role(joiners)]
        return Records(self.ids, self.ids // self.shards, columns)


class _ShardBigrams(_RepeatedNGrams):
    """The bigrams owned by one shard."""

    def __init__(self, received: Inbox):
        super().__init__(received, _ALL * received.shards)
        self.total = np.searchsorted(self.ids, _ALL * received.shards)

    def read(self, rates: Inbox) -> tuple[np.ndarray, np.ndarray]:
        """Return each repeated bigram's context customer count and its log rate per draw."""
        context_totals, *bits = rates.answers(self.ids, len(rates.values))
        log_new_table = _decode_log_weights(np.array(bits[::2]))
        log_base = _decode_log_weights(np.array(bits[1::2]))
        log_rates = log_new_table.take(self.roles[0], axis=1) + log_base.take(
            self.roles[1], axis=1
        )
        return context_totals[self.roles[0]], log_rates - log_base[:, [self.total]]

    def joiners(
        self,
        model: PitmanYorConfig,
        sweep: int,
        draws: int,
        below: Inbox,
        rates: Inbox | None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Resample the table counts of repeated bigrams for each trigram seating.

        Yield the number of customers that joined an existing table for trigrams with the bigram as
        prefix, for trigrams with it as suffix, and for the bigram itself.
        """
        rng = np.random.default_rng([model.seed, sweep, self.shard, 0])
        sums = _sum_by_rank(below, 2 * draws, len(self.customers))
        all_rates = [None] if rates is None else self.read(rates)[1]
        for prefix_joiners, suffix_joiners, log_rates in zip(
            sums[::2], sums[1::2], all_rates, strict=True
        ):
            customers = self.customers - suffix_joiners
            if log_rates is None:
                tables = _initial_table_counts(model, customers)
            else:
                tables = sample_table_counts(customers, log_rates, model.discount, rng)
            yield prefix_joiners, suffix_joiners, customers - tables

    def report(
        self, seatings: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> Records:
        """Count, per word, the tokens that do not propagate to the root.

        Each seating produces three columns: tokens that never reach the word's restaurant, tokens
        that open no table in it, and occurrences of the word that open no bigram-level table.
        """
        columns = []
        for _, suffix_joiners, joiners in seatings:
            by_prefix, by_suffix = self.by_role(suffix_joiners + joiners)
            by_suffix[self.total] = by_prefix.sum()
            columns += [self.by_role(suffix_joiners)[0], by_prefix, by_suffix]
        return Records(self.ids, self.ids // self.shards, columns)


def _tokenize_texts(shards: int, docs: pa.Table) -> list[Records]:
    """Tokenize the texts and emit word counts, keeping tokens and row metadata shard-local."""
    hashes, lengths = [np.uint64(_RESERVED)], []
    for block in iter_slices(docs["text"], _BLOCK_BYTES):
        tokenized = split_words(pc.ascii_lower(block))
        hashes.append(np.insert(tokenized.hashes, tokenized.bounds[1:], _END))
        lengths.append(tokenized.counts + 1)
    hashes = np.concatenate(hashes)
    lengths = np.concatenate(lengths)
    first_indices, codes = factorize(hashes)
    words = hashes[first_indices]
    codes = codes[len(_RESERVED) :]
    partition_keys = words // len(_RESERVED)
    held_out = docs["held_out"].to_numpy()
    counts = np.bincount(codes[np.repeat(~held_out, lengths)], minlength=len(words))
    counts[_ALL] = counts.sum()
    shard = docs["shard"][0].as_py()
    ids = docs["doc_id"].cast(pa.int64())
    return [
        Records(partition_keys, words, [counts]),
        _build_local_records(
            shard,
            np.zeros(len(codes), np.uint8),
            get_reply_indices(partition_keys, shards)[codes],
        ),
        _build_local_records(
            shard,
            ids.fill_null(0).to_numpy(),
            lengths,
            held_out,
            ids.is_null().to_numpy(),
        ),
    ]


def _assign_word_ids(received: Inbox) -> list[Records]:
    """Reply with word IDs, store the counts by rank, and report the training vocabulary size.

    Words are ranked by descending frequency, so frequent words get small IDs.
    """
    first_indices, codes = factorize(received.keys)
    hashes = received.keys[first_indices]
    counts = sum_by_group(codes, received.values[0], len(first_indices))
    order = np.lexsort((-counts, hashes.clip(max=len(_RESERVED))))
    vocab_size = np.count_nonzero(counts[hashes != _ALL])
    return [
        _build_reply_records(
            received.senders,
            [np.argsort(order)[codes] * received.shards + received.shard],
        ),
        _build_local_records(received.shard, np.arange(len(counts)), counts[order]),
        Records(np.array([0]), np.array([_DIFFERENT]), [np.array([vocab_size])]),
    ]


def _count_bigrams(stored: Inbox, rows: Inbox, word_ids: Inbox) -> Records:
    tokens = _ShardTokens(stored, rows)
    return tokens.pairs(word_ids).counted(tokens.learned)


def _count_trigrams(
    stored: Inbox, rows: Inbox, word_ids: Inbox, pair_ids: Inbox
) -> Records:
    tokens = _ShardTokens(stored, rows)
    trigrams, positions = tokens.triples(
        tokens.pairs(word_ids).places_in(pair_ids), pair_ids
    )
    return trigrams.counted(tokens.learned[positions])


def _assign_ngram_ids(received: Inbox, shared: bool = False) -> list[Records]:
    """Reply with each n-gram's rank and its count, capped at ``_MIN_REPEAT_COUNT``.

    Repeated n-grams are stored locally and ranked from 1. If ``shared`` is set, other n-grams that
    occur in multiple shards are ranked after them.
    """
    prefixes, (suffixes, counts) = received.keys.view(np.int64), received.values
    first_indices, codes = factorize(_hash_pairs(suffixes, prefixes))
    counts = sum_by_group(codes, counts, len(first_indices))
    repeated = np.flatnonzero(counts > 1)
    assigned = repeated = repeated[
        np.argsort(prefixes[first_indices[repeated]], kind="stable")
    ]
    if shared:
        assigned = np.append(
            repeated, np.flatnonzero((counts <= 1) & (np.bincount(codes) > 1))
        )
    ranks = np.zeros(len(counts), np.uint32)
    repeated_rows = first_indices[repeated]
    ranks[assigned] = np.arange(len(assigned)) + 1
    capped_counts = counts.clip(max=_MIN_REPEAT_COUNT).astype(np.uint8)
    return [
        _build_reply_records(
            received.senders, [ranks.take(codes), capped_counts.take(codes)]
        ),
        _build_local_records(
            received.shard,
            prefixes[repeated_rows],
            suffixes[repeated_rows],
            counts[repeated],
        ),
    ]


def _sample_trigram_seating(
    model: PitmanYorConfig, sweep: int, received: Inbox, shares: Inbox | None = None
) -> Records:
    trigrams = _ShardTrigrams(received)
    return trigrams.report(trigrams.joiners(model, sweep, shares))


def _sample_bigram_seating(
    model: PitmanYorConfig,
    sweep: int,
    received: Inbox,
    below: Inbox,
    rates: Inbox | None = None,
) -> Records:
    bigrams = _ShardBigrams(received)
    return bigrams.report(bigrams.joiners(model, sweep, 1, below, rates))


def _sample_word_params(
    model: PitmanYorConfig, sweep: int, draws: int, words: Inbox, seating: Inbox
) -> Records:
    """Sample the new-table rate of each word's restaurant and the word's weight in the root."""
    (counts,) = words.values
    ranks, codes = _factorize_ranks(seating, len(counts))
    context_totals, tables, root_customers = (
        counts - _sum_by_rank(seating, 3, len(counts))
    )[:, ranks]
    rng = np.random.default_rng([model.seed, sweep, seating.shard, 1])
    weights = []
    for _ in range(draws):
        weights.append(
            rng.gamma(model.strength / model.discount + tables, model.discount)
        )
        weights.append(rng.gamma(root_customers - model.discount))
    return _build_reply_records(
        seating.senders,
        _gather_counts([context_totals, *_encode_log_weights(weights)], codes),
    )


def _sample_bigram_params(
    model: PitmanYorConfig, sweep: int, received: Inbox, below: Inbox, rates: Inbox
) -> Records:
    """Sample the new-table rate of each bigram's restaurant and the bigram's probability.

    The probability is the weight of the bigram's existing and new tables, normalized against all
    other tables in its context. The new-table and remaining weights are Gamma approximations,
    sampled separately for each bigram.
    """
    bigrams = _ShardBigrams(received)
    discount = model.discount
    ranks, codes = _factorize_ranks(below, len(bigrams.customers))
    trigram_tables, customers = (
        bigrams.customers - _sum_by_rank(below, 2, len(bigrams.customers))
    )[:, ranks]
    context_totals, all_rates = (values[..., ranks] for values in bigrams.read(rates))
    rng = np.random.default_rng([model.seed, sweep, bigrams.shard, 2])
    weights = []
    for log_rates in all_rates:
        discounted = customers - discount * sample_table_counts(
            customers, log_rates, discount, rng
        )
        backoff_mass = np.exp(log_rates)
        bigram_mass = rng.gamma(discounted) + rng.gamma(
            backoff_mass / (1 - discount), 1 - discount
        )
        other_mass = rng.gamma(
            (model.strength + context_totals - discounted - backoff_mass).clip(
                min=1 - discount
            )
        )
        weights.append(rng.gamma(model.strength / discount + trigram_tables, discount))
        weights.append(bigram_mass / (bigram_mass + other_mass))
    return _build_reply_records(
        below.senders, _gather_counts(_encode_log_weights(weights), codes)
    )


def _compute_word_stats(
    samples: int, word_ids: Inbox, vocabulary: Inbox, known: Inbox, seatings: Inbox
) -> list[np.ndarray]:
    (counts,), (ids,) = vocabulary.values, word_ids.values
    if known.values:
        counts[_DIFFERENT] = known.values[0].sum()
    return _gather_counts(
        [counts, *_sum_by_rank(seatings, 3 * samples, len(counts))],
        ids // word_ids.shards,
    )


def _compute_bigram_stats(
    model: PitmanYorConfig,
    sweep: int,
    repeated: Inbox,
    below: Inbox,
    rates: Inbox,
    ranked: Inbox,
) -> list[Records]:
    """Report the final seatings, and reply with counts and joiners for repeated bigrams only."""
    bigrams, (ranks, capped_counts) = _ShardBigrams(repeated), ranked.columns
    seatings = list(bigrams.joiners(model, sweep, model.samples, below, rates))
    repeated_rows = np.flatnonzero(capped_counts == _MIN_REPEAT_COUNT)
    columns = _gather_counts(
        chain([bigrams.customers], *seatings), ranks[repeated_rows].astype(np.int64) - 1
    )
    return [
        bigrams.report(seatings),
        _build_reply_records(ranked.senders[repeated_rows], columns),
    ]


def _compute_trigram_stats(
    model: PitmanYorConfig, sweep: int, ranked: Inbox, repeated: Inbox, shares: Inbox
) -> list[Records]:
    """Report the final seatings, and reply with trigram counts and joiners summed over samples."""
    trigrams, (ranks, capped_counts) = _ShardTrigrams(repeated), ranked.columns
    seatings = list(trigrams.joiners(model, sweep, shares))
    sums = trigrams.customers, sum(seatings, np.zeros_like(trigrams.customers))
    counts, joiners = _gather_counts([np.append(0, column) for column in sums], ranks)
    return [
        trigrams.report(seatings),
        _build_reply_records(
            ranked.senders, [np.maximum(counts, capped_counts), joiners]
        ),
    ]


def _compute_trigram_weights(
    model: PitmanYorConfig,
    tokens: _ShardTokens,
    bigram_indices: np.ndarray,
    pair_ids: Inbox,
    trigram_stats: Inbox,
) -> np.ndarray:
    """Return each token's trigram count minus the discount times its mean table count."""
    trigrams, positions = tokens.triples(bigram_indices, pair_ids)
    reply_indices = trigrams.places_in(trigram_stats)
    customers, joiners = trigram_stats.columns or np.zeros((2, 0))
    weights = (1 - model.discount) * tokens.learned
    weights[positions] = (
        customers - model.discount * (customers - joiners / model.samples)
    )[reply_indices]

    # A held-out trigram that was not shuffled may still occur once in this shard's training data.
    held_out = np.zeros(len(pair_ids.keys), bool)
    held_out[bigram_indices[~tokens.learned]] = True
    held_out = held_out.take(bigram_indices)
    local = tokens.followers & held_out & np.roll(held_out, 1)
    local[positions] = False
    local = np.flatnonzero(local)
    first_indices, codes = factorize(
        bigram_indices[local - 1].astype(np.int64) * len(bigram_indices)
        + bigram_indices[local]
    )
    weights[local] = sum_by_group(codes, weights[local], len(first_indices))[codes]
    return weights


def _compute_word_weights(model: PitmanYorConfig, of_words: Inbox) -> np.ndarray:
    """Return the root probability, backoff mass and normalizer for each word and sample."""
    discount = model.discount
    strength = model.strength
    counts = of_words.columns[0].astype(np.int64)
    # Spread the root's new-table mass uniformly over the vocabulary plus one unknown word.
    base_mass = (strength + discount * counts[_DIFFERENT]) / (counts[_DIFFERENT] + 1)
    weights = np.empty((len(counts), 3, model.samples))
    for sample, (trigram_joiners, by_prefix, by_suffix) in zip(
        weights.T, batched(of_words.columns[1:], 3)
    ):
        root_customers = counts - by_suffix
        sample[0] = ((root_customers - discount).clip(min=0) + base_mass) / (
            strength + root_customers[_ALL]
        )
        sample[1] = strength + discount * (counts - by_prefix)
        sample[2] = model.samples * (strength + counts - trigram_joiners)
    return weights


def _compute_log_probs(
    model: PitmanYorConfig,
    tokens: _ShardTokens,
    word_ids: Inbox,
    pair_ids: Inbox,
    of_words: Inbox,
    bigram_stats: Inbox,
    trigram_stats: Inbox,
) -> np.ndarray:
    """Return the log10 probability of each token."""
    discount = model.discount
    strength = model.strength
    bigram_indices = tokens.pairs(word_ids).places_in(pair_ids)
    scores = _compute_trigram_weights(
        model, tokens, bigram_indices, pair_ids, trigram_stats
    )
    word_weights = _compute_word_weights(model, of_words)

    # Unseen and singleton bigrams have no joiners, so they share the first two lookup rows.
    _, capped_counts = pair_ids.columns
    row_indices = capped_counts.astype(np.int32)
    n_rows = _MIN_REPEAT_COUNT + len(bigram_stats.keys)
    row_indices[np.flatnonzero(capped_counts == _MIN_REPEAT_COUNT)] = np.arange(
        _MIN_REPEAT_COUNT, n_rows
    )
    lookup = np.zeros(
        (n_rows, 1 + 3 * model.samples), np.result_type(np.uint8, *bigram_stats.columns)
    )
    lookup[1, 0] = 1
    for lookup_column, column in zip(lookup.T, bigram_stats.columns):
        lookup_column[_MIN_REPEAT_COUNT:] = column

    for start in range(0, len(bigram_indices), _BLOCK_TOKENS):
        block = slice(start, min(start + _BLOCK_TOKENS, len(bigram_indices)))
        # Include the preceding token as context for the block's first token.
        positions = np.arange(start - 1, block.stop)
        by_word = word_weights.take(tokens.words[positions], axis=0).T
        counts, *by_bigram = lookup.take(
            row_indices.take(bigram_indices[positions]), axis=0
        ).T.astype(float, "C")
        weights, mean_bigram_probs = scores[block], 0
        for (root_probs, backoff_mass, normalizer), (
            prefix_joiners,
            suffix_joiners,
            joiners,
        ) in zip(by_word, batched(by_bigram, 3)):
            customers = counts - suffix_joiners
            discounted = customers - discount * (customers - joiners)
            bigram_probs = (
                discounted[1:] + backoff_mass[:-1] * root_probs[1:]
            ) / normalizer[:-1]
            weights += (strength + discount * (counts - prefix_joiners))[
                :-1
            ] * bigram_probs
            mean_bigram_probs += bigram_probs
        weights /= strength + counts[:-1]
        scores[block] = np.log10(
            np.where(tokens.followers[block], weights, mean_bigram_probs)
        )
    return scores


def _score(
    model: PitmanYorConfig,
    stored: Inbox,
    rows: Inbox,
    word_ids: Inbox,
    pair_ids: Inbox,
    of_words: Inbox,
    *of_dishes: Inbox,
) -> dict:
    tokens = _ShardTokens(stored, rows)
    counts = of_words.columns[0].astype(np.int64)
    scores = tokens.per_text(
        _compute_log_probs(model, tokens, word_ids, pair_ids, of_words, *of_dishes)
    )
    train_tokens = counts[_ALL]
    vocab_size = counts[_DIFFERENT]
    unigram_log_probs = np.log10((counts + 1) / (train_tokens + vocab_size + 1))
    return {
        "doc_id": tokens.doc_ids,
        "held_out": tokens.held_out,
        "n_tokens": tokens.lengths,
        "n_known": tokens.per_text(counts.clip(max=1).take(tokens.words)),
        "train_tokens": np.full(len(scores), train_tokens),
        "base_score": tokens.per_text(unigram_log_probs.take(tokens.words)),
        "score": scores,
        "perplexity": 10 ** (-scores / tokens.lengths),
    }


def _hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _hash_in_blocks(
        lambda x, y: mix64(mix64(x) + y.view(np.uint64)), first, second
    )


def _hash_in_blocks(
    hash_func: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    hashes = np.empty(len(columns[0]), np.uint64)
    for start in range(0, len(hashes), _BLOCK_TOKENS):
        block = slice(start, start + _BLOCK_TOKENS)
        hashes[block] = hash_func(*(column[block] for column in columns))
    return hashes


def _initial_table_counts(model: PitmanYorConfig, customers: np.ndarray) -> np.ndarray:
    return np.rint(customers**model.discount).astype(np.int64)


def _sum_by_rank(inbox: Inbox, n_columns: int, size: int) -> np.ndarray:
    """Sum each value column by key. Keys must be ranks in ``[0, size)``."""
    sums = np.zeros((n_columns, size), np.int64)
    for row, values in zip(sums, inbox.values):
        np.add.at(row, inbox.keys.view(np.int64), values)
    return sums


def _factorize_ranks(inbox: Inbox, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and each record's index into them. Keys must be in ``[0, size)``."""
    keys = inbox.keys.view(np.int64)
    present = np.zeros(size, bool)
    present[keys] = True
    return np.flatnonzero(present), (np.cumsum(present) - 1).take(keys)


def _gather_counts(
    columns: Iterable[np.ndarray], indices: np.ndarray
) -> list[np.ndarray]:
    """Downcast each count column to the smallest dtype that fits, and gather it at ``indices``."""
    return [
        c.astype(np.min_scalar_type(c.max(initial=0))).take(indices) for c in columns
    ]


def _build_reply_records(senders: np.ndarray, columns: Sequence[np.ndarray]) -> Records:
    return Records(senders, np.zeros(len(senders), np.uint8), columns)


def _build_local_records(shard: int, keys: np.ndarray, *columns: np.ndarray) -> Records:
    return Records(np.full(len(keys), shard, np.int32), keys, columns)


def _encode_log_weights(weights: Sequence[np.ndarray]) -> np.ndarray:
    """Return the log weights as float16 values reinterpreted as uint16."""
    return np.log(np.maximum(weights, 1e-12)).astype(np.float16).view(np.uint16)


def _decode_log_weights(bits: np.ndarray) -> np.ndarray:
    return bits.astype(np.uint16).view(np.float16).astype(np.float64)
