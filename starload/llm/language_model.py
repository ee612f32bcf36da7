"""Score texts with a Kneser-Ney n-gram model of the corpus, implemented as a weighted automaton with failure arcs.

States represent histories and arcs represent observed n-grams. A failure arc, weighted by the backoff weight, links
each history to the next shorter one (Allauzen, Mohri and Roark, 2003). The model is unpruned and too large for a
single machine, so each block of documents fetches the counts for its own n-grams and builds only the part of the
automaton reachable from its texts.

Counts are aggregated from the highest order down. Each n-gram is credited to one block that has it in its training
data, and that block contributes it to the statistics of its prefix and suffix (n-1)-grams. This avoids skew: the
many continuations of a frequent word are counted without being shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import (
    HashGroups,
    hash_windows,
    lengths_to_offsets,
    concat_ranges,
)
from starload.llm.blocks import Block, BlockStore
from starload.llm.frames import Columns
from starload.llm.parcels import Records, unpack
from starload.llm.texts import hash_words

_RESULT_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)

# Hash of the end-of-text token, which also serves as the history of the first word.
_BOUNDARY_TOKEN = 0x6A09E667F3BCC908
# Fallback discount for orders with too few n-grams to estimate one.
_DEFAULT_DISCOUNT = 0.75
# A block's tokens are split into lanes of this length, which the automaton processes together in vectorized steps.
_LANE_LENGTH = 64
_PARCELS_PER_BATCH = 32


def score_texts(
    docs: DataFrame, held_out: Column | None = None, order: int = 3
) -> DataFrame:
    """Train an n-gram model of the given ``order`` on documents that are not ``held_out``, then score all documents.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Adds ``held_out``,
    ``n_tokens``, ``n_known`` (the text's tokens seen in training), ``train_tokens``, ``score`` (log10 probability
    of the text) and ``base_score`` (log10 probability under an add-one unigram model). All out-of-vocabulary
    words share one extra vocabulary entry. N-grams are compared by 64-bit hash.

    A null or empty text contains only the end token. A null ``held_out`` is treated as false, and duplicate rows are
    counted separately. Both scores are 0 if there is no training text. Texts are never truncated.
    """
    if order < 1:
        raise ValueError("order must be positive")
    corpus = BlockStore.of(
        docs.withColumn(
            "held_out", F.lit(False) if held_out is None else held_out.eqNullSafe(True)
        )
    )
    counts: list[DataFrame] = []
    for length in range(order, 0, -1):
        estimated_bytes = (1 if length == 1 else 3) * corpus.text_bytes
        counts.insert(
            0,
            corpus.ask(
                partial(_build_ngram_requests, length),
                _aggregate_ngram_counts,
                *counts[:1],
                size=estimated_bytes,
            ),
        )
    return corpus.extend(
        partial(_score_block, [_totals(counts_df) for counts_df in counts]),
        _RESULT_SCHEMA,
        *counts,
    )


class _Tokens:
    """A block's tokens, with a boundary token at both ends of each text. The leading boundary is not predicted."""

    def __init__(self, block: Block) -> None:
        words = hash_words(block.rows["text"], fold_case=True)
        self.offsets = lengths_to_offsets(words.lengths + 2)
        self.hashes = np.insert(
            words.items, np.repeat(words.offsets, 2)[1:-1], _BOUNDARY_TOKEN
        )
        self.trains = np.repeat(
            ~block.rows["held_out"].to_numpy(zero_copy_only=False), words.lengths + 2
        )
        self.trains[self.offsets[:-1]] = False

    def too_early(self, length: int) -> np.ndarray:
        """Return the positions too close to the start of a text to end an n-gram of this length."""
        return concat_ranges(
            self.offsets[:-1],
            np.minimum(self.offsets[:-1] + length - 1, self.offsets[1:]),
        )

    def grams(self, length: int) -> HashGroups:
        """Group positions by the n-gram ending there. ``too_early`` positions form an uncounted sentinel group."""
        keys = np.empty_like(self.hashes)
        keys[length - 1 :] = hash_windows(self.hashes, length)
        keys[self.too_early(length)] = 0
        return HashGroups(keys)


def _build_ngram_requests(
    length: int, block: Block, longer: Records | None = None
) -> Records:
    """Compute a block's partial aggregates for each of its n-grams.

    ``count`` is the continuation count (distinct preceding tokens), or the raw count if the n-gram is of the
    highest order or starts a text. ``followers`` is the number of n-grams that extend it by one token, and
    ``mass`` is the sum of their counts.
    """
    tokens = _Tokens(block)
    ngrams = tokens.grams(length)
    if longer is None:
        contributions = {"count": tokens.trains.copy()}
        contributions["count"][tokens.too_early(length)] = False
    else:
        credited_ids = np.flatnonzero(longer["credited"])
        credited_ends = tokens.grams(length + 1).firsts.take(credited_ids)
        count = np.zeros_like(tokens.trains)
        mass = np.zeros(len(tokens.hashes), np.int64)
        first_ngram_ends = (tokens.offsets[:-1] + length - 1)[
            np.diff(tokens.offsets) >= length
        ]
        count[credited_ends], count[first_ngram_ends] = (
            True,
            tokens.trains[first_ngram_ends],
        )
        mass[credited_ends - 1] = longer["count"].take(credited_ids)
        contributions = {"count": count, "followers": mass > 0, "mass": mass}
    if length == 1:
        contributions["occurrences"] = tokens.trains
    return {
        "key": ngrams.hashes,
        **{name: ngrams.sum(values) for name, values in contributions.items()},
    }


def _aggregate_ngram_counts(shares: Records) -> Records:
    ngrams = HashGroups(shares["key"])
    stat_columns = [
        name for name in ("count", "followers", "mass", "occurrences") if name in shares
    ]
    totals = {name: ngrams.spread(ngrams.sum(shares[name])) for name in stat_columns}
    return {**totals, "credited": ngrams.first_among(shares["count"] > 0)}


class _NGramTotals(NamedTuple):
    """Aggregate statistics over all distinct n-grams of one order."""

    distinct: int
    counted_once: int
    counted_twice: int
    mass: int
    occurrences: int

    @property
    def discount(self) -> float:
        """The absolute discount subtracted from each count for backoff (Ney, Essen and Kneser, 1994)."""
        if not (self.counted_once and self.counted_twice):
            return _DEFAULT_DISCOUNT
        return self.counted_once / (self.counted_once + 2 * self.counted_twice)


def _totals(counts_df: DataFrame) -> _NGramTotals:
    def compute_subtotals(ngrams: Records) -> dict[str, int]:
        counts = ngrams["count"][ngrams["credited"]]
        occurrences = (
            ngrams["occurrences"][ngrams["credited"]].sum()
            if "occurrences" in ngrams
            else 0
        )
        return _NGramTotals(
            len(counts),
            (counts == 1).sum(),
            (counts == 2).sum(),
            counts.sum(),
            occurrences,
        )._asdict()

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                batch.slice(offset, _PARCELS_PER_BATCH)
                for offset in range(0, len(batch), _PARCELS_PER_BATCH)
            )
            yield pa.RecordBatch.from_pylist(
                [compute_subtotals(unpack(chunk)) for chunk in chunks]
            )

    subtotals_df = counts_df.mapInArrow(
        aggregate_batches, ", ".join(f"`{name}` long" for name in _NGramTotals._fields)
    )
    return _NGramTotals(
        *(
            total or 0
            for total in subtotals_df.agg(*map(F.sum, _NGramTotals._fields)).first()
        )
    )


class _Automaton:
    """The states and arcs reachable from a block's texts. Weights are log10 probabilities.

    State 0 is the empty history and has an arc for every word, including unknown ones. Word IDs are local to the block.
    """

    def __init__(
        self, tokens: _Tokens, totals: Sequence[_NGramTotals], counts: Sequence[Records]
    ) -> None:
        arcs, failure_arcs = [], []
        # These variables describe the (n-1)-grams in each iteration, starting with the empty n-gram.
        ngram_ids = np.zeros(len(tokens.hashes), np.int32)
        state_offset = 0
        fallback_states = np.zeros(1, np.int64)
        mass = np.array([totals[0].mass])
        followers = np.array([totals[0].distinct])
        probs = 1 / (followers + 1)
        for length, (stats, order_totals) in enumerate(zip(counts, totals), 1):
            ngrams = tokens.grams(length)
            positions = ngrams.firsts
            history, suffix = (
                ngram_ids.take(ends).astype(np.int64)
                for ends in (positions - 1, positions)
            )
            is_highest_order = length == len(counts)
            if length == 1 or not is_highest_order:
                ngram_ids = ngrams.spread(np.arange(len(ngrams), dtype=np.int32))
            if length == 1:
                self.words = ngram_ids
                self._word_count = len(ngrams)

            backoff = np.divide(
                order_totals.discount * followers,
                mass,
                out=np.ones(len(mass)),
                where=mass > 0,
            )
            discounted_probs = np.maximum(
                stats["count"] - order_totals.discount, 0
            ) / np.maximum(mass, 1).take(history)
            probs = discounted_probs + backoff.take(history) * probs.take(suffix)
            next_state_offset = state_offset + len(mass)
            targets = (
                state_offset + suffix
                if is_highest_order
                else next_state_offset + np.arange(len(ngrams))
            )
            arc_keys = self._label(state_offset + history, self.words.take(positions))
            seen = np.flatnonzero((stats["count"] > 0) | (length == 1))
            arcs.append(
                (arc_keys.take(seen), targets.take(seen), np.log10(probs.take(seen)))
            )
            failure_arcs.append((fallback_states, np.log10(backoff)))
            if not is_highest_order:
                state_offset, fallback_states = next_state_offset, state_offset + suffix
                mass = stats["mass"]
                followers = stats["followers"]

        arc_keys, self._targets, self._weights = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(arc_keys)
        self._fallbacks, self._backoffs = map(np.concatenate, zip(*failure_arcs))

    def _label(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        return states * self._word_count + word_ids

    def _step(
        self, states: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, backing off to shorter histories until a matching arc is found."""
        weights = np.zeros(len(states))
        arc_indices = self._arcs.get_indexer(self._label(states, word_ids))
        while len(unmatched := np.flatnonzero(arc_indices < 0)):
            weights[unmatched] += self._backoffs[states[unmatched]]
            states[unmatched] = self._fallbacks[states[unmatched]]
            arc_indices[unmatched] = self._arcs.get_indexer(
                self._label(states[unmatched], word_ids[unmatched])
            )
        return self._targets.take(arc_indices), weights + self._weights.take(
            arc_indices
        )

    def read(self, word_ids: np.ndarray, context_size: int) -> np.ndarray:
        """Return each word's weight, scanning left to right. The end of one text transitions to the start of the next.

        A state depends only on the last ``context_size`` words, so each lane replays those to find its initial state.
        """
        lane_starts = np.arange(0, len(word_ids), _LANE_LENGTH)
        padded = np.pad(
            word_ids, (context_size, _LANE_LENGTH), constant_values=self.words[0]
        )
        states = np.zeros(len(lane_starts), np.int64)
        weights = np.empty((context_size + _LANE_LENGTH, len(lane_starts)))
        for step in range(context_size + _LANE_LENGTH):
            states, weights[step] = self._step(states, padded[lane_starts + step])
        return weights[context_size:].T.ravel()[: len(word_ids)]


def _score_block(
    totals: Sequence[_NGramTotals], block: Block, *counts: Records
) -> Columns:
    tokens = _Tokens(block)
    automaton = _Automaton(tokens, totals, counts)
    word_ids = np.delete(automaton.words, tokens.offsets[:-1])
    lengths = np.diff(tokens.offsets) - 1
    starts = lengths_to_offsets(lengths)[:-1]
    occurrences = counts[0]["occurrences"]
    unigram_totals = totals[0]
    unigram_log_probs = np.log10(
        (occurrences + 1) / (unigram_totals.occurrences + unigram_totals.distinct + 1)
    )
    return {
        "n_tokens": lengths,
        "n_known": np.add.reduceat(
            (occurrences > 0).take(word_ids), starts, dtype=np.int64
        ),
        "train_tokens": np.full(len(lengths), unigram_totals.occurrences),
        "base_score": np.add.reduceat(unigram_log_probs.take(word_ids), starts),
        "score": np.add.reduceat(automaton.read(word_ids, len(counts) - 1), starts),
    }
