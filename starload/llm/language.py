"""Word-based language identification with backoff to progressively shorter character n-grams.

A word seen in the training data of any language is scored by its log frequency in each language. Out-of-vocabulary
words get the mean score of their longest known n-grams (Jauhiainen, Lindén and Jauhiainen, 2016).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.arrays import (
    HashGroups,
    lengths_to_offsets,
    concat_ranges,
    hash_integers,
)
from starload.llm.frames import (
    Columns,
    configure_batch_bytes,
    split_batches,
    extend_batches,
    is_bottom_k_candidate,
)
from starload.llm.texts import (
    RaggedArray,
    code_points,
    normalize_characters,
    hash_spans,
    find_runs,
)
from starload.session import shuffle_partitions

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 5
# Pseudocount for features unseen in a language, normalized by the size of the largest language's sample.
_SMOOTHING_COUNT = 0.2
_MAX_LANGUAGES = 2000


class LanguageProfiles(NamedTuple):
    """Sorted hashes of all known words and n-grams, with their natural-log frequencies per language."""

    languages: tuple[str, ...]
    features: np.ndarray
    log_frequencies: np.ndarray


def fit_language_profiles(
    docs: DataFrame, sample_docs: int = 20_000, sample_chars: int = 12_000_000
) -> LanguageProfiles:
    """Fit word and n-gram frequency profiles for each ``lang`` on a sample of the documents.

    To bound the model size, the ``sample_docs`` and ``sample_chars`` budgets are split evenly across languages, and
    each language exceeds its quota by at most one text. Sampling is hash-based. Rows with a null language or no
    letters are ignored, and duplicate texts are counted once.
    """
    labelled_df = docs.where(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    hashed_df = labelled_df.withColumn("draw", F.xxhash64("text"))
    text_counts = dict(
        hashed_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(_MAX_LANGUAGES + 1)
    )
    languages = sorted(text_counts)
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {_MAX_LANGUAGES} values")
    if not languages:
        return LanguageProfiles(
            (), np.zeros(0, np.uint64), np.zeros((0, 0), np.float32)
        )
    sample_df = _sample_by_language(
        hashed_df,
        text_counts,
        sample_docs // len(languages) + 1,
        sample_chars // len(languages) + 1,
    )
    count_features = partial(_count_features, configure_batch_bytes(docs.sparkSession))
    partial_counts_df = sample_df.mapInArrow(
        count_features, "lang string, level long, feature long, count double"
    )
    counts = (
        partial_counts_df.groupBy("lang", "level", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    lang_indices = pc.index_in(counts["lang"], pa.array(languages)).to_numpy()
    levels = counts["level"].to_numpy()
    features, first_indices, feature_indices = np.unique(
        counts["feature"].to_numpy().view(np.uint64), True, True
    )
    totals = np.ones((_MAX_NGRAM_LENGTH + 1, len(languages)))
    np.add.at(totals, (levels, lang_indices), counts["count"].to_numpy())
    frequencies = np.repeat(
        _SMOOTHING_COUNT / totals.max(axis=1, keepdims=True), len(languages), axis=1
    )
    frequencies = frequencies.astype(np.float32)[levels[first_indices]]
    frequencies[feature_indices, lang_indices] = (
        counts["count"].to_numpy() / totals[levels, lang_indices]
    )
    return LanguageProfiles(tuple(languages), features, np.log(frequencies))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each text, and ``score``, a confidence from 0 to 1.

    Predictions use the full text and no other columns. Null texts and texts without letters get ``und`` with a
    score of 0, as do all texts if the profiles are empty. Ties, such as for an unknown script, resolve to the first
    language in sort order. Duplicate rows get the same prediction.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(tuple(profiles))

    def predict(texts: pa.Array) -> Columns:
        return _predict(texts, LanguageProfiles(*broadcast_profiles.value))

    return extend_batches(
        docs,
        predict,
        "lang_pred string, score double",
        configure_batch_bytes(docs.sparkSession) // 3 + 1,
    )


def _lookup_by_language(entries: Iterable[tuple[str, int]]) -> Column:
    return F.create_map(*(F.lit(item) for entry in entries for item in entry))[
        F.col("lang")
    ]


def _sample_by_language(
    hashed_df: DataFrame, text_counts: dict[str, int], max_docs: int, max_chars: int
) -> DataFrame:
    """Take a bottom-k sample by ``draw`` for each language, given its approximate distinct text count."""
    lang_window = Window.partitionBy("lang").orderBy("draw")
    cutoffs = (
        hashed_df.where(
            is_bottom_k_candidate(
                F.col("draw"), max_docs, _lookup_by_language(text_counts.items())
            )
        )
        .select("lang", "draw", F.length("text").alias("chars"))
        .distinct()
        .withColumn("rank", F.row_number().over(lang_window))
        .where(F.col("rank") <= max_docs)
        .withColumn("chars_before", F.sum("chars").over(lang_window) - F.col("chars"))
        .where(F.col("chars_before") < max_chars)
        .groupBy("lang")
        .agg(F.max("draw"))
        .collect()
    )
    sample_df = hashed_df.where(F.col("draw") <= _lookup_by_language(cutoffs))
    return (
        sample_df.repartition(shuffle_partitions(hashed_df.sparkSession), "draw")
        .distinct()
        .drop("draw")
    )


class _Words:
    """The lowercased words in a batch of texts, tokenized as runs of Unicode letters and marks."""

    def __init__(self, text: RaggedArray) -> None:
        self._letters = normalize_characters(text.items, "LM")
        starts, ends = find_runs(self._letters != 0, text.offsets)
        self.offsets = np.searchsorted(starts, text.offsets)
        self.distinct = HashGroups(hash_spans(self._letters, starts, ends))
        self._starts, self._ends = (
            starts[self.distinct.firsts],
            ends[self.distinct.firsts],
        )

    def grams(self, word_ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and word ID of each n-gram in the given distinct words, padded with a space on each side."""
        starts = self._starts[word_ids]
        ends = self._ends[word_ids]
        offsets = lengths_to_offsets(ends - starts + 2)
        padded = RaggedArray(np.full(offsets[-1], ord(" "), np.uint32), offsets)
        padded.items[concat_ranges(offsets[:-1] + 1, offsets[1:] - 1)] = self._letters[
            concat_ranges(starts, ends)
        ]
        positions = padded.window_starts(length)
        ngram_word_ids = np.repeat(word_ids, np.maximum(padded.lengths - length + 1, 0))
        has_letter = (padded.items[positions] != ord(" ")) | (length > 1)
        return (
            hash_integers(hash_spans(padded.items, positions, positions + length))[
                has_letter
            ],
            ngram_word_ids[has_letter],
        )


def _count_features(
    text_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count features per language. ``level`` is 0 for whole words and n for character n-grams."""
    for batch in split_batches(batches, text_bytes):
        for lang in batch["lang"].unique():
            words = _Words(
                code_points(batch["text"].filter(pc.equal(batch["lang"], lang)))
            )
            all_word_ids = np.arange(len(words.distinct))
            for level in range(_MAX_NGRAM_LENGTH + 1):
                hashes, word_ids = (
                    words.grams(all_word_ids, level)
                    if level
                    else (words.distinct.hashes, all_word_ids)
                )
                features = HashGroups(hashes)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(features)),
                        "level": np.full(len(features), level),
                        "feature": features.hashes.view(np.int64),
                        "count": features.sum(words.distinct.sizes[word_ids]).astype(
                            float
                        ),
                    }
                )


def _lookup_features(
    hashes: np.ndarray, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the known features and their log frequencies."""
    groups = HashGroups(hashes)
    feature_indices = groups.spread(
        np.searchsorted(profiles.features, groups.hashes, "right") - 1
    )
    is_known = profiles.features[feature_indices] == hashes
    return is_known, profiles.log_frequencies[feature_indices[is_known]]


def _score_words(words: _Words, profiles: LanguageProfiles) -> np.ndarray:
    scores = np.zeros((len(words.distinct), len(profiles.languages)), np.float32)
    is_scored, scores[is_scored] = _lookup_features(words.distinct.hashes, profiles)
    for length in range(_MAX_NGRAM_LENGTH, 0, -1):
        hashes, word_ids = words.grams(np.flatnonzero(~is_scored), length)
        is_known, ngram_scores = _lookup_features(hashes, profiles)
        scored_ids, first_indices, counts = np.unique(
            word_ids[is_known], return_index=True, return_counts=True
        )
        scores[scored_ids], is_scored[scored_ids] = (
            np.add.reduceat(ngram_scores, first_indices) / counts[:, None],
            True,
        )
    return scores


def _predict(texts: pa.Array, profiles: LanguageProfiles) -> Columns:
    lang_indices = np.full(len(texts), len(profiles.languages))
    confidence = np.zeros(len(texts))
    valid_rows = np.flatnonzero(
        pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
    )
    if profiles.languages and len(valid_rows):
        words = _Words(code_points(texts.take(valid_rows)))
        scores = _score_words(words, profiles)
        word_ids = words.distinct.spread(np.arange(len(words.distinct)))
        word_counts = np.diff(words.offsets)
        text_indices = np.repeat(np.arange(len(valid_rows)), word_counts)
        totals = np.column_stack(
            [
                np.bincount(text_indices, column[word_ids], len(valid_rows))
                for column in scores.T
            ]
        )
        # Words in a text are highly correlated, so scale the logits to grow only with the square root of word count.
        logits = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(
            np.maximum(word_counts, 1)
        )[:, None]
        lang_indices[valid_rows], confidence[valid_rows] = totals.argmax(
            axis=1
        ), 1 / np.exp(logits).sum(axis=1)
    return {
        "lang_pred": pa.array([*profiles.languages, UNDETERMINED]).take(lang_indices),
        "score": confidence,
    }
