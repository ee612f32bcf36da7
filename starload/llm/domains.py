"""Naive Bayes classifier that predicts per-domain probabilities for each document."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.frames import (
    let,
    is_bottom_k_candidate,
    materialize_and_cleanup,
    materialize_with_metrics,
    unwrap_input_columns,
    words,
    wrap_input_columns,
)
from starload.sources.scratch import delete_materialized

_MAX_DOMAINS = 1000
# Feature selection thresholds: a term's minimum document frequency and log-likelihood ratio against chance.
_FEWEST_EXAMPLES, _LEAST_SIGNIFICANCE = 3, 9
# Synthetic term for texts that are far more repetitive than prose. Its spaces prevent collisions with real tokens.
_LOW_DIVERSITY_TERM = "few distinct words"


@dataclass(frozen=True)
class DomainClassifier:
    """Per-domain intercepts (the log probability of a text with none of the ``terms``) and additive term weights."""

    terms: list[str]
    intercepts: dict[str, float]
    weights: dict[str, list[float]]

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, the word count, and ``posterior``, a map from each domain to its probability.

        Texts are never truncated. Null or empty texts have no tokens or terms. With no domains, the map is empty.
        """
        vocabulary = _array_literal(self.terms, "string")

        def compute_posterior(term_indices: Column) -> Column:
            # Terms are highly correlated, so damp the scores by the square root of the term count.
            scores = [
                F.aggregate(
                    term_indices,
                    F.lit(intercept),
                    _make_weight_accumulator(self.weights[domain]),
                )
                / F.sqrt(F.size(term_indices) + 1)
                for domain, intercept in self.intercepts.items()
            ]
            return F.map_from_arrays(
                _array_literal(list(self.intercepts), "string"),
                _softmax(F.array(*scores)),
            )

        def predict(all_words: Column) -> Column:
            known_terms = F.filter(
                _extract_terms(all_words), lambda term: term.isin(self.terms)
            )
            term_indices = F.transform(
                known_terms,
                lambda term: F.array_position(vocabulary, term).cast("int") - 1,
            )
            return F.struct(
                F.size(all_words).cast("long").alias("tokens"),
                let(term_indices, compute_posterior).alias("posterior"),
            )

        # Use a generator (explode) so the struct is evaluated once, however often its fields are referenced.
        predictions_df = wrap_input_columns(
            docs, judged=F.explode(F.transform(F.array(words("text")), predict))
        )
        return unwrap_input_columns(
            predictions_df,
            n_tokens=F.col("judged.tokens"),
            posterior=F.col("judged.posterior"),
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 1200,
) -> DomainClassifier:
    """Fit a classifier on the ``domain`` column of ``labels``, joined to the documents on ``doc_id``.

    At most ``max_examples`` labels are sampled by id hash. The ``max_terms`` budget is split evenly across domains,
    and each domain selects its most significantly overrepresented terms. Labels that contain a null or have no
    matching document are ignored, and duplicate rows count once.
    """
    matched_labels = (
        labels.select("doc_id", "domain")
        .dropna()
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    (valid_labels, metrics), id_hash = materialize_with_metrics(
        matched_labels, count=F.count("*")
    ), F.xxhash64("doc_id")
    candidates = valid_labels.where(
        is_bottom_k_candidate(id_hash, max_examples, metrics["count"])
    )
    sample = materialize_and_cleanup(
        candidates.orderBy(id_hash, "domain").limit(max_examples)
    )
    domain_sizes = dict(sorted(sample.groupBy("domain").count().collect()))
    if len(domain_sizes) > _MAX_DOMAINS:
        raise ValueError(f"The labels name more than {_MAX_DOMAINS} domains")
    term_counts = (
        _select_discriminative_terms(
            docs, sample, domain_sizes, max_terms // len(domain_sizes)
        )
        if domain_sizes
        else {}
    )
    delete_materialized(valid_labels, sample)

    n_examples = sum(domain_sizes.values())
    intercepts, weights = {}, {}
    for domain, size in domain_sizes.items():
        # Smooth each per-domain term rate with one pseudo-example at the overall rate.
        rates = [
            (counts.get(domain, 0) + sum(counts.values()) / (n_examples + 1))
            / (size + 1)
            for counts in term_counts.values()
        ]
        # Terms tend to co-occur, so floor the probability of having none at the lowest rate the sample can resolve.
        log_prob_no_terms = max(
            sum(math.log1p(-rate) for rate in rates), -math.log(size + 1)
        )
        intercepts[domain] = math.log(size / n_examples) + log_prob_no_terms
        weights[domain] = [math.log(rate) - math.log1p(-rate) for rate in rates]
    return DomainClassifier(list(term_counts), intercepts, weights)


def _select_discriminative_terms(
    docs: DataFrame,
    sample: DataFrame,
    domain_sizes: dict[str, int],
    terms_per_domain: int,
) -> dict[str, dict[str, int]]:
    """Return per-domain document counts for the selected terms, in descending order of total frequency."""
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = examples.groupBy("doc_id", "domain").agg(F.max("text").alias("text"))
    occurrences = texts.select(
        "domain", F.explode(let(words("text"), _extract_terms)).alias("term")
    )
    counts = occurrences.groupBy("term", "domain").count()
    counts_by_domain = F.map_from_entries(F.collect_list(F.struct("domain", "count")))
    term_stats = counts.groupBy("term").agg(
        counts_by_domain.alias("seen"), F.sum("count").alias("total")
    )

    domain_size = F.create_map(
        *(F.lit(value) for entry in domain_sizes.items() for value in entry)
    )[F.col("domain")]
    background_size = sum(domain_sizes.values()) - domain_size
    expected = (
        (F.col("total") - F.col("count") + 1) * domain_size / (background_size + 1)
    )
    significance = (
        F.col("count") * F.log(F.col("count") / expected) - F.col("count") + expected
    )
    top_terms = (
        term_stats.where(F.col("total") >= _FEWEST_EXAMPLES)
        .select("*", F.explode("seen").alias("domain", "count"))
        .where((F.col("count") > 4 * expected) & (significance > _LEAST_SIGNIFICANCE))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("domain").orderBy(significance.desc(), "term")
            ),
        )
        .where(F.col("rank") <= terms_per_domain)
    )
    return {
        row.term: row.seen
        for row in sorted(top_terms.collect(), key=lambda row: (-row.total, row.term))
    }


def _extract_terms(all_words: Column) -> Column:
    def flag_low_diversity(distinct_words: Column) -> Column:
        is_low_diversity = F.size(distinct_words) < F.sqrt(F.size(all_words))
        return F.when(
            is_low_diversity, F.array_append(distinct_words, _LOW_DIVERSITY_TERM)
        ).otherwise(distinct_words)

    return let(F.array_distinct(all_words), flag_low_diversity)


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _make_weight_accumulator(
    weights: list[float],
) -> Callable[[Column, Column], Column]:
    return lambda acc, term_idx: acc + _array_literal(weights, "double")[term_idx]


def _softmax(scores: Column) -> Column:
    def normalize(exp_scores: Column) -> Column:
        return F.transform(
            exp_scores,
            lambda score: score
            / F.aggregate(exp_scores, F.lit(0.0), lambda acc, x: acc + x),
        )

    exp_scores = let(
        scores.cast("array<double>"),
        lambda logits: F.transform(logits, lambda x: F.exp(x - F.array_max(logits))),
    )
    return let(exp_scores, normalize)
