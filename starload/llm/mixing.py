"""Assign per-document sampling rates so that each domain's expected token count matches its target.

Documents are soft-assigned to domains by their posteriors, so upsampling one domain slightly upsamples the others.
The rates solve this bounded least-squares problem by projected gradient descent, starting from a uniform rate.
Residuals are preconditioned with the inverse of the domain overlap matrix, so small domains converge as fast as
large ones.

The gradient for each rate is the dot product of the document's posterior with one short vector. Rates are therefore
never stored: each iteration recomputes them from the previous vectors and collects only a few sums per domain.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.frames import (
    materialize_and_cleanup,
    unwrap_input_columns,
    wrap_input_columns,
)

# Rates at a bound may be unable to move, so each step tries these weights on their overlaps. 1 always reduces the loss.
_PINNED_WEIGHTS = (1, 0.25, 0.05, 0.01, 1e-4)
# Early-stopping threshold: a smaller relative reduction in loss indicates that the targets are infeasible.
_MIN_IMPROVEMENT = 0.01


def mix_to_targets(
    classified_df: DataFrame,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    *,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Add ``rate``, from 0 to ``max_rate``, and ``copies``, the rate stochastically rounded using a hash of ``doc_id``.

    ``classified_df`` must have ``n_tokens`` and a ``posterior`` map from domain to probability. ``targets`` gives each
    domain's weight in ``total_tokens``, which defaults to the input token count. Iteration stops when each domain's
    error is within ``tolerance`` relative to that total, or when progress stalls because the targets are infeasible.

    Targets with no matching documents are dropped and the rest renormalized. Domains without a target are
    unconstrained. Nulls are treated as 0, so documents without tokens or a posterior have no effect. Rows with the
    same ID and posterior get the same copy count. Empty input produces empty output.
    """
    if not targets or min(targets.values()) < 0 or max_rate <= 0:
        raise ValueError(
            "Expected at least one target, no negative weight and a positive max_rate"
        )
    domain_probs = F.array(
        *(
            F.coalesce(F.try_element_at("posterior", F.lit(domain)), F.lit(0.0))
            for domain in targets
        )
    )
    wrapped_df = materialize_and_cleanup(
        wrap_input_columns(
            classified_df,
            tokens=F.coalesce("n_tokens", F.lit(0)).cast("double"),
            shares=domain_probs,
        )
    )
    rate = _fit_rates(
        wrapped_df,
        np.array(list(targets.values()), float),
        total_tokens,
        max_rate,
        tolerance,
    )
    uniform_noise = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "given.doc_id"), 11) / 2.0**53
    )
    rates_df = wrapped_df.withColumn("rate", rate)
    return unwrap_input_columns(
        rates_df,
        rate=F.col("rate"),
        copies=F.floor(F.col("rate") + uniform_noise).cast("int"),
    )


def repeat_by_copies(mixture_df: DataFrame) -> DataFrame:
    """Build the sampled dataset by repeating each row ``copies`` times."""
    return unwrap_input_columns(
        wrap_input_columns(
            mixture_df, copy=F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        )
    )


def _fit_rates(
    df: DataFrame,
    weights: np.ndarray,
    total_tokens: float | None,
    max_rate: float,
    tolerance: float,
) -> Column:
    tokens = F.col("tokens")
    num_domains = len(weights)
    domain_tokens = [tokens * F.col("shares")[domain] for domain in range(num_domains)]
    sums = _sum_by_domain(df, [tokens, *domain_tokens], num_domains)
    available_tokens = sums[0, -1]
    domain_totals = sums[0, :-1]
    overlaps = sums[1:, :-1]
    weights = np.where(domain_totals > 0, weights, 0)
    if not weights.any():
        return F.lit(min(1.0, max_rate))
    token_budget = available_tokens if total_tokens is None else total_tokens
    target_tokens = token_budget * weights / weights.sum()
    preconditioner = _pseudo_inverse(overlaps)

    initial_rate = min(token_budget / available_tokens, max_rate)
    steps = []
    residual, improvement = initial_rate * domain_totals - target_tokens, 1.0
    while improvement >= _MIN_IMPROVEMENT and np.abs(
        overlaps @ preconditioner @ residual
    ).max() > tolerance * max(token_budget, 1):
        rates_df = df.withColumn(
            "rate", _apply_gradient_steps(F.lit(initial_rate), steps, max_rate)
        )
        pinned_overlaps = _sum_by_domain(
            rates_df.where(F.col("rate").isin(0, max_rate)), domain_tokens, num_domains
        )[:, :-1]
        candidate_steps = [
            _pseudo_inverse(overlaps - (1 - weight) * pinned_overlaps) @ residual
            for weight in _PINNED_WEIGHTS
        ]
        expected_tokens = [
            tokens * _apply_gradient_steps(F.col("rate"), [step], max_rate)
            for step in candidate_steps
        ]
        residuals = (
            _sum_by_domain(rates_df, expected_tokens, num_domains)[:, :-1]
            - target_tokens
        )
        losses = [error @ preconditioner @ error for error in residuals]
        steps.append(candidate_steps[np.argmin(losses)])
        residual, improvement = residuals[np.argmin(losses)], 1 - min(losses) / (
            residual @ preconditioner @ residual
        )
    return _apply_gradient_steps(F.lit(initial_rate), steps, max_rate)


def _pseudo_inverse(overlaps: np.ndarray) -> np.ndarray:
    """Invert the overlap matrix, ignoring directions in which the posteriors cannot distinguish the domains."""
    return np.linalg.pinv(overlaps, rcond=1e-9, hermitian=True)


def _apply_gradient_steps(
    rate: Column, steps: Sequence[np.ndarray], max_rate: float
) -> Column:
    """Apply gradient descent steps to ``rate``, clipping it to ``[0, max_rate]`` after each step."""

    def apply_step(current_rate: Column, step: Column) -> Column:
        gradient = F.aggregate(
            F.zip_with("shares", step, lambda a, b: a * b),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        return F.least(
            F.greatest(current_rate - gradient, F.lit(0.0)), F.lit(float(max_rate))
        )

    step_vectors = F.from_json(
        F.lit(json.dumps([step.tolist() for step in steps])), "array<array<double>>"
    )
    return F.aggregate(step_vectors, rate.cast("double"), apply_step)


def _sum_by_domain(
    df: DataFrame, measures: Sequence[Column], num_domains: int
) -> np.ndarray:
    """Return one row per measure with its posterior-weighted sum for each domain, followed by its unweighted sum."""
    names = [f"amount_{index}" for index in range(len(measures))]
    measures_df = df.select(
        "shares", *(measure.alias(name) for measure, name in zip(measures, names))
    )
    factors = [*(f"shares[{domain}]" for domain in range(num_domains)), "1"]
    sums_df = measures_df.selectExpr(
        *(
            f"coalesce(sum({name} * {factor}), 0)"
            for name in names
            for factor in factors
        )
    )
    return np.array(sums_df.first()).reshape(len(measures), num_domains + 1)
