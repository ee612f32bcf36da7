"""Quality filters for texts that are too short, too repetitive, or outliers for their language and source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.frames import (
    WORD_PATTERN,
    let,
    materialize_and_cleanup,
    unwrap_input_columns,
    words,
    wrap_input_columns,
)
from starload.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    with_squared_distance,
)
from starload.operators.joins import lookup
from starload.sources.scratch import delete_materialized

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_upper",
)

# Length-normalized feature expressions, each mapped to its noise floor (the spread always treated as normal).
_FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_upper / word_chars)": 0.04,
    "sqrt(1 - n_letters / word_chars)": 0.06,
    "n_dup_lines / n_lines": 0.10,
    "n_repeat_words / n_words": 0.10,
}
_POOLED_GROUP = "all small groups"


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over the full text. All are 0 for a null text.

    ``word_chars`` counts characters within words, ``n_symbols`` counts characters in ``#*$%&|<>``, and ``n_upper``
    counts the uppercase letters among ``n_letters``. ``n_lines`` counts lines containing a word, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated trigram.
    """
    text = F.coalesce("text", F.lit(""))

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def compute_stats(all_words: Column, lines: Column) -> Column:
        counts = (
            F.size(all_words),
            F.length(F.concat_ws("", all_words)),
            count_chars("#*$%&|<>"),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_trigram_words(all_words),
            F.size(lines),
            count_chars(r"\p{L}\p{M}"),
            count_chars(r"\p{Lu}"),
        )
        return F.struct(
            *(count.cast("long").alias(name) for name, count in zip(STATISTICS, counts))
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Use explode so that the struct is evaluated once per row, however many statistics are referenced downstream.
    stats_df = wrap_input_columns(
        docs,
        counts=F.explode(
            F.zip_with(F.array(words(text)), F.array(lines), compute_stats)
        ),
    )
    return unwrap_input_columns(
        stats_df, **{name: F.col("counts")[name] for name in STATISTICS}
    )


def _count_repeated_trigram_words(all_words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigrams so that duplicates are adjacent."""
    num_trigrams = F.greatest(F.size(all_words) - 2, F.lit(0))

    def build_trigram(word: Column, start: Column) -> Column:
        trigram = F.concat_ws(
            " ", word, F.get(all_words, start + 1), F.get(all_words, start + 2)
        )
        return F.struct(trigram.alias("run"), start.alias("at"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return (trigram["run"] == F.get(trigrams, i - 1)["run"]) | (
                trigram["run"] == F.get(trigrams, i + 1)["run"]
            )

        positions = F.transform(
            F.filter(trigrams, is_duplicate)["at"],
            lambda start: F.array(start, start + 1, start + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return let(
        F.sort_array(F.transform(F.slice(all_words, 1, num_trigrams), build_trigram)),
        count_covered_words,
    )


def evaluate_quality(
    stats_df: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.6,
    confidence: float = 0.9999,
    min_group_size: int = 40,
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and the ``kept`` flag to the output of ``add_text_statistics``.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them
    are in repeated trigrams. The remaining texts are scored by robust Mahalanobis distance within their group, and
    rejected as outliers if the squared distance exceeds the chi-square quantile at ``confidence``.

    Null and empty texts fail. Null is a valid grouping key, and duplicate rows are counted separately. Groups smaller
    than ``min_group_size`` are pooled. If the pool is also too small, its rows get a null distance and are kept.
    """
    base_failed = F.expr(
        f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    group_key = F.to_json(F.struct(*group_by))
    rows = materialize_and_cleanup(
        wrap_input_columns(
            stats_df,
            group=group_key,
            x=F.when(~base_failed, F.array(*map(F.expr, _FEATURES))),
        )
    )

    points = rows.where(F.isnotnull("x")).select("group", "x")
    group_sizes = points.groupBy("group").count()
    scoring_group = F.when(F.col("count") >= min_group_size, F.col("group")).otherwise(
        F.lit(_POOLED_GROUP)
    )
    groups = materialize_and_cleanup(group_sizes.withColumn("judged_in", scoring_group))
    pool_size = (
        groups.where(F.col("judged_in") == _POOLED_GROUP).agg(F.sum("count")).first()[0]
        or 0
    )
    eligible_groups = groups.where(
        (F.col("judged_in") != _POOLED_GROUP) | F.lit(pool_size >= min_group_size)
    ).drop("count")
    pooled = materialize_and_cleanup(
        lookup(points, eligible_groups, ["group"], "inner").select(
            F.col("judged_in").alias("group"), "x"
        )
    )
    fitted = fit_robust_covariance(pooled, list(_FEATURES.values()), support)
    estimates = materialize_and_cleanup(
        lookup(
            eligible_groups,
            fitted.withColumnRenamed("group", "judged_in"),
            ["judged_in"],
        ).drop("judged_in")
    )
    delete_materialized(groups, pooled, fitted)

    scored = with_squared_distance(lookup(rows, estimates, ["group"]), len(_FEATURES))
    is_outlier = F.col("squared_distance") > chi_square_quantile(
        confidence, len(_FEATURES)
    )
    passes_filters = F.isnotnull("x") & ~is_outlier.eqNullSafe(True)
    return unwrap_input_columns(
        scored,
        base_failed=F.isnull("x"),
        distance=F.sqrt("squared_distance"),
        kept=passes_filters,
    )
