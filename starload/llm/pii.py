"""Pseudonymize PII and secrets with format-preserving surrogates, so that the text stays natural.

Each entity in the corpus maps to one surrogate, derived from a keyed hash. This preserves referential integrity
across documents and formatting variants. A surrogate is regenerated if it collides with another entity's surrogate
or with a real entity in the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.frames import (
    let,
    materialize_and_cleanup,
    materialize_with_metrics,
    unwrap_input_columns,
    wrap_input_columns,
)
from starload.llm.pii_kinds import KINDS, PERSON, PiiKind, swap_given_names
from starload.operators.joins import lookup
from starload.operators.rows import union_all
from starload.sources.scratch import delete_materialized

_WORD_CHAR = r"[\p{LC}\p{N}]"
_ANY_PII_PATTERN = "|".join(
    f"(?:{kind.lead})(?:{kind.value})(?:{kind.tail})" for kind in KINDS
)
MENTION_PATTERN = rf"(?<!{_WORD_CHAR})(?:{_ANY_PII_PATTERN})(?!{_WORD_CHAR})"
# A candidate name token. It consumes only letters, so it never overlaps the start of the next mention.
_NAME_PART = r"\p{Lu}(?:\p{LC}++|(?=['-]\p{Lu}))"
_MENTION_OR_NAME_PART = (
    rf"(?<!{_WORD_CHAR})(?:{_ANY_PII_PATTERN}|{_NAME_PART})(?!{_WORD_CHAR})"
)

# Relax the surrogate format by one more step after this many consecutive collisions.
_ATTEMPTS_PER_LENGTH = 6
_MAX_ATTEMPTS = 100


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace mentions of ``pii_kinds.KINDS`` in ``text`` with surrogates, and list their ``kinds`` in order.

    Surrogates are deterministic for a given ``key``, and differ between two corpora only when an entity collides
    with one present in just one of them. Keep the key secret: anyone who has it can test guesses about the original
    values. Person names are detected as a title or known given name followed by a family name. Once a name is
    detected, its parts are also replaced elsewhere in the same text, each counting as a separate mention. Other
    standalone names are left unchanged.

    Texts without mentions, including null and empty ones, pass through unchanged. IDs are ignored, and duplicate
    rows produce the same text. If two entities collide on a surrogate, the one that sorts first keeps it. Texts
    are never truncated.
    """
    if not key:
        raise ValueError("The key must not be empty")
    rows = materialize_and_cleanup(_find_mentions(docs))
    parsed = materialize_and_cleanup(
        _parse_mentions(
            rows.select("row", F.posexplode("mentions").alias("place", "mention"))
        )
    )
    mentions = parsed.where(F.isnotnull("kind"))
    name_candidates = parsed.where(F.isnull("kind"))
    surrogates = _assign_surrogates(mentions.select("kind", "identity").distinct(), key)

    formatted = _dispatch_by_kind(
        lambda kind: kind.spelling.restyle(F.col("value"), F.col("surrogate"))
    )
    replacement = F.concat(
        swap_given_names(F.col("lead"), key), formatted, "tail"
    ).alias("replacement")
    edits = lookup(mentions, surrogates, ["kind", "identity"]).select(
        "row", "place", "mention", "kind", replacement
    )
    edits = edits.unionByName(
        _propagate_name_surrogates(
            name_candidates.select("row", "place", "mention"), edits
        )
    )
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("place", "kind", "replacement"))
    )
    edits_by_row = materialize_and_cleanup(
        edits.groupBy("row").agg(sorted_edits.alias("edits"))
    )
    delete_materialized(parsed, surrogates)

    name_aware_segments = F.when(
        F.col("names_people"), F.split("given.text", _MENTION_OR_NAME_PART)
    )
    segments = name_aware_segments.otherwise(F.split("given.text", MENTION_PATTERN))
    text_parts = F.zip_with(
        segments,
        "edits.replacement",
        lambda segment, new_text: F.concat_ws("", segment, new_text),
    )
    changed = rows.where(F.size("mentions") > 0).join(edits_by_row, "row")
    unchanged = unwrap_input_columns(
        rows.where(F.size("mentions") == 0),
        text=F.col("given.text"),
        kinds=F.col("mentions"),
    )
    return unwrap_input_columns(
        changed, text=F.array_join(text_parts, ""), kinds=F.array_compact("edits.kind")
    ).union(unchanged)


def _find_mentions(docs: DataFrame) -> DataFrame:
    """Add a row ID and extract ``mentions``, including capitalised words when ``names_people`` is true."""

    def extract_matches(pattern: str) -> Column:
        return F.regexp_extract_all(
            F.coalesce("given.text", F.lit("")), F.lit(pattern), 0
        )

    expanded_mentions = F.when(
        F.col("names_people"), extract_matches(_MENTION_OR_NAME_PART)
    ).otherwise(F.col("mentions"))
    return (
        wrap_input_columns(docs, row=F.monotonically_increasing_id())
        .withColumn("mentions", extract_matches(MENTION_PATTERN))
        .withColumn(
            "names_people",
            F.exists(
                "mentions", lambda mention: mention.rlike(_full_match_pattern(PERSON))
            ),
        )
        .withColumn("mentions", expanded_mentions)
    )


def _propagate_name_surrogates(
    name_candidates: DataFrame, edits: DataFrame
) -> DataFrame:
    """Reuse full-name replacements for standalone name parts in the same text.

    Unmatched words are left unchanged and get a null ``kind``.
    """
    token_arrays = (
        F.regexp_extract_all(name, F.lit(_NAME_PART), 0).alias(name)
        for name in ("mention", "replacement")
    )
    name_parts = (
        edits.where(F.col("kind") == PERSON.name)
        .select("row", "kind", F.inline(F.arrays_zip(*token_arrays)))
        .where("mention != replacement")
        .groupBy("row", "mention", "kind")
        .agg(F.min("replacement").alias("replacement"))
    )
    joined = name_candidates.join(name_parts, ["row", "mention"], "left")
    return joined.withColumn("replacement", F.coalesce("replacement", "mention"))


def _full_match_pattern(kind: PiiKind) -> str:
    return f"^({kind.lead})({kind.value})({kind.tail})$"


def _dispatch_by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind.name, build_expr(kind)) for kind in KINDS)
    )


def _parse_mentions(mentions: DataFrame) -> DataFrame:
    """Parse each ``mention`` into lead, value and tail, and add its ``kind`` and normalized value (``identity``)."""

    def extract_group(group_index: int) -> Column:
        return _dispatch_by_kind(
            lambda kind: F.regexp_extract(
                "mention", _full_match_pattern(kind), group_index
            )
        )

    kind_name = F.coalesce(
        *(
            F.when(F.col("mention").rlike(_full_match_pattern(kind)), kind.name)
            for kind in KINDS
        )
    )
    parsed = mentions.withColumn("kind", kind_name).withColumns(
        {"lead": extract_group(1), "value": extract_group(2), "tail": extract_group(3)}
    )
    return parsed.withColumn(
        "identity",
        _dispatch_by_kind(lambda kind: kind.spelling.identity(F.col("value"))),
    )


def _generate_surrogate(key: str, attempt: int) -> Column:
    # Hash the key because query plans expose literals. The hash can still reproduce the surrogates, so protect plan logs.
    key_hash = F.lit(hashlib.sha256(f"surrogates:{key}".encode()).hexdigest())
    seed = F.sha2(
        F.concat(
            key_hash,
            F.sha2(F.concat_ws(":", key_hash, F.lit(attempt), "kind", "identity"), 256),
        ),
        256,
    )
    slack = F.lit(attempt // _ATTEMPTS_PER_LENGTH)
    return let(
        seed,
        lambda bound_seed: _dispatch_by_kind(
            lambda kind: kind.invent(F.col("identity"), bound_seed, slack)
        ),
    )


def _assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each ``kind`` and ``identity`` a unique ``surrogate`` that does not collide with a real identity."""
    pending = entities = materialize_and_cleanup(entities)
    attempt_results = []
    for attempt in range(_MAX_ATTEMPTS):
        assigned = [candidates.where("granted") for candidates in attempt_results]
        reserved = [
            entities.toDF("kind", "surrogate"),
            *(candidates.select("kind", "surrogate") for candidates in assigned),
        ]
        # Reserved values have a null identity, so they sort ahead of every candidate.
        collision_window = Window.partitionBy("kind", "surrogate").orderBy("identity")
        candidates, metrics = materialize_with_metrics(
            union_all(
                [
                    pending.withColumn("surrogate", _generate_surrogate(key, attempt)),
                    *reserved,
                ]
            )
            .withColumn("granted", F.row_number().over(collision_window) == 1)
            .where(F.isnotnull("identity")),
            refused=F.count_if(~F.col("granted")),
        )
        attempt_results.append(candidates)
        if not metrics["refused"]:
            surrogates = materialize_and_cleanup(
                union_all(attempt_results).where("granted").drop("granted")
            )
            delete_materialized(entities, *attempt_results)
            return surrogates
        pending = candidates.where("NOT granted").select("kind", "identity")
    raise RuntimeError(
        f"{metrics['refused']} entities found no free surrogate in {_MAX_ATTEMPTS} draws"
    )
