"""Entity resolution for customer accounts that belong to the same person but have different emails."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.edits import explode_edit_positions
from starload.functions.text import fingerprint, full_name, loose_key, phone_key
from starload.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from starload.operators.joins import lookup
from starload.operators.ordering import number_rows
from starload.operators.rows import union_all
from starload.schema import CUSTOMER_DIM, STAGED_SALES
from starload.sources.locations import read_table
from starload.sources.scratch import materialize

_MATCH_COLUMNS = ("customer_name", "phone_number", "address", "zip_code")

# Two accounts match if, for any rule, the exact fields (first) are equal and the fuzzy field (last) is within one edit.
_MATCH_RULES = (
    (("phone",), "name"),
    (("mailbox",), "name"),
    (("street", "zip"), "name"),
    (("name", "zip"), "phone"),
    (("name", "zip"), "street"),
)

_KEY_TYPE = "struct<block: bigint, spelling: bigint>"
# Two names with the same email are treated as equivalent if they are within this edit distance.
_MAX_EDIT_DISTANCE = 2

# Address words and their standard abbreviations.
_ABBREVIATIONS = {
    "apartment": "apt",
    "avenue": "ave",
    "court": "ct",
    "lane": "ln",
    "road": "rd",
    "street": "st",
}

# Maps accented letters in the Latin-1 and Latin Extended-A blocks to their base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xE0, 0x180))
    if (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def fuzzy_customer_matching(spark: SparkSession, location: str) -> DataFrame:
    """Return the stored and staged accounts that likely belong to the same person as another account.

    Each email is matched on its stored attributes and on every staged version of them. Every rule requires nearly
    identical names, so relatives who share a phone or an address are not merged. Matching is transitive, except
    through an email used under unrelated names (``is_shared``): its versions are matched independently, and it is
    listed with every person who has used it.

    ``person_no`` identifies the person, ``accounts`` counts their emails, and ``person_email`` is the smallest of
    these, with shared emails sorted last. Attributes come from the stored record if it belongs to the person, and
    otherwise from the latest staged record, in which case ``customer_id`` is null.
    """
    stored = read_table(spark, location, CUSTOMER_DIM).select(
        "email", *_MATCH_COLUMNS, "customer_id"
    )
    staged = (
        read_table(spark, location, STAGED_SALES)
        .withColumn("customer_name", full_name("first_name", "last_name"))
        .select("email", *_MATCH_COLUMNS, "line_id")
    )
    versions = materialize(
        union_all([stored, staged])
        .where(F.trim("email") != "")
        .groupBy("email", *_MATCH_COLUMNS)
        .agg(
            F.max("customer_id").alias("customer_id"), F.max("line_id").alias("line_id")
        )
    )
    flagged_versions = lookup(
        versions, _find_shared_emails(versions), ["email"]
    ).fillna({"is_shared": False})
    records = number_rows(
        flagged_versions, "item", ["is_shared", "email", *_MATCH_COLUMNS]
    )

    preferred_details = F.max_by(
        F.struct("customer_id", *_MATCH_COLUMNS), F.struct("customer_id", "line_id")
    )
    accounts = materialize(
        connected_components(match_accounts(records))
        .join(records, "item")
        .groupBy(F.col("component").alias("person_no"), "email", "is_shared")
        .agg(preferred_details.alias("details"))
    )
    canonical_email = F.min_by("email", F.struct("is_shared", "email"))
    people = accounts.groupBy("person_no").agg(
        canonical_email.alias("person_email"), F.count("*").alias("accounts")
    )
    matched_accounts = lookup(
        accounts, people.where("accounts > 1"), ["person_no"], "inner"
    )
    return matched_accounts.select(
        "person_email", "accounts", "email", "details.*", "is_shared", "person_no"
    )


def _find_shared_emails(versions: DataFrame) -> DataFrame:
    """Return emails used with a name that is neither a token subset nor a misspelling of their longest name."""
    names = materialize(
        versions.select("email", _sorted_name().alias("name"))
        .where("name != ''")
        .distinct()
    )
    longest_names = names.groupBy("email").agg(
        F.max_by("name", F.struct(F.length("name"), "name")).alias("longest")
    )
    is_token_subset = (
        F.size(F.array_except(F.split("name", " "), F.split("longest", " "))) == 0
    )
    is_misspelt = F.levenshtein("name", "longest", _MAX_EDIT_DISTANCE) >= 0
    unrelated_names = lookup(names, longest_names, ["email"]).where(
        ~is_token_subset & ~is_misspelt
    )
    return materialize(
        unrelated_names.select("email", F.lit(True).alias("is_shared")).distinct()
    )


def _sorted_name() -> Column:
    return F.array_join(
        F.sort_array(F.split(_normalize_text("customer_name"), " ")), " "
    )


def match_accounts(records: DataFrame) -> DataFrame:
    """Return edges between the ids (``item``) of records that match on any rule or have the same non-shared email.

    Records all match each other if they agree on a rule's exact fields and on its fuzzy field outside one edit
    position. Each is linked to one representative, avoiding pairwise comparisons even for common phones or names.
    """
    normalized = records.select(
        "item",
        F.when(~F.col("is_shared"), loose_key("email")).alias("mailbox"),
        _sorted_name().alias("name"),
        phone_key("phone_number").alias("phone"),
        _abbreviate(_normalize_text("address")).alias("street"),
        _normalize_text("zip_code").alias("zip"),
    )
    blocks = (
        F.when(
            F.least(
                *(
                    F.coalesce(F.length(name), F.lit(0))
                    for name in (*exact_fields, fuzzy_field)
                )
            )
            > 0,
            F.struct(
                F.xxhash64(F.lit(rule_no), *exact_fields).alias("block"),
                F.col(fuzzy_field).alias("near"),
            ),
        )
        for rule_no, (exact_fields, fuzzy_field) in enumerate(_MATCH_RULES)
    )
    blocked = materialize(
        normalized.select("item", F.inline(F.array(*blocks))).dropna()
    )
    exact_keys = blocked.select(
        "item", F.struct("block", F.xxhash64("near").alias("spelling")).alias("key")
    )

    # Generate fuzzy keys for one representative per spelling, and only in blocks with multiple spellings.
    block_stats = blocked.groupBy("block").agg(
        (F.min(F.xxhash64("near")) < F.max(F.xxhash64("near"))).alias("varied")
    )
    candidates = lookup(blocked, block_stats.where("varied"), ["block"], "left_semi")
    edit_positions = explode_edit_positions(
        candidates.groupBy("block", "near").agg(F.min("item").alias("item")),
        F.col("near"),
    )
    fuzzy_keys = edit_positions.select(
        "item",
        F.struct("block", F.xxhash64("head", "tail").alias("spelling")).alias("key"),
    )
    email_keys = records.where("NOT is_shared").select(
        "item", F.struct(*fingerprint("email")).cast(_KEY_TYPE)
    )
    return build_edges_by_shared_key(
        materialize(exact_keys.union(fuzzy_keys).union(email_keys))
    )


def _normalize_text(text: str) -> Column:
    """Lowercase the text, strip accents and punctuation, and collapse whitespace."""
    unaccented = F.translate(
        F.lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(unaccented, r"[\p{M}']", ""), r"[^\p{L}\p{N}]+", " "
        )
    )


def _abbreviate(address: Column) -> Column:
    for word, abbreviation in _ABBREVIATIONS.items():
        address = F.regexp_replace(address, rf"\b{word}\b", abbreviation)
    return address
