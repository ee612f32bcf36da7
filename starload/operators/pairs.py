"""Exact item co-occurrence within groups, avoiding quadratic pair explosion for large groups.

The operators take *members*: rows with a group's key columns and an ``item``. Each small group is collected into
one row, which yields a bounded number of pairs. Large groups are probed or counted with bitmaps instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.text import fingerprint
from starload.operators.joins import lookup, lookup_all
from starload.operators.ordering import number_rows
from starload.operators.rows import distinct_rows
from starload.operators.skew import hint_hash_join
from starload.session import shuffle_partitions
from starload.sources.scratch import materialize, materialize_and_count

# This threshold only selects the algorithm; it never affects the result.
MAX_SMALL_GROUP_SIZE = 128
_TILE_ROWS = 1024
_BIT_COLUMNS = ("word_no", "bit")


@dataclass(frozen=True)
class ItemGroups:
    """Groups of distinct items, split by size.

    Attributes:
        small: One row per small group, with its ``items`` in ascending order.
        large: One row per large group and ``item``, with the ``group_size``; None if there are no large groups.
    """

    key: Sequence[str]
    small: DataFrame
    large: DataFrame | None = None

    def count(self) -> int:
        """Return the number of groups."""
        return self.small.count() + (
            0 if self.large is None else distinct_rows(self.large, self.key).count()
        )

    def members(self) -> DataFrame:
        """Return one row of ``item`` and ``group_size`` per group membership."""
        small_members = self.small.select(
            F.size("items").alias("group_size"), F.explode("items").alias("item")
        )
        return (
            small_members
            if self.large is None
            else small_members.union(self.large.select(*small_members.columns))
        )

    def small_pairs(self) -> DataFrame:
        """Return all pairs ``item_a`` < ``item_b`` within each small group."""
        exploded_df = self.small.select(
            "*", F.posexplode("items").alias("_index", "item_a")
        )
        later_items = F.slice("items", F.col("_index") + 2, F.size("items"))
        return exploded_df.select(
            *self.key, "item_a", F.explode(later_items).alias("item_b")
        )


def collect_small_groups(members: DataFrame, key: Sequence[str]) -> ItemGroups:
    """Collect each group's distinct items into a sorted array. All groups must be small."""
    return ItemGroups(
        key,
        materialize(
            members.groupBy(*key).agg(
                F.sort_array(F.collect_set("item")).alias("items")
            )
        ),
    )


def split_groups_by_size(
    members: DataFrame, key: Sequence[str], small_group: int = MAX_SMALL_GROUP_SIZE
) -> ItemGroups:
    """Split groups by row count, collecting only those with at most ``small_group`` rows into arrays."""
    group_sizes = distinct_rows(members, key, count_as="rows")
    large_groups, large_group_count = materialize_and_count(
        group_sizes.where(F.col("rows") > small_group)
    )
    if not large_group_count:
        return collect_small_groups(members, key)
    large_members = _with_group_sizes(
        materialize(lookup(members, large_groups, key, "left_semi").distinct()), key
    )
    return replace(
        collect_small_groups(lookup(members, large_groups, key, "left_anti"), key),
        large=materialize(large_members),
    )


def _with_group_sizes(members: DataFrame, key: Sequence[str]) -> DataFrame:
    return lookup(
        members, distinct_rows(members, key, count_as="group_size"), key, "inner"
    )


def _join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_item: str,
    right_item: str,
) -> DataFrame:
    """Cross-join ``left`` and ``right`` within each group. Both sides must have a ``group_size`` column.

    Each group is split into tiles distributed across the cluster, limiting a task's work to the tile size squared.
    """
    num_tiles = F.ceil(F.col("group_size") / _TILE_ROWS)
    all_tile_ids = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    tile_key = [*key, "_a", "_b"]
    left = left.withColumns(
        {"_a": F.pmod(F.xxhash64(left_item), num_tiles), "_b": all_tile_ids}
    ).drop("group_size")
    right = right.withColumns(
        {"_a": all_tile_ids, "_b": F.pmod(F.xxhash64(right_item), num_tiles)}
    ).drop("group_size")
    # The join output is much larger than its input, so small input partitions must not be coalesced.
    return left.repartition(shuffle_partitions(left.sparkSession), *tile_key).join(
        right.hint("merge"), tile_key
    )


def generate_pairs(sized_members: DataFrame, key: Sequence[str]) -> DataFrame:
    """Generate all pairs ``item_a`` < ``item_b`` within each group. Other member columns get the same suffixes."""
    member_cols = [
        name for name in sized_members.columns if name not in (*key, "group_size")
    ]
    left, right = (
        sized_members.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in member_cols}
        )
        for suffix in "ab"
    )
    return (
        _join_in_tiles(left, right, key, "item_a", "item_b")
        .where("item_a < item_b")
        .drop("_a", "_b")
    )


def _assign_bit_positions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Assign each row a ``bit`` in the 64-bit word indexed by ``word_no``. Rows adjacent in sort order share words."""
    numbered_df = number_rows(df, "_number", order_by, after=-1)
    return numbered_df.selectExpr(
        *df.columns,
        "_number div 64 AS word_no",
        "shiftleft(1L, int(_number % 64)) AS bit",
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each (``item_a``, ``item_b``) pair in both directions, as ``item`` and ``partner``."""
    directed_pairs = (
        F.struct(F.col(item_col).alias("item"), F.col(partner_col).alias("partner"))
        for item_col, partner_col in (("item_a", "item_b"), ("item_b", "item_a"))
    )
    return pairs.select("*", F.inline(F.array(*directed_pairs))).drop(
        "item_a", "item_b"
    )


class Cooccurrences(NamedTuple):
    """Co-occurrences of pairs ``item_a`` < ``item_b``, covering at least all frequent pairs.

    Attributes:
        counts: One row per frequent pair, with the number of ``groups`` that contain it.
        occurrences: One row per pair and group, with the group's key.
    """

    counts: DataFrame
    occurrences: DataFrame


def find_frequent_pairs(
    groups: ItemGroups, min_support: int, scope: Sequence[str] = ()
) -> Cooccurrences:
    """Find the pairs that co-occur in at least ``min_support`` groups within a ``scope``.

    Large groups use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Candidate generation excludes each item
    from its ``min_support - 1`` largest groups (its suffix), and so a rare item from all of them. A frequent pair
    still co-occurs in its smallest shared group, so only the candidates are probed against the suffix groups.

    Args:
        scope: The subset of group key columns within which pairs are counted.
    """
    key = list(groups.key)
    pair_cols = [*scope, "item_a", "item_b"]

    def count_frequent_pairs(weighted_pairs: DataFrame) -> DataFrame:
        return (
            weighted_pairs.groupBy(*pair_cols)
            .agg(F.sum("groups").alias("groups"))
            .where(F.col("groups") >= min_support)
        )

    def with_unit_weight(occurrences: DataFrame) -> DataFrame:
        return occurrences.select(*pair_cols, F.lit(1).alias("groups"))

    small_pairs = groups.small_pairs()
    if groups.large is None:
        return Cooccurrences(
            count_frequent_pairs(with_unit_weight(small_pairs)), small_pairs
        )

    size_window = Window.partitionBy(*scope, "item").orderBy(F.desc("group_size"), *key)
    ranked_members = groups.large.withColumn("_rank", F.row_number().over(size_window))
    suffix_members = materialize(
        ranked_members.where(F.col("_rank") < min_support).select(*key, "item")
    )
    flagged_members = groups.large.drop("group_size").join(
        suffix_members.withColumn("_held", F.lit(True)), [*key, "item"], "left"
    )
    large_members = materialize(flagged_members)
    group_bits = _assign_bit_positions(
        distinct_rows(large_members, key), list(dict.fromkeys([*scope, *key]))
    )
    prefix_bitmaps = _build_cooccurrence_bitmaps(
        large_members.where(F.isnull("_held")).drop("_held"), key, scope, group_bits
    )
    candidate_counts = with_unit_weight(small_pairs).union(
        prefix_bitmaps.select(*pair_cols, F.bit_count("shared"))
    )

    probes = lookup(
        symmetrize_pairs(materialize(distinct_rows(candidate_counts, pair_cols))),
        suffix_members,
        [*scope, "item"],
        "inner",
    )
    matches = probes.join(
        hint_hash_join(large_members.withColumnRenamed("item", "partner")),
        [*key, "partner"],
    )
    # If a group is in the suffix of both items, the pair matches in both directions; keep only one.
    unique_matches = matches.where(
        F.isnull("_held") | (F.col("item") < F.col("partner"))
    )
    ordered_pairs = unique_matches.select(
        *key, F.least("item", "partner"), F.greatest("item", "partner")
    )
    suffix_pairs = materialize(ordered_pairs.toDF(*small_pairs.columns))

    set_bits = F.expr(
        "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> (bit & shared) != 0)"
    )
    prefix_pairs = lookup(
        prefix_bitmaps.select(
            "word_no", "item_a", "item_b", F.explode(set_bits).alias("bit")
        ),
        group_bits,
        _BIT_COLUMNS,
    )
    occurrences = small_pairs.union(prefix_pairs.select(*small_pairs.columns)).union(
        suffix_pairs
    )
    return Cooccurrences(
        count_frequent_pairs(candidate_counts.union(with_unit_weight(suffix_pairs))),
        occurrences,
    )


def _build_cooccurrence_bitmaps(
    members: DataFrame, key: Sequence[str], scope: Sequence[str], group_bits: DataFrame
) -> DataFrame:
    """Return one row per pair and 64-group word it co-occurs in, with a bitmap of the ``shared`` groups.

    Each item has a bitmap of its groups, so a pair is emitted only for its first shared group in each word.
    """
    indexed_members = lookup(members, group_bits, key, "inner")
    word_key = [*scope, "item", "word_no"]
    member_bitmaps = indexed_members.join(
        indexed_members.groupBy(*word_key).agg(F.bit_or("bit").alias("bits")), word_key
    )
    pairs = generate_pairs(
        _with_group_sizes(
            materialize(member_bitmaps.select(*scope, *_BIT_COLUMNS, "item", "bits")),
            _BIT_COLUMNS,
        ),
        [*scope, *_BIT_COLUMNS],
    )
    shared_bits = F.col("bits_a").bitwiseAND(F.col("bits_b"))
    lower_bits = F.when(F.col("bit") > 0, F.col("bit") - 1).otherwise(
        F.bitwise_not("bit")
    )
    first_occurrences = pairs.where(shared_bits.bitwiseAND(lower_bits) == 0)
    return materialize(
        first_occurrences.select(
            *scope, "word_no", "item_a", "item_b", shared_bits.alias("shared")
        )
    )


def count_partners(groups: ItemGroups, small_pairs: DataFrame) -> DataFrame:
    """Return the exact number of distinct ``partners`` that share a group with each ``item``.

    Each large group is encoded as a bitmap of its items, and the union of an item's group bitmaps gives its
    partners. Items in the same large groups have the same union, so it is computed once per membership profile.

    Args:
        small_pairs: The distinct (``item``, ``partner``) rows from the small groups, in both directions.
    """
    if groups.large is None:
        return distinct_rows(small_pairs, ["item"], count_as="partners")

    large_members = groups.large.where(F.col("group_size") > 1)
    item_bits = _assign_bit_positions(
        _build_membership_profiles(large_members, groups.key),
        ["largest_group", "profile", "item"],
    ).drop("largest_group")
    partner_bitmaps = _build_partner_bitmaps(large_members, groups.key, item_bits)
    counts_by_profile = partner_bitmaps.groupBy("profile").agg(
        (F.sum(F.bit_count("bits")) - 1).alias("partners")
    )
    large_partner_counts = lookup(item_bits, counts_by_profile, ["profile"]).select(
        "item", "partners"
    )

    lookup_tables = {
        "item": item_bits.select("item", "profile"),
        "partner": item_bits.selectExpr("item AS partner", *_BIT_COLUMNS),
    }
    enriched_pairs = lookup(
        lookup_all(small_pairs, lookup_tables), partner_bitmaps, ["profile", "word_no"]
    )
    partial_counts = large_partner_counts.union(
        enriched_pairs.where("coalesce(bits & bit, 0) = 0").select("item", F.lit(1))
    )
    return partial_counts.groupBy("item").agg(F.sum("partners").alias("partners"))


def _build_membership_profiles(members: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each ``item`` with its ``largest_group`` and ``profile``, the smallest item with identical groups."""
    signature_cols = ["high", "low"]
    largest_group = F.max(F.struct("group_size", *key))
    signatures = members.groupBy("item").agg(
        largest_group, *map(F.bit_xor, fingerprint(*key))
    )
    signatures = materialize(signatures.toDF("item", "largest_group", *signature_cols))
    profiles = signatures.groupBy(*signature_cols).agg(F.min("item").alias("profile"))
    return lookup(signatures, profiles, signature_cols).drop(*signature_cols)


def _build_partner_bitmaps(
    members: DataFrame, key: Sequence[str], item_bits: DataFrame
) -> DataFrame:
    """Build a bitmap (``bits``) of co-occurring items for each ``profile`` and ``word_no``."""
    indexed_members = materialize(lookup(members, item_bits, ["item"], "inner"))
    group_bitmaps = indexed_members.groupBy(*key, "group_size", "word_no").agg(
        F.bit_or("bit").alias("bits")
    )
    representatives = indexed_members.where("item = profile").select(
        *key, "group_size", "profile"
    )
    joined_df = _join_in_tiles(
        representatives, group_bitmaps, key, "profile", "word_no"
    )
    return materialize(
        joined_df.groupBy("profile", "word_no").agg(F.bit_or("bits").alias("bits"))
    )
