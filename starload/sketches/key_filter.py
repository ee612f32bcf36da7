"""A distributed Bloom filter, stored as a table so it can scale beyond a single machine.

Each key sets a few bits within one 64-bit word (a blocked Bloom filter; Putze, Sanders and Singler, 2007).
The filter is built by aggregating on the word index and probed by joining on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.text import key_hash
from starload.operators.joins import prefilter_by_keys
from starload.operators.rows import distinct_rows
from starload.schema import FACT_KEY, PENDING_FACTS, SALES_FACT, TableSpec
from starload.sources.folder import FolderTable
from starload.sources.locations import read_table
from starload.sources.scratch import new_scratch_path

# Two bytes per key gives a false positive rate of about 0.4%, rising to 1.6% at maximum load.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 6
_BITS_PER_KEY = 6

# Each write also records the cumulative fact count and the maximum fact id (the high-water mark).
FACT_BLOOM_FILTER = TableSpec.of(
    "fact_key_filter",
    word_no="bigint",
    bits="bigint",
    word_count="bigint",
    fact_count="bigint",
    last_id="bigint",
)


def _word_index(keys: Sequence[str], word_count: int) -> Column:
    return F.pmod(key_hash(*keys), F.lit(word_count))


def _bit_mask(keys: Sequence[str]) -> Column:
    """Return the key's bit mask. Bit positions come from consecutive six-bit chunks of a second hash."""
    bit_hash = F.xxhash64(key_hash(*keys))
    bits = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int"),
        )
        for i in range(_BITS_PER_KEY)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_bloom_filter(
    rows: DataFrame, keys: Sequence[str], word_count: int | None = None
) -> DataFrame:
    """Build a Bloom filter on ``keys``, with one (``word_no``, ``bits``, ``word_count``) row per non-zero word.

    Filters with the same word count can be merged with a union.
    """
    word_count = word_count or rows.count() // _KEYS_PER_WORD + 1
    return (
        rows.groupBy(_word_index(keys, word_count).alias("word_no"))
        .agg(F.bit_or(_bit_mask(keys)).alias("bits"))
        .withColumn("word_count", F.lit(word_count).cast("bigint"))
    )


def probe_bloom_filter(
    rows: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Add a ``maybe_known`` flag to rows with distinct keys. False means the key is definitely not in the filter."""
    word_count = (bloom_filter.select("word_count").first() or [1])[0]
    probes = rows.withColumns(
        {"word_no": _word_index(keys, word_count), "pattern": _bit_mask(keys)}
    )
    words = (
        prefilter_by_keys(probes, bloom_filter, ["word_no"])
        .groupBy("word_no")
        .agg(F.bit_or("bits").alias("bits"))
    )
    has_all_bits = (
        F.col("bits").bitwiseAND(F.col("pattern")).eqNullSafe(F.col("pattern"))
    )
    return probes.join(words, "word_no", "left").select(
        *rows.columns, has_all_bits.alias("maybe_known")
    )


def update_fact_bloom_filter(table: FolderTable, facts: DataFrame) -> None:
    """Incrementally update a stored Bloom filter with the facts whose ids exceed its high-water mark.

    Parquet statistics let the scan skip older facts. The filter is fully rebuilt only when the fact count has grown
    by more than 50% since it was sized, as the false positive rate would otherwise be too high.
    """
    word_count, fact_count, last_id = (
        table.read().agg(*map(F.max, ("word_count", "fact_count", "last_id"))).first()
    )
    new_facts = facts if last_id is None else facts.where(F.col("sales_id") > last_id)
    new_count, last_id = new_facts.agg(F.count("*"), F.max("sales_id")).first()
    if not new_count:
        return
    fact_count = (fact_count or 0) + new_count
    progress = {"fact_count": F.lit(fact_count), "last_id": F.lit(last_id)}
    if word_count and fact_count <= _MOST_KEYS_PER_WORD * word_count:
        table.append(
            build_bloom_filter(new_facts, FACT_KEY, word_count).withColumns(progress)
        )
    else:
        table.replace(
            build_bloom_filter(
                facts, FACT_KEY, fact_count // _KEYS_PER_WORD + 1
            ).withColumns(progress)
        )


def screen_known_facts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Check pending fact keys against a Bloom filter of the stored keys to identify those that are definitely new.

    The filter is stored as the ``fact_key_filter`` table in the ``output`` folder. Later calls reuse it and add only
    the facts stored since the last update.
    """
    table = FolderTable(
        spark, output or new_scratch_path(spark, "sketches"), FACT_BLOOM_FILTER
    ).create()
    update_fact_bloom_filter(table, read_table(spark, location, SALES_FACT))
    pending_keys = distinct_rows(
        read_table(spark, location, PENDING_FACTS), FACT_KEY, count_as="offered_rows"
    )
    return probe_bloom_filter(pending_keys, FACT_KEY, table.read())
