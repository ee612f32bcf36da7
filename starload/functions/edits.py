"""Join keys for fuzzy matching of strings within edit distance 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_edit_positions(df: DataFrame, text: Column) -> DataFrame:
    """Explode to one row per edit position in ``text``, adding the prefix as ``head`` and the suffix as ``tail``.

    Each position either removes one code point or splits between two. Two strings share a (head, tail) pair
    if and only if they are equal or differ by one insertion, deletion or substitution.
    """
    pos = F.col("_gap")
    head_len = F.shiftright(pos, 1)
    exploded = df.withColumn(
        "_gap", F.explode(F.sequence(F.lit(0), 2 * F.length(text)))
    )
    return exploded.withColumns(
        {"head": F.left(text, head_len), "tail": F.substr(text, pos - head_len + 1)}
    ).drop("_gap")
