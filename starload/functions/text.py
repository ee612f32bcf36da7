"""Column expressions for names, keys and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the non-null name parts with a space, returning an empty string if both are null."""
    return F.concat_ws(" ", first_name, last_name)


def flag_to_boolean(flag: Column | str) -> Column:
    """Convert a numeric flag to a boolean: true for 1, false for any other value, including null."""
    return as_column(flag).eqNullSafe(1)


def loose_key(key: Column | str) -> Column:
    """Normalize a key so that matching ignores case and surrounding spaces."""
    return F.lower(F.trim(key))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def phone_key(phone: Column | str) -> Column:
    """Normalize a phone number to digits only. Placeholders such as ``none`` or all zeros become null."""
    return F.when(as_column(phone).rlike("[1-9]"), extract_digits(phone))


def join_labels(*labels: Column) -> Column:
    """Concatenate the non-null labels with commas, returning null if there are none."""
    return F.nullif(F.concat_ws(",", *labels), F.lit(""))


def key_hash(*keys: Column | str) -> Column:
    """Compute a 64-bit hash of a composite key. Unlike plain ``xxhash64``, distinguishes (1, null) from (null, 1)."""
    # Nesting the columns makes codegen split a wide key's hash into methods small enough to be JIT-compiled.
    return F.xxhash64(F.struct(*keys), F.array(*map(F.isnull, keys)))


def fingerprint(*values: Column | str) -> tuple[Column, Column]:
    """Compute a 128-bit fingerprint as two independent hashes, to replace wide values in shuffles or streaming state.

    For a trillion distinct rows, the probability of any collision is below one in 10**14.
    """
    return key_hash(F.lit(1), *values), key_hash(F.lit(2), *values)


def content_digest(*columns: str) -> Column:
    """Aggregate the given columns into a checksum that identifies a batch regardless of row order."""
    hash_sum = F.sum(key_hash(*columns).cast("decimal(38,0)"))
    return F.left(F.sha2(F.concat_ws(":", F.count("*"), hash_sum), 256), F.lit(16))
