"""Pseudonymous email placeholders used to match customers after erasure."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Config key for the hashing secret. The secret must be the same for an erasure and all later loads. Without it,
# anyone can confirm a guessed email by hashing it.
ERASURE_SECRET_CONF = "spark.starload.erasure.secret"

_PLACEHOLDER_DOMAIN = "@erased.invalid"


def is_placeholder(email: str) -> Column:
    """Check whether an email is an erasure placeholder."""
    return F.col(email).endswith(_PLACEHOLDER_DOMAIN)


def pseudonymize_email(spark: SparkSession, email: str) -> Column:
    """Replace an email with a keyed hash formatted as an email address. Existing placeholders are unchanged."""
    secret = F.lit(spark.conf.get(ERASURE_SECRET_CONF, ""))
    digest = F.sha2(F.concat(secret, F.sha2(F.concat(secret, email), 256)), 256)
    return F.when(is_placeholder(email), F.col(email)).otherwise(
        F.concat(digest, F.lit(_PLACEHOLDER_DOMAIN))
    )
