"""Data retention: erasing the personal data of lapsed customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.erasure import pseudonymize_email
from starload.schema import CUSTOMER_DIM, STAGED_SALES
from starload.sources.locations import read_table, write_snapshot
from starload.sources.scratch import new_scratch_path
from starload.star import read_dated_facts

# Nullable columns that could identify a person. State and country are too coarse to do so.
_PII_COLUMNS = ("phone_number", "address", "city", "zip_code", "previous_city")


def anonymize_lapsed_customers(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    active_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Erase the PII of customers whose last purchase, stored or staged, was before ``active_from``.

    The id, state and country are kept so report totals are unaffected. The email is replaced with a keyed hash
    that loads can still match, so replaying a delivery neither restores the PII nor duplicates sales; see
    ``functions.erasure``. Customers with no dated facts are left unchanged because their recency is unknown.
    Writes the ``customer_dim`` snapshot, with ``is_erased`` flagging the erased rows. To apply the erasure,
    ``replace`` the warehouse table with the snapshot and expire the table's older files.
    """
    lapsed = (
        read_dated_facts(spark, location)
        .groupBy("customer_id")
        .agg((F.max("full_date") < active_from).alias("is_erased"))
        .where("is_erased")
    )
    staged = read_table(spark, location, STAGED_SALES).where(
        F.col("purchase_date") >= active_from
    )
    active_emails = staged.select("email", F.lit(True).alias("still_buys")).distinct()
    masked_values = {
        "customer_name": F.lit(""),
        "email": pseudonymize_email(spark, "email"),
        **dict.fromkeys(_PII_COLUMNS, F.lit(None)),
    }
    customers = (
        read_table(spark, location, CUSTOMER_DIM)
        .join(lapsed, "customer_id", "left")
        .join(active_emails, "email", "left")
        .select(
            *CUSTOMER_DIM.names,
            (F.isnotnull("is_erased") & F.isnull("still_buys")).alias("is_erased"),
        )
        .withColumns(
            {
                name: F.when(F.col("is_erased"), value).otherwise(F.col(name))
                for name, value in masked_values.items()
            }
        )
    )
    return write_snapshot(
        customers, output or new_scratch_path(spark, "anonymized"), CUSTOMER_DIM.name
    )
