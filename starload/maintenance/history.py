"""Jobs that rebuild change history for the insert-only dimensions and restate the facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.amounts import parse_price
from starload.functions.measures import money_sum_or_zero, add_sales_measures
from starload.operators.joins import join_as_of
from starload.operators.rows import latest_by_key, union_all
from starload.schema import CUSTOMER_DIM, PRODUCT_DIM, STAGED_SALES
from starload.sources.locations import read_table, write_snapshot
from starload.sources.scratch import new_scratch_path
from starload.star import read_enriched_facts

_ADDRESS_COLUMNS = ("address", "city", "state", "country", "zip_code")
_RESTATED_MONEY_TYPE = "decimal(24,2)"


def build_scd2_history(
    daily_df: DataFrame, key: str, day: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history from one row per key and day, starting a new version when an attribute changes.

    ``valid_to`` is the next version's ``valid_from``, or null for the current version. Each window partition has
    at most one row per calendar day, so hot keys do not cause skew.
    """
    date_window = Window.partitionBy(key).orderBy(day)
    tracked_values = F.struct(*attributes)
    changes = daily_df.withColumn(
        "_changed", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(date_window))
    ).where("_changed")
    return changes.select(
        key,
        F.row_number().over(date_window).alias("version_no"),
        *attributes,
        F.col(day).alias("valid_from"),
        F.lead(day).over(date_window).alias("valid_to"),
    ).withColumn("is_current", F.isnull("valid_to"))


def _read_daily_addresses(
    spark: SparkSession, location: str, parts: Sequence[str]
) -> DataFrame:
    """Return the address columns ``parts`` from the latest staged row per ``email`` and ``purchase_date``."""
    key_columns = ["email", "purchase_date"]
    addresses = (
        read_table(spark, location, STAGED_SALES)
        .dropna(subset=key_columns)
        .select(*key_columns, "line_id", *parts)
    )
    return latest_by_key(addresses, key_columns, ["line_id"])


def customer_address_history(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build SCD Type 2 address history for each email, ordered by purchase date rather than arrival.

    The latest staged row for a day determines that day's address. Writes the ``address_history`` snapshot.
    """
    history = build_scd2_history(
        _read_daily_addresses(spark, location, _ADDRESS_COLUMNS),
        "email",
        "purchase_date",
        _ADDRESS_COLUMNS,
    )
    return write_snapshot(
        history, output or new_scratch_path(spark, "history"), "address_history"
    )


def sales_by_region_at_sale(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales by the customer's country and state as of the sale date.

    Uses the latest staged address on or before that date, falling back to the stored address. ``moved_facts`` and
    ``moved_sales`` cover the sales that reports based on stored addresses attribute to a different region.
    """
    region_columns = ["country", "state"]
    customers = read_table(spark, location, CUSTOMER_DIM)
    has_moved = ~F.struct(*region_columns).eqNullSafe(F.col("stored"))
    staged_regions = (
        _read_daily_addresses(spark, location, region_columns)
        .join(
            customers.select(
                "email", "customer_id", F.struct(*region_columns).alias("stored")
            ),
            "email",
        )
        .select(
            "customer_id",
            F.col("purchase_date").alias("full_date"),
            *region_columns,
            has_moved.alias("has_moved"),
        )
    )
    regions = union_all(
        [staged_regions, customers.select("customer_id", *region_columns)]
    )
    facts = read_enriched_facts(spark, location, "full_date").select(
        "customer_id", "full_date", "total_sales"
    )
    return (
        join_as_of(
            facts.where(F.isnotnull("customer_id")), regions, "customer_id", "full_date"
        )
        .groupBy(*region_columns)
        .agg(
            F.count("*").alias("fact_count"),
            money_sum_or_zero("total_sales").alias("total_sales"),
            F.count_if("has_moved").alias("moved_facts"),
            money_sum_or_zero(F.when(F.col("has_moved"), F.col("total_sales"))).alias(
                "moved_sales"
            ),
        )
    )


def _read_daily_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest parseable staged ``price`` per ``product_name`` and ``purchase_date``."""
    key_columns = ["product_name", "purchase_date"]
    staged_prices = read_table(spark, location, STAGED_SALES).select(
        *key_columns, "line_id", parse_price("price").alias("price")
    )
    latest_valid_price = F.max_by(
        "price", F.when(F.isnotnull("price"), F.col("line_id"))
    )
    return (
        staged_prices.groupBy(*key_columns)
        .agg(latest_valid_price.alias("price"))
        .dropna()
    )


def product_price_history(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build SCD Type 2 price history for each staged product, ordered by purchase date.

    Uses the latest parseable price for each day. Writes the ``price_history`` snapshot.
    """
    history = build_scd2_history(
        _read_daily_prices(spark, location), "product_name", "purchase_date", ["price"]
    )
    return write_snapshot(
        history, output or new_scratch_path(spark, "history"), "price_history"
    )


def reprice_facts_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Reprice each fact at its product's latest staged price as of the sale date, falling back to the stored price."""
    products = read_table(spark, location, PRODUCT_DIM)
    staged_prices = (
        _read_daily_prices(spark, location)
        .join(products.select("product_name", "product_id"), "product_name")
        .select("product_id", F.col("purchase_date").alias("full_date"), "price")
    )
    prices = union_all([staged_prices, products.select("product_id", "price")])
    facts = read_enriched_facts(spark, location, "full_date").select(
        "sales_id", "product_id", "full_date", "quantity_sold"
    )
    return join_as_of(facts, prices, "product_id", "full_date").select(
        "sales_id",
        "observed_on",
        F.col("price").alias("as_of_price"),
        (F.col("price") * F.col("quantity_sold")).alias("repriced_total"),
    )


def restate_line_discounts(spark: SparkSession, location: str) -> DataFrame:
    """Recompute each fact with the discount applied to the whole line instead of one unit, and report the change."""
    facts = read_enriched_facts(
        spark, location, "price", "discount_percentage"
    ).withColumnRenamed("net_sales", "stored_net")
    line_net = F.col("net_sales").cast(_RESTATED_MONEY_TYPE)
    return add_sales_measures(facts, discount_basis="line").select(
        "sales_id",
        F.col("discount_amount").cast(_RESTATED_MONEY_TYPE).alias("line_discount"),
        line_net.alias("line_net"),
        (line_net - F.col("stored_net")).cast(_RESTATED_MONEY_TYPE).alias("net_change"),
    )
