"""DuckDB reference queries that compute the expected results of the maintenance jobs for tests."""

from starload.functions.duckdb_sql import (
    SALE_KEY,
    DIMENSION_IDS,
    normalize_key,
    parse_price,
)
from starload.plans.duckdb_sql import (
    VALID_PENDING_FACTS,
    LAST_SALES_ID,
    ONE_BATCH,
    STAGED_VALUES,
    fact_key_exists_sql,
    build_load_ctes,
)
from starload.quality.duckdb_sql import DELIVERY_QUALITY_CHECKS
from starload.schema import MEASURES, STAR_TABLES, TEXT_DIMENSIONS, TableSpec

UPSERTED_PRODUCTS = f"""
WITH latest AS (
    SELECT product_name, category, {parse_price("price")} AS price, {parse_price("previous_price")} AS previous_price
    FROM staged_sales WHERE length(product_name) <= 100 AND coalesce(length(category), 0) <= 50
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY line_id DESC) = 1)
SELECT coalesce(product_id, (SELECT coalesce(max(product_id), 0) FROM product_dim)
           + row_number() OVER (PARTITION BY product_id ORDER BY product_name)) AS product_id,
       product_name, coalesce(l.category, d.category) AS category, coalesce(l.price, d.price) AS price,
       coalesce(l.previous_price, d.previous_price) AS previous_price,
       CASE WHEN d.product_id IS NULL THEN 'inserted'
            WHEN coalesce(l.category, d.category) IS DISTINCT FROM d.category
              OR coalesce(l.price, d.price) IS DISTINCT FROM d.price
              OR coalesce(l.previous_price, d.previous_price) IS DISTINCT FROM d.previous_price THEN 'updated'
            ELSE 'unchanged' END AS action
FROM product_dim d FULL JOIN latest l USING (product_name)
"""

FILLED_ATTRIBUTES = " UNION ALL ".join(
    f"""SELECT '{d.name}' AS table_name, {d.natural_key} AS natural_key, '{c.name}' AS column_name,
            arg_max(s.{c.name}, line_id)::VARCHAR AS filled_value
        FROM {d.name} JOIN (
            SELECT line_id, {STAGED_VALUES[d]} FROM staged_sales WHERE staged_sales.{c.name} IS NOT NULL
        ) s USING ({d.natural_key})
        WHERE {d.name}.{c.name} IS NULL
          AND {f"length(s.{c.name}) <= {c.max_length}" if c.max_length else f"s.{c.name} IS NOT NULL"} GROUP BY ALL"""
    for d in TEXT_DIMENSIONS
    for c in d.columns
    if c.name in d.attributes and not c.required
)

UPSERTED_FACTS = f"""
WITH accepted AS ({VALID_PENDING_FACTS})
SELECT *, 'kept' AS origin FROM sales_fact f WHERE NOT {fact_key_exists_sql("accepted", "f")}
UNION ALL
SELECT {LAST_SALES_ID}
           + row_number() OVER (ORDER BY time_id, {DIMENSION_IDS}, quantity_sold, total_sales, discount_amount, net_sales),
       *, CASE WHEN {fact_key_exists_sql("sales_fact", "accepted")} THEN 'replacement' ELSE 'new' END
FROM accepted
"""

MERGED_CUSTOMERS = f"""
SELECT min(c.customer_id) AS customer_id, arg_min(c.email, c.customer_id) AS email,
       count(DISTINCT c.customer_id) AS accounts, count(sales_id) AS fact_count,
       sum(total_sales)::DECIMAL(20,2) AS total_sales
FROM customer_dim c LEFT JOIN sales_fact USING (customer_id) GROUP BY {normalize_key("c.email")}
"""

ADDRESS_HISTORY = """
WITH daily AS (
    SELECT *, [address, city, state, country, zip_code] AS place
    FROM staged_sales WHERE email IS NOT NULL AND purchase_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email, purchase_date ORDER BY line_id DESC) = 1),
moves AS (
    SELECT * FROM daily
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY email ORDER BY purchase_date))
SELECT email, (row_number() OVER dates)::INT AS version_no, address, city, state, country, zip_code,
       purchase_date AS valid_from, lead(purchase_date) OVER dates AS valid_to, valid_to IS NULL AS is_current
FROM moves WINDOW dates AS (PARTITION BY email ORDER BY purchase_date)
"""

SALES_BY_REGION_AT_SALE = """
WITH daily AS (
    SELECT email, purchase_date, [country, state] AS staged FROM staged_sales WHERE purchase_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email, purchase_date ORDER BY line_id DESC) = 1),
placed AS (
    SELECT total_sales, coalesce(staged, [country, state]) AS region,
           region IS DISTINCT FROM [country, state] AS has_moved
    FROM (SELECT * FROM sales_fact LEFT JOIN customer_dim USING (customer_id) LEFT JOIN date_dim USING (time_id)) f
    ASOF LEFT JOIN daily ON daily.email = f.email AND full_date >= purchase_date WHERE customer_id IS NOT NULL)
SELECT region[1] AS country, region[2] AS state, count(*) AS fact_count,
       coalesce(sum(total_sales), 0)::DECIMAL(20,2) AS total_sales, count(*) FILTER (has_moved) AS moved_facts,
       coalesce(sum(total_sales) FILTER (has_moved), 0)::DECIMAL(20,2) AS moved_sales
FROM placed GROUP BY ALL
"""

_DAILY_PRICES = f"""
SELECT product_name, purchase_date AS observed_on, arg_max(parsed, line_id) AS observed_price
FROM (SELECT *, {parse_price("price")} AS parsed FROM staged_sales)
WHERE parsed IS NOT NULL AND purchase_date IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL
"""

PRICE_HISTORY = f"""
WITH changes AS (
    SELECT * FROM ({_DAILY_PRICES})
    QUALIFY observed_price IS DISTINCT FROM lag(observed_price) OVER (PARTITION BY product_name ORDER BY observed_on))
SELECT product_name, (row_number() OVER dates)::INT AS version_no, observed_price AS price,
       observed_on AS valid_from, lead(observed_on) OVER dates AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW dates AS (PARTITION BY product_name ORDER BY observed_on)
"""

REPRICED_FACTS = f"""
WITH observations AS ({_DAILY_PRICES})
SELECT sales_id, observed_on, coalesce(observed_price, price) AS as_of_price,
       (as_of_price::DECIMAL(21,2) * quantity_sold)::DECIMAL(21,2) AS repriced_total
FROM (SELECT * FROM sales_fact LEFT JOIN product_dim USING (product_id) LEFT JOIN date_dim USING (time_id)) f
ASOF LEFT JOIN observations o ON o.product_name = f.product_name AND full_date >= observed_on
"""

LINE_DISCOUNTS = """
SELECT sales_id, round(discount, 2)::DECIMAL(24,2) AS line_discount,
       round(total - discount, 2)::DECIMAL(24,2) AS line_net,
       (line_net - net_sales)::DECIMAL(24,2) AS net_change
FROM (
    SELECT sales_id, net_sales, (price::DECIMAL(21,2) * quantity_sold)::DECIMAL(21,2) AS total,
           total * discount_percentage * 0.01 AS discount
    FROM sales_fact LEFT JOIN product_dim USING (product_id) LEFT JOIN promotion_dim USING (promotion_id))
"""

WIDE_SALES = """
SELECT sales_id, c.* EXCLUDE (customer_id), p.* EXCLUDE (product_id), d.* EXCLUDE (time_id),
       s.* EXCLUDE (store_id), m.* EXCLUDE (payment_method_id), o.* EXCLUDE (promotion_id),
       quantity_sold, total_sales, discount_amount, net_sales
FROM sales_fact LEFT JOIN customer_dim c USING (customer_id) LEFT JOIN product_dim p USING (product_id)
LEFT JOIN date_dim d USING (time_id) LEFT JOIN store_dim s USING (store_id)
LEFT JOIN payment_method_dim m USING (payment_method_id) LEFT JOIN promotion_dim o USING (promotion_id)
"""

FACTS_BY_MONTH = """
SELECT date_trunc('month', full_date)::DATE AS sale_month, count(*) AS fact_count,
       min(sales_id) AS min_sales_id, max(sales_id) AS max_sales_id, sum(quantity_sold)::BIGINT AS units,
       sum(total_sales)::DECIMAL(20,2) AS total_sales
FROM sales_fact LEFT JOIN date_dim USING (time_id) GROUP BY ALL
"""

MONTHLY_STORE_SUMMARY = """
SELECT date_trunc('month', full_date)::DATE AS sale_month, store_id, count(*) AS fact_count,
       count(*) - count(sales_id) AS new_facts, sum(quantity_sold)::BIGINT AS units,
       sum(total_sales)::DECIMAL(31,2) AS total_sales
FROM (SELECT * FROM sales_fact UNION ALL BY NAME SELECT * FROM pending_facts)
LEFT JOIN date_dim USING (time_id) GROUP BY ALL
"""

ANONYMIZED_CUSTOMERS = """
WITH lapsed AS (
    SELECT customer_id FROM sales_fact JOIN date_dim USING (time_id)
    GROUP BY customer_id HAVING max(full_date) < DATE '2025-01-01'
    EXCEPT SELECT customer_id FROM customer_dim JOIN staged_sales USING (email) WHERE purchase_date >= '2025-01-01')
SELECT *, false AS is_erased FROM customer_dim ANTI JOIN lapsed USING (customer_id)
UNION ALL BY NAME
SELECT customer_id, '' AS customer_name, sha256(sha256(email)) || '@erased.invalid' AS email, state, country,
       true AS is_erased
FROM customer_dim SEMI JOIN lapsed USING (customer_id)
"""

_FACT_COMPARISON_COLUMNS = (
    f"{SALE_KEY}, quantity_sold, total_sales, discount_amount, net_sales"
)
_KEYS = SALE_KEY.split(", ")

RELINKED_FACTS = f"""
WITH early AS ({build_load_ctes(ONE_BATCH, extend_dimensions=False, carried="line_id")} FROM facts_new),
late AS ({build_load_ctes(ONE_BATCH, carried="line_id")} SELECT DISTINCT * FROM priced),
judged AS (
    SELECT line_id, early, late, CASE
        WHEN {" AND ".join(f"early.{key} IS NOT DISTINCT FROM late.{key}" for key in _KEYS)} THEN 'unchanged'
        WHEN {" OR ".join(f"abs(round(late.{name}, 2)) >= 100000000" for name in MEASURES)} THEN 'overflow'
        ELSE 'relinked' END AS verdict
    FROM early JOIN late USING (line_id))
SELECT line_id, {", ".join(f"if(verdict = 'relinked', late.{key}, early.{key}) AS {key}" for key in _KEYS)},
    early.quantity_sold AS quantity_sold,
    {", ".join(f"if(verdict = 'relinked', round(late.{m}, 2), early.{m})::DECIMAL(10,2) AS {m}" for m in MEASURES)},
    verdict AS outcome
FROM judged
"""

_PASSING_DELIVERIES = f"FROM staged_sales WHERE load_date IN (SELECT load_date FROM ({DELIVERY_QUALITY_CHECKS}) WHERE passed)"

FACTS_CHANGED_BY_WITHDRAWAL = f"""
SELECT load_date, {_FACT_COMPARISON_COLUMNS}, count(*) FILTER (earlier) AS facts_before, count(*) - facts_before AS facts_after
FROM (FROM ({build_load_ctes("FROM staged_sales")} SELECT *, true AS earlier FROM facts_new)
      UNION ALL FROM ({build_load_ctes(_PASSING_DELIVERIES)} SELECT *, false FROM facts_new))
GROUP BY load_date, {_FACT_COMPARISON_COLUMNS} HAVING facts_before <> facts_after
"""


def _build_checksum_query(table: TableSpec) -> str:
    def build_sum_expr(template: str, *types: str) -> str:
        names = [column.name for column in table.columns if column.data_type in types]
        return " + ".join(
            ["0", *(f"coalesce(sum({template.format(name)}), 0)" for name in names)]
        )

    return f"""
    SELECT '{table.name}' AS table_name, count(*) AS row_count,
        {" + ".join(f"count(*) - count({name})" for name in table.names)} AS null_values,
        ({build_sum_expr("length({})", "string")})::BIGINT AS text_length,
        ({build_sum_expr("{}", "int", "bigint")})::DECIMAL(38,0) AS integer_sum,
        ({build_sum_expr("{}", "decimal(10,2)", "decimal(5,2)")})::DECIMAL(38,2) AS decimal_sum
    FROM {table.name}
    """


TABLE_CHECKSUMS = " UNION ALL ".join(map(_build_checksum_query, STAR_TABLES))
