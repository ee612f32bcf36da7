"""DuckDB reference queries that give tests the exact values the sketches estimate."""

from starload.functions.duckdb_sql import DIMENSION_IDS
from starload.plans.duckdb_sql import fact_key_exists_sql
from starload.schema import TEXT_DIMENSIONS

HOT_KEYS = " UNION ALL ".join(
    f"""SELECT '{dim.natural_key}' AS column_name, {dim.natural_key} AS natural_key, count(*) AS estimated_rows
        FROM staged_sales GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM staged_sales)"""
    for dim in TEXT_DIMENSIONS
)

DISTINCT_CUSTOMERS = """
SELECT category, period, count(*) AS fact_count, count(DISTINCT customer_id) AS customers
FROM (
    SELECT category, customer_id,
           unnest([strftime(full_date, '%Y-%m'), strftime(full_date, '%Y'), 'all']) AS period
    FROM sales_fact JOIN date_dim USING (time_id) LEFT JOIN product_dim USING (product_id)
    WHERE customer_id IS NOT NULL)
GROUP BY ALL
"""

SORTED_SALE_AMOUNTS = """
SELECT year(full_date) AS sale_year, category, list(total_sales ORDER BY total_sales) AS amounts
FROM sales_fact JOIN date_dim USING (time_id) LEFT JOIN product_dim USING (product_id)
WHERE total_sales IS NOT NULL GROUP BY ALL
"""

KNOWN_FACT_KEYS = f"""
SELECT *, {fact_key_exists_sql("sales_fact", "offered")} AS known
FROM (SELECT {DIMENSION_IDS}, count(*) AS offered_rows FROM pending_facts GROUP BY ALL) offered
"""
