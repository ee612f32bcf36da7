"""DuckDB reference queries that give the expected final output of each stream in tests."""

from starload.functions.duckdb_sql import QUANTITY, SALE_KEY, parse_price
from starload.plans.duckdb_sql import CSV_RECORDS_BY_FILE, build_load_ctes

# Regardless of how the files arrive, the stream stages the same records as a single batch read.
STAGED_FILE_RECORDS = CSV_RECORDS_BY_FILE

FACTS_LOADED_BY_DAY = f"""
{build_load_ctes("SELECT * FROM staged_sales")}
SELECT load_date, {SALE_KEY}, quantity_sold, total_sales, discount_amount, net_sales FROM facts_new
"""

DISTINCT_SALES = "SELECT DISTINCT * EXCLUDE (line_id, load_date) FROM staged_sales"

CATEGORY_REVENUE = f"""
SELECT category, purchase_date, count(*) AS staged_rows, count(*) - count(amount) AS unpriced_rows,
       coalesce(sum(amount), 0)::DECIMAL(31,2) AS revenue
FROM (SELECT p.category, purchase_date, p.price::DECIMAL(21,2) * {QUANTITY} AS amount
      FROM staged_sales LEFT JOIN product_dim p USING (product_name))
GROUP BY ALL
"""

WEEKLY_STORE_SALES = f"""
SELECT store_name, week_start, count(*) FILTER (load_date - week_start < 14) AS on_time_lines,
       count(*) FILTER (load_date - week_start >= 14) AS late_lines,
       coalesce(sum({QUANTITY}) FILTER (load_date - week_start < 14), 0)::BIGINT AS units
FROM (SELECT DISTINCT *, purchase_date - (isodow(purchase_date) - 1)::INT AS week_start
      FROM staged_sales WHERE purchase_date <= load_date)
GROUP BY store_name, week_start
"""

CURRENT_CUSTOMERS = """
SELECT email, line_id, purchase_date, phone_number, address, city, state, country, zip_code,
       count(*) OVER (PARTITION BY email) AS staged_rows
FROM staged_sales WHERE email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY email ORDER BY purchase_date DESC NULLS LAST, line_id DESC) = 1
"""

SHOPPING_SESSIONS = """
WITH daily AS (
    SELECT email, purchase_date, count(*) AS n,
           purchase_date - lag(purchase_date) OVER (PARTITION BY email ORDER BY purchase_date) AS gap
    FROM staged_sales WHERE email IS NOT NULL AND purchase_date IS NOT NULL GROUP BY email, purchase_date)
SELECT email, min(purchase_date) AS first_date, max(purchase_date) AS last_date, sum(n)::BIGINT AS staged_rows
FROM (SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY email ORDER BY purchase_date) AS spell FROM daily)
GROUP BY email, spell
"""

PRICE_CHANGES = f"""
SELECT line_id, product_name, load_date,
       lag(new_price) OVER (PARTITION BY product_name ORDER BY line_id) AS old_price, new_price
FROM (SELECT DISTINCT line_id, product_name, load_date, {parse_price("price")} AS new_price FROM staged_sales)
WHERE product_name IS NOT NULL AND new_price IS NOT NULL
QUALIFY old_price <> new_price
"""
