"""DuckDB reference queries for testing the models' exact outputs and building evaluation baselines."""

DISCOUNT_RESPONSE = """
SELECT category, count(*) AS fact_count,
       CASE WHEN count(DISTINCT x) > 1 THEN covar_pop(quantity_sold, x) / var_pop(x) END AS slope,
       avg(quantity_sold) - slope * avg(x) AS intercept
FROM (
    SELECT category, quantity_sold, CASE WHEN promotion_id IS NULL THEN 0 ELSE discount_percentage END AS x
    FROM sales_fact JOIN product_dim USING (product_id) LEFT JOIN promotion_dim USING (promotion_id))
WHERE quantity_sold IS NOT NULL AND x IS NOT NULL GROUP BY category
"""

CUSTOMER_FEATURES = """
SELECT customer_id, max(max(full_date)) OVER () - max(full_date) AS recency_days,
       count(DISTINCT full_date) AS purchase_days, coalesce(sum(total_sales), 0) AS spend
FROM sales_fact JOIN date_dim USING (time_id) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

REPEAT_PURCHASE_OUTCOMES = """
SELECT customer_id, count(DISTINCT full_date) FILTER (full_date < '2026-09-01') AS purchase_days,
       DATE '2026-09-01' - max(full_date) FILTER (full_date < '2026-09-01') AS recency_days,
       bool_or(full_date BETWEEN '2026-09-01' AND '2026-11-30') AS bought_again
FROM sales_fact JOIN date_dim USING (time_id) WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING purchase_days > 0
"""

PURCHASES_AROUND_CUTOFF = """
SELECT DISTINCT customer_id, product_id, full_date < '2026-09-01' AS is_earlier
FROM sales_fact JOIN date_dim USING (time_id) WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
"""

DAILY_CATEGORY_UNITS = """
SELECT category, full_date, coalesce(sum(quantity_sold), 0)::BIGINT AS units
FROM sales_fact JOIN date_dim USING (time_id) LEFT JOIN product_dim USING (product_id) GROUP BY ALL
"""
