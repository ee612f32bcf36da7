"""DuckDB reference queries that define the expected report results for the tests."""

NET_SALES_BY_QUARTER_CATEGORY = """
SELECT cal_year, cal_quarter, category, count(*) AS fact_count, sum(quantity_sold)::BIGINT AS units,
       sum(total_sales)::DECIMAL(20,2) AS total_sales, sum(discount_amount)::DECIMAL(20,2) AS discount_amount,
       sum(net_sales)::DECIMAL(20,2) AS net_sales, count(*) - count(net_sales) AS facts_without_net
FROM sales_fact LEFT JOIN date_dim USING (time_id) LEFT JOIN product_dim USING (product_id)
GROUP BY cal_year, cal_quarter, category
"""

GEOGRAPHY_ROLLUP = """
SELECT (3 - grouping(country) - grouping(state) - grouping(city))::INT AS depth, country, state, city,
       count(*) AS fact_count, count(DISTINCT customer_id) AS customers,
       sum(total_sales)::DECIMAL(20,2) AS total_sales, sum(net_sales)::DECIMAL(20,2) AS net_sales
FROM sales_fact LEFT JOIN customer_dim USING (customer_id)
GROUP BY ROLLUP (country, state, city) HAVING count(*) > 0
"""

STORE_PAYMENT_PROMOTION_CUBE = """
SELECT (4 * grouping(store_type) + 2 * grouping(payment_type) + grouping(promotion_type))::INT AS rolled_up,
       store_type, payment_type, promotion_type, count(*) AS fact_count, sum(quantity_sold)::BIGINT AS units,
       sum(total_sales)::DECIMAL(20,2) AS total_sales, sum(discount_amount)::DECIMAL(20,2) AS discount_amount
FROM sales_fact LEFT JOIN store_dim USING (store_id) LEFT JOIN payment_method_dim USING (payment_method_id)
LEFT JOIN promotion_dim USING (promotion_id)
GROUP BY CUBE (store_type, payment_type, promotion_type) HAVING count(*) > 0
"""

PAYMENT_MIX = """
SELECT *, total_sales::DOUBLE / nullif(sum(total_sales) OVER (PARTITION BY sale_month), 0) AS share
FROM (
    SELECT date_trunc('month', full_date)::DATE AS sale_month, payment_type, count(*) AS fact_count,
           coalesce(sum(total_sales), 0)::DECIMAL(20,2) AS total_sales
    FROM sales_fact JOIN date_dim USING (time_id) LEFT JOIN payment_method_dim USING (payment_method_id)
    GROUP BY ALL)
"""

CATEGORY_MOVING_SALES = """
WITH facts AS (
    SELECT category, full_date, total_sales
    FROM sales_fact JOIN date_dim USING (time_id) LEFT JOIN product_dim USING (product_id)),
grid AS (
    SELECT category, unnest((SELECT generate_series(min(full_date), max(full_date), INTERVAL 1 DAY)
                             FROM facts))::DATE AS sale_date
    FROM (SELECT DISTINCT category FROM facts)),
series AS (
    SELECT grid.category, sale_date, coalesce(sum(total_sales), 0)::DECIMAL(20,2) AS day_sales
    FROM grid LEFT JOIN facts ON facts.category IS NOT DISTINCT FROM grid.category AND full_date = sale_date
    GROUP BY ALL)
SELECT *,
    (sum(day_sales) OVER (dates RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(20,2) AS sales_7d,
    (sum(day_sales) OVER (dates RANGE INTERVAL 27 DAY PRECEDING))::DECIMAL(20,2) AS sales_28d,
    (sum(day_sales) OVER (PARTITION BY category, year(sale_date) ORDER BY sale_date))::DECIMAL(20,2)
        AS sales_ytd
FROM series WINDOW dates AS (PARTITION BY category ORDER BY sale_date)
"""

HOLIDAY_LIFT = """
WITH daily AS (
    SELECT full_date, is_holiday, coalesce(sum(total_sales), 0)::DECIMAL(20,2) AS sales
    FROM date_dim LEFT JOIN sales_fact USING (time_id) GROUP BY ALL)
SELECT h.full_date AS holiday_date, h.sales AS holiday_sales, count(b.sales)::INT AS baseline_days,
       avg(b.sales)::DOUBLE AS baseline_sales, h.sales / nullif(baseline_sales, 0) AS lift
FROM daily h LEFT JOIN daily b ON abs(b.full_date - h.full_date) IN (7, 14, 21, 28) AND b.is_holiday IS NOT TRUE
WHERE h.is_holiday GROUP BY h.full_date, h.sales
"""

TOP_PRODUCTS = """
SELECT sale_year, category,
       (row_number() OVER (PARTITION BY sale_year, category ORDER BY sales DESC, product_id))::INT AS place,
       product_id, product_name, sales::DECIMAL(20,2) AS total_sales
FROM (
    SELECT year(full_date)::INT AS sale_year, category, product_id, product_name, sum(total_sales) AS sales
    FROM sales_fact JOIN product_dim USING (product_id) JOIN date_dim USING (time_id)
    WHERE total_sales IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5
"""

ABC_CLASSES = """
SELECT product_id, sales::DECIMAL(20,2) AS total_sales, row_number() OVER ranking AS place,
       (sum(sales) OVER ranking)::DECIMAL(20,2) AS running_sales,
       CASE WHEN sum(sales) OVER ranking - sales < 0.8 * sum(sales) OVER () THEN 'A'
            WHEN sum(sales) OVER ranking - sales < 0.95 * sum(sales) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT product_id, coalesce(sum(total_sales), 0) AS sales
      FROM product_dim LEFT JOIN sales_fact USING (product_id) GROUP BY ALL)
WINDOW ranking AS (ORDER BY sales DESC, product_id)
"""

PROMOTION_PERFORMANCE = """
WITH baselines AS (
    SELECT product_id, avg(quantity_sold) AS baseline FROM sales_fact WHERE promotion_id IS NULL GROUP BY ALL)
SELECT promotion_id, promotion_name, count(sales_id) AS fact_count, count(DISTINCT customer_id) AS customers,
       sum(total_sales)::DECIMAL(20,2) AS total_sales, sum(discount_amount)::DECIMAL(20,2) AS discount_amount,
       sum(quantity_sold) FILTER (baseline IS NOT NULL)
           / nullif(sum(baseline) FILTER (quantity_sold IS NOT NULL), 0) AS quantity_lift
FROM promotion_dim LEFT JOIN sales_fact USING (promotion_id) LEFT JOIN baselines USING (product_id)
GROUP BY promotion_id, promotion_name
"""

STORE_YEAR_OVER_YEAR = """
WITH monthly AS (
    SELECT store_id, date_trunc('month', full_date)::DATE AS sale_month,
           sum(total_sales)::DECIMAL(20,2) AS total_sales
    FROM sales_fact f JOIN date_dim USING (time_id)
    WHERE store_id IS NOT NULL AND f.total_sales IS NOT NULL GROUP BY ALL)
SELECT m.*, earlier.total_sales AS prior_sales, m.total_sales::DOUBLE / nullif(earlier.total_sales, 0) AS ratio
FROM monthly m LEFT JOIN monthly earlier
  ON earlier.store_id = m.store_id AND earlier.sale_month + INTERVAL 1 YEAR = m.sale_month
"""

STORE_RAMP_UP = """
SELECT store_type,
       (CASE WHEN full_date < opening_date THEN -1 ELSE date_diff('month', opening_date, full_date) END)::INT
           AS age_months,
       count(DISTINCT store_id) AS stores, count(*) AS fact_count,
       sum(total_sales)::DECIMAL(20,2) AS total_sales
FROM sales_fact JOIN store_dim USING (store_id) JOIN date_dim USING (time_id)
WHERE opening_date IS NOT NULL GROUP BY ALL
"""

BASKET_VALUE_PERCENTILES = """
SELECT store_type, count(*) AS baskets, avg(lines) AS mean_lines,
       list(value ORDER BY value)[(50 * count(*) + 99) // 100] AS p50,
       list(value ORDER BY value)[(90 * count(*) + 99) // 100] AS p90,
       list(value ORDER BY value)[(99 * count(*) + 99) // 100] AS p99
FROM (
    SELECT store_id, coalesce(sum(total_sales), 0)::DECIMAL(20,2) AS value, count(*) AS lines
    FROM sales_fact WHERE customer_id IS NOT NULL AND time_id IS NOT NULL AND store_id IS NOT NULL
    GROUP BY customer_id, time_id, store_id)
LEFT JOIN store_dim USING (store_id) GROUP BY store_type
"""

RFM_SCORES = """
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT customer_id, max(full_date) AS last_purchase, count(DISTINCT full_date) AS purchase_days,
           coalesce(sum(total_sales), 0)::DECIMAL(20,2) AS spend
    FROM sales_fact JOIN date_dim USING (time_id) WHERE customer_id IS NOT NULL GROUP BY ALL)
"""

COHORT_RETENTION = """
WITH facts AS (
    SELECT customer_id, full_date, total_sales,
           date_trunc('month', min(full_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM sales_fact JOIN date_dim USING (time_id) WHERE customer_id IS NOT NULL),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM facts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, full_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention, coalesce(sum(total_sales), 0)::DECIMAL(20,2) AS total_sales
FROM facts JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

REPURCHASE_INTERVALS = """
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap, median(gap) AS median_gap,
       max(gap)::INT AS max_gap
FROM (
    SELECT customer_id, full_date - lag(full_date) OVER (PARTITION BY customer_id ORDER BY full_date) AS gap
    FROM sales_fact JOIN date_dim USING (time_id) WHERE customer_id IS NOT NULL GROUP BY customer_id, full_date)
GROUP BY customer_id
"""

MOVE_FLOWS = """
SELECT previous_city, city, count(DISTINCT customer_id) AS customers,
       coalesce(sum(total_sales), 0)::DECIMAL(20,2) AS total_sales,
       customers - (SELECT count(*) FROM customer_dim back
                    WHERE back.previous_city = c.city AND back.city = c.previous_city) AS net_customers
FROM customer_dim c LEFT JOIN sales_fact USING (customer_id)
WHERE previous_city <> city GROUP BY previous_city, city
"""

MONTHLY_SALES_BRIDGE = """
WITH months AS (
    SELECT customer_id, date_trunc('month', full_date)::DATE AS sale_month, coalesce(sum(total_sales), 0) AS sales
    FROM sales_fact JOIN date_dim USING (time_id) WHERE customer_id IS NOT NULL GROUP BY ALL),
earlier AS (SELECT customer_id, (sale_month + INTERVAL 1 MONTH)::DATE AS sale_month, sales AS prior FROM months),
firsts AS (SELECT customer_id, min(sale_month) AS first_month FROM months GROUP BY ALL)
SELECT sale_month,
       CASE WHEN sales IS NULL THEN 'lapsed' WHEN sale_month = first_month THEN 'new'
            WHEN prior IS NULL THEN 'returning' WHEN sales > prior THEN 'growing'
            WHEN sales < prior THEN 'shrinking' ELSE 'steady' END AS movement,
       count(*) AS customers, sum(coalesce(sales, 0) - coalesce(prior, 0))::DECIMAL(20,2) AS sales_change
FROM months FULL JOIN earlier USING (customer_id, sale_month) JOIN firsts USING (customer_id) GROUP BY ALL
"""
