"""DuckDB reference queries that compute the expected results of the mining jobs for the tests."""

from starload.functions.duckdb_sql import normalize_key

BASKET_ITEMS = """
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, time_id, store_id) AS basket, product_id
FROM sales_fact
WHERE customer_id IS NOT NULL AND time_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
"""

PRODUCT_PAIRS = f"""
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS support FROM ({BASKET_ITEMS}))
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS baskets,
       count(*) / a.support AS confidence_a, count(*) / b.support AS confidence_b,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.support * b.support) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support HAVING count(*) >= 3
"""

FREQUENT_SETS = f"""
WITH RECURSIVE items AS ({BASKET_ITEMS}),
grown AS (
    SELECT basket, product_id::VARCHAR AS product_ids, product_id AS last_id, 1 AS set_size FROM items
    UNION ALL
    SELECT basket, product_ids || ',' || product_id, product_id, set_size + 1
    FROM grown JOIN items USING (basket) WHERE product_id > last_id
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= 5)
SELECT product_ids, set_size, count(*) AS baskets FROM grown WHERE set_size > 1 GROUP BY ALL
"""

NEAR_DUPLICATE_PRODUCTS = f"""
WITH products AS (SELECT product_id, {normalize_key("product_name")} AS name FROM product_dim),
shortened AS (
    SELECT product_id, name, place, left(name, place - 1) || substr(name, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(name))) AS place FROM products)),
matches(one, other, distance) AS (
    SELECT a.product_id, b.product_id, 0 FROM products a JOIN products b USING (name)
    UNION SELECT a.product_id, b.product_id, 1 FROM shortened a JOIN products b ON a.rest = b.name
    UNION SELECT a.product_id, b.product_id, 1
    FROM shortened a JOIN shortened b USING (place, rest) WHERE a.name <> b.name)
SELECT DISTINCT least(one, other) AS product_id_a, greatest(one, other) AS product_id_b, distance
FROM matches WHERE one <> other
"""

HOUSEHOLDS = f"""
WITH RECURSIVE accounts AS (
    SELECT customer_id, nullif({normalize_key("email")}, '') AS mailbox,
           CASE WHEN regexp_matches(phone_number, '[1-9]')
                THEN regexp_replace(phone_number, '[^0-9]', '', 'g') END AS phone
    FROM customer_dim),
links(here, there) AS (
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (mailbox)
    UNION SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (phone)),
reached(customer_id, here) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION SELECT customer_id, there FROM reached JOIN links USING (here))
SELECT customer_id, min(here) AS household_id, count(*) AS household_size FROM reached GROUP BY ALL
"""
