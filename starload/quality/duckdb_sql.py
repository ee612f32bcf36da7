"""DuckDB reference queries that compute the expected results of the data quality jobs in tests."""

from __future__ import annotations

from starload.functions.duckdb_sql import (
    CUSTOMER_NAME,
    QUANTITY,
    SALE_KEY,
    DIMENSION_IDS,
    normalize_key,
    parse_money,
    parse_price,
)
from starload.plans.duckdb_sql import ONE_BATCH, batch_candidates_sql, build_load_ctes
from starload.schema import (
    DIMENSIONS,
    MEASURES,
    STAGING,
    TEXT_DIMENSIONS,
    ColumnSpec,
    TableSpec,
)

_COLUMNS_BY_LENGTH_LIMIT = {
    20: "zip_code",
    50: "category, store_name, store_type, manager_name, payment_type, provider, promotion_type",
    100: """customer_name, email, phone_number, city, state, country, previous_city, product_name,
        store_location, promotion_name""",
    255: "address",
}

_KEY_AND_ATTRIBUTES = {
    "customer": "email, first_name, last_name, phone_number, address, city, state, country, zip_code, previous_city",
    "product": "product_name, category, price, previous_price",
    "store": "store_name, store_location, store_type, opening_date, manager_name",
    "payment": "payment_type, provider",
    "promotion": "promotion_name, discount_percentage, promotion_type, is_active_promotion",
}

_NULL_KEYS = " UNION ".join(
    f"""SELECT line_id, '{name}' AS column_name, 'not_null' AS rule, NULL::INT AS actual_length
        FROM staged_sales WHERE {name} IS NULL"""
    for name in SALE_KEY.split(", ")
)
_LENGTH_VIOLATIONS = " UNION ".join(
    f"""SELECT line_id, name, 'too_long', length(value)::INT
        FROM (UNPIVOT (SELECT *, {CUSTOMER_NAME} AS customer_name FROM staged_sales) ON {columns})
        WHERE length(value) > {limit}"""
    for limit, columns in _COLUMNS_BY_LENGTH_LIMIT.items()
)
DIMENSION_VIOLATIONS = f"{_NULL_KEYS} UNION {_LENGTH_VIOLATIONS}"

_OVERFLOW_REASONS = ", ".join(
    f"CASE WHEN abs(round({name}, 2)) >= 100000000 THEN '{name}:overflow' END"
    for name in MEASURES
)
_ORPHAN_REASONS = ", ".join(
    f"""CASE WHEN {d.id_column} IS NOT NULL AND {d.id_column} NOT IN (SELECT {d.id_column} FROM {d.name})
        THEN '{d.id_column}:orphan' END"""
    for d in DIMENSIONS
)
FACT_VIOLATIONS = f"""
SELECT * FROM (SELECT *, concat_ws(',', {_OVERFLOW_REASONS}, {_ORPHAN_REASONS}) AS reason FROM pending_facts)
WHERE reason <> ''
"""

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{d.id_column}' AS column_name, {d.id_column} AS missing_id, count(*) AS row_count
        FROM pending_facts ANTI JOIN {d.name} USING ({d.id_column})
        WHERE {d.id_column} IS NOT NULL GROUP BY {d.id_column}"""
    for d in DIMENSIONS
)

_AUDIT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{d.name}' AS table_name, count(*) AS row_count,
        count(*) - count(DISTINCT {d.id_column}) AS duplicate_ids,
        count(*) - count(DISTINCT {d.natural_key}) AS duplicate_keys,
        (SELECT count(*) FROM {d.name} ANTI JOIN sales_fact USING ({d.id_column})) AS unused_rows,
        (SELECT count(*) FROM sales_fact SEMI JOIN {d.name} USING ({d.id_column})) AS facts_linked,
        (SELECT count(*) FROM sales_fact WHERE {d.id_column} IS NULL) AS facts_null,
        (SELECT count({d.id_column}) FROM sales_fact ANTI JOIN {d.name} USING ({d.id_column})) AS facts_orphaned
        FROM {d.name}""" for d in DIMENSIONS
)
INTEGRITY_AUDIT = f"""
SELECT *, duplicate_ids + duplicate_keys + facts_orphaned = 0 AS passed FROM ({_AUDIT_COUNTS})
"""


def _column_profile_sql(column: ColumnSpec) -> str:
    name = column.name
    is_string = column.data_type == "string"
    padded_count_sql = (
        f"count(*) FILTER ({name} <> trim({name}, ' '))"
        if is_string
        else "NULL::BIGINT"
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count,
        (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM staged_sales GROUP BY {name}))
            AS top_count,
        {padded_count_sql} AS padded_count, {f"max(length({name}))" if is_string else "NULL"}::INT AS max_length
    FROM staged_sales
    """


COLUMN_PROFILE = " UNION ALL ".join(map(_column_profile_sql, STAGING.columns))

DELIVERY_QUALITY_CHECKS = r"""
SELECT load_date, count(*) AS staged_rows, count(*) FILTER (no_key) AS missing_key_rows,
       count(*) FILTER (bad_price) AS bad_price_rows, count(*) FILTER (bad_quantity) AS bad_quantity_rows,
       count(*) FILTER (future) AS future_rows,
       count(*) FILTER (no_key OR bad_price OR bad_quantity OR future) AS bad_rows,
       4 * bad_rows <= staged_rows AS passed
FROM (
    SELECT load_date,
        email IS NULL OR product_name IS NULL OR purchase_date IS NULL OR store_name IS NULL
            OR payment_type IS NULL AS no_key,
        NOT regexp_full_match(trim(replace(coalesce(price, ''), '$', ''), ' '), '[0-9]+(\.[0-9]+)?')
            AS bad_price,
        NOT regexp_matches(coalesce(quantity_sold, ''), '[0-9]') AS bad_quantity,
        purchase_date > load_date AS future
    FROM staged_sales)
GROUP BY load_date
"""

LATE_ARRIVALS = """
SELECT *, line_count / sum(line_count) OVER (PARTITION BY sale_month) AS share
FROM (
    SELECT date_trunc('month', purchase_date)::DATE AS sale_month,
        CASE WHEN lag IS NULL THEN 'undated' WHEN lag < 0 THEN 'future' WHEN lag < 2 THEN 'on_time'
             WHEN lag < 8 THEN 'week' WHEN lag < 31 THEN 'month' ELSE 'older' END AS lag_band,
        count(DISTINCT line_id) AS line_count, max(lag)::INT AS max_lag_days
    FROM (SELECT *, load_date - purchase_date AS lag FROM staged_sales) GROUP BY ALL)
"""

DUPLICATE_SALES = f"""
SELECT load_date, count(*) AS staged_rows, count(*) - count(DISTINCT line_id) AS retried_rows,
       count(DISTINCT line_id) FILTER (kind = 'resent') AS resent_lines,
       count(DISTINCT line_id) FILTER (kind = 'clashing') AS clashing_lines,
       count(DISTINCT line_id) FILTER (kind = 'first') AS first_lines
FROM (
    SELECT load_date, line_id, CASE
        WHEN line_id > min(line_id) OVER (PARTITION BY {", ".join(STAGING.names)}) THEN 'resent'
        WHEN line_id > min(line_id) OVER (PARTITION BY {SALE_KEY}) THEN 'clashing' ELSE 'first' END AS kind
    FROM staged_sales)
GROUP BY load_date
"""

RECONCILED_TOTALS = f"""
SELECT date_trunc('month', purchase_date)::DATE AS sale_month,
       count(*) FILTER (claimed IS NULL OR computed IS NULL) AS unchecked_rows,
       count(*) FILTER (claimed = computed) AS equal_rows, count(*) FILTER (claimed > computed) AS over_rows,
       count(*) FILTER (claimed < computed) AS under_rows,
       coalesce(sum(claimed) FILTER (computed IS NOT NULL), 0)::DECIMAL(20,2) AS claimed_sum,
       coalesce(sum(computed) FILTER (claimed IS NOT NULL), 0)::DECIMAL(31,2) AS computed_sum
FROM (SELECT purchase_date, {parse_money("total_sales")} AS claimed, p.price::DECIMAL(21,2) * {QUANTITY} AS computed
      FROM staged_sales LEFT JOIN product_dim p USING (product_name))
GROUP BY ALL
"""

KEY_CONFLICTS = " UNION ALL ".join(
    f"""SELECT '{entity}' AS dimension, natural_key, count(*) AS versions, sum(n)::BIGINT AS staged_rows,
            max(n) AS top_version_rows
        FROM (SELECT count(*), {columns} FROM staged_sales GROUP BY ALL) versions(n, natural_key)
        WHERE natural_key IS NOT NULL GROUP BY natural_key HAVING count(*) > 1"""
    for entity, columns in _KEY_AND_ATTRIBUTES.items()
)

PAYMENT_PROVIDER_PAIRS = """
SELECT payment_type, provider, staged_rows, CASE
    WHEN payment_type IS NULL THEN 'no_type'
    WHEN EXISTS (SELECT 1 FROM payment_method_dim d
                 WHERE d.payment_type = s.payment_type AND d.provider IS NOT DISTINCT FROM s.provider)
        THEN 'stored'
    WHEN payment_type IN (SELECT payment_type FROM payment_method_dim) THEN 'conflict'
    ELSE 'new' END AS status
FROM (SELECT payment_type, provider, count(*) AS staged_rows FROM staged_sales GROUP BY ALL) s
"""

LOOKUP_MISSES = " UNION ALL ".join(
    f"""SELECT '{d.natural_key}' AS column_name, natural_key, staged_rows, first_load_date,
            count({d.id_column}) AS loose_matches, min({d.id_column}) AS suggested_id
        FROM (SELECT {d.natural_key} AS natural_key, count(*) AS staged_rows, min(load_date) AS first_load_date
              FROM staged_sales ANTI JOIN {d.name} USING ({d.natural_key})
              WHERE {d.natural_key} IS NOT NULL GROUP BY ALL)
        LEFT JOIN {d.name} ON {normalize_key("natural_key")} = {normalize_key(d.natural_key)} GROUP BY ALL"""
    for d in TEXT_DIMENSIONS
)

CUSTOMER_DRIFT = " UNION ".join(
    f"""SELECT customer_id, '{name}' AS column_name, c.{name} AS stored_value, s.{name} AS staged_value
        FROM customer_dim c JOIN staged_sales s USING (email)
        WHERE line_id IN (SELECT max(line_id) FROM staged_sales GROUP BY email)
          AND c.{name} IS DISTINCT FROM s.{name}"""
    for name in (
        "phone_number",
        "address",
        "city",
        "state",
        "country",
        "zip_code",
        "previous_city",
    )
)


def _canonical_keys_sql(dimension: TableSpec) -> str:
    key = dimension.natural_key
    return f"""
    SELECT {key}, coalesce(
        (SELECT arg_min(d.{key}, {dimension.id_column}) FROM {dimension.name} d WHERE {normalize_key(f"d.{key}")} = s.loose),
        first({key}) OVER (PARTITION BY loose ORDER BY staged_rows DESC, {key})) AS new_{key}
    FROM (SELECT {key}, {normalize_key(key)} AS loose, count(*) AS staged_rows
          FROM staged_sales ANTI JOIN {dimension.name} USING ({key}) GROUP BY ALL) s
    """


_TEXT_KEYS = [dimension.natural_key for dimension in TEXT_DIMENSIONS]

STANDARDIZED_KEYS = f"""
SELECT line_id, {", ".join(f"coalesce(new_{key}, s.{key}) AS {key}" for key in _TEXT_KEYS)}, nullif(concat_ws(',',
    {", ".join(f"CASE WHEN new_{key} <> s.{key} THEN '{key}' END" for key in _TEXT_KEYS)}
), '') AS respelt_columns
FROM staged_sales s {" ".join(f"LEFT JOIN ({_canonical_keys_sql(d)}) USING ({d.natural_key})" for d in TEXT_DIMENSIONS)}
"""

VOLUME_CHECKS = """
WITH sizes AS (SELECT load_date, count(*) AS size FROM staged_sales GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS day FROM sizes),
compared AS (
    SELECT day AS load_date, coalesce((SELECT size FROM sizes WHERE load_date = day), 0) AS staged_rows,
           (SELECT CASE WHEN count(*) >= 3 THEN median(size) END FROM sizes
            WHERE day - load_date IN (7, 14, 21, 28, 35, 42, 49, 56)) AS usual_rows
    FROM days)
SELECT *, CASE WHEN staged_rows = 0 THEN 'missing' WHEN usual_rows IS NULL THEN 'unrated'
               WHEN staged_rows * 1.5 < usual_rows THEN 'low' WHEN staged_rows > usual_rows * 1.5 THEN 'high'
               ELSE 'normal' END AS verdict
FROM compared
"""

MIX_DRIFT = """
WITH shares AS (
    SELECT *, rows / sum(rows) OVER (PARTITION BY column_name, load_month) AS share
    FROM (SELECT column_name, date_trunc('month', load_date)::DATE AS load_month, [value] AS boxed, count(*) AS rows
          FROM staged_sales UNPIVOT INCLUDE NULLS (
              value FOR column_name IN (country, category, store_type, payment_type, provider, promotion_type))
          GROUP BY ALL)),
earlier AS (SELECT column_name, (load_month + INTERVAL 1 MONTH)::DATE AS load_month, boxed, share AS prior FROM shares),
changes AS (
    SELECT *, coalesce(share, 0) - coalesce(prior, 0) AS change
    FROM shares FULL JOIN earlier USING (column_name, load_month, boxed))
SELECT column_name, load_month, sum(abs(change)) / 2 AS drift,
       first(boxed[1] ORDER BY change DESC, boxed[1] DESC) AS rising_value, max(change) AS rise
FROM changes GROUP BY ALL HAVING count(share) > 0 AND count(prior) > 0
"""


def _violations_sql(dimension: TableSpec) -> str:
    key = dimension.natural_key
    rules = [f"CASE WHEN {key} IS NULL THEN ['{key}', 'not_null'] END"] + [
        f"CASE WHEN length({c.name}) > {c.max_length} THEN ['{c.name}', 'too_long'] END"
        for c in dimension.columns
        if c.max_length
    ]
    return f"""SELECT '{dimension.name}', unnest([{", ".join(rules)}])
        FROM ({batch_candidates_sql(dimension, "batches")}) ANTI JOIN {dimension.name} USING ({key})"""


REJECTS_BY_RULE = f"""
{build_load_ctes(ONE_BATCH)},
breaches(table_name, breach) AS (
    SELECT 'sales_fact', unnest([
        {", ".join(f"CASE WHEN abs(round({name}, 2)) >= 1e8 THEN ['{name}', 'overflow'] END" for name in MEASURES)}])
    FROM facts WHERE outcome = 'rejected'
    UNION ALL {" UNION ALL ".join(map(_violations_sql, DIMENSIONS))})
SELECT table_name, breach[1] AS column_name, breach[2] AS rule, count(*) AS rejected_rows
FROM breaches WHERE breach IS NOT NULL GROUP BY ALL
"""

PRICE_OUTLIERS = f"""
WITH priced AS (SELECT product_name, {parse_price("price")} AS price, load_date FROM staged_sales),
medians AS (SELECT product_name, quantile_disc(price, 0.5) AS usual_price FROM priced GROUP BY ALL)
SELECT product_name, price, count(*) AS staged_rows, min(load_date) AS first_load_date, usual_price
FROM priced JOIN medians USING (product_name)
WHERE price <= 0 OR price > usual_price * 3 OR price * 3 < usual_price GROUP BY ALL
"""

STAGING_FACT_RECONCILIATION = f"""
{build_load_ctes("SELECT * FROM staged_sales", extend_dimensions=False)},
compared AS (
    SELECT load_date, [{DIMENSION_IDS}]::VARCHAR IN (SELECT [{DIMENSION_IDS}]::VARCHAR FROM sales_fact) AS known,
           [{DIMENSION_IDS}, quantity_sold]::VARCHAR IN (SELECT [{DIMENSION_IDS}, quantity_sold]::VARCHAR FROM sales_fact) AS same
    FROM priced)
SELECT load_date, count(*) AS staged_rows, count(*) FILTER (same) AS matching_rows,
       count(*) FILTER (known AND NOT same) AS differing_rows, count(*) FILTER (NOT known) AS unloaded_rows
FROM compared GROUP BY ALL
"""
