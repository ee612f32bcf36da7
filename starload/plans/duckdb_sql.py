"""DuckDB reference queries that compute the expected output of the load jobs for tests."""

from __future__ import annotations

from starload.functions.duckdb_sql import (
    ACTIVE_FLAG,
    CUSTOMER_NAME,
    PERCENTAGE,
    QUANTITY,
    SALE_KEY,
    DIMENSION_IDS,
    calendar_attributes,
    holidays,
    parse_money,
    parse_price,
)
from starload.schema import (
    CUSTOMER_DIM,
    DATE_DIM,
    DIMENSIONS,
    FACT_KEY,
    MEASURES,
    PAYMENT_METHOD_DIM,
    PRODUCT_DIM,
    PROMOTION_DIM,
    SALES_FACT,
    STAGING,
    STAR_TABLES,
    STORE_DIM,
    TableSpec,
)

STAGED_VALUES = {
    CUSTOMER_DIM: f"""{CUSTOMER_NAME} AS customer_name, email, phone_number, address, city, state, country,
        zip_code, previous_city""",
    PRODUCT_DIM: f"""product_name, category, {parse_price("price")} AS price,
        {parse_price("previous_price")} AS previous_price""",
    DATE_DIM: f"""purchase_date AS full_date, {calendar_attributes("purchase_date")},
        purchase_date IN (SELECT observed_date FROM ({holidays()})) AS is_holiday""",
    STORE_DIM: "store_name, store_location, store_type, opening_date, manager_name",
    PAYMENT_METHOD_DIM: "payment_type, provider",
    PROMOTION_DIM: f"""promotion_name, {PERCENTAGE} AS discount_percentage, promotion_type,
        {ACTIVE_FLAG} AS is_active_promotion""",
}

_ROUNDED_MEASURES = ", ".join(
    f"TRY_CAST(round({name}, 2) AS DECIMAL(10,2)) AS {name}" for name in MEASURES
)
_OVERFLOWS = " OR ".join(
    f"coalesce(abs(round({name}, 2)) >= 100000000, false)" for name in MEASURES
)
_IS_ORPHAN = " OR ".join(
    f"({d.id_column} IS NOT NULL AND {d.id_column} NOT IN (SELECT {d.id_column} FROM {d.name}))"
    for d in DIMENSIONS
)
_FACT_VALUES = (
    f"{DIMENSION_IDS}, quantity_sold, total_sales, discount_amount, net_sales"
)

ONE_BATCH = "SELECT * REPLACE (DATE '2000-01-01' AS load_date) FROM staged_sales"
LAST_SALES_ID = "(SELECT coalesce(max(sales_id), 0) FROM sales_fact)"


def fact_key_exists_sql(table: str, row_alias: str) -> str:
    """Return an EXISTS predicate for a null-safe fact key match between ``table`` and ``row_alias``."""
    join_condition = " AND ".join(
        f"other.{name} IS NOT DISTINCT FROM {row_alias}.{name}" for name in FACT_KEY
    )
    return f"EXISTS (SELECT 1 FROM {table} other WHERE {join_condition})"


def batch_candidates_sql(dimension: TableSpec, batches: str) -> str:
    """Return a query that selects one candidate row per natural key and ``load_date`` from ``batches``."""
    return f"""
    SELECT * FROM (SELECT load_date, {STAGED_VALUES[dimension]} FROM {batches})
    QUALIFY row_number() OVER (
        PARTITION BY load_date, {dimension.natural_key} ORDER BY {", ".join(dimension.attributes)}) = 1
    """


def _extend_dimension_ctes(dimension: TableSpec) -> str:
    name = dimension.name
    key = dimension.natural_key
    id_column = dimension.id_column
    length_checks = (
        f"coalesce(length({c.name}), 0) <= {c.max_length}"
        for c in dimension.columns
        if c.max_length
    )
    return f"""
    {name}_new AS (
        SELECT (SELECT coalesce(max({id_column}), 0) FROM {name}_before)
                   + row_number() OVER (ORDER BY load_date, {key}) AS {id_column}, *
        FROM (SELECT * FROM ({batch_candidates_sql(dimension, "batches")})
              WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {name}_before)
                AND {" AND ".join(length_checks)}
              QUALIFY load_date = min(load_date) OVER (PARTITION BY {key}))),
    {name}_after AS (
        SELECT *, DATE '0001-01-01' AS load_date, false AS is_new FROM {name}_before
        UNION ALL BY NAME SELECT *, true AS is_new FROM {name}_new)
    """


def build_load_ctes(
    batches: str,
    into_empty: bool = False,
    extend_dimensions: bool = True,
    carried: str = "",
) -> str:
    """Return a WITH clause that models loading ``batches``, one batch per load date.

    It defines ``<dimension>_before``, ``_new`` and ``_after``, ``facts`` with an outcome column, and ``facts_new``.
    ``carried`` names a staging column to pass through to the facts.
    """
    before_ctes = ", ".join(
        f"{t.name}_before AS (SELECT * FROM {t.name} WHERE NOT {into_empty})"
        for t in STAR_TABLES
    )
    joins = " ".join(
        f"""LEFT JOIN (SELECT * FROM {d.name}_after WHERE {extend_dimensions} OR NOT is_new) {d.name}
            ON {d.name}.{d.natural_key} = b.{key} AND {d.name}.load_date <= b.load_date"""
        for d, key in zip(DIMENSIONS, SALE_KEY.split(", "))
    )
    return f"""
    WITH batches AS ({batches}), {before_ctes}, {", ".join(map(_extend_dimension_ctes, DIMENSIONS))},
    priced AS (
        SELECT b.load_date, {carried and f"b.{carried},"} {DIMENSION_IDS}, customer_dim.email, product_dim.product_name,
               date_dim.full_date AS purchase_date, store_dim.store_name, payment_method_dim.payment_type,
               promotion_dim.promotion_name, b.quantity AS quantity_sold,
               product_dim.price::DECIMAL(21,2) * b.quantity AS total_sales,
               product_dim.price * promotion_dim.discount_percentage * 0.01 AS discount_amount,
               total_sales - discount_amount AS net_sales
        FROM (SELECT load_date, {SALE_KEY}, {QUANTITY} AS quantity, {carried} FROM batches) b {joins}),
    facts AS (
        SELECT *, CASE
            WHEN {fact_key_exists_sql("sales_fact_before", "priced")} THEN 'known'
            WHEN load_date > min(load_date) FILTER (NOT ({_OVERFLOWS})) OVER (PARTITION BY {DIMENSION_IDS})
                THEN 'known'
            WHEN {_OVERFLOWS} THEN 'rejected' ELSE 'inserted' END AS outcome
        FROM priced),
    facts_new AS (
        SELECT * REPLACE ({_ROUNDED_MEASURES}), (SELECT coalesce(max(sales_id), 0) FROM sales_fact_before)
                   + row_number() OVER (ORDER BY load_date, time_id, {DIMENSION_IDS}, quantity_sold) AS sales_id
        FROM facts WHERE outcome = 'inserted')
    """


def _csv_field(position: int, data_type: str) -> str:
    field = f"fields[{position}]"
    pattern = {
        "string": ".+",
        "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
        "int": "[+-]?[0-9]+",
    }[data_type]
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN TRY_CAST({field} AS {data_type}) END"


CSV_RECORDS_BY_FILE = rf"""
SELECT file_name,
       {", ".join(f"{_csv_field(i, c.data_type)} AS {c.name}" for i, c in enumerate(STAGING.columns, 1))}
FROM (
    SELECT file_name, [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS fields
    FROM csv_lines WHERE line_no > 1 AND trim(line_text, ' ') <> '')
"""

CSV_RECORDS = f"SELECT * EXCLUDE (file_name) FROM ({CSV_RECORDS_BY_FILE})"

_CSV_LOAD = build_load_ctes(
    f"SELECT *, DATE '2000-01-01' AS load_date FROM ({CSV_RECORDS})"
)


def _dimension_load_stats_sql(dimension: TableSpec) -> str:
    name, key = dimension.name, dimension.natural_key
    return f"""
    SELECT '{name}', (SELECT count(*) FROM {name}), count(*),
           count(*) FILTER ({key} IN (SELECT {key} FROM {name})), (SELECT count(*) FROM {name}_new)
    FROM ({batch_candidates_sql(dimension, "batches")})
    """


DAILY_LOAD_STATS = f"""
{_CSV_LOAD},
accounts(table_name, rows_before, rows_offered, rows_known, rows_inserted) AS (
    SELECT 'staging', 0, count(*), 0, count(*) FROM batches
    UNION ALL {" UNION ALL ".join(map(_dimension_load_stats_sql, DIMENSIONS))}
    UNION ALL SELECT 'sales_fact', (SELECT count(*) FROM sales_fact), count(*),
        count(*) FILTER (outcome = 'known'), count(*) FILTER (outcome = 'inserted') FROM facts)
SELECT table_name, rows_before, rows_offered, rows_known,
       rows_offered - rows_known - rows_inserted AS rows_rejected, rows_inserted,
       rows_before + rows_inserted AS rows_after
FROM accounts
"""

INITIAL_FACTS = f"""
{build_load_ctes(ONE_BATCH, into_empty=True)}
SELECT {SALE_KEY}, quantity_sold, total_sales, discount_amount, net_sales FROM facts_new
"""

BACKFILL_BY_DAY = f"""
{build_load_ctes("SELECT * FROM staged_sales")}
SELECT load_date, count(*) AS staged_rows,
    (SELECT count(*) FROM customer_dim_new WHERE load_date = f.load_date) AS customers_added,
    (SELECT count(*) FROM product_dim_new WHERE load_date = f.load_date) AS products_added,
    (SELECT count(*) FROM date_dim_new WHERE load_date = f.load_date) AS dates_added,
    (SELECT count(*) FROM store_dim_new WHERE load_date = f.load_date) AS stores_added,
    (SELECT count(*) FROM payment_method_dim_new WHERE load_date = f.load_date) AS payment_methods_added,
    (SELECT count(*) FROM promotion_dim_new WHERE load_date = f.load_date) AS promotions_added,
    count(*) FILTER (outcome = 'inserted') AS facts_added,
    count(*) FILTER (outcome = 'known') AS facts_skipped,
    count(*) FILTER (outcome = 'rejected') AS facts_rejected,
    coalesce(sum(total_sales) FILTER (outcome = 'inserted'), 0)::DECIMAL(20,2) AS total_sales
FROM facts f GROUP BY load_date
"""


def _dimension_attempt_sql(dimension: TableSpec, attempt: int) -> str:
    return f"SELECT '{dimension.name}', CASE WHEN is_new THEN {attempt} ELSE 0 END, NULL FROM {dimension.name}_after"


RESTART_OBSERVATIONS = f"""
{build_load_ctes(ONE_BATCH)},
stored(table_name, since, total_sales) AS (
    SELECT 'sales_fact', 0, total_sales FROM sales_fact
    UNION ALL SELECT 'sales_fact', 3, total_sales FROM facts_new
    UNION ALL {" UNION ALL ".join(map(_dimension_attempt_sql, DIMENSIONS, (1, 1, 1, 2, 2, 2)))})
SELECT attempt, table_name, count(*) FILTER (since = attempt) AS rows_inserted,
       count(*) FILTER (since <= attempt) AS rows_after,
       (sum(total_sales) FILTER (since <= attempt))::DECIMAL(20,2) AS total_sales
FROM (SELECT table_name, unnest([1, 2, 3, 4]) AS attempt FROM unnest({[t.name for t in STAR_TABLES]}) t(table_name))
LEFT JOIN stored USING (table_name) GROUP BY attempt, table_name
"""


def _extended_dimension_sql(dimension: TableSpec) -> str:
    return f"{build_load_ctes(ONE_BATCH)} SELECT * EXCLUDE (load_date) FROM {dimension.name}_after"


EXTENDED_CUSTOMER_DIM = _extended_dimension_sql(CUSTOMER_DIM)
EXTENDED_PRODUCT_DIM = _extended_dimension_sql(PRODUCT_DIM)
EXTENDED_DATE_DIM = _extended_dimension_sql(DATE_DIM)
EXTENDED_STORE_DIM = _extended_dimension_sql(STORE_DIM)
EXTENDED_PAYMENT_METHOD_DIM = _extended_dimension_sql(PAYMENT_METHOD_DIM)
EXTENDED_PROMOTION_DIM = _extended_dimension_sql(PROMOTION_DIM)


def _dimension_candidates_sql(dimension: TableSpec) -> str:
    return f"SELECT * EXCLUDE (load_date) FROM ({batch_candidates_sql(dimension, f'({ONE_BATCH})')})"


CUSTOMER_CANDIDATES = _dimension_candidates_sql(CUSTOMER_DIM)
PRODUCT_CANDIDATES = _dimension_candidates_sql(PRODUCT_DIM)
DATE_CANDIDATES = _dimension_candidates_sql(DATE_DIM)
STORE_CANDIDATES = _dimension_candidates_sql(STORE_DIM)
PROMOTION_CANDIDATES = _dimension_candidates_sql(PROMOTION_DIM)
PAYMENT_CANDIDATES = "SELECT DISTINCT payment_type, provider FROM staged_sales"

FACT_CANDIDATES = f"""
{build_load_ctes(ONE_BATCH, extend_dimensions=False)}
SELECT {DIMENSION_IDS}, quantity_sold, total_sales::DECIMAL(21,2) AS total_sales,
       discount_amount::DECIMAL(20,8) AS discount_amount, net_sales::DECIMAL(28,8) AS net_sales
FROM facts
"""

APPENDED_STAGED_FACTS = f"""
{build_load_ctes(ONE_BATCH, extend_dimensions=False)} SELECT sales_id, {_FACT_VALUES} FROM facts_new
"""

STAGED_DIMENSION_IDS = f"""
SELECT line_id, {DIMENSION_IDS}
FROM staged_sales LEFT JOIN customer_dim USING (email) LEFT JOIN product_dim USING (product_name)
LEFT JOIN date_dim ON full_date = purchase_date LEFT JOIN store_dim USING (store_name)
LEFT JOIN payment_method_dim USING (payment_type) LEFT JOIN promotion_dim USING (promotion_name)
"""

PENDING_FACT_OUTCOMES = f"""
SELECT {DIMENSION_IDS}, quantity_sold, outcome, CASE WHEN outcome = 'inserted'
    THEN {LAST_SALES_ID} + row_number() OVER (PARTITION BY outcome ORDER BY time_id, {_FACT_VALUES}) END AS sales_id
FROM (SELECT *, CASE WHEN {fact_key_exists_sql("sales_fact", "p")} THEN 'known' WHEN {_IS_ORPHAN} THEN 'orphan'
                     WHEN {_OVERFLOWS} THEN 'overflow' ELSE 'inserted' END AS outcome
      FROM pending_facts p)
"""

VALID_PENDING_FACTS = f"""
SELECT * REPLACE ({_ROUNDED_MEASURES}) FROM pending_facts WHERE NOT ({_OVERFLOWS} OR {_IS_ORPHAN})
"""

UNSEEN_FACTS = (
    f"SELECT * FROM pending_facts p WHERE NOT {fact_key_exists_sql('sales_fact', 'p')}"
)

# Excludes sales_id, which is generated by the database.
UNSEEN_FACTS_WITHOUT_OVERFLOW = f"SELECT * REPLACE ({_ROUNDED_MEASURES}) FROM ({UNSEEN_FACTS}) WHERE NOT ({_OVERFLOWS})"

UNSEEN_FACTS_STRICT_NULLS = f"""
SELECT *, {fact_key_exists_sql("sales_fact", "p")} AS would_double
FROM pending_facts p ANTI JOIN sales_fact USING ({DIMENSION_IDS})
"""

NUMBERED_PENDING_FACTS = f"""
SELECT {LAST_SALES_ID} + row_number() OVER (ORDER BY {_FACT_VALUES}) AS sales_id, * FROM pending_facts
"""

CONFORMED_PENDING_FACTS = f"""
SELECT * REPLACE ({_ROUNDED_MEASURES}), nullif(concat_ws(',',
    {", ".join(f"CASE WHEN abs(round(p.{name}, 2)) >= 100000000 THEN '{name}' END" for name in MEASURES)}
), '') AS overflow_columns
FROM pending_facts p
"""

STAGED_ROWS = "SELECT * FROM staged_sales"

STAGING_PHASES = """
SELECT 'filled' AS phase, count(*) AS row_count, count(DISTINCT load_date) AS load_dates, 32 AS column_count
FROM staged_sales WHERE load_date < (SELECT max(load_date) FROM staged_sales)
UNION ALL SELECT 'emptied', 0, 0, 32
UNION ALL SELECT 'restaged', count(*), count(DISTINCT load_date), 32
FROM staged_sales WHERE load_date = (SELECT max(load_date) FROM staged_sales)
"""

STAR_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal,
        replace(replace(lower(typeof(any_value({name}))), 'varchar', 'string'), 'integer', 'int') AS data_type,
        count(*) AS row_count, count(*) - count({name}) AS null_count FROM {table.name}"""
    for table in STAR_TABLES
    for ordinal, name in enumerate(table.names, 1)
)

PARSED_AMOUNTS = f"""
SELECT line_id, q AS quantity, t AS total_sales, d AS discount_amount, n AS net_sales,
    (quantity_sold IS NOT NULL AND q IS NULL)::INT + (s.total_sales IS NOT NULL AND t IS NULL)::INT
    + (s.discount_amount IS NOT NULL AND d IS NULL)::INT + (s.net_sales IS NOT NULL AND n IS NULL)::INT
    AS failed_fields
FROM (SELECT *, {QUANTITY} AS q, {parse_money("total_sales")} AS t, {parse_money("discount_amount")} AS d,
             {parse_money("net_sales")} AS n FROM staged_sales) s
"""

CLEANED_DIMENSION_VALUES = f"""
SELECT line_id, {CUSTOMER_NAME} AS customer_name, {parse_price("price")} AS price,
       {parse_price("previous_price")} AS previous_price, {PERCENTAGE} AS discount_percentage,
       {ACTIVE_FLAG} AS is_active_promotion
FROM staged_sales
"""

HOLIDAY_CALENDAR = f"""
SELECT observed_date, nominal_date, count(line_id) AS staged_rows
FROM ({holidays()}) LEFT JOIN staged_sales ON purchase_date = observed_date GROUP BY ALL
"""

HOLIDAY_FLAGS = f"""
SELECT line_id, purchase_date, {calendar_attributes("purchase_date")},
       purchase_date IN (SELECT observed_date FROM ({holidays("2020-01-01", "2027-12-31")})) AS is_holiday
FROM staged_sales
"""

LATEST_SALE_VERSIONS = f"""
SELECT {SALE_KEY}, line_id, load_date, quantity_sold, price, total_sales,
       count(*) OVER (PARTITION BY {SALE_KEY}) - 1 AS rows_dropped
FROM staged_sales QUALIFY row_number() OVER (PARTITION BY {SALE_KEY} ORDER BY line_id DESC) = 1
"""

FACTS_AFTER_DAILY_LOAD = f"""
{_CSV_LOAD}
SELECT {SALE_KEY}, quantity_sold, total_sales, discount_amount, net_sales, true AS is_new FROM facts_new
UNION ALL
SELECT {", ".join(d.natural_key for d in DIMENSIONS)}, quantity_sold, total_sales, discount_amount, net_sales, false
FROM sales_fact {" ".join(f"LEFT JOIN {d.name} USING ({d.id_column})" for d in DIMENSIONS)}
"""


def _step_null_counts_sql(table: TableSpec, source: str, step_no: int) -> str:
    return f"SELECT '{table.name}', {step_no}, {' + '.join(f'({n} IS NULL)::INT' for n in table.names)} FROM {source}"


_DIMENSION_LOAD_ORDER = (
    CUSTOMER_DIM,
    DATE_DIM,
    PRODUCT_DIM,
    STORE_DIM,
    PROMOTION_DIM,
    PAYMENT_METHOD_DIM,
)

TABLES_AFTER_EACH_STEP = f"""
{_CSV_LOAD},
stored(table_name, since, gaps) AS (
    {_step_null_counts_sql(STAGING, "batches", 2)} UNION ALL {_step_null_counts_sql(SALES_FACT, "facts_new", 9)}
    UNION ALL {" UNION ALL ".join(_step_null_counts_sql(t, t.name, 0) for t in STAR_TABLES)}
    UNION ALL {" UNION ALL ".join(_step_null_counts_sql(t, f"{t.name}_new", n) for n, t in enumerate(_DIMENSION_LOAD_ORDER, 3))})
SELECT step_no, table_name, count(*) FILTER (since <= step_no) AS row_count,
       coalesce(sum(gaps) FILTER (since <= step_no), 0)::BIGINT AS null_values
FROM (SELECT *, unnest(range(1, 10))::INT AS step_no FROM unnest({[t.name for t in (STAGING, *STAR_TABLES)]}) t(table_name))
LEFT JOIN stored USING (table_name) GROUP BY step_no, table_name
"""


def _incoming_versions_sql(dimension: TableSpec) -> str:
    name, key = dimension.name, dimension.natural_key
    join_keys = dimension.value_names if dimension == PAYMENT_METHOD_DIM else [key]
    join_condition = " AND ".join(
        f"d.{column} IS NOT DISTINCT FROM v.{column}" for column in join_keys
    )
    length_checks = (
        f"coalesce(length({c.name}), 0) <= {c.max_length}"
        for c in dimension.columns
        if c.max_length
    )
    return f"""
    SELECT '{name}' AS table_name, {key}::VARCHAR AS natural_key,
        EXISTS (FROM {name} d WHERE {join_condition}) AS is_known, {key} IS NOT NULL AND {" AND ".join(length_checks)} AS is_valid,
        (SELECT count(*) FROM {name} d WHERE d.{key} = v.{key}) AS stored_before
    FROM (SELECT DISTINCT {STAGED_VALUES[dimension]} FROM staged_sales) v
    """


UNIQUE_KEY_OUTCOMES = f"""
SELECT table_name, natural_key, offered_rows, known_rows, offered_rows - known_rows - valid_rows AS invalid_rows,
       valid_rows - inserted_rows AS duplicate_rows, inserted_rows, stored_before + inserted_rows AS stored_rows
FROM (
    SELECT table_name, natural_key, stored_before, count(*) AS offered_rows, count(*) FILTER (is_known) AS known_rows,
           count(*) FILTER (is_valid AND NOT is_known) AS valid_rows,
           least(valid_rows, 1 - stored_before) AS inserted_rows
    FROM ({" UNION ALL ".join(map(_incoming_versions_sql, DIMENSIONS))}) GROUP BY table_name, natural_key, stored_before)
"""
