"""DuckDB SQL reference implementations of the column expressions.

Each package has a ``duckdb_sql`` module that defines its jobs' expected output in simple SQL that is not
designed to scale. These modules are used only by tests, to verify job results.
"""

from __future__ import annotations

_NUMBER_PATTERN = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def number(expr: str, data_type: str) -> str:
    """Return SQL that parses a string as a decimal."""
    return f"CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}') THEN TRY_CAST({expr} AS {data_type}) END"


def parse_price(expr: str) -> str:
    """Return SQL that parses a unit price."""
    return number(f"replace({expr}, '$', '')", "DECIMAL(10,2)")


def parse_money(expr: str) -> str:
    """Return SQL that parses a monetary amount with optional thousands separators."""
    return parse_price(f"replace({expr}, ',', '')")


def normalize_key(key: str) -> str:
    """Return SQL that trims and lowercases a key."""
    return f"lower(trim({key}, ' '))"


def calendar_attributes(date_expr: str) -> str:
    """Return SQL that derives the four calendar attribute columns from a date."""
    return f"""dayname({date_expr}) AS day_of_week, monthname({date_expr}) AS month_name,
        quarter({date_expr})::VARCHAR AS cal_quarter, year({date_expr})::INT AS cal_year"""


def holidays(start: str = "2021-01-01", end: str = "2026-12-31") -> str:
    """Return a query that finds the federal holidays observed in a range by checking every date."""
    return f"""
    SELECT d + CASE dayname(d) WHEN 'Saturday' THEN -1 WHEN 'Sunday' THEN 1 ELSE 0 END AS observed_date,
           d AS nominal_date
    FROM (SELECT unnest(generate_series(DATE '{start}' - 1, DATE '{end}' + 1, INTERVAL 1 DAY))::DATE AS d)
    WHERE observed_date BETWEEN DATE '{start}' AND DATE '{end}' AND (
        strftime(d, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
        OR strftime(d, '%m-%d') = '06-19' AND year(d) >= 2021
        OR strftime(d, '%b %a') = 'Jan Mon' AND ceil(day(d) / 7) = 3 AND year(d) >= 1986
        OR strftime(d, '%b %a') = 'Feb Mon' AND ceil(day(d) / 7) = 3
        OR strftime(d, '%b %a') = 'May Mon' AND month(d + 7) = 6
        OR strftime(d, '%b %a') = 'Sep Mon' AND ceil(day(d) / 7) = 1
        OR strftime(d, '%b %a') = 'Oct Mon' AND ceil(day(d) / 7) = 2
        OR strftime(d, '%b %a') = 'Nov Thu' AND ceil(day(d) / 7) = 4)
    """


QUANTITY = "TRY_CAST(regexp_replace(quantity_sold, '[^0-9]', '', 'g') AS INT)"
PERCENTAGE = number("discount_percentage", "DECIMAL(5,2)")
CUSTOMER_NAME = "concat_ws(' ', first_name, last_name)"
ACTIVE_FLAG = "coalesce(is_active_promotion = 1, false)"

SALE_KEY = (
    "email, product_name, purchase_date, store_name, payment_type, promotion_name"
)
DIMENSION_IDS = (
    "customer_id, product_id, time_id, store_id, payment_method_id, promotion_id"
)
