"""Calendar attributes and US federal holidays."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOLIDAYS_FROM = date(2021, 1, 1)
HOLIDAYS_THROUGH = date(2026, 12, 31)


class HolidayRule(NamedTuple):
    """A holiday that falls on ``month`` and ``day``, or on the first ``weekday`` on or after that date."""

    name: str
    month: int
    day: int
    weekday: str | None = None
    first_year: int = 1


# The eleven US federal holidays. "Third Monday", for example, is encoded as the first Monday on or after the 15th.
FEDERAL_HOLIDAYS = (
    HolidayRule("New Year's Day", 1, 1),
    HolidayRule("Martin Luther King Jr. Day", 1, 15, "Monday", first_year=1986),
    HolidayRule("Washington's Birthday", 2, 15, "Monday"),
    HolidayRule("Memorial Day", 5, 25, "Monday"),
    HolidayRule("Juneteenth", 6, 19, first_year=2021),
    HolidayRule("Independence Day", 7, 4),
    HolidayRule("Labor Day", 9, 1, "Monday"),
    HolidayRule("Columbus Day", 10, 8, "Monday"),
    HolidayRule("Veterans Day", 11, 11),
    HolidayRule("Thanksgiving Day", 11, 22, "Thursday"),
    HolidayRule("Christmas Day", 12, 25),
)

_SATURDAY, _SUNDAY = 5, 6


def month_start(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_column, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def add_calendar_attributes(df: DataFrame, date_column: str) -> DataFrame:
    """Add the English weekday and month names, the quarter as a string, and the year."""
    return df.withColumns(
        {
            "day_of_week": F.date_format(date_column, "EEEE"),
            "month_name": F.date_format(date_column, "MMMM"),
            "cal_quarter": F.quarter(date_column).cast("string"),
            "cal_year": F.year(date_column),
        }
    )


def _holiday_in_year(rule: HolidayRule, year: Column) -> Column:
    nominal_date = F.make_date(year, F.lit(rule.month), F.lit(rule.day))
    if rule.weekday:
        nominal_date = F.next_day(F.date_sub(nominal_date, 1), rule.weekday)
    return F.struct(
        F.lit(rule.name).alias("holiday_name"),
        F.when(year >= rule.first_year, nominal_date).alias("nominal_date"),
    )


def us_federal_holidays(
    spark: SparkSession, start: date = HOLIDAYS_FROM, end: date = HOLIDAYS_THROUGH
) -> DataFrame:
    """Return ``holiday_name``, ``nominal_date`` and ``observed_date`` for holidays observed in a date range.

    Saturday holidays are observed on the preceding Friday and Sunday holidays on the following Monday. This can
    shift New Year's Day into December, so the year after the range is also generated.
    """
    years = spark.range(start.year, end.year + 2, numPartitions=1)
    year = F.col("id").cast("int")
    weekday = F.weekday("nominal_date")
    offset_days = (
        F.when(weekday == _SATURDAY, -1).when(weekday == _SUNDAY, 1).otherwise(0)
    )
    return (
        years.select(
            F.inline(
                F.array(*(_holiday_in_year(rule, year) for rule in FEDERAL_HOLIDAYS))
            )
        )
        .withColumn("observed_date", F.date_add("nominal_date", offset_days))
        .where(F.col("observed_date").between(start, end))
    )


def mark_holidays(df: DataFrame, date_column: str, holidays: DataFrame) -> DataFrame:
    """Add an ``is_holiday`` flag: true if the date matches an ``observed_date`` in ``holidays``, null for null dates.

    The holiday lookup is safe to broadcast because it has at most one row per calendar day.
    """
    holiday_dates = holidays.select(F.col("observed_date").alias("_holiday")).distinct()
    return (
        df.join(
            F.broadcast(holiday_dates), F.col(date_column) == F.col("_holiday"), "left"
        )
        .withColumn(
            "is_holiday", F.when(F.isnotnull(date_column), F.isnotnull("_holiday"))
        )
        .drop("_holiday")
    )
