from datetime import date

from pandas.tseries.holiday import USFederalHolidayCalendar

from starload.functions.calendar import (
    add_calendar_attributes,
    mark_holidays,
    us_federal_holidays,
)
from tests.comparing import collect_sorted_rows


def test_holidays_match_pandas_over_seventy_years(spark):
    start, end = date(1980, 1, 1), date(2049, 12, 31)
    expected = [
        (day.date(),) for day in USFederalHolidayCalendar().holidays(start, end)
    ]
    assert (
        collect_sorted_rows(us_federal_holidays(spark, start, end), "observed_date")
        == expected
    )


def test_default_range_has_66_holidays(spark):
    assert us_federal_holidays(spark).count() == 66


def test_new_years_day_can_be_observed_in_previous_year(spark):
    holidays = us_federal_holidays(spark, date(2021, 12, 31), date(2021, 12, 31))
    assert collect_sorted_rows(holidays) == [
        ("New Year's Day", date(2022, 1, 1), date(2021, 12, 31))
    ]


def test_marks_only_observed_holidays_within_range(spark):
    expected = {
        date(2021, 7, 4): False,
        date(2021, 7, 5): True,
        date(2027, 1, 1): False,
        None: None,
    }
    days = spark.createDataFrame([(day,) for day in expected], "day date")
    duplicated_holidays = us_federal_holidays(spark).union(us_federal_holidays(spark))
    assert [
        tuple(row) for row in mark_holidays(days, "day", duplicated_holidays).collect()
    ] == list(expected.items())


def test_calendar_attributes(spark):
    days = spark.createDataFrame([(date(2021, 11, 14),), (None,)], "day date")
    assert collect_sorted_rows(add_calendar_attributes(days, "day").drop("day")) == [
        ("Sunday", "November", "4", 2021),
        (None,) * 4,
    ]
