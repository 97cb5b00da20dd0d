import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledger_fixtures import holidays_df
from termledger.functions.calendar import calendar_span, with_next_working_day, working_day_table
from termledger.operators.terms import assign_due_dates

D = dt.date

# order date, term, expected due date
DUE_CASES = [
    (D(2011, 6, 6), 14, D(2011, 6, 20)),  # no roll
    (D(2011, 6, 4), 14, D(2011, 6, 20)),  # Saturday
    (D(2011, 6, 5), 14, D(2011, 6, 20)),  # Sunday
    (D(2011, 5, 31), 14, D(2011, 6, 16)),  # two holidays in a row
    (D(2011, 6, 10), 14, D(2011, 6, 27)),  # holiday, then a weekend
    (D(2013, 4, 12), 21, D(2013, 5, 6)),  # the same, on the last holiday
    (D(2011, 6, 15), 0, D(2011, 6, 16)),  # zero term on a holiday
    (D(2011, 12, 10), 21, D(2012, 1, 2)),  # rolls into the next year
    (D(2011, 6, 6), None, None),  # NULL term
]


def test_due_date_cases(spark):
    rows = spark.createDataFrame(
        [(i, d, t) for i, (d, t, _) in enumerate(DUE_CASES)], "id int, order_date date, term_days int"
    )
    got = {r.id: r.due_date for r in assign_due_dates(rows, holidays_df(spark)).collect()}
    assert got == {i: e for i, (_, _, e) in enumerate(DUE_CASES)}


def test_empty_holiday_list_leaves_weekend_rule(spark):
    empty = spark.createDataFrame([], "holiday_id long, holiday_date date")
    rows = spark.createDataFrame([(D(2011, 6, 4),), (D(2011, 6, 14),), (D(2011, 6, 5),)], "day date")
    out = with_next_working_day(rows, F.col("day"), working_day_table(empty), "nwd")
    got = {r.day: r.nwd for r in out.collect()}
    assert got == {D(2011, 6, 4): D(2011, 6, 6), D(2011, 6, 14): D(2011, 6, 14), D(2011, 6, 5): D(2011, 6, 6)}


def test_calendar_span_laws(spark):
    hol = holidays_df(spark, [D(2011, 6, 14), D(2011, 6, 15), D(2011, 6, 24), D(2011, 6, 25), None])
    rows = calendar_span(hol.where("holiday_date is not null"), "2011-05-20", "2011-07-10").collect()
    holidays = {D(2011, 6, 14), D(2011, 6, 15), D(2011, 6, 24), D(2011, 6, 25)}

    def working(d):
        return d.weekday() < 5 and d not in holidays

    assert len(rows) == (D(2011, 7, 10) - D(2011, 5, 20)).days + 1
    for r in rows:
        expected = r.day
        while not working(expected):
            expected += dt.timedelta(days=1)
        assert r.next_working_day == expected
        assert r.is_working == working(r.day)


@pytest.mark.parametrize("term", [0, 14, 21])
def test_due_date_is_first_working_day(spark, term):
    hol = holidays_df(spark)
    days = spark.range(0, 120).select(F.date_add(F.lit(D(2011, 5, 1)), F.col("id").cast("int")).alias("order_date"))
    out = assign_due_dates(days.withColumn("term_days", F.lit(term)), hol).collect()
    holidays = {D(2013, 5, 3), D(2011, 6, 14), D(2011, 6, 15), D(2011, 6, 24)}
    for r in out:
        raw = r.order_date + dt.timedelta(days=term)
        assert r.due_date >= raw
        assert r.due_date.weekday() < 5 and r.due_date not in holidays
        d = raw
        while d < r.due_date:
            assert d.weekday() >= 5 or d in holidays
            d += dt.timedelta(days=1)
