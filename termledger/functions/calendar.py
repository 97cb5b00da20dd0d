"""Working days: Saturday and Sunday are the weekend, plus one shared holiday list.

The next working day on or after a date is found with a lookup table covering
the span of the holiday list (plus the weekend around it) and, outside that
span, with the weekend rule alone, since no holiday can be hit there. The
table holds one row per day of the holiday span, so its size is bounded by the
calendar and not by the ledger; it is the only side this package broadcasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_holidays(holiday_calendar: DataFrame) -> DataFrame:
    """One row per distinct non-null holiday date, column `holiday_date`."""
    return holiday_calendar.select("holiday_date").where(F.col("holiday_date").isNotNull()).distinct()


def weekend_roll(day: Column) -> Column:
    """Move a Saturday forward two days and a Sunday one day; other days stay."""
    dow = F.dayofweek(day)  # Sunday is 1, Saturday is 7
    return F.when(dow == 7, F.date_add(day, 2)).when(dow == 1, F.date_add(day, 1)).otherwise(day)


def is_weekend(day: Column) -> Column:
    return F.dayofweek(day).isin(1, 7)


def working_day_table(holidays: DataFrame) -> DataFrame:
    """Lookup table over the holiday span: day, next_working_day, holiday_before_next.

    `holidays` holds distinct non-null `holiday_date` values. The span runs from
    two days before the first holiday to three days after the last, so every
    roll that can touch a holiday starts inside it. `holiday_before_next` says
    whether a holiday lies in [day, next_working_day). An empty list gives an
    empty table, leaving only the weekend rule.
    """
    bounds = holidays.agg(
        F.date_sub(F.min("holiday_date"), 2).alias("lo"),
        F.date_add(F.max("holiday_date"), 3).alias("hi"),
    ).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    flagged = days.join(
        holidays.select(F.col("holiday_date").alias("day"), F.lit(True).alias("is_holiday")), "day", "left"
    ).select("day", F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"))
    # The span is one short sequence of dates, so a single ordered window is cheap here.
    ahead = Window.orderBy(F.col("day")).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    working = ~F.col("is_holiday") & ~is_weekend(F.col("day"))
    table = flagged.select(
        "day",
        F.min(F.when(working, F.col("day"))).over(ahead).alias("next_working_day"),
        F.min(F.when(F.col("is_holiday"), F.col("day"))).over(ahead).alias("next_holiday"),
    )
    # Past the last working day of the span the weekend rule takes over.
    return table.select(
        "day",
        F.coalesce("next_working_day", weekend_roll(F.col("day"))).alias("next_working_day"),
        (F.col("next_holiday").isNotNull() & (F.col("next_holiday") < F.coalesce("next_working_day", F.col("day"))))
        .alias("holiday_before_next"),
    )


def with_next_working_day(
    df: DataFrame, day_col: Column, table: DataFrame, out: str, reason_out: str | None = None
) -> DataFrame:
    """Add column `out`: the first working day on or after `day_col` (NULL stays NULL).

    `table` comes from `working_day_table`. It is broadcast: its size is set by
    the holiday span, at most one row per calendar day.
    """
    key = f"__{out}_day"
    lookup = F.broadcast(
        table.select(
            F.col("day").alias(key),
            F.col("next_working_day").alias(f"__{out}_nwd"),
            F.col("holiday_before_next").alias(f"__{out}_hol"),
        )
    )
    joined = df.withColumn(key, day_col).join(lookup, key, "left")
    cols = {out: F.coalesce(F.col(f"__{out}_nwd"), weekend_roll(F.col(key)))}
    if reason_out is not None:
        cols[reason_out] = F.coalesce(F.col(f"__{out}_hol"), F.lit(False))
    return joined.withColumns(cols).drop(key, f"__{out}_nwd", f"__{out}_hol")


def calendar_span(holidays: DataFrame, first, last) -> DataFrame:
    """Every day from `first` to `last` with its next working day and whether it is one."""
    from termledger.functions.dates import lit_date

    spark = holidays.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(lit_date(first), lit_date(last))).alias("day"))
    table = working_day_table(holidays)
    out = with_next_working_day(days, F.col("day"), table, "next_working_day")
    return out.select("day", "next_working_day", (F.col("next_working_day") == F.col("day")).alias("is_working"))
