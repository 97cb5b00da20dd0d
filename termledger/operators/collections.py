"""How much of the open receivables will be paid, week by week.

Past orders tell how long customers take to pay: for each age in days, the share
of orders still unpaid at that age that was paid on that day. Orders that are
not paid yet count as unpaid up to their age and no further, so they neither
count as never paid nor drop out. Customers are grouped by how long their paid
orders took. An open order of a given age is then expected to be paid in a
later week by as much as orders of its group were that had reached its age.

Orders are counted by group and age before anything else, so all later steps
work on a table that grows with the calendar and not with the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termledger.functions.dates import lit_date
from termledger.schema import WIDE_MONEY

WEEKS = 13
# Mean days to pay that separate the groups of customers.
HABITS = (12, 16, 20, 24, 30, 40, 60)


def _aged(ledger: DataFrame, as_of) -> DataFrame:
    """Every order placed by `as_of` with `habit`, `paid` and `age`: days until it was paid, or until `as_of`."""
    day = lit_date(as_of)
    placed = ledger.where(F.col("order_date") <= day)
    paid = F.col("date_paid").isNotNull() & (F.col("date_paid") <= day)
    until = F.when(paid, F.greatest("date_paid", "order_date")).otherwise(day)
    aged = placed.select("customer_id", "total_due", paid.alias("paid"), F.datediff(until, "order_date").alias("age"))
    means = aged.where("paid").groupBy("customer_id").agg(F.avg("age").alias("mean"))
    habit = sum((F.col("mean") > limit).cast("int") for limit in HABITS)
    # Customers who never paid form a group of their own.
    return aged.join(means, "customer_id", "left").withColumn("habit", F.coalesce(habit, F.lit(-1))).drop("mean")


def unpaid_shares(aged: DataFrame) -> DataFrame:
    """Per habit and age: `unpaid`, the share of orders expected to be open after that many days."""
    ages = aged.groupBy("habit", "age").agg(F.count_if("paid").alias("paid"), F.count("*").alias("ended"))
    older = Window.partitionBy("habit").orderBy(F.col("age").desc())
    kept = F.greatest(1 - F.col("paid") / F.sum("ended").over(older), F.lit(0.0))
    so_far = Window.partitionBy("habit").orderBy("age")
    # A product of shares; once it is zero it stays zero.
    product = F.when(F.min("kept").over(so_far) > 0, F.exp(F.sum(F.when(F.col("kept") > 0, F.ln("kept"))).over(so_far))).otherwise(0.0)
    return ages.withColumn("kept", kept).select("habit", "age", product.alias("unpaid"))


def cash_collection_forecast(ledger: DataFrame, as_of, weeks: int = WEEKS) -> DataFrame:
    """Value of the open orders expected to be paid in each of the next weeks, and a row without a week for the rest.

    `ledger` is the ledger as known on `as_of`. The values add up to what is
    open: each week is rounded and the last row takes the remainder.
    """
    aged = _aged(ledger, as_of)
    # Shares are looked up at any age, so each row says until which age it holds.
    later = Window.partitionBy("habit").orderBy("age")
    shares = unpaid_shares(aged).withColumn("until", F.coalesce(F.lead("age").over(later), F.lit(1 << 30)))
    open_values = aged.where("NOT paid").groupBy("habit", "age").agg(F.sum("total_due").alias("value"))
    ends = open_values.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks)))).withColumn("at", F.col("age") + 7 * F.col("week"))
    at = ends.alias("e").join(shares.alias("s"), (F.col("e.habit") == F.col("s.habit")) & (F.col("e.at") >= F.col("s.age")) & (F.col("e.at") < F.col("s.until")))
    steps = at.select("e.habit", "e.age", "e.week", "e.value", "s.unpaid")
    of_order = Window.partitionBy("habit", "age").orderBy("week")
    now = F.first("unpaid").over(of_order)
    paid = F.when(now > 0, (F.lag("unpaid").over(of_order) - F.col("unpaid")) / now).otherwise(0.0)
    weekly = steps.withColumn("expected", F.col("value").cast("double") * paid).where("week > 0").groupBy("week").agg(F.sum("expected").cast(WIDE_MONEY).alias("expected"))
    calendar = ledger.sparkSession.range(1, weeks + 1).select(F.col("id").cast("int").alias("week"))
    # One row for each week.
    filled = calendar.join(weekly, "week", "left").select("week", F.coalesce("expected", F.lit(0)).cast(WIDE_MONEY).alias("expected"))
    total = open_values.agg(F.coalesce(F.sum("value"), F.lit(0)).cast(WIDE_MONEY).alias("open"), F.lit(1).alias("one"))
    rest = filled.agg(F.sum("expected").alias("paid"), F.lit(1).alias("one")).join(total, "one")
    return filled.select(F.date_add(lit_date(as_of), 7 * F.col("week") - 6).alias("week_start"), F.col("expected").alias("expected_value")).unionByName(
        rest.select(F.lit(None).cast("date").alias("week_start"), (F.col("open") - F.col("paid")).cast(WIDE_MONEY).alias("expected_value"))
    )


def forecast_error(forecast: DataFrame, known: DataFrame, outcome: DataFrame, as_of, weeks: int = WEEKS) -> DataFrame:
    """How far a past forecast was off: `as_of`, `paid_value` in its weeks and `absolute_error`, the sum of all weeks' differences.

    `known` is the ledger that the forecast was made from, and `outcome` a later
    one that knows when its open orders were paid.
    """
    day = lit_date(as_of)
    open_then = known.where((F.col("order_date") <= day) & (F.col("date_paid").isNull() | (F.col("date_paid") > day))).select("order_id", "total_due")
    paid = open_then.join(outcome.select("order_id", "date_paid"), "order_id").where(F.col("date_paid").between(F.date_add(day, 1), F.date_add(day, 7 * weeks)))
    start = F.date_add(day, (F.floor((F.datediff("date_paid", day) - 1) / 7) * 7 + 1).cast("int"))
    actual = paid.groupBy(start.alias("week_start")).agg(F.sum("total_due").alias("value"))
    value = F.coalesce("value", F.lit(0))
    return forecast.where("week_start IS NOT NULL").join(actual, "week_start", "left").agg(
        day.alias("as_of"), F.sum(value).cast(WIDE_MONEY).alias("paid_value"), F.sum(F.abs(F.col("expected_value") - value)).cast(WIDE_MONEY).alias("absolute_error")
    )
