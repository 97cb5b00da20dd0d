"""Credit limits and the money customers sent, beside what they owe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termledger.functions.dates import lit_date
from termledger.functions.money import truncated_quotient
from termledger.schema import WIDE_MONEY

_AGES = [("not_due_value", None, 0), ("overdue_1_30_value", 1, 30), ("overdue_31_60_value", 31, 60), ("overdue_61_90_value", 61, 90), ("overdue_over_90_value", 91, None)]
_BEFORE = (Window.unboundedPreceding, -1)
_SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def _money(column) -> F.Column:
    return F.coalesce(column, F.lit(0)).cast(WIDE_MONEY)


def credit_exposure(ledger: DataFrame, credit_limits: DataFrame, as_of) -> DataFrame:
    """Per customer with open orders on a day: their value by days past due, and how much of the credit limit it uses.

    The limit is that of the latest row valid by then, of equal dates the one
    entered last; without one, or with a null, there is no limit.
    """
    day = lit_date(as_of)
    open_orders = ledger.where((F.col("order_date") <= day) & (F.col("date_paid").isNull() | (F.col("date_paid") > day)))
    late = F.datediff(day, F.col("due_date"))
    sums = [
        _money(F.sum(F.when((late >= low if low is not None else F.lit(True)) & (late <= high if high is not None else F.lit(True)), F.col("total_due")))).alias(name)
        for name, low, high in _AGES
    ]
    owed = open_orders.groupBy("customer_id").agg(_money(F.sum("total_due")).alias("open_value"), *sums)
    latest = F.max_by("credit_limit", F.struct("valid_from", "limit_id"))
    limits = credit_limits.where(F.col("valid_from") <= day).groupBy("customer_id").agg(latest.alias("credit_limit"))
    limit = F.col("credit_limit")
    return owed.join(limits, "customer_id", "left").select(
        "customer_id",
        "credit_limit",
        "open_value",
        *[name for name, _, _ in _AGES],
        truncated_quotient(F.col("open_value"), F.nullif(limit, F.lit(0))).cast(WIDE_MONEY).alias("limit_use"),
        F.coalesce(F.col("open_value") > limit, F.lit(False)).alias("over_limit"),
    )


def credit_breaches(orders: DataFrame, credit_limits: DataFrame) -> DataFrame:
    """Every unbroken run of days in which a customer owed more than their limit, with the largest excess.

    What a customer owes and may owe changes only on days with an order, a
    payment or a new limit. Changes are summed by customer and day first, so a
    customer has at most one row a day, whatever the number of orders.
    """
    value, nothing = F.col("total_due").cast(WIDE_MONEY), F.lit(None)
    # An order that was paid by the day it was placed is never open.
    ever_open = orders.where("date_paid IS NULL OR date_paid > order_date")
    placed = F.struct(F.col("order_date").alias("day"), value.alias("change"))
    paid = F.struct(F.col("date_paid").alias("day"), (-value).cast(WIDE_MONEY).alias("change"))
    changes = ever_open.select("customer_id", F.inline(F.array(placed, paid))).where("day IS NOT NULL").groupBy("customer_id", "day").agg(F.sum("change").alias("change"))
    new_limits = credit_limits.groupBy("customer_id", F.col("valid_from").alias("day")).agg(F.max(F.struct("limit_id", "credit_limit")).alias("limit"))
    days = (
        changes.select("customer_id", "day", "change", nothing.cast(new_limits.schema["limit"].dataType).alias("limit"))
        .unionByName(new_limits.select("customer_id", "day", nothing.cast(WIDE_MONEY).alias("change"), "limit"))
        .groupBy("customer_id", "day").agg(F.sum("change").alias("change"), F.max("limit").alias("limit"))
    )
    by_day = Window.partitionBy("customer_id").orderBy("day")
    so_far = by_day.rowsBetween(*_SO_FAR)
    states = days.select(
        "customer_id", "day", _money(F.sum("change").over(so_far)).alias("open"), F.last("limit", ignorenulls=True).over(so_far)["credit_limit"].alias("limit"), F.lead("day").over(by_day).alias("next_day")
    )
    breach = F.coalesce((F.col("open") > 0) & (F.col("open") > F.col("limit")), F.lit(False))
    marked = states.withColumn("breach", breach)
    starts = (~F.coalesce(F.lag("breach").over(by_day), F.lit(False))).cast("int")
    runs = marked.withColumn("run", F.sum(F.when(F.col("breach"), starts).otherwise(0)).over(so_far)).where("breach")
    return runs.groupBy("customer_id", "run").agg(
        F.min("day").alias("first_day"),
        # The run ends the day before its last state does; a state without an end goes on.
        F.when(F.count_if(F.col("next_day").isNull()) == 0, F.date_sub(F.max("next_day"), 1)).alias("last_day"),
        F.max(F.col("open") - F.col("limit")).cast(WIDE_MONEY).alias("peak_excess"),
    ).drop("run")


def usable_payments(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payments that bring money, and those to set aside because their amount is null, zero or less."""
    brings = F.coalesce(F.col("amount") > 0, F.lit(False))
    return payments.where(brings), payments.where(~brings)


def cash_application(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order with what was paid on it, and a row for each customer whose money is left over.

    A payment that names a ledger order pays that order. What it brings beyond
    the order's value, and all other money, is surplus: that of the order's
    customer, or of the sender where no ledger order is named. Surplus pays what
    the customer's orders lack, oldest first. Order of arrival plays no part, so
    the sums decide all: an order gets the surplus that the orders before it
    leave. These are summed by day before they are summed within a day, so a
    customer with very many orders is spread over many groups.
    """
    value = F.greatest(F.col("total_due"), F.lit(0)).cast(WIDE_MONEY)
    named = payments.where("order_id IS NOT NULL").groupBy("order_id").agg(F.sum("amount").cast(WIDE_MONEY).alias("sent"))
    booked = orders.select("order_id", "customer_id", "total_due", "order_date").join(named, "order_id", "left").withColumn("named_value", F.least(_money("sent"), value))
    booked = booked.withColumn("lacks", (value - F.col("named_value")).cast(WIDE_MONEY))

    too_much = booked.select("customer_id", (_money("sent") - F.col("named_value")).alias("amount")).where("amount > 0")
    unnamed = payments.join(orders.select("order_id"), "order_id", "left_anti").select("customer_id", F.col("amount").cast(WIDE_MONEY).alias("amount"))
    surplus = too_much.unionByName(unnamed).groupBy("customer_id").agg(_money(F.sum("amount")).alias("surplus"))

    per_day = booked.groupBy("customer_id", "order_date").agg(F.sum("lacks").alias("day_lacks"))
    earlier_days = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(*_BEFORE)
    per_day = per_day.select("customer_id", "order_date", _money(F.sum("day_lacks").over(earlier_days)).alias("before_day"))
    same_day = Window.partitionBy("customer_id", "order_date").orderBy("order_id").rowsBetween(*_BEFORE)
    queued = booked.withColumn("before", _money(F.sum("lacks").over(same_day))).join(per_day, ["customer_id", "order_date"]).join(surplus, "customer_id", "left")
    left = _money("surplus") - F.col("before") - F.col("before_day")
    applied = queued.withColumn("surplus_value", F.least(F.greatest(left, F.lit(0)), "lacks").cast(WIDE_MONEY))
    open_value = (F.col("total_due") - F.col("named_value") - F.col("surplus_value")).cast(WIDE_MONEY)
    status = F.when(open_value <= 0, "paid").when(F.col("named_value") + F.col("surplus_value") == 0, "unpaid").otherwise("partial")
    order_rows = applied.select(
        "order_id", "customer_id", "total_due", F.col("named_value").cast(WIDE_MONEY), "surplus_value", open_value.alias("open_value"), status.alias("status"), F.lit(0).cast(WIDE_MONEY).alias("unapplied_value")
    )
    wanted = booked.groupBy("customer_id").agg(F.sum("lacks").alias("lacks"))
    # A null customer has no orders, so nothing of that money is used.
    unapplied = surplus.join(wanted, "customer_id", "left").select("customer_id", (F.col("surplus") - F.least("surplus", _money("lacks"))).cast(WIDE_MONEY).alias("unapplied_value"))
    return order_rows.unionByName(unapplied.where("unapplied_value > 0"), allowMissingColumns=True)


def check_applied(applied: DataFrame, payments: DataFrame) -> None:
    """Fail unless applied and unapplied money add up to the payments."""
    parts = applied.agg(_money(F.sum(_money("named_value") + _money("surplus_value") + _money("unapplied_value")))).first()[0]
    sent = payments.agg(_money(F.sum("amount"))).first()[0]
    if parts != sent:
        raise ValueError(f"payments of {sent} were applied as {parts}")
