"""Reports over a backfilled ledger.

Date ranges are inclusive on order_date. Customer reports also require the
order to have fallen due by the end of the range; product reports do not.
Money ratios are truncated toward zero to four places (see
`termledger.functions.money`). Every report aggregates before it joins to a
dimension, so that a hot customer or product is reduced by partial
aggregation on the map side instead of being carried through a shuffle row
by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termledger.functions.calendar import with_next_working_day, working_day_table
from termledger.functions.dates import lit_date, quarter_index, quarter_start_from_index
from termledger.functions.money import truncated_quotient
from termledger.operators.terms import assign_terms, backfill_terms
from termledger.schema import LONG_TERM, MONEY, WIDE_MONEY
from termledger.sources.store import stage


def in_range(begin, end, column: str = "order_date"):
    return F.col(column).between(lit_date(begin), lit_date(end))


def due_in_range(orders: DataFrame, begin, end) -> DataFrame:
    """Orders placed in [begin, end] that fell due by `end`."""
    return orders.where(in_range(begin, end) & (F.col("due_date") <= lit_date(end)))


def days_early(due: str = "due_date", paid: str = "date_paid"):
    """Days paid before the due date (negative when late); NULL when unpaid."""
    return F.datediff(F.col(due), F.col(paid))


def receivable_value():
    """(due_date - date_paid in days) * total_due, exact; NULL when unpaid."""
    return (days_early().cast("decimal(10,0)") * F.col("total_due")).cast(MONEY)


# Terms -------------------------------------------------------------------


def extended_term_customers(ledger: DataFrame, customers: DataFrame, begin, end) -> DataFrame:
    """Known customers with an order in range whose recomputed term is 21 days."""
    recomputed = assign_terms(ledger).where(in_range(begin, end) & (F.col("computed_term") == LONG_TERM))
    known = customers.select("customer_id").distinct()
    return known.join(recomputed.select("customer_id"), "customer_id", "left_semi")


def stored_extended_term_customers(ledger: DataFrame, begin, end) -> DataFrame:
    """Customers with an order in range whose stored term is 21 days (no look-ahead)."""
    return ledger.where(in_range(begin, end) & (F.col("term_days") == LONG_TERM)).select("customer_id").distinct()


def customers_by_term(ledger: DataFrame, since, term: int = LONG_TERM) -> DataFrame:
    """Customers with an order on or after `since` carrying stored term `term`."""
    return (
        ledger.where((F.col("order_date") >= lit_date(since)) & (F.col("term_days") == int(term)))
        .select("customer_id")
        .distinct()
    )


def customer_orders(ledger: DataFrame, customer_id: int) -> DataFrame:
    """One customer's full order history."""
    return ledger.where(F.col("customer_id") == F.lit(int(customer_id)).cast("long"))


def term_assignment(ledger: DataFrame) -> DataFrame:
    """order_id, customer_id, order_date, stored_term, computed_term."""
    return assign_terms(ledger).select(
        "order_id", "customer_id", "order_date", F.col("term_days").alias("stored_term"), "computed_term"
    )


def term_drift_orders(ledger: DataFrame) -> DataFrame:
    """Orders whose stored term differs from the term recomputed from stored dates."""
    rows = term_assignment(ledger)
    return rows.where(~F.col("stored_term").eqNullSafe(F.col("computed_term")))


def quarterly_term_mix(ledger: DataFrame) -> DataFrame:
    """Per quarter: orders, value and distinct customers, overall and with the 21-day term."""
    is_long = F.col("term_days") == LONG_TERM
    per_customer = ledger.groupBy(F.trunc("order_date", "quarter").alias("quarter_start"), "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_long).alias("n_long"),
        F.sum("total_due").alias("value"),
        F.sum(F.when(is_long, F.col("total_due"))).alias("value_long"),
    )
    return per_customer.groupBy("quarter_start").agg(
        F.sum("n").alias("order_count"),
        F.sum("n_long").alias("extended_count"),
        F.sum("value").cast(WIDE_MONEY).alias("total_value"),
        F.coalesce(F.sum("value_long"), F.lit(0)).cast(WIDE_MONEY).alias("extended_value"),
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if(F.col("n_long") > 0).alias("extended_customer_count"),
    )


def customer_term_history(ledger: DataFrame) -> DataFrame:
    """Per customer and quarter with orders: its term and the term of the quarter before."""
    per_quarter = ledger.groupBy("customer_id", F.trunc("order_date", "quarter").alias("quarter_start")).agg(
        F.max("term_days").alias("term_days"), F.count(F.lit(1)).alias("order_count")
    )
    by_customer = Window.partitionBy("customer_id").orderBy("quarter_start")
    adjacent = F.lag("quarter_start").over(by_customer) == F.add_months(F.col("quarter_start"), -3)
    return per_quarter.select(
        "customer_id",
        "quarter_start",
        "term_days",
        F.when(adjacent, F.lag("term_days").over(by_customer)).cast("int").alias("previous_term"),
        "order_count",
    )


def due_date_roll_audit(ledger: DataFrame, holidays: DataFrame) -> DataFrame:
    """Orders whose due date was moved off its raw date, by how much and why."""
    raw = ledger.where(F.col("term_days").isNotNull() & F.col("due_date").isNotNull()).withColumn(
        "raw_due_date", F.date_add(F.col("order_date"), F.col("term_days"))
    )
    moved = raw.where(F.col("due_date") != F.col("raw_due_date"))
    flagged = with_next_working_day(
        moved, F.col("raw_due_date"), working_day_table(holidays), "__nwd", reason_out="__holiday"
    )
    return flagged.select(
        "order_id",
        "raw_due_date",
        "due_date",
        F.datediff("due_date", "raw_due_date").alias("rolled_days"),
        F.when(F.col("__holiday"), F.lit("holiday")).otherwise(F.lit("weekend")).alias("reason"),
    )


def due_date_check(ledger: DataFrame, holidays: DataFrame) -> DataFrame:
    """Orders whose term or due date breaks a rule, with the first rule broken."""
    table = working_day_table(holidays)
    raw = F.date_add(F.col("order_date"), F.col("term_days"))
    checked = with_next_working_day(ledger, raw, table, "__expected")
    checked = with_next_working_day(checked, F.col("due_date"), table, "__due_next")
    rule = (
        F.when(~F.coalesce(F.col("term_days").isin(14, 21), F.lit(False)), F.lit("missing_term"))
        .when(F.col("due_date").isNull(), F.lit("missing_due"))
        .when(F.col("__due_next") != F.col("due_date"), F.lit("not_working"))
        .when(F.col("__expected") != F.col("due_date"), F.lit("not_first"))
    )
    return checked.select("order_id", rule.alias("rule")).where(F.col("rule").isNotNull())


# Payments ----------------------------------------------------------------


def overdue_payments(ledger: DataFrame, begin, end) -> DataFrame:
    """Orders in range paid after their due date, with the days overdue; unpaid ones are left out."""
    return late_orders(ledger, begin, end).select("customer_id", "order_id", "overdue_days")


def late_orders(ledger: DataFrame, begin, end) -> DataFrame:
    """Ledger rows in range paid after their due date, with `overdue_days`."""
    late = ledger.where(in_range(begin, end) & (F.col("date_paid") > F.col("due_date")))
    return late.withColumn("overdue_days", F.datediff("date_paid", "due_date"))


def unpaid_orders(ledger: DataFrame, as_of) -> DataFrame:
    """Open receivables as of a date, with days past due (negative when not yet due)."""
    day = lit_date(as_of)
    open_ = ledger.where(F.col("date_paid").isNull() & (F.col("order_date") <= day))
    return open_.select(
        "order_id", "customer_id", "total_due", "due_date", F.datediff(day, F.col("due_date")).alias("days_past_due")
    )


AGING_BUCKETS = [("current_value", None, 0), ("due_1_30", 1, 30), ("due_31_60", 31, 60), ("due_61_90", 61, 90), ("due_over_90", 91, None)]


def receivables_aging(ledger: DataFrame, as_of) -> DataFrame:
    """Open receivables per customer as of a date, split by days past due.

    One row per customer with unpaid orders placed on or before `as_of`:
    open_orders, open_value, and the open value not yet due (current_value) or
    1-30, 31-60, 61-90 and over 90 days past due. Conditional sums in one
    aggregation, so the buckets cost no extra shuffle.
    """
    open_ = unpaid_orders(ledger, as_of)
    days = F.col("days_past_due")
    sums = []
    for name, lo, hi in AGING_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days <= hi)
        sums.append(F.coalesce(F.sum(F.when(cond, F.col("total_due"))), F.lit(0)).cast(WIDE_MONEY).alias(name))
    return open_.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_orders"), F.sum("total_due").cast(WIDE_MONEY).alias("open_value"), *sums
    )


def _sales_and_open_value(ledger: DataFrame, *keys: str) -> DataFrame:
    """`keys`, `qi`, `sales`, `open_value` and `days` per quarter with orders placed in it or open at its end.

    `sales` is NULL where no order was placed. An order is open at a quarter's
    end when it was placed by then and not paid by then. Orders are summed by
    their first and last open quarter before these sums are expanded over the
    quarters, so the expansion grows with the calendar and not with the orders.
    """
    open_until = quarter_index(F.col("date_paid")) - 1
    spans = ledger.groupBy(*keys, quarter_index(F.col("order_date")).alias("__first"), open_until.alias("__until")).agg(
        F.sum("total_due").alias("__value"), F.lit(1).alias("__one")
    )
    last = spans.agg(F.max("__first").alias("__last")).withColumn("__one", F.lit(1))
    # An unpaid order has no last open quarter; least() then takes the ledger's last one.
    spans = spans.join(F.broadcast(last), "__one").withColumn("__until", F.least("__until", "__last"))
    per_quarter = spans.withColumn("qi", F.explode(F.sequence("__first", F.greatest("__first", "__until"))))
    start = quarter_start_from_index(F.col("qi"))
    return per_quarter.groupBy(*keys, "qi").agg(
        F.sum(F.when(F.col("qi") == F.col("__first"), F.col("__value"))).alias("sales"),
        F.coalesce(F.sum(F.when(F.col("qi") <= F.col("__until"), F.col("__value"))), F.lit(0)).cast(WIDE_MONEY).alias("open_value"),
    ).withColumns({"quarter_start": start, "days": F.datediff(F.add_months(start, 3), start)})


def days_sales_outstanding(ledger: DataFrame) -> DataFrame:
    """Per quarter with orders: sales, value still open at the quarter's end, and days sales outstanding.

    dso = open_value / sales * days in the quarter, truncated to 4 places.
    """
    return _sales_and_open_value(ledger).where(F.col("sales").isNotNull()).select(
        "quarter_start",
        F.col("sales").cast(WIDE_MONEY).alias("sales"),
        "open_value",
        "days",
        truncated_quotient(F.col("open_value") * F.col("days"), F.col("sales")).alias("dso"),
    )


def days_sales_outstanding_by_territory(ledger: DataFrame, territories: DataFrame) -> DataFrame:
    """Days sales outstanding per quarter and order territory, to compare collection speed between territories.

    Orders without a territory form one group. A territory has a row for each
    quarter in which it has new or still open orders, up to the ledger's last
    quarter; without sales in the quarter the ratio is NULL.
    """
    sales = F.coalesce(F.col("sales"), F.lit(0)).cast(WIDE_MONEY)
    names = territories.select("territory_id", F.col("name").alias("territory_name"))
    return _sales_and_open_value(ledger, "territory_id").join(names, "territory_id", "left").select(
        "quarter_start",
        "territory_id",
        "territory_name",
        sales.alias("sales_value"),
        "open_value",
        truncated_quotient(F.col("open_value") * F.col("days"), F.nullif(sales, F.lit(0))).cast(WIDE_MONEY).alias("days_sales_outstanding"),
    )


def customer_concentration(ledger: DataFrame, largest: int = 10) -> DataFrame:
    """Per quarter: the value open at its end, how many customers owe it, and what the `largest` debtors owe of it.

    The share is truncated to 4 places. Quarters in which nobody owes anything have no row.
    """
    owed = stage(_sales_and_open_value(ledger, "customer_id").where("open_value > 0").select("quarter_start", "customer_id", "open_value"), "customer-balances")
    total = owed.groupBy("quarter_start").agg(F.sum("open_value").cast(WIDE_MONEY).alias("open_value"), F.count("*").alias("customer_count"))
    # Each task passes on only its own largest debtors of a quarter, so no task ranks all customers.
    by_value = Window.partitionBy("quarter_start").orderBy(F.col("open_value").desc(), "customer_id")
    top = owed.withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= largest)
    top = top.groupBy("quarter_start").agg(F.sum("open_value").cast(WIDE_MONEY).alias("largest_value"))
    return total.join(top, "quarter_start").select(
        "quarter_start", "open_value", "customer_count", "largest_value", truncated_quotient(F.col("largest_value"), F.col("open_value")).alias("largest_share")
    )


def receivables_rollforward(ledger: DataFrame) -> DataFrame:
    """Per quarter: opening open value, new orders, payments and closing open value.

    A payment settles its order in full on the later of order and payment date.
    Quarters run without gaps from the first order to the last order or
    settlement. The job fails if the last closing value is not the value of the
    ledger's unpaid orders.
    """
    value, paid = F.col("total_due"), F.col("date_paid").isNotNull()
    nothing = F.lit(0).cast(MONEY)
    placed = F.struct(
        quarter_index(F.col("order_date")).alias("qi"), value.alias("new"), nothing.alias("settled"), F.when(paid, nothing).otherwise(value).alias("unpaid")
    )
    settled = F.struct(
        quarter_index(F.greatest("order_date", "date_paid")).alias("qi"), nothing.alias("new"), value.alias("settled"), nothing.alias("unpaid")
    )
    entries = ledger.select(F.explode(F.when(paid, F.array(placed, settled)).otherwise(F.array(placed))).alias("e")).select("e.*")
    flows = entries.groupBy("qi").agg(*[F.sum(c).alias(c) for c in ("new", "settled", "unpaid")])
    quarters = flows.agg(F.min("qi").alias("a"), F.max("qi").alias("b")).select(F.explode(F.sequence("a", "b")).alias("qi"))
    filled = quarters.join(flows, "qi", "left").na.fill(0, ["new", "settled", "unpaid"])
    # One row per quarter is left, so these windows are as short as the calendar.
    so_far = Window.orderBy("qi").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("new") - F.col("settled")).over(so_far)
    rolled = filled.select("qi", "new", "settled", closing.alias("closing"), F.sum("unpaid").over(so_far).alias("unpaid"), F.lead("qi").over(Window.orderBy("qi")).alias("next"))
    differs = F.raise_error(F.lit("the last closing value differs from the value of unpaid orders")).cast(WIDE_MONEY)
    return rolled.select(
        quarter_start_from_index(F.col("qi")).alias("quarter_start"),
        (F.col("closing") - F.col("new") + F.col("settled")).cast(WIDE_MONEY).alias("opening_value"),
        F.col("new").cast(WIDE_MONEY).alias("new_order_value"),
        F.col("settled").cast(WIDE_MONEY).alias("payment_value"),
        F.when(F.col("next").isNull() & (F.col("closing") != F.col("unpaid")), differs).otherwise(F.col("closing").cast(WIDE_MONEY)).alias("closing_value"),
    )


def customer_statements(ledger: DataFrame, begin, end) -> DataFrame:
    """Per customer an opening balance, then each order and payment dated `begin` to `end` with the balance after it.

    An order adds its value on its date; a payment takes it off on the later of
    order and payment date. Entries run by date, orders before payments, then by
    order_id. Every customer with an order by `end` has an opening row. Balances
    are first summed per day and then within the day, so a customer with very
    many orders is spread over as many groups as there are days.
    """
    first, last = lit_date(begin), lit_date(end)
    value = F.col("total_due").cast(WIDE_MONEY)
    placed = F.struct(F.lit("order").alias("entry_type"), F.col("order_date").cast("date").alias("entry_date"), value.alias("amount"))
    settled = F.struct(F.lit("payment").alias("entry_type"), F.greatest("order_date", "date_paid").cast("date").alias("entry_date"), (-value).cast(WIDE_MONEY).alias("amount"))
    both = F.when(F.col("date_paid").isNotNull(), F.array(placed, settled)).otherwise(F.array(placed))
    entries = ledger.select("customer_id", "order_id", "due_date", F.inline(both)).where(F.col("entry_date") <= last)

    per_day = entries.groupBy("customer_id", "entry_date").agg(F.sum("amount").cast(WIDE_MONEY).alias("day_amount"))
    earlier = Window.partitionBy("customer_id").orderBy("entry_date").rowsBetween(Window.unboundedPreceding, -1)
    brought = per_day.withColumn("brought", F.coalesce(F.sum("day_amount").over(earlier), F.lit(0)).cast(WIDE_MONEY))
    so_far = Window.partitionBy("customer_id", "entry_date").orderBy("entry_type", "order_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = entries.where(F.col("entry_date") >= first).withColumn("so_far", F.sum("amount").over(so_far))
    lines = within.join(brought, ["customer_id", "entry_date"]).select(
        "customer_id", "order_id", "entry_type", "entry_date", "due_date", "amount", (F.col("brought") + F.col("so_far")).cast(WIDE_MONEY).alias("balance")
    )
    before = F.coalesce(F.sum(F.when(F.col("entry_date") < first, F.col("day_amount"))), F.lit(0)).cast(WIDE_MONEY)
    opening = per_day.groupBy("customer_id").agg(before.alias("amount")).select(
        "customer_id",
        F.lit(None).cast("long").alias("order_id"),
        F.lit("opening").alias("entry_type"),
        first.alias("entry_date"),
        F.lit(None).cast("date").alias("due_date"),
        "amount",
        F.col("amount").alias("balance"),
    )
    return opening.unionByName(lines)


def term_change_impact(ledger: DataFrame) -> DataFrame:
    """Per quarter and new term: orders whose customer had another term in the quarter just before.

    Shows whether extended terms are earned or abused: value, overdue value
    (paid after the due date), unpaid value and the overdue share. Orders are
    summed per customer and quarter first, so the window over a customer's
    quarters stays short however many orders the customer placed.
    """
    value, zero = F.col("total_due"), F.lit(0)
    per_quarter = ledger.groupBy("customer_id", quarter_index(F.col("order_date")).alias("qi"), "term_days").agg(
        F.count("*").alias("n"),
        F.sum("total_due").alias("value"),
        F.sum(F.when(F.col("date_paid") > F.col("due_date"), value).otherwise(zero)).alias("overdue"),
        F.sum(F.when(F.col("date_paid").isNull(), value).otherwise(zero)).alias("unpaid"),
    )
    before = Window.partitionBy("customer_id").orderBy("qi")
    known = per_quarter.withColumns({"last_qi": F.lag("qi").over(before), "last_term": F.lag("term_days").over(before)})
    changed = known.where((F.col("last_qi") == F.col("qi") - 1) & (F.col("last_term") != F.col("term_days")))
    sums = changed.groupBy("qi", "term_days").agg(*[F.sum(c).alias(c) for c in ("n", "value", "overdue", "unpaid")])
    return sums.select(
        quarter_start_from_index(F.col("qi")).alias("quarter_start"),
        F.col("term_days").cast("int").alias("term_days"),
        F.col("n").alias("order_count"),
        F.col("value").cast(WIDE_MONEY).alias("orders_value"),
        F.col("overdue").cast(WIDE_MONEY).alias("overdue_value"),
        F.col("unpaid").cast(WIDE_MONEY).alias("unpaid_value"),
        truncated_quotient(F.col("overdue"), F.nullif(F.col("value"), zero)).alias("overdue_share"),
    )


def term_policy_comparison(orders: DataFrame, holidays: DataFrame, policies) -> DataFrame:
    """Per policy and quarter: value under the extended term, and orders and value paid late, had its terms always held.

    A policy is a base term and an extended one, in days. Each quarter's terms
    follow from the due dates that the same policy gave the quarter before.
    """
    zero = F.lit(0)
    out = []
    for base, extended in sorted(set(policies)):
        ledger = backfill_terms(orders, holidays, base, extended)
        late = F.coalesce(F.col("date_paid") > F.col("due_date"), F.lit(False))
        out.append(
            ledger.groupBy(F.trunc("order_date", "quarter").alias("quarter_start")).agg(
                F.count("*").alias("order_count"),
                F.sum("total_due").cast(WIDE_MONEY).alias("orders_value"),
                F.sum(F.when(F.col("term_days") == extended, F.col("total_due")).otherwise(zero)).cast(WIDE_MONEY).alias("extended_value"),
                F.count_if(late).alias("overdue_count"),
                F.sum(F.when(late, F.col("total_due")).otherwise(zero)).cast(WIDE_MONEY).alias("overdue_value"),
            ).select(F.lit(base).alias("base_days"), F.lit(extended).alias("extended_days"), "*")
        )
    return reduce(DataFrame.unionByName, out)


def payment_behaviour_by_quarter(ledger: DataFrame) -> DataFrame:
    """Per quarter and term: orders paid early, on the due date, late and not at all."""
    paid, due = F.col("date_paid"), F.col("due_date")
    return ledger.groupBy(F.trunc("order_date", "quarter").alias("quarter_start"), "term_days").agg(
        F.count_if(paid < due).alias("early"),
        F.count_if(paid == due).alias("on_time"),
        F.count_if(paid > due).alias("late"),
        F.count_if(paid.isNull()).alias("unpaid"),
    )


def overdue_by_customer_quarter(ledger: DataFrame) -> DataFrame:
    """Per customer and quarter with overdue payments: how many, total and longest delay."""
    late = ledger.where(F.col("date_paid") > F.col("due_date")).withColumn(
        "days", F.datediff("date_paid", "due_date")
    )
    return late.groupBy("customer_id", F.trunc("order_date", "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("overdue_orders"),
        F.sum("days").cast("long").alias("overdue_days_total"),
        F.max("days").alias("overdue_days_max"),
    )


# Customers ---------------------------------------------------------------


def order_receivable_index(ledger: DataFrame, begin, end) -> DataFrame:
    """Per order in range and due by its end: days paid early times the order's amount."""
    return due_in_range(ledger, begin, end).select("customer_id", "order_id", receivable_value().alias("receivable_index"))


def _index_measures(grouped_orders, keys: list[str]):
    return grouped_orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("total_due").alias("__value"),
        F.sum(receivable_value()).alias("__weighted"),
        F.count_if(F.col("date_paid").isNull()).alias("__unpaid"),
        F.count_if(F.col("date_paid") > F.col("due_date")).alias("__overdue"),
    )


def customer_summary(ledger: DataFrame, begin, end, corrected: bool = False) -> DataFrame:
    """Per customer: order value, order count and value-weighted days paid early.

    By default value and count are inflated as the established report defines them,
    by joining a customer's n orders to themselves: the value is n times the
    true sum and the count is n squared. The factor cancels in the index. With
    `corrected=True` they are the true sum and count. The n-squared rows are
    never formed: one aggregation yields n and the sum, and the inflation is
    arithmetic on them.
    """
    m = _index_measures(due_in_range(ledger, begin, end), ["customer_id"])
    n, value = F.col("__n"), F.col("__value")
    # Without any value there is no weighting, paid or not.
    no_value = F.raise_error(F.concat(F.lit("orders add up to zero for customer "), F.col("customer_id").cast("string"))).cast(MONEY)
    if corrected:
        orders_value, count = value, n
    else:
        orders_value, count = n.cast("decimal(20,0)") * value, n * n
    return m.select(
        "customer_id",
        orders_value.cast(WIDE_MONEY).alias("orders_value"),
        count.cast("long").alias("number_of_orders"),
        F.when(value == 0, no_value).otherwise(truncated_quotient(F.col("__weighted"), value)).alias("receivable_index"),
    )


def customer_product_quantities(ledger: DataFrame, lines: DataFrame, products: DataFrame, begin, end) -> DataFrame:
    """Units of each product per customer over orders in range and due by its end."""
    orders = due_in_range(ledger, begin, end).select("order_id", "customer_id")
    units = (
        lines.select("order_id", "product_id", "order_qty")
        .join(orders, "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.sum("order_qty").cast("long").alias("order_qty"))
    )
    names = products.select("product_id", F.col("name").alias("product_name"))
    return units.join(names, "product_id").select("customer_id", "product_id", "product_name", "order_qty")


def customer_statistics(
    ledger: DataFrame, lines: DataFrame, products: DataFrame, begin, end, corrected: bool = False
) -> DataFrame:
    """Each customer's summary row, then its units per product, in report order."""
    summary = customer_summary(ledger, begin, end, corrected)
    per_product = customer_product_quantities(ledger, lines, products, begin, end)
    rows = summary.unionByName(per_product, allowMissingColumns=True)
    return rows.select(
        "customer_id", "orders_value", "number_of_orders", "receivable_index", "product_id", "product_name", "order_qty"
    ).orderBy(
        F.col("customer_id").asc(), F.col("number_of_orders").desc_nulls_last(), F.col("order_qty").desc_nulls_last()
    )


def top_products_per_customer(
    ledger: DataFrame, lines: DataFrame, products: DataFrame, begin, end, top: int = 3
) -> DataFrame:
    """Each customer's `top` products by units, ties broken by the lower product id."""
    units = customer_product_quantities(ledger, lines, products, begin, end)
    rank = Window.partitionBy("customer_id").orderBy(F.col("order_qty").desc(), F.col("product_id").asc())
    ranked = units.withColumn("product_rank", F.row_number().over(rank)).where(F.col("product_rank") <= top)
    return ranked.select(
        "customer_id", F.col("product_rank").cast("int"), "product_id", "product_name", "order_qty"
    )


def customer_quarter_receivables(ledger: DataFrame) -> DataFrame:
    """Per customer and quarter: true order value and count, unpaid orders and the index."""
    m = _index_measures(
        ledger.withColumn("quarter_start", F.trunc("order_date", "quarter")), ["customer_id", "quarter_start"]
    )
    return m.select(
        "customer_id",
        "quarter_start",
        F.col("__n").alias("order_count"),
        F.col("__value").cast(WIDE_MONEY).alias("orders_value"),
        F.col("__unpaid").alias("unpaid_count"),
        truncated_quotient(F.col("__weighted"), F.col("__value")).alias("receivable_index"),
    )


def territory_receivables(ledger: DataFrame, territories: DataFrame, begin, end) -> DataFrame:
    """Per order territory (NULL is one group): value, overdue and unpaid orders, and the index."""
    m = _index_measures(due_in_range(ledger, begin, end), ["territory_id"])
    names = territories.select("territory_id", F.col("name").alias("territory_name"))
    return m.join(names, "territory_id", "left").select(
        "territory_id",
        "territory_name",
        F.col("__n").alias("order_count"),
        F.col("__value").cast(WIDE_MONEY).alias("orders_value"),
        F.col("__overdue").alias("overdue_count"),
        F.col("__unpaid").alias("unpaid_count"),
        truncated_quotient(F.col("__weighted"), F.col("__value")).alias("receivable_index"),
    )


def order_counts_by_customer(ledger: DataFrame, before) -> DataFrame:
    """Customers ranked by the number of orders placed strictly before a date."""
    counts = ledger.where(F.col("order_date") < lit_date(before)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count")
    )
    return counts.select("order_count", "customer_id").orderBy(F.col("order_count").desc())


# Products ----------------------------------------------------------------


def _lines_in_range(ledger: DataFrame, lines: DataFrame, begin, end) -> DataFrame:
    orders = ledger.where(in_range(begin, end)).select("order_id", "customer_id")
    return lines.join(orders, "order_id")


def product_totals(ledger: DataFrame, lines: DataFrame, begin, end) -> DataFrame:
    """Per product sold in range: lines, units and value (sum of non-null line totals)."""
    return _lines_in_range(ledger, lines, begin, end).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("order_qty").cast("long").alias("total_qty"),
        F.sum("line_total").cast(MONEY).alias("total_value"),
    )


def product_averages(ledger: DataFrame, lines: DataFrame, products: DataFrame, begin, end) -> DataFrame:
    """Per product sold in range: units per line (integer) and value per line (4 places)."""
    totals = product_totals(ledger, lines, begin, end)
    names = products.select("product_id", F.col("name").alias("product_name"))
    return totals.join(names, "product_id").select(
        "product_id",
        "product_name",
        F.expr("total_qty div line_count").cast("long").alias("avg_qty"),
        truncated_quotient(F.col("total_value"), F.col("line_count")).alias("avg_value"),
    )


def product_customer_quantities(ledger: DataFrame, lines: DataFrame, begin, end) -> DataFrame:
    """Per product and buying customer: units and lines over orders in range."""
    return _lines_in_range(ledger, lines, begin, end).groupBy("product_id", "customer_id").agg(
        F.sum("order_qty").cast("long").alias("order_qty"), F.count(F.lit(1)).alias("line_count")
    )


def product_statistics(ledger: DataFrame, lines: DataFrame, products: DataFrame, begin, end) -> DataFrame:
    """Each product's averages row, then each buying customer's units and lines, in report order."""
    summary = product_averages(ledger, lines, products, begin, end)
    per_customer = product_customer_quantities(ledger, lines, begin, end)
    rows = summary.unionByName(per_customer, allowMissingColumns=True)
    return rows.select(
        "product_id", "product_name", "avg_qty", "avg_value", "customer_id", "order_qty", "line_count"
    ).orderBy(
        F.col("product_id").asc(),
        F.col("product_name").desc_nulls_last(),
        F.col("order_qty").desc_nulls_last(),
        F.col("customer_id").asc(),
    )
