"""Payment terms and due dates.

An order's term is 21 days when its customer has, in the previous calendar
quarter, at least one order that fell due by that quarter's last day and was
paid strictly before its due date or not at all; otherwise 14. Its due date is
the first working day on or after order date plus term. So each quarter's
terms depend on the previous quarter's due dates, which depend on that
quarter's own terms: a recurrence across quarters.

All orders of a customer in one quarter share one term, and the term has two
values. For each (customer, quarter) we compute whether some order would
qualify under 14 days (`a`) and under 21 days (`b`). The quarter's state
("extended", term 21) maps to the next quarter's state through one of four
functions: a == b resets it to a, (false, true) carries it, (true, false)
flips it. A quarter without orders resets to false. Composing these along a
customer's quarters is a running count of flips since the last reset, which
windows over the (customer, quarter) aggregate compute without a loop: a
customer has one row per quarter, so no window partition grows with the
number of orders, and the per-order work is two broadcast calendar lookups, a
partial aggregation and an equi-join back on (customer, quarter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termledger.functions.calendar import with_next_working_day, working_day_table
from termledger.functions.dates import (
    as_date,
    is_quarter_start,
    quarter_end,
    quarter_index,
    quarter_index_of,
    require_quarter_start,
)
from termledger.operators.maintenance import update_where
from termledger.schema import LEDGER_ORDER, LONG_TERM, SHORT_TERM


def _ledger_select(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_ORDER.fields])


def qualifies(due: Column, paid: Column, period_end: Column) -> Column:
    """Due by the end of its quarter and paid strictly before the due date, or unpaid."""
    return F.coalesce(due <= period_end, F.lit(False)) & (paid.isNull() | F.coalesce(paid < due, F.lit(False)))


def assign_due_dates(orders: DataFrame, holidays: DataFrame, term: Column | None = None, out: str = "due_date") -> DataFrame:
    """Set `out` to the first working day on or after order_date + term (NULL term gives NULL)."""
    term = F.col("term_days") if term is None else term
    table = working_day_table(holidays)
    raw = F.date_add(F.col("order_date"), term.cast("int"))
    return with_next_working_day(orders, raw, table, out)


def due_date_assignment(orders: DataFrame, holidays: DataFrame, term: int | None = SHORT_TERM) -> DataFrame:
    """order_id, order_date, term_days, raw_due_date, due_date under one fixed term."""
    term_col = F.lit(term).cast("int")
    base = orders.select("order_id", "order_date", term_col.alias("term_days")).withColumn(
        "raw_due_date", F.date_add(F.col("order_date"), F.col("term_days"))
    )
    table = working_day_table(holidays)
    return with_next_working_day(base, F.col("raw_due_date"), table, "due_date").select(
        "order_id", "order_date", "term_days", "raw_due_date", "due_date"
    )


def with_candidate_dues(orders: DataFrame, holidays: DataFrame, short: int = SHORT_TERM, long: int = LONG_TERM) -> DataFrame:
    """Add quarter index `qi`, quarter end `qend` and the due dates under both terms, `due14` and `due21`.

    The columns are named for the usual terms; `short` and `long` may be others.
    """
    table = working_day_table(holidays)
    out = orders.withColumns({"qi": quarter_index(F.col("order_date")), "qend": quarter_end(F.col("order_date"))})
    out = with_next_working_day(out, F.date_add(F.col("order_date"), short), table, "due14")
    return with_next_working_day(out, F.date_add(F.col("order_date"), long), table, "due21")


def qualifying_order_counts(ledger: DataFrame) -> DataFrame:
    """Per customer and quarter: orders placed, and orders that qualify for the long term."""
    q = qualifies(F.col("due_date"), F.col("date_paid"), quarter_end(F.col("order_date")))
    return (
        ledger.where(F.col("order_date").isNotNull())
        .groupBy("customer_id", F.trunc("order_date", "quarter").alias("quarter_start"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.count_if(q).alias("qualifying_count"))
    )


def _stored_state(ledger: DataFrame) -> DataFrame:
    """customer_id, qi, a, b with a = b = some order qualifies under its stored due date."""
    q = qualifies(F.col("due_date"), F.col("date_paid"), quarter_end(F.col("order_date")))
    return (
        ledger.groupBy("customer_id", quarter_index(F.col("order_date")).alias("qi"))
        .agg(F.bool_or(q).alias("a"))
        .withColumn("b", F.col("a"))
    )


def extended_quarters(candidates: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Solve the recurrence: customer_id, qi, extended for each candidate (customer, quarter).

    `candidates` holds orders with `qi`, `qend`, `due14`, `due21` and `date_paid`.
    `seed`, when given, holds (customer_id, qi, a, b) rows for quarters before
    the candidates whose state is already known; they enter the recurrence as
    resets and are not returned.
    """
    steps = candidates.groupBy("customer_id", "qi").agg(
        F.bool_or(qualifies(F.col("due14"), F.col("date_paid"), F.col("qend"))).alias("a"),
        F.bool_or(qualifies(F.col("due21"), F.col("date_paid"), F.col("qend"))).alias("b"),
    ).withColumn("is_seed", F.lit(False))
    if seed is not None:
        steps = steps.unionByName(seed.select("customer_id", "qi", "a", "b").withColumn("is_seed", F.lit(True)))
    by_customer = Window.partitionBy("customer_id").orderBy("qi")
    running = by_customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    adjacent = F.coalesce(F.lag("qi").over(by_customer) == F.col("qi") - 1, F.lit(False))
    incoming = steps.withColumns(
        {
            "in_a": adjacent & F.coalesce(F.lag("a").over(by_customer), F.lit(False)),
            "in_b": adjacent & F.coalesce(F.lag("b").over(by_customer), F.lit(False)),
        }
    )
    flips = incoming.withColumn(
        "parity",
        (F.sum((F.col("in_a") & ~F.col("in_b")).cast("int")).over(running) % 2) == 1,
    )
    solved = flips.withColumn(
        "extended",
        F.last(F.when(F.col("in_a") == F.col("in_b"), F.col("in_a") != F.col("parity")), ignorenulls=True).over(running)
        != F.col("parity"),
    )
    return solved.where(~F.col("is_seed")).select("customer_id", "qi", "extended")


def backfill_terms(orders: DataFrame, holidays: DataFrame, short: int = SHORT_TERM, long: int = LONG_TERM) -> DataFrame:
    """Give every ledger order its term and due date from the full quarter history."""
    candidates = with_candidate_dues(orders, holidays, short, long)
    return _apply_states(candidates, extended_quarters(candidates), short, long)


def _apply_states(candidates: DataFrame, states: DataFrame, short: int = SHORT_TERM, long: int = LONG_TERM) -> DataFrame:
    joined = candidates.join(states, ["customer_id", "qi"], "left")
    ext = F.col("extended")
    out = joined.withColumns(
        {
            "term_days": F.when(ext, F.lit(long)).when(~ext, F.lit(short)),
            "due_date": F.when(ext, F.col("due21")).when(~ext, F.col("due14")),
        }
    )
    return _ledger_select(out)


def seed_terms(orders: DataFrame, holidays: DataFrame, quarter_start) -> DataFrame:
    """Term 14 on every order up to the quarter's end; due dates only inside the quarter."""
    start = require_quarter_start(quarter_start)
    qi = quarter_index_of(start)
    in_or_before = quarter_index(F.col("order_date")) <= qi
    inside = quarter_index(F.col("order_date")) == qi
    termed = update_where(orders, in_or_before, {"term_days": SHORT_TERM})
    with_due = assign_due_dates(termed, holidays, F.lit(SHORT_TERM), out="__due")
    return _ledger_select(update_where(with_due, inside, {"due_date": F.col("__due")}))


def backfill_range(
    ledger: DataFrame,
    holidays: DataFrame,
    begin,
    end,
    as_of=None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Recompute quarters whose first day q has begin <= q < end, in order, from stored state.

    The quarter before `begin` is read as stored; each processed quarter reads
    the one before it as just processed. Rows of other quarters keep their
    values. `end` bounds quarter starts, not rows, and nothing happens when
    `end` is after `as_of`. With `customers` (a frame of customer_id), only
    those customers' rows are recomputed.
    """
    first = require_quarter_start(begin, "begin")
    end_day = as_date(end)
    if as_of is not None and end_day > as_date(as_of):
        return _ledger_select(ledger)
    lo = quarter_index_of(first)
    # Last quarter whose first day lies strictly before `end`.
    hi = quarter_index_of(end_day) - (1 if is_quarter_start(end_day) else 0)
    if hi < lo:
        return _ledger_select(ledger)
    return _refresh(ledger, holidays, F.lit(lo), F.lit(hi), customers)


def refresh_from(ledger: DataFrame, holidays: DataFrame, starts: DataFrame) -> DataFrame:
    """Recompute each listed customer's quarters from its own first quarter onwards.

    `starts` holds customer_id and `from_qi`, the first quarter index to
    recompute; earlier quarters, and other customers, keep their stored rows.
    """
    return _refresh(ledger, holidays, None, None, starts)


def _refresh(ledger: DataFrame, holidays: DataFrame, lo: Column | None, hi: Column | None, scope: DataFrame | None) -> DataFrame:
    base = ledger.withColumn("qi", quarter_index(F.col("order_date")))
    if scope is not None:
        scope_cols = ["customer_id"] + (["from_qi"] if "from_qi" in scope.columns else [])
        base = base.join(scope.select(*scope_cols).withColumn("__in_scope", F.lit(True)), "customer_id", "left")
        in_scope = F.coalesce(F.col("__in_scope"), F.lit(False))
    else:
        in_scope = F.lit(True)
    low = F.col("from_qi") if lo is None else lo
    inside = in_scope & (F.col("qi") >= low) & (F.col("qi") <= hi if hi is not None else F.lit(True))
    base = base.withColumn("__inside", F.coalesce(inside, F.lit(False)))

    todo = base.where("__inside")
    seed_rows = base.where(in_scope & (F.col("qi") == low - 1))
    seed = _stored_state(seed_rows)
    candidates = with_candidate_dues(todo.drop("qi"), holidays)
    states = extended_quarters(candidates, seed)
    recomputed = _apply_states(candidates, states)
    kept = _ledger_select(base.where(~F.col("__inside")))
    return kept.unionByName(recomputed)


def assign_terms(ledger: DataFrame) -> DataFrame:
    """Each order's term recomputed from the stored due and paid dates of its previous quarter."""
    prev = qualifying_order_counts(ledger).select(
        "customer_id",
        F.add_months(F.col("quarter_start"), 3).alias("__next_quarter"),
        (F.col("qualifying_count") > 0).alias("__qualified"),
    )
    keyed = ledger.withColumn("__next_quarter", F.trunc("order_date", "quarter"))
    joined = keyed.join(prev, ["customer_id", "__next_quarter"], "left")
    return joined.withColumn(
        "computed_term",
        F.when(F.coalesce(F.col("__qualified"), F.lit(False)), F.lit(LONG_TERM)).otherwise(F.lit(SHORT_TERM)),
    ).drop("__next_quarter", "__qualified")


def refresh_quarter(ledger: DataFrame, holidays: DataFrame, quarter_start) -> DataFrame:
    """Recompute one quarter's terms, then its due dates, from the stored previous quarter."""
    start = require_quarter_start(quarter_start)
    qi = quarter_index_of(start)
    return _refresh(ledger, holidays, F.lit(qi), F.lit(qi), None)
