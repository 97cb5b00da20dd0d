"""A plain quarter-by-quarter model of terms and due dates, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt


def next_working_day(day: dt.date, holidays: set) -> dt.date:
    while day.weekday() >= 5 or day in holidays:
        day += dt.timedelta(days=1)
    return day


def quarter_index(day: dt.date) -> int:
    return day.year * 4 + (day.month - 1) // 3


def quarter_end(day: dt.date) -> dt.date:
    q = quarter_index(day) + 1
    return dt.date(q // 4, (q % 4) * 3 + 1, 1) - dt.timedelta(days=1)


def qualifies(due, paid, day) -> bool:
    return due is not None and due <= quarter_end(day) and (paid is None or paid < due)


def refresh_quarter(state: dict, orders: list, holidays: set, qi: int) -> None:
    """Recompute quarter `qi` in place: terms from the stored previous quarter, then due dates.

    `orders` rows are (order_id, customer_id, order_date, date_paid); `state`
    maps order_id to [term, due].
    """
    extended = {
        c
        for o, c, d, p in orders
        if quarter_index(d) == qi - 1 and qualifies(state[o][1], p, d)
    }
    for o, c, d, p in orders:
        if quarter_index(d) == qi:
            term = 21 if c in extended else 14
            state[o] = [term, next_working_day(d + dt.timedelta(days=term), holidays)]


def backfill(orders: list, holidays: set) -> dict:
    """order_id -> (term, due) over the full history, one quarter after another."""
    state = {o: [None, None] for o, _, _, _ in orders}
    quarters = sorted({quarter_index(d) for _, _, d, _ in orders})
    for qi in range(quarters[0], quarters[-1] + 1):
        refresh_quarter(state, orders, holidays, qi)
    return {o: tuple(v) for o, v in state.items()}
