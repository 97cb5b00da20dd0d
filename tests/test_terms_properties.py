import datetime as dt
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings, strategies as st

from sequential_model import backfill as model_backfill, refresh_quarter as model_refresh
from termledger.operators import terms
from termledger.schema import LEDGER_HOLIDAY, LEDGER_ORDER

D = dt.date
HOLIDAYS = {D(2021, 1, 1), D(2021, 4, 5), D(2021, 5, 3), D(2021, 5, 4), D(2021, 12, 24), D(2021, 12, 25),
            D(2022, 1, 6), D(2022, 6, 30), D(2022, 7, 1), D(2022, 9, 30), D(2023, 3, 31)}


def random_orders(seed: int, customers: int = 300):
    rng = random.Random(seed)
    rows = []
    oid = 0
    start = D(2021, 1, 1)
    for c in range(1, customers + 1):
        habit = rng.choice([-12, -5, 0, 3, 10, 25])
        for _ in range(rng.randint(0, 14)):
            oid += 1
            day = start + dt.timedelta(days=rng.randint(0, 820))
            if rng.random() < 0.1:
                # Orders near a quarter's end, where the long term pushes the due date out.
                q_end = D(day.year, ((day.month - 1) // 3) * 3 + 1, 1) + dt.timedelta(days=92)
                day = q_end.replace(day=1) - dt.timedelta(days=rng.randint(1, 25))
            paid = None if rng.random() < 0.08 else day + dt.timedelta(days=max(0, 14 + habit + rng.randint(-8, 8)))
            rows.append((oid, c, day, paid))
    return rows


def to_df(spark, rows, partitions=None):
    data = [(o, c, None, Decimal(100), d, None, None, p) for o, c, d, p in rows]
    df = spark.createDataFrame(data, LEDGER_ORDER)
    return df.repartition(partitions) if partitions else df


def hol_df(spark):
    return spark.createDataFrame([(i, d) for i, d in enumerate(sorted(HOLIDAYS))], LEDGER_HOLIDAY)


def as_map(df):
    return {r.order_id: (r.term_days, r.due_date) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_backfill_matches_sequential_model(spark, seed):
    rows = random_orders(seed)
    got = as_map(terms.backfill_terms(to_df(spark, rows), hol_df(spark)))
    assert got == model_backfill(rows, HOLIDAYS)


def test_backfill_does_not_depend_on_partitioning(spark):
    rows = random_orders(7)
    a = as_map(terms.backfill_terms(to_df(spark, rows, 1), hol_df(spark)))
    b = as_map(terms.backfill_terms(to_df(spark, rows, 13), hol_df(spark)))
    assert a == b


def test_backfill_is_idempotent(spark):
    rows = random_orders(4, customers=120)
    once = terms.backfill_terms(to_df(spark, rows), hol_df(spark))
    twice = terms.backfill_terms(once, hol_df(spark))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_backfill_equals_repeated_quarter_refresh(spark):
    rows = random_orders(5, customers=80)
    hol = hol_df(spark)
    seeded = terms.seed_terms(to_df(spark, rows), hol, "2021-01-01")
    ledger = seeded
    for q in ["2021-04-01", "2021-07-01", "2021-10-01", "2022-01-01", "2022-04-01", "2022-07-01",
              "2022-10-01", "2023-01-01", "2023-04-01"]:
        ledger = terms.refresh_quarter(ledger, hol, q)
        ledger = spark.createDataFrame(ledger.collect(), LEDGER_ORDER)
    full = as_map(terms.backfill_terms(to_df(spark, rows), hol))
    assert as_map(ledger) == full


def test_range_backfill_split_in_two_changes_nothing(spark):
    rows = random_orders(6, customers=150)
    hol = hol_df(spark)
    seeded = terms.seed_terms(to_df(spark, rows), hol, "2021-01-01")
    whole = terms.backfill_range(seeded, hol, "2021-04-01", "2023-06-30", "2024-01-01")
    first = terms.backfill_range(seeded, hol, "2021-04-01", "2022-03-15", "2024-01-01")
    first = spark.createDataFrame(first.collect(), LEDGER_ORDER)
    second = terms.backfill_range(first, hol, "2022-04-01", "2023-06-30", "2024-01-01")
    assert as_map(whole) == as_map(second) == as_map(terms.backfill_terms(to_df(spark, rows), hol))


def test_range_backfill_leaves_other_rows_alone(spark):
    rows = random_orders(8, customers=100)
    hol = hol_df(spark)
    seeded = terms.seed_terms(to_df(spark, rows), hol, "2021-01-01")
    before = as_map(seeded)
    out = as_map(terms.backfill_range(seeded, hol, "2021-07-01", "2022-01-01", "2024-01-01"))
    for o, c, d, p in rows:
        if not (D(2021, 7, 1) <= d <= D(2021, 12, 31)):
            assert out[o] == before[o]


def test_range_backfill_does_nothing_when_end_is_in_the_future(spark):
    rows = random_orders(9, customers=40)
    hol = hol_df(spark)
    seeded = terms.seed_terms(to_df(spark, rows), hol, "2021-01-01")
    out = terms.backfill_range(seeded, hol, "2021-04-01", "2025-01-01", as_of="2024-09-30")
    assert as_map(out) == as_map(seeded)


def test_range_backfill_rejects_begin_inside_a_quarter(spark):
    with pytest.raises(ValueError):
        terms.backfill_range(to_df(spark, random_orders(1, 5)), hol_df(spark), "2021-04-02", "2022-01-01")


def test_quarter_refresh_matches_model(spark):
    rows = random_orders(10, customers=100)
    hol = hol_df(spark)
    full = model_backfill(rows, HOLIDAYS)
    # Perturb paid dates of one quarter, then refresh the next one only.
    changed = [(o, c, d, (p + dt.timedelta(days=9)) if p and d.month in (4, 5, 6) and d.year == 2022 else p)
               for o, c, d, p in rows]
    stored = spark.createDataFrame(
        [(o, c, None, Decimal(100), d, full[o][0], full[o][1], p) for o, c, d, p in changed], LEDGER_ORDER
    )
    got = as_map(terms.refresh_quarter(stored, hol, "2022-07-01"))
    state = {o: list(full[o]) for o in full}
    model_refresh(state, changed, HOLIDAYS, 2022 * 4 + 2)
    assert got == {o: tuple(v) for o, v in state.items()}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 400), st.one_of(st.none(), st.integers(0, 40))),
                min_size=1, max_size=40))
def test_backfill_on_generated_histories(spark, spec):
    rows = [(i + 1, c, D(2021, 1, 1) + dt.timedelta(days=d), None if p is None else D(2021, 1, 1) + dt.timedelta(days=d + p))
            for i, (c, d, p) in enumerate(spec)]
    got = as_map(terms.backfill_terms(to_df(spark, rows), hol_df(spark)))
    assert got == model_backfill(rows, HOLIDAYS)
