"""Loading raw feeds into the typed ledger.

Each keyed feed is reduced to its current versions; a current row is valid
when its required columns are present, its names and codes fit their declared
lengths, its quantity fits a 16-bit integer and its parent keys exist among
valid rows (customer to territory, header to customer, line to header and to
product). Invalid rows are quarantined with every rule they break; the paid
date of each valid order comes from its latest receipt.

Parent checks are equi-joins on the parent key. A hot parent (one customer
ordering a third of all orders, one product on a tenth of all lines) makes one
join key large on the child side only; adaptive execution splits such a
partition and replicates the single parent row, and the join is a broadcast
whenever the parent side is measured small.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termledger.operators.payments import paid_dates
from termledger.operators.versions import current_versions
from termledger.schema import CODE_MAX, LEDGER_ORDER, NAME_MAX, QTY_MAX, QTY_MIN
from termledger.functions.calendar import distinct_holidays
from termledger.sources.feeds import Feeds


# Column rules per feed: (column, rule, limit). not_null marks a NULL,
# too_long a string over `limit` characters (counted untrimmed, in Unicode
# characters) and out_of_range a quantity outside the 16-bit range.
COLUMN_RULES: dict[str, list[tuple[str, str, int | None]]] = {
    "territories": [
        ("name", "not_null", None),
        ("name", "too_long", NAME_MAX),
        ("country_region_code", "not_null", None),
        ("country_region_code", "too_long", CODE_MAX),
    ],
    "customer_accounts": [],
    "product_catalog": [("name", "not_null", None), ("name", "too_long", NAME_MAX)],
    "order_headers": [("customer_id", "not_null", None), ("total_due", "not_null", None), ("order_date", "not_null", None)],
    "order_lines": [
        ("order_id", "not_null", None),
        ("product_id", "not_null", None),
        ("order_qty", "not_null", None),
        ("order_qty", "out_of_range", None),
    ],
}


def rule_violated(column: str, rule: str, limit: int | None) -> Column:
    """True where the row breaks the rule; never NULL."""
    c = F.col(column)
    if rule == "not_null":
        broken = c.isNull()
    elif rule == "too_long":
        broken = F.char_length(c) > limit
    elif rule == "out_of_range":
        broken = ~c.between(QTY_MIN, QTY_MAX)
    else:
        raise ValueError(f"unknown rule {rule}")
    return F.coalesce(broken, F.lit(False))


KEYS = {
    "territories": "territory_id",
    "customer_accounts": "customer_id",
    "product_catalog": "product_id",
    "order_headers": "order_id",
    "order_lines": "detail_id",
}

# Foreign keys: (child feed, column, parent feed, parent key).
FOREIGN_KEYS = [
    ("customer_accounts", "territory_id", "territories", "territory_id"),
    ("order_headers", "customer_id", "customer_accounts", "customer_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "product_catalog", "product_id"),
]


def rule_flags(df: DataFrame, table: str) -> DataFrame:
    """Add `__broken`: an array of (column_name, rule) structs for each column rule broken."""
    rules = COLUMN_RULES[table]
    if not rules:
        return df.withColumn("__broken", F.array().cast("array<struct<column_name:string,rule:string>>"))
    hits = [
        F.when(rule_violated(col, rule, limit), F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
        for col, rule, limit in rules
    ]
    return df.withColumn("__broken", F.filter(F.array(*hits), lambda x: x.isNotNull()))


def with_parent_check(child: DataFrame, column: str, parent_keys: DataFrame, parent_key: str) -> DataFrame:
    """Append ("column", "orphan") to `__broken` when a non-null `column` has no parent.

    `parent_keys` holds distinct parent keys in column `parent_key`; its other
    columns are added to the child's rows.
    """
    marker = f"__has_{column}"
    others = [c for c in parent_keys.columns if c != parent_key]
    keys = parent_keys.select(F.col(parent_key).alias(column), F.lit(True).alias(marker), *others)
    joined = child.join(keys, column, "left")
    orphan = F.col(column).isNotNull() & F.col(marker).isNull()
    hit = F.struct(F.lit(column).alias("column_name"), F.lit("orphan").alias("rule"))
    return joined.withColumn(
        "__broken", F.when(orphan, F.concat(F.col("__broken"), F.array(hit))).otherwise(F.col("__broken"))
    ).drop(marker)


def quarantine_entries(df: DataFrame, table: str, broken: str = "__broken") -> DataFrame:
    """One row for each rule that a row of `df` breaks: table_name, row_key, rule, column_name."""
    return df.select(
        F.lit(table).alias("table_name"), F.col(KEYS[table]).cast("long").alias("row_key"), F.explode(broken).alias("b")
    ).select("table_name", "row_key", F.col("b.rule").alias("rule"), F.col("b.column_name").alias("column_name"))


def _split(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Valid rows (helper columns dropped) and their quarantine entries."""
    return df.where(F.size("__broken") == 0).drop("__broken"), quarantine_entries(df, table)


def ledger_orders_from_headers(headers: DataFrame, paid: DataFrame | None) -> DataFrame:
    """Typed ledger rows for valid current headers, with paid dates joined in if given."""
    return typed_orders(headers.withColumn("date_paid", F.lit(None)) if paid is None else headers.join(paid, "order_id", "left"))


def typed_orders(headers: DataFrame) -> DataFrame:
    """Ledger rows, without terms, for valid current headers that have their `date_paid`."""
    out = headers.withColumns({"order_date": F.to_date("order_date"), "term_days": F.lit(None), "due_date": F.lit(None)})
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_ORDER.fields])


def valid_headers(current_headers: DataFrame, valid_customer_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current header versions into valid rows and quarantine entries."""
    flagged = with_parent_check(
        rule_flags(current_headers, "order_headers"), "customer_id", valid_customer_ids, "customer_id"
    )
    return _split(flagged, "order_headers")


def valid_dimensions(territories: DataFrame, customer_accounts: DataFrame):
    """Valid territories and customers, and their quarantine entries."""
    terr, terr_bad = _split(rule_flags(territories, "territories"), "territories")
    cust, cust_bad = _split(
        with_parent_check(
            rule_flags(customer_accounts, "customer_accounts"), "territory_id", terr.select("territory_id"),
            "territory_id",
        ),
        "customer_accounts",
    )
    return terr, terr_bad, cust, cust_bad


def _flagged_lines(order_lines: DataFrame, orders: DataFrame, product_ids: DataFrame) -> DataFrame:
    flagged = rule_flags(current_versions(order_lines, "detail_id"), "order_lines")
    flagged = with_parent_check(flagged, "order_id", orders, "order_id")
    return with_parent_check(flagged, "product_id", product_ids, "product_id")


def _typed_lines(lines: DataFrame, *others) -> DataFrame:
    # A quantity outside the 16-bit range is a broken rule, and null here.
    quantity = F.col("order_qty").try_cast("short").alias("order_qty")
    return lines.select("detail_id", "order_id", "product_id", quantity, "unit_price", "line_total", *others)


def load_lines(order_lines: DataFrame, order_ids: DataFrame, product_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid current lines in the ledger's line schema, and their quarantine entries.

    `order_ids` and `product_ids` are the keys of valid orders and products.
    """
    lines, bad = _split(_flagged_lines(order_lines, order_ids, product_ids), "order_lines")
    return _typed_lines(lines), bad


def checked_lines(order_lines: DataFrame, orders: DataFrame, product_ids: DataFrame) -> DataFrame:
    """All current lines with `broken`, the rules they break, and their order's quarter.

    `orders` holds order_id and order_quarter of valid orders. A line that
    breaks a rule has no quarter, whatever its order.
    """
    flagged = _flagged_lines(order_lines, orders, product_ids)
    quarter = F.when(F.size("__broken") == 0, F.col("order_quarter")).alias("order_quarter")
    return _typed_lines(flagged, F.col("__broken").alias("broken"), quarter)


class Ledger:
    """The typed ledger tables of some feeds, and the rows rejected on the way; see the module docstring for the rules.

    Each table is planned when it is first asked for, so a job that reads orders
    alone plans no lines. Without payments the receipts are not read and every
    paid date is null.
    """

    def __init__(self, feeds: Feeds, with_payments: bool = True):
        self.feeds = feeds
        self.with_payments = with_payments

    @cached_property
    def _dimensions(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        return valid_dimensions(self.feeds.territories, self.feeds.customer_accounts)

    @cached_property
    def _products(self) -> tuple[DataFrame, DataFrame]:
        return _split(rule_flags(self.feeds.product_catalog, "product_catalog"), "product_catalog")

    @cached_property
    def _current_headers(self) -> DataFrame:
        # No ledger table has the quoted due date. As the last column it never decides which version is current.
        return current_versions(self.feeds.order_headers.drop("quoted_due_date"), "order_id")

    @cached_property
    def _headers(self) -> tuple[DataFrame, DataFrame]:
        return valid_headers(self._current_headers, self.customers.select("customer_id"))

    @cached_property
    def _lines(self) -> tuple[DataFrame, DataFrame]:
        return load_lines(self.feeds.order_lines, self._headers[0].select("order_id"), self.products.select("product_id"))

    @property
    def territories(self) -> DataFrame:
        return self._dimensions[0]

    @property
    def customers(self) -> DataFrame:
        return self._dimensions[2]

    @property
    def products(self) -> DataFrame:
        return self._products[0]

    @cached_property
    def orders(self) -> DataFrame:
        if not self.with_payments:
            return ledger_orders_from_headers(self._headers[0], None)
        # Picking versions leaves headers and receipts partitioned by order, so they are joined before the
        # customers are checked; joined after that, all orders would be shuffled by order a second time.
        paid = self._current_headers.join(paid_dates(self.feeds.payment_receipts), "order_id", "left")
        return typed_orders(valid_headers(paid, self.customers.select("customer_id"))[0])

    @property
    def lines(self) -> DataFrame:
        return self._lines[0]

    @cached_property
    def holidays(self) -> DataFrame:
        return distinct_holidays(self.feeds.holiday_calendar)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Every rejected row with each rule it breaks."""
        return self.quarantine_without_lines.unionByName(self._lines[1])

    @cached_property
    def quarantine_without_lines(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [self._dimensions[1], self._dimensions[3], self._products[1], self._headers[1]])


def load_ledger(feeds: Feeds, with_payments: bool = True) -> Ledger:
    """The typed ledger tables of raw feeds."""
    return Ledger(feeds, with_payments)
