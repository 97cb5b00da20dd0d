"""Key and column checks that return the violating rows.

Parquet tables do not enforce keys, so each declared constraint is a Spark
job: a primary key is a grouped count, a foreign key an anti-join, a column
rule a filter over one scan. An empty result means the rule holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termledger.operators.load import COLUMN_RULES, FOREIGN_KEYS, KEYS, rule_flags
from termledger.operators.versions import current_versions
from termledger.sources.feeds import Feeds

PRIMARY_KEYS = {
    "territories": "territory_id",
    "customer_accounts": "customer_id",
    "product_catalog": "product_id",
    "order_headers": "order_id",
    "order_lines": "detail_id",
    "payment_receipts": "receipt_id",
}


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """table_name, key_value, row_count for keys that are NULL or held by two or more rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
    return bad.select(F.lit(table_name).alias("table_name"), F.col(key).cast("long").alias("key_value"), "row_count")


def primary_key_violations(feeds: Feeds) -> DataFrame:
    """Primary-key violations of every keyed feed as delivered, before any versioning."""
    parts = [check_primary_key(getattr(feeds, t), k, t) for t, k in PRIMARY_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null `column` matches no `parent_key` of `parent`."""
    keys = parent.select(F.col(parent_key).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Values of `column` held by two or more rows; NULL is one value, allowed once."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > 1)


def _checked_tables(feeds: Feeds) -> dict[str, DataFrame]:
    """All rows of the dimension feeds, current versions of headers and lines."""
    return {
        "territories": feeds.territories,
        "customer_accounts": feeds.customer_accounts,
        "product_catalog": feeds.product_catalog,
        "order_headers": current_versions(feeds.order_headers, "order_id"),
        "order_lines": current_versions(feeds.order_lines, "detail_id"),
    }


def foreign_key_orphans(feeds: Feeds) -> DataFrame:
    """table_name, row_key, column_name, missing_value for every orphaned foreign key."""
    tables = _checked_tables(feeds)
    parts = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        orphans = check_foreign_key(tables[child], column, tables[parent], parent_key)
        parts.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.col(KEYS[child]).cast("long").alias("row_key"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("long").alias("missing_value"),
            )
        )
    return reduce(DataFrame.unionByName, parts).distinct()


def holiday_date_duplicates(holiday_calendar: DataFrame) -> DataFrame:
    """holiday_date, row_count for dates entered more than once (two NULLs included)."""
    return check_unique(holiday_calendar, "holiday_date").select("holiday_date", "row_count")


def check_columns(df: DataFrame, table_name: str) -> DataFrame:
    """table_name, row_key, column_name, rule for each column rule a row breaks."""
    flagged = rule_flags(df, table_name)
    return flagged.select(
        F.lit(table_name).alias("table_name"),
        F.col(KEYS[table_name]).cast("long").alias("row_key"),
        F.explode("__broken").alias("b"),
    ).select("table_name", "row_key", F.col("b.column_name").alias("column_name"), F.col("b.rule").alias("rule"))


def column_violations(feeds: Feeds) -> DataFrame:
    """Column-rule violations over all dimension rows and current header and line versions."""
    tables = _checked_tables(feeds)
    parts = [check_columns(tables[t], t) for t in COLUMN_RULES if COLUMN_RULES[t]]
    return reduce(DataFrame.unionByName, parts).distinct()


def ledger_integrity_report(feeds: Feeds) -> DataFrame:
    """Every key and column violation: table_name, row_key, rule, column_name."""
    cols = column_violations(feeds).select("table_name", "row_key", "rule", "column_name")
    orphans = foreign_key_orphans(feeds).select(
        "table_name", "row_key", F.lit("orphan").alias("rule"), "column_name"
    )
    dup_dates = check_unique(feeds.holiday_calendar, "holiday_date").select("holiday_date")
    cal = feeds.holiday_calendar
    dup_rows = cal.join(dup_dates, cal["holiday_date"].eqNullSafe(dup_dates["holiday_date"]), "left_semi")
    dups = dup_rows.select(
        F.lit("holiday_calendar").alias("table_name"),
        F.col("holiday_id").cast("long").alias("row_key"),
        F.lit("duplicate").alias("rule"),
        F.lit("holiday_date").alias("column_name"),
    )
    return reduce(DataFrame.unionByName, [cols, orphans, dups]).distinct()


def assert_clean(report: DataFrame) -> None:
    """Raise when a violation report has any row."""
    first = report.limit(1).collect()
    if first:
        raise ValueError(f"integrity violations found, for example {first[0].asDict()}")
