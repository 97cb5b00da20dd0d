"""URL filters whose lists change over time.

A filter list is a history: on one day a domain is added to a category, on a
later day it is removed. Each addition and the removal after it make an interval
in which the entry is active. A capture is judged by the entries that were
active when it was fetched, not by the list of today.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

FOREVER = "9999-12-31"


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user, port or final dot; null where there is none. IPv6 addresses keep their brackets."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:@\[]+)", 1))
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def active_intervals(changes: DataFrame) -> DataFrame:
    """`domain`, `category`, `valid_from`, `valid_to` (exclusive) from dated list changes.

    `changes`: `domain`, `category`, `changed_on` (date), `action` (`add` or
    `remove`). An entry is active from an addition until the next removal.
    Repeated additions or removals change nothing; of an addition and a removal
    on one day, the removal counts. Changes with a null domain or date are ignored.
    """
    per_day = changes.where("domain IS NOT NULL AND changed_on IS NOT NULL").groupBy(
        F.lower("domain").alias("domain"), "category", "changed_on"
    ).agg(F.min(F.col("action") == "add").alias("active"))
    history = W.partitionBy("domain", "category").orderBy("changed_on")
    turns = per_day.withColumn("before", F.lag("active", 1, False).over(history)).where("active <> before")
    return turns.withColumn("valid_to", F.coalesce(F.lead("changed_on").over(history), F.to_date(F.lit(FOREVER)))).where("active").select(
        "domain", "category", F.col("changed_on").alias("valid_from"), "valid_to"
    )


def filter_captures(captures: DataFrame, changes: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Every capture with the list entries active when it was fetched.

    `captures`: an id, `url` and `fetched_at`. Columns: the id, `host`,
    `blocked`, `categories` (sorted, empty if none) and `listed_since`, the
    oldest active entry's first day. An entry for a domain covers its
    subdomains. Captures without a host or a fetch time match nothing. Repeated
    rows are each returned; other columns are ignored.

    All captures of one host on one day have one verdict. So the list is joined
    to distinct hosts and days, and the verdicts go back to the captures: a host
    with a third of all captures is no more than one row per day in the as-of join.
    """
    rows = captures.select(F.col(id_column).alias("id"), host_of(F.col("url")).alias("host"), F.to_date("fetched_at").alias("day"))
    visits = rows.where("host IS NOT NULL AND day IS NOT NULL").select("host", "day").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    asked = visits.select("host", "day", F.explode(above).alias("domain"))
    entries = active_intervals(changes)
    active = (F.col("a.day") >= F.col("e.valid_from")) & (F.col("a.day") < F.col("e.valid_to"))
    verdicts = (
        asked.alias("a").join(entries.alias("e"), (F.col("a.domain") == F.col("e.domain")) & active)
        .groupBy("host", "day").agg(F.array_sort(F.collect_set("category")).alias("categories"), F.min("valid_from").alias("listed_since"))
    )
    return rows.join(verdicts, ["host", "day"], "left").select(
        F.col("id").alias(id_column),
        "host",
        F.col("categories").isNotNull().alias("blocked"),
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        "listed_since",
    )
