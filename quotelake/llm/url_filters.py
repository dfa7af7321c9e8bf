"""URL filters by dated lists: each capture is judged by the list of its day.

A list is a history of dated entries that add or remove a host or domain.
Entries become validity intervals, and an as-of join finds, for every capture,
the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user, port or closing dot; NULL if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    host = F.regexp_replace(host, r"\.$", "")
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """pattern, category, valid_from and valid_to (exclusive; NULL while active) of list entries.

    ``entries`` has pattern (a host or domain), category, action (``add`` or
    ``remove``) and entry_date.  Several entries for one pattern and category on one
    day count as one, and a removal wins.  Rows without pattern, date or a known
    action don't count.
    """
    valid = entries.filter("pattern is not null and entry_date is not null and action in ('add', 'remove')")
    daily = valid.groupBy(F.lower("pattern").alias("pattern"), "category", "entry_date").agg(F.max("action").alias("action"))
    ordered = Window.partitionBy("pattern", "category").orderBy("entry_date")
    turns = daily.withColumn("before", F.lag("action").over(ordered)).filter("before is null or before != action")
    spans = turns.withColumn("valid_to", F.lead("entry_date").over(ordered)).filter("action = 'add'")
    return spans.select("pattern", "category", F.col("entry_date").alias("valid_from"), "valid_to")


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at) with host, blocked, and the pattern and category that block it.

    An entry covers its host and all hosts below it; the longest pattern wins, then
    the first category.  All columns are kept.  A URL without a host and a capture
    without a time are not blocked.  Repeated captures stay repeated.

    Captures are first reduced to distinct hosts and days, so a host with very many
    captures is judged once a day.
    """
    judged = captures.withColumn("host", host_of(F.col("url"))).withColumn("fetch_day", F.to_date("fetched_at"))
    days = judged.filter("host is not null and fetch_day is not null").select("host", "fetch_day").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = days.withColumn("pattern", F.explode(suffixes))
    active = (F.col("valid_from") <= F.col("fetch_day")) & (F.col("valid_to").isNull() | (F.col("fetch_day") < F.col("valid_to")))
    hits = asked.join(validity_intervals(entries), "pattern").filter(active)
    best = F.min(F.struct((-F.length("pattern")).alias("rank"), "category", "pattern"))
    verdicts = hits.groupBy("host", "fetch_day").agg(best.alias("b")).select("host", "fetch_day", F.col("b.pattern").alias("blocked_by"), F.col("b.category").alias("category"))
    out = judged.join(verdicts, ["host", "fetch_day"], "left")
    return out.select(*captures.columns, "host", F.col("blocked_by").isNotNull().alias("blocked"), "blocked_by", "category")
