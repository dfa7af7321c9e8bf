"""The daily quote fact and the star join over it.

Plan shape of a full build: one shuffle to fold landed lines into the staged
history (partial aggregation first), one shuffle by symbol for all window
measures, a broadcast (or, past the size limit, shuffle) interval join to the
company versions, and one grouped pass per company version for the
exponential average.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import date_key
from quotelake.operators.dimensions import (
    build_company_dimension,
    build_dim_date,
    resolve_company_version,
    stage_index_members,
)
from quotelake.operators.history import merge_price_history
from quotelake.operators.indicators import price_series, quarantined_rows, with_ema, with_measures
from quotelake.schemas import FACT_COLUMNS, PRICE_COLUMNS

STAR_COLUMNS = [
    "symbol",
    "company_name",
    "sector",
    "industry",
    "is_current",
    "full_date",
    "year_num",
    "quarter_num",
    "month_num",
    "open_price",
    "close_price",
    "volume",
    "traded_value",
    "daily_return_pct",
    "sma_20",
    "ema_20",
    "volatility_20",
]


def fact_candidates(history: DataFrame, dim_company: DataFrame, n: int = 20) -> DataFrame:
    """Fact rows without the exponential average: measures over the symbol's
    series, then the company version valid on each date."""
    return _fact_rows(with_measures(price_series(history), n), dim_company)


def new_fact_candidates(history: DataFrame, dim_company: DataFrame, dim_before: DataFrame | None, since: dt.datetime, n: int = 20) -> DataFrame:
    """The rows of :func:`fact_candidates` that an earlier load at ``since`` can't have had.

    These are days that landed since, and days that had another company version or none
    in ``dim_before`` (None if the versions are the same).  Only they and the n days
    before each are measured, as no measure looks further back.
    """
    fresh = F.col("load_ts") >= F.lit(since)
    series = price_series(history)
    if dim_before is not None:
        for name, dim in (("_now", dim_company), ("_before", dim_before)):
            series = resolve_company_version(series, dim, "left").drop("valid_from").withColumnRenamed("company_key", name)
        fresh = fresh | ~F.col("_now").eqNullSafe(F.col("_before"))
    w = Window.partitionBy("symbol").orderBy("trade_date")
    flagged = series.withColumn("_fresh", fresh.cast("int")).drop("_now", "_before")
    counted = flagged.withColumn("_so_far", F.sum("_fresh").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # Near the end of a series there are no n days to look ahead; those rows stay.
    ahead = F.lead("_so_far", n).over(w)
    needed = counted.withColumn("_needed", F.coalesce(ahead > F.col("_so_far") - F.col("_fresh"), F.lit(True))).filter("_needed")
    return _fact_rows(with_measures(needed.drop("_so_far", "_needed"), n).filter("_fresh = 1"), dim_company)


def _fact_rows(measured: DataFrame, dim_company: DataFrame) -> DataFrame:
    return resolve_company_version(measured, dim_company).select(
        date_key("trade_date").alias("date_key"),
        "company_key",
        "symbol",
        *PRICE_COLUMNS,
        "volume",
        "traded_value",
        "daily_return_pct",
        "intraday_range",
        "sma_20",
        F.lit(None).cast("decimal(12,4)").alias("ema_20"),
        "volatility_20",
    )


def build_fact_daily_quote(history: DataFrame, dim_company: DataFrame, n: int = 20) -> DataFrame:
    """One row per trade day and company version, with every measure."""
    return with_ema(fact_candidates(history, dim_company, n), n).select(*FACT_COLUMNS)


def merge_insert_facts(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Insert-only merge on (date_key, company_key): candidates whose key is not
    stored are added; stored rows are never corrected.  Running it again with
    the same candidates adds nothing."""
    new = candidates.join(stored.select("date_key", "company_key"), ["date_key", "company_key"], "left_anti")
    return stored.select(*FACT_COLUMNS).unionByName(new.select(*FACT_COLUMNS))


def merge_update_ema(stored: DataFrame, n: int = 20) -> DataFrame:
    """Recompute ema_20 on every stored row, per company version, from the stored closes."""
    return with_ema(stored, n).select(*FACT_COLUMNS)


def reconcile_facts(stored: DataFrame, rebuilt: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Facts that differ between two loads, or that only one of them holds.

    A company key follows from symbol and valid_from, so both loads name a version
    alike; ``dim_company`` tells its valid_from.  NULL equals NULL.
    """
    keys, measures = ["date_key", "company_key", "symbol"], ["daily_return_pct", "sma_20", "volatility_20", "ema_20"]
    compared = [*PRICE_COLUMNS, "volume", "traded_value", "intraday_range", *measures]
    one, other = (df.select(*keys, F.struct(*compared).alias(side)) for df, side in ((stored, "stored"), (rebuilt, "rebuilt")))
    differing = one.join(other, keys, "full").filter(~F.col("stored").eqNullSafe(F.col("rebuilt")))
    versions = dim_company.select("company_key", "valid_from")
    status = F.when(F.col("rebuilt").isNull(), "stored_only").when(F.col("stored").isNull(), "rebuilt_only").otherwise("changed")
    names = {"daily_return_pct": "return"}
    return differing.join(versions, "company_key").select(
        "symbol",
        F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("full_date"),
        "valid_from",
        status.alias("status"),
        *[F.col(f"{side}.{m}").alias(f"{side}_{names.get(m, m)}") for m in measures for side in ("stored", "rebuilt")],
    )


def unmatched_history(history: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Series rows dropped for lack of a valid company version."""
    series = price_series(history).select("symbol", "trade_date")
    matched = resolve_company_version(series, dim_company).select("symbol", "trade_date")
    return series.join(matched, ["symbol", "trade_date"], "left_anti")


def denormalized_quotes(fact: DataFrame, dim_company: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each fact row with its company version and calendar attributes.

    The company_key is kept beside the published columns so that queries can
    tell versions apart.  A version belongs to one symbol, so the join is dealt out by
    symbol, with the key as a range: where the dimension is too large to broadcast,
    analyses by symbol then need no second shuffle of the facts.
    """
    company = dim_company.select(
        F.col("symbol").alias("_v_symbol"), F.col("company_key").alias("_v_key"), "company_name", "sector", "industry", "is_current"
    )
    day = dim_date.select("date_key", "full_date", "year_num", "quarter_num", "month_num")
    same = (F.col("symbol") == F.col("_v_symbol")) & F.col("company_key").between(F.col("_v_key"), F.col("_v_key"))
    return fact.join(company, same).join(day, "date_key").select(*STAR_COLUMNS, "company_key")


def current_only(star: DataFrame) -> DataFrame:
    return star.filter(F.col("is_current") == "Y")


@dataclass
class Warehouse:
    """The staged history and the three star-schema tables of one build."""

    history: DataFrame
    dim_date: DataFrame
    dim_company: DataFrame
    fact: DataFrame

    @property
    def star(self) -> DataFrame:
        return denormalized_quotes(self.fact, self.dim_company, self.dim_date)

    @property
    def quarantine(self) -> DataFrame:
        return quarantined_rows(self.history)


def build_warehouse(rows: DataFrame, profiles: DataFrame, members: DataFrame, n: int = 20) -> Warehouse:
    """Staged history, calendar, company versions and fact from the landing tables."""
    history = merge_price_history(rows)
    dim_company = build_company_dimension(profiles, stage_index_members(members))
    return Warehouse(
        history=history,
        dim_date=build_dim_date(history),
        dim_company=dim_company,
        fact=build_fact_daily_quote(history, dim_company, n),
    )
