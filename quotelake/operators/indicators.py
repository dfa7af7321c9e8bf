"""Per-symbol time-series measures of the staged history.

All row-frame measures share one window specification (partition by symbol,
order by trade_date), so Spark evaluates them over a single shuffle and sort.
The staged history holds one row per symbol and trading day, which bounds a
window partition by the calendar (about 252 rows a year), not by the volume
of landed data.

The exponential average depends on its own previous value.  It runs as one
sorted pass per symbol (restarting at each company version) over Arrow
batches; a group is one symbol's days, again bounded by the calendar.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions import pct_change, round_to
from quotelake.schemas import PRICE_COLUMNS

# Python workers receive this module's functions by value, so they need not
# find the package on their own path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def price_series(history: DataFrame) -> DataFrame:
    """Staged rows usable as a series: no NULL price or volume."""
    cond = F.col("volume").isNotNull()
    for c in PRICE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return history.filter(cond)


def quarantined_rows(history: DataFrame) -> DataFrame:
    """Staged rows held back from the series because a price or the volume is NULL."""
    cond = F.col("volume").isNull()
    for c in PRICE_COLUMNS:
        cond = cond | F.col(c).isNull()
    return history.filter(cond)


def _order(key: str, order: str):
    return Window.partitionBy(key).orderBy(order)


def _last_rows_sum(value: Column, w, n: int) -> Column:
    """Exact sum of this and the n - 1 previous values: the running sum minus the
    running sum n rows back.  Linear work, where a sliding frame re-adds n values per row."""
    running = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return running - F.coalesce(F.lag(running, n).over(w), F.lit(0))


def raw_return(close: Column, prev_close: Column) -> Column:
    """Unrounded percent change against the previous close (NULL after a zero close)."""
    return pct_change(close, F.when(prev_close != 0, prev_close))


def with_measures(series: DataFrame, n: int = 20, key: str = "symbol", order: str = "trade_date") -> DataFrame:
    """Add daily_return_pct, traded_value, intraday_range, sma_20 and volatility_20.

    * daily_return_pct: round((close / previous close - 1) * 100, 4).
    * traded_value: round(close * volume, 2), exact decimal product.
    * intraday_range: high - low.
    * sma_20: mean of this and the n - 1 previous closes, 4 places, NULL while
      fewer than n rows exist.
    * volatility_20: sample standard deviation of the unrounded returns in the
      same frame, 4 places, 0 with one return, same NULL gate as sma_20.
    """
    w = _order(key, order)
    frame = w.rowsBetween(-(n - 1), 0)
    ret = raw_return(F.col("close_price"), F.lag("close_price").over(w))
    full = F.count(F.lit(1)).over(frame) == n
    staged = series.withColumn("_ret", ret)
    ret_d = F.col("_ret").cast("double")
    vol = F.when(F.count("_ret").over(frame) == 1, F.lit(0.0)).otherwise(F.stddev_samp(ret_d).over(frame))
    sma = _last_rows_sum(F.col("close_price"), w, n) / F.lit(n)
    return staged.select(
        *series.columns,
        round_to("_ret", 4, "decimal(10,4)").alias("daily_return_pct"),
        round_to(F.col("close_price") * F.col("volume"), 2, "decimal(20,2)").alias("traded_value"),
        (F.col("high_price") - F.col("low_price")).cast("decimal(12,4)").alias("intraday_range"),
        F.when(full, round_to(sma, 4, "decimal(12,4)")).alias("sma_20"),
        F.when(full, round_to(vol, 4, "decimal(10,4)")).alias("volatility_20"),
    )


def daily_return(series: DataFrame) -> DataFrame:
    w = _order("symbol", "trade_date")
    ret = raw_return(F.col("close_price"), F.lag("close_price").over(w))
    return series.select("symbol", "trade_date", round_to(ret, 4, "decimal(10,4)").alias("daily_return_pct"))


def traded_value(series: DataFrame) -> DataFrame:
    return series.select(
        "symbol",
        "trade_date",
        round_to(F.col("close_price") * F.col("volume"), 2, "decimal(20,2)").alias("traded_value"),
    )


def intraday_range(series: DataFrame) -> DataFrame:
    return series.select(
        "symbol",
        "trade_date",
        (F.col("high_price") - F.col("low_price")).cast("decimal(12,4)").alias("intraday_range"),
    )


def sma(series: DataFrame, n: int = 20) -> DataFrame:
    w = _order("symbol", "trade_date")
    frame = w.rowsBetween(-(n - 1), 0)
    mean = _last_rows_sum(F.col("close_price"), w, n) / F.lit(n)
    full = F.count(F.lit(1)).over(frame) == n
    return series.select("symbol", "trade_date", F.when(full, round_to(mean, 4, "decimal(12,4)")).alias("sma_20"))


def rolling_volatility(series: DataFrame, n: int = 20) -> DataFrame:
    w = _order("symbol", "trade_date")
    frame = w.rowsBetween(-(n - 1), 0)
    staged = series.withColumn("_ret", raw_return(F.col("close_price"), F.lag("close_price").over(w)).cast("double"))
    vol = F.when(F.count("_ret").over(frame) == 1, F.lit(0.0)).otherwise(F.stddev_samp("_ret").over(frame))
    full = F.count(F.lit(1)).over(frame) == n
    return staged.select("symbol", "trade_date", F.when(full, round_to(vol, 4, "decimal(10,4)")).alias("volatility_20"))


def _ema_segments(alpha: float):
    """Arrow function: EMA over rows sorted by (group, order), restarting at each group."""

    def run(table: pa.Table) -> pa.Table:
        ordered = table.take(pc.sort_indices(table, sort_keys=[("_group", "ascending"), ("_order", "ascending")]))
        closes = ordered.column("_close").to_numpy()
        groups = ordered.column("_group").to_numpy()
        starts = np.flatnonzero(groups[1:] != groups[:-1]) + 1
        ema = [pd.Series(part).ewm(alpha=alpha, adjust=False).mean().to_numpy() for part in np.split(closes, starts)]
        return ordered.append_column("_ema", pa.array(np.concatenate(ema), type=pa.float64()))

    return run


def with_ema(rows: DataFrame, n: int = 20, group: str = "company_key", order: str = "date_key",
             partition: str = "symbol") -> DataFrame:
    """``rows`` with ema_20 (replacing any existing one), one average per ``group``.

    The first value of a group is its close; each later value is
    alpha * close + (1 - alpha) * previous, carried unrounded, alpha = 2 / (n + 1);
    the stored value is rounded to 4 places.  Rows are handed to Python as
    Arrow batches grouped by ``partition`` (a symbol's versions belong to the
    symbol), which the per-symbol windows before it already hash-partitioned,
    so no extra shuffle or join is needed; all other columns pass through
    untouched.
    """
    alpha = 2.0 / (n + 1)
    base = rows.drop("ema_20") if "ema_20" in rows.columns else rows
    cols = base.columns
    staged = base.select(
        *cols,
        F.col(group).alias("_group"),
        F.col(order).alias("_order"),
        F.col("close_price").cast("double").alias("_close"),
    )
    schema = T.StructType(staged.schema.fields + [T.StructField("_ema", T.DoubleType(), True)])
    out = staged.groupBy(partition).applyInArrow(_ema_segments(alpha), schema=schema)
    return out.select(*cols, round_to("_ema", 4, "decimal(12,4)").alias("ema_20"))


def _ema_pass(alpha: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_order", kind="stable")
        closes = pdf["_close"].to_numpy(dtype=np.float64)
        ema = pd.Series(closes).ewm(alpha=alpha, adjust=False).mean().to_numpy()
        return pd.DataFrame({"_group": pdf["_group"].to_numpy(), "_order": pdf["_order"].to_numpy(), "_ema": ema})

    return run


def ema_values(rows: DataFrame, n: int = 20, group: str = "company_key", order: str = "date_key", close: str = "close_price") -> DataFrame:
    """Exponential moving average per ``group`` ordered by ``order``: (group, order, ema_20)."""
    alpha = 2.0 / (n + 1)
    narrow = rows.select(
        F.col(group).alias("_group"), F.col(order).alias("_order"), F.col(close).cast("double").alias("_close")
    )
    group_type = rows.schema[group].dataType.simpleString()
    order_type = rows.schema[order].dataType.simpleString()
    out = narrow.groupBy("_group").applyInPandas(
        _ema_pass(alpha), schema=f"_group {group_type}, _order {order_type}, _ema double"
    )
    return out.select(
        F.col("_group").alias(group), F.col("_order").alias(order), round_to("_ema", 4, "decimal(12,4)").alias("ema_20")
    )
