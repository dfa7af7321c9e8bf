"""Analytical queries over the star join (``denormalized_quotes``).

``star`` holds every company version; most queries read only the current
versions (``is_current = 'Y'``).  Per-symbol windows are bounded by the
calendar; windows over a whole sector are replaced by per-day aggregates or by
position chunks with overlapping edges, so a large sector never lands in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import exact_mean, pct_change, round_to, sample_stddev, share_pct
from quotelake.operators.facts import current_only



def _million():
    return F.lit(1_000_000).cast("decimal(7,0)")


def _billion():
    return F.lit(1_000_000_000).cast("decimal(10,0)")


def _by_symbol(key: str = "symbol"):
    return Window.partitionBy(key).orderBy("full_date")


def cumulative_return(star: DataFrame) -> DataFrame:
    """Percent change of each close from the first close of its company version."""
    w = Window.partitionBy("company_key").orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
    base = F.first("close_price").over(w)
    return star.select(
        "symbol",
        "company_name",
        "full_date",
        "close_price",
        base.alias("base_price"),
        round_to(pct_change(F.col("close_price"), base), 2, "decimal(14,2)").alias("cumulative_return_pct"),
    )


def indicator_slice(star: DataFrame, symbol: str = "QIDX", years=(2024, 2025, 2026)) -> DataFrame:
    """Daily 20-day average of one symbol for a list of years, all versions."""
    return star.filter((F.col("symbol") == symbol) & F.col("year_num").isin(list(years))).select(
        "full_date", "sma_20", "symbol", "year_num", "month_num"
    )


def _millions(col) -> F.Column:
    return round_to(F.sum(col).cast("decimal(38,0)") / _million(), 2, "decimal(24,2)")


def monthly_rollup(star: DataFrame) -> DataFrame:
    """Year > month > symbol subtotals of mean close and volume in millions."""
    agg = star.rollup("year_num", "month_num", "symbol").agg(
        F.grouping("year_num").cast("int").alias("g_year"),
        F.grouping("month_num").cast("int").alias("g_month"),
        F.grouping("symbol").cast("int").alias("g_symbol"),
        round_to(exact_mean("close_price"), 2, "decimal(14,2)").alias("avg_close"),
        _millions("volume").alias("volume_millions"),
    )
    return agg.select(
        "g_year",
        "g_month",
        "g_symbol",
        F.when(F.col("g_year") == 1, "(ALL)").otherwise(F.col("year_num").cast("string")).alias("year"),
        F.when(F.col("g_month") == 1, "(ALL)").otherwise(F.lpad(F.col("month_num").cast("string"), 2, "0")).alias("month"),
        F.when(F.col("g_symbol") == 1, "(ALL)").otherwise(F.col("symbol")).alias("symbol"),
        "avg_close",
        "volume_millions",
    )


def yoy_variation(star: DataFrame) -> DataFrame:
    """Annual mean close per symbol against the previous year present."""
    yearly = star.groupBy("symbol", "year_num").agg(
        round_to(exact_mean("close_price"), 2, "decimal(14,2)").alias("avg_price")
    )
    prior = F.lag("avg_price").over(Window.partitionBy("symbol").orderBy("year_num"))
    return yearly.withColumn("prior_year_price", prior).withColumn(
        "yoy_variation_pct",
        round_to(pct_change(F.col("avg_price"), F.col("prior_year_price")), 2, "decimal(14,2)"),
    )


def best_worst_quarter(star: DataFrame) -> DataFrame:
    """Each symbol's quarters with the highest and lowest mean daily return, ties kept."""
    q = (
        current_only(star)
        .filter(F.col("daily_return_pct").isNotNull())
        .groupBy("symbol", "year_num", "quarter_num")
        .agg(round_to(exact_mean("daily_return_pct"), 4, "decimal(10,4)").alias("avg_quarter_return"))
    )
    w = Window.partitionBy("symbol")
    ranked = q.withColumn("_hi", F.max("avg_quarter_return").over(w)).withColumn(
        "_lo", F.min("avg_quarter_return").over(w)
    )
    return ranked.filter(
        (F.col("avg_quarter_return") == F.col("_hi")) | (F.col("avg_quarter_return") == F.col("_lo"))
    ).select(
        "symbol",
        F.concat(F.col("year_num").cast("string"), F.lit("-Q"), F.col("quarter_num").cast("string")).alias("quarter"),
        "avg_quarter_return",
        F.when(F.col("avg_quarter_return") == F.col("_hi"), "BEST").alias("is_best"),
        F.when(F.col("avg_quarter_return") == F.col("_lo"), "WORST").alias("is_worst"),
    )


def _block_frames(n: int, key: str = "symbol", order: str = "full_date"):
    """Frames for extremes over the last n rows without a sliding frame.

    A sliding frame would look at n rows for every row.  Instead the rows of a
    key are cut into blocks of n (``_blk``): the window's part in the current
    block is a running extreme from the block start (``forward``), and its
    part in the previous block is that block's extreme from the row n - 1
    back to the block end (``backward``, a running extreme in reverse order,
    read there with ``lag``).  Linear work, exact.
    """
    blk = Window.partitionBy(key, "_blk")
    forward = blk.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    backward = blk.orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return forward, backward


def _with_blocks(rows: DataFrame, n: int, key: str = "symbol", order: str = "full_date") -> DataFrame:
    w = Window.partitionBy(key).orderBy(order)
    return rows.withColumn("_blk", F.floor((F.row_number().over(w) - 1) / F.lit(n)))


def rolling_high_low(star: DataFrame, n: int = 252) -> DataFrame:
    """Highest and lowest close over the last n rows, flagging days that reach them."""
    blocked = _with_blocks(current_only(star).select("symbol", "full_date", "close_price"), n)
    forward, backward = _block_frames(n)
    staged = blocked.select(
        "symbol", "full_date", "close_price",
        F.max("close_price").over(forward).alias("_hi_f"),
        F.min("close_price").over(forward).alias("_lo_f"),
        F.max("close_price").over(backward).alias("_hi_b"),
        F.min("close_price").over(backward).alias("_lo_b"),
    )
    w = _by_symbol()
    out = staged.select(
        "symbol",
        "full_date",
        "close_price",
        F.greatest("_hi_f", F.lag("_hi_b", n - 1).over(w)).alias("high_52w"),
        F.least("_lo_f", F.lag("_lo_b", n - 1).over(w)).alias("low_52w"),
    )
    return out.withColumn("hits_high", F.when(F.col("close_price") == F.col("high_52w"), "HIGH_52W")).withColumn(
        "hits_low", F.when(F.col("close_price") == F.col("low_52w"), "LOW_52W")
    )


def volatility_regimes(star: DataFrame) -> DataFrame:
    """Quarterly mean and maximum volatility per symbol, ranked from most volatile."""
    q = (
        current_only(star)
        .filter(F.col("volatility_20").isNotNull())
        .groupBy("symbol", "year_num", "quarter_num")
        .agg(exact_mean("volatility_20").alias("_m"), F.max("volatility_20").alias("max_quarter_volatility"))
    )
    rank = F.rank().over(Window.partitionBy("symbol").orderBy(F.col("_m").desc_nulls_first()))
    return q.select(
        "symbol",
        "year_num",
        "quarter_num",
        round_to("_m", 4, "decimal(10,4)").alias("avg_quarter_volatility"),
        "max_quarter_volatility",
        rank.cast("int").alias("most_volatile_rank"),
    )


def volume_rollup(star: DataFrame) -> DataFrame:
    """Sector > symbol > year subtotals of volume in millions and value in billions."""
    agg = current_only(star).rollup("sector", "symbol", "year_num").agg(
        F.grouping("sector").alias("_gs"),
        F.grouping("symbol").alias("_gy"),
        F.grouping("year_num").alias("_gr"),
        _millions("volume").alias("volume_millions"),
        round_to(F.sum("traded_value") / _billion(), 4, "decimal(24,4)").alias("traded_value_billions"),
    )
    return agg.select(
        F.when(F.col("_gs") == 1, "(TOTAL)").otherwise(F.col("sector")).alias("sector"),
        F.when(F.col("_gy") == 1, "(SECTOR)").otherwise(F.col("symbol")).alias("symbol"),
        F.when(F.col("_gr") == 1, "(YEARS)").otherwise(F.col("year_num").cast("string")).alias("year"),
        "volume_millions",
        "traded_value_billions",
    )


def sector_year_cube(star: DataFrame) -> DataFrame:
    """Sector by year cube of mean close, return and volatility over days with a return."""
    agg = (
        current_only(star)
        .filter(F.col("daily_return_pct").isNotNull())
        .cube("sector", "year_num")
        .agg(
            F.grouping("sector").alias("_gs"),
            F.grouping("year_num").alias("_gy"),
            round_to(exact_mean("close_price"), 2, "decimal(14,2)").alias("avg_price"),
            round_to(exact_mean("daily_return_pct"), 4, "decimal(10,4)").alias("avg_return"),
            round_to(exact_mean("volatility_20"), 4, "decimal(10,4)").alias("avg_volatility"),
        )
    )
    return agg.select(
        F.when(F.col("_gs") == 1, "(ALL)").otherwise(F.col("sector")).alias("sector"),
        F.when(F.col("_gy") == 1, "(ALL)").otherwise(F.col("year_num").cast("string")).alias("year"),
        "avg_price",
        "avg_return",
        "avg_volatility",
    )


def return_quartiles(star: DataFrame) -> DataFrame:
    """Per year, symbols in return quartiles with percentile rank and cumulative distribution.

    A window partition is one year's symbols, bounded by the listed companies.
    """
    yearly = (
        current_only(star)
        .filter(F.col("daily_return_pct").isNotNull())
        .groupBy("symbol", "sector", "year_num")
        .agg(round_to(exact_mean("daily_return_pct"), 4, "decimal(10,4)").alias("avg_return"))
    )
    by_value = Window.partitionBy("year_num").orderBy(F.col("avg_return").asc_nulls_last())
    by_value_symbol = Window.partitionBy("year_num").orderBy(F.col("avg_return").asc_nulls_last(), F.col("symbol"))
    return yearly.select(
        "symbol",
        "sector",
        "year_num",
        "avg_return",
        F.ntile(4).over(by_value_symbol).cast("int").alias("quartile"),
        F.percent_rank().over(by_value).alias("percentile"),
        F.cume_dist().over(by_value).alias("cumulative_distribution"),
    )


def sector_ranking(star: DataFrame, value: str = "max") -> DataFrame:
    """Companies ranked in their sector by first-to-last close return, with each
    one's share of the sector's traded-value figure.

    ``value='max'`` takes the largest single-day traded value; ``'sum'`` the total.
    """
    cur = current_only(star)
    if value == "max":
        figure = F.max(round_to(F.col("traded_value") / _billion(), 4, "decimal(24,4)"))
    elif value == "sum":
        figure = round_to(F.sum("traded_value") / _billion(), 4, "decimal(24,4)")
    else:
        raise ValueError("value must be 'max' or 'sum'")
    per_symbol = cur.groupBy("symbol", "company_name", "sector").agg(
        figure.alias("total_value_billions"),
        round_to(
            pct_change(F.max_by("close_price", "full_date"), F.min_by("close_price", "full_date")), 2, "decimal(14,2)"
        ).alias("total_return_pct"),
    )
    sector = Window.partitionBy("sector")
    rank = F.dense_rank().over(sector.orderBy(F.col("total_return_pct").desc_nulls_first()))
    share = share_pct(F.col("total_value_billions"), F.sum("total_value_billions").over(sector))
    return per_symbol.select(
        "symbol",
        "company_name",
        "sector",
        "total_value_billions",
        "total_return_pct",
        rank.cast("int").alias("sector_rank"),
        round_to(share, 2, "decimal(10,2)").alias("volume_share_pct"),
    )


def max_drawdown(star: DataFrame) -> DataFrame:
    """Deepest percent fall from the running peak close, with every date reaching it."""
    running = _by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    dd = current_only(star).select(
        "symbol",
        "full_date",
        round_to(pct_change(F.col("close_price"), F.max("close_price").over(running)), 2, "decimal(10,2)").alias("_dd"),
    )
    worst = dd.withColumn("max_drawdown_pct", F.min("_dd").over(Window.partitionBy("symbol")))
    return worst.filter(F.col("_dd") == F.col("max_drawdown_pct")).select(
        "symbol", "max_drawdown_pct", F.col("full_date").alias("max_drawdown_date")
    )


def gap_up_days(star: DataFrame, threshold=2) -> DataFrame:
    """Days whose open exceeds the previous close by more than ``threshold`` percent,
    tested on the exact ratio."""
    prev = F.lag("close_price").over(_by_symbol())
    rows = current_only(star).select("symbol", "full_date", "open_price", prev.alias("yesterday_close"))
    gap = pct_change(F.col("open_price"), F.col("yesterday_close"))
    return rows.filter(
        F.col("yesterday_close").isNotNull() & (F.col("yesterday_close") != 0) & (gap > F.lit(threshold))
    ).select(
        "symbol",
        F.col("full_date").alias("gap_date"),
        F.col("open_price").alias("today_open"),
        "yesterday_close",
        round_to(gap, 2, "decimal(10,2)").alias("gap_pct"),
    )


def exact_median_decimal(col: str, scale: int = 4) -> F.Column:
    """Exact median of a decimal column with ``scale`` places.

    The values are taken as whole units (10^-scale), whose percentile with
    interpolation is exact in double (a whole or half unit), then turned back
    into a decimal with one extra place.
    """
    units = (F.col(col) * (10**scale)).cast("long")
    med = F.percentile(units, F.lit(0.5))
    return med.cast(f"decimal(38,1)") / F.lit(10**scale).cast("decimal(20,0)")


def symbol_summary(star: DataFrame) -> DataFrame:
    """Executive summary per symbol and company identity (name and sector)."""
    ret = F.col("daily_return_pct")
    return star.groupBy("symbol", "company_name", "sector").agg(
        F.min("full_date").alias("first_quote"),
        F.max("full_date").alias("last_quote"),
        F.count(F.lit(1)).alias("total_days"),
        round_to(F.min("close_price"), 2, "decimal(14,2)").alias("historical_min_price"),
        round_to(F.max("close_price"), 2, "decimal(14,2)").alias("historical_max_price"),
        round_to(exact_mean("close_price"), 2, "decimal(14,2)").alias("avg_price"),
        round_to(exact_median_decimal("close_price"), 2, "decimal(14,2)").alias("median_price"),
        round_to(sample_stddev(F.col("close_price").cast("double")), 2, "decimal(14,2)").alias("price_std_dev"),
        round_to(exact_mean(ret), 4, "decimal(10,4)").alias("avg_daily_return"),
        round_to(sample_stddev(ret.cast("double")), 4, "decimal(10,4)").alias("daily_return_std_dev"),
        round_to(exact_mean("volatility_20"), 4, "decimal(10,4)").alias("avg_volatility"),
        round_to(F.sum("traded_value") / _billion(), 2, "decimal(24,2)").alias("total_value_billions"),
    )


def approx_symbol_medians(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median close per symbol (rank error about n / accuracy)."""
    return (
        history.filter(F.col("close_price").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("close_price").alias("n"),
            F.percentile_approx("close_price", 0.5, accuracy).cast("decimal(12,4)").alias("approx_median_close"),
        )
    )


# --------------------------------------------------------------------------- sector momentum


def _momentum_inputs(star: DataFrame) -> DataFrame:
    return (
        current_only(star)
        .filter(F.col("daily_return_pct").isNotNull())
        .select(
            "sector",
            "symbol",
            "full_date",
            (F.col("daily_return_pct") * F.col("volume")).cast("decimal(38,4)").alias("_w"),
            F.col("volume").cast("decimal(38,0)").alias("_v"),
        )
    )


def _momentum(w_sum, v_sum):
    exact = F.try_divide(w_sum, F.when(v_sum != 0, v_sum))
    approx = F.try_divide(w_sum.cast("double"), F.when(v_sum != 0, v_sum.cast("double")))
    return exact, approx


def sector_momentum(star: DataFrame, n: int = 60, chunk: int = 1 << 20) -> DataFrame:
    """Volume-weighted mean return over each sector's last n company-day rows.

    Rows of a sector are ordered by (full_date, symbol).  A window over a
    whole sector would put the sector in one task, so each row first gets its
    position in the sector (per-day counts, a window over the sector's days,
    plus the row's place within its day).  Positions are cut into chunks of
    ``chunk`` rows; each chunk also receives the n rows before it, so within a
    window partitioned by (sector, chunk) a frame's sum is the running sum
    minus the running sum n rows earlier: linear work, exact decimals.
    """
    rows = _momentum_inputs(star)
    daily = rows.groupBy("sector", "full_date").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy("sector").orderBy("full_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = daily.select("sector", "full_date", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_c0"))
    within = Window.partitionBy("sector", "full_date").orderBy("symbol")
    placed = rows.join(offsets, ["sector", "full_date"]).withColumn(
        "pos", F.col("_c0") + F.row_number().over(within)
    ).withColumn("_chunk", F.expr(f"(pos - 1) div {chunk}"))
    halo = placed.filter(F.expr(f"(pos - 1) % {chunk} >= {chunk - n}")).withColumn("_chunk", F.col("_chunk") + 1)
    framed_rows = placed.withColumn("_own", F.lit(True)).unionByName(halo.withColumn("_own", F.lit(False)))
    ordered = Window.partitionBy("sector", "_chunk").orderBy("pos")
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    sums = framed_rows.select(
        "sector", "_chunk", "symbol", "full_date", "pos", "_own",
        F.sum("_w").over(running).alias("_sw"),
        F.sum("_v").over(running).alias("_sv"),
    )
    # Frame sum = running sum here minus the running sum n rows earlier (0 before the first row).
    framed = sums.select(
        "sector", "symbol", "full_date", "pos", "_own",
        (F.col("_sw") - F.coalesce(F.lag("_sw", n).over(ordered), F.lit(0))).cast("decimal(38,4)").alias("_fw"),
        (F.col("_sv") - F.coalesce(F.lag("_sv", n).over(ordered), F.lit(0))).cast("decimal(38,0)").alias("_fv"),
    ).filter(F.col("_own") & (F.col("pos") >= n))
    exact, approx = _momentum(F.col("_fw"), F.col("_fv"))
    scored = framed.select("sector", "symbol", "full_date", exact.alias("_m"), approx.alias("_ma"))
    rank = F.rank().over(Window.partitionBy("full_date").orderBy(F.col("_ma").desc_nulls_first()))
    return scored.select(
        "sector",
        "symbol",
        "full_date",
        round_to("_m", 6, "decimal(16,6)").alias("momentum_60d"),
        rank.cast("int").alias("sector_rank"),
    )


def sector_momentum_daily(star: DataFrame, n: int = 60) -> DataFrame:
    """Volume-weighted mean return per sector over its last n trading days with returns.

    Aggregating to one row per sector and day first bounds each window
    partition by the calendar.
    """
    daily = _momentum_inputs(star).groupBy("sector", "full_date").agg(
        F.sum("_w").alias("_dw"), F.sum("_v").alias("_dv")
    )
    frame = Window.partitionBy("sector").orderBy("full_date").rowsBetween(-(n - 1), 0)
    framed = daily.select(
        "sector",
        "full_date",
        F.count(F.lit(1)).over(frame).alias("_n"),
        F.sum("_dw").over(frame).alias("_fw"),
        F.sum("_dv").over(frame).alias("_fv"),
    ).filter(F.col("_n") == n)
    exact, approx = _momentum(F.col("_fw"), F.col("_fv"))
    scored = framed.select("sector", "full_date", exact.alias("_m"), approx.alias("_ma"))
    rank = F.rank().over(Window.partitionBy("full_date").orderBy(F.col("_ma").desc_nulls_first()))
    return scored.select(
        "sector",
        "full_date",
        round_to("_m", 6, "decimal(16,6)").alias("momentum_60d"),
        rank.cast("int").alias("sector_rank"),
    )
