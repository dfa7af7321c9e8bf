"""Research on top of the warehouse: sector indices, a signal backtest, market beta and price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import pct_change, round_to
from quotelake.operators.dimensions import parse_market_cap
from quotelake.operators.facts import current_only
from quotelake.operators.indicators import price_series, raw_return
from quotelake.operators.patterns import death_cross, golden_cross


def known_market_caps(profiles: DataFrame) -> DataFrame:
    """symbol, market_cap and the days it was the latest known one: from known_from to before known_to.

    Only capitalisations above 0 count; of several in one snapshot the largest.
    """
    caps = profiles.select("symbol", "snapshot_date", parse_market_cap(F.col("market_cap")).alias("market_cap")).filter("symbol is not null and market_cap > 0")
    caps = caps.groupBy("symbol", "snapshot_date").agg(F.max("market_cap").alias("market_cap"))
    later = F.lead("snapshot_date").over(Window.partitionBy("symbol").orderBy("snapshot_date"))
    return caps.select("symbol", "market_cap", F.col("snapshot_date").alias("known_from"), later.alias("known_to"))


def sector_index_levels(star: DataFrame, profiles: DataFrame) -> DataFrame:
    """Daily capitalisation-weighted return of each sector and the index that follows from it.

    Each company weighs what the latest snapshot up to that day says, so a later
    snapshot never changes an earlier level.  Weighted sums are exact decimals, and the
    running product reads one row for each sector and day.
    """
    quotes = star.filter("daily_return_pct is not null and close_price != 0").select("symbol", "sector", "full_date", "daily_return_pct")
    caps = known_market_caps(profiles).withColumnRenamed("symbol", "_symbol")
    valid = (F.col("symbol") == F.col("_symbol")) & (F.col("full_date") >= F.col("known_from")) & (F.col("known_to").isNull() | (F.col("full_date") < F.col("known_to")))
    weighted = quotes.join(caps, valid).groupBy("sector", "full_date").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum(F.col("daily_return_pct") * F.col("market_cap")).alias("total"),
        F.sum("market_cap").alias("weight"),
    )
    daily = weighted.select("sector", "full_date", "companies", (F.col("total").cast("double") / F.col("weight").cast("double")).alias("return_pct"))
    so_far = Window.partitionBy("sector").orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("index_level", 100 * F.product(1 + F.col("return_pct") / 100).over(so_far))


def crossover_backtest(star: DataFrame) -> DataFrame:
    """Trades that buy at each golden cross and sell at the next death cross.

    The last signal alone says whether a symbol is held, so of signals of one kind in
    a row only the first acts: a purchase is a golden cross that no other one precedes,
    and the next acting signal is its sale.  What is never sold is valued at the last
    quote of the current company version.
    """
    buys, sells = (f(star).filter("close_at_cross != 0").select("symbol", "cross_date", "close_at_cross", F.lit(held).alias("held")) for f, held in ((golden_cross, True), (death_cross, False)))
    by_symbol = Window.partitionBy("symbol").orderBy("cross_date")
    acting = buys.unionByName(sells).withColumn("before", F.coalesce(F.lag("held").over(by_symbol), F.lit(False))).filter("held != before")
    trades = acting.withColumn("exit", F.lead(F.struct("cross_date", "close_at_cross")).over(by_symbol)).filter("held")
    last = current_only(star).filter("close_price != 0").groupBy("symbol").agg(F.max(F.struct("full_date", "close_price")).alias("last"))
    valued = trades.join(last, "symbol").select(
        "symbol",
        F.col("cross_date").alias("entry_date"),
        F.col("close_at_cross").alias("entry_price"),
        F.coalesce("exit.cross_date", "last.full_date").alias("exit_date"),
        F.coalesce("exit.close_at_cross", "last.close_price").alias("exit_price"),
        F.col("exit").isNull().alias("is_open"),
    )
    return valued.select(
        "*",
        F.datediff("exit_date", "entry_date").alias("holding_days"),
        round_to(pct_change("exit_price", "entry_price"), 2, "decimal(20,2)").alias("trade_return_pct"),
    )


def benchmark_beta(history: DataFrame, benchmark: str = "QIDX", min_days: int = 100) -> DataFrame:
    """Beta and alpha of every symbol against ``benchmark`` in each calendar year.

    Both follow from five exact sums over the common days, which Spark adds up before
    the shuffle.  The benchmark has one row a day at most, whatever the market's size.
    """
    by_symbol = Window.partitionBy("symbol").orderBy("trade_date")
    change = round_to(raw_return(F.col("close_price"), F.lag("close_price").over(by_symbol)), 4, "decimal(10,4)")
    returns = price_series(history).select("symbol", "trade_date", "close_price", change.alias("y")).filter("y is not null and close_price != 0").drop("close_price")
    market = returns.filter(F.col("symbol") == benchmark).select("trade_date", F.col("y").alias("x"))
    common = returns.filter(F.col("symbol") != benchmark).join(F.broadcast(market), "trade_date")
    sums = common.groupBy("symbol", F.year("trade_date").alias("year_num")).agg(
        F.count(F.lit(1)).alias("common_days"), *[F.sum(F.expr(e)).cast("decimal(24,8)").alias(n) for n, e in {"sx": "x", "sy": "y", "sxx": "x * x", "sxy": "x * y"}.items()]
    )
    n = F.col("common_days").cast("decimal(4,0)")
    shared, spread = (n * F.col("sxy") - _product("sx", "sy")).cast("double"), (n * F.col("sxx") - _product("sx", "sx")).cast("double")
    out = sums.filter(F.col("common_days") >= min_days).withColumn("beta", F.when(spread != 0, shared / spread))
    alpha = (F.col("sy").cast("double") - F.col("beta") * F.col("sx").cast("double")) / F.col("common_days")
    return out.select("symbol", "year_num", "common_days", "beta", alpha.alias("alpha_pct"))


def _product(a: str, b: str):
    """The exact product of two sums of returns, which have 4 decimal places."""
    return F.col(a).cast("decimal(15,4)") * F.col(b).cast("decimal(15,4)")


def price_bars(history: DataFrame) -> DataFrame:
    """Weekly, monthly, quarterly and yearly bars of each symbol, with each bar's return.

    One pass makes weeks and months from days; a second one makes quarters and years
    from the months.  Weeks start on Monday and run on across years.
    """

    def bars(rows: DataFrame, periods: F.Column) -> DataFrame:
        # The first day's open and the last day's close come with the days.
        return rows.withColumn("in", F.explode(periods)).groupBy("symbol", "in.period", "in.period_start").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"), F.sum("volume").cast("decimal(38,0)").alias("volume"), F.sum("trading_days").alias("trading_days"),
        )

    def period(name: str, day: str) -> F.Column:
        return F.struct(F.lit(name).alias("period"), F.trunc(day, name).alias("period_start"))

    days = price_series(history).select(
        "symbol", "trade_date", F.struct("trade_date", "open_price").alias("first"), F.struct("trade_date", "close_price").alias("last"),
        "high_price", "low_price", F.col("volume").cast("decimal(28,0)").alias("volume"), F.lit(1).cast("long").alias("trading_days"),
    )
    fine = bars(days, F.array(period("week", "trade_date"), period("month", "trade_date")))
    fine = fine.withColumnsRenamed({"period": "fine", "period_start": "start"})
    week = F.array(F.struct(F.col("fine").alias("period"), F.col("start").alias("period_start")))
    coarse = bars(fine, F.when(F.col("fine") == "week", week).otherwise(F.array(*[period(p, "start") for p in ("month", "quarter", "year")])))
    change = raw_return(F.col("last.close_price"), F.lag("last.close_price").over(Window.partitionBy("symbol", "period").orderBy("period_start")))
    return coarse.select(
        "symbol", "period", "period_start", "first.open_price", "high_price", "low_price", "last.close_price", "volume", "trading_days",
        round_to(change, 4, "decimal(20,4)").alias("bar_return_pct"),
    )
