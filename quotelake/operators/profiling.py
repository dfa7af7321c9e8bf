"""Profiling and data-quality checks of the landed and staged tables.

These read raw landing data, so they tolerate NULLs, repeats and dirt.  Each
is one scan with partial aggregation; shares are taken against totals of the
aggregated result (a handful of rows), never with a window over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import exact_mean, pct_change, round_to, sample_stddev, share_pct
from quotelake.operators.quantiles import median_ranks, select_ranks
from quotelake.schemas import PRICE_COLUMNS

# Accuracy of the approximate quantiles that narrow the exact median search:
# their rank error is at most m / accuracy, well inside the hinted range.
HINT_ACCURACY = 10_000

NUMERIC_FIELDS = [("OPEN_PRICE", "open_price", 4), ("HIGH_PRICE", "high_price", 5), ("LOW_PRICE", "low_price", 5),
                  ("CLOSE_PRICE", "close_price", 5), ("VOLUME", "volume", 2)]


def _share(frame: DataFrame, count_col: str, out: str, partition: list[str] | None = None) -> DataFrame:
    """Add round(100 * count / total, 2), the total taken over the aggregated rows."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return frame.withColumn(out, round_to(share_pct(F.col(count_col), F.sum(count_col).over(w)), 2, "decimal(5,2)"))


def value_frequencies(prices: DataFrame, overview: DataFrame) -> DataFrame:
    """Count and share of each value of price symbol and overview sector, exchange and industry."""
    parts = [prices.groupBy(F.col("symbol").alias("value")).agg(F.count(F.lit(1)).alias("abs_freq"))
             .withColumn("column_name", F.lit("symbol"))]
    for c in ["sector", "exchange", "industry"]:
        parts.append(
            overview.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("abs_freq"))
            .withColumn("column_name", F.lit(c))
        )
    freq = parts[0]
    for p in parts[1:]:
        freq = freq.unionByName(p)
    return _share(freq, "abs_freq", "freq_pct", ["column_name"]).select("column_name", "value", "abs_freq", "freq_pct")


def rows_by_sector(prices: DataFrame, overview: DataFrame) -> DataFrame:
    """Landed price rows per overview sector, as a share of the rows that match a profile.

    Price rows are counted per symbol first (partial aggregation), so the
    join to the overview sees one row per symbol, not one per landed line.
    """
    per_symbol = prices.filter(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_symbol.join(overview.filter(F.col("symbol").isNotNull()).select("symbol", "sector"), "symbol")
    by_sector = joined.groupBy("sector").agg(F.sum("_n").alias("price_rows"))
    return _share(by_sector, "price_rows", "pct").select("sector", "price_rows", "pct")


def _units(col: str, scale: int):
    return (F.col(col) * (10**scale)).cast("long") if scale else F.col(col).cast("long")


def _field_scale(col: str) -> int:
    return 0 if col == "volume" else 4


def _numeric_aggregates(prices: DataFrame, approx_accuracy: int | None = None, hint_accuracy: int | None = None
                        ) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, col, places in NUMERIC_FIELDS:
        value = F.col(col).cast("decimal(38,0)") if col == "volume" else F.col(col)
        aggs += [
            F.min(col).cast("decimal(24,5)").alias(f"{name}_min"),
            F.max(col).cast("decimal(24,5)").alias(f"{name}_max"),
            round_to(exact_mean(value), places, "decimal(24,5)").alias(f"{name}_avg"),
            round_to(sample_stddev(F.col(col).cast("double")), places, "decimal(24,5)").alias(f"{name}_std"),
            F.count(col).alias(f"{name}_m"),
        ]
        if approx_accuracy:
            aggs.append(F.percentile_approx(col, 0.5, approx_accuracy).cast("decimal(24,5)").alias(f"{name}_med"))
        if hint_accuracy:
            delta = 4.0 / hint_accuracy
            aggs.append(
                F.percentile_approx(col, [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], hint_accuracy).alias(f"{name}_hint")
            )
    return prices.agg(*aggs)


def _profile_rows(wide: DataFrame, median_exprs: dict[str, F.Column], median_name: str) -> DataFrame:
    rows = []
    for name, _col, _places in NUMERIC_FIELDS:
        rows.append(
            F.struct(
                F.lit(name).alias("field"),
                F.col(f"{name}_min").alias("minimum"),
                F.col(f"{name}_max").alias("maximum"),
                F.col(f"{name}_avg").alias("average"),
                median_exprs[name].cast("decimal(24,5)").alias(median_name),
                F.col(f"{name}_std").alias("std_dev"),
                F.col("n").alias("n"),
                (F.col("n") - F.col(f"{name}_m")).alias("nulls"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def numeric_profile(prices: DataFrame) -> DataFrame:
    """Minimum, maximum, mean, exact median, standard deviation, rows and NULLs of
    the five numeric price fields.

    One aggregate pass gives everything but the medians, plus approximate
    quantiles just below and above the middle; the exact medians then come
    from a radix selection over that narrow range, counting the values below
    it (see :mod:`quotelake.operators.quantiles`).
    """
    wide = _numeric_aggregates(prices, hint_accuracy=HINT_ACCURACY)
    stats = wide.collect()[0]
    ranks, bounds, hints = {}, {}, {}
    for name, col, _places in NUMERIC_FIELDS:
        m = stats[f"{name}_m"]
        if m:
            scale = _field_scale(col)
            ranks[name] = median_ranks(m)
            bounds[name] = (int(stats[f"{name}_min"] * 10**scale), int(stats[f"{name}_max"] * 10**scale))
            lo, hi = stats[f"{name}_hint"]
            for r in ranks[name]:
                hints[(name, r)] = (int(lo * 10**scale), int(hi * 10**scale))
    values = prices.select(
        F.inline(
            F.array(*[F.struct(F.lit(name).alias("key"), _units(col, _field_scale(col)).alias("u"))
                      for name, col, _ in NUMERIC_FIELDS])
        )
    ).filter(F.col("u").isNotNull())
    picked = select_ranks(values, ranks, bounds, hints=hints) if ranks else {}
    medians = {}
    for name, col, places in NUMERIC_FIELDS:
        if name not in ranks:
            medians[name] = F.lit(None).cast("decimal(24,5)")
            continue
        scale = _field_scale(col)
        total = sum(picked[(name, r)] for r in ranks[name])
        halves = F.lit(total).cast("decimal(38,0)") / F.lit(len(ranks[name]) * 10**scale).cast("decimal(20,0)")
        medians[name] = round_to(halves, places)
    return _profile_rows(wide, medians, "median")


def approx_numeric_profile(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The numeric profile with an approximate median (rank error about m / accuracy)."""
    wide = _numeric_aggregates(prices, approx_accuracy=accuracy)
    return _profile_rows(wide, {name: F.col(f"{name}_med") for name, _c, _p in NUMERIC_FIELDS}, "approx_median")


def symbol_profile(prices: DataFrame) -> DataFrame:
    """Close range and mean, date span and row count per landed symbol (NULL is a group)."""
    return prices.groupBy("symbol").agg(
        F.min("close_price").alias("min_close"),
        F.max("close_price").alias("max_close"),
        round_to(exact_mean("close_price"), 2, "decimal(14,2)").alias("avg_close"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("trading_days"),
    )


def equal_width_histogram(prices: DataFrame, bins: int = 10) -> DataFrame:
    """Closes in ``bins`` equal-width bins between the observed minimum and maximum.

    The two bounds are computed first (one aggregate) and used as literals;
    the bin is exact decimal arithmetic, so the maximum lands in bin bins + 1.
    """
    bounds = prices.agg(F.min("close_price").alias("lo"), F.max("close_price").alias("hi")).collect()[0]
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None or lo == hi:
        binned = prices.withColumn("bin", F.lit(None).cast("int"))
    else:
        lo_c, span = F.lit(lo).cast("decimal(12,4)"), F.lit(hi - lo).cast("decimal(13,4)")
        binned = prices.withColumn("bin", (F.floor((F.col("close_price") - lo_c) * bins / span) + 1).cast("int"))
    agg = binned.groupBy("bin").agg(
        F.min("close_price").alias("from_value"),
        F.max("close_price").alias("to_value"),
        F.count(F.lit(1)).alias("frequency"),
    )
    return _share(agg, "frequency", "pct").select("bin", "from_value", "to_value", "frequency", "pct")


def _power_of_ten(k):
    """10^k as a whole decimal (exact in double up to 10^22)."""
    return F.pow(F.lit(10.0), k).cast("decimal(24,0)")


def log_histogram(prices: DataFrame) -> DataFrame:
    """Volumes by power of ten (digit count - 1); zero, negative and NULL share a NULL bin."""
    digits = F.when(F.col("volume") > 0, F.length(F.col("volume").cast("string")) - 1).cast("int")
    agg = prices.groupBy(digits.alias("log10_bin")).agg(F.count(F.lit(1)).alias("frequency"))
    out = agg.select(
        "log10_bin",
        _power_of_ten(F.col("log10_bin")).alias("from_value"),
        _power_of_ten(F.col("log10_bin") + 1).alias("to_value"),
        "frequency",
    )
    return _share(out, "frequency", "pct").select("log10_bin", "from_value", "to_value", "frequency", "pct")


def return_histogram(history: DataFrame, width: int = 1, low: int = -10, high: int = 10) -> DataFrame:
    """Unrounded daily returns of the staged history in one-percent bins over
    [low, high), with outlier bins 0 (below) and n + 1 (at or above)."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev = F.lag("close_price").over(w)
    ret = pct_change(F.col("close_price"), F.when(prev != 0, prev))
    n_bins = (high - low) // width
    staged = history.select(ret.alias("r")).filter(F.col("r").isNotNull())
    bin_ = (
        F.when(F.col("r") < low, 0)
        .when(F.col("r") >= high, n_bins + 1)
        .otherwise(F.floor((F.col("r") - low) / width) + 1)
        .cast("int")
    )
    return staged.groupBy(bin_.alias("bin")).agg(F.count(F.lit(1)).alias("frequency"))


def candidate_key_check(prices: DataFrame) -> DataFrame:
    """Rows, distinct (symbol, trade_date) pairs (NULL a value) and rows with a NULL part."""
    return prices.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.struct("symbol", "trade_date")).alias("distinct_combinations"),
        F.count_if(F.col("symbol").isNull() | F.col("trade_date").isNull()).alias("nulls"),
    )


def duplicate_keys(prices: DataFrame) -> DataFrame:
    """(symbol, trade_date) groups with more than one landed row."""
    return (
        prices.groupBy("symbol", "trade_date")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def key_uniqueness(overview: DataFrame, members: DataFrame) -> DataFrame:
    """Rows against distinct non-NULL symbols for the overview and the membership."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("total"), F.count_distinct("symbol").alias("distinct_values")).select(
            F.lit(name).alias("table_name"), "total", "distinct_values"
        )

    return one(overview, "company_overview").unionByName(one(members, "index_members"))


def orphan_symbols(prices: DataFrame, overview: DataFrame) -> DataFrame:
    """Distinct landed symbols (NULL included) with no exactly equal overview symbol."""
    landed = prices.select("symbol").distinct()
    known = overview.filter(F.col("symbol").isNotNull()).select(F.col("symbol").alias("_k")).distinct()
    return landed.join(known, F.col("symbol") == F.col("_k"), "left_anti")


def invalid_values(prices: DataFrame) -> DataFrame:
    """Rows with any price <= 0 or a negative volume (NULL is not invalid)."""
    bad = F.col("volume") < 0
    for c in PRICE_COLUMNS:
        bad = bad | (F.col(c) <= 0)
    return prices.agg(F.count_if(F.coalesce(bad, F.lit(False))).alias("non_positive_values"))


def calendar_coverage(history: DataFrame) -> DataFrame:
    """Staged days against the weekdays each symbol's date span implies."""
    agg = history.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"),
        F.datediff(F.max("trade_date"), F.min("trade_date")).cast("int").alias("calendar_day_range"),
    )
    ratio = F.try_divide(
        F.col("days").cast("decimal(20,0)") * 7, F.when(F.col("calendar_day_range") != 0, F.col("calendar_day_range") * 5).cast("decimal(20,0)")
    )
    return agg.withColumn("approx_coverage", round_to(ratio, 4, "decimal(10,4)"))


def time_cardinality(prices: DataFrame) -> DataFrame:
    """Distinct years, quarters, months and days among landed trade dates."""
    dates = prices.filter(F.col("trade_date").isNotNull()).select("trade_date").distinct()
    d = F.col("trade_date")
    return dates.agg(
        F.count_distinct(F.year(d)).alias("years"),
        F.count_distinct(F.year(d), F.quarter(d)).alias("quarters"),
        F.count_distinct(F.year(d), F.month(d)).alias("months"),
        F.count(F.lit(1)).alias("days"),
    )


def hierarchy_counts(overview: DataFrame) -> DataFrame:
    """Overview rows per sector > industry with sector subtotals and a grand total."""
    return overview.rollup("sector", "industry").agg(
        F.grouping("sector").cast("int").alias("g_sector"),
        F.grouping("industry").cast("int").alias("g_industry"),
        F.count(F.lit(1)).alias("companies"),
    ).select("g_sector", "g_industry", "sector", "industry", "companies")
