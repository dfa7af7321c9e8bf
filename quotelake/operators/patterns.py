"""Row-pattern detection on close prices: streaks, V-shaped recoveries and crosses.

Each row after a symbol's first is *up*, *down* or *flat* against the
previous close.  A *run* is a maximal stretch of rows with the same
direction.  Matches start at every row that has enough rows of its run left,
so they overlap, as a greedy row-pattern matcher resuming after each match
start would report them.

Everything is a chain of windows that go backwards through each symbol's days, so
the whole detection needs a single shuffle and a single sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions import pct_change, round_to
from quotelake.operators.facts import current_only

UP, DOWN, FLAT = 1, -1, 0


def _backwards(key: str = "symbol", order: str = "full_date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(F.col(order).desc())


def _at_run_end(value: Column, w: WindowSpec) -> Column:
    """``value`` of the last row of each row's run: going backwards, the latest end met."""
    return F.last(F.when(F.col("is_end"), value), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))


def classify_runs(series: DataFrame, key: str = "symbol", order: str = "full_date", price: str = "close_price") -> DataFrame:
    """Add ``dir``, ``is_start`` and ``is_end`` (first and last row of a run), ``rows_left``
    (this row to the run end, inclusive), ``run_end`` (date) and ``run_end_price`` to each row."""
    w = _backwards(key, order)
    before = F.lead(price).over(w)
    direction = (
        F.when(before.isNull(), F.lit(None))
        .when(F.col(price) > before, F.lit(UP))
        .when(F.col(price) < before, F.lit(DOWN))
        .otherwise(F.lit(FLAT))
    )
    directed = series.withColumn("dir", direction.cast("int")).withColumn("_place", F.row_number().over(w))
    # The first row has no direction and the rows beyond either end have none too.
    bounded = directed.select(
        "*",
        (~F.col("dir").eqNullSafe(F.lead("dir").over(w)) | F.col("dir").isNull()).alias("is_start"),
        (~F.col("dir").eqNullSafe(F.lag("dir").over(w)) | F.col("dir").isNull()).alias("is_end"),
    )
    end = _at_run_end(F.struct(F.col("_place"), F.col(order).alias("day"), F.col(price).alias("price")), w)
    return bounded.withColumn("_end", end).select(
        *series.columns,
        "dir",
        "is_start",
        "is_end",
        (F.col("_place") - F.col("_end._place") + 1).alias("rows_left"),
        F.col("_end.day").alias("run_end"),
        F.col("_end.price").alias("run_end_price"),
    )


def _streaks(star: DataFrame, direction: int, pct_name: str, min_rows: int = 3) -> DataFrame:
    runs = classify_runs(current_only(star).select("symbol", "full_date", "close_price"))
    return runs.filter((F.col("dir") == direction) & (F.col("rows_left") >= min_rows)).select(
        "symbol",
        F.col("full_date").alias("start_date"),
        F.col("run_end").alias("end_date"),
        F.col("rows_left").cast("int").alias("streak_days"),
        F.col("close_price").alias("start_price"),
        F.col("run_end_price").alias("end_price"),
        round_to(pct_change(F.col("run_end_price"), F.col("close_price")), 2, "decimal(10,2)").alias(pct_name),
    )


def bullish_streaks(star: DataFrame, min_rows: int = 3) -> DataFrame:
    """Runs of ``min_rows`` or more strictly rising closes, one match per possible start."""
    return _streaks(star, UP, "streak_gain_pct", min_rows)


def bearish_streaks(star: DataFrame, min_rows: int = 3) -> DataFrame:
    """Runs of ``min_rows`` or more strictly falling closes, one match per possible start."""
    return _streaks(star, DOWN, "streak_loss_pct", min_rows)


def longest_streaks(star: DataFrame, min_rows: int = 3) -> DataFrame:
    """Each rising or falling run of ``min_rows`` or more rows once, as its longest match."""
    runs = classify_runs(current_only(star).select("symbol", "full_date", "close_price"))
    return runs.filter(
        F.col("dir").isin(UP, DOWN) & F.col("is_start") & (F.col("rows_left") >= min_rows)
    ).select(
        "symbol",
        F.when(F.col("dir") == UP, "UP").otherwise("DOWN").alias("direction"),
        F.col("full_date").alias("start_date"),
        F.col("run_end").alias("end_date"),
        F.col("rows_left").cast("int").alias("streak_days"),
        F.col("close_price").alias("start_price"),
        F.col("run_end_price").alias("end_price"),
        round_to(pct_change(F.col("run_end_price"), F.col("close_price")), 2, "decimal(10,2)").alias("change_pct"),
    )


def v_recoveries(star: DataFrame, min_rows: int = 3) -> DataFrame:
    """Falls of ``min_rows`` or more rows followed at once by rises of ``min_rows`` or more.

    The next run's direction, length and end are those of its first row, which
    follows the last row of each run.
    """
    runs = classify_runs(current_only(star).select("symbol", "full_date", "close_price"))
    w = _backwards()
    after = runs.withColumn("_next", F.struct(*[F.lag(c).over(w).alias(c) for c in ("dir", "rows_left", "run_end", "run_end_price")]))
    spread = after.withColumn("_next_run", _at_run_end(F.col("_next"), w))
    return spread.filter(
        (F.col("dir") == DOWN)
        & (F.col("rows_left") >= min_rows)
        & (F.col("_next_run.dir") == UP)
        & (F.col("_next_run.rows_left") >= min_rows)
    ).select(
        "symbol",
        F.col("full_date").alias("decline_start"),
        F.col("run_end").alias("bottom"),
        F.col("_next_run.run_end").alias("rebound_end"),
        F.col("close_price").alias("previous_peak_price"),
        F.col("run_end_price").alias("bottom_price"),
        F.col("_next_run.run_end_price").alias("rebound_price"),
        round_to(pct_change(F.col("run_end_price"), F.col("close_price")), 2, "decimal(10,2)").alias("decline_pct"),
        round_to(pct_change(F.col("_next_run.run_end_price"), F.col("run_end_price")), 2, "decimal(10,2)").alias(
            "rebound_pct"
        ),
    )


def _crosses(star: DataFrame, golden: bool) -> DataFrame:
    rows = current_only(star).filter(F.col("sma_20").isNotNull() & F.col("ema_20").isNotNull())
    w = Window.partitionBy("symbol").orderBy("full_date")
    prev_sma, prev_ema = F.lag("sma_20").over(w), F.lag("ema_20").over(w)
    staged = rows.select("symbol", "full_date", "sma_20", "ema_20", "close_price", prev_sma.alias("_ps"), prev_ema.alias("_pe"))
    if golden:
        cond = (F.col("_ps") <= F.col("_pe")) & (F.col("sma_20") > F.col("ema_20"))
    else:
        cond = (F.col("_ps") >= F.col("_pe")) & (F.col("sma_20") < F.col("ema_20"))
    return staged.filter(cond).select(
        "symbol",
        F.col("full_date").alias("cross_date"),
        F.col("sma_20").alias("sma_at_cross"),
        F.col("ema_20").alias("ema_at_cross"),
        F.col("close_price").alias("close_at_cross"),
    )


def golden_cross(star: DataFrame) -> DataFrame:
    """Days when the 20-day simple average rises above the exponential average."""
    return _crosses(star, golden=True)


def death_cross(star: DataFrame) -> DataFrame:
    """Days when the 20-day simple average falls below the exponential average."""
    return _crosses(star, golden=False)
