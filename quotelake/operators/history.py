"""Staged price history: folding landed lines into one row per symbol and day.

The landed table repeats lines (files that landed twice, updates that re-send
the last days of the previous file, restatements).  The earliest stored row
wins.  Lines are aggregated by symbol and day, so a symbol whose lines are re-sent
many times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.schemas import PRICE_COLUMNS

HISTORY_COLUMNS = [
    "symbol",
    "trade_date",
    *PRICE_COLUMNS,
    "volume",
    "load_ts",
    "source_name",
    "delivery_id",
]

# Order in which competing lines are ranked: the smallest wins.
WINNER_ORDER = ["load_ts", "delivery_id", "line_no"]

_VALUE_COLUMNS = [*PRICE_COLUMNS, "volume", "source_name"]


def keyed_rows(rows: DataFrame) -> DataFrame:
    """Landed lines whose symbol and trade date are both present."""
    return rows.filter(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())


def winning_lines(rows: DataFrame) -> DataFrame:
    """Per (symbol, trade_date), the line with the smallest (load_ts, delivery_id, line_no).

    Lines equal in (delivery_id, line_no) are copies, so they tie on the whole
    ranking and any of them is the same winner.  The ``min`` of a struct needs
    sorted input, so lines are dealt out by symbol and day first: then only one sort
    is left, of the small parts after the shuffle and not of whole input files.  A
    symbol whose lines are re-sent many times spreads over all its days.
    """
    winner = F.min(F.struct(*[F.col(c) for c in WINNER_ORDER + _VALUE_COLUMNS])).alias("w")
    return (
        keyed_rows(rows)
        .repartition("symbol", "trade_date")
        .groupBy("symbol", "trade_date")
        .agg(winner)
        .select("symbol", "trade_date", "w.*")
    )


def merge_price_history(rows: DataFrame) -> DataFrame:
    """One staged row per (symbol, trade_date); the earliest stored line wins,
    its columns unchanged, and later re-sends or restatements never replace it."""
    return winning_lines(rows).select(*HISTORY_COLUMNS)


def append_to_history(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add a batch of landed lines to a stored history; a stored row always wins.

    ``existing`` has the staged history columns, ``incoming`` the landed line
    columns.  New (symbol, trade_date) keys take the incoming winner; keys
    already stored keep their row, even when the batch restates it.  An empty
    batch leaves the history unchanged.
    """
    stored = existing.select(F.lit(0).alias("_batch"), *HISTORY_COLUMNS, F.lit(0).cast("int").alias("line_no"))
    batch = keyed_rows(incoming).select(F.lit(1).alias("_batch"), *HISTORY_COLUMNS, "line_no")
    order = ["_batch", *WINNER_ORDER]
    winner = F.min(F.struct(*[F.col(c) for c in order + _VALUE_COLUMNS])).alias("w")
    return (
        stored.unionByName(batch)
        .groupBy("symbol", "trade_date")
        .agg(winner)
        .select("symbol", "trade_date", "w.*")
        .select(*HISTORY_COLUMNS)
    )


def restrict_to_universe(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep the lines of the configured symbols (a one-column ``symbol`` frame)."""
    return rows.join(symbols.select("symbol").distinct(), "symbol", "left_semi")


def stamp_audit_columns(rows: DataFrame, load_ts, source_name: str | None = None) -> DataFrame:
    """Add the load time (and, when given, the source name) chosen by the caller."""
    out = rows.withColumn("load_ts", F.lit(load_ts).cast("timestamp"))
    return out.withColumn("source_name", F.lit(source_name).cast("string")) if source_name is not None else out


def scan_staged_prices(history: DataFrame) -> DataFrame:
    """The staged history newest first (trade_date descending, then symbol)."""
    return history.select("symbol", "trade_date", *PRICE_COLUMNS, "volume").orderBy(
        F.col("trade_date").desc_nulls_last(), F.col("symbol").asc_nulls_last()
    )


def price_watermarks(history: DataFrame, profile_symbols: DataFrame, as_of) -> DataFrame:
    """Latest stored date per symbol and the date to fetch from next.

    ``profile_symbols`` holds one column ``symbol``; symbols found only there
    have no history and need a full load (NULL dates, stale).
    """
    as_of_col = F.lit(as_of).cast("date")
    latest = history.groupBy("symbol").agg(F.max("trade_date").alias("last_date"))
    known = profile_symbols.filter(F.col("symbol").isNotNull()).select("symbol").distinct()
    return (
        latest.join(known, "symbol", "full")
        .select(
            "symbol",
            "last_date",
            F.date_add("last_date", 1).alias("next_start"),
            F.coalesce(F.col("last_date") < as_of_col, F.lit(True)).alias("is_stale"),
        )
    )


def ignored_restatements(rows: DataFrame) -> DataFrame:
    """Lines that lost to the stored row of their key and carry different values.

    Exact copies of a line count once.  The distinct lines are joined to the
    winners on (symbol, trade_date); the winner side has one row per key, and
    adaptive skew handling splits a hot key on the landed side.  NULL equals
    NULL when values are compared.
    """
    lines = keyed_rows(rows).dropDuplicates(["delivery_id", "line_no"])
    winners = winning_lines(rows).select(
        "symbol",
        "trade_date",
        *[F.col(c).alias(f"s_{c}") for c in [*PRICE_COLUMNS, "volume", "delivery_id", "line_no"]],
    )
    differs = None
    for c in [*PRICE_COLUMNS, "volume"]:
        term = ~F.col(c).eqNullSafe(F.col(f"s_{c}"))
        differs = term if differs is None else (differs | term)
    is_winner = (F.col("delivery_id") == F.col("s_delivery_id")) & (F.col("line_no") == F.col("s_line_no"))
    return (
        lines.join(winners, ["symbol", "trade_date"])
        .filter(~is_winner & differs)
        .select(
            "delivery_id",
            "line_no",
            "symbol",
            "trade_date",
            "load_ts",
            F.col("s_close_price").alias("stored_close"),
            F.col("close_price").alias("sent_close"),
        )
    )


def late_arrivals(history: DataFrame) -> DataFrame:
    """Staged days stored after a later trading day of the same symbol.

    A row is late when a row with a greater trade_date has a smaller load_ts;
    first_later_load_ts is the smallest load_ts among the rows with a greater
    trade_date: a running minimum over the rows after this one, per symbol,
    computed as a growing frame in descending date order (linear work).  The
    staged history has one row per symbol and day, so a window partition is
    bounded by the calendar, not by the landing volume.
    """
    after = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        history.select("symbol", "trade_date", "load_ts")
        .withColumn("first_later_load_ts", F.min("load_ts").over(after))
        .filter(F.col("first_later_load_ts") < F.col("load_ts"))
    )


def resume_history(stored: DataFrame, files: DataFrame) -> DataFrame:
    """A stored history brought up to date from price files, with ``is_new`` for the added rows.

    ``files`` holds the lines of the files (payload_id, line_no, fetched_at and the
    staged columns).  Files count in the order of (fetched_at, payload_id), and each adds
    only days after the latest one that its symbol has by then.  As that is the greatest
    day stored or in any earlier file, a running maximum replaces the loop over files.
    Of equal days within a file the first line counts.  Applying files again adds nothing.
    """
    lines = keyed_rows(files)
    ends = lines.groupBy("symbol", "fetched_at", "payload_id").agg(F.max("trade_date").alias("end"))
    earlier = Window.partitionBy("symbol").orderBy("fetched_at", "payload_id").rowsBetween(Window.unboundedPreceding, -1)
    known = stored.groupBy("symbol").agg(F.max("trade_date").alias("stored_end"))
    # greatest() skips NULLs: no day is known before a new symbol's first file.
    marks = ends.withColumn("before", F.max("end").over(earlier)).join(known, "symbol", "left")
    marks = marks.select("symbol", "payload_id", F.greatest("before", "stored_end").alias("known_until"))
    fresh = lines.join(marks, ["symbol", "payload_id"]).filter("known_until is null or trade_date > known_until")
    values = F.struct("line_no", *PRICE_COLUMNS, "volume", "load_ts", "source_name")
    added = fresh.groupBy("symbol", "trade_date").agg(F.min(values).alias("w")).select("symbol", "trade_date", "w.*").drop("line_no")
    columns = ["symbol", "trade_date", *PRICE_COLUMNS, "volume", "load_ts", "source_name"]
    return stored.select(*columns, F.lit(False).alias("is_new")).unionByName(added.select(*columns, F.lit(True).alias("is_new")))


def backfill_plan(history: DataFrame) -> DataFrame:
    """Runs of trading days that each symbol lacks between its first and last staged day.

    A trading day is a weekday on which any symbol has a row.  Trading days are
    numbered, so a gap shows as a jump between a symbol's neighbouring numbers, and
    weekends and holidays never break a run; no missing day is listed on the way.
    """
    weekday = F.weekday("trade_date") < 5
    # One row for each day of the calendar.
    number = F.sum(weekday.cast("long")).over(Window.orderBy("trade_date"))
    days = history.select("trade_date").distinct().select("trade_date", number.alias("number"), weekday.alias("trading"))
    by_symbol = Window.partitionBy("symbol").orderBy("trade_date")
    rows = history.select("symbol", "trade_date").join(F.broadcast(days), "trade_date")
    rows = rows.select("*", F.lag("number").over(by_symbol).isNull().alias("opens"), F.lead("number").over(by_symbol).isNull().alias("closes"))
    # A weekend day is no trading day; at either end it stands for the trading day beyond it.
    place = F.when(F.col("trading") | F.col("opens"), F.col("number")).when(F.col("closes"), F.col("number") + 1)
    placed = rows.select("symbol", "trade_date", place.alias("place")).filter("place is not null")
    gaps = placed.withColumn("before", F.lag("place").over(by_symbol)).filter("place - before > 1")
    trading = days.filter("trading")
    first = trading.select((F.col("number") - 1).alias("before"), F.col("trade_date").alias("gap_start"))
    last = trading.select((F.col("number") + 1).alias("place"), F.col("trade_date").alias("gap_end"))
    found = gaps.join(F.broadcast(first), "before").join(F.broadcast(last), "place")
    return found.select("symbol", "gap_start", "gap_end", (F.col("place") - F.col("before") - 1).alias("missing_days"))
