"""Small exact cases: hand-made series whose measures and patterns are known."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.functions import title_case
from quotelake.operators import analytics as A
from quotelake.operators import dimensions as D
from quotelake.operators import facts as FT
from quotelake.operators import history as H
from quotelake.operators import indicators as IND
from quotelake.operators import patterns as P
from quotelake.operators import profiling as PR

from .helpers import days, price_rows, series_rows, star_rows

V = [20, 19, 18, 17, 16, 17, 18, 19, 20, 20]
RAMP = list(range(100, 121))


def _col(df, name, order="trade_date"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_daily_return_of_v(spark):
    hist = H.merge_price_history(series_rows(spark, "V", V))
    got = _col(IND.daily_return(IND.price_series(hist)), "daily_return_pct")
    want = [None, "-5.0000", "-5.2632", "-5.5556", "-5.8824", "6.2500", "5.8824", "5.5556", "5.2632", "0.0000"]
    assert got == [None if w is None else Decimal(w) for w in want]


def test_ema_of_v(spark):
    hist = H.merge_price_history(series_rows(spark, "V", V))
    rows = IND.price_series(hist).withColumn("company_key", F.lit(1).cast("long")).withColumn(
        "date_key", F.date_format("trade_date", "yyyyMMdd").cast("int")
    )
    got = _col(IND.with_ema(rows), "ema_20")
    want = ["20.0000", "19.9048", "19.7234", "19.4640", "19.1341", "18.9308", "18.8422", "18.8572", "18.9661", "19.0645"]
    assert got == [Decimal(w) for w in want]


def test_ramp_measures(spark):
    hist = H.merge_price_history(series_rows(spark, "R", RAMP))
    rows = IND.with_measures(IND.price_series(hist)).orderBy("trade_date").collect()
    assert all(r["sma_20"] is None and r["volatility_20"] is None for r in rows[:19])
    assert (rows[19]["daily_return_pct"], rows[19]["sma_20"], rows[19]["volatility_20"]) == (
        Decimal("0.8475"), Decimal("109.5000"), Decimal("0.0476"))
    assert (rows[20]["daily_return_pct"], rows[20]["sma_20"], rows[20]["volatility_20"]) == (
        Decimal("0.8403"), Decimal("110.5000"), Decimal("0.0496"))
    keyed = IND.price_series(hist).withColumn("company_key", F.lit(7).cast("long")).withColumn(
        "date_key", F.date_format("trade_date", "yyyyMMdd").cast("int"))
    ema = _col(IND.with_ema(keyed), "ema_20")
    assert ema[19] == Decimal("110.9187") and ema[20] == Decimal("111.7835")


def test_streaks_and_recoveries_of_v(spark):
    star = star_rows(spark, "V", V)
    d = days(len(V))
    bull = {(r["start_date"], r["end_date"], r["streak_days"], r["streak_gain_pct"]) for r in P.bullish_streaks(star).collect()}
    assert bull == {(d[5], d[8], 4, Decimal("17.65")), (d[6], d[8], 3, Decimal("11.11"))}
    bear = {(r["start_date"], r["end_date"], r["streak_loss_pct"]) for r in P.bearish_streaks(star).collect()}
    assert bear == {(d[1], d[4], Decimal("-15.79")), (d[2], d[4], Decimal("-11.11"))}
    v = {(r["decline_start"], r["bottom"], r["rebound_end"], r["decline_pct"], r["rebound_pct"])
         for r in P.v_recoveries(star).collect()}
    assert v == {(d[1], d[4], d[8], Decimal("-15.79"), Decimal("25.00")),
                 (d[2], d[4], d[8], Decimal("-11.11"), Decimal("25.00"))}
    longest = {(r["direction"], r["start_date"], r["streak_days"]) for r in P.longest_streaks(star).collect()}
    assert longest == {("DOWN", d[1], 4), ("UP", d[5], 4)}


def test_drawdown_of_v(spark):
    rows = A.max_drawdown(star_rows(spark, "V", V)).collect()
    assert [(r["max_drawdown_pct"], r["max_drawdown_date"]) for r in rows] == [(Decimal("-20.00"), days(5)[4])]


def test_never_falling_series_reports_every_date(spark):
    rows = A.max_drawdown(star_rows(spark, "U", [1, 2, 3])).collect()
    assert sorted(r["max_drawdown_date"] for r in rows) == days(3)
    assert {r["max_drawdown_pct"] for r in rows} == {Decimal("0.00")}


def test_crosses(spark):
    star = star_rows(spark, "X", [1, 1, 1], sma=[10, 11, 9], ema=[10, 10, 10])
    d = days(3)
    assert [r["cross_date"] for r in P.golden_cross(star).collect()] == [d[1]]
    assert [r["cross_date"] for r in P.death_cross(star).collect()] == [d[2]]


def test_gap_threshold_is_exact(spark):
    star = star_rows(spark, "G", [100, 100, 100])
    star = star.withColumn(
        "open_price",
        F.when(F.col("full_date") == F.lit(days(3)[1]), F.lit(Decimal("102")))
        .when(F.col("full_date") == F.lit(days(3)[2]), F.lit(Decimal("102.001")))
        .otherwise(F.col("open_price")).cast("decimal(12,4)"),
    )
    rows = A.gap_up_days(star).collect()
    assert [(r["gap_date"], r["gap_pct"]) for r in rows] == [(days(3)[2], Decimal("2.00"))]


def test_title_case(spark):
    df = spark.createDataFrame([("COCA-COLA co",), ("amazon.com inc",), ("ÉCOLE d'été",), (None,)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Coca-Cola Co", "Amazon.Com Inc", "École D'Été", None]


def test_calendar_edge(spark):
    hist = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 12, 31),)], "trade_date date")
    rows = D.build_dim_date(hist).orderBy("full_date").collect()
    first, last = rows
    assert (first["day_of_week"], first["day_name"], first["week_of_year"], first["year_num"], first["month_name"]) == (
        1, "Lunes", 1, 2024, "Diciembre")
    assert (first["date_key"], first["is_month_end"], last["is_month_end"], last["is_year_end"]) == (20241230, "N", "Y", "Y")


def test_stored_row_wins(spark):
    rows = price_rows(spark, [
        (1, 1, "S", dt.date(2024, 1, 2), 10, 10, 10, 10, 5, dt.datetime(2024, 1, 3), "a"),
        (2, 1, "S", dt.date(2024, 1, 2), 11, 11, 11, 11, 5, dt.datetime(2024, 1, 4), "b"),
        (2, 1, "S", dt.date(2024, 1, 2), 11, 11, 11, 11, 5, dt.datetime(2024, 1, 4), "b"),
        (3, 1, None, dt.date(2024, 1, 2), 12, 12, 12, 12, 5, dt.datetime(2024, 1, 1), "c"),
    ])
    hist = H.merge_price_history(rows).collect()
    assert [(r["symbol"], r["close_price"], r["delivery_id"]) for r in hist] == [("S", Decimal("10.0000"), 1)]
    ignored = H.ignored_restatements(rows).collect()
    assert [(r["delivery_id"], r["stored_close"], r["sent_close"]) for r in ignored] == [
        (2, Decimal("10.0000"), Decimal("11.0000"))]


def test_histogram_edges(spark):
    closes = [100, 100.3, 101]
    rows = price_rows(spark, [(1, i, "S", days(3)[i], c, c, c, c, v, dt.datetime(2024, 1, 1), "x")
                              for i, (c, v) in enumerate(zip(closes, [0, 999, 1000]))])
    assert sorted(r["bin"] for r in PR.equal_width_histogram(rows).collect()) == [1, 4, 11]
    bins = {r["log10_bin"] for r in PR.log_histogram(rows).collect()}
    assert bins == {None, 2, 3}


def test_traded_value_figures(spark):
    star = star_rows(spark, "T", [1, 1, 1]).withColumn(
        "traded_value", (F.row_number().over(Window.orderBy("full_date")).cast("long") * 1_000_000_000).cast("decimal(20,2)"))
    assert A.sector_ranking(star).collect()[0]["total_value_billions"] == Decimal("3.0000")
    assert A.sector_ranking(star, value="sum").collect()[0]["total_value_billions"] == Decimal("6.0000")


def test_sector_change_restarts_ema_and_keeps_sma(spark):
    closes = [10 + (i % 7) for i in range(40)]
    start = dt.date(2024, 2, 1)
    lines = series_rows(spark, "AAA", closes, start=start)
    profiles = spark.createDataFrame(
        [
            (dt.date(2016, 1, 4), "AAA", "Alpha Inc", "NYSE", "Technology", "Software", "USA", "1", "", dt.datetime(2016, 1, 4)),
            (dt.date(2024, 3, 1), "AAA", "Alpha Inc", "NYSE", "Energy", "Software", "USA", "1", "", dt.datetime(2024, 3, 1)),
        ],
        "snapshot_date date, symbol string, company_name string, exchange string, sector string, industry string, "
        "country string, market_cap string, description string, fetched_at timestamp",
    )
    members = spark.createDataFrame([], "symbol string, security_name string, gics_sector string, "
                                        "gics_sub_industry string, hq_location string, date_added string, cik string, "
                                        "founded string, load_ts timestamp")
    wh = FT.build_warehouse(lines, profiles, members)
    dim = {r["valid_from"]: r for r in wh.dim_company.collect()}
    assert dim[dt.date(1900, 1, 1)]["valid_to"] == dt.date(2024, 2, 29)
    assert dim[dt.date(2024, 3, 1)]["is_current"] == "Y"
    star = wh.star.orderBy("full_date").collect()
    first_new = next(r for r in star if r["full_date"] == dt.date(2024, 3, 1))
    before = next(r for r in star if r["full_date"] == dt.date(2024, 2, 29))
    assert first_new["ema_20"] == first_new["close_price"]
    assert first_new["sma_20"] is not None and before["sma_20"] is not None


def test_append_to_history_keeps_stored_rows(spark):
    stored = H.merge_price_history(price_rows(spark, [
        (1, 1, "S", dt.date(2024, 1, 2), 10, 10, 10, 10, 5, dt.datetime(2024, 1, 3), "a"),
    ]))
    batch = price_rows(spark, [
        (2, 1, "S", dt.date(2024, 1, 2), 11, 11, 11, 11, 5, dt.datetime(2023, 1, 1), "b"),
        (2, 2, "S", dt.date(2024, 1, 3), 12, 12, 12, 12, 5, dt.datetime(2023, 1, 1), "b"),
        (2, 3, None, dt.date(2024, 1, 3), 12, 12, 12, 12, 5, dt.datetime(2023, 1, 1), "b"),
    ])
    merged = {r["trade_date"]: r["close_price"] for r in H.append_to_history(stored, batch).collect()}
    assert merged == {dt.date(2024, 1, 2): Decimal("10.0000"), dt.date(2024, 1, 3): Decimal("12.0000")}
    assert sorted(H.append_to_history(stored, batch.limit(0)).collect()) == sorted(stored.collect())
    universe = spark.createDataFrame([("S",)], "symbol string")
    assert H.restrict_to_universe(batch, universe).count() == 2
