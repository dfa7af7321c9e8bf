"""Distributed algorithms checked against brute-force versions on small random inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.operators import analytics as A
from quotelake.operators import history as H
from quotelake.operators import profiling as PR
from quotelake.operators.quantiles import median_ranks, select_ranks

from .helpers import days, price_rows


def _returns(spark, seed=3, symbols=9, n_days=160):
    rnd = random.Random(seed)
    rows = []
    for s in range(symbols):
        for d in days(n_days):
            if rnd.random() < 0.15:
                continue
            if s == 0:
                r = Decimal("1.0000")  # a constant series: correlation NULL
            elif s == 1 and rnd.random() < 0.05:
                r = Decimal("98765.4321")  # an extreme return
            else:
                r = Decimal(rnd.randint(-50000, 50000)) / 10000
            rows.append((f"S{s}", "Tech" if s % 2 else "Energy", d, r))
    return spark.createDataFrame(rows, "symbol string, sector string, full_date date, daily_return_pct decimal(10,4)")


def _brute_pairs(rows, min_days, same_sector):
    by = {}
    for sym, sector, d, r in rows:
        by.setdefault(sym, {})[d] = (sector, r)
    out = {}
    names = sorted(by)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            sa, sb = next(iter(by[a].values()))[0], next(iter(by[b].values()))[0]
            if same_sector and sa != sb:
                continue
            common = sorted(set(by[a]) & set(by[b]))
            if len(common) < min_days:
                continue
            x = [int(by[a][d][1] * 10000) for d in common]
            y = [int(by[b][d][1] * 10000) for d in common]
            n = len(common)
            cov = n * sum(p * q for p, q in zip(x, y)) - sum(x) * sum(y)
            vx, vy = n * sum(p * p for p in x) - sum(x) ** 2, n * sum(q * q for q in y) - sum(y) ** 2
            corr = None if vx == 0 or vy == 0 else round(Decimal(repr(cov / (math.sqrt(vx) * math.sqrt(vy)))), 4)
            out[(a, b)] = (n, corr)
    return out


def test_radix_selection_finds_exact_ranks(spark):
    rnd = np.random.default_rng(11)
    values = np.concatenate([rnd.integers(-10**12, 10**12, 3000), np.full(2000, 7), rnd.integers(0, 5, 500)])
    df = spark.createDataFrame([("k", int(v)) for v in values], "key string, u long")
    ordered = np.sort(values)
    ranks = [1, 2500, 2501, 4000, len(values)]
    got = select_ranks(df, {"k": ranks}, {"k": (int(values.min()), int(values.max()))}, buckets=64)
    assert [got[("k", r)] for r in ranks] == [int(ordered[r - 1]) for r in ranks]
    assert median_ranks(5) == [3] and median_ranks(4) == [2, 3]


def test_numeric_profile_median_and_approx_bound(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(801):
        c = None if i % 50 == 0 else round(rnd.uniform(1, 500), 4)
        v = None if i % 70 == 0 else rnd.randint(-5, 10**9)
        rows.append((1, i, "S", dt.date(2024, 1, 1), c, c, c, c, v, dt.datetime(2024, 1, 1), "x"))
    df = price_rows(spark, rows)
    prof = {r["field"]: r for r in PR.numeric_profile(df).collect()}
    closes = sorted(Decimal(str(r[7])) for r in rows if r[7] is not None)
    m = len(closes)
    exact = (closes[(m - 1) // 2] + closes[m // 2]) / 2
    assert prof["CLOSE_PRICE"]["median"] == exact.quantize(Decimal("0.00001"))
    vols = sorted(r[8] for r in rows if r[8] is not None)
    mv = len(vols)
    assert prof["VOLUME"]["median"] == (Decimal(vols[(mv - 1) // 2] + vols[mv // 2]) / 2).quantize(Decimal("0.01"))
    assert prof["VOLUME"]["nulls"] == sum(1 for r in rows if r[8] is None)
    approx = {r["field"]: r for r in PR.approx_numeric_profile(df).collect()}
    value = approx["CLOSE_PRICE"]["approx_median"]
    positions = [i + 1 for i, c in enumerate(closes) if c == value]
    target = math.ceil(m / 2)
    assert positions and min(abs(p - target) for p in positions) <= math.ceil(0.001 * m)


def test_merge_is_independent_of_order_and_partitioning(spark):
    rnd = random.Random(9)
    rows = []
    for k in range(400):
        sym, d = f"S{k % 7}", dt.date(2024, 1, 1) + dt.timedelta(days=k % 37)
        ts = dt.datetime(2024, 3, 1) + dt.timedelta(hours=rnd.randint(0, 50))
        c = rnd.randint(1, 100)
        rows.append((rnd.randint(1, 30), k, sym, d, c, c, c, c, 10, ts, "x"))
    a = H.merge_price_history(price_rows(spark, rows)).collect()
    rnd.shuffle(rows)
    b = H.merge_price_history(price_rows(spark, rows).repartition(13)).collect()
    assert sorted(a) == sorted(b)


def test_sector_momentum_matches_a_plain_window(spark):
    rnd = random.Random(4)
    data = []
    for sym, sector in [("A", "X"), ("B", "X"), ("C", "X"), ("D", "Y")]:
        for d in days(90):
            if rnd.random() < 0.2:
                continue
            data.append((sym, "N", sector, "I", "Y", d, d.year, 1, d.month, Decimal(1), Decimal(1),
                         rnd.randint(0, 3) * 1000, None, Decimal(rnd.randint(-900, 900)) / 100, None, None, None, 1))
    star = spark.createDataFrame(data, (
        "symbol string, company_name string, sector string, industry string, is_current string, full_date date, "
        "year_num int, quarter_num int, month_num int, open_price decimal(12,4), close_price decimal(12,4), "
        "volume bigint, traded_value decimal(20,2), daily_return_pct decimal(10,4), sma_20 decimal(12,4), "
        "ema_20 decimal(12,4), volatility_20 decimal(10,4), company_key bigint"))
    got = {(r["sector"], r["symbol"], r["full_date"]): (r["momentum_60d"], r["sector_rank"])
           for r in A.sector_momentum(star, n=20, chunk=37).collect()}
    one_chunk = {(r["sector"], r["symbol"], r["full_date"]): (r["momentum_60d"], r["sector_rank"])
                 for r in A.sector_momentum(star, n=20).collect()}
    assert got == one_chunk
    frame = Window.partitionBy("sector").orderBy("full_date", "symbol").rowsBetween(-19, 0)
    w = F.col("daily_return_pct") * F.col("volume")
    plain = star.select(
        "sector", "symbol", "full_date", F.count(F.lit(1)).over(frame).alias("n"),
        F.try_divide(F.sum(w).over(frame), F.when(F.sum("volume").over(frame) != 0, F.sum("volume").over(frame))
                     .cast("decimal(38,0)")).alias("m"),
    ).filter("n = 20")
    ranked = plain.withColumn("r", F.rank().over(Window.partitionBy("full_date").orderBy(F.col("m").desc_nulls_first())))
    want = {(r["sector"], r["symbol"], r["full_date"]): (None if r["m"] is None else round(r["m"], 6), r["r"])
            for r in ranked.collect()}
    assert got == want


def test_rolling_extremes_match_sliding_frames(spark):
    from .helpers import star_rows

    rnd = random.Random(8)
    closes = [rnd.randint(1, 50) for _ in range(40)]
    star = star_rows(spark, "R", closes)
    for n in (1, 2, 3, 7, 40, 60):
        got = [(r["high_52w"], r["low_52w"]) for r in A.rolling_high_low(star, n).orderBy("full_date").collect()]
        want = [(Decimal(max(closes[max(0, i - n + 1):i + 1])), Decimal(min(closes[max(0, i - n + 1):i + 1])))
                for i in range(len(closes))]
        assert got == want, n


def test_approx_symbol_medians_within_rank_bound(spark, sf001):
    from quotelake.plans import jobs

    approx = {r["symbol"]: (r["n"], r["approx_median_close"]) for r in jobs.approx_symbol_medians(spark, sf001).collect()}
    closes = {}
    for r in jobs.staged_history(spark, sf001).select("symbol", "close_price").collect():
        if r["close_price"] is not None:
            closes.setdefault(r["symbol"], []).append(r["close_price"])
    assert set(approx) == set(closes)
    for sym, values in closes.items():
        values.sort()
        n, value = approx[sym]
        assert n == len(values)
        positions = [i + 1 for i, v in enumerate(values) if v == value]
        assert positions and min(abs(p - math.ceil(n / 2)) for p in positions) <= max(1, math.ceil(0.01 * n)), sym


def _runs_brute(closes, up):
    """Greedy matcher: from every row that moved in the direction, extend while it keeps moving."""
    out = {}
    for i in range(1, len(closes)):
        moved = closes[i] > closes[i - 1] if up else closes[i] < closes[i - 1]
        if not moved:
            continue
        j = i
        while j + 1 < len(closes) and ((closes[j + 1] > closes[j]) if up else (closes[j + 1] < closes[j])):
            j += 1
        if j - i + 1 >= 3:
            out[i] = j
    return out


def test_patterns_equal_a_greedy_matcher(spark):
    from .helpers import _dec

    rnd = random.Random(21)
    series = {f"P{k}": [rnd.choice([1, 2, 3]) + rnd.choice([0, 0, 1]) for _ in range(rnd.randint(1, 40))] for k in range(25)}
    rows = []
    for sym, closes in series.items():
        for d, c in zip(days(len(closes)), closes):
            rows.append((sym, "N", "S", "I", "Y", d, d.year, 1, d.month, _dec(c), _dec(c), 1, None, None, None, None,
                         None, 1))
    star = spark.createDataFrame(rows, (
        "symbol string, company_name string, sector string, industry string, is_current string, full_date date, "
        "year_num int, quarter_num int, month_num int, open_price decimal(12,4), close_price decimal(12,4), "
        "volume bigint, traded_value decimal(20,2), daily_return_pct decimal(10,4), sma_20 decimal(12,4), "
        "ema_20 decimal(12,4), volatility_20 decimal(10,4), company_key bigint"))
    from quotelake.operators import patterns as P

    index = {sym: {d: i for i, d in enumerate(days(len(c)))} for sym, c in series.items()}
    got_up = {(r["symbol"], index[r["symbol"]][r["start_date"]], index[r["symbol"]][r["end_date"]])
              for r in P.bullish_streaks(star).collect()}
    got_down = {(r["symbol"], index[r["symbol"]][r["start_date"]], index[r["symbol"]][r["end_date"]])
                for r in P.bearish_streaks(star).collect()}
    got_v = {(r["symbol"], index[r["symbol"]][r["decline_start"]], index[r["symbol"]][r["rebound_end"]])
             for r in P.v_recoveries(star).collect()}
    want_up, want_down, want_v = set(), set(), set()
    for sym, closes in series.items():
        ups, downs = _runs_brute(closes, True), _runs_brute(closes, False)
        want_up |= {(sym, i, j) for i, j in ups.items()}
        want_down |= {(sym, i, j) for i, j in downs.items()}
        for i, j in downs.items():
            if j + 1 in ups and ups[j + 1] - (j + 1) + 1 >= 3:
                want_v.add((sym, i, ups[j + 1]))
    assert got_up == want_up
    assert got_down == want_down
    assert got_v == want_v
