"""Loads from raw feeds, resumed histories, as-of loads and the research jobs on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators import facts, history, research
from quotelake.plans import first_load, staging
from quotelake.plans import warehouse as W
from quotelake.session import scratch_path

from .helpers import price_rows, star_rows

D0 = dt.date(2024, 1, 1)
TS = dt.datetime(2025, 1, 1)


def _day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def test_resumed_history_equals_a_loop_over_files(spark):
    rng = random.Random(2)
    stored = {("A", _day(i)): i for i in (0, 1, 3)} | {("C", _day(9)): 9}
    files = [(p, "ABC"[rng.randrange(3)], TS + dt.timedelta(days=rng.randrange(3)), [rng.randrange(14) for _ in range(rng.randint(1, 5))]) for p in range(12)]
    expected = dict(stored)
    for p, symbol, _, days in sorted(files, key=lambda f: (f[2], f[0])):
        known = max((d for s, d in expected if s == symbol), default=dt.date.min)
        for i, day in reversed(list(enumerate(days))):
            if _day(day) > known:
                expected[symbol, _day(day)] = 100 * (p + 1) + i
    rows = [(1, v, s, d, 1, 1, 1, 1, v, TS, "old") for (s, d), v in stored.items()]
    old = history.merge_price_history(price_rows(spark, rows))
    lines = [(p, i, s, _day(d), 100 * (p + 1) + i, at) for p, s, at, days in files for i, d in enumerate(days)] + [(99, 1, "A", None, 5, TS)]
    frame = spark.createDataFrame(lines, "payload_id long, line_no int, symbol string, trade_date date, volume long, fetched_at timestamp")
    frame = history.stamp_audit_columns(frame.select("*", *[F.lit(None).cast("decimal(12,4)").alias(c) for c in schemas.PRICE_COLUMNS]), TS, "new")
    found = history.resume_history(old, frame)
    rows = found.collect()
    assert {(r.symbol, r.trade_date): r.volume for r in rows} == expected and len(rows) == len(expected)
    assert all(r.is_new == ((r.symbol, r.trade_date) not in stored) == (r.source_name == "new") for r in rows)
    assert history.resume_history(found, frame).filter("is_new").count() == 0
    assert history.resume_history(old, frame.limit(0)).filter("is_new").count() == 0


def test_interrupted_reload_keeps_the_rows(spark):
    folder = scratch_path(spark, "table")
    assert staging.read_table(spark, folder) is None
    staging.replace_table(spark.range(3), folder)
    with pytest.raises(Exception, match="made up"):
        staging.replace_table(spark.range(5).select(F.raise_error(F.lit("made up")).cast("long").alias("id")), folder)
    assert staging.read_table(spark, folder).count() == 3
    # A table may be replaced by what is read from it.
    staging.replace_table(staging.read_table(spark, folder).filter("id > 0"), folder)
    assert staging.read_table(spark, folder).count() == 2


def _write(spark, base, name, rows):
    spark.createDataFrame(rows, schemas.LANDING[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")


def test_first_load_from_raw_feeds(spark):
    base = scratch_path(spark, "raw")
    body = "timestamp,open,high,low,close,volume\n2024-01-03,1,2,1,2,10\n2024-01-02,1,1,1,{},10\n2024-01-01,1,1,1,,10\n"
    _write(spark, base, "price_payloads", [(2, "prices_AB.csv", TS, body.format(9)), (1, "prices_AB.csv", TS, body.format(1)), (3, "prices_ZZ.csv", TS, body.format(1)), (4, "prices_AB.csv", TS, '{"Note": "made up"}')])
    profile = '{{"Symbol": "{}", "Name": "{}", "Sector": "TECH", "Industry": "None"}}'
    _write(spark, base, "profile_payloads", [(1, "overviewAB.json", TS, profile.format("AB", "ab inc")), (2, "overviewAB.json", TS, profile.format("AB", "later")), (3, "overviewCD.json", TS, profile.format("CD", "None")), (4, "x.json", TS, "{}")])
    cells = "".join(f"<td>{c}</td>" for c in ("AB", "Ab", "Tech", "Chips", "x", "x", "x", "x"))
    _write(spark, base, "member_pages", [(1, "http://example.org", TS, f"<table><tr><th>h</th></tr><tr>{cells}</tr><tr><td>x</td></tr></table>")])
    root = scratch_path(spark, "warehouse")
    for _ in range(2):
        rows = first_load.warehouse_from_raw(spark, base, root).orderBy("full_date").collect()
        assert [(r.symbol, r.full_date, r.company_name, r.sector, r.industry, r.sub_industry, r.close_price) for r in rows] == [
            ("AB", _day(1), "Ab Inc", "Tech", None, "Chips", 1), ("AB", _day(2), "Ab Inc", "Tech", None, "Chips", 2)]
        assert rows[1].daily_return_pct == 100 and round(float(rows[1].ema_20), 4) == round(1 + 2 / 21, 4)

    def table(name):
        return staging.read_table(spark, staging.staging_folder(spark, base, name)).collect()

    assert {r.source_name for r in table("daily_prices")} == {first_load.SOURCE_NAME} and len(table("daily_prices")) == 6
    assert [r.reason for r in table("price_rejects") + table("profile_rejects") + table("member_rejects") + table("company_rejects")] == ["json_error_body", "missing_symbol", "1_cells", "null_company_name"]
    assert W.published_snapshot(spark, f"{root}/from_raw")


def test_as_of_load_ignores_what_landed_later(spark, sf0001):
    base, root, cut = scratch_path(spark, "past"), scratch_path(spark, "warehouse"), dt.date(2020, 1, 1)
    rows, profiles = W.landed_before(spark, sf0001, cut)
    rows.write.parquet(f"{base}/price_rows.parquet")
    profiles.write.parquet(f"{base}/company_profiles.parquet")
    spark.read.parquet(f"{sf0001}/index_members.parquet").write.parquet(f"{base}/index_members.parquet")
    every = W.warehouse_as_of(spark, sf0001, root, cut)
    past = W.warehouse_as_of(spark, base, root, dt.date(2030, 1, 1))
    assert every.count() and every.exceptAll(past).count() == past.exceptAll(every).count() == 0
    one = every.first().symbol
    few = W.warehouse_as_of(spark, sf0001, root, cut, [one, one, "NONE"])
    assert few.count() == every.filter(F.col("symbol") == one).count() and few.exceptAll(every).count() == 0


def test_gaps_run_across_weekends_and_holidays(spark):
    # From Thursday 4 January; A lacks Friday and Monday, and Wednesday is a holiday.
    days = {"A": [3, 5, 8, 10], "B": [3, 4, 7, 8, 10, 11], "C": [5, 8]}
    rows = [(1, i, s, _day(d), 1, 1, 1, 1, 1, TS, "x") for s, own in days.items() for i, d in enumerate(own)]
    found = history.backfill_plan(history.merge_price_history(price_rows(spark, rows))).collect()
    assert sorted(map(tuple, found)) == [("A", _day(4), _day(7), 2), ("C", _day(7), _day(7), 1)]


def test_sector_index_uses_what_was_known(spark):
    star = star_rows(spark, "A", [10, 10, 10]).unionByName(star_rows(spark, "B", [5, 5, 0])).unionByName(star_rows(spark, "C", [1]))
    star = star.withColumn("daily_return_pct", F.when(F.col("symbol") == "A", 10).otherwise(-10).cast("decimal(10,4)"))
    caps = [(_day(-9), "A", "300"), (_day(-9), "B", "100.0"), (_day(-9), "B", "50"), (_day(1), "A", "100"), (_day(1), "B", "None"), (_day(5), "A", "9")]
    profiles = spark.createDataFrame(caps, "snapshot_date date, symbol string, market_cap string")
    found = research.sector_index_levels(star, profiles).orderBy("full_date").collect()
    assert [(r.companies, round(r.return_pct, 9), round(r.index_level, 9)) for r in found] == [(2, 5.0, 105.0), (2, 0.0, 105.0), (1, 10.0, 115.5)]


def test_a_copy_of_the_benchmark_has_beta_one(spark):
    closes = [Decimal(100 + (i * 37) % 11) for i in range(130)]
    rows = [(1, i, s, _day(i), c, c, c, c, 1, TS, "x") for s in ("QIDX", "COPY") for i, c in enumerate(closes)]
    found = research.benchmark_beta(history.merge_price_history(price_rows(spark, rows))).collect()
    assert [tuple(r) for r in found] == [("COPY", 2024, 129, 1.0, 0.0)]


def test_reconciliation_tells_all_differences(spark):
    columns = "date_key int, company_key long, symbol string, " + ", ".join(f"{c} decimal(12,4)" for c in schemas.PRICE_COLUMNS)
    columns += ", volume long, traded_value decimal(20,2), daily_return_pct decimal(10,4), intraday_range decimal(12,4), sma_20 decimal(12,4), ema_20 decimal(12,4), volatility_20 decimal(10,4)"

    def fact(rows):
        one = Decimal(1)
        return spark.createDataFrame([(20240101 + d, 7, "A", one, one, one, one, 1, one, None if r is None else Decimal(r), one, None, one, None) for d, r in rows], columns)

    company = spark.createDataFrame([(7, dt.date(1900, 1, 1))], "company_key long, valid_from date")
    found = facts.reconcile_facts(fact([(0, 1), (1, None), (2, 3), (3, None)]), fact([(0, 1), (1, None), (2, 4), (4, 5)]), company)
    assert [(r.full_date, r.status, r.stored_return, r.rebuilt_return) for r in found.orderBy("full_date").collect()] == [
        (_day(2), "changed", 3, 4), (_day(3), "stored_only", None, None), (_day(4), "rebuilt_only", None, 5)]
