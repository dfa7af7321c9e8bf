"""Write jobs: stream restarts, warehouse refresh reruns and validation, incremental replay."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.operators import dimensions as D
from quotelake.operators import facts as FT
from quotelake.operators import history as H
from quotelake.plans import storage
from quotelake.plans import warehouse as W
from quotelake.sources import tables
from quotelake.streaming import facts as SF
from quotelake.streaming import prices as SP

from .helpers import series_rows


def _split_landing(spark, base, parts=4):
    """Copy price_rows into several files, split by load time, to feed a stream."""
    folder = tempfile.mkdtemp(prefix="landing-")
    rows = tables.price_rows(spark, base)
    bucket = F.ntile(parts).over(Window.orderBy("load_ts", "delivery_id", "line_no"))
    staged = rows.withColumn("_part", bucket)
    for i in range(1, parts + 1):
        staged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i}")
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_restart_equals_batch_merge(spark, sf0001):
    landing = _split_landing(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-")
    log, ckpt = f"{work}/changes", f"{work}/checkpoint"
    first = SP.start_price_landings(spark, f"{landing}/part-1", log, ckpt)
    first.awaitTermination()
    partial = _rows(SP.read_change_log(spark, log))
    # Restart the same query on a source folder that now holds everything.
    query = SP.start_price_landings(spark, f"{landing}/part-*/*.parquet", log, ckpt, max_files_per_trigger=1)
    query.awaitTermination()
    got = _rows(SP.read_change_log(spark, log))
    want = _rows(H.merge_price_history(tables.price_rows(spark, sf0001)))
    assert len(partial) <= len(got)
    assert got == want


def test_stream_fact_merge_matches_full_build_keys(spark, sf0001):
    work = tempfile.mkdtemp(prefix="factstream-")
    dim = D.build_company_dimension(tables.company_profiles(spark, sf0001),
                                    D.stage_index_members(tables.index_members(spark, sf0001)))
    dim.write.parquet(f"{work}/dim")
    query = SF.start_fact_merge(spark, tables.table_path(sf0001, "price_rows"), spark.read.parquet(f"{work}/dim"), work)
    query.awaitTermination()
    # The log holds the winners; the stream itself keeps no growing state.
    assert not query.lastProgress["stateOperators"]
    got = SF.merged_facts(spark, work)
    full = FT.build_warehouse(tables.price_rows(spark, sf0001), tables.company_profiles(spark, sf0001),
                              tables.index_members(spark, sf0001)).fact
    assert _rows(got.select("symbol", "date_key")) == _rows(full.select("symbol", "date_key"))
    assert _rows(got) == _rows(full)


def test_refresh_is_idempotent(spark, sf0001):
    root = tempfile.mkdtemp(prefix="wh-")
    first = W.refresh_warehouse(spark, sf0001, root).collect()
    snap = W.published_snapshot(spark, root)
    second = W.refresh_warehouse(spark, sf0001, root).collect()
    assert first == second and W.published_snapshot(spark, root) == snap
    assert len(storage.list_names(spark, f"{root}/published")) == 1
    wh = W.read_published(spark, root)
    assert wh.fact.count() == first[0]["fact_rows"]


def test_failed_validation_publishes_nothing(spark, sf0001, monkeypatch):
    root = tempfile.mkdtemp(prefix="wh-bad-")
    real = W.check_constraints

    def broken(dim_date, dim_company, fact):
        return real(dim_date, dim_company, fact).withColumn("violations", F.lit(1).cast("long"))

    monkeypatch.setattr(W, "check_constraints", broken)
    with pytest.raises(W.ValidationError):
        W.refresh_warehouse(spark, sf0001, root)
    assert W.published_snapshot(spark, root) is None


def test_incremental_load_keeps_stored_rows(spark, sf0001):
    root = tempfile.mkdtemp(prefix="inc-")
    cut = [dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)]
    replay = W.incremental_fact_load(spark, sf0001, root, cut)
    one_shot = W.incremental_fact_load(spark, sf0001, tempfile.mkdtemp(prefix="inc1-"), cut[-1:])
    early = W.incremental_fact_load(spark, sf0001, tempfile.mkdtemp(prefix="inc0-"), cut[:1])
    cols = [c for c in replay.columns if c != "ema_20"]
    stored_early = {(r["date_key"], r["company_key"]): r for r in early.select(*cols).collect()}
    later = {(r["date_key"], r["company_key"]): r for r in replay.select(*cols).collect()}
    assert all(later[k] == v for k, v in stored_early.items())
    # A single load at the last cut-off is a full build.
    full = FT.build_warehouse(
        tables.price_rows(spark, sf0001).filter(F.col("load_ts") < F.lit(cut[-1])),
        tables.company_profiles(spark, sf0001).filter(F.col("snapshot_date") < F.lit(cut[-1].date())),
        tables.index_members(spark, sf0001),
    ).fact
    assert _rows(one_shot) == _rows(full)
    # Rerunning the replay reuses the finished loads.
    assert _rows(W.incremental_fact_load(spark, sf0001, root, cut)) == _rows(replay)


def test_later_load_measures_only_what_is_new(spark):
    closes = [100 + (7 * i) % 13 for i in range(60)]
    lines = series_rows(spark, "A", closes)
    since = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    # The tenth day and the last five landed after the first load.
    late = F.col("line_no").isin(10, *range(56, 61))
    landed = F.when(late, F.lit("2024-07-01")).otherwise(F.lit("2024-05-01")).cast("timestamp")
    history = H.merge_price_history(lines.withColumn("load_ts", landed))
    dim = spark.createDataFrame([(1, "A", dt.date(1900, 1, 1), dt.date(9999, 12, 31))], "company_key long, symbol string, valid_from date, valid_to date")
    whole = {r["date_key"]: r for r in FT.fact_candidates(history, dim).collect()}
    new = {r["date_key"]: r for r in FT.new_fact_candidates(history, dim, None, since).collect()}
    assert len(new) == 6 and all(whole[k] == r for k, r in new.items())
    # Under another version every day is new.
    other = dim.withColumn("company_key", F.lit(2).cast("long"))
    assert _rows(FT.new_fact_candidates(history, dim, other, since)) == sorted(tuple(r) for r in whole.values())
