"""Runnable jobs: each takes a session and the folder holding the landing tables
(``price_rows.parquet``, ``company_profiles.parquet``, ...) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  Read-only
queries return their result lazily.  Jobs whose purpose is to write tables
(staging, dimensions, facts, CSV, streams) write below the session's
checkpoint folder (``spark.checkpoint.dir``), one new folder per run, and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import analytics as A
from quotelake.operators import correlation as C
from quotelake.operators import dimensions as D
from quotelake.operators import facts as FT
from quotelake.operators import history as H
from quotelake.operators import indicators as IND
from quotelake.operators import patterns as P
from quotelake.operators import profiling as PR
from quotelake.operators import quality as Q
from quotelake.operators import research as R
from quotelake.plans import first_load, staging, storage
from quotelake.plans import warehouse as W
from quotelake.session import checkpoint_root, scratch_path
from quotelake.sources import payloads, staging_csv, tables
from quotelake.streaming import facts as stream_facts
from quotelake.streaming import prices as stream_prices


def warehouse(spark: SparkSession, base_dir: str) -> FT.Warehouse:
    """The warehouse built from the landing tables of ``base_dir`` (not written)."""
    return FT.build_warehouse(
        tables.price_rows(spark, base_dir),
        tables.company_profiles(spark, base_dir),
        tables.index_members(spark, base_dir),
    )


def stored_warehouse(spark: SparkSession, base_dir: str) -> FT.Warehouse:
    """The warehouse of ``base_dir`` as written below the checkpoint folder (built on first use)."""
    return W.materialize(spark, base_dir, f"{checkpoint_root(spark)}/warehouse")[1]


def _star(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_warehouse(spark, base_dir).star


def staged_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged price history folded from the landed lines (not written)."""
    return H.merge_price_history(tables.price_rows(spark, base_dir))


def _series(spark: SparkSession, base_dir: str) -> DataFrame:
    return IND.price_series(staged_history(spark, base_dir))


def _overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.stage_company_overview(tables.company_profiles(spark, base_dir))


def _members(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.stage_index_members(tables.index_members(spark, base_dir))


def _write(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


# --------------------------------------------------------------------------- ingestion and staging


def ingest_price_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse raw price files into typed rows; rejected payloads are written beside them."""
    raw = tables.price_payloads(spark, base_dir)
    out = scratch_path(spark, "price_payloads")
    payloads.price_payload_rejects(raw).write.parquet(f"{out}/rejects")
    return _write(payloads.parse_price_payloads(raw), f"{out}/rows")


def merge_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold landed lines into the staged history and write it; rows with a NULL
    key are counted (see :func:`merge_price_history_run`)."""
    history, _ = merge_price_history_run(spark, base_dir)
    return history


def merge_price_history_run(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int]:
    """Write the staged history; returns it and the number of lines left out for a NULL key."""
    rows = tables.price_rows(spark, base_dir)
    obs = Observation("null_keys")
    counted = rows.observe(obs, F.count_if(F.col("symbol").isNull() | F.col("trade_date").isNull()).alias("null_keys"))
    history = staging.replace_table(H.merge_price_history(counted), staging.staging_folder(spark, base_dir, "merged_history"))
    left_out = int(obs.get["null_keys"])
    staging.replace_table(spark.createDataFrame([(left_out,)], "null_keys long"), staging.staging_folder(spark, base_dir, "merged_history_left_out"))
    return history, left_out


def resume_price_history(
    spark: SparkSession,
    base_dir: str,
    stored_until: dt.date = dt.date(2020, 1, 1),
    load_ts: dt.datetime = first_load.LOAD_TS,
    source_name: str = first_load.SOURCE_NAME,
) -> DataFrame:
    """Add to a stored history what raw price files hold after each symbol's last day."""
    return first_load.resume_price_history(spark, base_dir, stored_until, load_ts, source_name)


def price_watermarks(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Per symbol, the latest stored trade date and the next date to fetch; profile-only symbols need a full load."""
    profiles = tables.company_profiles(spark, base_dir)
    latest = profiles.agg(F.max("snapshot_date").alias("snapshot_date"))
    symbols = profiles.join(latest, "snapshot_date", "left_semi").select("symbol")
    return H.price_watermarks(staged_history(spark, base_dir), symbols, as_of)


def ingest_company_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse raw profile JSON into staged overview rows; rejected payloads are written beside them."""
    raw = tables.profile_payloads(spark, base_dir)
    out = scratch_path(spark, "profile_payloads")
    payloads.profile_payload_rejects(raw).write.parquet(f"{out}/rejects")
    return _write(payloads.parse_profile_payloads(raw), f"{out}/rows")


def stage_company_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type the latest profile snapshot as the staged overview and write it."""
    return staging.replace_table(_overview(spark, base_dir), staging.staging_folder(spark, base_dir, "latest_overview"))


def ingest_index_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract members from the first table of each listing page; malformed rows are written as rejects."""
    pages = tables.member_pages(spark, base_dir)
    out = scratch_path(spark, "member_pages")
    payloads.member_page_rejects(pages).write.parquet(f"{out}/rejects")
    return _write(payloads.parse_member_pages(pages), f"{out}/rows")


def stage_index_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the membership onto the declared staging schema and write it."""
    return staging.replace_table(_members(spark, base_dir), staging.staging_folder(spark, base_dir, "membership"))


def _staging_sets(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {
        "daily_prices": staged_history(spark, base_dir),
        "company_overview": _overview(spark, base_dir),
        "index_members": _members(spark, base_dir),
    }


def write_staging_csv_to(spark: SparkSession, base_dir: str, folder: str) -> dict[str, int]:
    """Write the three staging sets as CSV folders below ``folder``; rows written per set."""
    return {name: staging_csv.write_set(df, f"{folder}/{name}", name) for name, df in _staging_sets(spark, base_dir).items()}


def write_staging_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the three staging sets as CSV; one row per set with the data rows its files hold."""
    folder = scratch_path(spark, "staging_csv")
    write_staging_csv_to(spark, base_dir, folder)
    counts = [
        staging_csv.READERS[name](spark, f"{folder}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("set_name"), "rows"
        )
        for name in staging_csv.CSV_COLUMNS
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def load_staging_csv_from(spark: SparkSession, csv_folder: str, table_folder: str, load_ts, source_name: str | None
                          ) -> DataFrame:
    """Reload each staging table whose CSV exists; keep the others.

    ``table_folder`` holds one sub-folder per table, each holding numbered
    versions; a reload adds a version, the table is its highest version.
    """
    parts = []
    for name, reader in staging_csv.READERS.items():
        present = storage.exists(spark, f"{csv_folder}/{name}")
        written = storage.list_names(spark, f"{table_folder}/{name}")
        # A version whose write was interrupted isn't one.
        versions = [v for v in written if storage.is_complete(spark, f"{table_folder}/{name}/{v}")]
        if present:
            df = reader(spark, f"{csv_folder}/{name}").withColumn("load_ts", F.lit(load_ts).cast("timestamp"))
            if name == "daily_prices":
                df = df.withColumn("source_name", F.lit(source_name).cast("string"))
            nxt = f"{table_folder}/{name}/v{len(written) + 1:06d}"
            df.write.mode("errorifexists").parquet(nxt)
            current = nxt
        elif versions:
            current = f"{table_folder}/{name}/{versions[-1]}"
        else:
            current = None
        if current is None:
            part = spark.range(1).select(F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("rows"))
        else:
            part = spark.read.parquet(current).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"
            )
        parts.append(part.withColumn("replaced", F.lit(present)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_staging_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the staging CSV files, then truncate-and-reload the staging tables from them."""
    folder = scratch_path(spark, "staging_load")
    write_staging_csv_to(spark, base_dir, f"{folder}/csv")
    return load_staging_csv_from(spark, f"{folder}/csv", f"{folder}/tables", dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc), "feed:daily-eod")


def scan_staging_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged price history, newest first."""
    return H.scan_staged_prices(staged_history(spark, base_dir))


def stream_price_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the landing stream over the price lines and return the staged history it keeps."""
    work = scratch_path(spark, "price_stream")
    return stream_prices.staged_history_from_stream(spark, tables.table_path(base_dir, "price_rows"), work)


def stream_fact_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the insert-only fact merge stream over the price lines; return the stored fact."""
    work = scratch_path(spark, "fact_stream")
    dim = D.build_company_dimension(tables.company_profiles(spark, base_dir), _members(spark, base_dir))
    dim_path = f"{work}/dim_company"
    dim.write.parquet(dim_path)
    query = stream_facts.start_fact_merge(
        spark, tables.table_path(base_dir, "price_rows"), spark.read.parquet(dim_path), work
    )
    query.awaitTermination()
    return stream_facts.merged_facts(spark, work)


# --------------------------------------------------------------------------- measures


def daily_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily percent change of each staged close against the previous one."""
    return IND.daily_return(_series(spark, base_dir))


def traded_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close times volume of each staged day."""
    return IND.traded_value(_series(spark, base_dir))


def intraday_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """High minus low of each staged day."""
    return IND.intraday_range(_series(spark, base_dir))


def sma(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the last 20 staged closes, empty until 20 rows exist."""
    return IND.sma(_series(spark, base_dir))


def rolling_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample standard deviation of the last 20 rows' returns, empty until 20 rows exist."""
    return IND.rolling_volatility(_series(spark, base_dir))


def ema(spark: SparkSession, base_dir: str) -> DataFrame:
    """EMA per company version: symbol, the version's valid_from, trade_date, ema_20."""
    resolved = D.resolve_company_version(_series(spark, base_dir), _company_dimension(spark, base_dir))
    keyed = resolved.select("symbol", "valid_from", "trade_date", "company_key", "close_price")
    values = IND.ema_values(keyed, group="company_key", order="trade_date")
    return keyed.join(values, ["company_key", "trade_date"]).select("symbol", "valid_from", "trade_date", "ema_20")


# --------------------------------------------------------------------------- warehouse


def _company_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.build_company_dimension(tables.company_profiles(spark, base_dir), _members(spark, base_dir))


def build_dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the calendar of every day between the first and last staged trade date."""
    return _write(D.build_dim_date(staged_history(spark, base_dir)), scratch_path(spark, "dim_date"))


def extend_dim_date(spark: SparkSession, base_dir: str, cutoff: dt.datetime = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Build a calendar from the lines landed before ``cutoff``, then append the days
    a load of all lines adds."""
    rows = tables.price_rows(spark, base_dir)
    path = scratch_path(spark, "dim_date")
    existing = _write(D.build_dim_date(H.merge_price_history(rows.filter(F.col("load_ts") < F.lit(cutoff)))), path)
    extended = D.extend_dim_date(existing, H.merge_price_history(rows))
    new_days = extended.join(existing.select("date_key"), "date_key", "left_anti")
    new_days.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def conform_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest overview normalised into the attributes the company dimension stores."""
    return D.conform_company(_overview(spark, base_dir), _members(spark, base_dir))


def build_company_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the versioned company dimension and the rejected snapshot rows."""
    profiles = tables.company_profiles(spark, base_dir)
    members = _members(spark, base_dir)
    out = scratch_path(spark, "dim_company")
    D.profile_rejects(profiles, members).write.parquet(f"{out}/rejects")
    return _write(D.build_company_dimension(profiles, members), f"{out}/table")


def resolve_company_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The company version valid on each staged price's trade date."""
    return D.resolve_company_version(
        staged_history(spark, base_dir).select("symbol", "trade_date"), _company_dimension(spark, base_dir)
    ).select("symbol", "trade_date", "company_key", "valid_from")


def build_fact_daily_quote(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact of the warehouse snapshot (written with its quarantined rows on first
    use), plus a report of the series rows dropped for lack of a company version."""
    snap, wh = W.materialize(spark, base_dir, f"{checkpoint_root(spark)}/warehouse")
    W.stage(spark, f"{snap}/unmatched", lambda: FT.unmatched_history(wh.history, wh.dim_company))
    return wh.fact


def denormalized_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The star join every analysis reads: facts with company version and calendar attributes."""
    return _star(spark, base_dir).select(*FT.STAR_COLUMNS)


def incremental_fact_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay yearly insert-only fact loads; stored facts are never corrected, EMA is recomputed."""
    return W.incremental_fact_load(spark, base_dir, f"{checkpoint_root(spark)}/warehouse")


def refresh_warehouse(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Build, validate and publish the warehouse; returns the published row counts.

    With ``as_of``, only what had landed by midnight UTC of that date counts.
    """
    return W.refresh_warehouse(spark, base_dir, f"{checkpoint_root(spark)}/warehouse", as_of=as_of)


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star-schema rule violations of the stored warehouse, one row per rule."""
    wh = stored_warehouse(spark, base_dir)
    return Q.check_constraints(wh.dim_date, wh.dim_company, wh.fact)


def warehouse_from_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """First load of a warehouse from raw price files, profile objects and listing pages."""
    return first_load.warehouse_from_raw(spark, base_dir, f"{checkpoint_root(spark)}/warehouse")


def warehouse_as_of(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2020, 1, 1), symbols: list[str] | None = None) -> DataFrame:
    """Facts of chosen symbols (every index member by default) as of a past date."""
    return W.warehouse_as_of(spark, base_dir, f"{checkpoint_root(spark)}/warehouse", as_of, symbols)


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of staged prices, facts, company versions and calendar days."""
    wh = stored_warehouse(spark, base_dir)
    return Q.load_audit(wh.history, wh.fact, wh.dim_company, wh.dim_date)


# --------------------------------------------------------------------------- analytics


def cumulative_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent change of each close from the first close of its company version."""
    return A.cumulative_return(_star(spark, base_dir))


def indicator_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily 20-day average of one symbol for a list of years, all versions."""
    return A.indicator_slice(_star(spark, base_dir))


def monthly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year > month > symbol subtotals of mean close and volume in millions."""
    return A.monthly_rollup(_star(spark, base_dir))


def yoy_variation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual mean close per symbol against the previous year present."""
    return A.yoy_variation(_star(spark, base_dir))


def best_worst_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's quarters with the highest and lowest mean daily return."""
    return A.best_worst_quarter(_star(spark, base_dir))


def rolling_high_low(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest and lowest close over the last 252 rows, flagging days that reach them."""
    return A.rolling_high_low(_star(spark, base_dir))


def volatility_regimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly mean and maximum volatility per symbol, ranked from most volatile."""
    return A.volatility_regimes(_star(spark, base_dir))


def volume_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sector > symbol > year subtotals of volume and traded value."""
    return A.volume_rollup(_star(spark, base_dir))


def sector_year_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sector by year cube of mean close, return and volatility."""
    return A.sector_year_cube(_star(spark, base_dir))


def return_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, symbols in return quartiles with percentile rank and cumulative distribution."""
    return A.return_quartiles(_star(spark, base_dir))


def sector_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies ranked in their sector by first-to-last return, with traded-value shares."""
    return A.sector_ranking(_star(spark, base_dir))


def max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deepest fall from the running peak close per symbol, with every date reaching it."""
    return A.max_drawdown(_star(spark, base_dir))


def pair_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return correlation of every symbol pair sharing at least 100 trading days."""
    return C.pair_correlation(_star(spark, base_dir))


def sector_pair_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return correlation of same-sector symbol pairs sharing at least 100 trading days."""
    return C.sector_pair_correlation(_star(spark, base_dir))


def sector_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume-weighted mean return over each sector's last 60 company-day rows, ranked per date."""
    return A.sector_momentum(_star(spark, base_dir))


def sector_momentum_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume-weighted mean return per sector over its last 60 trading days, ranked per date."""
    return A.sector_momentum_daily(_star(spark, base_dir))


def gap_up_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose open exceeds the previous close by more than 2 percent."""
    return A.gap_up_days(_star(spark, base_dir))


def symbol_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Executive summary per symbol and company identity."""
    return A.symbol_summary(_star(spark, base_dir))


def approx_symbol_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median staged close per symbol."""
    return A.approx_symbol_medians(staged_history(spark, base_dir))


def sector_index_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily index of each sector, its companies weighted by the capitalisation known that day."""
    return R.sector_index_levels(_star(spark, base_dir), tables.company_profiles(spark, base_dir))


def crossover_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trade that buys at a golden cross and sells at the next death cross."""
    return R.crossover_backtest(_star(spark, base_dir))


def benchmark_beta(spark: SparkSession, base_dir: str, benchmark: str = "QIDX", min_days: int = 100) -> DataFrame:
    """Yearly beta and alpha of every symbol against the benchmark."""
    return R.benchmark_beta(staged_history(spark, base_dir), benchmark, min_days)


def price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly, monthly, quarterly and yearly price bars with each bar's return."""
    return R.price_bars(staged_history(spark, base_dir))


# --------------------------------------------------------------------------- patterns


def bullish_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of three or more rising closes, one match per possible start."""
    return P.bullish_streaks(_star(spark, base_dir))


def bearish_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of three or more falling closes, one match per possible start."""
    return P.bearish_streaks(_star(spark, base_dir))


def v_recoveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three or more falling closes followed at once by three or more rising closes."""
    return P.v_recoveries(_star(spark, base_dir))


def golden_cross(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days when the 20-day simple average rises above the exponential average."""
    return P.golden_cross(_star(spark, base_dir))


def death_cross(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days when the 20-day simple average falls below the exponential average."""
    return P.death_cross(_star(spark, base_dir))


def longest_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rising or falling run of three or more closes once."""
    return P.longest_streaks(_star(spark, base_dir))


# --------------------------------------------------------------------------- profiling and quality


def _prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.price_rows(spark, base_dir)


def value_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each value of price symbol and overview sector, exchange, industry."""
    return PR.value_frequencies(_prices(spark, base_dir), _overview(spark, base_dir))


def rows_by_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed price rows per overview sector, as a share of the rows matching a profile."""
    return PR.rows_by_sector(_prices(spark, base_dir), _overview(spark, base_dir))


def numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum, maximum, mean, exact median, deviation, rows and NULLs of the numeric price fields."""
    return PR.numeric_profile(_prices(spark, base_dir))


def approx_numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numeric profile with an approximate median."""
    return PR.approx_numeric_profile(_prices(spark, base_dir))


def symbol_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close range and mean, date span and row count per landed symbol."""
    return PR.symbol_profile(_prices(spark, base_dir))


def equal_width_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closes in ten equal-width bins between the observed minimum and maximum."""
    return PR.equal_width_histogram(_prices(spark, base_dir))


def log_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volumes binned by power of ten."""
    return PR.log_histogram(_prices(spark, base_dir))


def return_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded daily returns in one-percent bins with outlier bins."""
    return PR.return_histogram(staged_history(spark, base_dir))


def candidate_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether symbol and trade date form a key of the landed price rows."""
    return PR.candidate_key_check(_prices(spark, base_dir))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbol and trade-date pairs landed more than once."""
    return PR.duplicate_keys(_prices(spark, base_dir))


def key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows against distinct symbols of the overview and the membership."""
    return PR.key_uniqueness(_overview(spark, base_dir), _members(spark, base_dir))


def orphan_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed symbols without a profile in the staged overview."""
    return PR.orphan_symbols(_prices(spark, base_dir), _overview(spark, base_dir))


def invalid_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows with a non-positive price or a negative volume."""
    return PR.invalid_values(_prices(spark, base_dir))


def calendar_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged days against the weekdays of each symbol's date span."""
    return PR.calendar_coverage(staged_history(spark, base_dir))


def time_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct years, quarters, months and days of the landed trade dates."""
    return PR.time_cardinality(_prices(spark, base_dir))


def hierarchy_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overview rows per sector > industry with subtotals."""
    return PR.hierarchy_counts(_overview(spark, base_dir))


def ignored_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-sent lines that differ from the stored row they lost to."""
    return H.ignored_restatements(_prices(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged days stored after a later trading day of the same symbol."""
    return H.late_arrivals(staged_history(spark, base_dir))


def backfill_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date ranges that each symbol must be fetched again for, as trading days never arrived."""
    return H.backfill_plan(staged_history(spark, base_dir))


def reconcile_stored_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts that insert-only loads left outdated, against a full rebuild."""
    rebuilt = stored_warehouse(spark, base_dir)
    return FT.reconcile_facts(incremental_fact_load(spark, base_dir), rebuilt.fact, rebuilt.dim_company)


def quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One violations count per data-quality check over the landing tables."""
    prices = _prices(spark, base_dir)
    overview = _overview(spark, base_dir)
    profiles = tables.company_profiles(spark, base_dir)
    dup_profiles = (
        profiles.filter(F.col("symbol").isNotNull())
        .groupBy("snapshot_date", "symbol")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
    )
    repeated = prices.agg(
        (F.count(F.lit(1)) - F.count_distinct("delivery_id", "line_no")).alias("violations")
    )
    return Q.scorecard(
        {
            "null_key_rows": PR.candidate_key_check(prices).select(F.col("nulls").alias("violations")),
            "duplicate_key_groups": Q.count_as_violations(PR.duplicate_keys(prices)),
            "repeated_lines": repeated,
            "orphan_symbols": Q.count_as_violations(PR.orphan_symbols(prices, overview)),
            "non_positive_values": PR.invalid_values(prices).select(F.col("non_positive_values").alias("violations")),
            "zero_volume_rows": prices.agg(F.count_if(F.col("volume") == 0).alias("violations")),
            "high_below_low": prices.agg(F.count_if(F.col("high_price") < F.col("low_price")).alias("violations")),
            "rejected_price_payloads": Q.count_as_violations(
                payloads.price_payload_rejects(tables.price_payloads(spark, base_dir))
            ),
            "rejected_profile_payloads": Q.count_as_violations(
                payloads.profile_payload_rejects(tables.profile_payloads(spark, base_dir))
            ),
            "rejected_member_rows": Q.count_as_violations(
                payloads.member_page_rejects(tables.member_pages(spark, base_dir))
            ),
            "duplicate_profile_symbols": Q.count_as_violations(dup_profiles),
        }
    )


# --------------------------------------------------------------------------- load reports


def quarantined_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows held back from the fact because a price or the volume is NULL."""
    return IND.quarantined_rows(staged_history(spark, base_dir))


def unmatched_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged series rows (symbol, trade_date) with no company version valid on their date."""
    return FT.unmatched_history(staged_history(spark, base_dir), _company_dimension(spark, base_dir))


def profile_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile snapshot rows the company dimension cannot apply, with the reason."""
    return D.profile_rejects(tables.company_profiles(spark, base_dir), _members(spark, base_dir))
