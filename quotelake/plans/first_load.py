"""Loads from raw feed files: the first build of a warehouse, and a history resumed from new files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.dimensions import FIRST_VALID_FROM, OPEN_VALID_TO, OVERVIEW_TEXT, conform_company, parse_market_cap, surrogate_key
from quotelake.operators.history import HISTORY_COLUMNS, keyed_rows, merge_price_history, resume_history, stamp_audit_columns
from quotelake.plans.staging import replace_table, staging_folder
from quotelake.plans.warehouse import build_snapshot, input_fingerprint, publish_checked
from quotelake.schemas import DIM_COMPANY, MEMBER_TEXT_COLUMNS, PRICE_COLUMNS
from quotelake.sources import payloads, tables

RAW_INPUTS = ["price_payloads", "profile_payloads", "member_pages"]
LOAD_TS = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
SOURCE_NAME = "ALPHAVANTAGE_DAILY"


def first_prices(lines: DataFrame) -> DataFrame:
    """One row for each symbol and day: that of the first file, and in it of the first line."""
    row = F.struct("fetched_at", "payload_id", "line_no", *PRICE_COLUMNS, "volume")
    return keyed_rows(lines).groupBy("symbol", "trade_date").agg(F.min(row).alias("w")).select("symbol", "trade_date", "w.*")


def first_profiles(profiles: DataFrame) -> DataFrame:
    """The first profile fetched of each symbol, typed as the staged overview; 'None' is NULL."""
    text = [c for c in OVERVIEW_TEXT if c != "symbol"]
    row = F.struct("fetched_at", "payload_id", *text, "market_cap")
    first = profiles.groupBy("symbol").agg(F.min(row).alias("w"))
    known = [F.nullif(F.col(f"w.{c}"), F.lit("None")).alias(c) for c in text]
    return first.select("symbol", *known, parse_market_cap(F.col("w.market_cap")).alias("market_cap"))


def company_rejects(overview: DataFrame) -> DataFrame:
    """Companies that the warehouse can't hold, with the reason."""
    reason = F.when(F.col("company_name").isNull(), "null_company_name").when(F.col("sector").isNull(), "null_sector")
    return overview.select("symbol", reason.alias("reason")).filter(F.col("reason").isNotNull())


def single_versions(overview: DataFrame, members: DataFrame) -> DataFrame:
    """The company dimension of a first load: one version of each company, valid on every date."""
    first, last = F.lit(FIRST_VALID_FROM), F.lit(OPEN_VALID_TO)
    usable = conform_company(overview, members).filter("company_name is not null and sector is not null")
    keyed = usable.select("*", surrogate_key(F.col("symbol"), first).alias("company_key"), first.alias("valid_from"), last.alias("valid_to"), F.lit("Y").alias("is_current"))
    return keyed.select(*DIM_COMPANY.fieldNames())


def stage_raw_feeds(spark: SparkSession, base_dir: str, load_ts: dt.datetime, source_name: str) -> dict[str, DataFrame]:
    """Parse the three raw feeds into their staging tables, stamped as the caller says.

    Each feed's rejects, with the reason, are a staging table of their own.
    """
    prices, profiles, pages = tables.price_payloads(spark, base_dir), tables.profile_payloads(spark, base_dir), tables.member_pages(spark, base_dir)

    def table(name: str, df: DataFrame) -> DataFrame:
        return replace_table(df, staging_folder(spark, base_dir, name))

    # Profiles and pages are parsed once, for their rows and for their rejects.
    judged = table("profile_objects", payloads.judged_profiles(profiles))
    listed = table("member_rows", payloads.member_page_rows(pages))
    overview = first_profiles(judged.filter("reason is null"))
    table("price_rejects", payloads.price_payload_rejects(prices))
    table("member_rejects", listed.filter("cells != 8").select("page_id", "row_no", F.concat(F.col("cells"), F.lit("_cells")).alias("reason")))
    table("profile_rejects", judged.filter("reason is not null").select("payload_id", "reason"))
    first = stamp_audit_columns(first_prices(payloads.parse_price_payloads(prices)), load_ts, source_name)
    staged = {
        "daily_prices": table("daily_prices", first.withColumnRenamed("payload_id", "delivery_id").select(*HISTORY_COLUMNS)),
        "company_overview": table("company_overview", stamp_audit_columns(overview, load_ts)),
        "index_members": table("index_members", stamp_audit_columns(listed.filter("cells = 8").select(*MEMBER_TEXT_COLUMNS), load_ts)),
    }
    table("company_rejects", company_rejects(staged["company_overview"]))
    return staged


def warehouse_from_raw(spark: SparkSession, base_dir: str, root: str, load_ts: dt.datetime = LOAD_TS, source_name: str = SOURCE_NAME) -> DataFrame:
    """The first load: raw price files, profile objects and listing pages in, a checked star schema out.

    The tables of one load lie in a snapshot named by its inputs.  A restart reuses what
    is complete, and the three star tables are published together once they break no
    constraint, below ``root``/from_raw.  Returns the facts with their company.
    """
    staged = stage_raw_feeds(spark, base_dir, load_ts, source_name)
    snap = f"{root}/snapshots/{input_fingerprint(spark, base_dir, RAW_INPUTS, f'{load_ts}|{source_name}')}"
    wh = build_snapshot(spark, snap, lambda: staged["daily_prices"], lambda: single_versions(staged["company_overview"], staged["index_members"]))
    publish_checked(spark, f"{root}/from_raw", snap, wh)
    company = wh.dim_company.select("company_key", "company_name", "sector", "industry", "sub_industry")
    return wh.fact.join(company, "company_key").join(wh.dim_date.select("date_key", "full_date"), "date_key").select(
        "symbol", "full_date", "company_name", "sector", "industry", "sub_industry",
        "close_price", "volume", "traded_value", "daily_return_pct", "sma_20", "ema_20", "volatility_20",
    )


def resume_price_history(spark: SparkSession, base_dir: str, stored_until: dt.date, load_ts: dt.datetime, source_name: str) -> DataFrame:
    """Bring the history of the lines landed before ``stored_until`` up to date from the raw price files.

    The stored table is replaced once the new one is complete; rejected files are listed
    beside it.  Added rows carry ``load_ts`` and ``source_name``.
    """
    midnight = dt.datetime(stored_until.year, stored_until.month, stored_until.day, tzinfo=dt.timezone.utc)
    files = tables.price_payloads(spark, base_dir)
    replace_table(payloads.price_payload_rejects(files), staging_folder(spark, base_dir, "resume_rejects"))
    stored = merge_price_history(tables.price_rows(spark, base_dir).filter(F.col("load_ts") < F.lit(midnight)))
    lines = stamp_audit_columns(payloads.parse_price_payloads(files), load_ts, source_name)
    return replace_table(resume_history(stored, lines), staging_folder(spark, base_dir, "resumed_history"))
