"""Calendar and company dimensions.

The company dimension is a type-2 slowly changing dimension.  Applying the
profile snapshots one after another is equivalent to one window pass per
symbol over its accepted snapshot rows: a symbol's current version always
carries the tracked attributes of its latest accepted row, so a new version
opens exactly where the tracked attributes differ from the previous accepted
row.  That turns a loop over snapshots into a single grouped window whose
partitions are bounded by the number of snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import blank_to_null, date_key, day_name_es, iso_weekday, month_name_es, title_case
from quotelake.schemas import DIM_COMPANY, DIM_DATE, MEMBER_TEXT_COLUMNS

FIRST_VALID_FROM = dt.date(1900, 1, 1)
OPEN_VALID_TO = dt.date(9999, 12, 31)
TRACKED = ["company_name", "sector", "industry"]
OVERVIEW_TEXT = ["symbol", "company_name", "exchange", "sector", "industry", "country", "description"]


# --------------------------------------------------------------------------- calendar


def calendar_rows(dates: DataFrame) -> DataFrame:
    """Calendar attributes for a single-column DataFrame of dates ``d``."""
    d = F.col("d")
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        day_name_es(d).alias("day_name"),
        iso_weekday(d).alias("day_of_week"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("month_num"),
        month_name_es(d).alias("month_name"),
        F.quarter(d).cast("int").alias("quarter_num"),
        F.year(d).cast("int").alias("year_num"),
        F.when(F.last_day(d) == d, "Y").otherwise("N").alias("is_month_end"),
        F.when((F.month(d) == 12) & (F.dayofmonth(d) == 31), "Y").otherwise("N").alias("is_year_end"),
    )


def date_spine(history: DataFrame, column: str = "trade_date") -> DataFrame:
    """Every calendar day from the least to the greatest date, weekends included.

    One global min/max aggregate (partial per task), then a generated sequence
    whose length is the calendar span; empty input gives no rows.
    """
    bounds = history.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    return bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("d"))


def build_dim_date(history: DataFrame) -> DataFrame:
    return calendar_rows(date_spine(history))


def extend_dim_date(existing: DataFrame, history: DataFrame) -> DataFrame:
    """Existing calendar rows unchanged, plus the days of the new range it lacks."""
    new_days = calendar_rows(date_spine(history)).join(existing.select("date_key"), "date_key", "left_anti")
    return existing.select(*DIM_DATE.fieldNames()).unionByName(new_days.select(*DIM_DATE.fieldNames()))


# --------------------------------------------------------------------------- staging


def stage_company_overview(profiles: DataFrame) -> DataFrame:
    """The latest snapshot typed as the staged overview.

    Text columns keep their value except that empty text becomes NULL; the
    market capitalisation is read as a whole number ('.0' allowed) and NULL
    when it does not parse.
    """
    latest = profiles.agg(F.max("snapshot_date").alias("snapshot_date"))
    snap = profiles.join(F.broadcast(latest), "snapshot_date", "left_semi")
    return conform_overview_types(snap)


def parse_market_cap(col: Column) -> Column:
    text = F.regexp_replace(col, r"\.0$", "")
    return F.when(text.rlike(r"^[0-9]{1,20}$"), text.try_cast("decimal(20,0)"))


def conform_overview_types(snap: DataFrame) -> DataFrame:
    return snap.select(
        *[blank_to_null(c).alias(c) for c in OVERVIEW_TEXT[:6]],
        parse_market_cap(F.col("market_cap")).alias("market_cap"),
        blank_to_null("description").alias("description"),
        F.col("fetched_at").alias("load_ts"),
    )


def stage_index_members(members: DataFrame) -> DataFrame:
    """Membership on the declared staging schema: declared text columns that
    are present, others NULL, empty text NULL, load_ts copied."""
    present = set(members.columns)
    cols = [
        blank_to_null(F.col(c).cast("string")).alias(c) if c in present else F.lit(None).cast("string").alias(c)
        for c in MEMBER_TEXT_COLUMNS
    ]
    load_ts = F.col("load_ts") if "load_ts" in present else F.lit(None).cast("timestamp")
    return members.select(*cols, load_ts.alias("load_ts"))


# --------------------------------------------------------------------------- companies


def member_sub_industries(members_staged: DataFrame) -> DataFrame:
    """The least sub-industry per member symbol."""
    return (
        members_staged.filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.min("gics_sub_industry").alias("sub_industry"))
    )


def conform_attributes(overview: DataFrame, members_staged: DataFrame) -> DataFrame:
    """Normalise overview rows into the attributes the dimension stores.

    Name, sector and industry in title case, exchange upper-cased, country
    'USA' when missing, and the index sub-industry (NULL for non-members).
    Extra columns of ``overview`` (such as snapshot_date) are kept.
    """
    extra = [c for c in overview.columns if c not in OVERVIEW_TEXT + ["market_cap", "load_ts", "fetched_at"]]
    base = overview.select(
        *extra,
        *[blank_to_null(c).alias(c) for c in ["symbol", "company_name", "exchange", "sector", "industry", "country"]],
    ).filter(F.col("symbol").isNotNull())
    conformed = base.select(
        *extra,
        "symbol",
        title_case("company_name").alias("company_name"),
        F.upper("exchange").alias("exchange"),
        title_case("sector").alias("sector"),
        title_case("industry").alias("industry"),
        F.coalesce(F.col("country"), F.lit("USA")).alias("country"),
    )
    return conformed.join(member_sub_industries(members_staged), "symbol", "left")


def conform_company(overview_staged: DataFrame, members_staged: DataFrame) -> DataFrame:
    return conform_attributes(overview_staged, members_staged).select(
        "symbol", "company_name", "exchange", "sector", "industry", "sub_industry", "country"
    )


def snapshot_rows(profiles: DataFrame, members_staged: DataFrame) -> DataFrame:
    """All profile snapshot rows, conformed, with an ``accepted`` flag and reject reason."""
    counts = Window.partitionBy("snapshot_date", "symbol")
    conformed = conform_attributes(profiles.select("snapshot_date", *OVERVIEW_TEXT[:6]), members_staged)
    with_dups = conformed.withColumn("_n", F.count(F.lit(1)).over(counts))
    reason = (
        F.when(F.col("company_name").isNull(), "null_company_name")
        .when(F.col("sector").isNull(), "null_sector")
        .when(F.col("_n") > 1, "duplicate_symbol")
    )
    return with_dups.withColumn("reject_reason", reason).drop("_n")


def profile_rejects(profiles: DataFrame, members_staged: DataFrame) -> DataFrame:
    """Snapshot rows that cannot be applied: NULL symbol, name or sector, or a
    symbol given more than once in its snapshot."""
    null_symbol = profiles.filter(blank_to_null("symbol").isNull()).select(
        "snapshot_date", F.lit(None).cast("string").alias("symbol"), F.lit("null_symbol").alias("reject_reason")
    )
    others = snapshot_rows(profiles, members_staged).filter(F.col("reject_reason").isNotNull())
    return null_symbol.unionByName(others.select("snapshot_date", "symbol", "reject_reason"))


def surrogate_key(symbol: Column, valid_from: Column) -> Column:
    """A stable key for a version: a 63-bit hash of (symbol, valid_from).

    A version's symbol and valid_from never change, so neither reruns nor
    later snapshots move a key; uniqueness is verified by the constraint
    check before a warehouse is published.
    """
    return F.xxhash64(symbol, valid_from).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def build_company_dimension(profiles: DataFrame, members_staged: DataFrame, tracked: list[str] | None = None) -> DataFrame:
    """Versioned company dimension from every snapshot, applied in date order.

    A change of a tracked attribute (name, sector, industry; NULL equal to
    NULL) closes the current version the day before the snapshot and opens a
    new one; a symbol's first version starts on 1900-01-01 and the open
    version ends on 9999-12-31.  Rejected and absent symbols keep their
    versions.
    """
    tracked = tracked or TRACKED
    # Partition once by symbol: the duplicate count (per snapshot and symbol), the
    # change test and the version ends (per symbol) all reuse it.
    accepted = snapshot_rows(profiles.repartition("symbol"), members_staged).filter(F.col("reject_reason").isNull())
    by_symbol = Window.partitionBy("symbol").orderBy("snapshot_date")
    changed = None
    for c in tracked:
        term = ~F.col(c).eqNullSafe(F.lag(c).over(by_symbol))
        changed = term if changed is None else (changed | term)
    first = F.row_number().over(by_symbol) == 1
    opens = accepted.withColumn("_opens", first | changed).withColumn("_first", first).filter("_opens")
    valid_from = F.when(F.col("_first"), F.lit(FIRST_VALID_FROM)).otherwise(F.col("snapshot_date"))
    versions = opens.withColumn("valid_from", valid_from)
    nxt = F.lead("valid_from").over(Window.partitionBy("symbol").orderBy("valid_from"))
    return versions.select(
        surrogate_key(F.col("symbol"), F.col("valid_from")).alias("company_key"),
        "symbol",
        "company_name",
        "exchange",
        "sector",
        "industry",
        "sub_industry",
        "country",
        "valid_from",
        F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_VALID_TO)).alias("valid_to"),
        F.when(nxt.isNull(), "Y").otherwise("N").alias("is_current"),
    ).select(*DIM_COMPANY.fieldNames())


def resolve_company_version(series: DataFrame, dim_company: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the version valid on each row's trade date (both ends included).

    An equi-join on symbol with a range residual.  Versions of a symbol never
    overlap, so a row matches at most one; unmatched rows are dropped, unless
    ``how`` is "left".  The
    dimension is small, so adaptive execution broadcasts it once its real size
    is known, and falls back to a shuffle join otherwise.
    """
    versions = dim_company.select(
        F.col("symbol").alias("_v_symbol"), "company_key", "valid_from", "valid_to"
    )
    cond = (
        (F.col("symbol") == F.col("_v_symbol"))
        & (F.col("trade_date") >= F.col("valid_from"))
        & (F.col("trade_date") <= F.col("valid_to"))
    )
    return series.join(versions, cond, how).drop("_v_symbol", "valid_to")
