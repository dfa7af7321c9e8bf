"""Declared schemas of the landing, staging and warehouse tables.

Every read names its schema; nothing is inferred.  Column names are lower case.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)
PCT = T.DecimalType(10, 4)
VALUE = T.DecimalType(20, 2)
MARKET_CAP = T.DecimalType(20, 0)

PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


# Landing tables, as the loading jobs receive them.
PRICE_ROWS = _fields(
    ("delivery_id", T.LongType()),
    ("line_no", T.IntegerType()),
    ("symbol", T.StringType()),
    ("trade_date", T.DateType()),
    ("open_price", PRICE),
    ("high_price", PRICE),
    ("low_price", PRICE),
    ("close_price", PRICE),
    ("volume", T.LongType()),
    ("load_ts", T.TimestampType()),
    ("source_name", T.StringType()),
)

PRICE_PAYLOADS = _fields(
    ("payload_id", T.LongType()),
    ("file_name", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("body", T.StringType()),
)

COMPANY_PROFILES = _fields(
    ("snapshot_date", T.DateType()),
    ("symbol", T.StringType()),
    ("company_name", T.StringType()),
    ("exchange", T.StringType()),
    ("sector", T.StringType()),
    ("industry", T.StringType()),
    ("country", T.StringType()),
    ("market_cap", T.StringType()),
    ("description", T.StringType()),
    ("fetched_at", T.TimestampType()),
)

PROFILE_PAYLOADS = _fields(
    ("payload_id", T.LongType()),
    ("file_name", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("body", T.StringType()),
)

MEMBER_TEXT_COLUMNS = [
    "symbol",
    "security_name",
    "gics_sector",
    "gics_sub_industry",
    "hq_location",
    "date_added",
    "cik",
    "founded",
]

INDEX_MEMBERS = _fields(*[(c, T.StringType()) for c in MEMBER_TEXT_COLUMNS], ("load_ts", T.TimestampType()))

MEMBER_PAGES = _fields(
    ("page_id", T.LongType()),
    ("url", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("html", T.StringType()),
)

LANDING = {
    "price_rows": PRICE_ROWS,
    "price_payloads": PRICE_PAYLOADS,
    "company_profiles": COMPANY_PROFILES,
    "profile_payloads": PROFILE_PAYLOADS,
    "index_members": INDEX_MEMBERS,
    "member_pages": MEMBER_PAGES,
}

# Staging tables.
STAGED_PRICES = _fields(
    ("symbol", T.StringType()),
    ("trade_date", T.DateType()),
    ("open_price", PRICE),
    ("high_price", PRICE),
    ("low_price", PRICE),
    ("close_price", PRICE),
    ("volume", T.LongType()),
    ("load_ts", T.TimestampType()),
    ("source_name", T.StringType()),
    ("delivery_id", T.LongType()),
)

STAGED_OVERVIEW = _fields(
    ("symbol", T.StringType()),
    ("company_name", T.StringType()),
    ("exchange", T.StringType()),
    ("sector", T.StringType()),
    ("industry", T.StringType()),
    ("country", T.StringType()),
    ("market_cap", MARKET_CAP),
    ("description", T.StringType()),
    ("load_ts", T.TimestampType()),
)

STAGED_MEMBERS = INDEX_MEMBERS

# Star schema.
DIM_DATE = _fields(
    ("date_key", T.IntegerType()),
    ("full_date", T.DateType()),
    ("day_of_month", T.IntegerType()),
    ("day_name", T.StringType()),
    ("day_of_week", T.IntegerType()),
    ("week_of_year", T.IntegerType()),
    ("month_num", T.IntegerType()),
    ("month_name", T.StringType()),
    ("quarter_num", T.IntegerType()),
    ("year_num", T.IntegerType()),
    ("is_month_end", T.StringType()),
    ("is_year_end", T.StringType()),
)

DIM_COMPANY = _fields(
    ("company_key", T.LongType()),
    ("symbol", T.StringType()),
    ("company_name", T.StringType()),
    ("exchange", T.StringType()),
    ("sector", T.StringType()),
    ("industry", T.StringType()),
    ("sub_industry", T.StringType()),
    ("country", T.StringType()),
    ("valid_from", T.DateType()),
    ("valid_to", T.DateType()),
    ("is_current", T.StringType()),
)

FACT_COLUMNS = [
    "date_key",
    "company_key",
    "symbol",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "traded_value",
    "daily_return_pct",
    "intraday_range",
    "sma_20",
    "ema_20",
    "volatility_20",
]

# Maximum text lengths the warehouse declares.
TEXT_LIMITS = {
    "symbol": 10,
    "company_name": 200,
    "exchange": 20,
    "sector": 100,
    "industry": 150,
    "sub_industry": 150,
    "country": 50,
    "day_name": 12,
    "month_name": 12,
}
