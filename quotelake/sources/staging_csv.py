"""Staging sets as CSV files, and typed reloads of those files.

Writing uses RFC-style quoting (a quote inside text is doubled), so text with
commas, quotes or line breaks reads back unchanged with ``multiLine``.  NULL
is written as an empty field and read back as NULL; the text 'NA' stays a
value.  Each set is a folder of part files written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.schemas import MEMBER_TEXT_COLUMNS, PRICE_COLUMNS

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    # Blanks at the ends of a text are part of it.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Columns of each staging set as written to CSV (audit columns left out).
CSV_COLUMNS = {
    "daily_prices": ["symbol", "trade_date", *PRICE_COLUMNS, "volume"],
    "company_overview": ["symbol", "company_name", "exchange", "sector", "industry", "country", "market_cap", "description"],
    "index_members": list(MEMBER_TEXT_COLUMNS),
}


def write_set(df: DataFrame, path: str, name: str) -> int:
    """Write one staging set as CSV with an upper-case header into a new folder; returns the rows written.

    A later hand-over writes another folder, which readers then take instead.
    """
    obs = Observation(f"rows_{name}")
    cols = [F.col(c).alias(c.upper()) for c in CSV_COLUMNS[name]]
    df.select(*cols).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)
    return int(obs.get["rows"])


def _text_read(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_daily_prices(spark: SparkSession, path: str) -> DataFrame:
    """Typed daily prices: date parsed, prices rounded to 4 places, volume whole ('.0' allowed)."""
    schema = T.StructType([T.StructField(c.upper(), T.StringType(), True) for c in CSV_COLUMNS["daily_prices"]])
    raw = spark.read.schema(schema).options(**_CSV_OPTIONS).option("multiLine", "true").csv(path)
    vol = F.col("VOLUME").try_cast("decimal(38,6)")
    return raw.select(
        F.col("SYMBOL").alias("symbol"),
        F.try_to_date(F.col("TRADE_DATE"), "yyyy-MM-dd").alias("trade_date"),
        *[F.round(F.col(c.upper()).try_cast("decimal(38,18)"), 4).try_cast("decimal(12,4)").alias(c) for c in PRICE_COLUMNS],
        F.when(vol == F.floor(vol), vol.try_cast("bigint")).alias("volume"),
    )


def read_company_overview(spark: SparkSession, path: str) -> DataFrame:
    """Typed overview; market_cap as decimal(20,0), unparsable values NULL."""
    schema = T.StructType([T.StructField(c.upper(), T.StringType(), True) for c in CSV_COLUMNS["company_overview"]])
    raw = spark.read.schema(schema).options(**_CSV_OPTIONS).option("multiLine", "true").csv(path)
    cap = F.regexp_replace(F.col("MARKET_CAP"), r"\.0$", "")
    return raw.select(
        *[F.col(c.upper()).alias(c) for c in ["symbol", "company_name", "exchange", "sector", "industry", "country"]],
        F.when(cap.rlike(r"^[0-9]{1,20}$"), cap.try_cast("decimal(20,0)")).alias("market_cap"),
        F.col("DESCRIPTION").alias("description"),
    )


def read_index_members(spark: SparkSession, path: str) -> DataFrame:
    """Membership as text: the declared columns the header holds, the others NULL."""
    raw = _text_read(spark, path)
    present = {c.lower(): c for c in raw.columns}
    return raw.select(
        *[
            (F.col(present[c]).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
            for c in MEMBER_TEXT_COLUMNS
        ]
    )


READERS = {
    "daily_prices": read_daily_prices,
    "company_overview": read_company_overview,
    "index_members": read_index_members,
}
