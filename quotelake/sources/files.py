"""Readers for raw feed files in a folder, as an alternative to payload tables.

* ``prices_<SYMBOL>.csv`` / ``compact_<SYMBOL>.csv``: read as CSV text with a
  declared all-text schema; the symbol comes from the file name
  (``_metadata.file_name``) and the trade date from the first 10 characters
  of the timestamp.
* ``overview<SYMBOL>.json`` and listing pages: each file is one record
  (``wholetext``) handed to the same parsers as the payload tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.schemas import PRICE_COLUMNS
from quotelake.sources import payloads

_PRICE_TEXT = T.StructType([T.StructField(c, T.StringType(), True) for c in payloads.PRICE_HEADER])


def read_price_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed price rows of every price CSV file below ``path``.

    Files whose text is an error body (JSON or HTML) give no rows, because
    their first field never parses as a date.
    """
    raw = (
        spark.read.schema(_PRICE_TEXT)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
        .select("*", F.col("_metadata.file_name").alias("file_name"))
    )
    date = F.try_to_date(F.substring(F.trim("timestamp"), 1, 10), "yyyy-MM-dd")
    vol = F.trim("volume").try_cast("decimal(38,6)")
    return raw.filter(date.isNotNull()).select(
        F.regexp_extract("file_name", r"^[^_]*_(.*)\.csv$", 1).alias("symbol"),
        date.alias("trade_date"),
        *[F.round(F.trim(src).try_cast("decimal(38,18)"), 4).try_cast("decimal(12,4)").alias(dst)
          for src, dst in zip(["open", "high", "low", "close"], PRICE_COLUMNS)],
        F.when(vol == F.floor(vol), vol.try_cast("bigint")).alias("volume"),
        "file_name",
    )


def missing_symbols(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Symbols of ``wanted`` (column ``symbol``) with no price row: an empty history."""
    return wanted.select("symbol").distinct().join(rows.select("symbol").distinct(), "symbol", "left_anti")


def _whole_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def read_profile_files(spark: SparkSession, path: str) -> DataFrame:
    """One staged overview row per accepted ``overview<SYMBOL>.json`` file."""
    files = _whole_files(spark, path).withColumn("payload_id", F.xxhash64("file_name"))
    return payloads.parse_profile_payloads(files).join(files.select("payload_id", "file_name"), "payload_id")


def read_member_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Index members from listing pages stored as HTML files (first table of each)."""
    files = _whole_files(spark, path).select(
        F.xxhash64("file_name").alias("page_id"), F.col("file_name").alias("url"), "fetched_at", F.col("body").alias("html")
    )
    return payloads.parse_member_pages(files)
