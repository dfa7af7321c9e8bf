"""Reading the landing tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landing table (``price_rows``, ``company_profiles``, ...) from ``base_dir``."""
    return spark.read.schema(schemas.LANDING[name]).parquet(table_path(base_dir, name))


def price_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_rows")


def company_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "company_profiles")


def index_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "index_members")


def price_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_payloads")


def profile_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "profile_payloads")


def member_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "member_pages")
