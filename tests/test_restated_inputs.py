"""Inputs that change or break in place: restated files, blanks, interrupted reloads, extreme prices."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quotelake.functions.exprs import round_to
from quotelake.plans import jobs, storage
from quotelake.session import scratch_path
from quotelake.sources import staging_csv


def test_replaced_partition_file_changes_the_signature(spark, tmp_path):
    part = tmp_path / "table" / "year=2024"
    part.mkdir(parents=True)
    (part / "a.parquet").write_bytes(b"old!")
    before = storage.signature(spark, str(tmp_path / "table"))
    (part / "a.parquet").write_bytes(b"new!")
    os.utime(part / "a.parquet", (1, 1))
    assert storage.signature(spark, str(tmp_path / "table")) != before


def test_blanks_survive_the_staging_csv(spark):
    columns = staging_csv.CSV_COLUMNS["company_overview"]
    row = {c: None for c in columns} | {"symbol": "ABCD", "company_name": " Blank Ends ", "market_cap": "5"}
    df = spark.createDataFrame([tuple(row[c] for c in columns)], ", ".join(f"{c} string" for c in columns))
    folder = scratch_path(spark, "csv")
    staging_csv.write_set(df, folder, "company_overview")
    assert staging_csv.READERS["company_overview"](spark, folder).first()["company_name"] == " Blank Ends "


def test_interrupted_reload_keeps_the_previous_rows(spark):
    tables = scratch_path(spark, "tables")
    spark.range(3).write.parquet(f"{tables}/daily_prices/v000001")
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tables}/daily_prices/v000002")
    found = jobs.load_staging_csv_from(spark, scratch_path(spark, "no-csv"), tables, None, None).collect()
    assert {r["table_name"]: r["rows"] for r in found}["daily_prices"] == 3


def test_value_beyond_its_type_is_null(spark):
    assert spark.range(1).select(round_to(F.lit("149999900").cast("decimal(20,4)"), 4, "decimal(10,4)")).first()[0] is None
