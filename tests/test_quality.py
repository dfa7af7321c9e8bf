"""Scorecard and constraint checks agree with the checks they summarise, and catch faults."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotelake.operators import quality as Q
from quotelake.plans import jobs

from .conftest import data_dir


def test_scorecard_matches_individual_checks(spark):
    base = data_dir("odd")
    card = {r["check_name"]: r["violations"] for r in jobs.quality_scorecard(spark, base).collect()}
    assert len(card) == 11
    assert card["null_key_rows"] == jobs.candidate_key_check(spark, base).collect()[0]["nulls"]
    assert card["duplicate_key_groups"] == jobs.duplicate_keys(spark, base).count()
    assert card["orphan_symbols"] == jobs.orphan_symbols(spark, base).count()
    assert card["non_positive_values"] == jobs.invalid_values(spark, base).collect()[0]["non_positive_values"]
    rows = jobs._prices(spark, base)
    assert card["repeated_lines"] == rows.count() - rows.select("delivery_id", "line_no").distinct().count()
    assert card["zero_volume_rows"] == rows.filter("volume = 0").count()
    assert card["high_below_low"] == rows.filter("high_price < low_price").count()


def test_built_warehouse_passes_and_faults_are_caught(spark, sf0001):
    wh = jobs.stored_warehouse(spark, sf0001)
    checks = Q.check_constraints(wh.dim_date, wh.dim_company, wh.fact)
    assert checks.filter("violations > 0").count() == 0
    assert checks.count() > 30
    doubled = wh.fact.unionByName(wh.fact.limit(1))
    orphan = wh.fact.withColumn("company_key", F.when(F.col("date_key") == F.lit(wh.fact.first()["date_key"]),
                                                      F.lit(-1).cast("long")).otherwise(F.col("company_key")))
    bad_flag = wh.dim_company.withColumn("is_current", F.lit("X"))
    bad = {(r["table_name"], r["constraint_name"]): r["violations"] for r in
           Q.check_constraints(wh.dim_date, bad_flag, doubled.unionByName(orphan)).filter("violations > 0").collect()}
    assert ("fact_daily_quote", "primary_key") in bad
    assert ("fact_daily_quote", "foreign_key:company_key") in bad
    assert ("dim_company", "flag:is_current") in bad
