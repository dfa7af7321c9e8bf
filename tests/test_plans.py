"""Physical-plan properties of the jobs: no Cartesian products, Python only where
it is the design, filters and column pruning reaching the scan."""

from __future__ import annotations

import pytest
from quotelake.operators import history as H
from quotelake.operators import patterns as P
from quotelake.plans import jobs

from .helpers import series_rows, star_rows

# Queries whose plan runs Python by design: the exponential average (Arrow batches per
# symbol), the HTML listing parser and the block correlation.
PYTHON_ALLOWED = {"pair_correlation", "sector_pair_correlation", "ingest_index_members"}

LAZY = [
    "cumulative_return", "indicator_slice", "monthly_rollup", "yoy_variation", "best_worst_quarter",
    "rolling_high_low", "volatility_regimes", "volume_rollup", "sector_year_cube", "return_quartiles",
    "sector_ranking", "max_drawdown", "pair_correlation", "sector_pair_correlation", "sector_momentum",
    "sector_momentum_daily", "gap_up_days", "symbol_summary", "approx_symbol_medians", "price_watermarks",
    "scan_staging_prices", "daily_return", "traded_value", "intraday_range", "sma", "rolling_volatility",
    "denormalized_quotes", "bullish_streaks", "bearish_streaks", "v_recoveries", "golden_cross", "death_cross",
    "longest_streaks", "value_frequencies", "rows_by_sector", "symbol_profile", "log_histogram",
    "return_histogram", "candidate_key_check", "duplicate_keys", "key_uniqueness", "orphan_symbols",
    "invalid_values", "calendar_coverage", "time_cardinality", "hierarchy_counts", "ignored_restatements",
    "late_arrivals", "conform_company", "resolve_company_version", "check_constraints", "load_audit",
    "quarantined_prices", "unmatched_prices", "profile_rejects",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_shape(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
    python_nodes = [n for n in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapGroupsInArrow",
                                "MapInPandas") if n in plan]
    if name not in PYTHON_ALLOWED:
        assert not python_nodes, f"{name} runs Python: {python_nodes}"


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    plan = _plan(jobs.invalid_values(spark, sf0001))
    assert "ReadSchema: struct<open_price" in plan and "symbol" not in plan.split("ReadSchema:")[1].split(">")[0]
    hist = _plan(jobs.staged_history(spark, sf0001))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(trade_date)]" in hist


def test_recoveries_sort_once(spark):
    star = star_rows(spark, "A", [20, 19, 18, 17, 16, 17, 18, 19, 20, 20])
    assert _plan(P.v_recoveries(star)).count("Sort [") == 1


def test_lines_are_sorted_only_after_the_shuffle(spark):
    plan = _plan(H.merge_price_history(series_rows(spark, "A", [1, 2, 3])))
    # Plans are printed from the last step to the first.
    assert plan.count("Sort [") == 1 and plan.index("Sort [") < plan.index("Exchange")


def test_large_dimension_is_joined_by_symbol(spark, sf0001):
    star = jobs.stored_warehouse(spark, sf0001).star
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(star.drop("full_date", "year_num", "quarter_num", "month_num"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning(symbol" in plan and "hashpartitioning(company_key" not in plan
