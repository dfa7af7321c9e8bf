"""Star-schema constraint checks, load audit counts and the landing-data scorecard.

Parquet enforces no constraint, so the rules of the warehouse are checked by
aggregates: one ``count_if`` pass per table for required values, flags and
text lengths, one grouped count per key, and one anti join per foreign key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.schemas import DIM_DATE, PRICE_COLUMNS, TEXT_LIMITS

DIM_COMPANY_REQUIRED = ["company_key", "symbol", "company_name", "sector", "valid_from", "valid_to", "is_current"]
FACT_REQUIRED = ["date_key", "company_key", *PRICE_COLUMNS, "volume"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row_checks(df: DataFrame, table: str, checks: list[tuple[str, F.Column]]) -> DataFrame:
    """One aggregate pass; each check counts the rows where its condition holds."""
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    items = [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"),
                      F.col(f"c{i}").cast("long").alias("violations")) for i, (name, _) in enumerate(checks)]
    return agg.select(F.inline(F.array(*items)))


def _repeated_keys(df: DataFrame, table: str, name: str, keys: list[str]) -> DataFrame:
    """Rows whose key occurs more than once."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), "violations"
    )


def _orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    missing = fact.select(key).join(dim.select(key).distinct(), key, "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit("fact_daily_quote").alias("table_name"), F.lit(f"foreign_key:{key}").alias("constraint_name"), "violations"
    )


def _lengths(columns: list[str]) -> list[tuple[str, F.Column]]:
    return [(f"length:{c}", F.length(c) > TEXT_LIMITS[c]) for c in columns if c in TEXT_LIMITS]


def _flag(col: str) -> tuple[str, F.Column]:
    return f"flag:{col}", F.col(col).isNotNull() & ~F.col(col).isin("Y", "N")


def check_constraints(dim_date: DataFrame, dim_company: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per (table, rule) with the number of offending rows."""
    date_checks = [(f"not_null:{c}", F.col(c).isNull()) for c in DIM_DATE.fieldNames()]
    date_checks += [_flag("is_month_end"), _flag("is_year_end")] + _lengths(["day_name", "month_name"])
    company_checks = [(f"not_null:{c}", F.col(c).isNull()) for c in DIM_COMPANY_REQUIRED]
    company_checks += [_flag("is_current")] + _lengths(
        ["symbol", "company_name", "exchange", "sector", "industry", "sub_industry", "country"]
    )
    fact_checks = [(f"not_null:{c}", F.col(c).isNull()) for c in FACT_REQUIRED]
    return _union(
        [
            _row_checks(dim_date, "dim_date", date_checks),
            _repeated_keys(dim_date, "dim_date", "primary_key", ["date_key"]),
            _repeated_keys(dim_date, "dim_date", "unique:full_date", ["full_date"]),
            _row_checks(dim_company, "dim_company", company_checks),
            _repeated_keys(dim_company, "dim_company", "primary_key", ["company_key"]),
            _row_checks(fact, "fact_daily_quote", fact_checks),
            _repeated_keys(fact, "fact_daily_quote", "primary_key", ["date_key", "company_key"]),
            _orphans(fact, dim_date, "date_key"),
            _orphans(fact, dim_company, "company_key"),
        ]
    )


def _named_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("value")).select(F.lit(name).alias("name"), "value")


def counts_row(named: dict[str, DataFrame]) -> DataFrame:
    """One row with a count column per entry; zero for empty inputs."""
    stacked = _union([_named_count(df, name) for name, df in named.items()])
    return stacked.groupBy().agg(
        *[F.coalesce(F.max(F.when(F.col("name") == n, F.col("value"))), F.lit(0)).cast("long").alias(n) for n in named]
    )


def load_audit(history: DataFrame, fact: DataFrame, dim_company: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Row counts of staged prices, facts, company versions and calendar days."""
    return counts_row({"stage_rows": history, "fact_rows": fact, "company_rows": dim_company, "date_rows": dim_date})


def scorecard(checks: dict[str, DataFrame]) -> DataFrame:
    """Stack one-row ``violations`` frames into (check_name, violations)."""
    return _union(
        [df.select(F.lit(name).alias("check_name"), F.col("violations").cast("long").alias("violations"))
         for name, df in checks.items()]
    )


def count_as_violations(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations"))
