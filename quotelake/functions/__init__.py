"""Column expressions shared by the operators (all JVM-side built-ins)."""

from quotelake.functions.exprs import (
    DAY_NAMES_ES,
    MONTH_NAMES_ES,
    blank_to_null,
    date_key,
    day_name_es,
    exact_mean,
    iso_weekday,
    month_name_es,
    pct_change,
    round_to,
    sample_stddev,
    share_pct,
    title_case,
)

__all__ = [
    "DAY_NAMES_ES",
    "MONTH_NAMES_ES",
    "blank_to_null",
    "date_key",
    "day_name_es",
    "exact_mean",
    "iso_weekday",
    "month_name_es",
    "pct_change",
    "round_to",
    "sample_stddev",
    "share_pct",
    "title_case",
]
