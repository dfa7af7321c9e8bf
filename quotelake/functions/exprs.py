"""Scalar and aggregate Column expressions.

Money and percentages stay in decimal arithmetic so that rounding (half away
from zero, which is what ``round`` does on decimals) acts on exact values.
Doubles are used only for standard deviation and correlation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish calendar names, Monday first and January first.
DAY_NAMES_ES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]
MONTH_NAMES_ES = [
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_to(col, places: int, dtype: str | None = None) -> Column:
    """Round half away from zero; optionally cast to a declared decimal type.

    A value that the type can't hold becomes NULL, so one extreme price doesn't stop a load.
    """
    out = F.round(_c(col), places)
    return out.try_cast(dtype) if dtype else out


def exact_mean(col) -> Column:
    """Mean as sum / count in decimal, so it is exact to 20 places before any rounding.

    Spark's ``avg`` of a decimal rounds to the input scale + 4 first, which can
    move a later rounding step across a tie.
    """
    c = _c(col)
    return F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)"))


def sample_stddev(col) -> Column:
    """Sample standard deviation that is 0 for exactly one value and NULL for none."""
    c = _c(col)
    return F.when(F.count(c) == 1, F.lit(0.0)).otherwise(F.stddev_samp(c))


def pct_change(new, base) -> Column:
    """(new / base - 1) * 100 in exact decimal arithmetic; NULL when base is 0 or NULL."""
    return (F.try_divide(_c(new), _c(base)) - 1) * 100


def share_pct(part, whole) -> Column:
    """100 * part / whole; NULL when whole is 0."""
    return F.try_divide(_c(part) * 100, _c(whole))


def blank_to_null(col) -> Column:
    """Empty text is stored as NULL."""
    c = _c(col)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def title_case(col) -> Column:
    """Capitalise each maximal run of Unicode letters and digits.

    The first character of a run is upper-cased and the rest lower-cased; any
    other character is kept and ends the run, so 'COCA-COLA co' becomes
    'Coca-Cola Co' and 'amazon.com inc' becomes 'Amazon.Com Inc'.
    """
    pieces = F.regexp_extract_all(_c(col), F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 1)
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^[\p{L}\p{N}]"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.when(_c(col).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def date_key(col) -> Column:
    """yyyymmdd as an integer."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(col) -> Column:
    """ISO weekday: Monday 1 to Sunday 7."""
    return (F.weekday(_c(col)) + 1).cast("int")


def day_name_es(col) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES_ES]), iso_weekday(col))


def month_name_es(col) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES_ES]), F.month(_c(col)))
