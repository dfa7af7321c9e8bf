"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quotelake import schemas

D0 = dt.date(2024, 1, 1)


def days(n: int, start: dt.date = D0) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range(n)]


def price_rows(spark, rows):
    """rows: (delivery_id, line_no, symbol, trade_date, open, high, low, close, volume, load_ts, source)."""
    fixed = []
    for r in rows:
        r = list(r)
        for i in range(4, 8):
            r[i] = None if r[i] is None else Decimal(str(r[i]))
        fixed.append(tuple(r))
    return spark.createDataFrame(fixed, schemas.PRICE_ROWS)


def series_rows(spark, symbol: str, closes, start: dt.date = D0, load_ts=dt.datetime(2025, 1, 1), volume=1000):
    """One landed file of daily rows for ``symbol`` with the given closes (open = high = low = close)."""
    out = []
    for i, (d, c) in enumerate(zip(days(len(closes), start), closes), start=1):
        out.append((1, i, symbol, d, c, c, c, c, volume, load_ts, "feed:test"))
    return price_rows(spark, out)


def _dec(v):
    return None if v is None else Decimal(str(v))


def star_rows(spark, symbol: str, closes, start: dt.date = D0, sma=None, ema=None, volume=1000,
              sector="Tech", company_key=1, is_current="Y"):
    """Rows shaped like the star join for one symbol."""
    sma = sma or [None] * len(closes)
    ema = ema or [None] * len(closes)
    out = []
    for d, c, s, e in zip(days(len(closes), start), closes, sma, ema):
        out.append((symbol, "Name", sector, "Ind", is_current, d, d.year, (d.month - 1) // 3 + 1, d.month,
                    _dec(c), _dec(c), volume, None, None, _dec(s), _dec(e), None, company_key))
    schema = (
        "symbol string, company_name string, sector string, industry string, is_current string, full_date date, "
        "year_num int, quarter_num int, month_num int, open_price decimal(12,4), close_price decimal(12,4), "
        "volume bigint, traded_value decimal(20,2), daily_return_pct decimal(10,4), sma_20 decimal(12,4), "
        "ema_20 decimal(12,4), volatility_20 decimal(10,4), company_key bigint"
    )
    return spark.createDataFrame(out, schema)
