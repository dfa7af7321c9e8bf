"""Parsers for raw feed payloads already landed in storage.

* Price files: CSV text, one body per row.  Lines are split and typed with
  built-in expressions inside the row (``split`` / ``posexplode``), so a file
  is parsed where it is read, with no shuffle and no Python.
* Profile objects: JSON parsed once as a variant, each field read as text, so
  invalid or truncated bodies and values of other types are told apart.
* Index listings: the first HTML table of each page, parsed by a small
  standard-library parser inside ``mapInPandas``, one page per row.
"""

from __future__ import annotations

import sys

from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.schemas import MEMBER_TEXT_COLUMNS, PRICE_COLUMNS

# Python workers receive this module's functions by value, so they need not
# find the package on their own path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRICE_HEADER = ["timestamp", "open", "high", "low", "close", "volume"]
PROFILE_KEYS = [
    ("Symbol", "symbol"),
    ("Name", "company_name"),
    ("Exchange", "exchange"),
    ("Sector", "sector"),
    ("Industry", "industry"),
    ("Country", "country"),
    ("MarketCapitalization", "market_cap"),
    ("Description", "description"),
]

# --------------------------------------------------------------------------- prices


def _number(text: Column) -> Column:
    """Decimal value of a CSV field; empty, 'nan' and unparsable text give NULL."""
    return F.trim(text).try_cast("decimal(38,18)")


def _price(text: Column) -> Column:
    return F.round(_number(text), 4).try_cast("decimal(12,4)")


def _whole(text: Column) -> Column:
    """A whole count ('123.0' allowed); other values give NULL."""
    v = _number(text)
    return F.when(v == F.floor(v), v.try_cast("bigint"))


def _price_lines(body: Column) -> Column:
    """Non-blank lines of a body, carriage returns removed."""
    lines = F.transform(F.split(body, "\n"), lambda line: F.regexp_replace(line, "\r$", ""))
    return F.filter(lines, lambda line: F.trim(line) != "")


def _price_reject_reason() -> Column:
    """Why a payload gives no rows; NULL if it gives some."""
    body = F.regexp_replace(F.col("body"), r"^\s+", "")
    return (
        F.when(body.startswith("{"), "json_error_body")
        .when(body.startswith("<"), "html_error_body")
        .when(F.size(_price_lines(F.col("body"))) < 2, "no_data_lines")
    )


def price_payload_rejects(payloads: DataFrame) -> DataFrame:
    """Payloads that give no rows, with the reason."""
    return payloads.select("payload_id", "file_name", _price_reject_reason().alias("reason")).filter(F.col("reason").isNotNull())


def parse_price_payloads(payloads: DataFrame) -> DataFrame:
    """Typed price rows of every accepted price payload.

    symbol comes from the file name (between the first '_' and the final
    '.csv'); line_no counts data lines from 1 in the order sent; trade_date is
    the calendar date in the first 10 characters of the timestamp, never
    shifted by an offset; prices are rounded half away from zero to 4 places;
    volume is a whole count.
    """
    accepted = payloads.filter(_price_reject_reason().isNull())
    exploded = accepted.select(
        "payload_id",
        "fetched_at",
        F.regexp_extract("file_name", r"^[^_]*_(.*)\.csv$", 1).alias("symbol"),
        F.posexplode(F.slice(_price_lines(F.col("body")), 2, 1 << 30)).alias("pos", "line"),
    )
    fields = F.split(F.col("line"), ",")
    typed = exploded.select(
        "payload_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.when(F.col("symbol") != "", F.col("symbol")).alias("symbol"),
        F.try_to_date(F.substring(F.get(fields, 0), 1, 10), "yyyy-MM-dd").alias("trade_date"),
        *[_price(F.get(fields, i + 1)).alias(c) for i, c in enumerate(PRICE_COLUMNS)],
        _whole(F.get(fields, 5)).alias("volume"),
        "fetched_at",
    )
    return typed


# --------------------------------------------------------------------------- profiles

def judged_profiles(payloads: DataFrame) -> DataFrame:
    """Every payload with its profile fields and, if it can't be used, the reject reason.

    A body must hold one JSON object and nothing else.  It is parsed once, inside two
    brackets: there a second object, a spare brace or a missing one is an error, or
    makes a second element.
    """
    whole = F.try_parse_json(F.concat(F.lit("[["), F.col("body"), F.lit("]]")))
    parsed = payloads.select("payload_id", "fetched_at", "body", whole.alias("whole"))

    def part(path: str, kind: str = "variant") -> Column:
        return F.try_variant_get("whole", path, kind)

    one = F.ltrim(F.regexp_replace(F.col("body"), r"^\s+", "")).startswith("{") & part("$[1]").isNull() & part("$[0][1]").isNull()
    symbol = part("$[0][0].Symbol")
    reason = (
        F.when(F.col("whole").isNull() | ~one, "invalid_json")
        .when(symbol.isNull() | F.is_variant_null(symbol), "missing_symbol")
        .when(F.schema_of_variant(symbol) != "STRING", "symbol_not_text")
        .when(part("$[0][0].Symbol", "string") == "", "missing_symbol")
    )
    fields = [part(f"$[0][0].{key}", "string") for key, _ in PROFILE_KEYS]
    return parsed.select(
        "payload_id",
        *[F.when(value != "", value).alias(name) for value, (_, name) in zip(fields, PROFILE_KEYS)],
        "fetched_at",
        reason.alias("reason"),
    )


def profile_payload_rejects(payloads: DataFrame) -> DataFrame:
    return judged_profiles(payloads).filter(F.col("reason").isNotNull()).select("payload_id", "reason")


def parse_profile_payloads(payloads: DataFrame) -> DataFrame:
    """One staged overview row per accepted profile object.

    JSON escapes are decoded, nothing is trimmed; absent keys, JSON null and
    empty strings become NULL, while the text 'None' is kept.
    """
    return judged_profiles(payloads).filter(F.col("reason").isNull()).drop("reason")


# --------------------------------------------------------------------------- index listings


class _FirstTable(HTMLParser):
    """Collects the rows and cell texts of the first <table> of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.finished = False
        self.rows: list[list[str]] = []
        self._cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if self.finished:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth == 1 and tag == "tr":
            self._close_cell()
            self.rows.append([])
        elif self.depth == 1 and tag in ("td", "th") and self.rows:
            self._close_cell()
            self._cell = []

    def handle_endtag(self, tag):
        if self.finished:
            return
        if tag == "table" and self.depth:
            self.depth -= 1
            if self.depth == 0:
                self._close_cell()
                self.finished = True
        elif self.depth == 1 and tag in ("td", "th"):
            self._close_cell()
        elif self.depth == 1 and tag == "tr":
            self._close_cell()

    def _close_cell(self):
        if self._cell is not None and self.rows:
            self.rows[-1].append("".join(self._cell).strip())
        self._cell = None

    def handle_data(self, data):
        if self._cell is not None and self.depth >= 1:
            self._cell.append(data)


def first_table_rows(page: str) -> list[list[str]]:
    """Cell texts of the rows of the first table, header row included."""
    parser = _FirstTable()
    parser.feed(page or "")
    parser.close()
    return parser.rows


_MEMBER_ROW = (
    "page_id long, row_no int, cells int, "
    + ", ".join(f"{c} string" for c in MEMBER_TEXT_COLUMNS)
)


def _parse_pages(batches):
    for pdf in batches:
        out = []
        for page_id, page in zip(pdf["page_id"], pdf["html"]):
            rows = first_table_rows(page)[1:]
            for i, cells in enumerate(rows, start=1):
                values = [c if c != "" else None for c in cells] if len(cells) == 8 else [None] * 8
                out.append([page_id, i, len(cells), *values])
        yield pd.DataFrame(out, columns=["page_id", "row_no", "cells", *MEMBER_TEXT_COLUMNS])


def member_page_rows(pages: DataFrame) -> DataFrame:
    """Every row after the header of each page's first table, with its cell count."""
    return pages.select("page_id", "html").mapInPandas(_parse_pages, schema=_MEMBER_ROW)


def parse_member_pages(pages: DataFrame) -> DataFrame:
    """Index members: rows with exactly 8 cells, columns named by position."""
    return member_page_rows(pages).filter(F.col("cells") == 8).drop("cells")


def member_page_rejects(pages: DataFrame) -> DataFrame:
    """Rows whose cell count is not 8, with page_id and row_no."""
    return member_page_rows(pages).filter(F.col("cells") != 8).select("page_id", "row_no", "cells")
