"""Payload parsers and the staging CSV round trip, on hand-made inputs."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from quotelake.operators import dimensions as D
from quotelake.plans import jobs
from quotelake.sources import payloads, staging_csv

TS = dt.datetime(2024, 5, 1, 12, 0)


def _payloads(spark, bodies):
    return spark.createDataFrame(
        [(i + 1, name, TS, body) for i, (name, body) in enumerate(bodies)],
        "payload_id long, file_name string, fetched_at timestamp, body string",
    )


def test_price_payloads(spark):
    # Made-up feed files for the test: a good compact file with CRLF, offsets, float noise,
    # 'nan' and '.0' volumes; then a JSON error, an HTML error page and a header-only file.
    good = (
        "timestamp,open,high,low,close,volume\r\n"
        "2024-03-04 00:00:00-05:00,10.123456,10.5,9.99995,10.00005,1200.0\r\n"
        "2024-03-01,nan,11,9,10,\r\n"
        "\r\n"
        "2024-02-29,1,2,0.5,1.5,12.5\r\n"
    )
    raw = _payloads(spark, [
        ("compact_AB.C.csv", good),
        ("prices_ERR.csv", '  {"Note": "rate limit"}'),
        ("prices_HTML.csv", "<html><body>error</body></html>"),
        ("prices_EMPTY.csv", "timestamp,open,high,low,close,volume\n"),
    ])
    rows = {r["line_no"]: r for r in payloads.parse_price_payloads(raw).collect()}
    assert sorted(rows) == [1, 2, 3]
    first = rows[1]
    assert (first["symbol"], first["trade_date"]) == ("AB.C", dt.date(2024, 3, 4))
    assert (first["open_price"], first["low_price"], first["close_price"], first["volume"]) == (
        Decimal("10.1235"), Decimal("10.0000"), Decimal("10.0001"), 1200)
    assert rows[2]["open_price"] is None and rows[2]["volume"] is None
    assert rows[3]["volume"] is None
    rejects = {r["payload_id"]: r["reason"] for r in payloads.price_payload_rejects(raw).collect()}
    assert rejects == {2: "json_error_body", 3: "html_error_body", 4: "no_data_lines"}


def test_profile_payloads(spark):
    # Made-up profile objects for the test, including escapes, nulls and broken bodies.
    bodies = [
        ("overviewAAA.json", '{"Symbol": "AAA", "Name": "Soci\\u00e9t\\u00e9 \\"A\\"", "Sector": "", '
                             '"Country": null, "MarketCapitalization": "None", "Extra": 1}'),
        ("overviewBBB.json", '{\n    "Symbol": "BBB",\n    "Name": "B, Inc"\n}'),
        ("overviewX.json", '{"Information": "Request rate above the free tier."}'),
        ("overviewY.json", "{}"),
        ("overviewZ.json", '{"Symbol": "ZZZ", "Name": "Trunc'),
        ("overviewN.json", '{"Symbol": null}'),
        ("overviewM.json", '{"Symbol": 123}'),
        ("overviewO.json", '{"Symbol": {"x": "AAA"}}'),
        ("overviewP.json", '{"Symbol": "AAA"} trailing'),
    ]
    raw = _payloads(spark, bodies)
    ok = {r["payload_id"]: r for r in payloads.parse_profile_payloads(raw).collect()}
    assert sorted(ok) == [1, 2]
    a = ok[1]
    assert (a["symbol"], a["company_name"], a["sector"], a["country"], a["market_cap"]) == (
        "AAA", 'Société "A"', None, None, "None")
    assert ok[2]["company_name"] == "B, Inc"
    rejected = {r["payload_id"] for r in payloads.profile_payload_rejects(raw).collect()}
    assert rejected == {3, 4, 5, 6, 7, 8, 9}


def test_member_pages(spark):
    # A made-up listing page: entities, links, an empty cell, a short row and a second table.
    page = (
        "<html><body><table><tr><th>Symbol</th><th>Security</th><th>S</th><th>SI</th><th>HQ</th>"
        "<th>Added</th><th>CIK</th><th>Founded</th></tr>"
        "<tr><td><a href='x'>AAA</a></td><td>A &amp; B</td><td>Tech</td><td>Soft</td><td> Town, ST </td>"
        "<td>2001-01-01</td><td>0000123456</td><td></td></tr>"
        "<tr><td>BBB</td><td>B</td><td>Tech</td><td>Soft</td><td>X</td><td>2001-01-01</td><td>0000000001</td></tr>"
        "</table><table><tr><td>CCC</td><td>1</td><td>2</td><td>3</td><td>4</td><td>5</td><td>6</td><td>7</td></tr>"
        "</table></body></html>"
    )
    pages = spark.createDataFrame([(9, "https://listings.example.test/p1", TS, page)],
                                  "page_id long, url string, fetched_at timestamp, html string")
    rows = payloads.parse_member_pages(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["row_no"], r["symbol"], r["security_name"], r["hq_location"], r["cik"], r["founded"]) == (
        1, "AAA", "A & B", "Town, ST", "0000123456", None)
    assert [(x["page_id"], x["row_no"]) for x in payloads.member_page_rejects(pages).collect()] == [(9, 2)]


def test_overview_typing(spark):
    profiles = spark.createDataFrame(
        [
            (dt.date(2024, 1, 1), "OLD", "x", "", "", "", "", "1", "", TS),
            (dt.date(2026, 1, 1), "AAA", "", "NYSE", "Tech", "", "", "123.0", "d", TS),
            (dt.date(2026, 1, 1), "BBB", "B", "NYSE", "Tech", "", "", "None", "", TS),
            (dt.date(2026, 1, 1), "CCC", "C", "NYSE", "Tech", "", "", "12a", "", TS),
        ],
        "snapshot_date date, symbol string, company_name string, exchange string, sector string, "
        "industry string, country string, market_cap string, description string, fetched_at timestamp",
    )
    rows = {r["symbol"]: r for r in D.stage_company_overview(profiles).collect()}
    assert sorted(rows) == ["AAA", "BBB", "CCC"]
    assert rows["AAA"]["market_cap"] == Decimal(123) and rows["AAA"]["company_name"] is None
    assert rows["BBB"]["market_cap"] is None and rows["CCC"]["market_cap"] is None


def test_staging_csv_round_trip(spark):
    # Made-up text with commas, quotes, line breaks and the token NA.
    overview = spark.createDataFrame(
        [("NA", "Comma, Inc", "NYSE", "Tech", "Soft", "USA", Decimal(5), 'He said "hi"\nand left', TS),
         ("B", None, None, None, None, None, None, None, TS)],
        "symbol string, company_name string, exchange string, sector string, industry string, country string, "
        "market_cap decimal(20,0), description string, load_ts timestamp",
    )
    folder = tempfile.mkdtemp(prefix="csv-")
    assert staging_csv.write_set(overview, f"{folder}/company_overview", "company_overview") == 2
    back = staging_csv.read_company_overview(spark, f"{folder}/company_overview")
    assert sorted(back.collect()) == sorted(overview.drop("load_ts").collect())


def test_load_staging_csv_keeps_tables_without_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="load-")
    jobs.write_staging_csv_to(spark, sf0001, f"{folder}/csv")
    first = {r["table_name"]: (r["rows"], r["replaced"]) for r in
             jobs.load_staging_csv_from(spark, f"{folder}/csv", f"{folder}/tables", TS, "feed:daily-eod").collect()}
    assert all(replaced for _, replaced in first.values())
    partial = tempfile.mkdtemp(prefix="partial-")
    jobs.write_staging_csv_to(spark, sf0001, partial)
    only_prices = f"{partial}/daily_prices"
    second = {r["table_name"]: (r["rows"], r["replaced"]) for r in
              jobs.load_staging_csv_from(spark, only_prices.rsplit("/", 1)[0] + "/none", f"{folder}/tables", TS,
                                         "feed:daily-eod").collect()}
    assert {k: v[0] for k, v in second.items()} == {k: v[0] for k, v in first.items()}
    assert not any(replaced for _, replaced in second.values())


def test_file_readers_match_payload_parsers(spark, sf001):
    """Write the landed payloads out as files and read them back as a folder."""
    from pathlib import Path

    from quotelake.sources import files, tables

    folder = Path(tempfile.mkdtemp(prefix="raw-"))
    (folder / "prices").mkdir()
    (folder / "profiles").mkdir()
    raw = tables.price_payloads(spark, sf001)
    accepted = payloads.parse_price_payloads(raw)
    # Only the newest payload per file name is written, as a file store keeps one file per name.
    newest = {}
    for r in raw.orderBy("fetched_at").collect():
        newest[r["file_name"]] = r
    for name, r in newest.items():
        (folder / "prices" / name).write_text(r["body"], encoding="utf-8")
    from_files = files.read_price_files(spark, str(folder / "prices")).drop("file_name")
    kept = accepted.join(spark.createDataFrame([(r["payload_id"],) for r in newest.values()], "payload_id long"),
                         "payload_id").select("symbol", "trade_date", "open_price", "high_price", "low_price",
                                              "close_price", "volume")
    assert sorted(from_files.collect()) == sorted(kept.collect())
    for r in tables.profile_payloads(spark, sf001).collect():
        (folder / "profiles" / f"{r['payload_id']}-{r['file_name']}").write_text(r["body"], encoding="utf-8")
    profiles = files.read_profile_files(spark, str(folder / "profiles"))
    assert profiles.count() == payloads.parse_profile_payloads(tables.profile_payloads(spark, sf001)).count()


def test_profile_body_is_exactly_one_object(spark):
    good = ['\n{"Symbol": "AB", "Name": "A \\u00e9"}\t', '{"Symbol": "NaN"}', '{"Symbol":"AB","Name":null,"Other":[1,{"a":2}]}', '{"Symbol": "12"}']
    bad = ['{"Symbol":"A"}{"Symbol":"B"}', '{"Symbol":"A"},{"Symbol":"B"}', '{"Symbol":"A"}}', "{'Symbol':'A'}", '{"Symbol":"A"', '{"Symbol":12}',
           '{"Symbol":null}', '{"Symbol":["A"]}', '{"Symbol":""}', "{}", '[{"Symbol":"A"}]', '"Symbol"', "", '{"Symbol":"A"}] [{"Symbol":"B"}', '{"Symbol":"A"},null']
    df = _payloads(spark, [("overviewAB.json", body) for body in good + bad])
    found = [(r.payload_id, r.symbol, r.company_name) for r in payloads.parse_profile_payloads(df).orderBy("payload_id").collect()]
    assert found == [(1, "AB", "A é"), (2, "NaN", None), (3, "AB", None), (4, "12", None)]
    assert payloads.profile_payload_rejects(df).count() == len(bad)
