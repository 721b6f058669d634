"""Loading an upload: both CSV dialects, null tokens, strict typing, replacement."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from funnelkit.schemas import RAW_TABLES
from funnelkit.sources.load import load_raw_files, load_raw_lines

PLAIN_HEADER = "product_id,created_at,product_name"
QUOTED_HEADER = "website_pageview_id,created_at,website_session_id,pageview_url"


def _write_upload(folder: str, files: dict[str, list[str]]) -> None:
    """Write CSV files: plain ones end lines with CRLF, the pageview file with LF."""
    for name, lines in files.items():
        sep = "\n" if name == "website_pageviews" else "\r\n"
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as f:
            f.write(sep.join(lines) + sep)


def _minimal_upload(products: list[str], pageviews: list[str]) -> dict[str, list[str]]:
    headers = {
        "orders": "order_id,created_at,website_session_id,user_id,primary_product_id,items_purchased,price_usd,cogs_usd",
        "order_items": "order_item_id,created_at,order_id,product_id,is_primary_item,price_usd,cogs_usd",
        "order_item_refunds": "order_item_refund_id,created_at,order_item_id,order_id,refund_amount_usd",
        "website_sessions": "website_session_id,created_at,user_id,is_repeat_session,utm_source,utm_campaign,utm_content,device_type,http_referer",
    }
    files = {t: [h] for t, h in headers.items()}
    files["orders"].append("1,2012-03-19 08:05:00,1,1,1,1, 1.005 ,0.50")
    files["products"] = [PLAIN_HEADER, *products]
    files["website_pageviews"] = [QUOTED_HEADER, *pageviews]
    return files


def test_dialects_null_tokens_and_money(spark, tmp_path):
    # Made-up upload exercising each CSV case.
    src = tmp_path / "src"
    src.mkdir()
    products = [
        '1,2012-01-01 00:00:00, "q" ',
        "2,2012-01-01 00:00:00,NULL",
        "3,2012-01-01 00:00:00,Null",
        "4,2012-01-01 00:00:00,N/A",
        "5,2012-01-01 00:00:00,",
        "6 , 2012-01-01 00:00:00 ,  plain words  ",
    ]
    pageviews = [
        '1,2012-03-19 08:00:00,1,"a,b"',
        '2,2012-03-19 08:00:00,1,"a""b"',
        '3,2012-03-19 08:00:00,1,""',
        '4,2012-03-19 08:00:00,1," x "',
        "5,2012-03-19 08:00:00,1,NaN",
        "6,2012-03-19 08:00:00,1,null",
    ]
    _write_upload(str(src), _minimal_upload(products, pageviews))
    dest = str(tmp_path / "raw")
    counts = {r.table_name: r.row_count for r in load_raw_files(spark, str(src), dest).collect()}
    assert counts["PRODUCTS"] == 6 and counts["WEBSITE_PAGEVIEWS"] == 6 and counts["WEBSITE_SESSIONS"] == 0
    names = {r.product_id: r.product_name for r in spark.read.parquet(os.path.join(dest, "products")).collect()}
    assert names == {1: '"q"', 2: None, 3: "Null", 4: None, 5: None, 6: "plain words"}
    urls = {r.website_pageview_id: r.pageview_url for r in spark.read.parquet(os.path.join(dest, "website_pageviews")).collect()}
    assert urls == {1: "a,b", 2: 'a"b', 3: None, 4: " x ", 5: None, 6: None}
    order = spark.read.parquet(os.path.join(dest, "orders")).collect()[0]
    assert order.price_usd == Decimal("1.01") and order.created_at == dt.datetime(2012, 3, 19, 8, 5)


@pytest.mark.parametrize(
    "bad_line",
    ["7,2012-01-01 00:00:00,a,b", "7,2012-01-01 00:00:00", "1.5,2012-01-01 00:00:00,x", "7,not a time,x"],
)
def test_malformed_line_fails_and_keeps_previous_tables(spark, tmp_path, bad_line):
    good, bad = tmp_path / "good", tmp_path / "bad"
    good.mkdir()
    bad.mkdir()
    _write_upload(str(good), _minimal_upload(["1,2012-01-01 00:00:00,kept"], []))
    _write_upload(str(bad), _minimal_upload(["1,2012-01-01 00:00:00,new", bad_line], []))
    dest = str(tmp_path / "raw")
    load_raw_files(spark, str(good), dest)
    with pytest.raises(Exception):
        load_raw_files(spark, str(bad), dest)
    kept = spark.read.parquet(os.path.join(dest, "products")).collect()
    assert [r.product_name for r in kept] == ["kept"]
    assert not [name for name in os.listdir(dest) if name.startswith("_staging")]


def test_line_table_and_files_load_identically_and_reruns_change_nothing(spark, sf_small, tmp_path):
    lines_path = os.path.join(sf_small, "raw_file_lines.parquet")
    src = tmp_path / "files"
    src.mkdir()
    con = duckdb.connect()
    for table in RAW_TABLES:
        rows = con.execute(
            f"SELECT line FROM read_parquet('{lines_path}') WHERE file_name = '{table}.csv' ORDER BY line_number"
        ).fetchall()
        with open(src / f"{table}.csv", "w", newline="") as f:
            f.write("".join(r[0] + "\n" for r in rows))
    lines = spark.read.parquet(lines_path)
    from_lines, from_files = str(tmp_path / "a"), str(tmp_path / "b")
    first = load_raw_lines(spark, lines, from_lines).collect()
    again = load_raw_lines(spark, lines, from_lines).collect()
    files = load_raw_files(spark, str(src), from_files).collect()
    assert first == again == files
    for table in RAW_TABLES:
        a = spark.read.parquet(os.path.join(from_lines, table))
        b = spark.read.parquet(os.path.join(from_files, table))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_bare_count_still_parses_every_line(spark):
    from funnelkit.sources.csv import parse_csv_lines

    # Made-up lines: the second has one field too many.
    lines = spark.createDataFrame(
        [("1,2012-01-01 00:00:00,name",), ("2,2012-01-01 00:00:00,a,b",)], "line string"
    )
    with pytest.raises(Exception):
        parse_csv_lines(lines, "products").count()


def test_unparsable_values_fail_also_without_ansi_mode(spark):
    from funnelkit.sources.csv import parse_csv_lines

    # Made-up lines: an id with a fraction and a month 13.
    bad = [("1.5,2012-01-01 00:00:00,x",), ("2,2012-13-01 00:00:00,y",)]
    good = [("3, 2012-01-01 00:00:00 ,z",)]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for line in bad:
            lines = spark.createDataFrame([line], "line string")
            with pytest.raises(Exception):
                parse_csv_lines(lines, "products").collect()
        ok = parse_csv_lines(spark.createDataFrame(good, "line string"), "products").collect()
        assert [(r.product_id, r.product_name) for r in ok] == [(3, "z")]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
