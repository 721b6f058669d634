"""Hand-written cases of single values that are easy to get wrong; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from funnelkit.functions.dates import seconds_between
from funnelkit.operators.quality import lookup_coverage
from funnelkit.operators.revenue import product_refund_rates
from funnelkit.operators.slicing import order_lines_with_product
from funnelkit.schemas import raw_struct
from funnelkit.sources.csv import strict_cast

NOON = dt.datetime(2014, 1, 1, 12)


def rows_of(spark, table, *rows):
    schema = raw_struct(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_a_refund_without_amount_still_counts(spark):
    items = rows_of(spark, "order_items", {"order_item_id": 1, "order_id": 1, "product_id": 5})
    refunds = rows_of(spark, "order_item_refunds", {"order_item_refund_id": 1, "order_item_id": 1, "order_id": 1})
    products = rows_of(spark, "products", {"product_id": 5, "product_name": "Bear"})
    row = product_refund_rates(items, refunds, products).first()
    assert (row["items_sold"], row["items_refunded"], row["refund_rate"], row["refund_usd"]) == (1, 1, 100.0, 0)


def test_a_product_listed_twice_does_not_double_order_lines(spark):
    items = rows_of(spark, "order_items", {"order_item_id": 1, "order_id": 1, "product_id": 5})
    orders = rows_of(spark, "orders", {"order_id": 1})
    product = {"product_id": 5, "product_name": "Bear", "created_at": NOON}
    products = rows_of(spark, "products", product, product | {"created_at": NOON + dt.timedelta(days=1)})
    assert [r["product_name"] for r in order_lines_with_product(orders, items, products).collect()] == ["Bear"]


def test_durations_ignore_clock_changes_of_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = [(dt.datetime(2013, 3, 10, 1, 59), dt.datetime(2013, 3, 10, 2, 1)), (NOON, NOON + dt.timedelta(days=2, seconds=5))]
        df = spark.createDataFrame(times, "a timestamp_ntz, b timestamp_ntz")
        assert [r[0] for r in df.select(seconds_between("a", "b")).collect()] == [120, 172_805]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("value", ["2012", "2012-03-19", "2012-03-19T08:00:00"])
def test_uploads_with_incomplete_times_fail(spark, value):
    df = spark.createDataFrame([(value,)], "created_at string")
    with pytest.raises(Exception, match="cannot parse created_at"):
        df.select(strict_cast("created_at", T.TimestampNTZType())).collect()


def test_lookup_coverage_counts_a_value_that_a_lookup_lacks(spark):
    facts_of = {
        "fact_website_sessions": "session_date_key int, session_hour int, is_repeat_session bigint",
        "fact_pageviews": "pageview_date_key int, page_type string",
        "fact_orders": "order_date_key int",
        "fact_order_items": "order_item_date_key int",
        "fact_refunds": "refund_date_key int",
    }
    tables = {name: spark.createDataFrame([], schema) for name, schema in facts_of.items()}
    rows = [(20140101, 5, 1), (20990101, 5, 7), (20990101, None, 7)]
    tables["fact_website_sessions"] = spark.createDataFrame(rows, facts_of["fact_website_sessions"])
    found = {r["key_name"]: tuple(r)[2:] for r in lookup_coverage(spark, tables, spark.createDataFrame([], "entry_url string")).collect()}
    assert found["session_date_key"] == (3, 0, 2, 1)
    assert found["is_repeat_session"] == (3, 0, 2, 1)
    assert found["session_hour"] == (3, 1, 0, 0)
    assert found["entry_url"] == (0, 0, 0, 0)
