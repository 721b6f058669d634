"""Quarantine of raw rows: no row is lost, and what stays clean passes every key check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelkit.operators import quality
from funnelkit.plans import jobs, quarantine
from funnelkit.schemas import RAW_SCHEMAS, RAW_TABLES


@pytest.fixture(scope="module")
def checked(spark, odd, tmp_path_factory):
    dest = str(tmp_path_factory.mktemp("quarantine"))
    jobs.quarantine_bad_rows(spark, odd, dest)
    return {t: quarantine.read_checked(spark, dest, t).cache() for t in RAW_TABLES}


def test_clean_rows_pass_the_key_checks(checked):
    clean = {t: df.where("status = 'clean'").drop("status") for t, df in checked.items()}
    for check in (quality.duplicate_key_counts, quality.null_key_counts, quality.orphan_key_counts):
        assert {r[1] for r in check(clean).collect()} == {0}


def test_no_row_is_lost_or_changed(spark, odd, checked):
    for table, df in checked.items():
        raw = jobs._raw(spark, odd, table)
        kept = df.drop("status")
        assert raw.exceptAll(kept).count() == 0 and kept.exceptAll(raw).count() == 0


def test_statuses_by_hand(spark, monkeypatch):
    monkeypatch.setattr(quarantine, "COPIES", 2)
    at = "2014-01-01 00:00:00"
    lines = {
        "products": [(1, at, "b"), (1, at, "b"), (1, at, "b"), (1, at, "b"), (1, at, "a"), (1, at, None), (None, at, "c")],
        "orders": [(1, at, None, 1, 1, 1, 5, 2), (2, at, None, 1, 9, 1, 5, 2), (2, at, None, 1, 9, 1, 5, 2)],
    }

    def rows(table):
        columns = [c.split() for c in RAW_SCHEMAS[table].replace("(10,2)", "(10;2)").split(", ")]
        made = spark.createDataFrame(lines[table], ", ".join(f"{n} string" if n in ("created_at", "product_name") else f"{n} int" for n, _ in columns))
        return made.select(*[F.col(n).cast(t.replace(";", ",")).alias(n) for n, t in columns])

    products = quarantine.row_status("products", rows("products"), {})
    got = sorted((r.product_name or "", r.status) for r in products.collect())
    assert got == [
        ("", "conflicting"), ("a", "clean"), ("b", "conflicting"), ("b", "repeated"), ("b", "repeated"), ("b", "repeated"),
        ("c", "null_key"),
    ]
    clean = {"products": products.where("status = 'clean'"), "website_sessions": spark.createDataFrame([], RAW_SCHEMAS["website_sessions"])}
    orders = quarantine.row_status("orders", rows("orders"), clean)
    assert sorted((r.order_id, r.status) for r in orders.collect()) == [(1, "clean"), (2, "orphan"), (2, "repeated")]


@pytest.mark.parametrize("held", [1_000_000, 0])
def test_hits_of_a_busy_session_are_spread_over_tasks(spark, monkeypatch, held):
    monkeypatch.setattr(quarantine, "HELD_KEYS", held)
    own = spark.newSession()
    for name, value in {"adaptive.enabled": "false", "autoBroadcastJoinThreshold": "-1", "shuffle.partitions": "16"}.items():
        own.conf.set(f"spark.sql.{name}", value)
    # Made-up hits: half of them in session 1, which is unknown like 100 others; two rows share a key.
    hits = own.range(0, 40_000, numPartitions=4).selectExpr(
        "IF(id = 39999, 39998, id) AS website_pageview_id", "timestamp_ntz'2014-01-01 00:00:00' AS created_at",
        "IF(id < 20000, 1, id) AS website_session_id", "'/home' AS pageview_url",
    )
    sessions = own.range(20_100, 40_000).select(F.col("id").alias("website_session_id"))
    status = quarantine.row_status("website_pageviews", hits, {"website_sessions": sessions})
    tasks = status.groupBy(F.spark_partition_id().alias("task"), "status").count().collect()
    assert max(r["count"] for r in tasks) <= 10_000
    total = {x: sum(r["count"] for r in tasks if r.status == x) for x in {r.status for r in tasks}}
    assert total == {"orphan": 20_100, "clean": 19_899, "conflicting": 1}
