"""Tables in buckets by session: same results, no shuffle, busy sessions apart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelkit.operators import hub, slicing
from funnelkit.plans import jobs
from funnelkit.plans.session_store import SessionStore, busy_sessions
from funnelkit.schemas import RAW_TABLES, raw_columns
from funnelkit.sources.tables import read_raw

BUCKETS = 4


def rollup(t):
    return hub.session_rollup(t["website_sessions"], t["website_pageviews"], t["orders"])


def differ(a, b):
    return a.exceptAll(b).count() + b.exceptAll(a).count()


@pytest.fixture(scope="module")
def store(spark, odd, tmp_path_factory):
    """The odd tables with one more session that holds half of all pageviews (made up for the test)."""
    raw = {t: read_raw(spark, odd, t, raw_columns(t)) for t in RAW_TABLES}
    hits = raw["website_pageviews"]
    one = hits.where("website_session_id is not null and created_at is not null").limit(1)
    first = -1_000_000_000
    ids = F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(first + hits.count() - 1).cast("bigint")))
    crawler = one.withColumn("website_pageview_id", ids).select(*hits.columns)
    raw["website_pageviews"] = hits.unionByName(crawler).cache()
    return raw, SessionStore(spark, "odd_shop", str(tmp_path_factory.mktemp("store"))).create(raw, BUCKETS)


def test_busy_sessions_lie_apart_and_no_row_is_lost(store):
    raw, stored = store
    ids = busy_sessions({"hits": raw["website_pageviews"]}, BUCKETS)
    assert len(ids) == 1
    assert stored.bucketed()["website_pageviews"].where(F.col("website_session_id").isin(ids)).count() == 0
    for name, df in stored.bucketed().items():
        assert differ(df.unionByName(stored.busy()[name]), raw[name]) == 0, name


def test_session_joins_equal_those_of_the_raw_tables(store):
    raw, stored = store
    assert differ(stored.by_session(rollup), rollup(raw)) == 0
    for join in (
        lambda t: slicing.session_pageviews(t["website_sessions"], t["website_pageviews"]),
        lambda t: slicing.session_orders(hub.session_attributes(hub.first_session_rows(t["website_sessions"])), t["orders"]),
    ):
        assert differ(stored.by_session(join), join(raw)) == 0


def test_buckets_need_no_exchange(spark, store):
    tables = store[1].bucketed()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hits = slicing.session_pageviews(tables["website_sessions"], tables["website_pageviews"])
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (rollup(tables), hits)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert all("SortMergeJoin" in plan and "Exchange" not in plan for plan in plans)


def test_job_gives_the_session_hub(spark, sf_small):
    assert differ(jobs.bucketed_session_rollup(spark, sf_small), jobs.session_rollup(spark, sf_small)) == 0
