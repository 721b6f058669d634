"""Column functions: exact rounding, classifiers, balanced row numbering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelkit.functions import classify, numeric
from funnelkit.functions.dates import second_number
from funnelkit.functions.ranking import hot_keys, number_within_groups


def test_round_ratio_is_exact_and_rounds_halves_away_from_zero(spark):
    rows = [(23, 160), (17, 8), (-17, 8), (1, 3), (2, 3), (0, 5), (5, 0), (None, 4), (10**15, 3)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = df.select(
        numeric.pct("n", "d").alias("pct"), numeric.round_ratio("n", "d").alias("avg")
    ).collect()
    assert [r.pct for r in got] == [14.38, 212.5, -212.5, 33.33, 66.67, 0.0, None, None, 33333333333333332.0]
    assert [r.avg for r in got][:6] == [0.14, 2.13, -2.13, 0.33, 0.67, 0.0]


def test_pct_change_of_ratios_uses_unrounded_parts(spark):
    # 1/3 against 1/6 is +100%; rounding both first (33.33 vs 16.67) would give 99.94.
    df = spark.createDataFrame([(1, 3, 1, 6), (2, 3, 0, 6), (3, 1, 2, 1)], "c long, d long, p long, q long")
    got = df.select(
        numeric.pct_change(F.col("c"), F.col("d"), F.col("p"), F.col("q")).alias("x")
    ).collect()
    assert [r.x for r in got] == [100.0, None, 50.0]


def test_traffic_source_rules_in_order(spark):
    rows = [
        ("gsearch", "nonbrand", "x", "paid_gsearch"),
        ("bsearch", "brand", "x", "paid_bsearch"),
        ("socialbook", None, "x", "paid_social"),
        (None, None, "x", "organic_search"),
        (None, None, None, "direct"),
        ("gsearch", None, "x", "other"),
        ("GSearch", "brand", "x", "other"),
        (None, "brand", None, "direct"),
    ]
    df = spark.createDataFrame(rows, "utm_source string, utm_campaign string, http_referer string, want string")
    got = df.select(classify.traffic_source_type().alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


def test_page_type_rules_are_case_sensitive(spark):
    rows = [
        ("/home", "home"),
        ("/lander-1", "lander"),
        ("/products/cart", "product"),
        ("/cart", "cart"),
        ("/shipping", "shipping"),
        ("/billing-2", "billing"),
        ("/thank-you", "thank_you"),
        ("/home/", "other"),
        ("/Home", "other"),
        (None, "other"),
    ]
    df = spark.createDataFrame(rows, "pageview_url string, want string")
    got = df.select(classify.page_type().alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


def test_entry_label_and_hour_period(spark):
    df = spark.createDataFrame(
        [("/lander-5", 0), ("/home/", 6), (None, 17), ("/home", 23)], "entry_url string, session_hour int"
    )
    got = df.select(
        classify.entry_label().alias("label"),
        classify.hour_period().alias("period"),
        classify.hour_period_order().alias("sort"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("Lander 5", "Night", 1),
        ("Other", "Morning", 2),
        ("Other", "Afternoon", 3),
        ("Home", "Evening", 4),
    ]


def test_number_within_groups_matches_row_number_with_a_hot_key(spark):
    # Made-up hits: key 1 holds most rows with many equal times, key None forms
    # its own group, and ids run against time in key 2.
    base = dt.datetime(2013, 5, 1, 12, 0, 0)
    rows = []
    for i in range(3000):
        rows.append((1, base + dt.timedelta(seconds=i // 7), i, f"/p{i % 5}"))
    for i in range(40):
        rows.append((2, base + dt.timedelta(seconds=i), 10_000 - i, "/cart"))
    rows += [(None, base, 5, "/x"), (None, None, 6, "/y"), (3, None, None, "/z"), (3, None, 7, None)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, id long, url string")
    order = [F.asc_nulls_last("t"), F.asc_nulls_first("id"), F.asc_nulls_last("url")]
    got = number_within_groups(df, "k", order, "pos", step=second_number("t"), row_limit=1000)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert got.count() == want.count() == len(rows)
    assert sorted(map(tuple, got.select("k", "id", "url", "pos").collect()), key=str) == sorted(
        map(tuple, want.select("k", "id", "url", "pos").collect()), key=str
    )


def test_three_busy_sessions_are_numbered_in_full(spark):
    # Made-up hits: three sessions of 300,000 hits in random order of time, with a column outside the order.
    hits = spark.range(1_000_000).select(
        F.when(F.col("id") < 900_000, F.col("id") % 3).otherwise(F.col("id")).alias("k"),
        F.timestamp_seconds(F.xxhash64("id") % 50_000).cast("timestamp_ntz").alias("t"),
        "id",
        F.sha2(F.col("id").cast("string"), 256).alias("more"),
    )
    order = [F.asc_nulls_last("t"), F.asc_nulls_first("id")]
    got = number_within_groups(hits, "k", order, "pos", step=second_number("t"), row_limit=100_000)
    want = hits.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    digest = [F.count("*"), F.sum(F.xxhash64("k", "t", "id", "more", "pos").cast("decimal(38,0)"))]
    assert got.agg(*digest).first() == want.agg(*digest).first()


def test_both_paths_agree(spark):
    # Made-up rows: key 0 holds half the rows, keys 1..500 share the rest.
    rows = [(0, i) for i in range(5000)] + [(1 + i % 500, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "k long, v long")
    assert {r[0] for r in hot_keys(df, "k", row_limit=100).collect()} == {0}
    order = [F.asc("v")]
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    for limit in (2, 100, 100_000):
        got = number_within_groups(df, "k", order, "pos", step=F.floor(F.col("v") / 10), row_limit=limit)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_cluster_settings_size_shuffle_partitions():
    from funnelkit.runtime import cluster_settings

    small = cluster_settings(10 * 1024**2)
    large = cluster_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_a_hot_null_key_is_numbered_as_one_group(spark):
    # Made-up rows: most rows have no key, as hits without a session id would.
    rows = [(None, i) for i in range(2000)] + [(k, i) for k in range(1, 21) for i in range(10)]
    df = spark.createDataFrame(rows, "k long, v long")
    assert [r[0] for r in hot_keys(df, "k", row_limit=1000).collect()] == [None]
    order = [F.desc("v")]
    got = number_within_groups(df, "k", order, "pos", step=-F.floor(F.col("v") / 7), row_limit=1000)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


class _StubConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _StubContext:
    def __init__(self, values):
        self.conf = _StubConf(values)
        self.master = "local[1]"
        self.checkpoint = None

    def getConf(self):
        return self.conf

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = f"file:{path}/made-by-context"


class _StubSession:
    def __init__(self, values):
        self.conf = _StubConf({})
        self.sparkContext = _StubContext(values)


def test_shared_dir_reads_the_setting_and_never_changes_it():
    from funnelkit.runtime import fresh_dir, shared_dir

    configured = _StubSession({"spark.checkpoint.dir": "hdfs://cluster/shared/"})
    assert shared_dir(configured) == "hdfs://cluster/shared"
    assert fresh_dir(configured, "star").startswith("hdfs://cluster/shared/star-")
    bare = _StubSession({})
    first = shared_dir(bare)
    assert first.startswith("file:") and first.endswith("made-by-context")
    assert shared_dir(bare) == first
