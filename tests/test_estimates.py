"""Approximate and learned queries, checked against exact brute force."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from funnelkit.functions import dates
from funnelkit.operators import propensity
from funnelkit.plans import jobs


def test_distinct_users_estimate_within_five_percent(spark, sf_mid):
    est = {r.month: r.approx_users for r in jobs.approx_distinct_users_by_month(spark, sf_mid).collect()}
    sessions = spark.read.parquet(f"{sf_mid}/website_sessions.parquet")
    exact = {
        r.month: r.users
        for r in sessions.where("created_at IS NOT NULL AND user_id IS NOT NULL")
        .groupBy(dates.month_start("created_at").alias("month"))
        .agg(F.count_distinct("user_id").alias("users"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_duration_quantiles_within_rank_tolerance(spark, sf_mid):
    got = {r.traffic_source_type: r for r in jobs.session_duration_quantiles(spark, sf_mid).collect()}
    durations: dict[str, list[int]] = {}
    for r in jobs.session_rollup(spark, sf_mid).select("traffic_source_type", "duration_seconds").collect():
        durations.setdefault(r.traffic_source_type, []).append(r.duration_seconds)
    assert got.keys() == durations.keys()
    for source, values in durations.items():
        values.sort()
        n = len(values)
        assert got[source].sessions == n
        tol = max(1, int(0.01 * n))
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            k = math.ceil(q * n)
            allowed = {values[j - 1] for j in range(max(1, k - tol), min(n, k + tol) + 1)}
            assert getattr(got[source], col) in allowed, (source, q)


def _auc(scored, label_col="label", score_col="p_order") -> float:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC"
    )
    return evaluator.evaluate(scored)


def test_propensity_scores_every_session_and_is_calibrated(spark, sf_mid):
    scores = jobs.conversion_propensity(spark, sf_mid)
    rollup = jobs.session_rollup(spark, sf_mid)
    joined = rollup.select("website_session_id", (F.col("orders") > 0).cast("double").alias("label")).join(
        scores, "website_session_id"
    )
    assert scores.count() == rollup.count() == joined.count()
    stats = joined.agg(F.avg("p_order").alias("p"), F.avg("label").alias("y"), F.min("p_order"), F.max("p_order")).first()
    assert 0.0 <= stats[2] and stats[3] <= 1.0
    assert abs(stats.p - stats.y) <= 0.10 * stats.y
    assert _auc(joined) >= 0.60


def test_propensity_holds_up_on_held_out_sessions(spark, sf_mid):
    features = propensity.session_features(jobs.session_rollup(spark, sf_mid))
    train, test = features.randomSplit([0.7, 0.3], seed=7)
    model = propensity.fit_propensity(train)
    scored = propensity.score_sessions(model, test).join(test.select("website_session_id", "label"), "website_session_id")
    assert _auc(scored) >= 0.60


def test_weighted_cells_fit_equals_fitting_every_session(spark, sf_small):
    features = propensity.session_features(jobs.session_rollup(spark, sf_small))
    by_cells = propensity.score_sessions(propensity.fit_propensity(features), features)
    per_row = propensity.propensity_estimator().fit(features.withColumn("weight", F.lit(1.0)))
    by_rows = propensity.score_sessions(per_row, features)
    diff = by_cells.join(by_rows.withColumnRenamed("p_order", "q"), "website_session_id").agg(
        F.max(F.abs(F.col("p_order") - F.col("q"))).alias("d"), F.count(F.lit(1)).alias("n")
    ).first()
    assert diff.n == features.count() and diff.d < 1e-4
