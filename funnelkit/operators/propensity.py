"""Conversion propensity: the chance a session places an order.

Only what is known when a session starts is used: channel, device, landing
page label, new or repeat, hour and weekday.  Pageview counts, funnel flags
and durations describe the session's outcome and would leak the label.

The model is Spark ML's logistic regression on one-hot encoded features.
All features are categories, so sessions are first aggregated to one row per
feature combination that occurs, with the number of sessions with and
without an order.  Fitting on those rows, weighted by the counts, maximises
exactly the same likelihood as fitting on every session, but the optimiser's
passes read a table bounded by the number of combinations instead of the
session table.  Scoring applies the fitted model to every session as a
projection, with no join.  With an intercept and no regularisation the mean
score equals the conversion share.  Nulls in a feature become their own
category, so every session gets a score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import classify, dates
from funnelkit.runtime import shared_dir

CATEGORICAL_FEATURES = (
    "traffic_source_type",
    "device_type",
    "entry_label",
    "is_repeat_session",
    "session_hour",
    "weekday",
)
MISSING = "(missing)"


def session_features(rollup: DataFrame) -> DataFrame:
    """Start-of-session features as strings (missing values as their own value) and the label."""
    raw = {
        "traffic_source_type": F.col("traffic_source_type"),
        "device_type": F.col("device_type"),
        "entry_label": classify.entry_label("entry_url"),
        "is_repeat_session": F.col("is_repeat_session"),
        "session_hour": F.col("session_hour"),
        "weekday": dates.weekday_number("session_date"),
    }
    return rollup.select(
        "website_session_id",
        *[F.coalesce(c.cast("string"), F.lit(MISSING)).alias(name) for name, c in raw.items()],
        (F.col("orders") > 0).cast("double").alias("label"),
    )


def propensity_estimator(max_iter: int = 100, reg_param: float = 0.0) -> Pipeline:
    indexed = [f"{c}__idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}__vec" for c in CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(CATEGORICAL_FEATURES),
                outputCols=indexed,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded, outputCol="features"),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                weightCol="weight",
                maxIter=max_iter,
                regParam=reg_param,
                standardization=False,
            ),
        ]
    )


def training_cells(features: DataFrame) -> DataFrame:
    """One weighted row per (feature combination, outcome) that occurs."""
    cells = features.groupBy(*CATEGORICAL_FEATURES).agg(
        F.count_if(F.col("label") == 1.0).alias("__pos"),
        F.count_if(F.col("label") == 0.0).alias("__neg"),
    )
    outcomes = F.explode(
        F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("__pos").cast("double").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), F.col("__neg").cast("double").alias("weight")),
        )
    )
    return (
        cells.select(*CATEGORICAL_FEATURES, outcomes.alias("__o"))
        .select(*CATEGORICAL_FEATURES, "__o.label", "__o.weight")
        .where(F.col("weight") > 0)
    )


def fit_propensity(features: DataFrame, max_iter: int = 100) -> PipelineModel:
    """Fit on the weighted feature combinations of ``features``.

    The combinations are checkpointed to the shared folder: the estimators
    read them several times, and each read would otherwise recompute the
    aggregation over all sessions.
    """
    shared_dir(features.sparkSession)
    return propensity_estimator(max_iter=max_iter).fit(training_cells(features).checkpoint())


def score_sessions(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``website_session_id, p_order`` for each feature row."""
    scored = model.transform(features)
    return scored.select(
        "website_session_id", vector_to_array("probability")[1].alias("p_order")
    )


def conversion_propensity(rollup: DataFrame, max_iter: int = 100) -> DataFrame:
    """Fit on all sessions (as weighted feature combinations) and score each one.

    The per-session features are checkpointed to the shared folder once:
    training and scoring both read them, and recomputing them would redo the
    session hub's pageview aggregation.
    """
    shared_dir(rollup.sparkSession)
    features = session_features(rollup).checkpoint()
    model = fit_propensity(features, max_iter=max_iter)
    return score_sessions(model, features)
