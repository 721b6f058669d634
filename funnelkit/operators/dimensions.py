"""Dimensions and lookups of the star schema.

The calendar is generated rather than scanned from the facts, so it is the
same whatever the facts hold.  The four small lookups (hours, session legend,
funnel stages, landing pages) carry the labels the reports group by.
``conform_lookup`` extends a lookup with the keys actually seen in the data
that fall in its domain, so a lookup never misses a value the facts use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions import classify, dates

CALENDAR_START = dt.date(2012, 1, 1)
CALENDAR_END = dt.date(2016, 12, 31)

# Funnel stages: (order, name, page type that marks the stage; None = every session).
FUNNEL_STAGES = (
    (1, "Entry", None),
    (2, "Product Page", "product"),
    (3, "Cart", "cart"),
    (4, "Shipping", "shipping"),
    (5, "Billing", "billing"),
    (6, "Converted", "thank_you"),
)


def date_spine(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, as ``full_date``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias(
            "full_date"
        )
    )


def calendar_attributes(full_date: Column | str = "full_date") -> list[Column]:
    d = F.col(full_date) if isinstance(full_date, str) else full_date
    return [
        dates.date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month_number"),
        dates.month_name(d).alias("month_name"),
        F.dayofmonth(d).cast("int").alias("day_number"),
        dates.day_name(d).alias("day_name"),
        dates.weekday_number(d).alias("day_sort_order"),
        dates.is_weekend(d).alias("is_weekend"),
    ]


def dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Calendar dimension: key, date parts, names, Monday-first order, weekend flag."""
    return date_spine(spark, start, end).select(*calendar_attributes("full_date"))


def dim_date_covering(
    spark: SparkSession,
    fact_dates: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """The calendar, extended by every fact date (column ``full_date``) in the window.

    The spine already holds every day of the window, so the rows equal
    ``dim_date``; the union only proves that no fact date inside the window
    is missing from it.  Fact dates are reduced to distinct days before the
    union, so the facts never move through a shuffle in full.
    """
    seen = (
        fact_dates.select(F.col("full_date").cast("date").alias("full_date"))
        .where(F.col("full_date").between(F.lit(start), F.lit(end)))
        .distinct()
    )
    days = date_spine(spark, start, end).unionByName(seen).distinct()
    return days.select(*calendar_attributes("full_date"))


def dim_product(products: DataFrame) -> DataFrame:
    """One row per product row, repeats included; names unchanged."""
    return products.select(
        "product_id", "product_name", F.col("created_at").alias("product_created_at")
    )


def dim_hour(spark: SparkSession) -> DataFrame:
    """24 rows: hour, its period of the day and the period's sort order."""
    return conform_hours(spark.range(24).select(F.col("id").cast("int").alias("hour")))


def conform_hours(hours: DataFrame) -> DataFrame:
    """Label a column ``hour`` with its period; used for the lookup and for data."""
    return hours.select(
        "hour",
        classify.hour_period("hour").alias("hour_period"),
        classify.hour_period_order("hour").alias("period_sort_order"),
    )


def session_legend(spark: SparkSession) -> DataFrame:
    """Names of the repeat-session flag values."""
    return spark.createDataFrame(
        list(classify.SESSION_TYPES), "is_repeat_session bigint, session_type string"
    )


def funnel_stages(spark: SparkSession) -> DataFrame:
    """The ordered funnel stages and the page type that marks each."""
    return spark.createDataFrame(
        list(FUNNEL_STAGES), "stage_order int, stage_name string, page_type string"
    )


def lander_stages(spark: SparkSession) -> DataFrame:
    """Landing paths and their labels for entry-page reports."""
    return spark.createDataFrame(
        list(classify.LANDER_LABELS), "pageview_url string, entry_label string"
    )


def conform_lookup(lookup: DataFrame, observed: DataFrame, key: str) -> DataFrame:
    """Lookup rows plus the lookup rows of every observed key, without repeats.

    ``observed`` holds one column ``key`` taken from the data.  Only keys the
    lookup defines can match, so the result has the lookup's rows; the join
    checks the data against the lookup on the executors, after the observed
    keys were reduced to distinct values.
    """
    seen = observed.select(key).where(F.col(key).isNotNull()).distinct()
    matched = lookup.join(seen, on=key, how="left_semi")
    return lookup.unionByName(matched).distinct()
