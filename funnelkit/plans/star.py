"""Build and check the star schema.

No star table reads another, so the seven builds are independent: six are
narrow projections of their raw table and the pageview fact adds the
balanced per-session numbering.  Each is written with overwrite, so a rerun,
also after an interrupted run, replaces every table with identical rows.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import dimensions, facts, quality
from funnelkit.runtime import join
from funnelkit.schemas import RAW_TABLES, STAR_TABLES
from funnelkit.sources.tables import read_raw, write_tables

log = logging.getLogger(__name__)


def read_raw_tables(
    spark: SparkSession, raw_dir: str, storage_names: dict[str, str] | None = None
) -> dict[str, DataFrame]:
    """The six raw tables by logical name."""
    return {t: read_raw(spark, raw_dir, t, storage_names=storage_names) for t in RAW_TABLES}


def star_tables(spark: SparkSession, raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven star tables as DataFrames, by table name."""
    return {
        "dim_date": dimensions.dim_date(spark),
        "dim_product": dimensions.dim_product(raw["products"]),
        "fact_orders": facts.fact_orders(raw["orders"]),
        "fact_order_items": facts.fact_order_items(raw["order_items"]),
        "fact_pageviews": facts.fact_pageviews(raw["website_pageviews"]),
        "fact_refunds": facts.fact_refunds(raw["order_item_refunds"]),
        "fact_website_sessions": facts.fact_website_sessions(raw["website_sessions"]),
    }


def read_star_tables(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(join(star_dir, t)) for t in STAR_TABLES}


def star_row_counts(spark: SparkSession, star_dir: str) -> DataFrame:
    """Stored rows of each star table, sorted by table name."""
    return quality.row_counts(read_star_tables(spark, star_dir))


def build_star(spark: SparkSession, raw: Mapping[str, DataFrame], dest: str) -> DataFrame:
    """Build and store the seven star tables under ``dest``; returns their row counts."""
    write_tables(star_tables(spark, raw), dest)
    return star_row_counts(spark, dest)


def star_checks(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    """Validation results over the stored star tables (each a few rows)."""
    star = read_star_tables(spark, star_dir)
    pageviews = star["fact_pageviews"]
    lowest = quality.lowest_values(pageviews, "website_session_id", 3)
    sampled = pageviews.where(F.col("website_session_id").isin(*lowest))
    return {
        "star_row_counts": quality.row_counts(star),
        "traffic_mix": quality.traffic_mix(star["fact_website_sessions"]),
        # The stored page order of the sampled sessions, summarised: positions
        # must run from 1 to the hit count with one first-page flag each.
        "sample_session_paths": sampled.groupBy("website_session_id").agg(
            F.count(F.lit(1)).alias("pageviews"),
            F.min("page_order").alias("first_page_order"),
            F.max("page_order").alias("last_page_order"),
            F.sum("is_first_pageview").alias("first_pageview_flags"),
        ),
        "calendar_coverage": quality.calendar_coverage(star["dim_date"]),
        "conversion_summary": quality.conversion_summary(
            star["fact_website_sessions"], star["fact_orders"]
        ),
    }


def log_checks(results: Mapping[str, DataFrame]) -> None:
    """Log check results; each holds a handful of rows, and no check stops a run."""
    for name, df in results.items():
        log.info("check %s: %s", name, [r.asDict() for r in df.collect()])
