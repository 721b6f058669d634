"""Raw tables stored in buckets by session, for joins without a shuffle.

Sessions, pageviews and orders are joined by session id again and again.  Stored
in the same number of buckets by that id, equal ids of all three tables already
lie together, and any job that works session by session reads bucket by bucket.

A session with very many rows, such as a crawler's, would make one bucket far
larger than the others, as would rows without a session id.  These rows go to
plain tables of their own, and a job runs on both halves.  A session counts as
busy when it holds more than one bucket's even share of a table, so there are
fewer busy sessions than three times the number of buckets, whatever the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.hub import SESSION_ID
from funnelkit.runtime import join
from funnelkit.sources.tables import write_table

TABLES = ("website_sessions", "website_pageviews", "orders")


def busy_sessions(tables: dict[str, DataFrame], buckets: int) -> list[int]:
    """Ids that hold more than an even share of a bucket in any table; fewer than 3 x ``buckets``."""
    found: set[int] = set()
    for df in tables.values():
        per_session = df.groupBy(SESSION_ID).agg(F.count(F.lit(1)).alias("n"))
        busy = per_session.where((F.col("n") > df.count() / buckets) & F.col(SESSION_ID).isNotNull())
        found.update(r[0] for r in busy.select(SESSION_ID).collect())
    return sorted(found)


class SessionStore:
    """Tables named ``<name>_<table>`` in the session's catalog, with their files under ``path``."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark, self.name, self.path = spark, name, path

    def create(self, raw: dict[str, DataFrame], buckets: int = 200) -> SessionStore:
        """Store the three tables, replacing earlier ones of this name.

        At 100 TB choose ``buckets`` so that one holds a few hundred MB of
        pageviews.
        """
        tables = {t: raw[t] for t in TABLES}
        apart = F.col(SESSION_ID).isNull() | F.col(SESSION_ID).isin(busy_sessions(tables, buckets))
        for table, df in tables.items():
            # One task writes one bucket, so a bucket is one file.
            (
                df.where(~apart)
                .repartition(buckets, SESSION_ID)
                .write.mode("overwrite")
                .bucketBy(buckets, SESSION_ID)
                .sortBy(SESSION_ID)
                .option("path", join(self.path, table))
                .saveAsTable(f"{self.name}_{table}")
            )
            write_table(df.where(apart), join(self.path, f"busy_{table}"))
        return self

    def bucketed(self) -> dict[str, DataFrame]:
        """The tables in buckets: all sessions but the busy ones."""
        return {t: self.spark.table(f"{self.name}_{t}") for t in TABLES}

    def busy(self) -> dict[str, DataFrame]:
        """The rows of busy sessions, and those without a session id."""
        return {t: self.spark.read.parquet(join(self.path, f"busy_{t}")) for t in TABLES}

    def by_session(self, job: Callable[[dict[str, DataFrame]], DataFrame]) -> DataFrame:
        """The result of a job over all sessions; the job must treat each session by itself."""
        return job(self.bucketed()).unionByName(job(self.busy()))
