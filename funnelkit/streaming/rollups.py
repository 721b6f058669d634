"""Incremental session rollups over tables read as streams.

Rows arrive late, out of time order and repeated, and the result must equal
the batch computation over everything read so far.  So no watermark drops
late rows: duplicates are removed by a stateful ``dropDuplicates`` and the
aggregates live in the state store, keyed by session (or day and channel).
The aggregation has a partial step before the shuffle, so a crawler session
with a tenth of all rows sends one row per task and batch.

Results are published as a changelog: each micro-batch writes the rows whose
aggregate changed (update mode) to its own ``epoch=<id>`` folder, replacing
that folder if the batch is retried.  Only folders with a success marker are
read, and the current value of a key is its row from the latest epoch.
``compact_changelog`` writes the current rows as a snapshot, after which
reads start from the snapshot instead of the first epoch.  A restart resumes
from the checkpoint without losing or double-counting rows.
For very large state, configure the RocksDB state store provider on the
cluster (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelkit.functions.classify import traffic_source_type

EPOCH = "epoch"


def session_hit_rollup(pageviews: DataFrame) -> DataFrame:
    """Per session: distinct hits, first and last hit time, thank-you page reached."""
    thank_you = F.coalesce(F.col("pageview_url").contains("thank-you"), F.lit(False))
    known = pageviews.where(F.col("website_session_id").isNotNull())
    # The state holds a digest of each address, which can be thousands of characters long.
    hits = known.select(
        "website_pageview_id",
        "created_at",
        "website_session_id",
        F.unhex(F.sha2("pageview_url", 256)).alias("url_digest"),
        thank_you.alias("thank_you"),
    ).dropDuplicates(["website_pageview_id", "created_at", "website_session_id", "url_digest"])
    return hits.groupBy("website_session_id").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.bool_or("thank_you").alias("reached_thank_you"),
    )


def daily_sessions_by_source(sessions: DataFrame) -> DataFrame:
    """Distinct session ids per day of session start and channel."""
    keyed = sessions.where(
        F.col("created_at").isNotNull() & F.col("website_session_id").isNotNull()
    ).select(
        F.col("created_at").cast("date").alias("session_date"),
        traffic_source_type().alias("traffic_source_type"),
        "website_session_id",
    )
    return (
        keyed.dropDuplicates(["session_date", "traffic_source_type", "website_session_id"])
        .groupBy("session_date", "traffic_source_type")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def _epoch_writer(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{EPOCH}={epoch_id}")

    return write


def start_changelog(
    aggregated: DataFrame,
    changelog_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, writing one folder per epoch."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_epoch_writer(changelog_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


SNAPSHOT = "snapshot"


def _committed_dirs(
    spark: SparkSession, changelog_path: str, prefix: str
) -> dict[int, str]:
    """Folders ``<prefix>=<n>`` under the changelog that hold a success marker, by n."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(changelog_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    found = {}
    for status in fs.listStatus(root):
        p = status.getPath()
        name = p.getName()
        if (
            status.isDirectory()
            and name.startswith(f"{prefix}=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))
        ):
            found[int(name.split("=", 1)[1])] = p.toString()
    return found


def _current_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != EPOCH]
    latest: Column = F.max_by(F.struct(*values, F.col(EPOCH).alias(EPOCH)), F.col(EPOCH))
    return log.groupBy(*keys).agg(latest.alias("__v")).select(
        *keys, *[F.col(f"__v.{c}").alias(c) for c in [*values, EPOCH]]
    )


def _log_since_snapshot(spark: SparkSession, changelog_path: str) -> DataFrame | None:
    """The newest committed snapshot and every committed epoch after it."""
    snapshots = _committed_dirs(spark, changelog_path, SNAPSHOT)
    epochs = _committed_dirs(spark, changelog_path, EPOCH)
    base = max(snapshots) if snapshots else -1
    newer = [path for n, path in sorted(epochs.items()) if n > base]
    frames = []
    if snapshots:
        frames.append(spark.read.parquet(snapshots[base]))
    if newer:
        frames.append(spark.read.option("basePath", changelog_path).parquet(*newer))
    if not frames:
        return None
    return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])


def read_current(
    spark: SparkSession, changelog_path: str, keys: list[str], schema: str
) -> DataFrame:
    """The latest row of each key: the newest snapshot plus the epochs after it."""
    log = _log_since_snapshot(spark, changelog_path)
    if log is None:
        return spark.createDataFrame([], schema)
    return _current_rows(log, keys).drop(EPOCH)


def compact_changelog(spark: SparkSession, changelog_path: str, keys: list[str]) -> int | None:
    """Write the current rows as a snapshot so later reads skip the older epochs.

    The snapshot is named after the last epoch it includes; a rerun of the
    same compaction replaces it with identical rows.  Returns that epoch, or
    None when nothing was committed yet.
    """
    epochs = _committed_dirs(spark, changelog_path, EPOCH)
    log = _log_since_snapshot(spark, changelog_path)
    if log is None or not epochs:
        return None
    last = max(epochs)
    _current_rows(log, keys).write.mode("overwrite").parquet(
        f"{changelog_path}/{SNAPSHOT}={last}"
    )
    return last
