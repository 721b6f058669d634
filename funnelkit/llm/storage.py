"""Reading corpus tables and cutting long plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit import runtime


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(runtime.join(data_dir, f"{name}.parquet"))


#: Spark setting: a finished query's shuffle files go at once, not when the JVM collects its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """The rows written to the session's shared checkpoint folder and read back.

    The copy outlives lost executors, and what follows does not compute it again.
    With ``free_shuffles``, the disk that its computation took is free for what follows.
    """
    spark = df.sparkSession
    runtime.shared_dir(spark)
    if not free_shuffles:
        return df.checkpoint()
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        # The setting holds for queries made under it; ``df`` itself stays as it is.
        return df.select("*").checkpoint()
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as it is."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: one in five, by checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
