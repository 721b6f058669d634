"""Reading and writing stored tables.

Tables are Parquet directories (or single Parquet files) named after the
table.  Reads select only the columns a job needs, so the Parquet scan prunes
the rest; writes replace a table in full, never append.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from funnelkit.runtime import join
from funnelkit.schemas import DEFAULT_STORAGE_NAMES


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether an existing path is a folder; fails if there is nothing."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder; false, and nothing done, if the target exists."""
    if exists(spark, target):
        return False
    old, new = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    return bool(old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new))


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``: ``name.parquet`` if present, else ``name``."""
    with_ext = join(base_dir, f"{name}.parquet")
    if exists(spark, with_ext):
        return with_ext
    plain = join(base_dir, name)
    return plain if exists(spark, plain) else with_ext


def read_table(
    spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None
) -> DataFrame:
    """Scan a stored table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(spark, base_dir, name))
    return df.select(*columns) if columns else df


def read_raw(
    spark: SparkSession,
    base_dir: str,
    table: str,
    columns: list[str] | None = None,
    storage_names: dict[str, str] | None = None,
) -> DataFrame:
    """Scan one of the six raw tables by its logical name (``orders``, ...)."""
    names = storage_names or DEFAULT_STORAGE_NAMES
    return read_table(spark, base_dir, names.get(table, table), columns)


def write_table(df: DataFrame, path: str) -> str:
    """Create or replace a table from a DataFrame; returns the path."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], base_dir: str, parallelism: int = 8) -> None:
    """Write independent tables to ``base_dir/<name>``, several jobs at a time.

    Each table is its own Spark job; submitting a few at once lets small
    jobs share the executors instead of leaving most of them idle while one
    job's last tasks finish.  Only the job submission runs in driver threads.
    """

    def write(item: tuple[str, DataFrame]) -> str:
        name, df = item
        return write_table(df, join(base_dir, name))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(write, tables.items()))
