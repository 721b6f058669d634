"""Split raw tables into clean rows with valid keys and quarantined rows with a reason.

Every row gets the first status that applies:

* ``null_key``: a key column is null; such rows play no further part.
* ``repeated``: a further copy of an identical row.
* ``conflicting``: another row with the same key comes first in the order of all columns.
* ``orphan``: a foreign key is not among the clean rows of its parent table.
* ``clean``: all others.

Parents are stored before their children, so an orphan's own children are
orphans too.  Each row is written once, unchanged, to ``dest/<table>``,
partitioned by status: the folder ``status=clean`` is the raw table for a model
with one-to-many relationships, the other folders hold what needs attention.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.quality import ORPHAN_KEY_CHECKS
from funnelkit.runtime import join
from funnelkit.schemas import RAW_SCHEMAS

#: Parents before children.
ORDER = ("products", "website_sessions", "website_pageviews", "orders", "order_items", "order_item_refunds")
#: Keys besides a table's first column that must not be null.
MORE_KEYS = {"order_items": ["order_id"], "order_item_refunds": ["order_item_id"]}
#: Copies of one row that a task unfolds at a time.
COPIES = 65_536
#: Keys that every task may hold in memory; more are met in a shuffle.
HELD_KEYS = 1_000_000
#: Parts over which that shuffle deals the rows of one key.
PARTS = 32


def _sortable(columns: list[str]) -> F.Column:
    """All columns as one value that sorts by them in turn, nulls last."""
    return F.struct(*[x for c in columns for x in (F.col(c).isNull(), F.col(c))])


def _unfold_copies(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each of the ``copies`` of a row, numbered from 0 in ``copy``."""
    last = F.col("copies") - 1
    blocks = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(COPIES).cast("long"))).alias("block"))
    end = F.least(last, F.col("block") + COPIES - 1)
    return blocks.select(*columns, "status", F.explode(F.sequence("block", end)).alias("copy"))


def _mark(rows: DataFrame, column: str, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with ``name``: true where ``column`` holds one of the distinct ``keys``, else null."""
    keys = keys.select(F.col(keys.columns[0]).alias("held_key"), F.lit(True).alias(name))
    same = F.col(column) == F.col("held_key")
    if keys.count() <= HELD_KEYS:
        return rows.join(F.broadcast(keys), same, "left").drop("held_key")
    # Dealt by key alone, all hits of a busy session would meet in one task.
    keys = keys.withColumn("key_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    dealt = rows.withColumn("row_part", F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)))
    return dealt.join(keys, same & (F.col("row_part") == F.col("key_part")), "left").drop("held_key", "key_part", "row_part")


def row_status(table: str, rows: DataFrame, clean: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of a raw table with their ``status``, given the ``clean`` rows of its parents.

    Only rows that share their key are compared with each other; the rest stay where they were read.
    """
    columns = rows.columns
    key = columns[0]
    no_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in [key, *MORE_KEYS.get(table, [])]])
    shared = rows.where(~no_key).groupBy(key).count().where("count > 1").select(key)
    marked = _mark(rows, key, shared, "shared")
    alone = marked.where(no_key | F.col("shared").isNull()).select(*columns)

    # Counting identical rows first leaves one row for each, however many copies there are.
    distinct = marked.where(~no_key & F.col("shared")).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    distinct = distinct.withColumn("place", _sortable(columns))
    first = distinct.groupBy(F.col(key).alias("first_key")).agg(F.min("place").alias("first_place"))
    compared = distinct.join(first, F.col(key) == F.col("first_key"))

    links = [(fk, parent, pk) for child, fk, parent, pk in ORPHAN_KEY_CHECKS.values() if child == table]
    orphan = F.lit(False)
    for i, (fk, parent, pk) in enumerate(links):
        used = rows.select(fk).where(F.col(fk).isNotNull()).distinct()
        lost = used.join(clean[parent].select(F.col(pk).alias(fk)), fk, "left_anti")
        alone, compared = (_mark(x, fk, lost, f"orphan_{i}") for x in (alone, compared))
        orphan = orphan | F.col(f"orphan_{i}").isNotNull()
    valid = F.when(orphan, "orphan").otherwise("clean")
    alone = alone.select(*columns, F.when(no_key, "null_key").otherwise(valid).alias("status"))
    compared = compared.withColumn("status", F.when(F.col("place") != F.col("first_place"), "conflicting").otherwise(valid))
    once = F.when(F.col("copy") > 0, "repeated").otherwise(F.col("status"))
    return alone.unionByName(_unfold_copies(compared, columns).select(*columns, once.alias("status")))


def read_checked(spark: SparkSession, dest: str, table: str) -> DataFrame:
    """The stored rows of a table with their ``status``."""
    return spark.read.schema(f"{RAW_SCHEMAS[table]}, status STRING").parquet(join(dest, table))


def quarantine_bad_rows(spark: SparkSession, raw: dict[str, DataFrame], dest: str) -> DataFrame:
    """Store the six tables' rows by status under ``dest``; row count per table and status."""
    clean: dict[str, DataFrame] = {}
    for table in ORDER:
        rows = row_status(table, raw[table], clean)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("status").parquet(join(dest, table))
        clean[table] = read_checked(spark, dest, table).where("status = 'clean'").drop("status")
    counts = [
        read_checked(spark, dest, t)
        .groupBy(F.lit(t.upper()).alias("table_name"), "status")
        .agg(F.count(F.lit(1)).alias("row_count"))
        for t in ORDER
    ]
    return reduce(DataFrame.unionByName, counts)
