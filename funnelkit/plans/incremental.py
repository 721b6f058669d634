"""Merge later uploads into stored raw and star tables, rewriting only the months they change.

A store is a folder with these parts:

* ``tables/<merge>/<table>/month=<month>``: rows of one month as one merge wrote them.
* ``changes/<merge>/<table>``: the rows that a merge added or replaced.
* ``months``: for each merge, where every month of every table lies and how
  many rows it has.  The latest merge's rows describe the store.

A merge writes new month folders first and then appends one file to
``months``.  Until then readers see the tables as they were, so a malformed
line or a stop changes nothing, and a rerun ends with the same tables.
No stored file is ever rewritten or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import dimensions, facts
from funnelkit.runtime import join
from funnelkit.schemas import RAW_SCHEMAS, RAW_TABLES
from funnelkit.sources.tables import exists

#: Raw table -> its star table, the function that builds it, and the star table's time column.
STAR: dict[str, tuple[str, Callable[[DataFrame], DataFrame], str]] = {
    "products": ("dim_product", dimensions.dim_product, "product_created_at"),
    "website_sessions": ("fact_website_sessions", facts.fact_website_sessions, "created_at"),
    "website_pageviews": ("fact_pageviews", facts.fact_pageviews, "pageview_created_at"),
    "orders": ("fact_orders", facts.fact_orders, "order_created_at"),
    "order_items": ("fact_order_items", facts.fact_order_items, "order_item_created_at"),
    "order_item_refunds": ("fact_refunds", facts.fact_refunds, "refund_created_at"),
}
#: Month of rows without a time.
NO_MONTH = "none"
MONTHS_SCHEMA = (
    "merge STRING, table_name STRING, month STRING, folder STRING, "
    "rows_before BIGINT, rows_removed BIGINT, rows_added BIGINT, rows_after BIGINT"
)

#: 64-bit words of the filter that finds the stored rows an upload may concern.
FILTER_WORDS = 1 << 20

Folders = dict[str, str]


def month_of(time: str) -> F.Column:
    return F.coalesce(F.substring(F.col(time).cast("string"), 1, 7), F.lit(NO_MONTH))


def _split(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose value of ``column`` may occur in ``keys``, and all others, where it surely does not.

    Each key sets one bit in a table of bounded size that all tasks hold, so rows are told apart without a shuffle.
    """
    word = F.pmod(F.xxhash64(column), F.lit(FILTER_WORDS))
    bit = F.expr(f"shiftleft(1L, CAST(pmod(xxhash64({column}, 1), 64) AS INT))")
    bits = keys.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    marked = rows.withColumn("row_word", word).join(F.broadcast(bits), F.col("row_word") == F.col("word"), "left")
    held = F.coalesce(bit.bitwiseAND(F.col("bits")) != 0, F.lit(False))
    return marked.where(held).select(*rows.columns), marked.where(~held).select(*rows.columns)


def _same(left: DataFrame, right: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Semi or anti join on equal ``columns``, where nulls equal nulls."""
    other = right.select(*[F.col(c).alias(f"other_{c}") for c in columns])
    return left.join(other, [F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in columns], how)


def _by_key(stored: DataFrame, upload: DataFrame, how: str) -> DataFrame:
    """Stored rows that the upload replaces (``left_semi``) or leaves (``left_anti``).

    A row is replaced by its key, the first column; without a key, by an equal row.
    """
    key = stored.columns[0]
    keyed = stored.where(F.col(key).isNotNull()).join(upload.select(key), key, how).select(*stored.columns)
    return keyed.unionByName(_same(stored.where(F.col(key).isNull()), upload.where(F.col(key).isNull()), stored.columns, how))


def _difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct row of either table with how often it is ``removed`` and ``added``."""
    both = before.withColumns({"removed": F.lit(1), "added": F.lit(0)}).unionByName(
        after.withColumns({"removed": F.lit(0), "added": F.lit(1)})
    )
    return both.groupBy(*before.columns).agg(F.sum("removed").alias("removed"), F.sum("added").alias("added"))


class MonthlyStore:
    """Raw and star tables of a shop, stored by month in ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def months(self) -> DataFrame:
        """The latest merge's row for every table and month."""
        log = self.spark.read.schema(MONTHS_SCHEMA).parquet(join(self.path, "months"))
        return log.where(F.col("merge") == log.agg(F.max("merge")).scalar())

    def folders(self) -> dict[str, Folders]:
        """Table -> month -> folder; the number of months bounds it."""
        found: dict[str, Folders] = {}
        for row in self.months().where("rows_after > 0").collect():
            found.setdefault(row.table_name, {})[row.month] = row.folder
        return found

    def read(self, table: str) -> DataFrame:
        """The current rows of a raw or star table."""
        return self._rows(table, self.folders().get(table, {}))

    def _rows(self, table: str, folders: Folders) -> DataFrame:
        if table in RAW_SCHEMAS:
            schema = self.spark.createDataFrame([], RAW_SCHEMAS[table]).schema
        else:
            raw, build = next((raw, build) for raw, (star, build, _) in STAR.items() if star == table)
            schema = build(self.spark.createDataFrame([], RAW_SCHEMAS[raw])).schema
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[join(self.path, f) for f in folders.values()])

    def _write(
        self, merge: str, table: str, rows: DataFrame | None, time: str, in_place: DataFrame | None = None
    ) -> Folders:
        """Store rows by month; returns the folder of each month written.

        Rows ``in_place`` come as stored month by month, so they are written by the tasks that read them.
        """
        folder = join("tables", merge, table)
        # Rebalancing gathers a month in few files and splits a large one over several tasks.
        dealt = [] if rows is None else [rows.withColumn("month", month_of(time)).hint("rebalance", "month")]
        kept = [] if in_place is None else [in_place.withColumn("month", month_of(time))]
        reduce(DataFrame.unionByName, dealt + kept).write.partitionBy("month").parquet(join(self.path, folder))
        written = self.spark.read.schema("month STRING").parquet(join(self.path, folder)).distinct().collect()
        return {m: join(folder, f"month={m}") for (m,) in written}

    def _write_star(self, merge: str, table: str, raw_folders: Folders) -> Folders:
        """Store the star table of a raw table's months."""
        star, build, time = STAR[table]
        rows = build(self._rows(table, raw_folders))
        # Only page numbers need rows of several months together; all other star rows stay with their month.
        numbered = table == "website_pageviews"
        return self._write(merge, star, rows if numbered else None, time, None if numbered else rows)

    def _publish(self, merge: str, parts: list[list[tuple]]) -> None:
        """Make a merge's tables the current ones, by adding a single file."""
        rows = [(merge, *row) for part in parts for row in part]
        self.spark.createDataFrame(rows, MONTHS_SCHEMA).coalesce(1).write.mode("append").parquet(join(self.path, "months"))

    def _each_table(self, step: Callable[[str], list[tuple]]) -> list[list[tuple]]:
        with ThreadPoolExecutor(len(RAW_TABLES)) as pool:
            return list(pool.map(step, RAW_TABLES))

    def create(self, raw: dict[str, DataFrame]) -> None:
        """Store raw tables and their star tables, unless the store has some already."""
        if exists(self.spark, join(self.path, "months")):
            return
        merge = _merge_name(0)

        def store(table: str) -> list[tuple]:
            star = STAR[table][0]
            rows = raw[table].select(*self._rows(table, {}).columns)
            counts = rows.groupBy(month_of("created_at").alias("month")).count().collect()
            raw_folders = self._write(merge, table, rows, "created_at")
            star_folders = self._write_star(merge, table, raw_folders)
            return [
                (name, month, folders[month], 0, 0, n, n)
                for name, folders in ((table, raw_folders), (star, star_folders))
                for month, n in counts
            ]

        self._publish(merge, self._each_table(store))

    def merge(self, upload: dict[str, DataFrame]) -> DataFrame:
        """Merge an upload's distinct rows; row counts per star table and month.

        Each row replaces all stored rows with its key or, without a key, all
        rows equal to it.  Rows of the upload that share a key all stay.
        """
        before = {(r.table_name, r.month): r for r in self.months().where("rows_after > 0").collect()}
        number = int(self.months().agg(F.max("merge")).first()[0].split("-")[0]) + 1
        merge = _merge_name(number)

        def merge_table(table: str) -> list[tuple]:
            star = STAR[table][0]
            raw_folders, star_folders = (
                {m: r.folder for (name, m), r in before.items() if name == t} for t in (table, star)
            )
            stored = self._rows(table, raw_folders)
            path = join(self.path, "changes", merge, table)
            new = upload[table].select(*stored.columns).distinct()
            # Ids rise over time, so their range lets the scan skip most stored files.
            key = stored.columns[0]
            ends = [upload[table].agg(end(key)).scalar() for end in (F.min, F.max)]
            near = stored.where(F.col(key).between(*ends) | F.col(key).isNull())
            near, _ = _split(near, new, key)
            _difference(_by_key(near, new, "left_semi"), new).write.parquet(path)
            changes = self.spark.read.parquet(path)
            per_month = changes.groupBy(month_of("created_at").alias("month")).agg(
                F.sum("removed"), F.sum("added"), F.max(F.col("removed") != F.col("added"))
            )
            counts = {month: (removed, added, changed) for month, removed, added, changed in per_month.collect()}
            changed = {m for m, c in counts.items() if c[2]}
            if changed:
                added = changes.where("added > 0").select(*stored.columns)
                near, far = _split(self._rows(table, _only(raw_folders, changed)), added, key)
                kept = _by_key(near, added, "left_anti")
                merged = kept.unionByName(added.where(month_of("created_at").isin(*changed)))
                written = self._write(merge, table, merged, "created_at", far)
                raw_folders = _without(raw_folders, changed) | written
                if table == "website_pageviews":
                    star_folders = self._renumber(merge, changes, changed, raw_folders, star_folders)
                else:
                    star_folders = _without(star_folders, changed) | self._write_star(merge, table, written)
            result = []
            for month in sorted({m for t, m in before if t == table} | counts.keys()):
                old = before[table, month].rows_after if (table, month) in before else 0
                removed, added, _ = counts.get(month, (0, 0, False))
                for name, folders in ((table, raw_folders), (star, star_folders)):
                    result.append((name, month, folders.get(month), old, removed, added, old - removed + added))
            return result

        self._publish(merge, self._each_table(merge_table))
        stars = [star.upper() for star, _, _ in STAR.values()]
        return self.months().where(F.upper("table_name").isin(*stars)).select(
            F.upper("table_name").alias("table_name"),
            F.when(F.col("month") != NO_MONTH, F.to_date(F.concat("month", F.lit("-01")))).alias("month"),
            "rows_before", "rows_removed", "rows_added", "rows_after",
        )

    def _renumber(
        self, merge: str, changes: DataFrame, changed: set[str], raw_folders: Folders, star_folders: Folders
    ) -> Folders:
        """Pageview fact after a merge: page order anew in every session that gained or lost hits.

        Such a session can reach into other months; those are rewritten only
        if a position in them moved.
        """
        star, build, time = STAR["website_pageviews"]
        key = ["website_session_id"]
        sessions = changes.where("removed != added").select(*key).distinct()
        stored = self._rows(star, star_folders)
        path = join(self.path, "changes", merge, star)
        raw, _ = _split(self._rows("website_pageviews", raw_folders), sessions, *key)
        now = build(_same(raw, sessions, key, "left_semi"))
        near, _ = _split(stored, sessions, *key)
        _difference(_same(near, sessions, key, "left_semi"), now).write.parquet(path)
        hits = self.spark.read.parquet(path)
        moved = hits.where("removed != added").select(month_of(time)).distinct().collect()
        months = changed | {m for (m,) in moved}
        near, far = _split(self._rows(star, _only(star_folders, months)), sessions, *key)
        others = _same(near, sessions, key, "left_anti")
        again = hits.where("added > 0").where(month_of(time).isin(*months))
        rows = others.unionByName(again.select(*stored.columns))
        return _without(star_folders, months) | self._write(merge, star, rows, time, far)


def _merge_name(number: int) -> str:
    """A name that sorts by number and that no stopped merge has used."""
    return f"{number:09d}-{uuid.uuid4().hex[:8]}"


def _only(folders: Folders, months: set[str]) -> Folders:
    return {m: f for m, f in folders.items() if m in months}


def _without(folders: Folders, months: set[str]) -> Folders:
    return {m: f for m, f in folders.items() if m not in months}
