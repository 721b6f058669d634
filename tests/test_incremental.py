"""Merging uploads into tables stored by month, against a full build of plainly merged rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from funnelkit.plans import incremental, jobs
from funnelkit.schemas import RAW_SCHEMAS, RAW_TABLES


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def files_of(path: str) -> dict[str, float]:
    found = [os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files]
    return {f: os.stat(f).st_mtime_ns for f in found}


def merged(stored: list[tuple], upload: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Rows after a merge and rows replaced, one by one."""
    new = set(upload)
    keys = {r[0] for r in new} - {None}
    replaced = [r for r in stored if (r[0] in keys if r[0] is not None else r in new)]
    return [r for r in stored if not (r[0] in keys if r[0] is not None else r in new)] + list(new), replaced


def assert_full_build(spark, store, raw: dict[str, list[tuple]]) -> None:
    for table in RAW_TABLES:
        rows = spark.createDataFrame(raw[table], RAW_SCHEMAS[table])
        star, build, _ = incremental.STAR[table]
        assert rows_of(store.read(table)) == rows_of(rows), table
        assert rows_of(store.read(star)) == rows_of(build(rows)), star


def test_merge_equals_a_full_build(spark, odd, tmp_path):
    """The odd tables, with an upload made up from their own rows: edited, moved, repeated, without keys."""
    raw = {t: [tuple(r) for r in jobs._raw(spark, odd, t).collect()] for t in RAW_TABLES}
    upload = {}
    for table, rows in raw.items():
        some = rows[::9]
        moved = [(r[0], r[1] and r[1] + dt.timedelta(days=40), *r[2:]) for r in some[::2]]
        loose = [(None, *r[1:]) for r in some[:5]] + [r for r in rows if r[0] is None][:3]
        upload[table] = [*some[1::2], *moved, *moved[:3], *loose]
    store = incremental.MonthlyStore(spark, str(tmp_path))
    store.create({t: spark.createDataFrame(raw[t], RAW_SCHEMAS[t]) for t in RAW_TABLES})
    assert_full_build(spark, store, raw)

    frames = {t: spark.createDataFrame(upload[t], RAW_SCHEMAS[t]) for t in RAW_TABLES}
    report = store.merge(frames).collect()
    expected: dict[tuple, list[int]] = {}
    for table in RAW_TABLES:
        after, replaced = merged(raw[table], upload[table])
        for i, rows in enumerate((raw[table], replaced, set(upload[table]), after)):
            for r in rows:
                month = r[1] and r[1].date().replace(day=1)
                expected.setdefault((incremental.STAR[table][0].upper(), month), [0] * 4)[i] += 1
        raw[table] = after
    assert {tuple(r)[:2]: list(r)[2:] for r in report} == expected
    assert_full_build(spark, store, raw)

    before = files_of(tmp_path / "tables")
    store.merge(frames)
    assert files_of(tmp_path / "tables") == before
    assert_full_build(spark, store, raw)


def test_late_row_rewrites_one_month(spark, tmp_path):
    # Made-up visits: session 1 runs over the end of January.
    def hit(i, month, day, session, url="/home"):
        return (i, dt.datetime(2014, month, day, 12), session, url)

    def tables(hits):
        return {t: spark.createDataFrame(hits if t == "website_pageviews" else [], RAW_SCHEMAS[t]) for t in RAW_TABLES}

    store = incremental.MonthlyStore(spark, str(tmp_path))
    store.create(tables([hit(1, 1, 31, 1), hit(2, 2, 1, 1), hit(3, 2, 3, 2), hit(4, 3, 1, 3), hit(5, 4, 1, None)]))

    def changed_by(hits):
        before = store.folders()
        store.merge(tables(hits)).collect()
        after = store.folders()
        return {(t, m) for t in after for m in after[t] if before[t].get(m) != after[t][m]}

    assert changed_by([hit(6, 3, 2, 3)]) == {("website_pageviews", "2014-03"), ("fact_pageviews", "2014-03")}
    # An earlier hit moves the later ones of its session, in the next month too.
    assert changed_by([hit(7, 1, 30, 1)]) == {
        ("website_pageviews", "2014-01"), ("fact_pageviews", "2014-01"), ("fact_pageviews", "2014-02"),
    }
    order = {r.website_pageview_id: r.page_order for r in store.read("fact_pageviews").collect()}
    assert order == {7: 1, 1: 2, 2: 3, 3: 1, 4: 1, 6: 2, 5: 1}


def test_malformed_line_changes_nothing(spark, odd, tmp_path):
    jobs.incremental_refresh(spark, odd, str(tmp_path))
    store = incremental.MonthlyStore(spark, str(tmp_path))
    before = store.folders()
    # A made-up line whose time can't be read.
    lines = [("products.csv", 1, "header"), ("products.csv", 2, "1,yesterday,bear\r")]
    frame = spark.createDataFrame(lines, "file_name string, line_number long, line string")
    with pytest.raises(Exception, match="created_at|CAST"):
        store.merge({t: jobs.raw_lines_table(frame, t) for t in RAW_TABLES})
    assert store.folders() == before
    # A rerun after the failed merge works on the same tables.
    report = jobs.incremental_refresh(spark, odd, str(tmp_path))
    assert report.where("rows_before != rows_after").count() == 0


def test_rows_that_an_upload_cannot_concern_stay_in_their_tasks(spark):
    own = spark.newSession()
    own.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    stored = own.range(0, 10_000, numPartitions=4).select(F.expr("NULLIF(id, 5000)").alias("id"), F.spark_partition_id().alias("task"))
    upload = own.range(0, 20_000, 100).select(F.expr("NULLIF(id, 0)").alias("id"))
    near, far = (x.withColumn("now", F.spark_partition_id()).collect() for x in incremental._split(stored, upload, "id"))
    assert {None, *range(100, 10_000, 100)} - {5000} <= {r.id for r in near}
    assert len(near) < 200 and len(near) + len(far) == 10_000
    assert all(r.task == r.now for r in far)
