"""Streaming jobs reach the batch result, also across a stop and restart.

Each table is split into three Parquet files that land in a folder one after
another; the stream is stopped after the first file and restarted with the
same checkpoint once the rest have landed.
"""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq

from funnelkit import sqlref
from funnelkit.plans import jobs
from funnelkit.schemas import raw_struct
from funnelkit.sources.load import load_raw_lines
from funnelkit.streaming import ingest, rollups
from tests.compare import assert_same_rows


def _split(path: str, parts: int = 3):
    table = pq.read_table(path)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def _land(folder: str, piece, name: str) -> None:
    pq.write_table(piece, os.path.join(folder, f"{name}.parquet"))


def test_raw_ingest_restart_equals_batch_load(spark, sf_small, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    pieces = _split(os.path.join(sf_small, "raw_file_lines.parquet"))
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    _land(str(landing), pieces[0], "part-0")
    ingest.start_pageview_ingest(ingest.line_file_stream(spark, str(landing)), table, checkpoint).awaitTermination()
    for i, piece in enumerate(pieces[1:], start=1):
        _land(str(landing), piece, f"part-{i}")
    ingest.start_pageview_ingest(ingest.line_file_stream(spark, str(landing)), table, checkpoint).awaitTermination()
    streamed = spark.read.parquet(table)
    lines = spark.read.parquet(os.path.join(sf_small, "raw_file_lines.parquet"))
    batch_dir = str(tmp_path / "batch")
    load_raw_lines(spark, lines, batch_dir, tables=("website_pageviews",))
    batch = spark.read.parquet(os.path.join(batch_dir, "website_pageviews"))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def _stream_twice(spark, source_path, table, build, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    pieces = _split(source_path)
    changelog, checkpoint = str(tmp_path / "changelog"), str(tmp_path / "checkpoint")

    def run():
        stream = spark.readStream.schema(raw_struct(table)).option("maxFilesPerTrigger", 1).parquet(str(landing))
        rollups.start_changelog(build(stream), changelog, checkpoint).awaitTermination()

    _land(str(landing), pieces[0], "part-0")
    run()
    for i, piece in enumerate(pieces[1:], start=1):
        _land(str(landing), piece, f"part-{i}")
    run()
    return changelog


def test_session_rollup_stream_restart_matches_batch(spark, odd, tmp_path):
    changelog = _stream_twice(
        spark, os.path.join(odd, "website_pageviews.parquet"), "website_pageviews",
        rollups.session_hit_rollup, tmp_path,
    )
    current = rollups.read_current(
        spark, changelog, ["website_session_id"],
        "website_session_id bigint, pageviews bigint, first_seen timestamp_ntz, "
        "last_seen timestamp_ntz, reached_thank_you boolean",
    )
    assert_same_rows(current, sqlref.sql_for("streaming_session_rollup"), odd)


def test_compaction_keeps_the_current_rows(spark, odd, tmp_path):
    changelog = _stream_twice(
        spark, os.path.join(odd, "website_pageviews.parquet"), "website_pageviews",
        rollups.session_hit_rollup, tmp_path,
    )
    schema = (
        "website_session_id bigint, pageviews bigint, first_seen timestamp_ntz, "
        "last_seen timestamp_ntz, reached_thank_you boolean"
    )
    before = rollups.read_current(spark, changelog, ["website_session_id"], schema)
    last = rollups.compact_changelog(spark, changelog, ["website_session_id"])
    assert last is not None and os.path.isdir(os.path.join(changelog, f"snapshot={last}"))
    after = rollups.read_current(spark, changelog, ["website_session_id"], schema)
    assert before.count() == after.count()
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    assert_same_rows(after, sqlref.sql_for("streaming_session_rollup"), odd)


def test_daily_sessions_stream_restart_matches_batch(spark, odd, tmp_path):
    changelog = _stream_twice(
        spark, os.path.join(odd, "website_sessions.parquet"), "website_sessions",
        rollups.daily_sessions_by_source, tmp_path,
    )
    current = rollups.read_current(
        spark, changelog, ["session_date", "traffic_source_type"],
        "session_date date, traffic_source_type string, sessions bigint",
    )
    assert_same_rows(current, sqlref.sql_for("streaming_daily_sessions_by_source"), odd)


def test_csv_files_landing_as_a_stream(spark, tmp_path):
    # Made-up pageview CSV files in the quoted dialect, arriving one by one.
    landing = tmp_path / "landing"
    landing.mkdir()
    header = "website_pageview_id,created_at,website_session_id,pageview_url"
    (landing / "a.csv").write_text(f'{header}\n1,2013-01-01 00:00:00,7,"/home"\n2,2013-01-01 00:00:05,7,/cart\n')
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    ingest.start_append(ingest.csv_text_stream(spark, str(landing)), table, checkpoint).awaitTermination()
    (landing / "b.csv").write_text(f'{header}\n3,2013-01-02 00:00:00,8," x "\n3,2013-01-02 00:00:00,8," x "\n')
    ingest.start_append(ingest.csv_text_stream(spark, str(landing)), table, checkpoint).awaitTermination()
    rows = sorted(tuple(r) for r in spark.read.parquet(table).select("website_pageview_id", "pageview_url").collect())
    assert rows == [(1, "/home"), (2, "/cart"), (3, " x "), (3, " x ")]


def test_tables_stored_as_folders_are_streamed_whole(spark, tmp_path):
    # Made-up upload lines, pageviews and sessions, each table a folder of several files.
    def store(table, schema, rows):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(str(tmp_path / f"{table}.parquet"))

    at, name = datetime(2013, 1, 1, 8), "website_pageviews.csv"
    store("raw_file_lines", ingest.LINES_SCHEMA, [
        (name, 1, "header"), (name, 2, "1,2013-01-01 08:00:00,7,/home"), (name, 3, "2,2013-01-01 08:00:05,7,/cart"),
        ("products.csv", 2, "1,2013-01-01 08:00:00,x"),
    ])
    store("website_pageviews", raw_struct("website_pageviews"), [(1, at, 7, "/home"), (2, at, 7, "/cart"), (3, at, 8, "/home")])
    store("website_sessions", raw_struct("website_sessions"), [(i, at, *[None] * 7) for i in (7, 8)])
    lines = jobs.streaming_raw_ingest(spark, str(tmp_path)).collect()
    assert sorted((r.website_pageview_id, r.pageview_url) for r in lines) == [(1, "/home"), (2, "/cart")]
    hits = jobs.streaming_session_rollup(spark, str(tmp_path)).collect()
    assert sorted((r.website_session_id, r.pageviews) for r in hits) == [(7, 2), (8, 1)]
    assert [r.sessions for r in jobs.streaming_daily_sessions_by_source(spark, str(tmp_path)).collect()] == [2]
