"""The command line runs named jobs and the refresh."""

from __future__ import annotations

import os

from funnelkit import cli


def test_lists_jobs(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "funnel" in names and "session_rollup" in names and "end_to_end_refresh" in names


def test_job_writes_parquet(spark, sf_small, tmp_path):
    out = str(tmp_path / "funnel")
    assert cli.main(["job", "funnel", "--data", sf_small, "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == 6


def test_refresh_from_lines(spark, sf_small, tmp_path, capsys):
    dest = str(tmp_path / "run")
    lines = os.path.join(sf_small, "raw_file_lines.parquet")
    assert cli.main(["refresh", "--lines", lines, "--dest", dest], spark=spark) == 0
    assert "FACT_PAGEVIEWS" in capsys.readouterr().out
    assert spark.read.parquet(os.path.join(dest, "report", "funnel")).count() == 6


def test_compact_a_changelog(spark, tmp_path, capsys):
    from funnelkit.streaming import rollups

    # Made-up changelog: two epochs, the second updates key 1.
    changelog = str(tmp_path / "changelog")
    spark.createDataFrame([(1, 5), (2, 7)], "k long, n long").write.parquet(f"{changelog}/epoch=0")
    spark.createDataFrame([(1, 6)], "k long, n long").write.parquet(f"{changelog}/epoch=1")
    assert cli.main(["compact", "--changelog", changelog, "--keys", "k"], spark=spark) == 0
    assert capsys.readouterr().out.strip().endswith("1")
    rows = rollups.read_current(spark, changelog, ["k"], "k long, n long").collect()
    assert sorted(tuple(r) for r in rows) == [(1, 6), (2, 7)]
