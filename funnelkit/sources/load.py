"""Full reload of an upload into the raw layer.

An upload is six CSV files, either as files in a folder (``<table>.csv``) or
as a table of lines (``file_name``, ``line_number``, ``line``) such as a
landing zone produces.  Each file is parsed by its own dialect and declared
schema.  All six are parsed and written to a staging folder first; only when
every file parsed without error are the raw tables replaced, so a malformed
line fails the whole load and leaves the previous tables untouched.  A rerun
after a stop replaces the tables again with identical content.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.quality import row_counts
from funnelkit.runtime import join
from funnelkit.schemas import RAW_TABLES
from funnelkit.sources.csv import parse_csv_lines, read_csv_file
from funnelkit.sources.tables import move, write_tables

HEADER_LINE = 1


def file_name_of(table: str) -> str:
    return f"{table}.csv"


def raw_lines_table(lines: DataFrame, table: str) -> DataFrame:
    """Typed rows of one file held in a lines table; the header line is skipped."""
    data = lines.where(
        (F.col("file_name") == file_name_of(table)) & (F.col("line_number") > HEADER_LINE)
    )
    return parse_csv_lines(data, table)


def _stage_and_replace(
    spark: SparkSession, parsed: dict[str, DataFrame], dest: str
) -> DataFrame:
    staging = join(dest, f"_staging-{uuid.uuid4().hex[:12]}")
    try:
        write_tables(parsed, staging)
        # A new table's files move into place; only an existing table is written again.
        kept = [t for t in parsed if not move(spark, join(staging, t), join(dest, t))]
        write_tables({t: spark.read.parquet(join(staging, t)) for t in kept}, dest)
    finally:
        _remove_own_folder(spark, staging)
    stored = {t: spark.read.parquet(join(dest, t)) for t in parsed}
    return row_counts(stored)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def load_raw_lines(
    spark: SparkSession, lines: DataFrame, dest: str, tables: tuple[str, ...] = RAW_TABLES
) -> DataFrame:
    """Load an upload held as a lines table into ``dest/<table>``; returns row counts."""
    parsed = {t: raw_lines_table(lines, t) for t in tables}
    return _stage_and_replace(spark, parsed, dest)


def load_raw_files(
    spark: SparkSession, src_dir: str, dest: str, tables: tuple[str, ...] = RAW_TABLES
) -> DataFrame:
    """Load ``src_dir/<table>.csv`` files into ``dest/<table>``; returns row counts."""
    parsed = {t: read_csv_file(spark, join(src_dir, file_name_of(t)), t) for t in tables}
    return _stage_and_replace(spark, parsed, dest)
