"""Streaming ingest of pageview CSV lines into the typed raw pageview table.

Lines arrive either as Parquet tables of (``file_name``, ``line_number``,
``line``) or as plain CSV files landing in a folder.  The stream picks up
new files, keeps the pageview file's data lines, parses them exactly like
the batch loader (``sources.csv``), and appends typed rows to a Parquet
table.  The file sink
records committed files in its metadata log and the checkpoint records the
source offsets, so a restart after a stop neither loses nor repeats a line.
A malformed line fails the stream, as it fails a batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from funnelkit.schemas import raw_columns
from funnelkit.sources.csv import parse_csv_lines
from funnelkit.sources.load import raw_lines_table

#: Input that one micro-batch of a table stream takes, so that a backlog saves its progress.
BATCH_BYTES = 16 * 1024**3

LINES_SCHEMA = "file_name string, line_number bigint, line string"


def _bounded(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    """Limit each micro-batch by files, or else by bytes."""
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def line_file_stream(
    spark: SparkSession,
    landing_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of line rows from Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(LINES_SCHEMA).option("pathGlobFilter", file_glob)
    return _bounded(reader, max_files_per_trigger).parquet(landing_dir)


def csv_text_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str = "website_pageviews",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Typed raw rows of ``table`` from CSV files arriving in ``landing_dir``.

    Files are read as text, one row per line; header lines are recognised
    by their content (a data line cannot equal the column names, whose
    types differ) and dropped, and the rest is parsed by the table's dialect.
    """
    reader = spark.readStream.option("pathGlobFilter", "*.csv")
    lines = _bounded(reader, max_files_per_trigger).text(landing_dir)
    header = ",".join(raw_columns(table))
    data = lines.where(F.regexp_replace("value", "\r$", "") != header)
    return parse_csv_lines(data.withColumnRenamed("value", "line"), table)


def typed_pageview_stream(lines: DataFrame) -> DataFrame:
    """Typed raw pageview rows from a stream of line rows (header lines dropped)."""
    return raw_lines_table(lines, "website_pageviews")


def start_pageview_ingest(
    lines: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Append parsed pageviews to ``table_path``; progress kept in ``checkpoint_path``."""
    return start_append(typed_pageview_stream(lines), table_path, checkpoint_path, available_now)


def start_append(
    rows: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Append a stream of typed rows to a Parquet table with exactly-once output."""
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
