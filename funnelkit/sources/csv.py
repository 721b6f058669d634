"""The two CSV dialects of a shop upload.

* ``plain``: comma-separated, CRLF line ends, one header line, no quote
  character, so a ``"`` stays in the value.  Five of the six files.
* ``quoted``: comma-separated, LF line ends, one header line, fields
  optionally in double quotes, ``""`` inside quotes is one quote.  Pageviews.

In both, spaces around a field are dropped (but not inside quotes), the
tokens ``NULL``, ``null``, ``N/A``, ``NaN`` and the empty field are null, and
``Null`` is text.  Values are parsed as strings first and then cast under ANSI
rules, so an unparsable id, time or amount fails the load, and money is
rounded half up to two decimals.  A line with the wrong number of fields fails
the load through the parser's FAILFAST mode.

Files are read with ``spark.read.csv``; lines that are already in a table
(one row per line) are parsed in place with ``from_csv``.  Both use the same
options and the same typing step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.schemas import CSV_DIALECTS, raw_string_struct, raw_struct

# Field values that mean "no value" in an upload.  ``Null`` is not one of them.
NULL_TOKENS = ("NULL", "null", "N/A", "NaN", "")

_COMMON = {
    "sep": ",",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "FAILFAST",
    "nullValue": "",
}

DIALECT_OPTIONS: dict[str, dict[str, str]] = {
    # An empty quote option turns quoting off.
    "plain": {**_COMMON, "quote": ""},
    "quoted": {**_COMMON, "quote": '"', "escape": '"'},
}


def dialect_options(table: str) -> dict[str, str]:
    return dict(DIALECT_OPTIONS[CSV_DIALECTS[table]])


def normalize_nulls(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Turn the null tokens of every string column into nulls."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(~c.isin(list(tokens)), c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def strict_cast(name: str, data_type: T.DataType) -> Column:
    """Cast a string column, failing on a value that does not parse.

    Under ANSI mode the cast itself raises; the explicit check keeps the
    load strict when a session has ANSI mode turned off.
    """
    raw = F.col(name)
    if isinstance(data_type, T.StringType):
        return raw.alias(name)
    cast = raw.cast(data_type)
    bad = cast.isNull()
    if isinstance(data_type, T.IntegralType):
        # Without ANSI mode '1.5' would be truncated to 1 rather than rejected.
        bad = bad | ~raw.rlike(r"^\s*[+-]?[0-9]+\s*$")
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        # The cast alone would take '2012' for the first of January.
        bad = bad | ~raw.rlike(r"^\s*\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\s*$")
    message = F.concat(F.lit(f"cannot parse {name}: "), raw)
    return F.when(raw.isNotNull() & bad, F.raise_error(message)).otherwise(cast).alias(name)


def apply_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast the string columns of a parsed file to the raw table's types, strictly."""
    return df.select(*[strict_cast(f.name, f.dataType) for f in raw_struct(table).fields])


def _typed(parsed: DataFrame, table: str) -> DataFrame:
    return apply_schema(normalize_nulls(parsed), table)


def _read_dialect(
    spark: SparkSession, path: str, schema: T.StructType | str, dialect: str
) -> DataFrame:
    typed = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    strings = T.StructType([T.StructField(f.name, T.StringType(), True) for f in typed.fields])
    opts = dict(DIALECT_OPTIONS[dialect])
    if dialect == "plain":
        opts["lineSep"] = "\r\n"
    parsed = spark.read.options(**opts).option("header", "true").schema(strings).csv(path)
    parsed = normalize_nulls(parsed)
    return parsed.select(*[strict_cast(f.name, f.dataType) for f in typed.fields])


def read_csv_plain(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read CRLF, unquoted CSV with one header line into ``schema`` (strict casts)."""
    return _read_dialect(spark, path, schema, "plain")


def read_csv_quoted(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read LF CSV with optional double quotes into ``schema`` (strict casts)."""
    return _read_dialect(spark, path, schema, "quoted")


def read_csv_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one upload file of ``table`` (path or glob) into typed raw rows."""
    return _read_dialect(spark, path, raw_struct(table), CSV_DIALECTS[table])


def parse_csv_column(line: str | Column, table: str) -> Column:
    """Parse one CSV line of ``table`` into a struct of strings."""
    c = F.col(line) if isinstance(line, str) else line
    if CSV_DIALECTS[table] == "plain":
        # Plain files end lines with CRLF; the LF is gone, drop the CR.
        c = F.regexp_replace(c, "\r$", "")
    ddl = ", ".join(f"{f.name} STRING" for f in raw_string_struct(table).fields)
    return F.from_csv(c, ddl, dialect_options(table))


def parse_csv_lines(lines: DataFrame, table: str, line_col: str = "line") -> DataFrame:
    """Typed raw rows from a DataFrame holding one data line per row (no header).

    The filter on the parsed struct keeps every line fully parsed whatever
    the caller selects, so even a bare ``count()`` fails on a malformed line
    instead of skipping the parser.
    """
    parsed = (
        lines.select(parse_csv_column(line_col, table).alias("__row"))
        .where(F.col("__row").isNotNull())
        .select("__row.*")
    )
    return _typed(parsed, table)
