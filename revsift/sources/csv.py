r"""Headered CSV review data sets that survive any text byte for byte.

Every field is quoted and quotes are doubled, so commas, quotes, tabs and
line breaks inside text are safe; leading and trailing spaces are kept; NULL
is written as the conventional marker ``\N`` and the empty string as ``""``,
which read back as NULL and empty.  A text that begins with a backslash is
written with one more, so the text ``\N`` is no NULL.  Timestamps carry
microseconds.  Reading takes an explicit schema (types are never inferred) and parses multi-line records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
NULL_MARK = "\\N"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARK,
    "emptyValue": '""',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARK,
    "emptyValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def _each_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` made to the texts that begin with a backslash."""
    def changed(name: str) -> Column:
        text = df[f"`{name}`"]
        return F.when(text.startswith("\\"), change(text)).otherwise(text).alias(name)

    return df.select(*[changed(f.name) if isinstance(f.dataType, StringType) else df[f"`{f.name}`"]
                       for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a headered, fully quoted CSV folder; ``mode`` as Spark's (``append`` adds a batch)."""
    marked = _each_text(df, lambda text: F.concat(F.lit("\\"), text))
    marked.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
    """Read one or several CSV folders written by ``write_csv`` with the given schema.

    Multi-line records cannot be split, so each file is one task; a data set
    written by many tasks is many files and reads in parallel.
    """
    stored = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return _each_text(stored, lambda text: text.substr(F.lit(2), F.length(text)))


def append_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Append one batch in the stored column order, creating the data set on first use."""
    write_csv(df.select(*columns), path, mode="append")
