"""Readers and writers for delimited text files.

Every reader takes a path (a file, a folder or a glob) and returns a DataFrame; nothing
is read on the driver.  Writers produce folders of part files, as Spark does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps written and read back with microseconds and an explicit offset, so an
# exchange through text keeps the exact instant.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Options for a lossless CSV exchange of free text: RFC 4180 quoting (a quote inside a
# quoted field is doubled), multi-line fields, blanks kept, NULL written as an empty
# unquoted field and "" as a quoted empty field.
LOSSLESS_CSV = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}


# The CSV reader maps both an unquoted empty field and a quoted "" to NULL.  Reading a
# quoted "" as this marker first, then turning the marker back into "", keeps NULL and
# the empty string apart.  The marker contains NUL characters, which text fields do not.
_EMPTY_MARKER = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = True,
             **options) -> DataFrame:
    """CSV with a header line and inferred column types; NULL and "" stay distinct.

    Inference reads the data once more before the query runs; pass a schema to
    :func:`read_delimited` to avoid that on very large inputs.
    """
    opts = dict(LOSSLESS_CSV, multiLine=str(multi_line).lower(), sep=sep,
                emptyValue=_EMPTY_MARKER)
    opts.update(options)
    df = spark.read.options(**opts).csv(path, header=True, inferSchema=True)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists",
              **options) -> None:
    """Write ``df`` as a folder of CSV part files that :func:`read_csv` reads back exactly.

    A file with fields that span lines can't be split, so one task reads it whole: by default
    no file gets more than 100,000 rows.
    """
    opts = dict(LOSSLESS_CSV, maxRecordsPerFile=100_000)
    opts.update(options)
    df.write.mode(mode).options(**opts).csv(path, header=header)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = False, quote: str = "") -> DataFrame:
    """Delimited text under a declared schema, the way a warehouse table reads its files.

    ``quote=""`` turns quoting off (a quoted comma splits the field); malformed values and
    missing fields become NULL (PERMISSIVE mode) and extra fields are dropped.  Use
    ``sep="\\x01"`` for Hive's default field delimiter.
    """
    reader = spark.read.schema(schema).option("sep", sep).option("header", header)
    reader = reader.option("mode", "PERMISSIVE")
    # An empty quote character is expressed to the CSV parser as U+0000 (no quoting).
    reader = reader.option("quote", quote if quote else "\u0000")
    return reader.csv(path)


def read_numeric_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Labelled numeric file: header skipped, every column double, malformed input fails.

    ``columns`` names the file's columns in order (the label last by convention).
    """
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in columns])
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .csv(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """File content as a table of lines ``(value)``, line terminators removed."""
    return spark.read.text(path)


def write_predictions(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Predictions as CSV with a header: one keyed row per prediction."""
    write_csv(df, path, header=True, mode=mode)
