"""Readers and writers for the file formats the jobs consume and produce.

Every reader returns a lazy DataFrame, so filters and projections applied later reach the scan
(Parquet pushdown, column pruning).  Writers take an explicit ``mode`` and never delete anything
on their own: replacing earlier output is Spark's ``overwrite`` mode, asked for by the caller.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder that stores each table as ``<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per line of every text file under ``path`` (a file, folder or glob).

    Lines end at ``\\n``, ``\\r`` or ``\\r\\n`` unless ``line_sep`` names one separator.
    Sub-folders are read too; the result has the single column ``value``.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path).select("value")


def read_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", multi_line: bool = True) -> DataFrame:
    """A CSV file or folder with a header row, every column read as text.

    No type inference: cast on use (see ``functions.numbers``).  ``encoding`` must be a JVM
    charset name such as ``ISO-8859-1``.  Quoted fields may hold commas, quotes and newlines, and
    spaces around values are kept.  A file whose fields may hold newlines can only be read from its
    beginning, by one task; ``multi_line=False`` rules them out and lets many tasks share a large file.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("encoding", encoding)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Headerless CSV files written by ``write_csv``, with a given schema.

    Quoted fields may span lines (a value holding a carriage return) and spaces are kept; an empty
    field, quoted or not, reads as null.
    """
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or a folder of Parquet shards as one table."""
    return spark.read.parquet(path)


def from_values(spark: SparkSession, values: Iterable[str | None], name: str = "value") -> DataFrame:
    """One row per element of a list of texts, in a single string column.

    Repeats, empty texts and nulls are kept; an empty list gives an empty table with the column.
    Meant for short literal lists (a handful of dates, a stop list), not for data.
    """
    rows = [(v,) for v in values]
    return spark.createDataFrame(rows, f"`{name}` string")


def write_csv(
    df: DataFrame, path: str, shards: int | None = 10, mode: str = "error", header: bool = False
) -> None:
    """Write ``df`` as CSV text files.

    ``shards`` fixes the number of data files with a round-robin shuffle; ``None`` keeps the
    existing partitioning and skips that shuffle.  Values are written exactly: no trimming of
    surrounding white space and quotes where a field needs them.  An empty text is written as
    ``""`` and null as an empty field; CSV readers, Spark's included, return both as null.
    """
    out = df.repartition(shards) if shards else df
    (
        out.write.mode(mode)
        .option("header", str(header).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .csv(path)
    )


def write_report(df: DataFrame, path: str, order_by: list, mode: str = "error") -> None:
    """Write a small ranked report as a single headerless CSV file whose lines follow ``order_by``.

    The rows are gathered into one partition and sorted there, so file order is the rank order.
    Use it for reports of bounded size (a top-k, a per-endpoint table), not for whole tables.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .write.mode(mode)
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, shards: int | None = 5, mode: str = "error") -> None:
    """Write ``df`` as Parquet; with ``shards`` set, as exactly that many files.

    The default mode refuses to write over an existing target and leaves it untouched.
    """
    out = df.repartition(shards) if shards else df
    out.write.mode(mode).parquet(path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a report written by ``write_report`` in file order, with a 1-based ``line_no``.

    The report is a single small file read as one split, so the order of
    ``monotonically_increasing_id`` is the order of its lines.
    """
    df = read_csv_rows(spark, path, schema)
    ordered = df.withColumn("_row", F.monotonically_increasing_id())
    return ordered.select(
        F.row_number().over(_single_window("_row")).cast("int").alias("line_no"),
        *[F.col(c) for c in df.columns],
    )


def _single_window(order_col: str):
    from pyspark.sql import Window

    return Window.orderBy(order_col)
