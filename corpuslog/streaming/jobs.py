"""Structured Streaming versions of the log and word-count jobs.

Each function takes a streaming DataFrame (any source: a folder of arriving files, Kafka, ...),
an output folder and a checkpoint location, starts the query and returns the ``StreamingQuery``.
Progress (source offsets) and operator state live in the checkpoint location, so a stopped query
restarted with the same location resumes where it left off: no line is lost or counted twice.

Sinks:

* append-only results go to Spark's Parquet file sink, which commits each micro-batch
  exactly once through its ``_spark_metadata`` log;
* lines without their copies are appended by day, each micro-batch leaving out what the table holds;
* running aggregates (word or cid counts) keep their totals in the state store and write each
  micro-batch's changed rows, tagged with the batch id, into a change table.  Rows carry running
  totals, so a micro-batch replayed after a failure rewrites the same values and readers that keep
  the newest row per key (``latest_totals``) see every count exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpuslog.functions import edn as E
from corpuslog.plans.logs import parse_logs
from corpuslog.plans.text import word_count_words


def _start(
    df: DataFrame, output: str, checkpoint: str, mode: str = "append", trigger: dict | None = None
) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(output)


def _start_changes(
    df: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(output)

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def latest_totals(spark: SparkSession, changes: str, key: str, value: str = "count") -> DataFrame:
    """Current totals of a change table: for each key the value written by the latest batch."""
    rows = spark.read.parquet(changes)
    return rows.groupBy(key).agg(F.max_by(value, "batch_id").alias(value))


def log_extraction_stream(
    lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse arriving log lines into the twelve-column table plus line_id, appended as Parquet."""
    return _start(parse_logs(lines, keep=("line_id",)), output, checkpoint, trigger=trigger)


def log_stream_dedup(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each line_id once, however many times it is re-shipped and however late.

    The output is partitioned by ``received_day``.  A re-shipped copy carries the receive time of the original, so
    each micro-batch leaves out the ids already stored for the days it holds; it reads no other days and
    needs no state.  A micro-batch repeated after a failure leaves out what its first run stored.
    """
    rows = lines.withColumn("received_day", F.to_date("received_at"))
    rows.sparkSession.createDataFrame([], rows.schema).write.mode("append").partitionBy("received_day").parquet(output)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        days = [row[0] for row in batch.select("received_day").distinct().collect()]
        stored = batch.sparkSession.read.schema(rows.schema).parquet(output)
        of_days = F.col("received_day").isin([day for day in days if day]) | (F.col("received_day").isNull() & F.lit(None in days))
        new = batch.dropDuplicates(["line_id"]).join(stored.where(of_days).select("line_id"), "line_id", "left_anti")
        new.select(*rows.columns).write.mode("append").partitionBy("received_day").parquet(output)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return (writer.trigger(**trigger) if trigger else writer).start()


def top_cids_stream(lines: DataFrame, changes: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running line counts per raw cid (null a group), written as a change table."""
    counts = parse_logs(lines, keys=("cid",)).groupBy("cid").agg(F.count(F.lit(1)).alias("count"))
    return _start_changes(counts, changes, checkpoint, trigger=trigger)


def word_count_stream(
    lines: DataFrame, stop_words: DataFrame, changes: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running word counts under the word count rules, written as a change table."""
    counts = word_count_words(lines, stop_words).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start_changes(counts, changes, checkpoint, trigger=trigger)


def hourly_counts_watermarked(
    lines: DataFrame, output: str, checkpoint: str, lateness: str = "2 hours", trigger: dict | None = None
) -> StreamingQuery:
    """Hourly record counts per unquoted host by event time, each hour closed after ``lateness``.

    Lines whose event time does not parse are skipped, and copies of a line count once.  An hour's row is appended once the
    watermark (latest event time seen minus ``lateness``) passes the hour's end; lines arriving for
    an hour already closed are dropped by the watermark.
    """
    value = F.col("value")
    timed = lines.select(
        "line_id",
        E.event_time(E.timestamp_text(value)).alias("event_time"),
        E.unquote(E.attribute(E.payload(value), "host")).alias("host"),
    ).where(F.col("event_time").isNotNull())
    hourly = (
        timed.withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["line_id"])
        .groupBy(F.window("event_time", "1 hour"), "host")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("window.start").alias("hour"), "host", "count")
    )
    return _start(hourly, output, checkpoint, trigger=trigger)
