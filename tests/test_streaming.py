"""Streaming jobs fed in two rounds of arriving files, with a stop and restart in between."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from corpuslog.plans import logs, text
from corpuslog.streaming import jobs as S
from tests.oracle import assert_same

# Made-up log lines: ids 0..39, ids 5 and 30 re-shipped (identical rows) in the second round.
T0 = dt.datetime(2026, 10, 1, 0, 0, 0)


def _line(i: int) -> tuple:
    ts = T0 + dt.timedelta(minutes=7 * i)
    text_ts = ts.strftime("%Y-%m-%dT%H:%M:%S.000Z")
    cid = f'"c{i % 4}"' if i % 5 else "nil"
    value = f"{text_ts} INFO app - {{:log :in-request, :cid {cid}, :host \"h{i % 2}\"}}"
    return (i, f"svc/h{i % 2}/app.log", ts + dt.timedelta(seconds=2), value)


SCHEMA = "line_id long, file_name string, received_at timestamp, value string"


def _feed(spark, tmp_path, rounds, start):
    incoming = tmp_path / "incoming"
    reader_schema = spark.createDataFrame([], SCHEMA).schema
    for n, rows in enumerate(rounds):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(incoming / f"round-{n}"))
        stream = spark.readStream.schema(reader_schema).option("maxFilesPerTrigger", 1).parquet(str(incoming / "*"))
        start(stream).awaitTermination()


def _rounds():
    first = [_line(i) for i in range(20)]
    second = [_line(i) for i in range(20, 40)] + [_line(5), _line(30)]
    return first, second


def test_stream_dedup_survives_restart(spark, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _feed(spark, tmp_path, _rounds(), lambda s: S.log_stream_dedup(s, out, ck, trigger={"availableNow": True}))
    got = spark.read.parquet(out)
    assert got.count() == 40 and got.select("line_id").distinct().count() == 40


def test_stream_dedup_keeps_late_first_copies(spark, tmp_path):
    """A first copy that arrives days behind newer lines stays, and its own late copy goes."""
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    rounds = [[_line(900), _line(0)], [_line(3), _line(0)], [_line(3), _line(900), _line(4), _line(4)]]
    _feed(spark, tmp_path, rounds, lambda s: S.log_stream_dedup(s, out, ck, trigger={"availableNow": True}))
    got = spark.read.parquet(out).drop("received_day")
    assert_same(got, spark.createDataFrame([_line(i) for i in (0, 3, 4, 900)], SCHEMA).toPandas())


def test_stream_extraction_keeps_every_row_once(spark, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _feed(spark, tmp_path, _rounds(), lambda s: S.log_extraction_stream(s, out, ck, {"availableNow": True}))
    batch = logs.parse_logs(spark.createDataFrame(sum(map(list, _rounds()), []), SCHEMA), keep=("line_id",))
    assert_same(spark.read.parquet(out).select(*batch.columns), batch.toPandas())


def test_stream_cid_counts_equal_batch_counts(spark, tmp_path):
    out, ck = str(tmp_path / "changes"), str(tmp_path / "ck")
    _feed(spark, tmp_path, _rounds(), lambda s: S.top_cids_stream(s, out, ck, {"availableNow": True}))
    all_rows = spark.createDataFrame(sum(map(list, _rounds()), []), SCHEMA)
    want = logs.top_correlation_ids(logs.parse_logs(all_rows, keys=("cid",)), k=None)
    assert_same(S.latest_totals(spark, out, "cid"), want.toPandas())


def test_stream_word_counts_equal_batch_counts(spark, tmp_path):
    plays = [(i, 1, "W", i, v) for i, v in enumerate(["a b, a", "the b", "", "c  d ", "a"] * 3)]
    schema = "line_id long, work_id long, work string, line_no int, value string"
    stop = spark.createDataFrame([("the", 0)], "word string, list_pos int")
    out, ck, incoming = str(tmp_path / "changes"), str(tmp_path / "ck"), tmp_path / "incoming"
    reader_schema = spark.createDataFrame([], schema).schema
    for n, part in enumerate((plays[:7], plays[7:])):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(str(incoming / f"round-{n}"))
        stream = spark.readStream.schema(reader_schema).parquet(str(incoming / "*"))
        S.word_count_stream(stream, stop, out, ck, {"availableNow": True}).awaitTermination()
    want = text.word_counts(spark.createDataFrame(plays, schema), stop)
    assert_same(S.latest_totals(spark, out, "word").select("word", "count"), want.toPandas())


def test_hourly_watermark_closes_hours(spark, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _feed(spark, tmp_path, _rounds(), lambda s: S.hourly_counts_watermarked(s, out, ck, "1 hour", {"availableNow": True}))
    got = spark.read.parquet(out)
    assert got.count() > 0
    batch = logs.hourly_counts(spark.createDataFrame(sum(map(list, _rounds()), []), SCHEMA))
    assert_same(got, batch.join(got.select("hour").distinct(), "hour", "left_semi").toPandas())
    assert got.agg(F.max("hour")).first()[0] < T0 + dt.timedelta(minutes=7 * 39)
