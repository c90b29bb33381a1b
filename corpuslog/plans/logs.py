"""Log jobs: raw service log lines -> a twelve-column Parquet table -> traffic reports and metrics.

Input table ``log_lines`` (line_id, file_name, received_at, value).  Every line is parsed with
the rules of ``functions.edn``: the timestamp text before the first space, the EDN payload between
the first and second ' -', and eleven raw-text attributes.  Re-shipped copies of a line share its
``line_id``; the extraction and the traffic reports count every row as delivered, while the
metrics over event time drop the copies first (on the small projected columns, after parsing, so
the shuffle never carries whole lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslog.functions import edn as E
from corpuslog.operators import relational as R
from corpuslog.operators import sequences as Q
from corpuslog.operators import sketches as K
from corpuslog.operators.patterns import frequent_sequences
from corpuslog.session import materialize, work_path
from corpuslog.sources import files as io

PARSED_COLUMNS = tuple(E.column_name(k) for k in E.LOG_KEYS) + ("timestamp",)
CID_REPORT_SCHEMA = "cid string, count long"


# ---------------------------------------------------------------------------------------------
# Jobs on DataFrames


def parse_logs(
    lines: DataFrame, keep: tuple[str, ...] = (), keys: tuple[str, ...] = E.LOG_KEYS, whole_payload: bool = False, filtered: bool = False
) -> DataFrame:
    """One row per input line: ``keep`` columns, one raw attribute per key, then ``timestamp``.

    Junk lines stay as rows with null attributes.  A pure projection: no shuffle.
    ``whole_payload=True`` reads attributes from everything after the first ' -'.  ``filtered=True`` is for
    callers that filter on attributes: filters stop at the generator, so no line is parsed a second time for them.
    """
    value = F.col("value")
    columns = [*keep, *E.attributes(E.payload(value, whole_payload), keys), E.timestamp_text(value).alias("timestamp")]
    return R.spread(lines).select(*[F.inline(F.array(F.struct(*columns)))] if filtered else columns)


def top_correlation_ids(parsed: DataFrame, k: int | None = 1000) -> DataFrame:
    """The ``k`` busiest raw cid values (null is a group), busiest first, ties by cid."""
    counts = R.count_by(parsed.select("cid"), "cid")
    return R.top_k(counts, [F.desc("count"), F.asc_nulls_first("cid")], k)


def endpoint_counts(parsed: DataFrame) -> DataFrame:
    """Rows per raw (method, path) pair, nulls as values, busiest first."""
    counts = R.count_by(parsed.select("method", "path"), "method", "path")
    return counts.orderBy(F.desc("count"), F.asc_nulls_first("method"), F.asc_nulls_first("path"))


def distinct_lines(parsed: DataFrame) -> DataFrame:
    """Drop re-shipped copies: rows sharing a line_id are identical, so whole rows are compared by hash, without a sort."""
    return parsed.distinct()


def timed_records(lines: DataFrame, keys: tuple[str, ...], kept: str = "true") -> DataFrame:
    """Distinct log lines with a parseable event time that meet the condition ``kept``.

    Columns: line_id, the attributes ``keys``, ``ts_text``, ``event_time``.  Lines that don't qualify are
    left out before copies are dropped, so they are never shuffled; filters stop at the generator,
    so each line is parsed once.
    """
    value = F.col("value")
    ts_text = E.timestamp_text(value)
    record = F.struct(
        "line_id", *E.attributes(E.payload(value), keys), ts_text.alias("ts_text"), E.event_time(ts_text).alias("event_time")
    )
    parsed = R.spread(lines).select(F.inline(F.array(record)))
    return distinct_lines(parsed.where(F.col("event_time").isNotNull() & F.expr(kept)))


def quarantine(lines: DataFrame) -> DataFrame:
    """Classify every line as an accepted log record or a quarantined one with a reason.

    Reasons, checked in order: 'no_payload', 'truncated' (payload not wrapped in braces once
    spaces are trimmed), 'bad_timestamp' (not one of the accepted UTC layouts).
    """
    value = F.col("value")
    edn = E.payload(value)
    body = F.trim(edn)
    ts_text = E.timestamp_text(value)
    reason = (
        F.when(edn.isNull(), "no_payload")
        .when(~(body.startswith("{") & body.endswith("}")), "truncated")
        .when(E.event_time(ts_text).isNull(), "bad_timestamp")
    )
    return lines.select(
        "line_id", "value", *E.attributes(edn), ts_text.alias("timestamp"), reason.alias("reason")
    ).withColumn("accepted", F.col("reason").isNull())


def status_by_endpoint(lines: DataFrame) -> DataFrame:
    """Responses per (method, path, status) with each status's share of its endpoint."""
    parsed = parse_logs(lines, keep=("line_id",), keys=("path", "method", "status"), filtered=True).where(F.col("status").isNotNull())
    counts = R.count_by(distinct_lines(parsed), "method", "path", "status")
    # One row per (endpoint, status) after the aggregation, so each window partition is small.
    total = F.sum("count").over(Window.partitionBy("method", "path"))
    return counts.select("method", "path", "status", "count", (F.col("count") / total).alias("share"))


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Distinct log records per UTC hour of event time and unquoted host (null host a group)."""
    recs = timed_records(lines, ("host",))
    return R.count_by(
        recs.select(E.hour_of(F.col("event_time")).alias("hour"), E.unquote(F.col("host")).alias("host")),
        "hour",
        "host",
    )


def cid_time_span(lines: DataFrame) -> DataFrame:
    """Per unquoted cid (not null, not nil): records, first and last event time, span in seconds."""
    recs = timed_records(lines, ("cid",), "cid != 'nil'")
    agg = recs.groupBy(E.unquote(F.col("cid")).alias("cid")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("event_time").alias("first_ts"),
        F.max("event_time").alias("last_ts"),
    )
    return agg.withColumn("span_seconds", E.seconds_between(F.col("last_ts"), F.col("first_ts")))


def _steps(lines: DataFrame) -> DataFrame:
    """The processing steps (raw ``:log`` values) of each unquoted cid: cid, event_time, line_id, step."""
    recs = timed_records(lines, ("cid", "log"), "cid != 'nil' and log is not null")
    return recs.select(E.unquote(F.col("cid")).alias("cid"), "event_time", "line_id", F.col("log").alias("step"))


def frequent_step_sequences(lines: DataFrame, share: float = 0.1) -> DataFrame:
    """Sequences of two or more steps that at least ``share`` of all cids go through: steps, cids, share.

    A cid's steps are ordered by event time, then line_id; other steps may lie between those of a sequence.
    """
    events = materialize(_steps(lines))
    found = frequent_sequences(events.select(F.col("cid").alias("key"), F.col("step").alias("item"), F.col("event_time").alias("time"), F.col("line_id").alias("tie")), share)
    total = events.agg(F.countDistinct("cid")).scalar()
    return found.select(F.col("items").alias("steps"), F.col("keys").alias("cids"), (F.col("keys") / total).alias("share"))


def unusual_hours(lines: DataFrame, factor: float = 5.0) -> DataFrame:
    """Lines per endpoint and hour beside the usual number at that time of day, with unusual hours flagged.

    An endpoint is the raw method and the path with every run of digits as '*'.  ``expected`` is the median
    of the endpoint's lines at the same hour of all days with any line, ``spread`` the median distance from
    it; an hour is unusual if it is more than ``factor`` times the greater of spread and 1 away.
    Hours without lines count as 0 and have rows too.
    """
    recs = timed_records(lines, ("method", "path"), "path is not null")
    hour = F.floor(F.unix_seconds("event_time") / 3600)
    endpoint = ["method", F.regexp_replace("path", "[0-9]+", "*").alias("path")]
    counts = materialize(recs.groupBy(*endpoint, hour.alias("hour")).agg(F.count("*").alias("lines")))
    days = counts.select(F.floor(F.col("hour") / 24).alias("day")).distinct().agg(F.collect_list("day")).scalar()
    empty = counts.select("method", "path").distinct().withColumn("days", days).select("method", "path", F.explode("days").alias("day"))
    hours = F.explode(F.sequence(F.col("day") * 24, F.col("day") * 24 + 23)).alias("hour")
    # Adding zeros gives every hour a row without a join, and null methods stay a group.
    full = counts.unionByName(empty.select("method", "path", hours, F.lit(0).cast("long").alias("lines")))
    full = full.groupBy("method", "path", "hour").agg(F.sum("lines").alias("lines"))
    same_time = Window.partitionBy("method", "path", F.col("hour") % 24)
    usual = full.withColumn("expected", F.median("lines").over(same_time))
    away = F.abs(F.col("lines") - F.col("expected"))
    usual = usual.withColumn("spread", F.median(away).over(same_time))
    return usual.select(
        "method", "path", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "lines", "expected", "spread",
        (away > factor * F.greatest("spread", F.lit(1.0))).alias("unusual"),
    )


def cid_step_flow(lines: DataFrame) -> DataFrame:
    """Which processing step (raw ``:log`` value) follows which within an unquoted cid.

    A cid's lines are ordered by event time, then line_id; each but the last makes one transition to the
    next.  Output per (from_step, to_step): transitions, distinct cids, mean gap in seconds.
    """
    events = _steps(lines)
    gap = E.seconds_between(F.col("next.event_time"), F.col("event_time"))
    per_cid = Q.with_next(events, "cid", "event_time", "line_id", "step", "next").groupBy(
        F.col("step").alias("from_step"), F.col("next.step").alias("to_step"), "cid"
    ).agg(F.count("*").alias("n"), F.sum(gap).alias("gaps"))
    return per_cid.groupBy("from_step", "to_step").agg(
        F.sum("n").alias("transitions"), F.count("*").alias("cids"), (F.sum("gaps") / F.sum("n")).alias("mean_gap_seconds")
    )


def client_sessions(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each unquoted client-sub, split by gaps longer than ``gap_seconds``."""
    recs = timed_records(lines, ("client-sub",), "client_sub is not null")
    events = recs.select(E.unquote(F.col("client_sub")).alias("client"), "event_time")
    out = Q.sessions(events, "client", "event_time", gap_seconds)
    return out.select("client", "session_start", "session_end", "lines")


def distinct_cids_per_host(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct unquoted cids (not null, not nil) per unquoted host."""
    parsed = parse_logs(lines, keys=("cid", "host"), filtered=True)
    kept = parsed.where(F.col("cid").isNotNull() & (F.col("cid") != "nil"))
    return kept.groupBy(E.unquote(F.col("host")).alias("host")).agg(
        K.distinct_estimate(E.unquote(F.col("cid")), rsd).cast("long").alias("est_cids")
    )


def response_time_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of ':duration-ms' of ':out-response' records per endpoint."""
    parsed = parse_logs(lines, keep=("line_id",), keys=("log", "path", "method", "duration-ms"), filtered=True)
    kept = distinct_lines(parsed.where((F.col("log") == ":out-response") & F.col("duration_ms").rlike(r"^[0-9]+\z")))
    dur = F.col("duration_ms").cast("double")
    agg = kept.groupBy("method", "path").agg(
        F.count(F.lit(1)).alias("n"), K.quantiles(dur, [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return agg.select(
        "method", "path", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def error_share_by_host(lines: DataFrame) -> DataFrame:
    """Per unquoted host and UTC day: responses, 5xx errors and their share."""
    recs = timed_records(lines, ("status", "host"), "status is not null")
    agg = recs.groupBy(E.unquote(F.col("host")).alias("host"), E.event_day(F.col("ts_text")).alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("status").startswith("5"), 1)).alias("errors"),
    )
    return agg.withColumn("error_share", F.col("errors") / F.col("responses"))


def late_arrivals(lines: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Per receiving file: records received more than ``threshold_seconds`` after their event time."""
    value = F.col("value")
    ts = E.event_time(E.timestamp_text(value))
    timed = lines.select("line_id", "file_name", E.seconds_between(F.col("received_at"), ts).alias("delay"))
    late = distinct_lines(timed.where(F.col("delay") > threshold_seconds))
    return late.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("late_lines"), F.max("delay").alias("max_delay_seconds")
    )


def level_counts(lines: DataFrame) -> DataFrame:
    """Rows per level word (second space-separated piece, null when missing)."""
    return R.count_by(lines.select(E.level_word(F.col("value")).alias("level")), "level")


def _trace_texts(lines: DataFrame, order: str) -> DataFrame:
    """The lines of every exception with their text: file_name, record_id, ``order``, value, ``is_record``.

    A record is a line that starts with a date.  The lines up to the next record of its file are its trace,
    but for blank ones and lone closing braces; lines before the first record of a file belong to no
    exception.  An exception is a record whose ``:log`` is ``:exception``, or one that stack frames follow.
    """
    value = F.col("value")
    is_record, frame = value.rlike(r"^\d{4}-\d{2}-\d{2}[T ]"), value.rlike(r"^(\s+at |\s*\.\.\. \d+ more|Caused by:)")
    exception = is_record & value.contains(":exception") & F.coalesce(E.attribute(E.payload(value), "log") == ":exception", F.lit(False))
    marked = lines.select(
        order, "file_name", is_record.alias("is_record"), (~is_record).alias("_follows"),
        (exception | (~is_record & frame)).alias("_telling"), (~is_record & ~value.rlike(r"^[\s}]*\z")).alias("_trace"),
    ).distinct()
    owned = Q.attach_to_anchor(marked, "file_name", order, "is_record", "_follows", anchor="record_id")
    owned = materialize(owned.where(F.col("record_id").isNotNull() & (F.col("is_record") | F.col("_trace"))))
    # Few records are exceptions: only their lines are fetched with text.
    exceptions = owned.where("_telling").select("file_name", "record_id").distinct()
    wanted = owned.join(exceptions, ["file_name", "record_id"], "left_semi").select("file_name", "record_id", order, "is_record")
    return lines.select(order, "value").join(wanted, order).distinct()


def exception_traces(lines: DataFrame, order: str = "line_id") -> DataFrame:
    """Stack traces re-attached to the log record they follow, one row per exception.

    ``order`` names the column that numbers the lines of a file.  Output: file_name, record_id (the number of
    the record), the record itself, its level, the number of trace lines, and the trace joined with
    newlines, empty where an exception has none.  Which lines count is said in ``_trace_texts``.
    """
    traced = ~F.col("is_record")
    groups = _trace_texts(lines, order).groupBy("file_name", "record_id").agg(
        F.max(F.when(F.col("is_record"), F.col("value"))).alias("record"),
        F.count_if(traced).alias("trace_lines"),
        F.sort_array(F.collect_list(F.when(traced, F.struct(order, "value")))).alias("_frames"),
    )
    return groups.select(
        "file_name", "record_id", "record", E.record_level(F.col("record")).alias("level"), "trace_lines",
        F.array_join(F.transform("_frames", lambda s: s["value"]), "\n").alias("trace"),
    )


def exception_causes(lines: DataFrame, order: str = "line_id") -> DataFrame:
    """Exceptions by root cause: cause, exceptions, files, first_line_pos and share of all exceptions.

    The cause is what the last 'Caused by:' line of a trace names, or else its first line unless that is a
    stack frame, up to the first colon.  Exceptions without one share the cause null.
    """
    value, traced = F.col("value"), ~F.col("is_record")
    ends = _trace_texts(lines, order).groupBy("file_name", "record_id").agg(
        F.max_by(F.when(traced, value), F.when(traced & value.startswith("Caused by:"), F.col(order))).alias("last"),
        F.min_by(F.when(traced, value), F.when(traced, F.col(order))).alias("first"),
    )
    first = F.when(~F.col("first").rlike(r"^\s*(at |\.\.\.)"), F.col("first"))
    line = F.coalesce(F.substring("last", F.lit(len("Caused by:") + 1), F.char_length("last")), first)
    cause = F.regexp_replace(F.substring_index(line, ":", 1), r"^\s+|\s+\z", "")
    per_file = ends.groupBy(cause.alias("cause"), "file_name").agg(F.count("*").alias("n"), F.min("record_id").alias("least"))
    counts = per_file.groupBy("cause").agg(
        F.sum("n").alias("exceptions"), F.count("*").alias("files"), F.min("least").alias("first_line_pos")
    )
    return R.share_of_total(counts, "exceptions")


DAILY_COLUMNS = "line_id long, event_day date, received_day date, cid string, method string, path string, status string, host string"


def load_day(lines: DataFrame, day: int, table: str) -> None:
    """Add the lines received on one UTC day (days since 1970) to the stored table at ``table``.

    The table is partitioned by the day of the event and, below that, the day of receipt.  A day's load
    appends the lines that the table doesn't have from that day, so loading it again adds nothing, late
    lines join the earlier day they belong to, and no stored file is ever replaced.
    """
    start = lambda number: F.timestamp_seconds(F.lit(number * 86_400))
    batch = lines.where((F.col("received_at") >= start(day)) & (F.col("received_at") < start(day + 1)))
    parsed = distinct_lines(parse_logs(batch, ("line_id",), ("cid", "method", "path", "status", "host"))).select(
        "line_id", E.event_day(F.col("timestamp")).alias("event_day"), F.date_from_unix_date(F.lit(day)).alias("received_day"),
        "cid", "method", "path", "status", "host",
    )
    spark, parts = lines.sparkSession, ("event_day", "received_day")
    spark.createDataFrame([], DAILY_COLUMNS).write.mode("ignore").partitionBy(*parts).parquet(table)
    stored = daily_table(spark, table).where(F.col("received_day") == F.date_from_unix_date(F.lit(day))).select("line_id")
    parsed.join(stored, "line_id", "left_anti").write.mode("append").partitionBy(*parts).parquet(table)


def daily_table(spark: SparkSession, table: str) -> DataFrame:
    """The table that ``load_day`` fills."""
    names = [column.split()[0] for column in DAILY_COLUMNS.split(", ")]
    return spark.read.schema(DAILY_COLUMNS).parquet(table).select(*names)


# ---------------------------------------------------------------------------------------------
# Jobs over the tables of a data folder


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return io.read_table(spark, folder, "log_lines")


def log_extraction_query(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every log line and store the twelve-column table as Parquet in 5 files; read it back."""
    target = work_path(spark, "parsed-logs")
    io.write_parquet(parse_logs(_logs(spark, folder)), target, shards=5, mode="error")
    return io.read_parquet(spark, target)


def write_parquet_query(spark: SparkSession, folder: str) -> DataFrame:
    """Store the parsed log table in 5 Parquet files; a second write to the same target must fail."""
    target = work_path(spark, "parsed-logs")
    parsed = parse_logs(_logs(spark, folder))
    io.write_parquet(parsed, target, shards=5, mode="error")
    try:
        io.write_parquet(parsed, target, shards=5, mode="error")
    except Exception as err:  # the refusal is the expected outcome
        if "already exists" not in str(err).lower() and "PATH_ALREADY_EXISTS" not in str(err):
            raise
    else:
        raise RuntimeError(f"second write to {target} was not refused")
    return io.read_parquet(spark, target)


def split_field_query(spark: SparkSession, folder: str) -> DataFrame:
    """The EDN payload of each log line."""
    return _logs(spark, folder).select("line_id", E.payload(F.col("value")).alias("payload"))


def extract_attributes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw duration-ms, offset and rows attributes of each log line."""
    return parse_logs(_logs(spark, folder), keep=("line_id",), keys=("duration-ms", "offset", "rows")).drop(
        "timestamp"
    )


def cid_report(parsed: DataFrame, target: str) -> DataFrame:
    """Write the busiest cids as one CSV report; the counts themselves keep null and empty cids apart."""
    counts, order = materialize(top_correlation_ids(parsed)), [F.desc("count"), F.asc_nulls_first("cid")]
    io.write_report(counts, target, order)
    return counts.orderBy(*order)


def endpoint_report(parsed: DataFrame, target: str) -> DataFrame:
    """Write the rows per endpoint as one CSV report; the counts keep null and empty values apart."""
    counts = materialize(endpoint_counts(parsed))
    order = [F.desc("count"), F.asc_nulls_first("method"), F.asc_nulls_first("path")]
    io.write_report(counts, target, order)
    return counts.orderBy(*order)


def top_correlation_ids_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 1000 busiest cids, written as one CSV report, in rank order."""
    return cid_report(parse_logs(_logs(spark, folder), keys=("cid",)), work_path(spark, "cid-report"))


def endpoint_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (method, path), written as one CSV report, in rank order."""
    return endpoint_report(parse_logs(_logs(spark, folder), keys=("path", "method")), work_path(spark, "endpoint-report"))


def write_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest-cid report as one CSV file, read back with 1-based line numbers."""
    parsed = parse_logs(_logs(spark, folder), keys=("cid",))
    target = work_path(spark, "cid-report")
    cid_report(parsed, target)
    return io.read_report(spark, target, CID_REPORT_SCHEMA)


def log_extract_and_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Parse to Parquet, then build both reports from the stored table only."""
    base = work_path(spark, "log-job")
    # The parsed table keeps the scan's partitioning: one file per input split, no extra shuffle.
    io.write_parquet(parse_logs(_logs(spark, folder)), f"{base}/parsed", shards=None, mode="error")
    stored = io.read_parquet(spark, f"{base}/parsed")
    cids = cid_report(stored, f"{base}/top-correlation-ids")
    endpoints = endpoint_report(stored, f"{base}/endpoint-counts")
    return cids.select(
        F.lit("cids").alias("report"), F.col("cid").alias("key1"), F.lit(None).cast("string").alias("key2"), "count"
    ).unionByName(
        endpoints.select(F.lit("endpoints").alias("report"), F.col("method").alias("key1"), F.col("path").alias("key2"), "count")
    )


def log_quarantine_query(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records and quarantined lines, written in one pass to two folders of one table."""
    target = work_path(spark, "log-quarantine")
    classified = quarantine(_logs(spark, folder)).withColumn(
        "outcome", F.when(F.col("accepted"), "accepted").otherwise("quarantined")
    )
    classified.write.mode("error").partitionBy("outcome").parquet(target)
    stored = io.read_parquet(spark, target)
    return stored.select("line_id", "value", "accepted", "reason")


def log_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line_id."""
    return _logs(spark, folder).dropDuplicates(["line_id"])


def status_by_endpoint_query(spark: SparkSession, folder: str) -> DataFrame:
    return status_by_endpoint(_logs(spark, folder))


def log_level_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return level_counts(_logs(spark, folder))


def hourly_log_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_counts(_logs(spark, folder))


def cid_time_span_query(spark: SparkSession, folder: str) -> DataFrame:
    return cid_time_span(_logs(spark, folder))


def cid_step_flow_query(spark: SparkSession, folder: str) -> DataFrame:
    return cid_step_flow(_logs(spark, folder))


def frequent_step_sequences_query(spark: SparkSession, folder: str) -> DataFrame:
    """Step sequences that at least a tenth of all cids go through."""
    return frequent_step_sequences(_logs(spark, folder), 0.1)


def unusual_hours_query(spark: SparkSession, folder: str) -> DataFrame:
    return unusual_hours(_logs(spark, folder))


def log_daily_load_query(spark: SparkSession, folder: str) -> DataFrame:
    """All log lines, loaded one receiving day at a time; the first day is loaded again at the end, which adds nothing."""
    lines, table = _logs(spark, folder), work_path(spark, "daily-logs")
    day = F.floor(F.unix_seconds("received_at") / 86_400).alias("day")
    days = [row["day"] for row in lines.select(day).where("day is not null").distinct().orderBy("day").collect()]
    for number in [*days, *days[:1]]:
        load_day(lines, number, table)
    return daily_table(spark, table)


def client_sessions_query(spark: SparkSession, folder: str) -> DataFrame:
    return client_sessions(_logs(spark, folder))


def distinct_cids_per_host_approx_query(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_cids_per_host(_logs(spark, folder))


def response_time_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return response_time_quantiles(_logs(spark, folder))


def error_share_by_host_query(spark: SparkSession, folder: str) -> DataFrame:
    return error_share_by_host(_logs(spark, folder))


def late_arrivals_query(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(_logs(spark, folder))


def exception_traces_query(spark: SparkSession, folder: str) -> DataFrame:
    """The exceptions of whole log files with their stack traces."""
    return exception_traces(io.read_table(spark, folder, "service_log"), "line_pos")


def exception_causes_query(spark: SparkSession, folder: str) -> DataFrame:
    """What the exceptions of whole log files come from."""
    return exception_causes(io.read_table(spark, folder, "service_log"), "line_pos")


def cid_heavy_hitters_approx_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw cids carrying at least 1% of all log lines."""
    parsed = parse_logs(_logs(spark, folder), keys=("cid",))
    return K.heavy_hitters(parsed, "cid", fraction=0.01, error=0.002)


def row_count_query(spark: SparkSession, folder: str) -> DataFrame:
    return R.row_count(_logs(spark, folder))


def _file_lines(spark: SparkSession, folder: str) -> DataFrame:
    return R.count_by(_logs(spark, folder).select("file_name"), "file_name", name="lines")


def share_of_total_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each log file's share of all log lines."""
    return R.share_of_total(_file_lines(spark, folder), "lines")


def with_position_query(spark: SparkSession, folder: str) -> DataFrame:
    """Log files numbered from 0 by descending line count, ties by file name."""
    return R.with_position(_file_lines(spark, folder), "lines", "file_name").select("position", "file_name", "lines")


def top_k_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten log files with the most lines, ranked 1..10."""
    ranked = R.ranked(_file_lines(spark, folder), [F.desc("lines"), F.asc("file_name")], 10)
    return ranked.select("rank", "file_name", "lines")


def partition_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per non-empty input partition of the log table as Spark splits the scan."""
    return R.partition_profile(_logs(spark, folder))


# ---------------------------------------------------------------------------------------------
# The same results stated in DuckDB SQL.  DuckDB's regexp_extract uses RE2, which has the same greedy and
# character-class behaviour as the JVM patterns used here.

_DUCK_KEYS = [("log", "log"), ("line", "line"), ("cid", "cid"), ("ip", "ip"), ("topic", "topic"),
              ("path", "path"), ("method", "method"), ("status", "status"),
              ("user-agent", "user_agent"), ("client-sub", "client_sub"), ("host", "host")]


def _duck_attr(key: str, src: str = "edn") -> str:
    found = f"regexp_extract({src}, '(?s)^.*:{key}\\s([^,}}]*[,}}])', 1)"
    return f"CASE WHEN {found} = '' THEN NULL ELSE {found}[1:-2] END"


_DUCK_PAYLOAD = "CASE WHEN len(string_split(value, ' -')) >= 2 THEN string_split(value, ' -')[2] END"
_DUCK_TS = "split_part(value, ' ', 1)"
_DUCK_EVENT_TIME = (
    "CASE WHEN regexp_matches(ts, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{3})?Z$') "
    "OR regexp_matches(ts, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}\\+00:00$') "
    "THEN try_cast(ts AS TIMESTAMPTZ) END"
)


def _duck_unquote(col: str) -> str:
    return f"CASE WHEN length({col}) >= 2 AND {col} LIKE '\"%\"' THEN {col}[2:-2] ELSE {col} END"


_DUCK_PARSED = f"""
  p AS (SELECT line_id, file_name, received_at, value, {_DUCK_PAYLOAD} AS edn, {_DUCK_TS} AS ts FROM log_lines),
  parsed AS (SELECT line_id, file_name, received_at, value, edn, ts, {_DUCK_EVENT_TIME} AS event_time,
    {", ".join(f"{_duck_attr(k)} AS {c}" for k, c in _DUCK_KEYS)},
    {_duck_attr("duration-ms")} AS duration_ms, {_duck_attr("offset")} AS "offset", {_duck_attr("rows")} AS "rows"
    FROM p),
  uniq AS (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY line_id) = 1)
"""

LOG_EXTRACTION_SQL = f"""
WITH {_DUCK_PARSED}
SELECT {", ".join(c for _, c in _DUCK_KEYS)}, ts AS timestamp FROM parsed
"""

WRITE_PARQUET_SQL = LOG_EXTRACTION_SQL

LOG_EXTRACTION_WITH_ID_SQL = f"""
WITH {_DUCK_PARSED}
SELECT line_id, {", ".join(c for _, c in _DUCK_KEYS)}, ts AS timestamp FROM parsed
"""

SPLIT_FIELD_SQL = f"SELECT line_id, {_DUCK_PAYLOAD} AS payload FROM log_lines"

EXTRACT_ATTRIBUTES_SQL = f"""
WITH {_DUCK_PARSED}
SELECT line_id, duration_ms, "offset", "rows" FROM parsed
"""

TOP_CORRELATION_IDS_SQL = f"""
WITH {_DUCK_PARSED}
SELECT cid, count(*) AS count FROM parsed GROUP BY cid ORDER BY count DESC, cid NULLS FIRST LIMIT 1000
"""

ENDPOINT_COUNTS_SQL = f"""
WITH {_DUCK_PARSED}
SELECT method, path, count(*) AS count FROM parsed GROUP BY method, path
ORDER BY count DESC, method NULLS FIRST, path NULLS FIRST
"""

WRITE_REPORT_SQL = f"""
WITH {_DUCK_PARSED},
  top AS (SELECT cid, count(*) AS count FROM parsed GROUP BY cid ORDER BY count DESC, cid NULLS FIRST LIMIT 1000)
SELECT CAST(row_number() OVER (ORDER BY count DESC, cid NULLS FIRST) AS INTEGER) AS line_no, cid, count FROM top
"""

LOG_EXTRACT_AND_REPORT_SQL = f"""
WITH {_DUCK_PARSED},
  cids AS (SELECT cid, count(*) AS count FROM parsed GROUP BY cid ORDER BY count DESC, cid NULLS FIRST LIMIT 1000),
  eps AS (SELECT method, path, count(*) AS count FROM parsed GROUP BY method, path)
SELECT 'cids' AS report, cid AS key1, CAST(NULL AS VARCHAR) AS key2, count FROM cids
UNION ALL SELECT 'endpoints', method, path, count FROM eps
"""

LOG_QUARANTINE_SQL = f"""
WITH {_DUCK_PARSED},
  r AS (SELECT line_id, value,
    CASE WHEN edn IS NULL THEN 'no_payload'
         WHEN NOT (starts_with(trim(edn, ' '), '{{') AND ends_with(trim(edn, ' '), '}}')) THEN 'truncated'
         WHEN event_time IS NULL THEN 'bad_timestamp' END AS reason FROM parsed)
SELECT line_id, value, reason IS NULL AS accepted, reason FROM r
"""

LOG_DEDUP_SQL = "SELECT * FROM log_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1"

STATUS_BY_ENDPOINT_SQL = f"""
WITH {_DUCK_PARSED},
  c AS (SELECT method, path, status, count(*) AS count FROM uniq WHERE status IS NOT NULL GROUP BY ALL)
SELECT method, path, status, count, count / sum(count) OVER (PARTITION BY method, path) AS share FROM c
"""

LOG_LEVEL_COUNTS_SQL = """
SELECT CASE WHEN len(string_split(value, ' ')) >= 2 THEN string_split(value, ' ')[2] END AS level,
       count(*) AS count
FROM log_lines GROUP BY level
"""

HOURLY_LOG_COUNTS_SQL = f"""
WITH {_DUCK_PARSED}
SELECT date_trunc('hour', event_time) AS hour, {_duck_unquote("host")} AS host, count(*) AS count
FROM uniq WHERE event_time IS NOT NULL GROUP BY ALL
"""

CID_TIME_SPAN_SQL = f"""
WITH {_DUCK_PARSED}
SELECT {_duck_unquote("cid")} AS cid, count(*) AS lines, min(event_time) AS first_ts, max(event_time) AS last_ts,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS span_seconds
FROM uniq WHERE event_time IS NOT NULL AND cid IS NOT NULL AND cid <> 'nil' GROUP BY 1
"""

CID_STEP_FLOW_SQL = f"""
WITH {_DUCK_PARSED},
  e AS (SELECT {_duck_unquote("cid")} AS cid, log AS step, event_time, line_id FROM uniq
        WHERE event_time IS NOT NULL AND cid <> 'nil' AND log IS NOT NULL),
  n AS (SELECT cid, step, event_time, lead(step) OVER w AS to_step, lead(event_time) OVER w AS next_time
        FROM e WINDOW w AS (PARTITION BY cid ORDER BY event_time, line_id))
SELECT step AS from_step, to_step, count(*) AS transitions, count(DISTINCT cid) AS cids,
       avg((epoch_us(next_time) - epoch_us(event_time)) / 1e6) AS mean_gap_seconds
FROM n WHERE next_time IS NOT NULL GROUP BY step, to_step
"""

UNUSUAL_HOURS_SQL = f"""
WITH {_DUCK_PARSED},
  k AS (SELECT method, regexp_replace(path, '[0-9]+', '*', 'g') AS path, date_trunc('hour', event_time AT TIME ZONE 'UTC') AS hour
        FROM uniq WHERE path IS NOT NULL AND event_time IS NOT NULL),
  c AS (SELECT *, 1 AS n FROM k UNION ALL
        SELECT e.method, e.path, d.day + to_hours(CAST(h AS BIGINT)), 0 FROM (SELECT DISTINCT method, path FROM k) e,
               (SELECT DISTINCT date_trunc('day', hour) AS day FROM k) d, range(24) t(h)),
  g AS (SELECT method, path, hour, CAST(sum(n) AS BIGINT) AS lines FROM c GROUP BY ALL),
  m AS (SELECT *, median(lines) OVER (PARTITION BY method, path, hour(hour)) AS expected FROM g),
  s AS (SELECT *, median(abs(lines - expected)) OVER (PARTITION BY method, path, hour(hour)) AS spread FROM m)
SELECT *, abs(lines - expected) > 5 * greatest(spread, 1) AS unusual FROM s
"""

LOG_DAILY_LOAD_SQL = f"""
WITH {_DUCK_PARSED}
SELECT line_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_day, CAST(received_at AS DATE) AS received_day,
       cid, method, path, status, host
FROM uniq
"""

CLIENT_SESSIONS_SQL = f"""
WITH {_DUCK_PARSED},
  e AS (SELECT {_duck_unquote("client_sub")} AS client, event_time FROM uniq
        WHERE event_time IS NOT NULL AND client_sub IS NOT NULL),
  g AS (SELECT client, event_time,
          CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE
               THEN 1 ELSE 0 END AS new
        FROM e WINDOW w AS (PARTITION BY client ORDER BY event_time)),
  s AS (SELECT client, event_time, sum(new) OVER (PARTITION BY client ORDER BY event_time
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT client, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS lines
FROM s GROUP BY client, sid
"""

ERROR_SHARE_BY_HOST_SQL = f"""
WITH {_DUCK_PARSED}
SELECT {_duck_unquote("host")} AS host, CAST(substr(ts, 1, 10) AS DATE) AS day, count(*) AS responses,
       count(*) FILTER (WHERE starts_with(status, '5')) AS errors,
       count(*) FILTER (WHERE starts_with(status, '5')) / count(*) AS error_share
FROM uniq WHERE event_time IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = f"""
WITH {_DUCK_PARSED},
  d AS (SELECT file_name, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay FROM uniq WHERE event_time IS NOT NULL)
SELECT file_name, count(*) AS late_lines, max(delay) AS max_delay_seconds FROM d WHERE delay > 3600 GROUP BY 1
"""

EXCEPTION_CAUSES_SQL = r"""
WITH l AS (SELECT line_pos, file_name, value, regexp_matches(value, '^\d{4}-\d{2}-\d{2}[T ]') AS rec FROM service_log),
  o AS (SELECT *, max(CASE WHEN rec THEN line_pos END) OVER (PARTITION BY file_name ORDER BY line_pos) AS record FROM l),
  e AS (SELECT line_pos AS record, file_name FROM l WHERE rec AND contains(value, '{:log :exception,')),
  t AS (SELECT record, line_pos, value FROM o WHERE NOT rec AND NOT regexp_full_match(value, '[\s}]*')),
  c AS (SELECT e.record, e.file_name, arg_max(value, t.line_pos) FILTER (starts_with(value, 'Caused by:')) AS last,
               arg_min(value, t.line_pos) AS first FROM e LEFT JOIN t USING (record) GROUP BY ALL),
  n AS (SELECT record, file_name, trim(split_part(CASE WHEN last IS NOT NULL THEN last[11:]
               WHEN NOT regexp_matches(first, '^\s*(at |\.\.\.)') THEN first END, ':', 1)) AS cause FROM c)
SELECT cause, count(*) AS exceptions, count(DISTINCT file_name) AS files, min(record) AS first_line_pos,
       count(*) / (SELECT count(*) FROM n) AS share
FROM n GROUP BY cause
"""

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM log_lines"

SHARE_OF_TOTAL_SQL = """
SELECT file_name, count(*) AS lines, count(*) / sum(count(*)) OVER () AS share FROM log_lines GROUP BY 1
"""

WITH_POSITION_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, file_name) - 1 AS position, file_name, count(*) AS lines
FROM log_lines GROUP BY file_name
"""

TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, file_name) AS INTEGER) AS rank, file_name, count(*) AS lines
FROM log_lines GROUP BY file_name ORDER BY rank LIMIT 10
"""
