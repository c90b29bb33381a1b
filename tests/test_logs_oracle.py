"""Log jobs against their DuckDB statements on the generated tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpuslog.plans import logs
from tests.oracle import assert_same, duck

CASES = [
    ("log_extraction", logs.log_extraction_query, logs.LOG_EXTRACTION_SQL),
    ("write_parquet", logs.write_parquet_query, logs.WRITE_PARQUET_SQL),
    ("split_field", logs.split_field_query, logs.SPLIT_FIELD_SQL),
    ("extract_attributes", logs.extract_attributes_query, logs.EXTRACT_ATTRIBUTES_SQL),
    ("top_correlation_ids", logs.top_correlation_ids_query, logs.TOP_CORRELATION_IDS_SQL),
    ("endpoint_counts", logs.endpoint_counts_query, logs.ENDPOINT_COUNTS_SQL),
    ("write_report", logs.write_report_query, logs.WRITE_REPORT_SQL),
    ("log_extract_and_report", logs.log_extract_and_report_query, logs.LOG_EXTRACT_AND_REPORT_SQL),
    ("log_quarantine", logs.log_quarantine_query, logs.LOG_QUARANTINE_SQL),
    ("log_dedup", logs.log_dedup_query, logs.LOG_DEDUP_SQL),
    ("status_by_endpoint", logs.status_by_endpoint_query, logs.STATUS_BY_ENDPOINT_SQL),
    ("log_level_counts", logs.log_level_counts_query, logs.LOG_LEVEL_COUNTS_SQL),
    ("hourly_log_counts", logs.hourly_log_counts_query, logs.HOURLY_LOG_COUNTS_SQL),
    ("cid_time_span", logs.cid_time_span_query, logs.CID_TIME_SPAN_SQL),
    ("cid_step_flow", logs.cid_step_flow_query, logs.CID_STEP_FLOW_SQL),
    ("unusual_hours", logs.unusual_hours_query, logs.UNUSUAL_HOURS_SQL),
    ("log_daily_load", logs.log_daily_load_query, logs.LOG_DAILY_LOAD_SQL),
    ("client_sessions", logs.client_sessions_query, logs.CLIENT_SESSIONS_SQL),
    ("error_share_by_host", logs.error_share_by_host_query, logs.ERROR_SHARE_BY_HOST_SQL),
    ("late_arrivals", logs.late_arrivals_query, logs.LATE_ARRIVALS_SQL),
    ("exception_causes", logs.exception_causes_query, logs.EXCEPTION_CAUSES_SQL),
    ("row_count", logs.row_count_query, logs.ROW_COUNT_SQL),
    ("share_of_total", logs.share_of_total_query, logs.SHARE_OF_TOTAL_SQL),
    ("with_position", logs.with_position_query, logs.WITH_POSITION_SQL),
    ("top_k", logs.top_k_query, logs.TOP_K_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_logs_match_duckdb(spark, request, folder_fixture, name, query, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(query(spark, folder), duck(sql, folder))


def test_parse_with_line_id_matches_duckdb(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    assert_same(logs.parse_logs(lines, keep=("line_id",)), duck(logs.LOG_EXTRACTION_WITH_ID_SQL, sf001))


def test_each_attribute_is_searched_once(spark):
    payloads = ['{:cid "a", :cid "b", :cid "c"', "{:cid ,:x 1}", "{:cids 1}", "{:cid}", "{:cid 1", "{:cid\n 2\n}", None]
    table = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "n int, edn string")
    found = table.select("n", logs.E.attribute(F.col("edn"), "cid").alias("cid"))
    assert [r.cid for r in found.orderBy("n").collect()] == ['"b"', "", None, None, None, " 2\n", None]
    assert found._jdf.queryExecution().analyzed().toString().count("regexp_extract") == 1


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_traces_are_those_of_a_pass_over_the_files(spark, request, folder_fixture):
    table = spark.read.parquet(f"{request.getfixturevalue(folder_fixture)}/service_log.parquet")
    want, record = {}, {}
    for line in sorted(table.collect(), key=lambda r: r.line_pos):
        if line.value[:4].isdigit():
            record[line.file_name] = line.line_pos if ":log :exception" in line.value else None
            if record[line.file_name]:
                want[line.line_pos] = [line.value]
        elif record.get(line.file_name) and line.value.strip(" \t}"):
            want[record[line.file_name]].append(line.value)
    found = {r.record_id: [r.record, *r.trace.split("\n")[: r.trace_lines]] for r in logs.exception_traces(table, "line_pos").collect()}
    assert found == want
