"""Small hand-built inputs with the awkward cases spelled out, and the results worked out by hand.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpuslog.plans import indicators, logs, text, wiki
from corpuslog.sources import files as io
from corpuslog.sources import wiki as X

PLAY_LINES = [
    "The king and the queen.",
    "Methinks the king, the king: does think",
    "",
    ".",
    " the ",
    "go the the end",
    "a.b king!",
    "Exit",
    "EXIT",
]


@pytest.fixture()
def plays(spark):
    rows = [(i, 1, "W", i + 1, v) for i, v in enumerate(PLAY_LINES)]
    return spark.createDataFrame(rows, "line_id long, work_id long, work string, line_no int, value string")


def stops(spark, words):
    return spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, list_pos int")


def test_word_count_rules(spark, plays):
    got = {r.word: r["count"] for r in text.word_counts(plays, stops(spark, ["the", "and", "does"])).collect()}
    assert got == {
        "king": 3, "the": 2, "exit": 2, "": 2, "queen": 1, "methinks": 1, "think": 1,
        "go": 1, "end": 1, "a": 1, "b": 1, "king!": 1,
    }


def test_word_count_fold_order_matters(spark):
    lines = spark.createDataFrame([("x the a the y",)], "value string")
    first_a = {r.word for r in text.word_counts(lines, stops(spark, ["a", "the"])).collect()}
    first_the = {r.word for r in text.word_counts(lines, stops(spark, ["the", "a"])).collect()}
    assert first_a == {"x", "the", "y"} and first_the == {"x", "y"}


def test_word_search_and_top(spark, plays):
    sw = stops(spark, ["the", "and", "does"])
    assert [tuple(r) for r in text.word_search(plays, sw, ["me", "think"]).collect()] == [("methinks", 1)]
    top = text.word_count(plays, sw, k=2).collect()
    assert [tuple(r) for r in top] == [("king", 3), ("", 2)]


def test_line_frequency_rules(spark, plays):
    got = {r.line: r["count"] for r in text.line_frequency(plays, stops(spark, ["the", "and"]), k=100).collect()}
    assert got == {
        "EXIT": 2, "": 1, "THE KING AND THE QUEEN.": 1, "METHINKS THE KING, THE KING: DOES THINK": 1,
        "GO THE THE END": 1, "A.B KING!": 1,
    }


def test_term_frequency_positions_and_shares(spark, plays):
    rows = text.term_frequency(plays, stops(spark, ["the", "and", "does"])).orderBy("position").collect()
    assert [(r.position, r.word, r["count"]) for r in rows] == [
        (0, "KING", 3), (1, "EXIT", 2), (2, "AB", 1), (3, "END", 1), (4, "GO", 1),
        (5, "KING!", 1), (6, "METHINKS", 1), (7, "QUEEN", 1), (8, "THINK", 1),
    ]
    assert abs(sum(r.frequency for r in rows) - 1.0) < 1e-12
    assert rows[0].frequency == pytest.approx(3 / 12)


def test_padded_stop_word_never_matches_a_token(spark, plays):
    rows = text.term_frequency(plays, stops(spark, ["the", "and", "  does"])).collect()
    got = {r.word: r for r in rows}
    assert got["DOES"]["count"] == 1 and got["KING"].frequency == pytest.approx(3 / 13)


def test_term_frequency_of_empty_input_is_empty(spark):
    empty = spark.createDataFrame([], "value string")
    assert text.term_frequency(empty, stops(spark, ["the"])).count() == 0


def test_odd_characters_and_case_mapping(spark):
    # Made-up lines with letters whose case mapping changes their length.
    lines = spark.createDataFrame([("straße İstanbul ﬁne",), ("\tx\r",)], "value string")
    words = {r.word for r in text.term_frequency(lines, stops(spark, [])).collect()}
    assert words == {"STRASSE", "İSTANBUL", "FINE", "\tX\r"}
    low = lines.select(F.lower("value").alias("v")).first().v
    assert low.startswith("straße i̇stanbul")


LOG_LINES = [
    '2018-07-01T10:00:00.000Z INFO app - {:log :in-request, :line 42, :cid "A", :ip "10.0.0.1", :topic "t", '
    ':path "/api/x", :method :get, :status 200, :user-agent "UA/1 (KHTML, like X)", :client-sub "u1", :host "h1"}',
    '2018-07-01T10:00:01.000Z INFO app - {:cid "A", :path "/api/x", :method :get}',
    '2018-07-01T10:00:02.000Z INFO app - {:cid "B", :meta {:cid "C"}}',
    '2018-07-01T10:00:03.000Z WARN app - {:cid "D", :delta -1, :host "h2"}',
    '2018-07-01T10:00:04.000Z INFO app - {:cid nil, :topic , :status 200 :host "h3"}',
    "at stack.Frame",
]


@pytest.fixture()
def log_rows(spark):
    rows = [(i, "f", v) for i, v in enumerate(LOG_LINES)]
    return spark.createDataFrame(rows, "line_id long, file_name string, value string")


def test_parse_logs_rules(spark, log_rows):
    rows = {r.line_id: r for r in logs.parse_logs(log_rows, keep=("line_id",)).collect()}
    first = rows[0]
    assert (first.cid, first.method, first.user_agent, first.status, first.host) == (
        '"A"', ":get", '"UA/1 (KHTML', "200", '"h1"')
    assert (rows[1].cid, rows[1].path, rows[1].method, rows[1].log, rows[1].host) == ('"A"', '"/api/x"', ":get", None, None)
    assert rows[2].cid == '"C"'
    assert (rows[3].cid, rows[3].host) == ('"D"', None)
    assert (rows[4].cid, rows[4].topic, rows[4].status, rows[4].host) == ("nil", "", '200 :host "h3"', '"h3"')
    assert rows[5].timestamp == "at" and rows[5].cid is None and rows[5].log is None
    assert logs.parse_logs(log_rows).columns == list(logs.PARSED_COLUMNS)


def test_log_reports(spark, log_rows):
    parsed = logs.parse_logs(log_rows)
    cids = [tuple(r) for r in logs.top_correlation_ids(parsed).collect()]
    assert cids == [('"A"', 2), (None, 1), ('"C"', 1), ('"D"', 1), ("nil", 1)]
    eps = [tuple(r) for r in logs.endpoint_counts(parsed).collect()]
    assert eps == [(None, None, 4), (":get", '"/api/x"', 2)]


def test_report_round_trip_keeps_rank_order(spark, log_rows, tmp_path):
    parsed = logs.parse_logs(log_rows)
    target = str(tmp_path / "report")
    io.write_report(logs.top_correlation_ids(parsed), target, [F.desc("count"), F.asc_nulls_first("cid")])
    back = io.read_report(spark, target, logs.CID_REPORT_SCHEMA).orderBy("line_no").collect()
    assert [tuple(r) for r in back] == [(1, '"A"', 2), (2, None, 1), (3, '"C"', 1), (4, '"D"', 1), (5, "nil", 1)]
    with pytest.raises(Exception):
        io.write_report(logs.top_correlation_ids(parsed), target, [F.desc("count")])


def test_quarantine_reasons(spark, log_rows):
    extra = spark.createDataFrame(
        [(10, "f", "2018-07-01 10:00:00,000 INFO app - {:cid 1}"), (11, "f", "2018-07-01T10:00:00Z INFO x - {:li")],
        "line_id long, file_name string, value string",
    )
    got = {r.line_id: r.reason for r in logs.quarantine(log_rows.unionByName(extra)).collect()}
    assert got[0] is None and got[5] == "no_payload" and got[10] == "bad_timestamp" and got[11] == "truncated"


INDICATOR_ROWS = [
    ("1", "São João", "Município", "3", "9", "10.0", "POINT(0 0)", "2010", "AA"),
    ("2", "Açu", "Município", "3", "100", "20.0", "LINESTRING(0 0,1 1)", "2010", "AA"),
    ("3", "Iguaçu", "Município", "3", " 20 ", "30.0", None, "2010", "AA"),
    ("4", "Belém", "Capital", "1", "500.5", "n/d", None, "2010", "BB"),
    ("5", "Vazio", "Município", "2", "", "50.0", None, "2010", "BB"),
    ("6", "Vírgula", "Município", " 3", "1.234,56", None, "", "2011", None),
    ("6", "Vírgula", "Município", " 3", "1.234,56", None, "", "2011", None),
]
INDICATOR_SCHEMA = ", ".join(f"{c} string" for c in indicators.INDICATOR_COLUMNS)


@pytest.fixture()
def indicator(spark):
    return spark.createDataFrame(INDICATOR_ROWS, INDICATOR_SCHEMA)


def test_indicator_extremes_mean_and_class_top(spark, indicator):
    ext = {r.label: r.id for r in indicators.extreme_rows(indicator).collect()}
    assert ext == {"lowest": "1", "highest": "4"}
    mean = indicators.column_mean(indicator).first()
    assert (mean.rows, mean.numeric_rows, mean.mean) == (7, 4, pytest.approx(27.5))
    assert [r.id for r in indicators.class_top(indicator).collect()] == ["2", "3", "1"]
    assert indicators.class_top(indicator).columns == list(indicators.SHOWN_COLUMNS)


def test_indicator_csv_round_trip_in_latin1(spark, indicator, tmp_path):
    target = str(tmp_path / "csv")
    indicator.coalesce(1).write.option("header", "true").option("encoding", "ISO-8859-1").option(
        "ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(target)
    raw = open(next(p for p in (tmp_path / "csv").iterdir() if p.suffix == ".csv"), "rb").read()
    assert "São".encode("latin-1") in raw
    back = io.read_csv(spark, target)
    assert back.columns == list(indicators.INDICATOR_COLUMNS)
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(None if v == "" else v for v in r) for r in INDICATOR_ROWS)
    assert got == want


def test_sort_rows_and_quarantine(spark, indicator):
    order = [r.id for r in indicators.sort_rows(indicator).orderBy("ord").collect()]
    assert order == ["5", "6", "6", "1", "3", "2", "4"]
    reasons = {r.id: r.reason for r in indicators.quarantine(indicator).collect()}
    assert reasons == {"1": None, "2": None, "3": None, "4": "bad_valor", "5": "bad_pib", "6": "bad_pib"}


PAGES = [
    (1, "Alpha", "x {{Infobox city|name=A &amp; B|pop={{n|5}}}} y {{Infobox z}}", True),
    (2, "Plain", "no box", True),
    (3, "Category:C", "{{Infobox c}}", True),
    (4, "Template:T", "{{Infobox t}}", True),
    (5, "Undated", "{{Infobox u}}", False),
    (6, "Open", "{{Infobox open", True),
    (7, "Bad & <x>", "{{Infobox b}}", True),
    (8, "Omega", "{{Infobox last}}", True),
]


@pytest.fixture()
def pages(spark):
    rows = []
    for n, title, body, dated in PAGES:
        stamp = "<timestamp>2017-08-20T00:00:00Z</timestamp>" if dated else ""
        xml = (
            f"  <page><title>{title}</title><ns>0</ns><id>{n}</id><revision><id>{n}0</id>{stamp}"
            f'<text xml:space="preserve">{body}</text></revision></page>\n'
        )
        rows.append((n * 100, xml))
    return X.pages(spark.createDataFrame(rows, "page_offset long, page_xml string"))


def test_wiki_fixture(spark, pages):
    assert pages.count() == 8 and pages.where("_corrupt_record IS NOT NULL").count() == 1
    got = sorted(tuple(r) for r in wiki.wiki_infoboxes(pages).select("page_id", "title", "infobox").collect())
    assert got == [("1", "Alpha", "{{Infobox city|name=A & B|pop={{n|5}}}}"), ("8", "Omega", "{{Infobox last}}")]
    fields = [tuple(r) for r in wiki.infobox_fields(pages).orderBy("page_offset", "field_pos").collect()]
    assert fields == [(100, "1", "city", 1, "name", "A & B"), (100, "1", "city", 2, "pop", "{{n|5}}")]


def test_options_that_reproduce_the_plain_sorts(spark, indicator):
    low = {r.label: r.id for r in indicators.extreme_rows(indicator, skip_nulls=False).collect()}
    assert low["lowest"] in {"5", "6"} and low["highest"] == "4"
    assert [r.id for r in indicators.class_top(indicator, numeric=False).collect()] == ["1", "2", "3"]  # " 20 " sorts below "100" as text
    with pytest.raises(Exception):
        indicators.column_mean(indicator, strict=True).collect()
    assert indicators.column_mean(indicator.where("valor IS NOT NULL AND valor <> 'n/d'"), strict=True).first().mean == pytest.approx(27.5)


def test_whole_payload_and_empty_word_options(spark, log_rows, plays):
    rows = {r.line_id: r for r in logs.parse_logs(log_rows, keep=("line_id",), whole_payload=True).collect()}
    assert rows[3].host == '"h2"'
    got = {r.word for r in text.word_counts(plays, stops(spark, ["the"]), keep_empty=False).collect()}
    assert "" not in got and "king" in got


def test_cast_columns(spark):
    from corpuslog.operators.relational import cast_columns

    df = spark.createDataFrame([(" 12.5 ", "3", "x"), ("1.234,56", "n/d", "y")], "a string, b string, c string")
    got = [tuple(r) for r in cast_columns(df, {"a": "double", "b": "int"}).collect()]
    assert got == [(12.5, 3, "x"), (None, None, "y")]


def test_exception_traces_attach_following_lines(spark):
    # Made-up log file: two records with traces, junk in between, one re-shipped trace line.
    values = [
        "2026-10-01T00:00:00.000Z ERROR app - {:log :exception, :cid \"A\"}",
        "java.net.SocketTimeoutException: Read timed out",
        "\tat com.example.Handler.handle(Handler.java:12)",
        "Caused by: java.lang.IllegalStateException: closed",
        "... 12 more",
        "",
        "\tat com.example.Frame.after(Blank.java:1)",
        "2026-10-01 00:00:05,000 WARN app - {:log :warning}",
        "\tat com.example.Other.run(Other.java:7)",
        "2026-10-01T00:00:09.000Z INFO app - {:log :in-request}",
    ]
    rows = [(i * 3, "svc/h1/app.log", v) for i, v in enumerate(values)] + [(6, "svc/h1/app.log", values[2])]
    df = spark.createDataFrame(rows, "line_id long, file_name string, value string")
    got = {r.record_id: (r.level, r.trace_lines, r.trace) for r in logs.exception_traces(df).collect()}
    assert got == {
        0: ("ERROR", 5, "\n".join([*values[1:5], values[6]])),
        21: ("WARN", 1, values[8]),
    }


def test_reports_keep_an_empty_cid_apart_from_a_missing_one(spark):
    from corpuslog.plans import logs
    from corpuslog.session import work_path

    # Made-up log lines: an empty correlation id, a missing one, and an empty path.
    values = ["t INFO x - {:cid , :path , :method :get, :log 1}", "t INFO x - {:log 1}", "t INFO x - {:log 1}"]
    parsed = logs.parse_logs(spark.createDataFrame([(v,) for v in values], "value string"))
    cids = logs.cid_report(parsed, work_path(spark, "cid-report"))
    assert sorted((r.cid is None, r["count"]) for r in cids.collect()) == [(False, 1), (True, 2)]
    endpoints = logs.endpoint_report(parsed, work_path(spark, "endpoint-report"))
    assert sorted((r.path is None, r["count"]) for r in endpoints.collect()) == [(False, 1), (True, 2)]
