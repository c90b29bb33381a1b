"""Readers and writers on small made-up files."""

from __future__ import annotations

import pytest

from corpuslog.sources import files as io


def test_from_values_keeps_repeats_nulls_and_empty_texts(spark):
    df = io.from_values(spark, ["plum", "", None, "plum"])
    assert df.columns == ["value"] and [r.value for r in df.collect()] == ["plum", "", None, "plum"]
    empty = io.from_values(spark, [])
    assert empty.columns == ["value"] and empty.count() == 0


def test_union_all_appends_by_position(spark):
    a = io.from_values(spark, ["b"])
    b = io.from_values(spark, ["a", "b"], name="other")
    from corpuslog.operators.relational import union_all

    assert [r.value for r in union_all(a, b).collect()] == ["b", "a", "b"]


def test_read_lines_drops_line_ends_only(spark, tmp_path):
    (tmp_path / "w1").mkdir()
    (tmp_path / "w1" / "a.txt").write_bytes("first\r\n\n  spaced  \n\tTab\nlast".encode())
    (tmp_path / "b.txt").write_bytes("ß ﬁ\n".encode())
    got = sorted(r.value for r in io.read_lines(spark, str(tmp_path)).collect())
    assert got == sorted(["first", "", "  spaced  ", "\tTab", "last", "ß ﬁ"])


def test_parquet_shards_refuse_a_second_write(spark, tmp_path):
    df = spark.range(100).withColumnRenamed("id", "n")
    target = str(tmp_path / "out")
    io.write_parquet(df, target, shards=5)
    assert len(io.read_parquet(spark, target).inputFiles()) == 5
    with pytest.raises(Exception):
        io.write_parquet(df, target, shards=5)
    assert io.read_parquet(spark, target).count() == 100


def test_csv_keeps_spaces_quotes_and_empty_texts(spark, tmp_path):
    rows = [(1, " padded ", 1.5), (2, 'say "hi", twice', 2.0), (3, "", 0.0), (4, None, None), (5, "cr\r", 1.0)]
    df = spark.createDataFrame(rows, "n long, word string, x double")
    target = str(tmp_path / "csv")
    io.write_csv(df, target, shards=3)
    back = sorted(tuple(r) for r in io.read_csv_rows(spark, target, "n long, word string, x double").collect())
    assert back == sorted((n, None if w == "" else w, x) for n, w, x in rows)


def test_large_csv_without_line_breaks_in_fields_is_read_by_several_tasks(spark, tmp_path):
    path = tmp_path / "towns.csv"
    path.write_text("name,n\n" + "".join(f"S\u00e3o {n},{n}\n" for n in range(20_000)), encoding="ISO-8859-1")
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        whole, split = io.read_csv(spark, str(path)), io.read_csv(spark, str(path), multi_line=False)
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 3
        assert sorted(whole.collect()) == sorted(split.collect()) and split.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)


def test_a_second_ranking_replaces_the_first(spark, sf0001, tmp_path):
    from corpuslog.plans.text import term_frequency_ranking_query

    target = str(tmp_path / "ranking")
    first = term_frequency_ranking_query(spark, sf0001, target).collect()
    with pytest.raises(Exception):
        term_frequency_ranking_query(spark, sf0001, target)
    again = term_frequency_ranking_query(spark, sf0001, target, mode="overwrite")
    assert sorted(again.collect()) == sorted(first) and len(list((tmp_path / "ranking").glob("part-*.csv"))) == 10
