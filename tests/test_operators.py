"""Operators on small made-up tables, checked against brute force, plus plan checks."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from corpuslog.operators import graph, relational, sketches
from corpuslog.plans import logs, text


def test_with_position_is_dense_and_ordered_with_many_ties(spark):
    rng = random.Random(3)
    rows = [(f"k{i:04d}", rng.choice([1, 1, 1, 2, 3, 7])) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, n long")
    got = relational.with_position(df.repartition(7), "n", "key").orderBy("position").collect()
    assert [r.position for r in got] == list(range(500))
    assert [r.key for r in got] == [k for k, _ in sorted(rows, key=lambda kv: (-kv[1], kv[0]))]


def test_sorted_positions_puts_nulls_first(spark):
    df = spark.createDataFrame([("a", 2.0), ("b", None), ("c", 1.0), ("d", None)], "id string, v double")
    got = relational.sorted_positions(df, [F.asc_nulls_first("v"), F.asc("id")]).orderBy("ord").collect()
    assert [(r.ord, r.id) for r in got] == [(0, "b"), (1, "d"), (2, "c"), (3, "a")]


def test_connected_components_on_chain_and_star(spark):
    nodes = [f"n{i:02d}" for i in range(30)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(14)] + [(nodes[20], nodes[j]) for j in range(21, 30)]
    got = {
        r.node: r.component
        for r in graph.connected_components(
            spark.createDataFrame([(n,) for n in nodes], "node string"),
            spark.createDataFrame(edges, "src string, dst string"),
        ).collect()
    }
    for i in range(15):
        assert got[nodes[i]] == "n00"
    assert got["n15"] == "n15"
    assert all(got[nodes[j]] == "n20" for j in range(20, 30))


def test_follow_pointers_chains_and_cycles(spark):
    pointers = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("y", "x"), ("z", "x")]
    got = {r.key: (r.final, r.hops, r.cyclic) for r in graph.follow_pointers(
        spark.createDataFrame(pointers, "key string, target string")).collect()}
    assert got["a"] == ("d", 3, False) and got["b"] == ("d", 2, False) and got["c"] == ("d", 1, False)
    assert all(got[k][0] is None and got[k][2] for k in ("x", "y", "z"))


def test_heavy_hitters_with_one_hot_key(spark):
    rng = random.Random(5)
    rows = [("hot",)] * 3000 + [(None,)] * 500 + [(f"k{rng.randrange(3000)}",) for _ in range(5500)]
    df = spark.createDataFrame(rows, "key string").repartition(7)
    got = {r.key: r.est for r in sketches.heavy_hitters(df, "key", 0.01, 0.002, name="est").collect()}
    assert set(got) == {"hot", None}
    assert abs(got["hot"] - 3000) <= 0.002 * 9000 and abs(got[None] - 500) <= 0.002 * 9000


def test_plans_stay_in_the_jvm(spark, sf0001):
    for df in (
        text.word_count_top_query(spark, sf0001),
        text.term_frequency_ranking_query(spark, sf0001),
        logs.log_extraction_query(spark, sf0001),
        logs.client_sessions_query(spark, sf0001),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_k_plans_as_take_ordered(spark, sf0001):
    plan = text.word_count_top_query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_log_parsing_needs_no_key_shuffle(spark, sf0001):
    parsed = logs.parse_logs(spark.read.parquet(f"{sf0001}/log_lines.parquet"))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_scan_prunes_columns(spark, sf0001):
    df = logs.top_correlation_ids(logs.parse_logs(spark.read.parquet(f"{sf0001}/log_lines.parquet"), keys=("cid",)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan


def test_rank_within_splits_a_hot_group(spark):
    rng = random.Random(9)
    rows = [("hot", float(rng.randrange(300))) for _ in range(3000)] + [
        (g, float(rng.randrange(20))) for g in ("a", "b", None) for _ in range(40)
    ] + [("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = relational.rank_within(df, ["g"], "v").collect()
    assert len(got) == len(rows)
    for r in got:
        if r.v is None:
            assert r["rank"] is None
        else:
            assert r["rank"] == 1 + sum(1 for g, v in rows if g == r.g and v is not None and v > r.v)


def test_class_filter_and_projection_reach_the_scan(spark, sf0001):
    from corpuslog.plans import indicators

    plan = indicators.class_top_ten_query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "EqualTo(classe,3)" in scan and "geom" not in scan and "descricao" not in scan
    assert "TakeOrderedAndProject" in plan


def test_infobox_extraction_needs_no_key_shuffle(spark, sf0001):
    from corpuslog.plans import wiki

    plan = wiki.wiki_infoboxes_query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_partition_profile_adds_up(spark):
    table = spark.range(1000).repartition(7)
    sizes = {r.partition: r.rows for r in relational.partition_profile(table).collect()}
    assert sizes == {n: len(part) for n, part in enumerate(table.rdd.glom().collect()) if part} and sum(sizes.values()) == 1000
    assert relational.partition_profile(table.limit(0)).collect() == []


def test_long_stop_lists_are_removed_like_short_ones(spark):
    from corpuslog.functions.text import remove_padded_words

    words = [f"w{n}" for n in range(3000)] + ["$1", "the", "  padded"]
    text = " w1 w1 w2999  the $1 x w3000   padded the"
    want = text
    for word in words:
        want = want.replace(f" {word} ", " ")
    assert spark.createDataFrame([(text,)], "v string").select(remove_padded_words(F.col("v"), words)).first()[0] == want


def test_pagerank_rounds_send_no_table_through_the_driver(spark, monkeypatch):
    from corpuslog.operators import graph

    plans, store = [], graph._persist_round

    def noted(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    monkeypatch.setattr(graph, "_persist_round", noted)
    nodes = spark.createDataFrame([(str(i),) for i in range(4)], "node string")
    edges = spark.createDataFrame([("0", "1"), ("1", "2"), ("2", "0"), ("3", "0")], "src string, dst string")
    ranks = {r.node: r["rank"] for r in graph.pagerank(nodes, edges, tol=0.5).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9 and min(ranks, key=ranks.get) == "3"
    assert len(plans) > 2 and not any("BroadcastHashJoin" in plan for plan in plans[2:])
