"""Results do not depend on partitioning or on adaptive execution."""

from __future__ import annotations

import pytest

from corpuslog.plans import indicators, logs, text
from tests.oracle import assert_same

JOBS = [
    ("term_frequency", lambda s, f: text.term_frequency_ranking_query(s, f)),
    ("word_count", lambda s, f: text.word_count_top_query(s, f)),
    ("sessions", lambda s, f: logs.client_sessions_query(s, f)),
    ("status", lambda s, f: logs.status_by_endpoint_query(s, f)),
    ("positions", lambda s, f: logs.with_position_query(s, f)),
    ("ranks", lambda s, f: indicators.pib_rank_within_state_query(s, f)),
    ("sorted", lambda s, f: indicators.sort_rows_query(s, f)),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_same_result_with_other_partitioning(spark, sf0001, name, job):
    baseline = job(spark, sf0001).toPandas()
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        assert_same(job(spark, sf0001), baseline)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_frequencies_sum_to_one_and_positions_are_dense(spark, sf0001):
    rows = text.term_frequency_ranking_query(spark, sf0001).collect()
    assert sum(r.frequency for r in rows) == pytest.approx(1.0)
    assert sorted(r.position for r in rows) == list(range(len(rows)))


def test_extraction_keeps_every_line(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    assert logs.parse_logs(lines).count() == lines.count()
