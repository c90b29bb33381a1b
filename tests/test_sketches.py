"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from corpuslog.plans import indicators, logs, text
from tests.oracle import duck

_TERMS = text._DUCK_TERMS
_PARSED = logs._DUCK_PARSED


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_vocabulary_size_within_five_percent(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    exact = duck(
        f"WITH {_TERMS} SELECT work_id, count(DISTINCT word) AS n FROM kept GROUP BY ROLLUP (work_id)", folder
    )
    want = {(None if pd.isna(w) else int(w)): n for w, n in zip(exact.work_id, exact.n)}
    got = {r.work_id: r.distinct_words for r in text.vocabulary_size_approx_query(spark, folder).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_word_heavy_hitters_bounds(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    exact = duck(f"WITH {_TERMS} SELECT word, count(*) AS c FROM kept GROUP BY word", folder)
    n = int(exact.c.sum())
    counts = dict(zip(exact.word, exact.c))
    got = {r.word: r.est_count for r in text.word_heavy_hitters_approx_query(spark, folder).collect()}
    must = {w for w, c in counts.items() if c >= 0.005 * n}
    assert must <= set(got)
    for w, est in got.items():
        assert counts[w] >= 0.004 * n
        assert abs(est - counts[w]) <= 0.001 * n


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_cid_heavy_hitters_bounds(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    exact = duck(f"WITH {_PARSED} SELECT cid, count(*) AS c FROM parsed GROUP BY cid", folder)
    n = int(exact.c.sum())
    counts = {(None if pd.isna(c) else c): k for c, k in zip(exact.cid, exact.c)}
    got = {r.cid: r.est_count for r in logs.cid_heavy_hitters_approx_query(spark, folder).collect()}
    must = {c for c, k in counts.items() if k >= 0.01 * n}
    assert must <= set(got) and None in must
    for c, est in got.items():
        assert counts[c] >= 0.008 * n
        assert abs(est - counts[c]) <= 0.002 * n


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_distinct_cids_per_host_within_five_percent(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    unq = logs._duck_unquote
    exact = duck(
        f"WITH {_PARSED} SELECT {unq('host')} AS host, count(DISTINCT {unq('cid')}) AS n FROM parsed "
        "WHERE cid IS NOT NULL AND cid <> 'nil' GROUP BY 1",
        folder,
    )
    want = {(None if pd.isna(h) else h): n for h, n in zip(exact.host, exact.n)}
    got = {r.host: r.est_cids for r in logs.distinct_cids_per_host_approx_query(spark, folder).collect()}
    assert set(got) == set(want)
    for h, n in want.items():
        assert abs(got[h] - n) <= 0.05 * n


def _rank_ok(values: list[float], v: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_response_time_quantile_ranks(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    exact = duck(
        f"WITH {_PARSED} SELECT method, path, list(CAST(duration_ms AS DOUBLE)) AS d FROM uniq "
        "WHERE log = ':out-response' AND regexp_matches(duration_ms, '^[0-9]+$') GROUP BY ALL",
        folder,
    )
    want = {(m, p): list(d) for m, p, d in zip(exact.method, exact.path, exact.d)}
    got = logs.response_time_quantiles_query(spark, folder).collect()
    assert {(r.method, r.path) for r in got} == set(want)
    for r in got:
        vals = want[(r.method, r.path)]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.method, r.path, q, v)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_pib_quantile_ranks(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    exact = duck(
        f"SELECT ano, list({indicators._PIB}) AS v FROM {indicators._UNIQ} WHERE {indicators._PIB} IS NOT NULL GROUP BY ano",
        folder,
    )
    want = {a: list(v) for a, v in zip(exact.ano, exact.v)}
    got = indicators.pib_quantiles_approx_query(spark, folder).collect()
    assert {r.ano for r in got} == set(want)
    for r in got:
        assert r.n == len(want[r.ano])
        assert _rank_ok(want[r.ano], r.p50, 0.5) and _rank_ok(want[r.ano], r.p90, 0.9)
