"""Frequent sequences and municipality growth against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from corpuslog.operators import patterns
from corpuslog.operators.patterns import frequent_sequences
from corpuslog.plans import indicators, logs


def by_counting(histories, share):
    """Every sequence of two or more items that enough keys have, grown item by item."""
    def ends(items, start, item):
        return next((i + 1 for i in range(start, len(items)) if items[i] == item), None)

    found, alphabet = {}, {item for items in histories.values() for item in items}
    grown = [((), {key: 0 for key in histories})]
    while grown:
        pattern, places = grown.pop()
        for item in alphabet:
            longer = {key: end for key, start in places.items() if (end := ends(histories[key], start, item))}
            if len(longer) >= share * len(histories) - 1e-9:
                grown.append((pattern + (item,), longer))
                if pattern:
                    found[pattern + (item,)] = len(longer)
    return found


def test_sequences_of_made_up_histories(spark):
    rng = random.Random(9)
    histories = {f"k{n}": [rng.choice("aabbcd") for _ in range(rng.choice((1, 2, 4, 7)))] for n in range(60)}
    histories["busy"] = [rng.choice("abcdef") for _ in range(900)]
    histories["same"] = ["a"] * 500 + ["b"] * 500 + ["a"]
    start = dt.datetime(2026, 10, 1)
    rows = [(key, item, start + dt.timedelta(seconds=70 * (i // 2)), i) for key, items in histories.items() for i, item in enumerate(items)]
    rng.shuffle(rows)
    events = spark.createDataFrame(rows, "key string, item string, time timestamp, tie long")
    for share in (0.1, 0.5):
        found = frequent_sequences(events, share).collect()
        assert {tuple(row["items"]): row["keys"] for row in found} == by_counting(histories, share)
    assert frequent_sequences(events.limit(0), 0.1).collect() == []


def test_only_very_long_histories_are_reduced(spark, monkeypatch):
    def refuse(table):
        raise AssertionError("an ordinary history was reduced")

    monkeypatch.setattr(patterns, "_useful", lambda longest: refuse)
    histories = {f"k{n}": ["a", "b"] for n in range(30)} | {"longer": ["a", "b", "a", "c"] * 50}
    start = dt.datetime(2026, 10, 1)
    rows = [(key, item, start, i) for key, items in histories.items() for i, item in enumerate(items)]
    found = frequent_sequences(spark.createDataFrame(rows, "key string, item string, time timestamp, tie long"), 0.5).collect()
    assert [(row["items"], row["keys"]) for row in found] == [(["a", "b"], 31)]


@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd"])
def test_step_sequences_of_stored_logs(spark, request, folder_fixture):
    lines = spark.read.parquet(f"{request.getfixturevalue(folder_fixture)}/log_lines.parquet")
    histories = {}
    for r in logs._steps(lines).orderBy("event_time", "line_id").collect():
        histories.setdefault(r.cid, []).append(r.step)
    found = {tuple(r.steps): (r.cids, r.share) for r in logs.frequent_step_sequences(lines).collect()}
    assert found == {steps: (n, n / len(histories)) for steps, n in by_counting(histories, 0.1).items()}


def test_growth_joins_the_spellings_of_a_name(spark):
    # Made-up rows: mis-decoded, padded and upper-cased names, a repeated row, a shared name, and numbers that are none.
    rows = [
        ("1", "São João", "SP", "2010", "100.0"), ("2", "SÃ£o JoÃ£o ", "SP", "2012", "121"), ("2", "SÃ£o JoÃ£o ", "SP", "2012", "121"),
        ("3", "SÃO JOÃO", "SP", "2015", "n/d"), ("4", "Bela", "SP", "2010", "1"), ("5", "bela", "SP", "2010", "2"), ("6", "Bela", "SP", "2011", "2"),
        ("7", "Bela", "PR", "2010", "4"), ("8", "Bela", "PR", "2013", "-5"), ("9", "Bela", "PR", "2014", "0.25"), ("10", "Só", None, "2010", "1"),
        ("11", "Łódź", "PR", "2010", "3"), ("12", "łódź", "PR", "2011", "6"), ("13", "łódź", "PR", "11", "9"),
    ]
    table = spark.createDataFrame(rows, "id string, nome string, uf string, ano string, pib string")
    found = {(r.nome, r.uf): (r.first_year, r.last_year, round(r.growth, 9)) for r in indicators.municipality_growth(table).collect()}
    assert found == {("SÃO JOÃO", "SP"): (2010, 2012, 0.1), ("BELA", "PR"): (2010, 2014, -0.5), ("ŁÓDŹ", "PR"): (2010, 2011, 1.0)}


def by_hand(rows):
    """Growth of each municipality from plain Python, as in the docstring of the job."""
    places = {}
    for r in {r.id: r for r in rows}.values():
        if r.uf is None or not (len(r.ano) == 4 and r.ano.isascii() and r.ano.isdigit()):
            continue
        name = r.nome
        try:
            name = name.encode("ISO-8859-1").decode("utf-8")
        except UnicodeError:
            pass
        try:
            pib = float(r.pib.strip(" "))
        except (AttributeError, ValueError):
            pib = None
        places.setdefault((name.strip(" ").upper(), r.uf), []).append((int(r.ano), pib))
    found = {}
    for place, years in places.items():
        known = sorted((y, p) for y, p in years if p and p > 0)
        if len({y for y, _ in years}) == len(years) and len(known) > 1:
            (first, a), (last, b) = known[0], known[-1]
            found[place] = (first, last, pytest.approx((b / a) ** (1 / (last - first)) - 1))
    return found


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_growth_of_stored_rows(spark, request, folder_fixture):
    table = spark.read.parquet(f"{request.getfixturevalue(folder_fixture)}/indicator_rows.parquet")
    found = {(r.nome, r.uf): (r.first_year, r.last_year, r.growth) for r in indicators.municipality_growth(table).collect()}
    assert found and found == by_hand(table.collect())
