"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from corpuslog.llm.near_duplicates import band_keys, near_duplicates, sketch
from corpuslog.llm.shingles import shingle_set

SCHEMA = "doc_id long, text string, id string, n long"


def by_all_pairs(rows, words, percent):
    """Smallest reachable id of each document, from plain Python sets of shingles."""
    sets = {}
    for doc, text in rows:
        tokens = (text or "").encode().lower().split()
        width = min(words, len(tokens))
        sets[doc] = {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)} if tokens else set()
    found = {doc: doc for doc in sets}

    def root(doc):
        while found[doc] != doc:
            doc = found[doc]
        return doc

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                found[y] = x
    return {doc: (len(sets[doc]), root(doc)) for doc in docs}


def made_up_texts():
    """Invented texts: groups of near copies around one original, chains, exact copies and odd rows."""
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(400))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice((8, 60, 200)))]
        for _ in range(rng.choice((1, 3, 40))):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [rows[0]] * 30 + [rows[0].upper(), None, "", " \t\n", "one", "One", "one two", "a " * 50_000]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_groups_are_those_of_all_pairs(spark, words, percent):
    rows = made_up_texts()
    table = spark.createDataFrame([(doc, text, "x", 1) for doc, text in rows], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table, words, percent).collect()}
    assert found == by_all_pairs(rows, words, percent)


def test_groups_of_stored_documents(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    result = near_duplicates(documents, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == by_all_pairs(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in result)


def test_rows_without_an_id_repeated_rows_and_no_rows(spark):
    text = "one two three four five six"
    table = spark.createDataFrame([(None, text, "", 1), (7, text, "", 1), (7, text, "", 1), (9, text, "", 1)], SCHEMA)
    rows = sorted(near_duplicates(table).collect(), key=lambda r: (r.doc_id or 0))
    assert [(r.doc_id, r.component_id, r.kept) for r in rows] == [(None, None, True), (7, 7, True), (7, 7, True), (9, 7, False)]
    assert near_duplicates(table.limit(0)).collect() == []


def test_sketches_fill_every_coordinate_and_estimate_similarity():
    for size in (1, 2, 50, 5000):
        elements = np.random.default_rng(size).integers(0, 1 << 63, size).astype(np.uint64)
        assert (sketch(elements, 200) < np.iinfo(np.uint64).max).all()
    a, b = (np.arange(k, k + 1000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for k in (0, 200))
    agreeing = np.mean([sketch(a, 500) == sketch(b, 500)])
    assert abs(agreeing - 800 / 1200) < 0.08
    assert len(set(band_keys(sketch(a, 200)).tolist())) == 40


def test_shingles_of_short_texts():
    assert len(shingle_set(None, 3)) == len(shingle_set(" \n", 3)) == 0
    assert len(shingle_set("a b", 3)) == 1
    assert (shingle_set("A  b\tC d", 3) == shingle_set("a b c D", 3)).all()
