"""Similar documents by spot signatures against a comparison of all pairs, and fingerprints on odd rows."""

from __future__ import annotations

import os

import pytest

from corpuslog.llm.spot_signatures import compare_texts, likeness, signatures, similar_documents
from tests.llm.test_near_duplicates import SCHEMA, made_up_texts


def by_all_pairs(rows, percent):
    """Number of signatures and smallest reachable id of each document."""
    sets, root = {doc: set(signatures(text or "").tolist()) for doc, text in rows}, {doc: doc for doc, _ in rows}
    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and root[a] != root[b] and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {doc: low if found == high else found for doc, found in root.items()}
    return {doc: (len(sets[doc]), root[doc]) for doc in docs}


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_groups_of_made_up_texts(spark, percent):
    rows = made_up_texts()
    table = spark.createDataFrame([(doc, text, "x", 1) for doc, text in rows], SCHEMA)
    found = {r.doc_id: (r.n_signatures, r.component_id) for r in similar_documents(table, percent).collect()}
    assert found == by_all_pairs(rows, percent)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_groups_of_stored_documents(spark, name):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], name, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    result = similar_documents(documents).collect()
    assert len(result) == len(rows)
    assert {r.doc_id: (r.n_signatures, r.component_id) for r in result} == by_all_pairs(rows, 80)


def test_rows_without_an_id_and_no_rows(spark):
    text = "the quick fox and the lazy dog"
    table = spark.createDataFrame([(None, text, "", 1), (7, text, "", 1), (7, text, "", 1), (9, text, "", 1), (8, None, "", 1)], SCHEMA)
    rows = sorted(((r.doc_id or 0), r.component_id or 0) for r in similar_documents(table).collect())
    assert rows == [(0, 0), (7, 7), (7, 7), (8, 8), (9, 7)]
    assert similar_documents(table.limit(0)).collect() == []


def test_compared_texts_of_odd_rows(spark):
    """Nulls, repeated rows, a very long text, and columns named like those that are added."""
    long = "the cat sat on the mat " * 50_000
    rows = [(1, "the cat sat", "a dog", "x"), (1, "the cat sat", "a dog", "x"), (2, None, "", "y"), (3, long, long, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, other string, fingerprint string")
    found = compare_texts(table, "text", ["other"])
    assert found.columns == ["doc_id", "fingerprint", "other_fingerprint", "near_other"]
    near = lambda a, b: likeness(signatures(a or ""), signatures(b or ""))
    assert sorted((r.doc_id, r.near_other) for r in found.collect()) == sorted((doc, near(a, b)) for doc, a, b, _ in rows)
    assert compare_texts(table.limit(0), "text", ["other"]).collect() == []
