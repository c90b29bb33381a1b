"""Exact duplicates against a plain grouping of the texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

from corpuslog.llm import exact_duplicates as D

SCHEMA = "doc_id long, text string, digest string, row int"


def by_grouping(rows):
    """doc_id -> (keep_id, group size, digest), from plain Python."""
    bare = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    groups = defaultdict(list)
    for doc, text in rows:
        groups[bare(text)].append((-len(text or ""), doc))
    digest = lambda text: hashlib.sha256(bare(text).encode()).hexdigest()
    return {doc: (min(groups[bare(text)])[1], len(groups[bare(text)]), digest(text)) for doc, text in rows}


def found(spark, rows, **options):
    table = spark.createDataFrame([(doc, text, "x", 1) for doc, text in rows], SCHEMA)
    result = D.exact_duplicates(table, **options).collect()
    assert len(result) == len(rows) and all(r.kept == (r.doc_id == r.keep_id) for r in result)
    return {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in result}


def test_groups_of_made_up_texts(spark):
    """Invented texts: copies that differ in white space, one of them very frequent, and odd rows."""
    rng = random.Random(3)
    texts = [f"text {rng.randrange(60)}" + rng.choice((" ", "\t", "\n\n", "\x0b", "")) * rng.randrange(3) for _ in range(400)]
    texts += ["the same page"] * 700 + [None, "", "  ", " ", "a" * 300_000, "a" * 300_000 + " ", "TEXT 1", "é", "é", "\U0001f600"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert found(spark, rows) == by_grouping(rows)


def test_groups_do_not_depend_on_which_digests_are_frequent(spark, monkeypatch):
    rows = [(n, f"text {n % 7 if n % 2 else n}") for n in range(300)]
    want = by_grouping(rows)
    monkeypatch.setattr(D, "FREQUENT", 1)
    assert found(spark, rows) == want


def test_stored_documents(spark):
    for name in ("sf0.001", "odd"):
        table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], name, "documents.parquet"))
        want = by_grouping([(r.doc_id, r.text) for r in table.collect()])
        assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in D.exact_duplicates(table).collect()} == want


def test_one_row_stays_where_ids_are_missing_or_repeat(spark):
    table = spark.createDataFrame([(None, "a"), (5, "a"), (5, " a"), (5, " a"), (None, "b"), (None, "b")], "doc_id long, text string")
    rows = D.exact_duplicates(table).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in rows) == [(0, 2, False), (0, 2, True)] + [(5, 4, False)] * 3 + [(5, 4, True)]
    assert all(r.doc_id == 5 for r in rows if r.kept and r.keep_id == 5)
    assert D.exact_duplicates(table.limit(0)).collect() == []
