"""Differences of texts: as many kept pieces as a plain table of subsequences gives, and an exact way back."""

from __future__ import annotations

import random

import pytest

from corpuslog.operators.diffs import piece_diff
from corpuslog.plans import wiki
from corpuslog.sources.wiki import pages


def most_kept(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        corner = 0
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], corner + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def check(a, b, ops, pieces):
    steps = list(zip(ops, pieces))
    assert [p for op, p in steps if op != "+"] == a and [p for op, p in steps if op != "-"] == b
    assert ops.count("=") == most_kept(a, b)


def test_diffs_of_random_lists():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.choice((0, 1, 5, 40)))] for _ in range(2))
        check(a, b, *piece_diff(a, b))
    a = [str(rng.randrange(3000)) for _ in range(20_000)]
    ops, pieces = piece_diff(a, a[5000:] + ["new"] + a[:5000])
    assert ops.count("=") >= 15_000 and [p for op, p in zip(ops, pieces) if op != "+"] == a


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_diffs_lead_to_the_newest_text(spark, request, folder_fixture):
    table = pages(spark.read.parquet(f"{request.getfixturevalue(folder_fixture)}/wiki_revisions.parquet"))
    histories = {}
    for r in sorted(table.collect(), key=lambda r: r.page_offset):
        if r._corrupt_record is None and r.id and r.revision and r.revision.id and r.revision.id.isdigit():
            histories.setdefault(r.id, {})[int(r.revision.id)] = (r.revision.id, r.revision.text or "")
    want = {}
    for page, copies in histories.items():
        ordered = [copies[n] for n in sorted(copies)]
        want |= {(page, new[0]): (old[0], old[1].split(" "), new[1].split(" ")) for old, new in zip(ordered, ordered[1:])}
    rows = wiki.revision_diffs(table).collect()
    assert want and len(rows) == len(want)
    for r in rows:
        previous, old, new = want[r.page_id, r.revision_id]
        ops = [step.op for step in r.diff]
        assert r.previous_id == previous and (r.kept, r.removed, r.added) == tuple(map(ops.count, "=-+"))
        check(old, new, ops, [step.piece for step in r.diff])


def test_revision_ids_of_any_length(spark):
    page = lambda rid, text: f"<page><title>T</title><ns>0</ns><id>7</id><revision><id>{rid}</id><text>{text}</text></revision></page>"
    made_up = [(1, page("123456789012345678901", "a b")), (2, page("9", "a")), (3, page("010", "a  b")), (4, page("9", "c")), (5, page("x", "d")), (6, page("11", ""))]
    table = pages(spark.createDataFrame(made_up, "page_offset long, page_xml string"))
    found = [(r.revision_id, r.previous_id, r.kept, r.removed, r.added) for r in wiki.revision_diffs(table).collect()]
    assert sorted(found) == [("010", "9", 0, 1, 3), ("11", "010", 1, 2, 0), ("123456789012345678901", "11", 0, 1, 2)]
    assert [r.revision_id for r in wiki.merge_current(None, wiki.current_pages(table)).collect()] == [11]
