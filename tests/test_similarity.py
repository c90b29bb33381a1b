"""Nearest vectors by cosine against a comparison of all pairs, with blocks small enough to be skipped."""

from __future__ import annotations

import random

import pytest

from corpuslog.operators.similarity import nearest_by_cosine


def by_all_pairs(vectors, k):
    length = {item: sum(w * w for w in v.values()) ** 0.5 for item, v in vectors.items()}
    found = {}
    for item, v in vectors.items():
        near = []
        for other, u in vectors.items():
            similarity = sum(w * u[t] for t, w in v.items() if t in u) / length[item] / length[other]
            if other != item and similarity > 0:
                near.append((-round(similarity, 12), other))
        found[item] = sorted(near)[:k]
    return found


@pytest.mark.parametrize("block_weights", [60, 10**6])
def test_neighbours_are_those_of_all_pairs(spark, block_weights):
    rng = random.Random(4)
    subject = lambda s: [f"{s}{rng.randrange(30)}" for _ in range(12)] + [f"all{rng.randrange(5)}"]
    vectors = {item: {t: rng.choice((0.5, 1.0, 3.0)) for t in subject("abcdefgh"[item % 8])} for item in range(90)}
    vectors |= {100 + n: vectors[3] for n in range(9)} | {200: {"alone": 1.0}, 201: {"all1": 1e-9}}
    rows = [(item, t, w) for item, v in vectors.items() for t, w in v.items()]
    found = {item: [] for item in vectors}
    for r in nearest_by_cosine(spark.createDataFrame(rows, "item long, term string, weight double"), 5, block_weights).orderBy("item", "rank").collect():
        found[r.item].append((-round(r.similarity, 12), r.other))
        assert r.rank == len(found[r.item])
    assert found == by_all_pairs(vectors, 5)


def test_no_vectors(spark):
    assert nearest_by_cosine(spark.createDataFrame([], "item long, term string, weight double"), 5).collect() == []
