"""Phrases and spelling suggestions against plain Python over the same texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from corpuslog.plans import spelling


def running_text(lines):
    """work_id -> [(word, line_id)] in reading order."""
    works = {}
    for line in sorted(lines, key=lambda r: r.line_id):
        words = (w.upper().translate({ord(c): None for c in ".,:;"}) for w in re.findall(r"[^ \t\r]+", line.value))
        works.setdefault(line.work_id, []).extend((w, line.line_id) for w in words if w)
    return works


def text_search(works, phrases):
    found = set()
    for phrase in phrases:
        words = phrase.upper().split(" ")
        for work, text in works.items():
            for at in range(len(text) - len(words) + 1):
                if all(text[at + i][0] == word for i, word in enumerate(words)):
                    found.add((phrase, work, at, text[at][1]))
    return found


def distance(a, b, most=2):
    """Edit distance, or ``most`` + 1 if it is greater."""
    if abs(len(a) - len(b)) > most:
        return most + 1
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        if min(row) > most:
            return most + 1
    return row[-1]


def by_all_words(counts, ratio=10):
    found = {}
    frequent = [(w, n) for w, n in counts.items() if n >= ratio]
    for word, n in counts.items():
        near = [(d, -m, w) for w, m in frequent if m >= ratio * n for d in [distance(word, w)] if 0 < d <= 2 and 2 * d < len(word)]
        if near:
            d, m, w = min(near)
            found[word] = (n, w, d, -m)
    return found


def test_suggestions_for_made_up_words(spark):
    """Invented words of all lengths with one to three errors, many of them in long words."""
    rng = random.Random(6)
    letters, counts = "ABCDEÉÖŒ\U00010400", Counter()
    for size in [*range(1, 24), 40, 300]:
        stem = [rng.choice(letters) for _ in range(size)]
        counts["".join(stem)] += rng.choice((10, 30, 60))
        for _ in range(12):
            word = list(stem)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(word) + 1)
                word[at : at + rng.randint(0, 1)] = rng.choice(([], [rng.choice(letters)]))
            counts["".join(word)] += rng.choice((1, 1, 2, 3, 12))
    del counts[""]
    lines = [(" ".join([word.lower()] * n),) for word, n in counts.items()] + [("1 ' -",), ("",)]
    upper = Counter()
    for word, n in counts.items():
        upper[word.lower().upper()] += n
    rows = spelling.spelling_suggestions(spark.createDataFrame(lines, "value string")).collect()
    assert {r.word: (r["count"], r.suggestion, r.distance, r.suggestion_count) for r in rows} == by_all_words(upper)


def test_suggestions_for_stored_plays(spark, odd):
    table = spark.read.parquet(f"{odd}/play_lines.parquet")
    counts = {r.word: r["count"] for r in spelling.word_frequency(table).collect()}
    rows = spelling.spelling_suggestions(table).collect()
    assert {r.word: (r["count"], r.suggestion, r.distance, r.suggestion_count) for r in rows} == by_all_words(counts)
