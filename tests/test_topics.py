"""Topics by whether words that stand together share one, and a fit on lines that were not learnt from."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpuslog.operators.topics import learn_topics
from corpuslog.plans import text


def weights(rows):
    found = defaultdict(dict)
    for r in rows:
        found[r.topic][r.word] = r.weight
    words = set(found[0])
    assert set(found) == set(range(12)) and all(set(w) == words for w in found.values())
    assert all(min(w.values()) >= 0 and math.isclose(sum(w.values()), 1, abs_tol=1e-6) for w in found.values())
    return found


@pytest.mark.parametrize("name", ["sf0.1", "sf0.01", "odd"])
def test_words_of_a_subject_share_a_topic(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    lines, stop = spark.read.parquet(f"{folder}/scene_lines.parquet"), spark.read.parquet(f"{folder}/stop_words.parquet")
    found = weights(text.play_topics(lines, stop).collect())
    main = {word: max(found, key=lambda z: found[z][word]) for word in found[0]}
    texts = defaultdict(set)
    for r in text.term_tokens(lines, stop, keep=("line_id",)).collect():
        texts[r.line_id].add(r.word)
    assert set(main) == set().union(*texts.values())
    single, both = Counter(), Counter()
    least = 100 if name == "sf0.1" else 20
    single.update(word for words in texts.values() for word in words)
    for words in texts.values():
        words = sorted(w for w in words if single[w] >= least)
        both.update((a, b) for i, a in enumerate(words) for b in words[i + 1 :])
    often = sorted(w for w in single if single[w] >= least)
    near, far = [], []
    for i, a in enumerate(often):
        for b in often[i + 1 :]:
            lift = len(texts) * both[a, b] / single[a] / single[b]
            if lift >= 3 or lift <= 1:
                (near if lift >= 3 else far).append(main[a] == main[b])
    assert sum(near) >= 0.8 * len(near) and sum(far) <= 0.2 * len(far) and len(near) > 100


def test_topics_fit_unseen_lines_better_than_word_frequency(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    lines, stop = spark.read.parquet(f"{folder}/scene_lines.parquet"), spark.read.parquet(f"{folder}/stop_words.parquet")
    held_out = F.pmod(F.xxhash64("line_id"), F.lit(10)) == 0
    found = weights(text.play_topics(lines.where(~held_out), stop).collect())
    overall = Counter(r.word for r in text.term_tokens(lines.where(~held_out), stop).collect())
    unseen, fit, plain = defaultdict(list), 0.0, 0.0
    for r in text.term_tokens(lines.where(held_out), stop, keep=("line_id",)).collect():
        if r.word in overall:
            unseen[r.line_id].append(r.word)
    for words in unseen.values():
        for i, word in enumerate(words):  # each word from the others of its line
            others = [math.prod(100 * found[z][w] + 0.01 for w in words[:i] + words[i + 1 :]) for z in found]
            fit += math.log(sum(o * found[z][word] for o, z in zip(others, found)) / sum(others) * 0.9 + 0.1 * overall[word] / overall.total())
            plain += math.log(overall[word] / overall.total())
    assert fit > plain


def test_few_or_no_tokens(spark):
    tokens = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "a")], "text long, word string")
    assert set(weights(learn_topics(tokens, 12).collect())[0]) == {"a", "b", "c"}
    assert learn_topics(tokens.limit(0), 12).collect() == []
