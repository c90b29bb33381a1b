"""Spelling variants: words of a corpus that differ from each other by a single character.

Of two words one error apart, one half of the shorter or equal word stands unchanged in the other.  So each
word is searched twice in an index of all words: one half is matched exactly, then the search goes on
across the other half and allows one error there.  The index is an FM-index: a sorted list of all
suffixes of the vocabulary, in which all words that go on in the same way form one interval, and one
more character narrows the interval by binary search.  It exists in both reading directions, as the
exact half comes first in one search and last in the other.

Spark counts the words and deals them out.  Words that can share an unchanged half have a beginning (or end)
and nearly the length in common, so each index holds the words of some beginnings, and a word is
searched only where its own beginning belongs.  Where very many words begin alike, words and searches
are dealt out further, in blocks, so no index grows beyond its bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.operators.graph import follow_pointers
from corpuslog.session import materialize

#: Characters of all words in one index.
INDEX_CHARACTERS = 250_000
_SEARCHES_AT_ONCE = 4096


def word_counts(documents: DataFrame, least_length: int = 6, least_count: int = 5, text_column: str = "text") -> DataFrame:
    """Words of whole texts with their number of occurrences ``n``.

    A word is a longest run of Latin letters (A-Z, a-z and U+00C0 to U+00FF); only A-Z are lower-cased.
    Runs are counted as they stand first, so that case costs nothing per occurrence.
    """
    runs = documents.select(F.explode(F.regexp_extract_all(text_column, F.lit("[A-Za-zÀ-ÿ]+"), 0)).alias("run"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    counted = runs.groupBy("run").agg(F.count("*").alias("n")).where(F.char_length("run") >= least_length)
    words = counted.groupBy(F.translate("run", capitals, capitals.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least_count)


class SuffixIndex:
    """FM-index of distinct words, each read towards its beginning, with a mark between words."""

    def __init__(self, words: list[str]):
        text = np.frombuffer("".join("\0" + w for w in words).encode("utf-32-le"), np.uint32)
        self.characters, codes = np.unique(text, return_inverse=True)
        self.size, self.letters = len(text), len(self.characters)
        rank, step = codes.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while len(text) and rank[order[-1]] < len(text) - 1:
            pairs = rank * len(text) + np.roll(rank, -step)
            order = np.argsort(pairs, kind="stable")
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(pairs[order]) != 0)])
            step *= 2
        self.before = codes[order - 1].astype(np.int64)
        self.steps = np.sort(self.before * self.size + np.arange(self.size))
        self.word_at = (np.cumsum(codes == 0) - 1)[order[: len(words)]]

    def codes(self, characters: np.ndarray) -> np.ndarray:
        """Codes of characters; one that no word has gets a code without suffixes."""
        places = np.minimum(np.searchsorted(self.characters, characters), self.letters - 1)
        return np.where(self.characters[places] == characters, places, self.letters)

    def extend(self, low: np.ndarray, high: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that have one more character in front."""
        return np.searchsorted(self.steps, codes * self.size + low), np.searchsorted(self.steps, codes * self.size + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which letters stand before the suffixes of each interval: number of the interval, letter."""
        small = high - low < self.letters
        sizes = (high - low)[small]
        rows = np.repeat(np.flatnonzero(small), sizes)
        inside = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found = np.unique(rows * self.letters + self.before[low[rows] + inside])
        large = np.flatnonzero(~small)
        rows = np.concatenate([found // self.letters, np.repeat(large, self.letters)])
        letters = np.concatenate([found % self.letters, np.tile(np.arange(self.letters), len(large))])
        return rows[letters > 0], letters[letters > 0]

    def one_error(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexed words that end like a word in its last ``exact`` characters and have one error before them.

        Returns pairs of places: in ``words`` and in the index.
        """
        text = np.frombuffer("".join("\0" + w for w in words).encode("utf-32-le"), np.uint32)
        codes = self.codes(text)
        starts = np.flatnonzero(text == 0)
        ends = np.append(starts[1:], len(text))
        query, at = np.arange(len(words)), ends - 1
        low, high = np.zeros(len(words), np.int64), np.full(len(words), len(self.word_at))
        wrong = [np.empty(0, np.int64)] * 4
        found = []
        while len(query) or len(wrong[0]):
            free = ends[query] - 1 - at >= exact[query]
            q, p, a, b = query[free], at[free], low[free], high[free]
            rows, letters = self.letters_before(a, b)
            new_low, new_high = self.extend(a[rows], b[rows], letters)
            inserted = q[rows], p[rows], new_low, new_high
            replaced = (p[rows] > starts[q[rows]]) & (codes[p[rows]] != letters)
            inside = p > starts[q]
            changed = (
                inserted,
                (q[rows][replaced], p[rows][replaced] - 1, new_low[replaced], new_high[replaced]),
                (q[inside], p[inside] - 1, a[inside], b[inside]),
            )
            q, p, a, b = (np.concatenate(column) for column in zip(wrong, *changed))
            a, b = self.extend(a, b, codes[p])
            alive, whole = a < b, p == starts[q]
            found.append((q[alive & whole], self.word_at[a[alive & whole]]))
            wrong = [column[alive & ~whole] for column in (q, p - 1, a, b)]
            inside = at > starts[query]
            query, at, low, high = query[inside], at[inside], low[inside], high[inside]
            low, high = self.extend(low, high, codes[at])
            query, at, low, high = (column[low < high] for column in (query, at - 1, low, high))
        pairs = np.concatenate([q * len(self.word_at) + w for q, w in found]) if found else np.empty(0, np.int64)
        pairs = np.unique(pairs)
        return pairs // max(len(self.word_at), 1), pairs % max(len(self.word_at), 1)


def _near_in_block(table: pa.Table) -> pa.Table:
    """For each word that asks: how many words of the block are near it, and which is the most frequent."""
    asks, backwards = table.column("asks").to_numpy(zero_copy_only=False), table.column("head")[0].as_py()
    words, counts = np.array(table.column("word").to_pylist(), object), table.column("n").to_numpy()
    order = np.argsort(words[~asks], kind="stable")
    known, known_counts, asking = words[~asks][order], counts[~asks][order], np.unique(words[asks])
    results = [(np.empty(0, object),) * 2 + (np.empty(0, np.int64),) * 2]
    if len(known):
        turned = lambda some: [w[::-1] for w in some] if backwards else list(some)
        index = SuffixIndex(turned(known))
        for start in range(0, len(asking), _SEARCHES_AT_ONCE):
            part = asking[start : start + _SEARCHES_AT_ONCE]
            exact = np.array([len(w) // 2 if backwards else len(w) - len(w) // 2 for w in part])
            query, word = index.one_error(turned(part), exact)
            if backwards:  # the other search finds pairs that have the second half in common as well
                new = np.array([not known[w].endswith(part[q][len(part[q]) // 2 :]) for q, w in zip(query, word)], bool)
                query, word = query[new], word[new]
            best_first = np.lexsort((word, -known_counts[word], query))
            query, word = query[best_first], word[best_first]
            asked, first, near = np.unique(query, return_index=True, return_counts=True)
            results.append((part[asked], known[word[first]], known_counts[word[first]], near))
    types = {"word": pa.string(), "form": pa.string(), "form_n": pa.int64(), "n_near": pa.int64()}
    return pa.table([pa.array(np.concatenate(c), t) for c, t in zip(zip(*results), types.values())], list(types))


def near_words(words: DataFrame, least_length: int = 6) -> DataFrame:
    """For each of the distinct words of (word, n) that has near words: their number ``n_near``, and the most frequent one.

    Near words differ by exactly one inserted, deleted or replaced character.  The most frequent one is
    ``form``, with its count ``form_n``; ties go to the smaller word.  No word may be shorter than ``least_length``.
    """
    size, ends = F.char_length("word"), F.explode(F.array(F.lit(True), F.lit(False))).alias("head")
    indexes = -(-(words.agg(F.sum(size)).first()[0] or 0) // INDEX_CHARACTERS) or 1
    # Near words share at least half the shorter one, less the odd character, at their beginning or end.
    shared = F.greatest(F.floor(F.greatest(F.lit(least_length), F.col("length") - 1) / 2), F.lit(1)).cast("int")
    end = F.when(F.col("head"), F.substring("word", F.lit(1), shared)).otherwise(F.right("word", shared)).alias("end")
    indexed = words.select("word", "n", size.alias("length"), ends).select("*", end)
    asking = words.select("word", "n", F.explode(F.array(size - 1, size, size + 1)).alias("length")).select("*", ends).select("*", end)

    key = ["head", "length", "end"]
    parts = F.ceil(F.sum("length") / INDEX_CHARACTERS).cast("int").alias("parts")
    crowded = materialize(indexed.groupBy(*key).agg(parts).where("parts > 1"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        rows = rows.join(crowded, key, "left").withColumns({"crowded": F.col("parts").isNotNull(), "parts": F.coalesce("parts", F.lit(1))})
        place = F.when(F.col("crowded"), F.xxhash64(*key)).otherwise(F.pmod(F.xxhash64(*key), F.lit(indexes)))
        every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        block = [own.alias("i"), every.alias("j")] if asks else [own.alias("j"), every.alias("i")]
        return rows.select("head", "crowded", place.alias("place"), *block, "word", "n", F.lit(asks).alias("asks"))

    blocks = dealt(indexed, False).unionByName(dealt(asking, True)).groupBy("head", "crowded", "place", "i", "j")
    found = blocks.applyInArrow(_near_in_block, "word string, form string, form_n long, n_near long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")
    )


def spelling_variants(
    documents: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5, text_column: str = "text"
) -> DataFrame:
    """Group the words of whole texts with the more frequent words that they are probably misspellings of.

    One row per word of at least ``least_length`` characters and ``least_count`` occurrences: ``word``, ``form``
    (the most frequent word one character away, if it is at least ``ratio`` times as frequent), ``root``
    (where following forms ends; the word itself without a form), ``n``, ``n_near`` (words one character
    away) and ``form_n``.  Ties go to the smaller word.  Null and empty texts have no words, rows that
    are there several times count several times, and other columns are not read.
    """
    words = materialize(word_counts(documents, least_length, least_count, text_column))
    near = words.join(near_words(words, least_length), "word", "left")
    likely = F.col("form_n") >= ratio * F.col("n")
    found = materialize(near.select(
        "word", F.when(likely, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, F.col("form_n")).alias("form_n"),
    ))
    chains = follow_pointers(found.where("form is not null").select(F.col("word").alias("key"), F.col("form").alias("target")))
    roots = chains.select(F.col("key").alias("word"), F.col("final").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
