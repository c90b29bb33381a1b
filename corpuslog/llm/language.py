"""Language identification: known words first, then shorter and shorter character sequences.

The model holds, for each language, how frequent its commonest words and character n-grams are.  A word
that the model knows counts with its log frequency per language; an unseen word counts with the
longest n-grams of it that the model knows.  A text gets the language whose sum is highest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpuslog.llm.worker_cache import release_memory, worker_cache
from corpuslog.session import table_path

UNDETERMINED = "und"
#: Labelled documents per language, about, that a model is fitted on.
DOCUMENTS = 4000
#: Words, and n-grams of each length, that a model keeps per language; fewer if there are many languages.
ENTRIES, MODEL_NUMBERS = 10_000, 10_000_000
LONGEST = 5
#: Unseen words whose scores a worker remembers before it starts afresh.
REMEMBERED_WORDS = 100_000


def _words(texts: pa.StringArray) -> pa.ListArray:
    """Lower-case runs of letters and marks."""
    letters = pc.replace_substring_regex(pc.fill_null(texts, ""), r"[^\p{L}\p{M}]+", " ")
    return pc.ascii_split_whitespace(pc.utf8_lower(letters))


def _grams(word: str, size: int) -> list[str]:
    """The ``size``-grams of a word with its ends marked."""
    marked = f" {word} "
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language: row ``places[n][entry]`` of ``scores`` for an n-gram; words are at ``places[0]``."""

    languages: list[str]
    places: list[dict[str, int]]
    scores: np.ndarray
    unseen: dict[str, np.ndarray] = field(default_factory=dict)

    def word(self, word: str) -> np.ndarray:
        """Score of a word for each language: 0 for all if the model knows nothing of it."""
        place = self.places[0].get(word)
        if place is not None:
            return self.scores[place]
        if word not in self.unseen:
            if len(self.unseen) >= REMEMBERED_WORDS:
                self.unseen.clear()
            self.unseen[word] = self._backed_off(word)
        return self.unseen[word]

    def _backed_off(self, word: str) -> np.ndarray:
        for size in range(LONGEST, 0, -1):
            places = self.places[size]
            known = [places[gram] for gram in _grams(word, size) if gram in places]
            if known:
                return self.scores[known].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)

    def predict(self, texts: pa.StringArray) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text; undetermined with 0 if it has no letter."""
        words = _words(texts)
        codes = words.flatten().dictionary_encode()
        scores = np.zeros((len(texts), len(self.languages)))
        if len(codes) and self.languages:
            table = np.stack([self.word(word) for word in codes.dictionary.to_pylist()])
            offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
            filled = np.flatnonzero(np.diff(offsets))
            scores[filled] = np.add.reduceat(table[codes.indices.to_numpy()], offsets[filled], axis=0, dtype=np.float64)
        has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        shares = np.exp(scores - scores.max(axis=1, keepdims=True))
        best, share = scores.argmax(axis=1), 1 / shares.sum(axis=1)
        return [self.languages[k] if yes else UNDETERMINED for k, yes in zip(best, has_letter)], np.where(has_letter, share, 0.0)


def fit(labelled: DataFrame, documents: int = DOCUMENTS, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fit a model on about ``documents`` texts of each language, chosen by a hash of the text.

    Rows with a null text or language are left out, copies of a text count once, and a language whose texts
    have no letters is not in the model.  Only the commonest entries reach the caller.
    """
    rows = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    sizes = {row["lang"]: row["texts"] for row in rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not sizes:
        return LanguageModel([], [{}] * (LONGEST + 1), np.zeros((0, 0), np.float32))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, documents / max(1, n)))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30)).dropDuplicates(["lang", "text"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                words = _words(batch.column(1).filter(pc.equal(batch.column(0), lang))).flatten().value_counts()
                found: Counter = Counter()
                for word, times in zip(words.field(0).to_pylist(), words.field(1).to_pylist()):
                    found[0, word] += times
                    for size in range(1, LONGEST + 1):
                        for gram in _grams(word, size):
                            found[size, gram] += times
                found = {key: times for key, times in found.items() if key[1].strip()}
                columns = [[lang.as_py()] * len(found), [k for k, _ in found], [g for _, g in found], list(found.values())]
                types = [pa.string(), pa.int32(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "size", "entry", "times"])
        release_memory()

    counts = sample.mapInArrow(count, "lang string, size int, entry string, times long")
    counts = counts.groupBy("lang", "size", "entry").agg(F.sum("times").alias("times"))
    most = max(10, min(ENTRIES, MODEL_NUMBERS // len(sizes) ** 2))
    order = Window.partitionBy("lang", "size").orderBy(F.desc("times"), "entry")
    kept = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place").toArrow()

    languages = sorted(set(kept["lang"].to_pylist()))
    places: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
    sizes_of: list[int] = []
    columns = pc.index_in(kept["lang"], pa.array(languages, pa.string())).to_numpy()
    rows_of = np.empty(len(kept), int)
    for row, (size, entry) in enumerate(zip(kept["size"].to_pylist(), kept["entry"].to_pylist())):
        if entry not in places[size]:
            places[size][entry] = len(sizes_of)
            sizes_of.append(size)
        rows_of[row] = places[size][entry]
    # Every entry counts half a time more in every language, so the totals grow by half the number of entries.
    times = np.full((len(sizes_of), len(languages)), 0.5)
    totals = np.repeat([[0.5 * len(entries)] for entries in places], len(languages), axis=1)
    np.add.at(times, (rows_of, columns), kept["times"].to_numpy())
    np.add.at(totals, (kept["size"].to_numpy(), columns), kept["times"].to_numpy())
    return LanguageModel(languages, places, np.log(times / totals[sizes_of]).astype(np.float32))


def identify(
    documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text", with_text: bool = False
) -> DataFrame:
    """Predict the language of every whole text from the text alone.

    Output, a row per document: the id, ``lang_pred`` and ``score``, its probability from 0 to 1.  A null text
    and one without a letter are ``und`` with 0.  Letters of a script that the model never saw leave all
    languages equally likely; the first by name is given.  ``with_text`` returns the text column as well.
    """
    names = [id_column, *[text_column] * with_text, "lang_pred", "score"]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = worker_cache(("language model", id(shared.value)), lambda: shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                found, share = model.predict(part.column(1))
                yield pa.RecordBatch.from_arrays([*part.columns[: 1 + with_text], pa.array(found), pa.array(share)], names)
        release_memory()

    texts = documents.select(id_column, text_column)
    schema = StructType(texts.schema.fields[: 1 + with_text]).add("lang_pred", "string").add("score", "double")
    return texts.mapInArrow(run, schema)


def language_query(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, by a model that has not seen the held-out quarter of them."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify(documents, fit(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
