"""Topics of short texts: groups of words that stand together, with a weight for every word.

Frequent words that share lines much more often than chance give the first guess; theirs is a matrix of
bounded size.  From then on texts and words are updated in turn over all data: the topics of a text
follow from its words, and the topics of a word from the texts it stands in.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslog.session import materialize

#: Words that the first guess looks at, the most frequent ones.
SEED_WORDS = 500


def grouped_words(together: np.ndarray, texts: int, groups: int, seed: int = 1) -> np.ndarray:
    """A group for each word, from a matrix of how many of the ``texts`` have two words; its diagonal holds single words.

    Words are compared by the logarithms of how much more often than chance they meet all others
    (k-means on their directions, the best of several starts).
    """
    alone = np.maximum(np.diag(together), 1).astype(float)
    meets = np.log(np.maximum(together * texts / np.outer(alone, alone), 1.0))
    np.fill_diagonal(meets, 0)
    np.fill_diagonal(meets, meets.max(axis=1) + 1e-9)
    profiles = meets / np.linalg.norm(meets, axis=1, keepdims=True)
    random, best, found = np.random.default_rng(seed), -1.0, np.zeros(len(alone), int)
    for _ in range(30):
        centres = profiles[random.integers(len(alone), size=1)]
        while len(centres) < min(groups, len(alone)):
            far = np.clip(1 - (profiles @ centres.T).max(axis=1), 1e-12, None) ** 2
            centres = np.vstack([centres, profiles[random.choice(len(alone), p=far / far.sum())]])
        for _ in range(30):
            near = (profiles @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, near, profiles)
            lengths = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres)
        if lengths.sum() > best:
            best, found = lengths.sum(), near
    return found


def _first_guess(counts: DataFrame, topics: int) -> dict[str, int]:
    """Topic of each of the most frequent words."""
    frequent = counts.groupBy("word").agg(F.count("*").alias("texts")).orderBy(F.desc("texts"), "word").limit(SEED_WORDS)
    words = [row.word for row in frequent.collect()]
    numbers = counts.sparkSession.createDataFrame(list(enumerate(words)), "place int, word string")
    seeds = counts.join(F.broadcast(numbers), "word").select("text", "place")
    pairs = seeds.join(seeds.withColumnRenamed("place", "other"), "text").groupBy("place", "other").count().toPandas()
    together = np.zeros((len(words), len(words)))
    together[pairs["place"], pairs["other"]] = pairs["count"]
    return dict(zip(words, grouped_words(together, counts.select("text").distinct().count(), topics).tolist()))


def learn_topics(tokens: DataFrame, topics: int, rounds: int = 5) -> DataFrame:
    """Weights of all words in each of ``topics`` topics: topic from 0, word, weight; a topic's weights sum to 1.

    ``tokens`` has ``text`` (an id) and ``word``, one row per occurrence.  A topic that no words gather in, as in very
    small tables, has the weights of the word frequencies.  Without tokens there are no rows.
    """
    counts = materialize(tokens.groupBy("text", "word").agg(F.count("*").cast("double").alias("n")))
    if counts.isEmpty():
        return tokens.sparkSession.createDataFrame([], "topic int, word string, weight double")
    places = range(topics)
    guess = tokens.sparkSession.createDataFrame(list(_first_guess(counts, topics).items()), "word string, topic int")
    words = guess.select("word", *[F.when(F.col("topic") == z, 1.0).otherwise(0.01 / topics).alias(f"w{z}") for z in places])
    in_text = Window.partitionBy("text")
    for _ in range(rounds):
        # Words without weights yet say nothing about a text, and take their topics from it.
        known = counts.join(words, "word", "left")
        total = sum(F.col(f"w{z}") for z in places)
        share = [F.sum(F.col("n") * F.col(f"w{z}") / total).over(in_text) for z in places]
        mixed = known.select("word", "n", *[F.coalesce(f"w{z}", F.lit(1.0)).alias(f"w{z}") for z in places],
                             *[(F.coalesce(share[z], F.lit(0.0)) + 0.01).alias(f"t{z}") for z in places])
        fits = [F.col(f"w{z}") * F.col(f"t{z}") for z in places]
        counted = mixed.select("word", "n", sum(fits).alias("all"), *[fit.alias(f"f{z}") for z, fit in enumerate(fits)])
        gathered = materialize(counted.groupBy("word").agg(
            *[(F.sum(F.col("n") * F.col(f"f{z}") / F.col("all")) + 1e-9 * F.sum("n")).alias(f"c{z}") for z in places]
        ))
        sums = gathered.agg(*[F.sum(f"c{z}") for z in places]).first()
        words = gathered.select("word", *[(F.col(f"c{z}") / sums[z]).alias(f"w{z}") for z in places])
    return words.select("word", F.posexplode(F.array(*[f"w{z}" for z in places])).alias("topic", "weight")).select("topic", "word", "weight")
