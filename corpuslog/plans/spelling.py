"""Probable misspellings in plays, found through shared remainders of words.

Two words that are at most k edits apart have a remainder in common: what is left of each after up to k of
its characters are deleted.  So words meet by their remainders in an ordinary join, whatever their
first letter, and only those that meet are compared.  A long word has very many remainders; it is
cut into three pieces instead, one of which two edits leave as it is, at most two places away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.operators.relational import spread
from corpuslog.session import materialize
from corpuslog.sources.files import read_table

#: Words with more characters meet by pieces instead of remainders.
LONG = 16


def word_frequency(lines: DataFrame) -> DataFrame:
    """Upper-cased longest runs of letters and combining marks, with their ``count``."""
    runs = spread(lines).select(F.explode(F.regexp_extract_all("value", F.lit(r"[\p{L}\p{M}]+"), 0)).alias("run"))
    return runs.groupBy(F.upper("run").alias("word")).agg(F.count("*").alias("count"))


def _shorter(word: Column) -> Column:
    """The word without each of its characters in turn; it must have one."""
    size = F.char_length(word)
    return F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, size)))


def _remainders(words: DataFrame, edits: int) -> DataFrame:
    """Adds ``edits`` and ``part``, one row per text that is left after deleting up to ``edits`` characters."""
    one = _shorter(F.col("word"))
    left = one if edits == 1 else F.concat(one, F.flatten(F.transform(one, _shorter)))
    parts = F.array_distinct(F.concat(F.array("word"), left))
    return words.select("*", F.lit(edits).alias("edits"), F.explode(parts).alias("part"))


def _pieces(words: DataFrame, lengths: Column, shifts: Column) -> DataFrame:
    """Adds ``edits`` and ``part``, one row per third of a word of each of ``lengths``, read at each of ``shifts``."""
    cut = words.select("*", F.explode(lengths).alias("_n")).where(F.col("_n") > LONG)
    cut = cut.select("*", F.explode(F.array(*map(F.lit, range(3)))).alias("_i")).select("*", F.explode(shifts).alias("_by"))
    start, end = F.floor(F.col("_i") * F.col("_n") / 3), F.floor((F.col("_i") + 1) * F.col("_n") / 3)
    first = (start + F.col("_by") + 1).cast("int")
    piece = F.substring("word", first, (end - start).cast("int"))
    named = F.concat_ws(" ", "_n", "_i", piece)
    return cut.where(first >= 1).select(*words.columns, F.lit(0).alias("edits"), named.alias("part"))


def spelling_suggestions(lines: DataFrame, ratio: int = 10) -> DataFrame:
    """For each word that has any: the closest of the words at least ``ratio`` times as frequent.

    The distance is the least number of characters to insert, delete or replace; it must be 1 or 2 and less
    than half the length of the word.  Of equally close words the more frequent one is suggested,
    then the smaller one.  Output: word, count, suggestion, distance, suggestion_count.
    """
    words = materialize(word_frequency(lines).withColumn("size", F.char_length("word")))
    size, here = F.col("size"), F.array(F.lit(0))
    doubted = (
        _remainders(words.where((size >= 3) & (size <= 4)), 1)
        .unionByName(_remainders(words.where((size >= 5) & (size <= LONG)), 2))
        .unionByName(_pieces(words.where(size > LONG), F.array("size"), here))
    )
    frequent = words.where((F.col("count") >= ratio) & (size >= 2))
    near, shifts = F.sequence(size - 2, size + 2), F.array(*map(F.lit, range(-2, 3)))
    known = (
        _remainders(frequent.where(size <= 5), 1)
        .unionByName(_remainders(frequent.where((size >= 3) & (size <= LONG + 2)), 2))
        .unionByName(_pieces(frequent.where(size > LONG - 2), near, shifts))
    )
    known = known.select("edits", "part", F.col("word").alias("suggestion"), F.col("count").alias("suggestion_count"))
    distance = F.levenshtein("word", "suggestion", 2)
    compared = doubted.join(known, ["edits", "part"]).where(F.col("suggestion_count") >= ratio * F.col("count"))
    close = compared.withColumn("distance", distance).where((F.col("distance") > 0) & (2 * F.col("distance") < size))
    best = F.min(F.struct("distance", (-F.col("suggestion_count")).alias("less"), "suggestion")).alias("best")
    return close.groupBy("word", "count").agg(best).select(
        "word", "count", "best.suggestion", "best.distance", (-F.col("best.less")).alias("suggestion_count")
    )


def spelling_suggestions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the plays that may be misspelt, each with the closest much more frequent word."""
    return spelling_suggestions(read_table(spark, folder, "play_lines"))
