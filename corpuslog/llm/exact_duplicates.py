"""Exact duplicates among documents, white space aside.

A text stands for itself as the digest of what is left without white space.  Some texts (an error page, a
licence) may make up much of a corpus.  A Misra-Gries summary finds their digests with bounded memory;
what to do with them is counted exactly, in partial sums, and sent to every task, so their rows are
judged where they are.  All other rows meet by digest in an ordinary shuffle.  Everything is planned
by Spark from built-in functions, and only ids, lengths and digests move, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslog.session import materialize, table_path

#: Characters that don't tell texts apart.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Counters of the summary: no digest with more than a 4,000th of all rows escapes it.
COUNTERS = 16_384
#: The most digests that are sent to every task, about 100 bytes each.
FREQUENT = 8_192
#: Summaries that are merged side by side before the last merge.
MERGES = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text without white space, in lower-case hex; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return F.sha2(text.cast("binary"), 256)


def frequent_digests(prints: DataFrame) -> DataFrame:
    """Up to ``FREQUENT`` digests, among them all that a large part of the rows have."""
    place = F.pmod(F.spark_partition_id(), F.lit(MERGES))
    partial = prints.groupBy(place).agg(F.expr(f"approx_top_k_accumulate(digest, {COUNTERS})").alias("summary"))
    merged = partial.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(summary, {COUNTERS})").alias("summary"))
    return merged.select(F.expr(f"inline(approx_top_k_estimate(summary, {FREQUENT}))")).select(F.col("item").alias("digest"))


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose texts are equal without white space; one row per document.

    Output: the id, ``keep_id`` (id of the document of the group that stays: the one with the most
    characters, then the smallest id), ``group_size``, ``kept`` and ``text_sha256``.  Null texts count as
    empty ones, and empty texts equal each other.  Exactly one row of each group is kept, also where
    rows repeat an id; a row without an id stays only if no row of its group has one.  Other columns
    are not read, whatever their names.
    """
    text, size = F.col(text_column), F.coalesce(F.char_length(text_column), F.lit(0))
    rows = documents.select(F.col(id_column).alias("id"), size.alias("size"), text_digest(text).alias("digest"))
    prints = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    best = F.min(F.struct(-F.col("size"), F.col("id").isNull(), "id", "row"))

    verified = prints.join(F.broadcast(frequent_digests(prints)), "digest").groupBy("digest")
    winners = F.broadcast(materialize(verified.agg(best.alias("best"), F.count("*").alias("group_size"))))
    frequent = prints.join(winners, "digest")
    same = Window.partitionBy("digest")
    others = prints.join(winners, "digest", "left_anti").withColumns(
        {"best": best.over(same), "group_size": F.count("*").over(same)}
    )
    return frequent.unionByName(others).select(
        F.col("id").alias(id_column), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def exact_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with the one that stays of each group of equal texts."""
    return exact_duplicates(spark.read.parquet(table_path(folder, "documents")))
