"""Nearest neighbours among sparse vectors: a blocked sparse product that skips blocks too far away."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslog.operators.relational import sorted_positions
from corpuslog.session import materialize

#: Weights of all vectors of one block.
BLOCK_WEIGHTS = 2_000_000


def _closest(k: int):
    """For the vectors of a block that ask: the ``k`` others of the block with the largest product above 0."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks, items = table.column("asks").to_numpy(), table.column("item").to_numpy()
        lists = [table.column(name).combine_chunks() for name in ("terms", "weights")]
        ends = lists[0].offsets.to_numpy() - lists[0].offsets[0].as_py()
        terms, weights = (part.flatten().to_numpy() for part in lists)
        rows = np.repeat(np.arange(len(items)), np.diff(ends))
        asked = ~asks[rows]
        order = np.argsort(terms[asked], kind="stable")
        posted, post_rows, post_weights = terms[asked][order], rows[asked][order], weights[asked][order]
        found = []
        for row in np.flatnonzero(asks):
            own = slice(ends[row], ends[row + 1])
            first, last = np.searchsorted(posted, terms[own]), np.searchsorted(posted, terms[own], "right")
            sizes = last - first
            places = np.repeat(last - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
            # The terms of a pair are added up in the same order in every block, so equal vectors tie.
            product = np.bincount(post_rows[places], post_weights[places] * np.repeat(weights[own], sizes), len(items))
            others = np.flatnonzero((product > 0) & (items != items[row]))
            best = others[np.lexsort((items[others], -product[others]))[:k]]
            found += [(items[row], items[other], product[other]) for other in best]
        columns = list(zip(*found)) or [[]] * 3
        types = {"item": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
        return pa.table([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

    return compare


def _compared(asking: DataFrame, vectors: DataFrame, per_block: int, k: int) -> DataFrame:
    """Neighbours of the vectors ``asking``, each in the block it names; many that ask one block are split up."""
    parts = asking.groupBy("block").agg(F.ceil(F.count("*") / per_block).cast("int").alias("parts"))
    columns = ["block", "item", "terms", "weights"]
    asks = asking.join(parts, "block").select(*columns, F.lit(True).alias("asks"), F.pmod(F.xxhash64("item"), "parts").cast("int").alias("part"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    asked = vectors.join(parts, "block").select(*columns, F.lit(False).alias("asks"), every)
    return asks.unionByName(asked).groupBy("block", "part").applyInArrow(_closest(k), "item long, other long, similarity double")


def nearest_by_cosine(weights: DataFrame, k: int, block_weights: int = BLOCK_WEIGHTS) -> DataFrame:
    """For each item the ``k`` other items with the greatest cosine above 0, ties to the smaller item.

    ``weights`` has ``item`` (long), ``term`` and ``weight`` above 0, one row per item and term.  Output: item, rank
    from 1, other, similarity.

    Items are ordered by their heaviest term, which brings related ones together, and cut into blocks.
    Within its own block each item finds ``k`` neighbours.  Another block can only hold nearer ones if the
    product with the greatest weight that each term has there is at least the similarity of the last of
    them; the item is compared with the vectors of just those blocks.
    """
    terms = materialize(weights.select("term").distinct().withColumn("place", F.monotonically_increasing_id()))
    entry = F.struct("place", "weight")
    lists = weights.join(terms, "term").groupBy("item").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    length = F.sqrt(F.aggregate("entries", F.lit(0.0), lambda total, e: total + e["weight"] * e["weight"]))
    # The list of one length binds it, so it is not computed again for every entry.
    scaled = F.transform(F.array(length), lambda whole: F.transform("entries", lambda e: e["weight"] / whole))[0]
    vectors = materialize(lists.select("item", F.col("entries.place").alias("terms"), scaled.alias("weights")))
    items, entries = vectors.agg(F.count("*"), F.sum(F.size("terms"))).first()
    per_block = max(1, (items * block_weights) // max(entries or 0, 1))
    heaviest = F.element_at("terms", F.array_position("weights", F.array_max("weights")).cast("int")).alias("heaviest")
    ordered = sorted_positions(vectors.select("item", heaviest), [F.col("heaviest"), F.col("item")], "place")
    vectors = materialize(vectors.join(ordered.select("item", F.floor(F.col("place") / per_block).alias("block")), "item"))

    near = materialize(_compared(vectors, vectors, per_block, k))
    if items > per_block:
        last = near.groupBy("item").agg(F.when(F.count("*") >= k, F.min("similarity")).alias("least"))
        single = vectors.select("item", "block", F.explode(F.arrays_zip("terms", "weights")).alias("entry"))
        single = single.select("item", "block", F.col("entry.terms").alias("term"), F.col("entry.weights").alias("weight"))
        tops = single.groupBy(F.col("block").alias("there"), "term").agg(F.max("weight").alias("top"))
        bounds = single.join(tops, "term").where("block != there").groupBy("item", "there").agg(F.sum(F.col("weight") * F.col("top")).alias("bound"))
        # The margin covers rounding: sums of the same products may differ in their last digits.
        open_blocks = bounds.join(last, "item", "left").where(F.col("bound") >= F.coalesce("least", F.lit(0.0)) * (1 - 1e-9))
        asking = vectors.drop("block").join(open_blocks.select("item", F.col("there").alias("block")), "item")
        near = near.unionByName(_compared(materialize(asking), vectors, per_block, k))
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "other")
    ranked = near.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("item", "rank", "other", "similarity")
