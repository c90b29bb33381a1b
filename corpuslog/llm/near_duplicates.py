"""Near-duplicate documents by fast similarity sketching, banding and exact confirmation.

A document is the set of its word shingles.  Its sketch has a fixed number of coordinates; in every
round each shingle is hashed to one coordinate and the least hash wins, and the second half of the
rounds visits the coordinates one by one, so all of them fill whatever the size of the set
(Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", FOCS 2017).  Two sets agree in a
coordinate with a probability close to their Jaccard similarity.  Coordinates are joined into bands;
documents that share a band are candidates, and only a comparison of the full sets links them.

Large groups never turn into all their pairs.  Equal sets are reduced to one representative.  In each
band bucket the most central member is compared with the others, which joins most near copies to one
component with a number of comparisons proportional to the bucket.  What is then left are pairs whose
documents lie in different components; they are compared in blocks of bounded size, and a block
returns no more links than are needed to connect its members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslog.llm.joins import id_list
from corpuslog.llm.shingles import mix, shingle_set
from corpuslog.llm.worker_cache import release_memory
from corpuslog.operators.graph import connected_components
from corpuslog.session import materialize, table_path

ROWS_PER_BAND = 5
#: Probability of missing a pair that is exactly as similar as asked for.
MISS = 1e-7
#: Documents, and shingles in all, on either side of one block of comparisons.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2048, 4_000_000

_EMPTY = np.iinfo(np.uint64).max
_ROUND_SALT = np.uint64(0xD1B54A32D192ED03)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def band_count(percent: int) -> int:
    """Bands needed to catch a pair of ``percent`` % similarity but for a probability of ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS_PER_BAND))


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch of a set of 64-bit hashes: ``size`` coordinates, all filled.

    A coordinate holds the round that filled it above the least hash of that round, so rounds
    computed beyond the one that fills the last coordinate change nothing.  The empty set has an
    unfilled sketch.
    """
    out = np.full(size, _EMPTY, np.uint64)
    if not len(elements):
        return out
    at_once, first = max(1, 8192 // len(elements)), 0
    while first < 2 * size and out.max() == _EMPTY:
        rounds = np.arange(first, min(first + at_once, 2 * size), dtype=np.uint64)[:, None]
        hashes = mix(elements[None, :] + (rounds + np.uint64(1)) * _ROUND_SALT)
        places = ((hashes >> _HALF) * np.uint64(size)) >> _HALF
        places = np.where(rounds >= size, rounds - np.uint64(size), places)
        np.minimum.at(out, places.ravel().astype(np.intp), ((rounds << _HALF) | (hashes & _LOW)).ravel())
        first += at_once
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of ``ROWS_PER_BAND`` coordinates, different between bands."""
    rows = coordinates.reshape(-1, ROWS_PER_BAND)
    keys = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for column in rows.T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def _array_column(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate([np.empty(0, np.int64), *(a.view(np.int64) for a in arrays)])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _sketched(texts: DataFrame, words: int, percent: int, with_sets: bool) -> DataFrame:
    """(id, text) -> id, size of the shingle set, digest of the set, band keys and, if asked for, the set."""
    size = band_count(percent) * ROWS_PER_BAND

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = [shingle_set(t.as_py(), words) for t in part.column(1)]
                columns = [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    _array_column([band_keys(sketch(s, size)) if len(s) else s for s in sets]),
                ]
                names = ["id", "n", "digest", "bands"]
                if with_sets:
                    columns.append(_array_column(sets))
                    names.append("shingles")
                yield pa.RecordBatch.from_arrays(columns, names)
        release_memory(forget=True)

    schema = "id long, n long, digest binary, bands array<long>" + ", shingles array<long>" * with_sets
    return texts.mapInArrow(run, schema)


def _similar(shared, left, right, percent: int):
    """Whether sets of sizes ``left`` and ``right`` with ``shared`` common elements are similar enough."""
    return 100 * shared >= percent * (left + right - shared)


def _block_links(percent: int):
    """Comparison of the two sides of one block: links that connect members of different components."""

    def compare(table: pa.Table) -> pa.Table:
        ids, comps, sizes, asks, mains, band = (
            table.column(c).to_numpy() for c in ("id", "component", "n", "asks", "main", "band")
        )
        bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        shingles = table.column("shingles").combine_chunks()
        values, offsets = shingles.flatten().to_numpy().view(np.uint64), shingles.offsets.to_numpy()
        offsets = offsets - offsets[0]
        earlier = bands[:, : band[0]]
        roots, links = comps.copy(), []
        right = np.flatnonzero(~asks)
        for x in np.flatnonzero(asks):
            y = right[roots[right] != roots[x]]
            y = y[mains[y] | (ids[y] > ids[x])]
            low, high = np.minimum(sizes[y], sizes[x]), np.maximum(sizes[y], sizes[x])
            y = y[100 * low >= percent * high]
            y = y[~(earlier[y] == earlier[x]).any(axis=1)]
            own = values[offsets[x] : offsets[x + 1]]
            for other in y:
                if roots[other] == roots[x]:
                    continue
                theirs = values[offsets[other] : offsets[other + 1]]
                places = np.searchsorted(own, theirs)
                shared = int((own[np.minimum(places, len(own) - 1)] == theirs).sum())
                if _similar(shared, len(own), len(theirs), percent):
                    links.append((ids[x], ids[other]))
                    roots[roots == roots[other]] = roots[x]
        release_memory()
        return pa.table(
            {"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())}
        )

    return compare


def _links_between_components(members: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links among documents that share a bucket but not yet a component, each pair in its first common band."""
    placed = members.join(components, "id")
    blocks = lambda rows, shingles: F.ceil(F.greatest(rows / BLOCK_DOCUMENTS, shingles / BLOCK_SHINGLES)).cast("int")
    largest = (
        placed.groupBy("key", "component").agg(F.count("*").alias("rows"), F.sum("n").alias("shingles"))
        .groupBy("key").agg(F.max(F.struct("rows", "component", "shingles")).alias("most"),
                            F.sum("rows").alias("rows"), F.sum("shingles").alias("shingles"))
        .where(F.col("rows") > F.col("most.rows"))
        .select("key", F.col("most.component").alias("largest"), blocks(F.col("rows"), F.col("shingles")).alias("columns"),
                blocks(F.col("rows") - F.col("most.rows"), F.col("shingles") - F.col("most.shingles")).alias("rows"))
    )
    placed = placed.join(largest, "key").withColumn("main", F.col("component") == F.col("largest"))
    row, column = F.pmod(F.xxhash64("id"), F.col("rows")), F.pmod(F.xxhash64("id"), F.col("columns"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    kept = ["key", "band", "id", "n", "component", "main"]
    asking = placed.where(~F.col("main")).select(*kept, F.lit(True).alias("asks"), row.cast("int").alias("i"), every("columns").alias("j"))
    asked = placed.select(*kept, F.lit(False).alias("asks"), every("rows").alias("i"), column.cast("int").alias("j"))
    return asking.unionByName(asked).join(sets, "id").groupBy("key", "i", "j").applyInArrow(_block_links(percent), "src long, dst long")


def linked_components(members: DataFrame, candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of documents whose sets are at least ``percent`` % similar, among those that share a bucket.

    ``members`` has a row for each bucket of a document: ``key``, ``band``, ``id``, ``n`` (size of its set) and
    ``rows`` (size of the bucket).  ``candidates`` holds their ids, and ``sets`` for each of them ``bands`` and ``shingles``.
    Output: id, component (its smallest id).
    """
    weight = members.groupBy("id").agg(F.sum("rows").alias("weight"))
    centres = members.join(weight, "id").groupBy("key").agg(F.max(F.struct("weight", "id", "n")).alias("centre"))
    pairs = (
        members.join(centres, "key").where(F.col("id") != F.col("centre.id"))
        .where(100 * F.least("n", "centre.n") >= percent * F.greatest("n", "centre.n"))
        .select(F.col("id").alias("src"), F.col("centre.id").alias("dst")).distinct()
    )
    left = sets.select(F.col("id").alias("src"), F.col("shingles").alias("a"))
    right = sets.select(F.col("id").alias("dst"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    links = materialize(
        pairs.join(left, "src").join(right, "dst")
        .where(_similar(common, F.size("a"), F.size("b"), percent)).select("src", "dst")
    )
    components = materialize(connected_components(candidates, links, "id"))
    more = materialize(_links_between_components(members.drop("rows"), sets.select("id", "bands", "shingles"), components, percent))
    if not more.isEmpty():
        components = connected_components(candidates, links.unionByName(more), "id")
    return components


def near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % similar (Jaccard).

    Output, a row per document: the id, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest id it is linked with, directly or through others, itself included) and ``kept``
    (whether it is that document).  Documents without words, and null texts, are linked with
    nothing.  Rows that repeat an id are told apart by their texts; rows with a null id have a null
    component and are kept.  Other columns are not read, whatever their names.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = materialize(_sketched(texts, words, percent, with_sets=False))
    copies = prints.where("n > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("id"))
    firsts = prints.join(copies, ["digest", "id"])
    spread = firsts.select("id", "n", F.posexplode("bands").alias("band", "key"))
    shared = spread.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    members = materialize(spread.join(shared, "key"))
    candidates = id_list(members.select("id").distinct())
    sets = materialize(_sketched(texts.join(candidates, "id", "left_semi"), words, percent, with_sets=True))
    components = linked_components(members, candidates, sets, percent)

    first = prints.select("digest", "id").join(copies.withColumnRenamed("id", "first"), "digest")
    first = first.where(F.col("id") != F.col("first")).select("digest", "first").distinct()
    return (
        prints.select("id", "n", "digest")
        .join(first, "digest", "left").withColumn("first", F.coalesce("first", "id"))
        .join(components.select(F.col("id").alias("first"), "component"), "first", "left")
        .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                F.coalesce("component", "first").alias("component_id"))
        .withColumn("component_id", F.when(F.col(id_column).isNotNull(), F.col("component_id")))
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with at least 85% of their three-word shingles in common, grouped."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")), words=3, percent=85)
