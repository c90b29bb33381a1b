"""Exact top-k search by inner product over an impact-ordered index.

Each block of vectors is an index of postings (component, vector, value) in segments by the size of the
value, largest first.  A search adds up segment after segment for all queries of the block.  What a
vector can still gain or lose is at most the length of the query times the length of the vector's
unread part, so the search stops early only once that proves all but a few vectors out of the
result; those few are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslog.session import table_path

#: Vectors and queries of one block.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096
SEGMENTS = 6
#: Possible members per query, as a multiple of k, that are scored rather than reading on.
FEW = 8
_QUERIES_AT_ONCE = 256
_PAIRS_AT_ONCE = 100_000


class ImpactIndex:
    """Vectors of whole numbers with their ids, in segments of falling impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        size = np.abs(vectors)
        top = size.max(initial=0)
        level = np.minimum(size * SEGMENTS // (top + 1), SEGMENTS - 1)
        self.segments = [np.where(level == k, vectors, 0).astype(np.float64).T for k in reversed(range(SEGMENTS))]
        squares = np.stack([(s * s).sum(axis=0) for s in self.segments]) if len(ids) else np.zeros((SEGMENTS, 0))
        self.unread = np.sqrt(squares[::-1].cumsum(axis=0)[::-1])[1:]  # length of what follows each segment

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best vectors of each query but those with its own id: places of queries and vectors, and scores."""
        found = [self._search(query_ids[a : a + _QUERIES_AT_ONCE], queries[a : a + _QUERIES_AT_ONCE], k, a)
                 for a in range(0, len(queries), _QUERIES_AT_ONCE)]
        return tuple(np.concatenate(column) for column in zip(*found))

    def _search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, first: int):
        weights = queries.astype(np.float64)
        length = np.sqrt((weights * weights).sum(axis=1))[:, None]
        scores = np.where(query_ids[:, None] == self.ids, -np.inf, 0.0)
        possible = scores == 0
        for place, segment in enumerate(self.segments):
            scores += weights @ segment
            if k >= len(self.ids):
                break
            # Sums beyond 2^53 are rounded; the margin covers that.
            slack = length * self.unread[place] if place < len(self.unread) else 0.0
            slack = slack * (1 + 1e-9) + np.abs(np.where(possible, scores, 0)) * 1e-12 + 1e-6
            least = np.partition(scores - slack, len(self.ids) - k, axis=1)[:, -k][:, None]
            possible &= scores + slack >= least
            if possible.sum() <= FEW * k * len(queries):
                break
        asks, members = np.nonzero(possible)
        exact = np.concatenate(
            [np.einsum("ij,ij->i", queries[asks[a : a + _PAIRS_AT_ONCE]], self.vectors[members[a : a + _PAIRS_AT_ONCE]])
             for a in range(0, max(len(asks), 1), _PAIRS_AT_ONCE)]
        )
        order = np.lexsort((self.ids[members], -exact, asks))
        asks, members, exact = asks[order], members[order], exact[order]
        best = np.arange(len(asks)) - np.searchsorted(asks, asks) < k
        return asks[best] + first, members[best], exact[best]


def _search_block(k: int):
    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids = table.column("id").to_numpy()
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        query_ids = ids[asks]
        if len(query_ids) and not asks.all():
            index = ImpactIndex(ids[~asks], vectors[~asks])
            queries, members, scores = index.search(query_ids, vectors[asks], k)
            columns = [query_ids[queries], index.ids[members], scores]
        else:
            columns = [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    return search


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product, all if there are fewer.

    Components count as floor(scale * x).  Output: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties go
    to the smaller id, and vectors with the query's own id are left out.  Rows with a null id, a null
    vector, or a null or non-finite component take no part; a query meets vectors of its own length.
    Vectors that are there several times are found several times; of queries that share an id, the
    one with the smallest vector counts.
    """

    def whole(rows: DataFrame) -> DataFrame:
        value = F.col(vector_column)
        finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(F.col(id_column).isNotNull() & value.isNotNull() & finite)
        numbers = F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("long"))
        return rows.select(F.col(id_column).cast("long").alias("id"), numbers.alias("vector"), F.size(value).alias("length"))

    asking = whole(queries).groupBy("id").agg(F.min(F.struct("vector", "length")).alias("own")).select("id", "own.*")
    asked = whole(vectors)
    rows, columns = -(-queries.count() // BLOCK_QUERIES) or 1, -(-vectors.count() // BLOCK_VECTORS) or 1
    place = lambda n: F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    blocks = asked.select("*", F.lit(False).alias("asks"), every(rows).alias("i"), place(columns).alias("j")).unionByName(
        asking.select("*", F.lit(True).alias("asks"), F.pmod(F.xxhash64("id"), F.lit(rows)).cast("int").alias("i"), every(columns).alias("j"))
    )
    found = blocks.groupBy("length", "i", "j").applyInArrow(_search_block(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_k_query(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
