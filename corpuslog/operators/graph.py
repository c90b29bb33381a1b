"""Iterative graph operators on edge tables: components, PageRank and pointer chasing.

Each round is a few joins and aggregations over the edge or pointer table.  Lineage is cut every
round with a reliable ``checkpoint()`` into the shared checkpoint folder, so plans stay short and
a lost executor re-reads the last round instead of replaying all of them.  Convergence checks
return one number to the driver per round; no edge or node list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslog.session import checkpoint_dir


def _persist_round(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Label every node with the smallest node of its connected component (edges undirected).

    Alternates the large-star and small-star rounds of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n) rounds, against the diameter
    many rounds of plain label propagation.  A hub's edges are handled by partial aggregation
    (its minimum neighbour) and a join that adaptive execution splits when it is skewed.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``.  Output: node, component.
    """
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).where(F.col("u") != F.col("v"))
    e = _persist_round(e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    while True:
        # Large star: connect every larger neighbour of u to the smallest node around u.
        sym = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            sym.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        ).distinct()
        # Small star: connect u and its smaller neighbours to the smallest of them.
        oriented = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
            F.col("u") != F.col("v")
        )
        m2 = oriented.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            oriented.join(m2, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(m2.select("u", F.col("m").alias("v")))
            .where(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
            .distinct()
        )
        nxt = _persist_round(small)
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    # Converged: every edge joins a node (u) to the root of its component (v, the minimum).
    roots = e.groupBy(F.col("u").alias(node)).agg(F.min("v").alias("component"))
    return nodes.select(node).distinct().join(roots, node, "left").select(
        node, F.coalesce(F.col("component"), F.col(node)).alias("component")
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float | None = None, check_every: int = 5
) -> DataFrame:
    """PageRank with damping d, the mass of dangling nodes spread evenly over all nodes.

    ``nodes`` has ``node``, ``edges`` has distinct ``src`` and ``dst`` (both nodes, no self loop).
    The ranks solve r = d * M r + (1-d)/N + d * dangling(r)/N, with M the link matrix scaled by
    out-degree.  Both added terms are the same for every node, so r is proportional to the
    solution x of x = d * M x + 1/N, which needs no global sum per round; the ranks are x divided by
    its total, computed once at the end.  Each round is one join and one aggregation.

    Iteration stops when the L1 change of a round, which bounds the remaining error by d/(1-d)
    times itself, is small enough for every rank to be within about 0.5% of its fixed-point value
    (``tol`` overrides that bound).  Rounds are stored as reliable checkpoints, so a lost executor
    re-reads the last one; the edge table is hash-partitioned by source once and stored, so a
    round shuffles only the rank contributions.  Rounds join by merging: broadcasts would send the
    ranks through the driver every round.
    """
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank")).limit(0)
    if tol is None:
        tol = 5e-3 / n_nodes * (1 - damping) / damping
    out_deg = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    links = _persist_round(edges.select("src", "dst").repartition("src"))
    base = 1.0 / n_nodes
    x = _persist_round(
        nodes.select("node").join(out_deg, "node", "left").select(
            "node", F.coalesce("deg", F.lit(0)).alias("deg"), F.lit(base).alias("x")
        )
    )
    rounds = 0
    while True:
        rounds += 1
        contrib = (
            links.join(x.select(F.col("node").alias("src"), F.try_divide(F.col("x"), F.col("deg")).alias("c")).hint("merge"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum("c").alias("inflow"))
        )
        new = _persist_round(
            x.select("node", "deg", F.col("x").alias("_old")).join(contrib.hint("merge"), "node", "left").select(
                "node", "deg", "_old", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("x")
            )
        )
        if rounds % check_every == 0:
            delta = new.agg(F.sum(F.abs(F.col("x") - F.col("_old")))).first()[0] or 0.0
            if delta < tol:
                total = new.agg(F.sum("x")).scalar()
                return new.select("node", (F.col("x") / total).alias("rank"))
        x = new.drop("_old")


def personalized_pagerank(nodes: DataFrame, edges: DataFrame, restart: DataFrame, damping: float = 0.85, error: float = 1e-10) -> DataFrame:
    """PageRank that restarts, and leaves nodes without out-links, only to the nodes of ``restart``.

    ``nodes`` and ``restart`` have ``node``, ``edges`` distinct ``src`` and ``dst``.  Nodes that no path from
    ``restart`` reaches have rank 0; if no restart node is a node, there are no rows.

    The ranks are proportional to x = s + d * M s + (d * M)^2 s + ..., with s even over the restart nodes, so
    only nodes reached so far take part in a step.  Terms shrink by d each step: what is missing from
    the sum follows from what the last ``steps`` added, and the sum ends once that is below ``error``.
    """
    starts = _persist_round(restart.select("node").distinct().join(nodes.select("node").distinct(), "node", "left_semi"))
    count, steps = starts.count(), 8
    degree = edges.groupBy("src").agg((F.lit(damping) / F.count("*")).alias("weight"))
    links = _persist_round(edges.join(degree, "src").select("src", "dst", "weight").repartition("src"))
    base = starts.select("node", F.lit(1.0 / max(count, 1)).alias("x"))
    x, total, missing = base, 1.0, 1.0
    while count and missing > error:
        for _ in range(steps):
            moved = links.join(x, F.col("src") == F.col("node")).select(F.col("dst").alias("node"), (F.col("x") * F.col("weight")).alias("x"))
            x = moved.unionByName(base).groupBy("node").agg(F.sum("x").alias("x"))
        x = _persist_round(x)
        before, total = total, x.agg(F.sum("x")).first()[0]
        missing = (total - before) * damping**steps / (1 - damping**steps)
    ranked = nodes.select("node").distinct().join(x, "node", "left")
    return ranked.where(F.lit(count > 0)).select("node", F.coalesce(F.col("x") / total, F.lit(0.0)).alias("rank"))


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve chains of pointers (key -> target) to their end, flagging cycles.

    ``pointers`` has one row per ``key`` with its ``target``.  From each key, targets are followed
    while the current target is itself a key.  Pointer doubling joins the table with itself, so
    after round i every entry has jumped 2^i steps and a chain of length L resolves in log2(L)
    rounds.  An entry still pointing at a key after more jumps than there are keys must be in or
    lead into a cycle.  Output: key, final (null for cycles), hops, cyclic.
    """
    n_keys = pointers.count()
    cur = _persist_round(
        pointers.select("key", F.col("target").alias("ptr"), F.lit(1).cast("long").alias("hops"))
        .join(pointers.select(F.col("key").alias("ptr"), F.lit(True).alias("_live")), "ptr", "left")
        .select("key", "ptr", "hops", F.coalesce("_live", F.lit(False)).alias("live"))
    )
    steps = 1
    while steps <= n_keys and cur.where("live").limit(1).count() > 0:
        nxt = cur.alias("a").join(
            cur.select(F.col("key").alias("_k"), F.col("ptr").alias("_p"), F.col("hops").alias("_h"), F.col("live").alias("_l")),
            (F.col("a.live")) & (F.col("a.ptr") == F.col("_k")),
            "left",
        )
        cur = _persist_round(
            nxt.select(
                "key",
                F.when(F.col("_k").isNotNull(), F.col("_p")).otherwise(F.col("ptr")).alias("ptr"),
                (F.col("hops") + F.coalesce(F.col("_h"), F.lit(0))).alias("hops"),
                F.when(F.col("_k").isNotNull(), F.col("_l")).otherwise(F.col("live")).alias("live"),
            )
        )
        steps *= 2
    return cur.select(
        "key",
        F.when(~F.col("live"), F.col("ptr")).alias("final"),
        F.col("hops").cast("int").alias("hops"),
        F.col("live").alias("cyclic"),
    )
