"""Graph operators over item links, as iterative DataFrame joins.

Both algorithms take a logarithmic number of rounds. Each round is one
equi-join or grouped aggregate, and its result is checkpointed to the shared
checkpoint folder, so the lineage stays one round deep and a lost executor
costs one round, not the whole computation. The driver only counts rows to
decide when to stop; no table data passes through it.

* ``resolve_chains``: pointer jumping (each round doubles the distance a
  pointer covers) to follow replacement links to their end, with cycle
  detection and exact hop counts.
* ``connected_components``: alternating large-star / small-star rounds
  (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014),
  which never emit all pairs of a neighbourhood and converge in O(log^2 n)
  rounds even along long chains.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skusync.session import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round to the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _jump_rounds(state: DataFrame, max_rounds: int | None = None):
    """Pointer jumping over ``state(node, ptr, hops)``.

    A node is followed while its pointer names another node of ``state``.
    Returns the final state and the nodes still moving when no further node
    could finish (those lead into cycles). With ``max_rounds``, stops after
    that many rounds instead.
    """
    done, moving = None, state
    previous = None
    rounds = 0
    while True:
        everyone = moving if done is None else moving.unionByName(done)
        t = everyone.select(F.col("node").alias("_tn"), F.col("ptr").alias("_tp"),
                            F.col("hops").alias("_th"))
        # Only nodes that still move are joined; those at the end of their chain just wait.
        nxt = _cut(moving.join(t, moving["ptr"] == t["_tn"], "left").select(
            "node", F.coalesce("_tp", "ptr").alias("ptr"),
            (F.col("hops") + F.coalesce("_th", F.lit(0))).alias("hops"),
            F.col("_tn").isNotNull().alias("_moved")))
        rounds += 1
        stopped = nxt.where("NOT _moved").drop("_moved")
        done = stopped if done is None else done.unionByName(stopped)
        moving = nxt.where("_moved").drop("_moved")
        n = moving.count()
        if rounds == max_rounds or max_rounds is None and n in (0, previous):
            return moving.unionByName(done), moving.select("node")
        previous = n


def resolve_chains(links: DataFrame, known: DataFrame) -> DataFrame:
    """Follow ``links(node, target)`` to the end of each chain.

    ``known`` lists every node id (``node``). Output per linked node:
    ``final_item``, ``outcome`` ('resolved' at a known node with no link,
    'missing' at an unknown id, 'cycle' when a node repeats) and ``hops``,
    the links followed until then (for a cycle: up to the first repeat).
    """
    state = _cut(links.select("node", F.col("target").alias("ptr"), F.lit(1).alias("hops")))
    state, cyclic = _jump_rounds(state)
    cyclic = _cut(cyclic)
    n_cyclic = cyclic.count()

    known_ids = known.select(F.col("node").alias("_k")).distinct()
    finished = (state.join(cyclic.select(F.col("node").alias("_c")),
                           F.col("node") == F.col("_c"), "left_anti")
                .join(known_ids, F.col("ptr") == F.col("_k"), "left")
                .select("node", F.col("ptr").alias("final_item"),
                        F.when(F.col("_k").isNotNull(), F.lit("resolved"))
                        .otherwise(F.lit("missing")).alias("outcome"), "hops"))
    if n_cyclic == 0:
        return finished

    # Nodes that lead into a cycle: all their successors do too.
    f = (links.join(cyclic, "node", "left_semi")
         .select("node", F.col("target").alias("nxt")))
    f = _cut(f)
    # After 2^K >= n jumps every pointer sits on a cycle; those targets are the cycle nodes.
    k = max(1, math.ceil(math.log2(n_cyclic + 1)))
    onto, _ = _jump_rounds(f.select("node", F.col("nxt").alias("ptr"), F.lit(1).alias("hops")),
                           max_rounds=k)
    cycle_nodes = _cut(onto.select(F.col("ptr").alias("node")).distinct())
    # Smallest id on each cycle by min-doubling along the cycle, then its length.
    cyc = f.join(cycle_nodes, "node", "left_semi").select(
        "node", F.col("nxt").alias("p"), F.col("node").alias("m"))
    cyc = _cut(cyc)
    for _ in range(max(1, math.ceil(math.log2(cycle_nodes.count() + 1)))):
        t = cyc.select(F.col("node").alias("_tn"), F.col("p").alias("_tp"),
                       F.col("m").alias("_tm"))
        cyc = _cut(cyc.join(t, cyc["p"] == t["_tn"]).select(
            "node", F.col("_tp").alias("p"), F.least("m", "_tm").alias("m")))
    lengths = cyc.groupBy("m").agg(F.count(F.lit(1)).alias("clen"))
    cycle_of = cyc.select("node", "m").join(lengths, "m")
    # Tail nodes: distance to the first cycle node.
    tails = f.join(cycle_nodes, "node", "left_anti").select(
        "node", F.col("nxt").alias("ptr"), F.lit(1).alias("hops"))
    tails, _ = _jump_rounds(_cut(tails))
    entry = cycle_of.select(F.col("node").alias("_e"), "clen")
    tail_hops = tails.join(entry, F.col("ptr") == F.col("_e")).select(
        "node", (F.col("hops") + F.col("clen")).alias("hops"))
    cyc_hops = cycle_of.select("node", F.col("clen").alias("hops"))
    looped = tail_hops.unionByName(cyc_hops).select(
        "node", F.lit(None).cast("string").alias("final_item"), F.lit("cycle").alias("outcome"),
        "hops")
    return finished.unionByName(looped)


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"),
                                                           F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id of its neighbourhood."""
    und = _undirected(edges)
    # Stored, so that both sides of the join are shuffled anew and Spark can split a hub's edges.
    least = und.groupBy("u").agg(F.min("v").alias("_mv")).select(
        F.col("u").alias("_u"), F.least("u", "_mv").alias("_m"))
    least = _cut(least)
    out = und.join(least, und["u"] == least["_u"]).where(F.col("v") > F.col("u"))
    return out.select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (edges point down)."""
    least = edges.groupBy("u").agg(F.min("v").alias("_m"))
    spokes = edges.join(least, "u").where(F.col("v") != F.col("_m")).select(
        F.col("v").alias("u"), F.col("_m").alias("v"))
    hubs = least.select("u", F.col("_m").alias("v"))
    return spokes.unionByName(hubs).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every node on an edge ``(u, v)``.

    The id is the smallest node id (string order) of the component. Self
    edges make a node a component of its own when it has no other edge.
    """
    nodes = (edges.select(F.col("u").alias("node"))
             .unionByName(edges.select(F.col("v").alias("node"))).distinct())
    e = edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    e = _cut(e)
    while True:
        e = _cut(_small_star(_large_star(e)))
        # Converged when every node has at most one parent and no parent has one:
        # the edges then form stars centred on each component's smallest id.
        parents = e.select(F.col("v").alias("_p")).distinct()
        nested = e.join(parents, e["u"] == parents["_p"], "left_semi").select("u")
        multi = e.groupBy("u").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("u")
        if nested.unionByName(multi).limit(1).count() == 0:
            break
    labels = e.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component_id", "node").alias("component_id"))
