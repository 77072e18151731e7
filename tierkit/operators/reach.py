"""Reachability over a class graph: one hop, transitive closure, components.

Members are (entity, node) rows, typically large; edges are (source, target)
rows of a catalogue graph, typically small. Closures and components are
computed on the graph alone and then joined once to the members, so the large
table is scanned a single time whatever the depth of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierkit.operators.joins import bounded_broadcast
from tierkit.session import checkpoint_root

# Cut the lineage of an iterative graph job every this many rounds.
_CHECKPOINT_EVERY = 4
# Links that one task of a component round reads.
_EDGES_PER_TASK = 100_000


def one_hop_reach(members: DataFrame, edges: DataFrame, entity: str = "char_id",
                  node: str = "class_name", source: str = "base_class",
                  target: str = "promoted_class") -> DataFrame:
    """Distinct (entity, node): the member nodes plus targets one edge away.

    Edges leaving a target are not followed. Names compare byte-exact, so an
    unknown or differently spelt node simply matches no edge and stays in.
    """
    held = members.select(F.col(entity), F.col(node))
    hop = (edges.select(F.col(source).alias("_src"), F.col(target).alias("_dst"))
           .distinct())
    reached = (held.join(bounded_broadcast(hop), held[node] == hop["_src"])
               .select(F.col(entity), F.col("_dst").alias(node)))
    return held.unionByName(reached).distinct()


def node_closure(edges: DataFrame, source: str = "base_class",
                 target: str = "promoted_class") -> DataFrame:
    """(src, dst, hops) for every node reachable along one or more edges.

    Breadth-first over the edge table: each round extends the newest paths by
    one edge and keeps pairs not seen before, so ``hops`` is the fewest edges.
    Cycles end because a pair is only ever added once.
    """
    checkpoint_root(edges.sparkSession)
    step = (edges.select(F.col(source).alias("src"), F.col(target).alias("dst"))
            .distinct())
    step = bounded_broadcast(step)
    known = step.withColumn("hops", F.lit(1))
    frontier = known
    rounds = 0
    while True:
        rounds += 1
        extended = (frontier.alias("f")
                    .join(step.alias("e"), F.col("f.dst") == F.col("e.src"))
                    .select(F.col("f.src").alias("src"), F.col("e.dst").alias("dst"),
                            (F.col("f.hops") + 1).alias("hops"))
                    .groupBy("src", "dst").agg(F.min("hops").alias("hops")))
        fresh = extended.join(known.select("src", "dst"), ["src", "dst"], "left_anti")
        if rounds % _CHECKPOINT_EVERY == 0:
            fresh = fresh.checkpoint()
        else:
            fresh = fresh.cache()
        if fresh.isEmpty():
            return known
        known = known.unionByName(fresh)
        if rounds % _CHECKPOINT_EVERY == 0:
            known = known.checkpoint()
        frontier = fresh


def transitive_reach(members: DataFrame, edges: DataFrame, entity: str = "char_id",
                     node: str = "class_name", source: str = "base_class",
                     target: str = "promoted_class") -> DataFrame:
    """Distinct (entity, node, hops): every node reached by any number of edges.

    Member nodes have hops 0. The closure of the graph is computed first and
    joined once to the members; the grouping keeps the fewest hops per pair.
    """
    held = members.select(F.col(entity), F.col(node))
    closure = bounded_broadcast(node_closure(edges, source, target))
    reached = (held.join(closure, held[node] == closure["src"])
               .select(F.col(entity), F.col("dst").alias(node), F.col("hops")))
    return (held.withColumn("hops", F.lit(0)).unionByName(reached)
            .groupBy(entity, node).agg(F.min("hops").cast("int").alias("hops")))


def _both_ways(edges: DataFrame) -> DataFrame:
    back = F.struct(F.col("v").alias("u"), F.col("u").alias("v"))
    return edges.select(F.explode(F.array(F.struct("u", "v"), back)).alias("_edge")).select("_edge.u", "_edge.v").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node of its neighbourhood."""
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    both = _both_ways(edges)
    smaller = both.filter(F.col("v") < F.col("u"))
    low = smaller.groupBy("u").agg(F.min("v").alias("m"))
    spokes = (smaller.join(low, "u").filter(F.col("v") != F.col("m"))
              .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return spokes.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def _normalised(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b")).distinct()


def connected_components(nodes: DataFrame, links: DataFrame, node: str = "node",
                         left: str = "a", right: str = "b") -> DataFrame:
    """(node, component): each node labelled by the smallest node it connects to.

    Links count in both directions. The edge set is rewritten by alternating
    large-star and small-star steps until it stops changing, at which point
    every component is a star around its smallest node; the number of rounds
    grows with the logarithm of the component size, not with its diameter.
    An isolated node keeps its own name. The number of tasks that read the links
    grows with the links, so that few links leave few files on disk each round.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.select(F.col(left).alias("u"), F.col(right).alias("v"))
             .filter(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
             .distinct()).checkpoint()
    tasks = edges.count() // _EDGES_PER_TASK + 1
    edges = edges.coalesce(tasks)
    while True:
        rewritten = _small_star(_large_star(edges)).coalesce(tasks).checkpoint()
        old = _normalised(edges).withColumn("_old", F.lit(True))
        new = _normalised(rewritten).withColumn("_new", F.lit(True))
        changed = (new.join(old, ["a", "b"], "full_outer")
                   .filter(F.col("_old").isNull() | F.col("_new").isNull()))
        edges = rewritten
        if changed.isEmpty():
            break
    centre = (_both_ways(edges).groupBy("u").agg(F.min("v").alias("m")))
    labelled = (nodes.select(F.col(node).alias("u")).distinct()
                .join(centre, "u", "left")
                .select(F.col("u").alias(node),
                        F.least(F.col("u"), F.coalesce(F.col("m"), F.col("u"))).alias("component")))
    return labelled
