"""Connected components with the alternating large-star / small-star method.

Edges are (src, dst) rows of comparable node ids.  Each round runs one
large-star and one small-star step, both a per-node ``min`` aggregation and
an equi-join back to the edges; the edge set shrinks toward stars whose
centre is the least node of each component.  The number of rounds grows with
the logarithm of the component size, not its diameter (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014).

Nothing ever enumerates all pairs of a group: a hub node's neighbourhood is
reduced by aggregation, and the join against a hub is an ordinary skewed
equi-join that adaptive execution can split.  The edge set is checkpointed
every round in the shared checkpoint folder to keep plans short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.session import shared_folder


def _undirected(edges: DataFrame) -> DataFrame:
    return (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct())


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the least node of u's neighbourhood."""
    both = _undirected(edges)
    mins = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    out = (both.join(mins, "src").where(F.col("dst") > F.col("src"))
           .select(F.col("dst").alias("src"), F.col("m").alias("dst")))
    return out.where(F.col("src") != F.col("dst")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the least of them."""
    oriented = edges.select(F.greatest("src", "dst").alias("src"),
                            F.least("src", "dst").alias("dst")).where(
        F.col("src") != F.col("dst")).distinct()
    mins = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = oriented.join(mins, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    centres = mins.select("src", F.col("m").alias("dst"))
    return spokes.unionByName(centres).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node on an edge; component = least node id."""
    spark = edges.sparkSession
    shared_folder(spark)
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    current = current.checkpoint(eager=True)
    for _ in range(max_rounds):
        nxt = small_star(large_star(current)).checkpoint(eager=True)
        changed = (nxt.join(current, ["src", "dst"], "left_anti").limit(1).count()
                   + current.join(nxt, ["src", "dst"], "left_anti").limit(1).count())
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # At the fixed point every edge points from a node to its component's least node.
    members = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return members.unionByName(roots).distinct()


def shared_identifier_edges(current_links: DataFrame, person: str, source: str,
                            local_id: str) -> DataFrame:
    """Star edges joining persons that share a (source, local id).

    Each group of persons sharing an id is linked to its least person,
    which keeps connectivity without emitting every pair of the group.
    """
    g = (current_links.where(F.col(person).isNotNull() & F.col(local_id).isNotNull())
         .select(source, local_id, person).distinct())
    mins = g.groupBy(source, local_id).agg(F.min(person).alias("__m"))
    return (g.join(mins, [source, local_id]).where(F.col(person) != F.col("__m"))
            .select(F.col(person).alias("src"), F.col("__m").alias("dst")).distinct())


def clusters(components: DataFrame, node_name: str) -> DataFrame:
    """Per node: cluster id (least member) and cluster size."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias(node_name), F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"))
