"""Device rings: connected components of the device-account coupon graph.

Nodes are devices and accounts; every coupon take joins its device and its
account.  Components are found with the alternating large-star / small-star
algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014), which converges in O(log^2 n) rounds whatever the diameter of
the graph.  Each round is a pair of grouped aggregates and joins over the
edge list; the edge list is checkpointed to the shared checkpoint folder
once per round so the lineage stays short and a lost executor only repeats
one round.

Node ids are texts prefixed ``0`` for devices and ``1`` for accounts, so the
smallest node of a component is always its smallest device (in binary text
order), which becomes the ring id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import checkpoint_root

DEVICE = "0"
ACCOUNT = "1"


def _neighbours(edges: DataFrame) -> DataFrame:
    """Both directions of every edge: ``(u, v)``."""
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    nb = _neighbours(edges)
    m = nb.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = nb.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from the larger to the smaller node.
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    linked = oriented.join(m, "u")
    out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        m.select("u", F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of an undirected edge list ``(u, v)``.

    ``root`` is the smallest node of the node's component.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.where(F.col("u") != F.col("v")).select("u", "v").distinct().checkpoint()
    changed = 1
    while changed:
        small = _small_star(_large_star(current)).checkpoint()
        # Converged when a round leaves the edge set unchanged: one join finds
        # an edge present on only one side.
        diff = small.withColumn("_new", F.lit(True)).join(
            current.withColumn("_old", F.lit(True)), ["u", "v"], "full_outer"
        ).where(F.col("_new").isNull() | F.col("_old").isNull())
        changed = diff.limit(1).count()
        current = small
    stars = current.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("root"))
    roots = stars.select(F.col("root").alias("node"), F.col("root").alias("root"))
    return stars.unionByName(roots).groupBy("node").agg(F.min("root").alias("root"))


def device_rings(actions: DataFrame) -> DataFrame:
    """Per device with a coupon take: ring id (smallest device), devices and accounts of its ring."""
    takes = actions.where((F.col("evid") == "coupon") & F.col("uid").isNotNull())
    edges = takes.select(
        F.concat(F.lit(DEVICE), F.col("mid")).alias("u"), F.concat(F.lit(ACCOUNT), F.col("uid")).alias("v")
    ).distinct()
    comp = components(edges)
    sizes = comp.groupBy("root").agg(
        F.count_if(F.startswith("node", F.lit(DEVICE))).alias("devices"),
        F.count_if(F.startswith("node", F.lit(ACCOUNT))).alias("users"),
    )
    devices = comp.where(F.startswith("node", F.lit(DEVICE)))
    out = devices.join(sizes, "root")
    return out.select(
        F.substring("node", 2, 1 << 30).alias("mid"),
        F.substring("root", 2, 1 << 30).alias("ring_id"),
        "devices",
        "users",
    )
