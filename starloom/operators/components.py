"""Connected components of an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir


def component_labels(edges: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """(node, label) for every node of ``edges``: the least node id its links reach.

    Alternates two star steps until the edges stop changing. The large step
    moves each node's larger neighbours to its least neighbour, the small step
    the smaller ones, so that every component shrinks to a star around its
    least node. The number of rounds grows with the logarithm of the longest
    chain, not with its length. Each round is checkpointed, so a lost executor
    never replays earlier rounds; one row (a count and a checksum of the
    edges) reaches the driver per round. Null ends and self links are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    links = (edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where("u is not null and v is not null and u <> v").distinct())
    seen = None
    while True:  # ends when a round leaves the edges as they were
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        down = large.where("u <> v")
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        links = (down.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v")))
                 .where("u <> v").distinct().checkpoint())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    return (links.select(F.col("u").alias("node"), F.col("v").alias("label"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("label"))).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Label each row of ``nodes`` with the least node id of its component.

    ``nodes`` has one row per node (column ``node``); ``edges`` has columns
    ``left`` and ``right``. Nodes without links keep their own id.
    """
    labels = component_labels(edges)
    return (nodes.select(F.col(node).alias("node")).join(labels, "node", "left")
            .select(F.col("node").alias(node), F.coalesce("label", "node").alias("label")))
