"""Assign documents to shards on a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of hash values. A document's
text decides its place on the ring and the next virtual node clockwise owns
it, so equal texts lie side by side. No shard may hold more than its capacity:
what overflows a full shard continues clockwise to the next one with room.

Only document counts per arc (one arc per virtual node) are needed to decide
where the overflow goes, so the plan is worked out on that bounded table. Each
document then finds its shard from its position within its arc.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.local import small_table
from starloom.operators.keys import freeze
from starloom.sources.tables import read_table

SHARDS = 8
VIRTUAL_NODES = 64
# Places on the ring; virtual nodes sit on them.
RING = 1 << 15
# Each arc is numbered in this many independent parts, so that a text copied
# millions of times is not numbered by one task.
PARTS = 256


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """Sorted (place, shard) of every virtual node. A new shard adds nodes and moves none."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for k in range(virtual_nodes):
            place = int.from_bytes(hashlib.sha256(f"{shard}/{k}".encode()).digest()[:8]) % RING
            nodes.setdefault(place, shard)
    return sorted(nodes.items())


def spread(counts: list[int], owners: list[int], capacity: list[int]) -> list[dict]:
    """Fill shards clockwise: pieces (arc, from, to, shard, slot) that cover every arc's rows.

    A shard first takes the rows of the arc it owns, then those that overflowed
    from earlier arcs. ``capacity`` must add up to at least all rows.
    """
    free, used = list(capacity), [0] * len(capacity)
    pieces: list[dict] = []
    waiting: list[tuple[int, int, int]] = []
    fresh = [[(arc, 0, n)] if n else [] for arc, n in enumerate(counts)]
    while waiting or any(fresh):
        for arc, shard in enumerate(owners):
            queue, waiting = fresh[arc] + waiting, []
            fresh[arc] = []
            for source, start, end in queue:
                take = min(end - start, free[shard])
                if take:
                    pieces.append({"arc": source, "start": start, "end": start + take,
                                   "shard": shard, "first_slot": used[shard]})
                    free[shard] -= take
                    used[shard] += take
                if start + take < end:
                    waiting.append((source, start + take, end))
    return pieces


def assign_shards(docs: DataFrame, shards: int = SHARDS, slack: float = 0.0,
                  doc_id: str = "doc_id", text: str = "text",
                  virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, text_crc32, shard, slot``.

    With ``slack`` 0 the shards' document counts differ by at most one; with
    0.1 a shard may hold a tenth more than its equal share and fewer documents
    leave their own arc. ``slot`` numbers a shard's documents from 0 without
    gaps. ``size`` is the text's UTF-8 length plus one (a null text counts as
    empty and has a null checksum). Rows with a null id are placed like any
    other; repeated rows each get a slot of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    nodes = ring_nodes(shards, virtual_nodes)
    arcs, arc = [], 0
    for place in range(RING):
        arcs.append(arc % len(nodes))
        if arc < len(nodes) and nodes[arc][0] == place:
            arc += 1
    arc_of = F.split(F.lit(",".join(map(str, arcs))), ",")
    keyed = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("spot"))
    keyed = freeze(keyed.select(
        "*", F.get(arc_of, F.pmod("spot", F.lit(RING)).cast("int")).cast("int").alias("arc"),
        F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part")), "ring")

    parts = keyed.groupBy("arc", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("arc").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("arc", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    counts = [0] * len(nodes)
    for row in keyed.groupBy("arc").count().collect():  # one row per virtual node
        counts[row["arc"]] = row["count"]
    total = sum(counts)
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    capacity = [int(c * (1 + slack)) for c in capacity]
    pieces = small_table(spark, spread(counts, [s for _, s in nodes], capacity),
                         "arc int, start long, `end` long, shard int, first_slot long")

    order = Window.partitionBy("arc", "part").orderBy("spot", "doc_id")
    placed = (keyed.withColumn("nth", F.row_number().over(order))
              .join(starts, ["arc", "part"])
              .withColumn("at", F.col("offset") + F.col("nth") - 1))
    return (placed.join(F.broadcast(pieces), "arc").where("at >= start and at < end")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("at") - F.col("start")).alias("slot")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard (of eight, with document counts at most one apart) and slot."""
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
