"""Mix sources to target weights with exact quotas.

Each source is cut into blocks of about equal size by a hash permutation. The
number of blocks a source contributes follows from its target, and a splitting
tree shares the chosen blocks among the output shards: every node deals its
blocks at random to two halves of fixed size, which makes the number of blocks
of each source on each side a multivariate-hypergeometric draw from the node's
exact quotas. Blocks are disjoint, so no document is drawn twice in one pass
over its source; a target above the source's size starts a second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.keys import freeze
from starloom.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
# All sources together are cut into about this many blocks.
BLOCKS = 4096
OUTPUT_SHARDS = 8
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Add ``target`` to one row per source (``source, source_size``).

    Sources take the weights in turn, by name (null last). Together they get
    ``share`` of all sizes; no target is above twice its source's size, and
    what such a source leaves goes to the others by weight. That makes every
    target the lesser of the cap and ``weight * level`` with one common level,
    found where the sources, sorted by cap per weight, stop being capped.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    ratio = F.col("source_size") * 2 / F.col("weight")
    everything = Window.partitionBy()
    below = Window.orderBy("ratio", "turn").rowsBetween(Window.unboundedPreceding, -1)
    levels = (weighted.withColumn("turn", turn).withColumn("ratio", ratio)
              .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("capped", F.coalesce(F.sum("source_size").over(below), F.lit(0)) * 2)
              .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(below), F.lit(0.0)))
              .withColumn("level", (F.col("wanted") - F.col("capped")) / F.col("open")))
    # The first source that its level does not cap sets the level of all later ones.
    level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "turn", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.coalesce(
        F.least(F.col("source_size") * 2.0, F.col("weight") * level), F.col("source_size") * 2.0).alias("target"))


def splitting_tree(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add ``shard`` to ``blocks`` (key columns ``source, block, pass``), splitting them in two per level."""
    dealt = blocks.withColumn("low", F.lit(0)).withColumn("high", F.lit(shards))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("low")
        left = F.floor((F.col("high") - F.col("low")) / 2)
        draw = F.row_number().over(node.orderBy(F.xxhash64("source", "block", "pass", F.lit(seed), F.lit(level)),
                                                "source", "block", "pass"))
        size = F.round(F.count("*").over(node) * left / (F.col("high") - F.col("low")))
        dealt = (dealt.withColumn("middle", (F.col("low") + left).cast("int"))
                 .withColumn("goes_left", draw <= size)
                 .withColumn("new_low", F.when(F.col("goes_left") & (F.col("middle") > F.col("low")), F.col("low")).otherwise(F.col("middle")))
                 .withColumn("high", F.when(F.col("goes_left") & (F.col("middle") > F.col("low")), F.col("middle")).otherwise(F.col("high")))
                 .withColumn("low", F.col("new_low")).drop("new_low", "middle", "goes_left"))
    return dealt.withColumnRenamed("low", "shard").drop("high")


def _fill_room(rows: DataFrame, fits: Column) -> DataFrame:
    """Settle ``extra`` for the rows that ``fits`` of blocks with ``words`` such words and ``room``; drops both.

    Blocks within their room are drawn whole. Of a block with less room, rows
    are drawn by ``place`` up to the first that exceeds it.
    """
    partial = fits & (F.col("room") > 0) & (F.col("room") < F.col("words"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("place", "doc_id", "row")
                              .rowsBetween(Window.unboundedPreceding, 0))
    part = rows.where(partial).withColumn("new", upto <= F.col("room"))
    rest = rows.where(~partial).withColumn("new", fits & (F.col("room") >= F.greatest("words", F.lit(1))))
    already = F.col("extra") if "extra" in rows.columns else F.lit(False)
    return rest.unionByName(part).withColumn("extra", already | F.col("new")).drop("new", "words", "room")


def _gaps(drawn: DataFrame) -> DataFrame:
    """Per source (``name``): the words still missing, the usual size of a document and the shortest one not drawn."""
    sized = F.when(F.col("size") > 0, F.col("size"))
    return drawn.groupBy(F.col("source").alias("name")).agg(
        (F.first("missing") - F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))).alias("gap"),
        # The geometric mean, which a few very long documents hardly move.
        F.ceil(F.exp(F.round(F.avg(F.ln(sized)), 6))).alias("usual"),
        F.min(F.when(~F.col("extra"), sized)).alias("shortest"))


def _draw_fitting(drawn: DataFrame, short: DataFrame, seed: int) -> DataFrame:
    """Draw on from the documents, of all blocks, that are no longer than what their source lacks."""
    rows = (drawn.join(short.select("name", "gap"), drawn["source"].eqNullSafe(short["name"]), "left").drop("name")
            .withColumn("fits", F.coalesce(~F.col("extra") & (F.col("size") > 0) & (F.col("size") <= F.col("gap")), F.lit(False))))
    upto = Window.partitionBy("name").orderBy(F.xxhash64("nth", F.lit(seed)), "nth").rowsBetween(Window.unboundedPreceding, 0)
    blocks = (rows.where("fits").groupBy(F.col("source").alias("name"), F.col("block").alias("nth"))
              .agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
              .withColumn("room", F.col("gap") - (F.sum("words").over(upto) - F.col("words"))).where("room > 0").drop("gap"))
    placed = rows.join(blocks, rows["source"].eqNullSafe(blocks["name"]) & (rows["block"] == blocks["nth"]), "left")
    return _fill_room(placed.withColumns({"room": F.coalesce("room", F.lit(0.0)), "words": F.coalesce("words", F.lit(0))}),
                      F.col("fits")).drop("name", "nth", "gap", "fits")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                output_shards: int = OUTPUT_SHARDS, seed: int = 0, doc_id: str = "doc_id",
                text: str = "text", source: str = "source", row_key: str | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, source, size, source_size, target, taken, shards, place``.

    ``taken`` is the document's size times the copies drawn (0, 1 or 2) and
    ``shards`` has the output shard of each copy; sorting a shard by ``place``
    shuffles it. Whole documents are drawn. A source's last block is drawn in
    part; documents too long for what then remains are skipped and later ones
    drawn, until a source lacks less than a usual document or has none left that
    fits. The document nearest in size to the rest is added. Sizes are word counts: null and empty
    texts have size 0. A null source is a source of its own. The same rows give
    the same mix, whatever their order or partitioning. ``row_key`` names a
    column of unique longs that tells repeated rows apart; it is returned as
    ``row``. Other columns are ignored.
    """
    order = F.xxhash64(F.col(doc_id), F.col(text), F.lit(seed))
    sized = freeze(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                               word_count(text).alias("size"), order.alias("place"),
                               (F.monotonically_increasing_id() if row_key is None else F.col(row_key)).alias("row")), "mix-sizes")
    totals = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share)
    all_sizes = F.sum("source_size").over(Window.partitionBy())
    totals = freeze(totals.select(
        F.col("source").alias("name"), "source_size", "target",
        F.greatest(F.lit(1), F.round(F.lit(BLOCKS) * F.col("source_size") / F.greatest(all_sizes, F.lit(1)))).cast("int").alias("n_blocks"),
        # Whole passes over the source, and the words still missing after them.
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int").alias("passes"),
    ).withColumn("missing", F.col("target") - F.col("passes") * F.col("source_size")), "mix-targets")
    named = (sized.join(totals, sized["source"].eqNullSafe(totals["name"])).drop("name")
             .withColumn("block", F.pmod("place", "n_blocks").cast("int")))

    blocks = named.groupBy("source", "block").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"),
                                                  F.first("passes").alias("passes"))
    upto = Window.partitionBy("source").orderBy(F.xxhash64("block", F.lit(seed)), "block")
    blocks = (blocks.withColumn("upto", F.sum("words").over(upto.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("room", F.col("missing") - (F.col("upto") - F.col("words"))))
    # room < 0: not drawn; room >= words: drawn whole; else the source's last block, drawn in part.
    chosen = (blocks.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes"))))
              .where("pass < passes or room > 0").select("source", "block", "pass"))
    dealt = (splitting_tree(chosen, output_shards, seed).groupBy("source", "block")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("pass", "shard"))), lambda x: x["shard"]).alias("block_shards")))
    plan = freeze(blocks.select(F.col("source").alias("name"), F.col("block").alias("nth"), "words", "room")
                  .join(dealt.withColumnsRenamed({"source": "s", "block": "b"}),
                        F.col("name").eqNullSafe(F.col("s")) & (F.col("nth") == F.col("b")), "left").drop("s", "b"), "mix-plan")
    drawn = named.join(plan, named["source"].eqNullSafe(plan["name"]) & (named["block"] == plan["nth"])).drop("name", "nth")

    # At most one block per source is drawn in part; its rows are settled one by one.
    drawn = freeze(_fill_room(drawn, F.lit(True)), "mix-drawn")
    while True:  # ends because every round draws a document of each source that is short
        gaps = freeze(_gaps(drawn), "mix-gaps")
        short = gaps.where("gap >= usual and gap >= shortest")
        if short.isEmpty():
            break
        drawn = freeze(_draw_fitting(drawn, short, seed), "mix-drawn")

    # Close what is left of the gap with the document whose size comes nearest to it.
    key = F.struct("size", "place", "doc_id", "row")
    miss = F.abs(F.col("gap") - F.col("size"))
    filler = (drawn.where(~F.col("extra")).join(gaps, drawn["source"].eqNullSafe(gaps["name"]))
              .where(miss < F.col("gap")).groupBy("name").agg(F.min_by(key, F.struct(miss, key)).alias("filler")))
    filled = (drawn.join(filler, drawn["source"].eqNullSafe(filler["name"]), "left")
              .withColumn("extra", F.col("extra") | F.coalesce(key == F.col("filler"), F.lit(False))))
    copies = F.col("passes") + F.col("extra").cast("int")
    own = F.array(F.pmod("place", F.lit(output_shards)).cast("int"))
    return filled.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * copies).alias("taken"),
        F.slice(F.concat(F.coalesce("block_shards", F.array().cast("array<int>")), own), F.lit(1), copies).alias("shards"),
        "place", *([] if row_key is None else ["row"]))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "shards")
