"""The tree of beginnings that conversations share, for caching and for finding copies.

A node is a distinct sequence of first turns. Conversations are grouped by blocks of
eight turns first: those equal up to and including a block are one row from then on. Only where
conversations part inside a block are its turns looked at one by one.

A beginning is named by 128 bits: the exclusive or of its turns' hashes, each taken with
the turn's place. So the name of a longer beginning follows from the shorter one's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.llm.turns import joined_sha256, ordered_turns
from markbook.session import Scratch

BLOCK = 8
NODE = ["depth", "k1", "k2"]
BLOCK_KEY = ["block", "above1", "above2", "own1", "own2"]
# Conversation ids that are joined to one text before the rest are added to it.
IDS_AT_ONCE_BITS = 10

# A block's turns as nodes: each with its own name and that of the node above it.
NODES = """transform(turns, (t, i) -> named_struct(
  'depth', t.depth, 'chars', t.chars, 'h1', t.h1, 'h2', t.h2,
  'k1', aggregate(slice(turns, 1, i + 1), above1, (sum, u) -> sum ^ u.h1),
  'k2', aggregate(slice(turns, 1, i + 1), above2, (sum, u) -> sum ^ u.h2)))"""


def turn_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's blocks of turns, with the names of the block and of all above it.

    Depth 0, which every conversation has, stands for the beginning without turns.
    """
    hashed = ordered_turns(turns).select(
        "conv_id", (F.col("place") + 1).alias("depth"), "role", "text").select(
        "conv_id", "depth", F.xxhash64(F.lit(1), "depth", "role", "text").alias("h1"),
        F.xxhash64(F.lit(2), "depth", "role", "text").alias("h2"), F.char_length("text").cast("bigint").alias("chars"))
    none = F.lit(0).cast("bigint")
    start = conversations.select("conv_id", none.alias("depth"), none.alias("h1"), none.alias("h2"), none.alias("chars"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (hashed.unionByName(start).groupBy("conv_id", F.floor(F.col("depth") / BLOCK).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("depth", "h1", "h2", "chars"))).alias("turns"),
                 F.bit_xor("h1").alias("own1"), F.bit_xor("h2").alias("own2"))
            .withColumn("above1", F.coalesce(F.bit_xor("own1").over(before), none))
            .withColumn("above2", F.coalesce(F.bit_xor("own2").over(before), none)))


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per distinct block after the same turns, with its conversations counted.

    `parts` tells whether other blocks follow the same turns.
    """
    same = blocks.groupBy(*BLOCK_KEY).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                          F.first("turns").alias("turns"))
    siblings = same.groupBy("block", "above1", "above2").agg((F.count("*") > 1).alias("parts"))
    return same.join(siblings, ["block", "above1", "above2"])


def turn_nodes(blocks: DataFrame, measures: dict) -> DataFrame:
    """Nodes of distinct blocks with `measures` combined where blocks share first turns."""
    each = blocks.select("parts", *measures, F.inline(F.expr(NODES)))
    whole = each.where("not parts").drop("parts")
    parted = each.where("parts").groupBy(*NODE).agg(
        *[how(name).alias(name) for name, how in measures.items()],
        *[F.first(c).alias(c) for c in ("h1", "h2", "chars")])
    return whole.unionByName(parted)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in turns (conv_id, turn, role, text).

    `conversations` (conv_id) adds ones that have no turns. Returns conv_id (the smallest
    of the conversations that begin so), depth (number of turns), parent_conv_id, n_convs,
    n_children, n_leaves (ends of the tree at or below the node), saved_tokens (characters
    that need not be stored or read again at or below it) and ends_sha256 (of the ids of the
    conversations that end here, ascending, joined by commas).

    NULL role and text count as empty, and `ordered_turns` tells how turns are ordered. Equal
    rows are turns of their own. Without conversations the result is empty.
    """
    scratch = Scratch(turns.sparkSession, "prefix-tree")
    known = turns.select("conv_id")
    known = (known if conversations is None else known.unionByName(conversations.select("conv_id"))).distinct()
    blocks = scratch.store(turn_blocks(turns, known), "blocks")
    distinct = scratch.store(distinct_blocks(blocks), "distinct-blocks")
    nodes = scratch.store(turn_nodes(distinct, {"n_convs": F.sum, "conv_id": F.min}), "nodes")

    above = [(F.col("depth") - 1).alias("depth"), F.col("k1").bitwiseXOR(F.col("h1")).alias("k1"),
             F.col("k2").bitwiseXOR(F.col("h2")).alias("k2")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    nodes = scratch.store(
        nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("saves", (F.col("n_convs") - 1) * F.col("chars")), "nodes-with-children")

    # A node counts for its smallest conversation. That one's other nodes all lie below, so a
    # node's subtree is what its conversations count for, less what its smallest one has above it.
    counted = nodes.groupBy("conv_id").agg(F.sum("saves").alias("saves"),
                                           F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = (blocks.join(counted, "conv_id").groupBy(*BLOCK_KEY)
             .agg(F.sum("saves").alias("all_saves"), F.sum("leaves").alias("n_leaves")))
    below = turn_nodes(distinct.join(below, BLOCK_KEY), {"all_saves": F.sum, "n_leaves": F.sum})
    higher = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)

    ends = (blocks.groupBy("conv_id").agg(F.max(F.element_at("turns", -1).getField("depth")).alias("depth"),
                                          F.bit_xor("own1").alias("k1"), F.bit_xor("own2").alias("k2"))
            .groupBy(*NODE, F.shiftright("conv_id", IDS_AT_ONCE_BITS).alias("part"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = joined_sha256(ends, F.struct(*NODE), F.col("part"), F.col("ids"), ",").select("key.*", "sha256")

    parents = nodes.select(*NODE, F.col("conv_id").alias("parent_conv_id"))
    rows = (nodes.withColumn("higher", F.coalesce(F.sum("saves").over(higher), F.lit(0)))
            .join(below.select(*NODE, "all_saves", "n_leaves"), NODE).join(ends, NODE, "left")
            .select("conv_id", F.col("depth").alias("d"), "n_convs", "n_children", "n_leaves",
                    (F.col("all_saves") - F.col("higher")).alias("saved_tokens"),
                    F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"), *above))
    return rows.join(parents, NODE, "left").select(
        "conv_id", F.col("d").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        "ends_sha256")
