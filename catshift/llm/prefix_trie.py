"""The prefix trie of a table of conversations: which openings they share, and what that saves.

The trie is built by halving depths, as in a van Emde Boas layout.  Sequences of turns are cut at
half the depth; each distinct upper half gets a name, under which the lower halves form a forest
of their own.  Upper tries and lower forests are halved together, so that a trie of depth d takes
log2(d) steps, and equal halves merge as soon as they appear.  A second pass over the same cuts
grafts what each sequence adds onto all nodes above it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catshift.llm.ordered_digests import digest_in_order, turn_digest
from catshift.llm.storage import store

#: Turns that one row may hold, a power of two.  Longer conversations are cut before their turns
#: are gathered, so a conversation of any length stays spread over rows.
PIECE_TURNS = 1024

TRIE_COLUMNS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                "saved_tokens long, ends_sha256 string")


def _name(*parts: Column) -> Column:
    """128 bits that stand for ``parts``."""
    return F.array(F.xxhash64(F.lit(1), *parts), F.xxhash64(F.lit(2), *parts))


def _pieces(turns: DataFrame) -> DataFrame:
    """Conversations in pieces: ``conv_id, depth, turns, root, label, whole, last``.

    ``depth`` counts the turns before the piece and ``root`` names them; ``label`` names those up
    to its end if it is full, and ``whole`` those of the conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said")
    pieces = (turns.where(F.col("conv_id").isNotNull())
              .select("conv_id", "turn", turn_digest(role, text).alias("said"), F.length(text).cast("long").alias("chars"))
              .withColumn("place", F.row_number().over(in_order) - 1)
              .groupBy("conv_id", F.expr(f"place div {PIECE_TURNS}").alias("number"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "said", "chars"))).alias("turns"))
              .withColumn("turns", F.transform("turns", lambda turn: F.struct(turn["said"], turn["chars"])))
              .withColumn("own", _name(F.col("number"), F.col("turns"))))

    def named(first: int, last: int) -> Column:
        span = Window.partitionBy("conv_id").orderBy("number").rowsBetween(first, last)
        return F.array(*(F.coalesce(F.bit_xor(F.col("own")[half]).over(span), F.lit(0)) for half in (0, 1)))

    start, end = Window.unboundedPreceding, Window.unboundedFollowing
    return pieces.select(
        "conv_id", (F.col("number") * PIECE_TURNS).alias("depth"), "turns", named(start, -1).alias("root"),
        F.when(F.size("turns") == PIECE_TURNS, named(start, 0)).alias("label"), named(start, end).alias("whole"),
        F.lead("number").over(Window.partitionBy("conv_id").orderBy("number")).isNull().alias("last"))


def _halve(sequences: DataFrame, longest: int, *sums: str) -> DataFrame:
    """One row for each node below the top: its one turn in ``turns``, its ``depth`` less one, the
    names of its parent (``root``) and of itself (``label``), the least ``conv`` and the ``sums``
    over the sequences through it, and the ``ender`` that ends in it.

    Each step cuts all tries at half their depth.  The name of an upper half goes to its last
    node as label and to the forest below it as root.
    """
    rows = sequences
    half = min(1 << longest.bit_length(), PIECE_TURNS) // 2
    while half:
        length, upper = F.size("turns"), F.slice("turns", 1, half)
        name = _name(F.col("root"), upper)

        def part(root: Column, depth: Column, turns: Column, label: Column, ender: Column) -> Column:
            return F.struct(root.alias("root"), depth.alias("depth"), turns.alias("turns"), label.alias("label"),
                            ender.alias("ender"))

        root, depth, turns, label, ender = map(F.col, ("root", "depth", "turns", "label", "ender"))
        parts = (F.when(length < half, F.array(part(root, depth, turns, label, ender)))
                 .when(length == half, F.array(part(root, depth, turns, name, ender)))
                 .otherwise(F.array(part(root, depth, upper, name, F.lit(None).cast("long")),
                                    part(name, depth + half, F.slice("turns", half + 1, half), label, ender))))
        rows = (rows.select("conv", *sums, F.inline(parts)).groupBy("root", "depth", "turns", "label")
                .agg(F.min("conv").alias("conv"), F.max("ender").alias("ender"),
                     *(F.sum(column).alias(column) for column in sums)))
        half //= 2
    return rows


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; turns follow each other by ``turn``, null first,
    equal ones in an order of their own.  A null role or text is empty, rows without conv_id and
    other columns are ignored.  ``conversations`` (conv_id) adds those without any turn.

    A node is a sequence of the first ``depth`` turns of some conversation, the top having none.
    ``conv_id`` is the least conversation that starts with it, ``parent_conv_id`` that of its
    parent, ``n_convs`` counts them, ``n_children`` its children and ``n_leaves`` the childless
    nodes from it down.  ``saved_tokens`` adds up, from it down, the characters that need no second
    reading when conversations share a node.  ``ends_sha256`` is the SHA-256 of the ids of those
    that end in it, ascending and joined by commas.  No conversations give no rows.
    """
    spark = turns.sparkSession
    pieces = store(_pieces(turns), "turn-pieces")
    ids = pieces.where("depth = 0").select("conv_id", "whole")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
                              .join(ids, "conv_id", "left_anti"), allowMissingColumns=True)
    same = ids.where(F.col("whole").isNotNull()).groupBy("whole").agg(
        F.min("conv_id").alias("conv"), F.count("*").alias("n_convs"))
    sequences = store(
        pieces.join(same.select("conv", "n_convs"), F.col("conv_id") == F.col("conv"))
        .select("root", "depth", "turns", "label", "conv", "n_convs", F.when(F.col("last"), F.col("conv")).alias("ender")),
        "distinct-conversations")
    longest = sequences.agg(F.max(F.size("turns"))).first()[0] or 0

    own = (F.col("n_convs") - 1) * F.get("turns", F.lit(0))["chars"]
    nodes = store(_halve(sequences, longest, "n_convs").withColumn("own", own).drop("turns"), "trie-nodes")
    families = nodes.groupBy(F.col("root").alias("label")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("label").alias("root"), F.col("conv").alias("parent"))
    nodes = store(nodes.join(families, "label", "left").join(parents, "root", "left").select(
        "conv", "depth", "parent", "n_convs", "own", "ender", F.coalesce("n_children", F.lit(0)).alias("n_children")),
        "trie-families")

    # A conversation is the least of its nodes from some depth on.  What this branch of nodes holds
    # counts for each node above it, and for the branch's own nodes from them down.
    childless = F.count_if(F.col("n_children") == 0)
    branches = store(nodes.groupBy("conv").agg(F.sum("own").alias("saved"), childless.alias("leaves")), "trie-branches")
    grafted = _halve(sequences.join(branches, "conv"), longest, "saved", "leaves")
    down = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    from_here = nodes.select("*", F.sum("own").over(down).alias("from_here")).join(
        branches.select("conv", F.col("saved").alias("branch")), "conv")
    totals = from_here.join(grafted.select("conv", "depth", "saved", "leaves"), ["conv", "depth"])

    ends = ids.join(same.select("whole", "conv"), "whole", "left").select(
        F.col("conv").alias("key"), "conv_id", F.col("conv_id").cast("string").alias("piece"))
    ends = store(digest_in_order(ends.repartition("key").sortWithinPartitions("key", "conv_id"), ","), "trie-ends")

    least, count = ids.agg(F.min("conv_id"), F.count("*")).first()
    saved, leaves, children = nodes.agg(F.sum("own"), childless, F.count_if(F.col("depth") == 0)).first()
    turnless = ends.where(F.col("key").isNull()).select("sha256").first()
    top = [(least, 0, None, count, children, leaves or 1, saved or 0, turnless and turnless[0])] if count else []
    below = totals.join(ends, F.col("ender") == F.col("key"), "left").select(
        F.col("conv").alias("conv_id"), F.col("depth") + 1, F.coalesce("parent", F.lit(least)), "n_convs", "n_children",
        "leaves", F.col("saved") - F.col("branch") + F.col("from_here"), "sha256")
    return spark.createDataFrame(top, TRIE_COLUMNS).union(below).fillna({"ends_sha256": hashlib.sha256().hexdigest()})
