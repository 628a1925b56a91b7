"""The prefix tree of all conversations, from weighted distinct sequences.

Serving and training can share the work of equal openings; the tree tells how
much. Identical conversations collapse into one weighted sequence first, so the
tree costs what the distinct ones cost. A sequence that is no proper prefix of
another is a leaf. Turns travel as two 64-bit digests: a prefix is named by
the exclusive or of its turns' digests mixed with their positions, which
partial results give without gathering a conversation in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.components import saved

# Turn numbers that one window holds, and ids in one piece of an end list, as powers of two.
BLOCK_BITS, LIST_BITS = 10, 12

NODE = ["depth", "a", "b"]
WORD = r"[^\x20\x09-\x0D]+"


def _running(rows: DataFrame, number: str, order: list[Column], **totals: str) -> DataFrame:
    """Add running totals over each conversation: sums of a column, or exclusive ors as ``name="^column"``.

    Windows hold a block of turn numbers each, so a very long conversation
    spreads over tasks; later blocks then add what came before them.
    """
    rows = rows.withColumn("block", F.shiftright(F.col(number).cast("long"), BLOCK_BITS))
    inside = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    total = {name: F.bit_xor(column[1:]) if column[0] == "^" else F.sum(column) for name, column in totals.items()}
    blocks = rows.groupBy("conv_id", "block").agg(*[t.alias(name) for name, t in total.items()])
    again = {name: F.bit_xor(name) if column[0] == "^" else F.sum(name) for name, column in totals.items()}
    offsets = blocks.select("conv_id", "block", *[t.over(earlier).alias(f"{name}_before") for name, t in again.items()]).dropna()
    joined = rows.select("*", *[t.over(inside).alias(name) for name, t in total.items()]).join(offsets, ["conv_id", "block"], "left")
    for name, column in totals.items():
        before = F.coalesce(f"{name}_before", F.lit(0))
        joined = joined.withColumn(name, F.col(name).bitwiseXOR(before) if column[0] == "^" else F.col(name) + before).drop(f"{name}_before")
    return joined.drop("block")


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns as ``conv_id``, ``position`` (from 1), two digests ``k1`` and ``k2`` of role and text, and ``words``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns stand in order of ``turn``, null first, and those
    of equal number in order of role and text. A null role or text is an empty
    one; words are runs without ASCII white space. Rows without a ``conv_id``
    belong to no conversation and are left out.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *texts, F.lit(1).alias("one"))
    placed = _running(turns, "turn", [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")], position="one")
    digests = [F.xxhash64(F.lit(k), "role", "text").alias(f"k{k}") for k in (1, 2)]
    return placed.select("conv_id", "position", *digests, F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per sequence over its sorted pieces of the end list, which are read once and not kept."""
    current, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip([*current, digest.hexdigest()], [pa.int64()] * 3 + [pa.string()], strict=True)], [*NODE, "ends_sha256"])

    for batch in batches:
        for *node, ids in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"]), strict=True):
            if node == current:
                digest.update(b"," + ids.encode())
            else:
                if current:
                    yield row()
                current, digest = node, hashlib.sha256(ids.encode())
    if current:
        yield row()


def prefix_tree(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The nodes of the prefix tree over numbered turns.

    ``turns`` is as :func:`numbered_turns` returns it, positions without gaps;
    ``conv_ids`` (``conv_id``) names all conversations once, also those without
    a turn. Each distinct sequence of first turns is a node, down from the
    textless root; conversations that start with it are its members.

    Returns per node: ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (words that members after the first need not compute again,
    summed over its subtree) and ``ends_sha256`` (over the comma-joined ids of the
    conversations that end here, ascending). No conversation, no row.
    """
    mixed = [F.xxhash64("position", k).alias(m) for k, m in (("k1", "m1"), ("k2", "m2"))]
    turns = turns.select("conv_id", "position", "words", *mixed)

    # Identical conversations become one weighted sequence with a list of ends.
    whole = turns.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("m1").alias("a"), F.bit_xor("m2").alias("b"), F.sum("words").alias("total"))
    whole = conv_ids.select("conv_id").join(whole, "conv_id", "left").fillna(0)
    pieces = saved(
        whole.groupBy(*NODE, "total", F.shiftright("conv_id", LIST_BITS).alias("piece")).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
        )
    )
    sequences = pieces.groupBy(*NODE, "total").agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("weight"))
    ends = pieces.select(*NODE, "piece", "ids").repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInArrow(_end_digests, "depth long, a long, b long, ends_sha256 string")

    # Every prefix of the distinct sequences, the root included, with the words above it and its parent.
    chosen = turns.join(sequences.select("conv_id"), "conv_id", "left_semi")
    steps = _running(chosen, "position", [F.col("position")], a="^m1", b="^m2", through="words")
    steps = steps.select(
        "conv_id", F.col("position").alias("depth"), "a", "b", (F.col("through") - F.col("words")).alias("above"), F.col("a").bitwiseXOR(F.col("m1")).alias("up_a"), F.col("b").bitwiseXOR(F.col("m2")).alias("up_b")
    )
    zero = F.lit(0).cast("long")
    roots = sequences.select("conv_id", *[zero.alias(c) for c in (*NODE, "above")], *[F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")])
    prefixes = saved(steps.unionByName(roots))

    # A leaf is a sequence that no other continues.
    continued = prefixes.filter("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).distinct()
    leaves = sequences.join(continued, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    # Each node's words count once, with its smallest member; that one owns the nodes from some depth on.
    owners = prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.min("above").alias("above"))
    owned = owners.groupBy("conv_id").agg(F.min("above").alias("owned_from"))
    sequences = sequences.select("conv_id", "weight", "total").join(leaves, "conv_id", "left").join(owned, "conv_id", "left")
    repeated = F.col("weight") * (F.col("total") - F.col("above"))
    once = F.col("total") - F.greatest("above", F.coalesce("owned_from", "total"))
    nodes = saved(
        prefixes.join(sequences, "conv_id")
        .groupBy(*NODE)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("weight").alias("n_convs"),
            F.count("leaf").alias("n_leaves"),
            F.sum(repeated - once).alias("saved_tokens"),
            F.min("up_a").alias("up_a"),
            F.min("up_b").alias("up_b"),
        )
    )

    above = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    children = nodes.filter("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(children, NODE, "left").join(ends, NODE, "left").join(parents, ["depth", "up_a", "up_b"], "left")
    return tree.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", zero).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """The prefix tree of stored conversations: :func:`prefix_tree` over :func:`numbered_turns`."""
    return prefix_tree(saved(numbered_turns(conversations)), conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct())
