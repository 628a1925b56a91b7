"""The prefix tree against a plain Python tree, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from souk.llm import conversation_trie
from souk.llm.conversation_trie import conversation_tree, numbered_turns, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, words string"  # two columns that clash with the operator's own
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(sequences):
    """All nodes, straight from the definitions."""
    members = defaultdict(list)
    for conv_id, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(len(m) == len(other) + 1 and m[:-1] == other for m in below)]
        words = [len(re.findall(r"[^\x20\x09-\x0D]+", other[-1][1])) if other else 0 for other in below]
        saved = sum((len(members[other]) - 1) * w for other, w in zip(below, words, strict=True))
        ends = ",".join(str(i) for i in sorted(i for i in ids if len(sequences[i]) == len(node)))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def sequences_of(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: [(role, text) for *_, role, text in sorted(t)] for conv_id, t in turns.items()}


def conversation_rows():
    rng = random.Random(11)
    texts = ["hello there", "what is\nthe time", "", None, "a b\tc", "word " * 3000]
    rows = [(conv, turn, rng.choice(["user", "assistant", None]) if rng.random() < 0.2 else "user", rng.choice(texts), "x", None) for conv in range(-5, 120) for turn in range(rng.randint(1, 5))]
    rows += [(1000 + k, turn, "user", f"turn {turn}", "x", None) for k in range(40) for turn in range(3)]  # many copies
    rows += [(7, None, "system", "no number", "x", None), (8, 0, "user", "a second turn 0", "x", None), rows[0], rows[0]]
    return rows


def test_equals_a_plain_tree(spark):
    rows = conversation_rows()
    tree = conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert tree.columns == COLUMNS
    found = [tuple(r) for r in tree.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_tree(sequences_of(rows))


def test_long_conversations_and_end_lists_in_blocks(spark, monkeypatch):
    """The same tree when every conversation and every end list is cut into many blocks."""
    monkeypatch.setattr(conversation_trie, "BLOCK_BITS", 1)
    monkeypatch.setattr(conversation_trie, "LIST_BITS", 2)
    rows = conversation_rows()
    found = {tuple(r) for r in conversation_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == plain_tree(sequences_of(rows))


def test_conversations_without_turns_and_empty_tables(spark):
    rows = [(1, 0, "user", "hi", "x", None)]
    turns, ids = numbered_turns(spark.createDataFrame(rows, SCHEMA)), spark.createDataFrame([(1,), (2,), (3,)], "conv_id long")
    assert {tuple(r) for r in prefix_tree(turns, ids).collect()} == plain_tree({1: [("user", "hi")], 2: [], 3: []})
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    assert conversation_tree(spark.createDataFrame([(None, 0, "user", "no conversation", "x", None)], SCHEMA)).count() == 0
