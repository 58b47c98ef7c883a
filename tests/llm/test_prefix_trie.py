"""The trie of conversation openings against one built from every prefix. All chat turns here are made up for the test."""

import hashlib
import random
import re

import pytest

from catchrecon.llm import prefix_trie
from catchrecon.llm.prefix_trie import RadixNode, insert, prefix_nodes

TURNS = "conv_id long, turn long, role string, text string, words string"


def brute_force(conversations):
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
        ends.setdefault(turns, []).append(conv_id)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    parents = {node[:-1] for node in members if node}

    def saved(node):
        return (len(members[node]) - 1) * len(re.findall(r"[^ \t-\r]+", node[-1][1])) if node else 0

    rows = [
        (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
         sum(len(other) == len(node) + 1 for other in below[node]), sum(other not in parents for other in below[node]), sum(map(saved, below[node])),
         hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
        for node in members
    ]
    return sorted(rows, key=str)


@pytest.mark.parametrize("stretch", [5, 60, 100_000])
def test_nodes_equal_brute_force(spark, monkeypatch, stretch):
    monkeypatch.setattr(prefix_trie, "STRETCH_TURNS", stretch)
    draw = random.Random(4)
    conversations = {k: tuple((draw.choice(["user", ""]), draw.choice(["a b", "c", " ", "d e f"])) for _ in range(draw.randrange(6))) for k in range(-3, 150)}
    conversations |= {k: (("user", "hello there"), ("assistant", "how can I help")) for k in range(200, 320)}
    conversations[400] = tuple(("user", "again and again") for _ in range(300))
    rows = [(c, t, r or None, x, "extra") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)] + [(None, 0, "user", "lost", "")]
    named = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    found = prefix_nodes(spark.createDataFrame(rows, TURNS).repartition(5), named)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(conversations)


def test_turns_without_number_come_first(spark):
    rows = [(1, 2, "user", "second", ""), (1, None, "user", "first", ""), (2, 0, "user", "first", ""), (2, 1, None, None, ""), (3, 0, "", "", "")]
    found = {(row.conv_id, row.depth): row.n_convs for row in prefix_nodes(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {(1, 0): 3, (1, 1): 2, (1, 2): 1, (2, 2): 1, (3, 1): 1}
    assert prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0


def test_layouts_hold_any_number_of_children():
    for count in (1, 16, 17, 48, 49, 256):
        root, order = RadixNode(b"", []), random.Random(count).sample(range(256), count)
        for byte in order:
            insert(root, bytes([byte]) * 3, byte)
            insert(root, bytes([byte]) * 2, -byte)
        assert [child.path[0] for child in root.sorted_children()] == sorted(order)
        assert all(root.child(byte).ends == [-byte] and root.child(byte).child(byte).ends == [byte] for byte in order)
        assert count == 256 or root.child(next(b for b in range(256) if b not in order)) is None
