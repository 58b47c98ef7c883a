"""The trie of conversation openings: which conversations start with the same turns, and how far.

Each turn has an id of fixed width, so a conversation is a byte string. The strings are sorted over
the whole cluster, conversations with the same turns by conv_id, and every task builds an adaptive radix tree of
its stretch: single paths are compressed into one edge, and a node's layout grows with its children. Only byte depths
where a turn ends give nodes.

A node whose conversations all lie within one stretch is finished there. The others are on the path to
the first or last string of a stretch: at most two paths for each task. One pass over these few, in sorted order,
merges the parts of each node and closes it when the next path has left it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrecon.llm.staging import stage

TURN_BYTES = 16
#: Turns in one stretch, about.
STRETCH_TURNS = 200_000
#: Children up to which a node lists their first bytes, and up to which it has an index into a short list of them.
LISTED, INDEXED = 16, 48
NO_CHILD = 255
#: Rows sent on at a time.
BATCH = 10_000

_PART = "part int, place int, up int"
_FIGURES = "depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_STRETCH = f"{_PART}, {_FIGURES}, parent_conv_id long, ends_sha256 string, turn binary, words long, ends binary"
_MERGED = f"parts array<struct<{_PART.replace(' int', ': int')}>>, {_FIGURES}, ends_sha256 string"


class RadixNode:
    """A node of the radix tree: the bytes that lead to it, its children by first byte, and the conversations that end there."""

    __slots__ = ("path", "labels", "children", "ends")

    def __init__(self, path: bytes, ends: list[int]) -> None:
        self.path, self.ends = path, ends
        self.labels: bytearray | None = bytearray()
        self.children: list[RadixNode | None] = []

    def child(self, label: int) -> RadixNode | None:
        if self.labels is None:  # one place for every byte
            return self.children[label]
        if len(self.labels) <= LISTED:
            at = self.labels.find(label)
            return self.children[at] if at >= 0 else None
        at = self.labels[label]
        return self.children[at] if at != NO_CHILD else None

    def put(self, label: int, child: RadixNode) -> None:
        """Add a child, or replace the one with this label; the layout grows where it is full."""
        if self.labels is None:
            self.children[label] = child
            return
        at = self.labels.find(label) if len(self.labels) <= LISTED else self.labels[label]
        if at not in (-1, NO_CHILD):
            self.children[at] = child
            return
        if len(self.labels) == LISTED:
            index = bytearray([NO_CHILD]) * 256
            for place, known in enumerate(self.labels):
                index[known] = place
            self.labels = index
        if len(self.children) == INDEXED:
            every: list[RadixNode | None] = [None] * 256
            for known, place in enumerate(self.labels):
                if place != NO_CHILD:
                    every[known] = self.children[place]
            every[label] = child
            self.labels, self.children = None, every
            return
        if len(self.labels) < LISTED:
            self.labels.append(label)
        else:
            self.labels[label] = len(self.children)
        self.children.append(child)

    def sorted_children(self) -> list[RadixNode]:
        return sorted((child for child in self.children if child is not None), key=lambda child: child.path[0])


def insert(root: RadixNode, key: bytes, conv_id: int) -> None:
    node, at = root, 0
    while at < len(key):
        child = node.child(key[at])
        if child is None:
            node.put(key[at], RadixNode(key[at:], [conv_id]))
            return
        path = child.path
        if not key.startswith(path, at):
            shared = next((k for k, (a, b) in enumerate(zip(path, key[at : at + len(path)], strict=False)) if a != b), len(key) - at)
            upper = RadixNode(path[:shared], [])
            child.path = path[shared:]
            upper.put(child.path[0], child)
            node.put(key[at], upper)
            child = upper
        node, at = child, at + len(child.path)
    node.ends.append(conv_id)


def _joined(ends: list[int]) -> bytes:
    return ",".join(map(str, ends)).encode()


class Stretch:
    """The nodes of one task's tree in preorder, one entry each in every list; ``up`` is a node's parent."""

    def __init__(self, root: RadixNode) -> None:
        self.up, self.depth, self.turn, self.ends = [-1], [0], [b""], [root.ends]
        waiting = [(child, 0, b"") for child in reversed(root.sorted_children())]
        while waiting:
            node, parent, begun = waiting.pop()
            path = begun + node.path
            for at in range(0, len(path) - TURN_BYTES + 1, TURN_BYTES):
                self.up.append(parent)
                self.depth.append(self.depth[parent] + 1)
                self.turn.append(path[at : at + TURN_BYTES])
                self.ends.append([])
                parent = len(self.up) - 1
            begun = path[len(path) - len(path) % TURN_BYTES :]
            if node.ends:
                self.ends[parent] = node.ends
            waiting += [(child, parent, begun) for child in reversed(node.sorted_children())]

    def open_nodes(self) -> set[int]:
        """Nodes that neighbouring stretches may share: those on the way to the first and to the last string."""
        found = set()
        for node in (next(k for k, ends in enumerate(self.ends) if ends), len(self.up) - 1):
            while node >= 0:
                found.add(node)
                node = self.up[node]
        return found

    def table(self, part: int, words: dict[bytes, int]) -> pa.Table:
        """Figures of each node. Those of open nodes leave out their open children, which are added when both are merged."""
        size, open_nodes = len(self.up), self.open_nodes()
        convs, least, children, leaves, saved = [0] * size, [None] * size, [0] * size, [0] * size, [0] * size
        for k in range(size - 1, -1, -1):
            if self.ends[k]:
                convs[k] += len(self.ends[k])
                least[k] = min(self.ends[k][0], self.ends[k][0] if least[k] is None else least[k])
            if k in open_nodes:
                continue
            leaves[k] = leaves[k] or 1
            saved[k] += (convs[k] - 1) * words[self.turn[k]]
            parent = self.up[k]
            convs[parent] += convs[k]
            least[parent] = least[k] if least[parent] is None else min(least[parent], least[k])
            children[parent] += 1
            leaves[parent] += leaves[k]
            saved[parent] += saved[k]
        shared = [k in open_nodes for k in range(size)]
        columns = {
            "part": [part] * size, "place": range(size), "up": self.up, "depth": self.depth, "conv_id": least, "n_convs": convs,
            "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
            "parent_conv_id": [None if parent in open_nodes or parent < 0 else least[parent] for parent in self.up],
            "ends_sha256": [None if s else hashlib.sha256(_joined(ends)).hexdigest() for s, ends in zip(shared, self.ends, strict=True)],
            "turn": [turn if s else None for s, turn in zip(shared, self.turn, strict=True)],
            "words": [words.get(turn, 0) if s else None for s, turn in zip(shared, self.turn, strict=True)],
            "ends": [_joined(ends) if s else None for s, ends in zip(shared, self.ends, strict=True)],
        }
        return pa.table({name: pa.array(columns[name], _arrow_type(kind)) for name, kind in (column.split() for column in _STRETCH.split(", "))})


def _arrow_type(kind: str) -> pa.DataType:
    return {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind]


def _build_stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one task's sorted conversations: conv_id, key and the words of each turn."""
    root, words = RadixNode(b"", []), {}
    for batch in batches:
        for conv_id, key, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            insert(root, key, conv_id)
            for k, count in enumerate(counts):
                words[key[TURN_BYTES * k : TURN_BYTES * (k + 1)]] = count
    if root.ends or root.children:
        yield from Stretch(root).table(TaskContext.get().partitionId(), words).to_batches(BATCH)


class OpenNode:
    """A node whose parts are being merged."""

    __slots__ = ("turn", "words", "parts", "conv_id", "figures", "digest", "ended")

    def __init__(self, turn: bytes, words: int) -> None:
        self.turn, self.words = turn, words
        self.parts: list[dict] = []
        self.conv_id: int | None = None
        self.figures = [0, 0, 0, 0]  # conversations, children, leaves, saved tokens
        self.digest, self.ended = hashlib.sha256(), False

    def add(self, conv_id: int | None, figures: list[int]) -> None:
        if conv_id is not None:
            self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.figures = [a + b for a, b in zip(self.figures, figures, strict=True)]

    def add_ends(self, ends: bytes) -> None:
        if ends:
            self.digest.update(b"," + ends if self.ended else ends)
            self.ended = True


def _merge_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finished figures of the nodes that stretches share, from their parts in sorted order."""
    path: list[OpenNode] = []
    finished: list[dict] = []

    def close(depth: int) -> None:
        while len(path) > depth:
            node = path.pop()
            convs, children, leaves, saved = node.figures
            leaves, saved = leaves or 1, saved + (convs - 1) * node.words
            if path:
                path[-1].add(node.conv_id, [convs, 1, leaves, saved])
            finished.append({
                "parts": node.parts, "depth": len(path), "conv_id": node.conv_id, "n_convs": convs, "n_children": children,
                "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": node.digest.hexdigest(),
            })

    kinds = {name: _arrow_type(kind) for name, kind in (column.split() for column in f"{_FIGURES}, ends_sha256 string".split(", "))}
    schema = pa.schema({"parts": pa.list_(pa.struct([("part", pa.int32()), ("place", pa.int32()), ("up", pa.int32())])), **kinds})
    for batch in batches:
        for row in batch.to_pylist():
            depth = row["depth"]
            if len(path) <= depth or path[depth].turn != row["turn"]:
                close(depth)
                path.append(OpenNode(row["turn"], row["words"]))
            node = path[depth]
            node.parts.append({name: row[name] for name in ("part", "place", "up")})
            node.add(row["conv_id"], [row[name] for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
            node.add_ends(row["ends"])
        if len(finished) >= BATCH:
            yield pa.RecordBatch.from_pylist(finished, schema)
            finished.clear()
    close(0)
    yield pa.RecordBatch.from_pylist(finished, schema)


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turn ids in one byte string, ``key``, and the words of each turn."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.struct(
        F.col("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("id"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    listed = rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.words").alias("words"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations, from the root without turns to every distinct sequence of first turns.

    ``turns`` has conv_id, turn, role and text. A conversation's turns are ordered by turn (null first;
    equal ones in a fixed order); null roles and texts count as empty and rows without conv_id are left out. ``conversations`` may
    name further ones, by conv_id, that have no turns and end at the root.

    A node's members are the conversations that start with its turns. Returns for each node conv_id
    (smallest member), depth, parent_conv_id (the parent's conv_id; null for the root), n_convs (members), n_children, n_leaves (nodes
    without children below it, itself included), saved_tokens (over the nodes below it, itself included, the words of the last
    turn once for each member but the first) and ends_sha256 (SHA-256 of the conv_ids, in order and comma-joined, of members
    without further turns). No conversations give no nodes.
    """
    keys = stage(conversation_keys(turns, conversations))
    size = keys.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    stretches = stage(
        keys.repartitionByRange(-(-size // STRETCH_TURNS) or 1, "key", "conv_id").sortWithinPartitions("key", "conv_id")
        .select("conv_id", "key", "words").mapInArrow(_build_stretch, _STRETCH)
    )
    # Two paths for each task, read in order by a single one.
    shared = stretches.where("turn IS NOT NULL").select(*(column.split()[0] for column in f"{_PART}, {_FIGURES}, turn binary, words long, ends binary".split(", ")))
    merged = stage(shared.repartition(1).sortWithinPartitions("part", "place").mapInArrow(_merge_open, _MERGED))
    figures = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = merged.select(F.explode("parts").alias("of"), F.col("conv_id").alias("parent_conv_id")).select(
        F.col("of.part").alias("part"), F.col("of.place").alias("up"), "parent_conv_id"
    )
    own = stretches.where("turn IS NULL")
    below = own.where("parent_conv_id IS NULL").select("part", "up", *figures).unionByName(
        merged.select(F.col("parts")[0]["part"].alias("part"), F.col("parts")[0]["up"].alias("up"), *figures)
    )
    columns = [*figures[:2], "parent_conv_id", *figures[2:]]
    return own.where("parent_conv_id IS NOT NULL").select(*columns).unionByName(below.join(parents, ["part", "up"], "left").select(*columns))
