"""Prefix tree over conversations: which openings they share, and what sharing them saves.

Every turn gets an id of 16 bytes, the digest of its role and text, so that a
conversation is a key of fixed-width ids.  Spark sorts the keys over all partitions,
and each partition puts its own into an adaptive radix tree, whose nodes grow from 4
to 256 branches and hold unbranched stretches of a key as one piece.  Only depths
that end a turn are nodes of the result.

A node whose conversations lie in several partitions has a part in each.  Knowing the
last key before its own and the first one after, a partition counts its part of such
nodes so that the parts add up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from ridgeline.session import cut_lineage

ID_BYTES = 16
# Turns and conversations that one tree holds on average.
TREE_TURNS = 100_000


class SortedBranches:
    """Up to 4 or 16 branches: their first bytes in order, beside their nodes."""

    def __init__(self, size: int):
        self.size, self.bytes, self.nodes = size, bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.nodes[at] = node
        else:
            self.bytes.insert(at, byte)
            self.nodes.insert(at, node)

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.bytes, self.nodes)

    def __len__(self) -> int:
        return len(self.nodes)


class IndexedBranches:
    """Up to 48 branches: a table from byte to slot; 0 is no branch."""

    size = 48

    def __init__(self) -> None:
        self.slots, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        slot = self.slots[byte]
        return self.nodes[slot - 1] if slot else None

    def put(self, byte: int, node: Node) -> None:
        if self.slots[byte]:
            self.nodes[self.slots[byte] - 1] = node
        else:
            self.nodes.append(node)
            self.slots[byte] = len(self.nodes)

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, self.nodes[slot - 1]) for byte, slot in enumerate(self.slots) if slot)

    def __len__(self) -> int:
        return len(self.nodes)


class DirectBranches:
    """A node for each of the 256 bytes."""

    size = 256

    def __init__(self) -> None:
        self.nodes: list[Node | None] = [None] * 256
        self.held = 0

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> None:
        self.held += self.nodes[byte] is None
        self.nodes[byte] = node

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node is not None)

    def __len__(self) -> int:
        return self.held


_NEXT_LAYOUT: dict[int, Callable] = {4: lambda: SortedBranches(16), 16: IndexedBranches, 48: DirectBranches}


class Node:
    """The stretch of key that leads here from the node above, the conversations that end here, and the branches."""

    __slots__ = ("path", "ends", "branches")

    def __init__(self, path: bytes):
        self.path, self.ends, self.branches = path, [], SortedBranches(4)

    def attach(self, node: Node) -> None:
        byte = node.path[0]
        if len(self.branches) == self.branches.size and self.branches.get(byte) is None:
            wider = _NEXT_LAYOUT[self.branches.size]()
            for held, below in self.branches.items():
                wider.put(held, below)
            self.branches = wider
        self.branches.put(byte, node)


def shared_bytes(a: bytes, b: bytes) -> int:
    """Length of the longest common start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


class RadixTree:
    """Adaptive radix tree from keys to the conversations that have them."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def add(self, key: bytes, conv_id: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            below = node.branches.get(key[at])
            if below is None:
                below = Node(key[at:])
                node.attach(below)
                node = below
                break
            path = below.path
            if not key.startswith(path, at):
                shared = shared_bytes(path, key[at : at + len(path)])
                fork = Node(path[:shared])
                below.path = path[shared:]
                fork.attach(below)
                node.attach(fork)
                below = fork
            node, at = below, at + len(below.path)
        node.ends.append(conv_id)

    def turn_nodes(self) -> Iterator[tuple[int, bytes, list[int]]]:
        """(index of the node above or -1, id of the last turn, conversations that end here), parents first."""
        count = 0
        waiting = [(self.root, -1, b"")]
        while waiting:
            node, above, begun = waiting.pop()
            path = begun + node.path
            turns = [path[i : i + ID_BYTES] for i in range(0, len(path), ID_BYTES)]
            begun = turns.pop() if turns and len(turns[-1]) < ID_BYTES else b""
            if node is self.root:
                turns = [b""]
            for i, turn in enumerate(turns, 1):
                yield above, turn, node.ends if i == len(turns) and not begun else []
                above, count = count, count + 1
            waiting += [(below, above, begun) for _, below in node.branches.items()]


_NODE_FIELDS = (
    "part int, open binary, open_parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ends_sha256 string, ends string"
)


def _digest(key: bytes) -> bytes:
    return hashlib.md5(key, usedforsecurity=False).digest()


def _tree_rows(rows: list[tuple], part: int, before: int, after: int) -> pa.RecordBatch:
    """The nodes of one partition's tree.

    The first key shares ``before`` turns with the key before it, the last one ``after``
    turns with the key after it: these nodes, and the root, are ``open`` and go on there.
    """
    tree, chars = RadixTree(), {b"": 0}
    for conv_id, key, sizes in rows:
        tree.add(key, conv_id)
        for i, size in enumerate(sizes):
            chars[key[i * ID_BYTES : (i + 1) * ID_BYTES]] = size
    first, last = rows[0][1], rows[-1][1]
    nodes = list(tree.turn_nodes())
    n = len(nodes)
    depth, on_first, on_last = [0] * n, [True] * n, [True] * n
    opened: list[bytes | None] = [None] * n
    for i, (above, turn, _) in enumerate(nodes):
        if above >= 0:
            d = depth[i] = depth[above] + 1
            own = slice((d - 1) * ID_BYTES, d * ID_BYTES)
            on_first[i] = on_first[above] and first[own] == turn
            on_last[i] = on_last[above] and last[own] == turn
        d = depth[i]
        if d == 0 or (on_first[i] and d <= before) or (on_last[i] and d <= after):
            opened[i] = _digest((last if on_last[i] else first)[: d * ID_BYTES])
    convs = [len(node[2]) for node in nodes]
    least = [min(node[2], default=None) for node in nodes]
    children, inner, leaves, saved = [0] * n, [False] * n, [0] * n, [0] * n
    for i in range(n - 1, -1, -1):
        above, turn, _ = nodes[i]
        seen_before = on_first[i] and depth[i] <= before
        goes_on = on_last[i] and depth[i] <= after
        leaves[i] += not inner[i] and not goes_on
        saved[i] += (convs[i] - (not seen_before)) * chars[turn]
        if above >= 0:
            convs[above] += convs[i]
            least[above] = least[i] if least[above] is None else min(least[above], least[i])
            inner[above] = True
            children[above] += not seen_before
            leaves[above] += leaves[i]
            saved[above] += saved[i]
    above = [node[0] for node in nodes]
    ends = [",".join(map(str, node[2])) for node in nodes]
    return pa.record_batch(
        {
            "part": pa.array([part] * n, pa.int32()),
            "open": pa.array(opened, pa.binary()),
            "open_parent": pa.array([opened[a] if a >= 0 else None for a in above], pa.binary()),
            "conv_id": pa.array(least, pa.int64()),
            "depth": pa.array(depth, pa.int64()),
            "parent_conv_id": pa.array([least[a] if a >= 0 else None for a in above], pa.int64()),
            "n_convs": pa.array(convs, pa.int64()),
            "n_children": pa.array(children, pa.int64()),
            "n_leaves": pa.array(leaves, pa.int64()),
            "saved_tokens": pa.array(saved, pa.int64()),
            "ends_sha256": pa.array([hashlib.sha256(e.encode()).hexdigest() if o is None else None for e, o in zip(ends, opened)], pa.string()),
            "ends": pa.array([e if o else None for e, o in zip(ends, opened)], pa.string()),
        }
    )


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, place = [], None
    for batch in batches:
        for conv_id, key, sizes, *place in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "key", "sizes", "part", "before", "after"))):
            rows.append((conv_id, key, sizes))
    if rows:
        yield _tree_rows(rows, *place)


@arrow_udf(T.LongType())
def _shared_turns(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whole turns that two keys start with; -1 if one is null."""
    return pa.array([shared_bytes(x, y) // ID_BYTES if x is not None and y is not None else -1 for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int64())


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which come in parts in ascending order."""
    node, digest = None, None
    out = lambda: pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["open", "ends_sha256"])
    for batch in batches:
        for own, ends in zip(batch.column("open").to_pylist(), batch.column("ends").to_pylist()):
            if own != node:
                if digest:
                    yield out()
                node, digest = own, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if digest:
        yield out()


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, key, sizes): each conversation's turn ids in order, and the code points of their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), role, text)
    turn_id = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    placed = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.struct(F.row_number().over(order).alias("at"), turn_id.alias("id"), F.length(text).alias("size")).alias("turn")
    )
    if conversations is not None:
        placed = placed.unionByName(conversations.select("conv_id").filter(F.col("conv_id").isNotNull()), allowMissingColumns=True)
    kept = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    key = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), ""))
    return kept.select("conv_id", key.alias("key"), F.col("turns.size").alias("sizes"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, tree_turns: int = TREE_TURNS) -> DataFrame:
    """One row for each distinct start of the conversations, from the empty one on.

    ``turns`` has conv_id, turn, role and text; a conversation's turns are taken by
    ``turn``, null first, ties by role and text.  ``conversations`` may name further
    conversations, which have no turns.  A null role or text is empty, rows without a
    conv_id are left out, repeated rows are turns of their own, other columns are
    ignored, and without conversations there are no nodes.

    ``conv_id`` is the smallest conversation that starts so, ``depth`` the number of
    turns and ``parent_conv_id`` the ``conv_id`` of the start one turn shorter (null at
    depth 0).  ``n_convs`` counts the conversations that start so, ``n_children`` the
    different next turns and ``n_leaves`` the starts below, itself included, that nothing
    continues.  ``saved_tokens`` is the number of characters that need not be read again
    if every start at or below this one is kept: characters of its last turn times
    further conversations.  ``ends_sha256`` is the digest of the ascending ids of the
    conversations that end here.
    """
    keys = cut_lineage(conversation_keys(turns, conversations))
    total = keys.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ordered = keys.repartitionByRange(max(1, -(-total // tree_turns)), "key", "conv_id").sortWithinPartitions("key", "conv_id")
    ordered = cut_lineage(ordered.withColumn("part", F.spark_partition_id()))
    # One row per partition, so the table is small at every size.
    edge = Window.orderBy("part")
    edges = ordered.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    edges = edges.select("part", "first", "last", F.lag("last").over(edge).alias("earlier"), F.lead("first").over(edge).alias("later"))
    edges = edges.select("part", _shared_turns("first", "earlier").alias("before"), _shared_turns("last", "later").alias("after"))
    # A broadcast join leaves the sorted partitions as they are.
    nodes = cut_lineage(ordered.join(F.broadcast(edges), "part").mapInArrow(_plant, _NODE_FIELDS))

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    parts = nodes.filter(F.col("open").isNotNull())
    listed = parts.filter("ends != ''").select("open", "part", "ends").repartition("open").sortWithinPartitions("open", "part")
    listed = listed.mapInArrow(_hash_in_order, "open binary, ends_sha256 string")
    whole = parts.groupBy("open").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("open_parent").alias("open_parent"), *[F.sum(c).alias(c) for c in sums]
    )
    whole = cut_lineage(whole.join(listed, "open", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
    fields = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    smallest = whole.select(F.col("open").alias("open_parent"), F.col("conv_id").alias("parent_conv_id"))
    upper = whole.join(smallest, "open_parent", "left").select(fields)
    # A common node has children in many partitions; they look for it within their own.
    smallest = parts.select("part", F.col("open").alias("open_parent")).join(smallest, "open_parent")
    lower = nodes.filter(F.col("open").isNull()).withColumnRenamed("parent_conv_id", "own_parent").join(smallest, ["part", "open_parent"], "left")
    return upper.unionByName(lower.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "own_parent")).select(fields))
