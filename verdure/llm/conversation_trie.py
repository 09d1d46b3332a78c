"""The prefix tree of conversations: which openings they share, and how much that saves.

Every turn has an id of fixed width, so a conversation is a string of bytes and
a shared opening a shared beginning. Conversations are sorted by these strings;
each task puts runs of them into an adaptive radix tree and gives out a
row for every turn-aligned depth. Runs that share an opening give the same node, so these rows are added up.
A node's subtree then is a range of the sorted conversations, and sums over it are
differences of running totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdure.llm.common import stored

LENGTH, DIGEST = 4, 16
WIDTH = LENGTH + DIGEST  #: bytes of a turn id: its text's code points, then a digest of role and text
BLOCK_BITS = 16  #: running totals are taken over so many places (as a power of two) at a time
ID_RANGE = 1024  #: ids of a node's own conversations are joined a range of so many numbers at a time
ROWS_OUT = 50_000


class Branches:
    """A tree node's children by byte. It starts with sorted places for 4, grows to 16, then to an index
    into 48, then to a place for each of the 256 bytes."""

    __slots__ = ("size", "bytes", "nodes")

    def __init__(self) -> None:
        self.size, self.bytes, self.nodes = 4, bytearray(), []

    def get(self, byte: int) -> Node | None:
        if self.size == 256:
            return self.nodes[byte]
        at = self.bytes.find(byte) if self.size <= 16 else self.bytes[byte] - 1
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add a child, or replace the one at ``byte``."""
        if self.size == 256:
            self.nodes[byte] = node
            return
        at = self.bytes.find(byte) if self.size <= 16 else self.bytes[byte] - 1
        if at >= 0:
            self.nodes[at] = node
            return
        if len(self.nodes) == self.size:
            self._grow()
            self.put(byte, node)
        elif self.size == 48:
            self.nodes.append(node)
            self.bytes[byte] = len(self.nodes)
        else:
            at = sum(b < byte for b in self.bytes)
            self.bytes.insert(at, byte)
            self.nodes.insert(at, node)

    def _grow(self) -> None:
        self.size = {4: 16, 16: 48, 48: 256}[self.size]
        if self.size == 48:
            index = bytearray(256)
            for at, byte in enumerate(self.bytes):
                index[byte] = at + 1
            self.bytes = index
        elif self.size == 256:
            self.nodes = [self.nodes[at - 1] if at else None for at in self.bytes]

    def __iter__(self) -> Iterator[Node]:
        order = (self.nodes[at - 1] for at in self.bytes if at) if self.size == 48 else self.nodes
        return (node for node in order if node)


class Node:
    """The bytes up to ``end`` of ``key``; those after the parent's end are its compressed path."""

    __slots__ = ("key", "end", "children", "count", "low", "first", "last")

    def __init__(self, key: bytes, end: int):
        self.key, self.end, self.children = key, end, Branches()
        self.count, self.low, self.first, self.last = 0, None, None, None

    def add(self, count: int, low: int, first: int, last: int) -> None:
        """Count conversations that begin with this node."""
        if self.count:
            low, first, last = min(self.low, low), min(self.first, first), max(self.last, last)
        self.count, self.low, self.first, self.last = self.count + count, low, first, last


def _agree(a: bytes, b: bytes, start: int, end: int) -> int:
    """How far two keys agree, between ``start`` (up to which they do) and ``end``."""
    if a[start:end] == b[start:end]:
        return end
    while end - start > 1:
        middle = (start + end) // 2
        if a[start:middle] == b[start:middle]:
            start = middle
        else:
            end = middle
    return start


class RadixTree:
    """Conversations by key. ``nodes`` gives a row for every shared or single opening of whole turns."""

    def __init__(self) -> None:
        self.root = Node(b"", 0)

    def insert(self, key: bytes, conversation: int, place: int) -> None:
        node = self.root
        while node.end < len(key):
            child = node.children.get(key[node.end])
            if child is None:
                child = Node(key, len(key))
                node.children.put(key[node.end], child)
            elif (end := _agree(key, child.key, node.end, min(len(key), child.end))) < child.end:
                split = Node(key, end)
                split.children.put(child.key[end], child)
                node.children.put(key[node.end], split)
                child = split
            node = child
        node.add(1, conversation, place, place)

    def nodes(self) -> Iterator[tuple]:
        """``node, parent, depth, chars, n_convs, conv_id, first, last`` of each, parents first."""
        order, above = [self.root], [None]
        for node in order:
            for child in node.children:
                order.append(child)
                above.append(node)
        for node, parent in zip(reversed(order), reversed(above)):
            if parent:
                parent.add(node.count, node.low, node.first, node.last)
        names = {id(self.root): (hashlib.sha256(), None)}
        if self.root.count:
            yield _name(hashlib.sha256()), None, 0, 0, self.root.count, self.root.low, self.root.first, self.root.last
        for node, parent in zip(order[1:], above[1:]):
            digest = names[id(parent)][0].copy()
            for depth in range(parent.end // WIDTH, node.end // WIDTH):
                turn, before = node.key[depth * WIDTH : (depth + 1) * WIDTH], _name(digest)
                digest.update(turn)
                chars = int.from_bytes(turn[:LENGTH], "big")
                yield _name(digest), before, depth + 1, chars, node.count, node.low, node.first, node.last
            names[id(node)] = (digest, node)


def _name(digest) -> bytes:
    return digest.digest()[:DIGEST]


def _node_name(key: Column) -> Column:
    return F.unhex(F.substring(F.sha2(key, 256), 1, 2 * DIGEST))


def turn_id(role: Column, text: Column) -> Column:
    """A turn's id; null counts as empty. Ids are equal if role and text are."""
    role, text = (F.coalesce(c.cast("string"), F.lit("")) for c in (role, text))
    digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text).cast("binary"), 256)
    return F.unhex(F.concat(F.lpad(F.hex(F.char_length(text)), 2 * LENGTH, "0"), F.substring(digest, 1, 2 * DIGEST)))


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``key``, its turns' ids in the order of ``turn`` (null first; equal ones by id)."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", turn_id(F.col("role"), F.col("text")).alias("id"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("known"), "turn", "id")))
    keys = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(ordered, lambda t: F.hex(t["id"])), "")).alias("key"))
    if conversations is None:
        return keys
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
    return keys.join(ids, "conv_id", "full").select("conv_id", F.coalesce("key", F.lit(b"")).alias("key"))


def _partial_nodes(keys: DataFrame) -> DataFrame:
    """The nodes of runs of sorted conversations; a run is one Arrow batch."""
    names = ["node", "parent", "depth", "chars", "n_convs", "conv_id", "first", "last"]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 6]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            tree = RadixTree()
            for key, conversation in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
                tree.insert(key, conversation, place)
                place += 1
            rows = []
            for row in tree.nodes():
                rows.append(row)
                if len(rows) == ROWS_OUT:
                    yield _batch(rows, names, types)
                    rows = []
            if rows:
                yield _batch(rows, names, types)

    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keys.repartitionByRange(parts, "key", "conv_id").sortWithinPartitions("key", "conv_id")
    return ordered.mapInArrow(run, "node binary, parent binary, depth long, chars long, n_convs long, conv_id long, first long, last long")


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _ends(keys: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: the digest of the ids, in ascending order, of the conversations that end there.

    Ids are joined a range at a time, and the digest takes these texts one after another, so a
    conversation with very many copies needs no more memory than others.
    """
    ranged = keys.select(_node_name(F.col("key")).alias("node"), F.floor(F.col("conv_id") / ID_RANGE).alias("range"), "conv_id")
    texts = ranged.groupBy("node", "range").agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if name == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield _batch(done, ["node", "ends_sha256"], [pa.binary(), pa.string()])
        if node is not None:
            yield _batch([(node, digest.hexdigest())], ["node", "ends_sha256"], [pa.binary(), pa.string()])

    return texts.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(run, "node binary, ends_sha256 string")


def _subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sum of each value over its subtree.

    A subtree is what first appears in its range of places, without the nodes above its top, which
    can only have appeared at the first place.
    """
    down = Window.partitionBy("first").orderBy(F.desc("depth"))
    own = nodes.select("node", "first", "last", *[F.sum(v).over(down).alias(v) for v in values])
    points = nodes.select(F.col("first").alias("place"), *values).unionByName(
        nodes.where("first < last").select(F.col("last").alias("place"), *[F.lit(0).cast("long").alias(v) for v in values])
    )
    points = points.groupBy("place").agg(*[F.sum(v).alias(v) for v in values]).withColumn("block", F.shiftright("place", BLOCK_BITS))
    inside = Window.partitionBy("block").orderBy("place")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # a row per block
    blocks = points.groupBy("block").agg(*[F.sum(v).alias(v) for v in values])
    blocks = blocks.select("block", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_before") for v in values])
    totals = points.select("place", "block", *[F.sum(v).over(inside).alias(v) for v in values]).join(blocks, "block")
    totals = stored(totals.select("place", *[(F.col(v) + F.col(f"{v}_before")).alias(v) for v in values]), "running-totals")
    start = totals.select(F.col("place").alias("first"), *[F.col(v).alias(f"{v}_start") for v in values])
    end = totals.select(F.col("place").alias("last"), *[F.col(v).alias(f"{v}_end") for v in values])
    spans = nodes.where("first < last").select("node", "first", "last").join(start, "first").join(end, "last")
    more = spans.select("node", *[(F.col(f"{v}_end") - F.col(f"{v}_start")).alias(f"{v}_more") for v in values])
    return own.join(more, "node", "left").select("node", *[(F.col(v) + F.coalesce(f"{v}_more", F.lit(0))).alias(v) for v in values])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of whole turns as a node, from the empty one at depth 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ids in ``conversations``
    count even without turns. Null role and text are empty, a null turn comes first, equal turn numbers are
    ordered by turn id, rows without ``conv_id`` take no part, repeated rows are turns of their own, and other columns are ignored.
    No conversations give no rows. A conversation's turn ids, 20 bytes each, lie in one row.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (code points that members share, summed over the subtree)
    and ``ends_sha256`` (of the ids, joined by commas, of the members that end here).
    """
    keys = stored(conversation_keys(turns, conversations), "conversation-keys")
    parts = stored(_partial_nodes(keys), "partial-nodes")
    merged = parts.groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("parent", "depth", "chars")],
        F.sum("n_convs").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("conv_id", "first")],
        F.max("last").alias("last"),
    )
    children = parts.select("node", "parent").distinct().groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(
        merged.join(children, "node", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars")),
        "nodes",
    )
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    sums = _subtree_sums(nodes, ["n_leaves", "saved_tokens"])
    return (
        nodes.drop("n_leaves", "saved_tokens")
        .join(above, "parent", "left")
        .join(sums, "node")
        .join(_ends(keys), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
