"""A trie of conversations by their turns, to see how much of them starts alike."""

from __future__ import annotations

import hashlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.common import join_small, stage

# Bytes of a turn's id: a digest of its role and text, compared as a big-endian number.
WIDTH = 16

# Distinct conversations, and bytes of their keys, that one task's tree holds.
RANGE_KEYS, RANGE_BYTES = 50_000, 16 << 20

# Ids of one span of this width are written out together before they are hashed.
ID_SPAN = 1 << 16

NOTHING = hashlib.sha256(b"").hexdigest()

PARTIAL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
           "saved_tokens long, ends string, node string, parent string")


def common_length(a: bytes, b: bytes) -> int:
    """How many first bytes two keys share."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:  # they agree before `low` and differ before `high`
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


class Node:
    """A node of an adaptive radix tree.

    ``path`` holds the bytes that all keys below share after the byte that led
    here.  Up to 16 children are found by searching their bytes, up to 48 through
    a table of 256 slots, and more lie in such a table themselves.
    """

    __slots__ = ("path", "row", "size", "bytes", "children", "below")

    def __init__(self, path: bytes, row: int | None = None):
        self.path, self.row = path, row
        self.size, self.bytes, self.children = 4, bytearray(), []
        self.below = None  # totals of the subtree

    def child(self, byte: int) -> Node | None:
        if self.size == 256:
            return self.children[byte]
        at = self.bytes.find(byte) if self.size < 48 else self.bytes[byte] - 1
        return self.children[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add a child, or replace the one at ``byte``, in a larger layout if this one is full."""
        if self.size == 256:
            self.children[byte] = node
            return
        at = self.bytes.find(byte) if self.size < 48 else self.bytes[byte] - 1
        if at >= 0:
            self.children[at] = node
            return
        if len(self.children) == self.size:
            self.grow()
            return self.put(byte, node)
        self.children.append(node)
        if self.size < 48:
            self.bytes.append(byte)
        else:
            self.bytes[byte] = len(self.children)

    def grow(self) -> None:
        if self.size == 4:
            self.size = 16
        elif self.size == 16:
            slots = bytearray(256)
            for at, byte in enumerate(self.bytes):
                slots[byte] = at + 1
            self.size, self.bytes = 48, slots
        else:
            self.children = [self.children[at - 1] if at else None for at in self.bytes]
            self.size, self.bytes = 256, bytearray()

    def each(self):
        return [c for c in self.children if c is not None]


def insert(root: Node, key: bytes, row: int) -> None:
    """Add a key; ``row`` is what it stands for."""
    node, above, at = root, None, 0
    while True:
        shared = len(node.path) if key.startswith(node.path, at) else common_length(node.path, key[at:])
        if shared < len(node.path):  # the key leaves inside the path: cut it in two
            upper = Node(node.path[:shared])
            upper.put(node.path[shared], node)
            above.put(key[at - 1], upper)
            node.path = node.path[shared + 1:]
            node = upper
        at += shared
        if at == len(key):
            node.row = row
            return
        above, node, at = node, node.child(key[at]), at + 1
        if node is None:
            above.put(key[at - 1], Node(key[at:], row))
            return


def build(keys: list[bytes]) -> Node:
    """The tree of distinct keys."""
    root = Node(b"")
    for row, key in enumerate(keys):
        insert(root, key, row)
    return root


def prefix_names(key: bytes, turns: int) -> list[str]:
    """A name for each of the key's starts of 0 to ``turns`` turns, the same in every range."""
    digest, names = hashlib.md5(), []
    for depth in range(turns + 1):
        names.append(digest.hexdigest())
        digest.update(key[depth * WIDTH:(depth + 1) * WIDTH])
    return names


class RangeTrie:
    """The turns of one range of sorted distinct conversations, as rows that add up over all ranges.

    The first ``before`` turns of the first key also start the last key of the
    range before, and the first ``after`` turns of the last key start the next
    range; -1 means that there is no such range.  Those nodes are in several
    ranges: each counts its own members, and only the first range that has a
    node counts it as its parent's child.
    """

    def __init__(self, keys, first_ids, members, sizes, ends, before: int, after: int):
        self.keys, self.first_ids, self.members, self.sizes, self.ends = keys, first_ids, members, sizes, ends
        self.before, self.after = before, after
        self.upper, self.lower = prefix_names(keys[0], before), prefix_names(keys[-1], after)
        self.continued = after * WIDTH == len(keys[-1])  # the last key's children are in later ranges

    def seen(self, depth: int, rows: range) -> bool:
        """Whether an earlier range has the node at this depth over these rows."""
        return rows.start == 0 and depth <= self.before

    def name(self, depth: int, rows: range) -> str | None:
        """The node's name if several ranges have it."""
        if self.seen(depth, rows):
            return self.upper[depth]
        return self.lower[depth] if rows.stop == len(self.keys) and depth <= self.after else None

    def nodes(self):
        """One row per node, as ``PARTIAL`` says; only byte depths at which a turn ends make nodes."""
        root = build(self.keys)
        walk, order = [(root, -1)], []
        while walk:
            node, above = walk.pop()
            end = above + 1 + len(node.path)  # a node's bytes are the one that leads to it and its path
            order.append((node, above, end))
            walk += [(child, end) for child in node.each()]
        for node, above, end in reversed(order):  # from the leaves up
            node.below = self.totals(node, above, end)
        parents = {id(root): (None, None)}
        for node, _, _ in order:  # from the root down
            parent = parents.pop(id(node))
            first, rows, *_, found = node.below
            for depth, *totals in reversed(found):
                name = self.name(depth, rows)
                yield first, depth, parent[0], *totals, name, parent[1]
                parent = first, name
            for child in node.each():
                parents[id(child)] = parent

    def totals(self, node: Node, above: int, end: int):
        """A subtree's smallest member, rows, members, leaves, saved bytes, highest nodes, and the nodes in its own path."""
        below = [child.below for child in node.each()]
        here = [] if node.row is None else [node.row]
        rows = range(min(here + [b[1].start for b in below]), max([r + 1 for r in here] + [b[1].stop for b in below]))
        first = min([self.first_ids[r] for r in here] + [b[0] for b in below])
        members = sum(self.members[r] for r in here) + sum(b[2] for b in below)
        leaves, saved, tops = (sum(b[i] for b in below) for i in (3, 4, 5))
        if not below and not (self.continued and rows.stop == len(self.keys)):
            leaves = 1
        found, sizes, ends = [], self.sizes[rows.start], self.ends[node.row] if here else None
        for depth in range(end // WIDTH, above // WIDTH, -1):
            old = self.seen(depth, rows)
            if depth:
                saved += (members - (not old)) * sizes[depth - 1]
            found.append((depth, members, tops, leaves, saved, ends))
            tops, ends = int(not old), None
        return first, rows, members, leaves, saved, tops, found


def shared_turns(one: str, other: str) -> Column:
    """How many first turns the keys of two columns share; -1 if one is null."""
    @F.pandas_udf("int")
    def counted(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([-1 if x is None or y is None else common_length(x, y) // WIDTH for x, y in zip(a, b)], dtype="int32")
    return counted(one, other)


def _members_digests(chats: DataFrame) -> DataFrame:
    """For each key, by its digest ``name``: SHA-256 of its conversations' ids in order, comma-joined.

    Spans of ids are joined to text first, so a key that very many
    conversations share comes as few rows, which are hashed one after the other.
    """
    ids = F.array_sort(F.collect_list("conv_id"))
    spans = (chats.groupBy("name", F.floor(F.col("conv_id") / ID_SPAN).alias("span"))
             .agg(F.array_join(F.transform(ids, lambda i: i.cast("string")), ",").alias("ids")))

    def digests(batches):
        name = digest = None
        for batch in batches:
            out = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                if key != name:
                    if name is not None:
                        out.append((name, digest.hexdigest()))
                    name, digest = key, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.as_py().encode())
            yield pa.record_batch({"name": pa.array([n for n, _ in out], pa.string()), "ends": pa.array([e for _, e in out], pa.string())})
        if name is not None:
            yield pa.record_batch({"name": [name], "ends": [digest.hexdigest()]})

    return spans.repartition("name").sortWithinPartitions("name", "span").select("name", "ids").mapInArrow(
        digests, "name string, ends string")


def conversation_trie(turns: DataFrame, all_ids: DataFrame | None = None) -> DataFrame:
    """All distinct starts of conversations, as a tree of turns.

    ``turns`` has ``conv_id, turn, role, text``; ``all_ids`` may list further
    ``conv_id`` that have no turns.  A node of depth ``d`` is a distinct sequence
    of first ``d`` turns (role and text), its members are the conversations that
    start with it, and the root is the start without turns.

    Each turn becomes an id of ``WIDTH`` bytes and each conversation the key of
    its turns' ids.  Distinct keys are sorted into ranges of bounded size; each
    range is held in an adaptive radix tree with compressed paths.  However
    many conversations start alike, they so are many ranges, and the few nodes
    that several ranges share are added up at the end.

    Returns per node ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (text bytes that needn't be processed again: over the
    subtree, the node's members but one times the bytes of its last text) and
    ``ends_sha256`` of the members that end here.

    Turns go by their number, null first; turns of one number by their
    content.  Null roles and texts are empty; rows without a ``conv_id`` take no
    part; an empty table has no nodes.  One conversation's turn ids, about 40
    bytes each, are gathered in one task; texts aren't.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col("turn"), digest.alias("id"), F.octet_length(text).alias("size"))
    ids = turns.select("conv_id", turn.alias("turn"))
    if all_ids is not None:
        ids = ids.unionByName(all_ids.select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn")).alias("turns")  # skips the nulls of conversations without turns
    chats = ids.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(ordered)
    chats = chats.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.size").alias("sizes"))
    chats = stage(chats.withColumn("name", F.md5("key")), "conversation-keys")

    distinct = (chats.groupBy("name").agg(F.min("conv_id").alias("first_id"), F.count("*").alias("members"),
                                          F.any_value("key").alias("key"), F.any_value("sizes").alias("sizes"))
                .join(_members_digests(chats), "name").drop("name"))
    distinct = stage(distinct, "distinct-conversations")
    number, size = distinct.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("key")), F.lit(0))).first()
    ranges = max(-(-number // RANGE_KEYS), -(-size // RANGE_BYTES), 1)
    ranged = stage(distinct.repartitionByRange(ranges, "key").withColumn("part", F.spark_partition_id()), "conversation-ranges")

    # one row per range
    edges, order = ranged.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")), Window.orderBy("part")
    edges = edges.select("part", "first", "last", F.lag("last").over(order).alias("above"), F.lead("first").over(order).alias("next"))
    edges = stage(edges.select("part", shared_turns("above", "first").alias("before"), shared_turns("last", "next").alias("after")), "range-edges")

    def nodes(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        columns = [rows[name].to_pylist() for name in ("key", "first_id", "members", "sizes", "ends")]
        found = RangeTrie(*columns, rows["before"][0].as_py(), rows["after"][0].as_py()).nodes()
        names = [field.split()[0] for field in PARTIAL.split(", ")]
        text = {"ends", "node", "parent"}
        return pa.table({n: pa.array(c, pa.string() if n in text else pa.int64()) for n, c in zip(names, zip(*found))})

    found = stage(join_small(ranged, edges, ["part"], "inner").groupBy("part").applyInArrow(nodes, PARTIAL), "trie-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = found.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        *sums, F.max("ends").alias("ends"), F.max("parent").alias("parent"))
    shared = stage(shared, "shared-nodes")
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"))
    whole = found.where(F.col("node").isNull()).unionByName(shared)
    return join_small(whole, parents, ["parent"]).select(
        "conv_id", "depth", F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256"))
