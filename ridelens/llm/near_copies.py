"""Near-duplicate documents by SimHash fingerprints and a trie self-join."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.common import drop_kept, join_small, stage, text_bytes
from ridelens.operators.graph import bipartite_components

# Fingerprints that are compared in one group, on average; a group of more than twice as many is sliced.
GROUP = 1 << 18

# Two trie nodes are compared leaf by leaf once neither holds more fingerprints than this.
LEAF = 8

# A group found by one task is returned as a tree in which no fingerprint has more children than this.
FANOUT = 32

# Node or leaf pairs worked on at once.
STEP = 1 << 19


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of word shingles: a bit is set if more than half the shingle hashes set it.

    Only A-Z are lower-cased.  Hashes are XXH64 with seed 42 over the words
    joined by one space.  Fewer words than a shingle make one; none give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts, ends[width - 1:].tolist())), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):  # big-endian, so the bits come out highest first
        bits = np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """SimHash of a binary text column, as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        drop_kept()
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")
    return hashed(text)


class Links:
    """Connected groups among fingerprints, as links arrive."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def roots(self, i):
        """The current group of each index."""
        at = self.label[i]
        while not np.array_equal(up := self.label[at], at):
            at = up
        self.label[i] = at
        return at

    def add(self, a, b):
        while len(a):
            a, b = self.roots(a), self.roots(b)
            open_ = a != b
            a, b = a[open_], b[open_]
            np.minimum.at(self.label, np.maximum(a, b), np.minimum(a, b))


def trie_join(left: np.ndarray, right: np.ndarray, distance: int, depth: int, link) -> None:
    """Report index pairs of two sorted arrays whose first ``depth`` bits are equal and that differ in at most ``distance``.

    Each array is the leaves of a binary trie, a node being a range of it.
    Pairs of nodes are walked down together from ``depth``: children with equal
    bits keep the pair's error budget, others lose one, and pairs without
    budget or members are dropped.  The walk is depth-first in steps of bounded
    size.  ``link(i, j)`` gets arrays of indexes.
    """
    same = left is right
    above = lambda values: values >> np.uint64(63 - depth) >> np.uint64(1)
    prefix, a0, members = np.unique(above(left), return_index=True, return_counts=True)
    b0, b1 = (np.searchsorted(above(right), prefix, side) for side in ("left", "right"))
    start = np.stack([a0, a0 + members, b0, b1, np.full(len(a0), distance), np.full(len(a0), depth)])
    stack = [start[:, b1 - b0 > int(same)]]
    while stack:
        nodes = stack.pop()
        if nodes.shape[1] > STEP:
            stack += [nodes[:, STEP:], nodes[:, :STEP]]
            continue
        a0, a1, b0, b1, budget, level = nodes
        small = ((a1 - a0 <= LEAF) & (b1 - b0 <= LEAF)) | (level == 64)
        if small.any():
            _compare(left, right, nodes[:4, small], distance, same, link)
            a0, a1, b0, b1, budget, level = nodes[:, ~small]
        if not len(a0):
            continue
        bit = np.uint64(1) << (63 - level).astype(np.uint64)
        am, bm = _middle(left, a0, a1, bit), _middle(right, b0, b1, bit)
        children = np.concatenate([
            np.stack([a0, am, b0, bm, budget, level + 1]), np.stack([am, a1, bm, b1, budget, level + 1]),
            np.stack([a0, am, bm, b1, budget - 1, level + 1]), np.stack([am, a1, b0, bm, budget - 1, level + 1])], axis=1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] >= 0)
        if same:  # of two mirrored pairs one is enough
            alive &= children[0] <= children[2]
        if alive.any():
            stack.append(children[:, alive])


def _middle(values, lo, hi, bit):
    """First index in each range ``lo..hi`` whose value has ``bit`` set."""
    prefix = values[lo] & ~(bit | (bit - np.uint64(1)))
    return np.clip(np.searchsorted(values, prefix | bit), lo, hi)


def _compare(left, right, ranges, distance, same, link):
    """Compare all members of small range pairs."""
    a0, a1, b0, b1 = ranges
    wide = b1 - b0
    pairs = (a1 - a0) * wide
    for i in range(0, len(a0), STEP // (LEAF * LEAF) or 1):
        cut = slice(i, i + (STEP // (LEAF * LEAF) or 1))
        owner = np.repeat(np.arange(len(a0))[cut], pairs[cut])
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(pairs[cut]) - pairs[cut], pairs[cut])
        x, y = a0[owner] + inside // wide[owner], b0[owner] + inside % wide[owner]
        near = np.bitwise_count(left[x] ^ right[y]) <= distance
        if same:
            near &= x < y
        if near.any():
            link(x[near], y[near])


def group_trees(label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each member of a group of two or more with its parent in the group's tree; parents also with themselves."""
    order = np.argsort(label, kind="stable")
    starts, sizes = np.unique(label[order], return_index=True, return_counts=True)[1:]
    first = np.repeat(starts, sizes)
    rank = np.arange(len(label)) - first
    member, center = order[rank > 0], order[(first + (rank - 1) // FANOUT)[rank > 0]]
    parents = np.unique(center)
    return np.concatenate([member, parents]), np.concatenate([center, parents])


def pieces(distance: int) -> list[tuple[int, int]]:
    """Cut 64 bits into ``distance`` + 2 pieces of like width, at least three: the lowest bit and the width of each."""
    number = max(3, distance + 2)
    edges = [64 * i // number for i in range(number + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def bits_first(values: np.ndarray, order) -> np.ndarray:
    """The values with their pieces put in another order, the first one highest."""
    moved = np.zeros_like(values)
    for low, width in order:
        moved = moved << np.uint64(width) | values >> np.uint64(low) & np.uint64((1 << width) - 1)
    return moved


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links among distinct fingerprints that keep every group connected: ``member, center``.

    The bits are cut into two pieces more than may differ, so near fingerprints
    agree in two pieces at least.  For each two pieces, those that agree in them
    meet in one task, which walks the trie below these bits.  So a fingerprint
    is sent as often at every size of the table: 15 times for a distance of 4.
    Where very many agree, they are sliced, and each two slices meet.  A task
    unites what it finds and returns each group as a tree, so a dense group
    costs a row per member, not per pair, and no center has many members.
    """
    total, cuts = prints.count(), pieces(distance)
    masks = [((1 << width) - 1) << low for low, width in cuts]
    chosen = list(combinations(range(len(cuts)), 2))
    parts = max(4, total // GROUP)
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    part = [F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(signed(masks[i] | masks[j])).cast("long"))), F.lit(parts)).cast("int")
            for i, j in chosen]
    sent = prints.select("fingerprint", F.posexplode(F.array(*part)).alias("pair", "part"))
    crowded = sent.groupBy("pair", "part").count().where(F.col("count") > 2 * GROUP)
    crowded = stage(crowded.select("pair", "part", F.ceil(F.col("count") / GROUP).cast("int").alias("slices")), "crowded-groups")
    sent = join_small(sent, crowded, ["pair", "part"]).withColumn("slices", F.coalesce("slices", F.lit(1)))
    sent = sent.withColumn("slice", F.pmod(F.xxhash64("fingerprint", F.lit("slice")), "slices").cast("int"))
    sent = sent.select("*", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other"))
    sent = sent.select("fingerprint", "pair", "part", "slice", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"))

    def compare(rows: pa.Table) -> pa.Table:
        i, j = chosen[rows["pair"][0].as_py()]
        order = [cuts[i], cuts[j], *[cut for k, cut in enumerate(cuts) if k not in (i, j)]]
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        is_low = rows["slice"].to_numpy() == rows["low"].to_numpy()
        moved = bits_first(values, order)
        ranks = [np.flatnonzero(side)[np.argsort(moved[side])] for side in (is_low, ~is_low)]
        low, high = moved[ranks[0]], moved[ranks[1]]
        others = ranks[0] if rows["low"][0] == rows["high"][0] else ranks[1]
        links = Links(len(values))

        def link(a, b):
            a, b = ranks[0][a], others[b]
            differ = values[a] ^ values[b]
            # pairs that agree in earlier pieces too are linked where those meet
            new = np.all([differ & np.uint64(masks[k]) != 0 for k in range(j) if k != i] or [differ == differ], axis=0)
            links.add(a[new], b[new])

        trie_join(low, low if others is ranks[0] else high, distance, cuts[i][1] + cuts[j][1], link)
        member, center = group_trees(links.roots(np.arange(len(values))))
        return pa.table({"member": values[member].view(np.int64), "center": values[center].view(np.int64)})

    keys = ["pair", "part", "low", "high"]
    tasks = max(32, len(chosen) * total >> 20)  # set here, as Spark would merge small inputs into few tasks
    return sent.repartition(tasks, *keys).groupBy(*keys).applyInArrow(compare, "member long, center long")


def near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints link at ``distance`` or fewer differing bits.

    Returns the staged table ``doc_id``, ``fingerprint`` (signed 64-bit),
    ``text_hash`` (xxhash64 of the text) and ``component_id``, the smallest
    ``doc_id`` reachable over links.  Only distinct fingerprints are compared,
    so a group of exact copies costs one.  Null and empty texts have
    fingerprint 0 and link like any other; repeated rows are in one group; a
    null ``doc_id`` is never a group's id unless the group has no other.
    """
    marked = stage(docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
                               fingerprints(text_bytes(), shingle).alias("fingerprint")), "fingerprints")
    prints = stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = stage(linked_fingerprints(prints, distance), "fingerprint-links")
    groups = bipartite_components(links, "member", "center").withColumnRenamed("member", "fingerprint")
    grouped = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stage(grouped.select("fingerprint", "component").join(smallest, "component")
                  .select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "text_hash", "component_id")


def keep_one_copy(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents with one of each group of near copies: that of its smallest ``doc_id``.

    Ids are expected to be unique; rows that share the smallest one all stay,
    as do rows without an id.
    """
    groups = near_copies(docs, shingle, distance)
    spare = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id", "text_hash")
    spare = stage(spare.distinct(), "spare-copies")
    # the row is packed, so that columns of any name stay as they are
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("doc_id").alias("id"),
                         F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    kept = packed.join(spare.withColumnRenamed("doc_id", "id"), ["id", "text_hash"], "left_anti")
    return kept.select("doc.*")
