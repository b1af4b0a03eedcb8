"""The conversation trie against a plain count of all starts."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridelens.llm import prefix_trie
from ridelens.llm.prefix_trie import build, conversation_trie

TURNS = "conv_id long, turn int, role string, text string, key string, part int, node string"


def brute_force(rows, ids=()):
    chats = {i: [] for i in ids}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            chats.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    starts, ends = defaultdict(set), defaultdict(list)
    for c, turns in chats.items():
        said = tuple((role, text) for _, _, role, text in sorted(turns))
        for d in range(len(said) + 1):
            starts[said[:d]].add(c)
        ends[said].append(c)
    children, out = defaultdict(list), set()
    for s in starts:
        if s:
            children[s[:-1]].append(s)
    totals = {}
    for s in sorted(starts, key=len, reverse=True):
        below = [totals[c] for c in children[s]]
        own = (len(starts[s]) - 1) * len(s[-1][1].encode()) if s else 0
        totals[s] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
        text = ",".join(str(c) for c in sorted(ends[s])) if s in ends else ""
        out.add((min(starts[s]), len(s), min(starts[s[:-1]]) if s else None, len(starts[s]), len(children[s]), *totals[s],
                 hashlib.sha256(text.encode()).hexdigest()))
    return out


def chats(n, seed=1):
    """Made-up turns: many conversations start alike, and one start is very common."""
    rng = random.Random(seed)
    rows = []
    for c in range(n):
        for turn in range(rng.choice([1, 1, 2, 3, 6])):
            text = "hi" if turn == 0 and c % 3 else rng.choice(["yes", "no", "é" * 3, "", None])
            rows.append((c, turn, rng.choice(["user", None]) if turn > 1 else "user", text, "x", 0, None))
    return rows


@pytest.mark.parametrize("range_keys", [7, 50_000])
def test_equals_a_plain_count(spark, monkeypatch, range_keys):
    monkeypatch.setattr(prefix_trie, "RANGE_KEYS", range_keys)
    rows = chats(400)
    rows += [(1000 + c, t, "user", f"long {t}", None, None, None) for c in range(3) for t in range(300 + c)]
    rows += [(None, 1, "user", "lost", None, None, None), (-5, None, "user", "first", None, None, None), (-5, 0, "user", "then", None, None, None)]
    ids = [5000, 5001, 3]
    got = conversation_trie(spark.createDataFrame(rows, TURNS).repartition(5), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    want = brute_force(rows, ids)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(want) and set(found) == want


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_members_of_a_common_ending_are_hashed_in_order(spark):
    same = spark.range(-70_000, 70_000, 7).select(F.col("id").alias("conv_id"), F.lit(1).alias("turn"), F.lit("user").alias("role"), F.lit("hi").alias("text"))
    got = {r.depth: r for r in conversation_trie(same).collect()}
    text = ",".join(str(i) for i in range(-70_000, 70_000, 7))
    assert got[1].ends_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (got[1].n_convs, got[1].saved_tokens, got[0].n_leaves) == (20_000, 2 * 19_999, 1)


def test_layouts_grow_and_paths_are_cut():
    rng = random.Random(2)
    keys = sorted({bytes(rng.randrange(256) if rng.random() < 0.7 else 0 for _ in range(4)) for _ in range(3000)})
    keys = sorted({*keys, *(b"\x01\x02\x03" + bytes([i]) for i in range(30))})
    root, sizes, found = build(keys), set(), []
    walk = [(root, b"")]
    while walk:
        node, key = walk.pop()
        key += node.path
        sizes.add(node.size)
        if node.row is not None:
            found.append((key, node.row))
        walk += [(node.child(b), key + bytes([b])) for b in range(256) if node.child(b)]
    assert sorted(found) == list(zip(keys, range(len(keys))))
    assert sizes == {4, 16, 48, 256}
