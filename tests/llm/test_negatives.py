"""Hard negatives against brute force over all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from ridelens.llm.negatives import LEVELS, hard_negatives
from ridelens.llm.search import sparse_terms

VECTORS = "vec_id long, label int, embedding array<double>, terms string, positives int"


def mine(spark, rows, every=3):
    table = spark.createDataFrame(rows, VECTORS).repartition(4)
    vectors = table.select("vec_id", "label", sparse_terms(F.col("embedding")).alias("terms"), F.col("positives"))
    return hard_negatives(vectors, F.col("vec_id") % every == 0)


def brute_force(rows, every=3):
    whole = {}
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and all(x is not None and abs(x) < float("inf") for x in vector):
            whole[i] = (label, [int(256 * x // 1) for x in vector])
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    out = set()
    for a in whole:
        if a % every:
            continue
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        positives = [(s, b) for s, b in ranked if whole[b][0] == whole[a][0]][:5]
        for s, p in positives:
            fits = [(-t, b) for t, b in ranked if whole[b][0] != whole[a][0] and 30 * -s <= 100 * -t <= 90 * -s]
            out |= {(a, p, i + 1, b, -s, t) for i, (t, b) in enumerate(fits[:10])}
    return out


@pytest.mark.parametrize("spread", [0.2, 1.5])
def test_equals_all_pairs(spark, spread):
    rng = random.Random(3)
    centers = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    rows = []
    for i in range(400):
        center = rng.choice(centers)
        vector = [round(c + rng.gauss(0, spread), 3) if rng.random() < 0.8 else 0.0 for c in center]
        rows.append((i, centers.index(center) if i % 7 else 1, vector, "x", 0))
    rows += [(400 + i, 2, rows[9][2], "x", 0) for i in range(60)]  # many copies of an anchor, so scores tie
    rows += [(600, 7, [1.0] * 12, None, None), (603, 8, [0.0] * 12, None, None), (606, 8, [0.0] * 12, None, None),
             (609, None, [1.0] * 12, None, None), (612, 1, None, None, None), (615, 1, [None] + [1.0] * 11, None, None),
             (618, 1, [float("nan")] * 12, None, None), (621, 1, [float("inf")] * 12, None, None)]
    got = mine(spark, rows)
    want = brute_force([r for r in rows if r[0] != 618])
    assert {tuple(r) for r in got.collect()} == want
    assert len(want) > 500


def test_small_tables(spark):
    assert mine(spark, []).count() == 0
    assert mine(spark, [(1, 1, [1.0], "x", 0), (2, 1, [1.0], "x", 0)]).count() == 0
    same = [(3, 1, [1.0], "x", 0), (3, 1, [1.0], "x", 0), (4, 1, [1.0], "x", 0), (5, 2, [0.5], "x", 0)]
    assert [tuple(r) for r in mine(spark, same).collect()] == [(3, 4, 1, 5, 65536, 32768)]


def test_search_reads_no_further_than_it_must():
    import numpy as np
    import pyarrow as pa

    from ridelens.llm.negatives import ThresholdIndex
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 10, (300, 40))
    index = ThresholdIndex(pa.chunked_array([[[{"term": t, "weight": int(w)} for t, w in enumerate(v) if w] for v in vectors]]))
    query = vectors[5]
    steps = 0
    for threshold, slots, scores in index.search(np.arange(40), query):
        exact = vectors @ query
        assert dict(zip(slots.tolist(), scores.tolist())) == {i: s for i, s in enumerate(exact.tolist()) if s >= threshold}
        steps += 1
    assert steps == LEVELS + 1
    assert (index.level(0)[0] - index.opens).sum() < 0.5 * (index.level(LEVELS)[0] - index.opens).sum()
