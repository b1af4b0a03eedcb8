"""Corpus-wide totals for keys that tasks hold as sorted arrays.

A corpus has far more n-grams or chunks than documents.  Instead of one row per
occurrence, each block of documents ships its distinct 64-bit keys once, as
sorted arrays cut into key ranges.  A range task combines all blocks' values
per key and answers each block with an array in the order it sent.  A key that
occurs everywhere is one entry per block, so no range is hot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.common import pack, unpack

# Keys a range task combines at once; about 40 bytes each while it works.
RANGE_KEYS = 4_000_000

COMBINE = {"sum": np.add, "min": np.minimum}


def range_count(blocks: DataFrame, n_keys: str) -> int:
    """Key ranges needed so that each holds a bounded number of keys, with work for all cores."""
    spark = blocks.sparkSession
    total = blocks.agg(F.sum(n_keys)).first()[0] or 0
    return int(max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE_KEYS)))


def corpus_totals(blocks: DataFrame, keys: str, values: str, ranges: int, how: str) -> DataFrame:
    """Combine the values of each key over all blocks.

    ``blocks`` has ``block`` (unique) and two packed columns of one length:
    sorted distinct ``uint64`` keys and ``int64`` values.  ``how`` is ``sum``
    or ``min``; where the block's own value is the smallest, ``min`` answers with
    the highest number, so that answers about keys no other block has take no
    room.  Returns ``block, part, totals, new_keys``: for each key range
    (``part``) the block's packed totals in key order, and how many keys with a
    positive total the block is the first to hold, which add up to the number
    of such keys.
    """
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def send(batches):
        for batch in batches:
            for block, k, v in zip(*(batch.column(i).to_pylist() for i in range(3))):
                k, v = unpack(k, np.uint64), unpack(v, np.int64)
                cuts = [0, *np.searchsorted(k, edges).tolist(), len(k)]
                full = [i for i in range(ranges) if cuts[i] < cuts[i + 1]]
                yield pa.record_batch({
                    "part": pa.array(full, pa.int32()), "block": pa.array([block] * len(full), pa.int64()),
                    "keys": pa.array([pack(k[cuts[i]:cuts[i + 1]]) for i in full], pa.binary()),
                    "vals": pa.array([pack(v[cuts[i]:cuts[i + 1]]) for i in full], pa.binary())})

    def combine(rows: pa.Table) -> pa.Table:
        k = [unpack(x.as_py(), np.uint64) for x in rows["keys"]]
        v = np.concatenate([unpack(x.as_py(), np.int64) for x in rows["vals"]])
        ends = np.cumsum([len(x) for x in k])
        k = np.concatenate(k)
        order = np.argsort(k, kind="stable")
        k = k[order]
        starts = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]]))
        totals = COMBINE[how].reduceat(v[order], starts)
        first = np.zeros(len(k), np.int64)
        first[order[starts]] = totals > 0
        answer = np.empty(len(k), np.int64)
        answer[order] = np.repeat(totals, np.diff(np.append(starts, len(k))))
        if how == "min":
            answer[answer == v] = np.iinfo(np.int64).max
        opens = np.concatenate([[0], ends[:-1]])
        return pa.table({
            "block": rows["block"], "part": rows["part"],
            "totals": pa.array([pack(answer[a:b]) for a, b in zip(opens, ends)], pa.binary()),
            "new_keys": pa.array(np.add.reduceat(first, opens), pa.int64())})

    sent = blocks.select("block", keys, values).mapInArrow(send, "part int, block long, keys binary, vals binary")
    return sent.groupBy("part").applyInArrow(combine, "block long, part int, totals binary, new_keys long")


def answers(totals: DataFrame, name: str) -> DataFrame:
    """``corpus_totals`` put together again: ``block`` and the list of its packed parts, in key order."""
    return totals.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "totals"))).alias("_parts")).select(
        "block", F.col("_parts.totals").alias(name))


def unpack_all(parts, dtype=np.int64) -> np.ndarray:
    """One array from the packed parts of ``answers``."""
    return np.concatenate([unpack(p, dtype) for p in parts]) if parts else np.zeros(0, dtype)
