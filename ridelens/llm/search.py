"""Exact top-k search by inner product over sparse integer vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.common import stage

# Candidates whose scores one task holds at once, and queries it answers.
CANDIDATES, QUERIES = 8192, 4096

HITS = "query_id long, vec_id long, score long"


def sparse_terms(vector: Column, scale: int = 256) -> Column:
    """Terms (positions) and weights ``floor(scale * x)`` of a vector's components, zeros left out.

    Null if the vector is null or holds a null or non-finite component.
    """
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    terms = F.transform(vector, lambda x, i: F.struct(i.alias("term"), F.floor(F.lit(scale) * x.cast("double")).cast("long").alias("weight")))
    return F.when(~odd, F.filter(terms, lambda t: t.weight != 0))


def _flat(rows: pa.Table):
    """Row number, term and weight of every entry of a table of sparse vectors."""
    vectors = rows["terms"].combine_chunks()
    entries = vectors.flatten()
    lengths = np.diff(vectors.offsets.to_numpy())
    return (np.repeat(np.arange(len(vectors)), lengths), entries.field("term").to_numpy(), entries.field("weight").to_numpy())


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows; ties go to smaller ids.

    ``vectors`` has ``vec_id`` and ``terms`` (see :func:`sparse_terms`); rows
    with null terms take no part, and rows that share an id count as one, with
    the smallest vector.  Queries meet candidates in blocks of bounded size.  In
    a block each query goes through its terms one at a time, adding its weight
    times the term's postings into a dense array of scores, from which a
    partial sort takes the best.  The blocks' winners are then merged.

    Returns ``query_id, rank, vec_id, score``; a query has fewer than ``k``
    rows only if there are fewer candidates.
    """
    rows = (vectors.where(F.col("terms").isNotNull() & F.col("vec_id").isNotNull())
            .groupBy("vec_id").agg(F.min("terms").alias("terms")))
    rows = stage(rows.withColumn("is_query", is_query), "sparse-vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    parts, batches = -(-total // CANDIDATES) or 1, -(-asked // QUERIES) or 1

    def spread(n):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = rows.select("vec_id", "terms", spread(parts).alias("part"), every(batches).alias("batch"))
    queries = rows.where("is_query").select("vec_id", "terms", spread(batches).alias("batch"), every(parts).alias("part"))

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        ids = found["vec_id"].to_numpy()
        slot, term, weight = _flat(found)
        order = np.argsort(term, kind="stable")
        slot, term, weight = slot[order], term[order], weight[order]
        _, query_terms, query_weights = _flat(asked)
        opens, closes = np.searchsorted(term, query_terms), np.searchsorted(term, query_terms, "right")
        ends = np.cumsum(np.diff(asked["terms"].combine_chunks().offsets.to_numpy()))
        out, begin = [], 0
        for query, end in zip(asked["vec_id"].to_numpy(), ends):
            scores = np.zeros(len(ids), np.int64)
            for i in range(begin, end):
                postings = slice(opens[i], closes[i])
                scores[slot[postings]] += query_weights[i] * weight[postings]
            begin = end
            others = np.flatnonzero(ids != query)
            if len(others) > k:
                least = np.partition(scores[others], len(others) - k)[len(others) - k]
                others = others[scores[others] >= least]
            best = others[np.lexsort((ids[others], -scores[others]))[:k]]
            out.append((np.full(len(best), query), ids[best], scores[best]))
        columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in zip(*out)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (c.astype(np.int64) for c in columns))))

    hits = candidates.groupBy("part", "batch").cogroup(queries.groupBy("part", "batch")).applyInArrow(search, HITS)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
