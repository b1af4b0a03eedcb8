"""Hard negatives for contrastive training: rows of another label that score almost like a positive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.common import join_small, stage

# Rows whose scores one task holds at once, and anchors it answers.
CANDIDATES, ANCHORS = 8192, 4096

# Each threshold is this part of the one before; after the last of them come all rows.
LOWER, LEVELS = 0.85, 16


class ThresholdIndex:
    """An inverted index of sparse vectors that is read only as far as a threshold needs.

    A vector's entries stand in term order, and the reach of an entry is the
    norm of the vector up to and including it.  All entries with a reach below
    ``t / n`` together add less than ``t`` to the score with a query of norm
    ``n``, so a search for scores of ``t`` and more can leave them out.  The
    postings of a term are sorted by falling reach: the ones needed come first,
    and a lower threshold reads on where the last one stopped.
    """

    def __init__(self, vectors: pa.ChunkedArray):
        lists = vectors.combine_chunks()
        flat = lists.flatten()
        offsets = lists.offsets.to_numpy().astype(np.int64)
        self.starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
        self.term, self.weight = flat.field("term").to_numpy(), flat.field("weight").to_numpy()
        owner = np.repeat(np.arange(len(self.starts)), ends - self.starts)
        squares = np.concatenate([[0], np.cumsum(self.weight * self.weight)])
        self.reach = np.sqrt((squares[1:] - squares[self.starts][owner]).astype(np.float64))
        self.ends = ends
        order = np.lexsort((-self.reach, self.term))
        self.slots, self.weights, self.reaches = owner[order], self.weight[order], self.reach[order]
        self.terms, self.opens = np.unique(self.term[order], return_index=True)
        top = self.reach.max(initial=0.0)
        self.reach_levels = [top * LOWER ** i for i in range(1, LEVELS + 1)] + [0.0]
        self.levels: dict[int, tuple] = {}

    def level(self, i: int):
        """For a threshold: where each term's postings stop, and each vector's entries left out, their norm and last term."""
        if i not in self.levels:
            least = self.reach_levels[i]
            within = np.concatenate([[0], np.cumsum(self.reaches >= least)])
            closes = self.opens + within[np.append(self.opens[1:], len(self.slots))] - within[self.opens]
            below = np.concatenate([[0], np.cumsum(self.reach < least)])
            left_out = below[self.ends] - below[self.starts]
            last = np.maximum(self.starts + left_out - 1, 0)
            norm = np.where(left_out > 0, self.reach[last] if len(self.reach) else 0.0, 0.0)
            self.levels[i] = closes, left_out, norm, (self.term[last] if len(self.term) else last)
        return self.levels[i]

    def search(self, terms: np.ndarray, weights: np.ndarray):
        """Yield falling thresholds, each with all vectors that score as much or more, and their scores.

        The last threshold is below every score.
        """
        size = max(int(self.terms.max(initial=0)), int(terms.max(initial=0))) + 1
        query = np.zeros(size, np.int64)
        query[terms] = weights
        before = np.sqrt(np.cumsum(query * query).astype(np.float64))  # norm of the query up to each term
        lists = np.flatnonzero(query[self.terms])
        read = self.opens[lists].copy()
        partial = np.zeros(len(self.starts), np.int64)
        for i, reach in enumerate(self.reach_levels):
            closes, left_out, norm, last = self.level(i)
            for n, (a, b, term) in enumerate(zip(read.tolist(), closes[lists].tolist(), self.terms[lists].tolist())):
                if a < b:
                    partial[self.slots[a:b]] += query[term] * self.weights[a:b]
                    read[n] = b
            if reach:
                threshold = reach * before[-1]
                # what is left out adds at most the product of both norms; scores are whole numbers
                near = np.flatnonzero(partial + norm * before[last] >= threshold - 0.5)
            else:
                threshold, near = -np.inf, np.arange(len(partial))
            width = left_out[near]
            ends = np.cumsum(width)
            entry = np.repeat(self.starts[near] - ends + width, width) + np.arange(ends[-1] if len(ends) else 0)
            rest = np.concatenate([[0], np.cumsum(query[self.term[entry]] * self.weight[entry])])
            scores = partial[near] + rest[ends] - rest[ends - width]
            enough = scores >= threshold
            yield threshold, near[enough], scores[enough]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _queries(asked: pa.Table):
    """Terms and weights of every row of a table of sparse vectors."""
    lists = asked["terms"].combine_chunks()
    flat, offsets = lists.flatten(), lists.offsets.to_numpy()
    terms, weights = flat.field("term").to_numpy(), flat.field("weight").to_numpy()
    for a, b in zip(offsets[:-1] - offsets[0], offsets[1:] - offsets[0]):
        yield terms[a:b], weights[a:b]


def _table(columns, names) -> pa.Table:
    joined = [np.concatenate(c) for c in zip(*columns)] or [np.zeros(0, np.int64)] * len(names)
    return pa.table({n: pa.array(c.astype(np.int64)) for n, c in zip(names, joined)})


def _spread(n: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id"), n).cast("int")


def _every(n: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))


def _search_blocks(found: DataFrame, asked: DataFrame, keys: list[str], search, schema: str) -> DataFrame:
    """Run ``search`` on each block of rows with its queries; both come from one table, so one side gets columns of its own."""
    return found.groupBy(*keys).cogroup(asked.toDF(*asked.columns).groupBy(*keys)).applyInArrow(search, schema)


def top_positives(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` best-scoring other rows of each anchor's label: ``anchor_id, positive_id, positive_score``.

    ``rows`` is staged and has ``vec_id, label, terms, is_anchor``.  A label's
    rows are cut into blocks of bounded size, however many it has.
    """
    sizes = rows.groupBy("label").agg(F.ceil(F.count("*") / CANDIDATES).alias("parts"),
                                      F.ceil(F.count_if("is_anchor") / ANCHORS).alias("batches"))
    sizes = stage(sizes.where(F.col("batches") > 0), "label-blocks")
    sized = join_small(rows, sizes, ["label"], "inner")
    found = sized.select("label", "vec_id", "terms", _spread(F.col("parts")).alias("part"), _every(F.col("batches")).alias("batch"))
    asked = sized.where("is_anchor").select("label", "vec_id", "terms", _spread(F.col("batches")).alias("batch"),
                                            _every(F.col("parts")).alias("part"))

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if found.num_rows and asked.num_rows:
            ids, index = found["vec_id"].to_numpy(), ThresholdIndex(found["terms"])
            for anchor, query in zip(asked["vec_id"].to_numpy(), _queries(asked)):
                for _, slots, scores in index.search(*query):
                    other = ids[slots] != anchor
                    if other.sum() >= k:
                        break
                slots, scores = slots[other], scores[other]
                best = _best(ids[slots], scores, k)
                out.append((np.full(len(best), anchor), ids[slots][best], scores[best]))
        return _table(out, ("anchor_id", "positive_id", "positive_score"))

    hits = _search_blocks(found, asked, ["label", "part", "batch"], search,
                          "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id")
    return hits.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within a window.

    ``vectors`` has ``vec_id``, ``label`` and ``terms`` (see
    ``search.sparse_terms``); the score of two rows is their inner product.  An
    anchor's positives are the ``positives`` best other rows of its label.  A
    negative's score lies between ``low`` and ``high`` percent of the
    positive's, bounds included: below, it teaches little; above, it may well
    be a positive with a wrong label.  The ``negatives`` best ones are
    returned, or all if there are fewer; ties go to smaller ids.

    Anchors meet all rows in blocks of bounded size.  In a block, the search
    starts at a high threshold and lowers it until every window of the anchor
    is full or read to its end; see :class:`ThresholdIndex` for what it skips.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows with a null id, label or vector take no part.  Rows
    that share an id count as one, with the smallest label and vector.  A
    positive with a negative score has no window and a score of 0 only fits
    negatives of 0.  An empty table, or one without anchors, gives no rows.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("terms").isNotNull()
    rows = vectors.where(usable).groupBy("vec_id").agg(F.min(F.struct("label", "terms")).alias("row"))
    rows = stage(rows.select("vec_id", "row.*").withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False))), "labelled-vectors")
    chosen = stage(top_positives(rows, positives), "positives")
    lists = chosen.where(F.col("positive_score") >= 0).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))
    anchors = rows.where("is_anchor").join(lists, "vec_id")
    total, asked = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    parts, batches = F.lit(-(-total // CANDIDATES) or 1), F.lit(-(-asked // ANCHORS) or 1)
    found = rows.select("vec_id", "label", "terms", _spread(parts).alias("part"), _every(batches).alias("batch"))
    queries = anchors.select("vec_id", "label", "terms", "positives", _spread(batches).alias("batch"), _every(parts).alias("part"))

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if found.num_rows and asked.num_rows:
            ids, index = found["vec_id"].to_numpy(), ThresholdIndex(found["terms"])
            codes, known = {}, lambda values: np.array([codes.setdefault(v, len(codes)) for v in values.to_pylist()])
            labels = known(found["label"])
            for anchor, label, wanted, query in zip(asked["vec_id"].to_numpy(), known(asked["label"]),
                                                    asked["positives"].to_pylist(), _queries(asked)):
                windows = {s: (-(-low * s // 100), high * s // 100) for s in {p["positive_score"] for p in wanted}}
                least, most = min(a for a, _ in windows.values()), max(b for _, b in windows.values())
                for threshold, slots, scores in index.search(*query):
                    if threshold > most:
                        continue
                    other = labels[slots] != label
                    held = np.sort(scores[other])
                    inside = [np.searchsorted(held, b, "right") - np.searchsorted(held, a) for a, b in windows.values()]
                    if threshold <= least or min(inside) >= negatives:
                        break
                slots, scores = slots[other], scores[other]
                for positive in wanted:
                    a, b = windows[positive["positive_score"]]
                    fits = np.flatnonzero((scores >= a) & (scores <= b))
                    fits = fits[_best(ids[slots[fits]], scores[fits], negatives)]
                    out.append((np.full(len(fits), anchor), np.full(len(fits), positive["positive_id"]), ids[slots[fits]],
                                np.full(len(fits), positive["positive_score"]), scores[fits]))
        return _table(out, ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"))

    hits = _search_blocks(found, queries, ["part", "batch"], search,
                          "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
