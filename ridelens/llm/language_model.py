"""An interpolated bigram language model whose mixture weights are learned by deleted estimation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.blocks import answers, corpus_totals, range_count, unpack_all
from ridelens.llm.common import pack, stage, text_bytes, unpack

BLOCK_BYTES = 8 << 20
END, START = b"", b"\n"  # neither can be a word

# Held-out tokens are counted per context frequency (powers of two) and per
# quarter power of two of each estimate, so the weights are learned from a
# table whose size doesn't depend on the corpus.
GRID_STEPS = 4
WIDTH = 1024  # positions on the grid; 0 stands for an estimate of 0
EM_ROUNDS = 60

BLOCK = ("block long, n_keys long, n_tokens long, train_tokens long, train_docs long, doc_ids array<long>, "
         "training binary, counts binary, keys binary, vals binary, tokens binary")
COUNTED = "doc_ids array<long>, training binary, counts binary, words binary, pairs binary"
SCORED = "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class WordNumbers(dict):
    """Numbers words in the order they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _blocks(batches):
    """Texts as numbers into each block's own sorted list of word hashes."""
    part, number = TaskContext.get().partitionId(), 0
    held, table, size = [], WordNumbers({END: 0}), 0

    def block():
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, table), np.uint64, len(table))
        keys, rank = np.unique(hashes, return_inverse=True)
        tokens = rank[np.concatenate([d[2] for d in held])]
        counts = np.array([len(d[2]) for d in held], np.uint32)
        training = np.array([d[1] for d in held], np.uint8)
        learned = np.bincount(tokens, np.repeat(training, counts), len(keys)).astype(np.int64)
        return pa.record_batch({
            "block": pa.array([(part << 32) + number], pa.int64()), "n_keys": pa.array([len(keys)], pa.int64()),
            "n_tokens": pa.array([len(tokens)], pa.int64()), "train_tokens": pa.array([learned.sum()], pa.int64()),
            "train_docs": pa.array([int(training.sum())], pa.int64()),
            "doc_ids": pa.array([[d[0] for d in held]], pa.list_(pa.int64())), "training": [pack(training)],
            "counts": [pack(counts)], "keys": [pack(keys)], "vals": [pack(learned)], "tokens": [pack(tokens.astype(np.uint32))]})

    for batch in batches:
        for doc_id, training, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            text = text.as_py()
            words = text.lower().split()  # bytes: only A-Z change
            words.append(END)
            held.append((doc_id, training, np.fromiter(map(table.__getitem__, words), np.int64, len(words))))
            size += len(text)
            if size >= BLOCK_BYTES:
                yield block()
                held, table, size, number = [], WordNumbers({END: 0}), 0, number + 1
    if held:
        yield block()


def _pairs(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes of a block's word pairs, each token's pair, and which tokens open a text."""
    hashes, tokens = unpack(row["keys"], np.uint64), unpack(row["tokens"], np.uint32)
    opens = np.concatenate([[0], np.cumsum(unpack(row["counts"], np.uint32))[:-1]]).astype(np.int64)
    word = hashes[tokens]
    context = np.roll(word, 1)
    context[opens] = xxhash.xxh3_64_intdigest(START)
    mixed = (context * np.uint64(0x9E3779B97F4A7C15) ^ word) * np.uint64(0xC2B2AE3D27D4EB4F)
    keys, pair = np.unique(mixed ^ mixed >> np.uint64(29), return_inverse=True)
    return keys, pair, opens


def _pair_counts(batches):
    for batch in batches:
        for row in batch.to_pylist():
            keys, pair, _ = _pairs(row)
            training = np.repeat(unpack(row["training"], np.uint8), unpack(row["counts"], np.uint32))
            yield pa.record_batch({"block": pa.array([row["block"]], pa.int64()), "keys": [pack(keys)],
                                   "vals": [pack(np.bincount(pair, training, len(keys)).astype(np.int64))]})


def _token_counts(batches):
    """Each token's training count, and that of the pair it ends."""
    for batch in batches:
        for row in batch.to_pylist():
            _, pair, _ = _pairs(row)
            yield pa.record_batch({
                "doc_ids": pa.array([row["doc_ids"]], pa.list_(pa.int64())), "training": [row["training"]], "counts": [row["counts"]],
                "words": [pack(unpack_all(row["word_totals"])[unpack(row["tokens"], np.uint32)])],
                "pairs": [pack(unpack_all(row["pair_totals"])[pair])]})


class Corpus:
    """Totals of the training texts: tokens, texts and distinct tokens."""

    def __init__(self, tokens: int, docs: int, distinct: int):
        self.tokens, self.docs, self.distinct = tokens, docs, distinct

    def estimates(self, row, held_out: bool):
        """Context frequency bucket and the pair's and the word's probability, over that of any token alike.

        With ``held_out`` each training token is deleted from the counts it is
        judged by, and other tokens are left out.
        """
        counts = unpack(row["counts"], np.uint32)
        word, pair = unpack(row["words"], np.int64), unpack(row["pairs"], np.int64)
        context = np.roll(word, 1)
        context[np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)] = self.docs
        total = self.tokens
        if held_out:
            kept = np.repeat(unpack(row["training"], np.uint8), counts) > 0
            word, pair, context, total = word[kept] - 1, pair[kept] - 1, context[kept] - 1, total - 1
        bucket = np.frexp(context)[1].astype(np.int64)  # 0 for a context never seen
        size = self.distinct + 1.0
        return bucket, pair * size / np.maximum(context, 1), word * size / max(total, 1)


def _cells(values: np.ndarray) -> np.ndarray:
    """Position on the logarithmic grid."""
    steps = np.round(GRID_STEPS * np.log2(np.maximum(values, 1e-30))).astype(np.int64)
    return np.where(values > 0, steps + WIDTH // 2, 0)


def mixture_weights(buckets, pair_cells, word_cells, tokens) -> np.ndarray:
    """Weights of pair, word and uniform estimate per context bucket, by expectation-maximisation."""
    value = lambda c: np.where(c == 0, 0.0, np.exp2((c - WIDTH // 2) / GRID_STEPS))
    parts = np.stack([value(pair_cells), value(word_cells), np.ones(len(tokens))], axis=1)
    weights = np.full((65, 3), 1 / 3)
    weights[0] = [0.0, 0.5, 0.5]  # an unseen context has no pairs
    for _ in range(EM_ROUNDS):
        share = weights[buckets] * parts
        share *= (tokens / share.sum(axis=1))[:, None]
        total = np.stack([np.bincount(buckets, share[:, i], 65) for i in range(3)], axis=1).astype(float)
        # one pretended token per estimate keeps every weight positive and sets buckets without tokens
        total += [[0.0, 1.0, 1.0]] + [[1.0, 1.0, 1.0]] * 64
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under a bigram model learned from the ``training`` rows.

    Tokens are the words, A-Z lower-cased, then one end of text.  A token's
    probability mixes three estimates: its share after the word before it, its
    share of all tokens, and one over the number of distinct tokens plus one.
    The mixture depends on how often the context occurs and is learned by
    expectation-maximisation on held-out counts: every training token is judged
    by the counts without itself.

    Counts cover all training texts.  They are gathered per block of texts (see
    :mod:`ridelens.llm.blocks`), so nothing that grows with the corpus passes
    through one task or the driver.

    Returns ``doc_id, training, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single-token model with half a count
    added to each token) and ``score``.  Null and empty texts are just the end;
    a null ``training`` counts as false; repeated rows count each time.
    """
    texts = docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("training"), text_bytes().alias("text"))
    blocks = stage(texts.mapInArrow(_blocks, BLOCK), "word-blocks")
    word_totals = stage(corpus_totals(blocks, "keys", "vals", range_count(blocks, "n_keys"), "sum"), "word-totals")
    tokens, learned_docs = blocks.agg(F.sum("train_tokens"), F.sum("train_docs")).first()
    distinct = word_totals.agg(F.sum("new_keys")).first()[0]
    corpus = Corpus(tokens or 0, learned_docs or 0, distinct or 0)

    pairs = blocks.mapInArrow(_pair_counts, "block long, keys binary, vals binary")
    pair_totals = corpus_totals(pairs, "keys", "vals", range_count(blocks, "n_tokens"), "sum")
    counted = (blocks.select("block", "doc_ids", "training", "counts", "keys", "tokens")
               .join(answers(word_totals, "word_totals"), "block").join(answers(pair_totals, "pair_totals"), "block"))
    counted = stage(counted.mapInArrow(_token_counts, COUNTED), "token-counts")

    def held_out_cells(batches):
        for batch in batches:
            for row in batch.to_pylist():
                bucket, pair, word = corpus.estimates(row, held_out=True)
                cells, n = np.unique((bucket * WIDTH + _cells(pair)) * WIDTH + _cells(word), return_counts=True)
                yield pa.record_batch({"cell": pa.array(cells), "n": pa.array(n)})

    held_out = counted.mapInArrow(held_out_cells, "cell long, n long")
    cells = held_out.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cell = cells["cell"].to_numpy()
    weights = mixture_weights(cell // WIDTH ** 2, cell // WIDTH % WIDTH, cell % WIDTH, cells["n"].to_numpy())

    def scores(batches):
        for batch in batches:
            for row in batch.to_pylist():
                counts = unpack(row["counts"], np.uint32).astype(np.int64)
                opens = np.concatenate([[0], np.cumsum(counts)[:-1]])
                bucket, pair, word = corpus.estimates(row, held_out=False)
                mix = weights[bucket]
                chance = (mix[:, 0] * pair + mix[:, 1] * word + mix[:, 2]) / (corpus.distinct + 1)
                seen = unpack(row["words"], np.int64)
                base = np.log10((seen + 0.5) / (corpus.tokens + 0.5 * (corpus.distinct + 1)))
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "training": pa.array(unpack(row["training"], np.uint8) > 0),
                    "n_tokens": pa.array(counts), "n_known": pa.array(np.add.reduceat((seen > 0).astype(np.int64), opens)),
                    "train_tokens": pa.array(np.full(len(counts), corpus.tokens, np.int64)),
                    "base_score": pa.array(np.add.reduceat(base, opens)), "score": pa.array(np.add.reduceat(np.log10(chance), opens))})

    return counted.mapInArrow(scores, SCORED)
