"""Find and cut passages that repeat across documents, by content-defined chunking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.blocks import answers, corpus_totals, range_count, unpack_all
from ridelens.llm.common import drop_kept, join_small, one_by_one, pack, stage, text_bytes, unpack

# One random 16-bit number per byte value; the hash at a byte then depends on the last 16 bytes.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([i])) & 0xFFFF for i in range(256)], np.uint16)

# A chunk ends after a word in which the hash's four highest bits are zero: about every 16 bytes.
# Up to two chunks and the hash's window are lost at the edges of a passage, some ten words.
MASK_SHIFT = 12

# Text that repeats itself may never meet that condition: past this many bytes without a hit, every
# word is a chunk, whose digest covers these bytes. Copies are cut alike, as only the bytes just before count.
QUIET = 48

# Digests of successive chunks are joined as a polynomial in this odd number, whose inverse lets runs slide.
BASE = 0x9E3779B97F4A7C1B
UNBASE = pow(BASE, -1, 1 << 64)

BLOCK_BYTES = 16 << 20
LAST = np.iinfo(np.int64).max
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash ``h = 2 h + GEAR[byte]`` after every byte, by doubling the window four times."""
    h = GEAR[data]
    for width in (1, 2, 4, 8):
        longer = h.copy()
        longer[width:] += h[:-width] << width
        h = longer
    return h


def chunk_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each chunk, whole words without the white space around them, and where its digest starts."""
    white = WHITE[data]
    step = np.diff(white.astype(np.int8), prepend=1, append=1)
    word_starts, word_ends = np.flatnonzero(step == -1), np.flatnonzero(step == 1)
    if not len(word_starts):
        return word_starts, word_ends, word_starts
    hits = np.flatnonzero(gear_hash(data) >> MASK_SHIFT == 0)
    last = np.unique(np.searchsorted(word_ends, hits, "right"))  # the word a hit lies in, or the one after it
    before = np.searchsorted(hits, word_ends)  # hits up to each word's end
    quiet = word_ends - np.concatenate([[0], hits])[before] > QUIET
    last = np.unique(np.concatenate([last[last < len(word_ends)], np.flatnonzero(quiet), [len(word_ends) - 1]]))
    starts, ends = word_starts[np.concatenate([[0], last[:-1] + 1])], word_ends[last]
    return starts, ends, np.where(quiet[last], np.minimum(starts, ends - QUIET), starts)


def chunk_runs(words: np.ndarray, counts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last chunk of each run that holds ``min_words`` words but wouldn't without its first or its last chunk.

    ``words`` has the words of each chunk and ``counts`` the chunks of each
    text; no run leaves its text.  Runs that would still hold enough without
    their last chunk are added where a longer stretch could end with it, so
    that the runs inside any stretch of enough words cover it whole.
    """
    # 32-bit numbers do: a block holds far fewer words than that
    before = np.concatenate([[0], np.cumsum(words)]).astype(np.int32)
    least = np.searchsorted(before[1:], before[:-1] + np.int32(max(min_words, 1))).astype(np.int32)  # where a run from each chunk has enough
    del before
    stop = np.repeat(np.cumsum(counts).astype(np.int32), counts)  # the end of each chunk's text
    number = np.minimum(np.append(least[1:], np.int32(len(words))), stop) - least
    number = np.where(least < stop, np.maximum(number, 1), 0)
    del stop
    first = np.repeat(np.arange(len(words), dtype=np.int32), number)
    last = np.arange(len(first), dtype=np.int32)
    last -= np.repeat((np.cumsum(number) - number).astype(np.int32), number)
    last += least[first]
    return first, last


def run_digests(digests: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One digest for each run of chunks, the same wherever the run stands."""
    power = lambda base: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(digests), base, np.uint64)]))
    sums = power(BASE)
    sums[1:] = np.cumsum(digests * sums[:-1])
    sums[0] = 0
    found = sums[last + 1]
    found -= sums[first]
    del sums
    found *= power(UNBASE)[first]
    return found


class Runs:
    """The runs of a stored block: their keys, the text each lies in and the smallest id that holds each key."""

    def __init__(self, row: dict, min_words: int):
        self.keys = unpack(row["run_keys"], np.uint32)
        self.counts = unpack(row["counts"], np.uint32)
        self.words = unpack(row["words"], np.uint32)
        self.opens, self.closes = chunk_runs(self.words, self.counts, min_words)
        self.owner = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)[self.opens]
        self.ids = np.array([LAST if i is None else i for i in row["doc_ids"]], np.int64)[self.owner]
        self.firsts = np.full(row["n_keys"], LAST)
        np.minimum.at(self.firsts, self.keys, self.ids)


def _blocks(batches, min_words: int):
    """Chunk texts and gather them into blocks of distinct digests of their runs."""
    drop_kept()
    part, number = TaskContext.get().partitionId(), 0
    held, size = [], 0

    def block():
        counts = np.array([len(d[2]) for d in held], np.uint32)
        words = np.concatenate([d[4] for d in held])
        opens, closes = chunk_runs(words, counts, min_words)
        keys, where = np.unique(run_digests(np.concatenate([d[2] for d in held]), opens, closes), return_inverse=True)
        return pa.record_batch({
            "block": pa.array([(part << 32) + number], pa.int64()), "n_keys": pa.array([len(keys)], pa.int64()),
            "keys": [pack(keys)], "run_keys": [pack(where.astype(np.uint32))],
            "doc_ids": pa.array([[d[0] for d in held]], pa.list_(pa.int64())),
            "texts": pa.array([[d[1] for d in held]], pa.list_(pa.int64())), "counts": [pack(counts)],
            "steps": [pack(np.concatenate([d[3] for d in held]))], "words": [pack(words)]})

    for batch in batches:
        for doc_id, digest, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            text = text.as_py()
            starts, ends, reads = chunk_bounds(np.frombuffer(text, np.uint8))
            stops = ends.tolist()
            digests = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(reads.tolist(), stops)), np.uint64, len(ends))
            words = np.array([len(text[a:b].split()) for a, b in zip(starts.tolist(), stops)], np.uint32)
            # from each start to its end and on to the next start: small numbers, which pack well
            steps = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0).astype(np.uint32)
            held.append((doc_id, digest, digests, steps, words))
            size += len(text)
            if size >= BLOCK_BYTES:
                yield block()
                held, size, number = [], 0, number + 1
    if held:
        yield block()


BLOCK = ("block long, n_keys long, keys binary, run_keys binary, doc_ids array<long>, "
         "texts array<long>, counts binary, steps binary, words binary")
REPEATS = "doc_id long, text_hash long, start long, end long, words long, first_doc_id long"


def repeated_passages(docs: DataFrame, min_words: int = 28) -> DataFrame:
    """Passages of ``min_words`` words or more that an earlier place already holds.

    A rolling hash over the last 16 bytes decides where chunks end, so chunks
    inside a repeated passage are the same wherever it stands.  What is looked
    up are runs of successive chunks that hold ``min_words`` words together: a
    run is a repeat if a document with a smaller id holds all of it in one
    place, or if it came before in the same document.  Phrases that are common
    one by one so never add up to a repeat.  Repeated runs that overlap or
    touch form one passage.  By chance, 64-bit digests of two runs agree about
    once in 100 GB of text.

    Returns one row per passage: ``doc_id``, ``text_hash`` (xxhash64 of the
    text), ``start`` and ``end`` in bytes of the UTF-8 text, its ``words`` and
    ``first_doc_id``, the smallest id that holds its first run.  The
    document with the smallest id keeps a passage.  Rows that share an id count
    as one document and keep what they have in common; a null id comes last.
    Null and empty texts have no passages.
    """
    texts = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), text_bytes().alias("text"))
    blocks = stage(texts.mapInArrow(lambda batches: _blocks(batches, min_words), BLOCK), "passage-chunks")

    def with_firsts(batches):
        for row in one_by_one(batches):
            yield pa.record_batch({"block": pa.array([row["block"]], pa.int64()), "keys": [row["keys"]],
                                   "first": [pack(Runs(row, min_words).firsts)]})

    # the ids aren't stored with the block, as they can be worked out from it
    sent = blocks.drop("texts", "steps").mapInArrow(with_firsts, "block long, keys binary, first binary")
    firsts = corpus_totals(sent, "keys", "first", range_count(blocks, "n_keys"), "min")

    def passages(batches):
        for row in one_by_one(batches):
            runs = Runs(row, min_words)
            owner, opens, closes = runs.owner, runs.opens, runs.closes
            first = np.minimum(unpack_all(row.pop("firsts")), runs.firsts)[runs.keys]
            repeats = first < runs.ids
            # runs that came before in their own document
            order = np.lexsort((runs.keys, owner))
            same = (owner[order[1:]] == owner[order[:-1]]) & (runs.keys[order[1:]] == runs.keys[order[:-1]])
            repeats[order[1:][same]] = True
            del order, same
            found = np.flatnonzero(repeats)
            if not len(found):
                continue
            # repeated runs that overlap or touch within one document
            edge = (opens[found[1:]] > closes[found[:-1]] + 1) | (owner[found[1:]] != owner[found[:-1]])
            heads, tails = found[np.append(True, edge)], found[np.append(edge, True)]
            a, b, doc, first = opens[heads], closes[tails], owner[heads], first[heads]
            bounds = np.cumsum(unpack(row["steps"], np.uint32), dtype=np.int64)  # of all texts, one after the other
            base = np.concatenate([[0], bounds[1::2]])[(np.cumsum(runs.counts, dtype=np.int64) - runs.counts)[doc]]
            total = np.concatenate([[0], np.cumsum(runs.words, dtype=np.int64)])
            yield pa.record_batch({
                "doc_id": pa.array([row["doc_ids"][i] for i in doc], pa.int64()),
                "text_hash": pa.array([row["texts"][i] for i in doc], pa.int64()),
                "start": pa.array(bounds[2 * a] - base), "end": pa.array(bounds[2 * b + 1] - base),
                "words": pa.array(total[b + 1] - total[a]), "first_doc_id": pa.array(first, mask=first == LAST)})

    answered = blocks.drop("keys").join(answers(firsts, "firsts"), "block", "left")
    return answered.mapInArrow(passages, REPEATS)


def cut_passages(docs: DataFrame, min_words: int = 28) -> DataFrame:
    """The documents without their repeated passages (see :func:`repeated_passages`).

    All rows and columns stay; only ``text`` changes, and ``n_chars`` with it
    where the table has one.
    """
    found = repeated_passages(docs, min_words).groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("cuts"))
    found = stage(found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "cuts"), "passage-cuts")
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_id"),
                         F.xxhash64(F.coalesce("text", F.lit(""))).alias("_hash"))
    body = F.col("doc.text").cast("binary")
    # keep what lies between the cuts: from the end of each to the start of the next
    opens = F.concat(F.array(F.lit(0).cast("long")), F.col("cuts.end"))
    closes = F.concat(F.col("cuts.start"), F.array(F.octet_length("doc.text").cast("long")))
    kept = F.zip_with(opens, closes, lambda a, b: F.substring(body, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    text = F.when(F.col("cuts").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, ""))
    cut = join_small(packed, found, ["_id", "_hash"]).withColumn("_text", text)
    new = {"text": F.col("_text"), "n_chars": F.when(F.col("cuts").isNull(), F.col("doc.n_chars")).otherwise(
        F.length("_text").cast(dict(docs.dtypes).get("n_chars", "long")))}
    return cut.select(*[new[c].alias(c) if c in new else F.col(f"doc.`{c}`") for c in docs.columns])
