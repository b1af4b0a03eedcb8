"""Helpers shared by the corpus operators: words, staging, small-side joins, packed arrays."""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.operators.joins import join_null_safe
from ridelens.session import fresh_folder

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return; bytes.split() cuts at exactly these.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A table this small (as JSON text) may be sent to every executor.
BROADCAST_BYTES = 16 << 20


def text_bytes(column="text") -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    The written files cut the lineage, so a lost executor costs a re-read, and
    later steps don't repeat the work that led here.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(big: DataFrame, small: DataFrame, keys, how: str = "left") -> DataFrame:
    """Null-safe join with a staged table that is usually small.

    The small side is measured first: up to ``BROADCAST_BYTES`` it is
    broadcast, so ``big`` isn't shuffled and a hot key stays spread; beyond
    that Spark plans a shuffled join.
    """
    held = small.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return join_null_safe(big, F.broadcast(small) if held <= BROADCAST_BYTES else small, keys, how)


_kept: dict[int, object] = {}


def kept_in_worker(key: int, make):
    """What ``make()`` returned for ``key`` in this worker process, which keeps the latest such object for later tasks."""
    if key not in _kept:
        drop_kept()
        _kept[key] = make()
        free_memory()  # making a model or tokenizer takes more than keeping it
    return _kept[key]


def drop_kept() -> None:
    """Free what :func:`kept_in_worker` holds and give free memory back to the system.

    Workers live on between tasks; what they hold is missing for the next one's.
    """
    _kept.clear()
    free_memory()


def free_memory() -> None:
    """Give memory that this process no longer uses back to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # the C library keeps freed blocks of some size
        trim(0)


def one_by_one(batches):
    """The rows of Arrow batches as dicts, copied one at a time: a row may hold a block of many texts."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}
    drop_kept()


class WordCache(dict):
    """What ``compute`` returns for each word, kept for the words used lately.

    When ``LIMIT`` words are held they become the older half.  A word is taken
    back from there if it comes up before the next such turn; the others go.
    """

    LIMIT = 250_000

    def __init__(self):
        super().__init__()
        self.older = {}

    def compute(self, word: bytes):
        raise NotImplementedError

    def __missing__(self, word: bytes):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(self) >= self.LIMIT:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


def pack(values: np.ndarray) -> bytes:
    """Compress a numeric array; equal high bytes lie together and nearly vanish."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, dtype) -> np.ndarray:
    """The array that ``pack`` compressed."""
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(raw.reshape(width, len(raw) // width).T).view(dtype).reshape(-1)
