"""Pack tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import os
import re
from array import array
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from ridelens.llm.common import WordCache, free_memory, kept_in_worker, text_bytes

PIECES = ("sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, "
          "token_ids binary")

# Costs in tokens of padding: what a cut inside a document must save to be worth it.
SENTENCE_CUT = 2
FORCED_CUT = 8

# Distance between the cut points offered inside long sentences.
GRID = 16

# Tokens gathered before cuts are chosen, in sequences.
HORIZON = 64

# Text whose parts are looked up together.
TEXT_BYTES = 1 << 19


# Kinds of bytes in UTF-8 text, for cutting it into parts.
SPACE, LETTER, DIGIT, SIGN, OTHER = range(5)


def byte_kinds() -> np.ndarray:
    """The kind of each byte; the letters from À to ÿ are bytes 0xC3 and 0x80 to 0xBF."""
    kinds = np.full(256, OTHER, np.uint8)
    for kind, held in ((SIGN, range(0x21, 0x7F)), (SPACE, b" \t\n\v\f\r"), (DIGIT, b"0123456789"),
                       (LETTER, [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0xC0), 0xC3])):
        kinds[list(held)] = kind
    return kinds


class PartIds(WordCache):
    """Token ids of parts of texts, as packed little-endian 32-bit integers, filled in on first use.

    White space always ends a token, and the tokenizer's own split rule cuts
    words into runs of letters, digits and runs of signs.  These parts repeat a
    lot: looking up the distinct ones of many texts at once costs a fraction of
    encoding the texts.  Words with other characters than ASCII and the letters
    from À to ÿ, or with what may open a special token, are parts as a whole and
    go through the tokenizer as they are.
    """

    LIMIT = 100_000
    KINDS = byte_kinds()
    UNCUT = re.compile(rb"[^\t-\r -~\x80-\xbf\xc3]|\xc3[\x97\xb7]|<\|").search

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: byte_level.pre_tokenize_str(chr(i))[0][0] for i in range(33, 256)}
        self.splits = '"use_regex":false' in re.sub(r"\s", "", tokenizer_json)
        self.splits = self.splits and self._splits_alike()
        self.sentence_ends = sentence_ends(self.tokenizer)

    def _splits_alike(self) -> bool:
        """Whether a few telling words have this tokenizer's ids when cut into parts."""
        words = ["Don't", "they'll", "ABC12,", "été", "(x)...", "don’t"[:3], "ß%%a", "a''s", "Ünder_score"]
        alike = all(ids.tobytes() == self._encoded(word) for word, ids in zip(words, self.texts([w.encode() for w in words])))
        self.clear()
        return alike

    def _encoded(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def compute(self, part: bytes) -> bytes:
        if part.isspace():
            return b""
        if not self.splits or self.UNCUT(part):
            return self._encoded(part.decode())
        text = part.decode().lower().translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(text)]).tobytes()

    def _others(self, text: np.ndarray) -> np.ndarray:
        """Which bytes keep their word from being cut."""
        others = self.KINDS[text] == OTHER
        first, second = text[:-1], text[1:]
        others[1:] |= (first == 0xC3) & ((second == 0x97) | (second == 0xB7))  # the signs × and ÷
        others[1:] |= (first == ord("<")) & (second == ord("|"))
        return others

    def _cut(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the parts of a text start, and the text with A-Z in lower case, except in words that stay whole."""
        kinds = self.KINDS[text]
        new = np.ones(len(text), bool)
        new[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        # 's, 't, 'm, 'd, 're, 've and 'll are parts, unless another sign stands before
        at = np.flatnonzero((text[:-2] == ord("'")) & new[:-2])
        one, two = text[at + 1] | 0x20, text[at + 2] | 0x20
        for length, hit in ((2, np.isin(one, list(b"stmd"))),
                            (3, ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))):
            hit = at[hit & (kinds[at + 1] == LETTER)]
            new[hit + 1] = False
            new[hit + length] = True
        lower = (text >= ord("A")) & (text <= ord("Z"))
        others = self._others(text) if self.splits else np.ones(len(text), bool)
        if others.any():
            edges = np.flatnonzero(np.diff(kinds == SPACE, prepend=kinds[0] != SPACE))
            cut = ~np.repeat(np.logical_or.reduceat(others, edges), np.diff(edges, append=len(text)))
            new &= cut
            new[edges] = True
            lower &= cut
        return np.flatnonzero(new), text + (lower.view(np.uint8) << 5)

    def texts(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        starts, data = self._cut(np.frombuffer(b"  ".join([*texts, b""]), np.uint8))
        offsets = np.append(starts, len(data)).astype(np.int32)
        parts = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        found = [self[part] for part in parts.dictionary.to_numpy(zero_copy_only=False).tolist()]
        which, sizes = parts.indices.to_numpy(), np.fromiter(map(len, found), np.int64, len(found)) // 4
        ends = np.cumsum(sizes[which])
        shift = (np.cumsum(sizes) - sizes)[which] - ends + sizes[which]
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(shift, sizes[which]) + np.arange(ends[-1])]
        closes = np.cumsum([len(text) + 2 for text in texts]) - 1
        return np.split(ids, ends[np.searchsorted(starts, closes, "right") - 1])[:-1]


def some_at_once(batches):
    """Ids and texts of the rows of Arrow batches, in lists of some ``TEXT_BYTES`` of text."""
    for batch in batches:
        doc_ids, texts, held = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            doc_ids.append(doc_id)
            texts.append(text.as_py())
            held += len(texts[-1])
            if held >= TEXT_BYTES:
                yield doc_ids, texts
                doc_ids, texts, held = [], [], 0
        if texts:
            yield doc_ids, texts


def sentence_ends(tokenizer: Tokenizer) -> np.ndarray:
    """For each token id, whether the token closes a sentence."""
    ends = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    for token, i in tokenizer.get_vocab().items():
        ends[i] = bool(re.fullmatch(r"[.!?]+(</w>)?", token))
    return ends


def choose_cuts(points: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """Window ends with the least padding plus cut costs, over ascending points that start at 0.

    ``best[j]`` is the least cost of cutting at ``points[j]``: the window from
    an earlier cut ``i`` adds ``size - (points[j] - points[i])`` of padding, so
    the best ``i`` is the one with the least ``best[i] + points[i]`` among
    those within reach.  These keys wait in a monotone queue: each point enters
    and leaves it once.  Neighbouring points may be at most ``size`` apart.
    """
    p, c = points.tolist(), costs.tolist()
    best, came = [0] * len(p), [0] * len(p)
    queue = deque([(0, 0, 0)])  # key, point, index
    for j in range(1, len(p)):
        here = p[j]
        while here - queue[0][1] > size:
            queue.popleft()
        key, _, came[j] = queue[0]
        best[j] = cost = key + size - here + c[j]
        key = cost + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, here, j))
    cuts, j = [], len(p) - 1
    while j:
        cuts.append(p[j])
        j = came[j]
    return cuts[::-1]


def closing_lengths(rest: int, size: int) -> list[int]:
    """Lengths for the last ``rest`` tokens: one padded window, or powers of two that need no padding."""
    powers = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return powers if (len(powers) - 1) * FORCED_CUT < size - rest else [rest]


class Packer:
    """Cuts a run of documents into sequences, holding a bounded number of tokens."""

    def __init__(self, ends: np.ndarray, size: int, first_sequence: int):
        self.ends, self.size, self.sequence = ends, size, first_sequence
        self.docs: list[tuple] = []  # doc_id, tokens already placed, all tokens, the others' ids
        self.held = 0

    def add(self, doc_id, ids: np.ndarray):
        self.docs.append((doc_id, 0, len(ids), ids))
        self.held += len(ids)

    def full(self) -> bool:
        return self.held >= HORIZON * self.size

    def flush(self, last: bool):
        """The pieces of all sequences that later documents can't improve, or of all if ``last``."""
        if not self.held:
            return None
        ids = np.concatenate([d[3] for d in self.docs])
        bounds = np.cumsum([0] + [len(d[3]) for d in self.docs])
        total = int(bounds[-1])
        cost = np.full(total + 1, -1, np.int32)
        cost[::GRID] = FORCED_CUT
        cost[1:][self.ends[ids]] = SENTENCE_CUT
        cost[bounds] = 0
        points = np.flatnonzero(cost >= 0)
        cuts = choose_cuts(points, cost[points], self.size)
        if last:
            start = cuts[-2] if len(cuts) > 1 else 0
            cuts = cuts[:-1] + list(start + np.cumsum(closing_lengths(total - start, self.size)))
        else:
            cuts = [c for c in cuts if c <= total - HORIZON // 8 * self.size]
        done = int(cuts[-1])
        edges = np.union1d([0, *cuts], bounds[bounds < done]).astype(np.int64)
        starts, stops = edges[:-1], edges[1:]
        owner = np.searchsorted(bounds, starts, "right") - 1
        window = np.searchsorted(cuts, starts, "right")
        opens = np.array([0, *cuts[:-1]], np.int64)[window]
        placed = np.array([d[1] for d in self.docs], np.int64)[owner]
        out = pa.record_batch({
            "sequence_id": pa.array(window + self.sequence, pa.int64()),
            "offset": pa.array(starts - opens, pa.int64()),
            "doc_id": pa.array([self.docs[i][0] for i in owner], pa.int64()),
            "start": pa.array(starts - bounds[owner] + placed, pa.int64()),
            "length": pa.array(stops - starts, pa.int64()),
            "doc_tokens": pa.array([self.docs[i][2] for i in owner], pa.int64()),
            "token_ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()),
        })
        self.sequence += len(cuts)
        kept = [(d[0], d[1] + max(0, done - int(at)), d[2], d[3][max(0, done - int(at)):])
                for d, at in zip(self.docs, bounds) if at + len(d[3]) > done]
        self.docs, self.held = kept, total - done
        return out


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack documents into sequences of at most ``max_tokens`` tokens, in stored order.

    Each document is its token ids followed by ``end_id``.  Cuts fall at
    document ends where possible, else at sentence ends, else inside a
    sentence, whichever costs least in padding plus cut penalties over the
    sequences ahead (see :func:`choose_cuts`).  A sequence is padded to
    ``max_tokens`` unless its length is a power of two; the last tokens of a
    partition use that to end without padding.

    Returns one row per piece: ``sequence_id``, ``offset`` in the sequence,
    ``doc_id``, ``start`` and ``length`` in the document's ids, ``doc_tokens``
    (all ids of the document) and ``token_ids`` (little-endian unsigned 32-bit).

    Every partition is packed by itself as it is read, so nothing is shuffled
    and a task holds some ``HORIZON`` sequences besides its longest document.
    A null or empty text is just ``end_id``; repeated rows are packed again
    each time; an empty table gives no pieces; columns other than ``doc_id``
    and ``text`` are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack_partition(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        cache = kept_in_worker(hash(tokenizer_json.value), lambda: PartIds(tokenizer_json.value))
        packer = Packer(cache.sentence_ends, max_tokens, TaskContext.get().partitionId() << 36)
        end = np.array([end_id], "<u4")
        for doc_ids, texts in some_at_once(batches):
            for doc_id, ids in zip(doc_ids, cache.texts(texts)):
                packer.add(doc_id, np.append(ids, end))
                if packer.full():
                    yield packer.flush(last=False)
            free_memory()
        if packer.held:
            yield packer.flush(last=True)

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(pack_partition, PIECES)
