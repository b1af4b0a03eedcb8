"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections import Counter
from math import log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.common import WordCache, kept_in_worker, text_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGES = ".,;:!?\"'()[]{}<>|*_-#"

# Features are hashed to this many weights.
FEATURES = 1 << 18

# The training sample: labelled texts of each kind, and the longest text taken (in characters).
SAMPLE_DOCS = 1000
SAMPLE_CHARS = 8_000

# A longer text is learned from as this many pieces, spread evenly from its start to its end.
PIECES = 8

# Log-likelihood ratio from which a word or stem counts as a mark of toxic texts.
EVIDENCE = 30.0

ROUNDS = 20
WORDS_AT_ONCE = 1 << 19


def word_features(word: bytes) -> tuple[int, int, int, int]:
    """Hashed features of a word: itself and its first letters."""
    core = word.decode().lower().strip(EDGES)
    return tuple(xxhash.xxh32_intdigest(f, i) % FEATURES for i, f in enumerate((core, core[:4], core[:5], core[:6])))


class Steps:
    """Words of several texts, laid out position by position so that all texts advance together."""

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        opens = (np.cumsum(lengths) - lengths)[longest_first]
        ordered = lengths[longest_first]
        steps = int(ordered[0]) if len(ordered) else 0
        self.active = np.searchsorted(-ordered, -np.arange(steps), "left")  # texts longer than each position
        self.at = np.concatenate([[0], np.cumsum(self.active)])
        rank = np.arange(self.at[-1]) - np.repeat(self.at[:-1], self.active)
        self.order = opens[rank] + np.repeat(np.arange(steps), self.active)


def _message(odds, transitions):
    """Log odds that the next state is toxic, given those of this one."""
    (t00, t01), (t10, t11) = transitions
    return np.logaddexp(t01, odds + t11) - np.logaddexp(t00, odds + t10)


def marginals(emissions: np.ndarray, steps: Steps, transitions: np.ndarray):
    """Forward-backward over all texts at once.

    Takes each word's log odds of being toxic by its features.  Returns the
    forward log odds and the backward messages in the order of ``steps``; their
    sum is the log odds of the word's marginal.
    """
    u, at, active = emissions[steps.order], steps.at, steps.active
    forward, backward = u.copy(), np.zeros_like(u)
    for t in range(1, len(active)):
        forward[at[t]:at[t + 1]] += _message(forward[at[t - 1]:at[t - 1] + active[t]], transitions)
    for t in range(len(active) - 1, 0, -1):
        later = u[at[t]:at[t + 1]] + backward[at[t]:at[t + 1]]
        backward[at[t - 1]:at[t - 1] + active[t]] = _message(later, transitions.T)
    return forward, backward


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log-likelihood ratio of a feature's share in toxic and clean texts; 0 if it isn't higher in toxic ones."""
    if toxic * all_clean <= clean * all_toxic:
        return 0.0
    rate = (toxic + clean) / (all_toxic + all_clean)
    term = lambda seen, total: (seen * log(seen / (total * rate)) if seen else 0) + (
        (total - seen) * log((total - seen) / (total * (1 - rate))) if total > seen else 0)
    return 2 * (term(toxic, all_toxic) + term(clean, all_clean))


def _distinct(texts: list[bytes]) -> np.ndarray:
    """Which texts are no near copy of an earlier one, by the smallest hash of their 3-word runs.

    Copies of one toxic text would make all of its rare words look toxic.
    """
    seen, fresh = set(), np.zeros(len(texts), bool)
    for i, text in enumerate(texts):
        words = text.split()
        least = min((xxhash.xxh64_intdigest(b" ".join(words[j:j + 3])) for j in range(max(1, len(words) - 2))))
        fresh[i] = least not in seen
        seen.add(least)
    return fresh


class ToxicityModel:
    """Feature weights, transitions and the step from marked words to a document score."""

    def __init__(self):
        self.weights = np.zeros(FEATURES, np.float32)
        self.bias = -6.0
        self.transitions = np.zeros((2, 2))
        self.document = np.array([-4.0, 3.0])

    def fit(self, texts: list[bytes], toxic: list[int], prior: float) -> "ToxicityModel":
        """Learn from texts and their labels; ``prior`` is the log odds of a toxic text outside the sample.

        Labels are per text.  A word of a toxic text is labelled toxic if one of
        its features marks toxic texts beyond doubt; all other words are clean.
        """
        toxic = np.array(toxic, bool)
        if not toxic.any() or toxic.all():
            return self
        fresh = _distinct(texts)
        numbers: dict[bytes, int] = {}
        texts = [[numbers.setdefault(w, len(numbers)) for w in t.split()] for t in texts]
        features = np.array([word_features(w) for w in numbers] or [(0,) * 4])
        seen = (Counter(), Counter())
        for words, label, new in zip(texts, toxic, fresh):
            if words and new:
                seen[int(label)].update(np.unique(features[list(set(words))]).tolist())
        n_toxic, n_clean = int((toxic & fresh).sum()), int((~toxic & fresh).sum())
        marks = np.array([f for f, n in seen[1].items() if evidence(n, seen[0][f], n_toxic, n_clean) >= EVIDENCE], int)
        marked = np.isin(features, marks).any(axis=1)

        lengths = np.array([len(t) for t in texts])
        words = np.array([w for t in texts for w in t], int)
        steps = Steps(lengths)
        labels = (marked[words] & np.repeat(toxic, lengths))[steps.order]
        before = np.concatenate([np.arange(a, a + n) for a, n in zip(steps.at[:-2], steps.active[1:])] or [np.zeros(0, int)])
        after = np.arange(steps.active[0] if len(steps.active) else 0, len(words))
        observed = np.bincount(2 * labels[before] + labels[after], minlength=4).reshape(2, 2)
        squares, bias_square, step_square = np.full(FEATURES, 1e-6), 1e-6, np.full((2, 2), 1e-6)
        ordered = words[steps.order]
        for _ in range(ROUNDS):
            forward, backward = marginals(self._emissions(features)[words], steps, self.transitions)
            error = labels - _sigmoid(forward + backward)
            slope = np.zeros(FEATURES)
            np.add.at(slope, features, np.bincount(ordered, error, len(features))[:, None])
            slope -= 0.01 * self.weights
            squares += slope ** 2
            self.weights += (0.5 * slope / np.sqrt(squares)).astype(np.float32)
            bias_square += error.sum() ** 2
            self.bias += 0.5 * error.sum() / np.sqrt(bias_square)
            # expected transitions, from the state before and all that follows
            later = forward[after] - _message(forward[before], self.transitions) + backward[after]
            joint = np.stack([np.zeros(len(later)), later, forward[before], forward[before] + later]) + self.transitions.reshape(4, 1)
            joint = np.exp(joint - joint.max(axis=0))
            slope = observed - (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
            step_square += slope ** 2
            self.transitions += 0.3 * slope / np.sqrt(step_square)

        odds = self._emissions(features)
        amount = np.log1p([(p ** 2).sum() for p in self.words([odds[t] for t in texts])])
        weight = np.where(toxic, 1 / toxic.sum(), 1 / (~toxic).sum())
        for _ in range(2000):
            error = weight * (toxic - _sigmoid(self.document[0] + self.document[1] * amount))
            self.document += 0.5 * np.array([error.sum(), (error * amount).sum()])
        self.document[0] += np.clip(prior, -3, 3)
        return self

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        return self.bias + self.weights[features].sum(axis=1)

    def words(self, emissions: list[np.ndarray]) -> list[np.ndarray]:
        """Each word's probability of being toxic, per text."""
        lengths = np.array([len(e) for e in emissions], int)
        if not lengths.sum():
            return list(emissions)
        steps = Steps(lengths)
        forward, backward = marginals(np.concatenate(emissions), steps, self.transitions)
        out = np.empty(len(forward))
        out[steps.order] = _sigmoid(forward + backward)
        return np.split(out, np.cumsum(lengths)[:-1])

    def score(self, chances: np.ndarray) -> float:
        """Probability that a text is toxic, from the number of likely toxic words."""
        return float(_sigmoid(self.document[0] + self.document[1] * np.log1p((chances ** 2).sum())))


class Emissions(WordCache):
    """Log odds of words by their features, computed once each."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def compute(self, word: bytes) -> float:
        weights = self.model.weights
        return self.model.bias + float(sum(weights[f] for f in word_features(word)))


def toxic_spans(text: str, chances: np.ndarray) -> list[tuple[int, int, float]]:
    """Start, end and highest probability of each run of words that are rather toxic than not."""
    spans = []
    for i, (word, chance) in enumerate(zip(WORD.finditer(text), chances)):
        if chance >= 0.5:
            if spans and spans[-1][3] == i - 1:
                start, _, most, _ = spans.pop()
                spans.append((start, word.end(), max(most, chance), i))
            else:
                spans.append((word.start(), word.end(), chance, i))
    return [(a, b, float(p)) for a, b, p, _ in spans]


def sampled_text(text: str, chars: int) -> Column:
    """A text of up to ``chars`` characters whole, a longer one as ``PIECES`` pieces of that length together."""
    width = chars // PIECES
    step = (F.length(text) - width) / (PIECES - 1)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.substring(text, (i * step).cast("int") + 1, F.lit(width)))
    return F.when(F.length(text) <= chars, F.col(text)).otherwise(F.array_join(pieces, " "))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS,
                 sample_chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Fit the model on a bounded sample of labelled documents.

    ``docs`` has ``doc_id, text`` and ``labels`` ``doc_id, toxic`` (0 or 1; other
    rows take no part).  For each label, ``2 * sample_docs`` ids are drawn by
    their hash, so a rerun draws the same, and sent to the tasks that read the
    texts: no text is shuffled.  Of these at most ``sample_docs`` per label are
    used, of each at most ``sample_chars`` characters (see :func:`sampled_text`).
    Without both labels the model calls nothing toxic.
    """
    rows = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    counts = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    sample = []
    for label in (0, 1):
        drawn = rows.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * sample_docs)
        texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
            "doc_id", sampled_text("text", sample_chars).alias("text"), "toxic")
        sample += texts.orderBy(F.xxhash64("doc_id"), "text").limit(sample_docs).select("text", "toxic").collect()
    prior = np.log(max(counts.get(1, 0), 1) / max(counts.get(0, 0), 1))
    return ToxicityModel().fit([r.text.encode() for r in sample], [r.toxic for r in sample], prior)


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """A struct column: ``score`` from 0 to 1 and ``spans`` (start, end, chance) of toxic words.

    Offsets are characters of the text.  Whole texts are scored, whatever their
    length; null and empty texts have no spans and the score of no evidence.
    """
    @F.pandas_udf("score double, spans array<struct<start: int, end: int, chance: double>>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        odds = kept_in_worker(hash(model.weights.tobytes()), lambda: Emissions(model))
        scores, spans, held, size = [], [], [], 0

        def judge():
            for text, chances in zip((t for t, _ in held), model.words([e for _, e in held])):
                scores.append(model.score(chances))
                hit = len(chances) and chances.max() >= 0.5
                spans.append([dict(start=a, end=b, chance=p) for a, b, p in toxic_spans(text.decode(), chances)] if hit else [])

        for text in texts:
            words = text.split()
            held.append((text, np.fromiter(map(odds.__getitem__, words), np.float64, len(words))))
            size += len(words)
            if size >= WORDS_AT_ONCE:
                judge()
                held, size = [], 0
        judge()
        return pd.DataFrame({"score": scores, "spans": spans})

    return judged(text_bytes(text))
