"""Quality rules whose limits adapt to each language and source."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.common import join_small, stage, text_bytes

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\r\x0b\x0c"

# Shares that most texts don't have at all are judged by their logarithm; 0 counts as this little.
LEAST = 1e-6
NONE = math.log(LEAST)

# What the adaptive limits judge.  Word length is judged as it is, with this much room besides the spread; of each share
# the number is what passes everywhere unless a group shows otherwise.
WORD_ROOM = 1.5
SHARES = {
    "symbol_rate": ("n_symbols / word_chars", 0.02),
    "dup_line_rate": ("n_dup_lines / n_lines", 0.4),
    "repeat_rate": ("n_repeat_words / n_words", 0.3),
}
RATES = {"word_length": "word_chars / n_words"} | {name: share for name, (share, _) in SHARES.items()}

# How many times the width of a group's densest half a text may lie beyond that half: of exponentially spread word
# lengths, 0.2 % lie further out.  On the scale of logarithms tails are short, and a little room is added.
REACH, LOG_REACH, LOG_ROOM = 8.0, 1.5, 0.5

# A share of e times what passes everywhere is normal for a group only if this part of its texts have such shares, one of
# e squared times only with twice as many, and so on.  With FULL_TRUST more the group's own texts decide alone.
NEEDED, FULL_TRUST = 0.2, 0.2

# As many texts of its own as this weigh as much in a group's limits as what its language usually has,
# and in a language's as what all texts have.  The densest half is steady from some tens of texts on.
BORROWED_TEXTS = 20

SKETCH_SIZE = 2048

# Quantiles read from a sketch.
STEPS = 200


def count_features(text: bytes) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, lines with a word, repeated lines and words in repeated 3-word windows."""
    words = text.split()
    chars = len(text.translate(None, WHITE + bytes(range(0x80, 0xC0))))  # UTF-8 continuation bytes aren't characters
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated


def features(text: Column) -> Column:
    """A struct column of ``count_features`` for a binary text column."""
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{n} long" for n in names))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_features(t) for t in texts], columns=names, dtype="int64")

    return counted(text)


def adaptive_limits(rated: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each rate per ``lang`` and ``source``; shares are given by their logarithm.

    Each group's values go into mergeable quantile sketches (combined per task
    before any shuffle, so a hot source is one sketch per task).  Merging the
    group sketches gives those of the languages and of all texts.  A group's
    limits lie between its own and its language's, the nearer to its own the
    more texts it has, so no group changes limits at a fixed size.

    The limits start from the densest half of a group: the shortest interval
    that holds half of its values.  Junk that makes up less than half of the
    texts, on whichever side, doesn't move it.  Most texts have no symbols or
    repeats at all.  There, the texts that have some are looked at by
    themselves: how many they are, and where their densest half lies.  Many texts
    with somewhat more than usual, such as tables or code, are taken as normal
    for the group; the further out they lie, the more of them it takes.
    """
    sketches = rated.groupBy("lang", "source").agg(
        F.count("*").alias("texts"), *[F.count_if(F.col(r) > NONE).alias(f"{r}_some") for r in SHARES],
        *[F.kll_sketch_agg_double(r, F.lit(SKETCH_SIZE)).alias(r) for r in RATES])
    groups = stage(sketches, "quality-sketches")
    merged = [F.sum(c).alias(c) for c in ["texts", *[f"{r}_some" for r in SHARES]]] + [
        F.kll_merge_agg_double(r, F.lit(SKETCH_SIZE)).alias(r) for r in RATES]
    languages = groups.groupBy("lang").agg(*merged)
    everyone = groups.agg(*merged).where("texts > 0")

    ranks = F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)])

    def densest_half(rate: str, above: Column) -> Column:
        """Width, low and high end of the shortest interval with half of the values ranked above a share of the texts."""
        at = lambda part: F.element_at(rate, F.ceil(STEPS * (above + (1 - above) * part)).cast("int") + 1)
        return F.array_min(F.array(*[F.struct((at(p / 100 + 0.5) - at(p / 100)).alias("width"), at(p / 100).alias("low"),
                                              at(p / 100 + 0.5).alias("high")) for p in range(0, 51, 5)]))

    def limits(level: DataFrame, keys) -> DataFrame:
        level = level.withColumns({r: F.kll_sketch_get_quantile_double(r, ranks) for r in RATES})
        half = densest_half("word_length", F.lit(0.0))
        room = REACH * half["width"] + WORD_ROOM
        cols = [F.struct((half["low"] - room).alias("low"), (half["high"] + room).alias("high")).alias("word_length")]
        for rate, (_, usual) in SHARES.items():
            some = F.col(f"{rate}_some") / F.col("texts")
            half = densest_half(rate, 1 - some)
            beyond = F.greatest(F.lit(0.0), (half["low"] + half["high"]) / 2 - math.log(usual))
            trust = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (some - NEEDED * beyond) / FULL_TRUST))
            own = half["high"] + LOG_REACH * half["width"] + LOG_ROOM
            high = F.exp(math.log(usual) + trust * (own - math.log(usual)))
            cols.append(F.struct(F.lit(0.0).alias("low"), high.alias("high")).alias(rate))
        return level.select(*keys, "texts", F.struct(*cols).alias("limits"))

    def blend(texts, own, wider) -> Column:
        weight = F.col(texts) / (F.col(texts) + F.lit(BORROWED_TEXTS))
        mixed = lambda rate, side: weight * F.col(own)[rate][side] + (1 - weight) * F.col(wider)[rate][side]
        return F.struct(*[F.struct(*[mixed(r, side).alias(side) for side in ("low", "high")]).alias(r) for r in RATES])

    own = limits(groups, ["lang", "source"])
    overall = stage(limits(everyone, []).select(F.col("limits").alias("of_all")), "quality-all")  # one row of numbers
    by_language = limits(languages, ["lang"]).crossJoin(F.broadcast(overall)).select("lang", blend("texts", "limits", "of_all").alias("of_language"))
    all_levels = join_small(own, stage(by_language, "quality-languages"), ["lang"])
    return all_levels.select("lang", "source", blend("texts", "limits", "of_language").alias("limits"))


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Count each text's features and decide whether to keep it.

    A text fails the base rules with fewer than ``min_words`` words or more
    than ``max_repeat_percent`` percent of its words in repeated 3-word windows.
    The others are held against limits learned from all that pass, per
    ``lang`` and ``source``: a text goes if one of its rates lies far outside
    what its group usually has.

    Returns one row per document: ``doc_id``, the counts, ``base_failed``,
    ``broken`` (names of the rates outside their limits) and ``kept``.  A null
    text is empty and fails; null languages and sources are groups of their
    own; repeated rows count each time; other columns are ignored.
    """
    counted = docs.select("doc_id", "lang", "source", features(text_bytes()).alias("f")).select("doc_id", "lang", "source", "f.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    counted = stage(counted.withColumn("base_failed", failed), "quality-counts")
    scaled = {r: f"ln(greatest({e}, {LEAST}))" if r in SHARES else e for r, e in RATES.items()}
    rated = counted.where("NOT base_failed").select("lang", "source", *[F.expr(e).alias(r) for r, e in scaled.items()])
    limits = stage(adaptive_limits(rated), "quality-limits")
    broken = F.array_compact(F.array(*[
        F.when(~F.expr(e).between(F.col(f"limits.{r}.low"), F.col(f"limits.{r}.high")), F.lit(r)) for r, e in RATES.items()]))
    judged = join_small(counted, limits, ["lang", "source"]).withColumn(
        "broken", F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(broken))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0)).drop("lang", "source", "limits")
