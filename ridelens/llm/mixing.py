"""Mix document sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.common import WORD_PATTERN, join_small, stage

# Documents per bin of a source's sampling order, at least; larger sources use
# bins of about the root of their size, so neither bins nor their number grow fast.
BIN_DOCS = 1000

# Passes that fill what is left of a budget with documents that still fit.
FILL_PASSES = 4


def prose_share(text: Column) -> Column:
    """Quality weight from 1 (no letters) to 2 (all letters)."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return F.lit(1.0) + letters / F.greatest(F.length(text), F.lit(1))


def source_targets(sizes: DataFrame, weights=(1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Share the total size of all sources among them by weight.

    ``sizes`` has one row per ``source`` with its ``source_size`` and ``docs``.
    Sources in code-point order, null last, take the weights in turn.  No
    target exceeds ``max_epochs`` times its source; what is above goes to the
    others by weight.  Sources are filled in order of room per weight, so which
    of them are full follows from running sums.  The windows hold one row per
    source, not per document.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = (ranked.withColumn("weight", weight)
              .withColumn("cap", (max_epochs * F.col("source_size")).cast("double"))
              .withColumn("room", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    earlier = Window.orderBy("room", "rank").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    total = F.sum("source_size").over(everything).cast("double")
    weight_left = F.sum("weight").over(everything) - before("weight")
    full = ranked.withColumn("total", total).withColumn(
        "full", F.col("total") - before("cap") >= F.col("room") * weight_left)
    over = lambda c, is_full: F.sum(F.when(F.col("full") == is_full, F.col(c)).otherwise(0.0)).over(everything)
    share = F.col("weight") * (F.col("total") - over("cap", True)) / over("weight", False)
    return full.withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(share)).select(
        "source", "docs", "source_size", "target")


def mix_sources(docs: DataFrame, weights=(1, 2, 3), max_epochs: int = 3, seed: int = 42,
                quality=prose_share) -> DataFrame:
    """Choose how often each document enters the mix so that every source meets its target size.

    Sizes are words.  A source first repeats whole as often as its target
    holds it (complete epochs).  The rest is drawn without replacement:
    a document's exponential key ``-ln(u) / quality`` (``u`` is a hash of seed,
    id and text, so reruns agree) decides its place, and documents enter in
    that order while their running size fits; what stays free is filled with
    later documents that still fit.

    A source's order is cut into bins.  Bins before the one where the budget
    ends are taken whole, and only that bin is sorted, so a source with a third
    of all documents is spread like any other.  Words still free after it go on
    to the following bins that hold a document small enough, until fewer are left
    than a document has on average or no such bins are left.

    Returns ``doc`` (a struct of the input's columns, whatever their names),
    ``size``, ``source_size``, ``target``, ``copies`` and ``taken``
    (``size * copies``), one row per input row.  Null text has size 0; a null
    source is a source; rows repeated exactly are chosen together; an empty
    table gives an empty mix.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), text)
    unit = (F.shiftrightunsigned(draw, 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
    measured = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("source").alias("source"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"), draw.alias("draw"),
        # 1 - exp(-key) rises with the key and lies between 0 and 1
        (F.lit(1.0) - F.exp(F.log(unit) / quality(text))).alias("place"))
    slim = stage(measured.select("source", "size", "draw", "place"), "mix-sizes")

    sizes = slim.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, max_epochs)
    plan = (plan.withColumn("goal", F.round("target").cast("long"))  # epochs and rest both come from whole words
            .withColumn("epochs", F.when(F.col("source_size") > 0, F.expr("goal div source_size")).otherwise(F.lit(0).cast("long")))
            .withColumn("rest", F.col("goal") - F.col("epochs") * F.col("source_size"))
            .withColumn("bins", F.ceil(F.col("docs") / F.greatest(F.lit(float(BIN_DOCS)), F.sqrt("docs")))))
    plan = stage(plan, "mix-targets")

    def binned(rows):
        return join_small(rows, plan, ["source"]).withColumn("bin", F.floor(F.col("place") * F.col("bins")))

    bins = stage(binned(slim).groupBy("source", "bin").agg(F.sum("size").alias("words"),
                                                              F.min(F.nullif("size", F.lit(0))).alias("least")), "mix-bins")
    source = Window.partitionBy("source")
    order = source.orderBy("place", "draw").rowsBetween(Window.unboundedPreceding, 0)
    left = plan.select("source", F.lit(-1).cast("long").alias("done"), F.col("rest").alias("free"),
                       (F.col("source_size") / F.col("docs")).alias("usual"))
    whole, picked = [], []
    while not left.isEmpty():
        # bins after the last one tried, but for those whose smallest document is too large: whole ones while they fit,
        # then the one where the budget ends
        later = join_small(bins, left, ["source"], "inner").where("bin > done AND coalesce(least, 0) <= free").withColumn(
            "before", F.sum("words").over(source.orderBy("bin")) - F.col("words"))
        later = stage(later, "mix-later")
        whole.append(later.where("before + words <= free").select("source", "bin", F.lit(True).alias("whole")))
        ends = later.where("before <= free AND free < before + words").select(
            "source", "bin", (F.col("free") - F.col("before")).alias("free"), "usual")
        last = (join_small(binned(slim).select("source", "bin", "place", "draw", "size"), ends, ["source", "bin"], "inner")
                .groupBy("source", "bin", "usual", "place", "draw").agg(F.sum("size").alias("size"), F.first("free").alias("free"))
                .withColumn("picked", F.lit(False)))
        for _ in range(FILL_PASSES):
            fits = ~F.col("picked") & (F.col("size") <= F.col("free"))
            last = last.withColumn("running", F.sum(F.when(fits, F.col("size")).otherwise(0)).over(order))
            last = last.withColumn("new", fits & (F.col("running") <= F.col("free")))
            last = last.withColumn("free", F.col("free") - F.sum(F.when(F.col("new"), F.col("size")).otherwise(0)).over(source))
            last = last.withColumn("picked", F.col("picked") | F.col("new"))
        last = stage(last.select("source", "bin", "usual", "draw", "free", "picked"), "mix-picked")
        picked.append(last.where("picked").select("source", "draw", "picked"))
        left = stage(last.where("free > 0 AND free >= usual").select("source", F.col("bin").alias("done"), "free", "usual").distinct(), "mix-left")

    mixed = binned(measured)
    if picked:
        mixed = join_small(mixed, reduce(DataFrame.unionAll, picked), ["source", "draw"])
        mixed = join_small(mixed, reduce(DataFrame.unionAll, whole), ["source", "bin"])
    else:
        mixed = mixed.withColumns({"picked": F.lit(False), "whole": F.lit(False)})
    chosen = F.coalesce("picked", "whole", F.lit(False))
    copies = (F.col("epochs") + chosen.cast("long")).alias("copies")
    return mixed.select("doc", "size", "source_size", "target", copies).withColumn("taken", F.col("size") * F.col("copies"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: every document as often as it was taken, with its own columns."""
    return (mixed.where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("doc.*"))
