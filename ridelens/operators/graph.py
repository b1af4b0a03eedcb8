"""Connected components of a two-sided graph (drivers and the taxis they drove)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import ensure_checkpoint_dir


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every ``left`` node with the smallest ``left`` id of its connected component.

    ``edges`` holds (left, right) pairs.  Each round sends the current labels
    from left nodes to right nodes and back, taking the minimum on each side.
    The distinct edges are checkpointed once (a lost executor re-reads them
    instead of rescanning the rides), then hash-partitioned by each side and
    kept in executor memory and disk with that partitioning, so a round joins
    them with the label tables without shuffling the edges again; the only
    shuffles per round are
    the grouped ``min`` steps, which combine partially per task first, so a
    right node with thousands of edges costs no single task more than its
    share.  Each round also lets every left node take its label's label
    (pointer jumping), so rounds grow with the logarithm of the graph's
    diameter.  Labels only decrease, and the loop stops when a round changes none
    (one small count per round).  The label table is checkpointed to the
    shared checkpoint folder, so the plan does not grow with the rounds and a
    lost executor does not replay them.

    Returns ``(left, component)`` pairs.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct().checkpoint()
    by_left = e.repartition(parts, left).persist(StorageLevel.MEMORY_AND_DISK)
    by_right = e.repartition(parts, right).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _propagate(by_left, by_right, left, right)
    finally:
        by_left.unpersist()
        by_right.unpersist()


def _jump(labels: DataFrame, left: str) -> DataFrame:
    """Replace each label by the smaller of it and its own label.

    A label is a left node of the same component, so its label is too; taking
    it halves the distance labels still have to travel, and a long chain of
    shared taxis settles in a number of rounds that grows with the logarithm
    of its length rather than with its length.  The join is keyed by label, so
    in one large component all its nodes meet one key; the table holds one row
    per left node (a driver population, not a ride count).  Its other side is
    cut down to the nodes that are still some node's label: few once large
    components form, so it is broadcast, or else split by adaptive skew handling.
    """
    in_use = labels.select("component").distinct()
    of_label = (labels.select(F.col(left).alias("component"), F.col("component").alias("_next"))
                .join(in_use, "component", "left_semi"))
    return (labels.join(of_label, "component", "left")
            .select(left, F.least("component", F.coalesce("_next", "component")).alias("component")))


def _propagate(by_left, by_right, left, right):
    labels = by_left.select(left).distinct().withColumn("component", F.col(left))
    while True:
        right_labels = (by_left.join(labels, left).groupBy(right)
                        .agg(F.min("component").alias("component")))
        new_labels = (by_right.join(right_labels, right).groupBy(left)
                      .agg(F.min("component").alias("component")))
        new_labels = _jump(new_labels, left).checkpoint()
        changed = (new_labels.alias("n").join(labels.alias("o"), left)
                   .where(F.col("n.component") != F.col("o.component")).limit(1).count())
        labels = new_labels
        if changed == 0:
            return labels
