"""Rides that could have been one: pairs that start and end near each other within minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.geo import inside_area, micro_degrees, recorded
from ridelens.functions.time import epoch_seconds
from ridelens.session import fresh_folder
from ridelens.sources.sinks import stage_table

RIDE = ["medallion", "hack_license", "pickup_datetime"]
ENDS = {"x1": "pickup_longitude", "y1": "pickup_latitude", "x2": "dropoff_longitude", "y2": "dropoff_latitude"}

# Bits of a ride's number below those of the sum of differences, which needs 16 at most.
NUMBER_BITS = 47


def _in_order(number: Column) -> Column:
    """Spark's row number of a sorted table in fewer bits: up to 2^17 partitions of 2^30 rows."""
    return F.shiftleft(F.shiftright(number, 33), 30) + number.bitwiseAND((1 << 30) - 1)


def _cell(value: Column, name: str, spans: dict[str, int]) -> Column:
    return F.floor(value / F.lit((2 if name == "t" else 4) * spans[name])).cast("int")


def _by_place(rides: DataFrame) -> DataFrame:
    """The cells of the coordinates as one number, ``place``.

    It holds the last eight bits of each, in which neighbouring cells differ.
    Places far apart may share a number; comparing the rides tells them apart.
    """
    cells = [f"{n}_cell" for n in ENDS]
    bits = [F.shiftleft(F.col(c).bitwiseAND(255).cast("long"), 8 * i) for i, c in enumerate(cells)]
    return rides.withColumn("place", sum(bits[1:], bits[0])).drop(*cells)


def _searches(rides: DataFrame, spans: dict[str, int]) -> DataFrame:
    """Each ride once per cell in which a later partner may stand."""
    asking = rides.select(*[F.col(n).alias(f"my_{n}") for n in ("ride", "taxi", *spans)])
    for n, span in spans.items():
        first, last = F.col(f"my_{n}") - (0 if n == "t" else span), F.col(f"my_{n}") + span
        asking = asking.select("*", F.explode(F.sequence(_cell(first, n, spans), _cell(last, n, spans))).alias(f"{n}_cell"))
    return _by_place(asking)


def shared_ride_partners(trips: DataFrame, seconds: int = 600, degrees: float = 0.01) -> DataFrame:
    """For each ride, how many rides of other taxis it could have been shared with, and the closest of them.

    Two rides match if their pickups are at most ``seconds`` apart and both
    ends at most ``degrees`` in longitude and in latitude.

    Rides are numbered by their pickup, and each looks for later partners only,
    so a pair meets once.  Time is cut into cells twice as long as the
    allowance, coordinates into cells four times as wide.  A ride stands in its
    own cell, and looks in each cell that its surroundings touch: one or two per
    dimension, eight in all on average.  Wider cells would save little more and
    compare many more rides.  What crosses the network per search is a few
    numbers.  The order of the numbers decides ties, so the best partner is the
    smallest of one number per pair, found in a partial aggregation right after
    the join.
    """
    reach = round(degrees * 1_000_000)
    if 4 * reach >= 1 << (63 - NUMBER_BITS):
        raise ValueError("degrees may be 0.016 at most")
    whole = recorded("pickup_longitude", "pickup_latitude") & recorded("dropoff_longitude", "dropoff_latitude") \
        & inside_area("pickup_longitude", "pickup_latitude") & inside_area("dropoff_longitude", "dropoff_latitude")
    rides = trips.where(whole).select(*RIDE, *[micro_degrees(c).alias(n) for n, c in ENDS.items()])
    order = ["pickup_datetime", "medallion", "hack_license", *ENDS]
    # equal rides fall into the same range, so that they needn't move again to become one
    rides = rides.repartitionByRange(*order).distinct().sortWithinPartitions(*order).select(
        _in_order(F.monotonically_increasing_id()).alias("ride"), *RIDE, epoch_seconds("pickup_datetime").alias("t"),
        F.xxhash64("medallion").alias("taxi"), *ENDS)
    rides = stage_table(rides, fresh_folder(trips.sparkSession, "rides_to_share"))

    spans = {"t": seconds, **dict.fromkeys(ENDS, reach)}
    there = rides.select("ride", "taxi", *spans, *[_cell(F.col(n), n, spans).alias(f"{n}_cell") for n in spans])
    pairs = _searches(rides, spans).join(_by_place(there), ["t_cell", "place"]).where(
        (F.col("my_ride") < F.col("ride")) & (F.col("my_taxi") != F.col("taxi")))
    apart = {n: F.abs(F.col(f"my_{n}") - F.col(n)) for n in spans}
    for n, span in spans.items():
        pairs = pairs.where(apart[n] <= span)
    gap = sum((apart[n] for n in ENDS), F.lit(0).cast("long"))
    both = F.array(F.struct(F.col("my_ride").alias("ride"), F.col("ride").alias("other")),
                   F.struct("ride", F.col("my_ride").alias("other")))
    best = pairs.select(gap.alias("gap"), F.inline(both)).groupBy("ride").agg(
        F.count(F.lit(1)).alias("num_matches"), F.min(F.shiftleft("gap", NUMBER_BITS) + F.col("other")).alias("best"))
    best = best.select("ride", "num_matches", F.shiftright("best", NUMBER_BITS).alias("gap"),
                       F.col("best").bitwiseAND((1 << NUMBER_BITS) - 1).alias("partner"))
    partners = rides.select(F.col("ride").alias("partner"), F.col("medallion").alias("partner_medallion"),
                            F.col("hack_license").alias("partner_hack_license"), F.col("pickup_datetime").alias("partner_pickup"))
    return best.join(rides, "ride").join(partners, "partner").select(
        *RIDE, "partner_medallion", "partner_hack_license", "partner_pickup", (F.col("gap") / 1_000_000).alias("gap"), "num_matches")


_INSIDE = " AND ".join(f"{end}_longitude BETWEEN -74.30 AND -73.65 AND {end}_latitude BETWEEN 40.45 AND 40.95" for end in ("pickup", "dropoff"))

SHARED_RIDE_PARTNERS_SQL = f"""
WITH rides AS (SELECT DISTINCT medallion, hack_license, pickup_datetime,
                 {", ".join(f"CAST({c} AS DECIMAL(12,6)) AS {n}" for n, c in ENDS.items())} FROM trips WHERE {_INSIDE}),
numbered AS (SELECT *, row_number() OVER (ORDER BY pickup_datetime) AS n FROM rides),
pairs AS (
  SELECT a.*, b.medallion AS partner_medallion, b.hack_license AS partner_hack_license, b.pickup_datetime AS partner_pickup,
         abs(a.x1 - b.x1) + abs(a.y1 - b.y1) + abs(a.x2 - b.x2) + abs(a.y2 - b.y2) AS gap
  FROM numbered a JOIN numbered b ON a.medallion <> b.medallion
   AND b.pickup_datetime BETWEEN a.pickup_datetime - INTERVAL 600 SECOND AND a.pickup_datetime + INTERVAL 600 SECOND
   AND abs(a.x1 - b.x1) <= 0.01 AND abs(a.y1 - b.y1) <= 0.01 AND abs(a.x2 - b.x2) <= 0.01 AND abs(a.y2 - b.y2) <= 0.01),
ranked AS (SELECT *, count(*) OVER (PARTITION BY n) AS num_matches, row_number() OVER (
             PARTITION BY n ORDER BY gap, partner_pickup, partner_medallion, partner_hack_license) AS place FROM pairs)
SELECT medallion, hack_license, pickup_datetime, partner_medallion, partner_hack_license, partner_pickup,
       CAST(gap AS DOUBLE) AS gap, num_matches
FROM ranked WHERE place = 1
"""
