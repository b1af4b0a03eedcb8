"""Where rides lead in the long run, and the quickest chains of stretches between places.

Both work on flows between cells of the service area.  The area has some 3,400
cells however many rides there are, so a table of flows has a fixed bound and
fits one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.geo import grid_cell, inside_area, recorded

ENDS = ["pickup", "dropoff"]
CELLS = [f"{end}_{axis}_cell" for end in ENDS for axis in ("lon", "lat")]

# Pickup cells whose searches share one copy of the network.
CELLS_PER_SEARCH = 64


def rides_between_cells(trips: DataFrame) -> DataFrame:
    """Rides with both ends recorded inside the service area, with the cells of both ends."""
    for end in ENDS:
        trips = trips.where(recorded(f"{end}_longitude", f"{end}_latitude") & inside_area(f"{end}_longitude", f"{end}_latitude"))
    return trips.select("*", *[grid_cell(f"{end}_{name}").alias(f"{end}_{axis}_cell")
                               for end in ENDS for axis, name in (("lon", "longitude"), ("lat", "latitude"))])


def long_run_shares(start: np.ndarray, end: np.ndarray, rides: np.ndarray, cells: int, follow: float = 0.85) -> np.ndarray:
    """PageRank of cells ``0..cells-1`` over weighted flows, by repeated steps until nothing moves.

    From a cell without rides the next step goes anywhere.
    """
    leaving = np.bincount(start, rides, cells)
    chance = rides / leaving[start]
    share = np.full(cells, 1 / cells)
    while True:
        followed = np.bincount(end, chance * share[start], cells) * follow
        after = followed + (1 - followed.sum()) / cells
        if np.abs(after - share).sum() < 1e-14:
            return after
        share = after


def taxi_drift_by_cell(trips: DataFrame) -> DataFrame:
    """Per cell of the grid: pickups, dropoffs, and the share of time a taxi spends there that follows ride after ride.

    The rides are added up per pair of cells on the cluster; the flows between
    all cells then go to one task.
    """
    flows = rides_between_cells(trips).groupBy(*CELLS).agg(F.count(F.lit(1)).alias("rides"))

    def rank(table: pd.DataFrame) -> pd.DataFrame:
        places = table[CELLS].to_numpy().reshape(-1, 2)  # start and end of the first flow, of the second, and so on
        cells, number = np.unique(places, axis=0, return_inverse=True)
        start, end = number.reshape(-1, 2).T
        rides = table["rides"].to_numpy()
        return pd.DataFrame({
            "lon_cell": cells[:, 0], "lat_cell": cells[:, 1],
            "num_pickups": np.bincount(start, rides, len(cells)).astype(np.int64),
            "num_dropoffs": np.bincount(end, rides, len(cells)).astype(np.int64),
            "drift": long_run_shares(start, end, rides, len(cells))})

    return flows.groupBy().applyInPandas(
        rank, "lon_cell long, lat_cell long, num_pickups long, num_dropoffs long, drift double")


def shortest_times(times: np.ndarray, source: int) -> np.ndarray:
    """Least total time from one cell to each other over a matrix of direct times (infinite where there is none).

    The nearest open cell is settled and its neighbours updated, one cell after the other.
    """
    reached = times[source].copy()
    open_ = reached.copy()
    while (nearest := int(open_.argmin())) is not None and np.isfinite(open_[nearest]):
        near = reached[nearest]
        open_[nearest] = np.inf
        through = near + times[nearest]
        better = through < reached
        reached[better] = open_[better] = through[better]
    return reached


def quickest_way_between_cells(trips: DataFrame, enough: int = 5) -> DataFrame:
    """For pairs of cells with fewer than ``enough`` rides: their median time, and the least time over well-travelled stretches.

    A stretch is a pair of cells, in one direction, with ``enough`` rides; it
    takes their median time.  Searches are dealt out by pickup cell,
    ``CELLS_PER_SEARCH`` of them to a task, each task with the stretches of the
    whole area.
    """
    rides = rides_between_cells(trips).where("trip_time_in_secs > 0").where(
        "pickup_lon_cell <> dropoff_lon_cell OR pickup_lat_cell <> dropoff_lat_cell")
    pairs = rides.groupBy(*CELLS).agg(F.count(F.lit(1)).alias("num_rides"), F.median("trip_time_in_secs").alias("secs"))
    number = [(F.col(f"{end}_lon_cell") * 100_000 + F.col(f"{end}_lat_cell")).alias(end) for end in ENDS]  # one number per cell
    pairs = pairs.select(*CELLS, *number, "num_rides", "secs")
    few = pairs.where(F.col("num_rides") < enough)
    tasks = few.select("pickup").distinct().agg(F.ceil(F.count("*") / CELLS_PER_SEARCH).alias("tasks"))
    asked = few.crossJoin(F.broadcast(tasks)).withColumn("task", F.pmod(F.hash("pickup"), F.col("tasks")))  # `tasks` is one row
    task = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task")
    network = pairs.where(F.col("num_rides") >= enough).crossJoin(F.broadcast(tasks.where("tasks > 0"))).select(
        task, F.col("pickup").alias("start"), F.col("dropoff").alias("end"), F.col("secs").alias("usual"))

    def search(asked: pd.DataFrame, network: pd.DataFrame) -> pd.DataFrame:
        cells = np.unique(network[["start", "end"]].to_numpy())
        place = lambda column: np.searchsorted(cells, column)
        times = np.full((len(cells), len(cells)), np.inf)
        times[place(network["start"]), place(network["end"])] = network["usual"]
        chain = pd.Series(np.nan, asked.index)
        known = asked["pickup"].isin(cells) & asked["dropoff"].isin(cells)
        for pickup, group in asked[known].groupby("pickup"):
            chain[group.index] = shortest_times(times, int(place(pickup)))[place(group["dropoff"])]
        found = asked[[*CELLS, "num_rides"]].assign(direct_secs=asked["secs"], chain_secs=chain)
        return found.astype({"chain_secs": object}).where(np.isfinite(found), None)

    schema = ", ".join(f"{c} long" for c in [*CELLS, "num_rides"]) + ", direct_secs double, chain_secs double"
    return asked.groupBy("task").cogroup(network.groupBy("task")).applyInPandas(search, schema)
