"""Warn of drivers who have worked too long without a break, while their rides are being reported."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from ridelens.functions.time import epoch_seconds, from_epoch_seconds
from ridelens.streaming.jobs import read_batches, start_batches

BREAK = 6 * 3600
LIMIT = 12 * 3600
DAY = 24 * 3600

CHANGES = "hack_license string, start long, over long, rides long"


class ShiftAlerts(StatefulProcessor):
    """Keeps one driver's pickup times and the alerts they give.

    Pickups lie in lists per day, with a summary of each day beside them: its
    first and last pickup, their number, and whether any break divides them.  A
    search for the ends of a shift steps over undivided days by their summary,
    so it stays cheap for the placeholder driver, who never takes a break.
    """

    def init(self, handle) -> None:
        self.pickups = handle.getMapState("pickups", "day long", "secs array<long>")
        self.days = handle.getMapState("days", "day long", "first long, last long, rides long, undivided boolean")
        self.alerts = handle.getMapState("alerts", "start long", "over long, rides long")

    def handleInputRows(self, key, rows, timerValues):
        times = np.unique(np.concatenate([batch["pickup"].to_numpy() for batch in rows]))
        new = [secs for day in np.unique(times // DAY).tolist() for secs in self.add(day, times[times // DAY == day])]
        out, end = [], None
        for secs in new:
            if end is None or secs > end:  # else it is in the shift just looked at
                start, end = self.edge(secs, -1), self.edge(secs, 1)
                out += self.update(start, end)
        if out:
            yield pd.DataFrame([(key[0], *change) for change in out], columns=["hack_license", "start", "over", "rides"]).astype(
                {"over": "Int64", "rides": "Int64"})

    def close(self) -> None:
        pass

    def of_day(self, day: int) -> np.ndarray:
        found = self.pickups.getValue((day,)) if self.pickups.containsKey((day,)) else None
        return np.array(found[0] if found else [], np.int64)

    def add(self, day: int, times: np.ndarray) -> list[int]:
        """Store a day's pickups and return those that weren't known."""
        held = self.of_day(day)
        new = np.setdiff1d(times, held)
        if len(new):
            held = np.union1d(held, new)
            self.pickups.updateValue((day,), (held.tolist(),))
            undivided = bool((np.diff(held) <= BREAK).all())
            self.days.updateValue((day,), (int(held[0]), int(held[-1]), len(held), undivided))
        return new.tolist()

    def edge(self, secs: int, step: int) -> int:
        """The first (``step`` -1) or last (1) pickup of the shift with a pickup at ``secs``."""
        day, inside = secs // DAY, True
        while inside or self.days.containsKey((day,)):
            if not inside:
                first, last, _, undivided = self.days.getValue((day,))
                near, far = (first, last) if step > 0 else (last, first)
                if abs(near - secs) > BREAK:
                    break
                secs = far if undivided else near
            if inside or not undivided:
                times = self.of_day(day)
                times = times[times >= secs] if step > 0 else times[times <= secs][::-1]
                breaks = np.flatnonzero(np.abs(np.diff(times)) > BREAK)
                secs = int(times[breaks[0] if len(breaks) else -1])
                if len(breaks):
                    break
            day, inside = day + step, False
        return secs

    def update(self, start: int, end: int) -> list[tuple]:
        """Bring the alerts of a shift up to date; returns those that changed, withdrawn ones without values."""
        over, rides = None, 0
        for day in range((start + LIMIT) // DAY, end // DAY + 1):
            if not self.days.containsKey((day,)):
                continue
            first, last, number, _ = self.days.getValue((day,))
            if first <= start + LIMIT or last > end:
                times = self.of_day(day)
                times = times[(times > start + LIMIT) & (times <= end)]
                first, number = (int(times[0]), len(times)) if len(times) else (None, 0)
            over, rides = over if over is not None else first, rides + number
        known = {k[0]: tuple(v) for k, v in self.alerts.iterator() if start <= k[0] <= end}
        changed = []
        for old in known.keys() - ({start} if rides else set()):
            self.alerts.removeKey((old,))
            changed.append((old, None, None))
        if rides and known.get(start) != (over, rides):
            self.alerts.updateValue((start,), (over, rides))
            changed.append((start, over, rides))
        return changed


def fatigue_alerts(feed: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write an alert as soon as a reported ride takes a driver over the limit, and correct it when later messages change the shift.

    State holds a number per distinct pickup and is never dropped, as a message
    may come however late.  Each batch writes the alerts that it changed to a
    folder of its own, which a replay overwrites; :func:`current_alerts` reads
    the newest of each.  Needs the RocksDB state store.
    """
    pickups = feed.select("hack_license", epoch_seconds("pickup_datetime").cast("long").alias("pickup"))
    changes = pickups.groupBy("hack_license").transformWithStateInPandas(ShiftAlerts(), CHANGES, "Update", "None")
    return start_batches(changes, output, checkpoint, available_now)


def current_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The alerts that hold now: shifts with pickups more than ``LIMIT`` seconds after their first."""
    schema = T.StructType.fromDDL(CHANGES + ", batch_id long")
    newest = F.max_by(F.struct("over", "rides"), "batch_id").alias("alert")
    return (read_batches(spark, output, schema).groupBy("hack_license", "start").agg(newest).where("alert.over IS NOT NULL")
            .select("hack_license", from_epoch_seconds("start").alias("shift_start"),
                    from_epoch_seconds(F.col("alert.over")).alias("over_since"), F.col("alert.rides").alias("rides_over")))


# Over the whole feed at once.
DRIVER_FATIGUE_ALERTS_SQL = """
WITH pickups AS (SELECT DISTINCT hack_license, pickup_datetime AS t FROM meter_feed),
     marked AS (SELECT *, coalesce(date_diff('second', lag(t) OVER w, t) > 21600, true) AS begins FROM pickups
                WINDOW w AS (PARTITION BY hack_license ORDER BY t)),
     shifts AS (SELECT *, max(CASE WHEN begins THEN t END) OVER (PARTITION BY hack_license ORDER BY t) AS shift_start FROM marked)
SELECT hack_license, shift_start, min(t) AS over_since, count(*) AS rides_over
FROM shifts WHERE date_diff('second', shift_start, t) > 43200 GROUP BY 1, 2
"""
