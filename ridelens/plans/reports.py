"""Build both joined tables once, then produce and write every report."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridelens.plans import audits, enrich, profiles, revenue
from ridelens.sources.sinks import publish, remove_own_folder

# Reports over the ride-payment join, in the order they are produced.
TRIP_FARE_REPORTS = {
    "fare_distribution": profiles.fare_distribution,
    "passenger_distribution": profiles.passenger_distribution,
    "daily_revenue": profiles.daily_revenue,
    "medallion_activity": profiles.medallion_activity,
    "negative_fare_count": audits.negative_fare_count,
    "duplicate_pickups": audits.duplicate_pickups,
    "missing_gps_rate": audits.missing_gps_rate,
    "missing_gps_rate_pickup_longitude":
        lambda tf: audits.missing_gps_rate(tf, rule="pickup_longitude", keep_clean=True),
    "taxis_per_driver": audits.taxis_per_driver,
}

# Reports over the payment-licence join.
FARE_LICENSE_REPORTS = {
    "revenue_by_vehicle_type": revenue.revenue_by_vehicle_type,
    "revenue_by_vehicle_type_tip_over_fare":
        lambda fl: revenue.revenue_by_vehicle_type(fl, tip_metric="tip_over_fare"),
    "revenue_by_medallion_type": revenue.revenue_by_medallion_type,
    "revenue_by_medallion_type_fare_over_tip":
        lambda fl: revenue.revenue_by_medallion_type(fl, tip_metric="fare_over_tip"),
    "top_agents": revenue.top_agents,
}

RESULT = T.StructType([T.StructField("report", T.StringType()), T.StructField("num_rows", T.LongType())])


def _write_report(spark: SparkSession, df: DataFrame, out_root: str, name: str, attempt: str) -> int:
    """Write one report to ``<out_root>/<name>`` so that a failure leaves nothing there."""
    scratch = os.path.join(attempt, name)
    try:
        df.write.mode("errorifexists").parquet(scratch)
        publish(spark, scratch, os.path.join(out_root, name))
    except Exception:
        remove_own_folder(spark, scratch)
        raise
    return spark.read.parquet(os.path.join(out_root, name)).count()


def run_all_reports(spark: SparkSession, trips: DataFrame, fares: DataFrame, licenses: DataFrame,
                    out_root: str, parallelism: int = 4) -> DataFrame:
    """Write both joins and every report to its own folder; return each report's row count.

    Each join is computed once and written, ordered, as its own report; every
    later report reads those files, so the joins are not recomputed per report
    and a lost executor re-reads written files instead of re-running the joins.
    The two joins run as concurrent Spark jobs, then the reports do, up to
    ``parallelism`` at a time, so small reports fill the cluster together
    instead of queueing.  Each output is written to a scratch folder of this
    run and moved into place only when complete; a failed report leaves
    nothing under its name and is named in the error raised after the other
    reports finish.
    """
    attempt = os.path.join(out_root, f"_attempt-{uuid.uuid4().hex}")
    counts, failures = {}, []

    def run(name, build) -> None:
        try:
            counts[name] = _write_report(spark, build(), out_root, name, attempt)
        except Exception as err:
            failures.append(f"{name}: {err}")

    joins = {
        "join_trip_fares": (lambda: enrich.ordered(enrich.join_trip_fares(trips, fares)), TRIP_FARE_REPORTS),
        "join_fare_licenses": (lambda: enrich.ordered(enrich.join_fare_licenses(fares, licenses)),
                               FARE_LICENSE_REPORTS),
    }
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(lambda item: run(item[0], item[1][0]), joins.items()))
        tasks = []
        for join_name, (_, reports) in joins.items():
            if join_name not in counts:
                failures.extend(f"{n}: {join_name} unavailable" for n in reports)
                continue
            joined = spark.read.parquet(os.path.join(out_root, join_name))
            tasks.extend((name, lambda b=build, j=joined: b(j)) for name, build in reports.items())
        list(pool.map(lambda t: run(*t), tasks))
    remove_own_folder(spark, attempt)
    if failures:
        raise RuntimeError("reports failed: " + "; ".join(sorted(failures)))
    order = list(joins) + list(TRIP_FARE_REPORTS) + list(FARE_LICENSE_REPORTS)
    return spark.createDataFrame([(n, counts[n]) for n in order], RESULT)
