"""Learned models over the rides: fares, tips, durations and pickup hot spots.

Models are Spark ML pipelines fitted on the cluster.  Each fitted pipeline is
saved under the shared work folder and loaded back before scoring, so a
scoring run can reuse it without refitting.  Rides are split by pickup time:
everything before ``TEST_FROM`` trains, the rest is scored.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.geo import inside_area, recorded
from ridelens.functions.time import hour_of_day, iso_weekday
from ridelens.sources.sinks import stage_table

TEST_FROM = "2024-11-01 00:00:00"
MISSING = -1.0


def _numeric(df: DataFrame, cols) -> DataFrame:
    """Feature columns as doubles, a null becoming a sentinel the trees can split on."""
    for c in cols:
        df = df.withColumn(f"_f_{c}", F.coalesce(F.col(c).cast("double"), F.lit(MISSING)))
    return df


def _with_time_features(df: DataFrame) -> DataFrame:
    return (df.withColumn("pickup_hour", hour_of_day("pickup_datetime"))
              .withColumn("pickup_weekday", iso_weekday("pickup_datetime")))


def _is_train() -> F.Column:
    return F.col("pickup_datetime") < F.lit(TEST_FROM).cast("timestamp_ntz")


def fit_and_score(rows: DataFrame, label: str, numeric_features, model_path: str, prediction: str,
                  max_iter: int = 40, max_depth: int = 6, seed: int = 17) -> DataFrame:
    """Fit gradient-boosted trees on the training rows, save, reload and score the test rows.

    The prepared rows are written once beside the model and read back, so the
    joins behind them run once for the indexer, the trees and the scoring,
    and a lost executor re-reads files instead of re-running them.
    ``vendor_id`` enters as an indexed category (unseen values get their own
    index).  Returns the test rows with ``prediction`` added.
    """
    data = _numeric(_with_time_features(rows), list(numeric_features) + ["pickup_hour", "pickup_weekday"])
    data = stage_table(data, f"{model_path.rstrip('/')}-input")
    features = [f"_f_{c}" for c in list(numeric_features) + ["pickup_hour", "pickup_weekday"]]
    indexer = StringIndexer(inputCol="vendor_id", outputCol="_vendor_index", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=features + ["_vendor_index"], outputCol="_features")
    trees = GBTRegressor(featuresCol="_features", labelCol="_label", predictionCol=prediction,
                         maxIter=max_iter, maxDepth=max_depth, seed=seed, lossType="absolute")
    train = data.where(_is_train()).withColumn("_label", F.col(label).cast("double"))
    Pipeline(stages=[indexer, assembler, trees]).fit(train).write().overwrite().save(model_path)
    return PipelineModel.load(model_path).transform(data.where(~_is_train()))


def fare_rides(trip_fares: DataFrame) -> DataFrame:
    """Standard-rate rides with a plausible fare, distance and duration."""
    return trip_fares.where((F.col("rate_code") == 1) & F.col("fare_amount").between(2.5, 500)
                            & (F.col("trip_distance") > 0) & (F.col("trip_time_in_secs") > 0))


def fare_prediction(trip_fares: DataFrame, model_path: str) -> DataFrame:
    """Predict the metered fare of November and December rides from distance, time and when."""
    scored = fit_and_score(fare_rides(trip_fares), "fare_amount",
                           ["trip_distance", "trip_time_in_secs", "passenger_count"], model_path, "predicted_fare")
    return scored.select("medallion", "hack_license", "vendor_id", "pickup_datetime", "fare_amount",
                         "predicted_fare")


def tip_rides(trip_fares: DataFrame) -> DataFrame:
    """Card payments with a plausible fare and a recorded, non-negative tip."""
    return trip_fares.where((F.col("payment_type") == "CRD") & F.col("fare_amount").between(2.5, 500)
                            & F.col("surcharge").isNotNull() & (F.col("tip_amount") >= 0))


def tip_amount_prediction(trip_fares: DataFrame, model_path: str) -> DataFrame:
    """Predict the tip of November and December card payments from the fare and the ride."""
    scored = fit_and_score(tip_rides(trip_fares), "tip_amount",
                           ["fare_amount", "surcharge", "trip_distance", "trip_time_in_secs", "passenger_count"],
                           model_path, "predicted_tip")
    return scored.select("medallion", "hack_license", "vendor_id", "pickup_datetime", "tip_amount",
                         "predicted_tip")


def duration_rides(trips: DataFrame) -> DataFrame:
    """Rides with a distance and a metered time from one second to two hours."""
    return trips.where((F.col("trip_distance") > 0) & F.col("trip_time_in_secs").between(1, 7200))


def trip_duration_prediction(trips: DataFrame, model_path: str) -> DataFrame:
    """Predict the metered duration of November and December rides from distance, place and time."""
    scored = fit_and_score(duration_rides(trips), "trip_time_in_secs",
                           ["trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
                            "dropoff_latitude", "passenger_count"], model_path, "predicted_secs")
    return scored.select("medallion", "hack_license", "pickup_datetime", "trip_time_in_secs", "predicted_secs")


def mean_absolute_error_ratio(scored: DataFrame, label: str, prediction: str, train_rows: DataFrame) -> float:
    """MAE of the predictions over MAE of always predicting the training median (below 1 is better).

    The median comes from a mergeable quantile sketch (rank error at most
    1/10,000 of the rows), so the evaluation stays one pass at any size.
    """
    median = (train_rows.where(_is_train())
              .agg(F.percentile_approx(F.col(label).cast("double"), 0.5, 10_000)).first()[0])
    row = scored.agg(F.avg(F.abs(F.col(label) - F.col(prediction))).alias("model"),
                     F.avg(F.abs(F.col(label) - F.lit(median))).alias("baseline")).first()
    return row["model"] / row["baseline"]


# Pickup hot spots ----------------------------------------------------------------

# Metres are not needed, only a fair notion of "near": a degree of longitude at
# the city's latitude is this fraction of a degree of latitude.
LONGITUDE_SCALE = math.cos(math.radians(40.75))


def pickup_location_clusters(trips: DataFrame, model_path: str, k: int = 20, seed: int = 11) -> DataFrame:
    """Cluster recorded pickups inside the service area into ``k`` hot spots; assign each ride.

    Positions outside the service area (swapped or corrupt coordinates) would
    pull centres away from the city, so they are not used to fit, but every
    ride with a recorded pickup is assigned to its nearest centre.
    """
    rides = (trips.where(recorded("pickup_longitude", "pickup_latitude"))
             .withColumn("_x", F.col("pickup_longitude") * F.lit(LONGITUDE_SCALE))
             .withColumn("_y", F.col("pickup_latitude")))
    assembler = VectorAssembler(inputCols=["_x", "_y"], outputCol="_point")
    kmeans = KMeans(featuresCol="_point", predictionCol="cluster_id", k=k, seed=seed, maxIter=40)
    Pipeline(stages=[assembler, kmeans]).fit(
        rides.where(inside_area("pickup_longitude", "pickup_latitude"))).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    centres = model.stages[-1].clusterCenters()
    centre_table = trips.sparkSession.createDataFrame(
        [(i, float(c[0]) / LONGITUDE_SCALE, float(c[1])) for i, c in enumerate(centres)],
        "cluster_id int, centre_longitude double, centre_latitude double")
    return (model.transform(rides)
            .join(F.broadcast(centre_table), "cluster_id")
            .select("medallion", "hack_license", "pickup_datetime", "pickup_longitude", "pickup_latitude",
                    "cluster_id", "centre_longitude", "centre_latitude"))
