"""Load the raw tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ridelens import schemas
from ridelens.sources.csv import read_csv_typed
from ridelens.sources.sinks import exists


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` (one file or a folder of files) with its declared schema.

    Declaring the schema spares the driver from reading file footers to infer
    it, and binds columns by name (case-insensitively) with the declared
    types; the scan keeps column pruning and filter pushdown.  Where there is
    only ``<name>.csv`` (raw files with a header each, or one), that is read.
    """
    raw = os.path.join(folder, f"{name}.csv")
    if not exists(spark, os.path.join(folder, f"{name}.parquet")) and exists(spark, raw):
        return read_csv_typed(spark, raw, schemas.SCHEMAS[name], header=True, ignoreLeadingWhiteSpace="true")
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(os.path.join(folder, f"{name}.parquet"))


def trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trips")


def fares(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fares")


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "licenses")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")
