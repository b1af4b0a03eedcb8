"""CSV scans: inferred, typed and positional, plus removal of repeated headers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Doubled quotes inside a quoted field stand for one quote.
CSV_DIALECT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def read_csv_inferred(spark: SparkSession, path, **options) -> DataFrame:
    """Names from the header line, types inferred from the data (one extra pass)."""
    return (spark.read.options(**CSV_DIALECT).options(**options)
            .csv(path, header=True, inferSchema=True))


def read_csv_typed(spark: SparkSession, path, schema: T.StructType, header: bool = False,
                   mode: str = "PERMISSIVE", **options) -> DataFrame:
    """Bind a declared schema by position.

    ``PERMISSIVE`` turns a short row or an unparsable value into nulls;
    ``FAILFAST`` stops the job at the first such row.
    """
    return (spark.read.schema(schema).options(**CSV_DIALECT).options(**options)
            .option("mode", mode).csv(path, header=header))


def read_csv_positional(spark: SparkSession, path, **options) -> DataFrame:
    """Quote-aware string fields named ``_c0, _c1, ...``, with no header handling."""
    return spark.read.options(**CSV_DIALECT).options(**options).csv(path, header=False)


def drop_header_rows(df: DataFrame, header_values=None) -> DataFrame:
    """Remove every row equal to the header, including copies in the middle of a file.

    ``header_values`` defaults to the column names; ``"first"`` takes the first
    row of the scan (one row fetched to the driver).  Comparison is null-safe,
    so a data row with an empty field is never mistaken for a header.
    """
    if header_values == "first":
        header_values = list(df.first())
    values = list(header_values) if header_values is not None else df.columns
    is_header = reduce(lambda a, b: a & b,
                       [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(df.columns, values)])
    return df.where(~is_header)
