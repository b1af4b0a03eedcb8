"""Sinks: staged tables, formatted text lines, quoted CSV and single values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.sources.csv import CSV_DIALECT


def stage_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> DataFrame:
    """Write ``df`` so later jobs read it back instead of recomputing it.

    Writing cuts the lineage: a lost executor costs a re-read of the staged
    files, not a re-run of the joins that produced them.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_DIALECT)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        reader = reader.schema(df.schema).options(**CSV_DIALECT)
    return reader.load(path)


def write_formatted(df: DataFrame, path: str, template: str, columns=None, mode: str = "overwrite") -> None:
    """Write one printf-formatted line per row, with no header."""
    cols = columns or df.columns
    df.select(F.format_string(template, *cols).alias("value")).write.mode(mode).text(path)


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-string-column DataFrame as text lines."""
    lines.write.mode(mode).text(path)


# Rows per written CSV file: files that may hold line breaks inside quotes are
# read whole by one task, so their size is kept bounded.
MAX_ROWS_PER_CSV_FILE = 500_000
# Read-side null marker that no delivered text contains, so that only an
# unquoted empty field reads as null and a quoted "" stays an empty string.
_NO_NULL_TEXT = "\u0000"


def write_delimited(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headerless comma-separated files that read back without shifting columns.

    Fields holding a comma, quote or line break are quoted, inner quotes are
    doubled, a null is an empty field and an empty string is ``""``.
    """
    (df.write.mode(mode).options(**CSV_DIALECT)
       .option("nullValue", "").option("emptyValue", '""').option("quoteAll", "false")
       .option("maxRecordsPerFile", MAX_ROWS_PER_CSV_FILE)
       .csv(path, header=False))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_delimited` back into typed columns."""
    return (spark.read.schema(schema).options(**CSV_DIALECT)
            .option("nullValue", _NO_NULL_TEXT).option("multiLine", "true")
            .option("mode", "FAILFAST").csv(path, header=False))


def write_scalar(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-row, one-column result as a single text line."""
    col = df.columns[0]
    df.select(F.col(col).cast("string").alias("value")).coalesce(1).write.mode(mode).text(path)


def literal_table(spark: SparkSession, rows, schema) -> DataFrame:
    """A small table of literal values, such as band labels."""
    return spark.createDataFrame(rows, schema)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views, then query them with SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def latest_version(spark: SparkSession, root: str) -> int:
    """Number of the newest of the complete versions ``v1``, ``v2``... in a folder; 0 if there is none."""
    version = 0
    while exists(spark, f"{root.rstrip('/')}/v{version + 1}"):
        version += 1
    return version


def listing(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of writing of a table's files, as text.

    Of files in partition folders, only their number and total size count.
    """
    fs, p = _fs(spark, path)
    files = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(p))
    summary = fs.getContentSummary(p)
    return f"{files} {summary.getFileCount()} {summary.getLength()}"


def table_bytes(spark: SparkSession, path: str) -> int:
    """Size of a table's files; 0 if there are none."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def publish(spark: SparkSession, written: str, final: str) -> None:
    """Move a completely written folder to its final name in one rename.

    Readers of ``final`` see either nothing or the whole output, never part of it.
    """
    fs, src = _fs(spark, written)
    _, dst = _fs(spark, final)
    if fs.exists(dst):
        raise FileExistsError(final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {written} to {final}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
