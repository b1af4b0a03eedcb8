"""Parse delivered CSV lines (one row per physical line) into typed tables.

Rules, per line:

* one trailing carriage return is dropped;
* an empty line is *blank*; a line whose first field, trimmed, is
  ``medallion`` in any case is a *header* (every copy, not only line 1);
* fields split on commas; a double-quoted field may hold commas, and a
  doubled quote inside it is one quote; fields are not trimmed and an empty
  field is null;
* fields bind by position to the layout of the line's source; missing
  trailing fields are null and extra ones are ignored;
* a value that does not have the exact form of its type is null, and the
  line is *bad* (so is a line whose field count differs from its layout).

Everything is column expressions over the line table, so parsing runs in
whole-stage code on the executors, partitioned like the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens import schemas
from ridelens.functions.parse import INT_PATTERN, DOUBLE_PATTERN, TIMESTAMP_PATTERN, parse_value, unparsable

LAYOUTS = {
    "trips": schemas.TRIP_COLUMNS,
    "fares": schemas.FARE_COLUMNS,
    "licenses": schemas.LICENSE_COLUMNS,
}
MAX_FIELDS = max(len(v) for v in LAYOUTS.values())
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def field(i: int) -> Column:
    return F.col("fields")[f"f{i}"]


def prepare(lines: DataFrame, fields: int = MAX_FIELDS) -> DataFrame:
    """Add ``text`` (carriage return dropped), ``kind``, ``field_count`` and the first ``fields`` parsed fields."""
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    # Only a quote that opens a field quotes; without such fields, all commas left are separators.
    unquoted = F.regexp_replace(F.col("text"), '(^|,)"(?:[^"]++|"")*+"', "$1")
    ddl = ", ".join(f"f{i} STRING" for i in range(fields))
    return (lines.withColumn("text", text)
            .withColumn("field_count", F.size(F.split(unquoted, ",", -1)))
            .withColumn("fields", F.from_csv(F.col("text"), ddl, _CSV_OPTIONS))
            .withColumn("kind", F.when(F.col("text") == "", F.lit("blank"))
                        .when(F.lower(F.trim(field(0))) == "medallion", F.lit("header"))
                        .otherwise(F.lit("data"))))


def _bad_value(layout) -> Column:
    return reduce(lambda a, b: a | b, [unparsable(field(i), kind) for i, (_, kind) in enumerate(layout)])


def bad_reason(source: Column | None = None) -> Column:
    """Why a prepared data line is bad (``field_count`` or ``bad_value``), or null."""
    src = source if source is not None else F.col("source")
    reason = None
    for name, layout in LAYOUTS.items():
        branch = (F.when(F.col("field_count") != len(layout), F.lit("field_count"))
                  .when(_bad_value(layout), F.lit("bad_value")))
        reason = (F.when(src == name, branch) if reason is None else reason.when(src == name, branch))
    return F.when(F.col("kind") == "data", reason)


def delivered_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Raw CSV files as a line table; ``paths`` names a file or folder for each source.

    Lines keep their carriage returns.  Files hold no line numbers or arrival
    times, so those columns are null.
    """
    read = [spark.read.option("lineSep", "\n").text(path)
            .select(F.lit(source).alias("source"), F.col("_metadata.file_name").alias("file_name"),
                    F.col("value").alias("line")) for source, path in paths.items()]
    lines = reduce(DataFrame.unionByName, read).withColumn("line_id", F.monotonically_increasing_id())
    return lines.select(*[(F.col(n) if n in lines.columns else F.lit(None).cast(t)).alias(n)
                          for n, t in schemas.LANDING_COLUMNS])


def parse_source(lines: DataFrame, source: str, fail_fast: bool = False, skip_bad: bool = False) -> DataFrame:
    """Typed rows of one source's data lines, with ``file_name`` and ``line_no``.

    Header copies and blank lines are dropped; bad values become null and the
    row stays.  With ``fail_fast`` the job stops at the first bad line; with
    ``skip_bad`` bad lines are left out.
    """
    layout = LAYOUTS[source]
    prepared = prepare(lines.where(F.col("source") == source)).where(F.col("kind") == "data")
    if fail_fast:
        bad = (F.col("field_count") != len(layout)) | _bad_value(layout)
        message = F.concat(F.lit("bad line: "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
        prepared = prepared.where(F.when(bad, F.raise_error(message)).isNull())
    if skip_bad:  # by a generator, as in bad_lines
        good = F.when(bad_reason().isNull(), F.lit(True))
        prepared = prepared.withColumn("good", F.explode(F.array_compact(F.array(good))))
    return prepared.select("file_name", "line_no",
                           *[parse_value(field(i), kind).alias(name) for i, (name, kind) in enumerate(layout)])


# What tells two bad lines apart; raw files have no line ids that last.
BAD_LINE_KEY = ["source", "file_name", "line_no", "reason", "line"]


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every bad data line of every source, with its reason and the raw line text.

    The reason comes out of a generator, so the filter on it can't be pushed
    below the parse, where it would parse each line once per field it tests.
    """
    reason = F.explode(F.array_compact(F.array(bad_reason()))).alias("reason")
    return prepare(lines).select("line_id", "source", "file_name", "line_no", reason, "line")


def file_summary(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines by kind, bad lines and lines repeating the one before.

    The previous line is found by an equi-join on (file, line number - 1),
    which spreads a large file over many tasks, unlike a window per file.
    """
    prepared = prepare(lines).withColumn("reason", bad_reason())
    previous = lines.select("file_name", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("prev_line"))
    joined = prepared.join(previous, ["file_name", "line_no"], "left")
    kind = F.col("kind")
    return (joined.groupBy("file_name")
            .agg(F.min("source").alias("source"), F.min("received_at").alias("received_at"),
                 F.count(F.lit(1)).alias("total_lines"),
                 F.count_if(kind == "blank").alias("blank_lines"),
                 F.count_if(kind == "header").alias("header_lines"),
                 F.count_if(kind == "data").alias("data_lines"),
                 F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
                 F.count_if((kind == "data") & (F.col("line") == F.col("prev_line"))).alias("repeated_lines")))


# Candidate types for inference, narrowest first, with the pattern a value must match.
_INFER_ORDER = [("int", INT_PATTERN), ("bigint", INT_PATTERN), ("double", DOUBLE_PATTERN),
                ("timestamp_ntz", TIMESTAMP_PATTERN)]


def infer_schema(lines: DataFrame) -> DataFrame:
    """Per source and column position: the header's name and a type inferred from the data.

    A column is the narrowest of int, bigint, double and timestamp_ntz that
    every non-empty value of the source's data lines parses as, else string.
    One aggregation per source counts, for every position, the values that
    fail each candidate; the names come from the first header line.  Lines may
    have any number of fields; the longest is found first.
    """
    fields = prepare(lines, 1).agg(F.max("field_count")).first()[0] or 1
    prepared = prepare(lines, fields)
    aggs = []
    for i in range(fields):
        v = field(i)
        present = v.isNotNull() & (v != "")
        aggs.append(F.count_if((F.col("kind") == "data") & present).alias(f"n{i}"))
        for t, pattern in _INFER_ORDER:
            fits = v.rlike(pattern) & v.try_cast(t).isNotNull()
            aggs.append(F.count_if((F.col("kind") == "data") & present & ~fits).alias(f"x{i}_{t}"))
        aggs.append(F.min_by(F.when(F.col("kind") == "header", F.trim(v)),
                             F.when(F.col("kind") == "header", F.col("line_id"))).alias(f"h{i}"))
    per_source = prepared.groupBy("source").agg(*aggs)
    entries = []
    for i in range(fields):
        inferred = F.lit("string")
        for t, _ in reversed(_INFER_ORDER):
            inferred = F.when(F.col(f"x{i}_{t}") == 0, F.lit(t)).otherwise(inferred)
        inferred = F.when(F.col(f"n{i}") == 0, F.lit("string")).otherwise(inferred)
        entries.append(F.struct(F.lit(i).alias("position"), F.col(f"h{i}").alias("column_name"),
                                inferred.alias("inferred_type"), F.col(f"n{i}").alias("non_empty_values")))
    return (per_source.select("source", F.inline(F.array(*entries)))
            .where(F.col("column_name").isNotNull()))


def read_with_inferred_schema(lines: DataFrame, source: str) -> DataFrame:
    """One source's data lines as rows typed by :func:`infer_schema`, named by its header.

    The inferred layout is one small row per column and is collected to the
    driver to build the projection; the rows themselves stay distributed.
    """
    layout = (infer_schema(lines.where(F.col("source") == source))
              .orderBy("position").select("position", "column_name", "inferred_type").collect())
    kinds = {"int": schemas.I, "bigint": schemas.L, "double": schemas.D, "timestamp_ntz": schemas.TS,
             "string": schemas.S}
    fields = max([1, *(r.position + 1 for r in layout)])
    prepared = prepare(lines.where(F.col("source") == source), fields).where(F.col("kind") == "data")
    return prepared.select(*[parse_value(field(r.position), kinds[r.inferred_type]).alias(r.column_name)
                             for r in layout])
