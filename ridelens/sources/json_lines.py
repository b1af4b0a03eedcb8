"""Deliveries as JSON lines whose fields may change from one delivery to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.parse import parse_value


def _typed(text: Column, kind: T.DataType) -> Column:
    """A field's text as its column's type; JSON numbers may have an exponent."""
    if isinstance(kind, T.DoubleType):
        return F.coalesce(parse_value(text, kind), F.when(text.rlike(r"^-?[0-9.]+E-?[0-9]+\z"), text.try_cast("double")))
    return parse_value(text, kind)


def read_json_lines(lines: DataFrame, schema: T.StructType, line: str = "value") -> DataFrame:
    """JSON lines as rows of a table, with nothing of a line lost.

    A known column takes the field of its name, as a number or as text, if it
    has the exact form of the column's type; if the field is missing, it is
    null.  All other fields, and those of another form, are kept in
    ``other_fields``, a variant that ``variant_get`` reads; it is null if there
    are none.  A line that is no JSON object, or names a field twice, is kept in
    ``unread_line``.  Blank lines are dropped.
    """
    text = lambda name: F.expr(f"try_variant_get(_fields['{name}'], '$', 'string')")
    objects = (lines.where(F.trim(F.regexp_replace(line, r"\s", " ")) != "")
               .select(F.col(line).alias("_line"), F.try_parse_json(line).alias("_json"))
               .select("_line", F.expr("try_variant_get(_json, '$', 'map<string, variant>')").alias("_fields")))
    typed = objects.select("*", *[_typed(text(f.name), f.dataType).alias(f.name) for f in schema])
    # names of fields that a column holds in full
    read = F.array_compact(F.array(*[F.when(F.col(f.name).isNotNull(), F.lit(f.name)) for f in schema]))
    rest = (typed.withColumn("_read", read)
            .withColumn("_rest", F.map_filter("_fields", lambda name, _: ~F.array_contains("_read", name))))
    return rest.select(*[f.name for f in schema],
                       F.when(F.size("_rest") > 0, F.expr("to_variant_object(_rest)")).alias("other_fields"),
                       F.when(F.col("_fields").isNull(), F.col("_line")).alias("unread_line"))
