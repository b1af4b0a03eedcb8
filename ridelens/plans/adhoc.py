"""Reports that users write themselves, as SQL over named tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Which agents manage the taxis with repeated pickups: a first step that names its rows, and the report.
AGENTS_OF_REPEATED_PICKUPS = """
CREATE TEMPORARY VIEW repeated_pickups AS
SELECT medallion, pickup_datetime FROM trip_fares
GROUP BY medallion, pickup_datetime HAVING count(*) > 1;

SELECT agent_number, count(*) AS num_taxis, sum(num_pickups) AS num_pickups
FROM (SELECT medallion, count(*) AS num_pickups FROM repeated_pickups GROUP BY medallion)
JOIN (SELECT DISTINCT medallion, agent_number FROM licenses) USING (medallion)
GROUP BY agent_number
"""

# The same question in one statement.
AGENTS_OF_REPEATED_PICKUPS_SQL = """
WITH repeated AS (SELECT medallion, pickup_datetime FROM trips JOIN fares USING (medallion, hack_license, vendor_id, pickup_datetime)
                  GROUP BY 1, 2 HAVING count(*) > 1),
     managed AS (SELECT DISTINCT medallion, agent_number FROM licenses)
SELECT agent_number, count(DISTINCT medallion) AS num_taxis, count(*) AS num_pickups
FROM repeated JOIN managed USING (medallion) GROUP BY 1
"""

# Quoted text and comments, in which a semicolon ends nothing, or a semicolon.
_PIECE = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|(;)""", re.DOTALL)


def statements(sql: str) -> list[str]:
    """The statements of a text, which semicolons separate."""
    ends = [m.start(1) for m in _PIECE.finditer(sql) if m[1]]
    parts = [sql[a:b] for a, b in zip([0, *[e + 1 for e in ends]], [*ends, len(sql)])]
    return [p for p in parts if re.sub(r"--[^\n]*|/\*.*?\*/", "", p, flags=re.DOTALL).strip()]


def session_of_its_own(spark: SparkSession) -> SparkSession:
    """A session with the settings of another but no temporary views."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def run_statements(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run SQL statements one after the other and return the last one's rows.

    They read ``tables`` by name, and what earlier statements named with
    ``CREATE TEMPORARY VIEW``.  A table or step that no later one reads costs
    nothing.  The views are made in ``spark``: give it a session of its own
    where they shouldn't stay.
    """
    steps = statements(sql)
    if not steps:
        raise ValueError("no SQL statement given")
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return [spark.sql(step) for step in steps][-1]
