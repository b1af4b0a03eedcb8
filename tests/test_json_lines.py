"""JSON lines with added, missing and retyped fields."""

import json

from ridelens import catalog, schemas
from ridelens.sources.json_lines import read_json_lines

# Made-up lines: each changes the layout in another way.
LINES = [
    {"medallion": "T1", "fare_amount": 7.5, "pickup_datetime": "2024-03-01 10:00:00"},
    {"medallion": "T2", "fare_amount": "7.5", "tip_amount": "two", "app": {"name": "x", "stops": [1, None]}},
    {"medallion": None, "fare_amount": None, "note": None},
    {"Medallion": "T3", "pickup_datetime": "01/03/2024", "tip_amount": True, "a.b": "ünï \"q\""},
    {"fare_amount": 2.5e-07, "tolls_amount": 12500000.5},
    {},
]
ODD = ["[1, 2]", "no json", '{"medallion": "T1", "medallion": "T2"}', "  ", "", "\r"]


def test_nothing_of_a_line_is_lost(spark):
    lines = [json.dumps(row, ensure_ascii=False) for row in LINES] + ODD
    rows = read_json_lines(spark.createDataFrame([(x,) for x in lines] + [(None,)], "value string").coalesce(1), schemas.FARES)
    assert rows.columns == [*schemas.FARES.names, "other_fields", "unread_line"]
    got = rows.collect()
    assert [r.unread_line for r in got] == [None] * len(LINES) + ODD[:3]
    for row, source in zip(got, LINES):
        rest = json.loads(row.other_fields.toJson()) if row.other_fields else {}
        typed = {c: row[c] for c in schemas.FARES.names if row[c] is not None}
        assert not typed.keys() & rest.keys()
        assert {k: str(v) for k, v in (typed | rest).items()} == {k: str(v) for k, v in source.items()}
    assert (got[0].fare_amount, got[1].fare_amount) == (7.5, 7.5)


def test_layouts_share_one_stored_table(spark, tmp_path):
    (tmp_path / "fares.json").mkdir()
    for i, row in enumerate(LINES):
        (tmp_path / "fares.json" / f"{i}.json").write_text(json.dumps(row) + "\r\n", encoding="utf-8")
    stored = catalog.ingest_json_lines(spark, str(tmp_path), source="fares")
    assert stored.count() == len(LINES)
    assert [r[0] for r in stored.selectExpr("try_variant_get(other_fields, '$.app.stops[0]', 'int') AS stop").where("stop IS NOT NULL").collect()] == [1]
