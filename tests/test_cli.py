"""The command-line entry point, and reports from a user's own SQL."""

import pytest

from ridelens import __main__ as cli
from ridelens import catalog
from ridelens.plans import adhoc
from tests.compare import assert_rows_match


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "daily_revenue" in names and "run_all_reports" in names and "trip_fares" not in names


def test_runs_a_job_to_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "count")
    assert cli.main(["negative_fare_count", "--data", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_runs_sql_from_text_and_from_a_file(spark, sf001, tmp_path):
    sql = "CREATE TEMP VIEW few AS SELECT 'a;b' AS said, medallion FROM licenses LIMIT 3; -- no; end\nSELECT said, count(*) AS n FROM few GROUP BY said;"
    (tmp_path / "question.sql").write_text(sql)
    for i, given in enumerate([sql, str(tmp_path / "question.sql")]):
        out = str(tmp_path / f"answer{i}")
        assert cli.main(["report_from_sql", "--data", sf001, "--sql", given, "--out", out]) == 0
        assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("a;b", 3)]
    assert not spark.catalog.tableExists("few") and not spark.catalog.tableExists("trips")
    with pytest.raises(SystemExit):
        cli.main(["daily_revenue", "--data", sf001, "--sql", sql])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_agents_of_repeated_pickups(spark, which, request):
    duck = request.getfixturevalue("duck001" if which == "sf001" else "duck_odd")
    got = catalog.report_from_sql(spark, request.getfixturevalue(which))
    assert_rows_match(got.collect(), duck.execute(adhoc.AGENTS_OF_REPEATED_PICKUPS_SQL).fetchall())


def test_statements():
    assert adhoc.statements(" ; -- x;\n; SELECT ';' /* ; */ ;; SELECT `a;b`") == [" SELECT ';' /* ; */ ", " SELECT `a;b`"]
    with pytest.raises(ValueError):
        adhoc.run_statements(None, "-- nothing", {})
