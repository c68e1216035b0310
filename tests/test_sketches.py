import pytest

from rosterlake.operators.sketches import span_quantiles
from rosterlake.plans import reports

from .oracle import run_sql

WEIGHTS_SQL = """SELECT position_name, year, weight FROM roster_fact f JOIN position_dim p ON p.position_id = f.position_id
WHERE weight IS NOT NULL AND year IS NOT NULL"""


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("seasons", [1, 3])
def test_merged_quantiles_are_close_to_exact_ones(spark, request, tables, seasons):
    folder = request.getfixturevalue(tables)
    rows = run_sql(folder, WEIGHTS_SQL)[1]
    got = reports.weight_trend(spark, folder, seasons=seasons).collect()
    assert len(got) == len({(position, year) for position, year, _ in rows})
    for r in got:
        assert r.first_year == r.last_year - seasons + 1
        weights = sorted(w for position, year, w in rows if position == r.position_name and r.first_year <= year <= r.last_year)
        assert r.n == len(weights)
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            below, up_to = sum(w < value for w in weights), sum(w <= value for w in weights)
            assert below - 0.02 * r.n - 1 <= share * r.n <= up_to + 0.02 * r.n + 1


def test_stored_sketches_serve_other_spans(spark, data_dir, scratch):
    from rosterlake.operators.sketches import span_quantiles

    reports.weight_trend(spark, data_dir, scratch + "/out")
    stored = spark.read.parquet(scratch + "/out/weight_sketches.parquet")
    for_all = span_quantiles(stored, 50).groupBy("position_name").agg({"n": "max"}).collect()
    rows = run_sql(data_dir, WEIGHTS_SQL)[1]
    assert {r[0]: r[1] for r in for_all} == {name: sum(position == name for position, *_ in rows) for name in {row[0] for row in rows}}
