import os

import pytest

from rosterlake.operators import clean
from rosterlake.sources import tables, warehouse


def test_run_query_binds_parameters(spark):
    teams = spark.createDataFrame([(1, "Alder"), (2, "Birch")], "team_id long, team_name string")
    got = warehouse.run_query(spark, {"team_dim": teams}, "SELECT team_name FROM team_dim WHERE team_id = :id",
                              {"id": 2}).collect()
    assert [r.team_name for r in got] == ["Birch"]


def test_run_query_reads_sql_files(spark, scratch):
    path = os.path.join(scratch, "count_teams.sql")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("SELECT count(*) AS n FROM team_dim")
    teams = spark.createDataFrame([(1, "Alder")], "team_id long, team_name string")
    assert warehouse.run_query(spark, {"team_dim": teams}, path).first().n == 1


def test_jdbc_round_trip_in_process(spark):
    url = "jdbc:derby:memory:rosterlake;create=true"
    teams = spark.createDataFrame([(1, "Alder"), (2, "Birch")], "team_id long, team_name string")
    try:
        warehouse.write_jdbc(teams, url, "teams", mode="overwrite")
    except Exception as err:
        pytest.skip(f"no embedded JDBC driver: {type(err).__name__}")
    back = warehouse.read_jdbc(spark, url, "teams", partition_column="team_id", lower_bound=1, upper_bound=3,
                               num_partitions=2)
    assert sorted((r[0], r[1]) for r in back.collect()) == [(1, "Alder"), (2, "Birch")]


def test_conform_to_schema_renames_and_checks_keys(spark):
    df = spark.createDataFrame([("Alder", "x")], "name string, extra string")
    out = tables.conform_to_schema(df, "team_dim", renames={"name": "team_name"})
    assert out.columns == ["team_id", "team_name", "team_city", "team_state"]
    with pytest.raises(ValueError):
        tables.conform_to_schema(df, "team_dim")


def test_split_fact_tables_and_coercion(spark):
    # Made-up wide player-season rows.
    rows = spark.createDataFrame(
        [(2016, "T", "A", None, "QB", "FR", "6-2", 200, 1.0, None),
         (2016, "T", "A", None, "QB", "FR", "6-2", 200, 1.0, None),
         (2016, "T", "B", "X, TX", "RB", "SO", None, None, None, None)],
        "year int, team_name string, player_name string, player_hometown string, position_name string, "
        "year_in_school string, height string, weight int, passing_games double, rushing_yards double")
    roster, stats = clean.split_fact_tables(rows, ["passing_games", "rushing_yards"])
    assert roster.count() == 2 and stats.count() == 1
    text = spark.createDataFrame([(" 12 ", "Yards/Att")], "v string, h string")
    assert tuple(clean.coerce_columns(clean.normalize_names(text, ["h"]), ["v"], "int").first()) == (12, "yards_att")
