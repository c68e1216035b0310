import os

import pytest

from rosterlake.plans import refresh
from rosterlake.session import fresh_dir
from rosterlake.sources.tables import read_table, write_tables

from .oracle import assert_matches_sql, rows_of


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_refresh_matches_sql_and_a_second_one_changes_nothing(spark, request, tables):
    folder = request.getfixturevalue(tables)
    once = refresh.refresh_season_statistics(spark, folder)
    assert_matches_sql(once, folder, refresh.REFRESH_SEASON_STATISTICS_SQL)
    again = fresh_dir(spark, "refreshed")
    write_tables({t: read_table(spark, folder, t) for t in ("roster_rows", "player_dim", "stat_cells")} | {"stat_fact": once}, again)
    assert rows_of(refresh.refresh_season_statistics(spark, again).collect()) == rows_of(once.collect())


def test_ambiguous_roster_rows_are_reported(spark, odd_dir, scratch):
    refresh.refresh_season_statistics(spark, odd_dir, os.path.join(scratch, "out"))
    reported = spark.read.parquet(f"{scratch}/out/ambiguous_rows.parquet")
    assert reported.filter("n_players < 2").isEmpty() and "player_name" in reported.columns
