import pytest
from pyspark.sql import functions as F

from rosterlake.operators import maintain
from rosterlake.plans import maintenance

from .oracle import assert_matches_sql

CASES = [
    ("resolve_keys", maintenance.RESOLVE_KEYS_SQL),
    ("resolve_player_keys", maintenance.RESOLVE_PLAYER_KEYS_SQL),
    ("existing_keys", maintenance.EXISTING_KEYS_SQL),
    ("new_rows", maintenance.NEW_ROWS_SQL),
    ("insert_if_absent", maintenance.INSERT_IF_ABSENT_SQL),
    ("assign_surrogate_keys", maintenance.ASSIGN_SURROGATE_KEYS_SQL),
    ("update_by_key", maintenance.UPDATE_BY_KEY_SQL),
    ("delete_cascade", maintenance.DELETE_CASCADE_SQL),
    ("rekey_cascade", maintenance.REKEY_CASCADE_SQL),
    ("check_constraints", maintenance.CHECK_CONSTRAINTS_SQL),
    ("team_locations_update", maintenance.TEAM_LOCATIONS_UPDATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_maintenance_matches_sql(spark, data_dir, name, sql):
    assert_matches_sql(getattr(maintenance, name)(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_maintenance_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(maintenance, name)(spark, odd_dir), odd_dir, sql)


def test_insert_twice_adds_nothing(spark):
    # Made-up players, with a NULL hometown repeated in the batch.
    table = spark.createDataFrame([(1, "Vale, Sam", "Ridge, OH", True)],
                                  "player_id long, player_name string, player_hometown string, flag boolean")
    batch = spark.createDataFrame([("Vale, Sam", "Ridge, OH"), ("Oakes, Lee", None), ("Oakes, Lee", None),
                                   ("Abbot, Al", "X, TX")], "player_name string, player_hometown string")
    once, inserted = maintain.insert_if_absent(table, batch, ["player_name", "player_hometown"], "player_id")
    got = {(r.player_name, r.player_hometown): r.player_id for r in inserted.collect()}
    assert got == {("Abbot, Al", "X, TX"): 2, ("Oakes, Lee", None): 3}
    once = spark.createDataFrame(once.collect(), once.schema)
    twice, again = maintain.insert_if_absent(once, batch, ["player_name", "player_hometown"], "player_id")
    assert again.count() == 0 and twice.count() == 3


def test_sequence_ids_are_dense_across_ranges(spark):
    df = spark.range(0, 5000).select(F.format_string("k%05d", (F.lit(4999) - F.col("id"))).alias("k"))
    out = maintain.sequence_ids(df.repartition(7), [F.col("k")], 10, "id")
    rows = sorted((r.id, r.k) for r in out.collect())
    assert [r[0] for r in rows] == list(range(11, 5011))
    assert [r[1] for r in rows] == sorted(r[1] for r in rows)


def test_update_sets_null_and_ignores_unknown(spark):
    table = spark.createDataFrame([(1, True), (2, False)], "player_id long, flag boolean")
    changes = spark.createDataFrame([(1, None), (9, True)], "player_id long, flag boolean")
    got = dict(maintain.update_by_key(table, changes, ["player_id"], ["flag"]).collect())
    assert got == {1: None, 2: False}


def test_constraint_gate_raises(spark):
    v = spark.createDataFrame([("team_dim", "primary_key", 2)], "table_name string, rule string, violations long")
    with pytest.raises(ValueError):
        maintain.assert_constraints(v)


def test_insert_if_absent_one_row_per_key_matches_reduction(spark):
    # Made-up team names; the batch already holds one row per name.
    table = spark.createDataFrame([(1, "Alder"), (2, "Birch")], "team_id long, team_name string")
    batch = spark.createDataFrame([("Cedar",), ("Alder",), ("Dogwood",)], "team_name string")
    got = [sorted(tuple(r) for r in maintain.insert_if_absent(table, batch, ["team_name"], "team_id",
                                                              one_row_per_key=flag)[1].collect())
           for flag in (False, True)]
    assert got[0] == got[1] == [(3, "Cedar"), (4, "Dogwood")]
