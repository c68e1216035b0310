import random
from itertools import combinations

import pytest

from rosterlake.operators.dependencies import dependencies
from rosterlake.plans import maintenance


def _by_trial(rows, names, keys, largest=2):
    """All smallest determining sets, by comparing the rows for every set of columns."""
    found = set()
    for size in range(largest + 1):
        for columns in combinations(keys, size):
            for dependent in set(range(len(names))) - set(columns):
                values = {}
                for row in rows:
                    values.setdefault(tuple(row[i] for i in columns), set()).add(row[dependent])
                smaller = any((part, dependent) in found for n in range(size) for part in combinations(columns, n))
                if rows and not smaller and all(len(group) == 1 for group in values.values()):
                    found.add((columns, dependent))
    return {(tuple(names[i] for i in columns), names[dependent]) for columns, dependent in found}


def _found(table, **options):
    rows = [(tuple(r.determinants), r.dependent) for r in dependencies(table, **options).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("sample_rows", [10, 1000])
def test_dependencies_equal_trying_all_sets(spark, sample_rows):
    """Made-up rows with a constant, a column told by another, one told by two others, NULLs and repeated rows."""
    draw = random.Random(3)
    rows = []
    for _ in range(60):
        a, b = draw.choice([None, 0, 1, 2, 3]), draw.choice(["", None, "x", "y"])
        rows.append((a, b, 7, None if a is None else a // 2, f"{a}{b}", draw.random(), draw.randint(0, 3)))
    rows += rows[:20]
    names = ["a", "b", "same", "half", "both", "measure", "free"]
    table = spark.createDataFrame(rows, "a int, b string, same int, half int, both string, measure double, free int")
    expected = _by_trial(rows, names, [0, 1, 2, 3, 4, 6])
    assert {((), "same"), (("a",), "half"), (("a", "b"), "both")} <= expected
    assert _found(table, sample_rows=sample_rows) == expected
    assert _found(table.limit(0)) == set()


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_rules_of_the_warehouse(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = {}
    for r in maintenance.discover_dependencies(spark, folder).collect():
        got.setdefault(r.table_name, set()).add((tuple(r.determinants), r.dependent))
    for name in ("team_dim", "player_dim", "membership", "roster_fact"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        expected = _by_trial([tuple(r) for r in table.collect()], table.columns, range(len(table.columns)))
        assert got.get(name, set()) == expected, name
