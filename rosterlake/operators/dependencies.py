"""Which columns of a table determine others, to propose key and consistency rules for it.

The search goes through the column sets by size, from the empty set on. A set
splits the rows into groups; it determines a column that has one value in each
group. A larger set only splits groups further, so whatever a part of it
determines needs no test, and a set of which one part determines another is
left out.

A rule that a sample of the rows breaks is broken in the table. All candidates
of a size are therefore tested on a sample first, in one job, and those that
are left on all rows, in a second one. The answer is that of all rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir

SAMPLE_ROWS = 100_000

Candidates = dict[tuple[int, ...], list[int]]


def unbroken(codes: DataFrame, candidates: Candidates) -> Candidates:
    """The candidates that no two rows break: column set -> columns with one value in each of its groups.

    ``codes`` has one array of value codes a row. Groups are reduced before the shuffle, so a frequent value is no hot spot.
    """
    if not candidates:
        return {}
    sets, wanted = list(candidates), sorted({column for columns in candidates.values() for column in columns})
    keys = [F.struct(F.lit(i).alias("set"), F.array(*[F.col("codes")[column] for column in columns]).cast("array<bigint>").alias("key"))
            for i, columns in enumerate(sets)]
    code = {column: F.col("codes")[column] for column in wanted}
    groups = (codes.select("codes", F.inline(F.array(*keys))).groupBy("set", "key")
              .agg(*[(F.min(code[column]) == F.max(code[column])).alias(f"one_{column}") for column in wanted]))
    rows = groups.groupBy("set").agg(*[F.bool_and(f"one_{column}").alias(f"one_{column}") for column in wanted]).collect()
    held = {sets[row["set"]]: [column for column in candidates[sets[row["set"]]] if row[f"one_{column}"]] for row in rows}
    return {columns: determined for columns, determined in held.items() if determined}


def dependencies(table: DataFrame, largest: int = 2, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(determinants, dependent): the smallest column sets of up to ``largest`` columns that determine a column.

    NULL is a value like others. No determinants stand for a column with one
    value only. Columns of fractional numbers are measures: they can be
    determined but determine nothing. Values are compared by 64-bit hashes. An
    empty table has no rules.
    """
    spark, names = table.sparkSession, table.columns
    folder = fresh_dir(spark, "value-codes")
    # The hash skips NULLs, so whether a value is NULL goes into its code.
    table.toDF(*map(str, range(len(names)))).select(F.array(*[
        F.xxhash64(F.col(str(i)).isNull(), F.col(str(i))) for i in range(len(names))]).alias("codes")).write.parquet(folder)
    codes = spark.read.parquet(folder)
    count = codes.count()
    sample = codes.filter(F.pmod(F.xxhash64("codes"), F.lit(2**30)) < int(2**30 * sample_rows / count)) if count > sample_rows else None
    keys = [i for i, (_, kind) in enumerate(table.dtypes) if kind not in ("float", "double")]
    found: list[tuple[frozenset[int], int]] = []
    for size in range(largest + 1 if count else 0):
        candidates = {}
        for columns in combinations(keys, size):
            known = {column for determinants, column in found if determinants <= set(columns)}
            if not known & set(columns) and (left := [i for i in range(len(names)) if i not in columns and i not in known]):
                candidates[columns] = left
        if sample is not None:
            candidates = unbroken(sample, candidates)
        found += [(frozenset(columns), column) for columns, determined in unbroken(codes, candidates).items() for column in determined]
    return spark.createDataFrame([([names[i] for i in sorted(columns)], names[column]) for columns, column in found],
                                 "determinants array<string>, dependent string")
