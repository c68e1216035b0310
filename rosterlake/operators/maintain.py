"""Keyed table maintenance as transforms from current tables to next tables.

Plain Parquet tables have no MERGE, UPDATE, DELETE or identity columns, so
every operator here returns the next version of a table; the caller writes it
to a new location and never overwrites a path the plan is reading.
Natural keys compare null-safe: a NULL hometown matches a NULL hometown.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import trim_ws
from ..schema import SPECS, TableSpec, WAREHOUSE
from .dedup import first_per_key
from ..session import stored, work_dir


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def resolve_keys(rows: DataFrame, team_dim: DataFrame, position_dim: DataFrame) -> DataFrame:
    """Swap team and position names for ids; rows with an unknown name drop out.

    Both joins are left to the planner, which broadcasts by measured size.
    """
    teams = team_dim.select("team_name", "team_id")
    positions = position_dim.select("position_name", "position_id")
    return (rows.join(teams, "team_name", "inner")
            .join(positions, "position_name", "inner"))


def resolve_player_keys(rows: DataFrame, players: DataFrame,
                        keys: Sequence[str] = ("player_name", "player_hometown")) -> DataFrame:
    """Attach player ids by (name, hometown), NULL hometown matching NULL."""
    p = players.select(*keys, "player_id")
    joined = rows.join(p, _null_safe_on(rows, p, keys), "inner")
    return joined.select(*[rows[c] for c in rows.columns], p["player_id"])


def existing_keys(keys: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """The distinct listed keys that exist in the table (semi join)."""
    return keys.select(key).filter(F.col(key).isNotNull()).distinct().join(
        table.select(key), key, "left_semi")


def new_rows(batch: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key matches no table row (null-safe anti join)."""
    t = table.select(*keys)
    return batch.join(t, _null_safe_on(batch, t, keys), "left_anti")


def sequence_ids(df: DataFrame, order: Sequence[Column], start: Column | int, id_col: str) -> DataFrame:
    """Number rows start+1, start+2, ... in ``order`` without a single-task sort.

    Rows are range-partitioned on the order, numbered inside each range, and
    offset by the row counts of the earlier ranges (one small row per range).
    The numbered rows are checkpointed before the counts are taken, so a
    recomputation cannot move a row to another range. ``order`` must be a
    total order over the rows, as natural keys are.
    """
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    numbered = numbered.checkpoint()
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    base = start if isinstance(start, Column) else F.lit(start)
    # One row per range partition: bounded by the partition count.
    return (numbered.join(F.broadcast(offsets), "_range")
            .withColumn(id_col, (base + F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_range", "_rn", "_offset"))


def max_id(table: DataFrame, id_col: str) -> int:
    """Largest id of a table, 0 when empty (one number reaches the driver)."""
    value = table.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_surrogate_keys(new: DataFrame, table: DataFrame, id_col: str,
                          order: Sequence[Column]) -> DataFrame:
    """Give new rows increasing ids after the table's largest id, in ``order``."""
    return sequence_ids(new, order, max_id(table, id_col), id_col)


def insert_if_absent(table: DataFrame, batch: DataFrame, keys: Sequence[str], id_col: str | None = None,
                     order: Sequence[Column] | None = None,
                     one_row_per_key: bool = False) -> tuple[DataFrame, DataFrame]:
    """Append batch rows whose key is new, using only the table's columns.

    The batch is reduced to one row per key first (the lowest by the other
    columns, so reruns pick the same row) unless the caller states that it
    already holds one row per key; existing rows never change.
    With ``id_col`` new rows get increasing ids in ``order`` (default: the keys
    ascending, NULL first). Returns (next table, inserted rows).
    """
    shared = [c for c in table.columns if c in batch.columns and c != id_col]
    rest = [c for c in shared if c not in keys]
    one_per_key = (batch.select(*shared) if one_row_per_key
                   else first_per_key(batch.select(*shared), list(keys), rest))
    fresh = new_rows(one_per_key, table, keys)
    if id_col:
        order = order or [F.col(k).asc_nulls_first() for k in keys]
        # Numbering runs several jobs; a batch with nothing new skips them.
        if fresh.isEmpty():
            fresh = fresh.withColumn(id_col, F.lit(None).cast("bigint"))
        else:
            fresh = assign_surrogate_keys(fresh, table, id_col, order)
    types = {f.name: f.dataType for f in table.schema.fields}
    inserted = fresh.select([
        (F.col(c) if c in fresh.columns else F.lit(None)).cast(types[c]).alias(c) for c in table.columns])
    return table.unionByName(inserted), inserted


def sheet_changes(sheet: DataFrame, key: str = "player_id", flag: str = "flag",
                  blank_is_null: bool = True) -> DataFrame:
    """(key, value, code) for sheet rows that change a label.

    Trimmed '1' is true and '0' false; with ``blank_is_null`` a blank or NULL
    flag sets NULL, otherwise it is no change. Other text is no change.
    """
    f = trim_ws(flag)
    is_blank = F.col(flag).isNull() | (f == "")
    value = F.when(f == "1", F.lit(True)).when(f == "0", F.lit(False))
    cond = f.isin("1", "0")
    if blank_is_null:
        cond = cond | is_blank
    code = F.when(value.isNull(), F.lit(-1)).otherwise(value.cast("int"))
    return sheet.filter(cond).select(key, value.alias("value"), code.alias("code"))


def consistent_changes(changes: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split changes into one agreed value per key, and keys whose values disagree."""
    per_key = changes.groupBy(key).agg(F.min("code").alias("lo"), F.max("code").alias("hi"))
    agreed = per_key.filter(F.col("lo") == F.col("hi")).select(
        key, F.when(F.col("lo") == -1, F.lit(None).cast("boolean"))
        .otherwise(F.col("lo") == 1).alias("value"))
    rejected = per_key.filter(F.col("lo") != F.col("hi")).select(key)
    return agreed, rejected


def update_by_key(table: DataFrame, changes: DataFrame, keys: Sequence[str],
                  fields: Sequence[str] | None = None) -> DataFrame:
    """Overwrite ``fields`` of matching rows, even with NULL; unmatched changes are ignored.

    ``changes`` must hold one row per key. Keys are never overwritten and no
    row is added.
    """
    fields = [c for c in (fields or [c for c in changes.columns if c not in keys]) if c not in keys]
    ch = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in fields]).withColumn("_matched", F.lit(True))
    joined = table.join(ch, list(keys), "left")
    return joined.select([
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
        if c in fields else F.col(c) for c in table.columns])


def delete_cascade(wh: dict[str, DataFrame], ids: DataFrame, key: str,
                   tables: Sequence[str]) -> dict[str, DataFrame]:
    """Next versions of ``tables`` without rows whose ``key`` is a deleted id."""
    gone = ids.select(key).distinct()
    return {t: wh[t].join(gone, key, "left_anti") for t in tables}


def rekey_cascade(fact: DataFrame, id_map: DataFrame, key: str = "player_id",
                  new_key: str = "kept_id") -> DataFrame:
    """Replace ids by their mapped ids; ids without a mapping stay."""
    m = id_map.select(F.col(key).alias("_old"), F.col(new_key).alias("_new")).dropDuplicates(["_old"])
    joined = fact.join(m, fact[key] == m["_old"], "left")
    return joined.select([F.coalesce("_new", fact[key]).alias(key) if c == key else fact[c]
                          for c in fact.columns])


def row_rules(spec: TableSpec, columns: Sequence[str]) -> Column:
    """True for rows that meet the spec's NOT NULL and length rules on ``columns``."""
    ok = F.lit(True)
    for c in spec.not_null:
        if c in columns:
            ok = ok & F.col(c).isNotNull()
    for c, n in spec.max_length.items():
        if c in columns:
            ok = ok & F.coalesce(F.length(c) <= n, F.lit(True))
    return ok


def valid_rows(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split rows into (those meeting the row rules, those set aside)."""
    marked = df.withColumn("_ok", row_rules(spec, df.columns))
    return marked.filter("_ok").drop("_ok"), marked.filter(~F.col("_ok")).drop("_ok")


def _key_sets(spec: TableSpec) -> list[tuple[str, ...]]:
    """The column sets whose values must be unique."""
    return [*([(spec.surrogate_key,)] if spec.surrogate_key else []), *map(tuple, spec.unique_keys)]


def _whole(cols: Sequence[str]) -> Column:
    """True for rows in which no column of a key is NULL."""
    whole = F.lit(True)
    for c in cols:
        whole = whole & F.col(c).isNotNull()
    return whole


def _breaks_keys(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> bool:
    """Whether a key repeats or refers to a row that the parent table doesn't have."""
    broken = [df.filter(_whole(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("n")
              for cols in _key_sets(spec)]
    for col, (parent, parent_col) in spec.foreign_keys.items():
        known = parents[parent].select(F.col(parent_col).alias(col))
        broken.append(df.filter(F.col(col).isNotNull()).select(col).join(known, col, "left_anti").select(F.lit(1).cast("bigint").alias("n")))
    return bool(broken) and reduce(DataFrame.unionByName, broken).agg(F.count("n")).first()[0] > 0


def split_violations(wh: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """(tables without rows that break a rule, the rows set aside).

    Set aside are rows that break a NOT NULL or length rule, later copies of a
    key that must be unique, and rows that refer to a row that is gone, in this
    order of reasons. The second table has table_name, reason and the row as JSON.
    Keys are looked at first, without the other columns. Only a table in which
    one is broken has its whole rows sorted and joined; it is then stored, as
    later tables refer to its rows.
    """
    kept, aside = dict(wh), None
    for spec in WAREHOUSE:
        df = wh[spec.name]
        columns = df.columns
        reason = F.when(~row_rules(spec, columns), "breaks a row rule")
        if not _breaks_keys(df, spec, kept):
            kept[spec.name] = df.filter(reason.isNull())
            rows = set_aside(df.filter(reason.isNotNull()), spec.name, reason, columns)
            aside = rows if aside is None else aside.unionByName(rows)
            continue
        for cols in _key_sets(spec):
            whole = _whole(cols)
            copy = "_copy_" + "_".join(cols)
            df = df.withColumn(copy, F.row_number().over(Window.partitionBy(*cols).orderBy(*columns)))
            reason = reason.when(whole & (F.col(copy) > 1), "repeats " + ",".join(cols))
        for col, (parent, parent_col) in spec.foreign_keys.items():
            found = kept[parent].select(F.col(parent_col).alias(col), F.lit(True).alias(f"_has_{col}")).distinct()
            df = df.join(found, col, "left")
            reason = reason.when(F.col(col).isNotNull() & F.col(f"_has_{col}").isNull(), f"refers to no {col}")
        marked = stored(df.select(*columns, reason.alias("_reason")), f"checked-{spec.name}")
        kept[spec.name] = marked.filter(F.col("_reason").isNull()).select(columns)
        rows = set_aside(marked.filter(F.col("_reason").isNotNull()), spec.name, F.col("_reason"), columns)
        aside = rows if aside is None else aside.unionByName(rows)
    return kept, aside


def set_aside(rows: DataFrame, table: str, reason: Column, columns: Sequence[str]) -> DataFrame:
    """Rows that a load leaves out, as (table_name, reason, row)."""
    return rows.select(F.lit(table).alias("table_name"), reason.alias("reason"), F.to_json(F.struct(*columns)).alias("row"))


def _rule(table: str, rule: str, count: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    count.cast("bigint").alias("violations"))


def check_constraints(wh: dict[str, DataFrame], specs: Sequence[TableSpec] | None = None) -> DataFrame:
    """(table_name, rule, violations) for NOT NULL, length, primary key, unique
    and foreign key rules, zero counts included.

    One aggregate scan per table covers its NOT NULL and length rules; keys are
    counted with a group-by and orphans with an anti join. Keys containing
    NULL are exempt from uniqueness.
    """
    specs = specs or [SPECS[n] for n in ("conference_dim", "team_dim", "position_dim", "player_dim",
                                         "membership", "roster_fact", "stat_fact")]
    parts: list[DataFrame] = []
    for spec in specs:
        df = wh[spec.name]
        rules = [_rule(spec.name, f"not_null:{c}", F.count_if(F.col(c).isNull())) for c in spec.not_null]
        rules += [_rule(spec.name, f"length:{c}", F.count_if(F.length(c) > n)) for c, n in spec.max_length.items()]
        if rules:
            parts.append(df.agg(F.array(*rules).alias("r")).select(F.inline("r")))
        key_sets = []
        if spec.surrogate_key:
            key_sets.append(("primary_key", [spec.surrogate_key]))
        for uk in spec.unique_keys:
            key_sets.append(("unique:" + ",".join(uk), list(uk)))
        for rule, cols in key_sets:
            no_null = F.lit(True)
            for c in cols:
                no_null = no_null & F.col(c).isNotNull()
            dup = (df.filter(no_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
                   .filter(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("v")))
            parts.append(dup.select(F.inline(F.array(_rule(spec.name, rule, F.col("v"))))))
        for col, (parent, parent_col) in spec.foreign_keys.items():
            keys = wh[parent].select(F.col(parent_col).alias(col)).distinct()
            orphans = df.filter(F.col(col).isNotNull()).select(col).join(keys, col, "left_anti")
            parts.append(orphans.agg(F.count(F.lit(1)).alias("v"))
                         .select(F.inline(F.array(_rule(spec.name, f"foreign_key:{col}", F.col("v"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_constraints(violations: DataFrame) -> None:
    """Raise when any rule is violated; only the failing rules reach the driver."""
    bad = violations.filter(F.col("violations") > 0).collect()
    if bad:
        listed = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in bad)
        raise ValueError(f"constraint violations: {listed}")
