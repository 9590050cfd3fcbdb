"""Schema evolution that carries the existing rows along.

Each change is one projection, so several changes collapse into a single ``select``.
Casts are ANSI: a value that does not fit fails the job instead of turning NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.spec import TableSpec


def _require(table: DataFrame, name: str):
    if name not in table.columns:
        raise ValueError(f"column {name} does not exist")


def _strict_cast(c, dtype: str, name: str):
    """Cast that fails the job on a value the new type cannot hold."""
    cast = c.try_cast(dtype)
    return F.when(c.isNotNull() & cast.isNull(), F.raise_error(
        F.lit(f"column {name}: a value does not fit {dtype}"))).otherwise(cast).alias(name)


def change_column_type(table: DataFrame, spec: TableSpec, name: str, dtype: str) -> DataFrame:
    """Cast a non-key column in place; a value that does not fit fails the job."""
    _require(table, name)
    if name in spec.keys:
        raise ValueError(f"{name} is a key column: changing its type is a rekey")
    return table.select(*[_strict_cast(F.col(n), dtype, n) if n == name else F.col(n) for n in table.columns])


def drop_columns(table: DataFrame, spec: TableSpec, names) -> DataFrame:
    for n in names:
        _require(table, n)
        if n in spec.keys:
            raise ValueError(f"{n} is a key column: dropping it is a rekey")
    return table.drop(*names)


def add_column_with_default(table: DataFrame, spec: TableSpec, name: str, dtype: str, default):
    """Append a column holding a typed default; returns the table and the spec recording the
    default, so that later inserts lacking the column receive it."""
    if name in table.columns:
        raise ValueError(f"column {name} already exists")
    out = table.withColumn(name, F.lit(default).cast(dtype))
    new_spec = TableSpec.of(list(spec.columns) + [(name, dtype)], spec.keys, spec.mode,
                            dict(spec.defaults) | {name: default}, spec.system)
    return out, new_spec


def rename_column(table: DataFrame, spec: TableSpec, old: str, new: str):
    """Rename in place, keeping values and position; the key follows the rename."""
    _require(table, old)
    if new in table.columns:
        raise ValueError(f"column {new} already exists")
    out = table.withColumnRenamed(old, new)
    new_spec = TableSpec.of([(new if n == old else n, t) for n, t in spec.columns],
                            [new if k == old else k for k in spec.keys], spec.mode,
                            {(new if k == old else k): v for k, v in spec.defaults}, spec.system)
    return out, new_spec


def copy_column(table: DataFrame, source: str, dest: str) -> DataFrame:
    """Append a non-key copy of a column, same type and values."""
    _require(table, source)
    if dest in table.columns:
        raise ValueError(f"column {dest} already exists")
    return table.withColumn(dest, F.col(source))


def set_column_value(table: DataFrame, name: str, value) -> DataFrame:
    """Set every row of a column to one constant, parsed as the column's type; ``None`` is NULL."""
    _require(table, name)
    dtype = dict(table.dtypes)[name]
    v = F.lit(None) if value is None else _strict_cast(F.lit(value), dtype, name)
    return table.withColumn(name, v.cast(dtype))


@dataclass(frozen=True)
class ColumnPlan:
    column_name: str
    action: str
    old_type: str | None
    new_type: str | None


def plan_change(old: TableSpec, new: TableSpec) -> list[ColumnPlan]:
    """Per column, what an alter must do: add, drop, retype, keep, or rekey (key membership
    or a key column's type changes)."""
    old_t, new_t = old.types, new.types
    out = []
    for name in list(old_t) + [n for n in new_t if n not in old_t]:
        o, n = old_t.get(name), new_t.get(name)
        if o is None:
            action = "add"
        elif n is None:
            action = "drop"
        elif (name in old.keys) != (name in new.keys) or (name in old.keys and o != n):
            action = "rekey"
        elif o != n:
            action = "retype"
        else:
            action = "keep"
        out.append(ColumnPlan(name, action, o, n))
    return out


def evolve_schema(table: DataFrame, old: TableSpec, new: TableSpec, drop_columns: bool = False) -> DataFrame:
    """Retype changed columns in place, append new ones as NULL in the new spec's order, and
    drop missing ones only when asked. A change of key goes to `rekey`."""
    plan = plan_change(old, new)
    if any(p.action == "rekey" for p in plan):
        return rekey(table, new)
    by_name = {p.column_name: p for p in plan}
    cols = []
    for n in table.columns:
        p = by_name.get(n)
        if p is None or p.action == "keep":
            cols.append(F.col(n))
        elif p.action == "retype":
            cols.append(_strict_cast(F.col(n), p.new_type, n))
        elif p.action == "drop":
            if not drop_columns:
                cols.append(F.col(n))
    cols += [F.lit(None).cast(p.new_type).alias(p.column_name) for p in plan if p.action == "add"]
    return table.select(*cols)


def rekey(table: DataFrame, new: TableSpec) -> DataFrame:
    """Rebuild under a new key and column list: shared columns cast, new ones NULL. Nothing
    is deduplicated; check `key_violations` before storing."""
    return table.select(*[
        (_strict_cast(F.col(n), t, n) if n in table.columns else F.lit(None).cast(t).alias(n))
        for n, t in new.columns])


def key_violations(table: DataFrame, keys) -> DataFrame:
    """Key values that are NULL in any column or occur more than once, with their row counts."""
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    return (table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.max(has_null).alias("has_null"))
            .filter((F.col("n_rows") > 1) | F.col("has_null")))


def require_unique_keys(table: DataFrame, keys) -> None:
    """Raise when a key value is NULL or repeated (one aggregate; only a sample is fetched)."""
    bad = key_violations(table, keys).limit(1).collect()
    if bad:
        raise ValueError(f"key {list(keys)} is NULL or repeated, e.g. {bad[0].asDict()}")
