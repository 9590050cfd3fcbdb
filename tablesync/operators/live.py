"""Applying changes to keyed live and soft-delete tables.

All operators are lazy ``DataFrame -> DataFrame`` transforms. They reduce the changes to one
row per key first (a partially aggregated ``groupBy``, so a key that receives a third of all
changes is folded map-side), then touch the table with one full join. The table itself is never aggregated or windowed.

Changes are decoded change rows (see ``tablesync.sources.changes``): the key, the typed data
cells, ``file_kind`` and ``modified``. Their order comes from an ``order`` column: a struct
that sorts the rows. `sync_order` applies batches one after another, each with its own
replace, update and delete phases; `phase_order` treats all rows as a single batch.

Why one aggregation is enough: a key's final row depends only on its last replace-or-delete
(which decides whether it exists and resets every column) and, per column, on the last event
that set that column after it. Keys never interact, so the result of applying batches in
turn equals this per-key reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.spec import DELETE, REPLACE, UPDATE, TableSpec

PHASES = {REPLACE: 0, UPDATE: 1, DELETE: 2}


def phase_of(kind_col="file_kind"):
    c = F.col(kind_col)
    return (F.when(c == REPLACE, F.lit(0)).when(c == UPDATE, F.lit(1))
            .when(c == DELETE, F.lit(2)))


def sync_order(df: DataFrame) -> DataFrame:
    """Batches in turn; inside a batch replaces, then updates, then deletes, each in file and
    line order."""
    return df.withColumn("order", F.struct("batch_id", phase_of().alias("phase"), "file_no", "line_no"))


def phase_order(df: DataFrame) -> DataFrame:
    """All rows as one batch: every replace, then every update, then every delete."""
    return df.withColumn("order", F.struct(phase_of().alias("phase"), "batch_id", "file_no", "line_no"))


def _key_cond(keys):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def reduce_changes(changes: DataFrame, spec: TableSpec, change_columns) -> DataFrame:
    """One row per key: the last replace-or-delete kind, and per change column the value of
    the last row that set it (a replace sets every column, an update those it lists)."""
    keys = list(spec.keys)
    kind = F.col("file_kind")
    is_exist = kind.isin(REPLACE, DELETE)
    aggs = [F.max_by(kind, F.when(is_exist, F.col("order"))).alias("__exist"), F.max(kind == REPLACE).alias("__replaced")]
    for c in change_columns:
        default = spec.default_of(c)
        dtype = spec.types[c]
        replaced = F.when(F.array_contains("modified", c), F.col(c)).otherwise(
            F.lit(default).cast(dtype))
        value = F.when(kind == REPLACE, replaced).otherwise(F.col(c))
        sets = (kind == REPLACE) | ((kind == UPDATE) & F.array_contains("modified", c))
        aggs.append(F.max_by(F.struct(value.alias("v")), F.when(sets, F.col("order"))).alias(f"__set_{c}"))
    return (changes.filter(_key_cond(keys) & kind.isin(REPLACE, UPDATE, DELETE))
            .groupBy(*keys).agg(*aggs))


def apply_reduced(table: DataFrame, reduced: DataFrame, spec: TableSpec, change_columns) -> DataFrame:
    """Join per-key reductions onto the table: existing keys are kept, replaced, patched or
    removed; keys whose last replace-or-delete is a replace and that the table lacks are
    inserted."""
    keys = list(spec.keys)
    change_columns = list(change_columns)
    out_cols = []
    for name, dtype in spec.columns:
        if name in keys:
            out_cols.append(F.col(name))
        elif name in change_columns:
            s = F.col(f"__set_{name}")
            out_cols.append(F.when(s.isNotNull(), s["v"]).otherwise(F.col(name)).cast(dtype).alias(name))
        else:
            default = F.lit(spec.default_of(name)).cast(dtype)
            out_cols.append(F.when(F.col("__exist") == REPLACE, default).otherwise(F.col(name)).alias(name))

    here = F.coalesce(F.col("__here"), F.lit(False))
    return (table.withColumn("__here", F.lit(True)).join(reduced, keys, "full")
            .filter((here & F.col("__exist").isNull()) | (F.col("__exist") == REPLACE))
            .select(*out_cols))


def fold_changes(table: DataFrame, changes: DataFrame, spec: TableSpec, change_columns) -> DataFrame:
    """Apply ordered changes (replace, update, delete rows with an ``order`` column)."""
    spec.require_key()
    cols = [c for c in change_columns if c in spec.types and c not in spec.keys]
    return apply_reduced(table, reduce_changes(changes, spec, cols), spec, cols)


def _only(changes: DataFrame, kind: str) -> DataFrame:
    return changes.filter(F.col("file_kind") == kind)


def upsert(table: DataFrame, rows: DataFrame, spec: TableSpec, change_columns) -> DataFrame:
    """Insert or wholly replace rows by key; the last row per key (by ``order``) wins, and
    columns the row does not carry take their default or NULL."""
    return fold_changes(table, _only(rows, REPLACE), spec, change_columns)


def partial_update(table: DataFrame, patches: DataFrame, spec: TableSpec, change_columns) -> DataFrame:
    """Per key and column the last patch listing the column sets it, NULL included. Unknown
    and NULL keys change nothing; nothing is inserted."""
    return fold_changes(table, _only(patches, UPDATE), spec, change_columns)


def any_case(spec: TableSpec) -> dict:
    """The key's columns as a store compares them that ignores case in text."""
    return {k: F.lower(k) if spec.types[k] == "string" else F.col(k) for k in spec.keys}


def delete_by_key(table: DataFrame, deletes: DataFrame, spec: TableSpec, ignore_case: bool = False) -> DataFrame:
    """Remove rows whose key a delete row names. NULL and unknown keys match nothing. Text keys must be equal to the
    letter, or with ``ignore_case`` in lower case; white space and accents count either way."""
    keys = list(spec.keys)
    gone = _only(deletes, DELETE).filter(_key_cond(keys))
    if not ignore_case:
        return table.join(gone.select(*keys).distinct(), keys, "left_anti").select(*table.columns)
    compared = {f"__{k}": c for k, c in any_case(spec).items()}
    named = gone.select(*[c.alias(n) for n, c in compared.items()]).distinct()
    return table.withColumns(compared).join(named, list(compared), "left_anti").select(*table.columns)


def count_alike(table: DataFrame, spec: TableSpec, name: str) -> DataFrame:
    """Add how many rows have the row's key when case is ignored, itself included."""
    return table.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(*any_case(spec).values())))


def soft_delete_by_key(table: DataFrame, deletes: DataFrame, spec: TableSpec) -> DataFrame:
    """Flag the rows whose key a delete row names instead of removing them."""
    keys = list(spec.keys)
    flag = spec.system.deleted
    hit = (_only(deletes, DELETE).filter(_key_cond(keys)).select(*keys).distinct()
           .withColumn("__hit", F.lit(True)))
    return (table.join(hit, keys, "left")
            .select(*[F.when(F.col("__hit"), F.lit(True)).otherwise(F.col(flag)).alias(flag)
                      if n == flag else F.col(n) for n in table.columns]))


def apply_batch(table: DataFrame, changes: DataFrame, spec: TableSpec, change_columns) -> DataFrame:
    """All changes as one batch: every upsert, then every partial update, then every delete."""
    return fold_changes(table, phase_order(changes), spec, change_columns)


def sync_batches(table: DataFrame, changes: DataFrame, spec: TableSpec, change_columns) -> DataFrame:
    """Apply batches in ``batch_id`` order, each with its own replace, update and delete
    phases, as a sequence of single-batch syncs would."""
    return fold_changes(table, sync_order(changes), spec, change_columns)


def sync_soft_delete_batches(table: DataFrame, changes: DataFrame, spec: TableSpec, change_columns) -> DataFrame:
    """`sync_batches` for a table in soft-delete mode: a delete sets the flag and keeps the row, a later
    replace clears it, and no row disappears. Updates apply to flagged rows too."""
    spec.require_key()
    keys, flag = list(spec.keys), spec.system.deleted
    cols = [c for c in change_columns if c in spec.types and c not in keys]
    reduced = reduce_changes(sync_order(changes), spec, cols)
    replaced = F.coalesce(F.col("__replaced"), F.lit(False))
    out = []
    for name, dtype in table.dtypes:
        if name in keys:
            out.append(F.col(name))
        elif name == flag:
            out.append(F.when(F.col("__exist").isNotNull(), F.col("__exist") == DELETE).otherwise(F.col(name)).alias(name))
        elif name in cols:
            new = F.col(f"__set_{name}")
            out.append(F.when(new.isNotNull(), new["v"]).otherwise(F.col(name)).cast(dtype).alias(name))
        else:
            out.append(F.when(~replaced, F.col(name)).alias(name))
    here = F.coalesce(F.col("__here"), F.lit(False))
    return table.withColumn("__here", F.lit(True)).join(reduced, keys, "full").filter(here | replaced).select(*out)


def truncate_before(table: DataFrame, synced: str, cutoff) -> DataFrame:
    """Remove rows synced strictly before the cut-off; NULL ``synced`` survives."""
    return table.filter(~F.coalesce(F.col(synced) < cutoff, F.lit(False)))


def soft_truncate_before(table: DataFrame, synced: str, cutoff, deleted: str) -> DataFrame:
    """Flag rows synced strictly before the cut-off; other rows keep their flag."""
    return table.withColumn(deleted, F.when(F.col(synced) < cutoff, F.lit(True)).otherwise(F.col(deleted)))
