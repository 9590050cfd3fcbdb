"""Storing keyed tables in the catalog.

A stored table records its key and mode as table properties, so that later jobs can find
them. Parquet tables have no row-level writes, so every change to a stored table writes the
new state under a staging name and then swaps names (`rewrite_table`): a failure before the
swap leaves the original untouched, and a failure during it says where the data is. The swap
assumes a single writer per table.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators.evolve import require_unique_keys
from tablesync.spec import HISTORY, TableSpec, conform

KEYS_PROP = "tablesync.keys"
MODE_PROP = "tablesync.mode"
DEFAULTS_PROP = "tablesync.defaults"
JSON_PROP = "tablesync.json_columns"
_NAME = re.compile(r"^[a-z0-9_]+$")


def qualified(table: str, database: str | None = None, mapping: dict | None = None,
              fixed_database: str | None = None) -> str:
    """Resolve a table name. With one fixed database the table becomes ``<db>__<table>`` there
    and the mapping is ignored; otherwise the database may be renamed by ``mapping``."""
    if fixed_database:
        name = f"{database}__{table}" if database else table
        db = fixed_database
    else:
        name, db = table, (mapping or {}).get(database, database) if database else None
    for part in [name] + ([db] if db else []):
        if not _NAME.match(part):
            raise ValueError(f"invalid name {part!r}: use lower-case letters, digits and underscores")
    return f"{db}.{name}" if db else name


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    if not _NAME.match(database):
        raise ValueError(f"invalid database name {database!r}")
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")


def set_properties(spark: SparkSession, name: str, props: dict) -> None:
    items = ", ".join(f"'{k}'='{v}'" for k, v in props.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({items})")


def properties(spark: SparkSession, name: str) -> dict:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def stored_keys(spark: SparkSession, name: str) -> list[str]:
    v = properties(spark, name).get(KEYS_PROP, "")
    return [k for k in v.split(",") if k]


def stored_spec(spark: SparkSession, name: str) -> TableSpec:
    """The definition recorded with a stored table."""
    props = properties(spark, name)
    spec = TableSpec.from_schema(spark.table(name).schema, [], props[MODE_PROP])
    keys = [k for k in stored_keys(spark, name) if spec.mode != HISTORY or k != spec.system.start]
    return TableSpec.of(spec.columns, keys, spec.mode, json.loads(props.get(DEFAULTS_PROP, "{}")), spec.system)


def save_synced(spark: SparkSession, df: DataFrame, spec: TableSpec, name: str, failed: DataFrame) -> DataFrame:
    """Store a synced table, and the list of batches that were not applied (batch_id, reason, ...) beside it as `<name>_failed_batches`."""
    failed.write.format("parquet").saveAsTable(f"{name}_failed_batches")
    return save_keyed_table(spark, df, spec, name)


def save_keyed_table(spark: SparkSession, df: DataFrame, spec: TableSpec, name: str,
                     mode: str = "errorifexists", extra_props: dict | None = None) -> DataFrame:
    """Write rows under the declared definition: columns in spec order, cast to the declared
    types, the key checked for NULLs and repeats first (no table is created if it fails),
    and key, mode and column defaults recorded with the table."""
    spec.require_key()
    rows = conform(df, spec)
    require_unique_keys(rows, spec.stored_keys)
    rows.write.mode(mode).format("parquet").saveAsTable(name)
    set_properties(spark, name, {KEYS_PROP: ",".join(spec.stored_keys), MODE_PROP: spec.mode,
                                 DEFAULTS_PROP: json.dumps(dict(spec.defaults), default=str).replace("'", "\\'"),
                                 **(extra_props or {})})
    return spark.table(name)


def copy_table(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """Copy every row into a new table with the same columns and types, carrying the key and
    mode over. The source is only read."""
    spark.table(source).write.mode("errorifexists").format("parquet").saveAsTable(dest)
    props = {k: v for k, v in properties(spark, source).items() if k.startswith("tablesync.")}
    if props:
        set_properties(spark, dest, props)
    return spark.table(dest)


class SwapError(RuntimeError):
    """The swap of a rewritten table failed part-way; the message names where the data is."""


def finish_swap(spark: SparkSession, name: str) -> None:
    """Complete a rewrite that stopped between its two renames: the original is already set aside, so the
    staged rows, which are complete, get the table's name. The original's copy stays under its name."""
    if spark.catalog.tableExists(name):
        return
    database, _, table = name.rpartition(".")
    others = {t.name for t in spark.catalog.listTables(database or None)}
    for staging in sorted(t for t in others if t.startswith(f"{table}__staging_")):
        if staging.replace("__staging_", "__old_") in others:
            spark.sql(f"ALTER TABLE {database + '.' if database else ''}{staging} RENAME TO {name}")
            return


def rewrite_table(spark: SparkSession, name: str, transform, extra_props: dict | None = None,
                  check=None) -> DataFrame:
    """Store ``transform(current)`` over the table ``name``.

    The result is written in full under a staging name first; the original stays readable
    until then. The names are then swapped and the old copy dropped. Key and mode (and any
    ``extra_props``) are kept with the table. ``check(staged)`` may raise to abandon the
    rewrite before the swap.
    """
    finish_swap(spark, name)
    suffix = uuid.uuid4().hex[:10]
    staging, old = f"{name}__staging_{suffix}", f"{name}__old_{suffix}"
    props = {k: v for k, v in properties(spark, name).items() if k.startswith("tablesync.")}
    props.update(extra_props or {})
    result = transform(spark.table(name))
    result.write.format("parquet").saveAsTable(staging)
    if check is not None:
        try:
            check(spark.table(staging))
        except Exception:
            spark.sql(f"DROP TABLE IF EXISTS {staging}")
            raise
    if props:
        set_properties(spark, staging, props)
    try:
        spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
    except Exception as e:
        raise SwapError(f"rewrite of {name} not applied: the original is still {name}, "
                        f"the new rows are in {staging}") from e
    try:
        spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    except Exception as e:
        raise SwapError(f"rewrite of {name} interrupted: the original rows are in {old}, "
                        f"the new rows in {staging}") from e
    spark.sql(f"DROP TABLE {old}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = 10000,
               properties_: dict | None = None) -> None:
    """Bulk-export rows to an external SQL table with batched inserts from every partition."""
    df.write.jdbc(url, table, mode=mode, properties={"batchsize": str(batch_size), **(properties_ or {})})
