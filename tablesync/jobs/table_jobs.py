"""Truncations, mode conversions and schema changes of the account tables, driven by the
ledger's table requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.jobs.common import HISTORY_TABLE, LIVE_TABLE, first_request, read_table, request, run_database
from tablesync.operators import evolve as E
from tablesync.operators import live, modes
from tablesync.sinks import tables as W
from tablesync.spec import ACCOUNT_LIVE, ACCOUNT_VERSIONS, SystemColumns, TableSpec, conform, instant


def _live(spark, base_dir):
    return conform(read_table(spark, base_dir, LIVE_TABLE), ACCOUNT_LIVE)


def _history(spark, base_dir):
    return conform(read_table(spark, base_dir, HISTORY_TABLE), ACCOUNT_VERSIONS)


def _req(spark, base_dir, action, target=LIVE_TABLE):
    return first_request(spark, base_dir, action, target)


def _value(text):
    """Request values are text; the text NULL means SQL NULL."""
    return None if text is None or text == "NULL" else text


def live_without_flag(table: DataFrame) -> DataFrame:
    """The live table as a live-mode table, which has no deletion flag."""
    return table.drop(ACCOUNT_LIVE.system.deleted)


def truncate_live_before(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove live accounts last synced strictly before the requested cut-off."""
    r = _req(spark, base_dir, "truncate_before")
    return live.truncate_before(_live(spark, base_dir), r["time_column"], instant(r["at_time"]))


def soft_truncate_live_before(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag live accounts last synced strictly before the requested cut-off."""
    r = _req(spark, base_dir, "soft_truncate_before")
    return live.soft_truncate_before(_live(spark, base_dir), r["time_column"], instant(r["at_time"]), r["flag_column"])


def live_to_soft_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _req(spark, base_dir, "live_to_soft_delete")
    return modes.live_to_soft_delete(live_without_flag(_live(spark, base_dir)), r["flag_column"])


def live_to_history(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _req(spark, base_dir, "live_to_history")
    return modes.live_to_history(live_without_flag(_live(spark, base_dir)), r["at_time"])


def soft_delete_to_live(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _req(spark, base_dir, "soft_delete_to_live")
    return modes.soft_delete_to_live(_live(spark, base_dir), r["flag_column"])


def soft_delete_to_history(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _req(spark, base_dir, "soft_delete_to_history")
    return modes.soft_delete_to_history(_live(spark, base_dir), r["flag_column"], r["time_column"])


def _history_to_live_request(spark, base_dir, keep: bool):
    reqs = request(spark, base_dir, "history_to_live", HISTORY_TABLE).orderBy("request_id").collect()
    for r in reqs:
        if (str(r["value_text"]).strip().lower() == "true") == keep:
            return r
    raise ValueError("no matching history_to_live request")


def history_to_live(spark: SparkSession, base_dir: str) -> DataFrame:
    _history_to_live_request(spark, base_dir, keep=False)
    return modes.history_to_live(_history(spark, base_dir), ACCOUNT_VERSIONS.keys, keep_deleted_rows=False)


def history_to_live_keep_deleted(spark: SparkSession, base_dir: str) -> DataFrame:
    _history_to_live_request(spark, base_dir, keep=True)
    return modes.history_to_live(_history(spark, base_dir), ACCOUNT_VERSIONS.keys, keep_deleted_rows=True)


def history_to_soft_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _req(spark, base_dir, "history_to_soft_delete", HISTORY_TABLE)
    return modes.history_to_soft_delete(_history(spark, base_dir), ACCOUNT_VERSIONS.keys, r["flag_column"])


def spec_from_rows(spark: SparkSession, base_dir: str, spec_id: int, mode="live") -> TableSpec:
    """A declared table definition from column_specs (a handful of rows)."""
    rows = (read_table(spark, base_dir, "column_specs").filter(F.col("spec_id") == spec_id)
            .orderBy("position").collect())
    if not rows:
        raise ValueError(f"no column spec {spec_id}")
    return TableSpec.of([(r["column_name"], r["data_type"]) for r in rows],
                        [r["column_name"] for r in rows if r["is_key"]], mode,
                        system=SystemColumns())


def evolve_live_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the live table to the requested definition (spec 2), dropping nothing."""
    return E.evolve_schema(_live(spark, base_dir), spec_from_rows(spark, base_dir, 1),
                           spec_from_rows(spark, base_dir, 2), drop_columns=False)


def plan_schema_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column, what an alter from spec 1 to spec 2 must do."""
    plan = E.plan_change(spec_from_rows(spark, base_dir, 1), spec_from_rows(spark, base_dir, 2))
    rebuild = any(p.action == "rekey" for p in plan)
    return spark.createDataFrame(
        [(p.column_name, p.action, p.old_type, p.new_type, rebuild) for p in plan],
        "column_name string, action string, old_type string, new_type string, needs_rebuild boolean")


def rekey_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values of spec 3's key that are NULL or repeated in the live table."""
    new = spec_from_rows(spark, base_dir, 3)
    return E.key_violations(_live(spark, base_dir), new.keys).select(*new.keys, "n_rows", "has_null")


def rekey_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the limits table, keyed by a surrogate id, under its upstream key of account and currency,
    with a wider amount and a new region column, and store it under that key; fails on NULL or repeated keys."""
    new = TableSpec.of([("account_id", "bigint"), ("currency", "string"), ("period", "string"), ("max_amount", "decimal(20,4)"),
                        ("updated_at", "timestamp_ntz"), ("region_code", "string")], ["account_id", "currency"])
    out = E.rekey(read_table(spark, base_dir, "account_limits"), new)
    return W.save_keyed_table(spark, out, new, W.qualified("account_limits", run_database(spark)))


def change_column_type(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _req(spark, base_dir, "change_column_type")
    return E.change_column_type(_live(spark, base_dir), ACCOUNT_LIVE, r["column_name"], r["data_type"])


def drop_live_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _req(spark, base_dir, "drop_column")
    return E.drop_columns(_live(spark, base_dir), ACCOUNT_LIVE, [r["column_name"]])


def add_column_with_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add a column with a default, which is stored with the table for later inserts."""
    r = _req(spark, base_dir, "add_column_with_default")
    out, spec = E.add_column_with_default(_live(spark, base_dir), ACCOUNT_LIVE, r["column_name"], r["data_type"],
                                          _value(r["value_text"]))
    return W.save_keyed_table(spark, out, spec, W.qualified(LIVE_TABLE, run_database(spark)))


def rename_column(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _req(spark, base_dir, "rename_column")
    out, _ = E.rename_column(_live(spark, base_dir), ACCOUNT_LIVE, r["column_name"], r["new_name"])
    return out


def copy_column(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _req(spark, base_dir, "copy_column")
    return E.copy_column(_live(spark, base_dir), r["column_name"], r["new_name"])


def set_column_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every set_column_value request for the live table in request order."""
    out = _live(spark, base_dir)
    for r in request(spark, base_dir, "set_column_value", LIVE_TABLE).orderBy("request_id").collect():
        out = E.set_column_value(out, r["column_name"], _value(r["value_text"]))
    return out


def apply_table_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every schema change, migration and truncation request in request order to the
    two account tables; one outcome row per request (applied or the reason it was not, and
    the table's size afterwards)."""
    from tablesync.plans.requests import OUTCOME_SCHEMA, TableState, apply_requests
    tables = {LIVE_TABLE: TableState(_live(spark, base_dir), ACCOUNT_LIVE),
              HISTORY_TABLE: TableState(_history(spark, base_dir), ACCOUNT_VERSIONS)}
    _, outcomes = apply_requests(tables, read_table(spark, base_dir, "table_requests"))
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)


# Reference SQL (DuckDB dialect) over the tables registered under their own names; tests
# compare the jobs above with these.
_LIVE_CUTOFF = """(SELECT at_time FROM table_requests WHERE action = '{action}' AND target_table = 'account_live'
                  ORDER BY request_id LIMIT 1)"""

TRUNCATE_LIVE_BEFORE_SQL = f"""
SELECT * FROM account_live
WHERE NOT coalesce(synced_at < {_LIVE_CUTOFF.format(action='truncate_before')}, false)
"""

SOFT_TRUNCATE_LIVE_BEFORE_SQL = f"""
SELECT * REPLACE (CASE WHEN synced_at < {_LIVE_CUTOFF.format(action='soft_truncate_before')}
                       THEN true ELSE is_deleted END AS is_deleted)
FROM account_live
"""

LIVE_TO_SOFT_DELETE_SQL = "SELECT * EXCLUDE (is_deleted), false AS is_deleted FROM account_live"

LIVE_TO_HISTORY_SQL = f"""
SELECT * EXCLUDE (is_deleted), {_LIVE_CUTOFF.format(action='live_to_history')} AS valid_from,
       TIMESTAMP '9999-12-31 23:59:59.999999' AS valid_to, true AS is_active
FROM account_live
"""

SOFT_DELETE_TO_LIVE_SQL = "SELECT * EXCLUDE (is_deleted) FROM account_live WHERE NOT coalesce(is_deleted, false)"

SOFT_DELETE_TO_HISTORY_SQL = """
SELECT * EXCLUDE (is_deleted),
       CASE WHEN coalesce(is_deleted, false) THEN TIMESTAMP '1000-01-01 00:00:00'
            ELSE (SELECT max(synced_at) FROM account_live) END AS valid_from,
       CASE WHEN coalesce(is_deleted, false) THEN TIMESTAMP '1000-01-01 00:00:00'
            ELSE TIMESTAMP '9999-12-31 23:59:59.999999' END AS valid_to,
       NOT coalesce(is_deleted, false) AS is_active
FROM account_live
"""

HISTORY_TO_LIVE_SQL = "SELECT * EXCLUDE (valid_from, valid_to, is_active) FROM account_versions WHERE is_active"

_LATEST_VERSION = """(SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY valid_from DESC) AS rn
                     FROM account_versions)"""

HISTORY_TO_LIVE_KEEP_DELETED_SQL = f"""
SELECT * EXCLUDE (valid_from, valid_to, is_active, rn) FROM {_LATEST_VERSION} WHERE rn = 1
"""

HISTORY_TO_SOFT_DELETE_SQL = f"""
SELECT * EXCLUDE (valid_from, valid_to, is_active, rn), NOT coalesce(is_active, false) AS is_deleted
FROM {_LATEST_VERSION} WHERE rn = 1
"""

EVOLVE_LIVE_SCHEMA_SQL = """
SELECT * REPLACE (CAST(balance AS DECIMAL(20,4)) AS balance),
       CAST(NULL AS DOUBLE) AS risk_score, CAST(NULL AS VARCHAR) AS region_code
FROM account_live
"""

CHANGE_COLUMN_TYPE_SQL = "SELECT * REPLACE (CAST(balance AS DECIMAL(20,4)) AS balance) FROM account_live"

DROP_LIVE_COLUMNS_SQL = "SELECT * EXCLUDE (signature) FROM account_live"

ADD_COLUMN_WITH_DEFAULT_SQL = "SELECT *, CAST(0.5 AS DOUBLE) AS risk_score FROM account_live"

RENAME_COLUMN_SQL = """
SELECT account_id, holder, tier, balance, currency, note AS memo, opened_on, updated_at, signature,
       synced_at, is_deleted
FROM account_live
"""

COPY_COLUMN_SQL = "SELECT *, balance AS balance_before FROM account_live"

SET_COLUMN_VALUE_SQL = "SELECT * REPLACE ('basic' AS tier, CAST(NULL AS VARCHAR) AS currency) FROM account_live"

REKEY_KEY_VIOLATIONS_SQL = """
SELECT account_id, currency, count(*) AS n_rows,
       bool_or(account_id IS NULL OR currency IS NULL) AS has_null
FROM account_live GROUP BY account_id, currency
HAVING count(*) > 1 OR bool_or(account_id IS NULL OR currency IS NULL)
"""

PLAN_SCHEMA_CHANGE_SQL = """
WITH o AS (SELECT * FROM column_specs WHERE spec_id = 1), n AS (SELECT * FROM column_specs WHERE spec_id = 2),
j AS (
  SELECT coalesce(o.column_name, n.column_name) AS column_name, o.data_type AS old_type, n.data_type AS new_type,
         CASE WHEN o.column_name IS NULL THEN 'add'
              WHEN n.column_name IS NULL THEN 'drop'
              WHEN o.is_key <> n.is_key OR (o.is_key AND o.data_type <> n.data_type) THEN 'rekey'
              WHEN o.data_type <> n.data_type THEN 'retype'
              ELSE 'keep' END AS action
  FROM o FULL OUTER JOIN n ON o.column_name = n.column_name)
SELECT column_name, action, old_type, new_type,
       bool_or(action = 'rekey') OVER () AS needs_rebuild
FROM j
"""
