"""Jobs that keep the account history table in step with the change feed, and checks on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.jobs.common import HISTORY_TABLE, decoded, first_request, read_table, request, target_rows
from tablesync.operators import history as H
from tablesync.plans.history_sync import sync_history
from tablesync.sources.changes import missing_times
from tablesync.spec import ACCOUNT_LAYOUT, ACCOUNT_VERSIONS, DELETE, EARLIEST_START, REPLACE, UPDATE, conform, instant, minus_micro

CHANGE_COLUMNS = ACCOUNT_LAYOUT.data_names
SPEC = ACCOUNT_VERSIONS
AS_OF = "2026-02-01 00:00:00"


def _table(spark, base_dir):
    return conform(read_table(spark, base_dir, HISTORY_TABLE), SPEC)


def _rows(spark, base_dir, kind=None):
    """The decoded history change rows, stored once in the checkpoint folder: the history
    operators refer to their changes several times (keys, patches, chains), and each
    reference would otherwise decode the whole change table again."""
    return target_rows(decoded(spark, base_dir, HISTORY_TABLE), HISTORY_TABLE, kind).checkpoint()


def history_rewind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every earliest-start row: drop versions from each account's earliest change on
    and close the surviving active one."""
    return H.rewind(_table(spark, base_dir), _rows(spark, base_dir, EARLIEST_START), SPEC)


def history_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every history partial update as one chain per account."""
    return H.update(_table(spark, base_dir), _rows(spark, base_dir, UPDATE), SPEC, CHANGE_COLUMNS)


def history_dropped_patches(spark: SparkSession, base_dir: str) -> DataFrame:
    """History patches that cannot apply: their account has no active version, or several."""
    return H.dropped_patches(_table(spark, base_dir), _rows(spark, base_dir, UPDATE), SPEC)


def history_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert or replace whole versions from every history replace row."""
    return H.upsert(_table(spark, base_dir), _rows(spark, base_dir, REPLACE), SPEC, CHANGE_COLUMNS)


def history_close_deleted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close each deleted account's active version at the given end; remove nothing."""
    return H.close_deleted(_table(spark, base_dir), _rows(spark, base_dir, DELETE), SPEC)


def apply_history_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every history change as one batch: rewind, updates, upserts, deletes."""
    return H.apply_batch(_table(spark, base_dir), _rows(spark, base_dir), SPEC, CHANGE_COLUMNS)


def sync_history_report(spark: SparkSession, base_dir: str):
    """The synced history table, and the outcome of every batch that could be decoded."""
    untimed = missing_times(read_table(spark, base_dir, "account_changes"), read_table(spark, base_dir, "batch_files"), HISTORY_TABLE)
    rows = target_rows(decoded(spark, base_dir, HISTORY_TABLE), HISTORY_TABLE).join(untimed, "batch_id", "left_anti")
    return sync_history(_table(spark, base_dir), rows, SPEC, CHANGE_COLUMNS)


def sync_history_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every history batch in batch order. Failed or rejected batches are skipped."""
    return sync_history_report(spark, base_dir)[0]


def history_batch_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per history batch: versions added, closed, removed and changed, and the counts after. A batch that failed or was
    rejected leaves the counts as they were."""
    _, outcomes = sync_history_report(spark, base_dir)
    fields = ["added", "removed", "closed", "changed", "active", "rows"]
    applied = spark.createDataFrame([(o.batch_id, o.ok, *[o.effects[f] for f in fields]) for o in outcomes],
                                    "batch_id bigint, ok boolean, " + ", ".join(f"{f} bigint" for f in fields))
    manifest = read_table(spark, base_dir, "batch_files").filter(F.col("target_table") == HISTORY_TABLE)
    changes = read_table(spark, base_dir, "account_changes").select("batch_id").distinct()
    batches = manifest.select("batch_id").distinct().join(changes, "batch_id", "left_semi").join(applied, "batch_id", "left").fillna(0, fields)
    start = _table(spark, base_dir).agg(F.count_if("is_active").alias("active"), F.count(F.lit(1)).alias("rows")).first()
    # One row per batch.
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return batches.select("batch_id", F.coalesce("ok", F.lit(False)).alias("ok"), "added", "removed", "closed", "changed",
                          (F.sum("active").over(w) + start["active"]).alias("n_active_after"), (F.sum("rows").over(w) + start["rows"]).alias("n_after"))


def _timed_request(spark, base_dir, action):
    return first_request(spark, base_dir, action, HISTORY_TABLE)


def history_add_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add a column at a point in time; new active versions carry its default."""
    r = _timed_request(spark, base_dir, "history_add_column")
    value = None if r["value_text"] == "NULL" else r["value_text"]
    return H.add_column(_table(spark, base_dir), SPEC, r["column_name"], r["data_type"], value, r["at_time"])


def history_drop_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop a column at a point in time: new active versions hold NULL, the column stays."""
    r = _timed_request(spark, base_dir, "history_drop_column")
    return H.drop_column(_table(spark, base_dir), SPEC, r["column_name"], r["at_time"])


def history_time_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per timed column request, whether the history table allows it."""
    reqs = (request(spark, base_dir, "history_add_column").unionByName(request(spark, base_dir, "history_drop_column")))
    stats = H.time_check(_table(spark, base_dir), SPEC).collect()[0]
    n_versions = F.lit(stats["n_versions"]).cast("bigint")
    newest = instant(stats["max_valid_from"])
    return reqs.select("request_id", "action", "at_time", n_versions.alias("n_versions"),
                       newest.alias("max_valid_from"),
                       ((n_versions == 0) | (newest <= F.col("at_time"))).alias("ok"))


def history_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions valid at the point in time, both ends inclusive."""
    return H.as_of(_table(spark, base_dir), SPEC, AS_OF)


def limit_account_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each spending limit beside its account as it stood when the limit was last set."""
    limits = read_table(spark, base_dir, "account_limits").select("account_id", "currency", "limit_id", "max_amount", "updated_at")
    return H.as_of_each(limits, "updated_at", _table(spark, base_dir), SPEC, ["account_id", "currency"],
                        {"version_from": "valid_from", "holder": "holder", "tier": "tier", "balance": "balance", "account_currency": "currency"})


def _state_at(at: str):
    """When a version is valid at a moment, its start; so the greatest one is the state then."""
    return F.when(instant(at).between(F.col("valid_from"), F.col("valid_to")), F.col("valid_from"))


def history_changes_between(spark: SparkSession, base_dir: str, first: str = "2025-12-01 00:00:00", last: str = AS_OF) -> DataFrame:
    """Accounts that were added, removed or changed between two moments, with the columns that differ.
    Both states of an account come from one aggregation, which is partial before the shuffle."""
    values = ("holder", "tier", "balance", "currency", "note", "opened_on")
    version = F.struct("valid_from", *values)
    states = _table(spark, base_dir).groupBy("account_id").agg(
        F.max_by(version, _state_at(first)).alias("a"), F.max_by(version, _state_at(last)).alias("b"))
    a, b = F.col("a"), F.col("b")
    change = F.when(a.isNull(), "added").when(b.isNull(), "removed").otherwise("changed")
    differ = F.array_compact(F.array(*[F.when(~a[c].eqNullSafe(b[c]), F.lit(c)) for c in values]))
    columns = F.when(a.isNull() | b.isNull(), F.array().cast("array<string>")).otherwise(differ)
    return (states.filter(a.isNotNull() | b.isNotNull())
            .select("account_id", change.alias("change"), columns.alias("changed_columns"),
                    a["valid_from"].alias("from_version"), b["valid_from"].alias("to_version"))
            .filter((F.col("change") != "changed") | (F.size("changed_columns") > 0)))


def history_daily_balances(spark: SparkSession, base_dir: str, first: str = "2025-03-01", last: str = "2026-02-28") -> DataFrame:
    """Accounts and their total balance per midnight and currency. Where versions overlap, the one that started last counts.

    A version adds to the sums on its first day and is taken off after its last one. Only versions that share a day with
    another one of their account are looked at day by day."""
    begin = F.greatest(F.to_date("valid_from") + F.when(F.col("valid_from") > F.to_date("valid_from").cast("timestamp_ntz"), 1).otherwise(0),
                       F.lit(first).cast("date"))
    end = F.least(F.to_date("valid_to"), F.lit(last).cast("date"))
    by_start = Window.partitionBy("account_id").orderBy("valid_from")
    earlier = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    shares = F.col("valid_from").isNull() | F.coalesce(earlier >= F.col("begin"), F.lit(False)) | F.coalesce(F.lead("begin").over(by_start) <= F.col("end"), F.lit(False))
    versions = (_table(spark, base_dir).filter(F.col("valid_to").isNotNull() & (begin <= end))
                .select("account_id", "valid_from", "currency", "balance", begin.alias("begin"), end.alias("end")).withColumn("shares", shares))
    states = (versions.filter("shares").withColumn("day", F.explode(F.sequence("begin", "end"))).groupBy("account_id", "day")
              .agg(F.max_by(F.struct("currency", "balance"), "valid_from").alias("s")).select("s.*", F.col("day").alias("begin"), F.col("day").alias("end")))
    stretches = versions.filter("not shares").select("currency", "balance", "begin", "end").unionByName(states)
    turns = stretches.select("currency", F.explode(F.array(
        F.struct(F.col("begin").alias("day"), F.lit(1).alias("n"), F.col("balance")),
        F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("n"), (-F.col("balance")).alias("balance")))).alias("t")).select("currency", "t.*")
    sums = turns.groupBy("currency", "day").agg(F.sum("n").alias("n"), F.sum("balance").alias("balance"), F.sum(F.when(F.col("balance").isNotNull(), F.col("n"))).alias("filled"))
    by_day = Window.partitionBy("currency").orderBy("day")
    levels = sums.select("currency", "day", *[F.sum(c).over(by_day).alias(c) for c in ("n", "balance", "filled")], F.date_sub(F.lead("day").over(by_day), 1).alias("until"))
    return levels.filter("n > 0").select(
        F.explode(F.sequence("day", "until")).alias("day"), "currency", F.col("n").alias("n_accounts"),
        F.when(F.col("filled") > 0, F.col("balance")).cast("decimal(28,2)").alias("total_balance"))


def active_version_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts without exactly one active version."""
    t = _table(spark, base_dir)
    return (t.groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("n_versions"),
                 F.count_if(F.col("is_active").eqNullSafe(True)).alias("n_active"),
                 F.count_if(F.col("is_active").isNull()).alias("n_null_active"))
            .filter(F.col("n_active") != 1))


def history_continuity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps and overlaps between consecutive versions of each account."""
    t = _table(spark, base_dir).select("account_id", "valid_from", "valid_to")
    nxt = H.with_next_start(t, SPEC, "next_valid_from")
    expected = minus_micro(F.col("next_valid_from"))
    return (nxt.filter(F.col("next_valid_from").isNotNull()
                       & ~F.col("valid_to").eqNullSafe(expected))
            .withColumn("issue", F.when(F.col("valid_to") < expected, F.lit("gap")).otherwise(F.lit("overlap"))))


def truncate_history_before(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove versions synced strictly before the requested cut-off."""
    r = first_request(spark, base_dir, "truncate_before", HISTORY_TABLE)
    from tablesync.operators.live import truncate_before
    return truncate_before(_table(spark, base_dir), r["time_column"], instant(r["at_time"]))


def versions_per_account_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many accounts have each number of versions, and how many of those have an active one."""
    per = (_table(spark, base_dir).groupBy("account_id")
           .agg(F.count(F.lit(1)).alias("n_versions"),
                F.max(F.col("is_active").eqNullSafe(True).cast("int")).alias("__has")))
    return per.groupBy("n_versions").agg(F.count(F.lit(1)).alias("n_accounts"),
                                         F.sum("__has").cast("bigint").alias("n_with_active"))


# Reference SQL (DuckDB dialect) over the tables registered under their own names; tests
# compare the jobs above with these.
HISTORY_AS_OF_SQL = """
SELECT * FROM account_versions
WHERE valid_from <= TIMESTAMP '2026-02-01 00:00:00' AND valid_to >= TIMESTAMP '2026-02-01 00:00:00'
"""

ACTIVE_VERSION_VIOLATIONS_SQL = """
SELECT account_id, count(*) AS n_versions,
       count(*) FILTER (WHERE is_active) AS n_active,
       count(*) FILTER (WHERE is_active IS NULL) AS n_null_active
FROM account_versions GROUP BY account_id
HAVING count(*) FILTER (WHERE is_active) <> 1
"""

HISTORY_CONTINUITY_SQL = """
WITH v AS (
  SELECT account_id, valid_from, valid_to,
         lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS next_valid_from
  FROM account_versions)
SELECT account_id, valid_from, valid_to, next_valid_from,
       CASE WHEN valid_to < next_valid_from - INTERVAL 1 MICROSECOND THEN 'gap' ELSE 'overlap' END AS issue
FROM v
WHERE next_valid_from IS NOT NULL
  AND (valid_to IS NULL OR valid_to <> next_valid_from - INTERVAL 1 MICROSECOND)
"""

LIMIT_ACCOUNT_STATES_SQL = """
SELECT l.account_id, l.currency, l.limit_id, l.max_amount, l.updated_at, v.valid_from AS version_from, v.holder, v.tier, v.balance,
       v.currency AS account_currency
FROM account_limits l LEFT JOIN account_versions v ON v.account_id = l.account_id AND l.updated_at BETWEEN v.valid_from AND v.valid_to
QUALIFY row_number() OVER (PARTITION BY l.account_id, l.currency ORDER BY v.valid_from DESC NULLS LAST) = 1
"""

VERSIONS_PER_ACCOUNT_SQL = """
WITH p AS (SELECT account_id, count(*) AS n, bool_or(coalesce(is_active, false)) AS has_active
           FROM account_versions GROUP BY account_id)
SELECT n AS n_versions, count(*) AS n_accounts, count(*) FILTER (WHERE has_active) AS n_with_active
FROM p GROUP BY n
"""

TRUNCATE_HISTORY_BEFORE_SQL = """
SELECT * FROM account_versions
WHERE NOT coalesce(synced_at < (SELECT at_time FROM table_requests
                                WHERE action = 'truncate_before' AND target_table = 'account_versions'
                                ORDER BY request_id LIMIT 1), false)
"""

HISTORY_TIME_CHECK_SQL = """
SELECT r.request_id, r.action, r.at_time, s.n_versions, s.max_valid_from,
       (s.n_versions = 0 OR s.max_valid_from <= r.at_time) AS ok
FROM table_requests r,
     (SELECT count(*) AS n_versions, max(valid_from) AS max_valid_from FROM account_versions) s
WHERE r.action IN ('history_add_column', 'history_drop_column')
"""
