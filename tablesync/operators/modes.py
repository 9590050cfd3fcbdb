"""Conversions between live, soft-delete and history table modes.

All are single-pass projections or filters, except the two that keep one version per key
(a top-1-per-key window, which Spark plans as a group limit) and soft-delete to history,
which needs the table-wide latest sync time (a one-value aggregate, read first and then used
as a literal).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.spec import SystemColumns, instant, max_ts, min_ts


def live_to_soft_delete(table: DataFrame, deleted: str) -> DataFrame:
    """Append the deletion flag, false on every row."""
    return table.withColumn(deleted, F.lit(False))


def live_to_history(table: DataFrame, at, system: SystemColumns = SystemColumns()) -> DataFrame:
    """Every row becomes one active version starting at ``at`` and open-ended. ``at`` is
    explicit, so the result never depends on the clock."""
    return table.withColumns({
        system.start: instant(at),
        system.end: max_ts(),
        system.active: F.lit(True),
    })


def soft_delete_to_live(table: DataFrame, deleted: str) -> DataFrame:
    """Drop flagged rows and the flag; a NULL flag keeps its row."""
    return table.filter(~F.coalesce(F.col(deleted), F.lit(False))).drop(deleted)


def soft_delete_to_history(table: DataFrame, deleted: str, synced: str,
                           system: SystemColumns = SystemColumns()) -> DataFrame:
    """Flagged rows become closed versions at the MIN sentinel; the others (NULL flags too)
    become active versions from the table-wide latest sync time, flagged rows counted."""
    latest = instant(table.agg(F.max(F.col(synced).cast("timestamp_ntz"))).collect()[0][0])
    flagged = F.coalesce(F.col(deleted), F.lit(False))
    return (table.withColumns({
                system.start: F.when(flagged, min_ts()).otherwise(latest),
                system.end: F.when(flagged, min_ts()).otherwise(max_ts()),
                system.active: ~flagged,
            })
            .drop(deleted))


def history_to_live(table: DataFrame, keys, keep_deleted_rows: bool = False,
                    system: SystemColumns = SystemColumns()) -> DataFrame:
    """Keep active versions and drop the history columns. With ``keep_deleted_rows`` keep each
    key's latest version, active or not (every version when there is no business key)."""
    if keep_deleted_rows:
        kept = latest_version(table, keys, system) if keys else table
    else:
        kept = table.filter(F.col(system.active).eqNullSafe(True))
    return kept.drop(*system.history)


def latest_version(table: DataFrame, keys, system: SystemColumns = SystemColumns()) -> DataFrame:
    """Each key's version with the greatest start."""
    w = Window.partitionBy(*keys).orderBy(F.col(system.start).desc())
    return table.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def history_to_soft_delete(table: DataFrame, keys, deleted: str,
                           system: SystemColumns = SystemColumns()) -> DataFrame:
    """Each key's latest version, flagged deleted unless it is active. Without a business key
    every version stays."""
    kept = latest_version(table, keys, system) if keys else table
    return (kept.withColumn(deleted, ~F.coalesce(F.col(system.active), F.lit(False)))
            .drop(*system.history))
