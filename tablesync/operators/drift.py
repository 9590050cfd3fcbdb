"""Finding what a live table needs to agree again with its history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.spec import DELETE, REPLACE, UPDATE, TableSpec


def repair_changes(table: DataFrame, versions: DataFrame, spec: TableSpec, columns) -> DataFrame:
    """One change row for each key whose row in `table` differs from its active version, the one that started last if
    there are several.

    A missing row is replaced, a row without an active version is deleted, and of any other row the cells that differ are updated.
    `modified` lists the cells that a change sets, and the others are NULL. Keys that agree give no row."""
    keys, s = list(spec.keys), spec.system
    wanted = (versions.filter(F.col(s.active)).groupBy(*keys)
              .agg(F.max_by(F.struct(*columns), F.col(s.start)).alias("__wanted")))
    held = table.select(*keys, F.struct(*columns).alias("__held"))
    kind = F.when(F.col("__held").isNull(), F.lit(REPLACE)).when(F.col("__wanted").isNull(), F.lit(DELETE)).otherwise(F.lit(UPDATE))
    differing = F.array_compact(F.array(*[
        F.when(~F.col("__wanted")[c].eqNullSafe(F.col("__held")[c]), F.lit(c)) for c in columns]))
    modified = (F.when(F.col("file_kind") == REPLACE, F.array(*map(F.lit, columns)))
                .when(F.col("file_kind") == DELETE, F.array().cast("array<string>")).otherwise(differing))
    changes = held.join(wanted, keys, "full").withColumn("file_kind", kind).withColumn("modified", modified)
    return changes.filter((F.col("file_kind") != UPDATE) | (F.size("modified") > 0)).select(
        *keys, "file_kind", "modified", *[F.when(F.array_contains("modified", c), F.col("__wanted")[c]).alias(c) for c in columns])
