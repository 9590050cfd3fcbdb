"""Change rows: joined to their file's manifest entry, deduplicated, decoded and validated.

A change row's place in arrival order is ``(batch_id, file_no, line_no)``. Redelivered copies
share that place and are identical, so they collapse to one row. Each row takes the markers,
kind and target of its file from the manifest (``batch_files``).

Decoding is split into two lazy paths over the same scan so that no batch ever has to sit in
one task: bad cells are found row by row and reduced per batch (a small aggregate), and the
decoded rows of failed batches are then removed with an anti join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions import decode as D
from tablesync.sinks.scratch import stored
from tablesync.spec import ACCOUNT_LAYOUT, DELETE, REPLACE, UPDATE, ChangeLayout

PLACE = ["batch_id", "file_no", "line_no"]
FILE_KEY = ["batch_id", "file_no"]
MANIFEST_COLUMNS = ["batch_id", "file_no", "file_kind", "target_table", "null_marker",
                    "unmodified_marker", "codec", "delivered_at"]


def with_manifest(changes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Attach each change row's file entry. The manifest is one row per file, so AQE can
    broadcast it when it is small and fall back to a sort-merge join when it is not."""
    m = manifest.select(*[c for c in MANIFEST_COLUMNS if c in manifest.columns]).dropDuplicates(FILE_KEY)
    return changes.join(m, FILE_KEY)


def distinct_rows(changes: DataFrame) -> DataFrame:
    """One row per place in arrival order: redelivered copies count once."""
    return changes.dropDuplicates(PLACE)


def _state_col(name: str) -> str:
    return f"__state_{name}"


def classify(annotated: DataFrame, layout: ChangeLayout = ACCOUNT_LAYOUT) -> DataFrame:
    """Add a state column per change cell, computed from the row's own markers."""
    is_update = F.col("file_kind") == UPDATE
    return annotated.withColumns({
        _state_col(c): D.cell_state(F.col(c), is_update, F.col("null_marker"), F.col("unmodified_marker"))
        for c in layout.cell_names
    })


def _listed(name: str):
    return D.is_listed(F.col(name), F.col("file_kind").eqNullSafe(UPDATE), F.col("unmodified_marker"))


def _has_value(name: str):
    return _listed(name) & ~F.col(name).eqNullSafe(F.col("null_marker"))


def _modified(layout: ChangeLayout):
    # Unlike `array_compact`, this is compiled.
    return F.array_remove(F.array(*[F.when(_listed(c), F.lit(c)).otherwise(F.lit("")) for c in layout.cell_names]), "")


def _drop_idle_updates(df: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Update rows that list no cell as modified do nothing and are dropped first."""
    any_listed = F.lit(False)
    for c in layout.cell_names:
        any_listed = any_listed | _listed(c)
    return df.filter((F.col("file_kind") != UPDATE) | any_listed)


def _typed_col(name: str) -> str:
    return f"__typed_{name}"


def typed_cells(cells: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Decode each value cell once into its own column; NULL, unmodified and absent cells,
    and values that do not decode, give NULL."""
    return cells.withColumns({
        _typed_col(name): F.when(_has_value(name), D.parse_value(F.col(name), type_name)).cast(type_name)
        for name, type_name in layout.cells
    })


def _bad_cell_structs(layout: ChangeLayout):
    """The row's bad cells, or NULL if it has none: the list is only built for rows that need it."""
    items, any_bad = [], F.lit(False)
    for pos, (name, type_name) in enumerate(layout.cells):
        reason = D.failure_reason(type_name)
        found = []
        if reason is not None:
            found.append((F.col(_typed_col(name)).isNull() & _has_value(name), reason))
        if name in dict(layout.keys):
            found.append(((F.col("file_kind") == REPLACE) & ~_has_value(name), D.NULL_KEY))
        for bad, why in found:
            any_bad = any_bad | bad
            items.append(F.when(bad, F.struct(F.lit(pos).alias("pos"), F.lit(name).alias("column_name"),
                                              F.col(name).alias("raw_text"), F.lit(why).alias("reason"))))
    return F.when(any_bad, F.array_compact(F.array(*items)))


@dataclass
class DecodedChanges:
    """Lazy views over one decode of a change table.

    `delivered` is `rows` with redelivered copies left in, for steps whose result copies don't change."""

    rows: DataFrame
    bad_cells: DataFrame
    failed_batches: DataFrame
    delivered: DataFrame


def decode_changes(changes: DataFrame, manifest: DataFrame,
                   layout: ChangeLayout = ACCOUNT_LAYOUT, store: bool = False) -> DecodedChanges:
    """Decode every change row to typed cells plus a ``modified`` list.

    ``rows`` holds the distinct rows of batches that decode cleanly: typed cells (NULL for
    NULL, unmodified and absent cells), ``modified`` (names of cells given a value or NULL,
    in table order), the row's place, file kind, target table and delivery time.
    ``bad_cells`` lists each cell that fails to decode with its reason, and a ``null_key``
    row for each replace row whose key is the null marker; one whose key is absent fails its batch as well, but has no cell to list. ``failed_batches`` has one row per batch with a
    bad cell and names its first one (smallest file, line and column position).
    With ``store`` the decoded cells are written once, so that the three views don't each decode them.
    """
    cells = typed_cells(_drop_idle_updates(with_manifest(changes, manifest), layout), layout)

    keep = [c for c in ("delivered_at",) if c in cells.columns]
    cells = cells.select(*PLACE, "file_kind", "target_table", *[F.col(_typed_col(n)).alias(n) for n in layout.cell_names],
                         _modified(layout).alias("modified"), *keep, _bad_cell_structs(layout).alias("__bad"))
    if store:
        cells = stored(cells, "decoded")

    bad = (cells.select(*PLACE, F.explode("__bad").alias("b"))
           .select(*PLACE, "b.*"))
    failed = (bad.groupBy("batch_id")
              .agg(F.min(F.struct("file_no", "line_no", "pos", "column_name", "reason")).alias("first"))
              .select("batch_id", F.concat_ws(":", "first.column_name", "first.reason").alias("first_bad")))
    bad_cells = (bad.filter(F.col("raw_text").isNotNull()).dropDuplicates(PLACE + ["column_name", "reason"])
                 .select(*PLACE, "column_name", "raw_text", "reason"))

    unfit = failed.select("batch_id")
    rows = distinct_rows(cells.drop("__bad")).join(unfit, "batch_id", "left_anti")
    return DecodedChanges(rows, bad_cells, failed, cells.drop("__bad").join(unfit, "batch_id", "left_anti"))


def missing_times(changes: DataFrame, manifest: DataFrame, target: str,
                  layout: ChangeLayout = ACCOUNT_LAYOUT) -> DataFrame:
    """(batch_id, missing): the batches for the history table ``target`` with a row that lacks its version's start, or in
    delete files its end, and the first such column. Their rows can't be placed in time, so they mustn't be applied."""
    rows = with_manifest(changes.select(*PLACE, layout.op_start, layout.op_end), manifest).filter(F.col("target_table") == target)
    needed = F.when(F.col("file_kind") == DELETE, F.when(F.col(layout.op_end).isNull(), layout.op_end)).otherwise(
        F.when(F.col(layout.op_start).isNull(), layout.op_start))
    return (rows.select("batch_id", "file_no", "line_no", needed.alias("missing")).filter("missing is not null")
            .groupBy("batch_id").agg(F.min_by("missing", F.struct("file_no", "line_no")).alias("missing")))


def cell_states(changes: DataFrame, manifest: DataFrame,
                layout: ChangeLayout = ACCOUNT_LAYOUT) -> DataFrame:
    """One row per distinct change row and change cell, with the cell's state and its text
    when it holds a value."""
    cells = classify(distinct_rows(with_manifest(changes, manifest)), layout)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(_state_col(c)).alias("state"),
                 F.when(F.col(_state_col(c)) == D.VALUE, F.col(c)).alias("value_text"))
        for c in layout.cell_names
    ])
    return cells.select(*PLACE, F.inline(entries))


def account_key_text(cell, null_marker, unmodified_marker):
    """A change row's key as text: trimmed, or NULL when the cell is a marker or absent."""
    return (F.when(cell.isNull() | cell.eqNullSafe(null_marker) | cell.eqNullSafe(unmodified_marker),
                   F.lit(None).cast("string"))
            .otherwise(D.strip(cell)))
