"""Small inputs built inside tests: tables and raw change rows for a toy layout."""

from __future__ import annotations

import datetime as dt

from tablesync.sources.changes import decode_changes
from tablesync.spec import ChangeLayout, TableSpec

UNM, NUL = "unm", "NULL"
MAX = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)
MIN = dt.datetime(1000, 1, 1)


def layout(key="id", data=(("a", "int"), ("b", "int"))):
    return ChangeLayout(key=key, data=tuple(data))


def change_frame(spark, lay: ChangeLayout, files):
    """Raw change rows and their manifest from ``files``: a list of
    (batch_id, file_no, kind, [dict of cell text, ...]) entries. Missing cells are absent."""
    cells = lay.cell_names
    rows, manifest = [], []
    for batch_id, file_no, kind, records in files:
        manifest.append((batch_id, file_no, kind, "t", NUL, UNM if kind == "update" else None, "none",
                         dt.datetime(2026, 1, 1) + dt.timedelta(hours=batch_id)))
        for i, rec in enumerate(records, start=1):
            rows.append((batch_id, file_no, i, *[rec.get(c) for c in cells]))
    schema = "batch_id bigint, file_no int, line_no int, " + ", ".join(f"{c} string" for c in cells)
    mschema = ("batch_id bigint, file_no int, file_kind string, target_table string, null_marker string, "
               "unmodified_marker string, codec string, delivered_at timestamp_ntz")
    return spark.createDataFrame(rows, schema), spark.createDataFrame(manifest, mschema)


def decoded_rows(spark, lay, files):
    ch, mf = change_frame(spark, lay, files)
    return decode_changes(ch, mf, lay)


def live_spec(columns=(("id", "int"), ("a", "int"), ("b", "int")), keys=("id",)):
    return TableSpec.of(list(columns), list(keys))


def rows_of(df, *cols):
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((x is not None, x if x is not None else 0) for x in t))
