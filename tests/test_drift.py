"""Finding a live table's drift from its history, and writing it as change files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from tablesync.operators import live
from tablesync.operators.drift import repair_changes
from tablesync.sinks.change_files import read_batch, write_change_files
from tablesync.sinks.scratch import scratch_dir
from tablesync.sources.changes import decode_changes
from tablesync.spec import  ChangeLayout, TableSpec

PLANTS = ChangeLayout("plant", (("label", "string"), ("height", "decimal(8,2)"), ("sown", "date"), ("seen", "timestamp_ntz"), ("photo", "binary")))
SPEC = TableSpec.of([("plant", "bigint"), *PLANTS.data], ["plant"])
COLUMNS = PLANTS.data_names


def _plants(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in SPEC.columns))


def _versions(spark, rows):
    # (start, active, plant, ...)
    return spark.createDataFrame(rows, "valid_from int, is_active boolean, " + ", ".join(f"{c} {t}" for c, t in SPEC.columns))


def test_files_bring_back_every_wanted_state(spark):
    day, seen = dt.date(2021, 3, 4), dt.datetime(2021, 3, 4, 5, 6, 7, 80)
    # Texts made up to be hard to write as CSV, or to be taken for a marker.
    odd_texts = ["null", "null__", "unmodified", "", ' "a", b\\ ', "two\nlines\r\nmore", "\tü\\", None]
    same = (1, "fern", Decimal("1.50"), day, seen, bytearray(b"\0x"))
    held = [same, (2, "moss", None, None, None, None), (3, "gone", None, None, None, None)] + [(20 + i, "old", Decimal(1), day, seen, None) for i in range(len(odd_texts))]
    wanted = [(1, True, *same), (0, False, 2, "early", None, None, None, None), (1, True, 2, "moss", Decimal("-0.05"), None, None, None),
              (5, True, 2, "MOSS", None, day, None, bytearray(b"\xff")), (3, False, 3, "gone", None, None, None, None)]
    wanted += [(1, True, 20 + i, t, Decimal(1), day, seen, None) for i, t in enumerate(odd_texts)]
    wanted += [(1, True, 40 + i, t, None, None, seen, None) for i, t in enumerate(odd_texts)]
    table, versions = _plants(spark, held), _versions(spark, wanted)

    changes = repair_changes(table, versions, SPEC, COLUMNS)
    kinds = {r["plant"]: (r["file_kind"], r["modified"]) for r in changes.collect()}
    assert 1 not in kinds and kinds[2] == ("update", ["label", "sown", "photo"]) and kinds[3] == ("delete", [])
    assert kinds[27] == ("update", ["label"]) and kinds[40] == ("replace", COLUMNS)

    folder = scratch_dir(spark, "plants")
    manifest = write_change_files(changes, PLANTS, COLUMNS, folder, 7, "plants", rows_per_file=3)
    assert {r["file_kind"] for r in manifest.collect()} == {"replace", "update", "delete"} and manifest.count() > 5
    back = decode_changes(read_batch(spark, folder, manifest, PLANTS.cell_names), manifest, PLANTS)
    assert back.failed_batches.isEmpty() and back.rows.count() == len(kinds)
    mended = live.sync_batches(table, back.rows, SPEC, COLUMNS)
    last = {r[2]: tuple(r[2:]) for r in sorted(wanted, key=lambda r: r[0]) if r[1]}
    assert {r["plant"]: tuple(r) for r in mended.collect()} == last
    assert repair_changes(mended, versions, SPEC, COLUMNS).isEmpty()


def test_tables_that_agree_need_no_files(spark):
    table, versions = _plants(spark, []), _versions(spark, [])
    changes, folder = repair_changes(table, versions, SPEC, COLUMNS), scratch_dir(spark, "plants")
    manifest = write_change_files(changes, PLANTS, COLUMNS, folder, 1, "plants")
    assert read_batch(spark, folder, manifest, PLANTS.cell_names).isEmpty()
