"""The set-based jobs against row-by-row models, over whole test tables."""

from __future__ import annotations

import pytest

from tablesync.jobs import history_jobs
from tablesync.jobs.common import decoded, read_table

from . import models as M


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def _bytes_canon(cols):
    def run(rows):
        return _canon([{**r, "signature": bytes(r["signature"]) if r.get("signature") is not None else None}
                       for r in rows], cols)
    return run


def _canon(rows, cols):
    return sorted((tuple(r[c] for c in cols) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request, spark):
    d = request.getfixturevalue(request.param)
    changes = _dicts(read_table(spark, d, "account_changes"))
    manifest = _dicts(read_table(spark, d, "batch_files"))
    rows, failed = M.decode(changes, manifest)
    return d, rows, failed


@pytest.fixture(scope="module")
def history_rows(spark, data):
    """The rows of history batches that have all their times."""
    d, rows, _ = data
    missing = M.missing_times(_dicts(read_table(spark, d, "account_changes")), _dicts(read_table(spark, d, "batch_files")))
    return {p: r for p, r in rows.items() if p[0] not in missing}


def test_failed_batches_match_model(spark, data):
    d, _, failed = data
    assert {r["batch_id"] for r in decoded(spark, d).failed_batches.collect()} == set(failed)


def test_sync_history_matches_model(spark, data, history_rows):
    d, rows = data[0], history_rows
    table = _dicts(read_table(spark, d, "account_versions"))
    want, _ = M.sync_history(table, rows)
    got = _dicts(history_jobs.sync_history_table(spark, d))
    cols = list(got[0].keys())
    assert _canon(got, cols) == _canon(want, cols)


def test_history_batch_effects_match_model(spark, data, history_rows):
    d, rows = data[0], history_rows
    table = _dicts(read_table(spark, d, "account_versions"))
    want_rows, outcomes = M.sync_history(table, rows)
    eff = {r["batch_id"]: r for r in _dicts(history_jobs.history_batch_effects(spark, d))}
    for b, ok in outcomes.items():
        assert eff[b]["ok"] == isinstance(ok, int), b
    last = eff[max(eff)]
    assert last["n_after"] == len(want_rows)
    assert last["n_active_after"] == sum(1 for v in want_rows if v["is_active"] is True)
