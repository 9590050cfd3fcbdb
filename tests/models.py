"""Row-by-row Python models of decoding and of the live and history syncs.

They follow the rules one change row at a time, the way a loader applying statements in
order would, so that the set-based Spark jobs can be compared with a plain reading of the
rules on whole test tables.
"""

from __future__ import annotations

import base64
import datetime as dt
import decimal
import re
from collections import defaultdict

CELLS = ["account_id", "holder", "tier", "balance", "currency", "note", "opened_on", "updated_at",
         "signature", "op_start", "op_end", "op_active"]
TYPES = {"account_id": "bigint", "balance": "decimal", "opened_on": "date", "updated_at": "ts",
         "signature": "binary", "op_start": "ts", "op_end": "ts", "op_active": "boolean"}
DATA = ["holder", "tier", "balance", "currency", "note", "opened_on", "updated_at", "signature"]
HIST_DATA = ["holder", "tier", "balance", "currency", "note", "opened_on", "updated_at"]
US = dt.timedelta(microseconds=1)

_WS = re.compile(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$")
_INT = re.compile(r"^[+-]?[0-9]+$")
_DEC = re.compile(r"^[+-]?[0-9]+(\.[0-9]{1,2})?$")
_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
_B64 = re.compile(r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
_TIME = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})?$")


def strip(s):
    return _WS.sub("", s)


def parse_time(s):
    m = _TIME.match(strip(s))
    if not m:
        return None
    frac = (m.group(4) or "")[:6].ljust(6, "0")
    try:
        t = dt.datetime.strptime(m.group(1) + " " + m.group(2), "%Y-%m-%d %H:%M:%S").replace(microsecond=int(frac))
    except ValueError:
        return None
    z = m.group(5)
    if z and z != "Z":
        sign = -1 if z[0] == "-" else 1
        t -= sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
    return t


def parse(name, s):
    kind = TYPES.get(name, "string")
    if kind == "bigint":
        s = strip(s)
        if not _INT.match(s):
            return None
        v = int(s)
        return v if -2 ** 63 <= v < 2 ** 63 else None
    if kind == "decimal":
        if not _DEC.match(s):
            return None
        v = decimal.Decimal(s)
        return v.quantize(decimal.Decimal("0.01")) if abs(v) < 10 ** 16 else None
    if kind == "date":
        if not _DATE.match(s):
            return None
        try:
            return dt.date.fromisoformat(s)
        except ValueError:
            return None
    if kind == "ts":
        return parse_time(s)
    if kind == "binary":
        return base64.b64decode(s) if _B64.match(s) else None
    if kind == "boolean":
        if s.lower() in ("true", "false"):
            return s.lower() == "true"
        return any(c in "123456789" for c in s) if _INT.match(s) else None
    return s


def bad_cells(changes, manifest):
    """The places and columns of cells that don't decode, and of replace rows' keys that are the null marker."""
    files, found = {(m["batch_id"], m["file_no"]): m for m in manifest}, set()
    for c in changes:
        f = files[(c["batch_id"], c["file_no"])]
        markers = [f["null_marker"]] + ([f["unmodified_marker"]] if f["file_kind"] == "update" else [])
        bad = [n for n in CELLS if c[n] is not None and c[n] not in markers and parse(n, c[n]) is None]
        if f["file_kind"] == "replace" and c["account_id"] == f["null_marker"]:
            bad.append("account_id")
        found |= {(c["batch_id"], c["file_no"], c["line_no"], n) for n in bad}
    return found


def decode(changes, manifest):
    """(rows, failed) where rows maps place -> decoded dict for batches that decode cleanly."""
    files = {(m["batch_id"], m["file_no"]): m for m in manifest}
    seen, out, failed = set(), {}, {}
    for c in changes:
        place = (c["batch_id"], c["file_no"], c["line_no"])
        if place in seen:
            continue
        seen.add(place)
        f = files[(c["batch_id"], c["file_no"])]
        row = {"file_kind": f["file_kind"], "target_table": f["target_table"], "delivered_at": f["delivered_at"],
               "modified": [], "place": place}
        bad = None
        for pos, n in enumerate(CELLS):
            raw = c[n]
            if raw is None or (f["file_kind"] == "update" and raw == f["unmodified_marker"]):
                row[n] = None
                continue
            row["modified"].append(n)
            if raw == f["null_marker"]:
                row[n] = None
                continue
            v = parse(n, raw)
            row[n] = v
            if v is None and bad is None:
                bad = (c["file_no"], c["line_no"], pos)
        if row["file_kind"] == "update" and not row["modified"]:
            continue
        if row["file_kind"] == "replace" and (c["account_id"] is None or c["account_id"] == f["null_marker"]):
            bad = (c["file_no"], c["line_no"], 0)
        out[place] = row
        if bad is not None:
            failed[c["batch_id"]] = min(failed.get(c["batch_id"], bad), bad)
    rows = {p: r for p, r in out.items() if p[0] not in failed}
    return rows, failed


PHASE = {"replace": 0, "update": 1, "delete": 2}


def sync_live(table, rows, order="sync"):
    """Apply live rows batch by batch (``order='sync'``) or as one batch (``'phase'``)."""
    state = {r["account_id"]: dict(r) for r in table}

    def sort_key(r):
        b, f, ln = r["place"]
        return (b, PHASE[r["file_kind"]], f, ln) if order == "sync" else (PHASE[r["file_kind"]], b, f, ln)

    live_rows = sorted((r for r in rows.values() if r["target_table"] == "account_live"), key=sort_key)
    for r in live_rows:
        k = r["account_id"]
        if k is None:
            continue
        if r["file_kind"] == "replace":
            state[k] = {"account_id": k, **{c: r[c] for c in DATA}, "synced_at": None, "is_deleted": None}
        elif r["file_kind"] == "update":
            if k in state:
                for c in DATA:
                    if c in r["modified"]:
                        state[k][c] = r[c]
        elif r["file_kind"] == "delete":
            state.pop(k, None)
    return list(state.values())


def _history_batch(versions, rows, data_cols):
    """Apply one history batch in place and return the number of patches passed over. When its updates are
    rejected, versions stay as they were, and the reason and the smallest account it holds for are returned."""
    by = defaultdict(list)
    for r in rows:
        by[r["file_kind"]].append(r)
    before = {k: [dict(v) for v in vs] for k, vs in versions.items()}

    def restore():
        versions.clear()
        versions.update(before)

    # rewind
    first = {}
    mins = {}
    for r in sorted(by["earliest_start"], key=lambda r: r["place"]):
        k, e = r["account_id"], r["op_start"]
        if k is None or e is None:
            continue
        first.setdefault(k, e)
        mins[k] = min(mins.get(k, e), e)
    for k, m in mins.items():
        if k not in versions:
            continue
        vs = [v for v in versions[k] if not (v["valid_from"] >= m)]
        for v in vs:
            if v["is_active"] is True:
                v["valid_to"] = first[k] - US
                v["is_active"] = False
        versions[k] = vs
    # update
    patches = defaultdict(list)
    for r in by["update"]:
        if r["account_id"] is not None and r["op_start"] is not None:
            patches[r["account_id"]].append(r)
    active = {k: [v for v in versions.get(k, []) if v["is_active"] is True] for k in patches}
    single = {k: (ps, vs[0]["valid_from"]) for k, ps in patches.items() if len(vs := active[k]) == 1}
    late = [k for k, (ps, start) in single.items() if any(p["op_start"] <= start for p in ps)]
    repeated = [k for k, (ps, _) in single.items() if len({p["op_start"] for p in ps}) != len(ps)]
    if late or repeated:
        restore()
        return ("start_not_later", str(min(late))) if late else ("repeated_start", str(min(repeated)))
    dropped = sum(r["account_id"] not in single for r in by["update"])
    for k, ps in patches.items():
        act = [v for v in versions.get(k, []) if v["is_active"] is True]
        if len(act) != 1:
            continue
        for p in sorted(ps, key=lambda p: p["op_start"]):
            act = [v for v in versions[k] if v["is_active"] is True]
            if not act:
                break
            new = dict(act[0])
            for c in data_cols:
                if c in p["modified"]:
                    new[c] = p[c]
            new["valid_from"] = p["op_start"]
            if "op_end" in p["modified"]:
                new["valid_to"] = p["op_end"]
            if "op_active" in p["modified"]:
                new["is_active"] = p["op_active"]
            for v in versions[k]:
                if v["is_active"] is True and v["valid_from"] < p["op_start"]:
                    v["valid_to"] = p["op_start"] - US
                    v["is_active"] = False
            versions[k].append(new)
    # upsert
    last = {}
    for r in sorted(by["replace"], key=lambda r: r["place"]):
        if r["account_id"] is None or r["op_start"] is None:
            continue
        last[(r["account_id"], r["op_start"])] = r
    for (k, s), r in last.items():
        vs = [v for v in versions.get(k, []) if v["valid_from"] != s]
        vs.append({"account_id": k, "valid_from": s, "valid_to": r["op_end"], "is_active": r["op_active"],
                   **{c: r[c] for c in data_cols}, "synced_at": None})
        versions[k] = vs
    # delete
    ends = {}
    for r in sorted(by["delete"], key=lambda r: r["place"]):
        if r["account_id"] is not None:
            ends.setdefault(r["account_id"], r["op_end"])
    for k, e in ends.items():
        for v in versions.get(k, []):
            if v["is_active"] is True:
                v["valid_to"] = e
                v["is_active"] = False
    return dropped


def missing_times(changes, manifest):
    """History batches with a change row that lacks the time its kind needs, with the first such column."""
    files = {(m["batch_id"], m["file_no"]): m for m in manifest if m["target_table"] == "account_versions"}
    found = {}
    for c in changes:
        f = files.get((c["batch_id"], c["file_no"]))
        need = f and ("op_end" if f["file_kind"] == "delete" else "op_start")
        if need and c[need] is None:
            place = (c["file_no"], c["line_no"], need)
            found[c["batch_id"]] = min(found.get(c["batch_id"], place), place)
    return {b: place[2] for b, place in found.items()}


def sync_history(table, rows, one_batch=False):
    versions = defaultdict(list)
    for v in table:
        versions[v["account_id"]].append(dict(v))
    hist = [r for r in rows.values() if r["target_table"] == "account_versions"]
    groups = defaultdict(list)
    for r in hist:
        groups[0 if one_batch else r["place"][0]].append(r)
    outcomes = {}
    for b in sorted(groups):
        outcomes[b] = _history_batch(versions, groups[b], HIST_DATA)
    return [v for vs in versions.values() for v in vs], outcomes
