"""Applying changes to history tables (slowly changing dimension, type 2).

A history table holds one row per version: the business key, ``start`` (first instant),
``end`` (last instant, inclusive) and ``active``. A closed version normally ends one
microsecond before its successor starts.

Every operator reduces its changes to one row per key (or per key and start) before touching
the table, and only the update chain uses a window. It sees only the active versions and the
patches, never the whole history. The chain of a key with many patches is cut into ranges of time,
which are filled on their own after the last values of each were carried over to the next.

Change rows carry ``op_start``, ``op_end`` and ``op_active`` besides the data cells, and an
``order`` struct giving arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.spec import DELETE, EARLIEST_START, REPLACE, UPDATE, TableSpec, instant, max_ts, minus_micro

OP_START, OP_END, OP_ACTIVE = "op_start", "op_end", "op_active"
NOT_LATER, REPEATED = "start_not_later", "repeated_start"
#: A key with more patches than this has its chain cut into _RANGES ranges of about as many patches each.
LONG_CHAIN = 1000
_RANGES = 64


def arrival_order(df: DataFrame) -> DataFrame:
    if "order" in df.columns:
        return df
    return df.withColumn("order", F.struct("batch_id", "file_no", "line_no"))


def _keys_present(keys):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _data_columns(spec: TableSpec):
    sysc = spec.system
    return [n for n in spec.names if n not in spec.keys and n not in (sysc.start, sysc.end, sysc.active)]


def rewind(table: DataFrame, earliest: DataFrame, spec: TableSpec) -> DataFrame:
    """For each key with earliest-start rows: delete versions starting at or after the smallest
    start, then close each surviving active version one microsecond before the first row's
    start. Inactive versions are neither trimmed nor reopened."""
    keys, s = list(spec.keys), spec.system
    e = (arrival_order(earliest).filter((F.col("file_kind") == EARLIEST_START)
                                        & _keys_present(keys) & F.col(OP_START).isNotNull())
         .groupBy(*keys)
         .agg(F.min(OP_START).alias("__m"), F.min_by(OP_START, "order").alias("__f")))
    t = table.join(e, keys, "left").filter(~F.coalesce(F.col(s.start) >= F.col("__m"), F.lit(False)))
    hit = F.col("__m").isNotNull() & F.coalesce(F.col(s.active), F.lit(False))
    return t.select(*[
        F.when(hit, minus_micro(F.col("__f"))).otherwise(F.col(n)).alias(n) if n == s.end
        else F.when(hit, F.lit(False)).otherwise(F.col(n)).alias(n) if n == s.active
        else F.col(n)
        for n in table.columns])


def _patches(patches: DataFrame, spec: TableSpec) -> DataFrame:
    return arrival_order(patches).filter((F.col("file_kind") == UPDATE) & _keys_present(spec.keys)
                                         & F.col(OP_START).isNotNull())


def active_counts(table: DataFrame, keys_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Number of active versions of each key in ``keys_df``."""
    keys, s = list(spec.keys), spec.system
    counts = (table.filter(F.col(s.active).eqNullSafe(True)).groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("__n_active"), F.max(s.start).alias("__act_start")))
    return keys_df.join(counts, keys, "left").fillna(0, ["__n_active"])


def update_rejections(table: DataFrame, patches: DataFrame, spec: TableSpec) -> DataFrame:
    """Patches that make a history update invalid, with the reason: a start not after the key's active version
    (NOT_LATER), or two patches of one key with one start (REPEATED). Keys without exactly one active version have
    their patches passed over, so they make nothing invalid."""
    keys = list(spec.keys)
    p = _patches(patches, spec)
    p = p.join(active_counts(table, p.select(*keys).distinct(), spec).filter(F.col("__n_active") == 1), keys)
    early = p.filter(F.col(OP_START) <= F.col("__act_start")).select(*keys, F.col(OP_START), F.lit(NOT_LATER).alias("reason"))
    dup = (p.groupBy(*keys, OP_START).count().filter(F.col("count") > 1)
           .select(*keys, F.col(OP_START), F.lit(REPEATED).alias("reason")))
    return early.unionByName(dup)


def dropped_patches(table: DataFrame, patches: DataFrame, spec: TableSpec) -> DataFrame:
    """Patches whose key doesn't have exactly one active version, which an update passes over, with the
    key's numbers of versions and of active ones. A NULL or unknown key has none."""
    keys = list(spec.keys)
    counts = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_versions"), F.count_if(F.col(spec.system.active)).alias("n_active"))
    n_versions, n_active = (F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("n_versions", "n_active"))
    return (patches.filter(F.col("file_kind") == UPDATE).join(counts, keys, "left")
            .select("batch_id", "file_no", "line_no", *keys, OP_START, n_versions, n_active)
            .filter(F.col("n_active") != 1))


def _in_ranges(patches: DataFrame, keys: list[str]) -> DataFrame:
    """Patches with the number of their range within the key's chain: 0 for keys with at most LONG_CHAIN patches."""
    at = F.unix_micros(F.col(OP_START).cast("timestamp"))
    busy = patches.groupBy(*keys).count().filter(F.col("count") > LONG_CHAIN).select(*keys)
    bounds = patches.join(busy, keys).groupBy(*keys).agg(
        F.percentile_approx(at, [k / _RANGES for k in range(1, _RANGES)], 10000).alias("__bounds"))
    number = F.size(F.filter(F.coalesce("__bounds", F.array().cast("array<bigint>")), lambda b: b < at))
    return patches.join(bounds, keys, "left").withColumn("__range", number).drop("__bounds")


def update(table: DataFrame, patches: DataFrame, spec: TableSpec, change_columns,
           check: bool = True, long_chains: bool = True) -> DataFrame:
    """Each patch adds a version copied from the previous one, with its listed cells set
    (``op_end`` and ``op_active`` set the end and the flag), and closes its predecessor one
    microsecond before its start. Patches apply per key in start order, starting from the
    key's single active version; the chain stops after a version that is not active. Keys
    with no or several active versions are left alone. With ``check``, a patch whose start is
    not after the active version's, or two patches with one key and start, fail the job.
    Without ``long_chains`` the caller vouches that no key has more than LONG_CHAIN patches."""
    keys, s = list(spec.keys), spec.system
    data = _data_columns(spec)
    filled_columns = data + [s.end, s.active]
    settable = [c for c in change_columns if c in data]
    p = _patches(patches, spec)
    counts = active_counts(table, p.select(*keys).distinct(), spec)
    eligible = counts.filter(F.col("__n_active") == 1).select(*keys, "__act_start")

    marked = table.join(eligible.withColumn("__elig", F.lit(True)), keys, "left")
    is_act = F.coalesce(F.col(s.active), F.lit(False))
    untouched = marked.filter(F.col("__elig").isNull() | ~is_act).select(*table.columns)
    seed = marked.filter(F.col("__elig") & is_act)

    def wrap(c):
        return F.struct(F.col(c).alias("v"))

    seed_rows = seed.select(
        *keys, F.col(s.start).alias("__start"), F.lit(0).alias("__is_patch"), F.lit(0).alias("__range"),
        *[wrap(c).alias(c) for c in filled_columns])

    def listed(c):
        return F.array_contains("modified", c)

    pj = p.join(eligible, keys)
    if check:
        bad = F.col(OP_START) <= F.col("__act_start")
        pj = pj.withColumn("__ok", F.when(bad, F.raise_error(F.concat(
            F.lit("history update: patch start "), F.col(OP_START).cast("string"),
            F.lit(" is not after the active version's start")))).otherwise(F.lit(True)))
        pj = pj.filter(F.col("__ok"))
    pj = _in_ranges(pj, keys) if long_chains else pj.withColumn("__range", F.lit(0))
    patch_rows = pj.select(
        *keys, F.col(OP_START).alias("__start"), F.lit(1).alias("__is_patch"), "__range",
        *[F.when(listed(c), wrap(c)).alias(c) if c in settable else F.lit(None).cast(f"struct<v:{spec.types[c]}>").alias(c)
          for c in data],
        F.when(listed(OP_END), F.struct(F.col(OP_END).alias("v"))).alias(s.end),
        F.when(listed(OP_ACTIVE), F.struct(F.col(OP_ACTIVE).alias("v"))).alias(s.active))

    chain = seed_rows.unionByName(patch_rows)
    place = F.struct("__start", "__is_patch")
    # The first version that is not active ends the chain.
    stops = F.when(F.col(s.active).isNotNull() & ~F.coalesce(F.col(s.active)["v"], F.lit(False)), F.col("__start"))
    w = Window.partitionBy(*keys, "__range").orderBy("__start", "__is_patch")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.lead("__start").over(w)
    if long_chains:
        ends = chain.groupBy(*keys, "__range").agg(
            F.min("__start").alias("__first"), F.min(stops).alias("__stops"),
            *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in filled_columns])
        ranges = Window.partitionBy(*keys).orderBy("__range")
        earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)
        carried = ends.select(*keys, "__range", F.lead("__first").over(ranges).alias("__following"),
                              F.min("__stops").over(Window.partitionBy(*keys)).alias("__stop"),
                              *[F.last(c, ignorenulls=True).over(earlier).alias(f"__carried_{c}") for c in filled_columns])
        chain = chain.join(carried, keys + ["__range"])
        following = F.coalesce(following, F.col("__following"))
    else:
        chain = chain.withColumn("__stop", F.min(stops).over(Window.partitionBy(*keys)))

    def latest(c):
        here = F.last(c, ignorenulls=True).over(run)
        return (F.coalesce(here, F.col(f"__carried_{c}")) if long_chains else here)["v"].alias(c)

    filled = chain.select(*keys, "__start", "__stop", *[latest(c) for c in filled_columns],
                          following.alias("__next"), F.lag("__start").over(w).alias("__prev"))
    if check:
        filled = filled.filter(F.when(F.col("__prev") == F.col("__start"), F.raise_error(
            F.lit("history update: two patches of one key share a start"))).otherwise(F.lit(True)))
    kept = filled.filter(F.col("__stop").isNull() | (F.col("__start") <= F.col("__stop")))
    closes = F.coalesce(F.col(s.active), F.lit(False)) & F.col("__next").isNotNull()
    versions = kept.select(*[
        F.col("__start").alias(n) if n == s.start
        else F.when(closes, minus_micro(F.col("__next"))).otherwise(F.col(s.end)).alias(n) if n == s.end
        else F.when(closes, F.lit(False)).otherwise(F.col(s.active)).alias(n) if n == s.active
        else F.col(n)
        for n in table.columns])
    return untouched.unionByName(versions)


def upsert(table: DataFrame, versions: DataFrame, spec: TableSpec, change_columns) -> DataFrame:
    """Insert or wholly replace versions keyed on business key and start; the last row per
    version key wins. Rows bring their own end and flag; no other version is touched, and
    columns the change does not carry are NULL."""
    keys, s = list(spec.keys), spec.system
    data = _data_columns(spec)
    r = (arrival_order(versions).filter((F.col("file_kind") == REPLACE) & _keys_present(keys)
                                        & F.col(OP_START).isNotNull())
         .withColumn(s.start, F.col(OP_START)))
    payload = [F.col(OP_END).alias(s.end), F.col(OP_ACTIVE).alias(s.active)] + [
        (F.col(c) if c in change_columns else F.lit(None).cast(spec.types[c])).alias(c) for c in data]
    latest = (r.groupBy(*keys, s.start)
              .agg(F.max_by(F.struct(*payload), "order").alias("__row"))
              .select(*keys, s.start, "__row.*"))
    kept = table.join(latest.select(*keys, s.start), keys + [s.start], "left_anti").select(*table.columns)
    return kept.unionByName(latest.select(*table.columns))


def close_deleted(table: DataFrame, deletes: DataFrame, spec: TableSpec) -> DataFrame:
    """Close each named key's active versions at the given end exactly (nothing subtracted);
    the first row per key counts. Nothing is removed."""
    keys, s = list(spec.keys), spec.system
    d = (arrival_order(deletes).filter((F.col("file_kind") == DELETE) & _keys_present(keys))
         .groupBy(*keys).agg(F.min_by(OP_END, "order").alias("__end"), F.lit(True).alias("__hit")))
    hit = F.col("__hit").isNotNull() & F.coalesce(F.col(s.active), F.lit(False))
    return table.join(d, keys, "left").select(*[
        F.when(hit, F.col("__end")).otherwise(F.col(n)).alias(n) if n == s.end
        else F.when(hit, F.lit(False)).otherwise(F.col(n)).alias(n) if n == s.active
        else F.col(n)
        for n in table.columns])


def apply_batch(table: DataFrame, changes: DataFrame, spec: TableSpec, change_columns,
                check: bool = True, long_chains: bool = True) -> DataFrame:
    """One history batch: rewind, then updates, then upserts, then deletes. A key rewound in
    the first step has no active version left, so its updates in the same batch are dropped;
    a replace row is what opens its next version."""
    spec.require_key()
    changes = arrival_order(changes)
    t = rewind(table, changes, spec)
    t = update(t, changes, spec, change_columns, check, long_chains)
    t = upsert(t, changes, spec, change_columns)
    return close_deleted(t, changes, spec)


def time_check(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Row count and newest start over all versions: the guard for timed column changes."""
    return table.agg(F.count(F.lit(1)).alias("n_versions"), F.max(spec.system.start).alias("max_valid_from"))


def _require_time(table: DataFrame, spec: TableSpec, at) -> None:
    row = time_check(table, spec).collect()[0]
    if row["n_versions"] and row["max_valid_from"] is not None and row["max_valid_from"] > at:
        raise ValueError(f"operation time {at} is before the newest version start {row['max_valid_from']}")


def _reopen(table: DataFrame, spec: TableSpec, at, column: str, value, needs) -> DataFrame:
    """Close each active version that ``needs`` selects and started before ``at`` at
    ``at`` minus 1 µs, followed by a copy starting at ``at`` holding ``value`` in ``column``;
    an active version starting exactly at ``at`` gets the value in place."""
    s = spec.system
    at_c = instant(at)
    act = F.coalesce(F.col(s.active), F.lit(False)) & needs
    before = act & (F.col(s.start) < at_c)
    same = act & (F.col(s.start) == at_c)
    old = F.struct(*[
        (F.when(before, minus_micro(at_c)).otherwise(F.col(n)) if n == s.end
         else F.when(before, F.lit(False)).otherwise(F.col(n)) if n == s.active
         else F.when(same, value).otherwise(F.col(n)) if n == column
         else F.col(n)).alias(n) for n in table.columns])
    new = F.struct(*[
        (at_c if n == s.start else value if n == column else F.col(n)).alias(n) for n in table.columns])
    return (table.select(F.explode(F.when(before, F.array(old, new)).otherwise(F.array(old))).alias("__v"))
            .select("__v.*"))


def add_column(table: DataFrame, spec: TableSpec, name: str, dtype: str, default, at) -> DataFrame:
    """Append a column, NULL in past versions, and open new active versions at ``at`` that
    carry ``default``. Fails when a version starts after ``at``."""
    _require_time(table, spec, at)
    t = table.withColumn(name, F.lit(None).cast(dtype))
    return _reopen(t, spec, at, name, F.lit(default).cast(dtype), F.lit(True))


def drop_column(table: DataFrame, spec: TableSpec, name: str, at) -> DataFrame:
    """Open new active versions at ``at`` holding NULL in ``name`` for active versions where
    it is set; the column itself stays, and past versions keep their values."""
    _require_time(table, spec, at)
    if name is None:
        raise ValueError("a timed column drop must name a column")
    if name not in table.columns:
        raise ValueError(f"column {name} does not exist")
    dtype = dict(table.dtypes)[name]
    return _reopen(table, spec, at, name, F.lit(None).cast(dtype), F.col(name).isNotNull())


def as_of(table: DataFrame, spec: TableSpec, at) -> DataFrame:
    """Versions valid at ``at``, both ends inclusive, whatever their flag."""
    s = spec.system
    at_c = instant(at)
    return table.filter((F.col(s.start) <= at_c) & (F.col(s.end) >= at_c))


def with_next_start(table: DataFrame, spec: TableSpec, name: str) -> DataFrame:
    """Add the start of the key's next version, NULL for its last one.

    A window holds one month of a key's versions; the first start of each month is carried over to the one before, so
    that a key with very many versions isn't one task's work."""
    keys, s = list(spec.keys), spec.system
    dated = table.withColumn("__month", F.trunc(s.start, "month"))
    months = (dated.groupBy(*keys, "__month").agg(F.min(s.start).alias("__first"))
              .select(*keys, "__month", F.lead("__first").over(Window.partitionBy(*keys).orderBy("__month")).alias("__later")))
    within = F.lead(s.start).over(Window.partitionBy(*keys, "__month").orderBy(s.start))
    return dated.join(months, keys + ["__month"]).select(*table.columns, F.coalesce(within, "__later").alias(name))


def repair(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Mend ends and flags so that no versions of a key overlap and at most its last one is active.

    A version ends before the next one starts. A key's last version is active if its end is open, that is NULL or on the
    last day that tables hold, and closed otherwise, whatever its flag said. Gaps stay: a key may be deleted and return."""
    s = spec.system
    following, end = F.col("__next"), F.col(s.end)
    limit = minus_micro(following)
    is_open = following.isNull() & (end.isNull() | (F.to_date(end) == F.to_date(max_ts())))
    mended = {s.end: F.when(is_open, max_ts()).when(following.isNotNull() & (end.isNull() | (end > limit)), limit).otherwise(end),
              s.active: is_open}
    return with_next_start(table, spec, "__next").select(*[mended.get(c, F.col(c)).alias(c) for c in table.columns])


def as_of_each(moments: DataFrame, at: str, table: DataFrame, spec: TableSpec, id_columns, columns: dict[str, str]) -> DataFrame:
    """Each row of `moments` beside its key's version at the row's own time `at`, both ends inclusive.

    `id_columns` tell the rows of `moments` apart and include the key. `columns` gives the columns to add, each with the version's column
    that it shows; they are NULL where no version holds. Of several versions that hold, the one that started last counts."""
    keys, s = list(spec.keys), spec.system
    asked = moments.select(*id_columns, F.col(at).alias("__at"))
    versions = table.select(*keys, F.col(s.start).alias("__start"), F.col(s.end).alias("__end"),
                            F.struct(*[F.col(shown).alias(c) for c, shown in columns.items()]).alias("__version"))
    held = (asked.join(versions, keys).filter(F.col("__at").between(F.col("__start"), F.col("__end")))
            .groupBy(*id_columns).agg(F.max_by("__version", "__start").alias("__version")))
    return moments.join(held, list(id_columns), "left").select(*moments.columns, *[F.col("__version")[c].alias(c) for c in columns])
