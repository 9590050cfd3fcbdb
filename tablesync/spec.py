"""Table definitions, system columns and the layout of change rows.

A keyed table is a DataFrame plus a `TableSpec`: its ordered columns, its key and its mode
(live, soft-delete or history). Keys are always passed explicitly, because Spark drops field
metadata through most expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, _parse_datatype_string

# Sentinel instants of history tables: the open end of an active version, and the start and end
# of a version converted from a soft-deleted row.
MAX_TS = "9999-12-31 23:59:59.999999"
MIN_TS = "1000-01-01 00:00:00"

LIVE, SOFT_DELETE, HISTORY = "live", "soft_delete", "history"

# File kinds of a change batch.
REPLACE, UPDATE, DELETE, EARLIEST_START = "replace", "update", "delete", "earliest_start"


def max_ts():
    return F.lit(MAX_TS).cast("timestamp_ntz")


def min_ts():
    return F.lit(MIN_TS).cast("timestamp_ntz")


def instant(at):
    """A point in time, given as text or as a datetime without zone, as a literal. It goes through text:
    Spark would read a datetime in the zone of the driver and show it in that of the session."""
    return F.lit(None if at is None else str(at)).cast("timestamp_ntz")


def minus_micro(c):
    """One microsecond before a timestamp: the inclusive end of a version followed by `c`."""
    return F.timestamp_add("MICROSECOND", F.lit(-1), c)


@dataclass(frozen=True)
class SystemColumns:
    """Names of the columns that table modes add."""

    start: str = "valid_from"
    end: str = "valid_to"
    active: str = "is_active"
    synced: str = "synced_at"
    deleted: str = "is_deleted"

    @property
    def history(self) -> list[str]:
        return [self.start, self.end, self.active]


@dataclass(frozen=True)
class TableSpec:
    """Declared definition of a keyed table.

    `columns` is an ordered list of (name, Spark SQL type). `keys` is the business key; in
    history mode the stored key is `keys + [start]`. `defaults` holds typed defaults
    (Python values) that inserted rows receive when a change omits the column.
    """

    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...]
    mode: str = LIVE
    defaults: tuple[tuple[str, object], ...] = ()
    system: SystemColumns = field(default_factory=SystemColumns)

    @staticmethod
    def of(columns, keys, mode=LIVE, defaults=(), system=None) -> "TableSpec":
        return TableSpec(
            tuple((n, t) for n, t in columns),
            tuple(keys),
            mode,
            tuple(defaults.items()) if isinstance(defaults, dict) else tuple(defaults),
            system or SystemColumns(),
        )

    @staticmethod
    def from_schema(schema: StructType, keys, mode=LIVE, system=None) -> "TableSpec":
        return TableSpec.of([(f.name, f.dataType.simpleString()) for f in schema.fields], keys, mode,
                            system=system)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def types(self) -> dict[str, str]:
        return dict(self.columns)

    @property
    def stored_keys(self) -> list[str]:
        if self.mode == HISTORY:
            return list(self.keys) + [self.system.start]
        return list(self.keys)

    def default_of(self, name):
        return dict(self.defaults).get(name)

    def with_columns(self, columns) -> "TableSpec":
        return replace(self, columns=tuple(columns))

    def require_key(self):
        if not self.keys:
            raise ValueError("a keyed write needs a declared primary key; the table has none")


def spark_type(type_name: str) -> DataType:
    return _parse_datatype_string(type_name)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order, cast to the declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in spec.columns])


@dataclass(frozen=True)
class ChangeLayout:
    """Where the cells of a change row land in the target tables.

    `key` names the business key's cell, an integer, or lists the cells of a longer key with their Spark types. `data`
    lists the data cells in table order with theirs, and the three `op_*` cells carry a history version's start, end and active flag.
    """

    key: str | tuple[tuple[str, str], ...]
    data: tuple[tuple[str, str], ...]
    op_start: str = "op_start"
    op_end: str = "op_end"
    op_active: str = "op_active"

    @property
    def data_names(self) -> list[str]:
        return [n for n, _ in self.data]

    @property
    def keys(self) -> list[tuple[str, str]]:
        return [(self.key, "bigint")] if isinstance(self.key, str) else list(self.key)

    @property
    def cells(self) -> list[tuple[str, str]]:
        """Every change cell with its decoded type, in table order."""
        return (self.keys + list(self.data)
                + [(self.op_start, "timestamp_ntz"), (self.op_end, "timestamp_ntz"),
                   (self.op_active, "boolean")])

    @property
    def cell_names(self) -> list[str]:
        return [n for n, _ in self.cells]


# The ledger's account tables, the deployment this package is configured for in its jobs.
ACCOUNT_LAYOUT = ChangeLayout(
    key="account_id",
    data=(("holder", "string"), ("tier", "string"), ("balance", "decimal(18,2)"),
          ("currency", "string"), ("note", "string"), ("opened_on", "date"),
          ("updated_at", "timestamp_ntz"), ("signature", "binary")),
)

ACCOUNT_LIVE = TableSpec.of(
    [("account_id", "bigint")] + list(ACCOUNT_LAYOUT.data)
    + [("synced_at", "timestamp_ntz"), ("is_deleted", "boolean")],
    ["account_id"], SOFT_DELETE,
)

LIMIT_LAYOUT = ChangeLayout(
    key=(("account_id", "bigint"), ("currency", "string")),
    data=(("max_amount", "decimal(18,2)"), ("period", "string"), ("updated_at", "timestamp_ntz")),
)

ACCOUNT_LIMITS = TableSpec.of(LIMIT_LAYOUT.keys + list(LIMIT_LAYOUT.data), ["account_id", "currency"])

ACCOUNT_VERSIONS = TableSpec.of(
    [("account_id", "bigint"), ("valid_from", "timestamp_ntz"), ("valid_to", "timestamp_ntz"),
     ("is_active", "boolean"), ("holder", "string"), ("tier", "string"),
     ("balance", "decimal(18,2)"), ("currency", "string"), ("note", "string"),
     ("opened_on", "date"), ("updated_at", "timestamp_ntz"), ("synced_at", "timestamp_ntz")],
    ["account_id"], HISTORY,
)
