"""Column expressions that turn change-file text into typed values.

Every function returns plain `Column` expressions, so decoding runs inside whole-stage codegen
over any number of rows; nothing here is evaluated in Python.

A change cell has four states:

- ``absent``: the cell is NULL because its column is not in the file's header;
- ``unmodified``: in update files, the cell equals the file's unmodified marker;
- ``null``: the cell equals the file's null marker;
- ``value``: anything else, decoded by the column's type.

Markers match the raw cell exactly and case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ABSENT, UNMODIFIED, NULL, VALUE = "absent", "unmodified", "null", "value"

# Failure reasons of a value cell, by target type family.
REASONS = {
    "bigint": "bad_integer",
    "decimal": "bad_decimal",
    "date": "bad_date",
    "timestamp_ntz": "bad_time",
    "binary": "bad_base64",
    "boolean": "bad_boolean",
}
NULL_KEY = "null_key"

# White space around a cell: blank, tab, line feed, vertical tab, form feed, carriage return.
_WS_CHARS = " \t\n\x0b\f\r"
_INTEGER = r"^[+-]?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Strict base64: groups of four, optional final padded group; empty text is an empty value.
_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
# ISO date, 'T' or space, time, optional fraction of any length, optional 'Z' or +hh:mm offset.
_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def cell_state(cell: Column, is_update: Column, null_marker: Column,
               unmodified_marker: Column) -> Column:
    """State of a raw cell under its file's markers; the unmodified marker is tested first."""
    return (F.when(cell.isNull(), F.lit(ABSENT))
            .when(is_update & cell.eqNullSafe(unmodified_marker), F.lit(UNMODIFIED))
            .when(cell.eqNullSafe(null_marker), F.lit(NULL))
            .otherwise(F.lit(VALUE)))


def is_listed(cell: Column, is_update: Column, unmodified_marker: Column) -> Column:
    """Whether `cell_state` is NULL or VALUE, without building the state."""
    return cell.isNotNull() & ~(is_update & cell.eqNullSafe(unmodified_marker))


def strip(c: Column) -> Column:
    """Remove surrounding white space (any kind, not only blanks): the characters of
    ``_WS_CHARS``, trimmed without a regular expression."""
    return F.btrim(c, F.lit(_WS_CHARS))


def parse_time(text: Column) -> Column:
    """ISO text to a UTC `timestamp_ntz` with microseconds, or NULL when it does not parse.

    Fractions longer than six digits are truncated, shorter ones padded; an offset such as
    ``+02:00`` is subtracted to give UTC; no suffix means UTC.
    """
    s = strip(text)
    # The cast cuts long fractions itself and takes a 'Z'. Only an offset has its sign six characters before the end.
    sign = F.substring(s, -6, 1)
    minutes = F.substring(s, -5, 2).try_cast("int") * 60 + F.substring(s, -2, 2).try_cast("int")
    local = F.substring(s, F.lit(1), F.length(s) - 6).try_cast("timestamp_ntz")
    utc = (F.when(sign == "+", F.timestamp_add("MINUTE", -minutes, local))
           .when(sign == "-", F.timestamp_add("MINUTE", minutes, local)).otherwise(s.try_cast("timestamp_ntz")))
    return F.when(s.rlike(_TIME), utc)


def parse_integer(text: Column) -> Column:
    s = strip(text)
    return F.when(s.rlike(_INTEGER), s.try_cast("bigint"))


def parse_decimal(text: Column, type_name: str) -> Column:
    """A signed decimal with no more fraction digits than the type's scale; never rounded."""
    scale = int(type_name.split(",")[1].rstrip(") ")) if "," in type_name else 0
    frac = rf"(\.[0-9]{{1,{scale}}})?" if scale > 0 else ""
    return F.when(text.rlike(rf"^[+-]?[0-9]+{frac}\z"), text.try_cast(type_name))


def parse_date(text: Column) -> Column:
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def parse_base64(text: Column) -> Column:
    return F.when(text.rlike(_BASE64), F.unbase64(text))


def parse_boolean(text: Column) -> Column:
    """``true``/``false`` in any case, or an integer where non-zero means true."""
    low = F.lower(text)
    return (F.when(low == "true", F.lit(True))
            .when(low == "false", F.lit(False))
            .when(text.rlike(_INTEGER), text.rlike(r"[1-9]")))


def parse_value(text: Column, type_name: str) -> Column:
    """Decode a value cell to `type_name`; NULL means the cell does not decode."""
    if type_name in ("bigint", "int", "smallint", "tinyint"):
        v = parse_integer(text)
        return v if type_name == "bigint" else v.try_cast(type_name)
    if type_name.startswith("decimal"):
        return parse_decimal(text, type_name)
    if type_name == "date":
        return parse_date(text)
    if type_name in ("timestamp_ntz", "timestamp"):
        return parse_time(text).cast(type_name)
    if type_name == "binary":
        return parse_base64(text)
    if type_name == "boolean":
        return parse_boolean(text)
    if type_name in ("double", "float"):
        return strip(text).try_cast(type_name)
    return text


def failure_reason(type_name: str) -> str | None:
    if type_name.startswith("decimal"):
        return REASONS["decimal"]
    if type_name in ("int", "smallint", "tinyint"):
        return REASONS["bigint"]
    if type_name == "timestamp":
        return REASONS["timestamp_ntz"]
    return REASONS.get(type_name)
