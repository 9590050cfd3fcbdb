"""Checking JSON text without changing it."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

# Executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _refuse(constant: str):
    raise ValueError(f"{constant} isn't JSON")


def valid_json(text: str | None) -> bool:
    """Whether the text is one JSON value (RFC 8259) and nothing else. Numbers may have any length and names may repeat.
    Text nested deeper than Python's parser follows, some thousand levels, counts as malformed, and so does NULL."""
    try:
        # Numbers stay text, as the parser would refuse very long ones.
        json.loads(text, parse_int=str, parse_float=str, parse_constant=_refuse)
        return True
    except (TypeError, ValueError, RecursionError):
        return False


def is_json(column: str):
    """`valid_json` of a text column. Spark's own JSON functions ignore what follows the first value."""

    @F.pandas_udf("boolean")
    def check(texts: pd.Series) -> pd.Series:
        return texts.map(valid_json).astype(bool)

    return check(F.col(column))
