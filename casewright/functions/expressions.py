"""Expression helpers shared by the other column functions."""

import json
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    expr,
    from_json,
    get,
    lit,
    transform,
    try_element_at,
)

ColumnOrName = Column | str

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def bind_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating the value only once per row."""
    return get(transform(array(value), func), 0)


def map_values(
    key: ColumnOrName, mapping: Mapping[str, Any], value_type: str = "string"
) -> Column:
    """Look up ``key`` in a small dictionary by exact match, returning null if it is not found."""
    lookup_map = from_json(lit(json.dumps(mapping)), f"map<string,{value_type}>")
    return try_element_at(lookup_map, key)


def _floor_micros(timestamp_col: str, unit_micros: int) -> str:
    return f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {unit_micros}))"


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    epoch_days = f"{_floor_micros(timestamp_col, DAY_MICROS)} DIV {DAY_MICROS}"
    return expr(f"date_from_unix_date(CAST({epoch_days} AS int))")


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the UTC hour, regardless of the session time zone."""
    return expr(f"timestamp_micros({_floor_micros(timestamp_col, HOUR_MICROS)})")
