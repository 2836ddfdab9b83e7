"""Helpers for safely rendering SQL identifiers and literals.

A projection over 150 features is much faster to build from SQL strings than from Column objects, each of which costs
several JVM calls. Fitted parameters are inlined in the query plan as literals, so applying them needs no join.
"""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def array_sql(exprs: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(exprs)})"


def double_array_sql(columns: Iterable[str]) -> str:
    """Return SQL for an array of the named columns cast to double."""
    return array_sql(f"double({quote_identifier(column)})" for column in columns)


def constant_sql(value: object) -> str:
    """Render a Python value as a SQL literal. Floats keep full precision, and ``None`` becomes a null double."""
    if value is None:
        return "double(NULL)"
    if isinstance(value, bool | int):
        return f"({value})"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, Mapping):
        return f"map({', '.join(constant_sql(part) for entry in value.items() for part in entry)})"
    if isinstance(value, list | tuple):
        return array_sql(map(constant_sql, value))
    raise TypeError(f"Cannot write {value!r} as a SQL constant")


def constant(value: object) -> Column:
    """Return a literal column. Unlike ``lit``, this accepts mappings and nested lists, and keeps datetimes naive."""
    return F.expr(constant_sql(value))


def constant_element_at(
    values: Iterable[object], index_col: str = "position"
) -> Column:
    """Look up an element of a literal array by the zero-based index in ``index_col``."""
    return F.get(constant(list(values)), F.col(index_col))
