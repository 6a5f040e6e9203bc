"""Schema helpers: leaf paths of nested rows and dotted-path column access."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType,
                 T.DecimalType)


def col(path: str) -> Column:
    """Column for a dotted path; each segment is quoted so names like ``@timestamp`` work."""
    return F.col(".".join(f"`{part}`" for part in path.split(".")))


def leaves(schema: T.StructType, prefix: str = "", skip: Iterable[str] = ("row_id",)) -> list[tuple[str, T.DataType]]:
    """Scalar fields and arrays reached through structs, as (dotted path, type)."""
    skip = set(skip)
    out: list[tuple[str, T.DataType]] = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if path in skip:
            continue
        if isinstance(field.dataType, T.StructType):
            out.extend(leaves(field.dataType, path + ".", skip))
        else:
            out.append((path, field.dataType))
    return out


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_string_like(dtype: T.DataType) -> bool:
    """Strings, booleans and arrays of strings: the fields whose values are counted."""
    if isinstance(dtype, (T.StringType, T.BooleanType)):
        return True
    return isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StringType)


def wildcard_regex(pattern: str, ignore_case: bool = False) -> re.Pattern:
    """A ``*`` wildcard pattern (any run of characters) as an anchored regex."""
    body = ".*".join(re.escape(piece) for piece in pattern.split("*"))
    return re.compile(f"^{body}$", re.IGNORECASE if ignore_case else 0)


def matches_any(path: str, patterns: Iterable[str], ignore_case: bool = False) -> bool:
    return any(wildcard_regex(p, ignore_case).match(path) for p in patterns)


def type_string(dtype: T.DataType) -> str:
    return dtype.simpleString()


def leaf_table_rows(schema: T.StructType) -> list[tuple[str, str]]:
    return [(p, type_string(t)) for p, t in leaves(schema)]
