"""Rewriting a stored table to its latest declared types, with a switch only after the row counts agree.

Each table has a folder of numbered versions. A new version is written beside them under a name that no reader looks
for, counted, and then renamed; readers take the highest number. Older versions stay as they are.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventml.functions.schema import col, leaves
from eventml.sources.tables import keeps_values

POINT = {"lat", "lon"}


class RowsDiffer(RuntimeError):
    """A rewritten table has other than the rows it was made from."""


def _versions(spark: SparkSession, folder: str) -> dict[int, str]:
    p = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return {int(m[1]): f"{folder}/{m[0]}" for m in (re.fullmatch(r"version-(\d+)", n) for n in names) if m}


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The path of the table's latest version, if it has one."""
    versions = _versions(spark, folder)
    return versions[max(versions)] if versions else None


def stored_paths(schema: T.StructType) -> dict[str, str]:
    """Dotted paths with their Spark types: arrays by their elements, a point (lat and lon) as one path."""
    found: dict[str, str] = {}
    for path, kind in leaves(schema):
        parent, _, name = path.rpartition(".")
        kind = kind.elementType if isinstance(kind, T.ArrayType) else kind
        if name in POINT and parent and {p.rpartition(".")[2] for p, _ in leaves(schema) if p.startswith(parent + ".")} == POINT:
            found[parent] = "struct<lat:double,lon:double>" if kind == T.DoubleType() else f"struct of {kind.simpleString()}"
        else:
            found[path] = kind.simpleString()
    return found


def field_changes(schema: T.StructType, declared: dict[str, str]) -> dict[str, str]:
    """What becomes of each path: kept, added, widened, undeclared, or refused because values could be lost."""
    stored, changes = stored_paths(schema), {}
    for path in sorted(stored.keys() | declared.keys()):
        if path not in declared:
            changes[path] = "undeclared"
        elif path in stored:
            same = stored[path] == declared[path]
            changes[path] = "kept" if same else "widened" if keeps_values(stored[path], declared[path]) else "refused"
        else:
            # a value where the other side has a group of fields can't be kept
            nested = any(p.startswith(path + ".") or path.startswith(p + ".") for p in stored)
            changes[path] = "refused" if nested else "added"
    return changes


def _typed(schema: T.StructType, declared: dict[str, str], changes: dict[str, str], prefix: str = "") -> list[Column]:
    """The table's columns with widened and added fields. A group that is null stays null."""
    out = []
    for field in schema.fields:
        path = prefix + field.name
        if isinstance(field.dataType, T.StructType) and path not in declared:
            inner = F.struct(*_typed(field.dataType, declared, changes, path + "."))
            out.append(F.when(col(path).isNotNull(), inner).alias(field.name))
        elif changes.get(path) == "widened":
            array = isinstance(field.dataType, T.ArrayType)
            out.append(col(path).cast(f"array<{declared[path]}>" if array else declared[path]).alias(field.name))
        else:
            out.append(col(path).alias(field.name))
    there = {f.name for f in schema.fields}
    added: dict[str, list[str]] = {}
    for path, change in changes.items():
        if change == "added" and path.startswith(prefix) and (name := path[len(prefix):].split(".")[0]) not in there:
            added.setdefault(name, []).append(path)
    for name, paths in added.items():
        if paths == [prefix + name]:
            out.append(F.lit(None).cast(declared[paths[0]]).alias(name))
        else:
            out.append(F.struct(*_typed(T.StructType(), declared, changes, f"{prefix}{name}.")).alias(name))
    return out


def upgrade_table(df: DataFrame, declared: dict[str, str], folder: str) -> list[tuple[str, str, int | None]]:
    """Write ``df`` with its declared types as the next version in ``folder``; per path its change and filled rows.

    Nothing is written if a path is refused (its counts are then null), or if the latest version has all types already.
    """
    spark = df.sparkSession
    changes = field_changes(df.schema, declared)
    if "refused" in changes.values():
        return [(p, c, None) for p, c in changes.items()]
    versions = _versions(spark, folder)
    if not versions or {"added", "widened"} & set(changes.values()):
        pending, target = f"{folder}/pending-{uuid.uuid4().hex}", f"{folder}/version-{max(versions, default=0) + 1}"
        df.select(*_typed(df.schema, declared, changes)).write.parquet(pending)
        before, after = df.count(), spark.read.parquet(pending).count()
        if before != after:
            raise RowsDiffer(f"{pending} has {after} rows instead of {before}; {folder} was not changed")
        path = spark._jvm.org.apache.hadoop.fs.Path
        if not path(pending).getFileSystem(spark._jsc.hadoopConfiguration()).rename(path(pending), path(target)):
            raise RuntimeError(f"could not rename {pending} to {target}")
        df = spark.read.parquet(target)
    paths = list(changes)
    types = stored_paths(df.schema)

    def filled(p: str) -> Column:
        if types[p].startswith("struct"):
            return col(f"{p}.lat").isNotNull() | col(f"{p}.lon").isNotNull()
        return col(p).isNotNull()

    counts = df.agg(*[F.count_if(filled(p)).alias(f"c{i}") for i, p in enumerate(paths)]).first()
    return [(p, changes[p], counts[i]) for i, p in enumerate(paths)]
