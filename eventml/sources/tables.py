"""Reading event tables and declared templates.

Each stream is an append-only Parquet table whose rows are nested documents
keyed by ``row_id``. Some exports deliver a document more than once with the
same ``row_id``; ``documents`` keeps one row per ``row_id``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventml.functions.schema import col, leaves, wildcard_regex

EVENT_TABLES = ("app_audit", "identity_audit", "db_audit", "apm_spans")
TIME_FIELD = "event_time"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Full scan of one table; Catalyst prunes columns and pushes filters into the scan."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def documents(df: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per document. Repeats carry the same key and content, so any copy will do.

    This is one hash aggregate on the key. Copies collapse in the map-side
    partial aggregate, so even a document copied into a third of all rows sends
    one row per task to the shuffle.
    """
    return df.dropDuplicates([key])


# ---------------------------------------------------------------- templates

# Declared field types and the Spark type each is stored as.
TEMPLATE_TYPES = {
    "keyword": "string", "text": "string", "ip": "string", "long": "bigint", "integer": "int",
    "float": "double", "boolean": "boolean", "date": "timestamp",
    "geo_point": "struct<lat:double,lon:double>",
}


def latest_template(mappings: DataFrame, template: str | None = None) -> DataFrame:
    """(template, path, field_type) of the latest version declaring each path."""
    m = mappings if template is None else mappings.where(F.col("template") == template)
    return (m.groupBy("template", "path")
            .agg(F.max_by("field_type", "version").alias("field_type"),
                 F.max("version").alias("version")))


def template_schema(rows: Sequence[tuple[str, str]], arrays: Iterable[str] = ()) -> T.StructType:
    """Build a nested StructType from (dotted path, declared type) pairs.

    ``arrays`` lists the paths that hold several values; the declaration alone
    does not say which fields are arrays.
    """
    arrays = set(arrays)
    tree: dict = {}
    for path, ftype in rows:
        parts = path.split(".")
        node = tree
        for part in parts[:-1]:
            node = node.setdefault(part, {})
            if not isinstance(node, dict):
                raise ValueError(f"path {path} runs through a scalar field")
        dtype = T._parse_datatype_string(TEMPLATE_TYPES[ftype])
        if path in arrays:
            dtype = T.ArrayType(dtype)
        node[parts[-1]] = dtype

    def build(node: dict) -> T.StructType:
        return T.StructType([T.StructField(k, build(v) if isinstance(v, dict) else v, True)
                             for k, v in node.items()])
    return build(tree)


def array_paths(schema: T.StructType) -> list[str]:
    return [p for p, t in leaves(schema, skip=()) if isinstance(t, T.ArrayType)]


def keeps_values(stored: str, declared: str) -> bool:
    """Whether every value of the stored Spark type has its place in the declared one: equal types, or int to bigint."""
    return stored == declared or (stored, declared) == ("int", "bigint")


def template_for(spark: SparkSession, data_dir: str, table: str, stored: T.StructType | None = None) -> T.StructType:
    """The latest declared schema of a stream, with ``row_id`` first.

    Array-ness comes from the stored export when given (the declaration cannot say). A path that a later version
    retypes can't be read under the latest template and fails by name, unless it only widens from integer to long.
    """
    mappings = read_table(spark, data_dir, "field_mappings").where(F.col("template") == table)
    versions = mappings.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("version", "field_type"))).alias("versions"))
    rows = []
    for r in versions.orderBy("path").collect():  # one row per declared path
        types = [v["field_type"] for v in r["versions"]]
        for before in types:
            if not keeps_values(TEMPLATE_TYPES[before], TEMPLATE_TYPES[types[-1]]):
                raise FieldTypeConflict(f"field {r['path']} of {table} is declared {before} and later {types[-1]}")
        rows.append((r["path"], types[-1]))
    arrays = array_paths(stored) if stored is not None else []
    declared = template_schema(_ordered_like(rows, stored), arrays)
    return T.StructType([T.StructField("row_id", T.LongType(), True)] + declared.fields)


def _ordered_like(rows: list[tuple[str, str]], stored: T.StructType | None) -> list[tuple[str, str]]:
    if stored is None:
        return rows
    order = {p: i for i, (p, _) in enumerate(leaves(stored, skip=()))}
    return sorted(rows, key=lambda r: (order.get(r[0], len(order)), r[0]))


# ---------------------------------------------------------------- union

class FieldTypeConflict(ValueError):
    """Two sources type one field path differently."""


def type_conflicts(schemas: dict[str, T.StructType]) -> list[tuple[str, dict[str, str]]]:
    """Leaf paths present in two or more schemas with different types."""
    seen: dict[str, dict[str, str]] = {}
    for name, schema in schemas.items():
        for path, dtype in leaves(schema, skip=()):
            seen.setdefault(path, {})[name] = dtype.simpleString()
        # a struct in one source and a scalar in another is a conflict too
        for path, dtype in _all_paths(schema):
            if isinstance(dtype, T.StructType):
                seen.setdefault(path, {})[name] = "struct"
    return [(p, by) for p, by in sorted(seen.items()) if len(set(by.values())) > 1]


def _all_paths(schema: T.StructType, prefix: str = ""):
    for f in schema.fields:
        yield prefix + f.name, f.dataType
        if isinstance(f.dataType, T.StructType):
            yield from _all_paths(f.dataType, prefix + f.name + ".")


def union_sources(named: dict[str, DataFrame], source_col: str = "_source") -> DataFrame:
    """Union by field name, null for fields a source lacks; fails naming a retyped path.

    The table name goes to ``source_col``; the default keeps clear of event fields
    such as the ``source`` struct of the audit streams.
    """
    conflicts = type_conflicts({n: d.schema for n, d in named.items()})
    if conflicts:
        path, by = conflicts[0]
        detail = ", ".join(f"{k}: {v}" for k, v in sorted(by.items()))
        raise FieldTypeConflict(f"field {path} has different types across sources ({detail})")
    out = None
    for name, df in named.items():
        df = df.withColumn(source_col, F.lit(name))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def match_tables(patterns: str, tables: Sequence[str] = EVENT_TABLES) -> list[str]:
    """Tables matching comma-separated ``*`` wildcards, each once, in the given order."""
    pats = [p.strip() for p in patterns.split(",") if p.strip()]
    hits = [t for t in tables if any(wildcard_regex(p).match(t) for p in pats)]
    if not hits:
        raise ValueError(f"no event table matches {patterns!r}")
    return hits


def read_view(spark: SparkSession, data_dir: str, patterns: str, view_name: str | None = None,
              tables: Sequence[str] = EVENT_TABLES) -> DataFrame:
    """Every table matching the patterns as one union, optionally registered as a temp view."""
    named = {t: read_table(spark, data_dir, t) for t in match_tables(patterns, tables)}
    view = union_sources(named)
    if view_name:
        view.createOrReplaceTempView(view_name)
    return view


# ---------------------------------------------------------------- conform

def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give rows exactly the template's nested types.

    Fields the template declares but the rows lack become null; leaves that do
    not convert become null instead of failing (``try_cast`` per leaf).
    """
    present = {p: t for p, t in leaves(df.schema, skip=())}
    return df.select(*[_conform_field(f, f.name, present).alias(f.name) for f in schema.fields])


def _conform_field(field: T.StructField, path: str, present: dict[str, T.DataType]) -> Column:
    dtype = field.dataType
    if isinstance(dtype, T.StructType):
        kids = [_conform_field(f, f"{path}.{f.name}", present).alias(f.name) for f in dtype.fields]
        if not any(p == path or p.startswith(path + ".") for p in present):
            return F.lit(None).cast(dtype)
        return F.struct(*kids)
    if path not in present:
        return F.lit(None).cast(dtype)
    src = present[path]
    if src == dtype:
        return col(path)
    if isinstance(dtype, T.ArrayType) and not isinstance(src, T.ArrayType):
        return F.when(col(path).isNull(), F.lit(None).cast(dtype)).otherwise(
            F.array(col(path).try_cast(dtype.elementType)))
    if isinstance(src, T.ArrayType) and not isinstance(dtype, T.ArrayType):
        # several values don't fit a field for one
        return F.when(F.size(col(path)) == 1, F.get(col(path), 0)).try_cast(dtype)
    return col(path).try_cast(dtype)
