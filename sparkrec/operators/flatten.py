"""Flattening nested records into flat, CSV-ready columns.

A leaf is any field that is not a struct; lists are leaves and stay one value.
Its flat column name is the dotted path with each dot turned into an
underscore and spaces removed (case and hyphens kept). Paths are sorted in
byte order, which makes the column order a function of the schema alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrec.functions.text import scrub_newlines


@dataclass(frozen=True)
class Leaf:
    path: tuple[str, ...]
    data_type: T.DataType

    @property
    def dotted(self) -> str:
        return ".".join(self.path)

    @property
    def column_name(self) -> str:
        return flat_column_name(self.dotted)

    def column(self) -> Column:
        c = F.col(f"`{self.path[0]}`")
        for part in self.path[1:]:
            c = c.getField(part)
        return c


def flat_column_name(path: str) -> str:
    """``attributes.Good For.late-night`` -> ``attributes_GoodFor_late-night``."""
    return path.replace(".", "_").replace(" ", "")


def leaves(schema: T.StructType) -> list[Leaf]:
    """Every leaf of a schema, sorted by dotted path in byte order.

    Raises ``ValueError`` if two leaves would get the same flat column name.
    """
    found: list[Leaf] = []

    def walk(struct: T.StructType, prefix: tuple[str, ...]) -> None:
        for field in struct.fields:
            path = prefix + (field.name,)
            if isinstance(field.dataType, T.StructType):
                walk(field.dataType, path)
            else:
                found.append(Leaf(path, field.dataType))

    walk(schema, ())
    found.sort(key=lambda leaf: leaf.dotted.encode("utf-8"))
    seen: dict[str, str] = {}
    for leaf in found:
        other = seen.setdefault(leaf.column_name, leaf.dotted)
        if other != leaf.dotted:
            raise ValueError(
                f"leaf paths {other!r} and {leaf.dotted!r} both flatten to {leaf.column_name!r}"
            )
    return found


LEAF_PATHS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
])


def leaf_paths(spark: SparkSession, schemas: dict[str, T.StructType]) -> DataFrame:
    """One row per table and leaf path: the path, its flat name and its type.

    The input is schemas, not data, so the result is a handful of rows built
    on the driver from metadata.
    """
    rows = [
        (table, leaf.dotted, leaf.column_name, leaf.data_type.simpleString())
        for table, schema in schemas.items()
        for leaf in leaves(schema)
    ]
    return spark.createDataFrame(rows, LEAF_PATHS_SCHEMA)


def flatten(df: DataFrame) -> DataFrame:
    """One column per leaf path, in sorted order; lists are not exploded.

    A leaf under a null struct is null.
    """
    return df.select(*[leaf.column().alias(leaf.column_name) for leaf in leaves(df.schema)])


def csv_cell(c: Column, data_type: T.DataType) -> Column:
    """A value as CSV cell text.

    Null is the empty string; strings have each CR and LF turned into a space;
    lists become JSON arrays without spaces; numbers and booleans use Spark's
    canonical text (shortest round-trip decimal for doubles, ``.0`` kept).
    """
    if isinstance(data_type, T.StringType):
        text = scrub_newlines(c)
    elif isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        text = scrub_newlines(F.to_json(c))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def to_csv_cells(df: DataFrame) -> DataFrame:
    """Flatten ``df`` and render every leaf as CSV cell text."""
    return df.select(*[
        csv_cell(leaf.column(), leaf.data_type).alias(leaf.column_name)
        for leaf in leaves(df.schema)
    ])


def drop_columns_matching(df: DataFrame, pattern: str = "type") -> DataFrame:
    """Drop every column whose name contains a match of the regular
    expression ``pattern`` (unanchored and case-sensitive: ``type`` drops
    ``type`` and ``subtype_x`` but keeps ``Type``)."""
    matcher = re.compile(pattern)
    keep = [(i, c) for i, c in enumerate(df.columns) if not matcher.search(c)]
    # Column names resolve case-insensitively, so select by position: give
    # every column a positional name, keep the wanted ones, restore names.
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return positional.select(*[f"_c{i}" for i, _ in keep]).toDF(*[c for _, c in keep])


def fill_missing(df: DataFrame, value: int | float = 0, columns: list[str] | None = None) -> DataFrame:
    """Replace nulls in numeric columns (or in ``columns``) with ``value``."""
    return df.fillna(value, subset=columns) if columns else df.fillna(value)
