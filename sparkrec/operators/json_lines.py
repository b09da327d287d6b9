"""Nested JSON lines without a schema: their leaf paths, and flat text cells.

Lines are parsed to variants, so a field may be a number in one line and an
object in another, and names keep their exact text. A leaf is any value that is
not an object; a list is a leaf even when empty, and an empty object adds none.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.text import scrub_newlines
from sparkrec.operators.flatten import flat_column_name


@dataclass(frozen=True)
class JsonPath:
    """Names from the top object down to a leaf."""

    names: tuple[str, ...]
    #: Whether some line has an object with fields in this place.
    also_object: bool = False

    @property
    def dotted(self) -> str:
        return ".".join(self.names)


def _fields(value: Column) -> Column:
    """The fields of an object as a map, or null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def parsed_lines(lines: DataFrame, line: str = "value") -> DataFrame:
    """One map ``fields`` per line. A line that is not a JSON object stops the job."""
    # Parsed as the first of two values in a list: text after the object breaks the list or adds to it.
    value = F.parse_json(F.concat(F.lit("["), line, F.lit(",0]")))
    alone = (F.try_variant_get(value, "$[1]", "int") == 0) & F.try_variant_get(value, "$[2]", "int").isNull()
    shown = F.concat(F.lit("not a JSON object: "), F.coalesce(F.substring(line, 1, 100), F.lit("null")))
    fields = F.when(alone, F.try_variant_get(value, "$[0]", "map<string,variant>"))
    return lines.select(F.coalesce(fields, F.raise_error(shown).cast("map<string,variant>")).alias("fields"))


def json_leaf_paths(parsed: DataFrame) -> list[JsonPath]:
    """Every leaf path of :func:`parsed_lines`, sorted by its names.

    Each level of nesting is one pass, in which tasks first reduce their lines
    to the distinct names they saw. The paths become columns, so the list that
    reaches the driver is as long as a flat file is wide.
    """
    found: list[JsonPath] = []
    level = parsed.select(F.array().cast("array<string>").alias("names"), "fields")
    while True:
        inner = level.select("names", F.explode("fields").alias("name", "value")).select(
            F.concat("names", F.array("name")).alias("names"), _fields(F.col("value")).alias("fields"))
        filled = F.coalesce(F.size("fields") > 0, F.lit(False)) & F.col("fields").isNotNull()
        kinds = inner.groupBy("names").agg(F.bool_or(F.col("fields").isNull()).alias("leaf"), F.bool_or(filled).alias("filled")).collect()
        found += [JsonPath(tuple(r["names"]), r["filled"]) for r in kinds if r["leaf"]]
        if not any(r["filled"] for r in kinds):
            return sorted(found, key=lambda path: path.names)
        level = inner.where(filled)


def column_names(paths: Sequence[JsonPath], known: Sequence[str] = ()) -> dict[str, str]:
    """A flat column for each distinct dotted path.

    Column names do not tell upper from lower case, and different paths may
    flatten to one name; then all but the first get a number. The ``known``
    paths come first, so they always have their plain names.
    """
    dotted = {path.dotted for path in paths}
    names: dict[str, str] = {}
    taken: set[str] = set()
    for path in [p for p in known if p in dotted] + sorted(dotted - {*known}):
        plain = flat_column_name(path)
        name, number = plain, 1
        while name.lower() in taken:
            number += 1
            name = f"{plain}_{number}"
        taken.add(name.lower())
        names[path] = name
    return names


def json_cells(parsed: DataFrame, paths: Sequence[JsonPath], names: dict[str, str]) -> DataFrame:
    """The lines as flat CSV cells, one column for each of ``names``.

    Numbers and texts are written as they are, with line breaks in texts turned
    to spaces, lists as JSON, and missing values as empty text.
    """
    # Each object that holds leaves is read once, into a column of its own.
    objects = {(): "fields"}
    for path in paths:
        for depth in range(1, len(path.names)):
            objects.setdefault(path.names[:depth], f"fields_{len(objects)}")
    for names_above, column in list(objects.items())[1:]:
        parsed = parsed.withColumn(column, _fields(F.try_element_at(objects[names_above[:-1]], F.lit(names_above[-1]))))

    def cell(path: JsonPath) -> Column:
        value = F.try_element_at(objects[path.names[:-1]], F.lit(path.names[-1]))
        text = scrub_newlines(F.try_variant_get(value, "$", "string"))
        return F.when(_fields(value).isNull(), text) if path.also_object else text

    cells: dict[str, list[Column]] = {}
    for path in paths:
        cells.setdefault(path.dotted, []).append(cell(path))
    return parsed.select(*[F.coalesce(*cells[dotted], F.lit("")).alias(name) for dotted, name in names.items()])
