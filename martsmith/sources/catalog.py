"""Reading a family of similarly named catalog tables as one table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.reshape import union_relations


def like_to_regex(pattern: str) -> re.Pattern:
    """A SQL LIKE pattern (``%`` any text, ``_`` one character) as a case-insensitive regex."""
    parts = [".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern]
    return re.compile("^" + "".join(parts) + "$", re.IGNORECASE | re.DOTALL)


def schemas_by_pattern(spark: SparkSession, schema_pattern: str) -> list[str]:
    """Names of the catalog schemas matching a LIKE pattern, ignoring case, in name order."""
    keep = like_to_regex(schema_pattern)
    return sorted(d.name for d in spark.catalog.listDatabases() if keep.match(d.name))


def tables_by_pattern(spark: SparkSession, schema_pattern: str, table_pattern: str,
                      exclude: str = "") -> list[tuple[str, str]]:
    """(schema, table) of the tables matching the LIKE patterns, ignoring case, in name order."""
    keep = like_to_regex(table_pattern)
    drop = like_to_regex(exclude) if exclude else None
    found = []
    for schema in schemas_by_pattern(spark, schema_pattern):
        found += [(schema, t.name) for t in spark.catalog.listTables(schema)
                  if not t.isTemporary and keep.match(t.name) and not (drop and drop.match(t.name))]
    return sorted(found)


def union_by_pattern(spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = "",
                     source_column_name: str | None = "_dbt_source_relation") -> DataFrame:
    """Every table whose schema and name match the patterns, stacked by column name and labelled.

    The tables are read lazily and combined with :func:`union_relations`; the label is the
    table name, or ``schema.table`` when several schemas match. No match is an error.
    """
    found = tables_by_pattern(spark, schema_pattern, table_pattern, exclude)
    if not found:
        raise ValueError(f"no table in {schema_pattern!r} matches {table_pattern!r}")
    several = len({s for s, _ in found}) > 1
    return union_relations([(f"{s}.{t}" if several else t, spark.table(f"`{s}`.`{t}`")) for s, t in found],
                           source_column_name=source_column_name)
