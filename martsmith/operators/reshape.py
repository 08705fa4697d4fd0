"""Table utilities: column selection, NULL cleanup, pivots, unions, deduplication and lookups."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.functions.text import slugify


def _lower_set(names: Iterable[str]) -> set[str]:
    return {n.lower() for n in names}


def star(df: DataFrame, exclude: Iterable[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but the excluded ones (matched ignoring case), in order, optionally renamed."""
    drop = _lower_set(exclude)
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}{suffix}")
                       for c in df.columns if c.lower() not in drop])


def nullcheck_table(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """The empty string becomes NULL in every text column (or the listed ones); no trimming."""
    wanted = _lower_set(columns) if columns is not None else None
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType) and (wanted is None or f.name.lower() in wanted):
            c = F.nullif(c, F.lit(""))
        out.append(c.alias(f.name))
    return df.select(*out)


_AGGS = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min, "avg": F.avg}
_DISTINCT_AGGS = _AGGS | {"sum": F.sum_distinct, "count": F.count_distinct,
                         "avg": lambda c: F.sum_distinct(c) / F.count_distinct(c)}
_CMPS = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<>": lambda a, b: a != b,
         "<": lambda a, b: a < b, "<=": lambda a, b: a <= b, ">": lambda a, b: a > b,
         ">=": lambda a, b: a >= b}


def pivot(df: DataFrame, group_by: list[str], column: str, values: list, agg: str = "sum",
          cmp: str = "=", prefix: str = "", suffix: str = "", then_value=1, else_value=0,
          distinct: bool = False, slug_names: bool = False) -> DataFrame:
    """One conditional aggregate per listed value of ``column``.

    Each value's column aggregates ``then_value`` where ``column <cmp> value`` and
    ``else_value`` elsewhere, so by default it counts rows and gives 0 for an absent value.
    With ``slug_names`` the column names are slugified.
    """
    fn = _DISTINCT_AGGS[agg] if distinct else _AGGS[agg]
    cond_of = _CMPS[cmp]
    as_col = lambda v: v if isinstance(v, Column) else F.lit(v)
    aggs = []
    for v in values:
        name = f"{prefix}{v}{suffix}"
        expr = F.when(cond_of(F.col(column), F.lit(v)), as_col(then_value)).otherwise(as_col(else_value))
        expr = fn(expr)
        aggs.append(expr.alias(slugify(name) if slug_names else name))
    return df.groupBy(*group_by).agg(*aggs)


def unpivot(df: DataFrame, cast_to: str = "string", exclude: Iterable[str] = (),
            remove: Iterable[str] = (), field_name: str = "field_name",
            value_name: str = "value") -> DataFrame:
    """Wide to long: one row per kept row and measure column, NULL values included.

    ``exclude`` names the identifier columns to keep and ``remove`` columns to drop, both
    ignoring case. Measures are cast to ``cast_to`` first so differing types can share a column.
    """
    keep = _lower_set(exclude)
    drop = _lower_set(remove)
    ids = [c for c in df.columns if c.lower() in keep]
    measures = [c for c in df.columns if c.lower() not in keep and c.lower() not in drop]
    cast = df.select(*[F.col(f"`{c}`") for c in ids],
                     *[F.col(f"`{c}`").cast(cast_to).alias(c) for c in measures])
    return cast.unpivot(ids, measures, field_name, value_name)


def union_relations(named: list[tuple[str, DataFrame]], column_override: dict | None = None,
                    include: Iterable[str] = (), exclude: Iterable[str] = (),
                    source_column_name: str | None = "_dbt_source_relation",
                    where: str | Column | None = None) -> DataFrame:
    """UNION ALL by column name over inputs with differing columns.

    Columns are matched ignoring case and appear in first-seen order with their first-seen type
    (or the override). A column missing from an input is NULL there. The source label column
    comes first unless its name is None. ``where`` filters every input.
    """
    include, exclude = list(include), list(exclude)
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    inc, exc = _lower_set(include), _lower_set(exclude)
    columns: dict[str, tuple[str, T.DataType]] = {}
    for _, df in named:
        for f in df.schema.fields:
            key = f.name.lower()
            if (inc and key not in inc) or key in exc or key in columns:
                continue
            dtype = override.get(key, f.dataType)
            columns[key] = (f.name, T.DataType.fromDDL(dtype) if isinstance(dtype, str) else dtype)
    if not columns:
        raise ValueError("no columns are left to union")
    parts = []
    for label, df in named:
        if where is not None:
            df = df.where(where)
        present = {f.name.lower(): f.name for f in df.schema.fields}
        cols = [] if source_column_name is None else [F.lit(label).cast("string").alias(source_column_name)]
        for key, (name, dtype) in columns.items():
            src = F.col(f"`{present[key]}`") if key in present else F.lit(None)
            cols.append(src.cast(dtype).alias(name))
        parts.append(df.select(*cols))
    return reduce(DataFrame.union, parts)


def deduplicate(df: DataFrame, partition_by: list[str], order_by: list[Column | str]) -> DataFrame:
    """The first row of each key under an ordering; ties are broken arbitrarily.

    Filtering on ``row_number() == 1`` lets Spark keep only each task's best row per key before
    the shuffle, so a key holding a large share of the rows does not overload one task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn("_row_number", F.row_number().over(w))
            .where(F.col("_row_number") == 1).drop("_row_number"))


def group_by_leading(df: DataFrame, n: int, *aggs: Column) -> DataFrame:
    """Aggregate by the first ``n`` columns of the table."""
    return df.groupBy(*df.columns[:n]).agg(*aggs)


def column_values(df: DataFrame, column: str, order_by: list[Column] | None = None,
                  max_records: int | None = None, where: str | Column | None = None,
                  count_name: str = "row_count") -> DataFrame:
    """Distinct values of a column, NULL included, with their row counts.

    The default order is most frequent first, then value ascending with NULL first.
    """
    if where is not None:
        df = df.where(where)
    out = df.groupBy(column).agg(F.count("*").alias(count_name))
    out = out.orderBy(*(order_by or [F.desc(count_name), F.asc_nulls_first(column)]))
    return out.limit(max_records) if max_records is not None else out


def with_single_value(df: DataFrame, query: DataFrame, name: str, default=None) -> DataFrame:
    """Attach the first cell of ``query`` to every row of ``df``.

    The cell is an uncorrelated scalar subquery that Spark computes once. ``default`` applies
    when the query has no rows, not when its cell is NULL.
    """
    first = query.select(query.columns[0]).limit(1)
    value = first.select(F.struct(F.lit(True).alias("found"), F.col(first.columns[0]).alias("v"))).scalar()
    dtype = query.schema.fields[0].dataType
    cell = F.when(value["found"].isNull(), F.lit(default).cast(dtype)).otherwise(value["v"])
    return df.withColumn(name, cell)
