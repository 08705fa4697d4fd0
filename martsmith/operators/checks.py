"""Data tests: each returns the rows that break a rule, and a failure score.

The score of a check is its number of rows unless the check defines its own, and 0 passes.
Any check can be scoped by filtering its input first. Grouped checks take ``group_by`` columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.text import strip_whitespace
from martsmith.operators.ordered import neighbour_values


def _lit(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.expr(v)
    return F.lit(v)


def row_count_score(result: DataFrame) -> DataFrame:
    """Failure score of a check whose score is its row count, as one ``failures`` row."""
    return result.agg(F.count("*").cast("bigint").alias("failures"))


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                         inclusive: bool = True) -> DataFrame:
    """Rows whose value lies outside the bounds, which may be numbers or SQL expressions.

    A NULL value passes.
    """
    c = F.col(column)
    conds = []
    if min_value is not None:
        conds.append(c >= _lit(min_value) if inclusive else c > _lit(min_value))
    if max_value is not None:
        conds.append(c <= _lit(max_value) if inclusive else c < _lit(max_value))
    if not conds:
        return df.limit(0)
    ok = conds[0]
    for x in conds[1:]:
        ok = ok & x
    return df.where(~F.coalesce(ok, F.lit(True)))


def check_at_least_one(df: DataFrame, column: str, group_by: Iterable[str] = (),
                       count_name: str | None = None) -> DataFrame:
    """Groups with no non-NULL value in ``column``; an empty ungrouped table fails."""
    name = count_name or f"{column}_count"
    group_by = list(group_by)
    if group_by:
        counts = df.groupBy(*group_by).agg(F.count(column).alias(name))
    else:
        # One non-NULL value settles it, so stop scanning after the first.
        counts = df.select(column).where(F.col(column).isNotNull()).limit(1).agg(
            F.count(column).alias(name))
    return counts.where(F.col(name) == 0)


def check_cardinality_equality(df: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """(value, num_rows) pairs found on one side only; NULL values compare equal."""
    a = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("num_rows"))
    b = to.groupBy(F.col(field).alias("value")).agg(F.count("*").alias("num_rows"))
    return a.subtract(b).union(b.subtract(a))


def _counts_by_group(a: DataFrame, b: DataFrame, group_by: list[str], strict: bool) -> DataFrame:
    if not group_by:
        ca = a.agg(F.count("*").alias("count_a"))
        cb = b.agg(F.count("*").alias("count_b"))
        return ca.join(cb, how="inner")
    ca = a.groupBy(*group_by).agg(F.count("*").alias("count_a"))
    cb = b.groupBy(*group_by).agg(F.count("*").alias("count_b"))
    cond = [(ca[g].eqNullSafe(cb[g]) if strict else ca[g] == cb[g]) for g in group_by]
    joined = ca.join(cb, cond, "full")
    count_a, count_b = F.col("count_a"), F.col("count_b")
    if strict:
        count_a, count_b = F.coalesce(count_a, F.lit(0)), F.coalesce(count_b, F.lit(0))
    return joined.select(*[F.coalesce(ca[g], cb[g]).alias(g) for g in group_by],
                         count_a.alias("count_a"), count_b.alias("count_b"))


def check_equal_rowcount(df: DataFrame, other: DataFrame, group_by: Iterable[str] = (),
                         strict: bool = False) -> DataFrame:
    """Row counts of both tables and their absolute difference, for every group.

    Groups are matched by equality, so a group on one side only, or a NULL group key, gets a
    NULL count and a NULL difference, which scores 0. ``strict`` matches NULL keys and counts
    a missing side as 0 rows.
    """
    counts = _counts_by_group(df, other, list(group_by), strict)
    return counts.withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b")))


def equal_rowcount_score(result: DataFrame) -> DataFrame:
    return result.agg(F.coalesce(F.sum("diff_count"), F.lit(0)).cast("bigint").alias("failures"))


def check_fewer_rows_than(df: DataFrame, other: DataFrame, group_by: Iterable[str] = (),
                          strict: bool = False) -> DataFrame:
    """For every group, ``row_count_delta``: a - b when a is larger, 1 when equal, else 0."""
    counts = _counts_by_group(df, other, list(group_by), strict)
    a, b = F.col("count_a"), F.col("count_b")
    return counts.withColumn("row_count_delta",
                             F.when(a > b, a - b).when(a == b, F.lit(1)).otherwise(F.lit(0))
                             .cast("bigint"))


def fewer_rows_than_score(result: DataFrame) -> DataFrame:
    return result.agg(F.coalesce(F.sum("row_count_delta"), F.lit(0)).cast("bigint").alias("failures"))


def check_equality(df: DataFrame, other: DataFrame, compare_columns: list[str] | None = None,
                   exclude_columns: list[str] | None = None, precision: int | None = None) -> DataFrame:
    """Distinct rows found on one side only, tagged ``a_minus_b`` or ``b_minus_a``.

    Duplicate counts are ignored. ``precision`` rounds floating-point and decimal columns to
    that many digits (0 means no rounding). Without a column list both tables must have the
    same columns, apart from the excluded ones.
    """
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    if compare_columns:
        cols = list(compare_columns)
    else:
        drop = {c.lower() for c in (exclude_columns or [])}
        cols = [c for c in df.columns if c.lower() not in drop]
        if {c.lower() for c in cols} != {c.lower() for c in other.columns} - drop:
            raise ValueError("tables have different columns; give compare_columns")

    def side(t: DataFrame) -> DataFrame:
        types = {f.name.lower(): f.dataType.typeName() for f in t.schema.fields}
        out = []
        for c in cols:
            col = F.col(f"`{c}`")
            if precision and types.get(c.lower()) in ("double", "float", "decimal"):
                col = F.round(col.cast("decimal(38,18)"), precision)
            out.append(col.alias(c))
        return t.select(*out)

    a, b = side(df), side(other)
    return (a.subtract(b).select(F.lit("a_minus_b").alias("which_diff"), *cols)
            .unionByName(b.subtract(a).select(F.lit("b_minus_a").alias("which_diff"), *cols)))


def equality_score(result: DataFrame) -> DataFrame:
    """Rows plus the absolute difference between the two sides' row counts."""
    return result.agg((F.count("*") + F.abs(F.count_if(F.col("which_diff") == "a_minus_b")
                                           - F.count_if(F.col("which_diff") == "b_minus_a")))
                      .cast("bigint").alias("failures"))


def check_expression_is_true(df: DataFrame, expression: str, column: str | None = None) -> DataFrame:
    """Rows where the SQL predicate is false; NULL passes.

    With ``column`` the expression is a suffix such as ``>= 0`` applied to that column.
    """
    expr = F.expr(f"`{column}` {expression}" if column else expression)
    return df.where(~F.coalesce(expr, F.lit(True)))


def check_mutually_exclusive_ranges(df: DataFrame, lower: str, upper: str,
                                    partition_by: Iterable[str] | None = None,
                                    gaps: str = "allowed",
                                    zero_length_range_allowed: bool = False,
                                    tie_breakers: Iterable[str] = ()) -> DataFrame:
    """Ranges that are empty or inverted, or that overlap (or touch, or leave gaps) the next.

    Within each partition ranges are ordered by lower then upper bound, NULL first. A range
    must have lower < upper (<= when zero-length ranges are allowed) and, unless it is the
    last, upper <=, = or < the next lower bound for gaps ``allowed``, ``not_allowed`` or
    ``required``. NULL bounds fail. Adds ``next_<lower>``, ``bounds_ok`` and ``order_ok``.
    """
    allowed_cmp = {"allowed": lambda u, n: u <= n, "not_allowed": lambda u, n: u == n,
                   "required": lambda u, n: u < n}
    if gaps not in allowed_cmp:
        raise ValueError(f"gaps must be allowed, not_allowed or required, not {gaps!r}")
    nxt = f"next_{lower}"
    with_next = neighbour_values(df, list(partition_by or []), [lower, upper], {nxt: lower}, +1,
                                 tie_breakers=list(tie_breakers))
    lo, up = F.col(lower), F.col(upper)
    bounds = (lo <= up) if zero_length_range_allowed else (lo < up)
    order = F.when(~F.col("_has_neighbour"), F.lit(True)).otherwise(
        F.coalesce(allowed_cmp[gaps](up, F.col(nxt)), F.lit(False)))
    return (with_next.withColumn("bounds_ok", F.coalesce(bounds, F.lit(False)))
            .withColumn("order_ok", order)
            .drop("_has_neighbour")
            .where(~F.col("bounds_ok") | ~F.col("order_ok")))


def check_not_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """The distinct forbidden values that occur, as ``value_field``; NULL is never forbidden."""
    return (df.where(F.col(column).isin(values))
            .select(F.col(column).alias("value_field")).distinct())


def check_not_constant(df: DataFrame, column: str, group_by: Iterable[str] = (),
                       count_name: str = "distinct_values") -> DataFrame:
    """Groups whose non-NULL values have exactly one distinct value; all-NULL groups pass."""
    group_by = list(group_by)
    agg = F.count_distinct(column).alias(count_name)
    counts = df.groupBy(*group_by).agg(agg) if group_by else df.agg(agg)
    return counts.where(F.col(count_name) == 1)


def check_not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """One row per value equal to the empty string, after trimming edge white space by default."""
    value = strip_whitespace(column) if trim_whitespace else F.col(column)
    return df.select(value.alias(column)).where(F.col(column) == "")


def check_not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                              group_by: Iterable[str] = ()) -> DataFrame:
    """Groups whose share of non-NULL values lies outside [at_least, at_most]."""
    group_by = list(group_by)
    share = F.try_divide(F.count(column), F.count("*")).cast("double").alias("not_null_proportion")
    shares = df.groupBy(*group_by).agg(share) if group_by else df.agg(share)
    p = F.col("not_null_proportion")
    return shares.where((p < at_least) | (p > at_most))


def check_recency(df: DataFrame, field: str, datepart: str, interval: int,
                  ignore_time_component: bool = False, group_by: Iterable[str] = (),
                  now=None) -> DataFrame:
    """Groups whose latest value is older than ``now`` minus the interval.

    Adds ``most_recent`` and ``threshold``. ``now`` defaults to the current time and is read
    with the field's type. With ``ignore_time_component`` both sides are compared as dates.
    Empty or all-NULL input passes.
    """
    group_by = list(group_by)
    dtype = df.schema[field].dataType.simpleString()
    current = F.current_timestamp() if now is None else F.lit(str(now))
    current = current.cast("timestamp_ntz" if dtype == "timestamp_ntz" else "timestamp")
    threshold = F.timestamp_add(datepart.upper(), F.lit(-int(interval)), current)
    most_recent = F.max(field)
    if ignore_time_component:
        threshold, most_recent = F.to_date(threshold), F.to_date(most_recent)
    latest = df.groupBy(*group_by).agg(most_recent.alias("most_recent")) if group_by \
        else df.agg(most_recent.alias("most_recent"))
    return (latest.withColumn("threshold", threshold)
            .where(F.col("most_recent") < F.col("threshold")))


def check_relationships_where(df: DataFrame, column: str, to: DataFrame, field: str,
                              from_condition: str | Column | None = None,
                              to_condition: str | Column | None = None) -> DataFrame:
    """Non-NULL child values with no parent, one row per child row, as ``id``.

    ``right_id`` is always NULL. Both sides can be filtered first.
    """
    child = df if from_condition is None else df.where(from_condition)
    parent = to if to_condition is None else to.where(to_condition)
    child = child.where(F.col(column).isNotNull()).select(F.col(column).alias("id"))
    parent = parent.select(F.col(field).alias("_parent")).distinct()
    # Distinct values are looked up, so that child rows are not sorted: most tables have few orphans or none.
    # An anti-join would be moved below the distinct, to the child rows. With the orphaned values in a shuffle of their
    # own, adaptive execution sees how few they are and broadcasts them.
    missing = (child.select(F.col("id").alias("_missing")).distinct()
               .join(parent, F.col("_missing") == F.col("_parent"), "left").where(F.col("_parent").isNull())
               .hint("rebalance"))
    orphans = child.join(missing, F.col("id") == F.col("_missing"), "left_semi")
    return orphans.select("id", F.lit(None).cast(to.schema[field].dataType).alias("right_id"))


def check_sequential_values(df: DataFrame, column: str, interval: int = 1,
                            datepart: str | None = None, group_by: Iterable[str] = ()) -> DataFrame:
    """Rows whose value is not the previous value (in value order) plus the step.

    The step is a number, or a ``datepart`` interval for dates and timestamps. The first row
    passes and a repeated value fails. Adds ``previous_<column>``.
    """
    group_by = list(group_by)
    prev = f"previous_{column}"
    with_prev = neighbour_values(df.select(*group_by, column), group_by, [column],
                                 {prev: column}, -1)
    p = F.col(prev)
    if datepart is None:
        expected = p + F.lit(interval)
    elif datepart.lower() == "day" and df.schema[column].dataType.simpleString() == "date":
        expected = F.date_add(p, interval)
    else:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), p)
    return (with_prev.where(~F.coalesce(F.col(column) == expected, F.lit(True)))
            .select(*group_by, column, prev))


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Column combinations that occur more than once, with ``n_records``; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count("*").alias("n_records"))
            .where(F.col("n_records") > 1))
