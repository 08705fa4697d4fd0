"""Surrogate keys: an MD5 hash of a row's fields written as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text that stands for a NULL field inside a surrogate key.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def key_text(col: Column | str, dtype: T.DataType) -> Column:
    """A field as key text.

    Floating-point values are written in plain decimal without exponent and without a
    trailing ``.0`` (``2.5``, ``3``, ``0.0001``); other types use their usual text form.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.cast("string")
    s = c.cast("string")
    small = F.abs(c) < F.lit(1e-3)
    plain = F.when(~s.contains("E"), s).when(
        small, c.try_cast("decimal(38,30)").cast("string")
    ).otherwise(F.coalesce(c.try_cast("decimal(38,10)").cast("string"), c.try_cast("decimal(38,0)").cast("string"), s))
    stripped = F.rtrim(F.rtrim(plain, F.lit("0")), F.lit("."))
    # Most numbers have nothing to strip.
    return F.when(~s.contains("E") & ~s.endswith("0"), s).when(
        plain.contains(".") & ~plain.contains("E"), stripped).otherwise(plain)


def surrogate_key(cols: list[Column | str], df: DataFrame | None = None, *,
                  dtypes: list[T.DataType] | None = None, nulls_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the fields as text joined by ``-``.

    A NULL field becomes :data:`NULL_KEY_TEXT`, or ``''`` with ``nulls_as_empty``. Dashes
    inside fields are not escaped, so distinct tuples can share a key. Field types come from
    ``df`` (for column names) or ``dtypes``; strings are assumed otherwise.
    """
    if dtypes is None:
        if df is not None:
            schema = {f.name.lower(): f.dataType for f in df.schema.fields}
            dtypes = [schema.get(c.lower(), T.StringType()) if isinstance(c, str) else T.StringType()
                      for c in cols]
        else:
            dtypes = [T.StringType()] * len(cols)
    null_text = F.lit("" if nulls_as_empty else NULL_KEY_TEXT)
    parts = [F.coalesce(key_text(c, t), null_text) for c, t in zip(cols, dtypes)]
    return F.md5(F.concat_ws("-", *parts))
