"""Row fingerprints for change tracking.

A fingerprint is a 60-bit content hash of a fixed list of columns.  Each field
is encoded as ``N`` when null, otherwise ``<length in characters>:<text>``;
the encodings are concatenated without a separator, so ``(NULL, 1)`` and
``(1, NULL)``, ``('ab', 'c')`` and ``('a', 'bc')``, ``NULL`` and ``''`` all
encode differently.  Integers are written in plain decimal, timestamps as
``yyyy-MM-dd HH:mm:ss.SSSSSS`` and text unchanged.  The hash is the first 15
hexadecimal digits of the MD5 digest of the UTF-8 bytes, read as a
non-negative ``bigint``.

Everything is a built-in Spark expression, so it stays inside whole-stage
code generation.  Equal rows hash equally wherever they sit; the hash detects
changes but is not a unique key over billions of rows (see
``operators.quality.hash_collisions``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def field_text(col: Column, dtype: T.DataType) -> Column:
    """Canonical text of one field, null when the field is null."""
    if isinstance(dtype, T.TimestampNTZType):
        # not date_format, which goes through the session zone and moves times its clock skips
        text = col.cast("string")
        return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col).cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # engines print doubles differently; fix the scale first
        return col.cast(T.DecimalType(38, 9)).cast("string")
    return col.cast("string")


def field_code(col: Column, dtype: T.DataType) -> Column:
    """``N`` for null, else ``<length>:<text>``."""
    text = field_text(col, dtype)
    return F.when(text.isNull(), F.lit("N")).otherwise(
        F.concat(F.length(text).cast("string"), F.lit(":"), text))


def row_text(df: DataFrame, cols: Sequence[str]) -> Column:
    """The encoding of ``cols`` of each row, in the given order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in cols if c not in types]
    if missing:
        raise ValueError(f"unknown columns for fingerprint: {missing}")
    return F.concat(*[field_code(F.col(c), types[c]) for c in cols])


def hash_text(text: Column) -> Column:
    """First 15 hex digits of MD5 of the UTF-8 text, as a bigint."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def row_hash(df: DataFrame, cols: Sequence[str]) -> Column:
    """Fingerprint expression over ``cols`` of ``df``."""
    return hash_text(row_text(df, cols))


def with_row_hash(df: DataFrame, cols: Sequence[str], name: str = "hash_key") -> DataFrame:
    """``df`` with a fingerprint column over ``cols`` appended."""
    return df.withColumn(name, row_hash(df, cols))
