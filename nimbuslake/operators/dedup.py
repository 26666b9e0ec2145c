"""Exact removal of repeated rows without shuffling whole rows.

Reports count each distinct stored row once but need few of its columns. So
each row is reduced to those columns and a 256-bit digest of all columns, and
repeated digests are dropped: one scan and one narrow shuffle, with copies
already combined before it. Rows are told apart as Spark's own grouping does:
NULL equals NULL, NaN equals NaN and -0.0 equals 0.0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _normalised(c: Column, dtype: T.DataType) -> Column:
    """``c`` in a form whose JSON text is equal exactly where values are."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return (F.when(F.isnan(c), F.lit(float("nan")).cast(dtype))
                .when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c))
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, T.StructType):
        fields = [_normalised(c.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda e: _normalised(e, dtype.elementType))
    return c


def row_digest(df: DataFrame) -> Column:
    """A SHA-256 digest of the whole row. It is taken of the row's JSON text, where
    a NULL leaves its field out, so equal values in other columns differ."""
    return F.sha2(F.to_json(F.struct(*[_normalised(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])), 256)


def distinct_rows(df: DataFrame, keep: list[Column | str]) -> DataFrame:
    """One row per distinct row of ``df``, projected to ``keep``."""
    return df.select(*keep, row_digest(df).alias("_digest")).distinct().drop("_digest")


def current_subset(fields: list[str]) -> Column:
    """The ``current`` struct cut down to the given fields."""
    return F.struct(*[F.col(f"current.{f}").alias(f) for f in fields]).alias("current")
