"""Expressions over the nested ``current`` reading of an observation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbuslake.schemas import CURRENT_FLAT_FIELDS


def current_fields(prefix: str = "current") -> list[Column]:
    """Every field of ``current`` except the condition array, under its own name."""
    return [F.col(f"{prefix}.{name}").alias(name) for name in CURRENT_FLAT_FIELDS]


def one_hour(struct_col: str) -> Column:
    """The ``1h`` amount of an optional rain or snow struct; NULL when absent."""
    return F.col(struct_col).getField("1h")


def zero_if_missing(c: Column, dtype: T.DataType) -> Column:
    """NULL (and NaN for floating types) become 0 of the column's own type."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c.isNull() | F.isnan(c), F.lit(0.0).cast(dtype)).otherwise(c)
    return F.coalesce(c, F.lit(0).cast(dtype))


def is_finite_number(c: Column) -> Column:
    """True for a non-NULL, non-NaN value."""
    return c.isNotNull() & ~F.isnan(c)


def clean_double(c: Column) -> Column:
    """NaN becomes NULL so that aggregates skip it like a missing value."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def first_condition(weather_col: str = "current.weather") -> Column:
    """First element of the condition array; NULL for a NULL or empty array.

    ``get`` returns NULL out of bounds, where ``[0]`` would fail under ANSI mode."""
    return F.get(F.col(weather_col), 0)
