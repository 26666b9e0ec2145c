"""Ordered operations per key that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; if
one place holds a third of all rows, so does that task. These helpers cut
each key's timeline into fixed buckets (a day by default) and run the window
per ``(key, bucket)``. What crosses a bucket edge (the previous row, a running
total, the last known value) is carried over from a per-bucket summary, which
has one row per key and bucket and is small enough to window per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def _bucket(order_col: str, bucket_seconds: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(bucket_seconds)).cast("bigint")


def _carried(rows: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the ``_carry`` of their key and bucket; a NULL key equals another."""
    on = [*keys, "_b"]
    carry = carry.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(on)], "_carry")
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(on)]
    return rows.join(carry, same, "left").drop(*[f"_k{i}" for i in range(len(on))])


def with_previous(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str],
                  bucket_seconds: int = DAY) -> DataFrame:
    """Add ``prev_<c>`` for ``order_col`` and each value column: the values of the
    preceding row of the same key in ``order_col`` order.

    ``order_col`` must be unique per key (for example distinct points in time)."""
    cols = [order_col] + [c for c in value_cols if c != order_col]
    b = df.withColumn("_b", _bucket(order_col, bucket_seconds))
    w = Window.partitionBy(*keys, "_b").orderBy(order_col)
    inner = b.withColumns({f"_ip_{c}": F.lag(c).over(w) for c in cols}).withColumn("_rn", F.row_number().over(w))
    summary = b.groupBy(*keys, "_b").agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy("_b")
    carry = summary.select(*keys, "_b", F.lag("_last").over(ws).alias("_carry"))
    joined = _carried(inner, carry, keys)
    first = F.col("_rn") == 1
    out = joined.withColumns({
        f"prev_{c}": F.when(first, F.col(f"_carry.{c}")).otherwise(F.col(f"_ip_{c}")) for c in cols
    })
    return out.drop("_b", "_rn", "_carry", *[f"_ip_{c}" for c in cols])


def with_running(df: DataFrame, keys: list[str], order_cols: list[str], value_col: str, out_col: str,
                 how: str = "sum", inclusive: bool = True, bucket_col: str | None = None,
                 bucket_seconds: int = DAY) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value_col`` per key in ``order_cols`` order.

    With ``inclusive=False`` the current row is left out (NULL before the first
    row). Rows are bucketed on the first order column unless ``bucket_col``
    names a precomputed bucket."""
    agg = {"sum": F.sum, "max": F.max}[how]
    b = df.withColumn("_b", F.col(bucket_col) if bucket_col else _bucket(order_cols[0], bucket_seconds))
    frame = (Window.partitionBy(*keys, "_b").orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    inner = b.withColumn("_in", agg(value_col).over(frame))
    summary = b.groupBy(*keys, "_b").agg(agg(value_col).alias("_tot"))
    ws = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_b", agg("_tot").over(ws).alias("_carry"))
    joined = _carried(inner, carry, keys)
    if how == "sum":
        val = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
        if not inclusive:
            val = F.when(F.col("_carry").isNull() & F.col("_in").isNull(), F.lit(None)).otherwise(val)
    else:
        val = F.greatest(F.col("_carry"), F.col("_in"))
    return joined.withColumn(out_col, val).drop("_b", "_in", "_carry")


def range_window_mean(df: DataFrame, keys: list[str], order_col: str, value_col: str, lookback: int,
                      out_col: str, bucket_seconds: int = DAY) -> DataFrame:
    """Mean of ``value_col`` over rows of the same key with order value in
    ``[t - lookback, t]`` (ties included), for every row.

    Each bucket is processed with a copy of the last ``lookback`` seconds of
    the bucket before it, so no window ever spans more than one bucket plus
    that margin."""
    if lookback > bucket_seconds:
        raise ValueError("lookback must not exceed the bucket size")
    b = df.withColumn("_b", _bucket(order_col, bucket_seconds)).withColumn("_own", F.lit(True))
    halo = (
        b.where(F.col(order_col) >= (F.col("_b") + 1) * F.lit(bucket_seconds) - F.lit(lookback))
        .withColumn("_b", F.col("_b") + 1).withColumn("_own", F.lit(False))
    )
    w = (Window.partitionBy(*keys, "_b").orderBy(F.col(order_col))
         .rangeBetween(-lookback, 0))
    both = b.unionByName(halo)
    return (both.withColumn(out_col, F.avg(value_col).over(w))
            .where("_own").drop("_b", "_own"))


def asof_last(points: DataFrame, queries: DataFrame, keys: list[str], point_time: str,
              query_time: str, value_cols: list[str], bucket_seconds: int = DAY) -> DataFrame:
    """For each query row, the latest point of the same key at or before its time.

    ``points`` has ``keys``, ``point_time`` (unique per key) and the value
    columns; ``queries`` has ``keys``, ``query_time`` and other columns, all
    kept. Adds ``asof_time`` and the value columns, NULL when no point
    qualifies or the query time is NULL. Points and queries are merged into
    one timeline per key and bucket; a point sorts before a query at the same
    time, so a point exactly at the query time counts."""
    qcols = [c for c in queries.columns if c not in keys]
    pv = F.struct(F.col(point_time).alias("asof_time"), *[F.col(c) for c in value_cols])
    pts = points.select(*keys, F.col(point_time).alias("_t"), F.lit(0).alias("_kind"), pv.alias("_pv"))
    qv = F.struct(*[F.col(c) for c in qcols])
    qs = queries.where(F.col(query_time).isNotNull()).select(*keys, F.col(query_time).alias("_t"),
                                                             F.lit(1).alias("_kind"), qv.alias("_q"))
    pv_type, q_type = pts.schema["_pv"].dataType, qs.schema["_q"].dataType
    timeline = (
        pts.withColumn("_q", F.lit(None).cast(q_type))
        .unionByName(qs.withColumn("_pv", F.lit(None).cast(pv_type)))
        .withColumn("_b", _bucket("_t", bucket_seconds))
    )
    w = (Window.partitionBy(*keys, "_b").orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    inner = timeline.withColumn("_in", F.last("_pv", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    # One summary row per key and bucket holding anything; its last point, if any.
    summary = timeline.groupBy(*keys, "_b").agg(
        F.max_by(F.col("_pv"), F.when(F.col("_kind") == 0, F.col("_t"))).alias("_lastp"))
    ws = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_b", F.last("_lastp", ignorenulls=True).over(ws).alias("_carry"))
    joined = _carried(inner, carry, keys)
    found = joined.select(*keys, "_q.*", F.coalesce("_in", "_carry").alias("_v"))
    no_time = queries.where(F.col(query_time).isNull()).select(*keys, *qcols,
                                                               F.lit(None).cast(pv_type).alias("_v"))
    return found.unionByName(no_time).select(
        *keys, *qcols, F.col("_v.asof_time").alias("asof_time"), *[F.col(f"_v.{c}").alias(c) for c in value_cols])
