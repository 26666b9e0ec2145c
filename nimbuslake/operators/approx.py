"""Bounded-error estimates that aggregate in one pass with small mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbuslake import DEFAULT_TZ
from nimbuslake.functions import time as tm
from nimbuslake.functions.alerts import ALERT_IDENTITY
from nimbuslake.functions.readings import is_finite_number
from nimbuslake.operators.alerts import alert_elements


def approx_temperature_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th temperature percentiles per place with rank error at most n / accuracy."""
    t = F.col("current.temp")
    rows = obs.where(is_finite_number(t))
    q = F.percentile_approx(t, [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("capital").agg(F.count(F.lit(1)).alias("observations"), q.alias("_q")).select(
        "capital", "observations", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def approx_distinct_alerts(obs: DataFrame, rsd: float = 0.01, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct alert identities per local observation day, by HyperLogLog++."""
    el = alert_elements(obs).withColumn("day", tm.local_day("dt", tz))
    ident = F.struct(*[F.col(c) for c in ALERT_IDENTITY])
    return el.groupBy("day").agg(F.approx_count_distinct(ident, rsd).alias("approx_alerts"))


def heavy_capitals(obs: DataFrame, share: float = 0.05) -> DataFrame:
    """Places with at least ``share`` of all observation rows, with their counts.

    Counts are exact: a per-place count with map-side partial aggregation is as
    cheap as a sketch and has no error. Only the grand total reaches the driver."""
    counts = obs.groupBy("capital").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = obs.count()
    return counts.where(F.col("approx_rows") >= F.lit(share * total))
