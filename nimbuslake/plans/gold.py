"""A daily gold table per place, kept current as observations land.

A refresh looks at the rows that one landing date brought, and computes anew
only the local days of the places they touch, from everything landed so far. So
a late row corrects its past day, and the result is that of one build over all
rows. Days that come out as they were are not written again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuslake import DEFAULT_TZ
from nimbuslake.functions import time as tm
from nimbuslake.functions.alerts import ALERT_IDENTITY
from nimbuslake.functions.readings import clean_double, first_condition
from nimbuslake.operators.dedup import distinct_rows
from nimbuslake.sources.keyed import KeyedTable
from nimbuslake.sources.storage import new_work_dir

GOLD_SCHEMA = ("capital STRING, day DATE, observations BIGINT, avg_temp DOUBLE, main_condition STRING, alerts BIGINT, "
               "last_landed_at TIMESTAMP")
KEYS = ["capital", "day"]


def gold_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, KEYS, GOLD_SCHEMA)


def distinct_readings(obs: DataFrame) -> DataFrame:
    """What a gold row is made of, for each distinct row of ``obs``. Whole rows are not shuffled."""
    warnings = F.transform("alerts", lambda a: F.when(a.isNotNull(), F.struct(*[a[f].alias(f) for f in ALERT_IDENTITY[1:]])))
    return distinct_rows(obs, [*KEYS, "landed_at", clean_double(F.col("current.temp")).alias("temp"),
                               first_condition().getField("main").alias("main"), warnings.alias("warnings")])


def daily_rows(obs: DataFrame) -> DataFrame:
    """One gold row for each place and ``day`` in ``obs``; repeated rows count once.

    ``main_condition`` is the most frequent primary condition, of several the
    first by its bytes. ``alerts`` counts distinct warnings."""
    spark, path = obs.sparkSession, new_work_dir(obs.sparkSession, "gold-days")
    narrow = distinct_readings(obs)
    narrow.write.parquet(path)
    rows = spark.read.schema(narrow.schema).parquet(path)
    readings = rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("observations"), F.avg("temp").alias("avg_temp"),
                                       F.max("landed_at").alias("last_landed_at"))
    conditions = (rows.where("main IS NOT NULL").groupBy(*KEYS, "main").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy(*KEYS).agg(F.min(F.struct(-F.col("n"), "main")).getField("main").alias("main_condition")))
    warned = (rows.select(*KEYS, F.explode("warnings").alias("w")).where("w IS NOT NULL").distinct()
              .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("alerts")))
    joined = readings.join(conditions, KEYS, "left").join(warned, KEYS, "left")
    return joined.select("capital", "day", "observations", "avg_temp", "main_condition", F.coalesce("alerts", F.lit(0)).alias("alerts"),
                         "last_landed_at")


def refresh_daily(gold: KeyedTable, obs: DataFrame, since, until, tz: str = DEFAULT_TZ) -> int:
    """Bring ``gold`` up to date with the observations of ``obs`` that landed from
    ``since`` to ``until``. Rows landed later are not looked at, nor are rows
    without an observation time. Returns how many place-days were written, 0 if
    none changed."""
    since, until = (F.lit(str(d)).cast("date") for d in (since, until))
    landed = obs.where((F.col("date") <= until) & F.col("current.dt").isNotNull()).withColumn("day", tm.local_day("current.dt", tz))
    # Written first, so that Spark knows how few they are and sends them to the rows, not the rows to them.
    found = new_work_dir(gold.spark, "gold-touched")
    landed.where(F.col("date") >= since).select(*KEYS).distinct().write.parquet(found)
    touched = gold.spark.read.schema(landed.select(*KEYS).schema).parquet(found)
    new, old = daily_rows(landed.join(touched, KEYS, "left_semi")), gold.read()
    same = [new[c].eqNullSafe(old[c]) for c in new.columns]
    path = new_work_dir(gold.spark, "gold-changed")
    new.join(old, same, "left_anti").write.parquet(path)
    changed = gold.spark.read.schema(gold.schema).parquet(path)
    if n := changed.count():
        gold.update(changed)
    return n


def gold_daily_refresh(spark: SparkSession, tables_dir: str, first_build: str = "2026-03-15", tz: str = DEFAULT_TZ) -> DataFrame:
    """The gold table built from what had landed by ``first_build``, then refreshed for each later landing date."""
    from nimbuslake.sources.tables import observations
    obs, gold = observations(spark, tables_dir), gold_table(spark, new_work_dir(spark, "gold"))
    refresh_daily(gold, obs, "0001-01-01", first_build, tz)
    for r in obs.where(F.col("date") > F.lit(first_build).cast("date")).select("date").distinct().orderBy("date").collect():
        refresh_daily(gold, obs, r.date, r.date, tz)
    return gold.read()
