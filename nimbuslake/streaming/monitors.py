"""Stateful monitors over arriving observations.

Aggregates without a watermark keep their state in the checkpoint for as
long as the query runs, so late files still update old groups. Each micro-batch
writes the groups it changed as one update of a keyed table, which merges its
updates from time to time: reading the result costs the same however long the
query has run. A repeated micro-batch replaces its own update."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nimbuslake.functions import time as tm
from nimbuslake.functions.alerts import ALERT_IDENTITY
from nimbuslake.functions.readings import clean_double
from nimbuslake.sources.keyed import KeyedTable


def read_groups(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    """The latest state of every group of a monitor."""
    return KeyedTable(spark, root, keys, schema).read()


def _triggered(writer, trigger: str | None) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


def _start(agg: DataFrame, root: str, keys: list[str], schema: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    table = KeyedTable(agg.sparkSession, root, keys, schema)
    return _triggered(agg.writeStream.outputMode("update").foreachBatch(table.update).option("checkpointLocation", checkpoint), trigger)


HOURLY_KEYS = ["capital", "window_start"]
HOURLY_SCHEMA = "capital STRING, window_start BIGINT, observations BIGINT, avg_temp DOUBLE, max_temp DOUBLE"


def hourly_stats(stream: DataFrame) -> DataFrame:
    """Per place and UTC-aligned hour of observation time: count, mean and max temperature."""
    dtc = F.col("current.dt")
    t = clean_double(F.col("current.temp"))
    return (stream.where(dtc.isNotNull()).withColumn("window_start", dtc - F.pmod(dtc, F.lit(3600)))
            .groupBy("capital", "window_start")
            .agg(F.count(F.lit(1)).alias("observations"), F.avg(t).alias("avg_temp"), F.max(t).alias("max_temp")))


def start_hourly_stats(stream: DataFrame, root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    return _start(hourly_stats(stream), root, HOURLY_KEYS, HOURLY_SCHEMA, checkpoint, trigger)


ALERT_DEDUP_SCHEMA = ("capital STRING, sender_name STRING, event STRING, start BIGINT, `end` BIGINT, "
                      "first_landed_at TIMESTAMP")


def alert_first_arrivals(stream: DataFrame) -> DataFrame:
    """Each alert identity with the earliest landing time of a row that carries it."""
    el = stream.where(F.col("current.dt").isNotNull()).select("capital", "landed_at", F.explode("alerts").alias("a"))
    el = el.select("capital", "landed_at", *[F.col(f"a.{f}").alias(f) for f in ALERT_IDENTITY[1:]])
    return el.groupBy(*ALERT_IDENTITY).agg(F.min("landed_at").alias("first_landed_at"))


def start_alert_dedup(stream: DataFrame, root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep a table of all alerts at ``root``. An alert that arrives again, or a
    micro-batch that is repeated after a restart, adds no second row."""
    return _start(alert_first_arrivals(stream), root, ALERT_IDENTITY, ALERT_DEDUP_SCHEMA, checkpoint, trigger)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_groups(spark, root, ALERT_IDENTITY, ALERT_DEDUP_SCHEMA)


LATE_KEYS = ["landing_hour"]
LATE_SCHEMA = "landing_hour TIMESTAMP, rows BIGINT, late_rows BIGINT, missing_dt_rows BIGINT"


def late_monitor(stream: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Per landing hour (UTC): arriving rows, late rows and rows without an observation time."""
    micros = F.unix_micros("landed_at")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    dtc = F.col("current.dt")
    late = dtc.isNotNull() & tm.landed_later_than(dtc, max_lag_seconds)
    return (stream.withColumn("landing_hour", hour).groupBy("landing_hour").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(dtc.isNull(), 1)).alias("missing_dt_rows")))


def start_late_monitor(stream: DataFrame, root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    return _start(late_monitor(stream), root, LATE_KEYS, LATE_SCHEMA, checkpoint, trigger)


WATERMARKED_SCHEMA = ("capital STRING, window_start BIGINT, window_end BIGINT, observations BIGINT, "
                      "avg_temp DOUBLE, max_temp DOUBLE")


def hourly_watermarked(stream: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly per-place statistics over event time with a watermark.

    Each window is emitted once, after the watermark (latest event time seen
    minus ``delay``) passes its end; a row arriving after its window was
    emitted is dropped (Spark filters late rows against the watermark of the
    previous micro-batch). State for closed windows is discarded, so the
    state stays bounded however long the stream runs."""
    dtc = F.col("current.dt")
    t = clean_double(F.col("current.temp"))
    timed = stream.where(dtc.isNotNull()).withColumn("event_time", tm.epoch_to_timestamp(dtc))
    agg = (timed.withWatermark("event_time", delay)
           .groupBy(F.window("event_time", "1 hour"), "capital")
           .agg(F.count(F.lit(1)).alias("observations"), F.avg(t).alias("avg_temp"), F.max(t).alias("max_temp")))
    return agg.select("capital", F.unix_seconds(F.col("window.start")).alias("window_start"),
                      F.unix_seconds(F.col("window.end")).alias("window_end"), "observations", "avg_temp", "max_temp")


def start_hourly_watermarked(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    w = (hourly_watermarked(stream).writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _triggered(w, trigger)
