"""Jobs of the bronze-to-silver core, each ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the lake's tables as Parquet files
(observations, bronze_files, ...). Jobs that write (sinks, loads) put their
output in a fresh folder under the session's checkpoint directory and return
what they wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuslake import DEFAULT_TZ, SILVER_TABLES
from nimbuslake.functions import time as tm
from nimbuslake.functions.alerts import join_tags as join_tags_expr
from nimbuslake.functions.readings import first_condition, one_hour
from nimbuslake.operators import silver_tables as st
from nimbuslake.operators.selection import ingest_date_filter as date_filter
from nimbuslake.operators.selection import newer_than_mark as mark_filter
from nimbuslake.plans.incremental import (
    IncrementalLoader, backfill, run_log_mark, silver_partition_report, stage_batch as freeze_batch,
)
from nimbuslake.schemas import CLIMATE_NUMERIC
from nimbuslake.sources import bronze as br
from nimbuslake.sources import tables
from nimbuslake.sources.silver import merge_climate, silver_preview as preview, silver_scan, silver_sink, sink_tables
from nimbuslake.sources.storage import new_work_dir

# The example run: resume after 2026-03-15 12:00:00 local (epoch seconds) up to landing date 2026-03-20.
EXAMPLE_MARK = 1773586800
EXAMPLE_AS_OF = "2026-03-20"


# ---- the three silver tables and their parts --------------------------------------

def climate_table(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Silver climate rows: current readings with local times, zero-filled numbers, day and hour."""
    return st.climate_rows(tables.observations(spark, tables_dir), tz)


def weather_table(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Silver weather rows: the primary condition of each observation."""
    return st.weather_rows(tables.observations(spark, tables_dir), tz)


def alert_table(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Silver alert rows: one per alert carried by each observation."""
    return st.alert_rows(tables.observations(spark, tables_dir), tz)


def flatten_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the current reading beside the place name, all rows."""
    return st.flatten_current(tables.observations(spark, tables_dir))


def precipitation_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour rain and snow amounts as plain columns, NULL where absent."""
    obs = tables.observations(spark, tables_dir)
    return obs.select("capital", F.col("current.dt").alias("dt"),
                      one_hour("current.rain").alias("rain_1h"), one_hour("current.snow").alias("snow_1h"))


def epoch_to_local(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Observation, sunrise and sunset times as local text in an explicit zone."""
    obs = tables.observations(spark, tables_dir)
    return obs.select(
        "capital",
        *[tm.epoch_to_local_text(f"current.{c}", tz).alias(c) for c in ("dt", "sunrise", "sunset")],
    )


def day_hour_columns(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Local day and hour of each observation time, the silver partition keys."""
    obs = tables.observations(spark, tables_dir)
    return obs.select("capital", F.col("current.dt").alias("dt"), *st.day_hour("current.dt", tz))


def zero_fill_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric readings with NULL and NaN replaced by zero."""
    obs = tables.observations(spark, tables_dir)
    flat = st.precipitation_columns(obs.select("capital", "current.*"))
    cols = ["capital", "dt"] + CLIMATE_NUMERIC
    return st.zero_fill_numeric(flat.select(*cols), CLIMATE_NUMERIC)


def primary_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first weather condition of each observation (NULLs when there is none)."""
    obs = tables.observations(spark, tables_dir)
    c = first_condition()
    return obs.select("capital", F.col("current.dt").alias("dt"),
                      *[c.getField(f).alias(f) for f in ("id", "main", "description", "icon")])


def explode_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per alert element of every observation, fields as stored."""
    el = st.alert_elements(tables.observations(spark, tables_dir))
    return el.select("capital", "dt", *[F.col(f"a.{f}").alias(f) for f in
                                        ("sender_name", "event", "start", "end", "description", "tags")])


def join_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert's tags joined by one space; NULL or empty lists give ''."""
    el = st.alert_elements(tables.observations(spark, tables_dir))
    return el.select("capital", "dt", F.col("a.event").alias("event"), F.col("a.start").alias("start"),
                     join_tags_expr("a.tags").alias("tags"))


# ---- selecting bronze rows ---------------------------------------------------------

def ingest_date_filter(spark: SparkSession, tables_dir: str, since: str = "2026-03-10",
                       as_of: str = "2026-03-12") -> DataFrame:
    """Observations landed in a date range, in flat form."""
    return br.flatten_observation(date_filter(tables.observations(spark, tables_dir), as_of, since))


def newer_than_mark(spark: SparkSession, tables_dir: str, mark: int | None = EXAMPLE_MARK) -> DataFrame:
    """Observations strictly newer than the mark, in flat form."""
    return br.flatten_observation(mark_filter(tables.observations(spark, tables_dir), mark))


def stage_batch(spark: SparkSession, tables_dir: str, mark: int = EXAMPLE_MARK,
                since: str = "2026-03-15", as_of: str = EXAMPLE_AS_OF) -> DataFrame:
    """Freeze the selected batch in a snapshot and return it read back, in flat form."""
    obs = tables.observations(spark, tables_dir)
    batch = freeze_batch(spark, obs, new_work_dir(spark, "staged"), mark, as_of, since)
    return br.flatten_observation(batch.read())


# ---- bronze ------------------------------------------------------------------------

def bronze_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store landed payloads as JSON lines under capital=X/date=D and read them back."""
    root = new_work_dir(spark, "bronze")
    br.bronze_sink(tables.bronze_files(spark, tables_dir), root)
    return br.read_bronze_lines(spark, root)


def bronze_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse landed files with the declared payload schema, in flat form with their path."""
    files = tables.bronze_files(spark, tables_dir).select("path", "capital", "date", "content")
    parsed = br.parse_payloads(files, "content")
    return br.flatten_observation(parsed, leading=["path", "capital", "date"])


# ---- silver sinks and loads ---------------------------------------------------------

def silver_sink_job(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Append the climate table to an empty silver root and read it back."""
    root = new_work_dir(spark, "silver")
    silver_sink(climate_table(spark, tables_dir, tz), root, "climate")
    return silver_scan(spark, root, "climate")


def silver_scan_job(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Write the weather table to an empty silver root and read it back with its schema."""
    root = new_work_dir(spark, "silver")
    silver_sink(weather_table(spark, tables_dir, tz), root, "weather")
    return silver_scan(spark, root, "weather")


def silver_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First rows of the written climate table in a fixed order."""
    return preview(silver_sink_job(spark, tables_dir), n)


def incremental_load(spark: SparkSession, tables_dir: str, start_mark: int = EXAMPLE_MARK,
                     as_of: str = EXAMPLE_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """One bronze-to-silver run into a fresh lake; rows appended per table and partition."""
    base = new_work_dir(spark, "lake")
    loader = IncrementalLoader(spark, f"{base}/silver", f"{base}/state", tz)
    runs = loader.run(tables.observations(spark, tables_dir), as_of, start_mark=start_mark)
    return loader.report(runs)


def backfill_date_range(spark: SparkSession, tables_dir: str, since: str = "2026-03-05",
                        until: str = "2026-03-07", tz: str = DEFAULT_TZ) -> DataFrame:
    """Rebuild silver for a landing-date range into an empty root; rows per table and partition."""
    root = new_work_dir(spark, "backfill")
    backfill(spark, tables.observations(spark, tables_dir), root, since, until, tz)
    return silver_partition_report(spark, root)


def high_water_mark(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The mark a new run resumes from, read from the load's run log."""
    return run_log_mark(tables.ingest_runs(spark, tables_dir), tz)


def silver_consistency_check(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rows per place and day in each written silver table; climate and weather must agree."""
    root = new_work_dir(spark, "silver")
    obs = tables.observations(spark, tables_dir)
    sink_tables({t: st.silver_rows(t, obs, tz) for t in SILVER_TABLES}, root)
    counts = None
    for t in SILVER_TABLES:
        c = (silver_scan(spark, root, t, columns=["capital", "day"]).groupBy("capital", "day")
             .agg(F.count(F.lit(1)).alias(f"{t}_rows")))
        counts = c if counts is None else counts.join(c, ["capital", "day"], "full_outer")
    filled = counts.na.fill(0, [f"{t}_rows" for t in SILVER_TABLES])
    return filled.select("capital", "day", "climate_rows", "weather_rows", "alert_rows",
                         (F.col("climate_rows") != F.col("weather_rows")).alias("mismatch"))


def silver_upsert(spark: SparkSession, tables_dir: str, cutoff_local: str = "2026-03-16 00:00:00",
                  tz: str = DEFAULT_TZ) -> DataFrame:
    """Build climate from rows landed before the cutoff, merge the later rows in by
    (capital, dt), merge them once more (a no-op) and read the table back."""
    root = new_work_dir(spark, "silver")
    obs = tables.observations(spark, tables_dir).where(F.col("current.dt").isNotNull())
    cutoff = tm.local_text_to_epoch(F.lit(cutoff_local), tz)
    rows = st.climate_rows(obs, tz, carry=("landed_at",))
    first = rows.where(F.unix_micros("landed_at") < cutoff * F.lit(1_000_000))
    rest = rows.where(F.unix_micros("landed_at") >= cutoff * F.lit(1_000_000))
    merge_climate(spark, root, first)
    merge_climate(spark, root, rest)
    merge_climate(spark, root, rest)
    return silver_scan(spark, root, "climate")
