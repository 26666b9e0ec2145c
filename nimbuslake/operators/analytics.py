"""Climate analytics over observations.

Most reports count each distinct stored row once: exact copies delivered more
than once collapse first (a map-side-combined ``dropDuplicates``), then the
report aggregates with partial aggregation, so a hot place never funnels its
rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbuslake import DEFAULT_TZ
from nimbuslake.functions import time as tm
from nimbuslake.functions.readings import clean_double, first_condition, is_finite_number
from nimbuslake.operators.sequence import range_window_mean, with_previous


def timed_distinct(obs: DataFrame, fields: list[str], extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct stored rows that carry an observation time, cut down to
    ``capital``, the named fields of ``current`` and the ``extra`` columns."""
    from nimbuslake.operators.dedup import current_subset, distinct_rows
    fields = ["dt"] + [f for f in fields if f != "dt"]
    return distinct_rows(obs.where(F.col("current.dt").isNotNull()), ["capital", current_subset(fields), *extra])


def with_local_day_hour(df: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return df.withColumns({"day": tm.local_day("current.dt", tz), "hour": tm.local_hour("current.dt", tz)})


def _temp():
    return clean_double(F.col("current.temp"))


def hourly_climate_stats(obs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    rows = with_local_day_hour(timed_distinct(obs, ["temp", "humidity"]), tz)
    return rows.groupBy("capital", "day", "hour").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(_temp()).alias("avg_temp"), F.min(_temp()).alias("min_temp"), F.max(_temp()).alias("max_temp"),
        F.avg("current.humidity").alias("avg_humidity"))


def climate_rollup(obs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Counts and mean temperature per (place, day, hour) with subtotals per
    (place, day), per place and overall; ``grouping_level`` 0 to 3."""
    rows = with_local_day_hour(timed_distinct(obs, ["temp"]), tz)
    r = rows.rollup("capital", "day", "hour").agg(
        F.count(F.lit(1)).alias("observations"), F.avg(_temp()).alias("avg_temp"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3)).cast("int")
    return r.select("capital", "day", "hour", level.alias("grouping_level"), "observations", "avg_temp")


def daily_climate_summary(obs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    rows = with_local_day_hour(timed_distinct(obs, ["temp", "rain", "wind_gust"]), tz)
    rain = F.col("current.rain").getField("1h")
    return rows.groupBy("capital", "day").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min(_temp()).alias("min_temp"), F.max(_temp()).alias("max_temp"), F.avg(_temp()).alias("avg_temp"),
        F.count(F.when(rain > 0, 1)).alias("rainy_observations"),
        F.max(rain).alias("max_rain_1h"),
        F.max(clean_double(F.col("current.wind_gust"))).alias("max_wind_gust"))


def hottest_locations_daily(obs: DataFrame, top: int = 5, tz: str = DEFAULT_TZ, buckets: int = 64) -> DataFrame:
    """The ``top`` hottest places of each local day by maximum temperature.

    Ranked in two levels so a day with very many places never sorts in one
    task: the best ``top`` per (day, hash bucket of place) first, then the
    best ``top`` of the day among at most ``top * buckets`` candidates."""
    rows = with_local_day_hour(timed_distinct(obs, ["temp"]), tz)
    daily = rows.groupBy("day", "capital").agg(F.max(_temp()).alias("max_temp")).where(F.col("max_temp").isNotNull())
    order = [F.col("max_temp").desc(), F.col("capital").asc()]
    bucketed = daily.withColumn("_bucket", F.pmod(F.xxhash64("capital"), F.lit(buckets)))
    local = (bucketed.withColumn("_r", F.row_number().over(Window.partitionBy("day", "_bucket").orderBy(*order)))
             .where(F.col("_r") <= top))
    w = Window.partitionBy("day").orderBy(*order)
    return (local.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
            .select("day", "rank", "capital", "max_temp"))


def condition_frequency(obs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    rows = with_local_day_hour(timed_distinct(obs, ["weather"]), tz)
    return (rows.withColumn("main", first_condition().getField("main"))
            .groupBy("capital", "day", "main").agg(F.count(F.lit(1)).alias("observations")))


def condition_severity_daily(obs: DataFrame, codes: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Worst severity of each place's local day from its primary conditions.

    The condition list is a small fixed dimension; it is broadcast after a size check."""
    rows = with_local_day_hour(timed_distinct(obs, ["weather"]), tz).withColumn("_id", first_condition().getField("id"))
    sev = codes.select(F.col("code").alias("_id"), "severity")
    j = rows.join(sev, "_id", "left")
    return j.groupBy("capital", "day").agg(
        F.count(F.lit(1)).alias("observations"),
        F.max("severity").alias("max_severity"),
        F.count(F.when(F.col("severity").isNull(), 1)).alias("unknown_conditions"))


def condition_transitions(obs: DataFrame) -> DataFrame:
    """How often the primary condition group changes between consecutive observation times of a place."""
    main = first_condition().getField("main")
    points = (obs.where(F.col("current.dt").isNotNull() & main.isNotNull())
              .groupBy("capital", F.col("current.dt").alias("dt")).agg(F.min(main).alias("main")))
    prev = with_previous(points, ["capital"], "dt", ["main"])
    return (prev.where(F.col("prev_main").isNotNull() & (F.col("prev_main") != F.col("main")))
            .groupBy(F.col("prev_main").alias("from_main"), F.col("main").alias("to_main"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def _finite_temp_rows(obs: DataFrame) -> DataFrame:
    return timed_distinct(obs, ["temp"]).where(is_finite_number(F.col("current.temp")))


def rolling_temperature(obs: DataFrame, lookback: int = 10800) -> DataFrame:
    """Each observation with its place's mean temperature over ``[dt - lookback, dt]``."""
    rows = _finite_temp_rows(obs).select("capital", F.col("current.dt").alias("dt"), F.col("current.temp").alias("temp"))
    return range_window_mean(rows, ["capital"], "dt", "temp", lookback, "avg_temp_3h")


def temperature_anomaly(obs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Temperature minus the place's mean for the same local hour over the whole period."""
    rows = _finite_temp_rows(obs).select("capital", F.col("current.dt").alias("dt"),
                                         F.col("current.temp").alias("temp"),
                                         tm.local_hour("current.dt", tz).alias("hour"))
    base = rows.groupBy("capital", "hour").agg(F.avg("temp").alias("baseline"))
    return (rows.join(base, ["capital", "hour"])
            .select("capital", "dt", "temp", "baseline", (F.col("temp") - F.col("baseline")).alias("anomaly")))


def daylight_length(obs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sunset minus sunrise of each place's latest reading of the local day."""
    c = F.col("current")
    rows = with_local_day_hour(timed_distinct(obs, ["sunrise", "sunset"]), tz).where(
        c.getField("sunrise").isNotNull() & c.getField("sunset").isNotNull())
    length = c.getField("sunset") - c.getField("sunrise")
    return (rows.groupBy("capital", "day").agg(F.max(F.struct(c.getField("dt"), length)).alias("_b"))
            .select("capital", "day", F.col("_b").getField("col2").alias("daylight_seconds")))


def windiest_observations(obs: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` observations with the strongest gusts, ranked.

    Plans as a top-k: each task keeps only its best ``top`` rows."""
    gust = F.col("current.wind_gust")
    rows = timed_distinct(obs, ["wind_gust", "wind_speed"]).where(is_finite_number(gust)).select(
        "capital", F.col("current.dt").alias("dt"), gust.alias("wind_gust"),
        F.col("current.wind_speed").alias("wind_speed"))
    order = [F.col("wind_gust").desc(), F.col("capital").asc(), F.col("dt").asc(), F.col("wind_speed").desc_nulls_last()]
    best = rows.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "capital", "dt", "wind_gust", "wind_speed")


def fog_risk_daily(obs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    c = F.col("current")
    t, d = c.getField("temp"), c.getField("dew_point")
    fog = is_finite_number(t) & is_finite_number(d) & ((t - d) <= 2.5) & (c.getField("humidity") >= 90)
    rows = with_local_day_hour(timed_distinct(obs, ["temp", "dew_point", "humidity"]), tz)
    return rows.groupBy("capital", "day").agg(
        F.count(F.lit(1)).alias("observations"), F.count(F.when(fog, 1)).alias("fog_risk_observations"))


def humidity_gap_fill(obs: DataFrame) -> DataFrame:
    """Missing humidity interpolated linearly in time between a place's neighbouring readings."""
    from nimbuslake.operators.sequence import asof_last
    points = (obs.where(F.col("current.dt").isNotNull())
              .groupBy("capital", F.col("current.dt").alias("dt"))
              .agg(F.avg("current.humidity").alias("h")))
    known = points.where(F.col("h").isNotNull())
    gaps = points.where(F.col("h").isNull()).select("capital", "dt")
    before = asof_last(known.select("capital", F.col("dt").alias("pt"), "h"), gaps, ["capital"], "pt", "dt", ["h"])
    before = before.select("capital", "dt", F.col("asof_time").alias("p"), F.col("h").alias("hp"))
    # The next reading is the latest one "at or before" the mirrored time.
    mirror_known = known.select("capital", (-F.col("dt")).alias("pt"), F.col("dt").alias("nt"), "h")
    mirror_gaps = gaps.select("capital", (-F.col("dt")).alias("mdt"), F.col("dt").alias("dt"))
    after = asof_last(mirror_known, mirror_gaps, ["capital"], "pt", "mdt", ["nt", "h"])
    after = after.select("capital", "dt", F.col("nt").alias("n"), F.col("h").alias("hn"))
    j = before.join(after, ["capital", "dt"])
    interp = F.col("hp") + (F.col("hn") - F.col("hp")) * (F.col("dt") - F.col("p")) / (F.col("n") - F.col("p"))
    filled = (F.when(F.col("hp").isNotNull() & F.col("hn").isNotNull(), interp)
              .when(F.col("hp").isNotNull(), F.col("hp")).otherwise(F.col("hn")))
    return j.select("capital", "dt", filled.cast("double").alias("humidity_filled"))


def rain_spells(obs: DataFrame, max_gap: int = 3600) -> DataFrame:
    """Runs of rainy observation times of a place with no more than ``max_gap`` seconds between them."""
    from nimbuslake.operators.sequence import with_running
    rain = F.col("current.rain").getField("1h")
    points = (obs.where(F.col("current.dt").isNotNull() & (rain > 0))
              .groupBy("capital", F.col("current.dt").alias("dt")).agg(F.max(rain).alias("rain_1h")))
    prev = with_previous(points, ["capital"], "dt", [])
    opened = prev.withColumn("_open", F.when(F.col("prev_dt").isNull() | ((F.col("dt") - F.col("prev_dt")) > max_gap), 1)
                             .otherwise(0))
    numbered = with_running(opened, ["capital"], ["dt"], "_open", "_spell", how="sum")
    return numbered.groupBy("capital", "_spell").agg(
        F.min("dt").alias("spell_start"), F.max("dt").alias("spell_end"),
        F.count(F.lit(1)).alias("rainy_observations"), F.max("rain_1h").alias("max_rain_1h")).drop("_spell")
