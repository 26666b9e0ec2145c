"""Alert analytics: identities, episodes, tags, senders and text search.

An alert's identity is (capital, sender_name, event, start, end), compared
exactly with NULL equal to NULL, which is how ``groupBy`` treats keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbuslake import DEFAULT_TZ
from nimbuslake.functions import time as tm
from nimbuslake.functions.alerts import ALERT_IDENTITY
from nimbuslake.functions.readings import clean_double, is_finite_number, one_hour
from nimbuslake.functions.text import fold_accents, fold_accents_value, sender_key
from nimbuslake.operators.sequence import asof_last, with_running


def alert_elements(obs: DataFrame, timed_only: bool = True) -> DataFrame:
    """One row per alert element with its fields and the observation's dt (and landed_at)."""
    if timed_only:
        obs = obs.where(F.col("current.dt").isNotNull())
    el = obs.select("capital", F.col("current.dt").alias("dt"), "landed_at", F.explode("alerts").alias("a"))
    return el.select("capital", "dt", "landed_at",
                     *[F.col(f"a.{f}").alias(f) for f in ("sender_name", "event", "start", "end", "description", "tags")])


def distinct_alerts(obs: DataFrame) -> DataFrame:
    """One row per alert identity with first and last observation time seen,
    the number of distinct observation times and the latest description."""
    el = alert_elements(obs)
    per_dt = el.groupBy(*ALERT_IDENTITY, "dt").agg(F.min("description").alias("description"))
    return per_dt.groupBy(*ALERT_IDENTITY).agg(
        F.min("dt").alias("first_seen_dt"), F.max("dt").alias("last_seen_dt"),
        F.count(F.lit(1)).alias("observations"),
        F.max_by("description", "dt").alias("description"))


def alert_identities(obs: DataFrame, timed_only: bool = True) -> DataFrame:
    return alert_elements(obs, timed_only).select(*ALERT_IDENTITY).distinct()


def alert_counts_by_event(obs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    ids = alert_identities(obs).where(F.col("start").isNotNull())
    return (ids.withColumn("start_day", tm.local_day("start", tz))
            .groupBy("event", "start_day").agg(F.count(F.lit(1)).alias("alerts"),
                                               F.countDistinct("capital").alias("capitals")))


def active_alerts_asof(obs: DataFrame, at: int) -> DataFrame:
    """Alerts in force at epoch ``at`` as known from observations up to that instant."""
    known = obs.where(F.col("current.dt") <= at)
    ids = alert_identities(known)
    return ids.where((F.col("start") <= at) & (F.col("end") > at))


def alert_episodes(obs: DataFrame) -> DataFrame:
    """Overlapping or touching alert periods of the same event at a place, merged.

    Intervals sorted by start open a new episode when they start after every
    earlier interval has ended; episode ids are a running count of those
    openings. Both running values are computed per day bucket with carries,
    so one busy (place, event) does not land in a single task."""
    el = alert_elements(obs)
    iv = (el.where(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("start") < F.col("end")))
          .select("capital", "event", "start", "end").distinct())
    keys = ["capital", "event"]
    prior_end = with_running(iv, keys, ["start", "end"], "end", "_prior_end", how="max", inclusive=False)
    opened = prior_end.withColumn(
        "_open", F.when(F.col("_prior_end").isNull() | (F.col("start") > F.col("_prior_end")), 1).otherwise(0))
    numbered = with_running(opened, keys, ["start", "end"], "_open", "_episode", how="sum", inclusive=True)
    return numbered.groupBy(*keys, "_episode").agg(
        F.min("start").alias("episode_start"), F.max("end").alias("episode_end"),
        F.count(F.lit(1)).alias("intervals")).drop("_episode")


def tag_frequency(obs: DataFrame) -> DataFrame:
    """Alert elements carrying each tag (once per element) and the places they came from."""
    el = alert_elements(obs, timed_only=False)
    tags = el.select("capital", F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("alert_rows"), F.countDistinct("capital").alias("capitals"))


def sender_normalization(obs: DataFrame) -> DataFrame:
    """Sender names grouped by a key insensitive to case, spacing and Unicode form.

    Names are counted first, so the Python normaliser runs once per distinct name."""
    el = alert_elements(obs, timed_only=False).where(F.col("sender_name").isNotNull())
    names = el.groupBy("sender_name").agg(F.count(F.lit(1)).alias("_n"))
    keyed = names.withColumn("sender_key", sender_key("sender_name"))
    return keyed.groupBy("sender_key").agg(F.count(F.lit(1)).alias("raw_variants"), F.sum("_n").alias("alert_rows"))


def alert_text_search(obs: DataFrame, term: str) -> DataFrame:
    """Alert elements whose description contains ``term``, ignoring case and accents."""
    el = alert_elements(obs, timed_only=False).where(F.col("description").isNotNull())
    needle = fold_accents_value(term)
    # The same alert text repeats across observations: normalise each distinct text once.
    texts = el.select("description").distinct()
    hits = texts.where(F.contains(fold_accents("description"), F.lit(needle)))
    return el.join(hits, "description", "left_semi").select("capital", "dt", "sender_name", "event", "start")


def alert_climate_asof(obs: DataFrame) -> DataFrame:
    """Each distinct alert with its place's latest reading at or before the alert's start."""
    timed = obs.where(F.col("current.dt").isNotNull())
    c = F.col("current")
    points = timed.groupBy("capital", c.getField("dt").alias("dt")).agg(
        F.max(F.when(is_finite_number(c.getField("temp")), c.getField("temp"))).alias("temp"),
        F.max(c.getField("humidity")).alias("humidity"))
    ids = alert_identities(obs)
    out = asof_last(points, ids, ["capital"], "dt", "start", ["temp", "humidity"])
    return out.select(*ALERT_IDENTITY, F.col("asof_time").alias("obs_dt"), "temp", "humidity")


def expired_alerts_report(obs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per place and local observation day: alert elements still carried after
    their end, and how many distinct alerts they are. Silver keeps such alerts,
    so this shows how much of the alert table is stale."""
    el = alert_elements(obs).where(F.col("end").isNotNull() & (F.col("dt") > F.col("end")))
    ident = F.struct(*[F.col(c) for c in ALERT_IDENTITY[1:]])
    return (el.withColumn("day", tm.local_day("dt", tz)).groupBy("capital", "day")
            .agg(F.count(F.lit(1)).alias("expired_elements"), F.countDistinct(ident).alias("expired_alerts"),
                 F.max(F.col("dt") - F.col("end")).alias("max_seconds_past_end")))


def alert_arrival_delay(obs: DataFrame) -> DataFrame:
    """How long after an alert starts it is first seen in an observation, per event.

    Delay is the first observation time carrying the alert minus its start
    (negative when an alert is announced ahead). Per event: distinct alerts with
    a start, nearest-rank median and 95th percentile, and the maximum."""
    from nimbuslake.operators.quality import nearest_rank
    firsts = (alert_elements(obs).where(F.col("start").isNotNull())
              .groupBy(*ALERT_IDENTITY).agg(F.min("dt").alias("first_seen_dt")))
    d = firsts.withColumn("delay", F.col("first_seen_dt") - F.col("start"))
    return d.groupBy("event").agg(
        F.count(F.lit(1)).alias("alerts"),
        nearest_rank("delay", 0.5).cast("bigint").alias("p50_delay_seconds"),
        nearest_rank("delay", 0.95).cast("bigint").alias("p95_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"))


def alert_verification(obs: DataFrame) -> DataFrame:
    """Each distinct alert with what its place measured while it was in force:
    the number of observation times, the most rain and wind, and the range of
    temperature. An alert without a valid period has no readings.

    Whole days come from daily summaries and only the first and last day from
    the readings themselves, so a long alert costs a row a day. Periods are first
    cut to the time that the place has readings for."""
    day_seconds = 86400
    timed = obs.where(F.col("current.dt").isNotNull())
    measures = {"max_rain": F.max, "max_gust": F.max, "min_temp": F.min, "max_temp": F.max}
    again = [how(name).alias(name) for name, how in measures.items()]
    rain, gust, temp = (clean_double(c) for c in (one_hour("current.rain"), F.col("current.wind_gust"), F.col("current.temp")))
    readings = (timed.groupBy("capital", F.col("current.dt").alias("dt"))
                .agg(F.max(rain).alias("max_rain"), F.max(gust).alias("max_gust"), F.min(temp).alias("min_temp"), F.max(temp).alias("max_temp"))
                .withColumns({"day": F.floor(F.col("dt") / day_seconds), "readings": F.lit(1).cast("bigint")}))
    days = readings.groupBy("capital", "day").agg(F.sum("readings").alias("readings"), *again)
    covered = readings.groupBy("capital").agg(F.min("dt").alias("first"), F.max("dt").alias("last"))

    alerts = alert_identities(timed.withColumn("alerts", F.filter("alerts", lambda a: a.isNotNull())))
    inside = (alerts.where("start < end").join(covered, "capital")
              .withColumns({"low": F.greatest("start", "first"), "high": F.least("end", F.col("last") + 1)}).where("low < high")
              .withColumn("day", F.explode(F.sequence(F.floor(F.col("low") / day_seconds), F.floor((F.col("high") - 1) / day_seconds)))))
    whole = (F.col("day") * day_seconds >= F.col("low")) & ((F.col("day") + 1) * day_seconds <= F.col("high"))
    found = [*ALERT_IDENTITY, "readings", *measures]
    by_day = inside.where(whole).join(days, ["capital", "day"]).select(*found)
    by_reading = inside.where(~whole).join(readings, ["capital", "day"]).where("dt >= low AND dt < high").select(*found)
    none = alerts.select("*", F.lit(0).cast("bigint").alias("readings"), *[F.lit(None).cast("double").alias(m) for m in measures])
    return none.unionByName(by_day).unionByName(by_reading).groupBy(*ALERT_IDENTITY).agg(F.sum("readings").alias("readings"), *again)
