"""Data-quality checks and reports over bronze files, observations, polls and the registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuslake import DEFAULT_TZ
from nimbuslake.functions import time as tm
from nimbuslake.functions.readings import is_finite_number
from nimbuslake.operators.dedup import distinct_rows, row_digest
from nimbuslake.operators.sequence import with_previous
from nimbuslake.schemas import CURRENT_FIELDS, PAYLOAD_ARRAY_SCHEMA, PAYLOAD_FIELDS
from nimbuslake.sources.bronze import is_whole_json, single_line

_STR_MAP = "map<string,string>"


def quarantine_reasons(files: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for a good file, else ``unparsable`` or ``no_observation``.

    A good file is an object or a non-empty array of objects in which every
    object carries an integral, non-NULL ``current.dt``."""
    line = single_line("content")
    parsed = F.from_json(line, PAYLOAD_ARRAY_SCHEMA)
    first = F.substring(F.ltrim(line), 1, 1)
    no_obs = (
        ~first.isin("{", "[") | parsed.isNull() | (F.size(parsed) == 0)
        | F.exists(parsed, lambda p: p.isNull() | p.getField("current").getField("dt").isNull())
    )
    reason = (F.when(~is_whole_json(line), F.lit("unparsable"))
              .when(no_obs, F.lit("no_observation")))
    return files.withColumn("reason", reason)


def bronze_quarantine(files: DataFrame) -> DataFrame:
    """Landed files that cannot yield an observation, with the reason and content unchanged."""
    return quarantine_reasons(files).where(F.col("reason").isNotNull()).select(
        "path", "capital", "date", "reason", "content")


def bronze_good_files(files: DataFrame) -> DataFrame:
    """The files that pass the quarantine, unchanged."""
    return quarantine_reasons(files).where(F.col("reason").isNull()).drop("reason")


def schema_drift(files: DataFrame) -> DataFrame:
    """JSON keys that landed files carry but the payload schema does not declare.

    Each top-level object, or each element of a top-level array, is read as a
    lenient key map (NaN allowed); text that is not valid JSON yields no
    object, so it contributes no keys. Keys inside ``current`` are named
    ``current.key``. Only keys are parsed, never the whole payload."""
    line = single_line("content")
    first = F.substring(F.ltrim(line), 1, 1)
    objects = (F.when(first == "{", F.array(line))
               .when(first == "[", F.from_json(line, "array<string>")))
    obj = files.where(is_whole_json(line)).select("path", "landed_at", F.explode(objects).alias("_o"))
    obj = obj.withColumn("_m", F.from_json("_o", _STR_MAP)).where(F.col("_m").isNotNull())
    top = obj.select("path", "landed_at", F.explode(F.map_keys("_m")).alias("k"))
    top = top.where(~F.col("k").isin(*PAYLOAD_FIELDS)).select("path", "landed_at", F.col("k").alias("key_path"))
    cur = obj.select("path", "landed_at",
                     F.explode(F.map_keys(F.from_json(F.col("_m")["current"], _STR_MAP))).alias("k"))
    cur = cur.where(~F.col("k").isin(*CURRENT_FIELDS)).select(
        "path", "landed_at", F.concat(F.lit("current."), F.col("k")).alias("key_path"))
    return (top.unionByName(cur).groupBy("key_path")
            .agg(F.countDistinct("path").alias("files"), F.min("landed_at").alias("first_landed_at")))


def missing_dt_report(obs: DataFrame) -> DataFrame:
    """Rows per place and landing date that carry no observation time."""
    return (obs.where(F.col("current.dt").isNull()).groupBy("capital", "date")
            .agg(F.count(F.lit(1)).alias("rows")))


def registry_issues(locations: DataFrame) -> DataFrame:
    """One row per registry row and issue: missing or impossible coordinates,
    missing zone, or a name shared with another row."""
    lat, lon = F.col("latitude"), F.col("longitude")
    dup_names = locations.groupBy("name").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    flagged = locations.join(dup_names, "name", "left")
    issues = F.array(
        F.when(lat.isNull() | lon.isNull(), F.lit("missing_coordinates")),
        F.when(~lat.between(-90, 90) | ~lon.between(-180, 180), F.lit("out_of_range")),
        F.when(F.col("tz_name").isNull(), F.lit("missing_zone")),
        F.when(F.col("_n").isNotNull(), F.lit("duplicate_name")),
    )
    return flagged.select("location_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))


def _trimmed_lower(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unknown_capitals(obs: DataFrame, locations: DataFrame) -> DataFrame:
    """Place names in observations with no exact registry match, with a likely
    intended registry name (same text after trimming and lower-casing)."""
    counts = obs.groupBy("capital").agg(F.count(F.lit(1)).alias("rows"))
    names = locations.select(F.col("name")).distinct()
    unknown = counts.join(names, counts["capital"] == names["name"], "left_anti")
    norm = names.select("name", _trimmed_lower(F.col("name")).alias("_k"))
    near = (unknown.withColumn("_k", _trimmed_lower(F.col("capital")))
            .join(norm, "_k", "left")
            .groupBy("capital", "rows").agg(F.min("name").alias("near_name")))
    return near.select("capital", "rows", "near_name")


def climate_range_checks(obs: DataFrame) -> DataFrame:
    """One row per observation and failed plausibility check, before zero-filling."""
    def c(field: str) -> Column:
        return F.col(f"current.{field}")

    temp, hum = c("temp"), c("humidity")
    checks = F.array(
        F.when(~is_finite_number(temp), F.lit("temp_missing")),
        F.when(is_finite_number(temp) & ~temp.between(-40, 60), F.lit("temp_range")),
        F.when(hum.isNull(), F.lit("humidity_missing")),
        F.when(hum.isNotNull() & ~hum.between(0, 100), F.lit("humidity_range")),
        F.when(c("pressure").isNotNull() & ~c("pressure").between(870, 1090), F.lit("pressure_range")),
        F.when(c("wind_speed") < 0, F.lit("wind_negative")),
        F.when(c("uvi") < 0, F.lit("uvi_negative")),
        F.when(c("clouds").isNotNull() & ~c("clouds").between(0, 100), F.lit("clouds_range")),
    )
    return (obs.where(c("dt").isNotNull())
            .select("capital", c("dt").alias("dt"), F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("check")))


def duplicate_observations(obs: DataFrame) -> DataFrame:
    """Groups of rows identical in every column (NULL = NULL, NaN = NaN), with their size."""
    rows = obs.select("capital", F.col("current.dt").alias("dt"), "landed_at", row_digest(obs).alias("_digest"))
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("_digest")


def dedup_observations(obs: DataFrame) -> DataFrame:
    """One row per distinct stored row. Copies collapse before the shuffle, so a
    row repeated millions of times costs one row per task."""
    return obs.dropDuplicates()


def dropped_copies(obs: DataFrame) -> int:
    """How many stored rows the deduplication removes (for the run report)."""
    return obs.groupBy(row_digest(obs)).agg((F.count(F.lit(1)) - 1).alias("n")).agg(F.sum("n")).first()[0] or 0


def duplicate_contents(files: DataFrame) -> DataFrame:
    """Groups of landed files whose content is identical, found by SHA-256 digests,
    so contents aren't shuffled."""
    groups = files.groupBy(F.sha2("content", 256)).agg(
        F.count(F.lit(1)).alias("files"),
        F.min(F.struct("landed_at", "path")).getField("path").alias("first_path"),
        F.countDistinct("capital").alias("capitals"),
    )
    return groups.where("files > 1").select("first_path", "files", "capitals")


def late_arrivals(obs: DataFrame, max_lag_seconds: int = 3600, tz: str = DEFAULT_TZ) -> DataFrame:
    """Observations that landed more than ``max_lag_seconds`` after they were observed."""
    dtc = F.col("current.dt")
    lag = tm.instant_epoch_seconds("landed_at") - dtc
    return (obs.where(dtc.isNotNull()).withColumn("lag_seconds", lag)
            .where(tm.landed_later_than(dtc, max_lag_seconds))
            .select("capital", dtc.alias("dt"), "landed_at", "lag_seconds",
                    (F.col("date") != tm.local_day(dtc, tz)).alias("date_mismatch")))


def data_freshness(obs: DataFrame, as_of: int) -> DataFrame:
    """Per place, its latest observation time not after ``as_of`` and how old it is."""
    dtc = F.col("current.dt")
    return (obs.groupBy("capital").agg(
        F.max(F.when(dtc <= as_of, dtc)).alias("latest_dt"), F.count(F.lit(1)).alias("rows"))
        .select("capital", "latest_dt", (F.lit(as_of) - F.col("latest_dt")).alias("lag_seconds"), "rows"))


def observation_gaps(obs: DataFrame, min_gap_seconds: int = 10800) -> DataFrame:
    """Stretches longer than ``min_gap_seconds`` between consecutive distinct observation times of a place."""
    points = obs.where(F.col("current.dt").isNotNull()).select("capital", F.col("current.dt").alias("dt")).distinct()
    prev = with_previous(points, ["capital"], "dt", [])
    return (prev.where(F.col("prev_dt").isNotNull() & ((F.col("dt") - F.col("prev_dt")) > min_gap_seconds))
            .select("capital", F.col("prev_dt").alias("gap_start"), F.col("dt").alias("gap_end"),
                    (F.col("dt") - F.col("prev_dt")).alias("gap_seconds")))


def run_log_audit(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """Issues per run in a load's run log: retried, failed_final, partial_write,
    unfinished, no_mark and missing (a run id absent between the first and last)."""
    attempts = runs.dropDuplicates(["run_id", "attempt"])
    needed = F.array(F.lit("climate"), F.lit("weather"), F.lit("alert"))
    partial = ((F.col("status") == "failed") & (F.size(F.coalesce("tables_done", F.array())) > 0)
               & (F.size(F.array_except(needed, F.coalesce("tables_done", F.array().cast("array<string>")))) > 0))
    per_run = attempts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.max_by(F.struct("status", "last_ingestion_at"), F.col("attempt")).alias("_last"),
        F.max(partial.cast("int")).alias("_partial"),
        F.max(((F.col("status") == "running") | F.col("finished_at").isNull()).cast("int")).alias("_unfinished"),
    )
    issues = F.array(
        F.when(F.col("_attempts") > 1, F.lit("retried")),
        F.when(F.col("_last.status") == "failed", F.lit("failed_final")),
        F.when(F.col("_partial") == 1, F.lit("partial_write")),
        F.when(F.col("_unfinished") == 1, F.lit("unfinished")),
        F.when(F.col("_last.last_ingestion_at").isNull(), F.lit("no_mark")),
    )
    found = per_run.select("run_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
    bounds = attempts.agg(F.min("run_id").alias("lo"), F.max("run_id").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return found
    ids = spark.range(int(bounds["lo"]), int(bounds["hi"]) + 1).select(F.col("id").alias("run_id"))
    missing = (ids.join(attempts.select("run_id").distinct(), "run_id", "left_anti")
               .select("run_id", F.lit("missing").alias("issue")))
    return found.unionByName(missing)


def poll_failure_summary(polls: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Failed calls (status other than 200, timeouts included) per local day and status."""
    failed = polls.where(~F.col("status_code").eqNullSafe(200))
    status = F.coalesce(F.col("status_code").cast("string"), F.lit("timeout"))
    return (failed.select(tm.instant_local_date("requested_at", tz).alias("day"), status.alias("status"),
                          "poll_id", "location_name")
            .groupBy("day", "status").agg(F.count(F.lit(1)).alias("failed_calls"),
                                          F.countDistinct("poll_id").alias("failed_polls"),
                                          F.countDistinct("location_name").alias("places")))


def poll_blockers(calls: DataFrame) -> DataFrame:
    """Per place: the polls that it took part in, those in which it failed, those
    that were rejected for its failure alone, and since when it has only failed.

    One failing place rejects a whole poll. A place's last call in a poll counts."""
    last = F.max_by(F.struct("status_code", "requested_at"), "call_id")
    outcomes = (calls.groupBy("poll_id", "location_name").agg(last.alias("call"))
                .select("poll_id", "location_name", F.col("call.requested_at").alias("at"),
                        F.coalesce(F.col("call.status_code") == 200, F.lit(False)).alias("ok")))
    places = outcomes.groupBy("location_name").agg(
        F.count(F.lit(1)).alias("polls"), F.count_if(~F.col("ok")).alias("failed_polls"),
        F.max(F.when(F.col("ok"), F.col("at"))).alias("last_success"))
    failures = outcomes.where(~F.col("ok"))
    alone = (failures.groupBy("poll_id").agg(F.count(F.lit(1)).alias("n"), F.min("location_name").alias("location_name"))
             .where("n = 1").groupBy("location_name").agg(F.count(F.lit(1)).alias("blocked_alone")))
    since = (failures.join(places, "location_name").where("last_success IS NULL OR at > last_success")
             .groupBy("location_name").agg(F.min("at").alias("failing_since")))
    return (places.join(alone, "location_name", "left").join(since, "location_name", "left")
            .select("location_name", "polls", "failed_polls", F.coalesce("blocked_alone", F.lit(0)).alias("blocked_alone"),
                    "failing_since"))


def nearest_rank(value: str, q: float) -> Column:
    """Smallest value v such that at least ``q`` of the group's values are <= v."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {value})")


def poll_latency_stats(polls: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Calls, timeouts, mean and 95th-percentile latency per place and local day."""
    return (polls.withColumn("day", tm.instant_local_date("requested_at", tz))
            .groupBy("location_name", "day").agg(
                F.count(F.lit(1)).alias("calls"),
                F.count(F.when(F.col("status_code").isNull(), 1)).alias("timeouts"),
                F.avg("latency_ms").alias("avg_latency_ms"),
                nearest_rank("latency_ms", 0.95).cast("int").alias("p95_latency_ms")))


def fetch_delay_percentiles(obs: DataFrame) -> DataFrame:
    """Per place: distinct observations and the delay from observation to landing (p50, p95, max)."""
    rows = distinct_rows(obs.where(F.col("current.dt").isNotNull()), ["capital", "landed_at", F.col("current.dt").alias("dt")])
    d = rows.select("capital", (tm.instant_epoch_seconds("landed_at") - F.col("dt")).alias("delay"))
    return d.groupBy("capital").agg(
        F.count(F.lit(1)).alias("observations"),
        nearest_rank("delay", 0.5).cast("bigint").alias("p50_delay"),
        nearest_rank("delay", 0.95).cast("bigint").alias("p95_delay"),
        F.max("delay").alias("max_delay"))


def run_duration_stats(runs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local day of the attempt start: attempts, runs, failures, rows read by
    successful attempts and the 95th-percentile duration of finished attempts."""
    attempts = runs.dropDuplicates(["run_id", "attempt"])
    secs = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000)
    return (attempts.withColumn("day", tm.instant_local_date("started_at", tz))
            .withColumn("duration_seconds", secs)
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("attempts"), F.countDistinct("run_id").alias("runs"),
                F.count(F.when(F.col("status") == "failed", 1)).alias("failed_attempts"),
                F.sum(F.when(F.col("status") == "success", F.col("rows_read"))).alias("rows_read"),
                nearest_rank("duration_seconds", 0.95).alias("p95_duration_seconds")))


def bronze_observation_reconciliation(files: DataFrame, obs: DataFrame) -> DataFrame:
    """Per place and landing date: landed files, observations they parse into
    (NULL-dt and unparsable ones included, as the reader yields them) and rows in
    the observation store, so a load that lost or repeated rows stands out."""
    from nimbuslake.sources.bronze import parse_payloads
    parsed = parse_payloads(files.select("path", "capital", "date", "content"), "content")
    bronze = parsed.groupBy("capital", "date").agg(
        F.countDistinct("path").alias("bronze_files"), F.count(F.lit(1)).alias("bronze_rows"))
    stored = obs.groupBy("capital", "date").agg(F.count(F.lit(1)).alias("observation_rows"))
    j = bronze.join(stored, ["capital", "date"], "full_outer").na.fill(0, ["bronze_files", "bronze_rows", "observation_rows"])
    return j.select("capital", "date", "bronze_files", "bronze_rows", "observation_rows",
                    (F.col("observation_rows") - F.col("bronze_rows")).alias("difference"))
