"""Report, analytics and registry jobs, each ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the lake's tables as Parquet files."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuslake import DEFAULT_TZ
from nimbuslake.operators import alerts as al
from nimbuslake.operators import analytics as an
from nimbuslake.operators import approx as ap
from nimbuslake.operators import geo
from nimbuslake.operators import ingest as ing
from nimbuslake.operators import quality as q
from nimbuslake.plans import polling
from nimbuslake.sources import tables
from nimbuslake.sources.bronze import bronze_sink, flatten_observation
from nimbuslake.sources.storage import new_work_dir

log = logging.getLogger(__name__)

# Instants used by the example reports (epoch seconds).
END_OF_PERIOD = 1774926000      # 2026-03-31 00:00:00 local
MID_PERIOD = 1773586800         # 2026-03-15 12:00:00 local
FORECAST_SPLIT = 1773975600     # 2026-03-20 00:00:00 local


def _obs(spark, d):
    return tables.observations(spark, d)


# ---- ingest --------------------------------------------------------------------------

def resolve_locations(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Requested place names matched to registry rows; unknown names keep NULL
    coordinates or, if ``strict``, fail the job."""
    names, registry = tables.poll_responses(spark, tables_dir), tables.locations(spark, tables_dir)
    if strict:
        ing.require_known(names, registry)
    return ing.resolve_locations(names, registry)


def request_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather API request URL of every registry place with coordinates."""
    return ing.request_urls(tables.locations(spark, tables_dir))


def fetch_observations(spark: SparkSession, tables_dir: str, transport=None, api_key: str = "", poll_id: int = 1) -> DataFrame:
    """Request current weather for every registry place on executors, as one
    poll, and keep status and body in the form that ``status_gate`` takes.

    The responses are written once, so using the result twice does not repeat the requests."""
    transport = transport or ing.HttpTransport(api_key, timeout=5.0)
    requests = ing.request_urls(tables.locations(spark, tables_dir)).select(
        F.col("location_id").alias("response_id"), F.lit(poll_id).cast("bigint").alias("poll_id"),
        F.col("name").alias("location_name"), "location_id", "url")
    fetched = ing.fetch_observations(requests, transport)
    path = new_work_dir(spark, "responses")
    fetched.write.parquet(path)
    return spark.read.schema(fetched.schema).parquet(path)


def status_gate(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Each API response flagged with whether its whole poll succeeded. Failing
    responses are written to a table of their own, statuses and bodies included;
    if ``strict``, any of them fails the job."""
    responses = tables.poll_responses(spark, tables_dir)
    if strict:
        ing.require_all_accepted(responses)
    ing.rejected_polls(responses).write.parquet(new_work_dir(spark, "rejected-polls"))
    gated = ing.status_gate(responses)
    return gated.select("response_id", "poll_id", "accepted", "status_code")


def bronze_ingest(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Store the bodies of fully successful polls for registry places as bronze lines.

    Returns the stored rows; reading the bronze folder back as text gives the
    same (capital, date, line) rows."""
    lines = ing.accepted_bronze_lines(tables.poll_responses(spark, tables_dir), tables.locations(spark, tables_dir), tz)
    staged = new_work_dir(spark, "accepted")
    lines.write.parquet(staged)
    frozen = spark.read.schema("response_id BIGINT, capital STRING, date DATE, line STRING").parquet(staged)
    bronze_sink(frozen.select("capital", "date", F.col("line").alias("content")), new_work_dir(spark, "bronze"))
    return frozen


def poll_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.poll_failure_summary(tables.poll_responses(spark, tables_dir))


def poll_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.poll_latency_stats(tables.poll_responses(spark, tables_dir))


def poll_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places whose failing calls get whole polls rejected, and since when."""
    return q.poll_blockers(tables.recorded_calls(spark, tables_dir))


# ---- quality -------------------------------------------------------------------------

def bronze_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.bronze_quarantine(tables.bronze_files(spark, tables_dir))


def missing_dt_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.missing_dt_report(_obs(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.schema_drift(tables.bronze_files(spark, tables_dir))


def location_registry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.registry_issues(tables.locations(spark, tables_dir))


def unknown_capital_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.unknown_capitals(_obs(spark, tables_dir), tables.locations(spark, tables_dir))


def climate_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.climate_range_checks(_obs(spark, tables_dir))


def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.duplicate_observations(_obs(spark, tables_dir))


def duplicate_bronze_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.duplicate_contents(tables.bronze_files(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.late_arrivals(_obs(spark, tables_dir))


def observation_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored observation rows, in flat form. Logs how many copies were dropped."""
    obs = _obs(spark, tables_dir)
    log.info("copies dropped: %d", q.dropped_copies(obs))
    return flatten_observation(q.dedup_observations(obs))


def data_freshness(spark: SparkSession, tables_dir: str, as_of: int = END_OF_PERIOD) -> DataFrame:
    return q.data_freshness(_obs(spark, tables_dir), as_of)


def observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.observation_gaps(_obs(spark, tables_dir))


def run_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.run_log_audit(spark, tables.ingest_runs(spark, tables_dir))


def fetch_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.fetch_delay_percentiles(_obs(spark, tables_dir))


# ---- climate analytics ------------------------------------------------------------

def humidity_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.humidity_gap_fill(_obs(spark, tables_dir))


def climate_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.climate_rollup(_obs(spark, tables_dir))


def hourly_climate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.hourly_climate_stats(_obs(spark, tables_dir))


def daily_climate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.daily_climate_summary(_obs(spark, tables_dir))


def hottest_locations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.hottest_locations_daily(_obs(spark, tables_dir))


def condition_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.condition_frequency(_obs(spark, tables_dir))


def condition_severity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.condition_severity_daily(_obs(spark, tables_dir), tables.condition_codes(spark, tables_dir))


def condition_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.condition_transitions(_obs(spark, tables_dir))


def rolling_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.rolling_temperature(_obs(spark, tables_dir))


def temperature_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.temperature_anomaly(_obs(spark, tables_dir))


def daylight_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.daylight_length(_obs(spark, tables_dir))


def windiest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.windiest_observations(_obs(spark, tables_dir))


def fog_risk_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.fog_risk_daily(_obs(spark, tables_dir))


def rain_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.rain_spells(_obs(spark, tables_dir))


# ---- alerts ----------------------------------------------------------------------

def distinct_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.distinct_alerts(_obs(spark, tables_dir))


def alert_counts_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.alert_counts_by_event(_obs(spark, tables_dir))


def active_alerts_asof(spark: SparkSession, tables_dir: str, at: int = MID_PERIOD) -> DataFrame:
    return al.active_alerts_asof(_obs(spark, tables_dir), at)


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.alert_episodes(_obs(spark, tables_dir))


def tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.tag_frequency(_obs(spark, tables_dir))


def alert_sender_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.sender_normalization(_obs(spark, tables_dir))


def alert_text_search(spark: SparkSession, tables_dir: str, term: str = "alagamento") -> DataFrame:
    return al.alert_text_search(_obs(spark, tables_dir), term)


def alert_climate_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.alert_climate_asof(_obs(spark, tables_dir))


# ---- registry geometry -----------------------------------------------------------

def nearest_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.nearest_location(spark, tables.locations(spark, tables_dir))


def location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.location_clusters(spark, tables.locations(spark, tables_dir))


def neighbour_temperature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's daily mean temperature against that of its five nearest places."""
    return geo.neighbour_temperatures(spark, _obs(spark, tables_dir), tables.locations(spark, tables_dir))


# ---- estimates -------------------------------------------------------------------

def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.approx_temperature_quantiles(_obs(spark, tables_dir))


def approx_distinct_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.approx_distinct_alerts(_obs(spark, tables_dir))


def approx_heavy_capitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.heavy_capitals(_obs(spark, tables_dir))


# ---- learned models ---------------------------------------------------------------

def temperature_forecast(spark: SparkSession, tables_dir: str, split: int = FORECAST_SPLIT) -> DataFrame:
    from nimbuslake.operators import learning
    return learning.temperature_forecast(_obs(spark, tables_dir), split)


def rain_next_hour_classifier(spark: SparkSession, tables_dir: str, split: int = FORECAST_SPLIT) -> DataFrame:
    from nimbuslake.operators import learning
    return learning.rain_next_hour(_obs(spark, tables_dir), split)


def station_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    from nimbuslake.operators import learning
    return learning.station_anomalies(_obs(spark, tables_dir))


def climate_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from nimbuslake.operators import learning
    return learning.climate_profiles(_obs(spark, tables_dir), tables.locations(spark, tables_dir))


# ---- operational reports -------------------------------------------------------

def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, failures, rows read and p95 attempt duration per local day of the load's run log."""
    return q.run_duration_stats(tables.ingest_runs(spark, tables_dir))


def bronze_observation_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files and their parsed rows against the observation store, per place and landing date."""
    return q.bronze_observation_reconciliation(tables.bronze_files(spark, tables_dir), _obs(spark, tables_dir))


def expired_alerts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert elements still carried after their end, per place and local day."""
    return al.expired_alerts_report(_obs(spark, tables_dir))


def alert_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type: how long after their start alerts are first seen in observations."""
    return al.alert_arrival_delay(_obs(spark, tables_dir))


def alert_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert against what its place measured while it was in force."""
    return al.alert_verification(_obs(spark, tables_dir))


# ---- the whole chain -------------------------------------------------------------

def poll_to_silver(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """All recorded polls run again, from place names to silver tables, with the
    recorded calls in place of the API; rows appended per table and partition."""
    calls = tables.recorded_calls(spark, tables_dir)
    run = polling.poll_to_silver(calls, tables.locations(spark, tables_dir), partial(ing.replayed, recorded=calls),
                                 new_work_dir(spark, "lake"), strict)
    run.log()
    return run.report()


def sent_url_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recorded call: is its URL the registry's, and did it write out an API key?"""
    return ing.sent_url_audit(tables.recorded_calls(spark, tables_dir), tables.locations(spark, tables_dir))
