"""From places to silver in one run: the chain that a scheduler starts.

Names are resolved before anything is requested, so a poll with an unknown place
sends no request. The responses of all other polls are fetched on executors and
written once. A poll is accepted if every place answered with status 200. The
bodies of accepted polls are stored as bronze lines, and the three silver tables
are built from one frozen batch of them. Nothing else of a rejected poll is kept
than the report of why it was rejected.

Who fetches is an argument. The caller gives the API key to the transport, e.g.
``partial(fetch_observations, transport=HttpTransport(key))``. Requests hold a
placeholder, so the key is in no table, path, plan or log."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbuslake import DEFAULT_TZ, SILVER_TABLES
from nimbuslake.functions import time as tm
from nimbuslake.operators.ingest import poll_requests
from nimbuslake.plans.incremental import IncrementalLoader
from nimbuslake.sources.bronze import bronze_sink, parse_payloads
from nimbuslake.sources.silver import silver_preview, silver_scan

log = logging.getLogger(__name__)

REJECTED_SCHEMA = "poll_id BIGINT, location_name STRING, reason STRING, status_code INT, body STRING"


class RejectedPolls(RuntimeError):
    """Raised in strict mode, with the reasons of the first rejected polls."""


@dataclass
class PollRun:
    """What one run stored."""
    loader: IncrementalLoader
    run_id: str
    rejected: DataFrame  #: ``REJECTED_SCHEMA``: the places that got a poll rejected

    def report(self) -> DataFrame:
        """Rows appended per silver table and partition."""
        return self.loader.report([self.run_id])

    def preview(self, table: str, n: int = 20) -> DataFrame:
        """The first rows of a silver table."""
        return silver_preview(silver_scan(self.loader.spark, self.loader.silver_root, table), n)

    def log(self, n: int = 5) -> None:
        """Log the first rejected places, how many entries had no observation
        time, and the first rows of each table."""
        for r in self.rejected.orderBy("poll_id", "location_name").limit(n).collect():
            log.warning("%s", described(r))
        log.info("entries without an observation time: %d", self.loader.outcome(self.run_id)["null_dt_rows"])
        for table in SILVER_TABLES:
            for r in self.preview(table, n).collect():
                log.info("%s: %s", table, r)


def described(r) -> str:
    return f"poll {r.poll_id} rejected, {r.location_name}: {r.reason}, status {r.status_code}, body {(r.body or '')[:300]!r}"


def poll_to_silver(polls: DataFrame, locations: DataFrame, fetch: Callable[[DataFrame], DataFrame], lake: str,
                   strict: bool = False, tz: str = DEFAULT_TZ) -> PollRun:
    """Poll every place of ``polls`` (poll_id, location_name) and append what
    accepted polls return to the lake at ``lake`` (folders ``bronze``,
    ``silver``, ``state``, and ``responses`` with a folder for each run).

    ``fetch`` takes requests (poll_id, location_name, location_id, url) and adds
    requested_at, status_code and body. With ``strict``, an unknown place fails
    the run before any request, a failed request before anything is stored."""
    spark = polls.sparkSession
    loader = IncrementalLoader(spark, f"{lake}/silver", f"{lake}/state", tz)
    run = loader.files.new_folder(f"{lake}/responses")

    def fail_if(bad: DataFrame) -> None:
        if strict and (first := bad.orderBy("poll_id", "location_name").limit(5).collect()):
            raise RejectedPolls("; ".join(map(described, first)))

    planned = poll_requests(polls, locations)
    planned.write.parquet(f"{run}/planned")
    planned = spark.read.schema(planned.schema).parquet(f"{run}/planned")
    unknown = planned.where("url IS NULL").select(
        "poll_id", "location_name", F.lit("unknown place").alias("reason"), F.lit(None).cast("int").alias("status_code"),
        F.lit(None).cast("string").alias("body"))
    fail_if(unknown)

    fetched = fetch(planned.join(unknown.select("poll_id").distinct(), "poll_id", "left_anti"))
    fetched.write.parquet(f"{run}/fetched")
    fetched = spark.read.schema(fetched.schema).parquet(f"{run}/fetched")
    failed = fetched.where(~F.col("status_code").eqNullSafe(200)).select(
        "poll_id", "location_name", F.lit("failed request").alias("reason"), "status_code", "body")
    fail_if(failed)
    unknown.unionByName(failed).write.mode("append").parquet(f"{run}/rejected")

    accepted = fetched.join(failed.select("poll_id").distinct(), "poll_id", "left_anti").select(
        F.col("location_name").alias("capital"), tm.instant_local_date("requested_at", tz).alias("date"),
        F.col("requested_at").alias("landed_at"), F.coalesce("body", F.lit("")).alias("content"))
    bronze_sink(accepted, f"{lake}/bronze")
    run_id = loader.append(parse_payloads(accepted))
    return PollRun(loader, run_id, spark.read.schema(REJECTED_SCHEMA).parquet(f"{run}/rejected"))
