"""From the place registry to stored API responses.

The registry is joined to requests, each place gets its request URL, requests
run on executors through an injected transport, polls are accepted all or
nothing, and accepted bodies become bronze lines. The API key is added only
inside the transport: it is in no column, path, plan or report."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbuslake import DEFAULT_TZ
from nimbuslake.functions import time as tm
from nimbuslake.functions.shipping import ship_by_value
from nimbuslake.sources.bronze import single_line

BASE_URL = "https://weather.invalid/data/3.0/onecall?"
KEY_PLACEHOLDER = "{API_KEY}"
# Response blocks left out of every request, in the order the API expects them.
EXCLUDED_BLOCKS = "hourly,daily,minutely"
UNITS = "metric"
LANGUAGE = "pt_br"


def plain_decimal(x: float | None) -> str | None:
    """Shortest digits that read back as the same double, never with an exponent,
    at least one digit after the point."""
    if x is None or pd.isna(x):
        return None
    s = format(Decimal(repr(float(x))), "f")
    return s if "." in s else s + ".0"


@F.pandas_udf(T.StringType())
def coordinate_text(s: pd.Series) -> pd.Series:
    return s.map(plain_decimal, na_action="ignore")


def request_urls(locations: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """One request URL per registry row with both coordinates; the key is a placeholder."""
    rows = locations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    url = F.concat(
        F.lit(base_url), F.lit("lat="), coordinate_text("latitude"), F.lit("&lon="), coordinate_text("longitude"),
        F.lit(f"&exclude={EXCLUDED_BLOCKS}&appid={KEY_PLACEHOLDER}&units={UNITS}&lang={LANGUAGE}"),
    )
    return rows.select("location_id", "name", url.alias("url"))


def resolve_locations(names: DataFrame, locations: DataFrame) -> DataFrame:
    """Each requested ``location_name`` with its registry rows, matched byte for byte.

    A name with several registry rows gives one row per match; an unknown
    name one row with NULL id and coordinates."""
    reg = locations.select(F.col("name").alias("location_name"), "location_id", "latitude", "longitude")
    return names.select("location_name").distinct().join(reg, "location_name", "left")


def unknown_names(names: DataFrame, locations: DataFrame) -> DataFrame:
    reg = locations.select(F.col("name").alias("location_name")).distinct()
    return names.select("location_name").distinct().join(reg, "location_name", "left_anti")


def require_known(names: DataFrame, locations: DataFrame) -> None:
    """Strict mode: fail before any request if a name is not in the registry."""
    bad = [r["location_name"] for r in unknown_names(names, locations).limit(10).collect()]
    if bad:
        raise KeyError(f"places not in the registry: {bad}")


class HttpTransport:
    """Sends one GET per URL with a timeout, adding the key to the URL itself.

    A transport error or timeout gives a NULL status and body. Should the API
    repeat the key in its answer, the placeholder takes its place there."""

    def __init__(self, api_key: str = "", timeout: float = 10.0):
        self.api_key = api_key
        self.timeout = timeout

    def __repr__(self) -> str:
        return f"HttpTransport(timeout={self.timeout})"

    def _text(self, response) -> str:
        text = response.read().decode("utf-8", errors="replace")
        return text.replace(self.api_key, KEY_PLACEHOLDER) if self.api_key else text

    def __call__(self, url: str) -> tuple[int | None, str | None, int | None]:
        start = time.monotonic()
        try:
            with urllib.request.urlopen(url.replace(KEY_PLACEHOLDER, self.api_key), timeout=self.timeout) as r:
                return r.status, self._text(r), int((time.monotonic() - start) * 1000)
        except urllib.error.HTTPError as e:
            return e.code, self._text(e), int((time.monotonic() - start) * 1000)
        except Exception:
            return None, None, None


FETCHED = "requested_at TIMESTAMP, status_code INT, latency_ms INT, body STRING"


def fetch_observations(requests: DataFrame, transport, parallelism: int = 8) -> DataFrame:
    """Run one request per row of ``requests``, which has a ``url``, on executors.

    Its columns stay beside what came back: ``requested_at``, ``status_code``,
    ``latency_ms`` and ``body``. ``parallelism`` partitions bound how many
    requests run at once. The result should be written out before it is used
    twice, or Spark would fetch again."""
    def run(batches):
        for pdf in batches:
            when, found = [], []
            for url in pdf["url"]:
                when.append(pd.Timestamp.now(tz="UTC"))
                found.append(transport(url))
            status, body, latency = zip(*found, strict=True) if found else ((), (), ())
            yield pdf.assign(requested_at=pd.Series(when, dtype="datetime64[us, UTC]"), status_code=pd.array(status, "Int32"),
                             latency_ms=pd.array(latency, "Int32"), body=list(body))
    schema = T.StructType(requests.schema.fields + T.StructType.fromDDL(FETCHED).fields)
    return requests.repartition(parallelism).mapInPandas(run, schema)


def poll_requests(polls: DataFrame, locations: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """What each poll asks for: (poll_id, location_name, location_id, url), one
    row per distinct name. A name stands for the registry row of exactly that
    name with both coordinates, the one added last (greatest id) if there are
    several. Without one, id and url are NULL."""
    urls = request_urls(locations, base_url)
    newest = urls.groupBy(F.col("name").alias("location_name")).agg(F.max(F.struct("location_id", "url")).alias("r"))
    return (polls.select("poll_id", "location_name").distinct().join(newest, "location_name", "left")
            .select("poll_id", "location_name", "r.location_id", "r.url"))


def replayed(requests: DataFrame, recorded: DataFrame) -> DataFrame:
    """Answers ``requests`` from recorded calls instead of the API: the last one
    (greatest ``call_id``) of the same poll with exactly the same URL. A request
    nobody recorded gets no status, like one that timed out."""
    last = recorded.groupBy("poll_id", "url").agg(
        F.max_by(F.struct("requested_at", "status_code", "body"), "call_id").alias("r"))
    return (requests.join(last, ["poll_id", "url"], "left")
            .select(*requests.columns, "r.requested_at", F.col("r.status_code").cast("int").alias("status_code"),
                    F.lit(None).cast("int").alias("latency_ms"), "r.body"))


def status_gate(responses: DataFrame) -> DataFrame:
    """Adds ``accepted``: true when every response of the row's poll has status exactly 200."""
    polls = responses.groupBy("poll_id").agg(
        F.bool_and(F.coalesce(F.col("status_code") == 200, F.lit(False))).alias("accepted"))
    return responses.join(polls, "poll_id")


def rejected_polls(responses: DataFrame) -> DataFrame:
    """The failing responses of each rejected poll (status and body), one row each."""
    return responses.where(~F.col("status_code").eqNullSafe(200)).select(
        "poll_id", *[c for c in ("response_id",) if c in responses.columns], "location_name", "status_code", "body")


def require_all_accepted(responses: DataFrame) -> None:
    """Strict mode: fail the job if any poll is rejected, with status and body
    of the first failing responses."""
    bad = rejected_polls(responses).orderBy("poll_id", "location_name").limit(5).collect()
    if bad:
        raise RuntimeError("rejected polls: " + "; ".join(
            f"poll {r.poll_id}, {r.location_name}: status {r.status_code}, body {(r.body or '')[:300]!r}" for r in bad))


def accepted_bronze_lines(responses: DataFrame, locations: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Responses of polls whose every call returned 200 for a registry name,
    as bronze lines: response_id, capital, date (local landing date), line."""
    known = locations.select(F.col("name").alias("location_name")).distinct()
    flagged = responses.join(known.withColumn("_known", F.lit(True)), "location_name", "left")
    ok = F.coalesce(F.col("status_code") == 200, F.lit(False)) & F.col("_known").isNotNull()
    polls = flagged.groupBy("poll_id").agg(F.bool_and(ok).alias("_accepted"))
    accepted = flagged.join(polls.where("_accepted").select("poll_id"), "poll_id", "left_semi")
    return accepted.select("response_id", F.col("location_name").alias("capital"),
                           tm.instant_local_date("requested_at", tz).alias("date"),
                           single_line("body").alias("line"))


def sent_url_audit(calls: DataFrame, locations: DataFrame) -> DataFrame:
    """Each call with a ``verdict`` on its URL and whether it wrote out an API key.

    The verdict is 'unknown place' if no registry row with coordinates has
    exactly the requested name, 'match' if one of them gives the URL, the key
    aside, and else 'differs'. The key is what stands between the first
    ``appid=`` and the next ``&``. It is masked before anything is compared, so
    no result holds it."""
    around = "(?s)^(.*?appid=)([^&]*)(.*)$"
    before, key, after = (F.regexp_extract("url", around, k) for k in (1, 2, 3))
    parts = before != ""
    masked = F.when(parts, F.concat(before, F.lit(KEY_PLACEHOLDER), after)).otherwise(F.col("url"))
    expected = request_urls(locations).groupBy(F.col("name").alias("location_name")).agg(F.collect_set("url").alias("_expected"))
    audited = calls.select("call_id", "location_name", masked.alias("_masked"), (parts & ~key.isin("", KEY_PLACEHOLDER)).alias("key_exposed"))
    verdict = (F.when(F.col("_expected").isNull(), "unknown place").when(F.array_contains("_expected", F.col("_masked")), "match")
               .otherwise("differs"))
    return audited.join(expected, "location_name", "left").select("call_id", "location_name", verdict.alias("verdict"), "key_exposed")


ship_by_value(__name__)
