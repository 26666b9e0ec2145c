"""From registry to bronze: URLs, name resolution, fetching, the status gate."""

import pytest
from pyspark.sql import functions as F

from nimbuslake.operators import ingest as ing


def test_plain_decimal():
    assert ing.plain_decimal(-14.235) == "-14.235"
    assert ing.plain_decimal(-3.0) == "-3.0"
    assert ing.plain_decimal(-7.04e-05) == "-0.0000704"
    assert ing.plain_decimal(-136.8246435) == "-136.8246435"
    assert float(ing.plain_decimal(0.1 + 0.2)) == 0.1 + 0.2


def _registry(spark):
    return spark.createDataFrame(
        [(1, "Aguas_Frias", -22.3700125, -44.9200875), (2, "Porto_Azul", -8.4100375, -35.0600625),
         (3, "Porto_Azul", 1.0, 2.0), (4, "Sem_Coordenadas", None, 1.0)],
        "location_id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE")


def test_request_urls(spark):
    urls = {r.location_id: r.url for r in ing.request_urls(_registry(spark)).collect()}
    assert set(urls) == {1, 2, 3}
    assert urls[1] == ("https://weather.invalid/data/3.0/onecall?lat=-22.3700125&lon=-44.9200875"
                       "&exclude=hourly,daily,minutely&appid={API_KEY}&units=metric&lang=pt_br")


def test_resolve_and_strict_mode(spark):
    names = spark.createDataFrame([("Porto_Azul",), ("porto_azul",), ("Aguas_Frias",), ("Aguas_Frias",)], "location_name STRING")
    got = sorted((r.location_name, r.location_id) for r in ing.resolve_locations(names, _registry(spark)).collect())
    assert got == [("Aguas_Frias", 1), ("Porto_Azul", 2), ("Porto_Azul", 3), ("porto_azul", None)]
    with pytest.raises(KeyError):
        ing.require_known(names, _registry(spark))


def _responses(spark):
    # Made-up API responses for the test: poll 1 succeeds, poll 2 has a timeout, poll 3 an unknown name.
    rows = [(1, 1, "Aguas_Frias", 200, '{"a":\r\n1}'), (2, 1, "Porto_Azul", 200, "{}"), (3, 1, "Porto_Azul", 200, "{}"),
            (4, 2, "Aguas_Frias", 200, "{}"), (5, 2, "Porto_Azul", None, None),
            (6, 3, "Aguas_Frias", 200, "{}"), (7, 3, "Porto_Azul ", 200, "{}")]
    return (spark.createDataFrame(rows, "response_id BIGINT, poll_id BIGINT, location_name STRING, status_code INT, body STRING")
            .withColumn("requested_at", F.lit("2026-03-01 02:30:00").cast("timestamp")))


def test_status_gate_is_all_or_nothing(spark):
    gated = {r.response_id: r.accepted for r in ing.status_gate(_responses(spark)).collect()}
    assert gated == {1: True, 2: True, 3: True, 4: False, 5: False, 6: True, 7: True}
    rejected = ing.rejected_polls(_responses(spark)).collect()
    assert [(r.poll_id, r.response_id, r.status_code) for r in rejected] == [(2, 5, None)]
    with pytest.raises(RuntimeError):
        ing.require_all_accepted(_responses(spark))


def test_accepted_lines_need_known_names_and_200s(spark):
    lines = ing.accepted_bronze_lines(_responses(spark), _registry(spark)).collect()
    assert sorted(r.response_id for r in lines) == [1, 2, 3]
    first = [r for r in lines if r.response_id == 1][0]
    assert first.line == '{"a":  1}' and str(first.date) == "2026-02-28"


class EchoTransport:
    """Stands in for the weather API in tests: answers every URL with its own text."""

    def __call__(self, url):
        return (200, '{"url": "%s"}' % url.split("?")[1][:20], 5)


def test_fetch_runs_on_executors_with_injected_transport(spark):
    reqs = ing.request_urls(_registry(spark))
    out = ing.fetch_observations(reqs, EchoTransport(), parallelism=2).collect()
    assert sorted(r.location_id for r in out) == [1, 2, 3]
    assert all(r.status_code == 200 and "{API_KEY}" in r.url and r.body.startswith('{"url"') for r in out)
