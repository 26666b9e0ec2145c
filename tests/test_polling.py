"""The chain from place names to silver, with recorded or made-up answers."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from nimbuslake.operators import ingest as ing
from nimbuslake.plans import report_jobs
from nimbuslake.plans.polling import poll_to_silver
from nimbuslake.sources import tables


def by_hand(calls, places):
    """Rows per table and partition, one poll after another."""
    urls = {r.name: r.url for r in sorted(places, key=lambda r: r.location_id)}
    polls, answers = defaultdict(set), {}
    for c in sorted(calls, key=lambda c: c.call_id):
        polls[c.poll_id].add(c.location_name)
        answers[c.poll_id, c.url] = c
    out = Counter()
    for poll, names in polls.items():
        got = [(n, answers.get((poll, urls.get(n)))) for n in names]
        if not all(c is not None and c.status_code == 200 for _, c in got):
            continue
        for name, c in got:
            try:
                body = json.loads(c.body or "")
            except ValueError:
                continue
            for entry in body if isinstance(body, list) else [body]:
                epoch = (entry.get("current") or {}).get("dt")
                if isinstance(epoch, int):
                    local = dt.datetime.fromtimestamp(epoch, dt.timezone(dt.timedelta(hours=-3)))
                    key = (name, local.date(), local.hour)
                    out.update([("climate", *key), ("weather", *key), *[("alert", *key)] * len(entry.get("alerts") or [])])
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recorded_polls(spark, scale):
    from tests.conftest import data_root
    folder = str(data_root() / scale)
    got = Counter({tuple(r)[:4]: r.rows for r in report_jobs.poll_to_silver(spark, folder).collect()})
    places = ing.request_urls(tables.locations(spark, folder)).collect()
    assert got == by_hand(tables.recorded_calls(spark, folder).collect(), places) and got


class MadeUpApi:
    """Answers for the test: one place fails, and the key must arrive with each request."""

    def __call__(self, url):
        if "lat=9.0" in url:
            return 503, "busy", 1
        return 200, json.dumps([{"current": {"dt": 1773154800}, "alerts": [{"event": "x"}]}, {"current": {}}]), 1


def test_key_is_in_no_answer(monkeypatch):
    import io
    import urllib.request
    asked = []

    class Answer(io.BytesIO):
        status = 200

    def answer(url, timeout):
        asked.append(url)
        return Answer(f"you asked for {url}".encode())

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    transport = ing.HttpTransport("made-up-key")
    status, body, _ = transport("https://weather.invalid/?appid={API_KEY}&x")
    assert asked == ["https://weather.invalid/?appid=made-up-key&x"] and status == 200
    assert body == "you asked for https://weather.invalid/?appid={API_KEY}&x" and "made-up-key" not in repr(transport)


def test_fetched_responses_pass_the_gate(spark, sample_dir):
    fetched = report_jobs.fetch_observations(spark, sample_dir, MadeUpApi())
    assert {r.accepted for r in ing.status_gate(fetched).collect()} == {True}
    assert ing.accepted_bronze_lines(fetched, tables.locations(spark, sample_dir)).count() == fetched.count()


def test_strict_jobs_fail(spark, odd_dir):
    with pytest.raises(KeyError):
        report_jobs.resolve_locations(spark, odd_dir, strict=True)
    with pytest.raises(RuntimeError, match="status .*body"):
        report_jobs.status_gate(spark, odd_dir, strict=True)
