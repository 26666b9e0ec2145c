"""Scalable operators checked against brute force on small inputs they build."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nimbuslake.functions.text import fold_accents_value, sender_key_value
from nimbuslake.operators import approx, geo
from nimbuslake.operators.sequence import asof_last, range_window_mean, with_previous, with_running
from nimbuslake.sources import tables

HOURS = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 400_000)), min_size=1, max_size=40,
                 unique=True)


@settings(max_examples=8, deadline=None)
@given(HOURS)
def test_previous_and_running_match_brute_force(spark, points):
    df = spark.createDataFrame([(k, t, float(t % 7)) for k, t in points], "k STRING, t BIGINT, v DOUBLE")
    prev = {(r.k, r.t): r.prev_t for r in with_previous(df, ["k"], "t", ["v"], bucket_seconds=50_000).collect()}
    run = {(r.k, r.t): r.s for r in with_running(df, ["k"], ["t"], "v", "s", bucket_seconds=50_000).collect()}
    mx = {(r.k, r.t): r.m for r in with_running(df, ["k"], ["t"], "v", "m", how="max", inclusive=False,
                                                bucket_seconds=50_000).collect()}
    for k, t in points:
        earlier = sorted(u for kk, u in points if kk == k and u < t)
        assert prev[(k, t)] == (earlier[-1] if earlier else None)
        assert run[(k, t)] == sum(float(u % 7) for u in earlier + [t])
        assert mx[(k, t)] == (max(float(u % 7) for u in earlier) if earlier else None)


@settings(max_examples=6, deadline=None)
@given(HOURS, st.lists(st.integers(0, 400_000), min_size=1, max_size=10))
def test_asof_and_range_mean_match_brute_force(spark, points, probes):
    df = spark.createDataFrame([(k, t, float(t % 11)) for k, t in points], "k STRING, t BIGINT, v DOUBLE")
    q = spark.createDataFrame([(k, p) for p in probes for k in ("a", "b")] + [("a", None)], "k STRING, qt BIGINT")
    got = {(r.k, r.qt): (r.asof_time, r.v) for r in asof_last(df, q, ["k"], "t", "qt", ["v"], 30_000).collect()}
    for k in ("a", "b"):
        for p in probes:
            before = [t for kk, t in points if kk == k and t <= p]
            best = max(before) if before else None
            assert got[(k, p)] == (best, float(best % 11) if best is not None else None)
    assert got[("a", None)] == (None, None)
    means = {(r.k, r.t): r.m for r in range_window_mean(df, ["k"], "t", "v", 10_800, "m", 20_000).collect()}
    for k, t in points:
        window = [float(u % 11) for kk, u in points if kk == k and t - 10_800 <= u <= t]
        assert math.isclose(means[(k, t)], sum(window) / len(window))


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_geo_matches_brute_force(spark):
    rnd = random.Random(3)
    pts = [(i, rnd.uniform(-30, 5), rnd.uniform(-70, -35)) for i in range(1, 41)]
    pts += [(41, pts[0][1], pts[0][2]), (42, pts[0][1], pts[0][2]), (43, None, 1.0), (44, 95.0, 1.0),
            (45, pts[5][1] + 0.1, pts[5][2]),
            # Across the antimeridian and around the pole, where a lat/lon grid would split neighbours.
            (46, 0.1, 179.99), (47, -0.1, -179.99), (48, 89.9, 10.0), (49, 89.9, -170.0), (50, -89.95, 0.0)]
    df = spark.createDataFrame(pts, "location_id BIGINT, latitude DOUBLE, longitude DOUBLE")
    valid = [(i, la, lo) for i, la, lo in pts if la is not None and -90 <= la <= 90]
    near = {r.location_id: (r.nearest_id, r.distance_km) for r in geo.nearest_location(spark, df).collect()}
    for i, la, lo in valid:
        best = min(((_haversine((la, lo), (b, c)), j) for j, b, c in valid if j != i))
        assert near[i][0] == best[1] and math.isclose(near[i][1], best[0], abs_tol=1e-9)
    comp = {r.location_id: (r.component_id, r.component_size) for r in geo.location_clusters(spark, df).collect()}
    parent = {i: i for i, *_ in valid}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a, b in valid:
        for j, c, d in valid:
            if i < j and _haversine((a, b), (c, d)) <= 50.0:
                ri, rj = find(i), find(j)
                parent[max(ri, rj)] = min(ri, rj)
    groups = {}
    for i, *_ in valid:
        groups.setdefault(find(i), []).append(i)
    for members in groups.values():
        for i in members:
            assert comp[i] == (min(members), len(members))


def test_estimates_within_bounds(spark, odd_dir):
    obs = tables.observations(spark, odd_dir)
    t = F.col("current.temp")
    exact = {}
    for r in obs.where(t.isNotNull() & ~F.isnan(t)).groupBy("capital").agg(F.sort_array(F.collect_list(t)).alias("v")).collect():
        exact[r.capital] = r.v
    for r in approx.approx_temperature_quantiles(obs).collect():
        vals = exact[r.capital]
        n = len(vals)
        assert r.observations == n
        for q, est in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert any(abs(p - math.ceil(q * n)) <= math.ceil(0.01 * n) for p in positions)
    total = obs.count()
    counts = {r.capital: r.n for r in obs.groupBy("capital").agg(F.count("*").alias("n")).collect()}
    heavy = {r.capital: r.approx_rows for r in approx.heavy_capitals(obs).collect()}
    for c, n in counts.items():
        if n >= 0.05 * total:
            assert c in heavy and abs(heavy[c] - n) <= 0.005 * total
        if n < 0.04 * total:
            assert c not in heavy


def test_text_normalisation():
    decomposed = "Serviço  Regional\n"
    assert sender_key_value("  " + decomposed) == sender_key_value("SERVIÇO REGIONAL") == "serviço regional"
    assert fold_accents_value("ALAGAMENTO em São Paulo") == fold_accents_value("alagamento em são paulo")


def test_null_keys_keep_their_carry_across_days(spark):
    from nimbuslake.operators.sequence import with_previous, with_running
    rows = spark.createDataFrame([(None, 10, 1), (None, 500_000, 2)], "k STRING, t BIGINT, v INT")
    assert [r.prev_v for r in with_previous(rows, ["k"], "t", ["v"]).orderBy("t").collect()] == [None, 1]
    assert [r.s for r in with_running(rows, ["k"], ["t"], "v", "s").orderBy("t").collect()] == [1, 3]


def test_lateness_counts_parts_of_a_second(spark):
    from nimbuslake.functions.time import landed_later_than
    rows = spark.sql("select timestamp_micros(3600500000) landed_at, 0L dt union all select timestamp_micros(3600000000), 0L")
    assert sorted(r[0] for r in rows.select(landed_later_than(rows.dt, 3600)).collect()) == [False, True]


def test_k_nearest_matches_brute_force(spark):
    """A dense town, far villages, and more places at one spot than a list holds."""
    rnd = random.Random(5)
    pts = [(i, -23.5 + rnd.uniform(-0.05, 0.05), -46.6 + rnd.uniform(-0.05, 0.05)) for i in range(1, 60)]
    pts += [(i, rnd.uniform(-60, 60), rnd.uniform(-180, 180)) for i in range(60, 75)]
    pts += [(i, 10.0, 20.0) for i in range(75, 85)] + [(90, None, 1.0), (91, 10.0, 21.0), (92, 10.0, 19.0)]
    df = spark.createDataFrame(pts, "location_id BIGINT, latitude DOUBLE, longitude DOUBLE")
    got = {}
    for r in geo.k_nearest(spark, df, 5).collect():
        got.setdefault(r.location_id, set()).add(r.neighbour_id)
    valid = [p for p in pts if p[1] is not None]
    want = {i: {j for _, j in sorted((round(_haversine((a, b), (c, d)), 9), j) for j, c, d in valid if j != i)[:5]} for i, a, b in valid}
    assert got == want
    few = geo.k_nearest(spark, df.where("location_id IN (1, 60, 90)"), 5).collect()
    assert sorted((r.location_id, r.neighbour_id) for r in few) == [(1, 60), (60, 1)]
