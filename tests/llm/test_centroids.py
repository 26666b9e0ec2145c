"""Clusters by updated products against plain distances in Python integers."""

import hashlib
import math
import random

import pytest

from nimbuslake.llm.centroids import clustered

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, cluster STRING"


def by_hand(rows, k, rounds):
    sound = [(i, [math.floor(256 * x) for x in e]) for i, e in rows
             if e is not None and len(e) == 4 and all(x is not None and math.isfinite(x) for x in e)]
    centroids = [x for _, x in sorted(sound, key=lambda v: (hashlib.sha256(f"2:{v[0]}".encode()).hexdigest(), v[1]))[:k]]
    for step in range(rounds + 1):
        out = [min((sum((a - b) ** 2 for a, b in zip(x, c)), j) for j, c in enumerate(centroids)) for _, x in sound]
        if step < rounds:
            for j in range(len(centroids)):
                if own := [x for (_, x), (_, at) in zip(sound, out) if at == j]:
                    centroids[j] = [sum(c) // len(own) for c in zip(*own)]
    near = [sum(d for d, at in out if at == j) for j in range(len(centroids))]
    return sorted((i, j, d, near[j], sum(near), centroids[j]) for (i, _), (d, j) in zip(sound, out))


@pytest.mark.parametrize("k, rounds", [(5, 3), (1, 2), (200, 1)])
def test_same_clusters_as_by_hand(spark, k, rounds):
    rng = random.Random(k)
    # Every sixteenth is exact in single precision, and many vectors are equal or equally far from two centroids.
    rows = [(i, [rng.randrange(-16, 16) / 16 for _ in range(4)]) for i in range(120)]
    rows += [(500 + i, [0.5, 0.5, -0.5, 0.25]) for i in range(60)]
    rows += [(900, None), (901, [1.0, 2.0, 3.0]), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4), (904, [float("-inf"), 0.0, 0.0, 0.0]),
             (905, []), (3, rows[3][1])]
    df = spark.createDataFrame([(i, e, "mine") for i, e in rows], SCHEMA).repartition(5)
    got = clustered(df, k=k, rounds=rounds, size=4).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in got) == by_hand(rows, k, rounds)


def test_no_sound_vector(spark):
    assert clustered(spark.createDataFrame([(1, None, "")], SCHEMA), size=4).count() == 0


def test_large_components(spark):
    """Beyond 32 bits, products stay exact; beyond what a distance can hold, the job fails."""
    rows = [(1, [9000.0, 0.0, 1.0, 0.0]), (2, [-9000.0, 0.0, 0.0, 0.5]), (3, [8000.0, 9.0, 0.0, 0.0])]
    got = clustered(spark.createDataFrame([(*r, "") for r in rows], SCHEMA), k=2, rounds=2, size=4).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in got) == by_hand(rows, 2, 2)
    with pytest.raises(Exception, match="too large"):
        clustered(spark.createDataFrame([(1, [1e9] * 4, "")], SCHEMA), size=4).count()
