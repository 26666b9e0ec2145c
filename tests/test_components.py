"""Connected components against a plain search, by one task and by rounds."""

import random

import pytest

from nimbuslake.operators.components import connected_components


@pytest.mark.parametrize("one_task", [0, 10_000])
def test_components(spark, one_task):
    rng = random.Random(3)
    chain = [(i + 1, i) for i in range(1000, 1060)]
    edges = [*chain, (7, 7), (None, 5), (3, None), *((rng.randrange(150), rng.randrange(150)) for _ in range(70))] * 2
    least = {n: n for e in edges if None not in e for n in e}
    for _ in range(len(least)):
        for a, b in edges:
            if a is not None and b is not None:
                least[a] = least[b] = min(least[a], least[b])
    df = spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    assert sorted(map(tuple, connected_components(df, one_task).collect())) == sorted(least.items())
    assert connected_components(df.limit(0), one_task).count() == 0
