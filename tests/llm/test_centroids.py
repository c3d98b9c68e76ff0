"""Clusters of vectors against plain Python, on made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from grantflow.llm import centroids


def by_hand(rows, k, rounds, width, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    means = [v for _, v in first[:k]]

    def place():
        return [min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(means)) for _, v in kept]

    for _ in range(rounds):
        of = place()
        for c in range(len(means)):
            mine = [v for (_, v), (_, at) in zip(kept, of) if at == c]
            if mine:
                means[c] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted((str(i), c, d) for (i, _), (d, c) in zip(kept, place())), means


@pytest.mark.parametrize("n, k", [(300, 12), (5, 8), (0, 4)])
def test_clusters_match_plain_python(spark, n, k):
    rng = np.random.default_rng(3)
    rows = [(i, v) for i, v in enumerate(rng.normal(rng.integers(0, 4, (n, 1)), 0.3, (n, 6)).tolist())]
    if n > 10:
        rows += [(None, [0.5] * 6), (None, [0.25] * 6), (7, rows[7][1]), (900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]),
                 (904, [float("nan")] * 6), (905, [float("inf")] * 6), (906, [-1e-9] * 6)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, cluster int, v string")
    placed, means = centroids.cluster(df, k, 4, 6, 100)
    expected, by_mean = by_hand(rows, k, 4, 6, 100)
    assert means == by_mean
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in placed.collect()) == expected
