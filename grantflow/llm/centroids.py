"""Clusters of integer vectors, found with column expressions alone.

``zip_with`` and ``aggregate`` give a vector's squared distances to the centroids of a literal array, ``array_min`` of
structs picks the nearest, and one column sum per component moves the centroids. Only these sums, a row per cluster,
reach the driver. All arithmetic is on whole numbers, so results don't depend on the order of rows.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.storage import saved


def integers(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """(vec_id, v): floor(scale * x) of each component x; vectors of another width or with null, NaN or infinite components are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where((F.size("embedding") == width) & finite).select("vec_id", whole.alias("v"))


def literal(values: list, kind: str) -> Column:
    """A constant column; it reaches the plan as one text, however many values it holds."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def nearest(centroids: list[list[int]]) -> Column:
    """The struct (distance, cluster) of the centroid closest to ``v``; ties go to the smaller number.

    The squared distance is |c|² - 2 v·c + |v|². One ``aggregate`` over the components adds each one's part to the sums
    of all centroids at once, so a component and a centroid cost one function call.
    """
    table = literal([[-2 * x for x in column] for column in zip(*centroids)], "array<array<long>>")
    squares = literal([sum(x * x for x in c) for c in centroids], "array<long>")
    parts = F.zip_with("v", table, lambda x, column: F.struct(x.alias("x"), column.alias("column")))
    sums = F.aggregate(parts, squares, lambda sums, part: F.zip_with(sums, part["column"], lambda s, c: s + c * part["x"]))
    own = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x)
    best = F.array_min(F.transform(sums, lambda s, number: F.struct(s.alias("distance"), number.alias("cluster"))))
    return F.struct((best["distance"] + own).alias("distance"), best["cluster"].alias("cluster"))


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2) -> tuple[DataFrame, list[list[int]]]:
    """(vec_id, cluster, distance) of each usable row of ``vectors`` (``vec_id``, ``embedding``), and the centroids.

    The first centroids are the k vectors whose ids, written after the seed, have the smallest SHA-256; rows without an
    id come last, ties go to the smaller vector. A centroid becomes the floored mean of its vectors; one without any
    stays. Fewer than k usable rows give as many clusters, an empty table none. Repeated rows count each. ``vectors`` is
    read once per round. Components of 2**27 or more after scaling may overflow, which Spark reports as an error.
    """
    rows = integers(vectors, width, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [r["v"] for r in rows.orderBy(order.asc_nulls_last(), "v").limit(k).collect()]
    for _ in range(rounds):
        placed = rows.select("v", nearest(centroids)["cluster"].alias("cluster"))
        sums = placed.groupBy("cluster").agg(F.count("v"), *[F.sum(F.col("v")[i]) for i in range(width)])
        for number, n, *total in sums.collect():
            centroids[number] = [t // n for t in total]
    placed = rows.select("vec_id", nearest(centroids).alias("nearest"))
    return saved(placed.select("vec_id", F.col("nearest.cluster"), F.col("nearest.distance")), "clusters"), centroids
