"""Near-duplicate embeddings: balanced binary codes by iterative quantisation, looked up in multi-index Hamming tables.

Several rotations, each learnt so that the signs of the rotated vectors lose as little as possible, give every vector
as many 64-bit codes. The codes are cut into substrings, each the key of a table. Vectors of cosine 0.95 share a key with
a probability of 96 %, closer ones with more. All vectors that share a key are compared by their original components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.operators.blocks import BLOCK, pairs_of_blocks, runs_of
from grantflow.operators.links import components
from grantflow.storage import saved
from grantflow.llm.vectors import matrix, widen

ROTATIONS, CODE_BITS, KEY_BITS = 4, 64, 16
#: Vectors on which the rotations are fitted.
SAMPLE = 10_000


def fit(sample: np.ndarray, rotations: int = ROTATIONS, rounds: int = 30, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projections): for each rotation a matrix to as many columns as the code has bits."""
    mean = sample.mean(0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :CODE_BITS]
    v, rng, out = centred @ axes, np.random.default_rng(seed), []
    for _ in range(rotations):
        r = np.linalg.qr(rng.standard_normal((v.shape[1], v.shape[1])))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(v @ r >= 0, 1.0, -1.0).T @ v)
            r = (left @ right).T
        out.append(axes @ r)
    return mean, np.stack(out)


def keys(m: np.ndarray, mean: np.ndarray, projections: np.ndarray) -> np.ndarray:
    """The table keys of unit vectors, one column per table."""
    bits = np.concatenate([(widen(m, len(mean))[:, : len(mean)] - mean) @ p >= 0 for p in projections], axis=1)
    cuts = range(0, bits.shape[1], KEY_BITS)
    return np.stack([bits[:, c : c + KEY_BITS] @ (1 << np.arange(min(KEY_BITS, bits.shape[1] - c))) for c in cuts], axis=1).astype(np.int32)


def unit(m: np.ndarray) -> np.ndarray:
    """Rows of length 1; the largest component is divided out first, so that no square overflows."""
    m = m / np.abs(m).max(1, keepdims=True)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def compare(table: int, nodes: np.ndarray, m: np.ndarray, codes: np.ndarray, copies: np.ndarray, split: int | None, threshold: float) -> pa.RecordBatch:
    """Links among the vectors of a key, or between the first ``split`` and the rest: node, other, links.

    Each pair counts in the first table that brings it together. ``other`` is the smallest node that links inside the
    group reach, so no list of pairs is needed.
    """
    end = len(m) if split is None else split
    near = m[:end] @ m[0 if split is None else split :].T >= threshold
    i, j = np.nonzero(np.triu(near, 1) if split is None else near)
    j = j + (0 if split is None else split)
    new = ~(codes[i, :table] == codes[j, :table]).any(1)
    i, j = i[new], j[new]
    links = np.bincount(i, copies[j], len(m)) + np.bincount(j, copies[i], len(m))
    low = nodes.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, i, low[j])
        np.minimum.at(low, j, low[i])
        if (low == before).all():
            break
    has = links > 0
    return pa.RecordBatch.from_arrays([pa.array(nodes[has]), pa.array(low[has]), pa.array(links[has].astype(np.int64))], ["node", "other", "links"])


def near_vectors(vectors: DataFrame, threshold: float = 0.95, sample: int = SAMPLE) -> DataFrame:
    """Links between rows of ``vectors`` (``vec_id``, ``embedding``) whose cosine is at least ``threshold``.

    One row per row: vec_id, n_links (other rows linked directly), component_id (smallest vec_id reachable), kept.
    Equal vectors are indexed once and counted by their number. Zero vectors and those that are null, empty or hold a
    null or a value that isn't finite link with nothing. The rotations see at most ``sample`` vectors, chosen by a hash;
    all are indexed. A key shared by many vectors is compared in blocks by several tasks.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).withColumn("node", F.xxhash64("embedding"))
    usable = (F.size("embedding") > 0) & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    distinct = saved(rows.where(F.coalesce(usable, F.lit(False))).groupBy("node").agg(F.first("embedding").alias("embedding"), F.count("node").alias("copies")), "vectors")
    seen = distinct.orderBy("node").limit(sample).select("embedding").toArrow().column(0).combine_chunks()
    if not len(seen):
        alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
        return alone.withColumn("kept", F.lit(True))
    mean, projections = fit(unit(matrix(seen)[1]))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = keys(unit(matrix(batch.column("embedding"))[1]), mean, projections)
            yield batch.append_column("codes", pa.array(list(found), pa.list_(pa.int32())))

    coded = distinct.mapInArrow(code, "node long, embedding array<double>, copies long, codes array<int>")
    coded = saved(coded, "codes")
    entries = coded.select("node", F.posexplode("codes").alias("table", "key"))
    sizes = entries.groupBy("table", "key").count().where("count > 1")
    group = ["table", "key", "low", "high"]
    dealt = pairs_of_blocks(entries, sizes.withColumn("n", F.ceil(F.col("count") / BLOCK)), ["table", "key"])
    dealt = dealt.join(coded, "node").repartition(*group).sortWithinPartitions(*group, "part")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for met in runs_of(batches, group):
            col = lambda name: met.column(name).to_numpy()
            split = None if col("low")[0] == col("high")[0] else int((col("part") == col("low")[0]).sum())
            codes = np.stack(col("codes"))
            yield compare(int(col("table")[0]), col("node"), unit(matrix(met.column("embedding").combine_chunks())[1]), codes, col("copies"), split, threshold)

    found = saved(dealt.mapInArrow(task, "node long, other long, links long"), "links")
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")).where("a != b"))
    known = distinct.select("node", "copies").join(linked, "node", "left").join(joined, "node", "left")
    known = known.select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    placed = rows.select("vec_id", "node").join(known, "node", "left")
    names = placed.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return placed.join(names, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
