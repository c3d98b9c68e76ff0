"""Exact search for the highest inner products with a uniform threshold, in three phases.

A score is the sum of partial scores over slices of the vectors, so each slice ranks all vectors in a list of its own.
First every list gives its best entries, whose exact scores fix a cutoff that at least k vectors reach. Any vector that
reaches the cutoff is above a uniform share of it in at least one list; the second phase collects just these, and the
third resolves their scores exactly and drops those below the cutoff.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantflow.storage import saved
from grantflow.llm.vectors import matrix, widen

LISTS = 4
#: Queries and vectors in a block; each pair of such blocks is a unit of work of its own.
QUERY_BLOCK, VECTOR_BLOCK = 1024, 4096
#: Tasks at most; beyond, a task has several units.
TASKS = 100_000


def quantised(m: np.ndarray, scale: float) -> np.ndarray:
    """floor(scale * x) of every component."""
    return np.floor(scale * m)


def partial_scores(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact integer scores of each query with each vector in each list: (list, query, vector)."""
    width = max(q.shape[1], x.shape[1])
    q, x = widen(q, width), widen(x, width)
    if np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * width >= 2**53:
        q, x = q.astype(np.int64), x.astype(np.int64)
    cuts = np.linspace(0, width, LISTS + 1).astype(int)
    return np.stack([(q[:, a:b] @ x[:, a:b].T).astype(np.int64) for a, b in zip(cuts, cuts[1:])])


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """The ``k`` highest inner products of each query among all other rows of ``vectors`` (``vec_id``, ``embedding``).

    Components become floor(scale * x) and scores are exact integers as long as they fit 64 bits. Rows of ``vectors``
    for which ``is_query`` holds are the queries. One row per query and rank: query_id, rank from 1, vec_id, score;
    ties go to the smaller vec_id. Unusable vectors and rows without an id take no part; a row with the query's own id
    is the query itself; repeated rows are candidates each, but one query.
    """
    rows = vectors.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("asks"))
    asking = rows.where("asks").select("vec_id", "embedding").distinct()
    n_blocks = max(1, -(-asking.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, m = matrix(batch.column(1))
            ids = batch.column(0).to_numpy()[usable]
            for a in range(0, len(ids), VECTOR_BLOCK):
                yield pa.RecordBatch.from_pydict({"ids": [ids[a : a + VECTOR_BLOCK].tobytes()], "m": [quantised(m[a : a + VECTOR_BLOCK], scale).tobytes()]})

    packed = saved(rows.select("vec_id", "embedding").mapInArrow(pack, "ids binary, m binary"), "vectors")
    n_parts = max(1, packed.count())
    n_tasks = min(TASKS, 2 * n_blocks * n_parts)
    each = packed.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(n_parts)).cast("int"))
    each = each.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).repartition(n_tasks, "block", "part")

    def scored(asked: DataFrame, keep, schema: str) -> DataFrame:
        """``keep(queries, ids, partial scores)`` over every block of queries and every block of vectors."""

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    usable, q = matrix(pa.array([x["embedding"] for x in row["queries"]], pa.list_(pa.float64())))
                    queries = [x for x, u in zip(row["queries"], usable) if u]
                    ids = np.frombuffer(row["ids"], np.int64)
                    x = np.frombuffer(row["m"]).reshape(len(ids), -1)
                    for a in range(0, len(queries) and len(ids), 2048):
                        yield keep(queries, ids[a : a + 2048], partial_scores(quantised(q, scale), x[a : a + 2048]))

        blocks = asked.groupBy("block").agg(F.collect_list(F.struct(*(c for c in asked.columns if c != "block"))).alias("queries"))
        dealt = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))).repartition(n_tasks, "block", "part")
        return each.join(dealt, ["block", "part"]).select("ids", "m", "queries").mapInArrow(task, schema)

    def best(queries: list[dict], ids: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
        own = np.array([q["vec_id"] for q in queries])[:, None] == ids
        total = np.where(own, np.iinfo(np.int64).min, part.sum(0))
        n = min(k, len(ids))
        seen = np.concatenate([np.argpartition(p, -n, axis=1)[:, -n:] for p in part], axis=1)
        out = []
        for i, q in enumerate(queries):
            known = np.unique(seen[i])
            known = known[~own[i, known]]
            out.append({"query_id": q["vec_id"], "scores": np.sort(total[i, known])[::-1][:k].tolist(), "lows": part[:, i].min(1).tolist()})
        return pa.RecordBatch.from_pylist(out, pa.schema([("query_id", pa.int64()), ("scores", pa.list_(pa.int64())), ("lows", pa.list_(pa.int64()))]))

    asked = asking.withColumn("block", block)
    gathered = saved(scored(asked, best, "query_id long, scores array<long>, lows array<long>"), "lists")
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc())
    cutoffs = gathered.select("query_id", F.explode("scores").alias("score")).withColumn("nth", F.row_number().over(ranked)).where(F.col("nth") <= k)
    cutoffs = cutoffs.groupBy("query_id").agg(F.when(F.count("nth") == k, F.min("score")).alias("cutoff"))
    lows = gathered.groupBy("query_id").agg(F.array(*(F.min(F.col("lows")[i]) for i in range(LISTS))).alias("lows"))
    told = asked.join(lows, F.col("vec_id") == F.col("query_id")).drop("query_id").join(cutoffs, F.col("vec_id") == F.col("query_id"), "left").drop("query_id")

    def enough(queries: list[dict], ids: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
        lows = np.array([q["lows"] for q in queries]).T[:, :, None]
        cutoff = np.array([np.iinfo(np.int64).min // 2 if q["cutoff"] is None else q["cutoff"] for q in queries])[:, None]
        share = (cutoff - lows.sum(0)) / LISTS
        i, j = np.nonzero(((part - lows).max(0) >= np.floor(share)) & (np.array([q["vec_id"] for q in queries])[:, None] != ids))
        total = part[:, i, j].sum(0)
        reach = total >= cutoff[i, 0]
        asked = np.array([q["vec_id"] for q in queries])
        return pa.RecordBatch.from_arrays([pa.array(asked[i[reach]]), pa.array(ids[j[reach]]), pa.array(total[reach])], ["query_id", "vec_id", "score"])

    found = scored(told, enough, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
