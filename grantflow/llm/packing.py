"""Best-fit decreasing packing of tokenised documents into sequences of fixed capacity.

Best fit depends only on how many pieces of each length there are, and lengths are bounded by the capacity.
So the pieces are counted by length, the whole packing is planned from these at most ``capacity`` counts,
and the plan is applied to all pieces in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantflow.llm import encoding
from grantflow.storage import saved

#: Groups into which pieces of equal length are dealt to be numbered in parallel.
SALTS = 1024


class Openings:
    """A segment tree over remaining capacities: which of them an open bin has."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.has = [False] * (2 * self.size)

    def mark(self, remaining: int, present: bool) -> None:
        i = remaining + self.size
        self.has[i] = present
        while i > 1:
            i //= 2
            self.has[i] = self.has[2 * i] or self.has[2 * i + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of an open bin that is at least ``length``."""
        i = length + self.size
        while not self.has[i]:
            while i > 1 and (i % 2 or not self.has[i + 1]):
                i //= 2
            if i <= 1:
                return None
            i += 1
            while i < self.size:
                i = 2 * i if self.has[2 * i] else 2 * i + 1
        return i - self.size


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over ``counts`` pieces of each length.

    One row (length, first piece, pieces per bin, first bin, offset in the bin) per run of bins that are filled
    alike. A bin that takes one piece of a length is then the tightest for the next, so it takes all that fit.
    Each length splits at most two runs, so the rows depend on the number of lengths, not of pieces.
    """
    tree, open_bins, rows, bins = Openings(capacity), {}, [], 0

    def keep(remaining: int, first: int, n: int) -> None:
        if n and remaining:
            open_bins.setdefault(remaining, []).append((first, n))
            tree.mark(remaining, True)

    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            remaining = tree.tightest(length)
            if remaining is None:
                remaining = capacity
                first, n = bins, -(-(total - done) // (capacity // length))
                bins += n
            else:
                first, n = open_bins[remaining].pop()
                if not open_bins[remaining]:
                    tree.mark(remaining, False)
            fit = remaining // length
            whole = min(n, (total - done) // fit)
            if whole:
                rows.append((length, done, fit, first, capacity - remaining))
                done += whole * fit
                keep(remaining - fit * length, first, whole)
            used = whole
            if used < n and done < total:
                rows.append((length, done, total - done, first + used, capacity - remaining))
                keep(remaining - (total - done) * length, first + used, 1)
                done, used = total, used + 1
            keep(remaining, first + used, n - used)
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pieces(docs: DataFrame, capacity: int, vocabulary: str, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of each document's pieces of at most ``capacity`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, step = encoding.encoder(vocabulary), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for run in encoding.batches(texts):
                out = []
                for i, raw in zip(run, encoder.encode([texts[j] or "" for j in run])):
                    raw += end
                    out += [(ids[i], k // step, k // 4, min(step, len(raw) - k) // 4, zlib.crc32(raw[k : k + step]))
                            for k in range(0, len(raw), step)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(docs: DataFrame, capacity: int = 4096, vocabulary: str | None = None, end_id: int = 1) -> DataFrame:
    """Packs documents (``doc_id``, ``text``) into as few sequences of ``capacity`` ids as best fit finds.

    Every document ends with ``end_id``; only one longer than a sequence is cut. One row per piece: doc_id,
    piece, start, length, ids_crc32, sequence_id, offset. A null text counts as empty and is its end id alone;
    null and repeated ids are packed like others; other columns are ignored; no documents give no rows.
    ``vocabulary`` is the content of a tokenizer file.
    """
    cut = saved(pieces(docs, capacity, vocabulary or encoding.vocabulary(), end_id), "pieces")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # at most capacity rows
    runs = plan(counts, capacity)
    salted = cut.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SALTS)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = salted.groupBy("length", "salt").count().select(
        "length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    numbered = salted.withColumn("nth", F.row_number().over(within)).join(groups, ["length", "salt"]).select(
        *cut.columns, (F.col("earlier") + F.col("nth") - 1).alias("nth"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths, firsts, per_bin, bins, offsets = runs.T
        starts = (lengths << 40) + firsts  # ascending, as the plan is sorted
        for x in frames:
            nth = x.pop("nth").to_numpy()
            run = np.searchsorted(starts, (x["length"].to_numpy() << 40) + nth, "right") - 1
            k = nth - firsts[run]
            yield x.assign(sequence_id=bins[run] + k // per_bin[run], offset=offsets[run] + k % per_bin[run] * x["length"])

    return numbered.mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
