"""Periodic runs: stretches of a text that say the same words at least twice in a row.

A word that a run repeats occurs at least twice in it. So words that occur once in a text belong to no run and split the
text into segments; within these, counts are smaller and split further, until nothing changes. The segments that are left
are compared with themselves at every lag. A run of period q agrees with itself q words on for q words or more, so it is
enough to look at a hash of several words at sparse places and to follow the agreement both ways from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.llm import words

_PAIR = np.uint64(0x9FB21C651E98DF25)


def segments(name: np.ndarray, text: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, segment) of the words in segments where every word occurs twice or more, by segment.

    ``name`` tells words apart and ``text`` gives the text of each; only segments that a round has cut are counted again.
    """
    at, segment, done, n = np.arange(len(name)), text, [], 0
    while len(at):
        _, same, times = np.unique(segment * len(name) + name[at], return_inverse=True, return_counts=True)
        kept = times[same] > 1
        whole = np.bincount(segment, ~kept)[segment] == 0
        done.append(at[whole])
        kept &= ~whole
        at, segment = at[kept], segment[kept]
        segment = np.cumsum((np.diff(at, prepend=-9) != 1) | (np.diff(segment, prepend=-9) != 0)) - 1
        long = np.bincount(segment)[segment] >= shortest
        at, segment = at[long], np.unique(segment[long], return_inverse=True)[1]
    at = np.sort(np.concatenate(done)) if done else at
    return at, np.cumsum((np.diff(at, prepend=-9) != 1) | (np.diff(text[at], prepend=-9) != 0)) - 1


def agreement(name: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The stretch around ``at`` in which each word equals that ``lag`` words on."""
    ends = []
    for forward in (True, False):
        i, step = at, 64
        while True:
            j = min(i + step, len(name) - lag) if forward else max(i - step, 0)
            low, high = (i, j) if forward else (j, i)
            differs = np.flatnonzero(name[low:high] != name[low + lag : high + lag])
            if len(differs):
                ends.append(low + int(differs[0]) if forward else low + int(differs[-1]) + 1)
                break
            if i == j:
                ends.append(i)
                break
            i, step = j, 2 * step
    return ends[1], ends[0]


def runs(name: np.ndarray, text: np.ndarray, shortest: int = 12) -> list[tuple[int, int, int]]:
    """(first word, length, period) of every run of at least ``shortest`` words and two periods, by start and then period."""
    at, segment = segments(name, text, shortest)
    if not len(at):
        return []
    # Longest segments first, each followed by a word of its own: what a lag can't fill twice is cut off at the end.
    size = np.bincount(segment)
    rank = np.argsort(np.argsort(-size, kind="stable"))
    order = np.argsort(rank[segment], kind="stable")
    place = np.arange(len(at)) + rank[segment][order]
    size = np.sort(size)[::-1]
    ends = np.cumsum(size + 1)
    line, origin = np.zeros(ends[-1], np.int64), np.zeros(ends[-1], np.int64)
    line[place], origin[place] = name[at[order]], at[order]
    line[ends - 1] = -1 - np.arange(len(size))
    found, seen = [], set()
    # For each place the known run that reaches furthest on: where it ends and its period.
    reach, period = np.zeros(len(line), np.int64), np.ones(len(line), np.int64)
    hashed, wide = words.mix(line.view(np.uint64)), 1
    for lag in range(1, int(size[0]) // 2 + 1):
        used = int(ends[np.searchsorted(-size, -max(2 * lag, shortest), "right") - 1])
        stretch = max(lag, shortest - lag)
        while 4 * wide <= stretch + 1:
            hashed = words.mix(hashed[:-wide] * _PAIR + hashed[wide:])
            wide *= 2
        step = stretch - wide + 1
        last = min(used, len(hashed))
        hits = np.flatnonzero(hashed[: max(last - lag, 0) : step] == hashed[lag:last:step]) * step
        hits = hits[(lag % period[hits] != 0) | (reach[hits] < hits + lag + wide)]
        end = 0
        for hit in hits.tolist():
            if hit < end:
                continue
            start, end = agreement(line, hit, lag)
            stop = end + lag
            if end - start < stretch or (start, stop) in seen:
                continue
            seen.add((start, stop))
            found.append((int(origin[start]), stop - start, lag))
            further = reach[start:stop] < stop
            reach[start:stop][further], period[start:stop][further] = stop, lag
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Periodic runs of every text and what is left when each is said once.

    One row per row of ``docs`` (``doc_id``, ``text``): doc_id, n_words, runs (start, length and period in words, the
    first being number 0, by start and then period) and text, the words outside of runs and in their first period,
    joined by one space. Words are parted by ASCII white space. A run has at least ``shortest`` words and two periods,
    its smallest period counts, and no neighbouring word extends it. Null texts count as empty.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, some in words.slices((t or "").encode() for t in batch.column(1).to_pylist()):
                h, _, first = words.word_hashes(some)
                text = np.repeat(np.arange(len(some)), np.diff(first))
                of = [[] for _ in some]
                for start, length, lag in runs(np.unique(h, return_inverse=True)[1], text, shortest):
                    of[text[start]].append((start - int(first[text[start]]), length, lag))
                left = []
                for t, mine in zip(some, of):
                    said = t.split()
                    gone = np.zeros(len(said), bool)
                    for start, length, lag in mine:
                        gone[start + lag : start + length] = True
                    left.append(b" ".join(said if not mine else [w for w, g in zip(said, gone.tolist()) if not g]).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(some)), pa.array(np.diff(first)), pa.array([[dict(zip(("start", "length", "period"), r)) for r in m] for m in of], kind),
                     pa.array(left, pa.string())], ["doc_id", "n_words", "runs", "text"])

    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        task, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
