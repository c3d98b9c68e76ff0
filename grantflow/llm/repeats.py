"""Byte strings that occur more than once anywhere in a corpus, found exactly and removed.

Windows of the given length are compared by hash, in two steps. Neighbouring windows mostly share an anchor, the part of
them whose hash is smallest, and form a run. Equal text has equal runs, so runs are compared as wholes first; only where an
anchor occurs in different surroundings are its windows compared one by one. Hashes are counted within a block of
documents before they are dealt to shards, so a passage that a large share of all documents hold overloads none.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.llm import words
from grantflow.storage import discard, saved

#: Starts of a text that are handled at once; runs end there, which costs a few more single comparisons.
PIECE = 1 << 20
#: Keys after which a block of documents ends.
BLOCK_KEYS = 2_000_000
#: In place of a shard's number, marks rows of texts; they sort last.
TEXTS = 2**31 - 1
#: What a shard says of a run: its bytes occur elsewhere; its windows must be compared one by one.
REPEATED, COMPARE = 1, 2

#: Odd, so that it has an inverse modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


class Text:
    """Hashes of any substrings of ``content`` from running sums."""

    def __init__(self, content: np.ndarray):
        terms = words._BYTE[content]
        terms *= words.powers(len(content), _BASE)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        self.back = words.powers(len(content) + 1, _INVERSE)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the substrings [start, end)."""
        return words.mix((self.sums[end] - self.sums[start]) * self.back[start])


class Runs(NamedTuple):
    """Starts of windows that share an anchor: text, first and last start, hashes of the anchor and of all their bytes."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray


def runs(texts: list[bytes], length: int) -> tuple[Runs, Text]:
    """All starts of windows of ``length`` bytes, by anchor: the part of a third of their length whose hash is smallest.

    Equal windows have equal anchors at the same place, so windows need comparing only within an anchor.
    """
    content = np.frombuffer(b"".join(texts), np.uint8)
    text, half = Text(content), max(1, length // 3)
    reach = length - half + 1
    ends = np.cumsum([len(t) for t in texts])
    n = len(content) - length + 1
    if n <= 0:
        return Runs(*(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))), text
    m = n + reach - 1
    gram = words.mix((text.sums[half:half + m] - text.sums[:m]) * text.back[:m])  # each part's hash
    bits = np.uint64(max(1, int(m).bit_length()))
    low = np.full(-(-m // reach) * reach + reach, ~np.uint64(0))
    low[:m] = gram >> bits << bits | np.arange(m, dtype=np.uint64)
    rows = low.reshape(-1, reach)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    anchor = (np.minimum(behind[:n], ahead[reach - 1 : reach - 1 + n]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[:n]
    inside = np.arange(n) + length <= ends[of]
    cut = np.ones(n + 1, bool)
    cut[1:-1] = (anchor[1:] != anchor[:-1]) | (of[1:] != of[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(cut)
    first, last = first[:-1], first[1:] - 1
    keep = inside[first]
    first, last = first[keep], last[keep]
    return Runs(of[first], first, last, gram[anchor[first]], text.hashes(first, last + length)), text


def deal(block: int, keys: np.ndarray, groups: np.ndarray | None, shards: int) -> tuple[np.ndarray, list[tuple]]:
    """(place of each key among the block's distinct keys, one row of distinct keys, groups and counts per shard).

    A key's shard follows from its group, so all keys of a group meet. Without ``groups`` each key is its own.
    """
    alone = groups is None
    groups = keys if alone else groups
    order = np.lexsort((keys, groups))
    keys, groups = keys[order], groups[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1])
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    at = np.flatnonzero(new)
    keys, groups, counts = keys[at], groups[at], np.diff(np.append(at, len(keys)))
    shift = np.uint64(64 - shards.bit_length() + 1)
    cuts = np.searchsorted(groups >> shift, np.arange(shards + 1, dtype=np.uint64)).tolist()
    rows = [(block, s, keys[a:b].tobytes(), None if alone else (groups[a:b] >> np.uint64(16)).astype("<u4").tobytes(), counts[a:b].astype("<u4").tobytes())
            for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return place, rows


def answer(asked: DataFrame) -> DataFrame:
    """For each row of keys that ``deal`` made, in their order, one byte per key: REPEATED and COMPARE.

    A key is repeated if it was counted more than once. The keys of a group that holds several different ones are to be
    compared.
    """

    def reply(rows: list[dict]) -> pa.RecordBatch:
        keys, counts = (np.concatenate([np.frombuffer(r[c], t) for r in rows]) for c, t in (("keys", "<u8"), ("counts", "<u4")))
        groups = keys if rows[0]["groups"] is None else np.concatenate([np.frombuffer(r["groups"], "<u4") for r in rows])
        order = np.lexsort((keys, groups))
        k, g = keys[order], groups[order]
        other = np.ones(len(k), bool)
        other[1:] = g[1:] != g[:-1]
        new = other.copy()
        new[1:] |= k[1:] != k[:-1]
        total = np.bincount(np.cumsum(new) - 1, counts[order])[np.cumsum(new) - 1]
        different = np.bincount(np.cumsum(other) - 1, new)[np.cumsum(other) - 1]
        said = np.empty(len(k), np.uint8)
        said[order] = REPEATED * (total > 1) + COMPARE * (different > 1)
        cuts = np.cumsum([0, *(len(r["keys"]) // 8 for r in rows)]).tolist()
        return pa.RecordBatch.from_pydict({"block": [r["block"] for r in rows], "shard": pa.array([r["shard"] for r in rows], pa.int32()),
                                           "said": [said[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["shard"] != row["shard"]:
                    yield reply(held)
                    held = []
                held.append(row)
        if held:
            yield reply(held)

    dealt = asked.select("block", "shard", "keys", "groups", "counts").repartition("shard").sortWithinPartitions("shard", "block")
    return dealt.mapInArrow(task, "block long, shard int, said binary")


SCHEMA = "block long, shard int, keys binary, groups binary, counts binary, node long, first long, runs binary, places binary"
_TYPES = [pa.int64(), pa.int32(), *[pa.binary()] * 3, pa.int64(), pa.int64(), *[pa.binary()] * 2]


def _batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; missing last columns are null."""
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    for k in range(0, len(rows), 1000):
        full = [r + (None,) * (len(names) - len(r)) for r in rows[k : k + 1000]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*full), _TYPES)], names)


def whole_runs(texts: DataFrame, length: int, shards: int) -> DataFrame:
    """Blocks of ``texts`` (``node``, ``text``): the hashes of their runs by shard, and each text's run lengths and places."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> Iterator[pa.RecordBatch]:
            block = int.from_bytes(os.urandom(8), "little") >> 1
            place, rows = deal(block, np.concatenate([r.whole for _, r in parts]), np.concatenate([r.anchor for _, r in parts]), shards)
            at = 0
            for names, r in parts:
                sizes, cuts = (r.last - r.first + 1).astype("<u2"), np.searchsorted(r.text, np.arange(len(names) + 1)).tolist()
                rows += [(block, TEXTS, None, None, None, node, start, sizes[a:b].tobytes(), place[at + a : at + b].astype("<u4").tobytes())
                         for (node, start), a, b in zip(names, cuts, cuts[1:]) if a < b]
                at += len(sizes)
            yield from _batches(rows)

        parts, size = [], 0
        for batch in batches:
            pieces = [((node, k), text[k : k + PIECE + length - 1]) for node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                      for k in range(0, max(0, len(text) - length + 1), PIECE)]
            for first, run in words.slices(p for _, p in pieces):
                found = runs(run, length)[0]
                parts.append(([name for name, _ in pieces[first : first + len(run)]], found))
                size += len(found.first)
                if size >= BLOCK_KEYS:
                    yield from close()
                    parts, size = [], 0
        if size:
            yield from close()

    return texts.mapInArrow(task, SCHEMA)


def by_block(blocks: DataFrame, answers: DataFrame, finish, schema: str, arrow: pa.Schema) -> DataFrame:
    """The rows that ``finish(row, said)`` makes of each text's row and what the shards said of its block's keys."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, said = None, [], None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["block"] != block:
                    block, parts, said = row["block"], [], None
                if row["shard"] != TEXTS:
                    parts.append(row["said"])
                    continue
                if said is None:
                    said = np.frombuffer(b"".join(parts), np.uint8)
                out += finish(row, said)
            if out:
                yield pa.RecordBatch.from_pylist(out, arrow)

    texts = blocks.where(F.col("shard") == TEXTS).select("block", "shard", "node", "first", "runs", "places")
    both = answers.unionByName(texts, allowMissingColumns=True)
    return both.repartition("block").sortWithinPartitions("block", "shard").mapInArrow(task, schema)


def marked(row: dict, said: np.ndarray) -> list[dict]:
    """A text's runs of which anything was said, as triples of first start, last start and what."""
    last = row["first"] + np.cumsum(np.frombuffer(row["runs"], "<u2"), dtype=np.int64) - 1
    first = np.concatenate([[row["first"]], last[:-1] + 1])
    own = said[np.frombuffer(row["places"], "<u4")]
    some = own > 0
    return [{"node": row["node"], "runs": np.stack([first, last, own], axis=1)[some].tobytes()}] if some.any() else []


def to_compare(coded: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(triples that ``marked`` made, the ascending starts of all windows that must be compared).

    The triples of a long text's pieces can come in any order.
    """
    triples = np.frombuffer(coded, np.int64).reshape(-1, 3)
    first, last = triples[triples[:, 2] & COMPARE > 0, :2].T
    sizes = last - first + 1
    return triples, np.sort(np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()))


def single_windows(texts: DataFrame, length: int, shards: int) -> DataFrame:
    """Blocks of ``texts`` (``node``, ``text``, ``runs``): hashes of the windows to compare, and what was said of each text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> Iterator[pa.RecordBatch]:
            block, hashes = int.from_bytes(os.urandom(8), "little") >> 1, np.concatenate(keys)
            place, rows = deal(block, hashes, None, shards)
            at = 0
            for (node, coded), k in zip(held, keys):
                rows.append((block, TEXTS, None, None, None, node, 0, coded, place[at : at + len(k)].astype("<u4").tobytes()))
                at += len(k)
            yield from _batches(rows)

        held, keys, size = [], [], 0
        for batch in batches:
            for node, text, parts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                starts = to_compare(coded := b"".join(parts))[1]
                found = [np.zeros(0, np.uint64)]
                for k in range(0, len(text), PIECE) if len(starts) else ():
                    inside = starts[(starts >= k) & (starts < k + PIECE)] - k
                    found.append(Text(np.frombuffer(text[k : k + PIECE + length], np.uint8)).hashes(inside, inside + length))
                held.append((node, coded))
                keys.append(np.concatenate(found))
                size += len(keys[-1]) + len(coded) // 8
                if size >= BLOCK_KEYS:
                    yield from close()
                    held, keys, size = [], [], 0
        if held:
            yield from close()

    return texts.select("node", "text", "runs").mapInArrow(task, SCHEMA)


def remove(docs: DataFrame, length: int = 200, shards: int | None = None) -> DataFrame:
    """What stays of each document (``doc_id``, ``text``) once every byte of a repeated string of ``length`` bytes is gone.

    A string is repeated if it also starts anywhere else in the input, in the same document or another; strings never
    reach across documents. One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, and removed, the
    byte spans taken out (start, end). Null texts count as empty; texts shorter than ``length`` stay whole; rows with equal
    texts, whatever their ids, are repeats of each other. ``shards``, a power of two, says over how many parts the hashes
    are dealt; by default about as many as shuffle partitions.
    """
    if shards is None:
        shards = 1 << (int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    named = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("node", F.xxhash64("text"))
    blocks = saved(whole_runs(named.select("node", "text"), length, shards), "runs")
    marks = by_block(blocks, answer(blocks.where(F.col("shard") < TEXTS)), marked, "node long, runs binary",
                     pa.schema([("node", pa.int64()), ("runs", pa.binary())]))
    marks = marks.distinct().groupBy("node").agg(F.array_sort(F.collect_list("runs")).alias("runs"))
    texts = named.select("node", "text").dropDuplicates(["node"]).join(marks, "node")
    windows = saved(single_windows(texts, length, shards), "windows")
    discard(blocks)

    def cut(row: dict, said: np.ndarray) -> list[dict]:
        triples, starts = to_compare(row["runs"])
        starts = starts[said[np.frombuffer(row["places"], "<u4")] & REPEATED > 0]
        first, last = triples[triples[:, 2] & REPEATED > 0, :2].T
        first, end = np.concatenate([first, starts]), np.concatenate([last, starts]) + length
        order = np.argsort(first, kind="stable")
        first, end = first[order], np.maximum.accumulate(end[order])
        new = np.flatnonzero(np.concatenate([[True], first[1:] > end[:-1]])) if len(first) else first
        ends = end[np.append(new[1:], len(end)) - 1] if len(new) else new
        return [{"node": row["node"], "removed": [{"start": a, "end": b} for a, b in zip(first[new].tolist(), ends.tolist())]}] if len(new) else []

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    done = by_block(windows, answer(windows.where(F.col("shard") < TEXTS)), cut, "node long, removed array<struct<start:long,end:long>>",
                    pa.schema([("node", pa.int64()), ("removed", span)]))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes, n_removed, kept = [], [], []
            for text, removed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                digest, at = hashlib.sha256(), 0
                for s in removed or ():
                    digest.update(text[at : s["start"]])
                    at = s["end"]
                digest.update(text[at:])
                n_bytes.append(len(text))
                n_removed.append(sum(s["end"] - s["start"] for s in removed or ()))
                kept.append(digest.hexdigest())
            spans = [len(s or ()) for s in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, spans)), pa.array(kept, pa.string()), batch.column(2)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])

    return named.join(done, "node", "left").select("doc_id", "text", "removed").mapInArrow(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start:long,end:long>>")
