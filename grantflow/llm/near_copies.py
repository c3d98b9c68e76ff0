"""Near-duplicate documents by BagMinHash signatures of their word shingles and a check of the shingles themselves.

A document is a bag: every run of five words with the number of times it occurs. Each shingle draws the points of a
Poisson process over its levels 1, 2, ... up to that number, and each of the signature's registers keeps the earliest
point that falls to it. Levels are drawn in blocks of doubling width, so a shingle that occurs n times costs log n
processes, and two signatures agree in a register with the probability of the bags' weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.llm import words
from grantflow.operators.blocks import BLOCK, pairs_of_blocks, runs_of
from grantflow.operators.links import components
from grantflow.storage import saved

#: 26 bands of 5 registers miss a pair of similarity 0.8 with a probability of 0.00003.
BANDS, ROWS = 26, 5
#: Bytes of text in a block of documents that are compared with another block.
BLOCK_BYTES = 8 << 20

_POINT, _PLACE = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def bags(texts: list[bytes], width: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, shingle hash, number of times) of the texts' distinct shingles, by text and then hash."""
    h, text = words.shingles(texts, width)
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.flatnonzero(np.diff(h, prepend=0).astype(bool) | np.diff(text, prepend=-1).astype(bool))
    return text[new], h[new], np.diff(np.append(new, len(h)))


def signatures(texts: list[bytes], registers: int = BANDS * ROWS, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(whether each text has words, the earliest point in each of its registers)."""
    text, shingle, times = bags(texts, width)
    total = np.bincount(text, times, len(texts))
    out = np.full((len(texts), registers), np.inf)
    parts, low, high = [], 0, 1
    while (more := np.flatnonzero(times > low)).size:
        parts.append((more, np.full(len(more), low), np.full(len(more), high - low)))
        low, high = high, 2 * high
    if not parts:
        return total > 0, out
    at, low, span = (np.concatenate(x) for x in zip(*parts))
    key = words.mix(shingle[at] + low.astype(np.uint64) * _POINT)
    text, times = text[at], times[at]
    # Points later than this are needed only where a register is still empty; then the text is drawn again, further.
    until = registers * (np.log(registers) + 4) / np.maximum(total, 1)
    while len(key):
        live, time, nth = np.arange(len(key)), np.zeros(len(key)), 0
        while len(live):
            nth += 1
            draw = words.mix(key[live] + np.full(1, nth, np.uint64) * _PLACE)
            time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2**53) / span[live]
            near = time <= until[text[live]]
            live, time, draw = live[near], time[near], words.mix(draw[near] ^ _POINT)
            level = low[live] + (((draw & np.uint64(0xFFFFFFFF)) * span[live].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
            has = level < times[live]
            register = ((draw[has] >> np.uint64(32)) * np.uint64(registers)) >> np.uint64(32)
            np.minimum.at(out.reshape(-1), text[live[has]] * registers + register.astype(np.int64), time[has])
        again = (np.isinf(out).any(1) & (total > 0))[text]
        key, text, times, low, span, until = key[again], text[again], times[again], low[again], span[again], until * 3
    return total > 0, out


def bands(points: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key per band of registers."""
    x = words.mix(points.view(np.uint64)).reshape(len(points), points.shape[1] // rows, rows)
    joined = (x * words.powers(rows, _PLACE)).sum(2, dtype=np.uint64)
    return words.mix(joined + np.arange(joined.shape[1], dtype=np.uint64)).view(np.int64)


def similarity(a: list[bytes], b: list[bytes], width: int = 5) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle bags of each pair; 0 where neither text has words."""
    text, shingle, times = bags(a + b, width)
    pair = text % len(a)
    order = np.lexsort((shingle, pair))
    pair, shingle, times = pair[order], shingle[order], times[order]
    same = np.flatnonzero((shingle[1:] == shingle[:-1]) & (pair[1:] == pair[:-1]))
    shared = np.bincount(pair[same], np.minimum(times[same], times[same + 1]), len(a))
    return shared / np.maximum(np.bincount(pair, times, len(a)) - shared, 1)


def similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of texts (``node``, ``text``) whose similarity is at least ``threshold``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([t.encode() for t in batch.column(i).to_pylist()] for i in (2, 3))
            for first, run in words.slices(a):
                near = similarity(run, b[first : first + len(run)]) >= threshold
                yield batch.select(["a", "b"]).slice(first, len(run)).filter(pa.array(near))

    left, right = (texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return saved(both.mapInArrow(check, "a long, b long"), "similar")


def uniting(bag: tuple[np.ndarray, ...], component: np.ndarray, part: np.ndarray, keys: np.ndarray, band: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links (first text, second text) that join all components which near copies in one band connect.

    ``bag`` has (text index, shingle, number of times), by text; every text has shingles.
    Only texts of different components are compared, and of different parts if there are two. Components that a link
    joins count as one from then on. Texts that share one of the ``keys`` before ``band`` have met there.
    """
    text, shingle, times = bag
    total = np.bincount(text, times, len(component))
    names, shingle = np.unique(shingle, return_inverse=True)
    cuts = np.searchsorted(text, np.arange(len(component) + 1))
    sought, component, open_ = np.zeros(len(names), np.int64), component.copy(), np.ones(len(component), bool)
    before = keys[:, : int(np.flatnonzero(keys[0] == band)[0])]
    several = part.min() < part.max()
    _, of, members = np.unique(component, return_inverse=True, return_counts=True)
    a, b = [], []
    for i in np.argsort(members[of], kind="stable"):  # the largest component comes last and finds nothing left to do
        open_[i] = False
        other = open_ & (component != component[i]) & (np.minimum(total, total[i]) >= threshold * np.maximum(total, total[i]))
        if several:
            other &= part != part[i]
        other[other] = ~(before[other] == before[i]).any(1)
        if not other.any():
            continue
        own = slice(cuts[i], cuts[i + 1])
        sought[shingle[own]] = times[own]
        shared = np.add.reduceat(np.minimum(sought[shingle], times), cuts[:-1])
        sought[shingle[own]] = 0
        near = np.flatnonzero(other & (shared / (total + total[i] - shared) >= threshold))
        joined, first = np.unique(component[near], return_index=True)
        a += [i] * len(first)
        b += near[first].tolist()
        component[np.isin(component, joined)] = component[i]
    return np.array(a, np.int64), np.array(b, np.int64)


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def grouped(docs: DataFrame, threshold: float) -> DataFrame:
    """(doc_id, node, component) of each row of ``docs``: its id, the hash of its text and its group.

    A group is all documents that a chain of near copies joins; its name tells it apart whatever its ids.

    Equal texts are one class by their hash and enter the search once. Every text is first compared with the text
    that shares the most crowded bands with it; then, in bands that still hold several groups, texts of different
    groups are compared block by block. So no link between groups is missed and no pairs are made within a group.
    Null and empty texts are equal to each other; texts of fewer than five words are one shingle.
    """
    named = docs.select(F.col("doc_id").cast("long"), _text().alias("text"), F.xxhash64(_text()).alias("node"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in words.slices(t.encode() for t in batch.column("text").to_pylist()):
                has, points = signatures(run)
                keys = bands(points[has])
                nodes = batch.column("node").to_numpy()[first : first + len(run)][has]
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(list(keys), pa.list_(pa.int64()))], ["node", "keys"])

    signed = saved(named.select("text", "node").mapInArrow(sign, "node long, keys array<long>"), "signatures")
    kept = signed.select("node", F.explode("keys").alias("band"))
    crowds = kept.groupBy("band").agg(F.count("node").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"))
    members = saved(kept.join(crowds.where("low < high").select("band", "n"), "band").distinct(), "members")
    texts = saved(named.join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]).select("node", "text"), "texts")

    weight = members.groupBy("node").agg(F.sum("n").alias("weight"))
    hubs = members.join(weight, "node").groupBy("band").agg(F.max(F.struct("weight", "node")).alias("hub"))
    nearest = members.join(hubs, "band").groupBy("node").agg(F.max("hub").alias("hub"))
    first = saved(nearest.select(F.col("node").alias("a"), F.col("hub.node").alias("b")).where("a != b"), "pairs")
    links = similar(first, texts, threshold)
    found = members.select("node", "band").join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    found = saved(found.join(texts.select("node", F.octet_length("text").alias("bytes")), "node"), "found")
    mixed = found.groupBy("band").agg(F.min("component").alias("lowest"), F.max("component").alias("highest"), F.count("node").alias("count"), F.sum("bytes").alias("bytes"))
    mixed = mixed.where("lowest < highest").withColumn("n", F.ceil(F.greatest(F.col("count") / BLOCK, F.col("bytes") / BLOCK_BYTES)))
    group = ["band", "low", "high"]
    dealt = pairs_of_blocks(found.select("node", "band", "component"), mixed, ["band"])
    dealt = dealt.join(texts.join(signed.dropDuplicates(["node"]), "node"), "node").repartition(*group).sortWithinPartitions(*group)

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for met in runs_of(batches, group):
            col = lambda name: met.column(name).to_numpy()
            a, b = uniting(bags([t.encode() for t in met.column("text").to_pylist()]), col("component"), col("part"), np.stack(col("keys")), col("band")[0], threshold)
            yield pa.RecordBatch.from_arrays([pa.array(col("node")[a]), pa.array(col("node")[b])], ["a", "b"])

    groups = components(links.union(saved(dealt.mapInArrow(unite, "a long, b long"), "united")))

    return named.select("doc_id", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with a column class_id: the smallest doc_id among the documents that a chain of near copies joins.

    It is null only where all these ids are null. A class_id that ``docs`` has already is replaced.
    """
    joined = grouped(docs, threshold)
    names = joined.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    by_text = joined.select("node", "component").distinct().join(names, "component").select("node", "class_id")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(_text()).alias("node")).join(by_text, "node")
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "class_id"], "class_id")


def keep_one(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, or any one of several rows with that id.

    Groups stay apart even if their ids are equal or all null. Which rows stay is decided from ids and hashes; only then
    are the rows themselves shuffled, once.
    """
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("none")), "node").alias("key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first")
    kept = grouped(docs, threshold).groupBy("component").agg(first).select("first.*").select(key)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(_text()).alias("node")).select("row", key)
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
