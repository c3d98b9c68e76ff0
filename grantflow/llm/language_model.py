"""Log-probabilities of texts under a hierarchical Pitman-Yor model of words.

Every distinct preceding word has a restaurant of its own, where the words that follow it are seated. All these
restaurants share one parent over single words, whose own parent is uniform. Seatings are sampled by Gibbs sweeps, and
probabilities come from the average of several seatings.

The model is too large for one machine. Texts are read once, in blocks; a block keeps each document as indexes into the
block's distinct pairs of words. Restaurants are dealt to shards by the hash of their word. A shard samples its own
restaurants together with a parent that sees only them, as contexts dealt at random are a fair sample of all. The
guests that all shards send on then fill the true parent, whose words are dealt to shards in the same way. A block asks
both kinds of shards about its pairs and words, and is scored with the answers. Words are known by 64-bit hashes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.llm import words
from grantflow.storage import discard, saved

#: Tokens after which a block ends, after its current slice of texts; also the tokens of the corpus for each shard.
BLOCK_TOKENS = 4_000_000
#: A preceding word with more of the corpus than one in so many is dealt over all shards, if it would also fill an
#: eighth of a shard. So there are at most this many such words.
BUSY = 1 << 16
#: Discount and strength of the restaurants by preceding word and of their parent.
CONTEXT_PRIOR, PARENT_PRIOR = (0.8, 3.0), (0.7, 5.0)
BURN_IN, SAMPLES = 2, 4

_END = np.uint64(0x5851F42D4C957F2D)
#: Kinds of rows; within a block they are read in this order. Those of BLOCK and GUESTS hold ascending hashes as steps.
PAIRS, WORDS, BLOCK, TEXT, GUESTS, TOTALS, FREQUENT = range(7)
_FIELDS = {"block": pa.int64(), "kind": pa.int32(), "shard": pa.int32(), "a": pa.binary(), "b": pa.binary(), "c": pa.binary(),
           "doc_id": pa.int64(), "held_out": pa.bool_(), "n": pa.int64()}
_SCHEMA = "block long, kind int, shard int, a binary, b binary, c binary, doc_id long, held_out boolean, n long"


def pack(x: np.ndarray) -> bytes:
    """``x`` compressed with the first bytes of all numbers first, then their second bytes, and so on."""
    return zstandard.ZstdCompressor(level=1).compress(x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes())


def unpack(packed: bytes, dtype) -> np.ndarray:
    """The numbers that ``pack`` compressed."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def batches_of(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    """``rows`` as Arrow batches; arrays are packed and absent columns null."""
    for k in range(0, len(rows), 1000):
        run = [{f: pack(np.ascontiguousarray(x)) if isinstance(x, np.ndarray) else x for f, x in r.items()} for r in rows[k : k + 1000]]
        yield pa.RecordBatch.from_pylist(run, pa.schema(list(_FIELDS.items())))


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each token, tokens of each text); the last token of each text is its end."""
    h, _, first = words.word_hashes(texts, lower=True)
    n = np.diff(first) + 1
    out = np.full(int(n.sum()), _END)
    inner = np.ones(len(out), bool)
    inner[np.cumsum(n) - 1] = False
    out[inner] = h
    return out, n


def shrink(indexes: np.ndarray) -> np.ndarray:
    """Ascending indexes as 16-bit steps; 65535 means that the step goes on."""
    steps = np.diff(indexes, prepend=0)
    more = steps // 65535
    out = np.full(int(more.sum()) + len(steps), 65535, "<u2")
    out[np.cumsum(more + 1) - 1] = steps % 65535
    return out


def grow(steps: np.ndarray) -> np.ndarray:
    """The indexes that ``shrink`` took."""
    return np.cumsum(steps, dtype=np.int64)[steps < 65535]


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Numbers of tables at which so many customers of a dish sit down one after another.

    ``new_table`` is the mass of opening a table. After the first few, customers of large dishes come in groups that
    find the same odds.
    """
    tables = (customers > 0).astype(float)
    live, seated = np.flatnonzero(customers > 1), 1
    while len(live):
        group = max(1, seated // 8)
        odds = new_table[live] / (seated - discount * tables[live] + new_table[live])
        tables[live] += rng.binomial(np.minimum(group, customers[live] - seated).astype(np.int64), odds)
        seated += group
        live = live[customers[live] > seated]
    return np.minimum(tables, customers)


def seatings(context: np.ndarray, word: np.ndarray, counts: np.ndarray, share: np.ndarray, seed: int) -> np.ndarray:
    """Average tables of each (context, word) that was met ``counts`` times.

    ``share`` is the part of each context's words that is here: 1, or less for a word dealt over all shards.
    """
    (d, strength), (d0, strength0) = CONTEXT_PRIOR, PARENT_PRIOR
    rng = np.random.default_rng(seed)
    n_words = int(word.max(initial=-1)) + 1
    tables, total = (counts > 0).astype(float), np.zeros(len(counts))
    again = np.flatnonzero(counts > 1)
    for sweep in range(BURN_IN + SAMPLES):
        guests = np.bincount(word, tables, n_words)
        parent_tables = np.minimum(guests, 1) if sweep == 0 else parent_tables
        uniform = (strength0 + d0 * parent_tables.sum()) / (n_words + 1)
        parent_tables = seat(guests, np.full(n_words, uniform), d0, rng)
        parent = (guests - d0 * parent_tables + uniform) / (strength0 + guests.sum())
        opening = strength + d * np.bincount(context, tables, len(share)) / share
        tables[again] = seat(counts[again], opening[context[again]] * parent[word[again]], d, rng)
        if sweep >= BURN_IN:
            total += tables / SAMPLES
    return total


def shard_of(h: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash; it never falls as hashes rise."""
    return ((h >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def pairs_by_shard(row: dict, busy: np.ndarray, shards: int) -> tuple[np.ndarray, ...]:
    """(words of a block, and for each of its pairs: context, word, shard, and the order in which shards get them)."""
    known = np.cumsum(unpack(row["a"], np.uint64))
    follow = unpack(row["b"], "<u4").astype(np.int64)
    context, word = np.repeat(np.arange(len(known)), follow[: len(known)]), follow[len(known) :]
    h = known[context]
    split = np.isin(known, busy)[context]
    h[split] = words.mix(h[split] * np.uint64(3) + known[word[split]])
    shard = shard_of(h, shards)
    return known, context, word, shard, np.argsort(shard, kind="stable")


def read(docs: DataFrame, held_out) -> DataFrame:
    """Blocks of documents: a row per document, one of all pairs of words, one of totals, and one per frequent word."""

    def close(ids: list, held: list, keys: list, sizes: list) -> Iterator[pa.RecordBatch]:
        block = int.from_bytes(os.urandom(8), "little") >> 1
        n = np.concatenate(sizes)
        known, word = np.unique(np.concatenate(keys), return_inverse=True)
        before = np.concatenate([word[-1:], word[:-1]])
        pairs, index = np.unique(before * len(known) + word, return_inverse=True)
        taught = np.repeat(~np.array(held, bool), n)
        counts = np.bincount(index, taught, len(pairs)).astype("<u4")
        index = np.sort(index + (np.repeat(np.arange(len(n)), n) << 32)) & 0xFFFFFFFF
        cuts = np.concatenate([[0], np.cumsum(n)]).tolist()
        rows = [{"block": block, "kind": TEXT, "a": shrink(index[a:b]), "doc_id": i, "held_out": h, "n": b - a} for i, h, a, b in zip(ids, held, cuts, cuts[1:])]
        follow = np.concatenate([np.bincount(pairs // len(known), minlength=len(known)), pairs % len(known)]).astype("<u4")
        rows.append({"block": block, "kind": BLOCK, "a": np.diff(known, prepend=np.uint64(0)), "b": follow, "c": counts})
        rows.append({"block": block, "kind": TOTALS, "n": len(word)})
        met = np.bincount(word)
        rows += [{"block": block, "kind": FREQUENT, "doc_id": int(known[i].view(np.int64)), "n": int(met[i])} for i in np.flatnonzero(met > max(BLOCK_TOKENS // BUSY, len(word) // BUSY))]
        yield from batches_of(rows)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, size = ([], [], [], []), 0
        for batch in batches:
            ids, held = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for first, run in words.slices((t or "").encode() for t in batch.column(1).to_pylist()):
                keys, n = tokens(run)
                for part, x in zip(state, (ids[first : first + len(run)], held[first : first + len(run)], [keys], [n])):
                    part.extend(x)
                size += len(keys)
                if size >= BLOCK_TOKENS:
                    yield from close(*state)
                    state, size = ([], [], [], []), 0
        if size:
            yield from close(*state)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out"))
    return rows.mapInArrow(task, _SCHEMA)


def by_shard(asked: DataFrame, reply: Callable[[list[dict]], list[dict]]) -> DataFrame:
    """``reply`` to all rows of each shard at once."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["shard"] != row["shard"]:
                    yield from batches_of(reply(held))
                    held = []
                held.append(row)
        if held:
            yield from batches_of(reply(held))

    return asked.repartition("shard").sortWithinPartitions("shard", "block").mapInArrow(task, _SCHEMA)


def joined(rows: list[dict], column: str, dtype) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *(unpack(r[column], dtype) for r in rows)])


def by_context(blocks: DataFrame, busy: np.ndarray, shards: int) -> DataFrame:
    """What the restaurants say of each block's pairs, the guests they send to their parent, and totals of busy words.

    Per pair: the probability of the word at its own tables and that of going on to the parent. For busy words, whose
    totals no shard knows, the first is a mass and the second -1.
    """
    d, strength = CONTEXT_PRIOR

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known, context, word, shard, order = pairs_by_shard(row, busy, shards)
                parts = known[context[order]], known[word[order]], unpack(row["c"], "<u4")[order]
                cuts = np.searchsorted(shard[order], np.arange(shards + 1)).tolist()
                yield from batches_of([{"block": row["block"], "shard": s, **dict(zip("abc", (x[i:j] for x in parts)))} for s, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j])

    def reply(rows: list[dict]) -> list[dict]:
        asked = [unpack(r["a"], np.uint64) for r in rows]
        at = np.cumsum([0, *map(len, asked)]).tolist()
        contexts, u = np.unique(np.concatenate(asked), return_inverse=True)
        known, w = np.unique(joined(rows, "b", np.uint64), return_inverse=True)
        pairs, index = np.unique(u * len(known) + w, return_inverse=True)
        counts = np.bincount(index, joined(rows, "c", "<u4"), len(pairs))
        u, w = pairs // len(known), pairs % len(known)
        split = np.isin(contexts, busy)
        tables = seatings(u, w, counts, np.where(split, 1 / shards, 1.0), rows[0]["shard"])
        customers, seated = np.bincount(u, counts), np.bincount(u, tables)
        own = counts - d * tables
        own = np.where(split[u], own, own / (strength + customers[u])).astype("<f4")
        onward = np.where(split, -1, (strength + d * seated) / (strength + customers)).astype("<f4")[u]
        out = [{"block": r["block"], "kind": PAIRS, "shard": r["shard"], "a": own[index[i:j]], "b": onward[index[i:j]]} for r, i, j in zip(rows, at, at[1:])]
        guests, met = np.bincount(w, tables), np.bincount(w, counts)
        cuts = np.searchsorted(shard_of(known, shards), np.arange(shards + 1)).tolist()
        out += [{"block": -1, "kind": GUESTS, "shard": s, "a": np.diff(known[i:j], prepend=np.uint64(0)), "b": guests[i:j], "c": met[i:j]} for s, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
        return out + [{"block": -1, "kind": FREQUENT, "doc_id": int(contexts[i].view(np.int64)), "a": np.array([customers[i], seated[i]])} for i in np.flatnonzero(split)]

    return by_shard(blocks.where(F.col("kind") == BLOCK).mapInArrow(ask, _SCHEMA), reply)


def by_word(blocks: DataFrame, guests: DataFrame, shards: int) -> DataFrame:
    """What the parent says of each block's words (guests less discounts, count in the training text), and its totals."""
    d0, strength0 = PARENT_PRIOR

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known = np.cumsum(unpack(row["a"], np.uint64))
                cuts = np.searchsorted(shard_of(known, shards), np.arange(shards + 1)).tolist()
                yield from batches_of([{"block": row["block"], "kind": WORDS, "shard": s, "a": known[i:j]} for s, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j])

    def reply(rows: list[dict]) -> list[dict]:
        sent = [r for r in rows if r["kind"] == GUESTS]
        hashes = [np.zeros(0, np.uint64), *(np.cumsum(unpack(r["a"], np.uint64)) for r in sent)]
        known, index = np.unique(np.concatenate(hashes), return_inverse=True)
        guests, met = (np.bincount(index, joined(sent, c, float), len(known)) for c in "bc")
        rng = np.random.default_rng(rows[0]["shard"])
        tables, total = np.minimum(guests, 1), np.zeros(len(known))
        n_words = (met > 0).sum()
        for sweep in range(BURN_IN + SAMPLES):
            uniform = (strength0 + d0 * shards * tables.sum()) / (shards * n_words + 1)
            tables = seat(guests, np.full(len(known), uniform), d0, rng)
            total += tables / SAMPLES if sweep >= BURN_IN else 0
        own = (guests - d0 * total).astype("<f4")
        out = [{"block": -1, "kind": TOTALS, "a": np.array([guests.sum(), total.sum(), n_words, met.sum()], float)}]
        for r in rows:
            if r["kind"] == WORDS:
                at = np.searchsorted(known, unpack(r["a"], np.uint64))
                # Each word of a block was sent on by the shard that holds its pairs, so it is here.
                out.append({"block": r["block"], "kind": WORDS, "shard": r["shard"], "a": own[at], "b": met[at]})
        return out

    asked = blocks.where(F.col("kind") == BLOCK).mapInArrow(ask, _SCHEMA)
    return by_shard(asked.union(guests.where(F.col("kind") == GUESTS)), reply)


def summed(rows: DataFrame, n: int) -> dict[int | None, np.ndarray]:
    """Sums of the ``n`` numbers in column ``a`` for each ``doc_id``, added up in the tasks first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for key, x in zip(*(c.to_pylist() for c in batch.columns)):
                total[key] = total.get(key, 0) + unpack(x, float)
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([x.tolist() for x in total.values()], pa.list_(pa.float64()))], ["key", "x"])

    parts = rows.select("doc_id", "a").mapInArrow(add, "key long, x array<double>")
    return {r[0]: np.array(r[1:]) for r in parts.groupBy("key").agg(*(F.sum(F.col("x")[i]) for i in range(n))).collect()}


def scores(docs: DataFrame, held_out, shard_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """log10 probabilities of all texts (``doc_id``, ``text``) under a model of those for which ``held_out`` is false.

    One row per document: doc_id, held_out, n_tokens, n_known (tokens that the training text has), train_tokens,
    base_score (single words with half a count added to each) and score. A text's end is a token, so null and empty
    texts have one; it is also what precedes a text's first word. Without training texts every word is unknown. There
    is a shard for every ``shard_tokens`` tokens, so scores don't depend on how Spark divides its work.
    """
    blocks = saved(read(docs, held_out), "blocks")
    n_tokens = blocks.where(F.col("kind") == TOTALS).agg(F.sum("n")).first()[0] or 0
    shards = 1 + n_tokens // shard_tokens
    often = blocks.where(F.col("kind") == FREQUENT).groupBy("doc_id").agg(F.sum("n").alias("n")).where(F.col("n") > max(n_tokens // BUSY, shard_tokens // 8))
    busy = np.sort(np.array([r["doc_id"] for r in often.select("doc_id").collect()], np.int64).view(np.uint64))
    pairs = saved(by_context(blocks, busy, shards), "pairs")
    parents = saved(by_word(blocks, pairs, shards), "words")
    # The guests have reached their parent; without their files the last step, which moves the most, has more room.
    told = saved(pairs.where(F.col("kind") != GUESTS), "answers")
    discard(pairs)
    guests, tables, distinct, trained = summed(parents.where(F.col("kind") == TOTALS), 4).get(None, np.zeros(4)).tolist()
    totals = summed(told.where(F.col("kind") == FREQUENT), 2)
    busy_totals = np.array([totals[int(h)] for h in busy.view(np.int64)]).reshape(-1, 2)
    (d, strength), (d0, strength0) = CONTEXT_PRIOR, PARENT_PRIOR
    unseen = (strength0 + d0 * tables) / (distinct + 1)

    def model(row: dict, parts: list[dict]) -> tuple[np.ndarray, ...]:
        """For each pair of a block: log10 probability, that of the word alone, and whether the word is known."""
        known, context, word, _, order = pairs_by_shard(row, busy, shards)
        answers, alone = ([p for p in parts if p["kind"] == k] for k in (PAIRS, WORDS))
        own, onward = np.empty(len(order)), np.empty(len(order))
        own[order], onward[order] = joined(answers, "a", "<f4"), joined(answers, "b", "<f4")
        above, met = (joined(alone, "a", "<f4").astype(float) + unseen) / (strength0 + guests), joined(alone, "b", float)
        split = np.flatnonzero(onward < 0)
        customers, seated = busy_totals[np.searchsorted(busy, known[context[split]])].T
        own[split] /= strength + customers
        onward[split] = (strength + d * seated) / (strength + customers)
        base = np.log10((met + 0.5) / (trained + 0.5 * (distinct + 1)))
        return np.log10(own + onward * above[word]), base[word], (met > 0)[word]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, found = [], None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["kind"] < BLOCK:
                    parts.append(row)
                elif row["kind"] == BLOCK:
                    found, parts = model(row, parts), []
                else:
                    index = grow(unpack(row["a"], "<u2"))
                    score, base, known = (x[index].sum() for x in found)
                    out.append((row["doc_id"], row["held_out"], row["n"], int(known), int(trained), float(base), float(score)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    every = blocks.union(told).union(parents).where((F.col("block") >= 0) & (F.col("kind") <= TEXT)).drop("c")
    scored = saved(every.repartition("block").sortWithinPartitions("block", "kind", "shard").mapInArrow(
        task, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"), "scores")
    for used in (blocks, told, parents):
        discard(used)
    return scored


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model that never saw a fixed fifth of them; a null id is always learnt from."""
    return scores(docs, F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False)))
