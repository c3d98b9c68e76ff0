"""Removing benchmark items from training texts with a suffix automaton of their words.

The automaton holds every run of words of every item. A text's words are fed to it one by one, and after each word it
gives the longest ending of the text so far that is part of an item. Endings of ``window`` words or more, and whole items
that are shorter, are matches. Words are lower case and parted by anything in ASCII that is no letter or digit.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.llm import words
from grantflow.storage import saved

#: Words of items in one automaton, which every task holds; more items are searched for in further passes.
BLOCK = 200_000

_word = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_fold = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Stands between texts; folded words hold no capital letter.
_END = b"E"


@dataclass(frozen=True)
class Automaton:
    """A suffix automaton over numbered words; state 0 is the start."""

    numbers: dict[bytes, int]
    follow: list[dict[int, int]]
    link: list[int]
    length: list[int]
    window: int
    #: The state of the last ``window`` words of each state, and the nearest ending of each that is a whole shorter item.
    windows: list[int]
    whole: list[int]
    #: The items that hold a window or are a shorter item, by state.
    items: dict[int, set[str | None]]
    shortest: int

    def longest(self, said: list[int]) -> Iterator[tuple[int, int]]:
        """(state, number of words) of the longest ending that is part of an item, after each word of ``said``."""
        state = size = 0
        for w in said:
            while state and w not in self.follow[state]:
                state = self.link[state]
                size = self.length[state]
            state = self.follow[state].get(w, 0)
            size = size + 1 if state else 0
            yield state, size

    def matches(self, said: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """(spans of words in matches, states of the matches); spans may overlap."""
        spans, states = [], set()
        for i, (state, size) in enumerate(self.longest(said), 1):
            if size >= self.window:
                spans.append((i - size, i))
                states.add(self.windows[state])
            at = self.whole[state if size == self.length[state] else self.link[state]]
            while at:
                spans.append((i - self.length[at], i))
                states.add(at)
                at = self.whole[self.link[at]]
        return spans, states


def automaton(items: list[tuple[str | None, list[bytes]]], window: int) -> Automaton:
    """The automaton of items (id, words)."""
    numbers: dict[bytes, int] = {_END: -2}
    follow, link, length = [{}], [0], [0]

    def split(state: int, w: int) -> int:
        """The state after ``w`` for exactly the words of ``state``: the one there is, or a part of it cut off."""
        after = follow[state][w]
        if length[after] == length[state] + 1:
            return after
        new = len(follow)
        follow.append(dict(follow[after]))
        link.append(link[after])
        length.append(length[state] + 1)
        link[after] = new
        while follow[state].get(w) == after:
            follow[state][w] = new
            if not state:
                break
            state = link[state]
        return new

    texts = [[numbers.setdefault(w, len(numbers)) for w in said] for _, said in items]
    for said in texts:
        last = 0
        for w in said:
            if w in follow[last]:
                last = split(last, w)
                continue
            new = len(follow)
            follow.append({})
            link.append(0)
            length.append(length[last] + 1)
            at = last
            while w not in follow[at]:
                follow[at][w] = new
                if not at:
                    break
                at = link[at]
            else:
                link[new] = split(at, w)
            last = new

    windows, whole, holders = [0] * len(follow), [0] * len(follow), {}
    by_length = sorted(range(1, len(follow)), key=length.__getitem__)
    for state in by_length:
        if length[state] >= window:
            windows[state] = state if length[link[state]] < window else windows[link[state]]
    for (name, _), said in zip(items, texts):
        state = 0
        for i, w in enumerate(said, 1):
            state = follow[state][w]
            if i >= window:
                holders.setdefault(windows[state], set()).add(name)
        if 0 < len(said) < window:
            whole[state] = state
            holders.setdefault(state, set()).add(name)
    for state in by_length:
        whole[state] = whole[state] or whole[link[state]]
    return Automaton(numbers, follow, link, length, window, windows, whole, holders, min((min(len(t), window) for t in texts if t), default=window))


def automata(items: DataFrame, window: int) -> Iterator[Automaton]:
    """Automata of at most BLOCK words, or one longer item, that together hold all ``items`` (``item_id``, ``text``); one at least."""
    block, size, made = [], 0, False
    for name, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null").toLocalIterator():
        said = text.encode().translate(_fold).split()
        if block and size + len(said) > BLOCK:
            yield automaton(block, window)
            block, size, made = [], 0, True
        block.append((name, said))
        size += len(said)
    if block or not made:
        yield automaton(block, window)


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as spans that neither meet nor overlap, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def found(texts: list[bytes], items: Automaton) -> tuple[list[int], dict[int, tuple[list, set]]]:
    """(number of words of each text, spans and states of the matches by number of the text)."""
    said = (b" " + _END + b" ").join([t.translate(_fold) for t in texts] + [b""]).split()
    ids = np.fromiter((items.numbers.get(w, -1) for w in said), np.int64, len(said))
    ends = np.flatnonzero(ids == -2)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    edge = np.flatnonzero(np.diff(ids >= 0, prepend=False, append=False))
    out: dict[int, tuple[list, set]] = {}
    for a, b in edge.reshape(-1, 2)[edge[1::2] - edge[0::2] >= items.shortest].tolist():
        spans, states = items.matches(ids[a:b].tolist())
        if spans:
            text = int(np.searchsorted(ends, a))
            mine = out.setdefault(text, ([], set()))
            mine[0].extend((a + i - int(starts[text]), a + j - int(starts[text])) for i, j in joined(spans))
            mine[1].update(states)
    return (ends - starts).tolist(), out


def searched(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``texts`` with columns n_words, spans (start, end) in words that match an item, and items, the matched items' ids."""
    texts = texts.withColumns({"spans": F.lit(None).cast("array<array<long>>"), "items": F.array().cast("array<string>")})
    for i, block in enumerate(automata(items, window)):
        if i:
            texts = saved(texts.drop("n_words"), "searched")
        shared = texts.sparkSession.sparkContext.broadcast(block)

        @F.pandas_udf("n_words long, spans array<array<long>>, items array<string>")
        def search(text: pd.Series, before: pd.Series) -> pd.DataFrame:
            known, out = shared.value, []
            before = before.tolist()
            for first, some in words.slices((t or "").encode() for t in text):
                n, hits = found(some, known)
                for k in range(len(some)):
                    spans, states = hits.get(k, ((), ()))
                    if before[first + k] is not None:
                        spans = [*spans, *(tuple(s) for s in before[first + k])]
                    names = set().union(*(known.items[s] for s in states)) - {None}
                    out.append((n[k], joined(spans), sorted(names)))
            return pd.DataFrame(out, columns=["n_words", "spans", "items"])

        texts = texts.withColumn("hit", search(F.col("text").cast("string"), "spans"))
        texts = texts.withColumns({"n_words": F.col("hit.n_words"), "spans": F.col("hit.spans"), "items": F.array_union("items", "hit.items")}).drop("hit")
    return texts


def matches(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Where the texts of ``docs`` (``doc_id``, ``text``) repeat benchmark ``items`` (``item_id``, ``text``).

    One row per document: doc_id, n_words, spans (start and end in words, the end exclusive, apart from each other) and
    items, the ids of the items found. A match has at least ``window`` words of an item in a row, or all words of a
    shorter one. Null texts have no words; items without an id are matched, but not listed, and an id that several
    items share is listed once.
    """
    return searched(docs.select("doc_id", "text"), items, window).select("doc_id", "n_words", "spans", F.array_sort("items").alias("items"))


def clean(docs: DataFrame, items: DataFrame, window: int = 10, coverage: float = 0.5) -> DataFrame:
    """``docs`` without the spans that match ``items``, and without documents of which more than ``coverage`` matches.

    Matches are those of ``matches``; each is cut out from its first word to its last. All other columns stay.
    """

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text, spans):
            if text is None or not len(spans):
                return text
            at = [m.span() for m in _word.finditer(text)]
            edges = [0, *(x for a, b in spans for x in (at[a][0], at[b - 1][1])), len(text)]
            return "".join(text[i:j] for i, j in zip(edges[::2], edges[1::2]))

        return pd.Series([one(*r) for r in zip(text, spans)], dtype=object)

    rows = searched(docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text")), items, window)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return rows.where(hit <= F.col("n_words") * coverage).withColumn("text", cut("text", "spans")).select(
        *[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
