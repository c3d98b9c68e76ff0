"""Benchmark matches against a search for every window, on made-up texts."""

import random
import re

import pytest

from corpus_rows import documents  # the fixture

from grantflow.llm import contamination


def by_hand(text, items, window):
    """(number of words, numbers of the words hit, ids of the items found)."""
    said, hit, names = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(window, len(item))
        wanted = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(said) - size + 1):
            if tuple(said[i : i + size]) in wanted:
                hit |= set(range(i, i + size))
                names.add(name)
    return len(said), hit, names


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block", [200_000, 30])
def test_matches_equal_a_search_for_every_window(spark, documents, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK", block)
    rng = random.Random(5)

    def text(n):
        return "".join(rng.choice(["a", "B", "c", "É", "d4"]) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))

    items = [(i, text(rng.randint(5, 14))) for i in range(12)] + [(20, "one"), (21, None), (22, " ?!"), (None, "no id"), (23, "a b c d4 a"), (23, "same id")]
    rows = [(i, text(rng.randint(0, 60))) for i in range(80)]
    rows += [(100 + i, f"x{i} {t} y") for i, t in items if i is not None] + [(300, None), (301, "One. NO  id"), (None, "same-id"), (None, "same-id")]
    found = contamination.matches(documents(rows), spark.createDataFrame(items, "item_id long, text string"), 6).collect()
    got = sorted((str(r.doc_id), r.n_words, [tuple(s) for s in r.spans], r.items) for r in found)
    expected = []
    for i, t in rows:
        n, hit, names = by_hand(t, items, 6)
        spans = [(a, min(b for b in range(a, n + 1) if b not in hit)) for a in sorted(hit) if a - 1 not in hit]
        expected.append((str(i), n, spans, sorted(str(x) for x in names - {None})))
    assert got == sorted(expected)
    assert 20 < sum(len(r[3]) > 0 for r in expected) < 100


def test_matches_are_cut_out(spark, documents):
    items = spark.createDataFrame([(1, "The quick brown fox jumps.")], "item_id long, text string")
    rows = [(1, "So: the QUICK brown fox jumps! And then it sleeps for a while."), (2, "The quick brown fox jumps, ok"), (3, None), (4, ""), (5, "The quick brown fox")]
    left = contamination.clean(documents(rows), items)
    assert left.columns == ["doc_id", "text", "source", "node"]
    assert {r.doc_id: r.text for r in left.collect()} == {1: "So: ! And then it sleeps for a while.", 3: None, 4: "", 5: "The quick brown fox"}
    assert contamination.clean(documents(rows), items.limit(0)).count() == 5
    assert contamination.clean(documents([]), items).count() == 0
