"""Periodic runs against a search of all stretches and periods, on made-up words."""

import random

import numpy as np
import pytest

from corpus_rows import documents  # the fixture

from grantflow.llm import periodic_runs


def by_hand(said, shortest=12):
    """(start, length, period) of all runs, found by trying each period."""
    found = {}
    for q in range(1, len(said) // 2 + 1):
        i = 0
        while i + q < len(said):
            j = i
            while j + q < len(said) and said[j] == said[j + q]:
                j += 1
            if j - i + q >= max(shortest, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def texts(rng):
    for _ in range(500):
        said = []
        while len(said) < rng.choice([5, 40, 200]):
            phrase = rng.choices("abcdefghij"[: rng.choice([2, 4, 10])], k=rng.randint(1, 30))
            said += (phrase * rng.choice([1, 1, 2, 3, 20]))[: rng.randint(1, 90)]
            said += [f"u{rng.random()}"] * rng.choice([0, 0, 1])
        yield said


def test_all_runs_are_found():
    rng = random.Random(7)
    every = [*texts(rng), list("ab") * 2000, ["x"] * 5000, (["q"] + ["x"] * 20) * 9]
    name = {w: i for i, w in enumerate({w for said in every for w in said})}
    at = np.cumsum([0, *map(len, every)])
    line = np.array([name[w] for said in every for w in said])
    found = periodic_runs.runs(line, np.repeat(np.arange(len(every)), np.diff(at)))
    expected = [(int(a) + s, n, q) for a, said in zip(at, every) for s, n, q in by_hand(said)]
    assert len(expected) > 300 and found == sorted(expected, key=lambda r: (r[0], r[2]))


def test_each_run_is_said_once(documents):
    rows = [(1, "so it " + "goes on\n" * 8 + "and ends"), (2, None), (3, " \t"), (None, "la " * 12), (4, "la " * 11), (4, "la " * 11)]
    found = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.text) for r in periodic_runs.collapse(documents(rows)).collect()))
    assert found == [(0, 12, [(0, 12, 1)], "la"), (1, 19, [(1, 16, 2)], "so it goes on and ends"), (2, 0, [], ""), (3, 0, [], ""),
                     (4, 11, [], " ".join(["la"] * 11)), (4, 11, [], " ".join(["la"] * 11))]
    assert periodic_runs.collapse(documents([])).count() == 0
