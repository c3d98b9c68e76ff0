"""Packing, mixing and token files on small made-up texts, against plain Python."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_rows import documents  # the fixture

from grantflow.llm import mixing, packing, simple8b, token_files

ODD = [(1, "Hello, world. Hello"), (2, None), (3, ""), (None, "a b"), (4, "Σίσυφος ΣΑΣ É é <|endoftext|> it's 12,5"), (4, "Hello, world. Hello"), (5, "word " * 300)]


def ids(text, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_plan_is_best_fit_decreasing():
    rng = np.random.default_rng(1)
    for _ in range(100):
        capacity = int(rng.choice([5, 16, 100]))
        counts = Counter(rng.integers(1, capacity + 1, 60).tolist())
        runs, free = packing.plan(dict(counts), capacity), []
        for n in sorted(counts.elements(), reverse=True):
            fits = [x for x in free if x >= n]
            if fits:
                free.remove(min(fits))
            free.append((min(fits) if fits else capacity) - n)
        ends = {(r[0], r[1]): s[1] if s[0] == r[0] else counts[r[0]] for r, s in zip(runs.tolist(), [*runs.tolist()[1:], [0, 0]])}
        bins = {b + i // per for n, first, per, b, _ in runs.tolist() for i in range(ends[n, first] - first)}
        assert len(bins) == len(free)


def test_every_token_has_one_place(documents):
    rows = packing.best_fit(documents(ODD), capacity=64).collect()
    texts = sorted((ids(text, 1)[k : k + 64].tobytes() for _, text in ODD for k in range(0, len(ids(text, 1)), 64)))
    assert sorted(zlib.crc32(t) for t in texts) == sorted(r.ids_crc32 for r in rows)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert packing.best_fit(documents([])).count() == 0


def test_mix_fills_capped_targets(documents):
    rows = [(i, "w " * (1 + i % 7), s) for s, n in (("a", 400), ("b", 40), ("c", 300), (None, 200)) for i in range(n)] + [(None, None, "a"), (1, "", "b")]
    mixed = mixing.mix(documents(rows)).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix(documents(rows)).collect()))
    size = Counter()
    for _, text, s in rows:
        size[s] += len(re.findall(r"\S+", text or ""))
    weights, target, free = dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), {}, set(size)
    while True:
        level = (sum(size.values()) - sum(target.values())) / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > 3 * size[s]}
        if not over:
            break
        target |= {s: 3 * size[s] for s in over}
        free -= over
    target |= {s: level * weights[s] for s in free}
    for s in size:
        of = [r for r in mixed if r.source == s]
        assert of[0].target == pytest.approx(target[s])
        assert sum(r.taken for r in of) == pytest.approx(target[s], abs=7)
        assert all(r.taken <= 3 * r.size for r in of)
    assert mixing.mix(documents([])).count() == 0


@pytest.mark.parametrize("high", [1, 2, 300, 60_000, 2**40, 2**64 - 1])
def test_simple8b_round_trip(high):
    rng = np.random.default_rng(2)
    for n in (0, 1, 255, 256, 257, 70_000):
        values = rng.integers(0, high, n, dtype=np.uint64)
        words, blocks, escaped = simple8b.encode(values)
        assert (simple8b.decode(words, escaped) == values).all()
        if n > 300:
            assert (simple8b.decode(words[blocks[1] :], escaped) == values[256:]).all()


def test_token_files_round_trip(documents, workdir):
    files = token_files.write(documents(ODD), workdir, file_ids=20)
    rows = token_files.read(files, workdir, with_ids=True).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 4, 5]
    assert sorted(map(tuple, (r.ids for r in rows))) == sorted(tuple(ids(t, 2).tolist()) for _, t in ODD)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()


def test_mixed_rows_are_those_the_mix_takes(spark):
    rows = [(1, "same words here", "a", 5)] * 200 + [(i, f"other text {i}", "b", i) for i in range(300)] + [(None, None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copy long")
    taken = Counter()
    for r in mixing.mix(docs).collect():
        taken[r.doc_id, r.source] += r.repeats
    found = mixing.mixed(docs).collect()
    assert Counter((r.doc_id, r.source) for r in found) == Counter({k: n for k, n in taken.items() if n})
    assert {tuple(r) for r in found} <= set(rows)
