"""Near copies, repeated strings and vector search on small made-up rows, against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_rows import documents  # the fixture

from grantflow.llm import near_copies, repeats, top_k, vector_copies


def test_signatures_estimate_weighted_similarity():
    a, b = (b" ".join(b"w%d" % i for i in range(k, k + 1000)) for k in (0, 60))
    c = b"x y z " * 300
    _, points = near_copies.signatures([a, b, c, c + b"q", b""], 4000)
    assert abs((points[0] == points[1]).mean() - near_copies.similarity([a], [b])[0]) < 0.03
    assert (points[2] == points[3]).mean() > 0.98


def test_near_copies_share_a_class(documents):
    words = [f"w{i}" for i in range(100)]
    changed = words[:50] + ["new"] + words[51:]
    rows = [(7, " ".join(words)), (5, " ".join(changed)), (9, " ".join(words)), (2, " ".join(words[::-1])), (3, None), (4, ""), (None, "short text"), (8, "short text")]
    found = {(r.doc_id, r.class_id) for r in near_copies.classes(documents(rows)).collect()}
    assert found == {(7, 5), (5, 5), (9, 5), (2, 2), (3, 3), (4, 3), (None, 8), (8, 8)}
    assert near_copies.keep_one(documents(rows)).count() == 4
    assert near_copies.classes(documents([])).count() == 0


def test_unlike_texts_stay_without_an_id_of_their_own(documents):
    rows = [(None, "one text"), (None, "one text"), (None, "another text"), (None, None), (4, "a third"), (4, "a fourth"), (4, "a fourth")]
    kept = near_copies.keep_one(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, "another text"), (0, "one text"), (4, "a fourth"), (4, "a third")]


def test_columns_of_the_same_names_stay_or_are_replaced(documents):
    docs = documents([(2, "one text"), (1, "one text"), (3, "another")]).withColumns({"class_id": F.lit("old"), "component": F.lit("c"), "key": F.lit("k")})
    assert sorted((r.doc_id, r.class_id, r.node, r.component, r.key) for r in near_copies.classes(docs).collect()) == [
        (1, 1, "x", "c", "k"), (2, 1, "x", "c", "k"), (3, 3, "x", "c", "k")]
    assert sorted((r.doc_id, r.class_id) for r in near_copies.keep_one(docs).collect()) == [(1, "old"), (3, "old")]


def test_classes_of_a_crowded_group_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 16)
    random.seed(8)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(90):
        words = list(base)
        for at in random.sample(range(120), random.randint(1, 5)):
            words[at] = f"x{random.randint(0, 3)}"
        texts.append(" ".join(words))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in np.flatnonzero(near_copies.similarity([texts[i].encode()] * len(texts), [t.encode() for t in texts]) >= 0.8):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < 90
    found = near_copies.classes(documents(list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [r.class_id for r in found] == group


@pytest.mark.parametrize("piece, most_words", [(repeats.PIECE, 60), (64, 400)])
def test_repeated_strings_match_brute_force(documents, monkeypatch, piece, most_words):
    monkeypatch.setattr(repeats, "PIECE", piece)
    random.seed(3)
    texts = []
    for i in range(40):
        words = [random.choice("ab cd é ef gh".split()) for _ in range(random.randint(0, most_words))]
        texts.append(" ".join(words + ([texts[-1][10:50]] if i % 3 == 2 else [])))
    texts += ["", None, texts[3], "ab" * 200, "x"]
    raw, n = [(t or "").encode() for t in texts], 12
    seen, expected = Counter(t[i : i + n] for t in raw for i in range(len(t) - n + 1)), []
    for t in raw:
        gone = {j for i in range(len(t) - n + 1) if seen[t[i : i + n]] > 1 for j in range(i, i + n)}
        kept = bytes(b for j, b in enumerate(t) if j not in gone)
        expected.append((len(t), len(gone), sum(j - 1 not in gone for j in gone), hashlib.sha256(kept).hexdigest()))
    rows = repeats.remove(documents(list(enumerate(texts))), n).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows] == expected
    assert repeats.remove(documents([])).count() == 0


def vectors(spark):
    rng = np.random.default_rng(4)
    m = rng.standard_normal((300, 16))
    m[100:140] = m[0] + 0.05 * rng.standard_normal((40, 16))
    m[150] = m[149]
    m[160] = 0
    rows = [(i, v) for i, v in enumerate(m.tolist())] + [(500, None), (501, [1.0, None]), (502, [float("nan")] * 16), (503, [])]
    return m, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_top_k_is_exact(spark):
    m, df = vectors(spark)
    scores = np.floor(1024 * m) @ np.floor(1024 * m).T
    rows = top_k.top_k(df, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    expected = [(q, n + 1, v, scores[q, v]) for q in (0, 100, 200) for n, v in enumerate(sorted((v for v in range(300) if v != q), key=lambda v: (-scores[q, v], v))[:10])]
    assert [tuple(r) for r in rows] == expected
    assert top_k.top_k(df.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_vector_links(spark):
    m, df = vectors(spark)
    unit = m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-30)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    rows = {r.vec_id: r for r in vector_copies.near_vectors(df).collect()}
    assert all(rows[i].n_links <= near[i].sum() for i in range(300))
    assert sum(r.n_links for r in rows.values()) >= 0.9 * near.sum()
    assert rows[150].component_id == 149 and not rows[150].kept
    assert all(rows[i].n_links == 0 and rows[i].kept for i in (160, 500, 501, 502, 503))
    assert vector_copies.near_vectors(df.limit(0)).count() == 0
