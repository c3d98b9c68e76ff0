"""Queries without reference SQL, checked against straightforward pandas versions of their rules."""

import math
import random
import re
import zlib

import numpy as np
import pandas as pd

from conftest import data_dir
from grantflow import jobs
from grantflow.operators import text_search
from grantflow.sources.tables import grant_messages, grant_rows

FOLDER = data_dir("sf0.01")


def _key(df):
    pk = df["code_projet"].str.strip()
    sk = df["siret"].str.replace(r"\s", "", regex=True)
    return pk.where(pk != ""), sk.where(sk != "")


def _eq(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return a == b


def test_keyed_upsert(spark):
    rows = grant_rows(spark, FOLDER).toPandas().set_index("uuid")
    got = jobs.keyed_upsert(spark, FOLDER).toPandas().set_index("uuid")
    assert len(got) == len(rows)
    revised = [u for u in rows.index if u[-1] in "01234567"]
    for u in revised[:300]:
        r, g = rows.loc[u], got.loc[u]
        assert _eq(g["date_de_notification"], r["date_de_notification"])
        if pd.notna(r["total_autorise"]):
            assert g["total_contractualise"] == r["total_autorise"] or math.isnan(r["total_autorise"])
        if r["libelle_projet"] is not None:
            assert g["libelle_projet"] == r["libelle_projet"] + " (révisé)"


def test_amount_outliers(spark):
    rows = grant_rows(spark, FOLDER).toPandas()
    rows = rows[rows["total_autorise"] > 0].copy()
    rows["programme"] = rows["programme"].str.strip()
    rows["x"] = np.log10(rows["total_autorise"])
    expected = {}
    for _, g in rows.groupby(rows["programme"].fillna("\0"), sort=False):
        m = np.median(g["x"])
        dmad = np.median(np.abs(g["x"] - m))
        if dmad == 0:
            continue
        z = (g["x"] - m) / (1.4826 * dmad)
        for u, zz in zip(g["uuid"], z):
            if abs(zz) > 3.5:
                expected[u] = zz
    got = {r.uuid: r.robust_z for r in jobs.amount_outliers(spark, FOLDER).collect()}
    assert set(got) == set(expected)
    for u, z in got.items():
        assert math.isclose(z, expected[u], rel_tol=1e-9)


def test_hourly_counts(spark):
    raw = grant_messages(spark, FOLDER).toPandas().sort_values(["partition", "offset"])
    raw["prior"] = raw.groupby("partition")["timestamp"].transform(lambda s: s.cummax().shift(1))
    raw["late"] = (raw["prior"] - raw["timestamp"]).dt.total_seconds() > 3600
    raw["batch"] = [h is not None and next((bytes(x["value"]).decode() for x in h if x["key"] == "source_type"), None) == "batch"
                    for h in raw["headers"]]
    raw["w"] = raw["timestamp"].dt.floor("h")
    exp = raw.groupby("w").agg(n=("offset", "size"), late=("late", "sum"), batch=("batch", "sum"))
    got = jobs.stream_hourly_counts(spark, FOLDER).toPandas().set_index("window_start")
    assert len(got) == len(exp)
    for w, r in exp.iterrows():
        g = got.loc[w]
        assert (g["n_messages"], g["n_late"], g["n_batch"]) == (r["n"], r["late"], r["batch"])
        assert g["window_end"] == w + pd.Timedelta(hours=1)


def _fold(text):
    import unicodedata
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).lower()


def test_keyword_search(spark):
    rows = grant_rows(spark, FOLDER).toPandas()
    word = _fold("hydrogène")

    def hits(text):
        if text is None:
            return 0
        t, n, i = _fold(text), 0, 0
        while True:
            i = t.find(word, i)
            if i < 0:
                return n
            before = t[i - 1] if i > 0 else ""
            after = t[i + len(word)] if i + len(word) < len(t) else ""
            if not (before.isalnum() or after.isalnum()):
                n += 1
            i += 1

    expected = {}
    for u, a, b in zip(rows["uuid"], rows["libelle_projet"], rows["description_courte"]):
        n = hits(a) + hits(b)
        if n:
            expected[u] = n
    got = {r.uuid: r.n_hits for r in jobs.description_keyword_search(spark, FOLDER).collect()}
    assert got == expected


def test_word_counts(spark):
    import re
    import unicodedata
    rows = grant_rows(spark, FOLDER).toPandas()
    units = {(p.strip(), d) for p, d in zip(rows["code_projet"], rows["description_courte"]) if p is not None and d is not None}
    occ, projects = {}, {}
    for p, d in units:
        for w in re.findall(r"[^\W\d_]+", unicodedata.normalize("NFC", d).lower()):
            occ[w] = occ.get(w, 0) + 1
            projects.setdefault(w, set()).add(p)
    got = {r.word: (r.n_occurrences, r.n_projects) for r in jobs.description_word_counts(spark, FOLDER).collect()}
    assert got == {w: (n, len(projects[w])) for w, n in occ.items()}


def test_near_copies_of_descriptions_are_all_connected(spark, monkeypatch):
    monkeypatch.setattr(text_search, "BLOCK", 16)
    rng = random.Random(8)
    texts = []
    for _ in range(90):
        words = [f"w{i}" for i in range(120)]
        for at in rng.sample(range(120), rng.randint(1, 5)):
            words[at] = f"x{rng.randint(0, 3)}"
        texts.append(" ".join(words))
    texts += ["two words", "Two, words!", "", "alone"]
    bags = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} for w in (re.findall(r"\w+", t.lower()) for t in texts)]

    def groups(links):
        of = list(range(len(texts)))
        for i, j in links:
            low, high = sorted((of[i], of[j]))
            of = [low if g == high else g for g in of]
        return of

    similarity = {(i, j): len(a & b) / len(a | b) for i, a in enumerate(bags) for j, b in enumerate(bags)}
    expected = groups(pair for pair, s in similarity.items() if s >= 0.8)
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "code_projet string, description_courte string")
    found = {(int(r.project_a), int(r.project_b)): r.similarity for r in text_search.near_duplicate_descriptions(rows).collect()}
    assert all(abs(similarity[pair] - s) < 1e-9 and s >= 0.8 for pair, s in found.items())
    assert 4 < len(set(expected)) < 90 and groups(found) == expected


def test_descriptions_sharing_only_a_common_phrase_are_not_compared(spark):
    # Made-up words: one phrase that all have, and a part of their own; the last text is a near copy of the first.
    phrase = " ".join(f"common{i}" for i in range(30))
    texts = [f"{phrase} " + " ".join(f"own{n}x{i}" for i in range(12)) for n in range(200)]
    texts.append(texts[0] + " more")
    bags = [sorted({zlib.crc32(" ".join(w[i : i + 3]).encode()) for i in range(len(w) - 2)}) for w in map(str.split, texts)]
    docs = spark.createDataFrame(list(enumerate(bags)), "node long, sh array<long>")
    # Bitmaps of zeros rule nothing out, so the rare shingles alone have to keep these texts apart.
    brief = docs.selectExpr("node", "node AS component", "size(sh) AS size", *[f"0L AS p{w}" for w in range(text_search.WORDS)])
    met = text_search.meeting_pairs(text_search.rare_shingles(docs, 0.8), brief, 0.8).collect()
    assert [(r.a, r.b) for r in met] == [(0, 200)]
