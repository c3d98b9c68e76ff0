"""Toxicity scores from weak supervision: many small voters, a label model over them, and a linear classifier.

Voters are words and word beginnings that are much commoner in documents known to be toxic, and patterns such as
shouting. A generative model estimates, without looking at labels again, how often each voter fires in toxic and in
clean documents and which voters repeat each other. Its posterior labels train the classifier that scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.storage import discard, saved

#: About as many labelled documents, chosen by a hash of their ids, teach the lexicon, and the label model and classifier.
TAUGHT, SAMPLE = 100_000, 20_000
#: A word joins the lexicon if its documents' labels are this unlikely (as a logarithm) for a word without meaning; about
#: one in a million words is by chance.
EVIDENCE = 14
BEGINNINGS = (4, 5, 6, 7)
PATTERNS = [re.compile(p) for p in (r"[!?]{3}", r"\b[A-Z]{6,}\b(?:\W+[A-Z]{4,}\b){3}", r"\b[yY]ou\b", r"[#$%&*]{3}")]

_letters = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> set[str]:
    """The lower-case words of a text and, ending in ``*``, the beginnings of its longer words."""
    words = set(_letters.findall((text or "").lower()))
    return words | {w[:n] + "*" for n in BEGINNINGS for w in words if len(w) > n}


def votes(texts: list[str | None], lexicon: list[str]) -> np.ndarray:
    """One row per text: which lexicon and pattern voters fire."""
    place = {t: i for i, t in enumerate(lexicon)}
    out = np.zeros((len(texts), len(lexicon) + len(PATTERNS)), np.float64)
    seen, hits = set(), {}
    for row, text in zip(out, texts):
        words = set(_letters.findall((text or "").lower()))
        new = words - seen
        seen |= new
        for w in new:
            if found := [place[t] for t in (w, *(w[:n] + "*" for n in BEGINNINGS if len(w) > n)) if t in place]:
                hits[w] = found
        for w in words & hits.keys():
            row[hits[w]] = 1
        row[len(lexicon) :] = [bool(p.search(text or "")) for p in PATTERNS]
    return out


@dataclass(frozen=True)
class Classifier:
    """A fitted scorer; ``weights`` has one number per voter, one for how many lexicon voters fire, and the intercept."""

    lexicon: tuple[str, ...]
    weights: tuple[float, ...]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(features(votes(texts, list(self.lexicon)), len(self.lexicon)) @ np.array(self.weights), -30, 30)))


def features(fired: np.ndarray, lexicon: int) -> np.ndarray:
    """Classifier inputs: the votes, the logarithm of how many lexicon voters fire, and a constant."""
    return np.hstack([fired, np.log1p(fired[:, :lexicon].sum(1, keepdims=True)), np.ones((len(fired), 1))])


def label_model(fired: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Posterior probability of the toxic class for each row of votes, by expectation-maximisation.

    A voter that doesn't fire abstains, since each language has words of its own; that no word voter fires is a vote
    too. The rates of all voters in both classes are free. Voters that agree beyond what the class explains count for
    less: each one's evidence is divided by the sum of its squared correlations with all, given the class.
    """
    silent = ~fired[:, : -len(PATTERNS)].any(1, keepdims=True)
    fired = np.hstack([fired, silent])
    q = np.where(silent[:, 0], 0.02, 0.9)
    trust = np.ones(fired.shape[1])
    for i in range(rounds):
        rates = [np.clip((w @ fired + 0.5 * fired.mean(0) + 1e-3) / (w.sum() + 0.5), 1e-6, 1 - 1e-6) for w in (1 - q, q)]
        evidence = fired @ (trust * np.log(rates[1] / rates[0]))
        q = 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -30, 30)))
        if i == rounds // 2:
            rest = fired - np.outer(1 - q, rates[0]) - np.outer(q, rates[1])
            spread = np.sqrt((rest**2).mean(0)) + 1e-9
            shared = (rest.T @ rest / len(rest) / np.outer(spread, spread)) ** 2
            trust = 1 / np.maximum(1, shared.sum(0))
    return q


def fit_linear(x: np.ndarray, q: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method."""
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(penalty), x.T @ (p - q) + penalty * w)
    return w


def distinct_terms(found: dict[str, tuple[int, int]]) -> list[str]:
    """``found`` (documents by term, toxic and clean) without terms that fire in the same documents as a beginning of theirs."""
    return sorted(t for t, n in found.items() if all(found.get(t[:k] + "*") != n for k in BEGINNINGS if k < len(t.rstrip("*"))))


def fit(docs: DataFrame, labels: DataFrame, taught: int = TAUGHT, sample: int = SAMPLE) -> Classifier:
    """A classifier learnt from documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    About ``taught`` labelled documents teach the lexicon and about ``sample`` of them the label model and the
    classifier; up to these numbers all do. They are chosen by a hash of the id, so only ids travel before texts are
    read. Every term with enough evidence becomes a voter. Rows without an id or a label teach nothing. Without any
    toxic or any clean document, every text scores the prior of one in a hundred.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    covered = max(known.count(), 1)

    def chosen(n: int) -> Column:
        return F.xxhash64("doc_id") <= min(2**63 - 1, int(2**64 * (n / covered)) - 2**63)

    rows = saved(docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(known.where(chosen(taught))), "doc_id"), "taught")
    try:
        return learnt(rows, rows.where(chosen(sample)))
    finally:
        discard(rows)


def learnt(taught: DataFrame, sample: DataFrame) -> Classifier:
    """A classifier whose lexicon comes from ``taught`` and whose weights come from ``sample``, both (``text``, ``toxic``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[bool(toxic)].update(terms(text))
            for toxic, c in enumerate(found):
                yield pa.RecordBatch.from_pydict({"term": pa.array(c.keys(), pa.string()), "clean": pa.array([0 if toxic else v for v in c.values()], pa.int64()),
                                                  "toxic": pa.array([v if toxic else 0 for v in c.values()], pa.int64())})

    counts = taught.select("text", "toxic").mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 0")
    total = taught.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("toxic")).first()
    toxic, clean = total[0], total[1] - total[0]
    if not toxic or not clean:
        return Classifier((), (0.0,) * (len(PATTERNS) + 1) + (float(np.log(0.01 / 0.99)),))
    lift = F.log(F.col("toxic") / (F.col("toxic") + F.col("clean") + 0.5) * ((toxic + clean) / toxic))
    counts = counts.withColumn("evidence", F.col("toxic") * lift)
    best = counts.where((F.col("evidence") > EVIDENCE) & (F.col("toxic") > 4 * F.col("clean"))).collect()
    words = distinct_terms({r["term"]: (r["toxic"], r["clean"]) for r in best})

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"fired": [np.packbits(v.astype(bool)).tobytes() for v in votes(batch.column(0).to_pylist(), words)]})

    packed = sample.select("text").mapInArrow(vote, "fired binary").collect()
    fired = np.unpackbits(np.frombuffer(b"".join(r[0] for r in packed), np.uint8).reshape(len(packed), -1), axis=1)
    fired = fired[:, : len(words) + len(PATTERNS)].astype(float)
    q = label_model(fired, toxic / (toxic + clean))
    return Classifier(tuple(words), tuple(fit_linear(features(fired, len(words)), q)))


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with a column toxicity, 0 to 1. Null texts count as empty; all other columns stay."""

    @F.pandas_udf("double")
    def of(text):
        import pandas as pd

        return pd.Series(classifier.score(text.tolist()))

    return docs.withColumn("toxicity", of(F.col("text").cast("string")))


def held_out_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Scores of all documents by a classifier that never saw the labels of a fixed quarter of them.

    One row per document: doc_id, held_out, score, predicted. A null id is never held out, since its remainder is unknown.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    classifier = fit(docs.where(~held), labels.where(~held))
    scored = score(docs.select("doc_id", "text"), classifier)
    return scored.select("doc_id", held.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
