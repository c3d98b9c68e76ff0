"""Personal data in text: strict patterns, and further spans that weakly supervised labelers agree on.

Strict patterns fail where two numbers stand side by side or an address is spelt out. Looser patterns propose such
spans, and labelers vote on every span: the strict pattern, its check digits or shape, gazetteers of endings and
number ranges, and the words around it. Expectation-maximisation estimates how reliable each labeler is, and its
posterior labels train the classifier that decides which proposed spans are added.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_domain = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_before_at = re.compile(r"[A-Za-z0-9._%+-]")
_ip = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_card = re.compile(r"[0-9]([\x20-]?[0-9])+")
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_not_digit = re.compile(r"[^0-9]+")

#: Looser shapes by kind. Each stands apart from letters and digits on both sides.
LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[A-Za-z0-9._%+-]+ ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]+(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]+)+", re.I),
    "ip": re.compile(r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![\w:])"),
    "card": re.compile(r"(?<![\w+])(?:[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[0-9]{3}([\x20-]?)[0-9]{6}\2[0-9]{5})(?!\w)"),
    "phone": re.compile(r"(?<![\w+])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-][0-9]{3,4}[\x20.-][0-9]{4}(?!\w)"),
}
CONTEXT = {
    "email": re.compile(r"\b(e-?mail|contact|write|courriel|correo)\b", re.I),
    "ip": re.compile(r"\b(ip|host|server|address|adresse)\b", re.I),
    "card": re.compile(r"\b(card|visa|mastercard|amex|credit|carte|karte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(phone|tel|t[eé]l[eé]phone|call|fax|mobile|telefon|tel[eé]fono)\b", re.I),
}
OTHER_NUMBER = re.compile(r"(\b(version|isbn|issn|order|invoice|ref|id|no)\b\W*|[=$€£#/]\s?)\Z", re.I)
ENDINGS = re.compile(r"(com|org|net|edu|gov|info|io|fr|de|es|uk|eu|it|nl|ch|at|be)\Z", re.I)
#: Votes on a span: strict pattern, shape or check digits, gazetteer, words around it, no sign of another kind of number.
VOTERS = 5


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, by kind and then start."""
    found, free = [], 0
    if "@" in text:
        for m in _domain.finditer(text):
            start = m.start()
            while start > free and _before_at.match(text, start - 1):
                start -= 1
            if start < m.start():
                found.append(Span(0, start, free := m.end()))
    if "." in text:
        found += [Span(1, *m.span()) for m in _ip.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _card.finditer(text):
        if m.end() - m.start() > 15 and 16 <= len(digits := _not_digit.sub("", m[0])) <= 19 and luhn(digits):
            found.append(Span(2, *m.span()))
    if "+" in text:
        found += [Span(3, *m.span()) for m in _phone.finditer(text) if 8 <= len(_not_digit.sub("", m[0])) <= 15]
    return found


def proposed(text: str, strict: list[Span]) -> list[Span]:
    """Spans of the looser patterns that no strict span overlaps."""
    taken = sorted((s.start, s.end) for s in strict)
    starts, reached, out = [a for a, _ in taken], list(accumulate((b for _, b in taken), max, initial=0)), []
    for kind, name in enumerate(KINDS):
        if name == "email" and not re.search(r"[\[(] ?at ?[\])]", text, re.I):
            continue
        out += [Span(kind, *m.span()) for m in LOOSE[name].finditer(text) if reached[bisect_left(starts, m.end())] <= m.start()]
    return out


def votes(text: str, span: Span, strict: bool) -> tuple[int, ...]:
    """Kind and the labelers' votes on a span."""
    found, name = text[span.start : span.end], KINDS[span.kind]
    digits = _not_digit.sub("", found)
    before = text[max(0, span.start - 40) : span.start]
    shape = {"email": "@" in found or ENDINGS.search(found) is not None,
             "ip": ":" in found or all(int(p) < 256 for p in found.split(".")) if name == "ip" else False,
             "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[name]
    listed = {"email": ENDINGS.search(found) is not None, "ip": not found.startswith(("0.", "255.")),
              "card": re.match(r"4|5[1-5]|2[2-7]|3[47]|6", digits) is not None, "phone": found[0] in "+(" or digits[:1] in "02"}[name]
    near = CONTEXT[name].search(before) is not None
    return span.kind, int(strict), int(shape), int(listed), int(near), int(OTHER_NUMBER.search(before) is None)


def inputs(patterns: np.ndarray) -> np.ndarray:
    """Classifier inputs from rows of kind and votes: the votes, shape with gazetteer, the kind, and a constant."""
    v = patterns[:, 1:].astype(float)
    return np.hstack([v, v[:, 1:2] * v[:, 2:3], np.eye(len(KINDS))[patterns[:, 0]], np.ones((len(v), 1))])


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Posterior probability that spans with each pattern of votes are personal data, by expectation-maximisation.

    Each labeler has a rate of yes in both classes, with a prior worth ten spans that it is right in four of five.
    """
    v = patterns[:, 1:].astype(float)
    q = np.clip(v.mean(1), 0.05, 0.95)
    for _ in range(rounds):
        yes = ((q * counts) @ v + 8) / ((q * counts).sum() + 10)
        wrong = (((1 - q) * counts) @ v + 2) / (((1 - q) * counts).sum() + 10)
        odds = v @ np.log(yes / wrong) + (1 - v) @ np.log((1 - yes) / (1 - wrong))
        q = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return q


def fit(docs: DataFrame) -> tuple[float, ...]:
    """The span classifier's weights, learnt from all documents' votes without labels.

    Only counts of the few possible vote patterns leave the tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in filter(None, batch.column(0).to_pylist()):
                strict = strict_spans(text)
                seen.update(votes(text, s, True) for s in strict)
                seen.update(votes(text, s, False) for s in proposed(text, strict))
        yield pa.RecordBatch.from_pydict({"pattern": pa.array([list(p) for p in seen], pa.list_(pa.int32())), "n": pa.array(seen.values(), pa.int64())})

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "pattern array<int>, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    seen = np.array([r["pattern"] for r in rows], int).reshape(-1, VOTERS + 1)
    n = np.array([r["n"] for r in rows], float)
    q, x = reliabilities(seen, n), inputs(seen)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (np.sqrt(n) * p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (np.sqrt(n) * (p - q)) + 0.1 * w)
    return tuple(w.tolist())


def spans(text: str, weights: tuple[float, ...]) -> tuple[list[Span], list[Span]]:
    """(strict spans, all spans), each by kind and then start."""
    strict = strict_spans(text)
    added = proposed(text, strict)
    if added:
        yes = inputs(np.array([votes(text, s, False) for s in added])) @ np.array(weights) > 0
        added = [s for s, y in zip(added, yes) if y]
    return strict, sorted(strict + added)


def written(found: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in found)


def find(docs: DataFrame) -> DataFrame:
    """Personal data in every document (``doc_id``, ``text``).

    One row per document: doc_id, the number of strict spans of each kind, base_sha256 over the strict spans, and
    all spans as text, in code points with the end exclusive. Null texts count as empty; repeated rows count each.
    """
    weights = fit(docs)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                strict, every = spans(text or "", weights)
                n = Counter(s.kind for s in strict)
                out.append((doc_id, n[0], n[1], n[2], n[3], hashlib.sha256(written(strict).encode()).hexdigest(), written(every)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 5 + [pa.string()] * 2)], names)

    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        task, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets; null texts stay null."""
    weights = fit(docs)

    @F.pandas_udf("string")
    def masked(texts):
        def one(text):
            out, at = [], 0
            for s in sorted(spans(text, weights)[1], key=lambda s: (s.start, -s.end)):
                if s.start >= at:
                    out += [text[at : s.start], f"[{KINDS[s.kind].upper()}]"]
                at = max(at, s.end)
            return "".join([*out, text[at:]])

        return texts.map(one, na_action="ignore")

    return docs.withColumn("text", masked(F.col("text").cast("string")))
