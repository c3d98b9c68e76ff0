"""Personal data, toxicity and the language model on small texts. All names, numbers and insults are made up for the tests."""

import itertools
import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_rows import documents  # the fixture

from grantflow.llm import language_model, personal_data, toxicity


def test_strict_spans():
    text = "a.b@x.org, 10.0.0.256 and 10.0.0.1; +1 (314) 555-6532 or 4111 1111 1111 1111, not 4111 1111 1111 1112"
    assert [(personal_data.KINDS[s.kind], text[s.start : s.end]) for s in personal_data.strict_spans(text)] == [
        ("email", "a.b@x.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (314) 555-6532")]


def test_neighbouring_numbers_are_added(documents):
    rows = [(i, f"call +1 (314) 555-{1000 + i} now") for i in range(30)] + [(i, "pay 4111111111111111 now") for i in range(30, 60)]
    rows += [(99, "+1 (314) 555-6532 4111111111111111"), (100, None), (101, "")]
    found = {r.doc_id: r for r in personal_data.find(documents(rows)).collect()}
    assert (found[99].n_card, found[99].n_phone, found[99].spans) == (0, 0, "card:18:34,phone:0:17")
    assert found[100].spans == found[101].spans == ""
    masked = {r.doc_id: r.text for r in personal_data.mask(documents(rows)).collect()}
    assert (masked[99], masked[100], masked[0]) == ("[PHONE] [CARD]", None, "call [PHONE] now")


def test_toxicity_on_held_out_documents(spark):
    random.seed(5)
    plain, bad = [f"word{i}" for i in range(300)], ["scum", "moron", "lowlifes"]
    rows = []
    for i in range(600):
        words = random.choices(plain, k=40)
        if i % 5 == 0:
            words[3:5] = random.sample(bad, 2)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    rows += [(None, None, None), (1000, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.held_out_scores(df.select("doc_id", "text"), df.select("doc_id", "toxic")).collect()
    known = {r[0]: r[2] for r in rows}
    held = [r for r in scored if r.held_out and known[r.doc_id] is not None]
    assert len(scored) == len(rows) and len(held) > 100
    assert sum(r.predicted == known[r.doc_id] for r in held) >= 0.98 * len(held)
    assert toxicity.held_out_scores(df.select("doc_id", "text").limit(0), df.select("doc_id", "toxic")).count() == 0


def test_terms_that_fire_alike_vote_once():
    found = {"moron": (9, 0), "moro*": (9, 0), "scum": (8, 1), "scums": (2, 0), "lowlife": (7, 0), "lowl*": (9, 2), "lowli*": (7, 0)}
    assert toxicity.distinct_terms(found) == ["lowl*", "lowli*", "moro*", "scum", "scums"]


def test_language_model(documents):
    random.seed(6)
    rows = []
    for i in range(400):
        the, words = random.choice([("the", [f"en{k}" for k in range(30)]), ("der", [f"de{k}" for k in range(30)])])
        rows.append((i, " ".join(f"{the} {random.choice(words)}" for _ in range(30))))
    rows += [(1000, None), (1001, ""), (None, "Never seen")]
    docs = documents(rows)
    scored = language_model.scores(docs, F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))).collect()
    tokens = {i: [*re.findall(r"\S+", (t or "").lower()), None] for i, t in rows}
    counts = Counter(t for i, ts in tokens.items() if i is None or i % 5 != 1 for t in ts)
    total = sum(counts.values())
    for r in scored:
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens[r.doc_id])
        assert abs(r.base_score - base) < 1e-6
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(t in counts for t in tokens[r.doc_id]), total)
    held = [r for r in scored if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.held_out_scores(documents([])).count() == 0


@pytest.mark.parametrize("shard_tokens", [language_model.BLOCK_TOKENS, 1000])
def test_probabilities_of_all_texts_sum_to_one(documents, shard_tokens):
    random.seed(7)
    taught = [random.choice(["a", "b", "a b", "b b a", ""]) for _ in range(3000)]
    texts = [" ".join(t) for n in range(8) for t in itertools.product(["a", "b", "never"], repeat=n)]
    rows = documents(list(enumerate(taught + texts)))
    scored = language_model.scores(rows, F.col("doc_id") >= len(taught), shard_tokens).where("held_out").collect()
    assert len(scored) == len(texts)
    by_length = Counter()
    for r in scored:
        by_length[r.n_tokens] += 10**r.score
    longer = by_length[8] / (by_length[7] / by_length[8] - 1)  # the lengths fall off geometrically
    assert abs(sum(by_length.values()) + longer - 1) < 1e-4


def test_scores_follow_word_order_and_not_the_division_of_work(documents):
    random.seed(8)
    after = {f"w{i}": [f"w{random.randrange(50)}" for _ in range(3)] for i in range(50)}
    texts = []
    for _ in range(500):
        chain = ["w0"]
        while len(chain) < 40:
            chain.append(random.choice(after[chain[-1]]))
        texts.append(" ".join(chain))
    texts.append(" ".join(reversed(texts[0].split())))
    docs, held = documents(list(enumerate(texts))), F.col("doc_id") % 5 == 0
    first = {r.doc_id: r.score for r in language_model.scores(docs, held, 3000).collect()}
    again = {r.doc_id: r.score for r in language_model.scores(docs.repartition(5), held, 3000).collect()}
    assert all(abs(first[i] - again[i]) < 1e-6 for i in first)
    assert first[500] < 2 * first[0]


def test_proposed_spans_keep_clear_of_strict_ones_in_long_texts():
    text = " ".join(f"u{i}@x.org 10.0.{i % 256}.1 (555) 555-{1000 + i % 9000} 4111 1111 1111 1111" for i in range(20_000))
    began = time.time()
    strict = personal_data.strict_spans(text)
    added = personal_data.proposed(text, strict)
    assert time.time() - began < 20
    few = personal_data.proposed(text[:20_000], near := personal_data.strict_spans(text[:20_000]))
    assert few and not any(a.start < b.end and b.start < a.end for a in few for b in near)
    assert len(strict) >= 40_000 and len(added) >= len(few)
