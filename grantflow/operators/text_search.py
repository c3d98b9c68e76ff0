"""Search and word statistics over project names and descriptions, plus near copies."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.functions.text import fold_accents, icu_normalize
from grantflow.operators.links import components
from grantflow.storage import saved

#: Descriptions in a block; those that share a crowded shingle are compared block by block, each by its own task.
BLOCK = 1 << 14
#: Shingles are counted in so many slots to tell rare ones from common ones.
SLOTS = 1 << 20
#: 64-bit words in the parity bitmap of a description's shingles.
WORDS = 4
#: Keeps bounds on whole numbers safe from rounding.
SLACK = 1e-6


def fold_word(word: str) -> str:
    """The folding applied to the searched word: NFKD, combining marks removed, lower case."""
    return "".join(ch for ch in unicodedata.normalize("NFKD", word) if not unicodedata.combining(ch)).lower()


def keyword_hits(rows: DataFrame, word: str) -> DataFrame:
    """Rows whose name or description holds ``word`` as a whole word, ignoring case and accents."""
    pattern = r"(?<![\p{L}\p{N}])\Q" + fold_word(word) + r"\E(?![\p{L}\p{N}])"

    def hits(c: str):
        return F.coalesce(F.size(F.regexp_extract_all(fold_accents(F.col(c)), F.lit(pattern), 0)), F.lit(0))

    n = hits("libelle_projet") + hits("description_courte")
    return rows.select("uuid", "code_projet", n.cast("int").alias("n_hits")).where(F.col("n_hits") > 0)


def word_counts(rows: DataFrame) -> DataFrame:
    """Word occurrences over distinct (project, description) units, and projects using each word."""
    units = (
        rows.select(F.trim("code_projet").alias("project"), "description_courte")
        .where(F.col("project").isNotNull() & F.col("description_courte").isNotNull())
        .distinct()
    )
    words = units.select(
        "project", F.explode(F.regexp_extract_all(F.lower(icu_normalize(F.col("description_courte"), "NFC")), F.lit(r"\p{L}+"), 0)).alias("word")
    )
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n_occurrences"), F.count_distinct("project").alias("n_projects"))


def rare_shingles(docs: DataFrame, threshold: float) -> DataFrame:
    """``docs`` (``node``, ``sh``) once for each of its rarest shingles: (node, shingle, rest).

    All descriptions have their shingles in one order, rare ones first, and ``rest`` counts those from this one on. Two
    descriptions whose similarity reaches ``threshold`` share one of the shingles listed for both. The order is by
    counts of slots, a table of fixed size; shingles in one slot only look more common than they are.
    """
    slots = docs.select(F.explode("sh").alias("h")).groupBy(F.pmod("h", F.lit(SLOTS)).alias("slot")).agg(F.count("h").alias("n")).toArrow()
    common = np.zeros(SLOTS, np.int64)
    common[slots["slot"].to_numpy()] = slots["n"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sh = batch.column("sh")
            size, h = np.diff(sh.offsets.to_numpy()), sh.flatten().to_numpy()
            doc = np.repeat(np.arange(len(size)), size)
            h = h[np.lexsort((h, common[h % SLOTS], doc))]
            rest = np.repeat(np.cumsum(size), size) - np.arange(len(h))
            kept = rest >= threshold * size[doc] - SLACK
            yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (batch.column("node").to_numpy()[doc], h, rest)], ["node", "shingle", "rest"])

    return docs.select("node", "sh").mapInArrow(rarest, "node long, shingle long, rest long")


def may_be_similar(a: str, b: str, threshold: float) -> Column:
    """False only for descriptions ``a`` and ``b`` whose sizes and parity bitmaps rule out a similarity of ``threshold``.

    Each bit in which the bitmaps differ stands for at least one shingle that only one of the two has.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    differ = sum((F.bit_count(F.col(f"{a}.p{w}").bitwiseXOR(F.col(f"{b}.p{w}"))) for w in range(WORDS)), F.lit(0))
    return (F.least(size_a, size_b) >= threshold * F.greatest(size_a, size_b) - SLACK) & (
        size_a + size_b - differ >= 2 * threshold / (1 + threshold) * (size_a + size_b) - SLACK
    )


def meeting_pairs(rare: DataFrame, brief: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of descriptions that may be similar, with their components (u, v), which differ.

    ``rare`` comes from ``rare_shingles``; ``brief`` has each description's component, size and bitmap. No similar pair
    is missed. The smaller description of a pair is ``a``; fewer of its rare shingles can be the first one in common.
    """
    rare = saved(rare.join(brief, "node"), "rare")
    crowds = rare.groupBy("shingle").agg(F.min("component").alias("lowest"), F.max("component").alias("highest"), F.count("node").alias("n"))
    crowds = crowds.where("lowest < highest").select("shingle", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    met = saved(rare.join(crowds, "shingle"), "met")
    share = threshold / (1 + threshold)
    left = met.where(F.col("rest") >= 2 * share * F.col("size") - SLACK).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    right = met.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("shingle", "block")]
    ordered = F.struct("x.size", "x.node") < F.struct("y.size", "y.node")
    enough = F.least("x.rest", "y.rest") >= share * (F.col("x.size") + F.col("y.size")) - SLACK
    pairs = left.alias("x").join(
        right.alias("y"), [*same, F.col("x.component") != F.col("y.component"), ordered, enough, may_be_similar("x", "y", threshold)]
    )
    named = {"x.node": "a", "y.node": "b", "x.component": "u", "y.component": "v"}
    return pairs.select(*[F.col(c).alias(name) for c, name in named.items()]).distinct()


def near_duplicate_descriptions(rows: DataFrame, threshold: float = 0.8, bands: int = 20, rows_per_band: int = 4,
                                shingle: int = 3) -> DataFrame:
    """Pairs of projects whose descriptions are near copies (Jaccard similarity of word shingles).

    MinHash signatures are computed with JVM hash functions; each band of the
    signature buckets the descriptions, and every description is first compared
    with its buckets' smallest ones. Then descriptions of different groups that
    share one of their rarest shingles are compared, which misses no near copy.
    The pairs kept have an exact Jaccard similarity of at least ``threshold``
    and connect all near copies, directly or through others; further pairs
    within a group are left out, so a group of k copies does not give k² pairs.
    Projects sharing an identical description are linked to the first project
    holding it.
    """
    # The first 60 bits of a text's SHA-256 name it.
    described = rows.select(F.trim("code_projet").alias("project"), F.col("description_courte").alias("text")).dropna()
    described = described.withColumn("node", F.conv(F.substring(F.sha2("text", 256), 1, 15), 16, 10).cast("long"))
    units = saved(described.select("project", "node").distinct(), "units")
    first_project = units.groupBy("node").agg(F.min("project").alias("rep_project"))
    # Words are runs of letters and digits. A text of fewer words is one shingle of all of them.
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (shingle - 1), F.lit(1)))
    shingles = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice("words", i, shingle), " ")))
    texts = described.select("node", "text").distinct().select("node", words.alias("words"))
    docs = saved(texts.select("node", F.array_distinct(shingles).alias("sh")), "shingles")
    # MinHash: one row per (document, shingle hash), then one aggregate with a
    # min per hash function, which Spark code-generates and combines map-side.
    hashed = docs.select("node", F.explode("sh").alias("h"))
    bit = "shiftleft(1L, cast(pmod(h, 64) AS int))"
    parity = [F.expr(f"bit_xor(if(pmod(shiftright(h, 6), {WORDS}) = {w}, {bit}, 0L))").alias(f"p{w}") for w in range(WORDS)]
    sig = hashed.groupBy("node").agg(
        F.count("h").alias("size"), *parity, *[F.min(F.xxhash64(F.lit(i), F.col("h"))).alias(f"m{i}") for i in range(bands * rows_per_band)]
    )
    bucket_keys = [
        F.xxhash64(F.lit(b), *[F.col(f"m{b * rows_per_band + j}") for j in range(rows_per_band)]) for b in range(bands)
    ]
    brief = ["node", "size", *[f"p{w}" for w in range(WORDS)]]
    signed = saved(sig.select(*brief, F.array(*bucket_keys).alias("keys")), "signatures")
    banded = signed.select("node", F.explode("keys").alias("band"))
    reps = banded.groupBy("band").agg(F.min("node").alias("rep"))
    cand = banded.join(reps, "band").where("node != rep").select(F.col("node").alias("a"), F.col("rep").alias("b")).distinct()
    known = signed.select(*brief)
    cand = cand.join(known.alias("x"), F.col("a") == F.col("x.node")).join(known.alias("y"), F.col("b") == F.col("y.node"))
    cand = cand.where(may_be_similar("x", "y", threshold)).select("a", "b")

    def scored(pairs: DataFrame) -> DataFrame:
        a, b = (docs.select(F.col("node").alias(c), F.col("sh").alias(f"{c}_sh")) for c in "ab")
        shared = F.size(F.array_intersect("a_sh", "b_sh"))
        both = pairs.join(a, "a").join(b, "b").select("a", "b", (shared / (F.size("a_sh") + F.size("b_sh") - shared)).alias("similarity"))
        return saved(both.where(F.col("similarity") >= threshold), "similar")

    first = scored(cand)
    grouped = known.join(components(first), "node", "left").withColumn("component", F.coalesce("component", "node"))
    meeting = saved(meeting_pairs(rare_shingles(docs, threshold), grouped, threshold), "meeting")
    near = first
    # One pair for each component joins most of them, then one for each two that are left; only what still lies apart is compared in full.
    for ends in [["u"], ["v"]], [["u", "v"]]:
        one = F.min(F.struct("a", "b", "u", "v")).alias("pair")
        picked = reduce(DataFrame.union, [meeting.groupBy(*c).agg(one).select("pair.*") for c in ends]).distinct()
        joining = scored(picked)
        near = near.union(joining)
        merged = components(joining.join(picked, ["a", "b"]).select(F.col("u").alias("a"), F.col("v").alias("b")))
        for c in "uv":
            meeting = meeting.join(merged.select(F.col("node").alias(c), "component"), c, "left").withColumn(c, F.coalesce("component", c)).drop("component")
        meeting = saved(meeting.where("u != v").select("a", "b", F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")), "apart")
    near = near.union(scored(meeting.select("a", "b")))
    a, b = (first_project.select(F.col("node").alias(c), F.col("rep_project").alias(f"project_{c}")) for c in "ab")
    near = near.join(a, "a").join(b, "b").select("project_a", "project_b", "similarity")
    exact = units.join(first_project, "node").where(F.col("project") != F.col("rep_project")).select(
        F.col("project").alias("project_a"), F.col("rep_project").alias("project_b"), F.lit(1.0).alias("similarity")
    )
    return near.unionByName(exact).distinct()
