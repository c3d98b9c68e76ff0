"""Lost messages, month-end positions and firm ranks against plain Python over whole tables."""

import calendar
import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from conftest import data_dir
from grantflow import jobs
from grantflow.functions.codec import decode_messages
from grantflow.operators.centrality import firm_ranks
from grantflow.schema import RECORD_FIELDS
from grantflow.sources.tables import grant_messages, grant_rows


def record(r):
    return tuple(None if isinstance(v, float) and math.isnan(v) else v for v in (r[c] for c in RECORD_FIELDS))


def decoded(spark, scale):
    rows = decode_messages(grant_messages(spark, data_dir(scale)), keep=["partition", "offset", "timestamp"]).where("not corrupt").collect()
    return sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lost_messages_are_found_and_stored(spark, workdir, scale):
    stored = Counter(record(r) for r in grant_rows(spark, data_dir(scale)).collect())
    expected, n = set(), sum(stored.values())
    for r in decoded(spark, scale):
        if stored[record(r)] > 0:
            stored[record(r)] -= 1
        else:
            expected.add((r.partition, r.offset, r.code_projet, r.siret))
    found = jobs.lost_message_recovery(spark, data_dir(scale), workdir).collect()
    assert {(r.partition, r.offset, r.code_projet, r.siret) for r in found} == expected and len(found) == len(expected) > 0
    repaired = jobs.table.read_version(spark, f"{workdir}/table")
    assert repaired.count() == repaired.select("uuid").distinct().count() == n + len(expected)
    assert spark.read.parquet(f"{workdir}/recovered").first()[0] == len(expected)
    assert jobs.recovery.lost_messages(grant_messages(spark, data_dir(scale)), repaired).count() == 0


def test_copies_beyond_the_stored_ones_are_lost(spark):
    messages = grant_messages(spark, data_dir("sf0.001")).where("value is not null and length(value) > 500").orderBy("partition", "offset").limit(1)
    from pyspark.sql import functions as F

    copies = messages.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(9)))).withColumn("offset", F.col("i").cast("long")).withColumn(
        "timestamp", F.expr("timestamp_ntz'2024-05-01 20:00:00' + make_dt_interval(0, i div 2)")).drop("i")
    row = decode_messages(messages).select(F.lit("u").alias("uuid"), *RECORD_FIELDS)
    for stored, lost in ((0, range(10)), (3, range(3, 10)), (9, [9]), (12, [])):
        rows = row.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(stored)))).drop("i") if stored else row.limit(0)
        assert sorted(r.offset for r in jobs.recovery.lost_messages(copies, rows).collect()) == list(lost)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_month_end_positions(spark, scale):
    latest, used = {}, []
    for r in decoded(spark, scale):
        key = ((r.code_projet or "").strip(" "), "".join((r.siret or "").split()))
        if all(key):
            used.append((r.timestamp.year * 12 + r.timestamp.month - 1, key, r))
    expected, at = {}, 0
    for m in range(used[0][0], used[-1][0] + 1):
        while at < len(used) and used[at][0] == m:
            latest[used[at][1]] = used[at][2]
            at += 1
        books = defaultdict(list)
        for r in latest.values():
            books[r.code_region].append(r.total_autorise)
        day = date(m // 12, m % 12 + 1, calendar.monthrange(m // 12, m % 12 + 1)[1])
        for region, amounts in books.items():
            known = [a for a in amounts if a is not None and not math.isnan(a)]
            expected[day, region] = len(amounts), math.fsum(known) if known else None
    rows = jobs.month_end_funding_position(spark, data_dir(scale)).collect()
    found = {(r.month_end, r.code_region): (r.n_pairs, r.total_autorise) for r in rows}
    assert len(rows) == len(found) and found.keys() == expected.keys()
    for k, (n, total) in expected.items():
        assert found[k][0] == n and (found[k][1] == total or math.isclose(found[k][1], total, rel_tol=1e-12)), k


def test_firm_ranks_match_a_dense_solution(spark):
    rng = np.random.default_rng(2)
    pairs = [(f"f{rng.zipf(1.4) % 40}", f"p{rng.integers(25)}") for _ in range(150)] + [("lone", None), ("blank", ""), (" f1 ", " p1"), (None, "p1"), ("", "p2")]
    found = {r.siren: r for r in firm_ranks(spark.createDataFrame(pairs * 2, "siren string, code_projet string")).collect()}
    clean = {((f or "").strip(), (p or "").strip()) for f, p in pairs}
    firms, projects = sorted({f for f, _ in clean if f}), sorted({p for f, p in clean if f and p})
    b = np.array([[(f, p) in clean for p in projects] for f in firms], float)
    degree = b.sum(1)
    walk = np.where(degree > 0, (b / b.sum(0)) @ (b / np.maximum(degree, 1)[:, None]).T, 1 / len(firms))
    rank = np.linalg.solve(np.eye(len(firms)) - 0.85 * walk, np.full(len(firms), 0.15 / len(firms)))
    assert found.keys() == set(firms) and found["lone"].n_projects == 0
    assert np.abs(np.array([found[f].rank for f in firms]) - rank).sum() < 1e-10
    assert abs(sum(r.rank for r in found.values()) - 1) < 1e-10
    assert firm_ranks(spark.createDataFrame([], "siren string, code_projet string")).count() == 0
