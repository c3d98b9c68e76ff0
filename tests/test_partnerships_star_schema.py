"""Region pairs and the reporting model against plain Python over whole tables."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from grantflow import jobs
from grantflow.functions.dates import read_date
from grantflow.plans import star_schema
from grantflow.sources.tables import grant_rows


def total(amounts):
    known = [a for a in amounts if a is not None and not math.isnan(a)]
    return math.fsum(known) if known else None


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_region_pairs(spark, scale):
    projects = defaultdict(lambda: defaultdict(list))
    for r in grant_rows(spark, data_dir(scale)).collect():
        if (r.code_projet or "").strip(" ") and r.code_region is not None:
            projects[r.code_projet.strip(" ")][r.code_region].append(r.total_autorise)
    n, amounts = Counter(), defaultdict(lambda: ([], []))
    for regions in projects.values():
        for a, b in combinations(sorted(regions), 2):
            n[a, b] += 1
            amounts[a, b][0].extend(regions[a])
            amounts[a, b][1].extend(regions[b])
    rows = jobs.interregional_partnerships(spark, data_dir(scale)).collect()
    assert {(r.region_a, r.region_b): r.n_projects for r in rows} == n and len(rows) == len(n) > 0
    for r in rows:
        a, b = amounts[r.region_a, r.region_b]
        assert close(r.amount_a, total(a)) and close(r.amount_b, total(b))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_members_and_facts(spark, workdir, scale):
    rows = grant_rows(spark, data_dir(scale)).withColumn("month", F.date_format(read_date(F.col("date_de_decision_initiale_pm")), "yyyy-MM")).collect()
    labels, amounts = defaultdict(Counter), defaultdict(list)
    for r in rows:
        for d, key, label in (("project", (r.code_projet or "").strip(" "), r.libelle_projet), ("partner", "".join((r.siret or "").split()), r.acteur),
                              ("commune", (r.code_insee_etablissement or "").strip(" "), r.libelle_commune_etablissement), ("month", r.month, r.month)):
            labels[d, key or None][label if key else None] += 1
            amounts[d, key or None].append(r.total_autorise)
    found = {(r.dimension, r.member_key): r for r in jobs.dashboard_star_schema(spark, data_dir(scale), workdir).collect()}
    assert found.keys() == labels.keys()
    for k, spelt in labels.items():
        usual = min(((-n, label.encode(), label) for label, n in spelt.items() if label is not None), default=(None,))[-1]
        assert (found[k].label, found[k].n_facts) == (usual, sum(spelt.values())) and close(found[k].total_autorise, total(amounts[k]))
    fact = spark.read.parquet(f"{workdir}/fact")
    assert fact.count() == len(rows)
    members = spark.read.parquet(f"{workdir}/dimensions").where("dimension != 'month' or member_key is not null")
    missing = star_schema.absent_members(fact, members.where("dimension != 'partner'")).collect()
    assert {r.dimension for r in missing} <= {"partner", "month"} and sum(r.dimension == "partner" for r in missing) == sum(k[0] == "partner" for k in found)
