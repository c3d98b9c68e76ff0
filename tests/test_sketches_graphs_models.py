"""Sketch error bounds, components against union-find, model quality bars, quality helpers."""

import math
from collections import Counter

from pyspark.sql import functions as F
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from conftest import data_dir
from grantflow.functions.dates import date_format_kind, read_date
from grantflow.functions.text import identifier
from grantflow.operators import approx, graph, models, quality
from grantflow.sources.tables import grant_rows


def test_distinct_firms_within_five_percent(spark):
    rows = grant_rows(spark, data_dir("sf0.01"))
    exact = {r.code_region: r.n for r in rows.groupBy("code_region").agg(F.count_distinct("siren").alias("n")).collect()}
    for r in approx.approx_distinct_firms(rows).collect():
        assert abs(r.n_firms_estimate - exact[r.code_region]) <= 0.05 * exact[r.code_region]


def test_heavy_hitters_bounds(spark):
    rows = grant_rows(spark, data_dir("sf0.01"))
    counts = Counter(r.siren for r in rows.where("siren is not null").select("siren").collect())
    n = sum(counts.values())
    got = {r.siren: r.n_rows_estimate for r in approx.heavy_hitters(rows, "siren").collect()}
    for s, f in counts.items():
        if f > 0.01 * n:
            assert s in got
        if f < 0.005 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.001 * n
    # With few counters the summary really reduces; estimates stay within n / (k + 1) below the truth.
    small = {r.siren: r.n_rows_estimate for r in approx.heavy_hitters(rows, "siren", k=50, report_share=0.0).collect()}
    for s, est in small.items():
        assert counts[s] - n / 51 - 1e-9 <= est <= counts[s]


def test_quantile_ranks(spark):
    rows = grant_rows(spark, data_dir("sf0.01"))
    values = {}
    for r in rows.select("programme", "total_autorise").collect():
        if r.total_autorise is not None and not math.isnan(r.total_autorise):
            values.setdefault(r.programme, []).append(r.total_autorise)
    for r in approx.approx_quantiles(rows).collect():
        xs = sorted(values[r.programme])
        n = len(xs)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo, hi = sum(x < v for x in xs), sum(x <= v for x in xs)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_sample_size_and_seed(spark):
    rows = grant_rows(spark, data_dir("sf0.01"))
    sizes = {r.code_region: r.n for r in rows.groupBy("code_region").agg(F.count(F.lit(1)).alias("n")).collect()}
    s1 = approx.stratified_sample(rows, 0.1, seed=3)
    got = Counter(r.code_region for r in s1.collect())
    for region, n in sizes.items():
        assert abs(got.get(region, 0) - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1
    assert sorted(s1.collect()) == sorted(approx.stratified_sample(rows, 0.1, seed=3).collect())


def test_components_match_union_find(spark):
    rows = grant_rows(spark, data_dir("sf0.01"))
    pairs = [(r.s, r.p) for r in rows.select(F.trim("siren").alias("s"), F.trim("code_projet").alias("p")).collect()
             if r.s is not None]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, p in pairs:
        find(("f", s))
        if p is not None:
            a, b = find(("f", s)), find(("p", p))
            parent[a] = b
    groups = {}
    for s, _ in pairs:
        groups.setdefault(find(("f", s)), set()).add(s)
    expected = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = {r.siren: (r.component_id, r.component_size) for r in graph.partner_components(rows).collect()}
    assert got == expected


def test_models_meet_quality_bars(spark):
    rows = grant_rows(spark, data_dir("sf0.01"))
    scores = models.overpayment_scores(rows).withColumn("label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scores)
    assert auc >= 0.62
    preds = models.duration_predictions(rows)
    rmse = preds.select(F.sqrt(F.avg((F.col("actual") - F.col("predicted")) ** 2))).first()[0]
    assert rmse <= 12.5


def test_identifier_rule_examples(spark):
    cases = {"Date de dépôt d'un dossier complet": "date_de_depot_dun_dossier_complet",
             "Durée du projet (mois)": "duree_du_projet_mois", "Montants autorisés - AR": "montants_autorises_ar",
             "Sous-action": "sousaction", " Total ": "_total_", "Main d'œuvre (€)": "main_doeuvre_eur",
             "Libellé région": "libelle_region"}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.n for r in df.select("s", identifier(F.col("s")).alias("n")).collect()}
    assert got == cases


def test_dates_and_luhn(spark):
    df = spark.createDataFrame([("2021-02-03",), ("03/02/2021",), ("2021-02-03T00:00:00",), ("31/02/2021",),
                                ("0000-00-00",), ("NC",), (None,), (" 2021-02-03 ",)], "d string")
    got = [(r.k, str(r.v) if r.v else None) for r in df.select(date_format_kind(F.col("d")).alias("k"), read_date(F.col("d")).alias("v")).collect()]
    assert got == [("iso", "2021-02-03"), ("dmy", "2021-02-03"), ("iso_time", "2021-02-03"), ("impossible", None),
                   ("impossible", None), ("other", None), ("null", None), ("other", "2021-02-03")]
    ids = spark.createDataFrame([("73282932000074",), ("73282932000075",), ("732829320",)], "s string")
    assert [r.ok for r in ids.select(quality.luhn_ok(F.col("s")).alias("ok")).collect()] == [True, False, True]
