"""Learned models over the grant rows, with Spark ML estimators.

Test rows are those whose uuid ends in 'e' or 'f'; models are fitted on the
other rows only. Categorical fields go through StringIndexer (unseen values
kept in their own slot) and numeric ones are cleaned of NaN, so the fitted
pipeline scores any row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.functions.amounts import known
from grantflow.functions.dates import read_date

CATEGORICAL = ["type_de_projet", "programme", "thematique", "action", "volet", "type_etablissement", "naf_division",
               "code_departement"]

LABEL_GROUPS = 250


def is_test(c: str = "uuid"):
    return F.col(c).rlike("[ef]$")


def _features(rows: DataFrame) -> DataFrame:
    """Model inputs known before payment: labels, amounts authorised, dates, place."""
    filing = read_date(F.col("date_de_depot_dun_dossier_complet"))
    decision = read_date(F.col("date_de_decision_initiale_pm"))
    out = rows.select(
        "*",
        F.substring(F.trim("code_naf"), 1, 2).alias("naf_division"),
        F.year(filing).cast("double").alias("f_filing_year"),
        F.datediff(decision, filing).cast("double").alias("f_decision_days"),
        F.col("date_de_notification").isNull().cast("double").alias("f_not_notified"),
        F.col("code_region").cast("double").alias("f_region"),
        F.col("siren").isNull().cast("double").alias("f_no_siren"),
    )
    for c in ["montants_autorises_subventions", "montants_autorises_ar", "total_autorise", "total_contractualise"]:
        out = out.withColumn(f"f_{c}", F.log1p(F.greatest(known(F.col(c)), F.lit(0.0))))
    out = out.withColumn("f_contract_ratio", F.when(known(F.col("total_autorise")) > 0,
                                                    known(F.col("total_contractualise")) / F.col("total_autorise")))
    for c in CATEGORICAL:
        # However many spellings a label has, the trees see at most LABEL_GROUPS values.
        label = F.coalesce(F.lower(F.trim(F.col(c))), F.lit(""))
        out = out.withColumn(c, F.pmod(F.xxhash64(label), F.lit(LABEL_GROUPS)).cast("string"))
    # Trees split missing numbers off through a sentinel below every real value.
    for c in NUMERIC:
        out = out.withColumn(c, F.coalesce(F.nanvl(F.col(c), F.lit(None)), F.lit(-1.0)))
    return out


NUMERIC = ["f_filing_year", "f_decision_days", "f_not_notified", "f_region", "f_no_siren", "f_montants_autorises_subventions",
           "f_montants_autorises_ar", "f_total_autorise", "f_total_contractualise", "f_contract_ratio"]


def _stages(numeric: list[str]):
    indexers = [StringIndexer(inputCol=c, outputCol=f"i_{c}", handleInvalid="keep") for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=[f"i_{c}" for c in CATEGORICAL] + numeric, outputCol="features",
                                handleInvalid="keep")
    return indexers + [assembler]


def overpayment_scores(rows: DataFrame, seed: int = 11) -> DataFrame:
    """uuid, label (overpaid or not) and a score for each test row, from a gradient-boosted classifier."""
    labelled = _features(rows.where(known(F.col("total_indus")).isNotNull())).withColumn(
        "label", (F.col("total_indus") > 0).cast("int")
    )
    train, test = labelled.where(~is_test()), labelled.where(is_test())
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=5, maxBins=256, seed=seed)
    model = Pipeline(stages=_stages(NUMERIC) + [gbt]).fit(train)
    scored = model.transform(test)
    return scored.select("uuid", "label", vector_to_array("probability")[1].alias("score"))


def duration_predictions(rows: DataFrame, seed: int = 11) -> DataFrame:
    """uuid, actual and predicted duration (months) for each test row.

    A gradient-boosted regressor over type, programme, theme, amounts and dates; no
    duration of another row of the project is used.
    """
    data = _features(rows.where(F.col("duree_du_projet_mois").isNotNull())).withColumn(
        "label", F.col("duree_du_projet_mois").cast("double")
    )
    train, test = data.where(~is_test()), data.where(is_test())
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=20, maxDepth=5, maxBins=256, seed=seed)
    model = Pipeline(stages=_stages(NUMERIC) + [gbt]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "uuid",
        F.col("duree_du_projet_mois").alias("actual"),
        F.col("prediction").alias("predicted"),
    )


def commune_clusters(rows: DataFrame, k: int = 12, seed: int = 5) -> DataFrame:
    """Funded communes clustered by position, weighted by amount (k-means with sample weights)."""
    lon, lat = known(F.col("longitude_commune_etablissement")), known(F.col("latitude_commune_etablissement"))
    placed = rows.where(lon.isNotNull() & lat.isNotNull() & ~((lon == 0) & (lat == 0)) & F.col("code_insee_etablissement").isNotNull())
    communes = placed.groupBy(F.trim("code_insee_etablissement").alias("code_insee_etablissement")).agg(
        F.avg(lon).alias("longitude"),
        F.avg(lat).alias("latitude"),
        F.coalesce(F.sum(F.greatest(known(F.col("total_autorise")), F.lit(0.0))), F.lit(0.0)).alias("total_autorise"),
    )
    data = VectorAssembler(inputCols=["longitude", "latitude"], outputCol="features").transform(
        communes.withColumn("weight", F.col("total_autorise") + F.lit(1.0))
    )
    model = KMeans(k=k, seed=seed, weightCol="weight", featuresCol="features", predictionCol="cluster").fit(data)
    centers = rows.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center_longitude double, center_latitude double",
    )
    out = model.transform(data).select("code_insee_etablissement", "longitude", "latitude", "total_autorise", "cluster")
    return out.join(F.broadcast(centers), "cluster")
