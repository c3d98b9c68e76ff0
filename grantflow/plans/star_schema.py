"""The dashboards' reporting model: a fact table with project, partner, commune and month dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.functions.amounts import merged_sum, partial_sum
from grantflow.functions.dates import read_date
from grantflow.functions.text import nonblank, siret_key
from grantflow.schema import AMOUNT_FIELDS


def dimensions() -> dict[str, tuple[Column, Column]]:
    """The key and the label of each dimension, as columns of the grant table; a null key means the unknown member."""
    month = F.date_format(read_date(F.col("date_de_decision_initiale_pm")), "yyyy-MM")
    return {
        "project": (nonblank(F.trim("code_projet")), F.col("libelle_projet")),
        "partner": (nonblank(siret_key(F.col("siret"))), F.col("acteur")),
        "commune": (nonblank(F.trim("code_insee_etablissement")), F.col("libelle_commune_etablissement")),
        "month": (month, month),
    }


def members(rows: DataFrame) -> DataFrame:
    """(dimension, member_key, label, n_facts, total_autorise) for every member of every dimension, from one pass over ``rows``.

    The label is a key's most frequent spelling. Spellings are counted and their amounts summed before keys are merged,
    so a key that many rows share is no task's whole work.
    """
    of = [F.struct(F.lit(name).alias("dimension"), key.alias("member_key"), F.when(key.isNotNull(), label).alias("label")) for name, (key, label) in dimensions().items()]
    spelt = rows.select(F.explode(F.array(*of)).alias("m"), "total_autorise").groupBy("m.dimension", "m.member_key", "m.label").agg(
        F.count("*").alias("n"), partial_sum(F.col("total_autorise")).alias("amount"))
    usual = F.min_by("label", F.when(F.col("label").isNotNull(), F.struct(-F.col("n"), "label")))
    return spelt.groupBy("dimension", "member_key").agg(usual.alias("label"), F.sum("n").alias("n_facts"), merged_sum(F.col("amount")).alias("total_autorise"))


def facts(rows: DataFrame) -> DataFrame:
    """One row per row of the grant table: its uuid, its key in each dimension and the seven amounts."""
    return rows.select("uuid", *[key.alias(f"{name}_key") for name, (key, _) in dimensions().items()], *AMOUNT_FIELDS)


def absent_members(fact: DataFrame, member: DataFrame) -> DataFrame:
    """(dimension, member_key) of fact keys that their dimension lacks."""
    keys = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(f"{name}_key").alias("member_key")) for name in dimensions()]))
    used = fact.select(keys.alias("k")).select("k.*").distinct().alias("used")
    known = member.select("dimension", "member_key").alias("known")
    same = (F.col("used.dimension") == F.col("known.dimension")) & F.col("used.member_key").eqNullSafe(F.col("known.member_key"))
    return used.join(known, same, "left_anti")


def build(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``{folder}/fact`` and ``{folder}/dimensions``, one folder per dimension, and return all members; an error if a fact lacks one."""
    spark = rows.sparkSession
    members(rows).write.mode("overwrite").partitionBy("dimension").parquet(f"{folder}/dimensions")
    facts(rows).write.mode("overwrite").parquet(f"{folder}/fact")
    member = spark.read.parquet(f"{folder}/dimensions").select("dimension", "member_key", "label", "n_facts", "total_autorise")
    absent = absent_members(spark.read.parquet(f"{folder}/fact"), member).limit(5).collect()
    if absent:
        raise ValueError(f"facts point to members that their dimension lacks: {absent}")
    return member
