"""Data quality checks over the stored grant rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.functions.amounts import known
from grantflow.functions.dates import date_format_kind, read_date
from grantflow.functions.text import identifier, siret_key
from grantflow.plans.reports import department_code
from grantflow.schema import AMOUNT_FIELDS, DATE_FIELDS

# Department codes of metropolitan France, Corsica and the overseas departments.
DEPARTMENT_RE = r"^(0[1-9]|1[0-9]|2[1-9]|[3-8][0-9]|9[0-5]|2A|2B|97[1-6])\z"


def _rule(name: str, failed: Column) -> Column:
    return F.when(F.coalesce(failed, F.lit(False)), F.lit(name))


def validation_failures(rows: DataFrame) -> DataFrame:
    """Rows breaking at least one format rule: uuid, the rule names (alphabetical), their number."""
    siret, siren = F.col("siret"), F.col("siren")
    siret_ok, siren_ok = siret.rlike(r"^[0-9]{14}\z"), siren.rlike(r"^[0-9]{9}\z")
    amounts = [F.col(a) for a in AMOUNT_FIELDS]
    total, sub, ar = (known(F.col(c)) for c in ("total_autorise", "montants_autorises_subventions", "montants_autorises_ar"))
    filing, decision = (read_date(F.col(c)) for c in ("date_de_depot_dun_dossier_complet", "date_de_decision_initiale_pm"))
    rules = [
        _rule("amount_nan", F.greatest(*[F.isnan(a) for a in amounts])),
        _rule("amount_negative", F.greatest(*[F.coalesce(known(a) < 0, F.lit(False)) for a in amounts])),
        _rule("date_unreadable", F.greatest(*[F.col(d).isNotNull() & read_date(F.col(d)).isNull() for d in DATE_FIELDS])),
        _rule("decision_before_filing", decision < filing),
        _rule("department_format", F.col("code_departement").isNotNull() & ~F.col("code_departement").rlike(DEPARTMENT_RE)),
        _rule("siren_format", siren.isNotNull() & ~siren_ok),
        _rule("siren_mismatch", siret_ok & siren_ok & ~siret.startswith(siren)),
        _rule("siret_format", siret.isNotNull() & ~siret_ok),
        _rule("total_mismatch", F.abs(total - (sub + ar)) > 0.01),
    ]
    failures = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return (
        rows.select("uuid", failures.alias("failures"))
        .where(F.size("failures") > 0)
        .withColumn("n_failures", F.size("failures").cast("int"))
    )


def luhn_ok(digits: Column) -> Column:
    """True when a text of digits passes the Luhn check (every second digit from the right doubled)."""
    n = F.length(digits)
    def step(acc: Column, i: Column) -> Column:
        d = F.substring(digits, n - i, 1).cast("int")  # i-th digit from the right, 0-based
        dd = F.when(i % 2 == 1, F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2)).otherwise(d)
        return acc + dd
    total = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), step)
    return digits.rlike(r"^[0-9]+$") & (total % 10 == 0)


def identifier_checks(rows: DataFrame) -> DataFrame:
    """Per establishment number: rows, Luhn validity of siret and its siren part, distinct sirens."""
    keyed = rows.withColumn("siret_key", siret_key(F.col("siret"))).where(
        F.col("siret_key").isNotNull() & (F.col("siret_key") != "")
    )
    agg = keyed.groupBy("siret_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("siren").alias("n_sirens")
    )
    k = F.col("siret_key")
    siren_part = F.substring(k, 1, 9)
    return agg.select(
        "siret_key",
        "n_rows",
        (k.rlike(r"^[0-9]{14}\z") & luhn_ok(k)).alias("siret_check_ok"),
        (siren_part.rlike(r"^[0-9]{9}\z") & luhn_ok(siren_part)).alias("siren_check_ok"),
        "n_sirens",
    )


def date_format_audit(rows: DataFrame) -> DataFrame:
    """How each date column is written: (column, format, rows)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), date_format_kind(F.col(c)).alias("format")) for c in DATE_FIELDS])
    return rows.select(F.inline(pairs)).groupBy("column", "format").agg(F.count(F.lit(1)).alias("n_rows"))


ENTITIES = [
    ("department", "code_departement", "libelle_departement"),
    ("commune", "code_insee_etablissement", "libelle_commune_etablissement"),
    ("firm", "siren", "acteur"),
]


def label_variants(rows: DataFrame) -> DataFrame:
    """Codes written with more than one label, with the labels and how many differ after normalisation."""
    triples = F.array(
        *[F.struct(F.lit(e).alias("entity"), F.trim(F.col(c)).alias("code"), F.col(l).alias("label")) for e, c, l in ENTITIES]
    )
    distinct = (
        rows.select(F.inline(triples))
        .where(F.col("code").isNotNull() & F.col("label").isNotNull())
        .distinct()
        .withColumn("normalized", identifier(F.col("label")))
    )
    agg = distinct.groupBy("entity", "code").agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.count_distinct("normalized").alias("n_normalized"),
        F.array_sort(F.collect_list("label")).alias("labels"),
    )
    return agg.where(F.col("n_labels") >= 2)


def department_region_consistency(rows: DataFrame) -> DataFrame:
    """Per department: rows, distinct regions, main region and rows placed elsewhere."""
    counts = (
        rows.withColumn("code_departement", department_code(F.col("code_departement")))
        .where(F.col("code_departement").isNotNull())
        .groupBy("code_departement", "code_region")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    has_region = F.col("code_region").isNotNull()
    main = F.min_by(F.col("code_region"), F.when(has_region, F.struct((-F.col("cnt")).alias("c"), F.col("code_region").alias("r"))))
    agg = counts.groupBy("code_departement").agg(
        F.sum("cnt").alias("n_rows"),
        F.count(F.when(has_region, 1)).alias("n_regions"),
        main.alias("main_region"),
        F.sum(F.when(has_region, F.col("cnt"))).alias("__with_region"),
    )
    joined = agg.join(
        counts.select(F.col("code_departement").alias("__d"), F.col("code_region").alias("__r"), F.col("cnt").alias("__main_cnt")),
        (F.col("code_departement") == F.col("__d")) & (F.col("main_region") == F.col("__r")),
        "left",
    )
    return joined.select(
        "code_departement",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_regions").cast("bigint").alias("n_regions"),
        F.col("main_region").cast("int").alias("main_region"),
        F.coalesce(F.col("__with_region") - F.col("__main_cnt"), F.lit(0)).cast("bigint").alias("n_off_main"),
    )


def coordinate_audit(rows: DataFrame) -> DataFrame:
    """Rows whose coordinates are missing, zero, swapped, or away from the commune's usual position."""
    lon, lat = F.col("longitude_commune_etablissement"), F.col("latitude_commune_etablissement")
    commune = F.trim(F.col("code_insee_etablissement"))
    usable = known(lon).isNotNull() & known(lat).isNotNull() & ~((lon == 0) & (lat == 0))
    usual = (
        rows.where(usable & commune.isNotNull())
        .groupBy(commune.alias("__c"), lon.alias("__lon"), lat.alias("__lat"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .groupBy("__c")
        .agg(F.min_by(F.struct("__lon", "__lat"), F.struct((-F.col("cnt")).alias("n"), "__lon", "__lat")).alias("u"))
        .select("__c", F.col("u.__lon").alias("__ulon"), F.col("u.__lat").alias("__ulat"))
    )
    checked = rows.select("uuid", commune.alias("__c"), lon.alias("lon"), lat.alias("lat")).join(usual, "__c", "left")
    missing = known(F.col("lon")).isNull() | known(F.col("lat")).isNull()
    zero = (F.col("lon") == 0) & (F.col("lat") == 0)
    has_usual = F.col("__ulon").isNotNull()
    swapped = (F.abs(F.col("lat") - F.col("__ulon")) <= 1e-6) & (F.abs(F.col("lon") - F.col("__ulat")) <= 1e-6)
    off = (F.abs(F.col("lon") - F.col("__ulon")) > 0.01) | (F.abs(F.col("lat") - F.col("__ulat")) > 0.01)
    issue = (
        F.when(missing, "missing")
        .when(zero, "zero")
        .when(has_usual & swapped, "swapped")
        .when(has_usual & off, "off_commune")
    )
    return checked.select("uuid", issue.alias("issue")).where(F.col("issue").isNotNull())


def acteur_key(c: Column) -> Column:
    """Partner name in identifier form without leading or trailing '_'."""
    return F.regexp_replace(identifier(c), r"^_+|_+$", "")


def missing_siren_fill(rows: DataFrame) -> DataFrame:
    """Rows with no siren whose normalised partner name points to exactly one firm."""
    keyed = rows.withColumn("acteur_key", acteur_key(F.col("acteur")))
    resolved = (
        keyed.where(F.col("siren").isNotNull() & F.col("acteur").isNotNull())
        .groupBy("acteur_key")
        .agg(F.count_distinct("siren").alias("__n"), F.min("siren").alias("resolved_siren"))
        .where(F.col("__n") == 1)
        .drop("__n")
    )
    wanting = keyed.where(F.col("siren").isNull() & F.col("acteur").isNotNull()).select("uuid", "acteur_key")
    return wanting.join(resolved, "acteur_key").select("uuid", "acteur_key", "resolved_siren")


LABEL_COLUMNS = ["libelle_commune_etablissement", "acteur", "thematique", "type_de_projet"]


def label_normalization(rows: DataFrame) -> DataFrame:
    """Each distinct label of four label columns with its identifier form and row count."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in LABEL_COLUMNS])
    counts = (
        rows.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return counts.select("column", "value", identifier(F.col("value")).alias("normalized"), "n_rows")
