"""Funding reports over the grant table, each a DataFrame -> DataFrame plan.

Conventions shared by every report:
- amounts skip null and NaN and are summed exactly to the cent (``amount_sum``);
- "most frequent" labels use ``mode(..., deterministic=True)``, which breaks ties
  toward the smallest value in binary order;
- codes are trimmed before grouping, and every stored row counts.

Aggregations are plain ``groupBy``/``rollup``/``cube`` so Spark combines
partial aggregates map-side before the shuffle; windows only run over the
already-aggregated (small) results, or use ``row_number() <= k`` which Spark
turns into a per-partition group limit ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantflow.functions.amounts import amount_sum, amount_sum0, known, ratio
from grantflow.functions.dates import read_date
from grantflow.functions.text import label_key, siret_key

END_OF_2026 = "2026-12-31"


def most_frequent(c: Column | str) -> Column:
    """Most frequent non-null value, ties to the smallest in binary order."""
    return F.mode(c, True)


def department_code(c: Column) -> Column:
    """Trimmed department code; a single digit gets its leading zero back."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[0-9]$"), F.concat(F.lit("0"), t)).otherwise(t)


def project_key(df_col: str = "code_projet") -> Column:
    return F.trim(F.col(df_col))


def funding_by_region(rows: DataFrame) -> DataFrame:
    """Rows, distinct projects and total authorised amount per region code."""
    return rows.groupBy("code_region").agg(
        most_frequent("libelle_region").alias("libelle_region"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(project_key()).alias("n_projects"),
        amount_sum(F.col("total_autorise")).alias("total_autorise"),
    )


def funding_by_department(rows: DataFrame) -> DataFrame:
    """Funding per department, with a subtotal per region and a grand total (one rollup)."""
    agg = (
        rows.withColumn("code_departement", department_code(F.col("code_departement")))
        .rollup("code_region", "code_departement")
        .agg(
            F.grouping_id().alias("__g"),
            most_frequent("libelle_departement").alias("libelle_departement"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(project_key()).alias("n_projects"),
            amount_sum(F.col("total_autorise")).alias("total_autorise"),
        )
    )
    level = F.when(F.col("__g") == 0, "department").when(F.col("__g") == 1, "region").otherwise("total")
    return agg.select(
        level.alias("level"),
        "code_region",
        "code_departement",
        F.when(F.col("__g") == 0, F.col("libelle_departement")).alias("libelle_departement"),
        "n_rows",
        "n_projects",
        "total_autorise",
    )


def funding_by_sector(rows: DataFrame) -> DataFrame:
    """Amount and share of the total per activity division (first two characters of code_naf)."""
    naf = F.trim(F.col("code_naf"))
    by_div = rows.groupBy(F.when(naf != "", F.substring(naf, 1, 2)).alias("naf_division")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("siren").alias("n_firms"),
        amount_sum(F.col("total_autorise")).alias("total_autorise"),
    )
    grand = F.sum("total_autorise").over(Window.partitionBy())
    return by_div.withColumn("share", ratio(F.col("total_autorise"), grand))


def funding_by_project_type(rows: DataFrame) -> DataFrame:
    """Projects, subsidies and repayable advances per project type and theme, variants merged."""
    return rows.groupBy(
        label_key(F.col("type_de_projet")).alias("type_key"), label_key(F.col("thematique")).alias("theme_key")
    ).agg(
        most_frequent("type_de_projet").alias("type_label"),
        most_frequent("thematique").alias("theme_label"),
        F.count_distinct(project_key()).alias("n_projects"),
        F.count(F.lit(1)).alias("n_rows"),
        amount_sum(F.col("montants_autorises_subventions")).alias("subsidies"),
        amount_sum(F.col("montants_autorises_ar")).alias("repayable_advances"),
    )


def funding_over_time(rows: DataFrame) -> DataFrame:
    """Amount per month of the initial decision, running total and change from the previous month."""
    monthly = rows.groupBy(F.trunc(read_date(F.col("date_de_decision_initiale_pm")), "month").alias("period")).agg(
        F.count(F.lit(1)).alias("n_rows"), amount_sum0(F.col("total_autorise")).alias("total_autorise")
    )
    w = Window.orderBy(F.col("period").asc_nulls_last())
    dated = F.col("period").isNotNull()
    return monthly.select(
        "period",
        "n_rows",
        "total_autorise",
        F.when(dated, F.sum("total_autorise").over(w.rowsBetween(Window.unboundedPreceding, 0))).alias(
            "running_total"
        ),
        F.when(dated, F.col("total_autorise") - F.lag("total_autorise").over(w)).alias("change"),
    )


def project_indicators(rows: DataFrame) -> DataFrame:
    """Per project: partners, duration, contracted and overpaid shares, filing-to-decision delays."""
    filing = F.min(read_date(F.col("date_de_depot_dun_dossier_complet")))
    return (
        rows.where(F.col("code_projet").isNotNull())
        .groupBy(project_key().alias("code_projet"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(siret_key(F.col("siret"))).alias("n_partners"),
            F.max("duree_du_projet_mois").alias("duration_months"),
            amount_sum(F.col("total_autorise")).alias("total_autorise"),
            amount_sum(F.col("total_contractualise")).alias("__contracted"),
            amount_sum(F.col("total_indus")).alias("__indus"),
            amount_sum(F.col("total_autorise_avant_indus")).alias("__before_indus"),
            filing.alias("__filing"),
            F.min(read_date(F.col("date_de_decision_initiale_pm"))).alias("__decision"),
            F.min(read_date(F.col("date_de_notification"))).alias("__notified"),
        )
        .select(
            "code_projet",
            "n_rows",
            "n_partners",
            "duration_months",
            "total_autorise",
            ratio(F.col("__contracted"), F.col("total_autorise")).alias("contracted_ratio"),
            ratio(F.col("__indus"), F.col("__before_indus")).alias("overpaid_ratio"),
            F.datediff("__decision", "__filing").alias("days_to_decision"),
            F.datediff("__notified", "__filing").alias("days_to_first_notification"),
        )
    )


def territorial_impact(rows: DataFrame, level: str = "commune") -> DataFrame:
    """Amount, distinct firms, amount per firm, mean position and rank in region per commune or EPCI."""
    code = {"commune": "code_insee_etablissement", "epci": "code_epci"}[level]
    lon, lat = known(F.col("longitude_commune_etablissement")), known(F.col("latitude_commune_etablissement"))
    both = lon.isNotNull() & lat.isNotNull()
    agg = (
        rows.where(F.col(code).isNotNull())
        .groupBy(F.trim(F.col(code)).alias(code))
        .agg(
            most_frequent("libelle_commune_etablissement").alias("label"),
            most_frequent("code_region").alias("code_region"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("siren").alias("n_firms"),
            amount_sum(F.col("total_autorise")).alias("total_autorise"),
            F.avg(F.when(both, lon)).alias("mean_longitude"),
            F.avg(F.when(both, lat)).alias("mean_latitude"),
        )
    )
    w = Window.partitionBy("code_region").orderBy(F.col("total_autorise").desc_nulls_last())
    return agg.select(
        code,
        "label",
        "code_region",
        "n_rows",
        "n_firms",
        "total_autorise",
        ratio(F.col("total_autorise"), F.col("n_firms")).alias("amount_per_firm"),
        "mean_longitude",
        "mean_latitude",
        F.rank().over(w).cast("int").alias("rank_in_region"),
    )


def funding_cube(rows: DataFrame) -> DataFrame:
    """Funding over region, project type and filing year with every subtotal (grouping bit mask)."""
    dims = rows.select(
        "code_region",
        label_key(F.col("type_de_projet")).alias("type_key"),
        F.year(read_date(F.col("date_de_depot_dun_dossier_complet"))).alias("filing_year"),
        "total_autorise",
    )
    return dims.cube("code_region", "type_key", "filing_year").agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.count(F.lit(1)).alias("n_rows"),
        amount_sum(F.col("total_autorise")).alias("total_autorise"),
    )


def funding_yoy_by_region(rows: DataFrame) -> DataFrame:
    """Year-over-year change of authorised funding per region, by decision year."""
    yearly = (
        rows.select("code_region", F.year(read_date(F.col("date_de_decision_initiale_pm"))).alias("decision_year"), "total_autorise")
        .where(F.col("decision_year").isNotNull())
        .groupBy("code_region", "decision_year")
        .agg(amount_sum0(F.col("total_autorise")).alias("total_autorise"))
    )
    w = Window.partitionBy("code_region").orderBy("decision_year")
    prev_year, prev_total = F.lag("decision_year").over(w), F.lag("total_autorise").over(w)
    out = yearly.select(
        "code_region",
        F.col("decision_year").cast("int").alias("decision_year"),
        "total_autorise",
        F.when(prev_year == F.col("decision_year") - 1, prev_total).alias("previous_total"),
    )
    return out.withColumn(
        "yoy_change", ratio(F.col("total_autorise") - F.col("previous_total"), F.col("previous_total"))
    )


def firm_funding_totals(rows: DataFrame) -> DataFrame:
    """Total funding per firm (siren) across its establishments and projects."""
    return (
        rows.where(F.col("siren").isNotNull())
        .groupBy(F.trim("siren").alias("siren"))
        .agg(
            most_frequent("acteur").alias("acteur_label"),
            F.count_distinct(siret_key(F.col("siret"))).alias("n_establishments"),
            F.count_distinct(project_key()).alias("n_projects"),
            F.count(F.lit(1)).alias("n_rows"),
            amount_sum(F.col("total_autorise")).alias("total_autorise"),
            amount_sum(F.col("total_indus")).alias("total_indus"),
        )
    )


def _firm_amounts(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("siren").isNotNull())
        .groupBy("code_region", F.trim("siren").alias("siren"))
        .agg(amount_sum0(F.col("total_autorise")).alias("total_autorise"))
    )


def top_firms_by_region(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k firms with the most authorised funding in each region."""
    w = Window.partitionBy("code_region").orderBy(F.col("total_autorise").desc(), F.col("siren").asc())
    ranked = _firm_amounts(rows).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("code_region", F.col("rank").cast("int"), "siren", "total_autorise")


def top_projects_by_amount(rows: DataFrame, k: int = 20) -> DataFrame:
    """The k projects with the largest total authorised amount."""
    projects = (
        rows.where(F.col("code_projet").isNotNull())
        .groupBy(project_key().alias("code_projet"))
        .agg(
            most_frequent("libelle_projet").alias("libelle_projet"),
            F.count_distinct(siret_key(F.col("siret"))).alias("n_partners"),
            amount_sum0(F.col("total_autorise")).alias("total_autorise"),
        )
    )
    order = [F.col("total_autorise").desc(), F.col("code_projet").asc()]
    top = projects.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "code_projet",
        "libelle_projet",
        "n_partners",
        "total_autorise",
    )


def exact_median_from_counts(hist: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """Exact median per group from a (keys, value, count) histogram.

    The histogram has one row per distinct value of a group, so its size is
    bounded by the number of distinct values rather than by the rows; the
    median is the middle value, or the mean of the two middle values.
    """
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("__cum", F.sum(count).over(w)).withColumn("__n", F.sum(count).over(Window.partitionBy(*keys)))
    lo_pos = F.floor((F.col("__n") + 1) / 2)
    hi_pos = F.floor(F.col("__n") / 2) + 1
    return cum.groupBy(*keys).agg(
        ((F.min(F.when(F.col("__cum") >= lo_pos, F.col(value))) + F.min(F.when(F.col("__cum") >= hi_pos, F.col(value))))
         / 2.0).alias("median")
    )


def decision_delay_stats(rows: DataFrame) -> DataFrame:
    """Days from complete filing to initial decision per project type: min, median, mean, max."""
    days = rows.select(
        label_key(F.col("type_de_projet")).alias("type_key"),
        F.datediff(
            read_date(F.col("date_de_decision_initiale_pm")), read_date(F.col("date_de_depot_dun_dossier_complet"))
        ).alias("days"),
    ).where(F.col("days").isNotNull())
    hist = days.groupBy("type_key", "days").agg(F.count(F.lit(1)).alias("cnt"))
    stats = hist.groupBy("type_key").agg(
        F.sum("cnt").alias("n_rows"),
        F.min("days").alias("min_days"),
        (F.sum(F.col("days") * F.col("cnt")) / F.sum("cnt")).alias("mean_days"),
        F.max("days").alias("max_days"),
    )
    med = exact_median_from_counts(hist, ["type_key"], "days", "cnt").withColumnRenamed("median", "median_days")
    return stats.join(med, stats["type_key"].eqNullSafe(med["type_key"])).select(
        stats["type_key"],
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("min_days").cast("int").alias("min_days"),
        F.col("median_days").cast("double"),
        F.col("mean_days").cast("double"),
        F.col("max_days").cast("int").alias("max_days"),
    )


def notification_backlog(rows: DataFrame, as_of: str = END_OF_2026) -> DataFrame:
    """Projects with a decision date and no notification date, with days waited as of ``as_of``."""
    agg = (
        rows.where(F.col("code_projet").isNotNull())
        .groupBy(project_key().alias("code_projet"))
        .agg(
            F.min(read_date(F.col("date_de_decision_initiale_pm"))).alias("decision_date"),
            F.count(read_date(F.col("date_de_notification"))).alias("__notified"),
            F.count_distinct(siret_key(F.col("siret"))).alias("n_partners"),
        )
    )
    return agg.where(F.col("decision_date").isNotNull() & (F.col("__notified") == 0)).select(
        "code_projet",
        "decision_date",
        F.datediff(F.lit(as_of).cast("date"), F.col("decision_date")).alias("days_waiting"),
        "n_partners",
    )


def partner_count_distribution(rows: DataFrame) -> DataFrame:
    """How many projects have 0, 1, 2, ... distinct partner establishments."""
    per_project = (
        rows.where(F.col("code_projet").isNotNull())
        .groupBy(project_key().alias("code_projet"))
        .agg(F.count_distinct(siret_key(F.col("siret"))).cast("int").alias("n_partners"))
    )
    return per_project.groupBy("n_partners").agg(F.count(F.lit(1)).alias("n_projects"))


def funding_concentration(rows: DataFrame, k: int = 10) -> DataFrame:
    """Per region: firms, Herfindahl index and shares of the largest firm and the k largest."""
    firms = _firm_amounts(rows)
    region = firms.groupBy("code_region").agg(
        F.count(F.lit(1)).alias("n_firms"),
        F.sum("total_autorise").alias("__total"),
        F.sum(F.col("total_autorise") * F.col("total_autorise")).alias("__sq"),
        F.max("total_autorise").alias("__top1"),
    )
    w = Window.partitionBy("code_region").orderBy(F.col("total_autorise").desc())
    topk = (
        firms.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") <= k)
        .groupBy("code_region")
        .agg(F.sum("total_autorise").alias("__topk"))
    )
    joined = region.join(topk, region["code_region"].eqNullSafe(topk["code_region"])).select(
        region["code_region"], "n_firms", "__total", "__sq", "__top1", "__topk"
    )
    t = F.col("__total")
    return joined.select(
        "code_region",
        "n_firms",
        ratio(F.col("__sq"), t * t).alias("hhi"),
        ratio(F.col("__top1"), t).alias("top1_share"),
        ratio(F.col("__topk"), t).alias("top10_share"),
    )


def overpayment_by_programme(rows: DataFrame) -> DataFrame:
    """Per programme: overpaid partner rows and overpayments over the amount before them."""
    indus = known(F.col("total_indus"))
    agg = rows.groupBy(F.trim("programme").alias("programme")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(indus).alias("n_known"),
        F.count(F.when(indus > 0, 1)).alias("n_overpaid"),
        amount_sum(F.col("total_indus")).alias("total_indus"),
        amount_sum(F.col("total_autorise_avant_indus")).alias("__before"),
    )
    return agg.select(
        "programme",
        "n_rows",
        "n_known",
        "n_overpaid",
        ratio(F.col("n_overpaid").cast("double"), F.col("n_known")).alias("overpaid_share"),
        "total_indus",
        ratio(F.col("total_indus"), F.col("__before")).alias("indus_ratio"),
    )


def contracting_rate_by_programme(rows: DataFrame) -> DataFrame:
    """Per programme: partner rows under contract and contracted over authorised amounts."""
    agg = rows.groupBy(F.trim("programme").alias("programme")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(known(F.col("total_contractualise")) > 0, 1)).alias("n_contracted"),
        amount_sum(F.col("total_autorise")).alias("authorised"),
        amount_sum(F.col("total_contractualise")).alias("contracted"),
    )
    return agg.withColumn("contracted_ratio", ratio(F.col("contracted"), F.col("authorised")))


def geo_grid_funding(rows: DataFrame, cell: float = 0.5) -> DataFrame:
    """Funding on a grid of commune coordinates; cells named by their south-west corner."""
    lon, lat = known(F.col("longitude_commune_etablissement")), known(F.col("latitude_commune_etablissement"))
    return (
        rows.where(lon.isNotNull() & lat.isNotNull())
        .groupBy(
            (F.floor(lon / cell) * cell).cast("double").alias("cell_lon"),
            (F.floor(lat / cell) * cell).cast("double").alias("cell_lat"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.trim("code_insee_etablissement")).alias("n_communes"),
            amount_sum(F.col("total_autorise")).alias("total_autorise"),
        )
    )
