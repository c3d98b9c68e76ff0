"""Which regions work together in shared projects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.functions.amounts import merged_sum, partial_sum
from grantflow.functions.text import nonblank


def region_pairs(rows: DataFrame) -> DataFrame:
    """(region_a, region_b, n_projects, amount_a, amount_b) for each two regions that share a project.

    Rows are first summed per project and region. A project then holds a short list, at most one entry per region, and
    pairs are taken from that list, so neither rows nor partners are ever paired and a project with very many rows costs
    no more than another.
    """
    involved = rows.select(nonblank(F.trim("code_projet")).alias("project"), "code_region", "total_autorise").where("project is not null and code_region is not null")
    shares = involved.groupBy("project", "code_region").agg(partial_sum(F.col("total_autorise")).alias("amount"))
    regions = shares.groupBy("project").agg(F.array_sort(F.collect_list(F.struct("code_region", "amount"))).alias("all")).where(F.size("all") > 1)
    pairs = F.transform("all", lambda a, i: F.transform(F.slice("all", i + 2, F.size("all")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    return regions.select(F.explode(F.flatten(pairs)).alias("p")).groupBy(
        F.col("p.a.code_region").alias("region_a"), F.col("p.b.code_region").alias("region_b")).agg(
        F.count("*").alias("n_projects"), merged_sum(F.col("p.a.amount")).alias("amount_a"), merged_sum(F.col("p.b.amount")).alias("amount_b"))
