"""Sketches and sampling: bounded memory per group, one pass over the rows."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantflow.functions.amounts import known


def approx_distinct_firms(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sirens per region (fixed memory per region)."""
    return rows.groupBy("code_region").agg(F.approx_count_distinct("siren", rsd).cast("double").alias("n_firms_estimate"))


def approx_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of authorised totals per programme (rank error 1/accuracy)."""
    value = known(F.col("total_autorise"))
    q = F.percentile_approx(value, F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    agg = rows.groupBy("programme").agg(q.alias("q"), F.count(value).alias("__n"))
    return agg.where(F.col("__n") > 0).select(
        "programme", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Reduce exact counts to a Misra-Gries summary with at most k counters."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def heavy_hitters(rows: DataFrame, col: str = "siren", k: int = 4000, report_share: float = 0.0075) -> DataFrame:
    """Values that take part in the most rows, with Misra-Gries estimates.

    Each partition summarises its rows in at most ``k`` counters; summaries are
    merged by summing and reducing again to ``k`` counters (a mergeable
    summary). An estimate undercounts by at most n / (k + 1), so with k = 4000
    every value above 1% of rows is reported, none below 0.5%, and each
    estimate is within 0.025% of n.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            vals = pdf[col].dropna()
            n += len(vals)
            total = total.add(vals.value_counts(), fill_value=0)
            total = _misra_gries(total, k)
        out = pd.DataFrame({col: total.index.astype(str), "cnt": total.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({col: [None], "cnt": [n]})], ignore_index=True)

    parts = rows.select(col).mapInPandas(summarise, schema=f"{col} string, cnt long")
    merged = parts.groupBy(col).agg(F.sum("cnt").alias("cnt"))
    n = merged.where(F.col(col).isNull()).select(F.col("cnt").alias("__n"))
    counters = merged.where(F.col(col).isNotNull())
    # The merged summary is reduced to k counters by subtracting its (k+1)-th
    # largest count; a distributed top-(k+1) (at most k+1 rows per task) finds it.
    top = counters.orderBy(F.col("cnt").desc(), F.col(col)).limit(k + 1)
    ranked = top.withColumn("__rank", F.row_number().over(Window.orderBy(F.col("cnt").desc(), F.col(col))))
    cut = ranked.agg(F.coalesce(F.max(F.when(F.col("__rank") == k + 1, F.col("cnt"))), F.lit(0)).alias("__cut"))
    est = ranked.where(F.col("__rank") <= k).crossJoin(F.broadcast(cut)).select(
        col, (F.col("cnt") - F.col("__cut")).alias("est")
    )
    return est.crossJoin(F.broadcast(n)).where(F.col("est") >= F.col("__n") * report_share).select(
        col, F.col("est").cast("double").alias("n_rows_estimate")
    )


def stratified_sample(rows: DataFrame, fraction: float = 0.1, seed: int = 7, key: str = "uuid") -> DataFrame:
    """Each row kept independently with probability ``fraction`` in every region.

    The draw is a hash of the seed and the row's key, so the same seed gives
    the same sample whatever the partitioning or the order of the rows.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return rows.where(u < fraction).select(key, "code_region")


def exact_group_median(df: DataFrame, keys: list[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Exact median of ``value`` per group without holding a group in memory.

    An approximate quantile pass (rank error n / accuracy) brackets the middle
    ranks between two values of the group; the rows between them, about
    8n / accuracy per group, are ranked exactly with a window, and the rows
    below the bracket are only counted.
    """
    margin = 4.0 / accuracy
    qs = F.array(F.lit(max(0.0, 0.5 - margin)), F.lit(min(1.0, 0.5 + margin)))
    stats = df.groupBy(*keys).agg(F.count(value).alias("__n"), F.percentile_approx(value, qs, accuracy).alias("__q"))
    stats = stats.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__n",
                         F.col("__q")[0].alias("__lo"), F.col("__q")[1].alias("__hi"))
    cond = [df[k].eqNullSafe(F.col(f"__k_{k}")) for k in keys]
    joined = df.join(stats, cond).select(*[df[k] for k in keys], df[value].alias("__v"), "__n", "__lo", "__hi")
    below = joined.groupBy(*keys).agg(F.count(F.when(F.col("__v") < F.col("__lo"), 1)).alias("__below")).select(
        *[F.col(k).alias(f"__b_{k}") for k in keys], "__below"
    )
    band = joined.where((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi")))
    band = band.join(below, [band[k].eqNullSafe(F.col(f"__b_{k}")) for k in keys]).select(
        *[band[k] for k in keys], "__v", "__n", "__below"
    )
    w = Window.partitionBy(*keys).orderBy("__v")
    pos = F.row_number().over(w) + F.col("__below")
    lo_pos = F.floor((F.col("__n") + 1) / 2)
    hi_pos = F.floor(F.col("__n") / 2) + 1
    ranked = band.withColumn("__pos", pos)
    return ranked.groupBy(*keys).agg(
        ((F.max(F.when(F.col("__pos") == lo_pos, F.col("__v"))) + F.max(F.when(F.col("__pos") == hi_pos, F.col("__v"))))
         / 2.0).alias("median")
    )


def amount_outliers(rows: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Authorised totals whose robust z-score within their programme exceeds ``threshold``.

    x = log10(amount) over positive amounts; m = median(x), d = median(|x - m|),
    z = (x - m) / (1.4826 d). Groups with d = 0 flag nothing.
    """
    amount = known(F.col("total_autorise"))
    xs = rows.where(amount > 0).select("uuid", F.trim("programme").alias("programme"), "total_autorise",
                                       F.log10(amount).alias("x"))
    med = exact_group_median(xs, ["programme"], "x").select(F.col("programme").alias("__p"), F.col("median").alias("m"))
    with_m = xs.join(med, xs["programme"].eqNullSafe(med["__p"])).drop("__p")
    dev = with_m.withColumn("dev", F.abs(F.col("x") - F.col("m")))
    mad = exact_group_median(dev, ["programme"], "dev").select(F.col("programme").alias("__p"), F.col("median").alias("d"))
    scored = dev.join(mad, dev["programme"].eqNullSafe(mad["__p"])).drop("__p")
    z = (F.col("x") - F.col("m")) / (1.4826 * F.col("d"))
    return scored.where(F.col("d") > 0).select("uuid", "programme", "total_autorise", z.alias("robust_z")).where(
        F.abs(F.col("robust_z")) > threshold
    )
