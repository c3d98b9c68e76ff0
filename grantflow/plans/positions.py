"""What was known at each month's end, rebuilt from the versions that messages carried."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantflow.functions.amounts import known
from grantflow.functions.codec import decode_messages
from grantflow.operators.messages import with_business_key


def month_end_position(messages: DataFrame) -> DataFrame:
    """Pairs of project and partner in force at each month's end, and their authorised amount, per region.

    A pair's last version of a month enters the books that month and leaves them in the month of its next version. So a
    pair costs a row per month in which it changes, not per month that it lasts. The entries are summed per region and
    month and then added up over time. Amounts up to 1e20 are added as decimals, so that what leaves cancels out.
    """
    decoded = decode_messages(messages, keep=["partition", "offset", "timestamp"]).where("not corrupt")
    keyed = with_business_key(decoded).where("project_key is not null and siret_key is not null")
    month = F.trunc("timestamp", "month")
    versions = keyed.groupBy("project_key", "siret_key", month.alias("month")).agg(
        F.max_by(F.struct("code_region", known(F.col("total_autorise")).alias("amount")), F.struct("timestamp", "partition", "offset")).alias("v"))
    until = F.lead("month").over(Window.partitionBy("project_key", "siret_key").orderBy("month"))
    versions = versions.select("month", until.alias("until"), "v.*")
    entries = versions.withColumn("entry", F.explode(F.array(
        F.struct("month", F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign"))))).where("entry.month is not null")
    exact = F.col("amount").try_cast("decimal(28,8)")
    parts = {"n_pairs": F.lit(1), "n_amounts": F.col("amount").isNotNull().cast("int"), "exact": exact,
             "n_large": (F.col("amount").isNotNull() & exact.isNull()).cast("int"), "large": F.when(exact.isNull(), F.col("amount"))}
    entries = entries.groupBy("code_region", "entry.month").agg(*[F.sum(v * F.col("entry.sign")).alias(c) for c, v in parts.items()])

    over_time = Window.partitionBy("code_region").orderBy("month")
    last = entries.agg(F.max("month").alias("last"))
    books = entries.select("code_region", "month", F.lead("month").over(over_time).alias("next"), *[F.sum(c).over(over_time).alias(c) for c in parts])
    books = books.where("n_pairs > 0").join(F.broadcast(last))
    months = F.sequence("month", F.coalesce(F.add_months("next", -1), "last"), F.expr("interval 1 month"))
    total = F.coalesce(F.col("exact").cast("double"), F.lit(0.0)) + F.when(F.col("n_large") > 0, F.col("large")).otherwise(0.0)
    return books.select(F.explode(months).alias("month"), "code_region", "n_pairs", F.when(F.col("n_amounts") > 0, total).alias("total_autorise")).select(
        F.last_day("month").alias("month_end"), "code_region", "n_pairs", "total_autorise")
