"""Gap-based sessions over a timestamp column, without a single-partition sort.

Timestamps are counted per distinct value, then split into hour buckets; each
bucket is sessionised on its own with a window partitioned by bucket. Only
the first and last session of each bucket can continue across a bucket
boundary, so those (at most two rows per hour of data) are chained with one
small global window, and every other session passes through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantflow.functions.dates import ntz_from_micros, ntz_micros


def _micros(c):
    return ntz_micros(c.cast("timestamp_ntz"))


def gap_sessions(df: DataFrame, ts: str, gap_seconds: int, bucket: str = "hour") -> DataFrame:
    """Sessions of ``ts``: a new one starts when a timestamp is ``gap_seconds`` or more after the previous.

    Returns session_start (first timestamp), session_end (last timestamp plus
    the gap) and n_messages.
    """
    gap = gap_seconds * 1_000_000
    counts = df.groupBy(F.col(ts).alias("ts")).agg(F.count(F.lit(1)).alias("n")).withColumn("us", _micros(F.col("ts")))
    counts = counts.withColumn("bucket", F.floor(F.col("us") / F.lit(3_600_000_000 if bucket == "hour" else 86_400_000_000)))
    w = Window.partitionBy("bucket").orderBy("us")
    starts = F.coalesce(F.col("us") - F.lag("us").over(w) >= gap, F.lit(True))
    local = counts.withColumn("sid", F.sum(F.when(starts, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = local.groupBy("bucket", "sid").agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.sum("n").alias("n")
    )
    wb = Window.partitionBy("bucket")
    sessions = sessions.withColumn("__max_sid", F.max("sid").over(wb))
    edge = (F.col("sid") == 1) | (F.col("sid") == F.col("__max_sid"))
    inner = sessions.where(~edge).select("first_us", "last_us", "n")
    edges = sessions.where(edge)
    wg = Window.orderBy("first_us")
    cont = F.coalesce(F.col("first_us") - F.lag("last_us").over(wg) < gap, F.lit(False))
    chained = edges.withColumn("chain", F.sum(F.when(cont, 0).otherwise(1)).over(wg.rowsBetween(Window.unboundedPreceding, 0)))
    merged = chained.groupBy("chain").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("n").alias("n")
    )
    all_sessions = inner.unionByName(merged.select("first_us", "last_us", "n"))
    return all_sessions.select(
        ntz_from_micros(F.col("first_us")).alias("session_start"),
        ntz_from_micros(F.col("last_us") + gap).alias("session_end"),
        F.col("n").cast("bigint").alias("n_messages"),
    )
