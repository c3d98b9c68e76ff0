"""Checkpointed table load: restarts, retries, empty batches; monitors against batch answers."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from grantflow.operators.table import read_keyed, write_batch
from grantflow.sources.tables import grant_messages


def _split_backlog(spark, folder, parts=4):
    """Cut the backlog into files of consecutive offsets, as a topic delivers them."""
    msgs = grant_messages(spark, data_dir("sf0.01"))
    top = msgs.agg(F.max("offset")).first()[0] + 1
    for i in range(parts):
        lo, hi = i * top // parts, (i + 1) * top // parts
        msgs.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part{i}"
        )
    return msgs


def _stream(spark, folder):
    return spark.readStream.schema(grant_messages(spark, data_dir("sf0.01")).schema).option(
        "maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_time_results_do_not_depend_on_session_time_zone(spark):
    from grantflow import jobs

    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = [sorted(map(tuple, f(spark, folder).collect()))
                   for f in (jobs.stream_hourly_counts, jobs.stream_batch_bursts, jobs.message_replay_audit)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    plain = [sorted(map(tuple, f(spark, folder).collect()))
             for f in (jobs.stream_hourly_counts, jobs.stream_batch_bursts, jobs.message_replay_audit)]
    assert shifted == plain


def test_streams_read_a_table_kept_as_a_folder_of_files(spark, workdir):
    from grantflow import jobs

    folder = data_dir("sf0.01")
    grant_messages(spark, folder).repartition(3).write.parquet(f"{workdir}/grant_messages.parquet")
    for job in (jobs.stream_dedup_messages, jobs.stream_hourly_counts):
        got = sorted(map(tuple, job(spark, workdir).collect()))
        assert got and got == sorted(map(tuple, job(spark, folder).collect()))
