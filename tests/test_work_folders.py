"""Jobs that keep their results in a named folder: a second run resumes or replaces; formats do not change the rows."""

import math
import os

from pyspark.sql import functions as F

from conftest import data_dir
from grantflow import jobs
from grantflow.operators import table
from grantflow.operators.table import list_children
from grantflow.schema import MESSAGE_SCHEMA, RECORD_FIELDS
from grantflow.session import checkpoint_root
from grantflow.sources.tables import grant_rows


def _counts(df):
    """How often each record occurs; NaN counts as missing."""
    rows = {}
    for r in df.select(*RECORD_FIELDS).collect():
        key = tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r)
        rows[key] = rows.get(key, 0) + 1
    return rows


def test_topic_and_table_formats_keep_every_field(spark, workdir):
    folder = data_dir("sf0.001")
    loaded = jobs.storage_format_switch(spark, folder, workdir)
    assert _counts(loaded) == _counts(grant_rows(spark, folder))
    assert loaded.where("uuid is null").isEmpty() and loaded.select("uuid").distinct().count() == loaded.count()
    one = loaded.where("acteur is not null").limit(1).collect()[0]
    later = spark.createDataFrame([one], loaded.schema).withColumn("acteur", F.lit(None).cast("string"))
    table.write_batch(later, f"{workdir}/table", table.next_seq(spark, f"{workdir}/table"), "orc")
    kept = table.read_keyed(spark, f"{workdir}/table", "orc").where(F.col("uuid") == one.uuid).collect()
    assert [r.acteur for r in kept] == [one.acteur]


def test_an_export_replaces_the_one_before(spark, workdir):
    folder = data_dir("sf0.001")
    n = grant_rows(spark, folder).count()
    for _ in range(2):
        assert jobs.table_csv_export(spark, folder, f"{workdir}/export").first().n_rows == n
        assert table.read_export(spark, f"{workdir}/export").count() == n


def test_decoded_messages_are_stored_and_not_cached(spark, workdir):
    # Two messages made up for the test, one of them unreadable on purpose.
    made = [("t", 0, 0, None, b'{"code_projet": "P1"}', None, None, 0), ("t", 0, 1, None, b'{"code_projet"', None, None, 0)]
    spark.createDataFrame(made, MESSAGE_SCHEMA).write.parquet(f"{workdir}/grant_messages.parquet")
    before = set(list_children(spark, checkpoint_root(spark)))
    decoded = jobs.message_decode(spark, workdir)
    assert "InMemoryRelation" not in decoded._jdf.queryExecution().toString()
    assert sorted((r.offset, r.corrupt, r.code_projet) for r in decoded.collect()) == [(0, False, "P1"), (1, True, None)]
    [apart] = [n for n in set(list_children(spark, checkpoint_root(spark))) - before if n.startswith("message_quarantine")]
    assert [(r.offset, bytes(r.value)) for r in spark.read.parquet(f"{checkpoint_root(spark)}/{apart}").collect()] == [(1, b'{"code_projet"')]
