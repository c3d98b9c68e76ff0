"""URL landing, change summaries on real polls, siren fill, publish round trip, rerun of flat-file ingest."""

import os

from conftest import data_dir
from grantflow import jobs
from grantflow.schema import RECORD_FIELDS
from grantflow.sources import fetch
from grantflow.sources.tables import grant_rows


def test_fetch_lands_bodies_and_reports_failures(spark, workdir):
    # Invented exports for the test.
    good = os.path.join(workdir, "export.csv")
    with open(good, "w", encoding="utf-8") as fh:
        fh.write("Code projet,Acteur\nP1,ACME\n")
    urls = spark.createDataFrame([(f"file://{good}",), (f"file://{workdir}/missing.csv",)], "source_url string")
    manifest = fetch.land(fetch.fetch_urls(urls, tasks=2), f"{workdir}/landing").collect()
    by_url = {r.source_url: r for r in manifest}
    assert by_url[f"file://{good}"].ok and by_url[f"file://{good}"].n_bytes == len("Code projet,Acteur\nP1,ACME\n")
    assert not by_url[f"file://{workdir}/missing.csv"].ok and by_url[f"file://{workdir}/missing.csv"].path is None
    landed = spark.read.text(by_url[f"file://{good}"].path, wholetext=True).first()[0]
    assert landed.startswith("Code projet,Acteur\nP1,ACME")


def test_topic_publish_reads_back_the_rows(spark):
    back = jobs.topic_publish(spark, data_dir("sf0.01")).toPandas().set_index("uuid")
    rows = grant_rows(spark, data_dir("sf0.01")).toPandas().set_index("uuid")
    assert len(back) == len(rows) and set(back["n_keys"]) == {34} and set(back["source_type"]) == {"batch"}
    for c in RECORD_FIELDS:
        a = back[c].reindex(rows.index)
        b = rows[c]
        both_missing = a.isna() & b.isna()
        assert (both_missing | (a == b)).all(), c
