"""Every landed poll and file accounted for, from parsing to the stored table. All rows are made up for the test."""

from datetime import datetime

import pyarrow.parquet as pq

from conftest import data_dir
from grantflow import jobs
from grantflow.operators.table import read_keyed
from grantflow.session import make_folder
from grantflow.sources.tables import api_polls, flat_files


def _landed(spark, like, rows, path):
    named = [tuple(r.get(f.name) for f in like.schema.fields) for r in rows]
    pq.write_table(spark.createDataFrame(named, like.schema).toArrow(), path)


def test_ledger_of_polls_and_files(spark, workdir):
    at, tables = datetime(2025, 1, 1), f"{workdir}/tables"
    make_folder(spark, tables)
    header = "code projet,acteur"
    polls = [
        (1, "u", 1, 200, f"{header}\nP1,a\nP1,a\nP2,b"),
        (2, "u", 2, 500, None),
        (3, "u", 3, 200, f"{header}\nP2,b\nP3,c"),
        (4, "v", 1, 200, None),
    ]
    _landed(spark, api_polls(spark, data_dir("sf0.001")), [
        dict(file_id=i, source_url=u, poll_seq=n, polled_at=at, http_status=s, body=b) for i, u, n, s, b in polls], f"{tables}/api_polls.parquet")
    files = [(1, "code projet;acteur\nP1;a\nP1;a"), (2, "code projet;acteur\nP9;x;too long")]
    _landed(spark, flat_files(spark, data_dir("sf0.001")), [
        dict(file_id=i, path=f"f{i}", modified_at=at, size_bytes=len(b), body=b) for i, b in files], f"{tables}/flat_files.parquet")

    expected = {
        ("realtime_from_api", 1, "ok", 3, 3, 3), ("realtime_from_api", 2, "failed", 0, 0, 0),
        ("realtime_from_api", 3, "ok", 2, 1, 1), ("realtime_from_api", 4, "failed", 0, 0, 0),
        ("batch", 1, "ok", 2, 2, 2), ("batch", 2, "rejected", 0, 0, 0),
    }
    for _ in range(2):
        assert {tuple(r) for r in jobs.ingestion_ledger(spark, tables, f"{workdir}/work").collect()} == expected
        assert read_keyed(spark, f"{workdir}/work/table").count() == 6
    reasons = {(r.source_type, r.file_id): r.reason for r in spark.read.parquet(f"{workdir}/work/refused").collect()}
    assert reasons["realtime_from_api", 2] == "HTTP status 500" and reasons["realtime_from_api", 4] == "no body"
    assert "more fields" in reasons["batch", 2]
