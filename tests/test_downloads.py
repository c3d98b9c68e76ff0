"""Exports landed once by a stream of downloads that stops and resumes."""

import json
import time

from grantflow.streaming import downloads


def test_polled_urls_resume_without_a_second_download(spark, workdir):
    good = f"{workdir}/a.csv"
    with open(good, "wb") as out:
        out.write("id;é\r\n1;2".encode("latin-1"))
    log = f"{workdir}/log"

    def counted(url):
        with open(log, "a") as out:
            out.write(url + "\n")
        return downloads.download(url)

    spark.dataSource.register(downloads.UrlPolls)
    urls = [f"file://{good}", f"file://{workdir}/missing.csv"]

    def run(batches):
        requests = spark.readStream.format("url_polls").option("urls", json.dumps(urls)).load()
        q = downloads.start_downloads(requests, f"{workdir}/landed", f"{workdir}/checkpoint", "1 second", counted)
        until = time.time() + 90
        while time.time() < until and q.isActive and len([p for p in q.recentProgress if p["numInputRows"]]) < batches:
            time.sleep(0.1)
        q.stop()
        assert q.exception() is None

    run(1)
    before = {(r.source_url, r.poll_seq) for r in downloads.landed(spark, f"{workdir}/landed").collect()}
    run(2)
    rows = downloads.landed(spark, f"{workdir}/landed").collect()
    seqs = sorted(r.poll_seq for r in rows if r.source_url == urls[0])
    assert seqs == list(range(1, len(seqs) + 1)) and len(seqs) >= 3 and len(rows) == 2 * len(seqs)
    assert before < {(r.source_url, r.poll_seq) for r in rows}
    for r in rows:
        assert (bytes(r.body) == open(good, "rb").read()) if r.source_url == urls[0] else (r.body is None and r.error)


def test_a_landed_batch_that_runs_again_is_not_downloaded(spark, workdir):
    with open(f"{workdir}/a.csv", "w") as out:
        out.write("x")
    asked = spark.createDataFrame([("u", i, f"file://{workdir}/a.csv" if i != 2 else None) for i in (3, 1, 2)], "source_url string, poll_seq int, url string")
    asked.write.parquet(f"{workdir}/requests")

    def run(fetch):
        stream = spark.readStream.schema(asked.schema).parquet(f"{workdir}/requests")
        # A new checkpoint numbers its batches from 0 again, as after a stop between landing and commit.
        downloads.start_downloads(stream, f"{workdir}/landed", f"{workdir}/checkpoint-{time.time()}", fetch=fetch).awaitTermination()
        return downloads.landed(spark, f"{workdir}/landed").orderBy("fetched_at").collect()

    rows = run(downloads.download)
    assert [r.poll_seq for r in rows] == [1, 2, 3] and [r.body is None for r in rows] == [False, True, False]
    assert run(lambda url: (200, None, b"again")) == rows
