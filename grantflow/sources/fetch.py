"""Fetch open-data CSV exports from their URLs on the executors and land them.

URLs are spread over tasks; each task downloads its URLs with the standard
library and returns (url, status, error, body). The DataFrame writer then
lands successful bodies under the landing folder, one file per URL and fetch,
and a manifest of successes and failures is returned. A request error or an
error status gives no body and no landed file.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FetchResult = tuple[int | None, str | None, str | None]


def download(url: str, timeout: float = 30.0) -> tuple[int | None, str | None, bytes | None]:
    """(status, error, body) for one URL; body only with status 200."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            # Non-HTTP schemes (file://) report no status; a completed read counts as 200.
            status = resp.getcode() or 200
            body = resp.read()
            return status, None if status == 200 else "http error", body if status == 200 else None
    except urllib.error.HTTPError as e:
        return e.code, "http error", None
    except Exception as e:
        return None, type(e).__name__, None


def http_fetch(url: str, timeout: float = 30.0) -> FetchResult:
    """What ``download`` gives, with the body as text."""
    status, error, body = download(url, timeout)
    return status, error, None if body is None else body.decode("utf-8", errors="replace")


def fetch_urls(urls: DataFrame, fetch: Callable[[str], FetchResult] = http_fetch, tasks: int = 8) -> DataFrame:
    """(source_url, fetched_at, http_status, error, body) for each URL of ``urls.source_url``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for url in pdf["source_url"]:
                fetched_at = pd.Timestamp.now(tz="UTC").tz_localize(None)
                status, error, body = fetch(url)
                out.append((url, fetched_at, status, error, body))
            yield pd.DataFrame(out, columns=["source_url", "fetched_at", "http_status", "error", "body"]).astype(
                {"http_status": "Int32"}
            )

    schema = "source_url string, fetched_at timestamp_ntz, http_status int, error string, body string"
    return urls.select("source_url").distinct().repartition(tasks, "source_url").mapInPandas(run, schema=schema)


def land(fetched: DataFrame, landing_dir: str) -> DataFrame:
    """Write successful bodies as text files partitioned by fetch id; return the manifest."""
    with_id = fetched.withColumn("fetch_id", F.sha2(F.concat_ws("|", "source_url", F.col("fetched_at").cast("string")), 256)).persist()
    ok = (F.col("http_status") == 200) & F.col("body").isNotNull()
    with_id.where(ok).select("fetch_id", "body").write.mode("append").partitionBy("fetch_id").text(landing_dir)
    return with_id.select(
        "fetch_id",
        "source_url",
        "fetched_at",
        F.coalesce(ok, F.lit(False)).alias("ok"),
        "http_status",
        "error",
        F.when(ok, F.concat(F.lit(landing_dir.rstrip("/") + "/fetch_id="), F.col("fetch_id"))).alias("path"),
        F.octet_length("body").cast("bigint").alias("n_bytes"),
    )
