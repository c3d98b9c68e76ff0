"""Open-data URLs read as an endless stream: every export that can be read is landed once, also across stops.

``UrlPolls`` is a streaming source that asks for each of its URLs once per trigger. ``start_downloads`` carries out a
stream of such requests on the executors. Each micro-batch lands as one committed folder, so a batch that runs again
after a stop is downloaded again only if it had not landed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from grantflow.operators.table import list_children, path_exists
from grantflow.sources.fetch import download

OUTCOME = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)


class UrlPolls(DataSource):
    """``readStream.format("url_polls").option("urls", '["https://...", ...]')``: one request per URL and trigger.

    Rows are (source_url, poll_seq, url), numbered from 1; the numbering goes on after a restart.
    """

    @classmethod
    def name(cls) -> str:
        return "url_polls"

    def schema(self) -> str:
        return "source_url string, poll_seq int, url string"

    def simpleStreamReader(self, schema: T.StructType) -> SimpleDataSourceStreamReader:
        return _PollReader(json.loads(self.options["urls"]))


class _PollReader(SimpleDataSourceStreamReader):
    def __init__(self, urls: list[str]):
        self.urls = urls

    def initialOffset(self) -> dict:
        return {"polls": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        end = {"polls": start["polls"] + 1}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(url, n + 1, url) for n in range(start["polls"], end["polls"]) for url in self.urls])


def fetched(requests: DataFrame, fetch: Callable[[str], tuple] = download) -> DataFrame:
    """``requests`` with what each one's ``url`` gave: fetched_at, http_status, error and the body as served.

    Those of one ``source_url`` are carried out one after another by ``poll_seq``; a failed one holds back no other.
    A task holds one body at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                at = datetime.now(timezone.utc).replace(tzinfo=None)
                status, error, body = fetch(row.column("url")[0].as_py())
                outcome = [pa.array([at], pa.timestamp("us")), pa.array([status], pa.int32()), pa.array([error], pa.string()), pa.array([body], pa.binary())]
                yield pa.RecordBatch.from_arrays([*row.columns, *outcome], [*row.schema.names, *OUTCOME.names])

    ordered = requests.repartition("source_url").sortWithinPartitions("source_url", "poll_seq")
    return ordered.mapInArrow(run, T.StructType([*requests.schema.fields, *OUTCOME.fields]))


def start_downloads(requests: DataFrame, landing_dir: str, checkpoint: str, every: str | None = None, fetch: Callable[[str], tuple] = download):
    """Carry out a stream of requests (``source_url``, ``poll_seq``, ``url``, any others) and land the outcomes.

    With ``every``, such as "10 seconds", the stream goes on until it is stopped; without, it ends with the requests
    at hand.
    """
    spark = requests.sparkSession

    def land(batch: DataFrame, batch_id: int) -> None:
        folder = f"{landing_dir}/batch={batch_id}"
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            fetched(batch, fetch).write.mode("overwrite").parquet(folder)

    stream = requests.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return (stream.trigger(processingTime=every) if every else stream.trigger(availableNow=True)).start()


def landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Outcomes of all requests carried out so far; a failed one has an error and no body."""
    done = [f"{landing_dir}/{n}" for n in list_children(spark, landing_dir) if path_exists(spark, f"{landing_dir}/{n}/_SUCCESS")]
    return spark.read.parquet(*done)


def landing_report(requests: DataFrame, landings: DataFrame) -> DataFrame:
    """Per request (``file_id``, ``source_url``, ``poll_seq``): whether and how often its export landed, its size and digest."""
    copies = landings.where("body is not null").groupBy("file_id").agg(
        F.count("body").alias("n_landed"), F.max(F.octet_length("body")).cast("long").alias("n_bytes"), F.max(F.sha2("body", 256)).alias("sha256"))
    joined = requests.select("file_id", "source_url", "poll_seq").join(copies, "file_id", "left")
    return joined.select("file_id", "source_url", "poll_seq", F.col("n_landed").isNotNull().alias("ok"),
                         F.coalesce("n_landed", F.lit(0)).alias("n_landed"), "n_bytes", "sha256")
