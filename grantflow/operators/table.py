"""The keyed grant table on a file store, and whole-table rewrites.

A keyed table is a folder of write batches, ``{path}/seq=N``. A batch is
written with overwrite, so repeating a batch (a retried or replayed
micro-batch) rewrites it instead of adding to it. Reading resolves the batches
by key: for each column the value of the latest batch where it is not null,
so a null never erases a stored value. This is the file-store form of an
upsert that ignores nulls, and it needs no MERGE support from the format, so
any file format that Spark writes will do; all readers and writers of one
table name the same.

``fold`` merges all batches so far into a base, ``{path}/base-N-B``: one row
per key, in B buckets by key. A read then shuffles only the batches after N
and meets them with the base bucket by bucket. Folded batches and older bases
are no longer read, and stay until the table's owner removes them.

Whole-table rewrites (compaction, merges) write a new version folder
``{path}/v=N``; a version counts once Spark's job commit has written its
``_SUCCESS`` marker, so readers never see a partial table.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantflow.functions.amounts import known
from grantflow.functions.dates import read_date
from grantflow.functions.identity import fingerprint
from grantflow.operators.messages import with_business_key
from grantflow.schema import DOUBLE_FIELDS, RECORD_FIELDS, TABLE_SCHEMA

SEQ = "seq"
#: Stored bytes a bucket of the base may reach before the next fold doubles their number.
BUCKET_BYTES = 256 << 20
#: Stored bytes of newer batches per bucket that a read may hold in memory; beyond, it sorts them instead.
CHANGE_BYTES = 16 << 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def ensure_table(spark: SparkSession, path: str, fmt: str = "parquet") -> None:
    """Create the keyed table folder with an empty first batch if absent; a second call changes nothing."""
    if not path_exists(spark, f"{path}/{SEQ}=0"):
        spark.createDataFrame([], TABLE_SCHEMA).write.mode("overwrite").format(fmt).save(f"{path}/{SEQ}=0")


def write_batch(df: DataFrame, path: str, seq: int, fmt: str = "parquet") -> None:
    """Write one batch of table rows as batch ``seq``, replacing an earlier attempt of that batch."""
    df.select([F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMA.fields]).write.mode("overwrite").format(fmt).save(
        f"{path}/{SEQ}={seq}"
    )


def batch_numbers(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in list_children(spark, path) if n.startswith(f"{SEQ}="))


def next_seq(spark: SparkSession, path: str) -> int:
    return max(batch_numbers(spark, path), default=0) + 1


def last_known(versions: DataFrame, keys: list[str], order: list[str], values: dict[str, Column]) -> DataFrame:
    """One row per key: each value is its last non-null one in ``order``, plus n_versions.

    A window per key sorts that key's versions once and reads every column in
    one pass; a key holds only its own few versions, so no window partition
    grows with the table.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    full = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = [F.last(v, ignorenulls=True).over(full).alias(name) for name, v in values.items()]
    return (
        versions.select(*keys, F.count(F.lit(1)).over(full).alias("n_versions"), F.row_number().over(w).alias("__rn"), *cols)
        .where(F.col("__rn") == 1)
        .drop("__rn")
    )


def resolve(batches: DataFrame, key: str = "uuid", order: str = SEQ) -> DataFrame:
    """One row per key: each column takes its value from the latest batch where it is not null."""
    cols = [c for c in batches.columns if c not in (key, order)]
    return last_known(batches, [key], [order], {c: F.col(c) for c in cols}).drop("n_versions")


class Base(NamedTuple):
    """A merged state of the table: all batches up to ``seq``, in ``buckets`` by key."""

    seq: int
    buckets: int

    def folder(self, path: str) -> str:
        return f"{path}/base-{self.seq}-{self.buckets}"


def latest_base(spark: SparkSession, path: str) -> Base | None:
    """The newest base whose write was committed."""
    found = [Base(*map(int, n.split("-")[1:])) for n in list_children(spark, path) if n.startswith("base-")]
    return max((b for b in found if path_exists(spark, f"{b.folder(path)}/_SUCCESS")), default=None)


def newer_batches(spark: SparkSession, path: str, base: Base | None) -> list[str]:
    """Folders of the batches that the base does not hold yet."""
    return [f"{path}/{SEQ}={n}" for n in batch_numbers(spark, path) if base is None or n > base.seq]


def _stored_bytes(spark: SparkSession, folders: list[str]) -> int:
    return sum(fs.getContentSummary(p).getLength() for fs, p in (_fs(spark, f) for f in folders))


def _read_base(spark: SparkSession, folder: str, buckets: int, fmt: str) -> DataFrame:
    """The rows of a base. Spark learns only from a catalog entry that files are bucketed, so one is made for the moment."""
    name = f"keyed_base_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMA.fields)
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} CLUSTERED BY (uuid) SORTED BY (uuid) INTO {buckets} BUCKETS LOCATION '{location}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def read_keyed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The keyed table as stored: the latest base with every later batch resolved onto it by uuid.

    The base is neither shuffled nor, while the later batches are small, sorted.
    """
    base = latest_base(spark, path)
    newer = newer_batches(spark, path, base)
    names = TABLE_SCHEMA.fieldNames()
    if base and not newer:
        return _read_base(spark, base.folder(path), base.buckets, fmt)
    schema = T.StructType(list(TABLE_SCHEMA.fields) + [T.StructField(SEQ, T.LongType())])
    batches = spark.read.schema(schema).format(fmt).option("basePath", path).load(newer or [path])
    if base is None:
        return resolve(batches).select(*names)
    changes = resolve(batches.repartition(base.buckets, "uuid"))
    if _stored_bytes(spark, newer) <= CHANGE_BYTES * base.buckets:
        changes = changes.hint("shuffle_hash")
    stored = _read_base(spark, base.folder(path), base.buckets, fmt)
    latest = [F.coalesce(changes[c], stored[c]).alias(c) for c in names]
    return stored.join(changes, stored["uuid"] == changes["uuid"], "full_outer").select(*latest)


def fold(spark: SparkSession, path: str, fmt: str = "parquet") -> None:
    """Merge the batches written so far into a new base; without newer batches nothing changes.

    Until the new base is committed, readers go on with the old one, so a fold that fails can simply run again.
    """
    base = latest_base(spark, path)
    newer = newer_batches(spark, path, base)
    if not newer:
        return
    size = _stored_bytes(spark, newer + ([base.folder(path)] if base else []))
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), base.buckets if base else 1)
    while size > buckets * BUCKET_BYTES:
        buckets *= 2
    merged = Base(int(newer[-1].rsplit("=", 1)[1]), buckets)
    name = f"keyed_fold_{uuid.uuid4().hex}"
    rows = read_keyed(spark, path, fmt).repartition(buckets, "uuid")
    out = rows.write.format(fmt).mode("overwrite").bucketBy(buckets, "uuid").sortBy("uuid").option("path", merged.folder(path))
    try:
        out.saveAsTable(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


# Versioned whole-table rewrites.
def latest_version(spark: SparkSession, path: str) -> int | None:
    done = [
        int(n.split("=", 1)[1])
        for n in list_children(spark, path)
        if n.startswith("v=") and path_exists(spark, f"{path}/{n}/_SUCCESS")
    ]
    return max(done, default=None)


def write_version(df: DataFrame, path: str) -> str:
    """Write a new committed version of a table; returns its folder."""
    spark = df.sparkSession
    v = (latest_version(spark, path) or 0) + 1
    out = f"{path}/v={v}"
    df.write.mode("overwrite").parquet(out)
    return out


def read_version(spark: SparkSession, path: str) -> DataFrame:
    v = latest_version(spark, path)
    if v is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(f"{path}/v={v}")


# Operations over the stored rows.
def revision_batch(rows: DataFrame) -> DataFrame:
    """A second write built from the first: rows whose uuid ends in 0-7 get contracted set to
    authorised, notification date cleared, and ' (révisé)' appended to the project name."""
    picked = rows.where(F.col("uuid").rlike("[0-7]$"))
    return picked.withColumn("total_contractualise", F.col("total_autorise")).withColumn(
        "date_de_notification", F.lit(None).cast("string")
    ).withColumn("libelle_projet", F.concat(F.col("libelle_projet"), F.lit(" (révisé)")))


def business_key_merge(rows: DataFrame, decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge stored rows and decoded messages by (project_key, siret_key).

    Versions of a key are its stored rows by uuid, then its messages by
    (timestamp, partition, offset); each field takes the last non-null value,
    NaN counting as null. Returns (merged rows, rows and messages without a key).
    """
    stored = rows.select(
        F.lit(0).alias("__src"),
        F.col("uuid"),
        F.lit(None).cast("timestamp_ntz").alias("timestamp"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        *RECORD_FIELDS,
    )
    msgs = decoded.where(~F.col("corrupt")).select(
        F.lit(1).alias("__src"),
        F.lit(None).cast("string").alias("uuid"),
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        "partition",
        "offset",
        *RECORD_FIELDS,
    )
    versions = with_business_key(stored.unionByName(msgs))
    has_key = F.col("project_key").isNotNull() & F.col("siret_key").isNotNull()
    order = ["__src", "uuid", "timestamp", "partition", "offset"]
    values = {c: known(F.col(c)) if c in DOUBLE_FIELDS else F.col(c) for c in RECORD_FIELDS}
    merged = last_known(versions.where(has_key), ["project_key", "siret_key"], order, values)
    apart = versions.where(~has_key).drop("project_key", "siret_key")
    return merged, apart


def compact(rows: DataFrame) -> DataFrame:
    """One row per distinct set of the 34 fields, keeping the smallest uuid of each group."""
    return rows.groupBy(*RECORD_FIELDS).agg(F.min("uuid").alias("uuid")).select("uuid", *RECORD_FIELDS)


def replayed_rows(rows: DataFrame) -> DataFrame:
    """Groups of stored rows with equal 34 fields under different uuids."""
    groups = rows.groupBy(*RECORD_FIELDS).agg(F.min("uuid").alias("first_uuid"), F.count(F.lit(1)).alias("n_copies"))
    return groups.where(F.col("n_copies") >= 2).select("first_uuid", "n_copies", "code_projet", "siret")


def row_fingerprints(rows: DataFrame) -> DataFrame:
    """uuid, fingerprint of the 34 fields, and how many rows share it."""
    fps = rows.select("uuid", fingerprint().alias("fingerprint"))
    size = F.count(F.lit(1)).over(Window.partitionBy("fingerprint"))
    return fps.select("uuid", "fingerprint", size.alias("dup_group_size"))


EXPORT_COLUMNS = ["uuid"] + sorted(RECORD_FIELDS)


def export_csv(rows: DataFrame, path: str) -> int:
    """Write the table as CSV with a header (uuid, then the fields alphabetically); returns rows written.

    Fields holding the delimiter, a quote or a line break are quoted, inner
    quotes doubled, and no white space is trimmed. The count comes from an
    observation on the write itself, so the table is read once.
    """
    obs = Observation("csv_export")
    observed = rows.select(*EXPORT_COLUMNS).observe(obs, F.count(F.lit(1)).alias("n_rows"))
    (
        observed.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return int(obs.get["n_rows"])


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with the table's types."""
    schema = T.StructType([TABLE_SCHEMA[c] for c in EXPORT_COLUMNS])
    return spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').csv(path)


def write_partitioned(rows: DataFrame, path: str, files_per_partition: int = 4) -> None:
    """Write the table partitioned by code_region and filing year.

    Rows are spread over ``files_per_partition`` buckets inside each partition
    value, so a region holding a third of the rows is written by several tasks
    instead of one. Only the partitions present in ``rows`` are replaced.
    """
    out = rows.withColumn("filing_year", F.year(read_date(F.col("date_de_depot_dun_dossier_complet"))))
    bucket = F.pmod(F.xxhash64("uuid"), F.lit(files_per_partition))
    (
        out.repartition("code_region", "filing_year", bucket)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("code_region", "filing_year")
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(list(TABLE_SCHEMA.fields) + [T.StructField("filing_year", T.IntegerType())])
    return spark.read.schema(schema).parquet(path)
