"""Intermediate results written once to the cluster's shared folder and read back."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from grantflow.session import checkpoint_root, setting


#: Has Spark delete the shuffle files of a query as soon as it ends, not when the driver next collects its garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that ``saved`` wrote in this process, by the frame that reads them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_path(spark: SparkSession, label: str) -> str:
    """A path under spark.checkpoint.dir that no other run uses; nothing is created yet."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet and reread: later steps neither recompute it nor depend on lost executors."""
    path = shared_path(df.sparkSession, label)
    with setting(df.sparkSession, _CLEANUP, "true"):
        df.write.option("compression", "zstd").parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[back] = path
    return back


def discard(df: DataFrame) -> None:
    """Delete the files of a result of ``saved`` once all that was built on it is itself written."""
    path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_written.pop(df))
    path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
