"""grantflow: incremental ingestion and reporting of open grant datasets on Spark.

The package turns polled CSV snapshots and dropped flat files into tagged JSON
messages, loads a topic backlog into a keyed grant table with checkpointed
Structured Streaming, and reports on funding by territory, sector, project and
period. Every job is a DataFrame plan; readers and writers take paths.
"""

import sys

from pyspark import cloudpickle

from grantflow.schema import RECORD_FIELDS, RECORD_SCHEMA, TABLE_SCHEMA

# The few Python helpers that run in tasks (grouped pandas functions) are
# shipped by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["RECORD_FIELDS", "RECORD_SCHEMA", "TABLE_SCHEMA"]
