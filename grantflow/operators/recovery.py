"""Topic messages that never reached the grant table, and the repaired table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantflow.functions.amounts import known
from grantflow.functions.codec import decode_messages
from grantflow.functions.identity import fingerprint, uuid_from
from grantflow.schema import DOUBLE_FIELDS, RECORD_FIELDS
from grantflow.storage import discard, saved


def content(records: DataFrame) -> DataFrame:
    """``records`` with ``fp``, equal for records whose 34 fields hold the same values; a missing amount may be null or NaN."""
    plain = records.withColumns({c: known(F.col(c)) for c in DOUBLE_FIELDS})
    return plain.withColumn("fp", fingerprint())


def lost_messages(messages: DataFrame, rows: DataFrame) -> DataFrame:
    """Messages without a table row of their own: topic position, timestamp, source_type and the 34 fields.

    A record that was sent more often than it is stored lacks the difference; its earliest messages count as stored.
    Copies are counted per record and day first, and these counts say which days hold lost messages. Only on the day on
    which a record's stored rows run out are its messages put in order, so a record that fills much of the topic is
    never sorted as a whole.
    """
    envelope = ["topic", "partition", "offset", "timestamp"]
    sent = decode_messages(messages, keep=envelope).where("not corrupt").drop("corrupt")
    sent = saved(content(sent).withColumn("day", F.to_date("timestamp")), "sent")
    stored = content(rows).groupBy("fp").agg(F.count("*").alias("stored"))
    earlier = Window.partitionBy("fp").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = sent.groupBy("fp", "day").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    left = F.greatest(F.coalesce("stored", F.lit(0)) - F.col("before"), F.lit(0))
    days = saved(days.join(stored, "fp", "left").select("fp", "day", "n", left.alias("left")).where("n > left").drop("n"), "days")

    whole = sent.join(days.where("left = 0"), ["fp", "day"], "left_semi")
    in_order = Window.partitionBy("fp", "day").orderBy("timestamp", "partition", "offset")
    part = sent.join(days.where("left > 0"), ["fp", "day"]).withColumn("nth", F.row_number().over(in_order)).where("nth > left")
    columns = [*envelope, "source_type", *RECORD_FIELDS]
    lost = saved(whole.select(*columns).unionByName(part.select(*columns)), "lost")
    discard(sent)
    discard(days)
    return lost


def recovered_rows(lost: DataFrame) -> DataFrame:
    """Table rows for lost messages, keyed by their topic position as the table load keys them."""
    return lost.select(uuid_from(F.col("topic"), F.col("partition"), F.col("offset")).alias("uuid"), *RECORD_FIELDS)
