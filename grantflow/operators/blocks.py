"""All members of a group compared with each other by many tasks: the group is cut into blocks, each pair of blocks is a task's work."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members in a block; a pair of blocks is held in memory at once.
BLOCK = 1024


def pairs_of_blocks(members: DataFrame, sizes: DataFrame, group: list[str]) -> DataFrame:
    """``members`` (``node`` and the columns ``group``) once for each pair of blocks (low, high) that their own ``part`` is in.

    ``sizes`` says into how many blocks ``n`` each group is cut; groups that it lacks are left out.
    """
    part = F.pmod(F.xxhash64("node", F.lit(1)), F.col("n")).cast("int")
    dealt = members.join(sizes.select(*group, F.col("n").cast("int")), group).withColumn("part", part)
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    return dealt.select(*members.columns, F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "part")


def runs_of(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[pa.Table]:
    """Each run of at least two rows that agree in the whole-number columns ``group``, across the bounds of batches."""
    held, last = [], None
    for batch in batches:
        names = np.stack([batch.column(g).to_numpy() for g in group], axis=1)
        cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(1)) + 1).tolist(), len(names)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and tuple(names[a]) != last:
                if sum(map(len, held)) > 1:
                    yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(a, b - a))
            last = tuple(names[a])
    if sum(map(len, held)) > 1:
        yield pa.Table.from_batches(held).combine_chunks()
