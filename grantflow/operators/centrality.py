"""How central firms are, by a walk that goes from a firm to one of its projects and on to one of that project's firms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.functions.text import nonblank
from grantflow.storage import discard, saved

#: The walk goes on with this probability and starts anew at any firm otherwise.
STAY = 0.85
#: Steps between two looks at how far the ranks are from their fixed point.
STEPS = 4


def firm_ranks(rows: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """(siren, n_projects, rank): the share of time that the walk spends at each firm; all ranks sum to 1.

    Each step is two joins and sums over (firm, project) rows; no pairs of firms are made, however large a project.
    A firm without a project sends the walk anywhere; all such firms have the same rank, which follows from their number.
    Each other rank starts there, and steps are weighted (Chebyshev's method, as the step's eigenvalues lie between 0 and
    STAY), so about 25 of them take the place of 130. ``tolerance`` bounds the summed error of all ranks.
    """
    named = rows.select(nonblank(F.trim("siren")).alias("siren"), nonblank(F.trim("code_projet")).alias("project")).where("siren is not null")
    firms = saved(named.groupBy("siren").agg(F.count_distinct("project").alias("n_projects")), "firms")
    n, idle = firms.agg(F.count("*"), F.count(F.when(F.col("n_projects") == 0, 1))).first()
    alone = (1 - STAY) / (n - STAY * idle) if n else 0.0
    links = named.where("project is not null").distinct()
    links = saved(links.join(links.groupBy("project").agg(F.count("*").alias("size")), "project").join(firms, "siren"), "links")

    def step(ranks: DataFrame) -> DataFrame:
        """``ranks`` with the change that one plain step makes to each."""
        shares = links.join(ranks, "siren").groupBy("project").agg((F.sum(F.col("rank") / F.col("n_projects")) / F.first("size")).alias("share"))
        back = links.select("siren", "project").join(shares, "project").groupBy("siren").agg(F.sum("share").alias("back"))
        return ranks.join(back, "siren").select("siren", "rank", "before", (alone + STAY * F.col("back") - F.col("rank")).alias("change"))

    middle = 1 - STAY / 2
    weight = 2 / (1 + (1 - (STAY / 2 / middle) ** 2) ** 0.5)
    ahead = F.col("rank") + F.col("change") / middle

    def further(ranks: DataFrame, _: int) -> DataFrame:
        return step(ranks).select("siren", F.coalesce(weight * ahead + (1 - weight) * F.col("before"), ahead).alias("rank"), F.col("rank").alias("before"))

    ranks = links.select("siren").distinct().select("siren", F.lit(alone).alias("rank"), F.lit(None).cast("double").alias("before"))
    earlier = None
    while True:
        reached = saved(step(reduce(further, range(STEPS), ranks)), "ranks")
        if earlier:
            discard(earlier)
        off = reached.agg(F.sum(F.abs("change"))).first()[0] or 0.0
        if off <= tolerance * (1 - STAY):
            discard(links)
            return firms.join(reached, "siren", "left").select("siren", "n_projects", F.coalesce("rank", F.lit(alone)).alias("rank"))
        earlier, ranks = reached, reached.select("siren", "rank", "before")
