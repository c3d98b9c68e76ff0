"""Connected components on bipartite membership graphs (firms and the projects they share).

Links are never materialised as pairs: a project with 80 partners stays 80
(firm, project) rows. Labels propagate firm -> project -> firm by taking the
minimum, each step an aggregation that Spark combines map-side, until no
label changes. The label table is checkpointed to the shared checkpoint
folder every few rounds to keep the plan short and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.session import checkpoint_root


def components(members: DataFrame, node: str, group: str, nodes: DataFrame | None = None,
               checkpoint_every: int = 3) -> DataFrame:
    """(node, component_id): the smallest node of each component of the node-group membership graph.

    ``members`` has one row per (node, group) membership; ``nodes`` optionally
    adds nodes without any membership (each its own component).
    """
    spark = members.sparkSession
    checkpoint_root(spark)
    edges = members.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct().persist()
    all_nodes = edges.select("n")
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select(F.col(node).alias("n")))
    labels = all_nodes.distinct().select("n", F.col("n").alias("label")).checkpoint()
    # Minimum labels only decrease, so propagation stops after at most as many
    # rounds as the longest shortest path; it runs until no label changes.
    i = 0
    while True:
        group_label = edges.join(labels, "n").groupBy("g").agg(F.min("label").alias("gl"))
        proposed = edges.join(group_label, "g").groupBy("n").agg(F.min("gl").alias("pl"))
        updated = labels.join(proposed, "n", "left").select(
            "n", F.col("label").alias("old"), F.least(F.col("label"), F.coalesce(F.col("pl"), F.col("label"))).alias("label")
        )
        updated = updated.checkpoint() if (i + 1) % checkpoint_every == 0 else updated.persist()
        changed = updated.where(F.col("label") != F.col("old")).limit(1).count()
        labels = updated.select("n", "label")
        i += 1
        if changed == 0:
            break
    edges.unpersist()
    return labels.select(F.col("n").alias(node), F.col("label").alias("component_id"))


def partner_components(rows: DataFrame) -> DataFrame:
    """Firms (trimmed siren) grouped into networks linked by shared projects."""
    firms = rows.select(F.trim("siren").alias("siren")).where(F.col("siren").isNotNull())
    members = rows.select(F.trim("siren").alias("siren"), F.trim("code_projet").alias("project")).where(
        F.col("siren").isNotNull() & F.col("project").isNotNull()
    )
    comp = components(members, "siren", "project", nodes=firms)
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select("siren", "component_id", "component_size")


def actor_entities(rows: DataFrame) -> DataFrame:
    """Partner names resolved to organisations.

    A row links its normalised partner name (identifier form, legal-form words
    and edge underscores removed) to its firm number; two spellings belong to
    the same organisation when a chain of shared names or firm numbers joins
    them. One row per distinct (acteur, siren): the entity id (its smallest
    name key), how many spellings and firm numbers the entity gathers.
    """
    from grantflow.operators.quality import acteur_key

    legal = r"(^|_)(sa|sas|sasu|sarl|eurl|sci|scop|gie|snc)(_|$)"
    keyed = rows.where(F.col("acteur").isNotNull()).select(
        "acteur", F.trim("siren").alias("siren"),
        F.regexp_replace(F.regexp_replace(acteur_key(F.col("acteur")), legal, "_"), r"^_+|_+$", "").alias("name_key"),
    ).where(F.col("name_key") != "")
    pairs = keyed.groupBy("acteur", "siren", "name_key").agg(F.count(F.lit(1)).alias("n_rows"))
    members = pairs.where(F.col("siren").isNotNull()).select("name_key", F.concat(F.lit("siren:"), "siren").alias("grp"))
    comp = components(members, "name_key", "grp", nodes=pairs.select("name_key"))
    out = pairs.join(comp, "name_key")
    sizes = out.groupBy("component_id").agg(
        F.count_distinct("acteur").alias("n_spellings"), F.count_distinct("siren").alias("n_sirens")
    )
    return out.join(sizes, "component_id").select(
        "acteur", "siren", "name_key", F.col("component_id").alias("entity_id"), "n_spellings", "n_sirens", "n_rows"
    )
