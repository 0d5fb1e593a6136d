"""Connected components of nodes linked by shared group membership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.keyed import join_per_key
from pricetrail.sources.workspace import materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return (node, component) for each non-isolated node, given (node, group) rows.

    Each component is identified by one of its nodes. Pairwise edges are never generated: each
    iteration hashes the nodes with a new seed and merges every node into the node with the
    lowest hash in any of its groups. This shrinks the graph by a constant fraction, so
    iterations get cheaper and their number is logarithmic even for a long chain (randomised
    contraction; Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    while True:
        seed = len(contractions)
        shared_groups = (
            memberships.groupBy("group")
            .agg(
                F.expr(f"min_by(node, xxhash64(node, {seed})) AS leader"),
                F.expr("min(node) < max(node) AS is_shared"),
            )
            .filter("is_shared")
            .drop("is_shared")
        )
        memberships = materialize(join_per_key(memberships, shared_groups, ["group"]))
        if contractions and memberships.isEmpty():
            break
        representatives = memberships.groupBy("node").agg(
            F.expr(f"min_by(leader, xxhash64(leader, {seed})) AS component")
        )
        contractions.append(representatives)
        memberships = (
            join_per_key(memberships, representatives, ["node"])
            .selectExpr("component AS node", "group")
            .distinct()
        )

    components = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = join_per_key(
            contraction, final_labels, ["component"], "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return components
