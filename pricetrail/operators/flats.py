"""Entity resolution for links that refer to the same flat."""

from pyspark.sql import DataFrame

from pricetrail.operators.components import connected_components
from pricetrail.operators.history import get_current_offers
from pricetrail.operators.keyed import aggregate_per_key, join_per_key
from pricetrail.sources.workspace import checkpoint

# Two links refer to the same flat if their current rows match on all columns of either set.
MATCHING_COLUMNS = (
    ("district", "street", "surface", "num_rooms", "floor_num"),
    ("district", "offer_title", "year_built", "floor_num", "num_building_floors"),
)


def _fingerprint(columns: tuple[str, ...]) -> str:
    """Build SQL for a JSON match key of lowercased values, null if any value is null or empty."""
    is_complete = " AND ".join(f"string({column}) <> ''" for column in columns)
    values = ", ".join(f"lower(string({column})) AS {column}" for column in columns)
    return f"if({is_complete}, to_json(struct({values})), NULL)"


def cluster_flats(history: DataFrame) -> DataFrame:
    """Return each link with its cluster's size and minimum link key.

    Links match if they differ only by URL fragment or share a set of `MATCHING_COLUMNS` values.
    Clusters are the connected components of these matches.
    """
    match_keys = ", ".join(
        ["'#' || split_part(link_key, '#', 1)", *map(_fingerprint, MATCHING_COLUMNS)]
    )
    columns = [column for columns in MATCHING_COLUMNS for column in columns]
    links = checkpoint(
        get_current_offers(history, columns).selectExpr(
            "link_key",
            "id AS node",
            f"transform(array_compact(array({match_keys})), tie -> unhex(sha2(tie, 256))) AS groups",
        )
    )
    components = connected_components(
        links.selectExpr("node", "explode(groups) AS group")
    )
    link_components = checkpoint(
        links.join(components, "node", "left").selectExpr(
            "link_key", "nvl(component, node) AS component"
        )
    )
    clusters = aggregate_per_key(
        link_components,
        ["component"],
        "min(link_key) AS cluster_key",
        "count(*) AS cluster_size",
    )
    return join_per_key(link_components, clusters, ["component"]).drop("component")
