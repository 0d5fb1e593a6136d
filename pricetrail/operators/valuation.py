"""Compare staged offers with their peers: current offers with the same district and room count."""

from decimal import Decimal

from pyspark.sql import DataFrame

from pricetrail.operators.history import get_current_offers, with_link_key
from pricetrail.operators.keyed import join_per_key, top_n_per_key
from pricetrail.operators.medians import exact_median
from pricetrail.sources.workspace import checkpoint

PEER_KEYS = ("district", "num_rooms")


def _with_rounded_price_per_m2(offers: DataFrame) -> DataFrame:
    return (
        offers.filter("price > 0 AND surface > 0")
        .dropna(subset=PEER_KEYS)
        .selectExpr("*", "CAST(price / surface AS decimal(14,2)) AS price_per_m2")
    )


def find_underpriced(
    staged: DataFrame,
    history: DataFrame,
    max_ratio: Decimal = Decimal("0.8"),
    min_peers: int = 10,
) -> DataFrame:
    """Return staged offers whose price per m² is at most `max_ratio` times the peer median."""
    current = get_current_offers(history, (*PEER_KEYS, "price", "surface"))
    peers = checkpoint(
        _with_rounded_price_per_m2(current).select(*PEER_KEYS, "price_per_m2")
    )
    medians = exact_median(peers, PEER_KEYS, "price_per_m2").selectExpr(
        *PEER_KEYS,
        "row_count AS peer_count",
        "CAST(median AS decimal(15,3)) AS peer_median",
    )
    return (
        join_per_key(_with_rounded_price_per_m2(staged), medians, PEER_KEYS)
        .filter(
            f"peer_count >= {min_peers} AND price_per_m2 <= {max_ratio}BD * peer_median"
        )
        .select("id", "link_adress", "price_per_m2", "peer_count", "peer_median")
    )


def find_comparables(
    staged: DataFrame, history: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each staged offer's nearest peers by surface, excluding its own link.

    Ties are broken by newest id. To avoid a pairwise join, candidates and target surfaces are
    unioned and sorted, so the nearest peers are adjacent rows. `limit` + 1 are kept in case one is
    the offer's own link. Window partitions stay small even for a large district: surfaces have
    five digits, and only the few highest ids per surface can be selected.
    """
    surface_keys = (*PEER_KEYS, "surface")
    num_candidates = limit + 1
    current = (
        get_current_offers(history, (*surface_keys, "price"))
        .filter("price > 0")
        .dropna(subset=surface_keys)
    )
    candidates = top_n_per_key(
        current, surface_keys, "id DESC", num_candidates
    ).selectExpr(*surface_keys, "id", "struct(id, surface, price, link_key) AS offer")
    targets = staged.dropna(subset=surface_keys)
    combined = candidates.unionByName(
        targets.select(*surface_keys).distinct(), allowMissingColumns=True
    )

    # Target rows have a null id, so candidates of equal surface precede them in only one ordering.
    lag_exprs = ", ".join(
        f"lag(offer, {offset}) IGNORE NULLS OVER (PARTITION BY {', '.join(PEER_KEYS)} ORDER BY {order})"
        for order in ("surface, id NULLS LAST", "surface DESC, id NULLS FIRST")
        for offset in range(1, num_candidates + 1)
    )
    sorted_neighbours = """sort_array(transform(array_compact(neighbours), near -> struct(
        abs(near.surface - surface) AS gap, ~near.id AS newest_first, near AS offer)))"""
    nearest = (
        combined.selectExpr("*", f"array({lag_exprs}) AS neighbours")
        .filter("id IS NULL")
        .selectExpr(
            *surface_keys, f"slice({sorted_neighbours}, 1, {num_candidates}) AS nearest"
        )
    )
    comparables_expr = (
        f"slice(filter(nearest, near -> near.offer.link_key <> link_key), 1, {limit})"
    )
    return (
        join_per_key(with_link_key(targets), nearest, surface_keys)
        .selectExpr(
            "id AS staging_id", f"posexplode({comparables_expr}) AS (pos, near)"
        )
        .selectExpr(
            "staging_id",
            "pos + 1 AS place",
            "near.offer.id AS history_id",
            "near.gap AS surface_gap",
            "near.offer.price",
        )
    )
