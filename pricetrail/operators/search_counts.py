"""Compute the match count and cheapest link per search without a pairwise search-offer join.

District and room count are equi-join keys. Both price bounds are ranked, and each "rank <= bound"
predicate is decomposed into dyadic ranges, so an offer and a matching search share exactly one
pair of ranges (a node). Within a node, running totals ordered by surface apply the minimum surface
bound. Each row fans out to about (log2(bounds) / 2) ** 2 nodes, regardless of the other side's size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions import urls
from pricetrail.functions.text import link_key
from pricetrail.operators.keyed import join_per_key
from pricetrail.operators.numbering import running_totals
from pricetrail.operators.searches import (
    BOUND_PARAMETERS,
    LIST_PARAMETERS,
    parse_criteria,
)
from pricetrail.sources.workspace import materialize, run_concurrently

# Maps each ranked offer measure to the search criterion that sets its upper bound.
_BOUND_BY_MEASURE = {"price": "max_price", "price_per_m2": "max_price_per_m2"}
_RANK_COLUMNS = tuple(f"{measure}_rank" for measure in _BOUND_BY_MEASURE)
_SLOT_KEYS = ("district_slot", "rooms_slot")
_NODE_KEYS = (*_SLOT_KEYS, *(f"{measure}_range" for measure in _BOUND_BY_MEASURE))

# Sentinels replace null values and missing bounds, so a null only matches a missing bound.
_MAX_SENTINEL = "CAST(1e17 AS decimal(20,2))"
_MIN_SENTINEL = "CAST(-1e17 AS decimal(20,2))"


def match_searches(
    searches: DataFrame, offers: DataFrame, boroughs: DataFrame
) -> DataFrame:
    """Return the number of matching links and the cheapest match for each search URL."""
    criteria, flats = run_concurrently(
        offers.sparkSession,
        lambda: materialize(add_terms_key(searches)),
        lambda: materialize(deduplicate_flats(offers)),
    )
    search_nodes, offer_nodes = explode_search_nodes(criteria, flats, boroughs)
    totals = (
        _aggregate_by_surface(search_nodes, offer_nodes)
        .unionByName(
            _count_multi_flat_links(search_nodes, offer_nodes), allowMissingColumns=True
        )
        .groupBy("terms")
        .agg(F.expr("sum(links) AS match_count"), F.expr("min(cheapest) AS cheapest"))
    )
    return join_per_key(criteria, totals, ["terms"], "left").selectExpr(
        "search_url",
        "nvl(match_count, 0) AS match_count",
        "cheapest.price AS lowest_price",
        "cheapest.link_key AS cheapest_link",
    )


def add_terms_key(searches: DataFrame) -> DataFrame:
    """Parse search criteria and add `terms`, a hash shared by searches with identical criteria."""
    criteria_columns = ", ".join([*BOUND_PARAMETERS, *LIST_PARAMETERS])
    return parse_criteria(searches).selectExpr(
        "*", f"md5(to_json(struct({criteria_columns}))) AS terms"
    )


def explode_search_nodes(
    criteria: DataFrame, flats: DataFrame, boroughs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Explode each search and each flat into one row per node it belongs to."""
    ranks = materialize(_ranks(criteria, flats))
    max_ranks = dict(ranks.groupBy("measure").agg(F.max("rank")).collect())
    searches = _explode_search_slots(criteria, boroughs)
    offers = flats.selectExpr(
        "*", "explode(array_compact(array('*', '=' || district))) AS district_slot"
    ).selectExpr(
        "*", "explode(array_compact(array('*', string(num_rooms)))) AS rooms_slot"
    )
    for measure, rank_col in zip(_BOUND_BY_MEASURE, _RANK_COLUMNS):
        measure_ranks = (
            ranks.filter(F.col("measure") == measure)
            .drop("measure")
            .toDF(measure, rank_col)
        )
        searches, offers = (
            join_per_key(df, measure_ranks, [measure]) for df in (searches, offers)
        )

    offers = offers.groupBy(*_SLOT_KEYS, *_RANK_COLUMNS, "surface", "varied_link").agg(
        F.expr("count_if(varied_link IS NULL) AS links"),
        F.expr(
            "min(struct(asked AS price, link_key)) FILTER (WHERE asked > 0) AS cheapest"
        ),
    )
    searches, offers = run_concurrently(
        flats.sparkSession, lambda: materialize(searches), lambda: materialize(offers)
    )
    # Rank a < rank b if and only if a has a 0 at the most significant bit where they differ.
    for measure, rank_col in zip(_BOUND_BY_MEASURE, _RANK_COLUMNS):
        max_range_id = max_ranks.get(measure, 0) + 1
        searches = searches.selectExpr(
            "*",
            f"{_prefix_ranges_sql(f'({rank_col} + 1)', 1, max_range_id)} AS {measure}_range",
        )
        offers = offers.selectExpr(
            "*", f"{_prefix_ranges_sql(rank_col, 0, max_range_id)} AS {measure}_range"
        )
    return searches, offers


def _prefix_ranges_sql(rank_expr: str, bit: int, max_range_id: int) -> str:
    """Build SQL that emits a binary-prefix range ID for each position where the rank has `bit`."""
    positions = f"filter(sequence(0, {max_range_id.bit_length() - 1}), at -> getbit({rank_expr}, at) = {bit})"
    range_ids = (
        f"transform({positions}, at -> shiftleft(shiftright({rank_expr}, at) | 1, at))"
    )
    return f"explode(filter({range_ids}, name -> name <= {max_range_id}))"


def deduplicate_flats(offers: DataFrame) -> DataFrame:
    """Deduplicate flats per link, keeping the lowest price. `varied_link` marks multi-flat links."""
    flats = offers.groupBy(
        link_key().alias("link_key"), "district", "num_rooms", "surface"
    ).agg(F.expr("min(price) FILTER (WHERE price > 0) AS asked"))
    price_per_m2_expr = (
        "CAST(if(surface > 0, ceil(asked / surface, 2), NULL) AS decimal(20,2))"
    )
    return join_per_key(
        flats, flats.groupBy("link_key").count(), ["link_key"]
    ).selectExpr(
        "link_key",
        "district",
        "num_rooms",
        "asked",
        "if(count > 1, link_key, NULL) AS varied_link",
        f"nvl(asked, {_MAX_SENTINEL}) AS price",
        f"nvl({price_per_m2_expr}, {_MAX_SENTINEL}) AS price_per_m2",
        f"nvl(surface, {_MIN_SENTINEL}) AS surface",
    )


def _upper_bound_exprs() -> list[str]:
    return [
        f"nvl({bound}, {_MAX_SENTINEL}) AS {measure}"
        for measure, bound in _BOUND_BY_MEASURE.items()
    ]


def _ranks(criteria: DataFrame, flats: DataFrame) -> DataFrame:
    """Return (measure, value, rank), where rank counts the distinct search bounds below value."""
    values = (
        criteria.selectExpr("1 AS is_bound", *_upper_bound_exprs())
        .union(flats.selectExpr("0", *_BOUND_BY_MEASURE))
        .unpivot("is_bound", list(_BOUND_BY_MEASURE), "measure", "value")
        .groupBy("measure", "value")
        .agg(F.max("is_bound").alias("is_bound"))
    )
    return running_totals(values, ["measure"], ["value"], ["is_bound"]).selectExpr(
        "measure", "value", "is_bound_so_far - is_bound AS rank"
    )


def _explode_search_slots(criteria: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Explode each distinct set of criteria by district and room count; `*` is a wildcard."""
    district_code = urls.without_leading_zeros("district_code").alias("code")
    return (
        criteria.selectExpr("*", "explode_outer(district_codes) AS code")
        .join(boroughs.select(district_code, "district").distinct(), "code", "left")
        .filter("code IS NULL OR district IS NOT NULL")
        .selectExpr("*", "explode_outer(rooms) AS room_count")
        .selectExpr(
            "terms",
            *_upper_bound_exprs(),
            f"nvl(min_surface, {_MIN_SENTINEL}) AS surface",
            "nvl('=' || district, '*') AS district_slot",
            "nvl(room_count, '*') AS rooms_slot",
        )
        .distinct()
    )


def _aggregate_by_surface(search_nodes: DataFrame, offer_nodes: DataFrame) -> DataFrame:
    """Return each search node's single-flat link count and cheapest offer meeting `min_surface`.

    Rows are pre-aggregated by surface, so a window partition has at most one row per surface.
    """
    group_keys = (*_NODE_KEYS, "surface")
    surface_window = (
        f"OVER (PARTITION BY {', '.join(_NODE_KEYS)} ORDER BY surface DESC)"
    )
    cumulative = (
        offer_nodes.selectExpr(*group_keys, "links", "cheapest", "false AS is_wanted")
        .union(search_nodes.selectExpr(*group_keys, "0", "NULL", "true"))
        .groupBy(*group_keys)
        .agg(
            F.expr(f"sum(sum(links)) {surface_window} AS links"),
            F.expr(f"min(min(cheapest)) {surface_window} AS cheapest"),
            F.expr("any(is_wanted) AS is_wanted"),
        )
        .filter("is_wanted AND (links > 0 OR cheapest IS NOT NULL)")
    )
    return join_per_key(search_nodes, cumulative, group_keys).select(
        "terms", "links", "cheapest"
    )


def _count_multi_flat_links(
    search_nodes: DataFrame, offer_nodes: DataFrame
) -> DataFrame:
    """Count the distinct multi-flat links that match each search.

    Running totals would count these links once per flat. Instead, each link is reduced to its
    largest flat per node, so it only joins to searches whose other criteria it already satisfies.
    """
    max_surfaces = (
        offer_nodes.filter("varied_link IS NOT NULL")
        .groupBy(*_NODE_KEYS, "varied_link")
        .agg(F.max("surface").alias("largest"))
    )
    matches = search_nodes.join(max_surfaces, list(_NODE_KEYS)).filter(
        "largest >= surface"
    )
    return matches.groupBy("terms").agg(F.expr("count(DISTINCT varied_link) AS links"))
