"""Traverse next-page links for all searches at once.

A chain can have hundreds of pages, so one join per page is too expensive. Instead, a single
window collapses pages linked in page-number order into segments. The few links between
segments, where a chain skips pages, cycles or merges into another, are traversed by pointer
doubling. URL structure only affects how well pages collapse, never which pages are reachable.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.keyed import join_per_key
from pricetrail.sources.workspace import materialize

_PAGE_PARAMETER = r"[?&]page=([1-9]\d{0,8})(?!\d)"
_MAX_SEGMENT_LENGTH = 4096


def follow_pagination(
    seeds: DataFrame, edges: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Return (search_url, page_no, url) for every page reachable from each distinct seed `url`.

    `edges` has one (url, next_url) row per usable page. Traversal stops at a page with no next
    link, or before a page that is unusable or already visited.
    """
    pages = materialize(_collapse_into_segments(edges))
    entries = pages.selectExpr("url", "stretch", "remaining + 1 AS length")
    visits = entries.join(
        seeds.select("url").distinct(), "url", "left_semi"
    ).selectExpr(
        "url AS search_url",
        "stretch",
        "length",
        "bigint(length) AS walked",
        "0L AS jumps",
    )
    exits = pages.filter("exit_url IS NOT NULL").selectExpr(
        "stretch AS origin", "exit_url AS url"
    )
    jumps = join_per_key(exits, entries, ["url"]).selectExpr(
        "origin", "stretch", "length", "bigint(length) AS distance"
    )
    reachable = (
        _expand_visits(materialize(visits), materialize(jumps))
        .join(pages, "stretch")
        .filter("remaining < length")
        .groupBy("search_url", "url")
        .agg(F.expr("int(min(walked - remaining)) AS page_no"))
        .select("search_url", "page_no", "url")
    )
    return (
        reachable if max_pages is None else reachable.filter(f"page_no <= {max_pages}")
    )


def _collapse_into_segments(edges: DataFrame) -> DataFrame:
    """Assign each page to a segment (`stretch`) and count the pages `remaining` in it.

    A segment is identified by the URL of its last page, whose next link is kept as `exit_url`.
    """
    desc_window = "OVER (PARTITION BY block ORDER BY number DESC, url DESC)"
    return (
        edges.selectExpr(
            "url",
            "next_url",
            f"int('0' || regexp_extract(url, r'{_PAGE_PARAMETER}')) AS number",
            f"xxhash64(regexp_replace(url, r'{_PAGE_PARAMETER}', ''),"
            f" number DIV {_MAX_SEGMENT_LENGTH}) AS block",
        )
        .selectExpr(
            "*",
            f"row_number() {desc_window} AS place",
            f"next_url = lag(url) {desc_window} AS runs_on",
        )
        .selectExpr(
            "*",
            f"last(if(runs_on, NULL, struct(url, place))) IGNORE NULLS {desc_window} AS last_page",
        )
        .selectExpr(
            "url",
            "last_page.url AS stretch",
            "place - last_page.place AS remaining",
            "if(runs_on, NULL, next_url) AS exit_url",
        )
    )


def _expand_visits(visits: DataFrame, jumps: DataFrame) -> DataFrame:
    """Extend every traversal by pointer doubling until it terminates or cycles.

    A visit covers the last `length` pages of a segment; `walked` is the cumulative page count at
    its end. Both inputs should be materialized, as a lazy plan would be recomputed on every read.
    """
    jump_size = 1
    while True:
        origin_visits = visits.withColumnsRenamed(
            {"stretch": "origin", "length": "origin_length"}
        )
        current_and_next_sql = f"""
            stack(2, origin, origin_length, walked, jumps,
                     stretch, length, walked + distance, jumps + {jump_size})
            AS (stretch, length, walked, jumps)"""
        visits = materialize(
            join_per_key(origin_visits, jumps, ["origin"], "left")
            .selectExpr("search_url", current_and_next_sql)
            .filter("walked IS NOT NULL")
            .groupBy("search_url", "stretch", "length")
            .agg(F.expr("min(walked) AS walked"), F.expr("min(jumps) AS jumps"))
        )
        if visits.filter(f"jumps = {2 * jump_size - 1}").isEmpty():
            return visits
        first_jumps = jumps.selectExpr(
            "origin AS start", "stretch AS origin", "distance AS so_far"
        )
        jumps = materialize(
            join_per_key(first_jumps, jumps, ["origin"]).selectExpr(
                "start AS origin", "stretch", "length", "so_far + distance AS distance"
            )
        )
        jump_size *= 2
