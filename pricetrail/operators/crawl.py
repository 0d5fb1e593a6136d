"""Link extraction and coverage reports for crawls of search results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.text import from_marker
from pricetrail.operators.keyed import max_row_per_key, join_per_key
from pricetrail.operators.pagination import follow_pagination
from pricetrail.settings import ListingLayout
from pricetrail.sources.pages import extract_listing_cards, extract_listing_content
from pricetrail.sources.workspace import checkpoint


def skip_promoted(
    pages: DataFrame, layout: ListingLayout = ListingLayout()
) -> DataFrame:
    """Trim `html` to the regular results. Pages without the results marker are unchanged."""
    return pages.withColumn("html", from_marker("html", layout.results_marker))


def read_listings(
    pages: DataFrame, layout: ListingLayout = ListingLayout()
) -> DataFrame:
    """Replace each listing page's `html` with `fetched`, non-promoted `links` and `next_url`."""
    return (
        skip_promoted(pages, layout)
        .withColumn("_content", extract_listing_content("html", layout))
        .selectExpr(
            "* EXCEPT (html, _content)", "_content IS NOT NULL AS fetched", "_content.*"
        )
    )


def get_pagination_edges(listings: DataFrame) -> DataFrame:
    """Return the (url, next_url) pagination edge of every fetched listing."""
    return listings.filter("fetched").select("url", "next_url")


def offer_links(listings: DataFrame) -> DataFrame:
    """Explode listings into (url, pos, link) rows in page order, keeping duplicates."""
    return listings.selectExpr("url", "posexplode(links) AS (pos, link)")


def visited_listings(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the listings reached by paginating each search, with `search_url` and `page_no`."""
    visited_urls = follow_pagination(searches, get_pagination_edges(listings))
    return checkpoint(join_per_key(visited_urls, listings, ["url"]))


def listed_offers(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Return (search_url, page_no, pos, link) for every offer occurrence in search results."""
    return visited_listings(searches, listings).selectExpr(
        "search_url", "page_no", "posexplode(links) AS (pos, link)"
    )


def summarize_crawls(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each search's page and link counts and the reason its pagination ended."""
    visited = visited_listings(searches, listings)
    last_pages = max_row_per_key(
        visited, ["search_url"], ["page_no"], ["next_url", "http_status"]
    )
    link_counts = (
        visited.selectExpr("search_url", "explode(links) AS link")
        .groupBy("search_url")
        .agg(
            F.expr("count(*) AS link_count"),
            F.expr("count(DISTINCT link) AS distinct_links"),
        )
    )
    crawl_stats = (
        searches.selectExpr("url AS search_url")
        .distinct()
        .join(last_pages, "search_url", "left")
        .join(link_counts, "search_url", "left")
        .selectExpr("*", "if(page_no IS NULL, search_url, next_url) AS stop_url")
    )
    fetch_statuses = listings.selectExpr("url AS stop_url", "fetched")
    return join_per_key(crawl_stats, fetch_statuses, ["stop_url"], "left").selectExpr(
        "search_url",
        "nvl(page_no, 0L) AS page_count",
        "nvl(link_count, 0) AS link_count",
        "nvl(distinct_links, 0) AS distinct_links",
        """CASE WHEN stop_url IS NULL THEN 'last_page'
                WHEN fetched IS NULL THEN 'missing'
                WHEN fetched THEN 'cycle'
                ELSE 'failed' END AS end_reason""",
        "stop_url",
        "http_status AS last_status",
    )


def refetch_list(
    searches: DataFrame, listings: DataFrame, offer_pages: DataFrame
) -> DataFrame:
    """Return referenced URLs that are missing, failed or retryable, with their reference counts."""
    referenced_urls = (
        searches.selectExpr("'listing' AS kind", "url")
        .distinct()
        .union(
            listings.filter("next_url IS NOT NULL").selectExpr("'listing'", "next_url")
        )
        .union(listings.selectExpr("'offer'", "explode(array_distinct(links))"))
        .groupBy("kind", "url")
        .agg(F.expr("count(*) AS wanted_by"))
    )
    fetch_statuses = listings.selectExpr(
        "'listing' AS kind", "url", "fetched", "http_status"
    ).union(offer_pages.selectExpr("'offer'", "url", "html IS NOT NULL", "http_status"))
    reason_expr = """
        CASE WHEN fetched IS NULL THEN 'missing'
             WHEN NOT fetched THEN 'failed'
             WHEN http_status = 429 OR http_status >= 500 THEN 'retry' END AS reason"""
    return (
        referenced_urls.join(fetch_statuses, ["kind", "url"], "left")
        .selectExpr("kind", "url", reason_expr, "wanted_by")
        .filter("reason IS NOT NULL")
    )


def promoted_exposure(
    pages: DataFrame, layout: ListingLayout = ListingLayout()
) -> DataFrame:
    """Count promoted and regular appearances of each link that was promoted at least once."""
    return (
        pages.select("url", F.inline(extract_listing_cards("html", layout)))
        .groupBy("link", F.expr("if(promoted, url, NULL) AS promoted_on"))
        .count()
        .groupBy("link")
        .agg(
            F.expr("sum(if(promoted_on IS NULL, 0, count)) AS promoted_cards"),
            F.expr("sum(if(promoted_on IS NULL, count, 0)) AS regular_cards"),
            F.expr("count(promoted_on) AS promoted_pages"),
        )
        .filter("promoted_cards > 0")
        .selectExpr("*", "regular_cards = 0 AS only_promoted")
    )
