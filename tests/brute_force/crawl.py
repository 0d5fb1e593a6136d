import re
from collections import Counter
from datetime import timedelta
from functools import cache
from urllib.parse import unquote

from tests.brute_force.markup import anchors, find, parse
from tests.brute_force.values import decimal, link_key, all_positive
from tests.support import stored

RESULTS_MARKER = '<div class="listing-title">'


def _card_links(tree):
    anchors_per_card = map(anchors, find(tree, "div", "offer-item-details"))
    return [
        card_anchors[0].get("href") for card_anchors in anchors_per_card if card_anchors
    ]


@cache
def _load_listings(data_dir):
    pages = {page["url"]: page for page in stored(data_dir, "listing_pages")}
    for page in pages.values():
        before, marker, after = (page["html"] or "").partition(RESULTS_MARKER)
        tree = parse(marker + after if marker else before)
        enabled_hrefs = [
            [anchor.get("href") for anchor in anchors(pager) if not anchor.get("class")]
            for pager in find(tree, "li", "pager-next")
        ]
        page["next_url"] = next(
            (hrefs[0] for hrefs in reversed(enabled_hrefs) if hrefs), None
        )
        page["links"] = _card_links(tree)
        page["promoted"] = _card_links(parse(before)) if marker else []
    return pages


def _is_usable(pages, url):
    return url in pages and pages[url]["html"] is not None


def _load_search_urls(data_dir):
    return {row["url"] for row in stored(data_dir, "saved_searches")}


def walk_searches(data_dir):
    """Follow each search's pagination and yield its URL, visited pages and stop URL."""
    pages = _load_listings(data_dir)
    for search_url in _load_search_urls(data_dir):
        visited, url = {}, search_url
        while _is_usable(pages, url) and url not in visited:
            visited[url] = pages[url]
            url = pages[url]["next_url"]
        yield search_url, list(visited.values()), url


def listing_next_links(data_dir):
    pages = _load_listings(data_dir)
    for url, page in pages.items():
        if page["html"] is not None:
            is_stored = (
                None
                if page["next_url"] is None
                else _is_usable(pages, page["next_url"])
            )
            yield {"url": url, "next_url": page["next_url"], "next_stored": is_stored}


def listing_offer_links(data_dir):
    for url, page in _load_listings(data_dir).items():
        for pos, link in enumerate(page["links"]):
            yield {"url": url, "pos": pos, "link": link}


def pagination_walk(data_dir):
    for search_url, visited, _ in walk_searches(data_dir):
        for page_no, page in enumerate(visited, start=1):
            yield {"search_url": search_url, "page_no": page_no, "url": page["url"]}


def crawl_outcomes(data_dir):
    for search_url, visited, stop_url in walk_searches(data_dir):
        links = [link for page in visited for link in page["links"]]
        reasons = {
            "last_page": stop_url is None,
            "cycle": stop_url in [page["url"] for page in visited],
            "missing": stop_url not in _load_listings(data_dir),
            "failed": True,
        }
        yield {
            "search_url": search_url,
            "page_count": len(visited),
            "link_count": len(links),
            "distinct_links": len(set(links)),
            "end_reason": next(filter(reasons.get, reasons)),
            "stop_url": stop_url,
            "last_status": visited[-1]["http_status"] if visited else None,
        }


def crawl_refetch_list(data_dir):
    pages_by_kind = {
        "listing": _load_listings(data_dir),
        "offer": {page["url"]: page for page in stored(data_dir, "offer_pages")},
    }
    reference_counts = Counter(("listing", url) for url in _load_search_urls(data_dir))
    for page in pages_by_kind["listing"].values():
        reference_counts.update({("offer", link) for link in page["links"]})
        if page["next_url"] is not None:
            reference_counts["listing", page["next_url"]] += 1
    for (kind, url), count in reference_counts.items():
        page, row = pages_by_kind[kind].get(url), {
            "kind": kind,
            "url": url,
            "wanted_by": count,
        }
        if not page or page["html"] is None:
            yield {**row, "reason": "failed" if page else "missing"}
        elif page["http_status"] == 429 or (page["http_status"] or 0) >= 500:
            yield {**row, "reason": "retry"}


def promoted_offer_exposure(data_dir):
    pages = _load_listings(data_dir).values()
    regular_counts = Counter(link for page in pages for link in page["links"])
    for link, count in Counter(
        link for page in pages for link in page["promoted"]
    ).items():
        yield {
            "link": link,
            "promoted_cards": count,
            "regular_cards": regular_counts[link],
            "promoted_pages": sum(link in page["promoted"] for page in pages),
            "only_promoted": link not in regular_counts,
        }


def stream_link_fetch_match(data_dir):
    pages = stored(data_dir, "offer_pages")
    fetch_times = {
        page["url"]: page["fetched_at"] for page in pages if page["html"] is not None
    }
    for url, page in _load_listings(data_dir).items():
        for link in set(page["links"]):
            row = {"listing_url": url, "link": link, "listed_at": page["fetched_at"]}
            delay = (
                fetch_times[link] - page["fetched_at"]
                if link in fetch_times
                else timedelta.max
            )
            if timedelta(0) <= delay <= timedelta(hours=2):
                yield {
                    **row,
                    "fetched_at": fetch_times[link],
                    "delay_seconds": delay.seconds,
                }
            else:
                yield {**row, "fetched_at": None, "delay_seconds": None}


def _parse_criteria(url):
    _, _, query = url.partition("?")
    params = [
        [unquote(part) for part in pair.partition("=")] for pair in query.split("&")
    ]

    def parse_bound(name):
        values = [
            v
            for n, _, v in params
            if n == name and re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", v)
        ]
        valid = [
            decimal(value, 18, 2)
            for value in values
            if decimal(value, 18, 2) is not None
        ]
        return valid[-1] if valid else None

    def parse_int_list(name):
        values = {
            int(v)
            for n, _, v in params
            if re.sub("[0-9]+", "N", n) == name and v.isdigit()
        }
        return ",".join(map(str, sorted(values))) or None

    return {
        "search_url": url,
        "max_price": parse_bound("search[filter_float_price:to]"),
        "max_price_per_m2": parse_bound("search[filter_float_price_per_m:to]"),
        "min_surface": parse_bound("search[filter_float_m:from]"),
        "rooms": parse_int_list("search[filter_enum_rooms_num][N]"),
        "district_codes": parse_int_list("locations[N][district_id]"),
    }


def search_criteria(data_dir):
    return map(_parse_criteria, _load_search_urls(data_dir))


def saved_search_matches(data_dir):
    boroughs = stored(data_dir, "known_boroughs")
    districts = {(row["district_code"], row["district"]) for row in boroughs}
    offers = stored(data_dir, "offer_staging")
    predicates = {
        "max_price": lambda o, bound: all_positive(o, "price") and o["price"] <= bound,
        "max_price_per_m2": lambda o, bound: 0
        < (o["price"] or 0)
        <= bound * (o["surface"] or 0),
        "min_surface": lambda o, bound: o["surface"] is not None
        and o["surface"] >= bound,
        "rooms": lambda o, allowed: str(o["num_rooms"]) in allowed.split(","),
        "district_codes": lambda o, allowed: any(
            (code, o["district"]) in districts for code in allowed.split(",")
        ),
    }
    for search in search_criteria(data_dir):
        filters = [
            (pred, search[name])
            for name, pred in predicates.items()
            if search[name] is not None
        ]
        matches = [
            offer
            for offer in offers
            if all(pred(offer, value) for pred, value in filters)
        ]
        priced = [
            (row["price"], link_key(row))
            for row in matches
            if all_positive(row, "price")
        ]
        price, link = min(priced, default=(None, None))
        yield {
            "search_url": search["search_url"],
            "match_count": len(set(map(link_key, matches))),
            "lowest_price": price,
            "cheapest_link": link,
        }
