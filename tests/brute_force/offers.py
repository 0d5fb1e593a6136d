import re
from datetime import datetime
from functools import cache

from tests.brute_force.crawl import walk_searches
from tests.brute_force.markup import anchors, find, parse, text
from tests.brute_force.values import bigint, decimal
from tests.support import stored

TEXT_LABELS = {
    "market": "Rynek",
    "buiding_type": "Rodzaj zabudowy",
    "building_material": "Materiał budynku",
    "heating": "Ogrzewanie",
    "windows": "Okna",
    "finishing_state": "Stan wykończenia",
    "ownership": "Forma własności",
    "available_from": "Dostępne od",
}


def _extract_texts(containers, *selector):
    return (
        [text(element) for element in find(containers[0], *selector)]
        if containers
        else None
    )


@cache
def _load_page_extracts(data_dir):
    pages = stored(data_dir, "offer_pages")
    for page in pages:
        tree = parse(page["html"] or "")
        items = _extract_texts(find(tree, "section", "section-overview"), "li")
        page["attrs"] = items and [
            dict(zip(("attr_label", "attr_value"), item.split(":")))
            for item in items
            if ":" in item
        ]
        page["price_labels"] = _extract_texts(
            find(tree, "header", "css-jcl595"), "div", "css-1vr19r7"
        )
        page["paragraphs"] = _extract_texts(
            find(tree, "section", "section-description"), "p"
        )
        page["crumbs"] = None
        for breadcrumb_list in tree.findall(".//ul[@class='breadcrumb css-1ry41wf']")[
            :1
        ]:
            parts = [
                anchors(item)[:1] + find(item, "span")[:1]
                for item in find(breadcrumb_list, "li")
            ]
            page["crumbs"] = [text(part) for pair in parts for part in pair]
    return pages


def _attributes_by_label(extract):
    return {attr["attr_label"]: attr["attr_value"] for attr in extract["attrs"] or ()}


def _has_location(extract):
    return len(extract["crumbs"] or ()) >= 6


def _parse_amount(digits):
    digits = "".join(digits.split()).replace(",", ".")
    return None if ".." in digits else decimal(digits, 18, 2)


def _parse_prices(extract):
    def find_last_match(pattern):
        matches = [
            re.search(pattern, label or "", re.I)
            for label in extract["price_labels"] or ()
        ]
        return next((match[1] for match in reversed(matches) if match), "0")

    legacy_digits = find_last_match(r"([0-9]+\s*[0-9]+\s*)zł").replace(" ", "").rstrip()
    return {
        "price": _parse_amount(
            find_last_match(r"([0-9][0-9\s]*(?:,[0-9]+)?)\s*zł(?!\s*/)")
        ),
        "price_compat": _parse_amount(
            legacy_digits if legacy_digits.isdigit() else "0"
        ),
    }


def _parse_numbers(extract):
    attributes = {
        label: (value or "").strip()
        for label, value in _attributes_by_label(extract).items()
    }
    rules = {
        "surface": ("Powierzchnia", r"[0-9]+(?:[.,][0-9]+)?", _parse_amount),
        "surface_compat": ("Powierzchnia", "[0-9]+,*[0-9]+", _parse_amount),
        "rent": ("Czynsz", r"[0-9][0-9\s]*(?:,[0-9]+)?", _parse_amount),
        "rent_compat": ("Czynsz", "[0-9]+", _parse_amount),
        "num_rooms": ("Liczba pokoi", "[0-9]+", bigint),
        "year_built": ("Rok budowy", "[0-9]+", bigint),
        "num_building_floors": ("Liczba pięter", "[0-9]+", bigint),
        "floor_num": ("Piętro", "[0-9]+", bigint),
    }
    values = {
        name: next(map(convert, re.findall(pattern, attributes.get(label, ""))), None)
        for name, (label, pattern, convert) in rules.items()
    }
    named_floors = {"parter": 0, "suterena": -1}
    return values | {
        "floor_num": named_floors.get(attributes.get("Piętro"), values["floor_num"])
    }


def _find_mention(pattern, content):
    """Return the first match's groups joined by spaces, and a capitalisation flag for each group."""
    match = re.search(pattern, content or "", re.I)
    words = match.groups() if match else ()
    return " ".join(words), [word[0].upper() == word[0] for word in words]


def _parse_description_street(extract):
    for pos, paragraph in enumerate(extract["paragraphs"] or ()):
        ul_long, ul_long_capitalised = _find_mention(
            r"\W(ul[.\s]+\w+)\s+(\w+)\W", paragraph
        )
        ul_short, _ = _find_mention(r"\W(ul[.\s]+\w+)\W", paragraph)
        ulicy_long, ulicy_long_capitalised = _find_mention(
            r"\Wulicy\W+(\w+)\s+(\w+)\W", paragraph
        )
        ulicy_short, ulicy_short_capitalised = _find_mention(
            r"\Wulicy\W+(\w+)\W", paragraph
        )
        rule_results = [
            (ul_long, ul_long if all(ul_long_capitalised[1:]) else ""),
            (ul_short, ul_short),
            (ulicy_long and all(ulicy_long_capitalised), ulicy_long),
            (ulicy_short and all(ulicy_short_capitalised), ulicy_short),
        ]
        for rule, (matched, street) in enumerate(rule_results, start=1):
            if matched:
                return {"street": street, "rule": rule, "pos": pos}
    return {"street": "", "rule": None, "pos": None}


@cache
def _load_boroughs(data_dir):
    return {row["borough"] for row in stored(data_dir, "known_boroughs")}


def _parse_breadcrumb_location(extract, data_dir):
    *breadcrumbs, title = (crumb or "" for crumb in extract["crumbs"])
    extra_levels = len(breadcrumbs) - 5
    ul_long, ul_long_capitalised = _find_mention(r"\W(ul[.\s]+\w+)\s+(\w+)", title)
    candidates = [("crumbs", crumb) for crumb in breadcrumbs if "ul" in crumb]
    if extra_levels == 2 or (
        extra_levels and breadcrumbs[-1] not in _load_boroughs(data_dir)
    ):
        candidates.append(("crumbs", breadcrumbs[-1]))
    if all(ul_long_capitalised[1:]):
        candidates.append(("title", ul_long))
    candidates.append(("title", _find_mention(r"\W(ul[.\s]+\w+)", title)[0]))
    source, street = next(
        (candidate for candidate in candidates if candidate[1]), ("none", "")
    )
    borough = (
        breadcrumbs[5] if extra_levels == 2 or (extra_levels and not street) else ""
    )
    return {
        "title": title,
        "district": breadcrumbs[4],
        "borough": borough,
        "street": street,
    }, source


def _resolve_location(extract, data_dir):
    location, source = _parse_breadcrumb_location(extract, data_dir)
    raw_street = location["street"] or _parse_description_street(extract)["street"]
    return {
        "district": location["district"].strip(),
        "borough": location["borough"].strip(),
        "street": re.sub(r"(?i)^ul[.\s]+", "", raw_street.strip()).strip(),
        "street_compat": re.sub(r"ul\.*", "", raw_street).strip(),
        "street_source": "description" if raw_street and source == "none" else source,
    }


def _build_offer(extract, upload_date, data_dir):
    attributes = _attributes_by_label(extract)
    values = {
        **{
            name: attributes.get(label) and attributes[label].strip()
            for name, label in TEXT_LABELS.items()
        },
        **_parse_numbers(extract),
        **_parse_prices(extract),
        **_resolve_location(extract, data_dir),
        "offer_title": (extract["crumbs"][-1] or "").strip(),
        "link_adress": extract["url"],
        "upload_date": upload_date,
    }
    return {
        name: values[name]
        for name in values
        if not name.endswith(("_compat", "_source"))
    }


def _is_offer(extract):
    return extract["attrs"] and _has_location(extract)


def _map_extracts(data_dir, transform, predicate=bool):
    extracts = filter(predicate, stored(data_dir, "offer_extracts"))
    return [
        {"fetch_id": extract["fetch_id"], **transform(extract)} for extract in extracts
    ]


def offer_price_parsing(data_dir):
    return _map_extracts(data_dir, _parse_prices)


def offer_number_parsing(data_dir):
    return _map_extracts(data_dir, _parse_numbers)


def offer_description_street(data_dir):
    return _map_extracts(data_dir, _parse_description_street)


def offer_crumb_location(data_dir):
    return _map_extracts(
        data_dir, lambda e: _parse_breadcrumb_location(e, data_dir)[0], _has_location
    )


def offer_location(data_dir):
    return _map_extracts(
        data_dir, lambda e: _resolve_location(e, data_dir), _has_location
    )


def offer_extract_cleaning(data_dir):
    return _map_extracts(
        data_dir, lambda e: _build_offer(e, e["run_ts"], data_dir), _is_offer
    )


def stream_offer_pages(data_dir):
    pages = filter(_is_offer, _load_page_extracts(data_dir))
    return [_build_offer(page, page["fetched_at"], data_dir) for page in pages]


def offer_page_attributes(data_dir):
    for page in _load_page_extracts(data_dir):
        for label, value in _attributes_by_label(page).items():
            yield {"url": page["url"], "attr_label": label, "attr_value": value}


def offer_page_texts(data_dir):
    for page in _load_page_extracts(data_dir):
        for kind in ("price_label", "crumb", "paragraph"):
            for pos, entry in enumerate(page[f"{kind}s"] or ()):
                yield {"url": page["url"], "kind": kind, "pos": pos, "text": entry}


def offer_page_check(data_dir):
    for page in _load_page_extracts(data_dir):
        failure_flags = {
            "failed": page["html"] is None,
            "no_overview": page["attrs"] is None,
            "no_attributes": not page["attrs"],
            "no_breadcrumbs": page["crumbs"] is None,
            "short_breadcrumbs": not _has_location(page),
        }
        yield {
            "url": page["url"],
            "verdict": next(filter(failure_flags.get, failure_flags), "ok"),
            "crumb_count": None if page["crumbs"] is None else len(page["crumbs"]),
            "has_price_header": page["price_labels"] is not None,
            "has_description": page["paragraphs"] is not None,
        }


def _iter_link_occurrences(data_dir):
    for search_url, visited_pages, _ in walk_searches(data_dir):
        for page_no, page in enumerate(visited_pages, start=1):
            for pos, link in enumerate(page["links"]):
                yield {"search_url": search_url, "page_no": page_no, "pos": pos}, link


def offer_snapshot(data_dir):
    pages = filter(_is_offer, _load_page_extracts(data_dir))
    offers = {
        page["url"]: _build_offer(page, datetime(2021, 9, 22, 8), data_dir)
        for page in pages
    }
    return [
        occurrence | offers[link]
        for occurrence, link in _iter_link_occurrences(data_dir)
        if link in offers
    ]


def offer_skipped_links(data_dir):
    status_by_url = {
        page["url"]: page["verdict"] for page in offer_page_check(data_dir)
    }
    for occurrence, link in _iter_link_occurrences(data_dir):
        if status_by_url.get(link) != "ok":
            yield {
                **occurrence,
                "link_adress": link,
                "reason": status_by_url.get(link, "missing"),
            }


def legacy_rule_misreads(data_dir):
    for extract in filter(_is_offer, stored(data_dir, "offer_extracts")):
        values = (
            _parse_prices(extract)
            | _parse_numbers(extract)
            | _resolve_location(extract, data_dir)
        )
        string_values = {
            name: None if value is None else str(value)
            for name, value in values.items()
        }
        for field in ("price", "surface", "rent", "street"):
            comparison = {
                "field": field,
                "value": string_values[field],
                "legacy_value": string_values[f"{field}_compat"],
            }
            if comparison["value"] != comparison["legacy_value"]:
                yield {
                    "fetch_id": extract["fetch_id"],
                    "url": extract["url"],
                    **comparison,
                }
