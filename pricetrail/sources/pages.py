"""Arrow UDFs that extract raw text from stored pages, the only scraping step that runs in Python.

Each extractor returns one column. Only the HTML is sent to Python, in Arrow batches, and each
page is parsed once, in the task that scanned it. Null HTML returns null.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pricetrail.functions.text import ColumnOrName
from pricetrail.settings import ListingLayout, OfferLayout
from pricetrail.sources.markup import Page

_STRING_LIST_TYPE = pa.list_(pa.string())

# Python objects use far more memory than Arrow data, so each batch is converted in small chunks.
_PARSE_BATCH_SIZE = 64


def _extract(
    html: ColumnOrName, parse: Callable[[Page], object], return_type: pa.DataType
) -> Column:
    def parse_chunk(pages: list[str | None]) -> pa.Array:
        return pa.array(
            [None if page is None else parse(Page(page)) for page in pages], return_type
        )

    def parse_batch(batch: pa.Array) -> pa.Array:
        offsets = range(0, len(batch) or 1, _PARSE_BATCH_SIZE)
        chunks = (
            batch.slice(offset, _PARSE_BATCH_SIZE).to_pylist() for offset in offsets
        )
        return pa.concat_arrays([parse_chunk(chunk) for chunk in chunks])

    # Mark the UDF nondeterministic. Otherwise Spark inlines it into each filter on its result
    # and parses every page once per copy.
    return F.arrow_udf(parse_batch, from_arrow_type(return_type)).asNondeterministic()(
        html
    )


def extract_table_cells(html: ColumnOrName) -> Column:
    """Extract the text of each `td` cell, row by row, from the first table in the HTML."""

    def parse(page: Page) -> list[list[str]]:
        rows = [
            row
            for table in page.select("table")[:1]
            for row in page.select("tr", table)
        ]
        return [[page.text(cell) for cell in page.select("td", row)] for row in rows]

    return _extract(html, parse, pa.list_(_STRING_LIST_TYPE))


def _card_links(page: Page, layout: ListingLayout) -> list[tuple[int, str]]:
    links = ((card, page.first_link(card)) for card in page.select(layout.card))
    return [(card, link[1]) for card, link in links if link]


def extract_listing_content(html: ColumnOrName, layout: ListingLayout) -> Column:
    """Extract a listing page's offer `links` and `next_url`.

    Disabled pagination links have a class on their anchor. The last enabled link is used.
    """

    def parse(page: Page) -> dict:
        pager_links = (
            page.first_link(item, plain=True)
            for item in page.select(layout.pager)[::-1]
        )
        next_url = next((link[1] for link in pager_links if link), None)
        return {
            "links": [href for _, href in _card_links(page, layout)],
            "next_url": next_url,
        }

    return_type = pa.struct({"links": _STRING_LIST_TYPE, "next_url": pa.string()})
    return _extract(html, parse, return_type)


def extract_listing_cards(html: ColumnOrName, layout: ListingLayout) -> Column:
    """Extract each card on a listing page as a (link, promoted) struct."""

    def parse(page: Page) -> list[tuple[str, bool]]:
        results_start = page.elements_before(layout.results_marker)
        return [
            (href, card < results_start) for card, href in _card_links(page, layout)
        ]

    return _extract(
        html, parse, pa.list_(pa.struct({"link": pa.string(), "promoted": pa.bool_()}))
    )


def extract_offer_content(html: ColumnOrName, layout: OfferLayout) -> Column:
    """Extract an offer's overview `items`, `price_labels`, `crumbs` and `paragraphs` in page order.

    Each list is null if its section is missing, and empty if the section has no entries.
    """

    def extract_texts(
        page: Page, section_selector: str, item_selector: str
    ) -> list[str] | None:
        sections = page.select(section_selector)
        return (
            [page.text(item) for item in page.select(item_selector, sections[0])]
            if sections
            else None
        )

    def extract_breadcrumbs(page: Page) -> list[str] | None:
        containers = page.select(layout.breadcrumbs)
        if not containers:
            return None
        elements = []
        for item in page.select("li", containers[0]):
            if link := page.first_link(item):
                elements.append(link[0])
            elements += page.select("span", item)[:1]
        return [page.text(element) for element in elements]

    def parse(page: Page) -> dict:
        return {
            "items": extract_texts(page, layout.overview, "li"),
            "price_labels": extract_texts(
                page, layout.price_header, layout.price_label
            ),
            "crumbs": extract_breadcrumbs(page),
            "paragraphs": extract_texts(page, layout.description, "p"),
        }

    fields = dict.fromkeys(
        ("items", "price_labels", "crumbs", "paragraphs"), _STRING_LIST_TYPE
    )
    return _extract(html, parse, pa.struct(fields))
