"""Quote and offer site settings. Generated CSS class names change, so all are configurable."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Trailing average window lengths, in calendar months.
HORIZONS = (1, 3, 6, 12)

# Maps each column to its attribute label on an offer page.
ATTRIBUTE_LABELS = {
    "surface": "Powierzchnia",
    "num_rooms": "Liczba pokoi",
    "market": "Rynek",
    "buiding_type": "Rodzaj zabudowy",
    "year_built": "Rok budowy",
    "floor_num": "Piętro",
    "num_building_floors": "Liczba pięter",
    "building_material": "Materiał budynku",
    "heating": "Ogrzewanie",
    "rent": "Czynsz",
    "windows": "Okna",
    "finishing_state": "Stan wykończenia",
    "ownership": "Forma własności",
    "available_from": "Dostępne od",
}

# Labels of values that come from other parts of the page, and labels that aren't stored.
OVERRIDDEN_LABELS = ("link", "Dzielnica", "Osiedle", "Ulica", "Tytuł Oferty", "Cena")
DROPPED_LABELS = ("Obsługa zdalna",)


@dataclass(frozen=True)
class QuoteSite:
    """Quote site settings. A page URL is `base_url` plus the ticker, with `,N` from page 2 on."""

    base_url: str = "https://kursy.example/historia/"
    max_pages: int = 14
    table_marker: str = '<table class="qTableFull">'


@dataclass(frozen=True)
class ListingLayout:
    """Selectors for a search results page. Cards before `results_marker` are promoted offers.

    A selector is a tag name, optionally followed by a dot and a class. A single class matches
    any of the element's classes; space-separated classes must match its full class list.
    """

    results_marker: str = '<div class="listing-title">'
    card: str = "div.offer-item-details"
    pager: str = "li.pager-next"


@dataclass(frozen=True)
class OfferLayout:
    """Selectors for an offer page. See `ListingLayout` for the selector syntax."""

    overview: str = "section.section-overview"
    price_header: str = "header.css-jcl595"
    price_label: str = "div.css-1vr19r7"
    breadcrumbs: str = "ul.breadcrumb css-1ry41wf"
    description: str = "section.section-description"
    labels: Mapping[str, str] = field(default_factory=ATTRIBUTE_LABELS.copy)
