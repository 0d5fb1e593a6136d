"""Parsers for both sites' number formats. Non-numeric or out-of-range input returns null.

Pass `compat=True` to apply the legacy parsing rules. They misparse some amounts, but are
retained so that a run can be compared with history that was loaded using them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.functions.text import (
    ColumnOrName,
    first_match,
    strip_text,
    unicode_pattern,
)

AMOUNT_TYPE = "decimal(18,2)"

# Patterns for extracting amounts from offer text, each followed by its legacy variant.
PRICE_PATTERN = r"(\d[\d\s]*(?:,\d+)?)\s*zł(?!\s*/)"
PRICE_COMPAT_PATTERN = r"(\d+\s*\d+\s*)zł"
SURFACE_PATTERN = r"\d+(?:[.,]\d+)?"
SURFACE_COMPAT_PATTERN = r"\d+,*\d+"
RENT_PATTERN = r"\d[\d\s]*(?:,\d+)?"
RENT_COMPAT_PATTERN = r"\d+"

# Floors that are named rather than numbered: the ground floor and the basement.
NAMED_FLOORS = {"parter": 0, "suterena": -1}


def _parse_amount(amount_text: Column) -> Column:
    cleaned = F.regexp_replace(amount_text, unicode_pattern(r"\s"), "")
    return F.translate(cleaned, ",", ".").try_cast(AMOUNT_TYPE)


def parse_grouped_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse a number with ASCII spaces as thousands separators, as used in quote tables."""
    return first_match(F.replace(text, F.lit(" ")), r"^[-+]?\d+(?:\.\d+)?\z").try_cast(
        data_type
    )


def parse_price(labels: ColumnOrName, compat: bool = False) -> Column:
    """Parse the last price label that contains an amount. Return 0 if the price is unknown.

    The legacy rule reads at most two digit groups, treats a price per m² as the total price,
    and returns 0 if the groups are separated by anything other than an ASCII space.
    """
    pattern = unicode_pattern(PRICE_COMPAT_PATTERN if compat else PRICE_PATTERN)
    matches = F.array_remove(
        F.transform(labels, lambda x: F.regexp_extract(x, pattern, 1)), ""
    )
    amount_text = F.try_element_at(F.array_compact(matches), F.lit(-1))
    if compat:
        amount_text = first_match(
            strip_text(F.replace(amount_text, F.lit(" "))), r"^\d+\z"
        )
    return _parse_amount(F.coalesce(amount_text, F.lit("0")))


def parse_surface(text: ColumnOrName, compat: bool = False) -> Column:
    """Parse an area in m². The legacy rule needs two digits and stops at a decimal point."""
    return _parse_amount(
        first_match(text, SURFACE_COMPAT_PATTERN if compat else SURFACE_PATTERN)
    )


def parse_rent(text: ColumnOrName, compat: bool = False) -> Column:
    """Parse a monthly charge. The legacy rule stops at the first separator: `1 200 zł` is 1."""
    return _parse_amount(
        first_match(
            text, unicode_pattern(RENT_COMPAT_PATTERN if compat else RENT_PATTERN)
        )
    )


def first_integer(text: ColumnOrName) -> Column:
    """Extract the first sequence of digits as an integer, e.g. 10 from `> 10`."""
    return first_match(text, r"\d+").try_cast("bigint")


def parse_floor(text: ColumnOrName) -> Column:
    """Parse a numeric or named floor into a floor number."""
    floor_map = F.create_map(
        *(F.lit(part) for entry in NAMED_FLOORS.items() for part in entry)
    )
    return F.coalesce(first_integer(text), F.try_element_at(floor_map, text))


def round_average(value: Column) -> Column:
    """Round to 3 decimals, half-even on the scaled double: 0.5015 -> 0.501 (`round`: 0.502)."""
    return F.rint(value * 1000) / 1000


def price_per_m2() -> Column:
    """Return an offer's unrounded price per square metre, or null if `surface` is 0."""
    return F.expr("try_divide(double(price), double(surface))")
