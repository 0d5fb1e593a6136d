"""Query parameter parsing for search URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.functions.numbers import AMOUNT_TYPE
from pricetrail.functions.text import ColumnOrName


def parse_query_parameters(url: ColumnOrName) -> Column:
    """Parse the query string into URL-decoded (name, value) pairs, keeping order and duplicates."""
    pairs = F.split(F.regexp_extract(url, r"(?s)\?(.*)", 1), "&")
    return F.transform(
        pairs,
        lambda pair: F.struct(
            F.try_url_decode(F.substring_index(pair, "=", 1)).alias("name"),
            F.try_url_decode(F.get(F.split(pair, "=", 2), 1)).alias("value"),
        ),
    )


def _values(parameters: ColumnOrName, name_regex: str, value_regex: str) -> Column:
    def is_match(pair: Column) -> Column:
        return pair["name"].rlike(rf"^{name_regex}\z") & pair["value"].rlike(
            rf"^{value_regex}\z"
        )

    return F.filter(parameters, is_match)["value"]


def extract_last_amount(parameters: ColumnOrName, name_regex: str) -> Column:
    """Return the last valid amount among the parameters matching `name_regex`, or null."""
    values = _values(parameters, name_regex, r"\d+(?:\.\d\d?)?")
    return F.try_element_at(
        F.array_compact(values.try_cast(f"array<{AMOUNT_TYPE}>")), F.lit(-1)
    )


def without_leading_zeros(digits: ColumnOrName) -> Column:
    """Normalise an integer string of any length by stripping leading zeros."""
    return F.regexp_replace(digits, r"^0+(?=\d)", "")


def extract_distinct_integers(parameters: ColumnOrName, name_regex: str) -> Column:
    """Return the matching parameters' distinct integers as strings, in ascending numeric order."""
    numbers = F.transform(
        _values(parameters, name_regex, r"\d+"), without_leading_zeros
    )
    sort_keys = F.transform(
        numbers, lambda n: F.struct(F.length(n).alias("size"), n.alias("text"))
    )
    return F.sort_array(F.array_distinct(sort_keys))["text"]
