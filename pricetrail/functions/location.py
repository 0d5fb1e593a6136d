"""Extract an apartment's location from its breadcrumbs, title and description.

Breadcrumb order: two site levels, region, city, district, optional borough and street, and
finally the title. "Trail" refers to the breadcrumbs before the title.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.functions.text import ColumnOrName, strip_text, unicode_pattern

DISTRICT_INDEX = 4
BOROUGH_INDEX = 5
FULL_BREADCRUMB_COUNT = 7
MIN_BREADCRUMBS = 6


class StreetRule(NamedTuple):
    """A regex rule that extracts a street name by joining its capture groups with spaces.

    A match is rejected if any group listed in `capital` starts with a lowercase letter. On
    rejection, a `decisive` rule stops the search with an empty street; other rules fall through.
    """

    pattern: str
    groups: int
    capital: tuple[int, ...] = ()
    decisive: bool = False


# Street mentions ("ul. Prosta", "przy ulicy Prostej"), in order of precedence.
TITLE_RULES = (
    StreetRule(r"\W(ul[.\s]+\w+)\s+(\w+)", 2, capital=(2,)),
    StreetRule(r"\W(ul[.\s]+\w+)", 1),
)
DESCRIPTION_RULES = (
    StreetRule(r"\W(ul[.\s]+\w+)\s+(\w+)\W", 2, capital=(2,), decisive=True),
    StreetRule(r"\W(ul[.\s]+\w+)\W", 1),
    StreetRule(r"\Wulicy\W+(\w+)\s+(\w+)\W", 2, capital=(1, 2)),
    StreetRule(r"\Wulicy\W+(\w+)\W", 1, capital=(1,)),
)

# Every rule requires this text, so it serves as a cheap prefilter that skips most paragraphs.
_STREET_MENTION_PATTERN = unicode_pattern(r"ul(?:[.\s]|icy)")


def _apply_street_rule(rule: StreetRule, text: Column) -> Column:
    """Return the street from the rule's first match, or null to fall through to the next rule."""
    pattern = unicode_pattern(rule.pattern)
    words = [F.regexp_extract(text, pattern, group + 1) for group in range(rule.groups)]
    street = F.concat_ws(" ", *words)
    if rule.capital:
        initials = F.concat(
            *(F.substring(words[group - 1], 1, 1) for group in rule.capital)
        )
        street = F.when(initials == F.upper(initials), street)
    return F.when(
        text.rlike(pattern), F.coalesce(street, F.lit("")) if rule.decisive else street
    )


def breadcrumb_trail(breadcrumbs: ColumnOrName) -> Column:
    """Return the breadcrumbs before the title, replacing null entries with empty strings."""
    before_title = F.filter(
        breadcrumbs, lambda _, index: index < F.array_size(breadcrumbs) - 1
    )
    return F.transform(before_title, lambda crumb: F.coalesce(crumb, F.lit("")))


def last_breadcrumb(breadcrumbs: ColumnOrName) -> Column:
    """Return the last breadcrumb, or an empty string. In a complete list, this is the title."""
    return F.coalesce(F.try_element_at(breadcrumbs, F.lit(-1)), F.lit(""))


def street_from_breadcrumbs(trail: ColumnOrName, ends_in_borough: Column) -> Column:
    """Return the street breadcrumb, or an empty string.

    Prefer the first breadcrumb containing `ul`. Otherwise, use the last one if the trail extends
    past the district, unless the trail isn't full-length and ends in a known borough.
    """
    size = F.array_size(trail)
    explicit_street = F.get(F.filter(trail, lambda crumb: crumb.contains("ul")), 0)
    ends_in_street = (size == FULL_BREADCRUMB_COUNT) | (
        (size > BOROUGH_INDEX) & ~ends_in_borough
    )
    return F.coalesce(
        explicit_street, F.when(ends_in_street, last_breadcrumb(trail)), F.lit("")
    )


def street_from_title(title: Column) -> Column:
    """Extract `ul.` and the next one or two words, or return an empty string."""
    return F.coalesce(
        *(_apply_street_rule(rule, title) for rule in TITLE_RULES), F.lit("")
    )


def street_from_description(paragraphs: ColumnOrName) -> Column:
    """Return the first rule match across the paragraphs as (street, rule, pos), or null."""

    def match_paragraph(paragraph: Column, pos: Column) -> Column:
        candidates = F.transform(
            F.array(
                *(_apply_street_rule(rule, paragraph) for rule in DESCRIPTION_RULES)
            ),
            lambda street, index: F.struct(
                street.alias("street"), (index + 1).alias("rule"), pos.alias("pos")
            ),
        )
        matches = F.filter(
            candidates, lambda candidate: candidate["street"].isNotNull()
        )
        return F.when(paragraph.rlike(_STREET_MENTION_PATTERN), F.get(matches, 0))

    return F.get(F.array_compact(F.transform(paragraphs, match_paragraph)), 0)


def infer_borough(trail: ColumnOrName, street: Column) -> Column:
    """Return the breadcrumb after the district if the trail is full-length or `street` is empty."""
    is_borough = (F.array_size(trail) == FULL_BREADCRUMB_COUNT) | (street == "")
    return F.coalesce(F.when(is_borough, F.get(trail, BOROUGH_INDEX)), F.lit(""))


def clean_street(street: ColumnOrName, compat: bool = False) -> Column:
    """Strip the `ul.` prefix from a street name. The legacy rule also removes `ul` inside words."""
    prefix = r"ul\.*" if compat else unicode_pattern(r"^ul[.\s]+")
    return strip_text(F.regexp_replace(strip_text(street), prefix, ""))
