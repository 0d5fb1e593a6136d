"""Text normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Every character with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java's shorthand classes are ASCII-only, which would truncate a word at its first Polish letter.
_UNICODE_CLASSES = {
    r"\w": r"[\p{L}\p{N}_]",
    r"\W": r"[^\p{L}\p{N}_]",
    r"\s": r"\p{IsWhite_Space}",
}


def unicode_pattern(pattern: str) -> str:
    """Make a regex case-insensitive with Unicode word and space classes. Digits remain ASCII."""
    for shorthand, unicode_class in _UNICODE_CLASSES.items():
        pattern = pattern.replace(shorthand, unicode_class)
    return f"(?iu){pattern}"


def first_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the first match of the pattern, or null."""
    return F.regexp_substr(text, F.lit(pattern))


def strip_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Plain `trim` misses non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def from_marker(text: ColumnOrName, marker: str) -> Column:
    """Return the substring starting at the first `marker`, or the whole text if it is absent."""
    return F.substr(text, F.instr(text, marker))


def link_key(link: ColumnOrName = "link_adress") -> Column:
    """Build an offer's natural key by lowercasing its link and trimming trailing spaces."""
    return F.lower(F.rtrim(link))
