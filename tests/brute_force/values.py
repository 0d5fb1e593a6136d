"""Helpers shared by the row-by-row reference queries."""

import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def nulls_first_key(*values) -> tuple:
    return tuple((value is not None, value) for value in values)


def decimal(value, precision: int, scale: int) -> Decimal | None:
    """Round half up to the given scale. Return None on overflow or non-finite input."""
    exact = Decimal(str(value))
    if not exact.is_finite():
        return None
    rounded = exact.quantize(Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=400))
    return rounded if abs(rounded) < 10 ** (precision - scale) else None


def bigint(digits: str) -> int | None:
    return int(digits) if abs(int(digits)) < 2**63 else None


def _try_parse_date(pattern: str, text: str | None) -> date | None:
    match = re.fullmatch(pattern, text or "", re.ASCII)
    try:
        return match and date(
            **{part: int(value) for part, value in match.groupdict().items()}
        )
    except ValueError:
        return None


def iso_date(text: str | None) -> date | None:
    return _try_parse_date(r"(?P<year>\d{4})-(?P<month>\d{1,2})-(?P<day>\d{1,2})", text)


def parse_dotted_date(text: str) -> date | None:
    return _try_parse_date(
        r"(?P<day>\d{1,2})\.(?P<month>\d{1,2})\.(?P<year>\d{4})", text
    )


def link_key(row: dict) -> str:
    return row["link_adress"].rstrip(" ").lower()


def get_latest_rows(history: list[dict]) -> dict[str, dict]:
    sorted_history = sorted(
        history, key=lambda row: nulls_first_key(row["upload_date"], row["id"])
    )
    return {link_key(row): row for row in sorted_history}


def all_positive(row: dict, *columns: str) -> bool:
    return all((row[column] or 0) > 0 for column in columns)
