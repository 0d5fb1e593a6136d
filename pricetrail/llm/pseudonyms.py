"""Replacing personal data by keyed pseudonyms of the same format, in built-in expressions.

A value is validated, read as a number, permuted and written back in its own layout. The same
value gets the same pseudonym in every document and layout, different values never share one,
and a pseudonym passes the checks that its value passed.
"""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.text import ColumnOrName
from pricetrail.llm.feistel import let, permute

# Each alphabet as (first character, size). A character moves only within its own alphabet.
_ALPHABETS = (
    ("0", 10),
    ("a", 26),
    ("A", 26),
    ("à", 23),
    ("À", 23),
    ("ø", 7),
    ("Ø", 7),
    ("α", 25),
    ("а", 32),
    ("А", 32),
    ("一", 20992),
)
_PHONE_DIGITS_CHANGED = 9
_UNUSED_SSN_AREA = 666

# The length of an IBAN in each country, by ISO 13616. It tells where the number ends.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# The 73,049 days of the years 1900 to 2099 are 17 times 4,297.
_MIN_DATE = date(1900, 1, 1)
_DAY_RADIXES = (17, 4297)
_MONTHS = (
    *("January", "February", "March", "April", "May", "June"),
    *("July", "August", "September", "October", "November", "December"),
)
_SHORT_MONTHS = tuple(name[:3] for name in _MONTHS)
_MONTH_PATTERN = "|".join(_MONTHS + _SHORT_MONTHS)
# Each layout of a date, with the template that turns it into year-month-day, and the format that
# writes a year, month, day and month's name in it.
_DATE_FORMATS = {
    r"(\d{4})-(\d\d)-(\d\d)": ("$1-$2-$3", "%1$d-%2$02d-%3$02d"),
    r"(\d{4})/(\d\d)/(\d\d)": ("$1-$2-$3", "%1$d/%2$02d/%3$02d"),
    r"(\d\d)\.(\d\d)\.(\d{4})": ("$3-$2-$1", "%3$02d.%2$02d.%1$d"),
    r"(\d\d)/(\d\d)/(\d{4})": ("$3-$1-$2", "%2$02d/%3$02d/%1$d"),
    rf"(\d\d?) ({_MONTH_PATTERN}) (\d{{4}})": ("$3-$2-$1", "%3$d %4$s %1$d"),
    rf"(?=[A-Z][a-z]{{2,8}}+ \d)({_MONTH_PATTERN}) (\d\d?), (\d{{4}})": (
        "$3-$1-$2",
        "%4$s %3$d, %1$d",
    ),
}


def pseudonymize(text: ColumnOrName, key: str) -> Column:
    """A struct of the whole `text` with its pseudonyms, and the `kinds` replaced, in order.

    It covers e-mail addresses, IBANs, card numbers, social security numbers, IPv4 addresses,
    dates and phone numbers. What fails its kind's check is no personal data and stays. A null
    text stays null, and like an empty one has no kinds.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    text = F.col(text) if isinstance(text, str) else text

    def replaced(value: Column) -> Column:
        cases = []
        for kind, (shape, new) in _PII_TYPES.items():
            fields = (
                F.lit(kind).alias("kind"),
                value.alias("old"),
                new(value, key).alias("new"),
            )
            cases.append(F.when(value.rlike(f"^(?:{shape})$"), F.struct(*fields)))
        return F.coalesce(*cases)

    def woven(values: Column) -> Column:
        def gap_and_value(gap: Column, value: Column) -> Column:
            return F.concat(gap, F.coalesce(value["new"], value["old"], F.lit("")))

        joined = F.array_join(
            F.zip_with(F.split(text, _PII_PATTERN), values, gap_and_value), ""
        )
        valid = F.filter(values, lambda value: value["new"].isNotNull())
        return F.struct(
            F.when(F.size(valid) > 0, joined).otherwise(text).alias("text"),
            valid["kind"].alias("kinds"),
        )

    found = F.regexp_extract_all(text, F.lit(_PII_PATTERN), 0)
    values = F.when(text.rlike("[0-9@]"), found).otherwise(F.array())
    return let(F.transform(values, replaced), woven)


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """Every row with all its columns and its text pseudonymised. Nothing is shuffled.

    An IP address may change in length, so an `n_chars` column follows a text that has changed.
    """
    rows = docs.select(
        F.struct("*").alias("row"), pseudonymize("text", key).alias("result")
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("result.text")
    }
    if "n_chars" in columns:
        recounted = F.length("result.text").cast(docs.schema["n_chars"].dataType)
        is_changed = F.size("result.kinds") > 0
        columns["n_chars"] = F.when(is_changed, recounted).otherwise(columns["n_chars"])
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def _pseudonymize_email(value: Column, key: str) -> Column:
    """The mailbox changes and the domain stays."""
    mailbox = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    return F.concat(
        _permute_alphanumerics(mailbox, key, F.lower(domain)), F.lit("@"), domain
    )


def _pseudonymize_iban(value: Column, key: str) -> Column:
    """The country stays, and the check digits are computed anew."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def check_digits(account: Column) -> Column:
        def add(remainder: Column, symbol: Column) -> Column:
            number = F.conv(symbol, 36, 10)
            return F.concat(remainder, number).cast("int") % 97

        symbols = F.regexp_extract_all(
            F.concat(account, country, F.lit("00")), F.lit(r"\w"), 0
        )
        return F.format_string("%02d", 98 - F.aggregate(symbols, F.lit(0), add))

    scrambled = _permute_alphanumerics(account, key, country)
    new = let(scrambled, lambda own: F.concat(country, check_digits(own), own))
    return F.when(check_digits(account) == F.substring(value, 3, 2), new)


def _pseudonymize_card(value: Column, key: str) -> Column:
    """The last digit is the Luhn check of the others."""

    def checked(body: Column) -> Column:
        def term(digit: Column, place: Column) -> Column:
            doubled = 2 * digit % 10 + (digit >= 5).cast("int")
            return F.when(place % 2 == 0, doubled).otherwise(digit)

        terms = F.transform(F.reverse(_extract_digits(body)), term)
        total = F.aggregate(terms, F.lit(0), lambda a, b: a + b)
        return F.concat(body, F.pmod(-total, 10))

    body = F.left(value, F.length(value) - 1)
    return F.when(
        checked(body) == value,
        let(_permute_alphanumerics(body, key, F.lit("card")), checked),
    )


def _pseudonymize_ssn(value: Column, key: str) -> Column:
    """Areas run from 1 to 899 without 666, groups from 1 to 99 and serials from 1 to 9999."""
    area, group, serial = (F.split(value, "-")[place].cast("int") for place in range(3))
    is_valid = (
        area.between(1, 899) & (area != _UNUSED_SSN_AREA) & (group > 0) & (serial > 0)
    )
    ranks = F.array(
        area - 1 - (area > _UNUSED_SSN_AREA).cast("int"), group - 1, serial - 1
    )

    def written(new: Column) -> Column:
        new_area = new[0] + 1 + (new[0] + 1 >= _UNUSED_SSN_AREA).cast("int")
        return F.format_string("%03d-%02d-%04d", new_area, new[1] + 1, new[2] + 1)

    return F.when(
        is_valid,
        let(permute(ranks, F.lit([898, 99, 9999]), key, F.lit("ssn")), written),
    )


def _pseudonymize_ip_address(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    new = permute(octets, F.lit([256] * 4), key, F.lit("ip_address"))
    return F.when(
        F.array_max(octets) < 256, F.array_join(new.cast("array<string>"), ".")
    )


def _pseudonymize_date(value: Column, key: str) -> Column:
    """A real day of the years 1900 to 2099 becomes another. With slashes, the month precedes it."""
    high, low = _DAY_RADIXES
    ordered = reduce(
        lambda text, layout: F.regexp_replace(text, layout, _DATE_FORMATS[layout][0]),
        _DATE_FORMATS,
        value,
    )
    name = F.regexp_extract(value, "[A-Za-z]+", 0)
    whole_names = F.lit(list(_MONTHS))
    short_names = F.lit(list(_SHORT_MONTHS))
    iso = F.replace(
        ordered, name, F.array_position(short_names, F.substring(name, 1, 3))
    )
    names = F.when(name.isin(*_MONTHS), whole_names).otherwise(short_names)
    back = F.coalesce(
        *(F.when(value.rlike(shape), to[1]) for shape, to in _DATE_FORMATS.items())
    )

    def written(day: Column) -> Column:
        return F.printf(
            back, F.year(day), F.month(day), F.day(day), names[F.month(day) - 1]
        )

    def moved(day: Column) -> Column:
        digits = F.array(F.floor(day / low), day % low)
        new = permute(digits, F.lit([high, low]), key, F.lit("date"))
        new_day = F.date_add(
            F.lit(_MIN_DATE), let(new, lambda own: own[0] * low + own[1])
        )
        return F.when(day.between(0, high * low - 1), let(new_day, written))

    return let(F.date_diff(iso.try_cast("date"), F.lit(_MIN_DATE)), moved)


def _pseudonymize_phone(value: Column, key: str) -> Column:
    """The last digits change, so a number stays linked with or without its country code."""
    parts = rf"^(.*?)((?:\d\D*){{1,{_PHONE_DIGITS_CHANGED}}})$"
    prefix, number = (F.regexp_extract(value, parts, group) for group in (1, 2))
    new = F.concat(prefix, _permute_alphanumerics(number, key, F.lit("phone")))
    return F.when(F.size(_extract_digits(value)).between(8, 15), new)


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _permute_alphanumerics(value: Column, key: str, tweak: Column) -> Column:
    """The value with its letters and digits permuted together, and all else left in place."""
    members = "".join(
        f"{first}-{chr(ord(first) + size - 1)}" for first, size in _ALPHABETS
    )
    rows = ", ".join(
        f"struct({ord(first)} AS first, {size} AS size)" for first, size in _ALPHABETS
    )
    alphabets = F.expr(f"array({rows})")

    def placed(character: Column) -> Column:
        own = F.array_max(
            F.filter(alphabets, lambda one: one["first"] <= F.ascii(character))
        )
        return own.withField("digit", F.ascii(character) - own["first"])

    def written(places: Column) -> Column:
        digits = permute(places["digit"], places["size"], key, tweak)
        characters = F.zip_with(
            places["first"], digits, lambda a, b: F.format_string("%c", a + b)
        )
        gaps = F.split(value, f"[{members}]")
        return F.array_join(
            F.zip_with(gaps, characters, lambda a, b: F.concat_ws("", a, b)), ""
        )

    return let(
        F.transform(F.regexp_extract_all(value, F.lit(f"[{members}]"), 0), placed),
        written,
    )


_LOCAL_PART_CHARS = r"[\p{L}\p{N}._%+-]"
_KNOWN_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_GENERIC_IBAN_PATTERN = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d[A-Z0-9]{0,2})?"
_GROUPED_CARD_PATTERN = r"\d{4}(?:[ -]\d{4}){3}"

# Each kind's shape, and what gives its pseudonym, or null for a value that fails its check.
_PII_TYPES: dict[str, tuple[str, Callable[[Column, str], Column]]] = {
    "email": (
        _LOCAL_PART_CHARS + r"++@(?:[\p{L}\p{N}-]{1,63}+\.){1,16}\p{L}{2,63}",
        _pseudonymize_email,
    ),
    "iban": (
        rf"(?=[A-Z]{{2}}\d\d)(?:{_KNOWN_IBAN_PATTERN}|{_GENERIC_IBAN_PATTERN})",
        _pseudonymize_iban,
    ),
    # A year in front of a card isn't taken for its first group.
    "card": (
        rf"\d{{13,19}}|(?!(?:19|20)\d\d {_GROUPED_CARD_PATTERN}){_GROUPED_CARD_PATTERN}"
        r"|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "ip_address": (r"(?:\d{1,3}\.){3}\d{1,3}", _pseudonymize_ip_address),
    "date": ("|".join(_DATE_FORMATS), _pseudonymize_date),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
        _pseudonymize_phone,
    ),
}
_NUMERIC_PII_PATTERN = "|".join(
    shape for kind, (shape, _) in _PII_TYPES.items() if kind != "email"
)

# A number stands alone: it isn't part of a word or a decimal, though a time may follow a date.
_PII_PATTERN = (
    rf"(?<![\p{{L}}\p{{N}}_])(?:(?<!{_LOCAL_PART_CHARS}){_PII_TYPES['email'][0]}"
    rf"|(?=[\dA-Z(+])(?<!\d\.)(?:{_NUMERIC_PII_PATTERN})(?:(?=T\d)|(?![\p{{L}}\p{{N}}_]|\.\d)))"
)
