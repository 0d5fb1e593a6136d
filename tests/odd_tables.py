"""Generate small edge-case input tables with many ties, nulls, duplicates and hot keys.

All data is synthetic, including the intentionally malformed HTML.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from html import escape
from pathlib import Path
from random import Random

from pricetrail.schemas import OFFER_VALUE_SCHEMA
from tests.support import append_input_file

QUOTE_URL = "https://kursy.example/historia/"
SEARCH_URL = "https://oferty.example/szukaj/?"
OFFER_URL = "https://oferty.example/oferta/"
CRAWL_START = datetime(2021, 9, 22, 2)

TICKERS = ["HOT", "HOT", "HOT", "hot", "007", "Żółć S.A.", "A=B%20", "FLAT"]
DISTRICTS = ["Biwodice", "Biwodice", "Biwodice", "biwodice", "Żyrzodany", "", None]
BOROUGHS = [
    ("Stare Łąki", "Biwodice", "7", "Miasto"),
    ("Nowe Łąki", "Biwodice", "7", "Miasto"),
    ("Zatorze", "Żyrzodany", "12", "Miasto"),
]

# The first run timestamp falls in the Central European spring DST gap.
RUN_TIMES = [datetime(2021, 3, 28, 2, 30) + timedelta(days=17 * n) for n in range(9)]

VALUES_BY_LABEL = {
    "Powierzchnia": [" 48,5 m²", "9 m²", "48.555", "1,,5", "12,345", "1200 m²", "brak"],
    "Czynsz": ["650 zł", " 1\xa0200,50 zł", "1 200", "12 000 zł", "9" * 25, ""],
    "Piętro": [" parter\n", "suterena", "Parter", "poddasze", "> 10", "-1", "9" * 25],
    "Liczba pokoi": ["2", " 3 ", "dwa", "200"],
    "Liczba pięter": ["4", "04"],
    "Rok budowy": ["1975", "ok. 2020 r."],
    "Rynek": ["\xa0wtórny ", "pierwotny", " ", "x" * 21],
    "Dostępne od": ["2021-11-1", " 2021-10-01", "2021-02-30"],
    " Okna": ["plastikowe"],
    "Cena": ["1 zł"],
    "Obsługa zdalna": ["tak"],
    "": ["bez etykiety"],
}
PRICE_LABELS = [
    "450 000 zł",
    "1 250 000 ZŁ",
    "399 999,995 zł",
    "450\xa0000 zł",
    "450 000\xa0zł",
    "9 500 zł /m²",
    "5 zł",
    "9" * 20 + " zł",
    "Zapytaj o cenę",
]
BREADCRUMB_SUFFIXES = [
    *("Stare Łąki", "Zatorze", " Zatorze"),
    *("ul. Kulmowa", "Sulejów", "Prosta", "UL Długa", ""),
]
TITLES = [
    "Ładne M3",
    "M3, ul. Żółtej Łąki",
    "M3, UL.Prosta 12",
    "M3, ul. Prosta blisko metra",
    "ul. Prosta",
    "45 m²ul. Inna",
    " \xa0M2 ",
]
PARAGRAPHS = [
    "Cicho.",
    "Lokal przy ul. Jana Pawła, blisko metra.",
    "Lokal przy ul. Prostej w centrum.",
    "Adres:\xa0ul.\xa0Żółwia.",
    "Przy ULICY Jana Olbrachta, cicho.",
    "Przy ulicy Prostej w centrum.",
    "Przy ulicy cichej, obok ulicy Głośnej.",
    "Koniec ulicy " + "-" * 4000,
    "",
]


def write(data_dir: Path, seed: int) -> None:
    """Generate all input tables and write each as two Parquet files."""
    rng = Random(seed)
    history = [_generate_offer(rng, offer_id) for offer_id in range(2000, 2700)]
    tables = {
        "known_boroughs": BOROUGHS,
        "report_requests": _generate_report_requests(),
        "quote_pages": _generate_quote_pages(rng),
        "daily_quotes": _generate_daily_quotes(rng),
        "valuation_dates": [
            (
                rng.choice([*TICKERS, "NONE", None]),
                rng.choice([_random_month_boundary_date(rng)] * 9 + [None]),
            )
            for _ in range(80)
        ]
        * 2,
        "saved_searches": [
            (_build_search_url(search_id),) for search_id in [*range(24), 0, 1]
        ]
        + [(_build_search_url(0, page=7),), ("no query",)],
        "listing_pages": _generate_listing_pages(rng),
        "offer_pages": _generate_offer_pages(rng),
        "offer_extracts": _generate_extracts(rng),
        "offer_history": history
        + [{**row, "id": row["id"] + 1000} for row in history[:40]],
        "offer_staging": [
            {**_generate_offer(rng, offer_id), "upload_date": None}
            for offer_id in range(1, 9)
        ]
        + [{**row, "id": row["id"] - 1990, "rent": None} for row in history[:200]]
        + [
            _generate_offer(Random(offer_id // 2), offer_id, links=400)
            for offer_id in range(300, 400)
        ],
        "offer_batches": _generate_batches(rng),
    }
    for name, rows in tables.items():
        append_input_file(data_dir, name, rows[::2])
        append_input_file(data_dir, name, rows[1::2])


def _random_month_boundary_date(rng: Random) -> date:
    """Return a random date near a month boundary, where horizon dates are clamped."""
    month_start = date(
        rng.choice([2019, 2020, 2020, 2021]), rng.choice([1, 2, 3, 4, 6, 9]), 1
    )
    return month_start + timedelta(days=rng.randint(-3, 0))


def _make_page_row(rng: Random, url: str, html: str) -> tuple:
    fetched_at = CRAWL_START + timedelta(minutes=10 * rng.randint(0, 20))
    fetched_at += timedelta(microseconds=rng.choice([0, 0, 600_000]))
    if rng.random() < 0.04:
        return url, None, None, fetched_at
    return url, html, rng.choice([200] * 8 + [404, 429, 503, None]), fetched_at


def _generate_report_requests() -> list[tuple]:
    dates_by_ticker = {
        "HOT": ["2021-01-31", "2020-2-29", "2020-02-30", None],
        "HOT,2": ["2019-1-1"],
        "hot": ["2021-01-31"],
        "007": ["2020-03-01", "0000-01-01"],
        "Żółć S.A.": ["1500-01-01"],
        "A=B%20": ["2020-12-31"],
        "FLAT": [
            "20-01-01",
            " 2020-01-01",
            "2020-01-01\n",
            "2020-01-01T00:00",
            "2020-01",
            "",
        ],
        "NONE": ["2020-01-01"],
    }
    return [(ticker, day) for ticker, days in dates_by_ticker.items() for day in days]


def _generate_quote_pages(rng: Random) -> list[tuple]:
    cell_values = [
        "1.5",
        " 2 000 ",
        "<b>7",
        "3<!-- <td>0</td> -->",
        "0",
        "&#52;2",
        "8<br>",
    ] * 3
    cell_values += ["", "-", "1,5", "1&nbsp;000", "1e3", "NaN", "9" * 30, "5\n"]

    def generate_row() -> str:
        day = _random_month_boundary_date(rng)
        date_strings = [f"{day:%d.%m.%Y}", f"{day.day}.{day.month}.{day.year}"] * 6
        date_strings += [
            "31.02.2021",
            "1.1.21",
            f" {day:%d.%m.%Y}",
            "01.01.0000",
            "001.1.2020",
            "",
        ]
        cells = [
            rng.choice(date_strings),
            *rng.choices(cell_values, k=rng.choice([6] * 12 + [0, 7])),
        ]
        open_tag, close_tag = rng.choice(
            [("<td>", "</td>"), ("<TD title='a>b'>", "</TD >")]
        )
        extra_markup = rng.choice(["", "", "</div>", "<script>'<tr>'</script>"])
        return f"<tr>{extra_markup}{''.join(open_tag + cell + close_tag for cell in cells)}</tr>"

    table_tags = ['<table class="qTableFull">'] * 9 + ["<table class=qTableFull>"]
    pages = []
    for ticker in [*dict.fromkeys(TICKERS), "X/Y"]:
        for suffix in ("", ",2", ",14", ",15", ",1", ",02", "?print=1"):
            table_tag = rng.choice(table_tags)
            trailing_html = rng.choice(
                ["", f"</table>{table_tag}{generate_row()}</table>"]
            )
            rows = [generate_row() for _ in range(8)]
            html = f"<table>{generate_row()}</table>{table_tag}<tr><th>Data</th></tr>{''.join(rows + rows[:1])}"
            pages.append(
                _make_page_row(rng, QUOTE_URL + ticker + suffix, html + trailing_html)
            )
    return pages


def _generate_daily_quotes(rng: Random) -> list[tuple]:
    def generate_price() -> Decimal | None:
        return rng.choice(
            [None, Decimal(0), *(Decimal(n) / 16 for n in range(150, 165))]
        )

    quotes = []
    for _ in range(700):
        ticker = rng.choice(TICKERS)
        day = _random_month_boundary_date(rng)
        close = Decimal("0.5015") if ticker == "FLAT" else generate_price()
        loaded_at = rng.choice(
            [datetime(2021, 6, 1), datetime(2021, 7, 1), CRAWL_START]
        )
        if ticker == "007":
            loaded_at = datetime(day.year, day.month, day.day) + timedelta(
                rng.choice([7, 8])
            )
        volume = rng.choice([None, 0, 10])
        turnover = rng.choice([None, Decimal("1.25")])
        quotes.append(
            (
                ticker,
                day,
                generate_price(),
                generate_price(),
                generate_price(),
                close,
                volume,
                turnover,
                loaded_at,
            )
        )
    empty_ticker_quote = (
        "",
        date(2020, 5, 5),
        None,
        None,
        None,
        None,
        None,
        None,
        datetime(2020, 5, 6),
    )
    return [*quotes, *quotes[:50], empty_ticker_quote]


def _build_search_url(search_id: int, page: int = 1) -> str:
    query_params = [
        "search%5Bfilter_float_price%3Ato%5D=400000",
        "search[filter_float_price:to]=399999.99",
        "search[filter_float_price:to]=500k",
        "search[filter_float_price:to]=" + "9" * 17,
        "search[filter_float_price_per_m:to]=%38000",
        "search[filter_float_price_per_m:to]=7920.79",
        "search[filter_float_m:from]=50.5",
        "search[filter_float_m:from]=1.234",
        "search[filter_enum_rooms_num][0]=10",
        "search%5bfilter_enum_rooms_num%5d%5b12%5d=2",
        "search[filter_enum_rooms_num][1]=two",
        "locations[0][district_id]=7",
        "locations[1][district_id]=12",
        "locations[2][district_id]=999",
        "broken=%zz&bare",
    ]
    sampled_params = Random(search_id).sample(query_params, search_id % 7)
    page_params = [f"page={page}"] if page > 1 else []
    return SEARCH_URL + "&".join([*sampled_params, f"saved={search_id}", *page_params])


def _generate_listing_pages(rng: Random) -> list[tuple]:
    def generate_cards() -> str:
        templates = [
            '<div class="offer-item-details"><h3><a href="{0}">A</a></h3></div>',
            "<DIV class='wide offer-item-details'><a name=top></a><A HREF='{0}'>B</A></DIV>",
            '<div class="offer-item-details"><a>no link</a></div></section>',
            '<!-- <div class="offer-item-details"><a href="{0}">old</a></div> -->',
            '<div class="offer-item-details-x"><a href="{0}">C</a></div>',
        ]
        offer_ids = [rng.choice([0, rng.randint(0, 130)]) for _ in range(5)]
        return "".join(
            rng.choice(templates).format(f"{OFFER_URL}{n}?a&amp;b") for n in offer_ids
        )

    page_counts = {search_id: rng.randint(1, 5) for search_id in range(22)} | {0: 20}
    page_keys = [
        (search_id, page)
        for search_id, count in page_counts.items()
        for page in range(1, count + 1)
    ]
    pages = []
    for search_id, page in page_keys:
        next_page = (search_id, page + 1)
        if page == page_counts[search_id]:
            next_page = rng.choice(
                [None, None, next_page, (search_id, 1), rng.choice(page_keys)]
            )
        promoted_html = (
            f'<li class="pager-next"><a href="/early"></a></li>{generate_cards()}'
        )
        html = rng.choice([f'{promoted_html}<div class="listing-title">'] * 5 + [""])
        html += f"</div>{generate_cards()}"
        if next_page:
            href = escape(_build_search_url(*next_page))
            html += '<li class="x pager-next"><a class="on" href="#"></a>'
            html += f'<a class="" href="{href}"></li>'
        html += '<li class="pager-next"><a class="disabled" href="#"></a></li>'
        pages.append(_make_page_row(rng, _build_search_url(search_id, page), html))
    return pages


def _content(rng: Random) -> dict:
    labels = rng.choices(list(VALUES_BY_LABEL), k=rng.choice([0, 2, 3, 3, 4, 9]))
    suffixes = rng.choices(BREADCRUMB_SUFFIXES, k=rng.randint(0, 3))
    breadcrumbs = ["Start", "Lokale", "region", "Miasto", " Biwodice", *suffixes][
        rng.random() < 0.1 :
    ]
    sections = {
        "attrs": [(label, rng.choice(VALUES_BY_LABEL[label])) for label in labels],
        "price_labels": rng.choices(PRICE_LABELS, k=rng.randint(0, 3)),
        "crumbs": [*breadcrumbs, rng.choice(TITLES)],
        "paragraphs": rng.choices(PARAGRAPHS, k=rng.randint(0, 4)),
    }
    return {
        name: entries if rng.random() < 0.93 else None
        for name, entries in sections.items()
    }


def _generate_extracts(rng: Random) -> list[dict]:
    extracts = []
    for fetch_id in range(400):
        content = _content(rng)
        for name, entries in content.items():
            null_entry = (
                rng.choice([("Czynsz", None), (None, "x")]) if name == "attrs" else None
            )
            if entries and rng.random() < 0.15:
                entries[rng.randrange(len(entries))] = null_entry
        metadata = {
            "url": f"{OFFER_URL}{fetch_id % 300}",
            "run_ts": rng.choice(RUN_TIMES),
        }
        extracts.append({"fetch_id": fetch_id, **metadata, **content})
    return extracts


def _generate_offer_pages(rng: Random) -> list[tuple]:
    templates = {
        "crumbs": (
            '<ul class="breadcrumb css-1ry41wf"><li><a>none</a></li>{}</ul>',
            ['<li><a href="/">{}</a></li>'] * 8
            + ["<li><span>{}</li>", "<li><a href><span>{}</li>"],
        ),
        "price_labels": (
            '<header class="top css-jcl595"><img alt="a > b">{}</header>',
            [
                '<div class="css-1vr19r7">{}</div>',
                "<div><DIV class=css-1vr19r7>{}</div></div>",
            ],
        ),
        "attrs": (
            '<section class="section-overview"><ul><li>plan</li>{}</ul></section>'
            '<section class="section-overview"><li>Rynek: inny</li></section>',
            ["<li>{}</li>", "<LI><b>{}: more</LI>", "<li>{}<style>a:b</style></li>"],
        ),
        "paragraphs": (
            "<section class='section-description'>{}",
            ["<p>{}</p>", "<p>{}<br/>"],
        ),
    }
    pages = []
    for offer_id in range(120):
        html = '<ul class="breadcrumb menu css-1ry41wf"><li><a href="/">x</a></li></ul>'
        for name, entries in _content(rng).items():
            if entries is not None:
                section_template, item_templates = templates[name]
                texts = (
                    [":".join(entry) for entry in entries]
                    if name == "attrs"
                    else entries
                )
                rendered_items = (
                    rng.choice(item_templates).format(escape(text)) for text in texts
                )
                html += section_template.format("".join(rendered_items))
        pages.append(_make_page_row(rng, f"{OFFER_URL}{offer_id}?a&b", html))
    return pages


def _generate_offer(rng: Random, offer_id: int, links: int = 150) -> dict:
    property_id = rng.choice([0, rng.randint(1, links), rng.randint(1, links)])
    link = f"{OFFER_URL}żółty-{property_id}"
    upload_dates = [None, *RUN_TIMES, datetime(2021, 6, 2), datetime(2021, 1, 31)]
    prices = [None, 0, 40_000, 4_000_000, "399999.99"] + [
        388_000,
        400_000,
        400_000,
        500_000,
    ] * 6
    price = rng.choice(prices if rng.random() < 0.5 else prices[5:])
    surface = rng.choice(
        [None, "0", "40", "49.5", "50", "50", "50", "50.5", "50.5", "70"]
    )
    return {
        **dict.fromkeys(OFFER_VALUE_SCHEMA),
        "id": offer_id,
        "link_adress": rng.choice(
            [link] * 6 + [link.upper(), link + "  ", link + "#top"]
        ),
        "surface": surface and Decimal(surface),
        "price": None if price is None else Decimal(price),
        "rent": rng.choice([None, Decimal("650.5")]),
        "num_rooms": rng.choice([None, 2, 2, 2, 3, 10]),
        "market": rng.choice([None, "pierwotny", "wtórny"]),
        "year_built": rng.choice([None, 1930, 1975, 2005, 2021]),
        "floor_num": rng.choice([None, -1, 0, 1]),
        "num_building_floors": rng.choice([None, 4, 4]),
        "available_from": rng.choice([None, date(2021, 3, 1)]),
        "district": rng.choice(DISTRICTS),
        "borough": rng.choice([None, "", "Stare Łąki", "Nowe Łąki", "Zatorze"]),
        "street": rng.choice([None, "", "Żółwia", "ŻÓŁWIA", "Prosta", "Prosta "]),
        "offer_title": rng.choice([None, "", "Ładne M3", "ładne m3", "Dom & 'ogród'"]),
        "upload_date": rng.choice(upload_dates),
    }


def _generate_batches(rng: Random) -> list[dict]:
    edge_cases = [
        {"link_adress": None},
        {"surface": 999.995},
        {"surface": 999.994},
        {"surface": float("nan"), "rent": float("inf")},
        {"rent": 1.005},
        {"price": 400_000.004},
        {"price": 99_999_999.995},
        {"price": -0.0},
        {"price": 1e30},
        {"num_rooms": 128, "floor_num": -128, "year_built": 32768},
        {"available_from": "2021-11-1"},
        {"available_from": "2021-02-30"},
        {"available_from": ""},
        {"offer_title": "🏠" * 100},
        {"market": "x" * 20 + " "},
    ]
    rows = []
    for offer_id in range(900):
        offer = _generate_offer(rng, offer_id, links=180)
        float_fields = {
            name: float(offer[name])
            for name in offer
            if isinstance(offer[name], Decimal)
        }
        date_fields = {
            "available_from": None,
            "upload_date": rng.choice(RUN_TIMES[:1] + RUN_TIMES[5:]),
        }
        rows.append(
            {
                **offer,
                **float_fields,
                **date_fields,
                **rng.choice(edge_cases + [{}] * 60),
            }
        )
    subsecond_run_ts = RUN_TIMES[6] + timedelta(seconds=0.5)
    null_link_row = {**rows[0], "link_adress": None, "upload_date": subsecond_run_ts}
    return [*rows, *rows[:60], null_link_row]
