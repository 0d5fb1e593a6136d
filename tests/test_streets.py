from pricetrail.operators.places import canonicalize_streets
from pricetrail.plans.market.identity import street_name_unification
from tests.support import create_dataframe, collect_dicts, stored, to_sorted_tuples


def test_spelling_variants_map_to_canonical_street_name(spark):
    variants = {
        "Prosta": [
            "Prosta",
            "Prostej",
            "PROSTEJ 12",
            "ul. Prosta 3a/7",
            " prosta",
            "Prostą",
        ],
        "Długa": ["Długiej", "Ulica Długa"],
        "Żółwia": ["ŻÓŁWIA"],
        "Złotej Rybki": [
            "Złotej Rybki",
            "ZŁOTEJ RYBKI",
            "Złotej  Rybki 12",
            "Zł. Rybki",
        ],
        "Zimnej Rybki": ["Zimnej Rybki"],
        "Z. Rybki": ["Z. Rybki"],
        "Aleja Lipowa": ["Aleja Lipowa", "al. Lipowa", "al.Lipowa 1"],
        "Marszałkowska Dolna": [
            "Marszałkowska Dolna",
            "Marszałk. Dolna",
            "Marsza. Dolna",
        ],
        "3 Maja": ["3 Maja", "3 Maja 5"],
    }
    expected = [
        ("Wola", spelling, name) for name in variants for spelling in variants[name]
    ]
    expected.append(("Ochota", "Zł. Rybki", "Zł. Rybki"))
    rows = [row[:2] for row in expected] + [
        ("Wola", ""),
        ("Wola", None),
        (None, "Prosta"),
    ]
    canonical_df = canonicalize_streets(
        create_dataframe(spark, {"district": "string", "street": "string"}, rows)
    )
    assert to_sorted_tuples(
        canonical_df, "district", "street", "street_name"
    ) == sorted(expected)


def test_each_input_spelling_is_mapped_exactly_once(spark, data_dir):
    rows = collect_dicts(street_name_unification(spark, data_dir))
    keys = [
        (row["district"], row["street"]) for row in stored(data_dir, "offer_history")
    ]
    keys = [
        (district, street)
        for district, street in keys
        if street and district is not None
    ]
    assert sorted((row["district"], row["street"]) for row in rows) == sorted(set(keys))
    assert sum(row["row_count"] for row in rows) == len(keys)
    names = {row["street_name"] for row in rows}
    assert not any(
        name.isupper() or name[-1].isdigit() or name.endswith("ej") for name in names
    )
