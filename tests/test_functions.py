"""Test column expressions against hardcoded cases and Python's string functions."""

from __future__ import annotations

import math
import sys
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from careatlas.functions import codes, geo, numbers, text
from careatlas.functions.keywords import group_of, matching_groups
from careatlas.rules import (
    ACTIVITY_RULES,
    EQUIPMENT_RULES,
    FACILITY_RULES,
    LEGACY_EQUIPMENT_RULES,
    OTHER_GROUP,
    RuleSet,
)
from careatlas.sources.tables import create_literal_table
from tests.support import collect_tuples

batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, values):
    df = create_literal_table(spark, [(value,) for value in values], "value string")
    return df.select(expression).toArrow().column(0).to_pylist()


def assert_cases(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def python_fold(value):
    return " ".join(
        unicodedata.normalize("NFKD", value)
        .encode("ascii", "ignore")
        .decode()
        .lower()
        .split()
    )


@batch_settings
@given(st.lists(st.text("+-09A é\N{GRINNING FACE}", max_size=12), min_size=30))
def test_pad_id_matches_zfill(spark, values):
    assert evaluate_expression(spark, codes.pad_id("value"), values) == [
        value.zfill(9) for value in values
    ]


def test_pad_id_accepts_numeric_ids(spark):
    ids_df = create_literal_table(spark, [(10001246,), (9999999,), (None,)], "id long")
    assert collect_tuples(ids_df.select(codes.pad_id("id").alias("id"))) == [
        ("010001246",),
        ("009999999",),
        (None,),
    ]


def test_department_code_normalization(spark):
    cases = {
        "9": "09",
        " 9\t": "09",
        "\xa031": "31",
        "066": "06",
        "971": "97",
        "2A": "2A",
        " ": "00",
        None: None,
    }
    assert_cases(spark, codes.department_code("value"), cases)


def test_number_parsing(spark):
    valid = {
        "12": 12.0,
        " 12.0\n": 12.0,
        "+8": 8.0,
        "-1": -1.0,
        ".5": 0.5,
        "5.": 5.0,
        "1E2": 100.0,
    }
    invalid = [
        "",
        ".",
        "1,5",
        "1 200",
        "1d",
        "1f",
        "0x10",
        "NaN",
        "inf",
        "1e999",
        "\xa01",
        "١٢",
        None,
    ]
    assert_cases(spark, numbers.number("value"), valid | dict.fromkeys(invalid))


def test_integer_parsing_is_exact_across_64_bit_range(spark):
    valid = {
        "555.0": 555,
        "1e2": 100,
        "\t7 ": 7,
        "-0.0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    valid |= {
        "0e-999999999": 0,
        ".000": 0,
        "1200e-2": 12,
        "0.012E+3": 12,
        " 5. ": 5,
        "1." + "0" * 40: 1,
    }
    invalid = [
        "12.5",
        "0.5",
        str(2**63),
        "9007199254740993.5",
        "1e-300",
        "1e300",
        "n/c",
        None,
    ]
    invalid += ["1e-400", "1.00000000000000000001", "1201e-2", "1e999999999999"]
    assert_cases(spark, numbers.whole_number("value"), valid | dict.fromkeys(invalid))


def test_iso_date_parsing(spark):
    valid = {
        "2028-02-29": date(2028, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        "2026-02-30",
        "2027-1-5",
        "05/01/2027",
        "0000-01-01",
        "2026-01-01 ",
        "2026-01-01\n",
        None,
    ]
    assert_cases(spark, numbers.iso_date("value"), valid | dict.fromkeys(invalid))


def test_ratio_rounds_half_up(spark):
    df = create_literal_table(
        spark, [(201, 20_000_000), (1, 3), (1, 0), (1, None)], "nb long, total long"
    )
    ratios_df = df.select(
        numbers.rounded_ratio("nb", "total", 100_000, 2).alias("ratio")
    )
    assert collect_tuples(ratios_df) == [(1.01,), (33333.33,), (None,), (None,)]


def test_blank_to_null_strips_all_unicode_whitespace(spark):
    spaces = [
        c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
    ]
    cases = {f"{space}a{space}b{space}": f"a{space}b" for space in spaces}
    assert_cases(
        spark,
        text.blank_to_null("value"),
        cases | {"".join(spaces): None, "\x1c": "\x1c", None: None},
    )


def test_ascii_folding_examples(spark):
    cases = {
        "  Personnes   ÂGÉES ": "personnes agees",
        "Œuvre d’été": "uvre dete",
        "ﬁn": "fin",
        "a ’ b": "a b",
    }
    assert_cases(spark, text.folded("value"), cases | {None: ""})


def test_ascii_folding_matches_nfkd_for_all_decomposable_characters(spark):
    characters = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if c < "Ā" or unicodedata.decomposition(c)
    ]
    values = [
        template.format(c) for c in characters for template in ("{}", "A{0}b {0} ")
    ]
    assert evaluate_expression(spark, text.folded("value"), values) == list(
        map(python_fold, values)
    )


@batch_settings
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \t\x1c¨½ﬃÉ’")),
        min_size=30,
    )
)
def test_ascii_folding_matches_nfkd_for_arbitrary_text(spark, values):
    assert evaluate_expression(spark, text.folded("value"), values) == list(
        map(python_fold, values)
    )


@pytest.mark.parametrize(
    ("pattern", "cases"),
    [
        ("PHARMA", {"La pharmacie": True, "Phare": False, None: None}),
        (
            "ph_rm",
            {
                "Pharmacie": True,
                "ph\nrm": True,
                "ph\N{GRINNING FACE}rm": True,
                "phrm": False,
            },
        ),
        ("école", {"École": False, "éCOLE": True}),
        ("a\\%", {"a\\b": True, "a%": False}),
        ("(m.", {"(M.A.S.)": True, "(MAS)": False}),
        ("%", {"": True}),
    ],
)
def test_search_patterns(spark, pattern, cases):
    assert_cases(spark, text.contains_pattern("value", lit(pattern)), cases)


@pytest.mark.parametrize(
    ("rules", "cases"),
    [
        (
            FACILITY_RULES,
            {
                "Etablissement de Soins Longue Durée": "Hopitaux cliniques",
                "Maison Relais - Pension de Famille": "Médico-social handicap",
                "PRÉVENTION": "Prévention / Santé publique",
                "Ecoles sanitaires": "Ecoles",
                "Écoles sanitaires": OTHER_GROUP,
                "Maison médicale de garde (MMG)": OTHER_GROUP,
                None: OTHER_GROUP,
            },
        ),
        (
            EQUIPMENT_RULES,
            {
                "Accueil pour Personnes  Âgées": "Personnes âgées",
                "Aide alimentaire": "Enfance",
                "Intervention éducative": "Social",
                "Maisons relais": OTHER_GROUP,
                None: OTHER_GROUP,
            },
        ),
        (
            LEGACY_EQUIPMENT_RULES,
            {"Intervention éducative": "Enfance", "Maisons relais": "Hébergement"},
        ),
        (
            ACTIVITY_RULES,
            {
                "Chirurgie du cancer": "Chirurgie",
                "MÉDECINE D'URGENCE": "Médecine d'urgence",
                "Médecine d’urgence": "Médecine",
                "Medecine": OTHER_GROUP,
            },
        ),
    ],
)
def test_classification_uses_first_rule_with_substring_match(spark, rules, cases):
    assert_cases(spark, group_of("value", rules), cases)


@pytest.mark.parametrize("rules", [FACILITY_RULES, EQUIPMENT_RULES, ACTIVITY_RULES])
def test_keyword_matching_agrees_with_python(spark, rules):
    keywords = [word for words in rules.keywords.values() for word in words]
    non_ascii_uppercase = str.maketrans({"k": "\N{KELVIN SIGN}", "i": "İ"})
    labels = [
        transform(word)
        for word in keywords
        for transform in (str, str.upper, lambda w: w.translate(non_ascii_uppercase))
    ]
    normalize = python_fold if rules.fold else str.lower
    expected = [
        [
            group
            for group, words in rules.keywords.items()
            if any(word in normalize(label) for word in words)
        ]
        for label in labels
    ]
    assert (
        evaluate_expression(spark, matching_groups("value", rules), labels) == expected
    )


def test_rules_can_be_extended(spark):
    rules = RuleSet("value", "group", {"A": ["x"]}).extended({"B": ["ø"], "A": ["y"]})
    assert rules.groups == ["A", "B", OTHER_GROUP]
    assert_cases(
        spark, group_of("value", rules), {"ØY": "A", "Ø": "B", "z": OTHER_GROUP}
    )


def convert_to_lon_lat(spark, points):
    longitude, latitude = geo.to_degrees("x", "y")
    df = create_literal_table(spark, points, "x double, y double")
    return collect_tuples(
        df.select(longitude.alias("longitude"), latitude.alias("latitude"))
    )


def test_reprojection_of_known_points(spark):
    origin, city, unknown = convert_to_lon_lat(
        spark, [(700000.0, 6600000.0), (574960.0, 6277723.0), (574960.0, 0.0)]
    )
    assert origin == pytest.approx((3, 46.5), abs=1e-9)
    assert city == pytest.approx((1.452121, 43.587535), abs=1e-6)
    assert unknown == (None, None)


def test_reprojection_round_trips_with_published_lambert_93_constants(spark):
    def project_to_lambert_93(longitude, latitude):
        e = geo.LAMBERT_93.eccentricity
        sin_latitude = math.sin(math.radians(latitude))
        isometric_latitude = math.log(
            math.tan(math.radians(45 + latitude / 2))
            * ((1 - e * sin_latitude) / (1 + e * sin_latitude)) ** (e / 2)
        )
        radius = 11754255.426096 * math.exp(-0.725607765053267 * isometric_latitude)
        angle = 0.725607765053267 * math.radians(longitude - 3)
        return 700000 + radius * math.sin(angle), 12655612.049876 - radius * math.cos(
            angle
        )

    grid = [
        (longitude, latitude)
        for longitude in range(-170, 180, 17)
        for latitude in range(-40, 90, 7)
    ]
    for actual, point in zip(
        convert_to_lon_lat(spark, [project_to_lambert_93(*point) for point in grid]),
        grid,
    ):
        assert actual == pytest.approx(point, abs=1e-9)


def test_latitude_just_below_six_decimal_rounding_boundary_rounds_down(spark):
    ((_, latitude),) = convert_to_lon_lat(spark, [(644966.1, 6243824.8)])
    assert f"{latitude:.6f}" == "43.291467"


def test_great_circle_distances(spark):
    pairs = [
        (0.0, 0.0, 0.0, 1.0),
        (10.0, 20.0, -10.0, -160.0),
        (43.0, 1.0, 43.0, 1.0),
        (None, 1.0, 2.0, 3.0),
    ]
    df = create_literal_table(spark, pairs, "a double, b double, c double, d double")
    actual = [
        km
        for (km,) in collect_tuples(
            df.select(geo.distance_km("a", "b", "c", "d").alias("km"))
        )
    ]
    assert actual == [
        pytest.approx(6371 * math.pi / 180),
        pytest.approx(6371 * math.pi),
        0.0,
        None,
    ]
