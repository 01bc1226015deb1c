"""Tests with hand-computed results and hard-coded rules, to catch bugs shared with the reference SQL."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from careatlas.functions.delimited import MISSING_TOKENS
from careatlas.operators import access, changes, landing, quality
from careatlas.rules import ACTIVITY_RULES, EQUIPMENT_RULES, FACILITY_RULES
from careatlas.schemas import FACILITY_UPDATE_SCHEMA
from careatlas.sources.tables import create_literal_table
from tests.support import bag, build_curation, extract, collect_tuples

# One rule per line, as "group: keywords". Keywords containing another keyword of the same rule are redundant and omitted.
FACILITY_KEYWORDS = """
    Hopitaux cliniques: hospital, clinique, soins, dialyse, ssr, had, cancer
    Médico-social handicap: handicap, ime, itep, mas, fam, esat, sensoriel, e.s.a.t., i.m.e., i.t.e.p., m.a.s., \
        s.a.v.s., c.a.m.s.p., foyer de vie, entreprise adaptée, institut d'éducation motrice, \
        service mandataire judiciaire à la protection des majeurs
    Personnes âgées: ehpa, autonomie, personnes âgées, personnes agées, longue durée
    Social / Hébergement: chrs, casa, c.a.d.a, hébergement, foyer, maison relais
    Soins de ville: pharmacie, centre de santé, maison de santé, laboratoire, c.m.p., cabinet, infirmier, \
        kinésithérapeute, dentiste, opticien, structure dispensatrice à domicile d'oxygène à usage médical
    Prévention / Santé publique: prévention, vaccination, dépistage, csapa, caarud
    Enfance / Protection: enfance, camsp, aemo, aed, pouponnière, maison d'enfants, educative, \
        protection maternelle et infantile, protection infantile, p.m.i., pmi
    Coordination / Administration: cpts, mdph, coordination, groupement
    Centres d'accueil: accueil
    Ecoles: ecoles
"""
EQUIPMENT_KEYWORDS = """
    Personnes âgées: ehpad, personnes agees, maison de retraite
    Enfance: ime, itep, sessad, enfance, enfant, educatif, pedagogique, cmpp, scolarisation
    Handicap: handicap, adapte
    Aide et soins à domicile: a domicile
    Aide psychologique: psy
    Hébergement: hebergement, maison relais, pension de famille, accueil temporaire
    Social: social, intervention educative, club prevention
    Réinsertion et adaptation: reinsertion, adaptation, rehabilitation, protection des majeurs
    Aidants: aidant
    Cure: cure
"""
ACTIVITY_KEYWORDS = """
    Greffe: greffe
    Soins de suite: soins de suite
    Chirurgie: chirurgie
    Médecine d'urgence: médecine d'urgence
    Médecine: médecine
    Psychiatrie: psychiatrie
    AMP DPN: amp dpn
    Cancer: cancer
    Gynécologie: gynécologie
    Soins de longue durée: soins de longue durée
    Insuffisance rénale: insuffisance rénale
    Examen génétique: examen des caractéristiques génétiques
"""


def day(day_of_month):
    return datetime(2025, 1, day_of_month, tzinfo=UTC)


@pytest.mark.parametrize(
    ("rules", "written"),
    [
        (FACILITY_RULES, FACILITY_KEYWORDS),
        (EQUIPMENT_RULES, EQUIPMENT_KEYWORDS),
        (ACTIVITY_RULES, ACTIVITY_KEYWORDS),
    ],
    ids=["facilities", "equipment", "activities"],
)
def test_keyword_rules_match_published_rules(rules, written):
    expected_rules = [line.strip().split(": ") for line in written.strip().splitlines()]
    effective_rules = [
        (name, {w for w in words if sum(other in w for other in words) == 1})
        for name, words in rules.ordered
    ]
    assert effective_rules == [
        (group, set(map(str.strip, words.split(","))))
        for group, words in expected_rules
    ]


def test_missing_value_tokens_match_standard_na_values():
    expected = "|NA|N/A|n/a|<NA>|#NA|#N/A|#N/A N/A|NULL|null|None|NaN|nan|-NaN|-nan|1.#IND|-1.#IND|1.#QNAN|-1.#QNAN"
    assert sorted(MISSING_TOKENS) == sorted(expected.split("|"))


def test_sender_scorecard_counts_valid_late_short_and_missing_files(spark):
    manifest_rows = [(file_id, 7, day(10), 2) for file_id in range(4)]
    landed_rows = [
        (0, day(10), "h\n1\n2"),
        (1, day(11), "h\n1\n2"),
        (2, day(9), "h\n1\n"),
        (9, day(9), "unasked"),
    ]
    manifest_df = create_literal_table(
        spark,
        manifest_rows,
        "file_id long, sender_id long, due_at timestamp, min_rows long",
    )
    landed_df = create_literal_table(
        spark, landed_rows, "file_id long, landed_at timestamp, content string"
    )
    assert collect_tuples(landing.build_sender_scorecards(manifest_df, landed_df)) == [
        (7, 4, 1, 1, 1, 0.25)
    ]


def test_record_conflicts_distinguish_nulls_from_conflicting_values(spark):
    records = [
        ("1", "A", "Rue", "x"),
        ("1", "B", None, "x"),
        ("2", "C", "Rue", "x"),
        (None, "D", None, None),
    ] * 2
    df = create_literal_table(
        spark, records, "nofinesset string, rs string, voie string, commune string"
    )
    conflicts_df = quality.find_record_conflicts(df, ["rs", "voie", "commune"])
    assert bag(conflicts_df) == [("1", "rs", 2, False), ("1", "voie", 2, True)]


def test_legal_entity_mismatches_ignore_zero_padding_and_nulls(spark):
    equipment_rows = [("000000005", "1"), (None, "2"), ("6", "10"), ("000000006", "20")]
    registry = build_curation(
        spark,
        facilities=[{"nofinesset": "1", "nofinessej": "5", "departement": "31"}],
        equipment=[
            {"nofinesset": "1", "nofinessej": entity, "capinstot": capacity}
            for entity, capacity in equipment_rows
        ],
    )
    mismatches_df = quality.find_legal_entity_mismatches(registry.equipment)
    assert collect_tuples(mismatches_df) == [
        ("000000001", "000000005", "000000006", 2, 30.0)
    ]


def test_facility_history_uses_event_time_not_arrival_order(spark):
    updates = [
        (1, day(5), False, "Overruled"),
        (2, day(5), True, "Closed"),
        (3, day(1), None, "First"),
        (4, None),
    ]
    records = [
        dict(zip(("update_id", "changed_at", "closed", "rs"), row), nofinesset="1")
        for row in updates * 2
    ]
    rows = [
        [record.get(name) for name in FACILITY_UPDATE_SCHEMA.names]
        for record in records
    ]
    history_df = changes.build_facility_history(
        create_literal_table(spark, rows, FACILITY_UPDATE_SCHEMA)
    )
    periods_df = history_df.selectExpr(
        "rs", "closed", "day(valid_from) AS first_day", "day(valid_to) AS end_day"
    )
    assert bag(periods_df) == [("Closed", True, 5, None), ("First", False, 1, 5)]


def test_capacity_is_shared_between_communes_within_radius(spark):
    # The facility is at the projection origin, 46.5° N 3° E. A hundredth of a degree of latitude is 1.1 km.
    facility = {
        "nofinesset": "1",
        "departement": "31",
        "coordxet": "700000",
        "coordyet": "6600000",
    }
    commune_rows = [
        ("31001", "1000", "46.5"),
        ("31002", "3000", "46.55"),
        ("31003", "500", "46.7"),
    ]
    columns = ("code_insee", "population", "latitude_centre")
    registry = build_curation(
        spark,
        facilities=[facility],
        equipment=[{"nofinesset": "1", "libde": "EHPAD", "capinstot": "40"}],
        communes=[
            dict(zip(columns, row), longitude_centre="3") for row in commune_rows
        ],
    )
    result_df = access.compute_capacity_accessibility(
        registry, registry.communes, "Personnes âgées", radius_km=10
    )
    assert bag(result_df, "code_insee", "places_pour_100000") == [
        ("31001", 1000.0),
        ("31002", 1000.0),
        ("31003", 0.0),
    ]
