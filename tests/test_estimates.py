"""Test sketches against exact results, models against holdout rows, and keyword suggestions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from careatlas.operators import prediction, sketches, suggestions, typology
from careatlas.operators.cleaning import with_group
from careatlas.queries import estimates
from careatlas.queries import sql_fragments as sql
from careatlas.queries.labels import suggest_keyword_rules
from careatlas.rules import ACTIVITY_RULES, EQUIPMENT_RULES, FACILITY_RULES
from careatlas.schemas import EQUIPMENT, FACILITIES
from careatlas.session import materialized
from careatlas.sources.tables import read_input
from tests.support import bag, build_curation, extract, run_sql, collect_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        f"""{sql.CURATED_CTES}
        SELECT coalesce(departement, 'ALL'), groupe_equipement, count(*), count(DISTINCT nofinesset),
            count(DISTINCT {sql.zero_pad("nofinessej_y", 9)})
        FROM equipment GROUP BY groupe_equipement, ROLLUP (departement)""",
        data_dir,
    )
    expected = bag(tuple(row.values()) for row in exact_counts.to_pylist())
    for actual_row, expected_row in zip(
        bag(estimates.approx_equipment_providers(spark, data_dir)),
        expected,
        strict=True,
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.05, abs=2)


def test_approx_distinct_counts_handle_null_entities_and_facilities_in_two_departments(
    spark,
):
    facilities_df = spark.range(200_000).selectExpr(
        "string(id div 2) AS nofinesset",
        "if(id % 2 = 0, '31', '34') AS departement",
        *[
            f"string(NULL) AS {name}"
            for name in ("commune", "libcategetab", "coordxet", "coordyet", "libde")
        ],
    )
    registry = (
        build_curation(spark)
        .with_extract(FACILITIES, facilities_df)
        .with_extract(EQUIPMENT, facilities_df.drop("departement"))
    )
    approx_count = pytest.approx(100_000, rel=0.05)
    assert bag(sketches.estimate_equipment_providers(registry)) == [
        ("31", "Autres", 100_000, approx_count, 0),
        ("34", "Autres", 100_000, approx_count, 0),
        ("ALL", "Autres", 200_000, approx_count, 0),
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    equipment_pdf = run_sql(
        f"{sql.CURATED_CTES} SELECT * FROM equipment WHERE capinstot IS NOT NULL",
        data_dir,
    ).to_pandas()
    capacities_by_group = dict(
        iter(equipment_pdf.groupby(["departement", "groupe_equipement"])["capinstot"])
    )
    actual = estimates.approx_capacity_quantiles(spark, data_dir).collect()
    assert len(actual) == len(capacities_by_group)
    for row in actual:
        values = capacities_by_group[row.departement, row.groupe_equipement]
        assert (row.nb, row.min_capacity, row.max_capacity) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert (values == estimate).any()
            assert (values <= estimate).sum() >= (quantile - 0.005) * row.nb - 1
            assert (values < estimate).sum() <= (quantile + 0.005) * row.nb + 1


@pytest.mark.parametrize(("nb_words", "lessons"), [(70_000, 1), (1000, 4)])
def test_classifier_learns_all_predictive_words_regardless_of_vocabulary_size_or_frequency(
    spark, nb_words, lessons
):
    facilities_df = spark.range(nb_words * (lessons + 1)).selectExpr(
        f"if(id < {nb_words}, '0', '1') AS nofinesset",
        f"concat('Centre w', id % {nb_words}) AS rs",
        "string(NULL) AS rslongue",
        "string(id % 4) AS libcategagretab",
    )
    accuracy_df = prediction.category_accuracy(
        prediction.with_predicted_category(facilities_df)
    )
    assert collect_tuples(accuracy_df) == [(nb_words * lessons, nb_words, 1.0, 0.25)]


def test_scoring_scales_out_with_bounded_task_size(spark, either_size, monkeypatch):
    facilities_df = spark.range(8000).selectExpr(
        "'1' AS nofinesset",
        "concat('w', id) AS rs",
        "'Centre' AS rslongue",
        "string(id % 10) AS libcategagretab",
    )
    names_per_task = []

    def materialize_and_record_task_sizes(df):
        materialized_df = materialized(df)
        if "predicted" in df.columns:
            names_per_task.extend(
                size
                for (size,) in collect_tuples(
                    materialized_df.groupBy("_metadata.file_path").count(), "count"
                )
            )
        return materialized_df

    monkeypatch.setattr(prediction, "materialized", materialize_and_record_task_sizes)
    monkeypatch.setattr(prediction, "_SCORE_BYTES_PER_TASK", 500_000, raising=False)
    assert (
        prediction.with_predicted_category(facilities_df)
        .where("predicted = libcategagretab")
        .count()
        == 8000
    )
    assert sum(names_per_task) == 8000 and max(names_per_task) < 600


@pytest.mark.parametrize(
    ("predict", "source", "target", "learned"),
    [
        (prediction.with_predicted_category, FACILITIES, "libcategagretab", "7"),
        (prediction.with_predicted_capacity, EQUIPMENT, "capinstot", pytest.approx(7)),
    ],
)
def test_holdout_rows_are_excluded_from_training(
    spark, predict, source, target, learned
):
    holdout_rows = [
        {"nofinesset": key, "rs": "x", "libde": "x", target: "900"}
        for key in ("10", "15")
    ] * 9
    assert (
        collect_tuples(
            predict(extract(spark, source, holdout_rows)), "held_out", "predicted"
        )
        == [(True, None)] * 18
    )
    predictions_df = predict(
        extract(
            spark,
            source,
            [*holdout_rows, {target: "7"}, {"rs": "unseen", "libde": "unseen"}],
        )
    )
    assert collect_tuples(predictions_df, "predicted") == [(learned,)] * 20


def test_commune_clusters_are_compact_and_converged(spark, sample_dir):
    facilities_pdf = run_sql(
        f"{sql.CURATED_CTES} SELECT code_insee, groupe FROM facilities", sample_dir
    ).to_pandas()
    counts = facilities_pdf.value_counts().unstack(fill_value=0)
    clustered_pdf = (
        estimates.cluster_commune_profiles(spark, sample_dir)
        .toPandas()
        .set_index("code_insee")
    )
    assert clustered_pdf.nb_etablissements.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    clusters = clustered_pdf.cluster[counts.index].to_numpy()
    assert set(clusters) == set(range(6))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_squared_distances = squared_distances[np.arange(len(profiles)), clusters]
    assert (
        assigned_squared_distances <= squared_distances.min(axis=1) + 1e-12
    ).mean() >= 0.95
    assert (
        assigned_squared_distances.sum()
        <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("nb_profiles", [1, 3, 6, 7])
def test_cluster_count_equals_distinct_profile_count_up_to_k(spark, nb_profiles):
    categories = [words[0] for words in FACILITY_RULES.keywords.values()][:nb_profiles]
    facilities = [
        {"departement": "31", "commune": str(n), "libcategetab": label}
        for n, label in enumerate(categories * 2)
    ]
    clusters = [
        cluster
        for _, _, cluster in bag(
            typology.cluster_communes(build_curation(spark, facilities=facilities))
        )
    ]
    assert set(clusters) == set(range(min(nb_profiles, 6)))
    assert clusters[:nb_profiles] == clusters[nb_profiles:]


def test_keywords_are_suggested_from_rules_and_correctly_classified_labels(spark):
    label_counts = {
        "Ecoles rurales": 3,
        "Pharmacies rurales et officine": 3,
        "Blanchisserie": 8,
        "Grande blanchisserie": 1,
        "Écoles rurales": 6,
        "Maisons  relais": 5,
        "Bureau (C.P.T.S.)": 4,
        "Officine mobile": 3,
        "Foyer de famille": 2,
        "Colis alimentaire": 1,
    }
    df = extract(
        spark,
        FACILITIES,
        [
            {"libcategetab": label}
            for label, count in label_counts.items()
            for _ in range(count)
        ],
    )
    diagnosed_df = suggestions.diagnosed_labels(df, FACILITY_RULES).withColumn(
        "source", lit("facilities")
    )
    actual = collect_tuples(
        suggestions.suggest_keywords(diagnosed_df),
        "issue",
        "keyword",
        "suggested_group",
        "basis",
        "nb_rows",
    )
    assert actual == [
        ("unmatched", "blanchisserie", "blanchisserie", "new_group", 9),
        ("unmatched", "écoles", "Ecoles", "spelling", 6),
        ("unmatched", "maisons  relais", "Social / Hébergement", "spelling", 5),
        ("unmatched", "c.p.t.s", "Coordination / Administration", "spelling", 4),
        ("unmatched", "officine", "Soins de ville", "shared_word", 3),
        ("accidental", "foyer", "Social / Hébergement", "rule_order", 2),
        ("accidental", "colis", "colis", "new_group", 1),
    ]


def test_sample_data_yields_suggestions_for_every_source(spark, sample_dir):
    actual = collect_tuples(
        suggest_keyword_rules(spark, sample_dir), "source", "keyword", "suggested_group"
    )
    assert {source for source, _, _ in actual} == {
        "facilities",
        "equipment",
        "activities",
    }
    assert ("activities", "medecine", "Médecine") in actual
    assert not [keyword for _, keyword, _ in actual if keyword == "dentraide"]


def get_keyword_suggestions(df, rules):
    return suggestions.suggest_keywords(
        suggestions.diagnosed_labels(df, rules).withColumn("source", lit("any"))
    )


def test_suggestions_cover_short_elided_and_wordless_labels_and_reclassify_when_applied(
    spark,
):
    expected_groups = {
        "SAMU": "samu",
        "Club d’entraide": "entraide",
        "Colis alimentaires": "colis",
        "115": "115",
        " ": "Autres",
        "IME du Lac": "Enfance",
    }
    df = extract(spark, EQUIPMENT, [{"libde": label} for label in expected_groups])
    suggestions_df = get_keyword_suggestions(df, EQUIPMENT_RULES)
    assert dict(collect_tuples(suggestions_df, "keyword", "basis")) == {
        **dict.fromkeys(["samu", "entraide", "colis"], "new_group"),
        "115": "whole_label",
        None: "no_keyword",
    }
    updated_rules = suggestions.apply_suggestions(
        EQUIPMENT_RULES, suggestions_df.collect()
    )
    assert (
        dict(
            collect_tuples(with_group(df, updated_rules), "libde", "groupe_equipement")
        )
        == expected_groups
    )


def test_inserting_keyword_before_another_rule_preserves_priority_of_other_keywords(
    spark,
):
    rules = FACILITY_RULES.extended(
        {"Social / Hébergement": ["foyer de famille"]}, before="Médico-social handicap"
    )
    expected_groups = {
        "Foyer de famille": "Social / Hébergement",
        "Foyer de vie": "Médico-social handicap",
    }
    df = extract(
        spark, FACILITIES, [{"libcategetab": label} for label in expected_groups]
    )
    assert (
        dict(collect_tuples(with_group(df, rules), "libcategetab", "groupe"))
        == expected_groups
    )


@pytest.mark.parametrize(
    ("source", "rules"),
    [
        ("facilities", FACILITY_RULES),
        ("equipment", EQUIPMENT_RULES),
        ("activities", ACTIVITY_RULES),
    ],
)
def test_suggestions_cover_every_row_with_an_issue(spark, sample_dir, source, rules):
    df = read_input(spark, sample_dir, f"raw_{source}")
    issues_df = suggestions.diagnosed_labels(df, rules).dropna(subset="issue")
    assert (
        get_keyword_suggestions(df, rules).agg(F.sum("nb_rows")).first()
        == issues_df.agg(F.sum("nb")).first()
    )
