"""Tests validating the models against NumPy reference implementations, invariants or held-out data."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest

from starloom.operators.regression import fit_logistic
from starloom.operators.segments import segment_patterns
from starloom.plans.places import matcher
from starloom.plans.questionnaire import models, topics
from starloom.plans.questionnaire.items import item_association_rules
from starloom.sources import layout
from starloom.sources.layout import (
    AGE_BAND,
    MULTI_SELECT_COLUMNS,
    RESPONSE_ID,
    SAW_DISCRIMINATION,
    SINGLE_CHOICE_COLUMNS,
)
from starloom.sources.seeds import create_seed_table
from tests.landing_data import response, write_landing
from tests.support import (
    assert_same_rows,
    to_multiset,
    query,
    collect_rows,
    create_isolated_session,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def read_responses(source_dir: str) -> pd.DataFrame:
    return query(source_dir, "FROM lt_sondaggio").to_pandas().set_index(RESPONSE_ID)


def normalize_answers(responses: pd.DataFrame, columns) -> pd.DataFrame:
    return (
        responses[list(columns)]
        .fillna("")
        .map(lambda answer: answer.strip(" ").lower())
    )


@pytest.mark.parametrize(
    "job",
    [
        item_association_rules,
        matcher.place_matcher_model,
        models.raking_weights,
        models.respondent_segments,
        models.workplace_risk_model,
        topics.free_text_item_topics,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_association_rules_match_brute_force(spark, source_dir):
    support: Counter = Counter()
    for answers in (
        read_responses(source_dir)[list(MULTI_SELECT_COLUMNS)]
        .fillna("")
        .itertuples(index=False)
    ):
        tokens = [
            (prefix, token.strip(" ").lower())
            for prefix, text in zip("dv", answers)
            for token in text.split(",")
        ]
        if items := sorted({f"{prefix}:{token}" for prefix, token in tokens if token}):
            support.update(
                subset
                for size in range(len(items) + 1)
                for subset in combinations(items, size)
            )
    expected, total = [], support[()]
    for items, support_count in support.items():
        for consequent in items:
            antecedent = tuple(item for item in items if item != consequent)
            if (
                antecedent
                and support_count * 100 >= total
                and support_count * 2 >= support[antecedent]
            ):
                confidence = support_count / support[antecedent]
                expected.append(
                    (
                        ",".join(antecedent),
                        consequent,
                        support_count,
                        confidence,
                        confidence * total / support[(consequent,)],
                    )
                )
    assert expected
    assert_same_rows(collect_rows(item_association_rules(spark, source_dir)), expected)


def test_raking_weights_match_row_level_reference(spark, source_dir):
    sql = """WITH targets AS (
                 SELECT territorio, sesso, eta, max(osservazione) AS n FROM lt_popolazione
                 WHERE time_period = 2024 AND osservazione > 0 GROUP BY ALL)
             SELECT s.sesso, a.eta, provincia, s.n AS sesso_n, a.n AS eta_n, p.n AS provincia_n
             FROM lt_sondaggio
             JOIN (SELECT lower(provincia) AS typed, min(provincia) AS provincia FROM province_italiane GROUP BY 1)
                 ON typed = lower(trim(provincia_domicilio, ' '))
             JOIN targets AS s ON (s.territorio, s.eta) = ('Italia', 'Totale')
                 AND s.sesso = CASE genere WHEN 'Donna' THEN 'Femmine' WHEN 'Uomo' THEN 'Maschi' END
             JOIN targets AS a ON (a.territorio, a.sesso) = ('Italia', 'Totale') AND a.eta = fascia_eta
             JOIN targets AS p ON (p.sesso, p.eta) = ('Totale', 'Totale') AND p.territorio = provincia
             WHERE fascia_eta <> 'Totale'"""
    responses = query(source_dir, sql).to_pandas().assign(weight=1.0)
    margins = ["sesso", "eta", "provincia"]
    for margin in margins * 20:
        target = (
            responses[f"{margin}_n"]
            / responses.groupby(margin)[f"{margin}_n"].first().sum()
            * len(responses)
        )
        responses["weight"] *= target / responses.groupby(margin)["weight"].transform(
            "sum"
        )
    expected = responses.groupby(margins)["weight"].agg(["size", "first"]).reset_index()
    assert len(expected) > 4
    assert_same_rows(
        collect_rows(models.raking_weights(spark, source_dir)),
        list(expected.itertuples(False, None)),
    )


def test_risk_model_matches_newton_method_solution(spark, warehouse, source_dir):
    responses = read_responses(source_dir).fillna({SAW_DISCRIMINATION: ""})
    responses["yes"] = responses[SAW_DISCRIMINATION].str.startswith("Sì")
    training_data = responses[
        responses["yes"] | (responses[SAW_DISCRIMINATION] == "No")
    ]
    factors = normalize_answers(training_data, models.RISK_FACTORS)
    indicators = pd.get_dummies(factors, prefix_sep="=", dtype=float).assign(
        intercept=1.0
    )
    x = indicators.to_numpy()
    y = training_data["yes"].to_numpy(float)
    ridge = np.diag([0.001] * (x.shape[1] - 1) + [0.0])
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        risk = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (risk * (1 - risk))) @ x / len(y) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (risk - y) / len(y) + ridge @ weights)
    groups = factors.assign(yes=training_data["yes"], risk=risk).groupby(
        list(models.RISK_FACTORS)
    )
    expected = groups.agg(
        n=("yes", "size"), yes=("yes", "sum"), risk=("risk", "first")
    ).reset_index()

    predictions_df = models.workplace_risk_model(spark, source_dir, warehouse.root)
    assert_same_rows(
        collect_rows(predictions_df),
        list(expected.itertuples(False, None)),
        tolerance=3e-4,
    )
    coefficients = {
        feature if value is None else f"{feature}={value}": coefficient
        for feature, value, coefficient in collect_rows(
            warehouse.read(models.RISK_COEFFICIENTS_TABLE)
        )
    }
    stored_weights = np.array([coefficients[name] for name in indicators.columns])
    assert 1 / (1 + np.exp(-x @ stored_weights)) == pytest.approx(risk, rel=0.002)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_fit_predicts_probability_zero_or_one(spark, label):
    patterns_df = create_seed_table(
        spark, [("a=b", 3 * label, 3), ("", label, 1)], "f string, yes bigint, n bigint"
    )
    predictions_df, _ = fit_logistic(patterns_df, ["f"], "yes", "n", 0.0005)
    assert [row[-1] for row in collect_rows(predictions_df)] == [label, label]


def test_segments_are_converged_compact_and_deterministic(spark, warehouse, source_dir):
    answers = normalize_answers(read_responses(source_dir), SINGLE_CHOICE_COLUMNS)
    vectors = pd.get_dummies(answers, dtype=float)
    result = models.respondent_segments(spark, source_dir, warehouse.root).toArrow()
    segments = result.to_pandas().set_index(RESPONSE_ID).loc[answers.index]
    assert result.num_rows == len(answers) and set(segments["segment"]) == {
        1,
        2,
        3,
        4,
        5,
    }

    centroids = vectors.groupby(segments["segment"]).mean().to_numpy()
    distances = ((vectors.to_numpy()[:, None, :] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(answers)), segments["segment"] - 1]
    assert segments["distance"].to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    age_counts = Counter(answers[AGE_BAND])
    top_age_bands = sorted(age_counts, key=lambda age: (-age_counts[age], age))[:4]
    baseline_segments = answers[AGE_BAND].where(
        answers[AGE_BAND].isin(top_age_bands), "the rest"
    )
    assert (
        assigned_distances.sum()
        <= ((vectors - vectors.groupby(baseline_segments).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )

    sizes_df = (
        warehouse.read(models.SEGMENT_PROFILES_TABLE)
        .select("segment", "segment_size")
        .distinct()
    )
    assert dict(collect_rows(sizes_df)) == Counter(segments["segment"])
    no_aqe_session = create_isolated_session(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    )
    assert to_multiset(
        models.respondent_segments(no_aqe_session, source_dir)
    ) == to_multiset(result)


@pytest.mark.parametrize("n_patterns", [1, 3, 5])
def test_up_to_k_patterns_get_one_segment_each(spark, n_patterns):
    patterns_df = create_seed_table(
        spark,
        [("same", str(n), 1000**n) for n in range(n_patterns)],
        "a string, b string, n bigint",
    )
    assignments = collect_rows(
        segment_patterns(patterns_df, ["a", "b"], "n", 5, baseline="a").select(
            "segment", "distance"
        )
    )
    assert len(set(assignments)) == n_patterns and {
        distance for _, distance in assignments
    } == {0.0}


def test_high_cardinality_segmentation_does_not_collect_patterns_to_driver(
    spark, monkeypatch
):
    patterns_df = spark.range(100_000).selectExpr(
        "string(id % 7) a", "string(id % 7 div 2) b", "string(id) c", "1L n"
    )
    original_collect = type(patterns_df).collect
    collect_sizes = []
    monkeypatch.setattr(
        type(patterns_df),
        "collect",
        lambda df: collect_sizes.append(len(rows := original_collect(df))) or rows,
    )
    assignments = (
        segment_patterns(patterns_df, ["a", "b", "c"], "n", 5, baseline="a")
        .toArrow()
        .to_pandas()
    )
    assert (
        len(assignments) == 100_000
        and set(assignments["segment"]) == {1, 2, 3, 4, 5}
        and max(collect_sizes) <= 4
    )

    def compute_centroid_distances(members):
        centroid = {
            column: members[column].value_counts(normalize=True) for column in "abc"
        }
        return sum(
            1
            + (frequencies**2).sum()
            - 2 * assignments[column].map(frequencies).fillna(0)
            for column, frequencies in centroid.items()
        )

    distances = np.array(
        [
            compute_centroid_distances(members)
            for _, members in assignments.groupby("segment")
        ]
    )
    assigned_distances = distances[assignments["segment"] - 1, np.arange(100_000)]
    assert (
        np.allclose(assignments["distance"], assigned_distances)
        and (assigned_distances <= distances.min(axis=0) + 1e-9).mean() >= 0.99
    )


def test_matcher_is_accurate_on_held_out_corrections(spark, warehouse, data_root):
    predictions_df = matcher.place_matcher_model(
        spark, str(data_root / "sf0.1"), warehouse.root
    )
    metrics, single_answer_metrics = (
        warehouse.read(matcher.EVALUATION_TABLE).orderBy("once").collect()
    )
    assert (
        metrics.n_held_out > 50 and metrics.accuracy > 0.9 and metrics.precision > 0.9
    )
    assert single_answer_metrics.accuracy > 0.85
    non_place_rows = predictions_df.where(
        "typed IN ('boh', 'non lavoro', 'n/a')"
    ).collect()
    assert [row.provincia for row in non_place_rows] == [None] * 3


def test_matcher_resolves_places_without_manual_corrections(spark, tmp_path):
    rng = Random(4)
    provinces = [
        "".join(rng.choices("abcdefgilmnoprstuvz", k=9)).title() for _ in range(30)
    ]
    province_by_answer, pairs = {}, []
    for name in provinces:
        town = "".join(rng.choices("hjkqwxy", k=8))
        for answer in (
            town,
            name[:3].lower() + name[4:],
            f"provincia di {name.lower()}",
        ):
            province_by_answer[answer] = name
            same_province_prob = 0.8 if answer == town else 0.0
            pairs += [
                (
                    answer,
                    (
                        name
                        if rng.random() < same_province_prob
                        else rng.choice(provinces)
                    ),
                )
                for _ in range(12)
            ]
    pairs += [("chissà", name) for name in provinces] + [("mistero", None)]
    corrections = list(province_by_answer.items())[:60]
    tables = {
        layout.RESPONSES: [
            response(row_id, provincia_domicilio=home, provincia_ultimo_lavoro=work)
            for row_id, (home, work) in enumerate(pairs)
        ],
        layout.PROVINCES: [(name, str(code)) for code, name in enumerate(provinces)],
        layout.CORRECTIONS: corrections,
    }
    predictions_df = matcher.place_matcher_model(
        spark, write_landing(tmp_path, tables)
    ).select("typed", "provincia")
    assert dict(collect_rows(predictions_df)) == dict(
        list(province_by_answer.items())[60:]
    ) | {"chissà": None, "mistero": None}


def test_topic_model_recovers_synthetic_topics_and_excludes_form_options(
    spark, warehouse, tmp_path
):
    # Synthetic data: three topics with disjoint vocabularies.
    vocabularies = [
        ["paga", "stipendio", "premio", "aumento"],
        ["turni", "notte", "orario", "ferie"],
        ["urla", "insulti", "offese", "minacce"],
    ]
    rng = Random(6)
    topic_by_item = {
        " e ".join(rng.sample(words, 3)): topic_id
        for topic_id, words in enumerate(vocabularies)
        for _ in range(25)
    }
    answers = [*[f"Genere, {item}" for item in topic_by_item], "Genere, ???"]
    tables = {
        layout.RESPONSES: [
            response(row_id, tipo_discriminazione=text)
            for row_id, text in enumerate(answers)
        ]
    }
    topics_df = topics.free_text_item_topics(
        spark, write_landing(tmp_path / "landing", tables), warehouse.root, n_topics=3
    )

    labels = dict(collect_rows(topics_df.select("item", "topic_label")))
    assert labels.pop("???") is None and labels.keys() == topic_by_item.keys()
    assert all(
        set(label.split(", ")) < set(vocabularies[topic_by_item[item]])
        for item, label in labels.items()
    )
    assert warehouse.read(topics.TOPICS_TABLE).count() == 3


def test_topic_model_keeps_frequent_free_text_and_excludes_rare_form_options(
    spark, tmp_path
):
    answers = (
        ["turni di notte"] * 150
        + ["Genere"] * 50
        + [" DISABILITÀ", "Verbale", "paga bassa"]
    )
    tables = {
        layout.RESPONSES: [
            response(row_id, tipo_discriminazione=text)
            for row_id, text in enumerate(answers)
        ]
    }
    topics_df = topics.free_text_item_topics(spark, write_landing(tmp_path, tables))
    assert dict(collect_rows(topics_df.select("item", "n_answers"))) == {
        "turni di notte": 150,
        "verbale": 1,
        "paga bassa": 1,
    }
    assert topics_df.select("topic").distinct().count() == 3


def test_topic_model_raises_if_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr(topics, "MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        topics.free_text_item_topics(spark, small_dir, n_topics=3)
