"""Tests that ordinal regression recovers known parameters and predicts grades for held-out documents."""

import json
import random
from dataclasses import asdict

import numpy as np
import pytest

from stargauge.llm import quality_classifier
from stargauge.llm.ordinal import fit_ordinal
from stargauge.llm.quality_classifier import (
    ClassifierSettings,
    GradeModel,
    hashed_features,
)
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    make_document_rows,
    generate_text,
)

RATINGS_SCHEMA = "doc_id bigint, grade double"

# Synthetic test data: each grade below the highest is identified by a text suffix.
SUFFIX_BY_GRADE = {1.0: "### $$$ buy", 2.0: "dunce oaf", 3.5: "meh", 5.0: ""}


def generate_graded_corpus(seed, size):
    rng = random.Random(seed)
    grades = rng.choices(list(SUFFIX_BY_GRADE), k=size)
    return (
        make_document_rows(
            f"{generate_text(rng, rng.randint(20, 300))} {SUFFIX_BY_GRADE[grade]}"
            for grade in grades
        ),
        grades,
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = [2.0, -1.0, 0.5]
    thresholds = [-1.0, 0.5, 2.5]
    features = rng.random((30_000, 3)) < 0.4
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(*np.nonzero(features), levels, penalty=0.0, max_steps=100)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.06)
    with pytest.warns(RuntimeWarning, match="not converged"):
        fit_ordinal(*np.nonzero(features), levels, penalty=0.0, max_steps=2)


def test_predicts_grades_for_held_out_documents(spark):
    (train_rows, train_grades), (test_rows, test_grades) = generate_graded_corpus(
        1, 800
    ), generate_graded_corpus(2, 300)
    ratings_df = make_df(
        spark,
        RATINGS_SCHEMA,
        [
            *enumerate(train_grades),
            (0, train_grades[0]),
            (None, 9.0),
            (5000, 9.0),
            (-1, None),
        ],
    )
    model = GradeModel.fit(
        documents(spark, train_rows + EDGE_CASE_DOCUMENTS, "grade", "features"),
        ratings_df,
    )
    assert model.grades == list(SUFFIX_BY_GRADE)
    assert model.thresholds == sorted(model.thresholds)

    reloaded = GradeModel(**json.loads(json.dumps(asdict(model))))
    rows = sorted(reloaded.grade(documents(spark, test_rows), min_grade=3).collect())
    assert (
        np.mean(
            [
                abs(row.expected_grade - grade) < 0.5
                for row, grade in zip(rows, test_grades, strict=True)
            ]
        )
        > 0.97
    )
    assert [row.kept for row in rows] == [grade >= 3 for grade in test_grades]

    weights = dict(zip(model.features, model.weights, strict=True))
    for row in rows:
        score = sum(
            weights.get(feature, 0)
            for feature in hashed_features(row.text.encode(), model.hash_bits)
        )
        probabilities = -np.diff(
            [1, *(1 / (1 + np.exp(np.array(model.thresholds) - score))), 0]
        )
        expected = probabilities @ model.grades, probabilities @ (
            np.array(model.grades) >= 3
        )
        assert (row.expected_grade, row.tail_probability) == pytest.approx(
            expected, abs=1e-9
        )

    edge_case_rows = model.grade(
        documents(spark, EDGE_CASE_DOCUMENTS, "score", "Kept"), min_grade=3
    ).collect()
    assert_same_rows([row[:5] for row in edge_case_rows], EDGE_CASE_DOCUMENTS)
    assert all(
        1 <= row.expected_grade <= 5 and row.kept == (row.tail_probability >= 0.5)
        for row in edge_case_rows
    )
    assert len({row.expected_grade for row in edge_case_rows if not row.text}) == 1
    assert_extra_columns_preserved(edge_case_rows, "score")


def test_training_sample_respects_max_examples_and_max_entries(spark):
    rows, grades = generate_graded_corpus(3, 200)
    tables = documents(spark, rows), make_df(spark, RATINGS_SCHEMA, enumerate(grades))
    assert (
        quality_classifier._sample_training_data(
            *tables, ClassifierSettings(max_examples=50)
        ).count()
        == 50
    )
    sample = quality_classifier._sample_training_data(
        *tables, ClassifierSettings(max_entries=3000)
    ).collect()
    assert 2700 < sum(len(row.features) for row in sample) <= 3000


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, None, True)),
        ([(0, 1.0)], (1.0, 0.0, False)),
        ([(0, 1.0), (0, 2.0)], (1.5, 0.5, True)),
    ],
)
def test_too_few_ratings_produce_constant_predictions(spark, ratings, expected):
    docs_df = documents(spark, make_document_rows(["some text", None]))
    model = GradeModel.fit(docs_df, make_df(spark, RATINGS_SCHEMA, ratings))
    assert_same_rows(
        model.grade(docs_df, min_grade=2).drop(*docs_df.columns), [expected] * 2
    )
    assert model.grade(documents(spark, []), min_grade=2).collect() == []


def test_fit_includes_null_texts_and_handles_empty_input(spark):
    ratings_df = make_df(spark, RATINGS_SCHEMA, [(0, 1.0), (1, 2.0)])
    assert GradeModel.fit(
        documents(spark, make_document_rows([None, "some text"])), ratings_df
    ).grades == [1, 2]
    assert GradeModel.fit(documents(spark, []), ratings_df).grades == []
