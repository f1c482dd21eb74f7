from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from quayside.llm.factorisation import FactorisationMachine, SparseRows
from quayside.llm.quality import drop_low_quality, score_quality, train_quality_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

LABEL_SCHEMA = "doc_id bigint, quality int"

ROWS = SparseRows(
    np.array([0, 3, 4]), np.array([0, 2, 4, 1]), np.array([0.5, 2.0, -1.0, 3.0])
)


@pytest.fixture
def machine():
    rng = np.random.default_rng(0)
    return FactorisationMachine(0.3, rng.normal(size=5), rng.normal(size=(3, 5)))


def test_sum_of_squares_identity_matches_pairwise_sum(machine):
    entries = list(zip(ROWS.features[:3], ROWS.values[:3]))
    pairwise = sum(
        x * y * machine.factors[:, i] @ machine.factors[:, j]
        for (i, x), (j, y) in combinations(entries, 2)
    )
    linear = sum(machine.weights[i] * x for i, x in entries)
    expected = [0.3 + linear + pairwise, 0.3 + 3 * machine.weights[1]]
    assert machine.logits(ROWS) == pytest.approx(expected)


def test_gradient_matches_finite_differences(machine):
    labels = np.array([1, 0])

    def compute_loss(params):
        perturbed_model = replace(machine, weights=params[0], factors=params[1:])
        probabilities = perturbed_model.probabilities(ROWS)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    base_params = np.vstack([machine.weights, machine.factors])
    steps = 1e-6 * np.eye(base_params.size).reshape(-1, *base_params.shape)
    expected = [
        (compute_loss(base_params + step) - compute_loss(base_params - step)) / 2e-6
        for step in steps
    ]
    assert machine.gradient(ROWS, labels).ravel() == pytest.approx(expected, abs=1e-6)


def test_learns_nonlinear_interaction_between_words_and_metadata(spark):
    rows = [
        (n, f"{generate_text(n, 20)} {['tea', 'code'][n % 2]} " * 3, n // 2 % 2)
        for n in range(800)
    ]
    docs_df = create_df(spark, rows, "doc_id bigint, text string, site int")
    labels = {n: int(n % 2 == site) for n, _, site in rows}
    model = train_quality_model(
        docs_df, create_df(spark, list(labels.items())[:600], LABEL_SCHEMA), ["site"]
    )
    scored_df = score_quality(docs_df.filter("doc_id >= 600"), model, threshold=0.5)
    held_out = collect_rows(scored_df, "doc_id", "predicted")
    assert np.mean([labels[n] == predicted for n, predicted in held_out]) > 0.95


def test_scores_are_independent_of_partitioning_with_edge_case_rows_and_labels(spark):
    # Simulate low-quality documents with uppercase text and exclamation marks.
    texts = (generate_text(n, 80) for n in range(200))
    rows = [
        (n, t if n % 4 else t.upper().replace(" ", "!! ")) for n, t in enumerate(texts)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(150)] + [
        (None, 1),
        (1, None),
        (1, 1),
        (9001, 1),
    ]
    rows += [*EDGE_CASE_ROWS, rows[1], (None, generate_text("no id", 80))]
    scores = []
    for num_partitions in (1, 5):
        docs_df = with_conflicting_columns(
            create_documents_df(spark, rows, num_partitions)
        ).selectExpr("*", "'' AS score")
        model = train_quality_model(
            docs_df, create_df(spark, labels, LABEL_SCHEMA), max_examples=100
        )
        scored_rows = collect_rows(score_quality(docs_df, model), "doc_id", "score")
        assert len(scored_rows) == len(rows)
        scores.append(dict(scored_rows))
    assert scores[0] == pytest.approx(scores[1], abs=1e-12)
    assert all(0 <= score <= 1 for score in scores[0].values())
    assert scores[0][9001] == scores[0][9002]

    filtered_df = drop_low_quality(docs_df.filter("doc_id BETWEEN 150 AND 199"), model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(collect_rows(filtered_df, "doc_id")) == [
        (n,) for n in range(150, 200) if n % 4
    ]


def test_scores_are_one_half_without_training_examples(spark):
    model = train_quality_model(
        create_documents_df(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    assert set(
        collect_rows(
            score_quality(create_documents_df(spark, EDGE_CASE_ROWS[:5]), model),
            "score",
        )
    ) == {(0.5,)}
    assert collect_rows(score_quality(create_documents_df(spark, []), model)) == []
