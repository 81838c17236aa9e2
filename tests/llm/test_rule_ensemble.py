import numpy as np
import pytest

from tests.comparison import records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from vigilake.llm.rule_ensemble import (
    STATISTICS,
    fit_rule_ensemble,
    fit_sample,
    fit_lasso_logistic,
    score_quality,
)
from vigilake.llm.text import TextProfile

LABELS_SCHEMA = "doc_id bigint, label int"


def test_lasso_satisfies_optimality_conditions():
    rng, penalty = np.random.default_rng(1), 0.01
    features = rng.random((2000, 12)) < 0.4
    labels = (
        rng.random(2000) < 1 / (1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1]))
    ).astype(float)
    intercept, weights = fit_lasso_logistic(features, labels, penalty)
    gradient = (
        (1 / (1 + np.exp(-intercept - features @ weights)) - labels) @ features / 2000
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-penalty, penalty], abs=1e-4)
        and np.abs(gradient[2:]).max() <= penalty
    )


def test_learns_conjunction_as_highest_weight_rule():
    sample = dict(zip("abc", np.random.default_rng(2).random((3, 3000))))
    model = fit_sample(
        sample, ((sample["a"] > 0.5) & (sample["b"] <= 0.4)).astype(float), 24, 3, 0.1
    )
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert [
        (name, above, round(threshold, 1)) for name, above, threshold in top_rule
    ] == [("a", True, 0.5), ("b", False, 0.4)]
    assert len(model.weights) < 20


def test_compiled_rules_classify_held_out_documents_and_score_edge_cases(spark):
    texts = [
        generate_text(seed, 40 + seed).replace(" ", " " if seed % 3 else "$$$ ")
        for seed in range(150)
    ]
    labels = [
        *((seed, int(seed % 3 > 0)) for seed in range(100)),
        (1, 1),
        (2, None),
        (4, 7),
        (None, 0),
        (777, 0),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    model = fit_rule_ensemble(docs, make_df(spark, labels, LABELS_SCHEMA), max_rows=80)
    scored = records(score_quality(docs, model))
    assert_conflicting_columns_preserved(scored, replaced=("Score",))
    assert len(scored) == 150 + len(EDGE_CASE_ROWS)
    assert all(
        (row["score"] > 0.5) == (row["doc_id"] % 3 > 0) for row in scored[100:150]
    )
    for row in scored:
        statistics = dict(
            zip(STATISTICS, TextProfile(row["text"] or "").values(STATISTICS))
        )
        matched_weights = [
            weight
            for rule, weight in model.weights.items()
            if all(condition.holds(statistics) for condition in rule)
        ]
        assert row["score"] == pytest.approx(
            1 / (1 + np.exp(-model.intercept - sum(matched_weights)))
        )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = make_df(spark, [(1, "a"), (2, "b c"), (3, None)])
    model = fit_rule_ensemble(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert [
        row["score"] for row in records(score_quality(docs, model))
    ] == pytest.approx([score] * 3)
    assert score_quality(make_df(spark, []), model).isEmpty()
