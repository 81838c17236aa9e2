"""An interpretable quality classifier made of a short list of weighted rules.

It follows Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Shallow boosted trees are grown on
text statistics, the path to each node becomes a rule, and a lasso logistic regression selects a sparse subset.
The result is compiled into one Spark expression.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, exp, lit, when, xxhash64

from vigilake.functions.columns import evaluate_once
from vigilake.llm.frames import unique_column_name, with_struct_fields
from vigilake.llm.text import TextProfile, text_statistics

STATISTICS = ("n_words", *TextProfile.RATIOS)

Sample = Mapping[str, np.ndarray]

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 2
_NEWTON_STEPS = 25
_MAX_SWEEPS = 100


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Sample | Column) -> np.ndarray | Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, statistics: Sample | Column) -> np.ndarray | Column:
    return reduce(and_, (condition.holds(statistics) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds of label 1 are `intercept` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1 as a Spark expression over a struct of statistics."""
        terms = [
            when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def _find_best_split(
    sample: Sample, rows: np.ndarray, residuals: np.ndarray
) -> tuple[str, float] | None:
    """Return the statistic and threshold that most reduce the residual variance of `rows`, or None if no split does."""
    best_split = None
    best_gain = 1e-9
    left_sizes = np.arange(1, len(rows))
    meets_min_leaf_size = np.minimum(left_sizes, len(rows) - left_sizes) >= max(
        _MIN_LEAF_ROWS, len(residuals) // 1000
    )
    centred = residuals[rows] - residuals[rows].mean()
    for statistic, column in sample.items():
        order = np.argsort(column[rows], kind="stable")
        values = column[rows][order]
        gains = (
            np.cumsum(centred[order])[:-1] ** 2
            * len(rows)
            / (left_sizes * (len(rows) - left_sizes))
        )
        gains *= meets_min_leaf_size & (values[1:] > values[:-1])
        if gains.max(initial=0) > best_gain:
            index = gains.argmax()
            best_split = (statistic, float(values[index] + values[index + 1]) / 2)
            best_gain = gains[index]
    return best_split


def _tree_paths(
    sample: Sample, rows: np.ndarray, residuals: np.ndarray, depth: int, path: Rule = ()
) -> Iterator[tuple[Rule, float]]:
    """Grow a regression tree, yielding each node's path and its mean residual minus its parent's."""
    if depth == 0 or (split := _find_best_split(sample, rows, residuals)) is None:
        return
    statistic, threshold = split
    for above in (False, True):
        condition = Condition(statistic, above, threshold)
        # A later bound on the same statistic in the same direction is tighter, so it replaces the earlier one.
        rule = tuple(
            sorted(
                [
                    *(ancestor for ancestor in path if ancestor[:2] != condition[:2]),
                    condition,
                ]
            )
        )
        if len(child_rows := rows[condition.holds(sample)[rows]]):
            yield rule, residuals[child_rows].mean() - residuals[rows].mean()
            yield from _tree_paths(sample, child_rows, residuals, depth - 1, rule)


def generate_candidate_rules(
    sample: Sample, labels: np.ndarray, num_trees: int, max_depth: int
) -> list[Rule]:
    """Extract rules from boosted tree paths, shortest first. Each tree subsamples rows and statistics for diversity."""
    rng = np.random.default_rng(0)
    residuals = labels - labels.mean()
    rules = {}
    for _ in range(num_trees):
        rows = rng.permutation(len(labels))[: max(len(labels) // 2, 100)]
        names = rng.permutation(list(sample))[: (2 * len(sample) + 2) // 3].tolist()
        for rule, delta in list(
            _tree_paths(
                {name: sample[name] for name in names}, rows, residuals, max_depth
            )
        ):
            matches = _evaluate_rule(rule, sample)
            residuals = residuals - _LEARNING_RATE * delta * matches
            # Deduplicate rules that split the sample in the same way.
            rules.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    return sorted(rules.values(), key=len)


def _coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: list[float],
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by coordinate descent, given its gradient and Hessian at `weights`."""
    weights = weights.tolist()
    diagonal = hessian.diagonal().tolist()
    for _ in range(_MAX_SWEEPS):
        for i, (curvature, penalty) in enumerate(zip(diagonal, penalties)):
            rho = weights[i] * curvature - gradient[i]
            weight = (
                (rho - math.copysign(penalty, rho)) / curvature
                if abs(rho) > penalty
                else 0.0
            )
            if weight != weights[i]:
                gradient = gradient + hessian[i] * (weight - weights[i])
                weights[i] = weight
    return np.array(weights)


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean log loss plus `penalty` times the weights' L1 norm.

    Uses Newton steps solved by coordinate descent. A floor on each row's variance keeps a step from overshooting.
    """
    means = rule_matrix.mean(axis=0)
    design = np.column_stack([np.ones(len(labels)), rule_matrix - means])
    weights = np.zeros(design.shape[1])
    penalties = [0.0, *[penalty] * len(means)]
    for _ in range(_NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-(design @ weights)))
        scaled = (
            design
            * np.sqrt(
                np.maximum(probabilities * (1 - probabilities), 0.01) / len(labels)
            )[:, None]
        )
        previous_weights = weights
        gradient = (probabilities - labels) @ design / len(labels)
        weights = _coordinate_descent(weights, gradient, scaled.T @ scaled, penalties)
        if np.abs(weights - previous_weights).max() < 0.01:
            break
    return float(weights[0] - weights[1:] @ means), weights[1:]


def fit_sample(
    sample: Sample, labels: np.ndarray, num_trees: int, max_depth: int, sparsity: float
) -> RuleEnsemble:
    """Fit an ensemble on local arrays. If no rule separates the labels, it predicts the smoothed positive rate."""
    rules = (
        generate_candidate_rules(sample, labels, num_trees, max_depth)
        if len(labels)
        else []
    )
    if not rules:
        return RuleEnsemble(
            math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)), {}
        )
    rule_matrix = np.column_stack([_evaluate_rule(rule, sample) for rule in rules])
    intercept, weights = fit_lasso_logistic(
        rule_matrix, labels, sparsity / math.sqrt(len(labels))
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    num_trees: int = 24,
    max_depth: int = 3,
    sparsity: float = 0.1,
) -> RuleEnsemble:
    """Train an ensemble on the texts of `docs` to predict `labels` (`doc_id`, and `label` 0 or 1).

    Other label values, and labels without a matching document, are ignored. Multiple labels for one id are averaged.
    With no valid labels, every text scores 0.5.

    Args:
        max_rows: The maximum number of labelled rows to train on, sampled by a hash of their id.
        sparsity: The lasso penalty times the square root of the row count. Higher values keep fewer rules.
    """
    valid_labels = labels.select(
        "doc_id", col("label").try_cast("double").alias("label")
    ).filter(col("label").isin(0, 1))
    mean_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = mean_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    with_statistics = with_struct_fields(
        examples, text_statistics(docs.sparkSession, STATISTICS)
    ).drop("text")
    table = (
        with_statistics.orderBy(xxhash64("doc_id", *STATISTICS))
        .limit(max_rows)
        .toArrow()
    )
    sample = {name: table[name].to_numpy() for name in STATISTICS}
    return fit_sample(sample, table["label"].to_numpy(), num_trees, max_depth, sparsity)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add `score`, the probability of label 1, which depends only on the row's full text.

    Null text is scored as empty text, whose statistics are all 0. Duplicates are kept. Empty input gives empty output.
    """
    statistics_col = unique_column_name(docs, "_statistics")
    with_statistics = docs.withColumn(
        statistics_col, evaluate_once(text_statistics(docs.sparkSession, STATISTICS))
    )
    return with_statistics.withColumn(
        "score", model.probability(col(statistics_col))
    ).drop(statistics_col)
