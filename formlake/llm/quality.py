"""Classify text quality with a sparse ensemble of rules over text statistics.

Every path in a small boosted tree ensemble is a candidate rule, and lasso selects a sparse subset
(Friedman and Popescu, "Predictive learning via rule ensembles", 2008). The model is interpretable
and compiles to a single Spark expression, so scoring a corpus needs no Python UDF or shuffle.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit, when

from formlake.llm.frames import bounded_sample, broadcast_if_small
from formlake.llm.learning import Condition, fit_boosted_trees, fit_lasso_logistic
from formlake.llm.statistics import with_statistics
from formlake.session import materialize


@dataclass(frozen=True)
class Rule:
    """A rule that adds ``weight`` to the log-odds when all (statistic, is_above, threshold) conditions hold."""

    weight: float
    conditions: tuple[tuple[str, bool, float], ...]

    def holds(self, stats: Column) -> Column:
        """Return a boolean column that is true where the statistics struct satisfies the rule."""
        predicates = (
            stats[name] > cutoff if above else stats[name] <= cutoff
            for name, above, cutoff in self.conditions
        )
        return reduce(and_, predicates)

    def __str__(self) -> str:
        predicates = (
            f"{name} {'>' if above else '<='} {cutoff:.4g}"
            for name, above, cutoff in self.conditions
        )
        return f"{self.weight:+.3f} if {' and '.join(predicates)}"


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic regression model over rules. Its string representation lists the rules."""

    intercept: float
    rules: tuple[Rule, ...]

    def probability(self, stats: Column) -> Column:
        """Return the probability that a text with these statistics is high quality."""
        terms = (
            when(rule.holds(stats), rule.weight).otherwise(0.0) for rule in self.rules
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        return "\n".join([f"{self.intercept:+.3f} always", *map(str, self.rules)])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    n_trees: int = 30,
    max_depth: int = 3,
    l1_penalty: float = 5e-4,
) -> RuleEnsemble:
    """Train a quality classifier on ``docs`` and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Statistics for at most ``max_training_rows`` labelled documents are collected to the driver. A
    higher ``l1_penalty`` keeps fewer rules. Duplicate documents and labels count once. Null,
    conflicting and unmatched labels are ignored. With fewer than two classes, the model has no
    rules and always predicts the smoothed positive rate, which is 0.5 if there are no labels.
    """
    consistent_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
    )
    sampled_labels = broadcast_if_small(
        materialize(bounded_sample(consistent_labels, "doc_id", max_training_rows))
    )
    examples = (
        with_statistics(docs.select("doc_id", "text").join(sampled_labels, "doc_id"))
        .groupBy("row.doc_id", "row.quality")
        .agg(F.max("statistics").alias("statistics"))
        .select("doc_id", "quality", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    feature_names = examples.column_names[2:]
    features = np.column_stack([examples[name].to_numpy() for name in feature_names])
    targets = examples["quality"].to_numpy()

    forest = fit_boosted_trees(
        features, targets, n_trees, max_depth, rate=0.2, feature_share=0.6
    )
    paths, rule_matrix = _deduplicate_rules(
        [path for tree in forest.trees for path in tree.paths()], features
    )
    intercept, weights = fit_lasso_logistic(rule_matrix, targets, l1_penalty)
    rules = (
        Rule(
            float(weight),
            tuple(
                (feature_names[feature], above, cutoff)
                for feature, above, cutoff in path
            ),
        )
        for weight, path in zip(weights, paths)
        if weight
    )
    return RuleEnsemble(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def _deduplicate_rules(
    paths: list[tuple[Condition, ...]], features: np.ndarray
) -> tuple[list, np.ndarray]:
    """Return the shortest path for each distinct split of the rows, and an indicator column for each path."""
    unique_rules = {}
    for path in sorted(paths, key=len):
        matches = np.all(
            [
                (features[:, feature] > cutoff) == above
                for feature, above, cutoff in path
            ],
            axis=0,
        )
        unique_rules.setdefault(
            np.packbits(matches ^ matches[0]).tobytes(), (path, matches)
        )
    indicators = np.array([matches for _, matches in unique_rules.values()]).reshape(
        len(unique_rules), len(features)
    )
    return [path for path, _ in unique_rules.values()], indicators.T


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` is high quality.

    Rows are scored independently, including duplicates, and null text is treated as empty. An existing
    ``score`` is replaced and all other columns are preserved. Empty input produces an empty result.
    """
    stats_df = with_statistics(docs.drop("score"))
    return stats_df.select("row.*", model.probability(col("statistics")).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, unchanged."""
    return (
        with_statistics(docs)
        .filter(model.probability(col("statistics")) >= threshold)
        .select("row.*")
    )
