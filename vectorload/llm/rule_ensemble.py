"""An interpretable quality classifier based on a sparse rule ensemble.

A random forest of shallow trees is trained on text statistics, and the path to each node becomes a
candidate rule. Lasso logistic regression over the rules shrinks most weights to zero. The
remaining rules compile into a single Spark expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.llm import trees
from vectorload.llm.text_statistics import safe_ratio, compute_text_statistics
from vectorload.llm.trees import Condition

# Maps each ratio feature to its (numerator, denominator) text statistics.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}
FEATURES = ["n_words", *_RATIOS]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of label 1 as ``intercept`` plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """Return the probability of label 1 from the :func:`compute_quality_features` columns."""
        return trees.logistic(self.intercept, self.rules)

    def describe(self) -> str:
        lines = [
            f"{weight:+.3f} if {trees.conjunction(rule)}" for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def compute_quality_features(
    docs: DataFrame, keep: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``FEATURES`` of each row, computed from its text only.

    A null or empty text has all-zero features, so it is scored like any other. An empty input
    yields no rows. Texts are never truncated and are processed in roughly linear time.
    """
    keep_columns = docs.select(*keep).columns
    ratios = [
        safe_ratio(*statistics).alias(name) for name, statistics in _RATIOS.items()
    ]
    return compute_text_statistics(docs, keep).select(*keep_columns, "n_words", *ratios)


def fit_rule_ensemble(
    features: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 50_000,
    n_trees: int = 20,
    depth: int = 3,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit a rule ensemble on ``features`` joined to ``labels`` on ``doc_id``.

    At most ``max_training_rows`` rows are used, sampled by a hash of the id and features. Null ids
    and ``label`` values other than 0 or 1 are ignored, rows and labels are deduplicated, and an id
    with both labels counts toward both classes. If either class is missing, the model has no rules
    and predicts the smoothed proportion of label 1.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1)).select("doc_id", "label").distinct()
    )
    examples = features.select("doc_id", *FEATURES).join(valid_labels, "doc_id")
    with storage.Scratch(features.sparkSession) as scratch:
        # Sampling by id alone takes all or none of an id's rows, so one id could fill the sample.
        deduplicated = scratch.save(examples).distinct()
        sampled_rows = trees.bounded_sample(
            deduplicated, max_training_rows, F.struct("doc_id", *FEATURES)
        )
        sample = scratch.save(sampled_rows).coalesce(1)
        n_positive, n_total = sample.agg(
            F.count_if(F.col("label") == 1), F.count("*")
        ).first()
        rules = (
            _generate_candidate_rules(sample, n_trees, depth)
            if 0 < n_positive < n_total
            else []
        )
        if not rules:
            return RuleEnsemble(
                math.log((n_positive + 1) / (n_total - n_positive + 1)), ()
            )
        names = [f"rule_{i}" for i in range(len(rules))]
        rule_exprs = [
            f"int({trees.conjunction(rule)}) AS {name}"
            for rule, name in zip(rules, names)
        ]
        lasso = LogisticRegression(
            regParam=penalty,
            elasticNetParam=1.0,
            standardization=False,
            maxIter=60,
            tol=1e-5,
        ).fit(trees.assemble_features(sample.selectExpr("label", *rule_exprs), names))
    weighted_rules = [
        pair for pair in zip(rules, lasso.coefficients.toArray().tolist()) if pair[1]
    ]
    sorted_rules = sorted(weighted_rules, key=lambda pair: -abs(pair[1]))
    return RuleEnsemble(float(lasso.intercept), tuple(sorted_rules))


def _generate_candidate_rules(
    sample: DataFrame, n_trees: int, depth: int
) -> list[tuple[Condition, ...]]:
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=depth,
        maxBins=64,
        featureSubsetStrategy="0.5",
        seed=1,
    ).fit(trees.assemble_features(sample, FEATURES))
    paths = (
        path
        for tree in forest.trees
        for path in trees.extract_tree_paths(tree, FEATURES)
    )
    return sorted(
        {_simplify_conditions(path.conditions) for path in paths if path.conditions}
    )


def _simplify_conditions(conditions: Sequence[Condition]) -> tuple[Condition, ...]:
    """Drop redundant conditions. Bounds only tighten along a path, so the last one is kept."""
    return tuple(sorted({(c.feature, c.comparison): c for c in conditions}.values()))
