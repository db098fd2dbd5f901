"""Classify URLs with block and allow rules, falling back to gradient-boosted trees.

URL parsing, rule matching, lexical features and scoring are all native Spark expressions. The
trees are fitted with Spark ML on a bounded sample and then compiled to SQL.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.functions.columns import column
from vectorload.llm import trees
from vectorload.llm.trees import Condition

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Host and path suffixes that are target-encoded with their block rate in the training data.
_AFFIXES = {
    "top_domain": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": r"regexp_extract(path, r'\.(\w+)\z')",
}
# Pseudo-count that shrinks each affix's block rate towards the overall rate.
_SMOOTHING = 20
# Number of folds for out-of-fold target encoding during training. Folds are assigned by host.
_FOLDS = 5

_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "size(split(host, '[.]'))",
    "path_depth": "regexp_count(path, '/[^/]')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "n_parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
}
FEATURES = [*_LEXICAL_FEATURES, "entropy", *(f"{affix}_rate" for affix in _AFFIXES)]


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Fitted tree leaves and a block rate table per affix, with at most one row per example."""

    intercept: float
    leaves: tuple[tuple[tuple[Condition, ...], float], ...]
    blocked_share: float
    affix_rates: dict[str, DataFrame]


def match_rules(
    pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id"
) -> DataFrame:
    """Return each row's id, ``url``, ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and has A-Z lower-cased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or lacks ``://``. The longest matching rule applies, with ties
    going to the first listed. If no rule matches, rule and verdict are null.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict must be 'allow' or 'block'")
    host = F.col("host")
    no_match = F.lit(None).cast("struct<rule string, verdict string>")
    matches = []
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        outcome = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        matches.append(
            F.when(host_matches & F.col("path").startswith(rule.path), outcome)
        )
    parsed = _with_url_parts(pages, column(id_col))
    return parsed.select("*", F.coalesce(*matches, no_match).alias("best")).select(
        *map(column, parsed.columns), "best.*"
    )


def fit_url_model(
    labelled: DataFrame,
    *,
    max_training_rows: int = 50_000,
    n_trees: int = 15,
    depth: int = 3,
) -> UrlModel:
    """Fit a model on rows with a ``url`` and an allow or block ``verdict``, ignoring other rows.

    Samples up to ``max_training_rows`` distinct pairs by URL hash. Unless both classes are
    present, the model has no trees and predicts the smoothed overall block rate.

    The block rates used in training exclude each URL's own host. This prevents target leakage, so
    the trees rely on an affix only to the extent that it generalises to unseen hosts.
    """
    label = F.when(F.col("verdict") == "block", 1).when(F.col("verdict") == "allow", 0)
    examples = labelled.select("url", label.alias("label")).dropna().distinct()
    sample = storage.materialize(
        trees.bounded_sample(examples, max_training_rows, F.col("url"))
    )
    parsed = _with_url_parts(sample, F.col("label"))
    n_blocked, n_total = sample.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    prior = (n_blocked + 1) / (n_total + 2)
    rates = _affix_rates(parsed, prior)
    if not 0 < n_blocked < n_total:
        return UrlModel(math.log(prior / (1 - prior)), (), prior, rates)
    train_df = trees.assemble_features(
        out_of_fold_features(parsed, prior), FEATURES
    ).coalesce(1)
    gbt_model = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=1
    ).fit(train_df)
    # Spark's margin is half the log-odds.
    leaves = [
        (path.conditions, 2 * weight * path.value)
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
        for path in trees.extract_tree_paths(tree, FEATURES)
        if path.value is not None
    ]
    return UrlModel(0.0, tuple(leaves), prior, rates)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    *,
    id_col: str = "page_id",
    block_above: float = 0.5,
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict`` and model ``block_score``.

    A matching rule takes precedence; see :func:`match_rules`. Other URLs are blocked if their score
    exceeds ``block_above``. Null URLs are scored as empty strings, duplicate rows are kept, and
    empty input returns no rows. Runtime is linear in URL length, and other columns are not read.
    """
    matched = match_rules(pages.select(column(id_col).alias("id"), "url"), rules, "id")
    score = trees.logistic(model.intercept, model.leaves)
    scored = add_url_features(
        matched, model.blocked_share, model.affix_rates
    ).withColumn("block_score", score)
    model_verdict = F.when(F.col("block_score") > block_above, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("verdict", model_verdict).alias("verdict")
    return scored.select(
        F.col("id").alias(id_col), "host", "path", "rule", verdict, "block_score"
    )


def out_of_fold_features(labelled: DataFrame, prior: float) -> DataFrame:
    """Apply :func:`add_url_features` to rows with a ``label``, using out-of-fold block rates."""
    own_fold = F.pmod(F.crc32("host"), F.lit(_FOLDS)).cast("int")
    other_folds = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(_FOLDS - 1)), own_fold)
    )
    rates = _affix_rates(labelled.withColumn("fold", other_folds), prior, "fold")
    return add_url_features(labelled.withColumn("fold", own_fold), prior, rates, "fold")


def add_url_features(
    df: DataFrame, prior: float, affix_rates: dict[str, DataFrame], *group_cols: str
) -> DataFrame:
    """Add the ``FEATURES`` columns to a DataFrame with ``url``, ``host`` and ``path``."""
    for affix, rates in affix_rates.items():
        df = df.join(
            F.broadcast(rates), _affix_key(affix, group_cols) == F.col("affix"), "left"
        )
        df = df.drop("affix").fillna({f"{affix}_rate": prior})
    lexical = {
        name: F.expr(sql).cast("double") for name, sql in _LEXICAL_FEATURES.items()
    }
    return df.withColumns({**lexical, "entropy": entropy(F.col("url"))})


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of ``text`` in bits per character."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    return F.aggregate(characters, F.lit(0.0), add_term)


def _with_url_parts(df: DataFrame, passthrough_col: Column) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.regexp_extract(url, _HOST_AND_PATH, 1)
    return df.select(
        passthrough_col,
        url.alias("url"),
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )


def _affix_rates(df: DataFrame, prior: float, *group_cols: str) -> dict[str, DataFrame]:
    rate = (F.sum("label") + _SMOOTHING * prior) / (F.count("*") + _SMOOTHING)
    groups = {
        name: df.groupBy(_affix_key(name, group_cols).alias("affix"))
        for name in _AFFIXES
    }
    return {
        name: grouped.agg(rate.alias(f"{name}_rate"))
        for name, grouped in groups.items()
    }


def _affix_key(affix: str, group_cols: Sequence[str]) -> Column:
    """Hash the affix into a join key so that lookup table size does not depend on URL length."""
    return F.xxhash64(F.expr(_AFFIXES[affix]), *group_cols)
