"""Rule-based quality filtering using document text and host reputation.

Hard rules reject a document regardless of its host. Soft rules flag content that is often, but not
always, low quality, such as symbols in source code. The host's failure rate determines which
rules apply:

    trusted   low failure rate        only hard rules apply
    watched   moderate failure rate   hard and soft rules apply
    blocked   high failure rate       all documents are rejected

Each host's failure rate is shrunk towards a beta prior fitted across all hosts, so a small sample
cannot mark a host as blocked or trusted unless the variance between hosts supports it.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.functions.columns import column
from vectorload.llm.identity import DOC_KEY, key_columns, wrap_rows_with_key
from vectorload.llm.text_statistics import STATISTICS, compute_text_statistics
from vectorload.operators.groups import NUM_SALTS, null_safe_join

# SQL predicates over the text statistics. A document fails a rule when its predicate is true.
HARD_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
SOFT_RULES = {
    "symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_capitals > 50 * word_chars",
}

# Prior weight bounds: at least as strong as a uniform prior, but too weak to dominate a large host.
_PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class HostPolicy:
    """Quality rules and the smoothed failure rate thresholds for trusting or blocking a host."""

    hard_rules: Mapping[str, str] | None = None
    soft_rules: Mapping[str, str] | None = None
    trust_up_to: float = 0.05
    block_above: float = 0.7


def evaluate_documents(
    docs: DataFrame, host_col: str = "source", policy: HostPolicy = HostPolicy()
) -> DataFrame:
    """Return the text statistics, failed rules and verdict for each row of ``docs``.

    The columns are ``doc_id``, ``host``, the text statistics, ``failed_rules``, ``hard_failed``,
    ``host_failure_rate``, ``host_verdict`` and ``kept``. Null or empty texts have no words and fail
    as too short. Documents with a null host are treated as unrelated: they get the prior mean and
    are watched. Every row counts towards its host, including duplicates. Empty input yields no
    rows. Texts are processed in full, in roughly linear time. Other columns are not read.
    """
    return _apply_host_policy(docs, host_col, policy).drop(*DOC_KEY)


def filter_by_rules(
    docs: DataFrame, host_col: str = "source", policy: HostPolicy = HostPolicy()
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`evaluate_documents`, preserving all columns."""
    accepted_keys = (
        _apply_host_policy(docs, host_col, policy)
        .filter("kept")
        .select(*DOC_KEY, "host")
    )
    keyed_docs = wrap_rows_with_key(docs, column(host_col).cast("string").alias("host"))
    return null_safe_join(
        keyed_docs, accepted_keys, [*DOC_KEY, "host"], "left_semi"
    ).select("row.*")


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta from per-host ``n_docs`` and ``n_failed`` by the method of moments.

    Hosts are weighted equally, and the observed variance is corrected for sampling noise.
    """
    failure_rate = F.col("n_failed") / F.col("n_docs")
    moments = host_counts.agg(
        F.avg(failure_rate), F.var_samp(failure_rate), F.avg(1 / F.col("n_docs"))
    )
    mean, variance, sampling_factor = moments.first()
    min_weight, max_weight = _PRIOR_WEIGHTS
    if mean is None:
        return min_weight / 2, min_weight / 2
    weight = min_weight
    if variance is not None and 0 < mean < 1 and sampling_factor < 1:
        overdispersion = (variance / (mean * (1 - mean)) - sampling_factor) / (
            1 - sampling_factor
        )
        weight = max(min_weight, 1 / max(overdispersion, 1 / (max_weight + 1)) - 1)
    return mean * weight, (1 - mean) * weight


def _apply_host_policy(docs: DataFrame, host_col: str, policy: HostPolicy) -> DataFrame:
    hard_rules = HARD_RULES if policy.hard_rules is None else policy.hard_rules
    soft_rules = SOFT_RULES if policy.soft_rules is None else policy.soft_rules
    passthrough_cols = [
        "doc_id",
        *key_columns(),
        column(host_col).cast("string").alias("host"),
    ]
    failures = [
        F.when(F.expr(predicate), name)
        for name, predicate in {**hard_rules, **soft_rules}.items()
    ]
    rule_results = storage.materialize(
        compute_text_statistics(docs, passthrough_cols)
    ).withColumns(
        {
            "failed_rules": F.array_compact(F.array(*failures).cast("array<string>")),
            "hard_failed": _any_rule_failed(hard_rules),
            "failed": _any_rule_failed(hard_rules) | _any_rule_failed(soft_rules),
            "salt": F.pmod(F.col("version"), F.lit(NUM_SALTS)),
        }
    )
    # Salt the host key in both the aggregation and the verdict join to avoid skew.
    salted_counts = rule_results.groupBy("host", "salt").agg(
        F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")
    )
    host_counts = salted_counts.groupBy("host").agg(
        *(F.sum(c).alias(c) for c in ("n_docs", "n_failed"))
    )
    verdicts = _host_verdicts(host_counts, policy)
    salted_verdicts = null_safe_join(
        salted_counts.select("host", "salt"), verdicts, ["host"], "inner"
    )
    is_accepted = (
        F.when(F.col("host_verdict") == "trusted", ~F.col("hard_failed"))
        .when(F.col("host_verdict") == "watched", ~F.col("failed"))
        .otherwise(False)
    )
    return null_safe_join(
        rule_results, salted_verdicts, ["host", "salt"], "inner"
    ).select(
        *DOC_KEY,
        "doc_id",
        "host",
        *STATISTICS,
        "failed_rules",
        "hard_failed",
        "host_failure_rate",
        "host_verdict",
        is_accepted.alias("kept"),
    )


def _host_verdicts(host_counts: DataFrame, policy: HostPolicy) -> DataFrame:
    has_host = F.col("host").isNotNull()
    alpha, beta = fit_beta_prior(host_counts.filter(has_host))
    posterior_mean = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    failure_rate = F.when(has_host, posterior_mean).otherwise(alpha / (alpha + beta))
    verdict = (
        F.when(has_host & (failure_rate > policy.block_above), "blocked")
        .when(has_host & (failure_rate <= policy.trust_up_to), "trusted")
        .otherwise("watched")
    )
    return host_counts.select(
        "host", failure_rate.alias("host_failure_rate"), verdict.alias("host_verdict")
    )


def _any_rule_failed(rules: Mapping[str, str]) -> Column:
    failures = (
        F.coalesce(F.expr(predicate), F.lit(False)) for predicate in rules.values()
    )
    return functools.reduce(operator.or_, failures, F.lit(False))
