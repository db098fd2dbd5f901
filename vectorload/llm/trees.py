"""Helpers for training Spark ML trees on a bounded sample and converting them to SQL conditions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 40


@dataclass(frozen=True, order=True)
class Condition:
    feature: str
    comparison: str
    threshold: float

    def sql(self) -> str:
        return f"`{self.feature}` {self.comparison} {self.threshold!r}D"


@dataclass(frozen=True)
class Path:
    """The split conditions from a tree's root to a node, plus the prediction if it is a leaf."""

    conditions: tuple[Condition, ...]
    value: float | None


def conjunction(conditions: Sequence[Condition]) -> str:
    return " AND ".join(condition.sql() for condition in conditions) or "true"


def bounded_sample(df: DataFrame, limit: int, sample_key: Column) -> DataFrame:
    """Return up to ``limit`` rows with the lowest hash of ``sample_key``, in a single partition.

    The sample and its order do not depend on how ``df`` is partitioned. ``df`` is scanned twice.
    """
    key_hash = F.pmod(F.xxhash64(sample_key), F.lit(_HASH_RANGE))
    # Pre-filter so that the number of rows sent to the final task stays close to the limit.
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, *df.columns)
        .limit(limit)
    )


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the ``features`` vector and ``label`` columns that Spark ML estimators expect."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(df).select("features", F.col("label").cast("double"))


def extract_tree_paths(tree, features: Sequence[str]) -> list[Path]:
    """Return the path to every node of a fitted Spark ML tree, excluding a non-leaf root."""
    paths, conditions = [], []
    for line in tree.toDebugString.splitlines()[1:]:
        depth = len(line) - len(line.lstrip()) - 2
        if split := re.fullmatch(
            r"\s*(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line
        ):
            conditions[depth:] = [
                Condition(features[int(split[1])], split[2], float(split[3]))
            ]
            paths.append(Path(tuple(conditions), None))
        elif leaf := re.fullmatch(r"\s*Predict: (\S+)", line):
            paths[-1:] = [Path(tuple(conditions), float(leaf[1]))]
        else:
            raise ValueError(f"Cannot read this line of a tree: {line!r}")
    return paths


def logistic(
    intercept: float, terms: Sequence[tuple[Sequence[Condition], float]]
) -> Column:
    """Apply the logistic function to ``intercept`` plus the weights of all matching terms."""
    summands = [
        f"if({conjunction(conditions)}, {weight!r}D, 0D)"
        for conditions, weight in terms
    ]
    # Sum pairwise to keep the expression tree shallow, even with many terms.
    summands.append(f"{intercept!r}D")
    while len(summands) > 1:
        summands = [
            f"({' + '.join(summands[i : i + 2])})" for i in range(0, len(summands), 2)
        ]
    return 1 / (1 + F.exp(-F.expr(summands[0])))
