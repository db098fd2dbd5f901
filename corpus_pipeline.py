"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All stages
except the last preserve the input columns, regardless of their names. Every stage processes full
texts without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.jobs.tables import read_table
from vectorload.llm.decontamination import drop_contaminated
from vectorload.llm.host_rules import filter_by_rules
from vectorload.llm.jaccard_join import drop_near_duplicates
from vectorload.llm.jobs import END_ID, PACKING_TOKENIZER, SEQUENCE_LENGTH
from vectorload.llm.packing import assemble_sequences, pack_pieces
from vectorload.llm.substring_dedup import remove_repeated_passages
from vectorload.llm.tasks import get_tokenizer_path
from vectorload.session import configure


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by document- and source-level quality rules, also dropping null and empty texts."""
    configure(spark)
    return filter_by_rules(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest ID in each group.

    Duplicate rows are reduced to one. Null and empty texts never match another text and are kept.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars`` if present.

    Documents that become empty are dropped. Null texts, already empty texts and duplicate rows
    are kept.
    """
    configure(spark)
    deduped_df = remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. An empty benchmark drops nothing.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into token sequences, padding only the last. Empty input yields no rows."""
    configure(spark)
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    pieces_df = pack_pieces(
        docs, tokenizer_path, end_id=END_ID, sequence_length=SEQUENCE_LENGTH
    )
    return assemble_sequences(pieces_df, pad_id=END_ID, sequence_length=SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeats),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output.

    Each intermediate table is deleted as soon as the next one is written.
    """
    return _run_stages(spark, sf_dir, STAGES, storage.materialize)


def _run_stages(
    spark: SparkSession,
    sf_dir: str,
    stages: list[tuple],
    save: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    with storage.Scratch(spark) as scratch:
        return save(
            stage(
                spark, _run_stages(spark, sf_dir, upstream_stages, scratch.save), sf_dir
            )
        )
