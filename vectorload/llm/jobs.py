"""Jobs that run each operator on a full table in a data directory, with production settings.

    documents   doc_id, text, lang, source, n_chars
    labels      doc_id, quality (0 or 1) for a subset of documents
    benchmark   item_id, text of the test items that must be excluded from training
    pages       page_id, url

Training jobs hold out some documents for evaluation, selected by the CRC-32 of the id.
Vocabulary files are read from ``tokenizer_dir``, which defaults to the path in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.jobs.tables import read_table
from vectorload.llm.decontamination import flag_contaminated
from vectorload.llm.host_rules import evaluate_documents
from vectorload.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from vectorload.llm.language_id import fit_language_profiles, identify_languages
from vectorload.llm.lm_scoring import read_piece_model, score_documents
from vectorload.llm.packing import pack_pieces
from vectorload.llm.rule_ensemble import fit_rule_ensemble, compute_quality_features
from vectorload.llm.substring_dedup import find_repeated_passages
from vectorload.llm.tasks import get_tokenizer_path
from vectorload.llm.token_counts import count_tokens
from vectorload.llm.url_filter import UrlRule, fit_url_model, classify_urls, match_rules

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"

SEQUENCE_LENGTH = 4096
END_ID = 2
TOKEN_LIMIT = 512
GOOD_QUALITY_THRESHOLD = 0.7

URL_RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]


def held_out(n_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``n_folds``. Null ids are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % n_folds
    return F.coalesce(fold == 2, F.lit(False)).alias("held_out")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules and its source's failure rate."""
    evaluated_df = evaluate_documents(read_table(spark, data_dir, "documents"))
    return evaluated_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.col("hard_failed").alias("base_failed"),
        "kept",
        "host_failure_rate",
        "host_verdict",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each piece with a checksum of its token ids."""
    pieces_df = pack_pieces(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        end_id=END_ID,
        sequence_length=SEQUENCE_LENGTH,
    )
    checksum = F.crc32("token_bytes").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality rule ensemble on three quarters of the labels and score every document."""
    features_df = storage.materialize(
        compute_quality_features(read_table(spark, data_dir, "documents"))
    )
    labels_df = read_table(spark, data_dir, "labels").filter(~held_out(4))
    model = fit_rule_ensemble(
        features_df, labels_df.select("doc_id", F.col("quality").alias("label"))
    )
    scored_df = features_df.select("doc_id", held_out(4), model.score().alias("score"))
    return scored_df.withColumn(
        "predicted", (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components (4-word shingles, Jaccard threshold 0.85)."""
    config = SimilarityConfig(shingle_words=4, threshold=0.85)
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"), config)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 512-token context window."""
    tokenizer_path = get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs_df, benchmark_df)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page URLs by rule, falling back to a tree model trained on rule-matched URLs."""
    pages_df = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages_df, URL_RULES, fit_url_model(match_rules(pages_df, URL_RULES))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on three quarters of the documents and predict on all of them."""
    docs_df = read_table(spark, data_dir, "documents")
    profiles = fit_language_profiles(docs_df.filter(~held_out(4)))
    return identify_languages(docs_df, profiles, ["doc_id", held_out(4)])


def likelihood_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Adapt a subword model to six sevenths of the documents and score all of them."""
    model = read_piece_model(get_tokenizer_path(SCORING_VOCABULARY, tokenizer_dir))
    scored_df = score_documents(
        read_table(spark, data_dir, "documents"), model, ~held_out(7)
    )
    return scored_df.withColumn("is_training", ~F.col("is_training")).withColumnRenamed(
        "is_training", "held_out"
    )
