"""Queries that run each corpus operator on the full `documents`, `benchmark` and `labels` tables in a directory."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.inputs import read_input
from talentlake.llm import (
    cascade,
    classifier,
    cross_entropy,
    decontamination,
    jaccard,
    language,
    mixing,
    repeats,
)
from talentlake.llm.rules import MAX_REPEATED_PERCENT, MIN_WORDS
from talentlake.llm.token_store import TokenStore
from talentlake.llm.tokenizer import Encoder, vocabulary_path
from talentlake.sources.files import new_folder_path

VOCABULARY = "word_bpe_49k.json"

_END_ID = 2
_SOURCE_WEIGHTS = (5, 2, 1)
_MIN_QUALITY_SCORE = 0.3
_BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row is in `fold`, using the CRC-32 of `doc_id` as a string. Null ids are in no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of 50+ words, and remove later occurrences from its text."""
    return repeats.remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id", "repeats.*"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams shared with the benchmark, and hash the matching item ids."""
    matches = decontamination.find_contamination(
        _read_texts(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )
    return matches.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents when training the profiles."""
    documents = read_input(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = language.identify_languages(
        documents, language.learn_profiles(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, F.col("language.lang").alias("lang_pred"), "language.score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it is too short or repetitive, and whether it passes all rules."""
    documents = _read_texts(spark, data_dir)
    results = cascade.apply_cascade(
        documents,
        cascade.plan_cascade(documents, measures=_BASE_METRICS),
        _BASE_METRICS,
    )
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return results.select("doc_id", "quality.*").select(
        "doc_id", *_BASE_METRICS, failed.alias("base_failed"), "kept"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard.near_duplicate_groups(_read_texts(spark, data_dir)).select(
        "doc_id", "duplicates.*"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a nearest-neighbour classifier, holding out a fifth of the labels."""
    documents = _read_texts(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = classifier.fit_neighbours(
        documents, read_input(spark, data_dir, "labels").filter(~held_out)
    )
    scored = classifier.score_quality(documents, model).select(
        "doc_id", held_out, "quality.score"
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= _MIN_QUALITY_SCORE).cast("int")
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy under a high-quality document model minus that under a full-corpus model."""
    positives = read_input(spark, data_dir, "labels").filter(F.col("quality") == 1)
    return cross_entropy.score_cross_entropy(
        _read_texts(spark, data_dir), positives
    ).select("doc_id", "cross_entropy.*")


def standard_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a 1.5-epoch mix, cycling weights 5, 2, 1 over the sorted sources and capping each at two epochs."""
    return mixing.plan_mix(
        documents, lambda sources: dict(zip(sources, cycle(_SOURCE_WEIGHTS))), 1.5, 2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document, with its source's size and target."""
    usage = standard_mix(read_input(spark, data_dir, "documents")).usage
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def store_tokens(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write a new token store (in the shared directory by default) and read back a summary of each document."""
    spark = documents.sparkSession
    encoder = Encoder.load(spark, vocabulary_path(VOCABULARY), _END_ID, by_word=True)
    store = TokenStore.write(
        documents, encoder, path or new_folder_path(spark, "tokens")
    )
    checksums = store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return store.positioned(checksums, "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's start position, token count and checksum in a new token store."""
    return store_tokens(_read_texts(spark, data_dir))
