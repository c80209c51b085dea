"""Keyword search over the collected adverts, scored by BM25."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions.numbers import to_long
from talentlake.functions.text import words
from talentlake.operators.joins import lookup
from talentlake.searches import PHRASES
from talentlake.sources.parquet import materialize, create_small_df

# Standard BM25 parameters: k1 controls term frequency saturation and b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def keyword_search(
    current_adverts: DataFrame, phrases: Sequence[str] = PHRASES
) -> DataFrame:
    """Return the current adverts containing all terms of each phrase (`search_query`), with a BM25 `relevance` score.

    Documents are tokenized once. Only their length and matching tokens are materialized for scoring.
    """
    queries = create_small_df(
        current_adverts.sparkSession,
        list(zip(dict.fromkeys(phrases))),
        "search_query string",
    )
    queries = queries.withColumn(
        "words", F.array_distinct(words(F.lower("search_query")))
    )
    terms = queries.select(
        "search_query",
        F.size("words").alias("needed"),
        F.explode("words").alias("word"),
    )
    vocabulary = sorted({term.word for term in terms.collect()})

    tokenized = current_adverts.withColumn(
        "words", words(F.lower(F.concat_ws(" ", "job_title", "description")))
    )
    hits = F.filter("words", lambda word: word.isin(vocabulary)).alias("hits")
    adverts = materialize(
        tokenized.select(
            "advert_id", "search_country", F.size("words").alias("length"), hits
        )
    )
    doc_count, avg_doc_length = adverts.agg(F.count("*"), F.avg("length")).first()

    postings = adverts.withColumn("word", F.explode(F.array_distinct("hits")))
    doc_freq = F.count("*")
    idf = postings.groupBy("word").agg(
        F.log1p((doc_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    term_freq = F.size("hits") - F.size(F.array_remove("hits", F.col("word")))
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("length") / F.lit(avg_doc_length)
    )
    scored = postings.join(F.broadcast(terms.join(idf, "word")), "word")
    matches = scored.groupBy(
        "search_query", "advert_id", "search_country", "needed"
    ).agg(
        F.sum(
            F.col("rarity") * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
        ).alias("relevance"),
        F.count("*").alias("found"),
    )
    return matches.filter(F.col("found") == F.col("needed")).drop("found", "needed")


def compare_with_board(matches: DataFrame, bronze: DataFrame) -> DataFrame:
    """Flag matches that the job board's own search ever returned, sorted by phrase and descending relevance."""
    join_keys = ["search_query", "advert_id"]
    board_results = bronze.select(
        "search_query", to_long("id").alias("advert_id")
    ).distinct()
    flagged = lookup(
        matches, board_results.withColumn("found_by_board", F.lit(True)), join_keys
    ).fillna(False)
    return flagged.orderBy("search_query", F.desc("relevance"), "advert_id")
