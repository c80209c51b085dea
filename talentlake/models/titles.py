"""Classification of free-text job titles into occupation families.

The job board already matches `ingénieur données` to a search for `data engineer`. Search queries therefore
serve as the family labels, and the queries that return a title are the evidence, which works in any language
without a dictionary. Rare titles get additional evidence from other titles that share their words.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.analytics.salaries import advertised_usd
from talentlake.functions.text import folded, words
from talentlake.operators.joins import lookup
from talentlake.operators.percentiles import amount_percentiles
from talentlake.operators.shaping import filter_not_null
from talentlake.sources.parquet import materialize

# Keywords for each seniority level, ordered from highest to lowest.
SENIORITY_WORDS = {
    "principal": ("principal", "staff", "head", "chief"),
    "lead": ("lead", "leiter", "leiterin", "responsable"),
    "senior": ("senior", "sénior", "sr", "confirmé"),
    "junior": ("junior", "jr", "graduate", "débutant"),
    "trainee": (
        "trainee",
        "intern",
        "stagiaire",
        "stagiair",
        "alternant",
        "praktikant",
        "werkstudent",
    ),
}

# A title's word votes carry the same weight as this many of its own adverts.
WORD_VOTE_WEIGHT = 5.0

# Pseudo-count assigned to no family, so that a title with little evidence does not get full confidence.
EVIDENCE_SMOOTHING = 2.0

# The vote total at which a title's words contribute half of their maximum evidence.
_HALF_VOTE = 0.01


def seniority(title: Column | str) -> Column:
    """Return the highest seniority level matched in a lower-cased title, defaulting to `regular`."""
    patterns = {
        level: rf"(?<!\p{{L}})({'|'.join(keywords)})(?!\p{{L}})"
        for level, keywords in SENIORITY_WORDS.items()
    }
    levels = [
        F.when(F.rlike(title, F.lit(pattern)), level)
        for level, pattern in patterns.items()
    ]
    return F.coalesce(*levels, F.lit("regular"))


def _sum_over_key(value_col: str, key: str) -> Column:
    """Sum `value_col` over a window partitioned by `key`. Each key has at most one row per search query."""
    return F.sum(value_col).over(Window.partitionBy(key))


def _word_votes(title_evidence: DataFrame) -> DataFrame:
    """Distribute up to `WORD_VOTE_WEIGHT` of evidence per title across the families of other titles that share its words."""
    with_totals = title_evidence.withColumn(
        "own_total", _sum_over_key("evidence", "job_title")
    )
    title_words = with_totals.withColumn(
        "word", F.explode(F.array_distinct(words("job_title")))
    )
    word_counts = title_words.groupBy("word", "family").agg(
        F.sum("evidence").alias("uses")
    )
    word_counts = word_counts.withColumn("all_uses", _sum_over_key("uses", "word"))
    candidates = lookup(
        title_words.select("job_title", "word", "own_total").distinct(),
        word_counts,
        ["word"],
        "inner",
    )
    with_evidence = candidates.join(
        title_evidence, ["job_title", "family"], "left"
    ).fillna(0, "evidence")
    # Smoothing down-weights words seen only once or twice. Cubing lets a discriminative word such as `analyst`
    # outweigh several that are common to all occupations.
    affinity = (F.col("uses") - F.col("evidence")) / (
        F.col("all_uses") - F.col("own_total") + WORD_VOTE_WEIGHT
    )
    votes = with_evidence.groupBy("job_title", "family").agg(
        F.sum(F.pow(affinity, 3)).alias("vote")
    )
    vote_share = F.col("vote") / (_sum_over_key("vote", "job_title") + _HALF_VOTE)
    return votes.select(
        "job_title", "family", (vote_share * WORD_VOTE_WEIGHT).alias("evidence")
    )


def classify_titles(adverts: DataFrame) -> DataFrame:
    """Return each normalised title with its `family`, `confidence` (share of the evidence), seniority and advert count.

    Titles that contain no words get a null family.
    """
    labelled = filter_not_null(adverts, "title").withColumns(
        {"job_title": folded("title"), "family": F.col("search_query")}
    )
    grouped = labelled.groupingSets(
        [["job_title", "family"], ["job_title"]], "job_title", "family"
    )
    counts = materialize(grouped.agg(F.count_distinct("id").alias("adverts")))
    titles = counts.filter(F.col("family").isNull()).select(
        "job_title", F.col("adverts").alias("advert_count")
    )
    classifiable = filter_not_null(counts, "family").filter(
        F.size(words("job_title")) > 0
    )
    title_evidence = classifiable.select(
        "job_title", "family", F.greatest("adverts", F.lit(1)).alias("evidence")
    )

    total_evidence = (
        title_evidence.union(_word_votes(title_evidence))
        .groupBy("job_title", "family")
        .agg(F.sum("evidence").alias("evidence"))
    )
    predictions = total_evidence.groupBy("job_title").agg(
        F.min(F.struct(-F.round("evidence", 9), "family"))["family"].alias("family"),
        (F.max("evidence") / (F.sum("evidence") + EVIDENCE_SMOOTHING)).alias(
            "confidence"
        ),
    )
    return titles.join(predictions, "job_title", "left").select(
        "job_title",
        "family",
        seniority("job_title").alias("seniority"),
        "advert_count",
        "confidence",
    )


def pay_by_occupation(
    current_adverts: DataFrame, families: DataFrame, markets: DataFrame
) -> DataFrame:
    """Compute quartiles of advertised pay in US dollars per country, family and seniority."""
    keys = ["search_country", "family", "seniority"]
    quartiles = {"p25_usd": 0.25, "median_usd": 0.5, "p75_usd": 0.75}
    classified = lookup(
        advertised_usd(current_adverts, markets), families, ["job_title"]
    )
    return amount_percentiles(classified, keys, "usd", quartiles).select(
        *keys, F.col("count").alias("advert_count"), *quartiles
    )
