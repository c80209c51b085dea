"""Reports on programming language usage, developer interest and employer demand."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.functions.text import answer_list, folded, words
from talentlake.operators.joins import lookup
from talentlake.operators.shaping import filter_not_null, union_all
from talentlake.plans.timeline import get_collection_dates, expand_by_date
from talentlake.sources.parquet import materialize


def _select_language_lists(survey: DataFrame) -> DataFrame:
    return survey.select(
        answer_list("languages_used").alias("used"),
        answer_list("languages_wanted").alias("wanted"),
    )


def count_used_and_wanted(survey: DataFrame) -> DataFrame:
    """Count, per language, the respondents who use it, want it, do both, or want it without using it."""
    language_lists = _select_language_lists(survey)
    respondent_count = language_lists.filter(F.size("used") > 0).count()
    mentions = language_lists.withColumn(
        "language", F.explode(F.array_union("used", "wanted"))
    )
    is_used, is_wanted = (
        F.array_contains(name, F.col("language")) for name in ("used", "wanted")
    )
    counts = mentions.groupBy("language").agg(
        F.count_if(is_used).alias("user_count"),
        F.count_if(is_wanted).alias("wanted_count"),
        F.count_if(is_used & is_wanted).alias("staying_count"),
        F.count_if(~is_used & is_wanted).alias("newcomer_count"),
    )
    return counts.withColumns(
        {
            "usage_share": F.try_divide("user_count", F.lit(respondent_count)),
            "retention": F.try_divide("staying_count", "user_count"),
        }
    )


def count_language_migrations(survey: DataFrame) -> DataFrame:
    """Count respondents who would switch from one language to another, and their share of all who would drop it."""
    language_lists = _select_language_lists(survey)
    dropped_languages = F.when(
        F.size("wanted") > 0, F.array_except("used", "wanted")
    ).alias("left")
    transitions = language_lists.groupBy(
        dropped_languages, F.array_except("wanted", "used").alias("adopted")
    ).count()
    outflows = transitions.withColumn("from_language", F.explode("left"))
    outflow_totals = outflows.groupBy("from_language").agg(
        F.sum("count").alias("leaver_count")
    )
    by_pair = outflows.withColumn("to_language", F.explode("adopted")).groupBy(
        "from_language", "to_language"
    )
    migrations = by_pair.agg(F.sum("count").alias("mover_count")).join(
        outflow_totals, "from_language"
    )
    return migrations.withColumn(
        "mover_share", F.col("mover_count") / F.col("leaver_count")
    )


def find_frequent_stacks(survey: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find all sets of two or more languages used by at least `min_percent` of developers, with support and lift."""
    transactions = materialize(
        survey.select(answer_list("languages_used").alias("items"))
    ).filter(F.size("items") > 0)
    total = max(transactions.count(), 1)
    # Subtract 0.5 from the minimum qualifying count so that rounding cannot shift the threshold.
    min_support = (-(-total * min_percent // 100) - 0.5) / total
    itemsets = materialize(
        FPGrowth(minSupport=min_support).fit(transactions).freqItemsets
    )

    support = F.col("freq") / total
    item_support = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("language"), support.alias("own")
    )
    stack_items = (
        itemsets.filter(F.size("items") > 1)
        .withColumn("language", F.explode("items"))
        .join(item_support, "language")
    )
    by_stack = stack_items.groupBy(
        F.array_join(F.sort_array("items"), ";").alias("languages")
    )
    return by_stack.agg(
        F.count("*").cast("int").alias("stack_size"),
        F.max("freq").alias("respondent_count"),
        F.max(support).alias("support"),
        (F.max(support) / F.product("own")).alias("lift"),
    )


def _resolve_languages(df: DataFrame, language_aliases: DataFrame) -> DataFrame:
    """Map each row's `spelling` to its canonical `language`, dropping unmatched rows."""
    return lookup(
        df.withColumn("spelling", folded("spelling")),
        language_aliases,
        ["spelling"],
        "inner",
    )


def _advert_text() -> Column:
    return F.concat_ws(" ", "title", "description")


def demand_trend(adverts: DataFrame, language_aliases: DataFrame) -> DataFrame:
    """Count the bronze adverts that mention each language per collection, with their share of all listed adverts.

    The share separates a language's growth from overall market growth. Any language mentioned at least once has a
    row in every collection, with a zero count where it has no mentions.
    """
    valid_adverts = filter_not_null(adverts, "id")
    group_keys = ["collection_date", "language"]
    # Adverts repeat unchanged across weekly collections, so group them first to tokenize each text only once.
    texts = valid_adverts.groupBy("id", _advert_text().alias("text")).agg(
        F.collect_set("collection_date").alias("dates")
    )
    tokens = texts.select(
        "id", "dates", F.explode(F.array_distinct(words("text"))).alias("spelling")
    )
    mentions = (
        _resolve_languages(tokens, language_aliases)
        .withColumn("collection_date", F.explode("dates"))
        .groupBy(*group_keys)
    )
    counts = materialize(mentions.agg(F.count_distinct("id").alias("advert_count")))
    collection_totals = materialize(
        valid_adverts.groupBy("collection_date").agg(
            F.count_distinct("id").alias("listed_adverts")
        )
    )
    date_spine = expand_by_date(
        counts.select("language").distinct(), get_collection_dates(collection_totals)
    )
    series = lookup(
        date_spine.join(counts, group_keys, "left").fillna(0),
        collection_totals,
        ["collection_date"],
    )
    return series.withColumn(
        "advert_share", F.col("advert_count") / F.col("listed_adverts")
    )


def supply_and_demand(
    adverts: DataFrame,
    repositories: DataFrame,
    survey: DataFrame,
    language_aliases: DataFrame,
) -> DataFrame:
    """Count, per canonical language, the bronze adverts that mention it, its silver repositories and its developers."""
    # Adverts repeat unchanged across weekly collections, so deduplicate first to tokenize each text only once.
    texts = (
        filter_not_null(adverts, "id")
        .select("id", _advert_text().alias("text"))
        .distinct()
    )
    mentions = _resolve_languages(
        texts.select("id", F.explode(words("text")).alias("spelling")), language_aliases
    )
    repo_counts = _resolve_languages(
        repositories.groupBy(F.col("language").alias("spelling")).count(),
        language_aliases,
    )
    answer_counts = survey.groupBy("languages_used").count()
    answer_languages = _resolve_languages(
        answer_counts.withColumn("spelling", F.explode(F.split("languages_used", ";"))),
        language_aliases,
    )
    developer_counts = answer_languages.select(
        "languages_used", "count", "language"
    ).distinct()

    union_inputs = [
        language_aliases.select("language"),
        mentions.groupBy("language").agg(F.count_distinct("id").alias("advert_count")),
        repo_counts.groupBy("language").agg(F.sum("count").alias("repo_count")),
        developer_counts.groupBy("language").agg(
            F.sum("count").alias("developer_count")
        ),
    ]
    agg_exprs = [
        F.sum(name).alias(name)
        for name in ("advert_count", "repo_count", "developer_count")
    ]
    totals = union_all(union_inputs).groupBy("language").agg(*agg_exprs).fillna(0)
    return totals.withColumn(
        "adverts_per_developer", F.try_divide("advert_count", "developer_count")
    )
