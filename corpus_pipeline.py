"""From raw documents to token files: keep known languages, drop near copies and benchmark leaks, mix, encode.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except the
last return rows of `docs` and preserve its schema. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from talentlake.inputs import read_input
from talentlake.llm import decontamination, jaccard, language, mixing
from talentlake.llm.queries import standard_mix, store_tokens
from talentlake.session import build_session
from talentlake.sources.parquet import Workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn a profile for each `lang` in `docs` and keep documents matching any profile, regardless of their label.

    Documents whose text is null or has no letters are dropped. If no row has a `lang`, all rows are dropped.
    """
    return language.keep_languages(docs, language.learn_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates. Identical rows are kept once."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages from the `benchmark` table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_input(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix, each at most twice. Null is treated as its own source."""
    return mixing.mixed_documents(docs, standard_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write each row's token ids, then read back and return its `doc_id`, `start`, `n_tokens` and `ids_crc32`."""
    return store_tokens(docs, path)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, store_path: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet.

    Tokens are written to the new directory `store_path`, which defaults to one under the session's shared directory.
    """
    docs = read_input(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in STAGES:
            options = {"path": store_path} if stage is write_tokens else {}
            previous_docs, docs = docs, workspace.store(
                stage(spark, docs, sf_dir, **options)
            )
            workspace.free(previous_docs)
        return workspace.keep(docs)


def main() -> None:
    """Run the pipeline from the command line and print the number of documents and tokens written."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("store", help="a new folder for the token store")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.data, args.store).selectExpr(
            "count(*) AS documents", "sum(n_tokens) AS tokens"
        ).show()


if __name__ == "__main__":
    main()
