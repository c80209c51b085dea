"""Helpers for building small test corpora. All text is synthetic, including low-quality text and unusual characters."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.sources.parquet import create_small_df

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "1 2 3",
    "a\x00b c d   İ ΟΔΟΣ 😀",
    "z" * 70_000,
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "text_key",
        "digest",
        "size",
        "count",
        "score",
        "rank",
        "shard",
        "target",
        "head",
        "row",
        "copy",
        "n_words",
    ),
    *(
        "start",
        "label",
        "origin",
        "node",
        "marks",
        "items",
        "tie",
        "_rank",
        "_slice",
        "_found",
        "a.b",
        "with space",
    ),
)

_SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ne", "ra"),
    "bb": ("sch", "ung", "ber", "öt", "ei", "zw"),
    "cc": ("ή", "κο", "λα", "μπ", "ος", "τι"),
}


def generate_words(seed: int, n_words: int, lang: str = "aa") -> list[str]:
    """Generate reproducible random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def text_of(*passages: Sequence[str]) -> str:
    """Join the words of all passages with spaces."""
    return " ".join(word for passage in passages for word in passage)


def make_corpus_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = TEXT_SCHEMA,
    tasks: int = 3,
) -> DataFrame:
    """Create a DataFrame with `tasks` partitions and extra columns that collide with the operators' column names."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS} | {
        "tags": F.create_map(F.lit("k"), F.lit(1))
    }
    return (
        create_small_df(spark, list(rows), schema)
        .withColumns(extra_columns)
        .repartition(tasks)
    )


def assert_preserves_columns(
    result_df: DataFrame, documents_df: DataFrame, *added_columns: str
) -> None:
    """Assert that the result has the input columns with unchanged types, followed by the added columns."""
    assert result_df.dtypes[: len(documents_df.columns)] == documents_df.dtypes
    assert result_df.columns[len(documents_df.columns) :] == list(added_columns)
