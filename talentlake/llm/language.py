"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists n-grams by descending frequency. A text is assigned the language whose profile has the smallest
out-of-place distance to the text's own. N-grams have one to three characters and are taken from lower-cased words
padded with a separator on each side. Frequency ties are broken by length, then by code point.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm import corpus
from talentlake.llm.arrays import find_runs
from talentlake.operators.ranking import top_k_per_key

UNDETERMINED = "und"

_SEPARATOR_CODE = ord(" ")
_CODE_BITS = 21


@cache
def _word_characters() -> np.ndarray:
    """Build a code point table that maps letters and combining marks to themselves and the rest to the separator."""
    codes = range(sys.maxunicode + 1)
    return np.fromiter(
        (
            code if unicodedata.category(chr(code))[0] in "LM" else _SEPARATOR_CODE
            for code in codes
        ),
        np.int32,
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's sorted distinct n-grams, each with its code points packed into an integer, and their counts."""
    codes = _word_characters()[
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    ].astype(np.int64)
    in_word = codes != _SEPARATOR_CODE
    bigrams = codes[:-1] << _CODE_BITS | codes[1:]
    trigrams = bigrams[:-1] << _CODE_BITS | codes[2:]
    ngrams = np.concatenate((codes, bigrams, trigrams))
    ngrams = ngrams.compress(
        np.concatenate((in_word, in_word[:-1] | in_word[1:], in_word[1:-1]))
    )
    ngrams.sort()
    starts, counts = find_runs(ngrams)
    return ngrams[starts], counts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("lang")
        for batch_slice in corpus.text_batch_slices(batch["text"]):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"][batch_slice].to_pylist(),
                batch["text"][batch_slice].to_pylist(),
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                ngrams, counts = _count_ngrams(
                    b" ".join(texts).decode(errors="replace")
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def learn_profiles(examples: DataFrame, size: int = 1000) -> DataFrame:
    """Return the `size` most frequent n-grams of each language, as `lang`, `gram` and a 1-based `rank`.

    N-grams are counted over the `text` of all examples with a non-null `lang`, including duplicate rows.
    """
    corpus.prepare_workers(examples.sparkSession)
    labelled = examples.select(
        F.col("lang").cast("string"), corpus.text_bytes()
    ).filter(F.col("lang").isNotNull())
    partial_counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram bigint, count bigint"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    return top_k_per_key(
        counts, ["lang"], [F.desc("count"), F.col("gram")], size, "rank"
    ).drop("count")


@dataclass(frozen=True)
class _Profiles:
    """All profiles, sorted by n-gram so that one search finds an n-gram's rank in every language that has it."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def of(cls, table: pa.Table) -> "_Profiles":
        languages, language_idx = np.unique(
            table["lang"].to_numpy(), return_inverse=True
        )
        ngrams, ngram_idx = np.unique(table["gram"].to_numpy(), return_inverse=True)
        ranks = table["rank"].to_numpy()
        size = int(ranks.max(initial=0))
        rank_matrix = np.zeros((len(ngrams), len(languages)), np.min_scalar_type(size))
        rank_matrix[ngram_idx, language_idx] = ranks
        return cls(languages.tolist(), ngrams, rank_matrix, size)

    def identify(self, text: str, size: int) -> tuple[str, float]:
        """Return the nearest language and its score: 1 minus its distance as a fraction of the maximum distance."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
        row_idx = np.minimum(np.searchsorted(self.grams, profile), len(self.grams) - 1)
        ranks = self.ranks[row_idx]
        max_penalty = max(self.size, size)
        is_known = (ranks > 0) & (self.grams[row_idx] == profile)[:, None]
        distances = np.where(
            is_known,
            np.abs(ranks - np.arange(1, len(profile) + 1)[:, None]),
            max_penalty,
        ).sum(axis=0)
        nearest = distances.argmin()
        return self.languages[nearest], 1 - distances[nearest] / (
            max_penalty * len(profile)
        )


def identify_languages(
    documents: DataFrame,
    profiles: DataFrame,
    size: int = 300,
    max_profile_rows: int = 300_000,
    into: str = "language",
) -> DataFrame:
    """Add each document's nearest `lang` in `profiles` and a `score`, based on its `size` most frequent n-grams.

    The score is 1 for identical ranks and 0 if no n-gram is known. Ties go to the first language in code point order.
    The result is `und` with score 0 if the text is null or has no letters, or if there are no profiles.
    Rows are classified independently by text. Profiles are broadcast; exceeding `max_profile_rows` raises ValueError.
    """
    table = profiles.limit(max_profile_rows + 1).toArrow()
    if len(table) > max_profile_rows:
        raise ValueError(
            f"The language profiles have more than {max_profile_rows} rows"
        )
    model = documents.sparkSession.sparkContext.broadcast(_Profiles.of(table))

    def identify(texts: Sequence[bytes]) -> dict:
        predictions = [
            model.value.identify(text.decode(errors="replace"), size) for text in texts
        ]
        return dict(zip(("lang", "score"), zip(*predictions)))

    return documents.withColumn(
        into,
        corpus.map_texts(documents.sparkSession, identify, "lang string, score double"),
    )


def keep_languages(
    documents: DataFrame,
    profiles: DataFrame,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep the rows whose text is in one of `languages`, which defaults to all languages with a profile.

    Drops undetermined (`und`) texts and those that match no profile well enough to score `min_score`.
    """
    temp_col = corpus.temp_column_name()
    language = F.col(temp_col)["lang"]
    score = F.col(temp_col)["score"]
    is_allowed = (
        language != UNDETERMINED if languages is None else language.isin(*languages)
    )
    return (
        identify_languages(documents, profiles, into=temp_col)
        .filter(is_allowed & (score >= min_score))
        .drop(temp_col)
    )
