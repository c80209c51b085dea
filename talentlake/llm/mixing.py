"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into blocks of equal word count. The
schedule assigns a source to each slot of the mix: point `i` of the van der Corput sequence falls into one source's
interval of the cumulative weights. A source's `k`-th slot is joined with its `k`-th block. The full mix therefore
matches the target word counts exactly, and any contiguous range matches the proportions to within a few blocks.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm import corpus
from talentlake.llm.arrays import lengths_to_offsets
from talentlake.llm.words import word_bounds
from talentlake.operators.joins import lookup
from talentlake.operators.ranking import first_per_key
from talentlake.operators.sequences import (
    SLICE_COLUMN,
    number_rows_per_key,
    add_preceding_sum,
)
from talentlake.sources.parquet import Workspace, create_small_df

Weights = Mapping[str | None, float]

# Rows with the same content key are interchangeable, and are distinguished by a `copy` number.
_CONTENT_KEY = ["source", "doc_id", "text_key"]
_ROW_KEY = [*_CONTENT_KEY, "copy"]

_LEAST_SLICES, _DOCUMENTS_PER_SLICE = 256, 100_000


def capped_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    total: Fraction,
    max_epochs: Fraction,
) -> list[Fraction]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    shares = [Fraction(weight) for weight in weights]
    caps = [max_epochs * size for size in sizes]
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(shares)
    for source in sorted(
        (i for i, share in enumerate(shares) if share),
        key=lambda i: caps[i] / shares[i],
    ):
        targets[source] = min(caps[source], total * shares[source] / remaining_weight)
        total = total - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def van_der_corput(indices: np.ndarray, bits: int) -> np.ndarray:
    """Return van der Corput points in units of `2 ** -bits` by reversing the bits of each index."""
    return sum(
        ((indices >> bit & 1) << (bits - 1 - bit) for bit in range(bits)),
        np.zeros_like(indices),
    )


def _count_earlier_below(
    indices: np.ndarray, points: np.ndarray, bound: np.ndarray | int, bits: int
) -> np.ndarray:
    """Count the points before each index that are below `bound`, without enumerating them.

    Each set bit of an index represents a run of evenly spaced earlier points, offset by the point's low bits.
    """
    count = np.zeros_like(indices)
    for bit in range(bits):
        spacing = 1 << (bits - bit)
        count += (indices >> bit & 1) * (
            (bound - points % (spacing // 2) + spacing - 1) // spacing
        )
    return count


def source_schedule(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Return one row per 0-based `slot`, with its assigned `source_number` and its `rank` among that source's slots.

    Source `n` gets exactly `block_counts[n]` slots. Points beyond the last source are skipped. Ranks are computed
    from each point's bits, which avoids sorting a potentially large source in a single task.
    """
    corpus.prepare_workers(spark)
    bounds = lengths_to_offsets(block_counts)
    bits = int(bounds[-1]).bit_length()

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = batch["id"].to_numpy()
            points = van_der_corput(indices, bits)
            indices, points = indices[points < bounds[-1]], points[points < bounds[-1]]
            source = np.searchsorted(bounds, points, "right") - 1
            slot, low, high = (
                _count_earlier_below(indices, points, bounds[i], bits)
                for i in (-1, source, source + 1)
            )
            yield pa.record_batch(
                {"slot": slot, "source_number": source, "rank": high - low}
            )

    n_partitions = max(spark.sparkContext.defaultParallelism, 2**bits // 2**24)
    return spark.range(2**bits, numPartitions=n_partitions).mapInArrow(
        assign_slots, "slot bigint, source_number bigint, rank bigint"
    )


@dataclass(frozen=True)
class MixPlan:
    """The slot assignments and per-document usage of a data mix.

    `pieces` has one row per document chunk: `n_words` words starting at `word_start`, from pass `epoch`, placed in
    `slot` at word offset `slot_offset`. `usage` has one row per input row: its `size`, its source's `source_size`
    and `target`, and the number of words `taken` from it. Both identify an input row by `source`, `doc_id`,
    `text_key` and `copy`.
    """

    pieces: DataFrame
    usage: DataFrame


def _document_sizes(documents: DataFrame) -> DataFrame:
    def count_words(texts: Sequence[bytes]) -> dict:
        return {"size": [len(text.split()) for text in texts]}

    size = corpus.map_texts(documents.sparkSession, count_words, "size bigint")[
        "size"
    ].alias("size")
    return documents.select(
        F.col("source").cast("string"), corpus.doc_id(), corpus.text_key(), size
    )


def _shuffled_blocks(df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's documents in shuffled order for each epoch, and split them at block boundaries."""
    doc_epochs = df.filter((F.col("size") > 0) & (F.col("epochs") > 0))
    doc_epochs = doc_epochs.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1))
    )
    doc_epochs = doc_epochs.withColumn(
        "draw", F.xxhash64("doc_id", "text_key", "copy", "epoch", F.lit(seed))
    )
    doc_epochs = doc_epochs.withColumn(
        SLICE_COLUMN, F.col("epoch") * F.col("slices") + F.pmod("draw", "slices")
    )
    spans = add_preceding_sum(
        doc_epochs,
        "start",
        ["source_number"],
        ["draw", "doc_id", "text_key", "copy"],
        F.col("size"),
    )

    spans = spans.filter(F.col("start") < F.col("words"))
    spans = spans.withColumn("end", F.least(F.col("start") + F.col("size"), "words"))
    chunks = spans.withColumn(
        "rank",
        F.explode(
            F.expr(f"sequence(start DIV {block_words}, (end - 1) DIV {block_words})")
        ),
    )
    block_start = F.col("rank") * block_words
    start = F.greatest("start", block_start)
    end = F.least("end", block_start + block_words)
    position_cols = {
        "slot_offset": start - block_start,
        "word_start": start - F.col("start"),
        "n_words": end - start,
    }
    return chunks.withColumns(position_cols).select(
        "source_number", "rank", *_ROW_KEY, "epoch", *position_cols
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    total_epochs: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
    max_sources: int = 100_000,
) -> MixPlan:
    """Plan a weighted mix of `total_epochs` times the corpus's word count, capping each source at `max_epochs`.

    `weights` may be a function of the source names, sorted by code point with null last. Null is a valid source,
    and sources without a weight are excluded. Words are split on ASCII whitespace; null text has no words and is
    never sampled. All rows count, including duplicates. Each source contributes its target rounded down, so only its
    last block can be partial. The mix is deterministic given the rows and `seed`. One row per source is collected
    to the driver; exceeding `max_sources` raises ValueError.
    """
    if block_words < 1 or min(total_epochs, max_epochs) < 0:
        raise ValueError("block_words must be positive, and epochs cannot be negative")
    spark = documents.sparkSession
    with Workspace(spark) as workspace:
        rows = number_rows_per_key(
            workspace.store(_document_sizes(documents)), "copy", _CONTENT_KEY, []
        )
        size_by_source = dict(
            rows.groupBy("source").agg(F.sum("size")).limit(max_sources + 1).collect()
        )
        if len(size_by_source) > max_sources:
            raise ValueError(f"There are more than {max_sources} sources")
        names = sorted(size_by_source, key=lambda name: (name is None, name))
        source_weights = weights(names) if callable(weights) else weights
        if min(source_weights.values(), default=0) < 0:
            raise ValueError("Weights cannot be negative")
        sizes = [size_by_source[name] for name in names]
        total_words = Fraction(str(total_epochs)) * sum(sizes)
        epoch_cap = Fraction(str(max_epochs))
        targets = capped_targets(
            sizes,
            [source_weights.get(name, 0) for name in names],
            total_words,
            epoch_cap,
        )

        n_slices = max(_LEAST_SLICES, rows.count() // _DOCUMENTS_PER_SLICE)
        sources = [
            (
                name,
                source_number,
                size,
                float(target),
                math.floor(target),
                math.ceil(target / max(size, 1)),
                n_slices,
            )
            for source_number, (name, size, target) in enumerate(
                zip(names, sizes, targets)
            )
        ]
        columns = "source_number bigint, source_size bigint, target double, words bigint, epochs int, slices bigint"
        rows = lookup(
            rows,
            F.broadcast(create_small_df(spark, sources, f"source string, {columns}")),
            ["source"],
        )
        schedule = source_schedule(
            spark, [-(-math.floor(target) // block_words) for target in targets]
        )
        pieces = schedule.join(
            _shuffled_blocks(rows, block_words, seed), ["source_number", "rank"]
        )
        pieces = workspace.keep(pieces.drop("source_number", "rank"))
    sampled_words = pieces.groupBy(*_ROW_KEY).agg(F.sum("n_words").alias("taken"))
    usage = lookup(
        rows.select(*_ROW_KEY, "size", "source_size", "target"), sampled_words, _ROW_KEY
    ).fillna(0, "taken")
    return MixPlan(pieces, usage)


def mixed_documents(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Apply `plan` to the `documents` it was built from, returning each row once per time it is sampled.

    The document in which a source reaches its target is truncated at that word, and `n_chars` is updated if present.
    Rows with the same source, id and text count separately, but all take their other columns from one of those rows.
    """
    samples = (
        plan.pieces.groupBy(*_ROW_KEY, "epoch")
        .agg(F.sum("n_words").alias("n_words"))
        .select(*_CONTENT_KEY, "n_words")
    )
    keys = [F.col("source").cast("string"), corpus.doc_id(), corpus.text_key()]
    keyed_docs = documents.select(
        *keys,
        corpus.tiebreak_order(documents)[-1].alias("tie"),
        F.struct("*").alias("row"),
    )
    sampled_docs = lookup(
        samples,
        first_per_key(keyed_docs, _CONTENT_KEY, [F.col("tie")]),
        _CONTENT_KEY,
        "inner",
    )

    def truncate_texts(texts: pa.Array, counts: pa.Array) -> pa.Array:
        def truncate(text: bytes, count: int) -> bytes | None:
            return (
                text[: word_bounds(text)[1][count - 1]]
                if len(text.split()) > count
                else None
            )

        return pa.array(
            (
                truncate(text.as_py(), count.as_py())
                for text, count in zip(texts, counts)
            ),
            pa.binary(),
        )

    truncated_text = F.arrow_udf(truncate_texts, "binary")(
        F.col("row.text").cast("string").cast("binary"), "n_words"
    ).cast("string")
    truncated_row = F.col("row").withField("text", F.col("head"))
    if "n_chars" in documents.columns:
        truncated_row = truncated_row.withField("n_chars", F.length("head"))
    row = F.when(F.col("head").isNotNull(), truncated_row).otherwise(F.col("row"))
    return (
        sampled_docs.withColumn("head", truncated_text)
        .select(row.alias("row"))
        .select("row.*")
    )
