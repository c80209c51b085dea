"""Ridge regression on term lists, with the weights in a distributed table so that no process holds all of them.

The table has a `weight` for each `term`, identified by its 64-bit hash. The empty term is added to every row as the
intercept. Training partitions the examples into blocks of bounded size. In each iteration a block receives only its own
terms' values and returns one partial sum per term, so a term shared by all examples costs a row per block, not per example.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.operators.joins import lookup
from talentlake.sources.parquet import Workspace, materialize

# A block is a single row of examples with about this many terms in total. Each file of blocks is read in one piece.
_BLOCK_TERMS, _BLOCKS_PER_FILE = 2**17, 4

# A small loss reduction can be followed by a large one, so convergence is checked over the last few iterations.
_CONVERGENCE_WINDOW = 3

_log = logging.getLogger(__name__)


def fit_weights(
    examples: DataFrame,
    penalty: float,
    tolerance: float,
    block_terms: int = _BLOCK_TERMS,
) -> DataFrame:
    """Fit weights for `terms` that minimise the squared error in `label`, with L2 regularisation of strength `penalty`.

    The intercept is not penalised. Conjugate gradient runs until the relative loss reduction is within `tolerance`.
    """
    with Workspace(examples.sparkSession) as workspace:
        indexed = workspace.store(
            examples.select(
                F.monotonically_increasing_id().alias("example"), "label", _hash_terms()
            )
        )
        agg_exprs = (
            F.sum(F.size("terms")),
            F.avg("label"),
            F.var_pop("label") * F.count("*"),
        )
        total_terms, label_mean, loss = indexed.agg(*agg_exprs).first()
        num_blocks = total_terms // block_terms + 1
        blocked = indexed.withColumn(
            "block", F.pmod(F.xxhash64("example"), F.lit(num_blocks))
        )
        example_terms = blocked.repartition(
            num_blocks // _BLOCKS_PER_FILE + 1, "block"
        ).withColumn("term", F.explode("terms"))
        blocks = workspace.store(_pack_blocks(example_terms))
        state = checkpoint = workspace.store(
            _initial_state(example_terms, label_mean, penalty)
        )
        workspace.free(indexed)

        improvements = []
        while loss > 0 and (
            len(improvements) < _CONVERGENCE_WINDOW
            or sum(improvements[-_CONVERGENCE_WINDOW:]) > tolerance * loss
        ):
            previous_checkpoint, checkpoint = checkpoint, workspace.store(
                _with_hessian_product(state, blocks)
            )
            workspace.free(previous_checkpoint)
            state, improvement = _conjugate_gradient_step(checkpoint)
            improvements.append(improvement)
            loss -= improvement
        _log.info(
            "The loss settled at %g after %d steps over %d blocks",
            loss,
            len(improvements),
            num_blocks,
        )
        return workspace.keep(state.select("term", "weight"))


def apply_weights(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace each row's `terms` with `prediction`, the sum of their weights. Unknown terms are ignored."""
    indexed = materialize(
        df.withColumns(
            {"_row": F.monotonically_increasing_id(), "terms": _hash_terms()}
        )
    )
    weighted_terms = lookup(
        indexed.select("_row", F.explode("terms").alias("term")),
        weights,
        ["term"],
        "inner",
    )
    predictions = weighted_terms.groupBy("_row").agg(
        F.sum("weight").alias("prediction")
    )
    return indexed.join(predictions, "_row").drop("_row", "terms")


def _hash_terms() -> Column:
    return F.array_distinct(
        F.transform(F.array_append("terms", ""), lambda term: F.xxhash64(term))
    ).alias("terms")


def _pack_blocks(example_terms: DataFrame) -> DataFrame:
    """Collect each block's `examples`, encoding each example as indices into the block's sorted terms."""
    indexed = example_terms.withColumn(
        "place", F.dense_rank().over(Window.partitionBy("block").orderBy("term")) - 1
    )
    encoded = indexed.groupBy("block", "example").agg(
        F.collect_list("place").alias("places")
    )
    return encoded.groupBy("block").agg(F.collect_list("places").alias("examples"))


def _initial_state(
    example_terms: DataFrame, label_mean: float, penalty: float
) -> DataFrame:
    """Build the per-term solver state for a model that predicts `label_mean`. `scale` is the Jacobi preconditioner."""
    block_stats = example_terms.groupBy("term", "block").agg(
        F.count("*").alias("uses"), F.sum(F.col("label") - label_mean).alias("error")
    )
    is_intercept = F.col("term") == F.xxhash64(F.lit(""))
    term_penalty = F.when(is_intercept, 0.0).otherwise(penalty)
    state = block_stats.groupBy("term").agg(
        F.collect_list("block").alias("blocks"),
        term_penalty.alias("penalty"),
        (F.sum("uses") + term_penalty).alias("scale"),
        F.when(is_intercept, label_mean).otherwise(0.0).alias("weight"),
        F.sum("error").alias("residual"),
    )
    return state.withColumn("direction", F.col("residual") / F.col("scale"))


def _with_hessian_product(state: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add `response`, the Hessian-vector product: the drop in each term's residual per unit step along `direction`.

    Sort-merge joins are forced because a broadcast would collect all terms or examples in one process every iteration.
    """
    term_directions = state.select(
        F.explode("blocks").alias("block"), F.struct("term", "direction").alias("value")
    )
    block_directions = term_directions.groupBy("block").agg(
        F.sort_array(F.collect_list("value")).alias("values")
    )
    block_inputs = blocks.join(
        block_directions.select("block", "values.term", "values.direction").hint(
            "merge"
        ),
        "block",
    )

    def compute_delta(indices: Column) -> Column:
        delta = F.aggregate(
            indices, F.lit(0.0), lambda acc, index: acc + F.col("direction")[index]
        )
        return F.struct(
            F.transform(indices, lambda index: F.col("term")[index]).alias("terms"),
            delta.alias("change"),
        )

    deltas = block_inputs.select(
        F.inline(F.transform("examples", compute_delta))
    ).select(F.explode("terms").alias("term"), "change")
    joined = state.join(
        deltas.groupBy("term").agg(F.sum("change").alias("response")).hint("merge"),
        "term",
    )
    return joined.withColumn(
        "response", F.col("response") + F.col("penalty") * F.col("direction")
    )


def _conjugate_gradient_step(state: DataFrame) -> tuple[DataFrame, float]:
    """Minimise the loss along `direction` and compute the next direction. Return the new state and the loss reduction."""
    weight, residual, direction, response, scale = map(
        F.col, ("weight", "residual", "direction", "response", "scale")
    )
    products = (
        direction * residual,
        direction * response,
        response * residual / scale,
        response * response / scale,
    )
    slope, curvature, cross_term, response_sq_norm = state.agg(
        *map(F.sum, products)
    ).first()
    if curvature <= 0:
        return state.drop("response"), 0.0
    step_size = slope / curvature
    new_residual = residual - step_size * response
    beta = (step_size * response_sq_norm - cross_term) / curvature
    updates = {
        "weight": weight + step_size * direction,
        "residual": new_residual,
        "direction": new_residual / scale + beta * direction,
    }
    return state.withColumns(updates).drop("response"), step_size * slope
