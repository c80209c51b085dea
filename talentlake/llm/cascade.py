"""A short-circuit cascade of quality rules, ordered by rejections per unit of CPU time.

Tasks profile every rule on a sample and record which rules reject each text. Spark aggregates the results by verdict
pattern. Rules are then ordered greedily, scoring each only on the texts that pass the preceding rules, so that
overlapping rejections are not double-counted. Rule order affects the cost but never whether a text is kept.
"""

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from talentlake.llm import corpus
from talentlake.llm.rules import DEFAULT_RULES, Rule, TextMetrics


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its rejection rate and mean CPU time on the sampled texts that pass all preceding steps."""

    rule: Rule
    selectivity: float
    microseconds: float


def _precompute_metrics(text: bytes, measures: Sequence[str]) -> TextMetrics:
    metrics = TextMetrics(text)
    for name in measures:
        getattr(metrics, name)
    return metrics


def _profile_rules(
    text: bytes, rules: Sequence[Rule], measures: Sequence[str]
) -> tuple[list[bool], list[int]]:
    """Return each rule's verdict and CPU time in nanoseconds. Rules share only the precomputed metrics."""
    precomputed = vars(_precompute_metrics(text, measures))
    verdicts = []
    durations_ns = []
    for rule in rules:
        metrics = TextMetrics(text)
        vars(metrics).update(precomputed)
        start_ns = time.thread_time_ns()
        verdicts.append(bool(rule.rejects(metrics)))
        durations_ns.append(time.thread_time_ns() - start_ns)
    return verdicts, durations_ns


def order_rules(rules: Sequence[Rule], patterns: Sequence[Row]) -> list[CascadeStep]:
    """Order rules by rejections per unit cost, using the `texts` and `nanoseconds` totals of each `verdicts` pattern.

    Ties, such as between rules that reject nothing, are broken by lowest cost and then by input order.
    """

    def estimate_step(rule_idx: int) -> CascadeStep:
        num_texts = max(sum(pattern.texts for pattern in patterns), 1)
        num_rejected = sum(
            pattern.texts for pattern in patterns if pattern.verdicts[rule_idx]
        )
        total_ns = max(sum(pattern.nanoseconds[rule_idx] for pattern in patterns), 1)
        return CascadeStep(
            rules[rule_idx], num_rejected / num_texts, total_ns / num_texts / 1000
        )

    remaining, steps = list(range(len(rules))), []
    while remaining:
        candidates = {rule_idx: estimate_step(rule_idx) for rule_idx in remaining}
        best_idx = min(
            remaining,
            key=lambda i: (
                -candidates[i].selectivity / candidates[i].microseconds,
                candidates[i].microseconds,
            ),
        )
        steps.append(candidates[best_idx])
        remaining.remove(best_idx)
        patterns = [pattern for pattern in patterns if not pattern.verdicts[best_idx]]
    return steps


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    measures: Sequence[str] = (),
    sample_rows: int = 5000,
    seed: int = 0,
) -> list[CascadeStep]:
    """Order the rules by cost and selectivity, estimated on a sample of about `sample_rows` untruncated texts.

    `measures` lists the metrics that are reported for every text anyway, so their cost is excluded from rule timings.
    """
    texts_df = documents.select("text")
    sample_df = texts_df.sample(min(1.0, sample_rows / max(texts_df.count(), 1)), seed)

    def profile_batch(batch: Sequence[bytes]) -> dict:
        return dict(
            zip(
                ("verdicts", "times"),
                zip(*[_profile_rules(text, rules, measures) for text in batch]),
            )
        )

    profile_col = corpus.map_texts(
        documents.sparkSession,
        profile_batch,
        "verdicts array<boolean>, times array<bigint>",
    )
    total_ns = F.array(
        *[F.sum(F.col("tried.times")[rule_idx]) for rule_idx in range(len(rules))]
    )
    by_pattern = sample_df.select(profile_col.alias("tried")).groupBy("tried.verdicts")
    return order_rules(
        rules,
        by_pattern.agg(
            F.count("*").alias("texts"), total_ns.alias("nanoseconds")
        ).collect(),
    )


def apply_cascade(
    documents: DataFrame,
    steps: Sequence[CascadeStep],
    measures: Sequence[str] = (),
    into: str = "quality",
) -> DataFrame:
    """Apply the rules to each text in order, stopping at the first rejection.

    Adds a struct with the requested `measures` (counts from `rules.TextMetrics`), `kept`, and `rejected_by` (the name
    of the first rejecting rule, or null). Only `rejected_by` depends on rule order. Each row is evaluated on its text
    alone, so duplicate rows get the same result. Null text has no words, so the default rules reject it.
    """

    def evaluate_text(text: bytes) -> tuple:
        metrics = TextMetrics(text)
        rejected_by = next(
            (step.rule.name for step in steps if step.rule.rejects(metrics)), None
        )
        return (
            *[getattr(metrics, name) for name in measures],
            rejected_by is None,
            rejected_by,
        )

    def evaluate_batch(batch: Sequence[bytes]) -> dict:
        return dict(
            zip((*measures, "kept", "rejected_by"), zip(*map(evaluate_text, batch)))
        )

    fields = (
        "".join(f"{name} bigint, " for name in measures)
        + "kept boolean, rejected_by string"
    )
    return documents.withColumn(
        into, corpus.map_texts(documents.sparkSession, evaluate_batch, fields)
    )
