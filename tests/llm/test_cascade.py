"""Tests for the quality rules and their order in the filter cascade. The low-quality texts are synthetic."""

from pyspark.sql import Row

from talentlake.inputs import read_input
from talentlake.llm import queries
from talentlake.llm.cascade import CascadeStep, apply_cascade, order_rules, plan_cascade
from talentlake.llm.rules import DEFAULT_RULES, Rule, TextMetrics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    generate_words,
    make_corpus_df,
    text_of,
)
from tests.support import assert_rows

WORDS = generate_words(1, 120)
LINES = [text_of(WORDS[start : start + 10]) for start in range(0, 120, 10)]
LOW_QUALITY_TEXTS = {
    "too_short": text_of(WORDS[:49]),
    "repeated_phrases": text_of(WORDS[:60], WORDS[:40]),
    "repeated_lines": "\n".join([*LINES, *["k" * 200] * 4]),
    "odd_word_length": text_of([word * 4 for word in WORDS]),
    "many_symbols": text_of([f"{word}#" for word in WORDS]),
    "few_letter_words": text_of(WORDS, map(str, range(1000, 1050))),
    "shouting": text_of(WORDS).upper(),
    "bullet_lines": "\n".join(f"- {line}" for line in LINES),
    "cut_off_lines": "\n".join(f"{line}..." for line in LINES),
}


def test_each_rule_rejects_low_quality_text_and_accepts_clean_text():
    for rule in DEFAULT_RULES:
        assert rule.rejects(
            TextMetrics(LOW_QUALITY_TEXTS[rule.name].encode())
        ), rule.name
        assert not rule.rejects(TextMetrics("\n".join(LINES).encode())), rule.name


def test_text_metrics_match_hand_computed_values():
    metrics = TextMetrics("é b c\n \né b c\n \nd * <\né b c\r\nx x x x".encode())
    assert (
        metrics.n_words,
        metrics.word_chars,
        metrics.n_symbols,
        metrics.n_dup_lines,
        metrics.n_repeat_words,
    ) == (15, 17, 2, 1, 13)


def test_selectivity_excludes_texts_rejected_by_earlier_rules():
    rules = [Rule(name, bool) for name in ("twin", "dear", "cheap", "rare")]
    verdict_counts = {
        (1, 1, 1, 0): 40,
        (0, 1, 0, 0): 20,
        (0, 0, 0, 1): 6,
        (0, 0, 0, 0): 34,
    }
    patterns = [
        Row(
            verdicts=pattern,
            texts=n_texts,
            nanoseconds=[n_texts * cost for cost in (1100, 90_000, 1000, 1000)],
        )
        for pattern, n_texts in verdict_counts.items()
    ]
    steps = [
        (step.rule.name, step.selectivity, step.microseconds)
        for step in order_rules(rules, patterns)
    ]
    assert steps == [
        ("cheap", 0.4, 1),
        ("rare", 0.1, 1),
        ("dear", 20 / 54, 90),
        ("twin", 0, 1.1),
    ]


def test_plan_cascade_orders_slow_rule_last(spark):
    slow_rule = Rule(
        "slow", lambda metrics: sum(range(200_000)) > 0 and metrics.n_words < 30
    )
    quick_rule = Rule("quick", lambda metrics: metrics.n_words < 10)
    documents_df = make_corpus_df(
        spark, [(size, text_of(WORDS[:size])) for size in range(40)]
    )
    steps = plan_cascade(documents_df, [slow_rule, quick_rule])
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("quick", 10 / 40),
        ("slow", 20 / 30),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("empty", lambda metrics: not metrics.n_words),
        Rule("divides", lambda metrics: 1 / metrics.n_words > 0.9),
    ]
    result_df = apply_cascade(
        make_corpus_df(spark, [(1, ""), (2, "a"), (3, "a b")]),
        [CascadeStep(rule, 0, 1) for rule in rules],
    )
    assert_rows(
        result_df.select("doc_id", "quality.*"),
        [(1, False, "empty"), (2, False, "divides"), (3, True, None)],
    )


def test_edge_case_verdicts_are_independent_of_rule_order(spark):
    invalid_rows = list(enumerate([*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values()]))
    valid_rows = [
        (None, text_of(WORDS)),
        (None, text_of(WORDS)),
        (99, text_of(f"w{n}" for n in range(100_000))),
    ]
    documents_df = make_corpus_df(spark, invalid_rows + valid_rows)
    steps = plan_cascade(documents_df)
    for ordered_steps in (steps, steps[::-1]):
        result_df = apply_cascade(documents_df, ordered_steps)
        assert_preserves_columns(result_df, documents_df, "quality")
        assert_rows(
            result_df.select("doc_id", "quality.kept"),
            [(row[0], row in valid_rows) for row in invalid_rows + valid_rows],
        )


def test_handles_empty_input(spark):
    empty_df = make_corpus_df(spark, [])
    steps = plan_cascade(empty_df)
    assert [step.rule for step in steps] == list(DEFAULT_RULES)
    assert apply_cascade(empty_df, steps).isEmpty()


def test_verdicts_match_sample_labels(spark, sample_dir):
    labelled_df = queries.quality_verdicts(spark, sample_dir).join(
        read_input(spark, sample_dir, "labels"), "doc_id"
    )
    assert labelled_df.filter("base_failed AND kept").isEmpty()
    assert (
        labelled_df.filter("NOT base_failed")
        .selectExpr("avg(int(int(kept) = quality))")
        .first()[0]
        > 0.98
    )
