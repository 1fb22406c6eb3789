"""Document filtering with a cascade of quality rules that short-circuits on the first failure.

The rules are profiled on a sample and ordered by rejections per unit of cost. The order affects the
run time and which rule is reported as failing, but never whether a document passes. The cascade is
a single SQL expression per row, so it needs no shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.llm import measures
from retally.llm.columns import (
    evaluate_once,
    null_to_empty,
    with_struct_fields,
    split_words,
)
from retally.llm.measures import Measure
from retally.scratch import materialize

# Costs below this many seconds are indistinguishable from timing noise.
_MIN_COST_SECONDS = 0.001


class QualityRule(NamedTuple):
    """A named check. ``fails`` takes the ``measure`` value and the word count; a null result passes."""

    name: str
    measure: Measure
    fails: Callable[[Column, Column], Column]


class CascadeStep(NamedTuple):
    """A rule, its cost in ``seconds`` on the sample, and its rejection rate among rows that reach it."""

    rule: QualityRule
    seconds: float
    rejected_share: float


TOO_FEW_WORDS = QualityRule(
    "too_few_words", measures.word_count, lambda _, n_words: n_words < 20
)
REPEATED_PASSAGES = QualityRule(
    "repeated_passages",
    measures.repeated_words,
    lambda n_repeated, n_words: 100 * n_repeated > 30 * n_words,
)
PROSE_RULES = (
    TOO_FEW_WORDS,
    REPEATED_PASSAGES,
    QualityRule(
        "repeated_lines",
        measures.duplicate_lines,
        lambda n_dup_lines, n_words: 10 * n_dup_lines > n_words,
    ),
    QualityRule(
        "odd_word_length",
        measures.word_characters,
        lambda n_chars, n_words: ~n_chars.between(2 * n_words, 15 * n_words),
    ),
    QualityRule(
        "symbols", measures.symbols, lambda n_symbols, n_words: 4 * n_symbols > n_words
    ),
    QualityRule(
        "shouting",
        measures.capital_runs,
        lambda n_capital_runs, n_words: 2 * n_capital_runs > n_words,
    ),
    QualityRule(
        "few_letters",
        measures.words_with_letters,
        lambda n_alpha_words, n_words: 10 * n_alpha_words < 6 * n_words,
    ),
)


def check_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    report: Mapping[str, Measure] | None = None,
    sample_rows: int = 2_000,
) -> DataFrame:
    """Run :func:`apply_rules` on all of ``docs``, in the rule order chosen by :func:`plan_cascade`."""
    steps = plan_cascade(docs, rules, report, sample_rows)
    return apply_rules(docs, [step.rule for step in steps], report)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Add ``n_words``, ``failed_rule`` (the first rule that fails, or null) and ``kept``.

    A rule's measure is computed only for rows that reach the rule. Measures in ``report`` are the
    exception: they are computed once for every row, added as columns and reused by the rules. A null
    text is treated as empty. Each row is evaluated independently on its full text, so duplicate rows
    get identical results.
    """
    reported_measures = {"n_words": measures.word_count, **(report or {})}
    name_by_measure = {measure: name for name, measure in reported_measures.items()}
    text = null_to_empty("text")

    def evaluate_rule(rule: QualityRule, words: Column, metrics: Column) -> Column:
        measure_expr = (
            metrics[name_by_measure[rule.measure]]
            if rule.measure in name_by_measure
            else rule.measure(text, words)
        )
        return F.when(
            evaluate_once(
                measure_expr, lambda value: rule.fails(value, metrics["n_words"])
            ),
            rule.name,
        )

    def evaluate_cascade(words: Column) -> Column:
        def with_failed_rule(metrics: Column) -> Column:
            failures = [evaluate_rule(rule, words, metrics) for rule in rules]
            return metrics.withField(
                "failed_rule", F.coalesce(*failures, F.lit(None).cast("string"))
            )

        metric_cols = [
            measure(text, words).alias(name)
            for name, measure in reported_measures.items()
        ]
        return evaluate_once(F.struct(*metric_cols), with_failed_rule)

    return with_struct_fields(
        docs, evaluate_once(split_words(text), evaluate_cascade)
    ).withColumn("kept", F.isnull("failed_rule"))


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Mapping[str, Measure] | None = None,
    sample_rows: int = 2_000,
) -> list[CascadeStep]:
    """Order ``rules`` by rejections per unit of cost on a random sample of about ``sample_rows`` documents.

    A rule whose measure is in ``report`` has zero cost, since it is computed for every row anyway.
    """
    texts_df = docs.select("text")
    raw_sample_df = texts_df.sample(
        min(sample_rows / max(texts_df.count(), 1), 1.0), seed=0
    )
    sample_df = materialize(raw_sample_df.hint("rebalance"))
    precomputed_measures = {measures.word_count, *(report or {}).values()}

    outcome_counts = _count_joint_outcomes(sample_df, rules)
    overhead = _time_rules(sample_df, [])
    costs = [
        (
            0.0
            if rule.measure in precomputed_measures
            else _time_rules(sample_df, [rule]) - overhead
        )
        for rule in rules
    ]
    return order_rules(rules, costs, outcome_counts)


def order_rules(
    rules: Sequence[QualityRule],
    seconds: Sequence[float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Greedily order rules by rejections per second among the documents that pass the earlier rules.

    ``outcome_counts`` maps each tuple of per-rule failure flags to its document count.
    """
    costs = [max(cost, _MIN_COST_SECONDS) for cost in seconds]
    remaining, steps = list(range(len(rules))), []
    while remaining:
        rejected_counts = {
            index: sum(count for fails, count in outcome_counts.items() if fails[index])
            for index in remaining
        }
        _, _, best_index = min(
            (-rejected_counts[index] / costs[index], costs[index], index)
            for index in remaining
        )
        steps.append(
            CascadeStep(
                rules[best_index],
                costs[best_index],
                rejected_counts[best_index] / max(sum(outcome_counts.values()), 1),
            )
        )
        outcome_counts = {
            fails: count
            for fails, count in outcome_counts.items()
            if not fails[best_index]
        }
        remaining.remove(best_index)
    return steps


def _count_joint_outcomes(
    sample_df: DataFrame, rules: Sequence[QualityRule]
) -> dict[tuple[bool, ...], int]:
    rule_measures = {f"value_{index}": rule.measure for index, rule in enumerate(rules)}
    failure_flags = [
        rule.fails(F.col(name), F.col("n_words")).eqNullSafe(True)
        for name, rule in zip(rule_measures, rules)
    ]
    counts_df = (
        apply_rules(sample_df, [], rule_measures)
        .groupBy(F.array(*failure_flags))
        .count()
    )
    return {tuple(outcome): count for outcome, count in counts_df.collect()}


def _time_rules(sample_df: DataFrame, rules: Sequence[QualityRule]) -> float:
    """Return the faster of two runs in seconds, since the first run includes compilation."""
    results_df = apply_rules(sample_df, rules).select("n_words", "kept")
    durations = []
    for _ in range(2):
        start_time = time.perf_counter()
        results_df.write.format("noop").mode("append").save()
        durations.append(time.perf_counter() - start_time)
    return min(durations)
