"""Tests for quality metrics against a pure-Python reference, and for rule ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from retally.llm import measures
from retally.llm.quality_rules import (
    PROSE_RULES,
    TOO_FEW_WORDS,
    QualityRule,
    apply_rules,
    check_quality,
    order_rules,
    plan_cascade,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
    generate_words,
)
from tests.support import create_dataframe, collect_sorted_rows

REPORT_METRICS = {
    "characters": measures.word_characters,
    "symbols": measures.symbols,
    "lines": measures.duplicate_lines,
    "repeated": measures.repeated_words,
}
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_prose(1, 19),
    "repeated_passages": f"{generate_prose(2, 20)} {generate_prose(2, 20)} {generate_prose(3, 60)}",
    "repeated_lines": "\n".join(
        f"{word} {i}a\nAgain" for i, word in enumerate(generate_words(4, 30))
    ),
    "odd_word_length": " ".join(word * 9 for word in generate_words(5, 40)),
    "symbols": " ".join(f"#{word}" for word in generate_words(6, 40)),
    "shouting": generate_prose(7).upper(),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    None: generate_prose(8, 20),
}


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a\n", "b\n", "b ", "#😀\r\n", " \n", "ab"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 8)], k=rng.randrange(90)))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a " * 200_000,
        generate_prose(1, 100_000) + "\n" + generate_prose(1, 500),
    ]
    actual = collect_sorted_rows(
        apply_rules(make_documents_df(spark, texts), [], REPORT_METRICS),
        "doc_id",
        "n_words",
        *REPORT_METRICS,
    )
    assert actual == [
        (doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_rejects_its_failing_text_regardless_of_order(spark):
    docs = make_documents_df(spark, FAILING_TEXT_BY_RULE.values())
    expected = [
        (doc_id, name, name is None) for doc_id, name in enumerate(FAILING_TEXT_BY_RULE)
    ]
    for result_df in (
        check_quality(docs),
        apply_rules(docs, PROSE_RULES[::-1], REPORT_METRICS),
    ):
        assert (
            collect_sorted_rows(result_df, "doc_id", "failed_rule", "kept") == expected
        )


def test_cascade_short_circuits_for_rejected_rows(spark):
    def raise_if_too_short(text, words):
        return F.when(
            F.size(words) < 20, F.raise_error("measured too early")
        ).otherwise(0)

    rules = [
        TOO_FEW_WORDS,
        QualityRule("fragile", raise_if_too_short, lambda value, _: value > 0),
    ]
    result_df = apply_rules(
        make_documents_df(spark, ["short", generate_prose(1)]), rules
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [(0, False), (1, True)]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [
        QualityRule(name, None, None)
        for name in ("thorough", "cheap", "overlapping", "useless")
    ]
    outcome_counts = {
        (True, True, True, False): 30,
        (True, False, False, False): 20,
        (False,) * 4: 50,
    }
    steps = order_rules(rules, [10.0, 1.0, 2.0, 0.5], outcome_counts)
    assert [(step.rule.name, step.rejected_share) for step in steps] == [
        ("cheap", 0.3),
        ("thorough", 20 / 70),
        ("useless", 0),
        ("overlapping", 0),
    ]


def test_faster_of_two_equivalent_rules_runs_first(spark):
    def count_words_slowly(text, words):
        return F.size(words) + F.length(F.sha2(F.repeat(text, 10_000), 512)) - 128

    slow_rule = QualityRule("slow", count_words_slowly, lambda count, _: count < 20)
    fast_rule = QualityRule(
        "quick", lambda text, words: F.size(words), lambda count, _: count < 20
    )
    docs = make_documents_df(
        spark, [generate_prose(seed, 10 + seed % 2 * 60) for seed in range(100)]
    )
    first, second = plan_cascade(docs, [slow_rule, fast_rule])
    assert (first.rule, first.rejected_share, second.rejected_share) == (
        fast_rule,
        0.5,
        0,
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_prose(1)),
        (50, generate_prose(1)),
        (None, generate_prose(1)),
    ]
    result_df = check_quality(
        with_conflicting_columns(
            create_dataframe(spark, rows, DOCS_SCHEMA), "kept", "N_WORDS", "failed_rule"
        )
    )
    assert result_df.count() == len(rows)
    assert collect_sorted_rows(result_df.filter("kept"), "doc_id") == [
        (None,),
        (50,),
        (50,),
    ]
    assert check_quality(make_documents_df(spark, [])).collect() == []


def test_cascade_is_a_single_scan_without_shuffles_or_python_udfs(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    plan = get_physical_plan(
        apply_rules(docs, PROSE_RULES, REPORT_METRICS).select(
            "doc_id", "kept", *REPORT_METRICS
        )
    )
    assert not re.search("Python|Exchange", plan)
    assert plan.count("array_distinct") == 2
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
