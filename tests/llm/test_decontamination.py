"""Test benchmark decontamination against brute-force n-gram matching. The questions are synthetic."""

import random
import re

import pytest

from retally.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_dataframe, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_normalized(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_ngram_matches(text, items, ngram_size):
    words = tokenize_normalized(text)
    positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_normalized(item_text)
        for ngram in (
            item_words[i : i + ngram_size]
            for i in range(max(len(item_words) - ngram_size + 1, 1))
            if item_words
        ):
            for start in (
                i for i in range(len(words)) if words[i : i + len(ngram)] == ngram
            ):
                positions.update(range(start, start + len(ngram)))
                item_ids.add(str(item_id))
    return sorted(positions), sorted(item_ids)


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 150])
def test_matches_brute_force_with_single_and_multiple_automata(spark, automaton_bytes):
    rng = random.Random(0)

    def generate_text(num_words):
        vocabulary = ["a", "A", "ab", "b", "é", "É", "😀\xa0", "7"]
        return "".join(
            rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "_", "\x00"])
            for _ in range(num_words)
        )

    items = [
        (item_id, generate_text(num_words))
        for item_id, num_words in enumerate([0, 2, 3, 4, 4, 5, 6, 9, 9, 12, 12, 15], 5)
    ]
    texts = (
        [generate_text(rng.randrange(150)) for _ in range(150)]
        + [item_text for _, item_text in items]
        + EDGE_CASE_TEXTS
    )
    result = find_contamination(
        make_documents_df(spark, texts),
        create_dataframe(spark, items, ITEMS_SCHEMA),
        ["text"],
        4,
        automaton_bytes,
    )
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, (positions, item_ids) = tokenize_normalized(
            row.text
        ), find_ngram_matches(row.text, items, 4)
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
            len(words),
            len(positions),
            item_ids,
            bool(item_ids),
        )
        assert [
            i for span in row.spans for i in range(span.start_word, span.end_word)
        ] == positions
        for span in row.spans:
            assert (
                tokenize_normalized(row.text[span.start : span.end])
                == words[span.start_word : span.end_word]
            )


def test_spans_locate_question_and_answer_at_end_of_long_text(spark):
    schema = "item_id string, question string, answer string"
    items = create_dataframe(
        spark, [("q1", "Why is the sky green?", "Moss light")], schema
    )
    text = f"😀 {generate_prose(1, 200_000, 'cc')} (WHY is\nthe sky -- green) so: moss, light! Not moss lighting."
    (row,) = find_contamination(
        make_documents_df(spark, [text]), items, fields=["question", "answer"]
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHY is\nthe sky -- green",
        "moss, light",
    ]
    assert (row.n_hit, row.item_ids) == (7, ["q1"])


def test_handles_edge_case_items_duplicate_rows_and_conflicting_columns(spark):
    items = create_dataframe(
        spark, [(1, "a b"), (1, "a b"), (2, None), (3, "?!"), (None, "c")], ITEMS_SCHEMA
    )
    rows = [(1, "a b"), (1, "a b"), (None, "c"), (2, "b a"), (3, None)]
    docs = with_conflicting_columns(
        create_dataframe(spark, rows, DOCS_SCHEMA),
        "_earlier",
        "n_hit",
        "row",
        "contaminated",
    )
    assert collect_sorted_rows(
        find_contamination(docs, items), "doc_id", "n_hit", "item_ids"
    ) == [
        (None, 1, []),
        (1, 2, ["1"]),
        (1, 2, ["1"]),
        (2, 0, []),
        (3, 0, []),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        docs.filter("doc_id > 1")
    )


def test_handles_empty_inputs(spark):
    assert collect_sorted_rows(
        find_contamination(
            make_documents_df(spark, ["a"]), create_dataframe(spark, [], ITEMS_SCHEMA)
        ),
        "n_hit",
    ) == [(0,)]
    assert (
        find_contamination(
            make_documents_df(spark, []),
            create_dataframe(spark, [(1, "a")], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_plan_has_single_udf_pass_and_no_shuffle(spark, small_data):
    docs, items = (
        spark.read.parquet(f"{small_data}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    for result in (find_contamination(docs, items), drop_contaminated(docs, items)):
        assert get_physical_plan(result).count("ArrowEvalPython") == 1
        assert "Exchange" not in get_physical_plan(result)
