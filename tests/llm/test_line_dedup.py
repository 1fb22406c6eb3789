"""Test line deduplication against a sequential reference implementation."""

import random

import pytest

from retally.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import create_dataframe, collect_sorted_rows


def reference_line_dedup(texts, width):
    seen_windows = set()
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        stripped_lines = [line.strip(" \t\v\f\r") for line in lines]
        non_blank_line_nums = [
            line_num
            for line_num, stripped_line in enumerate(stripped_lines)
            if stripped_line
        ]
        duplicate_positions = set()
        for i in range(len(non_blank_line_nums) - width + 1):
            window = tuple(
                stripped_lines[line_num]
                for line_num in non_blank_line_nums[i : i + width]
            )
            if window in seen_windows:
                duplicate_positions.update(range(i, i + width))
            seen_windows.add(window)
        removed_line_nums = {non_blank_line_nums[i] for i in duplicate_positions}
        removed_line_nums.update(
            *(
                range(non_blank_line_nums[i], non_blank_line_nums[i + 1])
                for i in duplicate_positions
                if i + 1 in duplicate_positions
            )
        )
        deduplicated_text = "\n".join(
            line
            for line_num, line in enumerate(lines)
            if line_num not in removed_line_nums
        )
        yield doc_id, text and deduplicated_text, len(lines), len(removed_line_nums)


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = [
        "a\nb\nc\nd",
        "new\n\n a\n\nb\r\nc\nd\n\nend\nb\nc\nd",
        "a\nb\nx\nc\nd",
        "a\nb\nc\nd",
        "p\nq\nr\np\nq\nr",
    ]
    assert collect_sorted_rows(
        remove_repeated_lines(make_documents_df(spark, texts)),
        "doc_id",
        "text",
        "removed_spans",
    ) == [
        (0, texts[0], []),
        (1, "new\n\n\nend", [(2, 6), (9, 11)]),
        (2, texts[2], []),
        (3, "", [(0, 3)]),
        (4, "p\nq\nr", [(3, 5)]),
    ]


@pytest.mark.usefixtures("small_groups")
@pytest.mark.parametrize("width", [1, 3, 5])
def test_matches_reference_on_random_corpora_with_hot_key(spark, width):
    rng = random.Random(width)
    lines = ["a", "b", " a", "c d", "", "\t", "é", "ab"]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(25)))
        + i % 3 // 2 * "\n1\n2\n3\n4\n5"
        for i in range(300)
    ]
    texts += EDGE_CASE_TEXTS * 2
    deduplicated = remove_repeated_lines(make_documents_df(spark, texts), width)
    assert collect_sorted_rows(
        deduplicated, "doc_id", "text", "n_lines", "n_removed"
    ) == list(reference_line_dedup(texts, width))


def test_matches_reference_on_long_text_with_many_spans(spark):
    texts = ["\n".join(f"line {i}\nx\ny\nz" for i in range(50_000))]
    deduplicated = remove_repeated_lines(make_documents_df(spark, texts))
    assert collect_sorted_rows(
        deduplicated, "doc_id", "text", "n_lines", "n_removed"
    ) == list(reference_line_dedup(texts, 3))


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\nb\nc"),
        (2, "k\nl\nm"),
        (3, "x\ny\nz"),
        (None, "x\ny\nz"),
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, rows, DOCS_SCHEMA),
        "_document",
        "_spans",
        "window",
        "N_Lines",
    )
    deduplicated = remove_repeated_lines(docs)
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, "x\ny\nz"),
        *rows[:2],
        (2, ""),
        rows[3],
        (3, ""),
    ]
    assert set(collect_sorted_rows(deduplicated, "_document", "_spans", "n_lines")) == {
        ("extra", "extra", 3)
    }
    assert "Python" not in get_physical_plan(deduplicated)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
