"""Per-stage and end-to-end tests of the corpus pipeline on synthetic documents with injected defects."""

import pytest

import corpus_pipeline
from retally.scratch import materialize
from tests.llm.corpus import generate_prose, with_conflicting_columns, generate_words
from tests.support import append_file, create_dataframe, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

CLEAN_TEXTS = {
    doc_id: generate_prose(doc_id, 60 + 10 * doc_id, ("aa", "bb")[doc_id % 2])
    for doc_id in range(40)
}
BENCHMARK_QUESTION = " ".join(generate_words("question", 15))
LONG_SINGLE_LINE = " ".join(generate_words("one line", 50_000))
INJECTED_TEXTS = {
    100: None,
    101: "",
    102: "12 34 56",
    103: "αυτό είναι άλλη γλώσσα " * 20,
    104: CLEAN_TEXTS[2],
    105: f"{generate_prose(105)}\n{CLEAN_TEXTS[4]}",
    106: LONG_SINGLE_LINE,
    107: f"{LONG_SINGLE_LINE} kaki",
    108: f"{generate_prose(108)} {BENCHMARK_QUESTION.upper()}",
}
DOCUMENT_ROWS = [
    (
        doc_id,
        text,
        ("aa", "bb")[doc_id % 2] if doc_id in CLEAN_TEXTS else None,
        ("x", "y", None)[doc_id % 3],
        text and len(text) or None,
    )
    for doc_id, text in (CLEAN_TEXTS | INJECTED_TEXTS).items()
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("pipeline")
    append_file(data_dir / "documents.parquet", DOCUMENT_ROWS, DOCUMENTS_SCHEMA)
    append_file(
        data_dir / "benchmark.parquet",
        [(1, BENCHMARK_QUESTION)],
        "item_id bigint, text string",
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_preserves_extra_columns(spark, data):
    extra_columns = (
        "row",
        "score",
        "rejected",
        "n_removed",
        "fingerprint",
        "contaminated",
        "spans",
        "copies",
    )
    docs = with_conflicting_columns(
        create_dataframe(spark, [*DOCUMENT_ROWS, DOCUMENT_ROWS[0]], DOCUMENTS_SCHEMA),
        *extra_columns,
    )
    expected_texts = CLEAN_TEXTS | INJECTED_TEXTS
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101, 102, 103}, {104}, {107}, {108}]
    ):
        output_df = materialize(stage(spark, docs, data))
        expected_texts = {
            doc_id: text
            for doc_id, text in expected_texts.items()
            if doc_id not in dropped_ids
        }
        if name == "line_dedup":
            expected_texts[105] = generate_prose(105)
        assert output_df.dtypes == docs.dtypes
        assert dict(collect_sorted_rows(output_df, "doc_id", "text")) == expected_texts
        docs = output_df
    assert all(row.n_chars == len(row.text) for row in docs.collect())
    assert set(
        collect_sorted_rows(
            corpus_pipeline.mix_sources(spark, docs, data), *extra_columns
        )
    ) == {("extra",) * len(extra_columns)}


def test_full_run_produces_weighted_mix(spark, data):
    mix = corpus_pipeline.run(spark, data).toPandas()
    assert set(mix.doc_id) <= {*CLEAN_TEXTS, 105, 106}
    assert not mix.duplicated(["doc_id", "copy"]).any()
    # The single long document dominates the corpus size, so the other sources are upsampled to the cap.
    assert set(mix[mix.source != "y"].groupby("doc_id").size()) == {3}


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.keep_known_languages, [None, 3, 3]),
        (corpus_pipeline.cut_repeated_lines, [None, None, 1, 2, 3, 3]),
        (corpus_pipeline.keep_one_of_near_duplicates, [None, None, 1, 3, 3]),
        (corpus_pipeline.drop_benchmark_leaks, [None, None, 1, 2, 3, 3]),
        (corpus_pipeline.mix_sources, [None, None, 1, 2, 3, 3]),
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_nulls_and_duplicate_rows(spark, data, stage, kept):
    duplicate_row = (3, generate_prose(3), "aa", None, None)
    blank_rows = [
        (None, None, None, None, None),
        (1, None, "aa", None, None),
        (2, "", None, None, 0),
    ]
    docs = create_dataframe(
        spark,
        [
            *blank_rows,
            duplicate_row,
            duplicate_row,
            (None, generate_prose(4), None, None, None),
        ],
        DOCUMENTS_SCHEMA,
    )
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(stage(spark, docs, data), "doc_id")
    ] == kept


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input(spark, data, name, stage):
    assert (
        stage(spark, create_dataframe(spark, [], DOCUMENTS_SCHEMA), data).collect()
        == []
    )
