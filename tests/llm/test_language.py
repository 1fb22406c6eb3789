"""Test language identification on synthetic languages and the held-out split of the sample corpus."""

import pytest

from retally.llm import queries
from retally.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents_df,
    assign_folds,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import create_dataframe, collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"


def make_training_examples(spark):
    """Build a training set with a few mislabelled rows and a "two scripts" label spanning two writing systems."""
    rows = [(generate_prose(seed, 5 + 6 * seed, "aa"), "aa") for seed in range(60)]
    rows += [
        (generate_prose(seed, 5 + 6 * seed, script), "two scripts")
        for seed in range(40)
        for script in ("bb", "cc")
    ]
    rows += [
        (generate_prose(100 + seed, 300, "aa"), "two scripts") for seed in range(4)
    ]
    rows += [(None, "aa"), ("123", "digits"), ("ελληνικά", None), *[rows[9]] * 100]
    return with_conflicting_columns(
        create_dataframe(spark, rows, LABELLED_SCHEMA), "lot", "features", "band"
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_training_examples(spark), sample_size=50)


def predict_languages(spark, model, texts):
    return [
        row[1:]
        for row in collect_sorted_rows(
            identify_languages(make_documents_df(spark, texts), model).drop("text")
        )
    ]


def test_each_script_matches_its_own_centroid_at_any_text_length(spark, model):
    texts = [
        generate_prose(900, num_words, script)
        for script in ("aa", "bb", "cc")
        for num_words in (4, 200, 100_000)
    ]
    predictions = predict_languages(spark, model, texts)
    assert [language for language, _, _ in predictions] == ["aa"] * 3 + [
        "two scripts"
    ] * 6
    assert not any(rejected for _, _, rejected in predictions)
    assert all(0.9 < score <= 1 for _, score, _ in predictions[1::3])


def test_prediction_uses_full_text(spark, model):
    ((language, _, _),) = predict_languages(
        spark,
        model,
        [f"{generate_prose(1, 20_000, 'bb')} {generate_prose(1, 100_000, 'aa')}"],
    )
    assert language == "aa"


def test_unseen_language_is_rejected_but_assigned_a_known_label(spark, model):
    for language, _, rejected in predict_languages(
        spark, model, ["αυτό είναι άλλη γλώσσα " * 9, "qyx jyq xyj " * 20]
    ):
        assert rejected and language in ("aa", "two scripts")


@pytest.mark.parametrize("junk_texts, copies", [(0, 0), (1, 1), (1, 40), (6, 1)])
def test_related_language_is_rejected_despite_long_junk_training_texts(
    spark, junk_texts, copies
):
    # Both are synthetic: the junk repeats a single word, and the related language is "aa" with two vowels replaced.
    junk_rows = [("kaqx " * (20_000 + i), "aa") for i in range(junk_texts)] * copies
    related_texts = [
        generate_prose(901, num_words).translate(str.maketrans("iu", "eo"))
        for num_words in (50, 200, 5000, 20_000)
    ]
    clean_texts = [
        generate_prose(902, num_words, language)
        for language in ("aa", "bb")
        for num_words in (4, 50, 200, 5000, 20_000)
    ]
    training_rows = [
        (generate_prose(seed, 5 + 4 * seed, language), language)
        for seed in range(100)
        for language in ("aa", "bb")
    ]
    predictions = predict_languages(
        spark,
        fit_language_model(
            create_dataframe(spark, training_rows + junk_rows, LABELLED_SCHEMA)
        ),
        related_texts + clean_texts,
    )
    assert [rejected for _, _, rejected in predictions] == [True] * len(
        related_texts
    ) + [False] * len(clean_texts)


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " \n", "12 ² Ⅷ _ 😀\x00"])
        == [("und", 0.0, True)] * 4
    )


def test_handles_duplicate_rows_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        create_dataframe(
            spark,
            [(1, generate_prose(5)), (1, generate_prose(5)), (None, generate_prose(5))],
            DOCS_SCHEMA,
        ),
        "lang",
        "SCORE",
    )
    predictions = collect_sorted_rows(
        identify_languages(docs, model), "lang", "lang_pred", "score"
    )
    assert len(predictions) == 3 and len(set(predictions)) == 1
    assert predictions[0][:2] == ("extra", "aa")


def test_model_is_independent_of_partitioning(spark, model):
    repartitioned_model = fit_language_model(
        make_training_examples(spark).repartition(7), sample_size=50
    )
    assert repartitioned_model.languages == model.languages
    assert repartitioned_model.centroids == pytest.approx(model.centroids)


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        create_dataframe(
            spark, [("same words", "zz"), ("same words", "yy")], LABELLED_SCHEMA
        )
    )
    assert predict_languages(spark, tied_model, ["same words"]) == [
        ("yy", pytest.approx(1), False)
    ]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(create_dataframe(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, empty_model, ["words"]) == [("und", 0.0, True)]
    assert predict_languages(spark, model, []) == []


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages=1"):
        fit_language_model(make_training_examples(spark), max_languages=1)


def test_held_out_accuracy(spark, medium_data):
    docs = table(medium_data, "documents")
    predictions = (
        queries.document_languages(spark, medium_data)
        .toPandas()
        .merge(docs, validate="1:1")
    )
    assert len(predictions) == len(docs)
    assert (predictions.held_out == (assign_folds(predictions.doc_id, 5) == 0)).all()
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
    assert predictions.rejected.mean() < 0.01
