import zlib

import pytest

from tests.llm.corpora import create_corpus_df, generate_text, read_sample_rows
from wickworks.llm import queries
from wickworks.llm.language import LanguageModel, SubwordHasher, fit_language_model

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
# Three synthetic languages; the first two share an alphabet.
SYLLABLES = {
    "aa": "ka ri mo tu".split(),
    "bb": "ki ro mu ta".split(),
    "cc": "да не ли жу".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    languages = list(SYLLABLES)
    rows = [
        (
            doc_id,
            generate_text(doc_id, 5 + doc_id % 40, SYLLABLES[languages[doc_id % 3]]),
            languages[doc_id % 3],
        )
        for doc_id in range(150)
    ]
    edge_case_rows = [
        rows[0],
        (200, None, "dd"),
        (201, "123", "dd"),
        (202, "kari", None),
        (None, "kari", "dd"),
    ]
    return fit_language_model(
        create_corpus_df(spark, rows + edge_case_rows, LABELLED_DOCS_SCHEMA),
        max_examples=120,
    )


def test_held_out_accuracy_and_calibration_on_sample(spark, sample):
    labels = dict(read_sample_rows(sample, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    held_out = [row for row in rows if row.held_out]
    accuracy = sum(row.lang_pred == labels[row.doc_id] for row in held_out) / len(
        held_out
    )
    assert accuracy > 0.97
    assert sum(row.score for row in held_out) / len(held_out) == pytest.approx(
        accuracy, abs=0.03
    )


def test_prediction_uses_full_text_and_ignores_other_columns(spark, model):
    assert model.languages == tuple(SYLLABLES)
    rows = [
        (doc_id, generate_text("new", 30, syllables).upper(), "wrong")
        for doc_id, syllables in enumerate(SYLLABLES.values())
    ]
    rows += [
        (
            3,
            f"{generate_text(0, 5000, SYLLABLES['aa'])} {generate_text(0, 50_000, SYLLABLES['bb'])}",
            "aa",
        )
    ] * 2
    predictions = sorted(
        model.predict(create_corpus_df(spark, rows, LABELLED_DOCS_SCHEMA)).collect()
    )
    assert [row.lang_pred for row in predictions] == ["aa", "bb", "cc", "bb", "bb"]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined_and_unseen_script_is_rejected(
    spark, model
):
    rows = [
        *enumerate([None, "", " \n", "12 ²!", "́", "😀", "ελληνικό κείμενο"]),
        (None, "kari"),
    ]
    *undetermined_rows, unseen_script_row = sorted(
        model.predict(create_corpus_df(spark, rows)).collect()
    )
    assert [row[1:] for row in undetermined_rows] == [("und", 0.0, True)] * 6
    assert unseen_script_row.lang_pred in SYLLABLES and unseen_script_row.rejected


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = LanguageModel.load(spark, f"{tmp_path}/model")
    docs = create_corpus_df(
        spark,
        enumerate(
            [
                None,
                "ελληνικό",
                *[
                    generate_text("new", 3, syllables)
                    for syllables in SYLLABLES.values()
                ],
            ]
        ),
    )
    assert sorted(loaded.predict(docs).collect()) == sorted(
        model.predict(docs).collect()
    )
    assert loaded.threshold == model.threshold


def test_subwords_do_not_cross_word_boundaries():
    hasher = SubwordHasher(24)
    assert len(hasher("ab")) == 2 + 3 + 2 + 1
    assert (
        sorted(hasher("Ab, cd"))
        == sorted([*hasher("ab"), *hasher("cd")])
        == sorted(hasher("ab cd"))
    )


def test_empty_tables(spark, model):
    assert model.predict(create_corpus_df(spark, [])).collect() == []
    empty_model = fit_language_model(create_corpus_df(spark, [], LABELLED_DOCS_SCHEMA))
    assert empty_model.predict(create_corpus_df(spark, [(1, "kari")])).collect() == [
        (1, "und", 0.0, True)
    ]
