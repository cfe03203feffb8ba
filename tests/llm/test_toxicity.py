"""Tests for the toxicity model. The insults and surrounding texts are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    read_sample_rows,
)
from wickworks.llm import lexicons, queries
from wickworks.llm.tone import TokenizedTexts
from wickworks.llm.toxicity import ToxicityModel, fit_toxicity_model

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text_with_words(seed, *extra_words):
    words = [*generate_text(seed, 40).split(), *extra_words]
    random.Random(seed).shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    insults_by_doc = [
        (
            (f"zorg{generate_text(doc_id, 1)}",)
            if doc_id % 10 == 0
            else ("idiot",) if doc_id % 10 == 1 else ()
        )
        for doc_id in range(400)
    ]
    rows = [
        (doc_id, generate_text_with_words(doc_id, *insults))
        for doc_id, insults in enumerate(insults_by_doc)
    ]
    labels = [
        (doc_id, int(bool(insults))) for doc_id, insults in enumerate(insults_by_doc)
    ]
    docs_df = create_corpus_df(
        spark, [*rows, rows[0], (500, None), (501, "a"), (None, "b")]
    )
    edge_case_labels = [labels[0], (500, 0), (501, None), (None, 1), (999, 1)]
    return fit_toxicity_model(
        docs_df,
        spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA),
        max_examples=350,
        n_trees=4,
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample):
    true_labels = dict(read_sample_rows(sample, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, sample).collect()
    assert len(rows) == len(read_sample_rows(sample, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    clean_preds, toxic_preds = (
        [row.predicted for row in held_out if true_labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert (
        sum(toxic_preds) / len(toxic_preds) >= 0.7
        and sum(clean_preds) / len(clean_preds) <= 0.02
    )


def test_learned_stem_matches_unseen_words(spark, model):
    assert model.lexicons[1:] == [["zorg"], ["zorg"]]
    texts = [
        generate_text_with_words("a", "Zorgxyz!"),
        generate_text_with_words("b", "1d10t"),
        generate_text_with_words("c"),
        f"{generate_text(0, 60_000)} moron",
    ]
    scores = [
        row.score
        for row in sorted(
            model.score(create_corpus_df(spark, enumerate(texts))).collect()
        )
    ]
    assert [score >= 0.7 for score in scores] == [True, True, False, True]


@pytest.mark.parametrize("exact", [True, False])
def test_stem_is_learned_despite_duplicates_of_long_toxic_text(spark, exact):
    long_text = generate_text(
        "long", 2500, ["".join(pair) for pair in product("cfghjvw", "aeiou")]
    )
    rows = [
        (
            doc_id,
            generate_text_with_words(
                doc_id, *[f"zorg{generate_text(doc_id, 1)}"] * (doc_id % 10 == 0)
            ),
        )
        for doc_id in range(300)
    ]
    rows += [
        (doc_id, long_text if exact else f"{long_text} {doc_id}")
        for doc_id in range(300, 350)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 10 == 0 or doc_id >= 300)) for doc_id, _ in rows],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(create_corpus_df(spark, rows), labels_df, n_trees=4)
    assert all(
        lexicon == ["zorg"] if exact else "zorg" in lexicon
        for lexicon in model.lexicons[1:]
    )
    scores = sorted(
        model.score(
            create_corpus_df(
                spark,
                enumerate(
                    [
                        generate_text_with_words("a", "zorgxyz"),
                        generate_text_with_words("b"),
                    ]
                ),
            )
        ).collect()
    )
    assert [row.score >= 0.7 for row in scores] == [True, False]


def test_lexicons_are_independent_of_page_size(spark, monkeypatch):
    rng = random.Random(0)
    insults = ["zorgan", "zorgel", "quxxy", "vrell", "wyxam", "jofft"]
    toxic_mask = np.arange(400) % 5 == 0
    rows = [
        (
            example_id,
            int(is_toxic),
            generate_text_with_words(
                example_id, *rng.sample(insults, 2 * is_toxic)
            ).split(),
        )
        for example_id, is_toxic in enumerate(toxic_mask)
    ]
    examples_df = spark.createDataFrame(
        rows, "example int, toxic int, words array<string>"
    )
    subset_masks = [np.arange(400) < size for size in (400, 200, 0)]
    expected = lexicons.learn_lexicons(examples_df, toxic_mask, subset_masks)
    assert sorted(expected[0][0]) == [
        "jofft ",
        "quxxy ",
        "vrell ",
        "wyxam ",
        "zorg",
    ] and expected[2] == [[], []]
    monkeypatch.setattr(lexicons, "PAGE_TERMS", 3)
    assert lexicons.learn_lexicons(examples_df, toxic_mask, subset_masks) == expected


def test_drop_toxic_preserves_edge_case_rows_and_all_columns(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, generate_text_with_words("d"))] * 2,
    ]
    docs_df = create_corpus_df(
        spark,
        [
            *clean_rows,
            *[(30, generate_text_with_words("e", "idiot"))] * 2,
            (None, "no id"),
        ],
    )
    filtered_df = model.drop_toxic(docs_df, 0.7)
    assert (
        filtered_df.columns == docs_df.columns
        and sorted(filtered_df.select("doc_id", "text").collect()) == clean_rows
    )
    assert model.score(create_corpus_df(spark, [])).collect() == []


def test_saved_model_reproduces_scores_and_rejects_overwrite(spark, model, tmp_path):
    docs_df = create_corpus_df(
        spark,
        enumerate(
            [
                None,
                generate_text_with_words("a", "zorgxyz"),
                generate_text_with_words("b", "idiot"),
                generate_text_with_words("c"),
            ]
        ),
    )
    for model_dir, original_model in {
        f"{tmp_path}/fitted": model,
        f"{tmp_path}/untaught": ToxicityModel(1.0),
    }.items():
        original_model.save(spark, model_dir)
        with pytest.raises(Exception, match="already exists"):
            ToxicityModel(0.0).save(spark, model_dir)
        assert sorted(
            ToxicityModel.load(spark, model_dir).score(docs_df).collect()
        ) == sorted(original_model.score(docs_df).collect())


def test_features_match_hand_computed_values():
    features = TokenizedTexts(pa.array(["YOU are an 1d1ot!", "idiot", "you"])).features(
        [["idiot "]]
    )
    # Feature order: counts, densities, targeted insults, proximity, obfuscated insults, 3 word rates, 4 byte rates.
    assert features[0] == pytest.approx(
        [1, 1, 1 / 4, 1 / 4, 1, 1 / 3, 1, *[1 / 4] * 3, 3 / 17, 1 / 17, 1 / 17, 0]
    )
    assert features[1] == pytest.approx([1, 1, 1, 1] + [0] * 10)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    docs_df = create_corpus_df(spark, [(1, "plain"), (2, "idiot")])
    model = fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert sorted(model.score(docs_df).collect()) == [(1, 0), (2, 0)]
