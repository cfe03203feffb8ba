"""Tests for the corpus pipeline. All text, including the toxic examples, is synthetic."""

import pytest
from pyspark.sql.functions import col, lit, raise_error, upper, when

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMNS, create_corpus_df, generate_text
from wickworks.llm.corpus import SCHEMAS
from wickworks.llm.scratch import stored
from wickworks.session import create_literal_df

ITEM = generate_text("item", 20)
NOTICE = "all rights are reserved"
LONG = generate_text("long", 6000)


def write_tables(spark, corpus_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        create_literal_df(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    texts = {
        doc_id: f"{generate_text(doc_id, 30)}{' idiot' * (doc_id % 5 == 0)}"
        for doc_id in range(60)
    }
    texts |= {
        100: f"{generate_text(100, 30)}\n{NOTICE}",
        101: f"{NOTICE}\n{generate_text(101, 30)}",
        102: LONG,
        103: f"{LONG} more",
    }
    texts |= {104: f"{generate_text(104, 30)} {ITEM}", 105: None, 106: ""}
    rows = [
        (doc_id, text, None, ("web", "news", None)[doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(60)]
    corpus_dir = write_tables(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(1, ITEM)]
    )
    docs = create_corpus_df(spark, [*rows, rows[1], (None,) * 5], SCHEMAS["documents"])
    columns, expected_ids = docs.columns, set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(range(0, 60, 5)), set(), {103, 106}, {104}]
    ):
        docs, expected_ids = (
            stored(stage(spark, docs, corpus_dir)),
            expected_ids - dropped_ids,
        )
        assert (
            docs.columns == columns
            and {row.doc_id for row in docs.collect()} == expected_ids
        )
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert docs.count() == len(expected_ids) and all(
        row[name] == "extra"
        for row in rows_by_id.values()
        for name in CONFLICTING_COLUMNS
    )
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == {
        doc_id: texts[doc_id] for doc_id in expected_ids
    } | {101: generate_text(101, 30)}
    assert rows_by_id[101].n_chars == len(generate_text(101, 30))

    blocks = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    total_words = sum(len((row.text or "").split()) for row in rows_by_id.values())
    assert sum(len(block.text.split()) for block in blocks) == pytest.approx(
        1.5 * total_words, abs=2
    )
    assert {doc_id for block in blocks for doc_id in block.doc_ids} == expected_ids - {
        105
    }


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = write_tables(
        spark,
        tmp_path,
        documents=[(doc_id, "text", None, None, 4) for doc_id in range(20)],
    )
    stage_calls = []

    def filter_docs(spark, docs, sf_dir):
        stage_calls.append("thin")
        return docs.filter("doc_id < 10")

    def uppercase_text(spark, docs, sf_dir):
        should_fail = (col("doc_id") == 9) & lit("shout" not in stage_calls)
        stage_calls.append("shout")
        return docs.withColumn(
            "text", when(should_fail, raise_error("cut off")).otherwise(upper("text"))
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("thin", filter_docs), ("shout", uppercase_text)]
    )
    with pytest.raises(Exception, match="cut off"):
        corpus_pipeline.run_resumably(spark, corpus_dir, f"{tmp_path}/work")
    for _ in range(2):
        result_df = corpus_pipeline.run_resumably(spark, corpus_dir, f"{tmp_path}/work")
        assert sorted(result_df.select("doc_id", "text").collect()) == [
            (doc_id, "TEXT") for doc_id in range(10)
        ]
    assert stage_calls == ["thin", "shout", "shout"]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []
