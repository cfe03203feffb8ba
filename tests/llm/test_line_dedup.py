import random

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    create_corpus_df,
    finely_divided,
)
from wickworks.llm import queries
from wickworks.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps


def brute_force_line_dedup(rows):
    first_doc_by_line, result = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        lines = [
            (line, line.encode().strip().lower().decode())
            for line in (text or "").split("\n")
        ]
        retained_lines = [
            line
            for line, dedup_key in lines
            if len(dedup_key) < 10
            or first_doc_by_line.setdefault(dedup_key, doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                (
                    text
                    if len(retained_lines) == len(lines)
                    else "\n".join(retained_lines)
                ),
            )
        )
    return result


def test_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.repeated_lines(spark, sample),
        run_reference_sql(sample, "repeated_lines"),
    )


def test_bitmap_flips_at_boundaries_of_dropped_line_runs(spark):
    first = "the first line"
    second = "the second line"
    rows = [
        (1, f"{first}\n{second}\n{first}"),
        (2, f"\tTHE FIRST LINE\r\n{second}\nits own line\n{first}"),
    ]
    assert build_keep_bitmaps(create_corpus_df(spark, rows)).collect() == [
        (2, 3, [0, 2, 3, 4])
    ]


def test_deduplicates_frequent_lines_across_partitions_and_batches(spark):
    rng = random.Random(0)
    lines = ["a very common line"] * 20 + [f"the line number {n}" for n in range(12)]
    rows = [(i - 40, "\n".join(rng.choices(lines, k=4))) for i in range(80)]
    with finely_divided(spark):
        assert sorted(
            drop_repeated_lines(create_corpus_df(spark, rows))
            .select("doc_id", "text")
            .collect()
        ) == brute_force_line_dedup(rows)


def test_edge_case_rows_preserve_extra_columns(spark):
    long_text = "\n".join(f"line number {n}" for n in range(20_000))
    texts = [*EDGE_CASE_TEXTS, "é" * 9, "é" * 10, "\n".join(long_text.split("\n")[::2])]
    rows = [
        *enumerate([*texts, "É" * 10, " " + "é" * 10, long_text, *texts]),
        *[(90, "only in this one")] * 2,
    ]
    rows += [*[(91, f"{'é' * 10}\nstays")] * 2, (None, "only in this one")]
    docs = create_corpus_df(spark, rows)
    deduplicated_df = drop_repeated_lines(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        deduplicated_df.select("doc_id", "text").collect(), key=lambda row: row[0]
    ) == brute_force_line_dedup(rows)


def test_empty_corpus(spark):
    assert drop_repeated_lines(create_corpus_df(spark, [])).collect() == []
