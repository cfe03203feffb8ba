import random
import re

from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    read_sample_rows,
)
from wickworks.llm import queries
from wickworks.llm.decontamination import drop_contaminated, find_contamination
from wickworks.operators import joins

ITEMS_SCHEMA = "item_id long, text string"


def extract_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_contamination(docs, items):
    docs, items = (
        {row_id: extract_shingles(text) for row_id, text in rows if row_id is not None}
        for rows in (docs, items)
    )
    return sorted(
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in docs.items()
        for item_id, item_shingles in items.items()
        if item_shingles
        and 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    )


def test_query_matches_brute_force_without_python_udfs(spark, sample):
    leaks_df = queries.benchmark_leaks(spark, sample)
    docs = read_sample_rows(sample, "documents", "doc_id", "text")
    items = read_sample_rows(sample, "benchmark", "item_id", "text")
    assert sorted(leaks_df.collect()) == brute_force_contamination(docs, items) != []
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(leaks_df))


def test_finds_all_matches_near_threshold_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    rng = random.Random(0)
    prompt = "which of the following statements is true"
    items = [
        (
            item_id,
            f"{prompt * (item_id % 2)} {generate_text(item_id, rng.choice([5, 9, 14, 20, 37, 150]))}",
        )
        for item_id in range(40)
    ]
    docs = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        words = words[: round(4 + (len(words) - 4) * rng.uniform(0.7, 0.9))]
        midpoint = len(words) // 2
        docs.append(
            (
                doc_id,
                f"{' '.join(words[midpoint:])} {generate_text(-doc_id, 40)} {' '.join(words[: midpoint + 4])}",
            )
        )
    expected = brute_force_contamination(docs, items)
    assert 100 < len(expected) < 250 and any(match[-1] == 0.8 for match in expected)
    assert (
        sorted(
            find_contamination(
                create_corpus_df(spark, docs),
                create_corpus_df(spark, items, ITEMS_SCHEMA),
            ).collect()
        )
        == expected
    )


def test_shared_prompt_counts_once_and_causes_no_false_positives(spark):
    prompt = generate_text("prompt", 25)
    items = [
        (item_id, f"{prompt} {generate_text(item_id, 20)}") for item_id in range(200)
    ]
    docs = [
        *[(item_id, f"{prompt} {prompt} {text}") for item_id, text in items[:100]],
        (500, f"{prompt} " * 50),
    ]
    actual = sorted(
        find_contamination(
            create_corpus_df(spark, docs), create_corpus_df(spark, items, ITEMS_SCHEMA)
        ).collect()
    )
    assert actual == [(item_id, item_id, 41, 41, 1) for item_id in range(100)]


def test_items_shorter_than_shingle_match_at_any_position(spark):
    items = list(
        enumerate(
            [
                "one",
                "two words",
                "just three words",
                "now there are four",
                "and here are five words",
            ]
        )
    )
    templates = ("{0} {1}", "{1} {0}, {1} {0}", "{1} {0}", "{0}", "so {0}")
    contaminated = [
        (item_id, template.format(text.upper(), generate_text(item_id, 30)))
        for item_id, text in items
        for template in templates
    ]
    clean_rows = [
        (
            100,
            f"{generate_text(0, 30)} someone words two just three now there are {generate_text(1, 30)} four",
        ),
        (101, "two"),
    ]
    docs = create_corpus_df(
        spark, [*enumerate(text for _, text in contaminated), *clean_rows]
    )
    actual = sorted(
        find_contamination(docs, create_corpus_df(spark, items, ITEMS_SCHEMA)).collect()
    )
    assert actual == [
        (doc_id, item_id, 1, 1, 1) for doc_id, (item_id, _) in enumerate(contaminated)
    ]


def test_edge_case_rows_in_documents_and_benchmark(spark):
    item_text = generate_text("item", 12)
    items = create_corpus_df(
        spark,
        [
            (1, item_text),
            (1, item_text),
            (2, None),
            (3, "?!"),
            (4, "Yes"),
            (None, generate_text("clean", 30)),
        ],
        ITEMS_SCHEMA,
    )
    contaminated_text = " ".join(
        [
            generate_text(1, 30_000),
            item_text.upper().replace(" ", ",\n"),
            generate_text(2, 30_000),
        ]
    )
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "yesterday it was"),
        *[(21, generate_text("clean", 30))] * 2,
    ]
    docs = create_corpus_df(
        spark,
        [
            *clean_rows,
            (30, contaminated_text),
            (30, contaminated_text),
            (31, "yes."),
            (32, "yes it is"),
            (None, item_text),
        ],
    )
    assert sorted(find_contamination(docs, items).collect()) == [
        (30, 1, 8, 8, 1),
        (31, 4, 1, 1, 1),
        (32, 4, 1, 1, 1),
    ]
    decontaminated_df = drop_contaminated(docs, items)
    assert (
        decontaminated_df.columns == docs.columns
        and sorted(decontaminated_df.select("doc_id", "text").collect()) == clean_rows
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(0, 20))]
    assert (
        find_contamination(
            create_corpus_df(spark, []), create_corpus_df(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_corpus_df(spark, rows), create_corpus_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
