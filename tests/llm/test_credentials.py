"""Tests for secret detection. All keys, passwords, usernames and hosts are fake."""

import hashlib
import random
import re

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    read_sample_rows,
)
from wickworks.llm import queries
from wickworks.llm.credentials import find_secrets

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "MadeUp/0123456789+madeUPmadeUPmadeUPxyzw"
BASELINE_DETECTORS = (
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def find_baseline_spans(text):
    matches = [
        (match.start(), detector_index, f"{kind}:{match.start()}:{match.end()}")
        for detector_index, (kind, pattern, group, min_length) in enumerate(
            BASELINE_DETECTORS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def collect_findings(spark, *texts):
    findings = [set() for _ in texts]
    for row in find_secrets(create_corpus_df(spark, enumerate(texts))).collect():
        findings[row.doc_id].add(
            (row.kind, texts[row.doc_id][row.start : row.stop], row.linked)
        )
    return findings


def test_query_includes_all_baseline_spans(spark, sample, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"😀é \n\"':=",
        "token",
        "TOKEN",
        "Api_Key",
        "passwd",
        "=",
        "=",
        "abcde",
        "0f" * 6,
        "AKIA",
        "MADEUP01",
    ]
    texts = [text for (text,) in read_sample_rows(sample, "documents", "text")]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token =abcdefgh",
        f"{generate_text(0, 50_000)} {FAKE_ACCESS_KEY}",
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1])]
    create_corpus_df(spark, [*rows, (None, FAKE_ACCESS_KEY)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.secret_findings(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in actual) == [doc_id for doc_id, _ in rows]
    for row in actual:
        expected = find_baseline_spans(texts[row.doc_id])
        assert [
            sum(span.startswith(kind) for span in expected)
            for kind, *_ in BASELINE_DETECTORS
        ] == list(row[1:4])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
    assert all(sum(row[column] for row in actual) for column in (1, 2, 3))


def test_assignment_span_starts_at_key(spark, tmp_path):
    docs = create_corpus_df(spark, [(1, f"😀 Token = '{'0f' * 12}'")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = queries.secret_findings(spark, str(tmp_path)).collect()
    assert row.spans == "assign:2:35,hex:11:35"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
    findings = (
        find_secrets(docs).select("kind", "match_start", "start", "stop").collect()
    )
    assert sorted(map(tuple, findings)) == [("assign", 2, 11, 35), ("hex", 11, 11, 35)]


def test_reports_weak_matches_linked_to_complementary_match(spark):
    config_snippets = ("user=bob\npwd: abc", "host=a.invalid token=abcdef")
    assert collect_findings(
        spark,
        f"é {FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}",
        "db://ann:tiny@db.invalid:5432/x",
        *config_snippets,
    ) == [
        {("access", FAKE_ACCESS_KEY, True), ("opaque", FAKE_SECRET_KEY, True)},
        {
            ("account", "ann", True),
            ("url_password", "tiny", True),
            ("endpoint", "db.invalid:5432", True),
        },
        {("account", "bob", True), ("passcode", "abc", True)},
        {("endpoint", "a.invalid", True), ("assign", "abcdef", True)},
    ]


def test_ignores_unlinked_weak_matches(spark):
    texts = (
        FAKE_SECRET_KEY,
        "user=bob at https://a.invalid",
        "pwd: abc",
        f"https://a.invalid/?page={FAKE_SECRET_KEY}",
    )
    assert collect_findings(spark, *texts) == [set()] * len(texts)


def test_links_break_only_at_scope_boundaries(spark):
    gaps = ["\n\n", "\n[other]\n", " " * 257, " " * 256, "\n" + "retries = 3\n" * 5000]
    unlinked = {("access", FAKE_ACCESS_KEY, False)}
    linked = {("access", FAKE_ACCESS_KEY, True), ("opaque", FAKE_SECRET_KEY, True)}
    texts = [
        text
        for gap in gaps
        for text in (
            f"{FAKE_ACCESS_KEY}{gap}{FAKE_SECRET_KEY}",
            f"{' ' * 200}{FAKE_SECRET_KEY}{gap}{FAKE_ACCESS_KEY}",
        )
    ]
    assert collect_findings(spark, *texts) == [unlinked] * 4 + [linked] * 6


def test_secret_links_to_nearest_match_outside_proximity_window(spark):
    padding = " " * 1000
    texts = [
        f"user=ann{padding}{padding}pwd: abc{padding}user=bob{padding}host=a.invalid",
        f"user=bob{padding}pwd: abc\n\nuser=ann",
    ]
    texts += [f"user=ann{' ' * gap}{FAKE_SECRET_KEY} user=bob" for gap in (257, 256)]
    ann = ("account", "ann", True)
    bob = ("account", "bob", True)
    opaque = ("opaque", FAKE_SECRET_KEY, True)
    assert collect_findings(
        spark,
        *texts,
        f"user=bob{padding}token=abcdef",
        f"host=a.invalid{padding}{FAKE_SECRET_KEY}",
    ) == [
        *[{bob, ("passcode", "abc", True)}] * 2,
        {bob, opaque},
        {ann, bob, opaque},
        {bob, ("assign", "abcdef", True)},
        set(),
    ]


def test_empty_corpus(spark):
    assert collect_findings(spark) == []
