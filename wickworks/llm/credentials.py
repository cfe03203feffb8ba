"""Detection of secrets and nearby credential parts.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are specific enough
to report on their own. Weak patterns, such as usernames, hosts and random-looking strings, are common and are
reported only with a complementary part in the same scope. An interval join links each secret to all nearby
partners, and its nearest partner is linked regardless of distance.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict, namedtuple
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
)

from wickworks.llm.chunks import map_chunks
from wickworks.llm.corpus import texts
from wickworks.llm.scratch import stored

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex rule that detects one kind of credential part.

    The part is the last capture group of ``pattern``, or the whole match if there are no groups, and must also
    match the ``value`` regex. ``partners`` lists the roles that a secret of this kind can be linked to.
    """

    kind: str
    role: str
    pattern: str
    value: str = ""
    partners: tuple[str, ...] = ()


ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
KEY_VALUE_PATTERN = r"([A-Za-z0-9+/_.=-]+)"
HOST_PATTERN = r"([A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)"
ACCOUNT_KEY_PATTERN = r"(?i:user(?:_?name)?|login|(?:user|client|app|account)_?s?id)"
PARTNER_ROLES = (IDENTIFIER, ENDPOINT)

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}{KEY_VALUE_PATTERN}",
        ".{6}",
        PARTNER_ROLES,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    # A hex digest next to a URL is usually a checksum, so link it only to identifiers.
    Detector("hex", SECRET, r"[0-9a-f]{24,}", partners=(IDENTIFIER,)),
)
WEAK_DETECTORS = (
    Detector(
        "url_password", SECRET, r"://[^\s:/@]*:([^\s/@]+)@", partners=PARTNER_ROLES
    ),
    Detector(
        "passcode",
        SECRET,
        rf"(?i:pass(?:word|wd|phrase)?|pwd|secret|[_-]key){ASSIGNMENT_PATTERN}{KEY_VALUE_PATTERN}",
        "...",
        PARTNER_ROLES,
    ),
    Detector(
        "opaque",
        SECRET,
        r"[A-Za-z0-9+/_-]{32,}={0,2}",
        "(?=.*[a-z])(?=.*[A-Z]).*[0-9]",
        (IDENTIFIER,),
    ),
    Detector("account", IDENTIFIER, r"://([^\s:/@]+):[^\s/@]+@"),
    Detector(
        "account", IDENTIFIER, rf"{ACCOUNT_KEY_PATTERN}{ASSIGNMENT_PATTERN}([\w@.-]+)"
    ),
    Detector("endpoint", ENDPOINT, rf"://(?:[^\s/@]+@)?{HOST_PATTERN}"),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){ASSIGNMENT_PATTERN}(?:\w+://(?:[^\s/@]+@)?)?{HOST_PATTERN}",
    ),
)
DETECTOR_KINDS = tuple(
    dict.fromkeys(detector.kind for detector in STRONG_DETECTORS + WEAK_DETECTORS)
)

# A scope ends at a blank line or before an INI-style section header.
SCOPE_BREAK_PATTERN = re.compile(r"\n[ \t\r]*(?:\n|\[[\w .-]+\])")
Part = namedtuple("Part", "scope kind role strong partners start stop match_start")
PART_COLUMNS = ("doc_id", *Part._fields, "paired")
PARTS_SCHEMA = (
    "doc_id long, scope int, kind string, role string, strong boolean, partners array<string>, start int, stop int, "
    "match_start int, paired boolean"
)


def find_secrets(docs: DataFrame, max_gap: int = 256) -> DataFrame:
    """Return one row per finding: ``doc_id, kind, role, start, stop``, and whether it is ``linked`` to another part.

    ``start`` is the offset of the value, and ``match_start`` is the offset of the full match, including any key.
    Offsets are in code points, and ``stop`` is exclusive. Each detector finds its leftmost non-overlapping
    matches. Findings from ``STRONG_DETECTORS`` are always reported, and those from ``WEAK_DETECTORS`` only if
    linked. A secret is linked to the nearest partner in its scope regardless of distance, and to every other
    partner in that scope within ``max_gap`` code points.

    Null or empty text has no findings. Rows with the same ``doc_id`` are treated as one document, rows with a null
    ``doc_id`` are dropped, and other columns are ignored. Secret values never leave the task that detected them.
    """
    parts = stored(map_chunks(texts(docs), _detect_parts_in_chunk, PARTS_SCHEMA))
    finding = struct("kind", "role", "start", "stop", "match_start")

    def explode_bins(margin: int) -> Column:
        first, last = (
            floor(pos / max(max_gap, 64))
            for pos in (col("start") - margin, col("stop") + margin)
        )
        return explode(sequence(first, last)).alias("bin")

    is_secret = col("role") == SECRET
    secrets = parts.filter(is_secret).select(
        "doc_id", "scope", "partners", finding.alias("a"), explode_bins(max_gap)
    )
    non_secrets = parts.filter(~is_secret).select(
        "doc_id", "scope", finding.alias("b"), explode_bins(0)
    )
    gap = greatest(col("a.start") - col("b.stop"), col("b.start") - col("a.stop"))
    linked = (
        secrets.join(non_secrets, ["doc_id", "scope", "bin"])
        .filter(gap.between(0, max_gap) & array_contains("partners", col("b.role")))
        .select(
            "doc_id", explode(array("a", "b")).alias("part"), lit(True).alias("linked")
        )
    )
    return (
        linked.union(
            parts.filter("strong OR paired").select("doc_id", finding, "paired")
        )
        .groupBy("doc_id", "part")
        .agg(F.max("linked").alias("linked"))
        .select(
            "doc_id",
            "part.kind",
            "part.role",
            "part.start",
            "part.stop",
            "linked",
            "part.match_start",
        )
    )


def _detect_parts_in_chunk(docs: pa.RecordBatch) -> dict:
    """Detect credential parts, prefiltering with one combined regex so most documents skip the per-detector scan."""
    combined_pattern = "|".join(
        detector.pattern for detector in STRONG_DETECTORS + WEAK_DETECTORS
    )
    candidate_docs = docs.filter(
        pc.match_substring_regex(docs["text"], combined_pattern)
    ).to_pylist()
    rows = []
    for doc in candidate_docs:
        doc_parts = list(_detect_parts(doc["text"]))
        paired = _find_paired_parts(doc_parts)
        rows += [(doc["doc_id"], *part, part in paired) for part in doc_parts]
    return {name: [row[i] for row in rows] for i, name in enumerate(PART_COLUMNS)}


def _detect_parts(text: str) -> Iterator[Part]:
    scope_breaks = [match.start() for match in SCOPE_BREAK_PATTERN.finditer(text)]
    seen_spans = set()
    for detector in STRONG_DETECTORS + WEAK_DETECTORS:
        pattern = re.compile(detector.pattern, re.ASCII)
        is_strong = detector in STRONG_DETECTORS
        for match in pattern.finditer(text):
            span = match.span(pattern.groups)
            if (is_strong or span not in seen_spans) and re.match(
                detector.value, match[pattern.groups]
            ):
                seen_spans.add(span)
                scope = bisect_right(scope_breaks, span[0])
                yield Part(
                    scope,
                    detector.kind,
                    detector.role,
                    is_strong,
                    detector.partners,
                    *span,
                    match.start(),
                )


def _find_paired_parts(parts: Sequence[Part]) -> set[Part]:
    """Return each secret that has a partner in its scope, plus its nearest partner. Ties go to the earlier one."""
    get_start = attrgetter("start")
    get_stop = attrgetter("stop")
    by_start = defaultdict(list)
    by_stop = defaultdict(list)
    paired = set()
    for sort_key, sorted_parts in ((get_start, by_start), (get_stop, by_stop)):
        for part in sorted(parts, key=sort_key):
            sorted_parts[part.scope, part.role].append(part)
    for secret in parts:
        neighbours = []
        for role in secret.partners:
            before = by_stop[secret.scope, role]
            after = by_start[secret.scope, role]
            if index := bisect_right(before, secret.start, key=get_stop):
                neighbours.append(
                    (secret.start - before[index - 1].stop, before[index - 1])
                )
            if (index := bisect_left(after, secret.stop, key=get_start)) < len(after):
                neighbours.append((after[index].start - secret.stop, after[index]))
        if neighbours:
            _, _, nearest = min((gap, part.start, part) for gap, part in neighbours)
            paired |= {secret, nearest}
    return paired
