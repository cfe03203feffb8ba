"""Built-in lexicons for the toxicity model, and lexicon learning from labelled documents.

A *term* with a trailing space matches a whole word. Any other term is a stem and matches longer words by prefix.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
    substring,
    when,
)

from wickworks.llm.chunks import Batches, slice_by_size, map_partitions, mark_run_starts
from wickworks.llm.scratch import stored
from wickworks.operators.joins import broadcast_if_small

# Common insults in English, German, French and Spanish.
INSULTS = tuple("""
    asshole bastard bitch clown cretin disgusting dumb dumbass idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag stupid trash worthless
    abschaum arschloch depp dummkopf trottel vollidiot
    abruti connard connasse crétin imbécile salaud
    cabrón estúpido gilipollas idiota imbécil pendejo
    """.split())
# Second-person pronouns in the same languages.
SECOND_PERSON = tuple("""
    you your yours yourself you're u ur
    du dich dir dein deine euch
    tu toi vous votre
    tú usted ustedes vosotros
    """.split())
# Character substitutions used to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

STEM_LENGTHS = range(3, 9)
MAX_WORD_LENGTH = 40
# Minimum fraction of a term's occurrences that are in toxic documents, for the strong and weak learned lexicons.
PRECISIONS = (0.95, 0.6)
# Factor applied to a toxic example's weight for each selected term it contains.
DISCOUNT = 0.3
MIN_TOXIC_DOCUMENTS = 3
# Minimum log-likelihood ratio against the base rate; about one in 50,000 benign terms reaches it.
MIN_EVIDENCE = 9.0
# Batch sizes: terms fetched per lexicon page, and occurrences scored at once in a task. Neither affects results.
PAGE_TERMS = 500
OCCURRENCES_PER_CHUNK = 2**20


def matches_any_term(words: pa.Array, terms: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the words that match at least one term."""
    whole_words = [term.removesuffix(" ") for term in terms if term.endswith(" ")]
    is_match = pc.is_in(words, value_set=pa.array(whole_words, pa.string()))
    if stems := [term for term in terms if not term.endswith(" ")]:
        escaped = (
            "".join(rf"\x{{{ord(character):x}}}" for character in stem)
            for stem in stems
        )
        is_match = pc.or_(
            is_match, pc.match_substring_regex(words, f"^(?:{'|'.join(escaped)}).")
        )
    return is_match.to_numpy(zero_copy_only=False)


def learn_lexicons(
    examples: DataFrame, toxic: np.ndarray, subsets: Sequence[np.ndarray]
) -> list[list[list[str]]]:
    """Learn one lexicon per subset and ``PRECISIONS`` threshold from rows with ``example, toxic, words``.

    All stems and words are considered. Their occurrences stay in Spark, and each lexicon fetches its
    highest-scoring candidates page by page until none reaches ``MIN_EVIDENCE``.
    """
    candidates = stored(_find_candidate_terms(examples))
    covers = [
        [
            GreedyTermCover(subset & toxic, subset & ~toxic, precision)
            for precision in PRECISIONS
        ]
        for subset in subsets
    ]
    active_covers = [cover for subset_covers in covers for cover in subset_covers]
    while active_covers:
        pages = _fetch_candidate_pages(candidates, active_covers)
        active_covers = [
            cover for cover, page in zip(active_covers, pages) if cover.extend(page)
        ]
    return [[cover.chosen for cover in subset_covers] for subset_covers in covers]


@dataclass(frozen=True)
class Candidates:
    """Terms found mostly in toxic examples, with a (term, example) index pair per distinct matching word."""

    terms: list[str]
    term: np.ndarray
    example: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table) -> "Candidates":
        """Build candidates from rows with a ``term`` and the sorted ``examples`` it occurs in."""
        term_idx = np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows["examples"]).to_numpy()
        )
        return cls(
            rows["term"].to_pylist(),
            term_idx,
            pc.list_flatten(rows["examples"]).to_numpy(),
        )

    def uses(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.term, weights[self.example], len(self.terms))

    def documents(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.term,
            mask[self.example] & mark_run_starts(self.term, self.example),
            len(self.terms),
        )


class GreedyTermCover:
    """Builds a lexicon by repeatedly selecting the top-scoring term (longest on ties) and downweighting its examples.

    Downweighting quickly lowers the score of words that merely co-occur with an insult, as in near-duplicate texts.
    """

    def __init__(self, toxic: np.ndarray, clean: np.ndarray, precision: float):
        self.toxic = toxic
        self.clean = clean
        self.precision = precision
        self.chosen = []
        self.weights = toxic.astype(float)

    def evidence(self, candidates: Candidates) -> np.ndarray:
        """Return each term's log-likelihood ratio given the selected terms. It never increases as more are added."""
        hits = candidates.uses(self.toxic)
        misses = candidates.uses(self.clean)
        eligible = candidates.documents(self.toxic) >= MIN_TOXIC_DOCUMENTS
        eligible &= hits >= self.precision * (hits + misses)
        chosen = tuple(self.chosen)
        stems = {term[:length] for term in self.chosen for length in STEM_LENGTHS}
        eligible &= np.array(
            [
                not term.startswith(chosen) and term not in stems
                for term in candidates.terms
            ],
            bool,
        )
        base_rate = (self.toxic.sum() + 1) / (self.toxic.sum() + self.clean.sum() + 2)
        hits = candidates.uses(self.weights)
        toxic_rate = (hits / (hits + misses + 1e-9)).clip(min=base_rate)
        return eligible * (
            hits * np.log(toxic_rate / base_rate)
            + misses * np.log((1 - toxic_rate) / (1 - base_rate))
        )

    def extend(self, page: Candidates) -> bool:
        """Select terms from the page while no unfetched term can outrank them. Return whether to fetch another."""

        def get_sort_keys() -> list[tuple]:
            return list(
                zip(self.evidence(page).tolist(), map(len, page.terms), page.terms)
            )

        if not page.terms:
            return False
        is_full_page = len(page.terms) == PAGE_TERMS
        initial_count = len(self.chosen)
        threshold = (
            max((MIN_EVIDENCE,), min(get_sort_keys()))
            if is_full_page
            else (MIN_EVIDENCE,)
        )
        while (best := max(get_sort_keys())) >= threshold:
            self.chosen.append(best[-1])
            self.weights[
                page.example[page.term == page.terms.index(best[-1])]
            ] *= DISCOUNT
        return is_full_page and len(self.chosen) > initial_count


def _find_candidate_terms(examples: DataFrame) -> DataFrame:
    """Find stems and words that occur mostly in toxic examples, as ``term`` and its sorted ``examples``."""
    words = examples.withColumn("word", explode(array_distinct("words")))
    words = words.filter(F.length("word") <= MAX_WORD_LENGTH)
    stems = [
        when(F.length("word") > length, substring("word", 1, length))
        for length in STEM_LENGTHS
    ]
    terms = words.withColumn(
        "term", explode(array(concat("word", lit(" ")), *stems))
    ).dropna(subset="term")
    candidates = (
        terms.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), count("*").alias("all"))
        .filter(
            (col("toxic") >= MIN_TOXIC_DOCUMENTS)
            & (col("toxic") >= min(PRECISIONS) * col("all"))
        )
    )
    occurrences = terms.join(broadcast_if_small(candidates.select("term")), "term")
    return occurrences.groupBy("term").agg(
        sort_array(collect_list("example")).alias("examples")
    )


def _fetch_candidate_pages(
    candidates: DataFrame, covers: Sequence[GreedyTermCover]
) -> Iterator[Candidates]:
    """Yield each cover's current top ``PAGE_TERMS`` candidates among those that reach ``MIN_EVIDENCE``."""

    def score_partition(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(batch["examples"]).to_numpy(),
                OCCURRENCES_PER_CHUNK,
            ):
                terms, chunk = batch["term"][row_slice], Candidates.of(batch[row_slice])
                evidence = np.array([cover.evidence(chunk) for cover in covers])
                cover_idx, term_idx = np.nonzero(evidence >= MIN_EVIDENCE)
                yield {
                    "cover": cover_idx,
                    "term": terms.take(term_idx),
                    "evidence": evidence[cover_idx, term_idx],
                }

    rank_window = Window.partitionBy("cover").orderBy(
        desc("evidence"), F.length("term").desc(), desc("term")
    )
    top_terms = (
        map_partitions(
            candidates, score_partition, "cover long, term string, evidence double"
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= PAGE_TERMS)
        .groupBy("term")
        .agg(collect_list("cover").alias("covers"))
    )
    fetched = candidates.join(broadcast(top_terms), "term").toArrow()
    covers_per_term = fetched["covers"].to_pylist()
    for i in range(len(covers)):
        yield Candidates.of(
            fetched.filter(
                pa.array([i in cover_ids for cover_ids in covers_per_term], pa.bool_())
            )
        )
