"""Queries that run each operator on the corpus tables in a directory and summarize the output for comparison."""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    collect_list,
    concat_ws,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from wickworks.llm import (
    credentials,
    decontamination,
    line_dedup,
    simhash,
    suffix_index,
    threshold_search,
)
from wickworks.llm.corpus import assign_fold, drop_null_doc_ids, read_corpus_table
from wickworks.llm.language import fit_language_model
from wickworks.llm.lattice import read_piece_scores
from wickworks.llm.likelihood import score_documents
from wickworks.llm.mixing import Mixture, mix_sources
from wickworks.llm.toxicity import ToxicityModel, fit_toxicity_model

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors of every 50th embedding by quantized inner product, excluding itself."""
    vectors = threshold_search.quantize_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), scale=256
    )
    return threshold_search.top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a hash of the remaining text."""
    cleaned = suffix_index.remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), window=200
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
        ).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the standard mixture samples from each document, with its source's size and target."""
    mixture = build_standard_mixture(read_corpus_table(spark, data_dir, "documents"))
    sampled_counts = mixture.spans.groupBy("doc_id").agg(
        F.sum("n_words").alias("taken")
    )
    return mixture.documents.join(sampled_counts, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a hash of strong-detector findings, plus the spans of all findings.

    A strong-detector finding spans the full match, so the span of an assignment starts at its key.
    """
    docs = drop_null_doc_ids(read_corpus_table(spark, data_dir, "documents"))
    strong_kinds = [detector.kind for detector in credentials.STRONG_DETECTORS]
    order = array_position(lit(list(credentials.DETECTOR_KINDS)), col("kind")).alias(
        "order"
    )
    start = (
        when(col("kind").isin(strong_kinds), col("match_start"))
        .otherwise(col("start"))
        .alias("start")
    )
    sorted_findings = sort_array(collect_list(struct(start, order, "stop", "kind")))
    findings_by_doc = (
        credentials.find_secrets(docs)
        .groupBy("doc_id")
        .agg(sorted_findings.alias("found"))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return concat_ws(
            ",", transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.stop))
        )

    return docs.join(findings_by_doc, "doc_id", "left").select(
        "doc_id",
        *[
            zeroifnull(array_size(filter_by_kind(kind))).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        sha2(format_findings(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_findings(col("found")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return per-document line counts and a hash of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs, min_length=10)
    )
    return cleaned.select(
        "doc.doc_id", "n_lines", "n_dropped", sha2("kept", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of four folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(4) == 2
    predictions = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing at least 80% of a benchmark item's five-word shingles, with the matched items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        docs, items, threshold=0.8, shingle_words=5
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, using a maximum Hamming distance of 4."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a model trained with one of three folds held out."""
    scores = fit_standard_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        (assign_fold(3) == 1).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Compute subword-lattice and word-count log probabilities per document, with one of seven folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(7) == 2
    scores = score_documents(
        docs, read_piece_scores(vocabulary_file), training=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def build_standard_mixture(docs: DataFrame) -> Mixture:
    """Mix sources to 1.5x the corpus word count, cycling through ``SOURCE_WEIGHTS``, with at most two epochs each."""

    def assign_weights(sources: Sequence[str | None]) -> list[float]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mix_sources(docs, assign_weights, volume=1.5, max_epochs=2)


def fit_standard_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labeled documents in ``data_dir``, holding out one of three folds."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity_model(docs, labels.filter(assign_fold(3) != 1))
