"""Jobs that run each text operator on a full table in ``data_dir`` and report one row per document.

Results as large as the input text are reported as SHA-256 digests, so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from loadlens.llm import (
    language,
    mixing,
    quality_ranker,
    quality_rules,
    spot_signatures,
)
from loadlens.llm.common.frames import stored
from loadlens.llm.extraction import main_text
from loadlens.llm.jaccard.join import find_similar_components
from loadlens.llm.pieces import coding
from loadlens.llm.pii import patterns as pii_patterns
from loadlens.llm.pii import scan as pii
from loadlens.llm.quality_features import with_quality_features
from loadlens.llm.secrets import scan as secrets
from loadlens.llm.tables import read_corpus_table


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a ranker trained on the labels of two thirds of them."""
    held_out = _in_fold(1, of=3)
    docs = _texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    features = stored(with_quality_features(docs).drop("text"))
    weights = quality_ranker.fit_ranker(
        features, quality_ranker.build_preference_pairs(labels)
    )
    ranked = quality_ranker.with_strength(features, weights)
    scored = quality_ranker.with_quality(
        ranked, quality_ranker.find_best_drop_fraction(ranked, labels)
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans by kind and start. The counts and digest cover only pattern matches."""
    docs = _texts(spark, data_dir)
    detections = pii.with_personal_data(docs, pii.fit_tagger(docs))
    kind_order = lit(list(pii_patterns.KINDS))
    sortable_spans = transform(
        "personal_data",
        lambda span: struct(
            array_position(kind_order, span.kind), span.start, span.alias("span")
        ),
    )
    sorted_spans = detections.select(
        "doc_id", sort_array(sortable_spans)["span"].alias("found")
    )
    return _build_span_report(sorted_spans, "found", pii_patterns.KINDS)


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return find_similar_components(_texts(spark, data_dir), width=3, similarity=0.9)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extractor = main_text.fit_extractor(
        pages.withColumn("text", lit(None).cast("string"))
    )
    extracted = main_text.with_main_text(pages, extractor)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets by start and kind. The counts and digest cover only pattern matches."""
    docs = _texts(spark, data_dir)
    detections = secrets.with_secrets(docs, secrets.find_common_words(docs))
    max_guess_bits = array_max("secrets.bits").alias("max_guess_bits")
    return _build_span_report(
        detections, "secrets", ("assign", "access", "hex"), max_guess_bits
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    evaluated = quality_rules.apply_rules(_texts(spark, data_dir))
    return evaluated.select("doc_id", "text_stats.*", "base_failed", "kept")


def token_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report the token count and digests of the ids and decoded text."""
    return coding.round_trip(_texts(spark, data_dir), model_path).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def signature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 80% of their spot signatures."""
    return spot_signatures.find_near_duplicate_components(
        spot_signatures.with_signatures(_texts(spark, data_dir))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with a model trained on three quarters of them."""
    held_out = _in_fold(2, of=4)
    docs = read_corpus_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~held_out))
    predictions = language.with_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to a mix with round-robin source weights of 5, 2 and 1."""
    config = mixing.MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)
    allocations = mixing.allot(read_corpus_table(spark, data_dir, "documents"), config)
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _format_spans(spans: Column) -> Column:
    return concat_ws(
        ",", transform(spans, lambda x: concat_ws(":", x.kind, x.start, x.end))
    )


def _build_span_report(
    detections: DataFrame, column: str, kinds: tuple[str, ...], *extra_columns: Column
) -> DataFrame:
    pattern_matches = F.filter(column, lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_matches, lambda span: span.kind == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(pattern_matches), 256).alias("base_sha256"),
        _format_spans(col(column)).alias("spans"),
        *extra_columns,
    )
