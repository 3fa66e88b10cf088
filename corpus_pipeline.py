"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last return only `DOCUMENT_COLUMNS`. Empty input produces empty output, and texts are processed
without truncation. Each stage's output is materialised as Parquet in the session's shared folder,
so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from loadlens.llm import language, mixing
from loadlens.llm.common.frames import stored
from loadlens.llm.jaccard import join as jaccard
from loadlens.llm.pieces import coding
from loadlens.llm.pii import scan as pii
from loadlens.llm.tables import read_corpus_table
from loadlens.sources.folders import scratch_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an ambiguous language, including those whose text is null or has no letters.

    The model is trained on rows with a ``lang`` label. If there are none, all documents are dropped.
    """
    identified = language.with_language(
        docs.select(*DOCUMENT_COLUMNS), language.fit_language_model(docs)
    )
    return identified.filter(~col("ambiguous")).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on five-word shingles, keeping the smallest id per group.

    One copy of a repeated row is kept. Documents with no words or no id are always kept.
    """
    return jaccard.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), width=5, similarity=0.8
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text becomes an empty string."""
    redacted = pii.redact(docs.select(*DOCUMENT_COLUMNS), pii.fit_tagger(docs))
    return redacted.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to weights 5, 2 and 1, assigned round-robin to the sources (including null).

    Each document appears at most three times and keeps its id. Documents with no words are dropped.
    """
    return mixing.mix(
        docs.select(*DOCUMENT_COLUMNS),
        mixing.MixConfig(weights=(5, 2, 1), max_epochs=3),
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``. Null text encodes to just the BOS and EOS ids."""
    return coding.encode(docs.select(*DOCUMENT_COLUMNS)).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the ``documents`` table. Only the final output is kept on disk."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as folder:
        for _, stage in intermediate_stages:
            docs = stored(stage(spark, docs, sf_dir), folder)
        return stored(final_stage(spark, docs, sf_dir))
