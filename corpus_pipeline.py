"""Pipeline that turns raw documents into the layout of packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Empty input produces empty output.

Stage results are evaluated lazily, so each stage leaves the reduced Arrow batch size set; ``run`` restores the setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clickloom.llm.jaccard import drop_near_duplicates
from clickloom.llm.language import keep_known_languages, learn_profiles
from clickloom.llm.packing import pack
from clickloom.llm.personal_data import find_personal_data, redact
from clickloom.llm.queries import SEQUENCE_TOKENS, documents, training_pieces
from clickloom.runtime import materialize

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A task holds several off-heap copies of its Arrow batch, in the JVM and in Python, and Spark cannot spill them.
BATCH_BYTES = 8_000_000


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus's labelled languages."""
    spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return keep_known_languages(docs, learn_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    The output has one row per id: null ids are dropped, and duplicate ids keep the row whose text sorts last.
    """
    spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type, and recompute ``n_chars`` if present."""
    spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    redacted_df = redact(docs, find_personal_data(docs).spans)
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token id checksum and its position in a 4096-token sequence."""
    spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return pack(training_pieces(docs).drop("ids"), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage for the next stage."""
    docs = documents(spark, sf_dir)
    original_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING)
    try:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, original_batch_bytes)
    return docs
