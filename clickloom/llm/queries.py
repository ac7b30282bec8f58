"""Predefined corpus jobs. Each runs one operator over a whole table and returns a summary of its output.

Jobs that tokenize load their vocabulary from the directory set by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_sort,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    isnotnull,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from clickloom.llm.arrays import TOKEN_ID, RaggedArray
from clickloom.llm.byte_pairs import BytePairTokenizer
from clickloom.llm.identifiers import KINDS
from clickloom.llm.jaccard import ShingleJoin
from clickloom.llm.language import identify_language, learn_profiles
from clickloom.llm.packing import split_into_pieces, pack
from clickloom.llm.personal_data import find_personal_data
from clickloom.llm.sharding import assign_shards, equal_text_links
from clickloom.llm.simhash import fingerprint, find_near_duplicates
from clickloom.llm.tables import deduplicate_texts, select_texts
from clickloom.llm.token_counts import UnigramModel, count_tokens
from clickloom.llm.token_files import read_token_files, write_token_files
from clickloom.llm.top_products import top_products
from clickloom.llm.vocabulary import resolve_tokenizer_path
from clickloom.runtime import materialize, new_workspace
from clickloom.sources.tables import read_table

SHARDS, ROW_OVERHEAD_BYTES = 40, 16
SEQUENCE_TOKENS = 4096


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus."""
    return read_table(spark, data_dir, "documents")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's SimHash fingerprint and count the documents within a Hamming distance of three."""
    return find_near_duplicates(materialize(fingerprint(documents(spark, data_dir))))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the corpus into 40 shards of equal row count, keeping identical texts in the same shard."""
    docs = deduplicate_texts(documents(spark, data_dir))
    size = (octet_length("text").cast("long") + ROW_OVERHEAD_BYTES).alias("size")
    checksum = crc32(col("text").cast("binary")).alias("text_crc32")
    metadata = docs.select("doc_id", size, checksum, lit("rows").alias("law"))
    sharded = metadata.join(
        assign_shards(docs, equal_text_links(docs), SHARDS), "doc_id"
    )
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text with byte-level BPE. Both steps run in one task to avoid transferring token ids."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_strings = RaggedArray.of(pa.array([" 0"]))
        for batch in batches:
            ids, decoded = RaggedArray.of(batch["ids"], TOKEN_ID), RaggedArray.of(
                batch["decoded"]
            )
            if ids.values.max(initial=0) >= len(id_strings.lengths):
                id_strings = RaggedArray.of(
                    pa.array(
                        [
                            f" {token_id}"
                            for token_id in range(2 * int(ids.values.max()))
                        ]
                    )
                )
            columns = [
                batch["doc_id"],
                ids.lengths,
                _sha256(ids.expand(id_strings), skip=1),
                _sha256(decoded),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            )

    tokenizer = BytePairTokenizer(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    return select_texts(documents(spark, data_dir)).mapInArrow(
        lambda batches: compute_digests(
            tokenizer.decode_batches(tokenizer.encode_batches(batches))
        ),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each text using a unigram model with a 32,000-piece vocabulary."""
    model = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    return count_tokens(documents(spark, data_dir), model)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's personal data spans and count those detected by format rules alone."""
    docs = documents(spark, data_dir)
    by_format = col("by_format")
    span = struct(
        array_position(lit(list(KINDS)), col("kind")).alias("order"),
        "start",
        "end",
        "kind",
    )

    def serialize_spans(condition: Column) -> Column:
        sorted_spans = array_sort(collect_list(when(condition, span)))
        return array_join(
            transform(sorted_spans, lambda x: concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    doc_spans = (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(find_personal_data(docs).spans, "doc_id", "left")
    )
    return doc_spans.groupBy("doc_id").agg(
        *(
            count_if(by_format & (col("kind") == kind)).alias(f"n_{kind}")
            for kind in KINDS
        ),
        sha2(serialize_spans(by_format), 256).alias("base_sha256"),
        serialize_spans(isnotnull("kind")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return ShingleJoin(documents(spark, data_dir), words=3, threshold=0.9).groups()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences of 4096 tokens."""
    return pack(
        training_pieces(documents(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Return the pieces to pack into training sequences, with their token ids and a CRC-32 of the ids."""
    pieces = split_into_pieces(
        docs,
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
        capacity=SEQUENCE_TOKENS,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


TOP_INNER_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM whole asking JOIN whole other ON asking.vec_id % 100 = 0 AND other.vec_id <> asking.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10"""


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files and read it back."""
    path = new_workspace(spark, "tokens")
    write_token_files(
        documents(spark, data_dir),
        path,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    token_count = (
        (octet_length("ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens")
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", token_count, crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on two thirds of the documents and predict the language of every document."""
    docs = documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    predictions = identify_language(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _sha256(rows: RaggedArray, skip: int = 0) -> pa.Array:
    bounds = pairwise(rows.bounds.tolist())
    return pa.array(
        [
            hashlib.sha256(rows.values[start + skip : end]).hexdigest()
            for start, end in bounds
        ],
        pa.string(),
    )
