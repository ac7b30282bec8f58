"""Read and write compressed token files.

A dataset is a directory of files, range-partitioned and sorted by document id. Each file is a sequence of segments:
whole documents whose token ids are range coded in independent, checksummed blocks. Segments are stored as Parquet,
one per row, so Spark can commit and split the files on any storage. A manifest, written last, records the
token count of each file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.llm.arrays import RaggedArray, lengths_to_bounds
from clickloom.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from clickloom.llm.tables import deduplicate_texts
from clickloom.llm.tokenizing import DocumentTokenizer
from clickloom.sources import files

Item = TypeVar("Item")

FORMAT = "range-coded-tokens-1"
_MANIFEST = "_manifest.json"
_SEGMENT = pa.schema(
    {
        "part": pa.int32(),
        "tokens_before": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
    }
)
# The blocks are already compressed, and small row groups limit reader memory usage.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Spark numbers part files with five digits; beyond that, file name order would no longer match document order.
_MOST_FILES = 99_999
# Limits the size of the quantile sketch that finds partition boundaries. It only affects how balanced the files are.
_FINEST_QUANTILE_ERROR = 2e-6
_BLOCKS_AT_ONCE = 1400
# Limited because each task sorts its file's texts in memory.
_TEXT_BYTES_PER_FILE = 80 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    documents_per_file: int = 50_000,
) -> None:
    """Tokenize documents, append ``end_id`` to each and write them to a new directory in ascending id order.

    A null or empty text is stored as just ``end_id``. Rows with a null id are dropped, and duplicate ids keep the row
    with the greatest text. Empty input produces a valid, empty dataset. Long texts result in fewer documents per file.
    """
    spark = docs.sparkSession
    tokenizer = DocumentTokenizer(tokenizer_path, end_id)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for segments in _batch_segments(
            tokenizer(batches), lambda segment: len(segment[1].values) / BLOCK_IDS
        ):
            blocks = [
                np.split(ids.values, range(BLOCK_IDS, len(ids.values), BLOCK_IDS))
                for _, ids in segments
            ]
            frames = iter(
                encode_blocks(
                    [block for segment_blocks in blocks for block in segment_blocks]
                )
            )
            rows = []
            for (doc_ids, ids), segment_blocks in zip(segments, blocks):
                doc_ids = doc_ids.to_numpy()
                metadata = (
                    partition_id,
                    token_offset,
                    len(ids.values),
                    doc_ids[0],
                    doc_ids[-1],
                    doc_ids,
                    ids.lengths,
                )
                rows.append(
                    dict(
                        zip(
                            _SEGMENT.names,
                            (*metadata, list(islice(frames, len(segment_blocks)))),
                        )
                    )
                )
                token_offset += len(ids.values)
            yield pa.RecordBatch.from_pylist(rows, _SEGMENT)

    doc_count, text_bytes = docs.agg(
        F.count("*"), F.sum(octet_length(col("text").cast("string")))
    ).first()
    files_needed = max(
        -(-doc_count // documents_per_file),
        -(-(text_bytes or 0) // _TEXT_BYTES_PER_FILE),
    )
    file_count = min(
        max(files_needed, spark.sparkContext.defaultParallelism), _MOST_FILES
    )
    ordered = _range_partition_by_id(deduplicate_texts(docs), file_count)
    ordered.mapInArrow(compress, from_arrow_schema(_SEGMENT)).write.options(
        **_FILE_OPTIONS
    ).parquet(path)

    totals = dict(_read_segments(spark, path).groupBy("part").sum("n_tokens").collect())
    manifest = {
        "format": FORMAT,
        "end_id": end_id,
        "file_tokens": [totals.get(part, 0) for part in range(file_count)],
    }
    files.write_json(spark, f"{path}/{_MANIFEST}", manifest)


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` (token offset within the dataset) and ``ids`` (little-endian 32-bit).

    If an inclusive ``id_range`` is given, only the segments that overlap it are decoded. Corrupt data fails the job.
    """
    manifest = files.read_json(spark, f"{path}/{_MANIFEST}")
    if manifest["format"] != FORMAT:
        raise ValueError(f"{path} is in the format {manifest['format']}, not {FORMAT}")
    file_offsets = [0, *accumulate(manifest["file_tokens"])]

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(batch.num_rows)
        )
        for segments in _batch_segments(rows, lambda segment: len(segment["blocks"])):
            blocks = iter(
                decode_blocks(
                    [frame for segment in segments for frame in segment["blocks"]]
                )
            )
            for segment in segments:
                values = np.concatenate(list(islice(blocks, len(segment["blocks"]))))
                ids = RaggedArray(values, lengths_to_bounds(segment["doc_tokens"]))
                if ids.bounds[-1] != len(values):
                    raise CorruptBlockError(
                        "a segment's blocks do not hold as many ids as its documents"
                    )
                doc_offsets = (
                    file_offsets[segment["part"]]
                    + segment["tokens_before"]
                    + ids.bounds[:-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": segment["doc_ids"],
                        "start": doc_offsets,
                        "ids": ids.to_binary(),
                    }
                )

    schema = "doc_id long, start long, ids binary"
    segments = _read_segments(spark, path)
    if id_range is None:
        return segments.mapInArrow(decompress, schema)
    overlapping = segments.where(
        (col("last_doc_id") >= id_range[0]) & (col("first_doc_id") <= id_range[1])
    )
    return overlapping.mapInArrow(decompress, schema).where(
        col("doc_id").between(*id_range)
    )


def _range_partition_by_id(texts: DataFrame, count: int) -> DataFrame:
    """Range-partition and sort by id. Spark's built-in range partitioning would rescan all texts to sample the ids."""
    keyed = texts.withColumn("place", col("doc_id").cast("double"))
    relative_error = max(0.01 / count, _FINEST_QUANTILE_ERROR)
    bounds = keyed.approxQuantile(
        "place", [part / count for part in range(1, count + 1)], relative_error
    )
    bucketizer = Bucketizer(
        splits=[-np.inf, *sorted(set(bounds or [0.0])), np.inf],
        inputCol="place",
        outputCol="part",
    )
    part = least(col("part").cast("int"), lit(count - 1))
    return (
        bucketizer.transform(keyed)
        .repartitionById(count, part)
        .sortWithinPartitions("doc_id")
        .select(*texts.columns)
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT)).parquet(path)


def _batch_segments(
    segments: Iterable[Item], count_blocks: Callable[[Item], float]
) -> Iterator[list[Item]]:
    """Group segments into batches with enough blocks for vectorized encoding or decoding."""
    batch, block_count = [], 0
    for segment in segments:
        batch.append(segment)
        block_count += max(1, count_blocks(segment))
        if block_count >= _BLOCKS_AT_ONCE:
            yield batch
            batch, block_count = [], 0
    if batch:
        yield batch
