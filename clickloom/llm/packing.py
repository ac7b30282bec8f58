"""Pack documents into as few fixed-length training sequences as possible, splitting only oversized documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    struct,
    substring,
    when,
)

from clickloom.functions.columns import named
from clickloom.llm.arrays import TOKEN_ID
from clickloom.llm.packing_plan import Pattern, plan_sequences
from clickloom.llm.tables import deduplicate_texts, add_row_numbers
from clickloom.llm.tokenizing import tokenize
from clickloom.runtime import materialize

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_RUN_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents and return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` per piece.

    Documents are split every ``capacity`` tokens, so only the last piece can be shorter. A null or empty text yields
    one piece containing ``end_id``. Rows with a null id are dropped, and duplicate ids keep the maximum text.
    """
    token_count = (octet_length("ids") / TOKEN_ID.itemsize).cast("long")
    starts = posexplode(sequence(lit(0), token_count - 1, lit(capacity))).alias(
        "piece", "start"
    )
    start = col("start")
    ids = substring(
        "ids",
        (start * TOKEN_ID.itemsize + 1).cast("int"),
        lit(capacity * TOKEN_ID.itemsize),
    )
    pieces = tokenize(deduplicate_texts(docs), tokenizer_path, end_id).select(
        "*", starts
    )
    length = least(token_count - start, lit(capacity))
    return pieces.select(
        "doc_id", "piece", "start", length.alias("length"), ids.alias("ids")
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` to pieces keyed by ``doc_id`` and ``piece``.

    A global plan is built from the ``length`` histogram, which has at most ``capacity`` entries. Each piece is then
    assigned by its rank among pieces of the same length. Other columns are preserved; empty input returns no rows.
    """
    passthrough_columns = [
        name for name in pieces.columns if name.lower() not in _PLACEMENT_COLUMNS
    ]
    rows = materialize(
        pieces.select(
            "doc_id",
            "piece",
            "length",
            struct(*map(named, passthrough_columns)).alias("row"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    # Each pattern exhausts a length or leaves too few pieces to repeat, so the capacity bounds the broadcast size.
    runs = broadcast(
        _build_run_table(pieces.sparkSession, plan_sequences(counts, capacity))
    )
    rank, repeats = col("rank"), col("repeats")
    joined = add_row_numbers(rows, "rank", ["length"], ["doc_id", "piece"]).join(
        runs, "length"
    )
    rank_in_run = rank - col("first_rank")
    return joined.filter((rank_in_run >= 0) & (rank < col("end_rank"))).select(
        "row.*",
        (col("first_sequence") + call_function("div", rank_in_run, repeats)).alias(
            "sequence_id"
        ),
        (col("first_offset") + rank_in_run % repeats * col("length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _build_run_table(spark: SparkSession, patterns: Sequence[Pattern]) -> DataFrame:
    """Build a lookup table that maps each run of each pattern to a range of piece ranks."""
    runs, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            end_rank = next_rank[length] + repeats * pattern.sequences
            runs.append(
                dict(
                    zip(
                        _RUN_FIELDS,
                        (
                            length,
                            next_rank[length],
                            end_rank,
                            repeats,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            next_rank[length], offset = end_rank, offset + repeats * length
        sequence_id += pattern.sequences
    return spark.createDataFrame(
        pa.Table.from_pylist(runs, pa.schema(dict.fromkeys(_RUN_FIELDS, pa.int64())))
    )
