"""Parse click CSV files, resolving columns by name, enforcing types and recording why each line is rejected.

Each file is first split into *chunks* of lines that include the file's header. Normal-sized files are parsed
without a shuffle; chunks of oversized files are repartitioned and parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from clickloom.functions.clock import parse_utc
from clickloom.functions.columns import any_of
from clickloom.operators.copies import split_duplicates
from clickloom.runtime import Transform
from clickloom.schema import (
    CLICK_COLUMNS,
    CATEGORY_TYPES,
    LABEL,
    MAX_VALUES,
    SUBMISSION_ID,
    TIME,
)

LINE_END = r"\r?\n"
OVERSIZED_BYTES = 8 * 1024 * 1024
PARSED_COLUMNS = (*CLICK_COLUMNS, LABEL, SUBMISSION_ID)

# Maps each log-specific column to the log that requires it.
_ONLY_IN_LOG = {LABEL: "train", SUBMISSION_ID: "test"}
_CHUNK_LINES = 5_000
_BYTE_ORDER_MARK = r"\A\x{FEFF}"

# Matches a field and its trailing comma. Possessive quantifiers prevent backtracking, so very long fields are safe.
_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def read_click_csv(
    spark: SparkSession, paths: str | Sequence[str], log_name: str
) -> DataFrame:
    """Read uncompressed CSV files with identical headers using Spark's built-in splittable reader.

    This is the fast path for large, well-formed files. Rows have no line number; ``reason`` holds the name
    of the first invalid field, if any.
    """
    raw_df = spark.read.csv(paths, header=True, enforceSchema=False, escape='"')
    required_cols = [
        name for name in PARSED_COLUMNS if _ONLY_IN_LOG.get(name, log_name) == log_name
    ]
    missing_cols = [name for name in required_cols if name not in raw_df.columns]
    if missing_cols:
        raise ValueError(
            f"the {log_name} files lack the columns {', '.join(missing_cols)}"
        )
    typed_df = raw_df.select(
        *(_parse_field(name, col(name)).alias(name) for name in required_cols)
    )
    return typed_df.withColumn(
        "reason", coalesce(*(when(isnull(name), name) for name in required_cols))
    )


def split_text_payloads(payloads_df: DataFrame) -> DataFrame:
    """Split each distinct file's ``payload`` text into chunks with ``header``, ``first_line_no`` and ``lines``."""
    chunk_starts = sequence(lit(2), greatest(size("lines"), lit(2)), lit(_CHUNK_LINES))
    chunks = transform(
        chunk_starts,
        lambda start: struct(start.cast("long"), F.slice("lines", start, _CHUNK_LINES)),
    )

    def split_into_chunks(files_df: DataFrame) -> DataFrame:
        return (
            files_df.filter(col("payload").isNotNull())
            .select("file_id", "log_name", split("payload", LINE_END).alias("lines"))
            .withColumn("header", regexp_replace(col("lines")[0], _BYTE_ORDER_MARK, ""))
            .select(
                "file_id",
                "log_name",
                "header",
                inline(chunks).alias("first_line_no", "lines"),
            )
        )

    return chunk_payloads(payloads_df, split_into_chunks).withColumn(
        "refusal", lit(None).cast("string")
    )


def chunk_payloads(payloads_df: DataFrame, chunk_fn: Transform) -> DataFrame:
    """Apply ``chunk_fn`` once per ``file_id``. Only duplicate or oversized files and their chunks are shuffled."""
    is_oversized = octet_length("payload") > OVERSIZED_BYTES
    regular_df, shuffled_df = split_duplicates(
        payloads_df.select("file_id", "log_name", "payload"), "file_id", is_oversized
    )
    return chunk_fn(regular_df).union(
        chunk_fn(shuffled_df).repartition("file_id", "first_line_no")
    )


def parse_lines(chunks_df: DataFrame) -> DataFrame:
    """Parse each non-empty line into typed columns, setting ``reason`` and ``raw_line`` for rejected lines.

    The reason is ``missing_column``, ``field_count``, or the name of the first invalid required field. A rejected
    file produces one row with no line number and its chunk's ``refusal`` as the reason.
    """
    header_names = transform(_split_fields(col("header")), _unquote)
    position_cols = {
        f"_{name}_at": array_position("_names", name).cast("int")
        for name in PARSED_COLUMNS
    }
    lines_df = (
        chunks_df.withColumn("_names", header_names)
        .withColumns({**position_cols, "_width": size("_names")})
        .select("*", posexplode_outer("lines").alias("_offset", "_line"))
        .filter((col("_line") != "") | col("refusal").isNotNull())
        .withColumn("_fields", _split_fields(col("_line")))
        .withColumns(
            {
                f"_{name}": _unquote(get("_fields", col(f"_{name}_at") - 1))
                for name in PARSED_COLUMNS
            }
        )
    )
    typed_cols = (
        when(_is_required(name), _parse_field(name, col(f"_{name}"))).alias(name)
        for name in PARSED_COLUMNS
    )
    has_missing_column = any_of(
        _is_required(name) & (col(f"_{name}_at") == 0) for name in PARSED_COLUMNS
    )
    schema_error = when(has_missing_column, "missing_column").when(
        size("_fields") != col("_width"), "field_count"
    )
    # The generator blocks predicate pushdown, which would make downstream filters parse each line again.
    typed_df = lines_df.select(
        "*", inline(array(struct(*typed_cols, schema_error.alias("_misshapen"))))
    )

    field_errors = (
        when(_is_required(name) & isnull(name), name) for name in PARSED_COLUMNS
    )
    reason = coalesce("refusal", "_misshapen", *field_errors)
    return typed_df.select(
        "file_id",
        (col("first_line_no") + col("_offset")).alias("line_no"),
        "log_name",
        *PARSED_COLUMNS,
        reason.alias("reason"),
        when(reason.isNotNull(), col("_line")).alias("raw_line"),
    )


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed lines as typed click records."""
    return parsed_df.filter(col("reason").isNull()).select(
        "file_id", "line_no", "log_name", *PARSED_COLUMNS
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_id", "line_no", "log_name", "reason", "raw_line"
    )


def _is_required(name: str) -> Column:
    return col("log_name") == _ONLY_IN_LOG[name] if name in _ONLY_IN_LOG else lit(True)


def _split_fields(line: Column) -> Column:
    quote_aware_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = substring(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), unquoted).otherwise(field)


def _parse_field(name: str, text: Column) -> Column:
    """Parse text as the column's type without trimming it, returning null for invalid values."""
    if name == TIME:
        return parse_utc(text)
    if name == LABEL:
        return when(text.isin("0", "1"), text == "1")
    number = when(text.rlike(r"\A[0-9]++\z"), text.try_cast("bigint"))
    return when(number <= MAX_VALUES[name], number).cast(
        CATEGORY_TYPES.get(name, "bigint")
    )
