"""Synthetic edge-case texts and helpers for testing the corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from clickloom.llm.vocabulary import resolve_tokenizer_path
from clickloom.runtime import materialize

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "word",
    "the same few words, said once more",
    "the same few words, said once more",
    "THE same  few\nwords, said once more",
    "It's 12,345.6 -- they'll  say   'twas\r\n\r\n  so! <|endoftext|> ",
    "Größe ΟΔΟΣ İstanbul e\u0301 =\u0338 日本語のテキスト 👩\u200d👩\u200d👧 a\u00a0 b \u2003c\x00\x1c\x85",
    "1234 5678 !!!",
    "x" * 30_000,
    " ".join(f"long{number % 977} text" for number in range(12_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "ids count row id repeated key value kind start end offset length shard slot rank score found spans term hash "
    "weight fingerprint digest shingles hub component_id lang_pred _range"
).split()

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)
_CHARACTERS = "aelst'  \n\t\r.,0=éΣ日\u0301\u0338\xa0\u2003\u3000\x85\x1c"
EDGE_CASE_FRAGMENTS = [*_CHARACTERS, " the", "'ll", "ing", "<|endoftext|>"]
edge_case_text_strategy = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25
).map("".join)


def make_corpus_df(spark, rows):
    """Materialize (doc_id, text) rows in three files, with extra columns to expose column name collisions."""
    table = pa.table(
        list(zip(*rows)) or [[], []],
        schema=pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    )
    extra_columns = {name: lit("extra") for name in (*CONFLICTING_COLUMNS, "odd.name")}
    return materialize(
        spark.createDataFrame(table).repartition(3).withColumns(extra_columns)
    )


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def make_reference_encoder(name, eos_token_id):
    """Return a function that encodes a full text with the tokenizers library and appends ``eos_token_id``."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]
