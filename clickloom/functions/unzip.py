"""Stream text from single-member zip archives on executors, since Spark has no zip codec."""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyarrow import fs

from clickloom.runtime import register_module_by_value

register_module_by_value(__name__)

BLOCK_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("log_name", pa.string()),
        ("refusal", pa.string()),
        ("header", pa.string()),
        ("first_line_no", pa.int64()),
        ("text", pa.string()),
    ]
)

_BLOCK_CHARACTERS = 256 * 1024
_BLOCKS_PER_BATCH = 64

# Exceptions raised by corrupt archives. An OSError from an in-memory payload always means corruption, whereas
# one from a file may be a storage failure, which must fail the task so that Spark retries it.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    ValueError,
    OverflowError,
)
_IN_MEMORY_CORRUPTION_ERRORS = (*_CORRUPTION_ERRORS, OSError)


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each archive from ``payload`` or ``path`` into blocks of complete lines, or one rejection row if invalid."""
    blocks = []
    for batch in batches:
        for index in range(batch.num_rows):
            archive = batch.slice(index, 1).to_pylist()[0]
            for block in _extract_blocks(archive):
                blocks.append(
                    {
                        "file_id": archive["file_id"],
                        "log_name": archive["log_name"],
                        **block,
                    }
                )
                if len(blocks) == _BLOCKS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA)
                    blocks = []
    yield pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA)


def _extract_blocks(archive: dict) -> Iterator[dict]:
    if "path" in archive:
        file_system, path = fs.FileSystem.from_uri(archive["path"])
        source = file_system.open_input_file(path)
        corruption_errors = _CORRUPTION_ERRORS
    elif archive["payload"] is not None:
        source = io.BytesIO(archive["payload"])
        corruption_errors = _IN_MEMORY_CORRUPTION_ERRORS
    else:
        yield {"refusal": "no_payload"}
        return
    with source:
        rejection_reason = _get_rejection_reason(source, corruption_errors)
        if rejection_reason:
            yield {"refusal": rejection_reason}
        else:
            yield from _read_blocks(zipfile.ZipFile(source))


def _get_rejection_reason(
    source: IO[bytes], corruption_errors: tuple[type[Exception], ...]
) -> str | None:
    """Return the reason the archive is invalid, or None if it is valid.

    Streams the entire member without retaining it, so an invalid archive is rejected before any lines are emitted.
    """
    try:
        archive = zipfile.ZipFile(source)
    except (*corruption_errors, NotImplementedError):
        return "not_zip"
    if len(archive.infolist()) != 1:
        return "member_count"
    try:
        with _open_member(archive) as reader:
            while reader.read(_BLOCK_CHARACTERS):
                pass
    except UnicodeDecodeError:
        return "not_utf8"
    except RuntimeError:
        return "unsupported"
    except corruption_errors:
        return "damaged"
    return None


def _read_blocks(archive: zipfile.ZipFile) -> Iterator[dict]:
    with _open_member(archive) as reader:
        header, line_no = reader.readline(), 2
        while block := reader.read(_BLOCK_CHARACTERS) + reader.readline():
            yield {"header": header, "first_line_no": line_no, "text": block}
            line_no += block.count("\n")


def _open_member(archive: zipfile.ZipFile) -> io.TextIOWrapper:
    return io.TextIOWrapper(
        archive.open(archive.infolist()[0]), encoding="utf-8-sig", newline="\n"
    )
