"""Tests for CSV and ZIP ingestion. All corrupt files and malformed lines are synthetic."""

import csv
import io
import re
import zipfile
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from clickloom.queries import ingest
from clickloom.schema import CLICK_COLUMNS, MAX_VALUES
from clickloom.sources.archives import extract_archive_chunks, get_rejected_archives
from clickloom.sources.click_csv import (
    PARSED_COLUMNS,
    parse_lines,
    read_click_csv,
    split_text_payloads,
    get_valid_lines,
)
from tests.support import collect_rows

HEADER = "ip,app,device,os,channel,click_time,is_attributed"
VALID_LINE = "1,2,3,4,5,2025-04-08 07:05:09,1"
TIME_FORMATS = ("%Y-%m-%d %H:%M:%S", "%Y/%m/%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ")


def make_deliveries(spark, *payloads, kind="string", first_id=0):
    rows = [
        (file_id, "train", payload)
        for file_id, payload in enumerate(payloads, first_id)
    ]
    return spark.createDataFrame(rows, f"file_id long, log_name string, payload {kind}")


def zipped(*members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"member{index}.csv", member)
    return buffer.getvalue()


def reference_parse_field(name, text):
    if name == "is_attributed":
        return {"0": False, "1": True}.get(text)
    if name != "click_time":
        return (
            int(text)
            if text.isascii() and text.isdigit() and int(text) <= MAX_VALUES[name]
            else None
        )
    for time_format in TIME_FORMATS:
        try:
            timestamp = datetime.strptime(text, time_format)
        except ValueError:
            continue
        return (
            timestamp.replace(tzinfo=UTC)
            if timestamp.strftime(time_format) == text
            else None
        )
    return None


def reference_parse(files):
    """Parse ``{(file id, log name): text}`` with Python's csv module and return the valid and rejected lines."""
    valid, rejected = [], []
    for (file_id, log_name), text in sorted(files.items()):
        header, *lines = re.split(
            r"\r?\n", (text or "").removeprefix("\N{BYTE ORDER MARK}")
        )
        columns = next(csv.reader([header]))
        required_columns = [
            *CLICK_COLUMNS,
            *{"train": ["is_attributed"], "test": ["click_id"]}.get(log_name, []),
        ]
        for line_no, line in enumerate(lines, 2):
            fields = next(csv.reader([line]))
            if not set(required_columns) <= set(columns):
                reason = "missing_column"
            elif len(fields) != len(columns):
                reason = "field_count"
            else:
                values = {
                    name: reference_parse_field(name, fields[columns.index(name)])
                    for name in required_columns
                }
                reason = next(
                    (name for name in required_columns if values[name] is None), None
                )
            if line and reason:
                rejected.append((file_id, line_no, log_name, reason, line))
            elif line:
                valid.append(
                    (file_id, line_no, log_name, *map(values.get, PARSED_COLUMNS))
                )
    return valid, rejected


def reference_unzip(payload):
    try:
        with zipfile.ZipFile(io.BytesIO(payload or b"")) as archive:
            (member,) = archive.infolist()
            return archive.read(member).decode()
    except (zipfile.BadZipFile, ValueError):
        return None


def read_payloads(data_dir, table):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {(row["file_id"], row["log_name"]): row["payload"] for row in rows}


def test_archive_ingestion_matches_python_reference(spark, medium_data):
    texts = {
        file_key: reference_unzip(payload)
        for file_key, payload in read_payloads(medium_data, "click_archives").items()
    }
    valid, _ = reference_parse(texts)
    assert (
        collect_rows(ingest.zip_csv_scan(spark, medium_data), "file_id", "line_no")
        == valid
    )
    rejected = collect_rows(
        ingest.refused_archives(spark, medium_data).drop("reason"), "file_id"
    )
    assert rejected == sorted(
        file_key for file_key, text in texts.items() if text is None
    )

    timeline = collect_rows(ingest.ingest_archives(spark, medium_data), "row_id")
    training_lines = [line[:2] for line in valid if line[2] == "train"]
    assert [row[0] for row in timeline] == list(range(len(timeline)))
    assert [row[2:4] for row in timeline[: len(training_lines)]] == training_lines
    non_training_keys = [(row[9], *row[2:4]) for row in timeline[len(training_lines) :]]
    assert non_training_keys and non_training_keys == sorted(non_training_keys)


def test_invalid_lines_report_first_rejection_reason(spark):
    reasons = {
        '"1","2",3,4,00000000000000000000005,"2025-04-08T07:05:09Z",0': None,
        "4294967295,65535,0,0,0,2024/02/29 23:59:59,1": None,
        "4294967296,65536,3,4,5,2025-04-08 07:05:09,1": "ip",
        "99999999999999999999999,2,3,4,5,2025-04-08 07:05:09,1": "ip",
        HEADER: "ip",
        "1, 2,3,4,5,2025-04-08 07:05:09,1": "app",
        "1,2,+3,4,5,2025-04-08 07:05:09,1": "device",
        "1,2,3,\N{ARABIC-INDIC DIGIT FOUR},5,2025-04-08 07:05:09,1": "os",
        "1,2,3,4,,2025-04-08 07:05:09,1": "channel",
        "1,2,3,4,5,2025-02-29 07:05:09,1": "click_time",
        "1,2,3,4,5,2025-04-08 23:59:60,1": "click_time",
        "1,2,3,4,5,2025-04-08T07:05:09,1": "click_time",
        "1,2,3,4,5,2025-4-8 07:05:09,1": "click_time",
        "1,2,3,4,5,2025-04-08 07:05:09,true": "is_attributed",
        f"{VALID_LINE},": "field_count",
        " ": "field_count",
    }
    parsed_df = parse_lines(
        split_text_payloads(make_deliveries(spark, "\n".join([HEADER, *reasons])))
    )
    actual = collect_rows(parsed_df.orderBy("line_no").select("reason", "raw_line"))
    assert actual == [(reason, reason and line) for line, reason in reasons.items()]


def test_columns_are_resolved_by_name_regardless_of_layout(spark):
    referrer = '"' + 'a,""b"" ' * 20_000 + '"'
    text = (
        '\N{BYTE ORDER MARK}is_attributed,referrer,"click_time",channel,os,device,app,ip,ip\r\n'
        f"\r\n0,{referrer},2025/04/08 07:05:09,5,4,3,2,1,junk\r\n"
    )
    parsed_df = parse_lines(
        split_text_payloads(
            make_deliveries(spark, text, None, "", HEADER, "ip,app\n1,2")
        )
    )
    click_time = datetime(2025, 4, 8, 7, 5, 9, tzinfo=UTC)
    assert collect_rows(get_valid_lines(parsed_df)) == [
        (0, 3, "train", 1, 2, 3, 4, 5, click_time, False, None)
    ]
    assert collect_rows(
        parsed_df.filter("reason IS NOT NULL").select("file_id", "reason")
    ) == [(4, "missing_column")]


def test_chunking_preserves_line_numbers_and_deduplicates_files(spark):
    text = "\r\n".join(
        [HEADER, *(f"{line_no}{VALID_LINE[1:]}" for line_no in range(2, 20_002))]
    )
    texts_df = make_deliveries(spark, text)
    archives_df = make_deliveries(spark, zipped(text), kind="binary")
    for chunks_df in (
        split_text_payloads(texts_df.union(texts_df)),
        extract_archive_chunks(archives_df.union(archives_df)),
    ):
        assert chunks_df.count() > 1
        lines_df = get_valid_lines(parse_lines(chunks_df))
        assert tuple(
            lines_df.selectExpr("count(*)", "count_if(ip = line_no)").first()
        ) == (20_000, 20_000)


def test_invalid_archives_are_rejected_without_partial_output(spark):
    text = "\n".join([HEADER, *[VALID_LINE] * 30_000])
    uncompressed_zip = zipped(f"{text}\nlast line", compression=zipfile.ZIP_STORED)
    archives = {
        "no_payload": None,
        "not_zip": zipped(text)[:-30],
        "member_count": zipped(text, text),
        "damaged": uncompressed_zip.replace(b"last line", b"lost line"),
        "not_utf8": zipped(text.encode() + b"\xff"),
    }
    chunks_df = extract_archive_chunks(
        make_deliveries(
            spark, *archives.values(), zipped(f"{HEADER}\n{VALID_LINE}"), kind="binary"
        )
    )
    assert [
        reason
        for *_, reason in collect_rows(get_rejected_archives(chunks_df), "file_id")
    ] == list(archives)
    lines_df = parse_lines(chunks_df).orderBy("file_id").select("line_no", "reason")
    assert collect_rows(lines_df) == [
        *((None, reason) for reason in archives),
        (2, None),
    ]


def test_plain_csv_files_are_read_by_column_name(spark, tmp_path):
    (tmp_path / "clicks.csv").write_text(
        f"extra,{HEADER}\nx,{VALID_LINE}\nx,1,70000,3,4,5,soon,1\n"
    )
    clicks_df = read_click_csv(spark, str(tmp_path), "train")
    assert collect_rows(
        clicks_df.select("app", "is_attributed", "reason"), "reason"
    ) == [(2, True, None), (None, True, "app")]
    with pytest.raises(ValueError, match="click_id"):
        read_click_csv(spark, str(tmp_path), "test")
