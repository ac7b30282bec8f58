"""Tests for table publishing and batch tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from clickloom.sources.batch_table import BatchTable
from clickloom.sources.tables import (
    publish_table,
    publish_sorted,
    publish_if_absent,
    write_submission,
)
from tests.support import collect_rows


def test_publish_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        publish_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_failed_write_leaves_no_table_and_retry_succeeds(spark, tmp_path):
    path = tmp_path / "table"
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(Exception, match="is not true"):
        publish_table(failing_df, str(path))
    assert not path.exists()
    assert publish_if_absent(spark, str(path), lambda: spark.range(100)).count() == 100
    assert publish_if_absent(spark, str(path), pytest.fail).count() == 100


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    empty_df = spark.range(0).selectExpr("'x' AS part", "id")
    assert (
        publish_table(empty_df, str(tmp_path / "table"), partition_by=["part"]).dtypes
        == empty_df.dtypes
    )


def test_publish_sorted_orders_rows_across_part_files(spark, tmp_path):
    publish_sorted(spark.range(5_000).repartition(5), str(tmp_path / "table"), "id")
    part_files = sorted((tmp_path / "table").glob("part-*"))
    assert len(part_files) > 1
    assert [
        value for path in part_files for value in pq.read_table(path)["id"].to_pylist()
    ] == list(range(5_000))


def test_submission_files_have_header_and_one_line_per_row(spark, tmp_path):
    rows = [(7, None), (7, 0.1 + 0.2), (9, 1e-12)]
    written_df = write_submission(
        spark.createDataFrame(rows, "click_id long, p double"),
        str(tmp_path / "out"),
        "p",
    )
    assert collect_rows(written_df, "click_id", "is_attributed") == rows
    assert {
        path.read_text().splitlines()[0] for path in tmp_path.glob("out/part-*")
    } == {"click_id,is_attributed"}


def test_reads_latest_row_per_key_before_and_after_compaction(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), ["key"])

    def write_batch(batch_id, *rows):
        table.write(
            spark.createDataFrame(list(rows), "key int, value string"), batch_id
        )

    write_batch(0, (1, "old"), (2, "kept"), (None, "old"))
    write_batch(1, (1, "newer"), (None, "new"))
    write_batch(2, (1, "newest"), (3, "added"))
    write_batch(1, (2, "replayed"))
    expected = [(None, "new"), (1, "newest"), (2, "kept"), (3, "added")]
    assert collect_rows(table.read(), "key") == expected
    table.compact()
    assert table.history().count() == 4
    write_batch(3, (3, "changed"))
    assert collect_rows(table.read(), "key") == [*expected[:3], (3, "changed")]
    write_batch(4, (1, "last"))
    table.compact(since=3)
    assert table.history().count() == 6
    assert collect_rows(table.read(), "key") == [
        (None, "new"),
        (1, "last"),
        (2, "kept"),
        (3, "changed"),
    ]
