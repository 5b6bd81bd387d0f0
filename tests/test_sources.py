"""Tests for CSV round trips, log file readers, scratch tables and file locations."""

import itertools
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from logstrata import schemas
from logstrata.session import overridden
from logstrata.sources import layer_csv, scratch
from logstrata.sources.files import Location
from logstrata.sources.layer_csv import read_layer_csv, write_layer_csv
from logstrata.sources.log_files import to_access_lines, read_lines, read_numbered_lines
from logstrata.sources.tables import read_requests
from tests import naive
from tests.support import (
    assert_rows_equal,
    time_at,
    frame,
    read_table_rows,
    collect_sorted_tuples,
)

MONDAY, TUESDAY = time_at(), time_at(days=1)


def test_csv_round_trip_preserves_numbers_timestamps_and_nulls(
    spark, awkward_dir, tmp_path
):
    write_layer_csv(read_requests(spark, awkward_dir).repartition(3), str(tmp_path))
    assert_rows_equal(
        read_layer_csv(spark, str(tmp_path), schemas.CLEANSED_REQUESTS),
        (
            [
                naive.tidy(value) if isinstance(value, str) else value
                for value in row.values()
            ]
            for row in read_table_rows(awkward_dir, "cleansed_requests")
        ),
    )


@pytest.mark.parametrize("line_breaks", ["", "\n\r"])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, line_breaks):
    alphabet = '",\\ #ü' + line_breaks
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    rows = [
        {"row_id": str(row_id), "request": text, "user_agent": text}
        for row_id, text in enumerate(
            [*texts, "NA", "NaN", "null", "\\N", "a\0b", "x" * 100_000]
        )
    ]
    write_layer_csv(frame(spark, rows, schemas.RAW_REQUESTS), str(tmp_path))
    df = read_layer_csv(
        spark, str(tmp_path), schemas.RAW_REQUESTS, line_breaks=bool(line_breaks)
    )
    assert_rows_equal(
        df.select(*rows[0]), (map(naive.tidy, row.values()) for row in rows)
    )


def test_csv_infers_schema_when_none_is_given(spark, tmp_path):
    (tmp_path / "layer.csv").write_text("row_id,client/ip,size_in_KB\n1, a ,0.5\n2,,\n")
    df = read_layer_csv(spark, str(tmp_path), None)
    assert df.dtypes == [
        ("row_id", "int"),
        ("client_ip", "string"),
        ("size_in_kb", "double"),
    ]
    assert collect_sorted_tuples(df) == [(1, "a", 0.5), (2, None, None)]


def test_csv_rejects_header_that_does_not_match_schema(spark, tmp_path):
    (tmp_path / "other.csv").write_text("a,b,c,d,e,f,g,h,i\n1,2,3,4,5,6,7,8,9\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_layer_csv(spark, str(tmp_path), schemas.RAW_REQUESTS).collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {i % 7}" for i in range(2000)]
    (tmp_path / "template.log").write_text("\n".join(lines))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert collect_sorted_tuples(read_numbered_lines(spark, str(tmp_path))) == list(
            enumerate(lines)
        )


def test_duplicate_lines_get_unique_deterministic_ids(spark, tmp_path):
    for file_name in ("one.log", "two.log"):
        (tmp_path / file_name).write_text(
            "\n".join(f"line {i % 7}" for i in range(2000))
        )
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "2000"}
    with overridden(
        spark,
        small_split_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"},
    ):
        lines = collect_sorted_tuples(to_access_lines(read_lines(spark, str(tmp_path))))
    with overridden(spark, small_split_conf):
        filtered_lines = collect_sorted_tuples(
            to_access_lines(read_lines(spark, str(tmp_path))).where("value = 'line 3'")
        )
    assert len({line[0] for line in lines}) == 4000
    assert filtered_lines == [line for line in lines if line[3] == "line 3"]


def test_large_unsplittable_csv_logs_warning(spark, tmp_path, monkeypatch, caplog):
    (tmp_path / "layer.csv").write_text("row_id\n1\n")
    read_layer_csv(spark, str(tmp_path), None)
    monkeypatch.setattr(layer_csv, "LARGE_FILE_BYTES", 5)
    read_layer_csv(spark, str(tmp_path), None, line_breaks=False)
    assert not caplog.text
    read_layer_csv(spark, str(tmp_path), None)
    assert "--no-line-breaks" in caplog.text


def test_releasing_scratch_table_deletes_its_directory(spark):
    entries_before = scratch.shared_folder(spark).names()
    with scratch.materialized(spark.range(5)) as materialized_df:
        assert materialized_df.count() == 5
    assert scratch.shared_folder(spark).names() == entries_before


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df, metrics = scratch.materialize_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    assert metrics == {"rows": 5, "total": 10}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_spark = mock.Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_spark)


def test_location_does_not_contain_sibling_with_same_prefix(spark, tmp_path):
    raw_dir = Location(spark, str(tmp_path / "raw"))
    assert raw_dir.holds(Location(spark, f"file://{tmp_path}/other/../raw/logs"))
    assert not raw_dir.holds(Location(spark, str(tmp_path / "raw_logs")))
