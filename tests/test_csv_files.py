"""Tests for parallel CSV reads. All input data, including the malformed files, is synthetic."""

import csv
import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placewise.session import create_small_dataframe
from placewise.sources.csv_files import read_csv, write_csv
from tests.comparing import SPARK_JOB_ERRORS, assert_same_rows
from tests.feeds import EDGE_CASE_STRINGS


def write_csv_file(directory, text, filename="source.csv"):
    (directory / filename).write_bytes(text.encode())
    return str(directory / filename)


@pytest.mark.parametrize(
    ("line_end", "broadcast_limit"), [("\n", "10m"), ("\r\n", "-1")]
)
def test_splits_single_file_across_partitions_and_preserves_text(
    spark, settings, tmp_path, line_end, broadcast_limit
):
    texts = [*EDGE_CASE_STRINGS, "id,text\n", "looks,like\r\n\nrecords," * 900] * 3
    rows = [("id", "text"), *((str(i), text or None) for i, text in enumerate(texts))]
    with open(tmp_path / "in.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([("id", "text"), *rows])

    small_split_conf = {"spark.sql.files.maxPartitionBytes": "4k"}
    with settings(
        small_split_conf | {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        df = read_csv(spark, str(tmp_path / "in.csv"))
        assert_same_rows(df, rows)
        assert df.select(F.spark_partition_id()).distinct().count() > 1
        write_csv(df, str(tmp_path / "out"))
        assert_same_rows(read_csv(spark, str(tmp_path / "out")), rows)


def test_reads_multiline_header_and_skips_blank_lines(spark, tmp_path):
    df = read_csv(spark, write_csv_file(tmp_path, '"a\nb",c\n\n1,2\n\r\n3,'))
    assert df.columns == ["a\nb", "c"]
    assert_same_rows(df, [("1", "2"), ("3", None)])


def test_truncated_record_raises_despite_column_pruning(spark, tmp_path):
    with pytest.raises(SPARK_JOB_ERRORS):
        read_csv(spark, write_csv_file(tmp_path, "a,b,c\n1,2,3\n4,5")).select(
            "a"
        ).collect()


def test_stray_quotes_raise_instead_of_merging_records(spark, tmp_path):
    with pytest.raises(ValueError, match="never closed"):
        read_csv(spark, write_csv_file(tmp_path, 'a,b\n1,"open\n2,x\n'))
    with pytest.raises(SPARK_JOB_ERRORS, match="stray quote"):
        read_csv(
            spark, write_csv_file(tmp_path, 'a,b\n1,5" pipe\n2,x\n3,7" pipe\n')
        ).collect()


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_csv_file(tmp_path, "a,b\n1,2\n", "one.csv")
    write_csv_file(tmp_path, "b,a\n2,1\n", "two.csv")
    with pytest.raises(SPARK_JOB_ERRORS, match="another header"):
        read_csv(spark, str(tmp_path)).collect()


def test_compressed_csv_round_trips_and_is_staged_with_zstd(spark, tmp_path):
    rows = [(str(i), text or None) for i, text in enumerate(EDGE_CASE_STRINGS * 20)]
    write_csv(
        create_small_dataframe(spark, rows, "id string, text string"),
        f"{tmp_path}/in",
        compressed=True,
    )
    text_bytes = sum(len(text.encode()) for _, text in rows if text)
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.glob("in/part-*"))
        < text_bytes / 10
    )

    df = read_csv(spark, f"{tmp_path}/in")
    assert_same_rows(df, rows)
    staged_metadata = [
        pq.read_metadata(urlparse(file).path) for file in df.inputFiles()
    ]
    assert {
        metadata.row_group(0).column(0).compression for metadata in staged_metadata
    } == {"ZSTD"}


@pytest.mark.parametrize("mode", ["CODEGEN_ONLY", "NO_CODEGEN"])
def test_shuffles_only_multiline_records_when_broadcast_is_disabled(
    spark, settings, tmp_path, capsys, mode
):
    texts = ["plain", "two\nlines", 'a\n"quoted"\n\n1,2,3\nmiddle', "plain, again"]
    rows = [(str(i), texts[i % 4], texts[i % 3]) for i in range(900)]
    for part in range(3):
        with open(tmp_path / f"{part}.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [("id", "a", "b"), *rows[part * 300 : part * 300 + 300]]
            )

    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.files.maxPartitionNum": "4",
            "spark.sql.codegen.factoryMode": mode,
        }
    ):
        df = read_csv(spark, str(tmp_path))
        df.explain()
        assert_same_rows(df, rows)
    assert re.findall(r"Exchange \w+\((\w+)#", capsys.readouterr().out) == ["pair"]
