"""Test that line tables and files are read without dropping, altering or reordering records."""

import json

import pytest
from pyspark.errors import PySparkException

from ledgerloom import schemas
from ledgerloom.errors import IntegrityError
from ledgerloom.jobs import JOBS
from ledgerloom.plans.bronze import SOURCES, parse_line_feed
from ledgerloom.quality.quarantine import malformed_line_quarantine
from ledgerloom.sources.files import DeliveryFormat, read_csv, read_json_lines
from tests.odd_feeds import EDGE_CASE_JSON_LINES
from tests.plain_parsers import parse_csv_records, parse_json_records
from tests.support import (
    read_feed_rows,
    rows_of,
    create_session_with_config,
)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def parse_expected_records(data_dir):
    customer_lines = read_feed_rows(data_dir, "customer_lines")
    return {
        "accounts": parse_csv_records(
            read_feed_rows(data_dir, "account_lines"), schemas.ACCOUNT_FIELDS
        ),
        "customers": parse_csv_records(customer_lines, schemas.CUSTOMER_FILE_FIELDS),
        "transactions": parse_json_records(
            read_feed_rows(data_dir, "transaction_lines"), schemas.TRANSACTION
        ),
    }


@pytest.mark.parametrize("source", SOURCES)
def test_bronze_matches_reference_parser(spark, data_dir, source):
    parsed_df = parse_line_feed(spark, data_dir, source)
    actual = {row["seq_no"]: row for row in parsed_df.toArrow().to_pylist()}
    expected = parse_expected_records(data_dir)[source]
    assert [
        {name: actual[row["seq_no"]][name] for name in row} for row in expected
    ] == expected
    assert len(actual) == len(expected)

    bronze_df = JOBS[f"bronze_{source}"](spark, data_dir)
    expected_df = parsed_df.drop("seq_no", "file_name")
    assert rows_of(bronze_df.drop("ingestion_timestamp")) == rows_of(expected_df)
    assert len(set(rows_of(bronze_df, "ingestion_timestamp")) - {(None,)}) == min(
        len(expected), 1
    )


def test_malformed_lines_are_quarantined_with_source_and_seq_no(spark, data_dir):
    expected = [
        (source, record["seq_no"], record["corrupt_record"])
        for source, records in parse_expected_records(data_dir).items()
        for record in records
        if record["corrupt_record"]
    ]
    quarantined_df = malformed_line_quarantine(spark, data_dir)
    assert rows_of(quarantined_df, "source", "seq_no", "corrupt_record") == sorted(
        expected
    )


def test_delivery_file_report_accounts_for_every_line(spark, data_dir):
    expected = []
    for source, records in parse_expected_records(data_dir).items():
        lines = read_feed_rows(data_dir, f"{source[:-1]}_lines")
        for file_name in {line["file_name"] for line in lines}:
            seq_nos = {
                line["seq_no"] for line in lines if line["file_name"] == file_name
            }
            file_records = [record for record in records if record["seq_no"] in seq_nos]
            corrupt_seq_nos = [
                record["seq_no"] for record in file_records if record["corrupt_record"]
            ]
            counts = (
                len(seq_nos),
                len(file_records) - len(corrupt_seq_nos),
                len(corrupt_seq_nos),
            )
            expected.append(
                (
                    source,
                    file_name,
                    *counts,
                    min(corrupt_seq_nos, default=None),
                    counts[0] - len(file_records),
                )
            )
    assert rows_of(JOBS["delivery_file_report"](spark, data_dir)) == sorted(expected)


def test_records_are_ordered_by_file_name_and_line_across_splits(spark, tmp_path):
    names = ["a b", "a+%", "z", "é"]
    for name in reversed(names):
        lines = [
            json.dumps({"transaction_id": f"{name}{line_no:03d}"})
            for line_no in range(200)
        ]
        (tmp_path / f"{name}.jsonl").write_text("\n".join(lines))
    session = create_session_with_config(
        spark, {"spark.sql.files.maxPartitionBytes": 1000}
    )
    parsed_df = read_json_lines(session, str(tmp_path), schemas.TRANSACTION)
    seq_nos, ids = zip(*rows_of(parsed_df, "seq_no", "transaction_id"), strict=True)
    assert list(ids) == [
        f"{name}{line_no:03d}" for name in names for line_no in range(200)
    ]
    assert len(set(seq_nos) - {None}) == len(ids)
    assert all(path.endswith(".jsonl") for path in parsed_df.inputFiles())


def test_json_files_are_parsed_identically_to_line_tables(spark, tmp_path):
    (tmp_path / "t.jsonl").write_text("\n".join(EDGE_CASE_JSON_LINES))
    lines = [
        {"seq_no": n, "line_text": text}
        for n, text in enumerate(EDGE_CASE_JSON_LINES, start=1)
    ]
    parsed_df = read_json_lines(spark, str(tmp_path), schemas.TRANSACTION).drop(
        "file_name"
    )
    assert parsed_df.orderBy("seq_no").toArrow().to_pylist() == parse_json_records(
        lines, schemas.TRANSACTION
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_read_csv_maps_and_validates_columns_by_header(spark, tmp_path, multiline):
    # The malformed records are synthetic test data.
    (tmp_path / "a.csv").write_text(
        '"note",id\r\n" x,""y""",1\r\nshort\r\n,3,long\r\nmid"quote,4'
    )
    delivery_format = DeliveryFormat(csv_multiline=multiline)
    parsed_df = read_csv(spark, str(tmp_path), ["id"], delivery_format)
    assert rows_of(parsed_df, "seq_no", "id", "note", "corrupt_record") == [
        (2, "1", ' x,"y"', None),
        (3, None, "short", "short"),
        (4, "3", None, ",3,long"),
        (5, "4", 'mid"quote', 'mid"quote,4'),
    ]
    with pytest.raises(IntegrityError, match="lacks owner"):
        read_csv(spark, str(tmp_path), ["id", "owner"], delivery_format)
    (tmp_path / "b.csv").write_text("id,note\n5,swapped")
    with pytest.raises(PySparkException, match="different headers"):
        read_csv(spark, str(tmp_path), ["id"], delivery_format).collect()
