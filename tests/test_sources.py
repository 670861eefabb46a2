"""Tests for reading extracts from CSV files, URLs and landing folders, without network access.

All hosts, error responses and malformed files are synthetic.
"""

import gzip
import io
import os
from contextlib import nullcontext
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from ordermill.errors import InvalidExtractError
from ordermill.schemas import ORDER_COLUMNS
from ordermill.sources import downloads
from ordermill.sources.csv_files import (
    read_extract,
    split_records,
    stream_landing_folder,
    write_extract,
)
from ordermill.sources.urls import TIMEOUTS, fetch_urls, get_url, read_extract_urls
from ordermill.streaming.landing import LandingStream
from tests.support import (
    configured,
    build_csv_body,
    create_df,
    get_run_timestamp,
    order,
    simulate_restart,
    collect_sorted_rows,
)

ORDERS = [
    order("007", customer_name='Per "P", Jr', customer_phone="N/A", customer_email=""),
    order(" S2 ", customer_name="Zoë\nZed", order_total="null", customer_id="#5"),
    order("S3", customer_name="a\\", customer_email="\ta@shop.test", order_items=""),
    order("S4", customer_name="one\r\ntwo", customer_phone='""'),
]
EXPECTED_ROWS = sorted(tuple(row[name] for name in ORDER_COLUMNS) for row in ORDERS)


def write_text_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8", newline="")
    return path


def test_read_extract_preserves_csv_values(spark, tmp_path):
    path = write_text_file(
        tmp_path / "a.csv", build_csv_body(ORDERS, ["note", *reversed(ORDER_COLUMNS)])
    )
    assert collect_sorted_rows(read_extract(spark, str(path))) == EXPECTED_ROWS


def test_read_extract_detects_header_and_line_endings_per_file(spark, tmp_path):
    write_text_file(
        tmp_path / "a b+%.csv", "\ufeff" + build_csv_body(ORDERS, ending="\r\n")
    )
    reordered_csv = build_csv_body(ORDERS, ORDER_COLUMNS[::-1])
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(reordered_csv.encode()))
    assert collect_sorted_rows(read_extract(spark, str(tmp_path))) == sorted(
        EXPECTED_ROWS * 2
    )


def test_non_multiline_csv_is_split_across_partitions(spark, tmp_path):
    body = "\ufeff" + build_csv_body(ORDERS[::2] * 50, ORDER_COLUMNS[::-1], "\r\n")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_extract(
            spark, str(write_text_file(tmp_path / "a b.csv", body)), multiline=False
        )
        assert collect_sorted_rows(df) == sorted(EXPECTED_ROWS[1:3] * 50)
        assert len(set(collect_sorted_rows(df, "spark_partition_id()"))) > 1


@settings(deadline=None, database=None)
@given(st.text('a,"\r\n'), st.integers(1, 6))
def test_split_records_is_independent_of_block_size(text, block_bytes):
    def read_records(size):
        return [
            record
            for batch in split_records(io.BytesIO(text.encode()), size)
            for record in batch
        ]

    assert read_records(block_bytes) == read_records(1000)


def test_split_records_reads_large_files_incrementally():
    stream = io.BytesIO(build_csv_body(ORDERS * 1000).encode())
    assert len(next(split_records(stream, block_bytes=1000))) > 1
    assert stream.tell() < 2000


def test_extract_write_read_round_trip(spark, tmp_path):
    write_extract(create_df(spark, "order_extract", ORDERS), str(tmp_path / "out"))
    assert (
        collect_sorted_rows(read_extract(spark, str(tmp_path / "out"))) == EXPECTED_ROWS
    )


def test_missing_column_error_includes_column_name(spark, tmp_path):
    path = write_text_file(
        tmp_path / "a.csv", build_csv_body(ORDERS, ORDER_COLUMNS[1:])
    )
    with pytest.raises(InvalidExtractError, match="customer_id"):
        read_extract(spark, str(path))


@pytest.mark.parametrize(
    "ending",
    [
        b"too,short\n",
        b"1,2,3,4,5,6,7,[],9\n",
        b'1,2,3,4,5,6,7,"[]\n1,2,3,4,5,6,7,[]\n',
        b'1,"x" ,3,4,5,6,7,[]\n',
        b"1,Zo\xeb,3,4,5,6,7,[]\n",
    ],
    ids=[
        "short record",
        "long record",
        "unclosed quote",
        "text after quote",
        "not UTF-8",
    ],
)
def test_read_extract_fails_on_malformed_records(spark, tmp_path, ending):
    (tmp_path / "a.csv").write_bytes(build_csv_body(ORDERS).encode() + ending)
    with pytest.raises(SparkRuntimeException, match="broken record in .*a.csv"):
        read_extract(spark, str(tmp_path)).count()


def test_read_extract_fails_on_zero_byte_file(spark, tmp_path):
    write_text_file(tmp_path / "a.csv", build_csv_body(ORDERS))
    write_text_file(tmp_path / "b.csv", "")
    with pytest.raises(InvalidExtractError, match="1 of"):
        read_extract(spark, str(tmp_path))


def test_get_url_sets_timeouts_and_skips_error_bodies(monkeypatch):
    responses = {
        "https://shop.test/a.csv": SimpleNamespace(status_code=200, content=b"a,b"),
        "https://shop.test/b.csv": SimpleNamespace(status_code=503),
    }

    def mock_get(url, timeout, stream):
        assert (timeout, stream) == ((10, 60), True)
        return nullcontext(responses[url])

    monkeypatch.setattr(
        "ordermill.sources.urls.requests", SimpleNamespace(get=mock_get)
    )
    assert [get_url(url, TIMEOUTS) for url in responses] == [(200, b"a,b"), (503, None)]


def test_read_extract_urls_handles_mixed_column_order_and_line_endings(spark, tmp_path):
    bodies = [
        build_csv_body(ORDERS[:2]),
        build_csv_body(ORDERS[2:], ORDER_COLUMNS[::-1], "\r\n"),
    ]
    urls = [
        write_text_file(tmp_path / f"{n}.csv", body).as_uri()
        for n, body in enumerate(bodies)
    ]
    df = read_extract_urls(spark, [*urls, (tmp_path / "gone.csv").as_uri()])
    assert collect_sorted_rows(df, *ORDER_COLUMNS) == EXPECTED_ROWS


def test_error_responses_and_timeouts_are_reported_and_not_parsed(spark):
    valid_body = build_csv_body(ORDERS).encode()

    def mock_get(url, timeouts):
        if url.endswith("slow") or timeouts != (10, 60):
            raise TimeoutError
        return (200, b"\xff") if url.endswith("binary") else (int(url[-3:]), valid_body)

    urls = [f"https://shop.test/{name}" for name in ("200", "404", "slow", "binary")]
    downloads_df = fetch_urls(spark, urls, get_run_timestamp(0), get=mock_get)
    assert collect_sorted_rows(
        downloads.find_rejected_files(downloads_df),
        "download_id",
        "http_status",
        "defect",
    ) == [
        (1, 404, "fetch_error"),
        (2, None, "fetch_error"),
        (3, None, "fetch_error"),
    ]
    assert (
        collect_sorted_rows(downloads.read_extract_files(downloads_df), *ORDER_COLUMNS)
        == EXPECTED_ROWS
    )


def test_landing_files_are_ingested_exactly_once_across_restarts(
    spark, warehouse, tmp_path
):
    def restart_and_catch_up():
        job = LandingStream(simulate_restart(warehouse))
        job.catch_up(stream_landing_folder(spark, str(tmp_path)))
        return job

    write_text_file(
        tmp_path / "day 1" / "orders_a+b%.csv",
        build_csv_body(ORDERS[:2]) + "too,short\n",
    )
    write_text_file(
        tmp_path / "day 1" / "notes.gz",
        "Reading this would fail, since it is no archive.",
    )
    restart_and_catch_up()
    late_file = write_text_file(
        tmp_path / "day 2" / "orders_c.csv", build_csv_body(ORDERS[2:], ending="\r\n")
    )
    os.utime(late_file, (0, late_file.stat().st_mtime - 60 * 86400))
    job = restart_and_catch_up()
    assert collect_sorted_rows(
        job.history.read(), "file_path", "status", "rows_loaded", "rows_rejected"
    ) == [
        ("day 1/notes.gz", "ignored", 0, 0),
        ("day 1/orders_a+b%.csv", "partial", 2, 1),
        ("day 2/orders_c.csv", "loaded", 2, 0),
    ]
    assert collect_sorted_rows(job.orders.read(), *ORDER_COLUMNS[:-1]) == [
        row[:-1] for row in EXPECTED_ROWS
    ]
    rejected_rows = collect_sorted_rows(job.rejected.read(), "rejection", "record")
    assert rejected_rows == [("wrong_field_count", "too,short")]
