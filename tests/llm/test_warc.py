"""Tests for the WARC record format, data source and page round trip. Corrupt files are synthetic."""

import gzip
import io
import random

import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.archive import read_archive_inventory, archive_pages
from skyledger.llm.queries import warc_round_trip
from skyledger.llm.statements import ARCHIVED_PAGES
from skyledger.llm.warc_format import (
    RecordReader,
    WarcError,
    encode_record,
    gzip_member,
)
from skyledger.llm.warc_source import WarcReader, WarcWriter, read_warc
from tests.llm.corpus import frame, run_reference_sql, table
from tests.support import assert_same_result, sorted_rows

BLOCKS = [
    random.Random(size).randbytes(size) for size in (0, 5, 300_000, 1000, 2_500_000)
] + [b"\r\n\r\nWARC/1.1\r\n"]
RECORDS = [
    encode_record({"WARC-Type": "resource", "N": str(n)}, block)
    for n, block in enumerate(BLOCKS)
]
FILES = {
    "plain": b"".join(RECORDS),
    "sized members": b"".join(gzip_member(record, 1) for record in RECORDS),
    "other members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


@pytest.fixture
def archives(tmp_path) -> str:
    for i, data in enumerate(FILES.values()):
        (tmp_path / f"{i}.warc.gz").write_bytes(data)
    return str(tmp_path)


def read_rows(archive_dir, *filters: api.Filter) -> list[dict]:
    schema = (
        StructType()
        .add("record_type", "string")
        .add("n", "string")
        .add("content_length", "long")
    )
    reader = WarcReader(
        str(archive_dir), schema.add("target_uri", "string"), 1, pushdown=True
    )
    assert not reader.pushFilters(list(filters))
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("kind", FILES)
@pytest.mark.parametrize("wanted", ["012345", "135", "24", ""])
def test_reads_selected_records_from_plain_and_gzip_files(kind, wanted):
    reader = RecordReader(io.BytesIO(FILES[kind]))
    actual = [reader.block() if headers["n"] in wanted else None for headers in reader]
    assert actual == [
        block if str(n) in wanted else None for n, block in enumerate(BLOCKS)
    ]


@pytest.mark.parametrize("kind", ["plain", "sized members"])
def test_skipped_blocks_are_not_decoded(kind):
    reader = RecordReader(io.BytesIO(FILES[kind]))
    assert len(list(reader)) == len(BLOCKS) and reader.bytes_decoded < 10_000


def test_written_members_are_standard_gzip():
    assert gzip.decompress(FILES["sized members"]) == FILES["plain"]


@pytest.mark.parametrize(
    "data",
    [*(data[:-5000] for data in FILES.values()), b"<html>", b"WARC/1.1\n\n"],
    ids=len,
)
def test_corrupt_file_raises_warc_error(data):
    with pytest.raises(WarcError):
        list(RecordReader(io.BytesIO(data)))


def test_prevents_header_injection_and_parses_folded_headers():
    [headers] = RecordReader(
        io.BytesIO(encode_record({"WARC-Target-URI": "a\r\nWARC-Type: b"}, b""))
    )
    assert headers == {"warc-target-uri": "a%0D%0AWARC-Type: b", "content-length": "0"}
    [headers] = RecordReader(
        io.BytesIO(b"WARC/1.0\nA: b\n  c\na: d\nContent-Length: 0\n\n")
    )
    assert headers["a"] == "b c, d"


@pytest.mark.parametrize(
    "predicate, expected",
    [
        (api.In(("n",), ("1", "3")), "13"),
        (api.Not(api.In(("n",), ("1", None))), ""),
        (api.GreaterThan(("content_length",), 1000), "24"),
        (api.Not(api.StringStartsWith(("target_uri",), "a")), ""),
        (api.Not(api.EqualNullSafe(("target_uri",), "a")), "012345"),
        (api.StringContains(("record_type",), "sour"), "012345"),
    ],
)
def test_predicate_pushdown_follows_sql_semantics(tmp_path, predicate, expected):
    (tmp_path / "a.warc").write_bytes(FILES["plain"])
    assert [row["n"] for row in read_rows(tmp_path, predicate)] == list(expected)


def test_reads_only_files_from_committed_tasks(tmp_path):
    writer = WarcWriter(str(tmp_path), file_bytes=1, level=1)
    batches = (
        table("pages", [(1, "resource")] * 3)
        .rename_columns({"url": "record_type"})
        .to_batches()
    )
    orphaned, aborted, committed = (writer.write(iter(batches)) for _ in range(3))
    writer.abort([aborted, None])
    writer.commit([committed])
    assert len(read_rows(tmp_path)) == 3 and len(list(tmp_path.iterdir())) == 3 + len(
        orphaned.paths
    )


def test_pushes_down_only_header_predicates(spark, archives):
    filtered_df = read_warc(
        spark,
        archives,
        "record_type = 'resource' AND content_length < 9 AND length(payload) > 0",
    )
    result_df = filtered_df.select(F.col("headers")["n"], "payload")
    assert sorted_rows(result_df) == [("1", BLOCKS[1])] * 4
    [residual_filter] = [
        line
        for line in result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
        if " Filter " in line
    ]
    assert (
        "payload" in residual_filter
        and "record_type" not in residual_filter
        and "content_length" not in residual_filter
    )


def test_pushed_predicates_do_not_leak_between_queries(spark, archives):
    pushdown_df = read_warc(spark, archives, "content_length > 0")
    assert (
        pushdown_df.filter("content_length = 5")
        .union(pushdown_df)
        .union(pushdown_df.filter("content_length > 999"))
        .count()
        == 36
    )
    unfiltered_df = spark.read.load(archives, "warc", partition_bytes=1)
    assert unfiltered_df.filter("content_length > 9").count() == 16
    assert sorted_rows(unfiltered_df.groupBy(F.spark_partition_id()).count()) == [
        (partition_id, 6) for partition_id in range(4)
    ]


def test_round_trip_matches_reference_sql(spark, corpus_dir):
    assert_same_result(
        warc_round_trip(spark, corpus_dir),
        run_reference_sql(ARCHIVED_PAGES, corpus_dir),
    )


def test_stores_small_and_null_id_payloads_and_preserves_duplicate_rows(
    spark, tmp_path
):
    rows = [
        *((id_, "u", "four") for id_ in (1, 1, 2, None)),
        (3, "u", "abc"),
        (4, None, "abc"),
    ]
    archive_pages(frame(spark, "pages", rows), str(tmp_path), min_revisit_bytes=4)
    assert sorted_rows(
        read_archive_inventory(spark, str(tmp_path)),
        "page_id",
        "payload_bytes",
        "refers_to",
    ) == [
        *[(None, 4, None), (1, 4, None), (1, 4, None), (2, 4, 1)],
        *[(3, 3, None), (4, 3, None)],
    ]
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"four")
            for path in tmp_path.iterdir()
        )
        == 3
    )
