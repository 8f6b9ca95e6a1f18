"""Test lossless WARC round trips and per-record corruption reporting. All pages and corruption are synthetic."""

import hashlib
import io
import random
import struct
from pathlib import Path

import pytest
import zstandard

from reelcare.llm import warc
from reelcare.llm.warc_format import (
    DICTIONARY_MAGIC,
    FileBytes,
    build_dictionary_frame,
    format_record,
    read_records,
    split_ranges,
)
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2026-01-01T00:00:00Z",
}
RECORD = format_record(HEADERS, b"some\r\n\r\ncontent")


def compress_frames(*contents, dictionary=None):
    compression_dict = dictionary and zstandard.ZstdCompressionDict(dictionary)
    return b"".join(
        map(
            zstandard.ZstdCompressor(
                dict_data=compression_dict, write_checksum=True
            ).compress,
            contents,
        )
    )


def outcomes(archive):
    return [
        record.error or record.payload for record in read_records(memoryview(archive))
    ]


@pytest.mark.usefixtures("everything_is_large")
def test_round_trip_with_revisit_records(spark, tmp_path):
    large_html = "é" * 5_000
    threshold_html = "x" * 1_000
    small_html = "y" * 999
    responses = [
        (page_id, f"<p>{generate_text(60, page_id)}</p>") for page_id in range(100, 300)
    ]
    responses += [
        (9, large_html),
        (9, large_html),
        (4, threshold_html),
        (5, small_html),
        (6, small_html),
        (7, None),
        (8, ""),
    ]
    responses += [
        (10, generate_text(400_000, 1)),
        (None, "z" * 2_000),
        (None, "z" * 2_000),
        (None, "WARC/1.1\r\n\r\n"),
    ]
    revisits = [(1, large_html, 9), (None, large_html, 9), (-3, threshold_html, 4)]
    urls = ["http://a.example/ü?q=1", None, "http://a.example/\r\nWARC-Type: forged"]
    rows = [
        (page_id, urls[i % 3], html)
        for i, (page_id, html, *_) in enumerate(responses + revisits)
    ]
    archive_dir = str(tmp_path / "new crawl")

    assert warc.write_archives(
        documents(rows, PAGES_SCHEMA, "payload"), archive_dir
    ) == len(rows)
    archives = list(Path(archive_dir).iterdir())
    assert len(archives) > 1 and all(
        path.read_bytes().startswith(DICTIONARY_MAGIC) for path in archives
    )
    records_df = warc.read_archives(spark, archive_dir)
    responses_df = records_df.filter("headers['warc-type'] = 'response'").selectExpr(
        "bigint(headers['warc-page-id'])", "payload"
    )
    assert_same_rows(
        responses_df, [(page_id, (html or "").encode()) for page_id, html in responses]
    )
    target_uris = {
        uri
        for (uri,) in collect_tuples(
            records_df.selectExpr("headers['warc-target-uri']")
        )
    }
    assert target_uris == {
        "http://a.example/%C3%BC?q=1",
        "about:blank",
        "http://a.example/%0D%0AWARC-Type:%20forged",
    }

    def make_index_row(page_id, html, original_id=None):
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            original_id,
            None,
        )

    assert_same_rows(
        warc.index_pages(records_df),
        [make_index_row(*row) for row in responses + revisits],
    )


@pytest.mark.parametrize("compressed", [True, False])
def test_reads_dictionary_from_first_frame(compressed):
    dictionary_frame = (
        build_dictionary_frame(RECORD)
        if compressed
        else DICTIONARY_MAGIC + struct.pack("<I", len(RECORD)) + RECORD
    )
    record_frame = compress_frames(RECORD, dictionary=RECORD)
    skippable_frame = struct.pack("<II", 0x184D2A50, 2) + b"ok"
    assert (
        outcomes(dictionary_frame + record_frame + skippable_frame + record_frame)
        == [b"some\r\n\r\ncontent"] * 2
    )
    assert outcomes(record_frame)[0].startswith("damaged frame")
    assert outcomes(dictionary_frame[:-1])[0].startswith("unreadable dictionary")


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (RECORD.replace(b"WARC/1.1", b"WARC/9"), "version"),
        (RECORD.replace(b"WARC-Type: ", b"WARC-Type "), "malformed header"),
        (RECORD.replace(b"WARC-Date", b"WARC-Day"), "no warc-date"),
        (RECORD.replace(b"2026-01-01T", b"yesterday "), "malformed date"),
        (RECORD.replace(b"Length: 15", b"Length: 14"), "stated length"),
        (RECORD.replace(b"Length: 15", b"Length: -1"), "stated length"),
        (RECORD + RECORD, "exactly one block"),
        (RECORD.replace(b"some", b"same"), "warc-block-digest"),
        (
            format_record({**HEADERS, "WARC-Payload-Digest": "sha1:AAAA"}, b"x"),
            "warc-payload-digest",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_continues_reading(content, complaint):
    error, payload = outcomes(compress_frames(content, RECORD))
    assert complaint in error and payload == b"some\r\n\r\ncontent"


def test_recovers_from_corruption_at_any_frame_offset():
    frame = compress_frames(RECORD)
    for offset in range(len(frame)):
        corrupted = frame[:offset] + bytes([frame[offset] ^ 0x49]) + frame[offset + 1 :]
        first, error, last = outcomes(frame + corrupted + frame)
        assert first == last == b"some\r\n\r\ncontent" and error.startswith(
            "damaged frame"
        )
        assert [type(outcome) for outcome in outcomes(frame + frame[:offset])] == [
            bytes,
            str,
        ][: 1 + bool(offset)]


def read_in_splits(content, split_bytes):
    archive = FileBytes(io.BytesIO(content), len(content), read_ahead=64)
    return [
        record
        for split in split_ranges(archive, split_bytes)
        for record in read_records(archive, *split)
    ]


@pytest.mark.parametrize("split_bytes", [1, 150])
def test_split_read_matches_sequential_read_with_corruption_at_any_offset(split_bytes):
    archive = build_dictionary_frame(RECORD) + compress_frames(
        *[RECORD] * 6, dictionary=RECORD
    )
    for offset in range(len(archive)):
        for corrupted in (
            archive[:offset] + bytes([archive[offset] ^ 0x49]) + archive[offset + 1 :],
            archive[:offset],
        ):
            assert read_in_splits(corrupted, split_bytes) == list(
                read_records(memoryview(corrupted))
            )


def test_splits_do_not_start_inside_nested_archive():
    noise = random.Random(1).randbytes(100_000)
    payload = noise[:50_000] + compress_frames(RECORD) + noise[50_000:]
    archive = compress_frames(RECORD, format_record(HEADERS, payload), RECORD)
    assert archive.count(compress_frames(RECORD)) == 3
    assert [record.payload for record in read_in_splits(archive, 1)][1:] == [
        payload,
        b"some\r\n\r\ncontent",
    ]


def test_decodes_large_archive_across_multiple_partitions(spark, tmp_path):
    archive_dir = tmp_path / "100% crawl"
    archive_dir.mkdir()
    records = [
        format_record(HEADERS, generate_text(40, seed).encode()) for seed in range(200)
    ]
    (archive_dir / "large.warc.zst").write_bytes(
        build_dictionary_frame(RECORD)
        + compress_frames(*records, dictionary=RECORD)
        + b"junk"
    )
    (archive_dir / "small.warc.zst").write_bytes(compress_frames(RECORD))
    split_df = warc.read_archives(spark, str(archive_dir), split_bytes=1_000)
    assert_same_rows(split_df, warc.read_archives(spark, str(archive_dir)))
    partition_ids = collect_tuples(split_df.selectExpr("spark_partition_id()"))
    assert len(partition_ids) == 202 and len(set(partition_ids)) > 4


def test_reads_archive_larger_than_two_gigabytes(spark, tmp_path):
    record, gap = compress_frames(RECORD), 2**31
    with (tmp_path / "sparse.warc.zst").open("wb") as archive:
        archive.write(record + struct.pack("<II", 0x184D2A50, gap))
        archive.seek(gap, io.SEEK_CUR)
        archive.write(record)
    result_df = warc.read_archives(spark, str(tmp_path)).select("offset", "error")
    assert_same_rows(result_df, [(0, None), (len(record) + 8 + gap, None)])


def test_reports_error_for_revisit_with_missing_response(spark, tmp_path):
    revisit = format_record(
        {**HEADERS, "WARC-Type": "revisit", "WARC-Refers-To": "<urn:x:2>"}, b""
    )
    (tmp_path / "one.warc.zst").write_bytes(compress_frames(revisit) + b"junk")
    index_df = warc.index_pages(warc.read_archives(spark, str(tmp_path))).select(
        "record_type", "error"
    )
    assert_same_rows(
        index_df,
        [
            ("revisit", "the revisited record is missing"),
            (None, "damaged frame: no magic number"),
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)]], ids=["no rows", "too few for a dictionary"]
)
def test_round_trip_with_empty_or_single_row_input(spark, output, rows):
    assert warc.write_archives(documents(rows, PAGES_SCHEMA), output) == len(rows)
    assert collect_tuples(
        warc.index_pages(warc.read_archives(spark, output)), "page_id", "error"
    ) == [(1, None)] * len(rows)


def test_write_rejects_non_empty_directory(tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        warc.write_archives(documents([], PAGES_SCHEMA), str(tmp_path))
