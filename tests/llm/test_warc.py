"""Test WARC round trips and recovery of valid records from corrupt archives. All corruption is synthetic."""

import base64
import gzip
import hashlib
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest

from staywise.llm import warc_format
from staywise.llm.queries import archived_pages
from staywise.llm.storage import list_files
from staywise.llm.warc import get_quarantined_gaps, read_archives, write_archives
from staywise.llm.warc_format import serialize
from staywise.sources.scratch import local_table
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(name, block=None, level=None, **changes):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return serialize(
        fields | {"WARC-Target-URI": name} | changes,
        block or generate_text(name, 60).encode(),
        level,
    )


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 0x40]) + content[offset:][1:]


def make_valid_record(name, **options):
    return name, record(name, **options)


# Maps each file name to (label, bytes) segments. The label is a valid record's name or the expected error message.
FILES = {
    "members.warc.gz": [
        ("no version line", b"stray bytes \x1f\x8b\x08 with a false start"),
        make_valid_record("a", level=6),
        (
            "corrupt gzip member",
            flip_bit(record("b", level=6), 100) + flip_bit(record("c", level=6), -6),
        ),
        make_valid_record("d", level=6),
        (
            "corrupt gzip member",
            flip_bit(record("e", level=6), 3) + Random(1).randbytes(40_000),
        ),
        make_valid_record("f", block=record("inner", level=6) * 4, level=0),
        ("truncated gzip member", record("g", level=6)[:-20]),
    ],
    "plain [1] 100%.warc": [
        make_valid_record("a", block=record("inner") * 4),
        ("block digest differs", flip_bit(record("b"), -30)),
        make_valid_record("c"),
        ("block does not end at its length", record("d")[:-100]),
        make_valid_record("e", level=1),
        ("mandatory field missing", record("f", **{"WARC-Date": None})),
        make_valid_record("g"),
        ("header runs into another record", record("h")[:45]),
        make_valid_record("i"),
        (
            "impossible content length",
            record("j").replace(b"Content-Length: ", b"Content-Length: 99999999999"),
        ),
        make_valid_record("k"),
        ("unterminated header", record("l")[:50]),
    ],
    "junk.warc": [("no version line", b"\0" * 2_000)],
    "empty.warc": [],
}


@pytest.mark.parametrize("split_bytes", [1 << 30, 333])
def test_recovers_records_after_corruption_and_quarantines_gaps(
    spark, tmp_path, split_bytes
):
    expected = []
    for name, segments in FILES.items():
        (tmp_path / name).write_bytes(b"".join(content for _, content in segments))
        offsets = accumulate((len(content) for _, content in segments), initial=0)
        expected += [
            (name, offset, len(content), label)
            for (label, content), offset in zip(segments, offsets)
        ]
    files_df = list_files(spark, str(tmp_path))
    input_df = files_df.union(files_df).union(
        local_table(spark, [(None, 5), ("absent", None)], "path string, size long")
    )
    records_df = read_archives(with_conflicting_columns(input_df), split_bytes)
    actual_df = records_df.selectExpr(
        "substring_index(path, '/', -1)",
        "offset",
        "length",
        "coalesce(damage, target_uri)",
    )
    assert_same_rows(actual_df, expected)
    assert get_quarantined_gaps(records_df).count() == sum(
        len(label) > 1 for *_, label in expected
    )


def test_reads_archive_compressed_as_single_gzip_member(spark, tmp_path):
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(record("a") + record("b").replace(b"WARC/1.1", b"WARC/1.0"))
    )
    assert [
        row.target_uri
        for row in read_archives(list_files(spark, str(tmp_path))).collect()
    ] == ["a", "b"]


def test_size_limit_applies_per_record_within_gzip_member(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_RECORD_BYTES", 2_000)
    monkeypatch.setattr(warc_format, "_BUFFER_BYTES", 5_000)
    names = [str(number) for number in range(300)]
    content = gzip.compress(
        b"".join(map(record, names)) + record("large", block=b"x" * 2_001)
    )
    (*records, error), end_offset, *_ = warc_format.Archive(
        pa.BufferReader(content)
    ).records_at(0)
    assert [
        parsed_record.fields["warc-target-uri"] for parsed_record in records
    ] == names
    assert (str(error), end_offset) == ("impossible content length", len(content))


def test_recovers_valid_records_from_corrupt_gzip_member(spark, tmp_path):
    a, b, c = map(record, "abc")
    b_without_digest = b.replace(b"WARC-Block-Digest", b"Comment")
    cases = {
        "record": (
            gzip.compress(a + flip_bit(b, -30) + c),
            ["a", "block digest differs", "c"],
        ),
        "tail": (gzip.compress(a + b + c)[:-40], ["a", "b", "truncated gzip member"]),
        "stored": (
            gzip.compress(a + b + c, 0)[:-40] + record("d", level=6),
            ["a", "b", "corrupt gzip member", "d"],
        ),
        "checksum": (
            flip_bit(gzip.compress(a + b_without_digest + c), -6),
            ["a", "no digest in a corrupt gzip member", "c", "corrupt gzip member"],
        ),
    }
    for name, (content, _) in cases.items():
        (tmp_path / name).write_bytes(content)
    rows = read_archives(list_files(spark, str(tmp_path)), split_bytes=333).collect()
    for name, (content, expected) in cases.items():
        file_rows = sorted(
            (row for row in rows if row.path.endswith(name)), key=lambda row: row.offset
        )
        assert [row.damage or row.target_uri for row in file_rows] == expected
        assert sum(
            length for _, length in {(row.offset, row.length) for row in file_rows}
        ) == len(content)


@pytest.mark.parametrize("level", [None, 1])
def test_payloads_round_trip_and_revisits_reference_their_response(
    spark, tmp_path, level
):
    duplicate_html = "<p>twin é</p>\r\n\r\nWARC/1.1\r\n"
    long_html = "<p>long</p>" * 500_000
    rows = [
        (1, duplicate_html),
        (3, duplicate_html),
        (3, duplicate_html),
        (None, duplicate_html),
        (4, "tiny"),
        (5, "tiny"),
        (6, long_html),
        (7, None),
    ]
    pages_df = local_table(
        spark,
        [(page_id, f"http://pages.example/{page_id}", html) for page_id, html in rows],
        PAGES_SCHEMA,
    ).coalesce(1)
    files_df = write_archives(
        with_conflicting_columns(pages_df),
        str(tmp_path),
        10,
        file_bytes=900,
        compression_level=level,
    )
    assert files_df.count() > 2
    assert all(
        Path(file.path).stat().st_size == file.size for file in files_df.collect()
    )

    records = read_archives(files_df).collect()
    responses = {
        row.fields["warc-record-id"]: row.payload
        for row in records
        if row.record_type == "response"
    }
    actual = []
    for row in records:
        payload = responses[
            row.fields.get("warc-refers-to", row.fields["warc-record-id"])
        ]
        assert row.payload_bytes == len(payload)
        actual.append((row.fields.get("page-id"), row.record_type, payload.decode()))
    record_types = {1: "revisit", None: "revisit"}
    assert_same_rows(
        actual,
        [
            (
                page_id and str(page_id),
                record_types.get(page_id, "response"),
                html or "",
            )
            for page_id, html in rows
        ],
    )


def test_query_returns_payload_digest_for_every_page(spark, corpus_dir, corpus):
    payloads = {
        page["page_id"]: (page["html"] or "").encode() for page in corpus["pages"]
    }
    expected = []
    for page_id, payload in payloads.items():
        response_page_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                *(
                    ("response", None)
                    if page_id == response_page_id
                    else ("revisit", response_page_id)
                ),
            )
        )
    assert_same_rows(
        archived_pages(spark, corpus_dir).drop("target_uri", "damage"), expected
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert archived_pages(spark, empty_dir).collect() == []
