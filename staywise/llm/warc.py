"""WARC archives: a writer that deduplicates identical payloads and a reader that recovers records from corrupt files.

Tasks stream files record by record, so memory usage depends on the largest record rather than the file size.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, length, lit, sha2

from staywise.llm.batches import map_records
from staywise.llm.frames import lookup
from staywise.llm.storage import split_byte_ranges, create_file, open_file
from staywise.llm.warc_format import (
    Archive,
    CorruptRecordError,
    Record,
    serialize,
    sha1_base32,
)
from staywise.session import shuffle_partitions
from staywise.sources.outputs import Outputs

# Record type for rows that represent quarantined byte ranges.
GAP = "gap"
# WARC extension fields holding a record's page id and the id of the page a revisit refers to.
PAGE_FIELD = "Page-ID"
REVISITED_PAGE_FIELD = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"(?im)^content-length:\s*([0-9]{1,18})\s*$")
_RECORD_SCHEMA = (
    "path string, offset long, length long, record_type string, target_uri string, fields map<string, string>,"
    " http_header binary, payload binary, payload_bytes long, payload_digest string, damage string"
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    compression_level: int | None = 1,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row and return each file's ``path, size, records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response record and the others as revisit records. Duplicates of that row are also responses, and null ids sort
    lowest. Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and other columns are ignored.

    Each task attempt writes uniquely named files. The returned manifest, saved as ``_manifest`` in ``output_dir``,
    lists only files from successful attempts, so losing an executor neither drops nor duplicates records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("content")
    )
    eligible_df = captures_df.filter(length("payload") >= min_revisit_bytes)
    groups_df = eligible_df.groupBy("content").agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    originals_lookup = lookup(
        groups_df.filter(col("copies") > 1).drop("copies"), "content"
    )
    warc_date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    crawl_id = uuid.uuid4()
    suffix = "warc" if compression_level is None else "warc.gz"

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            path = f"{output_dir}/{uuid.uuid4().hex}.{suffix}"
            size = 0
            record_count = 0
            with create_file(path) as file:
                for row in chain([first_row], rows):
                    size += file.write(
                        serialize(
                            *_build_page_record(row, warc_date, crawl_id),
                            compression_level,
                        )
                    )
                    record_count += 1
                    if size >= file_bytes:
                        break
            yield {"path": path, "size": size, "records": record_count}

    manifest_df = map_records(
        originals_lookup.join(captures_df),
        write_partition,
        "path string, size long, records long",
    )
    return Outputs(pages_df.sparkSession, output_dir).write("_manifest", manifest_df)


def read_archives(files_df: DataFrame, split_bytes: int = 2 << 30) -> DataFrame:
    """Read all valid records, and the gaps between them, from the archives listed as ``path, size`` rows.

    A valid record passes the gzip checksum, has a version line and the mandatory fields, and matches its declared
    length and digest. After a failure the reader resynchronises at the next valid gzip member or version line and
    reports the skipped bytes as a row with ``record_type`` ``gap`` and the failed check in ``damage``. The rows'
    ``offset`` and ``length`` therefore cover every byte of a file.

    A multi-record member, such as a file compressed as a whole, is streamed regardless of size and recovered the same
    way; its records and gaps share the member's offset and length. If it is truncated, the records before the
    truncation are kept; if it is corrupt, only those verified by a digest are kept.

    ``fields`` holds the header fields keyed by lower-case name. ``payload_bytes`` and the base32 SHA-1
    ``payload_digest`` are computed from the payload; a revisit has no payload and reports the values its headers
    declare for the original. Files listed twice are read once, and null or empty files produce no rows. A file larger
    than ``split_bytes`` is split across tasks, which gives the same result but costs an extra pass.
    """
    num_partitions = shuffle_partitions(files_df.sparkSession)
    splits_df = split_byte_ranges(files_df, split_bytes).repartition(num_partitions)
    # A record that crosses a split boundary may contain a nested archive, whose records the next split must not emit.
    read_ends_df = map_records(
        splits_df.filter(col("end") < col("size")),
        _find_split_read_ends,
        "path string, start long, reach long",
    )
    adjusted_start = greatest(
        "start", F.max("reach").over(Window.partitionBy("path").orderBy("start"))
    )
    adjusted_splits_df = splits_df.join(
        read_ends_df, ["path", "start"], "left"
    ).withColumn("start", adjusted_start)
    return map_records(
        adjusted_splits_df.repartition(num_partitions),
        lambda rows: chain.from_iterable(map(_read_split, rows)),
        _RECORD_SCHEMA,
    )


def get_quarantined_gaps(records_df: DataFrame) -> DataFrame:
    """Return the unreadable byte ranges from the output of :func:`read_archives`."""
    return records_df.filter(col("damage").isNotNull()).select(
        "path", "offset", "length", "damage"
    )


def _build_page_record(
    row: dict, warc_date: str, crawl_id: uuid.UUID
) -> tuple[dict, bytes]:
    """Build the header fields and content block of a page's WARC record."""

    def make_record_id(page_id: object) -> str:
        return f"<{uuid.uuid5(crawl_id, f'{page_id} {row['content']}').urn}>"

    payload = row["payload"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(row["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe=punctuation).replace(
            "WARC/1.", "WARC/1%2E"
        ),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: row["page_id"],
    }
    if row["original"] in (None, row["page_id"]):
        return fields, _HTTP_HEADER % len(payload) + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(row["original"]),
        REVISITED_PAGE_FIELD: row["original"],
    }
    return fields | revisit_fields, _HTTP_HEADER % len(payload)


def _read_split(split: dict) -> Iterator[dict]:
    """Yield the records that start in a split, the full gap after each, and any gap at the start of the file."""
    path = split["path"]
    offset = split["start"]
    end = split["end"]
    with open_file(path) as file:
        archive = Archive(file)
        if offset and (offset := archive.next_sound(offset, end)) == end:
            return
        while offset < archive.size:
            try:
                parts, next_offset, error = archive.records_at(offset)
                if offset >= end:
                    return
                location = {
                    "path": path,
                    "offset": offset,
                    "length": next_offset - offset,
                }
                yield from (_to_row(part) | location for part in parts)
                offset = next_offset
            except CorruptRecordError as exc:
                error = exc
            if error:
                next_offset = archive.next_sound(offset + 1, archive.size)
                yield _to_row(error) | {
                    "path": path,
                    "offset": offset,
                    "length": next_offset - offset,
                }
                offset = next_offset


def _find_split_read_ends(splits: Iterator[dict]) -> Iterator[dict]:
    """Yield the offset where each split stops reading, keyed by the path and start of the next split."""
    for split in splits:
        read_end = max(
            (row["offset"] + row["length"] for row in _read_split(split)), default=0
        )
        yield {"path": split["path"], "start": split["end"], "reach": read_end}


def _to_row(part: Record | CorruptRecordError) -> dict:
    if isinstance(part, CorruptRecordError):
        return {"record_type": GAP, "damage": str(part)}
    fields, http_header, payload = part
    row = {
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "fields": fields,
        "http_header": http_header,
    }
    if fields["warc-type"] != "revisit":
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": sha1_base32(payload),
        }
    length_match = _HTTP_LENGTH.search(http_header)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    return row | {
        "payload_bytes": length_match and int(length_match[1]),
        "payload_digest": digest if algorithm == "sha1" else None,
    }
