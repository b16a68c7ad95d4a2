"""WARC record format (ISO 28500): serialization, validation, and scanning a file for the next valid record."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa

# A record whose declared length exceeds what a row can hold is treated as corrupt.
MAX_RECORD_BYTES = 1 << 30

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_MARKER = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_TRUNCATED = "truncated gzip member"
_MAX_HEADER_BYTES = 1 << 20
_BUFFER_BYTES = 4 << 20
_STEP_BYTES = 1 << 14


class CorruptRecordError(ValueError):
    """Raised when the bytes at an offset are not a valid record; the message names the failed check."""


class Record(NamedTuple):
    """A parsed record: header fields keyed by lower-case name, the HTTP header if present, and the payload."""

    fields: dict[str, str]
    http_header: bytes
    payload: bytes


def sha1_base32(content: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, the conventional format in WARC files."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize(
    fields: Mapping[str, object], block: bytes, compression_level: int | None
) -> bytes:
    """Serialize a record, as its own gzip member unless the level is ``None``. Fields set to ``None`` are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return (
        record
        if compression_level is None
        else zlib.compress(record, compression_level, _GZIP_WINDOW)
    )


class Span(NamedTuple):
    """The records and errors in a byte range, its end offset, and any error that ended it early."""

    parts: Iterable[Record | CorruptRecordError]
    end: int
    broken_by: CorruptRecordError | None = None


class _Reader:
    """Base reader for uncompressed records at any offset. Subclasses provide ``size`` and ``_read``."""

    size: int
    _marker = _VERSION_LINE

    def records_at(self, offset: int) -> Span:
        """Read the record at ``offset``, raising :class:`CorruptRecordError` if it is invalid."""
        content, end = self._plain_at(offset)
        return Span([_parse_record(content, 0)[0]], end)

    def next_sound(self, offset: int, before: int) -> int:
        """Return the first offset in ``[offset, before)`` where a valid record can be read, or ``before`` if none."""
        while offset < before:
            self._release(offset)
            marker = self._marker.search(
                self._read(offset, _STEP_BYTES + _VERSION_BYTES)
            )
            offset += marker.start() if marker else _STEP_BYTES
            if marker and offset < before:
                try:
                    self.records_at(offset)
                    return offset
                except CorruptRecordError:
                    offset += 1
        return before

    def _plain_at(self, offset: int) -> tuple[bytes, int]:
        head = self._read(offset, _STEP_BYTES)
        _, _, block_end = _parse_header(
            head if _BLANK_LINE in head else self._read(offset, _MAX_HEADER_BYTES), 0
        )
        if self._read(offset + block_end, len(_BLANK_LINE)) != _BLANK_LINE:
            raise CorruptRecordError("block does not end at its length")
        length = block_end + len(_BLANK_LINE)
        return self._read(offset, length), offset + length

    def _read(self, offset: int, count: int) -> bytes:
        raise NotImplementedError

    def _release(self, offset: int) -> None:
        """Signal that bytes before ``offset`` will not be read again and can be discarded."""


class _Member:
    """A single-pass gzip member decompressor that tracks its file offset, decompressed size and any error."""

    def __init__(self, archive: Archive, offset: int) -> None:
        self.end, self.size, self.damage = offset, 0, None
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        self._step = _STEP_BYTES

    def inflate(self, count: int) -> bytes:
        """Return the next ``count`` decompressed bytes, stopping early at the end of the member or on an error."""
        output_chunks, target_size = [], self.size + count
        while self.size < target_size and not self._inflater.eof and not self.damage:
            chunk = self._archive._read(self.end, self._step)
            snapshot = self._inflater.copy()
            try:
                output_chunks.append(
                    self._inflater.decompress(chunk, target_size - self.size)
                )
            except zlib.error:
                # A failed call returns no output, so retry byte by byte to recover the data before the error.
                self.damage = (
                    CorruptRecordError("corrupt gzip member")
                    if self._step == 1
                    else None
                )
                self._inflater, self._step = snapshot, 1
                continue
            unconsumed = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            self.end, self.size = self.end + len(chunk) - len(
                unconsumed
            ), self.size + len(output_chunks[-1])
            if not chunk and not output_chunks[-1]:
                self.damage = CorruptRecordError(_TRUNCATED)
        return b"".join(output_chunks)

    def skip_to(self, size: float) -> int:
        """Decompress and discard output until the total reaches ``size`` bytes, then return the file offset."""
        while self.inflate(min(size - self.size, _BUFFER_BYTES)):
            pass
        return self.end


class _Content(_Reader):
    """Streams a gzip member's decompressed bytes, buffering only from the current record onwards."""

    def __init__(self, member: _Member, size: int) -> None:
        self.size = size
        self._member = member
        self._held = bytearray()
        self._start = 0

    def parts(
        self, needs_digest: bool
    ) -> Iterator[tuple[Record | CorruptRecordError, int]]:
        """Yield each valid record or gap with its end offset."""
        offset = 0
        while offset < self.size:
            self._release(offset)
            try:
                [part], offset, _ = self.records_at(offset)
                if needs_digest and not _has_digest(part.fields):
                    part = CorruptRecordError("no digest in a corrupt gzip member")
            except CorruptRecordError as exc:
                part, offset = exc, self.next_sound(offset + 1, self.size)
            yield part, offset

    def _read(self, offset: int, count: int) -> bytes:
        self._held += self._member.inflate(offset + count - self._member.size)
        return bytes(
            memoryview(self._held)[offset - self._start : offset - self._start + count]
        )

    def _release(self, offset: int) -> None:
        del self._held[: offset - self._start]
        self._start = offset


class Archive(_Reader):
    """Buffered random-access reader for a file of uncompressed records, gzip members, or both."""

    _marker = _MARKER

    def __init__(self, file: pa.NativeFile) -> None:
        self.size = file.size()
        self._file = file
        self._buffer = b""
        self._buffer_start = 0

    def records_at(self, offset: int) -> Span:
        """Read the member or uncompressed record at ``offset``; raise :class:`CorruptRecordError` if no record is valid."""
        if self._read(offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
            return super().records_at(offset)
        member = _Member(self, offset)
        head = member.inflate(_BUFFER_BYTES)
        end = member.skip_to(math.inf)
        # Fast path: a typical member holds one small, valid record and is decompressed only once.
        with suppress(CorruptRecordError):
            record, length = _parse_record(head, 0)
            if length == member.size and not member.damage:
                return Span([record], end)

        def iter_parts() -> Iterator[tuple[Record | CorruptRecordError, int]]:
            is_corrupt = member.damage is not None and str(member.damage) != _TRUNCATED
            return _Content(_Member(self, offset), member.size).parts(
                needs_digest=is_corrupt
            )

        valid_positions = (
            (index, part_end)
            for index, (part, part_end) in enumerate(iter_parts())
            if isinstance(part, Record)
        )
        if not member.damage:
            if not any(valid_positions):
                raise next(
                    (part for part, _ in iter_parts()),
                    CorruptRecordError("no version line"),
                )
            return Span((part for part, _ in iter_parts()), end)
        last_valid = max(valid_positions, default=None)
        # A record that fills an entire member is valid only if the member's checksum passes.
        if last_valid in (None, (0, member.size)):
            raise member.damage
        recovered_parts = (
            part for part, part_end in iter_parts() if part_end <= last_valid[1]
        )
        return Span(
            recovered_parts,
            _Member(self, offset).skip_to(last_valid[1] - 1) - 1,
            member.damage,
        )

    def _read(self, offset: int, count: int) -> bytes:
        if (count := min(count, self.size - offset)) <= 0:
            return b""
        if not 0 <= offset - self._buffer_start <= len(self._buffer) - count:
            self._buffer = self._file.read_at(
                min(max(count, _BUFFER_BYTES), self.size - offset), offset
            )
            self._buffer_start = offset
        start = offset - self._buffer_start
        return self._buffer[start : start + count]


def _parse_header(content: bytes, start: int) -> tuple[dict[str, str], int, int]:
    """Parse the record header at ``start`` and return its fields and the block's start and end offsets."""
    if not _VERSION_LINE.match(content, start):
        raise CorruptRecordError("no version line")
    if (end := content.find(_BLANK_LINE, start)) < 0:
        raise CorruptRecordError("unterminated header")
    if _VERSION_LINE.search(content, start + 1, end):
        raise CorruptRecordError("header runs into another record")
    header = content[start + _VERSION_BYTES : end].decode(errors="replace")
    fields = {}
    for line in header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            raise CorruptRecordError("malformed header field")
        fields[name.lower()] = value.strip()
    if not _MANDATORY_FIELDS <= fields.keys():
        raise CorruptRecordError("mandatory field missing")
    length = fields["content-length"]
    if not re.fullmatch("[0-9]{1,20}", length) or int(length) > MAX_RECORD_BYTES:
        raise CorruptRecordError("impossible content length")
    return fields, end + len(_BLANK_LINE), end + len(_BLANK_LINE) + int(length)


def _parse_record(content: bytes, start: int) -> tuple[Record, int]:
    fields, block_start, block_end = _parse_header(content, start)
    if not content.startswith(_BLANK_LINE, block_end):
        raise CorruptRecordError("block does not end at its length")
    block = content[block_start:block_end]
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block, "block")
    elif "warc-payload-digest" in fields and fields["warc-type"] != "revisit":
        _check_digest(fields["warc-payload-digest"], payload, "payload")
    return Record(fields, http_header, payload), block_end + len(_BLANK_LINE)


def _has_digest(fields: Mapping[str, str]) -> bool:
    """Return whether the fields include a digest that is verified during parsing."""
    payload_digest = (
        ""
        if fields["warc-type"] == "revisit"
        else fields.get("warc-payload-digest", "")
    )
    return (
        fields.get("warc-block-digest", payload_digest).lower().partition(":")[0]
        in _DIGESTS
    )


def _check_digest(labelled_digest: str, content: bytes, digest_type: str) -> None:
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm in _DIGESTS:
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptRecordError(f"{digest_type} digest differs")
