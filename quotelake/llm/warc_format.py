"""Encode WARC (ISO 28500) records as gzip members, and read them from any byte offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# The two gzip magic bytes, followed by the only defined compression method (deflate).
GZIP_MAGIC = b"\x1f\x8b\x08"

# Maximum size of a stored (uncompressed) deflate block.
STORED_BLOCK_BYTES = 65_535

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 13
_BLANK_LINE = b"\r\n\r\n"
_SIGNATURE = b"WARC/"


class CorruptArchiveError(ValueError):
    """Raised when the input is not a valid gzip member containing exactly one WARC record."""


class WarcRecord(NamedTuple):
    """A WARC record and the byte range of its gzip member. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the block with any HTTP headers stripped. Transfer encodings are not decoded."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode one record as a gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        (_SIGNATURE, b"1.1", lines.encode(), _BLANK_LINE, block, _BLANK_LINE)
    )
    return zlib.compress(record, compression_level, _GZIP_WBITS)


def iter_records_in_range(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[WarcRecord]:
    """Yield the records whose gzip members start in [start, end). The last may extend past `end`.

    Ranges that partition a file yield each record exactly once. Each reader also validates that the
    next range can find its first record, so corrupt data is never silently skipped.
    """
    offset = 0 if start == 0 else _find_first_member(file, file_size, start, end)
    if offset is None:
        return
    while offset < min(end, file_size):
        record = _read_record(file, offset)
        yield record
        offset = record.end
    _validate_record_boundary(file, file_size, offset)


def _find_first_member(
    file: BinaryIO, file_size: int, start: int, end: int
) -> int | None:
    for chunk_offset in range(start, end, _READ_BYTES):
        file.seek(chunk_offset)
        chunk = file.read(min(_READ_BYTES, end - chunk_offset) + len(GZIP_MAGIC) - 1)
        for candidate in re.finditer(re.escape(GZIP_MAGIC), chunk):
            try:
                _validate_record_boundary(
                    file, file_size, chunk_offset + candidate.start()
                )
            except CorruptArchiveError:
                continue
            return chunk_offset + candidate.start()
    return None


def _validate_record_boundary(file: BinaryIO, file_size: int, offset: int) -> None:
    """Decode enough records from `offset` to confirm that they are not nested in a payload.

    A payload can itself be an archive, which deflate stores uncompressed. Block headers interrupt
    that data after every stored block, so only top-level records decode for longer, or up to EOF.
    """
    lookahead_end = min(offset + STORED_BLOCK_BYTES + 1, file_size)
    while offset < lookahead_end:
        offset = _read_record(file, offset).end


def _read_record(file: BinaryIO, offset: int) -> WarcRecord:
    content, end = _inflate_member(file, offset)
    raw_headers, _, body = content.partition(_BLANK_LINE)
    _, *lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = headers.get("content-length", "")
    if (
        not length.isdecimal()
        or "warc-type" not in headers
        or body[int(length) :] != _BLANK_LINE
    ):
        raise CorruptArchiveError(
            f"the member at byte {offset} does not hold exactly one record"
        )
    return WarcRecord(offset, end, headers, body[: int(length)])


def _inflate_member(file: BinaryIO, offset: int) -> tuple[bytes, int]:
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        compressed = file.read(_READ_BYTES)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"no sound gzip member starts at byte {offset}"
            ) from error
        if not compressed or not _SIGNATURE.startswith(content[: len(_SIGNATURE)]):
            raise CorruptArchiveError(
                f"the member at byte {offset} is cut off, or is no record"
            )
    return bytes(content), file.tell() - len(decompressor.unused_data)
