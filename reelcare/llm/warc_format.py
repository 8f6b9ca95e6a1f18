"""Encode and parse WARC 1.1 records in Zstandard frames: an optional dictionary frame, then one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# The magic numbers of a data frame and of the skippable frame that holds the dictionary (RFC 8878).
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_HEADER_TERMINATOR = b"\r\n\r\n"
_RUN_LENGTH_BLOCK = 1
_SEARCH_BYTES = 16 << 10


class Record(NamedTuple):
    """A frame's byte offset, with either its headers (keyed by lower-case name) and payload, or an ``error``."""

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


class FileBytes:
    """A view of a seekable file that can be sliced like bytes and buffers only the most recently read range."""

    def __init__(self, file: BinaryIO, size: int, read_ahead: int = 4 << 20):
        self._file = file
        self._size = size
        self._read_ahead = read_ahead
        self._start, self._held = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, key: slice) -> bytes:
        start, stop, _ = key.indices(self._size)
        if start < self._start or stop > self._start + len(self._held):
            self._file.seek(start)
            self._start, self._held = start, self._file.read(
                max(stop - start, self._read_ahead)
            )
        return self._held[start - self._start : stop - self._start]


Archive = memoryview | FileBytes


def sha1_label(content: bytes) -> str:
    """Hash the content with SHA-1 and format the digest as a WARC header value."""
    return digest_label(hashlib.sha1(content).digest())


def digest_label(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compression dictionary at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a WARC record, omitting headers set to None and adding the block's length and digest."""
    fields = {
        **headers,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )


def read_records(
    archive: Archive, start: int = 0, stop: int | None = None
) -> Iterator[Record]:
    """Yield the records of an archive, or of one of its ``split_ranges``.

    After a corrupt frame, reading resumes at the next frame's magic number.
    """
    try:
        decompressor, offset = _init_decompressor(archive)
    except (ValueError, zstandard.ZstdError) as error:
        if start == 0:
            yield Record(0, error=f"unreadable dictionary: {error}")
        return
    offset = max(offset, start)
    stop = len(archive) if stop is None else stop
    while offset < stop:
        try:
            end = _find_frame_end(archive, offset)
            if not _is_skippable_frame(archive, offset):
                yield _try_parse_record(
                    offset, _decompress_frame(decompressor, archive[offset:end])
                )
        except (ValueError, zstandard.ZstdError) as error:
            yield Record(offset, error=f"damaged frame: {error}")
            end = _find_next_magic(archive, offset + 1)
        offset = end


def split_ranges(archive: Archive, split_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive frame-aligned byte ranges of just over ``split_bytes`` each, without decompressing.

    Frames are scanned sequentially from the start, because a magic number may also occur inside a payload.
    """
    start = offset = 0
    while offset < len(archive):
        try:
            end = _find_frame_end(archive, offset)
        except (ValueError, zstandard.ZstdError):
            end = _find_next_magic(archive, offset + 1)
        else:
            if offset - start >= split_bytes:
                yield start, offset
                start = offset
        offset = end
    yield start, len(archive)


def _init_decompressor(archive: Archive) -> tuple[zstandard.ZstdDecompressor, int]:
    """Return a decompressor using the archive's (possibly compressed) dictionary, and the first record's offset."""
    if archive[:4] != DICTIONARY_MAGIC:
        return zstandard.ZstdDecompressor(), 0
    end = _find_frame_end(archive, 0)
    dictionary = bytes(archive[8:end])
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary)), end


def _is_skippable_frame(archive: Archive, offset: int) -> bool:
    magic = archive[offset : offset + 4]
    return (
        magic[0] >> 4 == DICTIONARY_MAGIC[0] >> 4 and magic[1:] == DICTIONARY_MAGIC[1:]
    )


def _find_next_magic(archive: Archive, offset: int) -> int:
    """Return the offset of the next data frame magic number, or the archive length if there is none."""
    for start in range(offset, len(archive), _SEARCH_BYTES):
        index = bytes(
            archive[start : start + _SEARCH_BYTES + len(FRAME_MAGIC) - 1]
        ).find(FRAME_MAGIC)
        if index >= 0:
            return start + index
    return len(archive)


def _find_frame_end(archive: Archive, offset: int) -> int:
    """Compute the end offset of the frame at ``offset`` from the sizes in its frame and block headers."""
    if _is_skippable_frame(archive, offset):
        end = offset + 8 + int.from_bytes(archive[offset + 4 : offset + 8], "little")
    elif archive[offset : offset + 4] == FRAME_MAGIC:
        frame_header = archive[offset : offset + 18]
        end = offset + zstandard.frame_header_size(frame_header)
        is_last = False
        while not is_last and end <= len(archive):
            block_header = int.from_bytes(archive[end : end + 3], "little")
            end = (
                end
                + 3
                + (
                    1
                    if block_header >> 1 & 3 == _RUN_LENGTH_BLOCK
                    else block_header >> 3
                )
            )
            is_last = block_header & 1
        end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise ValueError("no magic number")
    if end > len(archive):
        raise ValueError("truncated")
    return end


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes | memoryview
) -> bytes:
    try:
        return decompressor.decompressobj().decompress(frame)
    except zstandard.ZstdError as error:
        # Use a fixed message: the library's depends on previously decoded frames, and so on split boundaries.
        raise ValueError("it does not decode") from error


def _try_parse_record(offset: int, content: bytes) -> Record:
    try:
        return Record(offset, *_parse_record(content))
    except ValueError as error:
        return Record(offset, error=f"invalid record: {error}")


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = content.partition(_HEADER_TERMINATOR)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode()).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("no version line")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise ValueError("malformed header line")
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if missing := [name for name in REQUIRED_HEADERS if not headers.get(name)]:
        raise ValueError(f"no {missing[0]} header")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise ValueError("malformed date")
    length = headers["content-length"]
    if (
        not length.isdecimal()
        or len(body) != int(length) + len(_HEADER_TERMINATOR)
        or not body.endswith(_HEADER_TERMINATOR)
    ):
        raise ValueError(
            "the frame does not hold exactly one block of the stated length"
        )

    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
    _verify_digest(headers, "warc-block-digest", block)
    # Revisit, truncated and segmented records declare the digest of a payload that they do not contain in full.
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _verify_digest(
    headers: Mapping[str, str], header_name: str, content: bytes
) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("sha1", "sha256", "sha512", "md5"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise ValueError(f"{header_name} does not match")
