"""Encoding and parsing of WARC records (ISO 28500) in plain and gzipped files.

Header names are normalized to column names: ``WARC-Target-URI`` becomes ``warc_target_uri``.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

Fields = dict[str, str]

# Gzip member header with an "sl" (skip lengths) extra field. The field holds the compressed and
# uncompressed sizes, so a reader can skip the member.
_GZIP_HEADER_FORMAT = "<4s6xH2sHII"
_GZIP_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_ACRONYMS = {"warc", "id", "uri", "ip"}


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting null fields and %-escaping control characters."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "content_length": len(block)}.items():
        if value is not None:
            text = re.sub(
                r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", str(value)
            )
            lines.append(f"{_field_name(name)}: {text}")
    record = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    deflated = zlib.compress(record, level=3, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    member_size = _GZIP_HEADER_BYTES + len(deflated) + len(trailer)
    header = struct.pack(
        _GZIP_HEADER_FORMAT, _GZIP_WITH_EXTRA, 12, b"sl", 8, member_size, len(record)
    )
    return header + deflated + trailer


def scan_records(
    file: BinaryIO, predicate: Callable[[Fields], bool], read_blocks: bool
) -> Iterator[tuple[Fields, bytes]]:
    """Yield the header fields and block of each matching record. Raise on a corrupt record.

    Headers are parsed first. Unneeded blocks are never retained, and in plain files and skippable
    gzip members they are skipped without being read or decompressed.
    """
    for stream, is_single_record in _iter_streams(file):
        while fields := _read_fields(stream):
            length = int(fields["content_length"])
            is_match = predicate(fields)
            block = b""
            if is_match and read_blocks:
                if len(block := stream.read(length)) < length:
                    raise ValueError(
                        f"record {fields.get('warc_record_id')} is cut off"
                    )
            elif not is_single_record:
                stream.seek(length, io.SEEK_CUR)
            if is_match:
                yield fields, block
            if is_single_record:
                break


def split_block(fields: Fields, block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP header (None for non-HTTP blocks) and its raw payload."""
    if not fields.get("content_type", "").startswith("application/http"):
        return None, block
    header, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return header.decode(errors="replace"), b"".join(payload)


def _field_name(column: str) -> str:
    parts = column.split("_")
    return "-".join(
        part.upper() if part in _ACRONYMS else part.title() for part in parts
    )


def _iter_streams(file: BinaryIO) -> Iterator[tuple[BinaryIO, bool]]:
    """Yield a stream per skippable single-record gzip member, then one for the rest of the file."""
    position = 0
    while header := file.read(_GZIP_HEADER_BYTES):
        file.seek(position)
        magic, _, extra, _, member_size, _ = struct.unpack(
            _GZIP_HEADER_FORMAT, header.ljust(_GZIP_HEADER_BYTES)
        )
        is_skippable = magic == _GZIP_WITH_EXTRA and extra == b"sl" and member_size > 0
        yield (
            gzip.GzipFile(fileobj=file) if magic[:2] == b"\x1f\x8b" else file
        ), is_skippable
        if not is_skippable:
            return
        position = file.seek(position + member_size)


def _read_fields(stream: BinaryIO) -> Fields:
    """Parse the next record's header fields, or return an empty dict at the end of the stream."""
    while (line := stream.readline()) and not line.strip():
        pass
    if not line:
        return {}
    if not line.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {line[:40]!r}")
    fields, name = {}, None
    while text := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.lower().replace("-", "_")
            fields[name] = value.strip(" \t")
    if not fields.get("content_length", "").isdecimal():
        raise ValueError(f"record {fields.get('warc_record_id')} has no Content-Length")
    return fields
