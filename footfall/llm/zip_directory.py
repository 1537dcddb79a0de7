"""List the members of a ZIP file using range reads, following the ZIP specification (APPNOTE)."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record signatures and their struct layouts. Unused fields are skipped as padding.
_END, _END_LAYOUT = b"PK\x05\x06", "<4s8xIIH"
_LOCATOR64 = b"PK\x06\x07"
_LOCATOR64_LAYOUT = "<4s4xQ4x"
_END64, _END64_LAYOUT = b"PK\x06\x06", "<4s36xQQ"
_ENTRY = b"PK\x01\x02"
_ENTRY_LAYOUT = "<4s4xHH8xIIHHH8xI"
_LOCAL, _LOCAL_LAYOUT = b"PK\x03\x04", "<4s22xHH"
_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF


class ZipMember(NamedTuple):
    """A ZIP file member whose data starts at ``offset`` and uses compression ``method``."""

    name: str
    method: int
    offset: int
    size: int


def iter_zip_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield each member, reading only the central directory and local file headers.

    Raises ``ValueError`` if the file is truncated, encrypted or not a ZIP file.
    """
    directory_size, directory_offset = _locate_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    pos = 0
    while pos < directory_size:
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _unpack(_ENTRY, _ENTRY_LAYOUT, directory, pos)
        )
        name_start = pos + struct.calcsize(_ENTRY_LAYOUT)
        extra_start = name_start + lengths[0]
        pos = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        zip64_values = _iter_zip64_values(
            directory[extra_start : extra_start + lengths[1]]
        )
        _, compressed_size, header_offset = [
            next(zip64_values, value) if value == _ZIP64_SENTINEL else value
            for value in (uncompressed_size, compressed_size, header_offset)
        ]
        # The local header repeats the name, and its extra fields may differ from the directory's.
        header_size = sum(
            _read(file, _LOCAL, _LOCAL_LAYOUT, header_offset)
        ) + struct.calcsize(_LOCAL_LAYOUT)
        yield ZipMember(name, method, header_offset + header_size, compressed_size)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 records if present."""
    eocd_size = struct.calcsize(_END_LAYOUT)
    locator_size = struct.calcsize(_LOCATOR64_LAYOUT)
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = max(0, len(tail) - eocd_size + len(_END))
    while (pos := tail.rfind(_END, 0, pos)) >= 0:
        size, offset, comment_length = _unpack(_END, _END_LAYOUT, tail, pos)
        if pos + eocd_size + comment_length != len(tail):
            continue
        if pos >= locator_size and tail.startswith(_LOCATOR64, pos - locator_size):
            (eocd64_offset,) = _unpack(
                _LOCATOR64, _LOCATOR64_LAYOUT, tail, pos - locator_size
            )
            size, offset = _read(file, _END64, _END64_LAYOUT, eocd64_offset)
        return size, offset
    raise ValueError("The end of the ZIP directory is missing")


def _iter_zip64_values(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]


def _read(file: pa.NativeFile, signature: bytes, layout: str, offset: int) -> tuple:
    return _unpack(signature, layout, file.read_at(struct.calcsize(layout), offset), 0)


def _unpack(signature: bytes, layout: str, data: bytes, offset: int) -> tuple:
    if not data.startswith(signature, offset) or len(data) < offset + struct.calcsize(
        layout
    ):
        raise ValueError(f"Expected the ZIP record {signature!r}")
    return struct.unpack_from(layout, data, offset)[1:]
