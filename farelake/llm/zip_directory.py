"""Locate the members of a ZIP file with a few range reads, following the ZIP specification (APPNOTE)."""

import io
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise ValueError(
                f"A ZIP record with the signature {self.signature!r} is missing."
            )
        return struct.unpack_from(self.fields, data, offset)[1:]

    def read(self, stream: BinaryIO) -> tuple[int, ...]:
        return self.parse(stream.read(self.size))


# ZIP record signatures and struct formats. Unused fields are skipped as padding.
END_OF_DIRECTORY = _RecordLayout(b"PK\x05\x06", "<4s6xHIIH")
ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4s4xQ4x")
ZIP64_END_OF_DIRECTORY = _RecordLayout(b"PK\x06\x06", "<4s28xQQQ")
DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<4s4xHH8xIIHHH8xI")
LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<4s22xHH")

ZIP64_EXTRA_TAG = 1
ZIP64_SENTINEL = 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 0x1, 0x800


class Member(NamedTuple):
    """A ZIP member whose data occupies `length` bytes starting at `position` in the file."""

    name: str
    method: int
    position: int
    length: int


def iter_members(file: BinaryIO) -> Iterator[Member]:
    """Yield the members listed in the central directory. Raise ValueError if the file is corrupt or encrypted."""
    num_entries, size, position = _locate_directory(file)
    directory = open_range(file, position, size)
    for _ in range(num_entries):
        flags, method, length, uncompressed_length, *field_lengths, header_offset = (
            DIRECTORY_ENTRY.read(directory)
        )
        name, extra, _ = map(directory.read, field_lengths)
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"The ZIP member {name!r} is encrypted.")
        _, length, header_offset = _apply_zip64_extra(
            (uncompressed_length, length, header_offset), extra
        )
        # The extra field length can differ between the local header and the central directory.
        file.seek(header_offset)
        data_offset = header_offset + LOCAL_HEADER.size + sum(LOCAL_HEADER.read(file))
        yield Member(
            name.decode("utf-8" if flags & UTF8_FLAG else "cp437"),
            method,
            data_offset,
            length,
        )


def open_range(
    file: BinaryIO, position: int, length: int, method: int = STORED
) -> BinaryIO:
    """Open a stream over `length` bytes starting at `position`, decompressing them if `method` is `DEFLATED`."""
    if method not in (STORED, DEFLATED):
        raise ValueError(f"ZIP compression method {method} is not supported.")
    stream = io.BufferedReader(_RangeReader(file, position, length))
    return stream if method == STORED else io.BufferedReader(_InflateReader(stream))


class _RangeReader(io.RawIOBase):
    def __init__(self, file: BinaryIO, position: int, length: int):
        self._file = file
        self._position = position
        self._end = position + length

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        view = memoryview(buffer)[: self._end - self._position]
        self._file.seek(self._position)
        if self._file.readinto(view) < len(view):
            raise ValueError(f"The ZIP file ends before byte {self._end}.")
        self._position += len(view)
        return len(view)


class _InflateReader(io.RawIOBase):
    def __init__(self, stream: BinaryIO):
        self._stored = stream
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stored.read(
                io.DEFAULT_BUFFER_SIZE
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or data or self._inflater.eof):
                raise ValueError("A deflated ZIP member is cut off.")
        buffer[: len(data)] = data
        return len(data)


def _locate_directory(file: BinaryIO) -> tuple[int, ...]:
    """Return the central directory's entry count, size and position."""
    file.seek(
        max(
            0,
            file.seek(0, io.SEEK_END)
            - MAX_COMMENT_BYTES
            - END_OF_DIRECTORY.size
            - ZIP64_LOCATOR.size,
        )
    )
    tail = file.read()
    offset = max(0, len(tail) - END_OF_DIRECTORY.size + len(END_OF_DIRECTORY.signature))
    while (offset := tail.rfind(END_OF_DIRECTORY.signature, 0, offset)) >= 0:
        *directory, comment_bytes = END_OF_DIRECTORY.parse(tail, offset)
        # The signature can also appear inside a comment; the real record's comment ends exactly at EOF.
        if offset + END_OF_DIRECTORY.size + comment_bytes == len(tail):
            locator_offset = offset - ZIP64_LOCATOR.size
            if locator_offset < 0 or not tail.startswith(
                ZIP64_LOCATOR.signature, locator_offset
            ):
                return tuple(directory)
            file.seek(*ZIP64_LOCATOR.parse(tail, locator_offset))
            return ZIP64_END_OF_DIRECTORY.read(file)
    raise ValueError("The end of the ZIP central directory is missing.")


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their 64-bit values from the ZIP64 extra field."""
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == ZIP64_EXTRA_TAG:
            zip64_values = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
            return [
                next(zip64_values, value) if value == ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    return list(values)
