"""Zstandard seekable format: independent frames followed by a seek table of their sizes.

The table is stored in a skippable frame, so any Zstandard decoder can read the file as one stream.
"""

from __future__ import annotations

import io
import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers, flag and struct layouts defined by the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Writes whole records into frames of about ``frame_bytes`` uncompressed bytes."""

    def __init__(self, stream: BinaryIO, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._frame:
            self._end_frame()
        footer = _FOOTER.pack(len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._stream.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._stream.write(compressed)
        self._entries.append(
            _ENTRY.pack(len(compressed), len(self._frame), _checksum(self._frame))
        )
        self._frame = bytearray()


class SeekableReader:
    """Reads individual frames, using the seek table for random access."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        stream.seek(-_FOOTER.size, io.SEEK_END)
        num_frames, flags, magic = _FOOTER.unpack(stream.read(_FOOTER.size))
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a seek table with checksums")
        stream.seek(-_FOOTER.size - num_frames * _ENTRY.size, io.SEEK_END)
        self._entries = list(_ENTRY.iter_unpack(stream.read(num_frames * _ENTRY.size)))
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Return a decompressed frame, validating its size and checksum against the seek table."""
        compressed_size, decompressed_size, checksum = self._entries[index]
        self._stream.seek(self._starts[index])
        content = zstandard.decompress(self._stream.read(compressed_size))
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise ValueError(f"Frame {index} does not match the seek table")
        return content


def _checksum(content: bytes | bytearray) -> int:
    return xxhash.xxh64_intdigest(content) % 2**32
