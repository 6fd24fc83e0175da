"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard tool can decompress the whole file.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from reeltally.llm.batches import sizes_to_offsets

_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FOOTER_FORMAT = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_HAS_CHECKSUMS = 0x80


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, frame_bytes: int, level: int):
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frames = []
        self._entries = []
        self._pending = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._frames), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> bytes:
        """Flush pending records and return the file content, including the seek table."""
        if self._pending:
            self._end_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._frames), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        return b"".join(
            [
                *self._frames,
                struct.pack("<II", _SKIPPABLE_MAGIC, len(seek_table)),
                seek_table,
            ]
        )

    def _end_frame(self) -> None:
        self._frames.append(self._compressor.compress(self._pending))
        self._entries.append(
            struct.pack("<II", len(self._frames[-1]), len(self._pending))
        )
        self._pending = bytearray()


class SeekableReader:
    """Loads a file's seek table and reads individual frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - _FOOTER_BYTES
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(_FOOTER_BYTES, footer_offset)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file does not end with a seek table.")
        n_fields = 3 if flags & _HAS_CHECKSUMS else 2
        seek_table = file.read_at(
            4 * n_fields * n_frames, footer_offset - 4 * n_fields * n_frames
        )
        self._starts = sizes_to_offsets(
            np.frombuffer(seek_table, "<u4")[::n_fields]
        ).tolist()

    def frame(self, frame_idx: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        start, end = self._starts[frame_idx : frame_idx + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
