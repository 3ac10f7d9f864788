"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit numbers.

Each number is split into chunks, lowest bits first. Level 0 holds the first chunk of every number, level 1 the second
chunk of those that have one, and so on. A bitmap per level tells which numbers continue, and the count of set bits
before a number is its place in the next level. A directory of such counts makes that a constant-time step.

The layout, all little-endian::

    "DAC1", level count (u32)
    per level: chunk width (u32), chunk count (u32)
    per level: packed chunks; except on the last level also the bitmap, and the set bits before every 512 (u32)
"""

import struct
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.tasks import RangeReader

_MAGIC = b"DAC1"
_PAIR = struct.Struct("<II")
_BITS_PER_RANK = 512
_BITS_TO_CONTINUE = 1 + 32 / _BITS_PER_RANK


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, using dynamic programming over each level's start bit."""
    bit_length_counts = np.bincount(np.frexp(values | np.uint32(1))[1], minlength=2)
    max_bits = len(bit_length_counts) - 1
    best: dict[int, tuple[float, list[int]]] = {}
    for start in reversed(range(max_bits)):
        chunk_count = int(bit_length_counts[start + 1 :].sum())
        splits = (
            (
                chunk_count * (end - start + _BITS_TO_CONTINUE) + bits,
                [end - start, *widths],
            )
            for end, (bits, widths) in best.items()
        )
        best[start] = min(
            [(chunk_count * (max_bits - start), [max_bits - start]), *splits]
        )
    return best[0][1]


def encode(values: np.ndarray) -> bytes:
    values = values.astype("<u4")
    widths = find_optimal_widths(values)
    header = [_MAGIC, struct.pack("<I", len(widths))]
    body = []
    for level, width in enumerate(widths, start=1):
        header.append(_PAIR.pack(width, len(values)))
        bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little"
        )
        body.append(np.packbits(bits, bitorder="little").tobytes())
        if level < len(widths):
            high_bits = values >> np.uint32(width)
            bitmap = np.packbits(high_bits > 0, bitorder="little")
            popcounts = np.bitwise_count(bitmap)
            rank_directory = (np.cumsum(popcounts) - popcounts)[
                :: _BITS_PER_RANK // 8
            ].astype("<u4")
            body += [bitmap.tobytes(), rank_directory.tobytes()]
            values = high_bits[high_bits > 0]
    return b"".join(header + body)


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks_at: int

    @property
    def bitmap_at(self) -> int:
        return self.chunks_at + (self.count * self.width + 7) // 8

    @property
    def directory_at(self) -> int:
        return self.bitmap_at + (self.count + 7) // 8

    @property
    def end(self) -> int:
        return self.directory_at + 4 * (
            (self.count + _BITS_PER_RANK - 1) // _BITS_PER_RANK
        )


class Codes:
    """Random-access reader for the values encoded at ``offset`` in a file. Indexing reads only a few bytes per level."""

    def __init__(self, read: RangeReader, offset: int = 0):
        magic, level_count = struct.unpack("<4sI", read(offset, 8))
        if magic != _MAGIC:
            raise ValueError(
                f"There are no directly addressable codes at byte {offset}"
            )
        self._read, self._levels = read, []
        start = offset + 8 + _PAIR.size * level_count
        for width, count in _PAIR.iter_unpack(
            read(offset + 8, _PAIR.size * level_count)
        ):
            self._levels.append(_Level(width, count, start))
            start = self._levels[-1].end

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = shift = 0
        for level in self._levels:
            value |= (
                self._bits(8 * level.chunks_at + place * level.width, level.width)
                << shift
            )
            if level is self._levels[-1]:
                break
            block, bit_offset = divmod(place, _BITS_PER_RANK)
            flags = self._bits(
                8 * level.bitmap_at + block * _BITS_PER_RANK, bit_offset + 1
            )
            if not flags >> bit_offset:
                break
            place = (
                self._bits(8 * level.directory_at + 32 * block, 32)
                + flags.bit_count()
                - 1
            )
            shift += level.width
        return value

    def decode(self) -> np.ndarray:
        """Decode all values into an array."""
        values = self._chunks(self._levels[-1])
        for level in reversed(self._levels[:-1]):
            bitmap = np.frombuffer(
                self._read(level.bitmap_at, level.directory_at - level.bitmap_at),
                np.uint8,
            )
            continued_indices = np.flatnonzero(
                np.unpackbits(bitmap, count=level.count, bitorder="little").view(bool)
            )
            high_bits, values = values, self._chunks(level)
            values[continued_indices] |= high_bits << np.uint32(level.width)
        return values

    def _bits(self, start: int, count: int) -> int:
        byte_offset, shift = divmod(start, 8)
        return (
            int.from_bytes(self._read(byte_offset, (shift + count + 7) // 8), "little")
            >> shift
            & (1 << count) - 1
        )

    def _chunks(self, level: _Level) -> np.ndarray:
        """Unpack all chunks of a level.

        Eight chunks occupy exactly ``width`` bytes, so every eighth chunk can be read with the same stride and shift.
        """
        packed = self._read(level.chunks_at, level.bitmap_at - level.chunks_at) + bytes(
            level.width + 8
        )
        chunks = np.empty(((level.count + 7) // 8, 8), np.uint32)
        for i in range(8):
            byte_offset, shift = divmod(i * level.width, 8)
            chunks[:, i] = np.ndarray(
                len(chunks), "<u8", packed, byte_offset, level.width
            ) >> np.uint64(shift)
        return chunks.reshape(-1)[: level.count] & np.uint32(2**level.width - 1)
