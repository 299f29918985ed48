"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first, and only the chunks it needs are
stored. Level 0 holds the first chunk of every value, level 1 the second chunk of those that have
one, and so on. A continuation bitmap marks the values that extend into the next level. The rank of
a value's bit, which is the number of set bits before it, gives its index in that level, and a rank
directory makes this lookup fast. Any value can therefore be accessed with a few small reads,
without decoding its neighbors.

The format is little-endian. The header holds the number of levels, then each level's chunk width
and count, all as 64-bit integers. Each level follows with its bit-packed chunks and, except for the
last level, its bitmap and rank directory: one cumulative 32-bit count per 512 bits of the bitmap.
"""

import struct
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

_RANK_BITS, _RANK_BYTES = 512, 4
_LEVEL_COUNT, _LEVEL_SHAPE = "<Q", "<QQ"
# Chunks are packed in groups of eight, so that groups are byte-aligned at any width.
_PACK_GROUP_SIZE = 8


class _Level(NamedTuple):
    """A level's chunk width, chunk count and starting byte offset (``chunks``)."""

    width: int
    count: int
    chunks: int

    @property
    def bitmap(self) -> int:
        return self.chunks + _ceil_div(self.count, _PACK_GROUP_SIZE) * self.width

    @property
    def directory(self) -> int:
        return self.bitmap + _ceil_div(self.count, 8)

    @property
    def end(self) -> int:
        return self.directory + _ceil_div(self.count, _RANK_BITS) * _RANK_BYTES


class DirectAccessCode:
    """Random-access reader for the array encoded at ``offset``, using ``read(size, offset)``."""

    def __init__(self, read: Callable[[int, int], bytes], offset: int = 0) -> None:
        self._read, self._levels = read, []
        count_size = struct.calcsize(_LEVEL_COUNT)
        shape_size = struct.calcsize(_LEVEL_SHAPE)
        (num_levels,) = struct.unpack(_LEVEL_COUNT, read(count_size, offset))
        shape_bytes = read(num_levels * shape_size, offset + count_size)
        offset += count_size + len(shape_bytes)
        for width, count in struct.iter_unpack(_LEVEL_SHAPE, shape_bytes):
            self._levels.append(_Level(width, count, offset))
            offset = self._levels[-1].end

    def __len__(self) -> int:
        return self._levels[0].count

    def numbers(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)``. Their chunks are contiguous in every level."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start} to {stop} is not within {len(self)} numbers")
        return self._from_level(0, int(start), int(stop))

    def _from_level(self, depth: int, start: int, stop: int) -> np.ndarray:
        if start == stop:
            return np.empty(0, np.uint32)
        level = self._levels[depth]
        values = self._chunks(level, start, stop)
        if depth + 1 < len(self._levels):
            rank, continued_indices = self._continuations(level, start, stop)
            high_bits = self._from_level(depth + 1, rank, rank + len(continued_indices))
            values[continued_indices] |= high_bits << level.width
        return values

    def _chunks(self, level: _Level, start: int, stop: int) -> np.ndarray:
        group, group_offset = divmod(start, _PACK_GROUP_SIZE)
        num_bytes = (_ceil_div(stop, _PACK_GROUP_SIZE) - group) * level.width
        packed = self._read(num_bytes, level.chunks + group * level.width)
        return _unpack_bits(packed, level.width)[
            group_offset : group_offset + stop - start
        ]

    def _continuations(
        self, level: _Level, start: int, stop: int
    ) -> tuple[int, np.ndarray]:
        """Return the rank at ``start`` and the relative indices of the range's set bitmap bits."""
        block, bit_offset = divmod(start, _RANK_BITS)
        rank_entry = self._read(_RANK_BYTES, level.directory + block * _RANK_BYTES)
        num_bits = bit_offset + stop - start
        packed = self._read(
            _ceil_div(num_bits, 8), level.bitmap + block * _RANK_BITS // 8
        )
        bits = np.unpackbits(
            np.frombuffer(packed, np.uint8), count=num_bits, bitorder="little"
        )
        rank = int.from_bytes(rank_entry, "little") + int(
            np.count_nonzero(bits[:bit_offset])
        )
        return rank, np.flatnonzero(bits[bit_offset:].view(bool))


def encode(values: np.ndarray) -> Iterator[bytes]:
    """Encode a uint32 array as a stream of byte strings, using ``optimize_chunk_widths``."""
    counts_by_bit = _count_by_min_bit_length(values)
    widths = optimize_chunk_widths(counts_by_bit)
    yield struct.pack(_LEVEL_COUNT, len(widths))
    for depth, width in enumerate(widths):
        yield struct.pack(_LEVEL_SHAPE, width, counts_by_bit[sum(widths[:depth])])
    for width in widths[:-1]:
        yield _pack_bits(values, width)
        has_next_chunk = values >= 1 << width
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        popcounts = np.bitwise_count(bitmap)
        ranks = np.cumsum(popcounts, dtype="<u4") - popcounts
        yield bitmap.tobytes()
        yield ranks[:: _RANK_BITS // 8].tobytes()
        values = values.compress(has_next_chunk) >> width
    yield _pack_bits(values, widths[-1])


def optimize_chunk_widths(counts_by_bit: list[int]) -> list[int]:
    """Return the chunk widths that minimize encoded size, given how many values need each bit."""
    overhead_bits = 1 + 8 * _RANK_BYTES / _RANK_BITS
    max_bits = len(counts_by_bit)
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        candidates = []
        for high in range(low + 1, max_bits + 1):
            suffix_bits, widths = best[high]
            bits_per_value = high - low + (overhead_bits if widths else 0)
            candidates.append(
                (
                    suffix_bits + counts_by_bit[low] * bits_per_value,
                    [high - low, *widths],
                )
            )
        best[low] = min(candidates)
    return best[0][1]


def _count_by_min_bit_length(values: np.ndarray) -> list[int]:
    bits = range(1, int(values.max(initial=0)).bit_length())
    return [len(values), *(int(np.count_nonzero(values >= 1 << bit)) for bit in bits)]


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    """Bit-pack the lowest ``width`` bits of each value."""
    groups = np.zeros((_ceil_div(len(values), _PACK_GROUP_SIZE), width + 8), np.uint8)
    for lane, (words, shift) in enumerate(_iter_lanes(groups, width)):
        chunks = values[lane::_PACK_GROUP_SIZE].astype(np.uint64) & (1 << width) - 1
        words[: len(chunks)] |= chunks << shift
    return groups[:, :width].tobytes()


def _unpack_bits(packed: bytes, width: int) -> np.ndarray:
    groups = np.zeros((len(packed) // width, width + 8), np.uint8)
    groups[:, :width] = np.frombuffer(packed, np.uint8).reshape(-1, width)
    chunks = np.empty((len(groups), _PACK_GROUP_SIZE), np.uint32)
    for lane, (words, shift) in enumerate(_iter_lanes(groups, width)):
        chunks[:, lane] = words >> shift & (1 << width) - 1
    return chunks.ravel()


def _iter_lanes(groups: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, int]]:
    """For each lane, yield a view of the 64-bit word holding it in every group, and its shift."""
    for lane in range(_PACK_GROUP_SIZE):
        byte_offset, shift = divmod(lane * width, 8)
        yield groups[:, byte_offset : byte_offset + 8].view("<u8")[:, 0], shift


def _ceil_div(dividend: int, divisor: int) -> int:
    """Divide two integers, rounding up."""
    return -(-dividend // divisor)
