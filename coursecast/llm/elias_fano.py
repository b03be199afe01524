"""Elias-Fano coding of rising sequences of integers."""

from __future__ import annotations

import mmap
import tempfile

import numpy as np

CHUNK = 1 << 16


def memory_mapped(values: np.ndarray) -> np.ndarray:
    """A read-only copy in a nameless temporary file: pages come and go as they are used, and nothing is left behind."""
    if not values.nbytes:
        return values
    with tempfile.TemporaryFile() as file:
        file.write(values.tobytes())
        file.flush()
        return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), dtype=values.dtype)


class EliasFano:
    """A rising sequence in about 2 + log2(range / length) bits a number.

    High parts are gaps in a bit row, a 1 per number and a 0 per step up; low
    parts lie side by side in whole bytes.  Every ``CHUNK`` numbers, the start
    in the bit row and the high part there are kept, to begin reading anywhere.
    """

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, dtype=np.uint64)
        self.size = len(values)
        spread = int(values[-1]) // self.size if self.size else 0
        self.low_bits = next(b for b in (0, 8, 16, 32, 64) if b >= min(64, spread.bit_length() - 1))
        if self.low_bits == 64:
            self.low, high = values, np.zeros(self.size, dtype=np.int64)
        else:
            self.low = (values & np.uint64((1 << self.low_bits) - 1)).astype(f"u{max(1, self.low_bits // 8)}")
            high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        ones = high + np.arange(self.size)
        row = np.zeros(int(ones[-1]) + 1 if self.size else 0, dtype=np.uint8)
        row[ones] = 1
        self.first = values[::CHUNK].copy()
        self.starts = np.append(ones[::CHUNK], len(row))
        self.row, self.low = memory_mapped(np.packbits(row, bitorder="little")), memory_mapped(self.low)

    def read(self, chunk: int) -> np.ndarray:
        """The numbers of one chunk."""
        start, end = int(self.starts[chunk]), int(self.starts[chunk + 1])
        bits = np.unpackbits(self.row[start // 8:-(-end // 8)], bitorder="little")[start % 8:start % 8 + end - start]
        at = chunk * CHUNK
        high = np.flatnonzero(bits) + start - at - np.arange(min(CHUNK, self.size - at))
        low = self.low[at:at + CHUNK].astype(np.uint64)
        return low if self.low_bits == 64 else low | high.astype(np.uint64) << np.uint64(self.low_bits)

    def all(self) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *(self.read(c) for c in range(len(self.first)))])

    def successors(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For rising queries, the position of the first number not below each, and whether it is equal."""
        place, equal = np.full(len(queries), self.size, dtype=np.int64), np.zeros(len(queries), dtype=bool)
        cuts = np.append(np.searchsorted(queries, self.first, "left"), len(queries))
        if len(self.first):
            place[:cuts[0]] = 0
        for chunk in range(len(self.first)):
            part = slice(cuts[chunk], cuts[chunk + 1])
            if part.start < part.stop:
                values = self.read(chunk)
                at = np.searchsorted(values, queries[part])
                place[part] = chunk * CHUNK + at
                inside = at < len(values)
                equal[part] = inside & (values[np.minimum(at, len(values) - 1)] == queries[part])
        return place, equal
