"""Equal byte spans, found by hashing and proved by comparing their bytes."""

from __future__ import annotations

import numpy as np
import xxhash

from coursecast.llm.words import mix

_SHORT = 32  # longer spans are hashed and compared one by one
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class SpanTable:
    """An open-addressing hash table of the spans data[starts[k]:ends[k]].

    ``first[k]`` is a span equal to span k in bytes and in group, the same one
    for all equal spans.  All spans are inserted at once: in every step each
    open span looks at its slot, claims it if free, joins its holder if equal,
    and moves on otherwise.  Equal spans visit the same slots in step.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, group: np.ndarray | None = None):
        self.data, self.starts, self.sizes = data, starts, ends - starts
        self.group = np.zeros(len(starts), np.int64) if group is None else group
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        # The eight bytes from any position on, as one number.
        self._eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
        self.hashes = self._hash()
        self.first = self._insert()

    def _eight(self, spans: np.ndarray, offset: int) -> np.ndarray:
        return self._eights[self.starts[spans] + offset] & _KEEP[np.minimum(self.sizes[spans] - offset, 8)]

    def _bytes(self, span: int) -> bytes:
        return self.data[self.starts[span]:self.starts[span] + self.sizes[span]].tobytes()

    def _hash(self) -> np.ndarray:
        found = mix(self.group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + self.sizes.astype(np.uint64))
        spans = np.flatnonzero(self.sizes <= _SHORT)
        for offset in range(0, _SHORT, 8):
            spans = spans[self.sizes[spans] > offset]
            found[spans] = mix(found[spans] ^ self._eight(spans, offset))
        for span in np.flatnonzero(self.sizes > _SHORT):
            found[span] ^= np.uint64(xxhash.xxh64_intdigest(self._bytes(span)))
        return found

    def _equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        same = ((self.hashes[left] == self.hashes[right]) & (self.sizes[left] == self.sizes[right])
                & (self.group[left] == self.group[right]))
        unproved = np.flatnonzero(same & (left != right))
        long = self.sizes[left[unproved]] > _SHORT
        for k in unproved[long]:
            same[k] = self._bytes(left[k]) == self._bytes(right[k])
        unproved = unproved[~long]
        for offset in range(0, _SHORT, 8):
            unproved = unproved[self.sizes[left[unproved]] > offset]
            same[unproved] &= self._eight(left[unproved], offset) == self._eight(right[unproved], offset)
        return same

    def _insert(self) -> np.ndarray:
        n = len(self.starts)
        size = 1 << (2 * n).bit_length()
        slots = np.full(size, -1, dtype=np.int64)
        first = np.arange(n)
        still, at = np.arange(n), (self.hashes & np.uint64(size - 1)).astype(np.int64)
        while len(still):
            free = slots[at] < 0
            slots[at[free]] = still[free]
            holder = slots[at]
            found = self._equal(still, holder)
            first[still[found]] = holder[found]
            still, at = still[~found], (at[~found] + 1) & (size - 1)
        return first

    @property
    def distinct(self) -> np.ndarray:
        """One span of each kind."""
        return np.flatnonzero(self.first == np.arange(len(self.first)))
