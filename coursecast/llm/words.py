"""Text columns as NumPy arrays: word hashes read straight from Arrow buffers.

A Python object per word costs more than all the work done on it, so the
operators of this package see a text as positions and 64-bit hashes.  Equal
words have equal hashes everywhere; two different words share one with a
probability near 2**-60.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table)
    return table


@dataclass
class Words:
    """Words of several texts laid end to end; text k owns words first[k]:first[k + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte spans; equal bytes give equal hashes."""
        inverse = _power_table(pow(_BASE, -1, 1 << 64), len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts])


class WordReader:
    """Finds words, the longest runs of bytes outside ``separators``.

    With ``lower`` the letters A-Z count as a-z, both as separators and in hashes.
    """

    def __init__(self, separators: bytes = WHITE_SPACE, lower: bool = False):
        folded = np.arange(256)
        if lower:
            folded[65:91] += 32
        self.in_word = ~np.isin(folded, list(separators))
        self.values = mix((folded + 1).astype(np.uint64) * np.uint64(_BASE))

    def read(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        """Words of the texts data[bounds[k]:bounds[k + 1]]; none spans two texts."""
        n = len(data)
        values = self.values[data]
        values *= _power_table(_BASE, n)[:n]
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values, out=sums[1:])
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = self.in_word[data]
        begins = inside[1:] & ~inside[:-1]
        finishes = begins ^ inside[1:] ^ inside[:-1]
        cut = bounds[(bounds > 0) & (bounds < n)]
        cut = cut[inside[cut] & inside[cut + 1]]
        begins[cut] = finishes[cut] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
        words = Words(starts, starts, ends, np.searchsorted(starts, bounds), sums)
        words.hashes = words.span_hashes(starts, ends)
        return words


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    Yields (first row, end row, bytes, bounds of each text in them).  NULL is
    an empty text; a text longer than the limit is a run of its own.
    """
    column = pc.fill_null(column.cast(pa.string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", dtype=np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def sums_by_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each text's bytes."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def with_text_results(docs: DataFrame, compute: Callable[..., dict], fields: str, keep: list[str] | None = None,
                      text: str = "text", beside: tuple[str, ...] = ()) -> DataFrame:
    """Add columns computed from whole texts, in one pass without a shuffle.

    ``compute`` gets the text column of an Arrow batch and returns one array or
    list per field of the DDL string ``fields``.  ``keep`` names the columns to
    carry along (default: all).  A carried column named like a result gives way.
    ``beside`` names further columns that ``compute`` gets after the texts.
    """
    added = T._parse_datatype_string(fields)
    names = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    schema = T.StructType([docs.schema[c] for c in names] + added.fields)
    types = [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches):
        for batch in batches:
            found = compute(*(batch.column(batch.schema.get_field_index(c)) for c in (text, *beside)))
            new = [pa.array(found[f], type=t) for f, t in zip(added.names, types, strict=True)]
            old = [batch.column(batch.schema.get_field_index(c)) for c in names]
            yield pa.RecordBatch.from_arrays(old + new, names=names + added.names)
            del batch, found, new, old
            pa.default_memory_pool().release_unused()

    return docs.select(*dict.fromkeys([*names, text, *beside])).mapInArrow(run, schema)


def joined(parts: list[dict]) -> dict:
    """Concatenate the arrays of several slices, field by field."""
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]} if parts else {}
