"""Packing of documents into training sequences of a fixed length.

Best-fit with conflicts: open sequences are ordered by the room left in them and
carry bitmaps of the sources and duplicate clusters they hold.  A document goes
to the sequence with the least room that still takes it and shares no bit with
it; the search moves on to roomier ones until it finds one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from coursecast.llm.words import WordReader, mix, text_slices

GROUP_ROWS, GROUP_BYTES = 4096, 64 << 20  # documents packed together, and their text
_READER = WordReader(lower=True)


@dataclass
class Piece:
    """A stretch of a document's words that must stay in one sequence; ``size`` counts an end mark."""

    row: int
    first: int
    size: int
    conflicts: int


def best_fit(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Sequences of at most ``capacity`` whose pieces have no conflict bit in common."""
    open_bins: list[tuple[int, int]] = []  # room left and number, in order
    held: list[int] = []
    bins: list[list[Piece]] = []
    for piece in pieces:
        at = bisect_left(open_bins, (piece.size, 0))
        while at < len(open_bins) and held[open_bins[at][1]] & piece.conflicts:
            at += 1
        if at < len(open_bins):
            room, number = open_bins.pop(at)
        else:
            room, number = capacity, len(bins)
            bins.append([])
            held.append(0)
        bins[number].append(piece)
        held[number] |= piece.conflicts
        if room > piece.size:
            insort(open_bins, (room - piece.size, number))
    return bins


def conflict_bits(*columns: list) -> list[int]:
    """A bitmap per row with a bit for each value it has in common with another row; NULL has none."""
    bits, used = [0] * (len(columns[0]) if columns else 0), 0
    for column in columns:
        shared = [v for v, n in Counter(column).items() if n > 1 and v is not None]
        bit = {v: 1 << used + k for k, v in enumerate(shared)}
        used += len(bit)
        bits = [b | bit.get(v, 0) for b, v in zip(bits, column, strict=True)]
    return bits


def pack_documents(docs: DataFrame, capacity: int = 1024, key: str = "doc_id", text: str = "text", source: str = "source",
                   cluster: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens (words, and an end mark per piece).

    Returns a row per piece: ``sequence_id``, ``position`` in it, the document's
    key, the number of the ``piece`` in its document, ``n_tokens`` and its
    ``text``.  Documents over the capacity are cut into full pieces and a rest.
    No sequence holds two documents of one source, with the same words or with
    the same value in the column ``cluster``, if given; NULL is no cluster.  NULL
    and empty texts are a piece of one end mark.  Documents are dealt into groups
    by hash and packed largest first, so the result depends on them alone.
    """
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    groups = max(rows // GROUP_ROWS, size // GROUP_BYTES) + 1
    name = docs.schema[key]
    schema = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("position", T.IntegerType()),
                           T.StructField(key, name.dataType), T.StructField("piece", T.IntegerType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("text", T.StringType())])
    arrow = to_arrow_schema(schema)

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        texts = table["_text"].combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        starts, ends, clusters = [], [], []
        for _, _, data, bounds in text_slices(texts):
            words = _READER.read(data, bounds)
            inner = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * mix(inner.astype(np.uint64) + np.uint64(1)))])
            same = (sums[words.first[1:]] - sums[words.first[:-1]]).tolist()
            for k, (low, high) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                starts.append(words.starts[low:high] - bounds[k])
                ends.append(words.ends[low:high] - bounds[k])
                clusters.append((high - low, same[k]) if high > low else None)
        bits = conflict_bits(table["_source"].to_pylist(), clusters, table["_cluster"].to_pylist())
        room = capacity - 1
        pieces = [Piece(row, first, min(room, len(found) - first) + 1, bits[row])
                  for row, found in enumerate(starts) for first in range(0, max(1, len(found)), room)]
        keys = table["_key"].to_pylist()
        pieces.sort(key=lambda p: (-p.size, keys[p.row] is None, keys[p.row] or 0, p.first))
        group = table["_group"][0].as_py()
        rows = []
        for number, held in enumerate(best_fit(pieces, capacity)):
            for position, piece in enumerate(held):
                data, last = (texts[piece.row].as_py() or "").encode(), piece.first + piece.size - 2
                cut = data[starts[piece.row][piece.first]:ends[piece.row][last]].decode() if piece.size > 1 else ""
                rows.append((group << 32 | number, position, keys[piece.row], piece.first // room, piece.size, cut))
        return pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

    dealt = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(source).alias("_source"),
                        (F.lit(None) if cluster is None else F.col(cluster)).cast("string").alias("_cluster"),
                        F.pmod(F.xxhash64(key, text), F.lit(groups)).alias("_group"))
    return dealt.groupBy("_group").applyInArrow(pack, schema)

