"""Texts as token ids, stored compactly in key order.

A token file is a Parquet table with a row for each chunk of whole documents.
The ids of a chunk are cut into blocks of fixed size; a block is turned on its
side, so that all lowest bytes (or bits) come first, then the next ones, and
every such plane is compressed with zstandard.  High planes hardly vary and
shrink to almost nothing.  The other columns are the index: which documents a
chunk holds, how many ids each has and come before the chunk, and how long
every compressed plane is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from coursecast.llm.filter_audit import word_spans
from coursecast.llm.spans import SpanTable
from coursecast.llm.words import text_slices


def pack_block(ids: np.ndarray, unit: str = "byte") -> list[bytes]:
    """The compressed planes of a block, lowest first: 4 of bytes or 32 of bits."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if unit == "bit":
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little").reshape(32, -1), axis=1)
    compressor = zstandard.ZstdCompressor(level=3)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def unpack_block(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    reader = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(reader.decompress(plane), dtype=np.uint8) for plane in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1)[:, :n], axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


SLICE_BYTES = 4 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTERS = (LOWER >= 97) & (LOWER <= 122)
MARKS = np.isin(np.arange(256), list(b".,;:!?"))


class WordEncoder:
    """Encodes texts word by word and remembers the ids of up to ``limit`` words, then starts afresh.

    That gives the ids of the whole text for tokenizers that split at white
    space and drop it, and between a letter and one of ``MARKS`` after it.
    Where the tokenizer itself lower-cases, so does the lookup.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 1_000_000):
        self.tokenizer, self.limit = tokenizer, limit
        self.lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
        self.special = [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 20, dtype=np.uint32)
        self.ends = np.zeros(1 << 18, dtype=np.int64)  # ids up to and with each word; word 0 has none

    def _learn(self, words: list[bytes]) -> None:
        found = self.tokenizer.encode([w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
        before, n = len(self.places) + 1, len(words)
        start = self.ends[before - 1]
        ends = start + np.cumsum(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=n))
        self.ends = _with_room(self.ends, before + n)
        self.ends[before:before + n] = ends
        self.ids = _with_room(self.ids, int(ends[-1]))
        self.ids[start:ends[-1]] = found.ids
        self.places.update(zip(words, range(before, before + n), strict=True))

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of consecutive texts laid end to end, each closed by ``end_id``, and the number of ids of each."""
        for _, _, data, bounds in text_slices(texts, SLICE_BYTES):
            if self.lowers:
                lower = LOWER[data]
                whole = lower.tobytes()
                if not any(token in whole for token in self.special):  # these count as written
                    data = lower
            starts, ends = word_spans(data, bounds)
            inner = np.zeros(len(data) + 1, dtype=bool)
            inner[1:-1] = MARKS[data[1:]] & LETTERS[data[:-1]]
            inner[bounds] = False
            starts, ends = (_with(inner, places) for places in (starts, ends))
            spans = SpanTable(data, starts, ends)
            kinds, whole = spans.distinct, data.tobytes()
            words = [whole[a:b] for a, b in zip(starts[kinds].tolist(), ends[kinds].tolist(), strict=True)]
            if len(self.places) > self.limit:
                self._forget()
            found = [self.places.get(w, 0) for w in words]
            if 0 in found:
                self._learn([w for w, at in zip(words, found, strict=True) if not at])
                found = [at or self.places[w] for w, at in zip(words, found, strict=True)]
            place = np.zeros(len(starts), dtype=np.int64)
            place[kinds] = found
            first = np.searchsorted(starts, bounds)
            place = np.insert(place[spans.first], first[1:], 0)  # an end after the last word of each text
            sizes = np.where(place > 0, self.ends[place] - self.ends[place - 1], 1)
            upto = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.repeat(self.ends[place - 1] - upto[:-1], sizes) + np.arange(upto[-1])]
            ids[upto[1:][place == 0] - 1] = end_id
            yield ids, np.diff(upto[first + np.arange(len(first))])


def _with(flags: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Flagged positions and ``places``, in order."""
    both = flags.copy()
    both[places] = True
    return np.flatnonzero(both)


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    return values if size <= len(values) else np.concatenate([values, np.zeros(max(size, 2 * len(values)) - len(values), values.dtype)])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(Tokenizer.from_str(definition))


def write_token_file(spark: SparkSession, docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id",
                     text: str = "text", unit: str = "byte", block_ids: int = 1 << 16, chunk_ids: int = 1 << 18) -> None:
    """Encode every text, add ``end_id`` to each, and write the ids in ascending order of ``key``.

    ``path`` must be new.  A NULL text is empty and has only the end id.  NULL
    keys come first; documents with equal keys follow each other by text.  The
    tokenizer must drop white space (see ``WordEncoder``).  Documents are dealt
    into ranges of keys, so no task sees more than its range.  A chunk is full
    with the document that brings it to ``chunk_ids``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # a vocabulary of a few MB
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("before", T.LongType()),
                           T.StructField("keys", T.ArrayType(docs.schema[key].dataType)), T.StructField("sizes", T.ArrayType(T.IntegerType())),
                           T.StructField("n_ids", T.LongType()), T.StructField("block_ids", T.IntegerType()),
                           T.StructField("plane_bytes", T.ArrayType(T.IntegerType())),
                           T.StructField("planes", T.BinaryType())])
    arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema.fields])

    def write(batches):
        part, before = TaskContext.get().partitionId(), 0
        keys, sizes, ids, held = [], [], [], 0

        def packed():
            joined = np.concatenate(ids)
            planes = [p for at in range(0, len(joined), block_ids) for p in pack_block(joined[at:at + block_ids], unit)]
            row = {"part": part, "before": before, "keys": keys, "sizes": sizes, "n_ids": len(joined), "block_ids": block_ids,
                   "plane_bytes": [len(p) for p in planes], "planes": b"".join(planes)}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            names, at = batch.column(0).to_pylist(), 0
            for found, counts in _encoder(definition.value).encode(batch.column(1), end_id):
                low = 0
                for count in counts.tolist():
                    keys.append(names[at])
                    sizes.append(count)
                    ids.append(found[low:low + count])
                    low, held, at = low + count, held + count, at + 1
                    if held >= chunk_ids:
                        yield packed()
                        keys, sizes, ids, held, before = [], [], [], 0, before + held
        if keys:
            yield packed()

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
    ordered.mapInArrow(write, schema).write.mode("error").option("compression", "none").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: key, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    chunks = spark.read.parquet(path)
    # One row for each task that wrote the file, so this window and the broadcast stay small.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("_n")).select(
        "part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_part_start"))
    key_type = chunks.schema["keys"].dataType.elementType
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("key", key_type), T.StructField("_start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    types = [to_arrow_type(f.dataType) for f in schema.fields]

    def read(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, keys, sizes, n, block, lengths, planes = (c[row].as_py() for c in batch.columns)
                ids = unpack_chunk(planes, lengths, n, block).tobytes()
                ends = np.cumsum([0, *sizes])
                documents = [ids[4 * a:4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                columns = [part] * len(keys), keys, ends[:-1] + before, sizes, documents
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=schema.names)

    documents = chunks.select("part", "before", "keys", "sizes", "n_ids", "block_ids", "plane_bytes", "planes").mapInArrow(read, schema)
    return documents.join(F.broadcast(parts), "part").select("key", (F.col("_start") + F.col("_part_start")).alias("start"), "n_tokens", "ids")


def unpack_chunk(planes: bytes, lengths: list[int], n: int, block: int) -> np.ndarray:
    """The ``n`` ids of a chunk, cut into blocks of ``block``."""
    blocks = -(-n // block)
    each, ends = len(lengths) // max(1, blocks), np.cumsum([0, *lengths]).tolist()
    parts = [planes[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return np.concatenate([unpack_block(parts[k * each:(k + 1) * each], min(block, n - k * block)) for k in range(blocks)])
