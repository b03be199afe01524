"""Benchmark passages in training text, found with an FM-index per training shard.

Each shard of documents gets its own index: the Burrows-Wheeler transform of its
words in a wavelet matrix.  Test phrases are searched backwards, all phrases at
once, and their occurrences are located through sampled suffix positions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.storage import stored
from coursecast.llm.words import WordReader, text_slices, with_text_results

WINDOW = 13
BLOCK_BYTES = 8 << 20  # benchmark text in one block
BLOCKS_HELD = 8  # blocks that a task holds in memory
SEARCHED = 1 << 16  # phrases searched at a time
_READER = WordReader(separators=bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80)), lower=True)


class WaveletMatrix:
    """Ranks of any symbol in a sequence, in one bit row per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.ones, self.zeros, self.bits = [], [], max(1, int(alphabet - 1).bit_length())
        for bit in range(self.bits - 1, -1, -1):
            row = (symbols >> bit) & 1
            before = np.zeros(len(row) + 1, dtype=np.int32)
            np.cumsum(row, out=before[1:])
            self.ones.append(before)
            self.zeros.append(len(row) - int(before[-1]))
            symbols = np.concatenate([symbols[row == 0], symbols[row == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end."""
        starts = np.zeros_like(ends)
        for ones, zeros, bit in zip(self.ones, self.zeros, range(self.bits - 1, -1, -1), strict=True):
            one = ((symbols >> bit) & 1).astype(bool)
            starts = np.where(one, zeros + ones[starts], starts - ones[starts])
            ends = np.where(one, zeros + ones[ends], ends - ones[ends])
        return ends - starts


class FMIndex:
    """Index of a sequence of symbols from 1 up; 0 is a border that no phrase crosses.

    Borders count as different symbols in text order, so suffixes compare no
    further than the next border.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int, every: int = 8):
        text = np.append(symbols, 0).astype(np.int64)
        size, borders, step = len(text), text == 0, 1
        rank = np.where(borders, np.cumsum(borders) - 1, text + int(borders.sum()))
        while True:
            key = rank * (size + alphabet) + np.roll(rank, -step)
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(key[order[1:]] != key[order[:-1]])])
            rank = np.empty(size, dtype=np.int64)
            rank[order] = new
            if new[-1] == size - 1:
                break
            step *= 2
        self.last = text[order - 1]
        self.tree = WaveletMatrix(self.last, alphabet)
        self.less = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet))])
        self.sampled = (order % every == 0) | (self.last == 0)  # stepping back never crosses a border
        self.before = np.concatenate([[0], np.cumsum(self.sampled)])
        self.places = order[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of phrases, given as rows of symbols padded on the right."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), len(self.last), dtype=np.int64)
        for back in range(phrases.shape[1]):
            live = np.flatnonzero((lengths > back) & (low < high))
            symbol = phrases[live, lengths[live] - 1 - back]
            for bound in (low, high):
                bound[live] = self.less[symbol] + self.tree.rank(symbol, bound[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            symbol = self.last[rows[walking]]
            rows[walking] = self.less[symbol] + self.tree.rank(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.places[self.before[rows]] + steps


def _read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, end to end, and the number of words in each text."""
    read = [(words.hashes, words.counts) for words in (_READER.read(data, bounds) for _, _, data, bounds in text_slices(texts))]
    return (np.concatenate([np.zeros(0, np.uint64), *(hashes for hashes, _ in read)]),
            np.concatenate([np.zeros(0, np.int64), *(counts for _, counts in read)]))


@dataclass
class TestPhrases:
    """Distinct windows of benchmark items, as places in one row of word numbers, and the items of each."""

    vocabulary: np.ndarray
    maybe: np.ndarray
    symbols: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    names: list[str]
    items: np.ndarray
    first_item: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[str, str]], window: int = WINDOW) -> TestPhrases:
        hashes, sizes = _read(pa.array([text for _, text in items], pa.string()))
        vocabulary = np.unique(hashes)
        symbols = np.append(np.searchsorted(vocabulary, hashes) + 1, np.zeros(window)).astype(np.int32)
        windows = np.where(sizes > 0, np.maximum(1, sizes - window + 1), 0)
        owner = np.repeat(np.arange(len(sizes)), windows)
        places = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(windows) + windows, windows) + np.arange(len(owner))
        lengths = np.minimum(sizes, window)[owner]
        phrase, first = _same_rows(_rows(symbols, places, lengths, window))
        uses = np.unique(phrase * max(1, len(sizes)) + owner)  # each item once a phrase
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[vocabulary >> np.uint64(44)] = True
        return cls(vocabulary, maybe, symbols, places[first].astype(np.int32), lengths[first].astype(np.int8), [name for name, _ in items],
                   (uses % max(1, len(sizes))).astype(np.int32),
                   np.searchsorted(uses // max(1, len(sizes)), np.arange(len(first) + 1)).astype(np.int32))

    def items_of(self, phrase: int) -> list[str]:
        return [self.names[k] for k in self.items[self.first_item[phrase]:self.first_item[phrase + 1]]]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers from 1 up; 0 for words that no phrase has."""
        number = np.zeros(len(hashes), dtype=np.int32)
        likely = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        if len(self.vocabulary):
            at = np.minimum(np.searchsorted(self.vocabulary, hashes[likely]), len(self.vocabulary) - 1)
            number[likely] = np.where(self.vocabulary[at] == hashes[likely], at + 1, 0)
        return number

    def occurrences(self, hashes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Every place where a phrase occurs in texts of ``counts`` words, as (text, first word, end word, phrase)."""
        if not len(hashes) or not len(self.places):
            return
        # No phrase crosses the end of a text or a word outside its vocabulary, nor
        # fits a stretch shorter than the shortest phrase; the rest is indexed.
        number, first = self.numbers(hashes), np.concatenate([[0], np.cumsum(counts)])
        border = np.zeros(len(number) + 1, dtype=bool)
        border[first] = True
        known = number > 0
        opens = np.flatnonzero(known & (border[:-1] | ~np.concatenate([[False], known[:-1]])))
        closes = np.flatnonzero(known & (border[1:] | ~np.concatenate([known[1:], [False]]))) + 1
        enough = closes - opens >= int(self.lengths.min())
        opens, sizes = opens[enough], (closes - opens)[enough]
        if not len(opens):
            return
        room = sizes + 1
        inner = np.arange(int(room.sum())) - np.repeat(np.cumsum(room) - room, room)
        at = np.repeat(opens, room) + inner
        symbols = np.where(inner < np.repeat(sizes, room), number[np.minimum(at, len(number) - 1)], 0)
        doc_of = np.repeat(np.searchsorted(first, opens, "right") - 1, room)
        place_of = at - first[doc_of]
        index = FMIndex(symbols, len(self.vocabulary) + 1)
        for start in range(0, len(self.places), SEARCHED):
            part = slice(start, start + SEARCHED)
            lengths = self.lengths[part].astype(np.int64)
            low, high = index.search(_rows(self.symbols, self.places[part], lengths, int(lengths.max())), lengths)
            many = np.maximum(0, high - low)
            phrase = np.repeat(np.arange(len(many)), many)
            found = index.locate(np.repeat(low - np.cumsum(many) + many, many) + np.arange(int(many.sum())))
            place = place_of[found]
            yield from zip(doc_of[found].tolist(), place.tolist(), (place + lengths[phrase]).tolist(), (phrase + start).tolist(), strict=True)


def _rows(symbols: np.ndarray, places: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """The words from each place on, one phrase a row, padded with 0."""
    step = np.arange(width)
    return np.where(step < lengths[:, None], symbols[places[:, None] + step], 0)


def _same_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each row, the same for equal ones, and a row with each number."""
    order = np.lexsort(rows.T)
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[order[1:]] != rows[order[:-1]]).any(axis=1)
    number = np.empty(len(rows), dtype=np.int64)
    number[order] = np.cumsum(new) - 1
    return number, order[new]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of word spans, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def find_contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                       text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add what each text shares with the benchmark.

    ``n_words``; ``n_hit``, words inside any occurrence of 13 consecutive words
    of an item (or of all words of a shorter one); ``n_items`` and
    ``items_sha256`` for the items found; ``removal_spans``, the merged word
    spans to cut out (``start:end``, comma-joined); ``contaminated``, true if a
    twentieth of the words or more are hit.  NULL and empty texts have no words,
    and items without words match nothing.  Columns of these names already there
    are replaced.  The benchmark is searched in blocks of bounded size, ``BLOCKS_HELD``
    of them in one pass over the texts; a larger one takes further passes, each
    of which starts from what the one before it stored.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    keep = docs.columns if keep is None else keep

    def phrases(block: int) -> Broadcast:
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        return spark.sparkContext.broadcast(TestPhrases.build([tuple(r) for r in part.collect()]))  # about three times the block

    found = docs.withColumns({"_spans": F.lit(""), "_items": F.array().cast("array<string>")})
    for block in range(0, blocks, BLOCKS_HELD):
        last = block + BLOCKS_HELD >= blocks
        found = _search(found, [phrases(k) for k in range(block, min(blocks, block + BLOCKS_HELD))], keep, text, last)
        if not last:
            found = stored(spark, found, "benchmark-finds")
    return found


def _search(docs: DataFrame, shared: list[Broadcast], keep: list[str], text: str, last: bool) -> DataFrame:
    """Add the finds of some blocks of the benchmark to those of earlier ones; the last pass sums them up."""
    def run(texts: pa.Array, earlier_spans: pa.Array, earlier_items: pa.Array) -> dict[str, list]:
        hashes, counts = _read(texts)
        spans = [{tuple(map(int, s.split(":"))) for s in known.split(",") if s} for known in earlier_spans.to_pylist()]
        items = [set(known) for known in earlier_items.to_pylist()]
        for block in shared:
            for doc, start, end, phrase in block.value.occurrences(hashes, counts):
                spans[doc].add((start, end))
                items[doc].update(block.value.items_of(phrase))
        rows = []
        for n, places, names in zip(counts.tolist(), spans, map(sorted, items), strict=True):
            union = merged(places)
            written = ",".join(f"{a}:{b}" for a, b in union)
            hit = sum(b - a for a, b in union)
            rows.append((n, hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), written, hit > 0 and 20 * hit >= n)
                        if last else (written, names))
        return dict(zip(fields, zip(*rows, strict=True) if rows else [[]] * len(fields), strict=True))

    types = ({"n_words": "bigint", "n_hit": "bigint", "n_items": "bigint", "items_sha256": "string", "removal_spans": "string",
              "contaminated": "boolean"} if last else {"_spans": "string", "_items": "array<string>"})
    fields = list(types)
    return with_text_results(docs, run, ", ".join(f"{k} {v}" for k, v in types.items()),
                             keep if last else list(dict.fromkeys([*keep, text])), text, ("_spans", "_items"))
