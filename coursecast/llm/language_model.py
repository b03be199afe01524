"""Bigram language model over the whole corpus, kept as Elias-Fano tries.

The corpus is read once.  Each block of texts lists its distinct word pairs;
every pair goes to the shard of its context, where the counts of all blocks meet
in a trie: a level of contexts, rising pointers, and a level of followers that
are searched relative to their context.  The shard answers each block with a short
code per pair, and the block's texts are scored from those answers.  No
part of the model is ever in one place, so it may grow with the corpus.

A block sends at most ``FANOUT`` lists.  If there are more shards than that, the
lists of ``FANOUT`` blocks are added up first and the sum is split further, and
answers take the same way back.  So the number of lists grows with the corpus,
and not with the number of blocks times that of shards.

The probability of a word after another is (pairs + M * P(word)) / (context + M):
counts smoothed towards the single-word probability P, which is exact.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from coursecast.llm.elias_fano import EliasFano, memory_mapped
from coursecast.llm.storage import stored
from coursecast.llm.words import WordReader, text_slices

PRIOR = 8.0  # M: weight of the single-word probability
ADDED = 0.1  # added to every word count
END = np.uint64(0x51F0_0D5E_ED0F_7E47)  # hash of the end of a text, which also stands before its first word
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 8 << 20
FANOUT = 256
_READER = WordReader(lower=True)

_LISTS = ("_block string, _shard int, words binary, word_counts binary, contexts binary, fanout binary, "
          "followers binary, pair_counts binary")
_BLOCKS = f"{_LISTS}, keys binary, tokens binary, texts binary, common binary"
_ANSWERS = "_block string, _shard int, word_counts binary, pair_codes binary, n_tokens bigint, n_words bigint"
_ANSWER_SCHEMA = pa.schema([("_block", pa.string()), ("_shard", pa.int32()), ("word_counts", pa.binary()),
                            ("pair_codes", pa.binary()), ("n_tokens", pa.int64()), ("n_words", pa.int64())])


def quantised(counts: np.ndarray) -> np.ndarray:
    """Two-byte codes for counts: exact up to 1,024, then in steps of 1 %."""
    large = 1024 + np.round(np.log(np.maximum(counts, 1024) / 1024) / np.log(1.01))
    return np.where(counts <= 1024, counts, large).astype(np.uint16)


def restored(codes: np.ndarray) -> np.ndarray:
    return np.where(codes <= 1024, codes, 1024 * 1.01 ** np.maximum(0, codes.astype(float) - 1024))


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Even split of the range of hashes, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def pair_shards(context: np.ndarray, follower: np.ndarray, common: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each pair: by context, but by follower after one of the ``common`` words."""
    return shard_of(np.where(np.isin(context, common), follower, context), shards)


def tokens_of(column: pa.Array):
    """(rows, token hashes, tokens in each text) of slices of a text column; every text ends with END."""
    for low, high, data, bounds in text_slices(column, BLOCK_BYTES):
        parts, counts = [], []
        for _, _, piece, ends in text_slices(column.slice(low, high - low)):
            words = _READER.read(piece, ends)
            parts.append(np.insert(words.hashes, words.first[1:], END))
            counts.append(words.counts + 1)
        yield slice(low, high), np.concatenate(parts), np.concatenate(counts)


def distinct_pairs(tokens: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (context, word) pairs of numbered tokens, as context * size + word, and the pair of each token."""
    context = np.concatenate([tokens[-1:], tokens[:-1]]).astype(np.int64)  # the last token is an END
    return np.unique(context * size + tokens, return_inverse=True)


class Trie:
    """Contexts and, under each, its followers with quantised counts, all in Elias-Fano levels."""

    def __init__(self, contexts: np.ndarray, followers: np.ndarray, counts: np.ndarray):
        """Pairs must be sorted by context and follower, without repeats; followers below 2**40."""
        new = np.ones(len(contexts), dtype=bool)
        new[1:] = contexts[1:] != contexts[:-1]
        self.contexts = EliasFano(contexts[new])
        self.pointers = EliasFano(np.flatnonzero(new))
        number = np.cumsum(new) - 1
        self.followers = EliasFano(self.pointers.all()[number] << np.uint64(40) | followers)
        self.codes = memory_mapped(quantised(counts))

    def lookup(self, contexts: np.ndarray, fanout: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """Codes of pairs, 0 where unseen: rising contexts with ``fanout`` rising followers each."""
        number, held = self.contexts.successors(contexts)
        pointer = np.repeat(self.pointers.all()[number[held]], fanout[held])
        held = np.repeat(held, fanout)
        codes = np.zeros(len(followers), dtype=np.uint16)
        place, found = self.followers.successors(pointer << np.uint64(40) | followers[held])
        at = np.flatnonzero(held)[found]
        codes[at] = self.codes[place[found]]
        return codes


def _short(hashes: np.ndarray) -> np.ndarray:
    """The 40 leading bits of hashes: enough to tell the followers of one context apart."""
    return hashes >> np.uint64(24)


def _packed(values: np.ndarray, width: int) -> bytes:
    """The ``width`` low bytes of each number, byte by byte and compressed, after their size."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes, width: int) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    columns = np.frombuffer(planes, dtype=np.uint8).reshape(width, -1)
    out = np.zeros((columns.shape[1], 8), dtype=np.uint8)
    out[:, :width] = columns.T
    return out.view("<u8").ravel()


def _pair_order(context: np.ndarray, follower: np.ndarray, common: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs by rising shard, and the shard of each in that order; followers are given by their leading bits."""
    shard = pair_shards(context, follower << np.uint64(24), common, shards)
    order = np.argsort(shard.astype(np.uint16 if shards < 1 << 16 else np.int64), kind="stable")
    return order, shard[order]


def _lists(block: str, words: np.ndarray, word_counts: np.ndarray, context: np.ndarray, follower: np.ndarray, pair_counts: np.ndarray,
           shards: int, common: np.ndarray) -> list[dict]:
    """A row for each shard that holds some of these words and pairs, both given in rising order."""
    word_shard = shard_of(words, shards)
    order, pair_shard = _pair_order(context, follower, common, shards)
    table = []
    for shard in np.union1d(word_shard, pair_shard).tolist():
        own = slice(*np.searchsorted(word_shard, [shard, shard + 1]))
        these = order[slice(*np.searchsorted(pair_shard, [shard, shard + 1]))]
        contexts, fanout = np.unique(context[these], return_counts=True)
        table.append({"_block": block, "_shard": shard, "words": _packed(words[own], 8), "word_counts": _packed(word_counts[own], 6),
                      "contexts": _packed(contexts, 8), "fanout": _packed(fanout, 4), "followers": _packed(follower[these], 5),
                      "pair_counts": _packed(pair_counts[these], 6)})
    return table


def _split_blocks(shards: int, common: np.ndarray):
    """Turn documents into a row per block and shard with its distinct words and pairs, and one with the block's tokens."""
    schema = to_arrow_schema(T._parse_datatype_string(_BLOCKS))

    def run(batches):
        made = 0
        for batch in batches:
            for rows, tokens, counts in tokens_of(batch.column(0)):
                made += 1
                block = f"{TaskContext.get().partitionId()}-{made}"
                teaches = np.repeat(batch.column(1)[rows].to_numpy(zero_copy_only=False), counts)
                words, number = np.unique(tokens, return_inverse=True)
                word_counts = np.bincount(number, teaches, len(words)).astype(np.uint32)
                pairs, pair = distinct_pairs(number, len(words))
                pair_counts = np.bincount(pair, teaches, len(pairs)).astype(np.uint32)
                context, follower = words[pairs // len(words)], words[pairs % len(words)]
                table = _lists(block, words, word_counts, context, _short(follower), pair_counts, shards, common)
                kept = batch.slice(rows.start, rows.stop - rows.start).select(range(2, batch.num_columns))
                table.append({"_block": block, "keys": kept.serialize().to_pybytes(), "tokens": _packed(number, 4),
                              "texts": counts.astype(np.uint32).tobytes(),
                              "common": np.flatnonzero(np.isin(words, common)).astype(np.uint32).tobytes()})
                yield pa.RecordBatch.from_pylist(table, schema=schema)

    return run


@dataclass
class _Sum:
    """The lists of several blocks for one shard, added up; ``word_at`` and ``pair_at`` lead from each list to the sum."""

    words: np.ndarray
    word_counts: np.ndarray
    context: np.ndarray
    follower: np.ndarray
    pair_counts: np.ndarray
    word_at: list[np.ndarray]
    pair_at: list[np.ndarray]
    asked: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list[dict]) -> _Sum:
        def column(name: str, width: int) -> list[np.ndarray]:
            return [_unpacked(r[name], width) for r in rows]

        words, contexts, followers = column("words", 8), column("contexts", 8), column("followers", 5)
        fanout = [f.astype(np.int64) for f in column("fanout", 4)]
        known, word_at = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.bincount(word_at, np.concatenate(column("word_counts", 6)), len(known)).astype(np.int64)
        distinct = np.unique(np.concatenate(contexts))
        number = np.concatenate([np.repeat(np.searchsorted(distinct, c), f) for c, f in zip(contexts, fanout, strict=True)])
        pairs, pair_at = np.unique(number.astype(np.uint64) << np.uint64(40) | np.concatenate(followers), return_inverse=True)
        counts = np.bincount(pair_at, np.concatenate(column("pair_counts", 6)), len(pairs)).astype(np.int64)
        return cls(known, totals, distinct[(pairs >> np.uint64(40)).astype(np.int64)], pairs & np.uint64((1 << 40) - 1), counts,
                   np.split(word_at, np.cumsum([len(w) for w in words])[:-1]), np.split(pair_at, np.cumsum([len(f) for f in followers])[:-1]),
                   list(zip(contexts, fanout, followers, strict=True)))


def _answers(rows: list[dict], word_counts: list[np.ndarray], codes: list[np.ndarray], n_tokens: int = 0, n_words: int = 0) -> pa.Table:
    out = [{"_block": r["_block"], "_shard": r["_shard"], "word_counts": _packed(w, 8), "pair_codes": _packed(c, 2), "n_tokens": 0, "n_words": 0}
           for r, w, c in zip(rows, word_counts, codes, strict=True)]
    out[0] |= {"n_tokens": n_tokens, "n_words": n_words}
    return pa.Table.from_pylist(out, schema=_ANSWER_SCHEMA)


def _answer(table: pa.Table) -> pa.Table:
    """Add up the counts of one shard over all blocks, build its trie, and look up every block's words and pairs."""
    rows = table.to_pylist()
    total = _Sum.of(rows)
    seen = total.pair_counts > 0
    trie = Trie(total.context[seen], total.follower[seen], total.pair_counts[seen])
    return _answers(rows, [total.word_counts[at] for at in total.word_at], [trie.lookup(*asked) for asked in total.asked],
                    int(total.word_counts.sum()), int((total.word_counts > 0).sum()))


def _combine(shards: int, common: np.ndarray):
    """Add up the lists of a group of blocks and split the sum into finer shards, as if the group were one block."""
    schema = to_arrow_schema(T._parse_datatype_string(_LISTS))

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        total = _Sum.of(rows)
        return pa.Table.from_pylist(_lists(rows[0]["_group"], total.words, total.word_counts, total.context, total.follower,
                                           total.pair_counts, shards, common), schema=schema)

    return run


def _hand_back(shards: int, common: np.ndarray):
    """Turn the answers to a group of blocks into answers to each of them."""
    def run(lists: pa.Table, answers: pa.Table) -> pa.Table:
        rows, answers = lists.to_pylist(), sorted(answers.to_pylist(), key=lambda r: r["_shard"])
        total = _Sum.of(rows)
        counts = np.concatenate([_unpacked(r["word_counts"], 8) for r in answers])
        codes = np.empty(len(total.context), dtype=np.uint64)
        codes[_pair_order(total.context, total.follower, common, shards)[0]] = np.concatenate([_unpacked(r["pair_codes"], 2) for r in answers])
        return _answers(rows, [counts[at] for at in total.word_at], [codes[at] for at in total.pair_at])

    return run


def _ask(spark: SparkSession, lists: DataFrame, blocks: int, fanout: int, levels: int, common: np.ndarray) -> tuple[DataFrame, int, int]:
    """The answers to all lists, and the number of tokens and of different words in training."""
    shards, asked = fanout, []
    for _ in range(levels - 1):
        shards, blocks = shards * fanout, blocks // fanout + 1
        group = F.concat_ws("/", "_shard", F.pmod(F.xxhash64("_block"), F.lit(blocks)))
        grouped = lists.withColumn("_group", group)
        asked.append((grouped, shards))
        lists = stored(spark, grouped.groupBy("_group").applyInArrow(_combine(shards, common), _LISTS), "model-lists")
    answers = stored(spark, lists.groupBy("_shard").applyInArrow(_answer, _ANSWERS), "model-answers")
    totals = answers.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    for grouped, shards in reversed(asked):
        back = grouped.groupBy("_group").cogroup(answers.groupBy("_block")).applyInArrow(_hand_back(shards, common), _ANSWERS)
        answers = stored(spark, back, "model-answers")
    return answers, totals[0] or 0, totals[1] or 0


def _score_block(keys: pa.Schema, schema: pa.Schema, n_tokens: int, n_words: int):
    """Score the texts of one block from the answers of all shards."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        answers = sorted(answers.to_pylist(), key=lambda r: r["_shard"])
        tokens = _unpacked(block["tokens"], 4).astype(np.int64)
        by_shard = [_unpacked(r["word_counts"], 8).astype(np.int64) for r in answers]
        counts = np.concatenate(by_shard)
        home = np.repeat([r["_shard"] for r in answers], [len(c) for c in by_shard])
        common = np.zeros(len(counts), dtype=bool)
        common[np.frombuffer(block["common"], dtype=np.uint32)] = True
        pairs, pair = distinct_pairs(tokens, len(counts))
        context, word = pairs // len(counts), pairs % len(counts)
        codes = np.empty(len(pairs), dtype=np.uint64)
        codes[np.argsort(np.where(common[context], home[word], home[context]), kind="stable")] = np.concatenate(
            [_unpacked(r["pair_codes"], 2) for r in answers])
        single = (counts + ADDED) / (n_tokens + ADDED * (n_words + 1))
        smoothed = np.log10((restored(codes) + PRIOR * single[word]) / (counts[context] + PRIOR))
        sizes = np.frombuffer(block["texts"], dtype=np.uint32).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        results = {"n_tokens": sizes, "n_known": np.add.reduceat((counts > 0).astype(np.int64)[tokens], starts),
                   "train_tokens": np.full(len(sizes), n_tokens), "base_score": np.add.reduceat(np.log10(single)[tokens], starts),
                   "score": np.add.reduceat(smoothed[pair], starts)}
        kept = pa.ipc.read_record_batch(pa.py_buffer(block["keys"]), keys)
        return pa.Table.from_arrays([*kept.columns, *(pa.array(v) for v in results.values())], schema=schema)

    return run


def _common_words(docs: DataFrame, key: str, text: str, texts: int = 2000, longest: int = 20_000) -> tuple[np.ndarray, int]:
    """Words of more than a 500th of a bounded sample's tokens, and the bytes of all texts, estimated.

    Both only decide how evenly the work is spread, not its result.
    """
    every = docs.count() // texts + 1
    size = F.coalesce(F.octet_length(text), F.lit(0))
    sample = docs.where(F.pmod(F.xxhash64(key, F.lit(3)), F.lit(every)) == 0).select(
        size.alias("size"), F.when(size <= longest, F.col(text)).alias("text")).limit(4 * texts).toPandas()
    tokens = [t for _, t, _ in tokens_of(pa.array(sample["text"], pa.string()))]
    words, counts = np.unique(np.concatenate([np.array([END]), *tokens]), return_counts=True)
    return words[counts > counts.sum() / 500], int(sample["size"].sum()) * every


def score_texts(spark: SparkSession, docs: DataFrame, teaches: str, keep: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the texts whose boolean column ``teaches`` is true and score all of them.

    Returns the columns ``keep`` with ``n_tokens`` (words and an end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (log10 probability
    by single words) and ``score`` (by the bigram model).  NULL and empty texts
    are a lone end; a NULL in ``teaches`` teaches nothing.  Kept columns named
    like a result give way.
    """
    results = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    added = T._parse_datatype_string(results)
    names = [c for c in keep if c not in added.names]
    kept = T.StructType([docs.schema[c] for c in names])
    common, size = _common_words(docs, key, text)
    shards = size // SHARD_BYTES + 1
    levels = next(n for n in itertools.count(1) if FANOUT ** n >= shards)
    fanout = next(n for n in itertools.count(1) if n ** levels >= shards)
    source = docs.select(F.col(text).alias("_text"), F.coalesce(F.col(teaches), F.lit(False)).cast("int").alias("_teaches"), *names)
    blocks = stored(spark, source.mapInArrow(_split_blocks(fanout, common), _BLOCKS), "text-blocks")
    lists = blocks.where("_shard is not null").drop("keys", "tokens", "texts", "common")
    answers, n_tokens, n_words = _ask(spark, lists, size // BLOCK_BYTES + 1, fanout, levels, common)
    schema = T.StructType(kept.fields + added.fields)
    score = _score_block(to_arrow_schema(kept), to_arrow_schema(schema), n_tokens, n_words)
    texts = blocks.where("_shard is null").select("_block", "keys", "tokens", "texts", "common")
    return texts.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(score, schema)
