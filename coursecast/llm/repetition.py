"""Text quality by repetition: suffix arrays of words find what a text says twice.

Neighbours in a suffix array share the longest prefixes, so the intervals of its
longest-common-prefix (LCP) array are exactly the maximal repeated passages.  The
union of their spans tells how much of a text is repetition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coursecast.llm.words import WordReader, joined, mix, sums_by_text, text_slices, with_text_results

SYMBOLS = b"#*$%&|<>"
_READER = WordReader()
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def suffix_ranks(symbols: np.ndarray, owner: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, by prefix doubling.

    Suffixes of different texts never tie.  The last ranks are all different.
    """
    size = len(symbols)
    key = mix(symbols ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    new = np.ones(size, dtype=bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    rank = np.empty(size, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0))
    levels, step = [rank], 1
    alone = new & np.append(new[1:], True)
    tied = order[~alone]
    while len(tied):
        after = tied + step
        # Past the end of its text a suffix has no symbol left: it sorts first, shorter ones before longer.
        inside = (after < size) & (owner[np.minimum(after, size - 1)] == owner[tied])
        follow = np.where(inside, rank[np.minimum(after, size - 1)] + size, size - 1 - tied)
        order = np.lexsort((follow, rank[tied]))
        tied, follow, group = tied[order], follow[order], rank[tied][order]
        new_group = np.ones(len(tied), dtype=bool)
        new_group[1:] = group[1:] != group[:-1]
        new = new_group.copy()
        new[1:] |= follow[1:] != follow[:-1]
        place = np.arange(len(tied))
        rank = rank.copy()
        rank[tied] = group + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(new_group, place, 0))
        levels.append(rank)
        step *= 2
        tied = tied[~(new & np.append(new[1:], True))]
    return levels


def longest_repeats(symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest passage from there that its text holds elsewhere too."""
    size = len(symbols)
    if size < 2:
        return np.zeros(size, dtype=np.int64)
    levels = suffix_ranks(symbols, owner)
    order = np.argsort(levels[-1])
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(size - 1, dtype=np.int64)
    live = np.flatnonzero(levels[0][left] == levels[0][right])
    left, right = left[live], right[live]
    for level in range(len(levels) - 1, -1, -1):
        rank = levels[level]
        inside = (left < size) & (right < size)
        same = np.zeros(len(live), dtype=bool)
        same[inside] = rank[left[inside]] == rank[right[inside]]
        shared[live[same]] += 1 << level
        left[same] += 1 << level
        right[same] += 1 << level
    found = np.zeros(size, dtype=np.int64)
    found[order[1:]] = shared
    found[order[:-1]] = np.maximum(found[order[:-1]], shared)
    return found


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Positions inside the union of the repeated passages of ``least`` symbols or more."""
    change = np.zeros(len(lengths) + 1, dtype=np.int64)
    starts = np.flatnonzero(lengths >= least)
    change[starts] += 1
    np.subtract.at(change, starts + lengths[starts], 1)
    return np.cumsum(change[:-1]) > 0


def repeated_lines(data: np.ndarray, bounds: np.ndarray, words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text, counted by text."""
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([bounds[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, breaks, "right") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    ends = np.append(starts[1:] - 1, bounds[-1])
    last = np.append(owner[1:] != owner[:-1], True)
    ends[last] = bounds[owner[last] + 1]
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    key = words.span_hashes(starts[worded], ends[worded]) ^ mix(owner[worded].astype(np.uint64) + np.uint64(1))
    _, first = np.unique(key, return_index=True)
    again = np.ones(len(key), dtype=bool)
    again[first] = False
    return np.bincount(owner[worded][again], minlength=len(bounds) - 1)


def measure(texts: pa.Array, window: int = 5, max_covered: float = 0.1, max_repeat: float = 0.05,
            min_words: int = 10) -> dict[str, np.ndarray]:
    """Counts and verdicts of a column of texts; see ``judge_repetition``."""
    parts = []
    for _, _, data, bounds in text_slices(texts):
        words = _READER.read(data, bounds)
        count, owner = words.counts, words.owner
        repeats = longest_repeats(words.hashes, owner)
        hit = covered(repeats, window)
        repeated = np.bincount(owner[hit], minlength=len(count))
        longest = np.zeros(len(count), dtype=np.int64)
        np.maximum.at(longest, owner[repeats >= window], repeats[repeats >= window])
        # A code point starts at every byte that is no continuation byte.
        in_words = _READER.in_word[data] & ((data & 0xC0) != 0x80)
        failed = (count < min_words) | (100 * repeated > 20 * count)
        parts.append({
            "n_words": count, "word_chars": sums_by_text(in_words, bounds), "n_symbols": sums_by_text(_IS_SYMBOL[data], bounds),
            "n_dup_lines": repeated_lines(data, bounds, words), "n_repeat_words": repeated, "base_failed": failed,
            "kept": ~failed & (repeated <= max_covered * count) & (longest <= max_repeat * count),
            "longest_repeat": longest})
    return joined(parts) or {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                              "base_failed", "kept", "longest_repeat")}


def judge_repetition(docs: DataFrame, keep: list[str] | None = None, text: str = "text", window: int = 5,
                     max_covered: float = 0.1, max_repeat: float = 0.05) -> DataFrame:
    """Add word, symbol and repetition counts and whether the text is worth keeping.

    ``n_repeat_words`` counts the words inside passages of ``window`` words or
    more that the text holds twice.  A text fails with under ten words or more
    than a fifth of them repeated; it is kept if it did not fail, repeats at
    most ``max_covered`` of its words, and no single passage of more than
    ``max_repeat`` of them.  NULL and empty texts have no words and fail.
    Columns of these names already there are replaced.
    """
    fields = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
              "base_failed boolean, kept boolean, longest_repeat bigint")
    return with_text_results(docs, lambda texts: measure(texts, window, max_covered, max_repeat), fields, keep, text)
