"""How text filters interact: what each removes, and what it would remove in any other order.

Texts are measured by a byte transducer: a table gives, for the state before a
byte and the byte itself, what happens there (a word begins, a character
starts, it is a capital or a symbol).  Whether the machine is inside a word
depends on the last byte alone, so all steps of a slice are looked up at once.
The words found go into a hash table that compares their bytes.
"""

from __future__ import annotations

import math
from itertools import combinations, permutations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursecast.llm.spans import SpanTable
from coursecast.llm.storage import stored
from coursecast.llm.words import WHITE_SPACE, joined, sums_by_text, text_slices, with_text_results

SYMBOLS = b"#$%&*|"
IN_WORD, BEGINS, CHARACTER, CAPITAL, SYMBOL = (1 << k for k in range(5))


def _transitions() -> np.ndarray:
    """Events by state (0: between words, 1: in a word) and byte; IN_WORD is the next state."""
    table = np.zeros((2, 256), dtype=np.uint8)
    byte = np.arange(256)
    in_word = ~np.isin(byte, list(WHITE_SPACE))
    for state in (0, 1):
        table[state] |= np.where(in_word, IN_WORD, 0).astype(np.uint8)
        table[state, (byte & 0xC0) != 0x80] |= CHARACTER
        table[state, 65:91] |= CAPITAL
        table[state, list(SYMBOLS)] |= SYMBOL
    table[0, in_word] |= BEGINS
    return table


TRANSITIONS = _transitions()
_FIELDS = ("n_words", "n_distinct_words", "n_characters", "n_capitals", "n_symbols")


def _events(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """What happens at every byte; each text starts between words."""
    state = np.zeros(len(data), dtype=np.uint8)
    state[1:] = TRANSITIONS[0, data[:-1]] & IN_WORD
    state[bounds[:-1][np.diff(bounds) > 0]] = 0
    return TRANSITIONS[state, data]


def _spans(events: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(events & BEGINS)
    left = np.ones(len(events) + 1, dtype=bool)
    left[:-1] = (events & IN_WORD) == 0
    left[bounds] = True
    gaps = np.flatnonzero(left)
    return starts, gaps[np.searchsorted(gaps, starts, "right")]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts laid end to end start and end."""
    return _spans(_events(data, bounds), bounds)


def count_texts(texts) -> dict[str, np.ndarray]:
    parts = []
    for _, _, data, bounds in text_slices(texts):
        events = _events(data, bounds)
        starts, ends = _spans(events, bounds)
        first = np.searchsorted(starts, bounds)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        distinct = SpanTable(data, starts, ends, owner).distinct
        parts.append({"n_words": np.diff(first), "n_distinct_words": np.bincount(owner[distinct], minlength=len(bounds) - 1),
                      "n_characters": sums_by_text((events & CHARACTER) > 0, bounds),
                      "n_capitals": sums_by_text((events & CAPITAL) > 0, bounds),
                      "n_symbols": sums_by_text((events & SYMBOL) > 0, bounds)})
    return joined(parts) or {f: [] for f in _FIELDS}


def measure_texts(docs: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add words, distinct words, characters, capitals (A-Z) and symbols of every text; a NULL text has none.

    Columns of these names already there are replaced.
    """
    return with_text_results(docs, count_texts, ", ".join(f"{f} bigint" for f in _FIELDS), keep, text)


def mark_later_copies(rows: DataFrame, digest: str, key: str, flag: str) -> DataFrame:
    """Add ``flag``: another row with the same ``digest`` has a smaller ``key``.

    Rows sharing both, and rows with a NULL key, are not copies of each other.
    Each group shrinks to its smallest key before the shuffle, and the rows are
    then matched on digest and key together, so a large group is spread out.
    """
    first = (rows.where(F.col(key).isNotNull()).groupBy(digest).agg(F.min(key).alias(key)).withColumn("_is_first", F.lit(True)))
    found = rows.join(first, [digest, key], "left")
    return found.withColumn(flag, F.col(key).isNotNull() & F.col("_is_first").isNull()).drop("_is_first")


def audit_filters(spark: SparkSession, rows: DataFrame, failures: dict[str, Column], part: str, good: Column,
                  toxic: Column) -> DataFrame:
    """What every filter does at each place of every order, by ``part`` (NULL counts as the empty string).

    ``failures`` maps a one-letter filter name to the condition under which a row
    fails it; NULL is no failure.  The result has a row for each part, order of
    all filters and step: rows ``kept`` after the step, ``removed`` in it,
    ``redundant`` (failing, but gone already), ``unique_fails`` (failing this
    filter only), removed rows that are ``good`` or ``toxic``, and ``shapley``,
    the filter's removed rows added up over all orders.  The rows are counted
    once by what they fail, so orders cost nothing per row.  Orders grow as the
    factorial of the filters: meant for up to seven.
    """
    names = list(failures)
    mask = sum((F.when(F.coalesce(failed, F.lit(False)), 1 << k).otherwise(0) for k, failed in enumerate(failures.values())), F.lit(0))
    counts = (rows.select(F.coalesce(F.col(part), F.lit("")).alias("part"), mask.alias("_fails"), good.alias("_good"), toxic.alias("_toxic"))
              .groupBy("part", "_fails").agg(F.count("*").alias("_n"), F.count_if("_good").alias("_n_good"),
                                             F.count_if("_toxic").alias("_n_toxic")))
    cases = []  # every filter after every set of others, and in how many orders that happens
    for k in range(len(names)):
        others = [j for j in range(len(names)) if j != k]
        for size in range(len(names)):
            orders = math.factorial(size) * math.factorial(len(names) - 1 - size)
            cases += [(1 << k, sum(1 << j for j in chosen), orders) for chosen in combinations(others, size)]
    cases = F.array(*[F.struct(F.lit(f).alias("_filter"), F.lit(s).alias("_earlier"), F.lit(w).alias("_orders")) for f, s, w in cases])
    fails, earlier, this = F.col("_fails"), F.col("_earlier"), F.col("_filter")
    gone, failing = fails.bitwiseAND(earlier) != 0, fails.bitwiseAND(this) != 0

    def total(condition: Column, of: str = "_n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    by_case = counts.select("*", F.inline(cases)).groupBy("part", "_filter", "_earlier", "_orders").agg(
        total(~gone & ~failing).alias("kept"), total(~gone & failing).alias("removed"),
        total(gone & failing).alias("redundant"), total(fails == this).alias("unique_fails"),
        total(~gone & failing, "_n_good").alias("good_lost"), total(~gone & failing, "_n_toxic").alias("toxic_lost"))
    # At most 2 ** (filters - 1) rows for each part and filter.
    by_case = by_case.withColumn("shapley", F.sum(F.col("removed") * F.col("_orders")).over(Window.partitionBy("part", "_filter")))
    steps = [("".join(names[k] for k in order), step + 1, 1 << order[step], sum(1 << k for k in order[:step]))
             for order in permutations(range(len(names))) for step in range(len(names))]
    steps = spark.createDataFrame(steps, "filter_order string, step int, _filter int, _earlier int")
    return by_case.join(F.broadcast(steps), ["_filter", "_earlier"]).select(  # 600 rows for five filters
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def measured_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, part: str = "source", key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Part, measures, ``later_copy`` and the labels ``quality`` and ``toxic`` of every document, without its text.

    A document labelled more than once takes the highest value of each label.
    """
    named = docs.select(F.col(key).alias("_key"), F.col(part).alias("part"), F.coalesce(text, F.lit("")).alias("_text"))
    digested = named.withColumn("_digest", F.unhex(F.sha2(F.col("_text").cast("binary"), 256)))
    measured = stored(spark, measure_texts(digested, ["_key", "part", "_digest"], "_text"), "text-measures")
    marked = mark_later_copies(measured, "_digest", "_key", "later_copy")
    labelled = labels.groupBy(F.col(key).alias("_labelled")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return marked.join(labelled, F.col("_key") == F.col("_labelled"), "left").drop("_key", "_digest", "_labelled")
