"""Near-duplicate detection with SimHash fingerprints and bit-sliced comparison.

Fingerprints that differ in two bits agree on two of their four quarters, so
comparing within the groups that share two quarters finds every link.  A group is
stored as 64 bit planes; the distances of many pairs are counted at once with
bitwise carry-save adders, and blocks whose pairs are all too far apart are
dropped on the way.  Groups too crowded for that are dealt anew by fingerprints
one bit away: two texts within two bits share such a midpoint.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.components import connected_components
from coursecast.llm.storage import stored
from coursecast.llm.words import with_text_results

SEED = 42
CROWDED = 1024  # fingerprints in a group from which on it is dealt anew
_HALVES = list(combinations(range(4), 2))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, dtype=np.int64)
    for low in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[low:low + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add ``_print``, the fingerprint as a signed 64-bit number."""
    def run(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"_print": np.array([fingerprint(t.as_py(), shingle) for t in texts], dtype=np.uint64).view(np.int64)}

    return with_text_results(docs, run, "_print bigint", keep, text)


def close_pairs(prints: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs in the same group within ``radius`` bits (at most 2).

    ``group`` must be sorted.  The array is compared with itself shifted by 1,
    2, ... places; in each bit plane 64 pairs share a machine word.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    at, shift = np.arange(len(prints)), 1
    while True:
        at = at[at + shift < len(prints)]
        at = at[group[at] == group[at + shift]]
        if not len(at):
            break
        near = within_radius(prints[at] ^ prints[at + shift], radius)
        found.append((at[near], at[near] + shift))
        shift += 1
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def within_radius(differences: np.ndarray, radius: int) -> np.ndarray:
    """Which 64-bit values have at most ``radius`` (0 to 2) ones, counted on bit planes."""
    size = len(differences)
    blocks = -(-size // 64)
    padded = np.full(blocks * 64, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[:size] = differences
    planes = vertical(padded)
    live = np.arange(blocks)
    ones, twos, far = (np.zeros(blocks, dtype=np.uint64) for _ in range(3))
    everything = np.uint64(0xFFFFFFFFFFFFFFFF)
    for first in range(0, 64, 16):
        for plane in planes[first:first + 16]:
            carry = ones & plane
            ones ^= plane
            far |= twos & carry
            twos ^= carry
        over = far | {0: ones | twos, 1: twos, 2: ones & twos}[radius]
        near = over != everything
        live, ones, twos, far, planes = live[near], ones[near], twos[near], far[near], planes[:, near]
    over = far | {0: ones | twos, 1: twos, 2: ones & twos}[radius]
    result = np.zeros((blocks, 64), dtype=bool)
    result[live] = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
    return result.ravel()[:size]


def vertical(values: np.ndarray) -> np.ndarray:
    """64 bit planes of 64-bit values, 64 values to a word: blocks of 64 x 64 bits transposed by halves."""
    block = values.reshape(-1, 64).T.copy()
    width, mask = 32, 0x00000000FFFFFFFF
    while width:
        at = np.array([k for k in range(64) if not k & width])
        low, high = block[at], block[at + width]
        move = ((low >> np.uint64(width)) ^ high) & np.uint64(mask)
        block[at + width] = high ^ move
        block[at] = low ^ (move << np.uint64(width))
        width >>= 1
        mask ^= (mask << width) & 0xFFFFFFFFFFFFFFFF
    return block


def _spanning_links(prints: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to the smallest one it reaches through the pairs."""
    low = np.arange(len(prints))
    while True:
        before = low.copy()
        np.minimum.at(low, left, low[right])
        np.minimum.at(low, right, low[left])
        low = low[low]
        if (before == low).all():
            break
    moved = np.flatnonzero(low != np.arange(len(prints)))
    return prints[moved], prints[low[moved]]


def _compare(radius: int):
    """Links within each group of a partition sorted by group; a group never spans two pieces."""
    def run(batches):
        rest = pd.DataFrame({"_group": np.zeros(0, np.int64), "_print": np.zeros(0, np.int64)})
        for batch in batches:
            rows = pd.concat([rest, batch.to_pandas()], ignore_index=True)
            if not len(rows):
                continue
            open_group = rows["_group"].to_numpy() == rows["_group"].iloc[-1]
            rest, rows = rows[open_group], rows[~open_group]
            yield links(rows)
        yield links(rest)

    def links(rows: pd.DataFrame) -> pa.RecordBatch:
        prints = rows["_print"].to_numpy().view(np.uint64)
        left, right = close_pairs(prints, rows["_group"].to_numpy(), radius)
        a, b = _spanning_links(np.arange(len(prints)), left, right)
        return pa.RecordBatch.from_arrays([pa.array(prints[a].view(np.int64)), pa.array(prints[b].view(np.int64))], names=["a", "b"])

    return run


def linked_prints(spark: SparkSession, prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``radius`` bits into their classes.

    ``prints`` has one column, ``_print``, without repeats.
    """
    quarter = [F.col("_print").bitwiseAND(F.lit((0xFFFF << 16 * k) - (1 << 64 if k == 3 else 0))) for k in range(4)]
    halves = [F.xxhash64(F.lit(k), quarter[a], quarter[b]) for k, (a, b) in enumerate(_HALVES)]
    dealt = stored(spark, prints.select("_print", F.explode(F.array(*halves)).alias("_group")), "print-groups")
    crowded = stored(spark, dealt.groupBy("_group").count().where(F.col("count") > CROWDED).select("_group"), "crowded-groups")
    calm = dealt.join(crowded, "_group", "left_anti")
    moved = [F.col("_print").bitwiseXOR(F.lit(0 if k < 0 else (1 << k) - (1 << 64 if k == 63 else 0)).cast("bigint")) for k in range(-1, 64)]
    anew = (dealt.join(crowded, "_group", "left_semi").select("_print").distinct()
            .select("_print", F.explode(F.array(*moved)).alias("_group")))
    groups = calm.select("_group", "_print").union(anew.select("_group", "_print"))
    return (groups.repartition("_group").sortWithinPartitions("_group", "_print")
            .mapInArrow(_compare(radius), "a bigint, b bigint"))


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, shingle: int = 3, radius: int = 2, key: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """Key, ``fingerprint`` (16 hex digits) and ``component_id`` of every text.

    Texts whose fingerprints differ in at most ``radius`` bits are linked; the
    component is named by the smallest key that links reach.  Texts without
    words have fingerprint zero and link like any other.  A row with a NULL key
    keeps its row and names no component; repeated rows stay.
    """
    records = stored(spark, fingerprints(docs, shingle, [key], text), "fingerprints")
    nodes = stored(spark, records.groupBy("_print").agg(F.min(key).alias("_first")), "distinct-fingerprints")
    labels = connected_components(spark, linked_prints(spark, nodes.select("_print"), radius))
    named = nodes.join(labels, nodes["_print"] == labels["node"], "left").select(
        "_print", "_first", F.coalesce("label", "_print").alias("_label"))
    firsts = named.groupBy("_label").agg(F.min("_first").alias("component_id"))
    classes = stored(spark, named.join(firsts, "_label").select("_print", "component_id"), "fingerprint-classes")
    return records.join(classes, "_print").select(
        key, F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id")
