"""Fill-in-the-middle examples: texts cut at token boundaries and put in a new order.

The token boundaries of a batch of texts are a compressed set of positions with
cumulative counts.  Cutting after the k-th token of a text is then one select:
find the container by its count, then the position inside it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.llm.words import joined, text_slices, with_text_results

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPAN = 1 << 16  # positions that one container covers


class ArrayContainer:
    """Few members: their places, in order."""

    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.places[ranks]

    def rank(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.places, places, "left")


class RunContainer:
    """Members in few unbroken runs: the first place of each run and the members before it."""

    def __init__(self, places: np.ndarray, firsts: np.ndarray):
        self.starts, self.before = places[firsts].astype(np.uint16), firsts.astype(np.uint16)
        self.count = len(places)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, "right") - 1
        return self.starts[run].astype(np.int64) + ranks - self.before[run]

    def rank(self, places: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.starts, places, "right") - 1
        upto = np.append(self.before, self.count).astype(np.int64)
        inside = upto[run] + places - self.starts[run].astype(np.int64)
        return np.where(run < 0, 0, np.minimum(inside, upto[run + 1]))


class BitmapContainer:
    """Many scattered members: a bit for each place and the members before each block of 64."""

    def __init__(self, places: np.ndarray):
        bits = np.zeros(SPAN, dtype=np.uint8)
        bits[places] = 1
        self.bits = np.packbits(bits, bitorder="little")
        self.before = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))])

    def _block(self, blocks: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.bits.reshape(-1, 8)[blocks], axis=1, bitorder="little")

    def select(self, ranks: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.before, ranks, "right") - 1
        upto = np.cumsum(self._block(block), axis=1, dtype=np.int64)
        return block * 64 + np.argmax(upto > (ranks - self.before[block])[:, None], axis=1)

    def rank(self, places: np.ndarray) -> np.ndarray:
        earlier = np.arange(64) < (places % 64)[:, None]
        return self.before[places // 64] + (self._block(places // 64) * earlier).sum(axis=1, dtype=np.int64)


def _container(places: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
    """The smallest form: 2 bytes a member, 4 bytes a run, or 8 KB of bits."""
    firsts = np.flatnonzero(np.concatenate([[True], np.diff(places) != 1]))
    if 4 * len(firsts) < min(2 * len(places), SPAN // 8):
        return RunContainer(places, firsts)
    return ArrayContainer(places) if 2 * len(places) <= SPAN // 8 else BitmapContainer(places)


@dataclass
class BoundarySet:
    """An ordered set of positions that answers ``select`` and ``rank``."""

    high: np.ndarray
    containers: list
    before: np.ndarray

    @classmethod
    def of(cls, positions: np.ndarray) -> BoundarySet:
        """``positions``: distinct, in rising order."""
        high, firsts = np.unique(positions // SPAN, return_index=True)
        before = np.append(firsts, len(positions))
        return cls(high, [_container(positions[a:b] % SPAN) for a, b in zip(before[:-1], before[1:], strict=True)], before)

    def __len__(self) -> int:
        return int(self.before[-1])

    def _each(self, at: np.ndarray):
        order = np.argsort(at, kind="stable")
        cuts = np.flatnonzero(np.diff(at[order])) + 1
        return [(int(at[part[0]]), part) for part in np.split(order, cuts) if len(part)]

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members with ``ranks`` smaller members before them."""
        out = np.empty(len(ranks), dtype=np.int64)
        for k, part in self._each(np.searchsorted(self.before, ranks, "right") - 1):
            out[part] = self.high[k] * SPAN + self.containers[k].select(ranks[part] - self.before[k])
        return out

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """How many members are smaller than each position."""
        at = np.searchsorted(self.high, positions // SPAN, "left")
        out = self.before[at].astype(np.int64)
        held = np.append(self.high, -1)[at] == positions // SPAN
        for k, part in self._each(np.where(held, at, -1)):
            if k >= 0:
                out[part] += self.containers[k].rank(positions[part] % SPAN)
        return out


def token_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte positions where a token begins: a run of A-Z and a-z, or any other single character."""
    letter = np.zeros(256, dtype=bool)
    letter[65:91] = letter[97:123] = True
    inside = letter[data]
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(inside[1:] & inside[:-1])
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(starts)


def cut_offsets(texts, first_draw, second_draw) -> dict[str, np.ndarray]:
    """Tokens of each text and where two draws cut it, in characters."""
    draws = [np.asarray(d).astype(np.int64) for d in (first_draw, second_draw)]
    parts = []
    for low, high, data, bounds in text_slices(texts):
        tokens = BoundarySet.of(token_starts(data, bounds))
        before = tokens.rank(bounds)
        n = np.diff(before)
        characters = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=characters[1:])
        ends = []
        for after in np.sort([d[low:high] % (n + 1) for d in draws], axis=0):
            cut = bounds[1:].copy()
            inner = after < n
            cut[inner] = tokens.select((before[:-1] + after)[inner])
            ends.append(characters[cut] - characters[bounds[:-1]])
        parts.append({"n_tokens": n, "prefix_chars": ends[0], "middle_chars": ends[1] - ends[0]})
    return joined(parts) or {"n_tokens": [], "prefix_chars": [], "middle_chars": []}


def _draw(key: Column, seed: str, group: int) -> Column:
    """The ``group``-th 32 bits of a hash of the key, unsigned."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None,
                   seed: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Turn texts into fill-in-the-middle examples.

    Adds ``n_tokens``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``:

    - ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    - ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
    - ``plain``: the text as it is, with NULL lengths.  ``plain_percent`` of the
      texts, all empty ones, and those that hold one of the three marks.

    Cuts fall between tokens and depend only on ``seed``, the key and the text,
    so a rerun gives the same examples.  A NULL text counts as empty and a NULL
    key as an empty one.  Carried columns (``keep``, default all) named like a
    result give way to it.
    """
    added = ["n_tokens", "prefix_chars", "middle_chars", "form", "output"]
    names = [c for c in (docs.columns if keep is None else keep) if c not in added]
    whole = F.coalesce(F.col(text), F.lit(""))
    drawn = docs.select(*names, whole.alias("_whole"),
                        *[_draw(F.col(key), seed, k).alias(f"_draw{k}") for k in range(4)])
    cut = with_text_results(drawn, cut_offsets, "n_tokens bigint, prefix_chars bigint, middle_chars bigint",
                            [*names, "_whole", "_draw2", "_draw3"], "_whole", ("_draw0", "_draw1"))
    whole = F.col("_whole")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= whole.contains(mark)
    form = (F.when((whole == "") | marked | (F.col("_draw2") % 100 >= 100 - plain_percent), "plain")
            .when(F.col("_draw3") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    one, start, size = F.lit(1), F.col("prefix_chars").cast("int"), F.col("middle_chars").cast("int")
    prefix, middle = whole.substr(one, start), whole.substr(start + 1, size)
    suffix = whole.substr(start + size + 1, F.length(whole))
    output = (F.when(F.col("form") == "plain", whole)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    cut_up = F.col("form") != "plain"
    return (cut.withColumn("form", form).withColumn("output", output)
            .select(*names, "n_tokens", "form", F.when(cut_up, F.col("prefix_chars")).alias("prefix_chars"),
                    F.when(cut_up, F.col("middle_chars")).alias("middle_chars"), "output"))


def original_text(output: Column, form: Column) -> Column:
    """The text that an example was made from, put together from its parts."""
    def part(text: Column, mark: str, place: int) -> Column:
        return F.split_part(text, F.lit(mark), F.lit(place))

    body, middle = part(output, MIDDLE, 1), part(output, MIDDLE, 2)
    prefix_first = F.concat(part(part(body, SUFFIX, 1), PREFIX, 2), middle, part(body, SUFFIX, 2))
    suffix_first = F.concat(part(body, PREFIX, 2), middle, part(part(body, PREFIX, 1), SUFFIX, 2))
    return F.when(form == "plain", output).when(form == "psm", prefix_first).otherwise(suffix_first)
