"""Language identification by cross-parsing.

Each language is a suffix automaton of sample text.  A text is cut greedily into
the longest phrases that occur in the sample; a text in the sample's language
needs few.  Phrases times log2(sample length), per symbol, estimates the cross
entropy, and the language with the smallest wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.sampling import bounded_sample
from coursecast.llm.words import text_slices, with_text_results

UNDETERMINED = "und"
SEGMENT = 256  # a phrase never crosses a multiple of this many symbols


def _fold_table() -> np.ndarray:
    """UTF-8 bytes as symbols: a-z, one space for all other ASCII, the rest as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[b for b in range(128) if not 97 <= table[b] <= 122]] = 32
    return table


FOLD = _fold_table()


def fold(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of each text, runs of spaces as one."""
    symbols = FOLD[data]
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = (symbols[1:] != 32) | (symbols[:-1] != 32)
    kept_before = np.zeros(len(symbols) + 1, dtype=np.int64)
    np.cumsum(keep, out=kept_before[1:])
    return symbols[keep], kept_before[bounds]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``symbols``."""
    edges, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        state = len(edges)
        edges.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = edges[at][symbol]
            if length[target] != length[at] + 1:
                twin = len(edges)
                edges.append(dict(edges[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = twin
                while at >= 0 and edges[at].get(symbol) == target:
                    edges[at][symbol] = twin
                    at = link[at]
                target = twin
            link[state] = target
        last = state
    return edges


@dataclass
class LanguageModel:
    """Automata of all languages in one transition table.

    An entry is twice the offset of the next state's row, plus 1 where the
    symbol could not extend the phrase and starts a new one.
    """

    names: list[str]
    table: np.ndarray
    roots: np.ndarray
    codes: np.ndarray
    bits: np.ndarray

    @classmethod
    def fit(cls, samples: dict[str, bytes]) -> LanguageModel:
        names = sorted(samples)
        folded = {}
        for name in names:
            data = np.frombuffer(samples[name], dtype=np.uint8)
            folded[name] = fold(data, np.array([0, len(data)]))[0]
        known = np.unique(np.concatenate(list(folded.values()))) if names else np.array([], dtype=np.uint8)
        codes = np.zeros(256, dtype=np.int64)
        codes[known] = np.arange(1, len(known) + 1)
        width, rows, roots = len(known) + 1, [], []
        for name in names:
            edges = suffix_automaton(codes[folded[name]].tolist())
            root = sum(map(len, rows)) * width
            fresh = np.full(width, root * 2 + 1, dtype=np.int64)
            for symbol, target in edges[0].items():
                fresh[symbol] = (root + target * width) * 2 + 1
            table = np.tile(fresh, (len(edges), 1))
            for state, out in enumerate(edges[1:], 1):
                if out:
                    table[state, list(out)] = (root + np.fromiter(out.values(), np.int64, len(out)) * width) * 2
            rows.append(table.astype(np.int32))
            roots.append(root * 2)
        return cls(names, np.concatenate(rows).ravel() if rows else np.zeros(1, np.int32), np.array(roots, np.int32),
                   codes.astype(np.int32)[FOLD], np.array([np.log2(max(2, len(folded[n]))) for n in names]))

    def phrases(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Phrases that each text (column) needs in each language (row)."""
        sizes = np.diff(bounds)
        pieces = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = bounds[owner] + inner * SEGMENT
        lengths = np.minimum(SEGMENT, bounds[owner + 1] - starts)
        order = np.argsort(-lengths, kind="stable")
        starts, owner = starts[order], owner[order]
        alive = np.searchsorted(-lengths[order], -np.arange(SEGMENT), "left")
        state = np.repeat(self.roots[:, None], len(starts), axis=1)
        count = np.zeros_like(state)
        for step in range(SEGMENT):
            n = alive[step]
            if not n:
                break
            now = state[:, :n]
            now = self.table[(now >> 1) + symbols[starts[:n] + step]]
            state[:, :n] = now
            count[:, :n] += now & 1
        return np.array([np.bincount(owner, weights=row, minlength=len(sizes)) for row in count])

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        if not self.names:
            return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
        names, scores = [], []
        coded = self.codes
        for low, high, data, bounds in text_slices(texts):
            symbols, ends = fold(data, bounds)
            entropy = self.phrases(coded[symbols], ends) * self.bits[:, None] / np.maximum(1, np.diff(ends))
            best = np.argmin(entropy, axis=0)
            least = np.min(entropy, axis=0)
            others = entropy.copy()
            others[best, np.arange(len(best))] = np.inf
            second = np.min(others, axis=0)
            score = np.where(np.isinf(second), 1.0, 1 - least / np.maximum(second, 1e-12))
            found = np.array(self.names, dtype=object)[best]
            letters = np.zeros(len(data) + 1, dtype=np.int64)
            np.cumsum((FOLD[data] >= 97) & (FOLD[data] <= 122), out=letters[1:])
            for k in np.flatnonzero(np.diff(letters[bounds]) == 0):
                if not any(c.isalpha() for c in texts[low + int(k)].as_py() or ""):
                    found[k], score[k] = UNDETERMINED, 0.0
            names.append(found)
            scores.append(np.clip(score, 0, 1))
        return {"lang_pred": np.concatenate(names or [[]]), "score": np.concatenate(scores or [[]])}


def fit_languages(docs: DataFrame, label: str = "lang", key: str = "doc_id", text: str = "text",
                  texts_per_language: int = 64, text_bytes: int = 8192, sample_bytes: int = 80_000) -> LanguageModel:
    """Fit on a bounded sample: ``sample_bytes`` of whole texts, shared evenly by the languages.

    At most ``texts_per_language`` texts of a language reach the driver, none
    longer than ``text_bytes``.  A language with longer texts only is learned from
    the first ``text_bytes`` characters of its shortest one.  Rows with a NULL
    label or no text teach nothing; without any, the model knows no language.
    """
    labelled = docs.select(F.col(label).alias("_label"), F.col(key).alias("_key"), F.col(text).alias("_text")).where("_label IS NOT NULL")
    usable = labelled.where(F.octet_length("_text").between(1, text_bytes))
    picked = bounded_sample(usable, "_label", F.col("_key"), texts_per_language).orderBy("_rank").collect()
    missing = {r["_label"] for r in labelled.select("_label").distinct().collect()} - {r["_label"] for r in picked}  # names of languages
    if missing:
        start = F.substring("_text", 1, text_bytes)
        picked += (labelled.where(F.col("_label").isin(sorted(missing)) & (F.octet_length("_text") > 0)).groupBy("_label")
                   .agg(F.min_by(start, F.struct(F.octet_length("_text"), start)).alias("_text")).collect())
    share = sample_bytes // max(1, len({r["_label"] for r in picked}))
    samples: dict[str, bytes] = {}
    for row in picked:
        more = row["_text"].encode() + b" "
        so_far = samples.get(row["_label"], b"")
        if any(c.isalpha() for c in row["_text"]) and (not so_far or len(so_far) + len(more) <= share):
            samples[row["_label"]] = so_far + more
    return LanguageModel.fit(samples)


def identify_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel, keep: list[str] | None = None,
                       text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0: a tie between languages, near 1: far ahead).

    NULL, empty and letterless texts are ``und`` with score 0; ties go to the
    language that sorts first.  A model without languages finds ``und`` only.
    Columns of these names already there are replaced.
    """
    shared = spark.sparkContext.broadcast(model)  # bounded by the sample size
    return with_text_results(docs, lambda texts: shared.value.predict(texts), "lang_pred string, score double", keep, text)
