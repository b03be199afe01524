"""Quality classifier: a generalised additive model with pairwise interactions.

The log odds are a sum of lookup tables, one per feature and a few per pair of
features.  Shallow trees are boosted in turn, feature by feature, and added into
the tables, so scoring a text is binning its features and adding table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.sampling import bounded_sample
from coursecast.llm.words import WordReader, joined, mix, sums_by_text, text_slices, with_text_results

_READER = WordReader(lower=True)
_BYTE = np.arange(256)
_CLASSES = {
    "upper": (_BYTE >= 65) & (_BYTE <= 90), "digit": (_BYTE >= 48) & (_BYTE <= 57), "newline": _BYTE == 10,
    "symbol": np.isin(_BYTE, list(b"#*$%&<>@^~=_{}[]\\/")), "bar": _BYTE == ord("|"), "exclaim": np.isin(_BYTE, list(b"!?")),
    "stop": np.isin(_BYTE, list(b".,;:")), "beyond_ascii": _BYTE >= 128,
}
FEATURES = [*_CLASSES, "log_words", "word_length", "short_words", "new_words", "new_triples"]


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """The features of each text; NULL and empty texts get zeros."""
    parts = []
    for _, _, data, bounds in text_slices(texts):
        words = _READER.read(data, bounds)
        size, count, owner = np.maximum(1, np.diff(bounds)), words.counts, words.owner
        some = np.maximum(1, count)
        out = {name: sums_by_text(flag[data], bounds) / size for name, flag in _CLASSES.items()}
        length = words.ends - words.starts
        salt = mix(owner.astype(np.uint64) + np.uint64(1))
        triples = words.hashes[2:] + np.uint64(3) * words.hashes[1:-1] + np.uint64(7) * words.hashes[:-2]
        within = owner[2:] == owner[:-2]
        out |= {
            "log_words": np.log1p(count), "word_length": np.bincount(owner, length, len(count)) / some,
            "short_words": np.bincount(owner, length <= 3, len(count)) / some,
            "new_words": _distinct(words.hashes ^ salt, owner, len(count)) / some,
            "new_triples": _distinct(triples[within] ^ salt[2:][within], owner[2:][within], len(count)) / np.maximum(1, count - 2)}
        parts.append(out)
    return joined(parts) or {name: np.zeros(0) for name in FEATURES}


def _distinct(keys: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    _, first = np.unique(keys, return_index=True)
    return np.bincount(owner[first], minlength=texts)


@dataclass
class AdditiveModel:
    """Bin edges by feature, lookup tables by feature and by pair of features."""

    edges: list[np.ndarray]
    start: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.array([np.searchsorted(e, c, "right") for e, c in zip(self.edges, rows.T, strict=True)])

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        bins = self.bins(rows)
        total = np.full(len(rows), self.start)
        for table, at in zip(self.single, bins, strict=True):
            total += table[at]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return total

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(rows), -30, 30)))


def _leaf(gradient, weight):
    return gradient / (weight + 1.0)


def _gain(gradient, weight):
    return gradient ** 2 / (weight + 1.0)


def _best_split(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain of the best cut of a row of bins and the first bin after it."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    if len(g) < 2:
        return 0.0, 0
    gains = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1]) - _gain(g[-1], w[-1])
    at = int(np.argmax(gains))
    return float(gains[at]), at + 1


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values by bin of a small regression tree over one binned feature."""
    gain, cut = _best_split(gradient, weight) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and cell values of the best tree that cuts one feature, then the other on each side."""
    best_gain, best = 0.0, np.zeros_like(gradient)
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        for cut in range(1, len(g)):
            sides = [(g[:cut].sum(0), w[:cut].sum(0)), (g[cut:].sum(0), w[cut:].sum(0))]
            gain = sum(_best_split(*side)[0] + _gain(side[0].sum(), side[1].sum()) for side in sides)
            if gain > best_gain:
                cells = np.concatenate([np.tile(_tree(*side, 1), (n, 1)) for side, n in zip(sides, (cut, len(g) - cut), strict=True)])
                best_gain, best = gain, cells.T if turned else cells
    return best_gain, best


def fit_additive(rows: np.ndarray, labels: np.ndarray, n_bins: int = 24, rounds: int = 60, pair_rounds: int = 10,
                 n_pairs: int = 3, rate: float = 0.2) -> AdditiveModel:
    """Boost the tables on feature rows with 0/1 labels."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in rows.T]
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    bins = model.bins(rows)
    total = np.full(len(rows), model.start)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for at, table in zip(bins, model.single, strict=True):
            gradient, weight = residual()
            step = rate * _tree(np.bincount(at, gradient, len(table)), np.bincount(at, weight, len(table)), 2)
            table += step
            total += step[at]

    def cells(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.single[a]), len(model.single[b])
        at = bins[a] * shape[1] + bins[b]
        return tuple(np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in residual())

    ranked = sorted(combinations(range(len(edges)), 2), key=lambda ab: -_pair_tree(*cells(*ab))[0])[:n_pairs]
    model.pairs = {(a, b): np.zeros((len(model.single[a]), len(model.single[b]))) for a, b in ranked}
    for _ in range(pair_rounds):
        for (a, b), table in model.pairs.items():
            step = rate * _pair_tree(*cells(a, b))[1]
            table += step
            total += step[bins[a], bins[b]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
                rows_per_label: int = 8000) -> AdditiveModel:
    """Fit on at most ``rows_per_label`` labelled texts of each class.

    Only their features reach the driver.  The classes are sampled apart, so
    the share of good texts among all labels is counted and put back.
    """
    known = labels.select(F.col(key), F.col(label).cast("int").alias("_label")).where(F.col("_label").isin(0, 1))
    shares = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    chosen = bounded_sample(known, "_label", F.col(key), rows_per_label).select(key, "_label")
    sample = docs.select(key, text).join(F.broadcast(chosen), key)  # bounded by rows_per_label
    found = with_text_results(sample, text_features, ", ".join(f"{f} double" for f in FEATURES), ["_label"], text).toPandas()
    found = found.sort_values([*FEATURES, "_label"])
    target = found["_label"].to_numpy(dtype=float)
    model = fit_additive(found[FEATURES].to_numpy(), target)
    if 0 < target.sum() < len(target) and len(shares) == 2:
        model.start += float(np.log(shares[1] / shares[0]) - np.log(target.sum() / (len(target) - target.sum())))
    return model


def score_quality(spark: SparkSession, docs: DataFrame, model: AdditiveModel, threshold: float = 0.7,
                  keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted``, 1 from ``threshold`` on.

    NULL and empty texts are scored as texts without words.  Columns of these
    names already there are replaced.
    """
    shared = spark.sparkContext.broadcast(model)  # a few thousand numbers

    def run(texts: pa.Array) -> dict[str, np.ndarray]:
        found = text_features(texts)
        score = shared.value.score(np.array([found[f] for f in FEATURES]).T.reshape(len(texts), len(FEATURES)))
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    return with_text_results(docs, run, "score double, predicted int", keep, text)
