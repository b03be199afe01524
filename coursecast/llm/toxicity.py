"""Toxicity from two language models: one of toxic texts, one of ordinary texts.

Both are interpolated Kneser-Ney bigram models built on the same counts, those of
both classes together.  A class has counts of its own only where it uses an
expression more or less often than sampling error explains; everywhere else,
rare expressions included, both models say the same and cancel out.  Counts are
of texts: one that repeats an expression is no further evidence of how its class
writes.  A text's score is the calibrated difference of its two log likelihoods
per word.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.sampling import bounded_sample
from coursecast.llm.words import Words, WordReader, mix, text_slices, with_text_results

DISCOUNT = 0.75  # taken off each shared count in favour of the shorter expression
ERRORS = 4.0  # standard errors by which a class's count must leave the shared one, and by which it is drawn back
ADDED = 0.5  # texts added to each count, divided between the classes as expected
_NOT_LETTERS = bytes(range(0x61)) + bytes(range(0x7B, 0x80))
_READER = WordReader(separators=_NOT_LETTERS, lower=True)
_START = np.uint64(1)


def _contexts(words: Words) -> np.ndarray:
    """The word before each word, a start mark for the first of a text."""
    context = np.empty_like(words.hashes)
    context[1:] = words.hashes[:-1]
    context[words.first[:-1][words.counts > 0]] = _START
    return context


def pair_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + word)


def _evidence(ratios: np.ndarray) -> np.ndarray:
    """Ratios on a scale that tells a few toxic words in a long text from none."""
    return np.sign(ratios) * np.log1p(1000 * np.abs(ratios))


class Lookup:
    """Values by 64-bit key; keys not held get 0."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order].astype(np.float32)
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.keys >> np.uint64(42)] = True

    def __call__(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values, and which keys are held."""
        values, held = np.zeros(len(keys), dtype=np.float32), np.zeros(len(keys), dtype=bool)
        likely = np.flatnonzero(self.maybe[keys >> np.uint64(42)])
        if len(likely) and len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys[likely]), len(self.keys) - 1)
            same = self.keys[at] == keys[likely]
            values[likely[same]] = self.values[at[same]]
            held[likely[same]] = True
        return values, held


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def _excess(expected: Column) -> Column:
    """Toxic texts of an expression beyond the expected share, less the sampling error."""
    beyond = F.col("toxic") - F.col("texts") * expected
    error = ERRORS * F.sqrt(F.col("texts") * expected * (1 - expected))
    return F.signum(beyond) * F.greatest(F.abs(beyond) - error, F.lit(0.0))


def _share(expected: Column) -> Column:
    return (_excess(expected) + (F.col("texts") + ADDED) * expected) / (F.col("texts") + ADDED)


def likelihood_ratios(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log likelihood ratios (toxic over ordinary) of word pairs and of single words.

    ``pairs`` has the number of ``texts`` and of ``toxic`` ones by ``context`` and
    ``word``.  Pairs not returned have the ratio of their word, and words not
    returned have 0.  Without texts of both classes there are no ratios.
    """
    total = pairs.agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"), F.count("*").alias("kinds")).first()
    mixed = 0 < (total["toxic"] or 0) < (total["texts"] or 0)
    prior = F.lit(total["toxic"] / total["texts"] if mixed else 0.5)
    pairs = pairs.where(F.lit(mixed))
    sums = [F.sum(c).alias(c) for c in ("texts", "toxic")]
    words = pairs.groupBy("word").agg(*sums, F.count("*").alias("kinds")).select(
        "word", (_excess(prior) != 0).alias("own"), _share(prior).alias("word_share"), (F.col("kinds") / total["kinds"]).alias("backoff"))
    contexts = pairs.groupBy("context").agg(*sums, F.sum(F.least("texts", F.lit(DISCOUNT))).alias("left")).select(
        "context", _share(prior).alias("context_share"), F.col("texts").alias("after"), "left")
    expected = 1 / (1 + F.exp(-(_logit(F.col("context_share")) + _logit(F.col("word_share")) - _logit(prior))))
    own = (pairs.join(words, "word").join(contexts, "context").withColumn("expected", expected)
           .where(_excess(F.col("expected")) != 0).withColumn("share", _share(F.col("expected"))))

    def likelihood(of: Callable[[Column], Column]) -> Column:
        """P(word | context) in the class that ``of`` takes a share for."""
        seen = F.greatest(F.col("texts") - DISCOUNT, F.lit(0.0)) * of(F.col("share")) / of(F.col("context_share"))
        return (seen + F.col("left") * F.col("backoff") * of(F.col("word_share")) / of(prior)) / F.col("after")

    ratio = F.log(likelihood(lambda share: share) / likelihood(lambda share: 1 - share))
    return (own.select("context", "word", ratio.alias("ratio")),
            words.where("own").select("word", (_logit(F.col("word_share")) - _logit(prior)).alias("ratio")))


@dataclass
class ToxicityModel:
    """Log likelihood ratios (toxic over ordinary) of word pairs and words, and their calibration."""

    pairs: Lookup
    words: Lookup
    weights: np.ndarray

    @classmethod
    def from_ratios(cls, pairs: pd.DataFrame, words: pd.DataFrame) -> ToxicityModel:
        context, second, single = (np.asarray(k, dtype=np.int64).view(np.uint64) for k in (pairs["context"], pairs["word"], words["word"]))
        return cls(Lookup(pair_key(context, second), pairs["ratio"].to_numpy()), Lookup(single, words["ratio"].to_numpy()),
                   np.array([0.0, 1.0]))

    def ratios(self, texts: pa.Array) -> np.ndarray:
        """Log likelihood ratio per word of each text; 0 without words."""
        out = [np.zeros(0)]
        for _, _, data, bounds in text_slices(texts):
            words = _READER.read(data, bounds)
            context = _contexts(words)
            ratio, held = self.pairs(pair_key(context, words.hashes))
            rest = np.flatnonzero(~held)
            ratio[rest] = self.words(words.hashes[rest])[0]
            out.append(np.bincount(words.owner, ratio, len(words.counts)) / np.maximum(1, words.counts))
        return np.concatenate(out)

    def calibrate(self, ratios: np.ndarray, labels: np.ndarray) -> None:
        """Fit a logistic curve from ratio to label by Newton's method; without labels no text counts as toxic."""
        if not len(labels):
            self.weights = np.array([-30.0, 0.0])
            return
        rows, weights = np.stack([np.ones_like(ratios), _evidence(ratios)], 1), np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            gradient = rows.T @ (labels - p) - 1e-3 * weights
            weights += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2), gradient)
        self.weights = weights

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + self.weights[1] * _evidence(self.ratios(texts)), -30, 30)))


def _count_pairs(batches):
    """Number of labelled texts with each word pair, counted within each batch."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for low, high, data, bounds in text_slices(batch.column(0)):
            words = _READER.read(data, bounds)
            bad = np.repeat(toxic[low:high], words.counts)
            found = pd.DataFrame({"text": words.owner, "context": _contexts(words).view(np.int64), "word": words.hashes.view(np.int64),
                                  "texts": 1, "toxic": bad}).drop_duplicates(["text", "context", "word"])
            found = found.drop(columns="text").groupby(["context", "word"], as_index=False).sum()
            yield pa.RecordBatch.from_pandas(found.astype("int64"), preserve_index=False)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
                 rows_per_label: int = 12_000) -> ToxicityModel:
    """Fit on at most ``rows_per_label`` labelled texts of each class; a quarter of them sets the calibration.

    Spark counts the word pairs and compares the classes.  Only expressions that
    one class prefers reach the driver.
    """
    known = labels.select(F.col(key), F.col(label).cast("int").alias("_label")).where(F.col("_label").isin(0, 1))
    chosen = bounded_sample(known, "_label", F.col(key), rows_per_label).select(key, "_label")
    sample = docs.join(F.broadcast(chosen), key)  # bounded by rows_per_label
    held_back = F.pmod(F.xxhash64(key, F.lit(7)), F.lit(4)) == 0
    pairs = (sample.where(~held_back).select(text, "_label").mapInArrow(_count_pairs, "context bigint, word bigint, texts bigint, toxic bigint")
             .groupBy("context", "word").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))).persist()
    model = ToxicityModel.from_ratios(*(ratios.toPandas() for ratios in likelihood_ratios(pairs)))
    pairs.unpersist()
    ratios = with_text_results(sample.where(held_back).select(text, "_label"), lambda texts: {"ratio": model.ratios(texts)},
                               "ratio double", ["_label"], text).toPandas()
    model.calibrate(ratios["ratio"].to_numpy(), ratios["_label"].to_numpy(dtype=float))
    return model


def score_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None,
                   text: str = "text") -> DataFrame:
    """Add ``score``, the probability of a toxic text, and ``predicted``, 1 from a score of 0.5 on.

    NULL, empty and wordless texts speak for neither class and get the score of no evidence.
    Columns of these names already there are replaced.
    """
    shared = spark.sparkContext.broadcast(model)  # bounded by the sample size

    def run(texts: pa.Array) -> dict[str, np.ndarray]:
        score = shared.value.score(texts)
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return with_text_results(docs, run, "score double, predicted int", keep, text)
