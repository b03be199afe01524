"""Model inputs: the leakage-free training table, a reproducible holdout split and
the feature encoding (standardized numerics followed by one-hot blocks).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "CourseID"
NUMERIC_FEATURES = ["CoursePrice", "CourseDuration", "CourseRating", "CourseLevelEncoded",
                    "AvgTeacherRating", "AvgExperience"]
CATEGORICAL_FEATURES = ["CourseCategory", "CourseType", "CourseLevel", "PriceBand",
                        "DurationBucket", "RatingTier"]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
TARGETS = ["EnrollmentCount", "CourseRevenue"]

# A missing category is its own level; this stand-in sorts after every real
# level, so the NULL slot comes last in each one-hot block.
NULL_LEVEL = "\uffff"
NULL_LEVEL_NAME = "None"


def model_training_data(facts: DataFrame) -> DataFrame:
    """Key, the twelve features and both targets; rows with a NULL numeric feature are left out."""
    complete = None
    for c in NUMERIC_FEATURES:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    return facts.where(complete).select(KEY, *FEATURES, *TARGETS)


def holdout_split(df: DataFrame, key: str = KEY, test_fraction: float = 0.2, seed: int = 42,
                  bucket_bits: int = 10) -> DataFrame:
    """(key, is_test) with exactly ceil(test_fraction * n) test rows.

    Rows are ordered by a seeded 64-bit hash of the key (ties by key), and the
    first ceil(test_fraction * n) are the test part: the choice depends only on
    the seed and the key values.  The global rank is computed without a
    single-partition sort: rows fall into 2**bucket_bits hash-range buckets, a
    small per-bucket count gives each bucket's offset, and rows are numbered
    only within their bucket.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    rows = df.select(key, h.alias("_h")).withColumn("_bucket", F.shiftright(F.col("_h"), 64 - bucket_bits))
    counts = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most 2**bucket_bits rows: a bounded, unpartitioned window and a broadcast.
    offsets = (counts
               .withColumn("_offset", F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n"))
               .withColumn("_total", F.sum("_n").over(Window.partitionBy(F.lit(1)))))
    ranked = rows.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy("_h", key)))
    cut = F.ceil(F.col("_total").cast("double") * F.lit(test_fraction))
    return (ranked.join(F.broadcast(offsets.select("_bucket", "_offset", "_total")), "_bucket")
            .select(key, ((F.col("_offset") + F.col("_rn")) <= cut).alias("is_test")))


def _sql_double(v: float) -> str:
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def encoder_stages(train: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES,
                   categorical: Sequence[str] = CATEGORICAL_FEATURES) -> list:
    """Unfitted encoding stages with the numeric scaling already measured on ``train``.

    Numerics are centred and divided by their population standard deviation
    (scale 1 for a constant column).  Categoricals get one slot per training
    level in code-point order, NULL as a last level of its own; levels never
    seen in training encode as all zeros (the indexer's extra "unseen" slot is
    the one the encoder drops).
    """
    stats = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(numeric)],
                      *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(numeric)]
                      ).first()
    parts = []
    for i, c in enumerate(numeric):
        mean = stats[f"m{i}"] if stats[f"m{i}"] is not None else 0.0
        sd = stats[f"s{i}"]
        scale = sd if sd is not None and sd > 0 and math.isfinite(sd) else 1.0
        parts.append(f"(CAST(`{c}` AS DOUBLE) - {_sql_double(mean)}) / {_sql_double(scale)} AS `{c}__z`")
    for c in categorical:
        parts.append(f"COALESCE(CAST(`{c}` AS STRING), '{NULL_LEVEL}') AS `{c}__lvl`")
    prep = SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")
    indexer = StringIndexer(inputCols=[f"{c}__lvl" for c in categorical],
                            outputCols=[f"{c}__idx" for c in categorical],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical],
                           outputCols=[f"{c}__ohe" for c in categorical],
                           dropLast=True, handleInvalid="error")
    assembler = VectorAssembler(inputCols=[f"{c}__z" for c in numeric] + [f"{c}__ohe" for c in categorical],
                                outputCol="features")
    return [prep, indexer, onehot, assembler]


def fit_encoder(train: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES,
                categorical: Sequence[str] = CATEGORICAL_FEATURES) -> PipelineModel:
    return Pipeline(stages=encoder_stages(train, numeric, categorical)).fit(train)


def slot_names(encoder: PipelineModel, numeric: Sequence[str] = NUMERIC_FEATURES,
               categorical: Sequence[str] = CATEGORICAL_FEATURES) -> list[str]:
    """Names of the vector slots: numeric names, then ``column_level`` per one-hot slot."""
    indexer = next(s for s in encoder.stages if s.__class__.__name__ == "StringIndexerModel")
    names = list(numeric)
    for c, labels in zip(categorical, indexer.labelsArray):
        names += [f"{c}_{NULL_LEVEL_NAME if lv == NULL_LEVEL else lv}" for lv in labels]
    return names


def encoded_columns() -> list[str]:
    """Helper columns the encoding stages add (dropped after scoring)."""
    cols = [f"{c}__z" for c in NUMERIC_FEATURES]
    for c in CATEGORICAL_FEATURES:
        cols += [f"{c}__lvl", f"{c}__idx", f"{c}__ohe"]
    return cols + ["features"]


def encoded_feature_matrix(training: DataFrame, key: str = KEY) -> DataFrame:
    """Long form (key, slot, feature_name, value) of the design matrix fitted on all rows."""
    encoder = fit_encoder(training)
    names = slot_names(encoder)
    name_map = F.array(*[F.lit(n) for n in names])
    vectors = encoder.transform(training).select(key, vector_to_array("features").alias("v"))
    return (vectors.select(key, F.posexplode("v").alias("slot", "value"))
            .select(key, F.col("slot").cast("long").alias("slot"),
                    F.element_at(name_map, F.col("slot") + 1).alias("feature_name"), "value"))
