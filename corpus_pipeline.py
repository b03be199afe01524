"""Turn raw documents into packed training sequences, one operator per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm import contamination, language, near_duplicates, packing, personal_data
from coursecast.llm.storage import stored


def _apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` under names that no operator uses, and the new name of each column."""
    names = {c: f"_document_{k}" for k, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _back(found: DataFrame, names: dict[str, str]) -> DataFrame:
    return found.select(*[F.col(new).alias(old) for old, new in names.items()])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language at all: NULL, empty and letterless texts.

    Where no document is labelled, there is no language to learn and all texts with a letter stay.
    """
    model = language.fit_languages(docs)
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    apart, names = _apart(docs)
    found = language.identify_languages(spark, apart, model, text=names["text"])
    return _back(found.where(F.col("lang_pred") != language.UNDETERMINED), names)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest id.

    Rows are told apart by their place in the input and not by their id: of
    repeated rows the first stays, different texts that share an id both stay,
    and a row without an id gives way to one that has it.  NULL texts are copies
    of each other, and of texts without words.
    """
    placed = docs.withColumn("_row", F.monotonically_increasing_id())
    ranked = placed.select(F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("_place"), "text")
    classes = near_duplicates.near_duplicate_classes(spark, ranked, key="_place")
    copies = stored(spark, classes.where("_place <> component_id").select("_place._row"), "near-copies")
    return placed.join(copies, "_row", "left_anti").select(*docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text.

    The decision is on the whole document: a long one may keep a passage that is less than that.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    apart, names = _apart(docs)
    found = contamination.find_contamination(spark, apart, benchmark, text=names["text"])
    return _back(found.where(~F.col("contaminated")), names)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a placeholder in place of all personal data, and correct the length."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 1,024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("personal data masking", mask_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage reads what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
