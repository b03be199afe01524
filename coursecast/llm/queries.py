"""Named jobs over the text tables: each applies one operator to a whole table.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds ``documents``,
``labels`` and ``benchmark`` as Parquet.  Rows whose key falls into the held-out
fold teach nothing, so the results show how well a model does on unseen texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm import contamination, fill_in_middle, filter_audit, language, language_model, near_duplicates, packing
from coursecast.llm import personal_data, quality_model, repetition, sharding, token_files, toxicity
from coursecast.llm.storage import stored
from coursecast.session import new_work_dir, output_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _fold(folds: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def _with_fold(docs: DataFrame, folds: int, held_out: int = 0) -> DataFrame:
    return docs.withColumn("held_out", F.coalesce(_fold(folds) == held_out, F.lit(False)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every text."""
    docs = _with_fold(_documents(spark, data_dir), 5)
    model = language.fit_languages(docs.where(~F.col("held_out")))
    return language.identify_languages(spark, docs, model, ["doc_id", "held_out"])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, near-duplicates kept apart."""
    docs = _documents(spark, data_dir).withColumn("_row", F.xxhash64("doc_id", "text"))  # tells rows with a NULL or repeated id apart
    classes = near_duplicates.near_duplicate_classes(spark, docs, key="_row")
    wordless = F.col("fingerprint") == "0" * 16
    clusters = classes.where(~wordless).groupBy("_row").agg(F.min("component_id").alias("_cluster"))
    return packing.pack_documents(docs.join(clusters, "_row", "left"), cluster="_cluster")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every text."""
    return personal_data.report_personal_data(_documents(spark, data_dir), ["doc_id"])


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every text under a language model of nine tenths of them."""
    docs = _with_fold(_documents(spark, data_dir), 10).withColumn("_teaches", ~F.col("held_out"))
    return language_model.score_texts(spark, docs, "_teaches", ["doc_id", "held_out"])


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and repetition counts of every text, and whether it is worth keeping."""
    return repetition.judge_repetition(_documents(spark, data_dir), ["doc_id"])


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """All documents spread over shards of nearly equal size, through virtual slots.

    Each run starts from the slot map that the one before it left and moves only what new sizes ask for.
    """
    records = stored(spark, sharding.measured_records(_documents(spark, data_dir)), "records")
    loads = sharding.slot_loads(records)
    placed = sharding.kept_map(spark, {slot: size for slot, (size, _) in loads.items()}, shards, output_dir(spark, "slot-map", data_dir))
    return sharding.assign_shards(spark, records, placed, loads).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every text is toxic."""
    docs = _with_fold(_documents(spark, data_dir), 5)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(_fold(5) != 0)
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), labels)
    return toxicity.score_toxicity(spark, docs, model, ["doc_id", "held_out"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every text."""
    return near_duplicates.near_duplicate_classes(spark, _documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every text is of good quality."""
    docs = _with_fold(_documents(spark, data_dir), 4, 2)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(_fold(4) != 2)
    model = quality_model.fit_quality(docs.select("doc_id", "text"), labels)
    return quality_model.score_quality(spark, docs, model, keep=["doc_id", "held_out"])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every text shares with the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contamination.find_contamination(spark, _documents(spark, data_dir), benchmark, ["doc_id"])


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every text was turned into a fill-in-the-middle example, with checksums of the example and of the text rebuilt from it."""
    examples = fill_in_middle.fill_in_middle(_documents(spark, data_dir), keep=["doc_id"])
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return examples.select("doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
                           F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                           F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order.

    A: under 200 words.  B: under half of the words distinct.  C: over 2 %
    capitals.  D: a symbol of ``#$%&*|``.  E: a copy of a text with a smaller id.
    """
    docs = filter_audit.measured_documents(spark, _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
    failures = {"A": F.col("n_words") < 200, "B": 100 * F.col("n_distinct_words") < 50 * F.col("n_words"),
                "C": 100 * F.col("n_capitals") > 2 * F.col("n_characters"), "D": F.col("n_symbols") > 0, "E": F.col("later_copy")}
    return filter_audit.audit_filters(spark, docs, failures, "part", F.col("quality") == 1, F.col("toxic") == 1)


def token_id_checksums(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token ids in the order of their ids, read them back, and report place, size and checksum of each.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    path = new_work_dir(spark, "token-ids")
    token_files.write_token_file(spark, _documents(spark, data_dir), path,
                                 tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)
    return token_files.read_token_file(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
