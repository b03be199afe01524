"""The corpus pipeline, stage by stage, on documents made up for the test."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_each_decision_takes_effect(spark, tmp_path):
    passage = " ".join(f"exam{k}" for k in range(30))
    story = " ".join(f"tale{k}" for k in range(40))
    rows = [(1, story, "en", "a"), (2, story, "en", "b"), (3, f"intro {passage}", "en", "c"), (4, "12345 !!", "en", "a"), (5, None, None, None),
            (6, "write to ann@example.com about " + " ".join(f"topic{k}" for k in range(20)), "en", "b")]
    docs = spark.createDataFrame([(i, t, lang, s, len(t or "")) for i, t, lang, s in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint").withColumn("score", F.lit("kept"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(9, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert sorted(packed["doc_id"]) == [1, 6]
    assert "[EMAIL]" in packed.set_index("doc_id").loc[6, "text"]


def _write(spark, path, rows, extra=()):
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for name in extra:
        docs = docs.withColumn(name, F.lit("kept"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return spark.read.parquet(f"{path}/documents.parquet")


def test_only_copies_go_when_ids_are_missing_or_repeated(spark, tmp_path):
    story, other, third = (" ".join(f"{w}{k}" for k in range(40)) for w in ("tale", "song", "poem"))
    docs = _write(spark, tmp_path, [(1, story), (2, story), (2, other), (3, third), (3, third), (None, third), (None, other), (None, "lone words")])
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, story), (2, other), (3, third), (0, "lone words")])


def test_stages_leave_columns_named_like_results(spark, tmp_path):
    names = ["lang_pred", "score", "n_words", "n_hit", "contaminated", "removal_spans", "fingerprint", "component_id", "n_email"]
    docs = _write(spark, tmp_path, [(k, f"some plain words {k} " + "of their own " * k) for k in range(4)], names)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        assert found.count() == found.where(" AND ".join(f"{n} = 'kept'" for n in names)).count() > 0


def test_empty_and_unlabelled_tables(spark, tmp_path):
    _write(spark, tmp_path / "empty", [])
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
    plain = _write(spark, tmp_path / "plain", [(1, "words"), (2, "12"), (3, None)]).withColumn("lang", F.lit(None).cast("string"))
    assert [r.doc_id for r in corpus_pipeline.identify_language(spark, plain, "").collect()] == [1]
