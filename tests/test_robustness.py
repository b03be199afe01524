"""Results that must not depend on partitioning, on one odd row, or on yesterday's files."""

import math
import os
import subprocess
import sys

import numpy as np
from pyspark.sql import functions as F

from coursecast.functions.numbers import parse_number_text, truncate_toward_zero
from coursecast.operators.models import in_fixed_order, make_estimator
from coursecast.plans import queries
from coursecast.sources.files import content_mark


def test_only_plain_numbers_are_numbers(spark):
    texts = ["12d", "5f", "0x1p3", "inf", "NaN", "1,200", "", None, " 75.5 ", "1.2e+02", "-.5", "7."]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r[0] for r in rows.orderBy("i").select(parse_number_text(F.col("t"))).collect()]
    assert found == [0] * 8 + [75.5, 120, -0.5, 7]


def test_one_absurd_value_leaves_the_others_alone(spark):
    rows = spark.createDataFrame([(3.9,), (-3.9,), (1e300,)], "v double")
    assert [r[0] for r in rows.select(truncate_toward_zero(F.col("v"))).collect()] == [3, -3, None]


def test_tree_fits_ignore_partitioning(spark):
    from pyspark.ml.feature import VectorAssembler

    rng = np.random.default_rng(0)
    rows = [(f"k{i}", float(a), float(b), float(a * b + c)) for i, (a, b, c) in enumerate(rng.random((300, 3)))]
    table = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        spark.createDataFrame(rows, "CourseID string, a double, b double, y double"))

    def predicted(given):
        ordered = in_fixed_order(given, "RandomForest", "CourseID")
        fitted = make_estimator("RandomForest", ordered, "y").fit(ordered)
        return {r["CourseID"]: r["prediction"] for r in fitted.transform(table).select("CourseID", "prediction").collect()}

    assert predicted(table.repartition(3)) == predicted(table.orderBy(F.desc("a")).repartition(7))


def test_facts_follow_changed_files(spark, small_dir, tmp_path):
    for name in ("courses", "teachers", "enrollments"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    before, mark = queries.facts(spark, str(tmp_path)).agg(F.sum("EnrollmentCount")).first()[0], content_mark(spark, str(tmp_path))
    more = spark.read.parquet(f"{small_dir}/enrollments.parquet").limit(500)
    more.write.mode("append").parquet(str(tmp_path / "enrollments.parquet"))
    assert content_mark(spark, str(tmp_path)) != mark
    assert queries.facts(spark, str(tmp_path)).agg(F.sum("EnrollmentCount")).first()[0] > before


def test_work_folder_on_a_plain_install(tmp_path):
    code = ("from coursecast.session import build_session, new_work_dir\n"
            "spark = build_session('local[1]')\npath = new_work_dir(spark, 'x')\n"
            "spark.range(3).write.parquet(path)\nassert spark.read.parquet(path).count() == 3")
    env = {**os.environ, "TMPDIR": str(tmp_path)}
    assert subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, timeout=120).returncode == 0


def test_report_shares_are_of_all_rows(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/enrollments.parquet")
    found = {r["check_name"]: r for r in queries.enrollment_quality_report(spark, small_dir).collect()}
    nulls = rows.where("CourseID is null").count()
    assert found["null_course"]["failing"] == nulls and math.isclose(found["null_course"]["share"], nulls / rows.count())
