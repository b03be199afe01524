"""CSV hand-off, model bundles and scenario pricing on small built rows."""

import math

from pyspark.sql import functions as F

from coursecast.operators import scenarios
from coursecast.sources import files
from coursecast.sources.schemas import COURSE_FACTS


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    # Made-up course names with the characters a CSV writer tends to mangle.
    names = ["plain", "", None, "comma, inside", 'quote " inside', "tab\tinside", "line\nbreak",
             "  padded  ", "emoji 🎓 и ü", "x" * 5000]
    rows = []
    for i, n in enumerate(names):
        rows.append((f"CR{i}", 0.1 + i / 3, None if i == 2 else 1.0 / 3.0, i, 1e-300 * i, 123456789.123456789,
                     -0.0, n, "Paid", None, i, "Low", "Short", "Poor", 4.0, 15.0, None, 1.0 / 7.0))
    df = spark.createDataFrame(rows, COURSE_FACTS)
    path = str(tmp_path / "facts_csv")
    files.write_csv(df, path)
    back = files.read_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_price_grid_endpoints_and_rebanding(spark):
    grid = scenarios.price_grid(spark).orderBy("step").collect()
    assert len(grid) == 30 and grid[0]["price"] == 10.0 and grid[-1]["price"] == 500.0
    assert all(a["price"] < b["price"] for a, b in zip(grid, grid[1:]))
    raw = spark.createDataFrame([(1, "abc", "10", "4", "Data", "Free", "Beginner", "4", "5")],
                                "scenario_id long, CoursePrice string, CourseDuration string, CourseRating string, "
                                "CourseCategory string, CourseType string, CourseLevel string, TeacherRating string, "
                                "YearsOfExperience string")
    built = scenarios.build_scenarios(raw)
    assert built.first()["CoursePrice"] == 0.0 and built.first()["PriceBand"] == "Low"
    swept = scenarios.scenario_price_grid(built, scenarios.price_grid(spark)).orderBy("step").collect()
    assert swept[-1]["PriceBand"] == "High" and swept[0]["PriceBand"] == "Low"
    assert {r["CourseType"] for r in swept} == {"Free"}


def test_price_grid_of_one_small_file_is_dealt_to_many_tasks(spark):
    columns = ["CourseType", "PriceBand"]
    rows = spark.range(0, 400, 1, 1).select(F.col("id").alias("scenario_id"), F.lit(1.0).alias("CoursePrice"), *[F.lit("x").alias(c) for c in columns])
    swept = scenarios.scenario_price_grid(rows, scenarios.price_grid(spark))
    tasks = swept.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 400 * 30
    assert max(r["count"] for r in tasks) < 400 * 30 / 2


def test_best_price_prefers_lowest_on_ties(spark):
    sweep = spark.createDataFrame([(1, 0, 10.0, 5.0), (1, 1, 20.0, 7.0), (1, 2, 30.0, 7.0), (2, 0, 10.0, -1.5),
                                   (2, 1, 500.0, -2.0)],
                                  "scenario_id long, step long, price double, predicted_revenue double")
    got = {r["scenario_id"]: r for r in scenarios.best_price(sweep).collect()}
    assert got[1]["best_price"] == 20.0 and got[1]["max_revenue"] == 7.0 and not got[1]["at_boundary"]
    assert got[2]["best_price"] == 10.0 and got[2]["shown_revenue"] == -1 and got[2]["at_boundary"]


def test_zero_price_rule_and_truncation(spark):
    from pyspark.ml.feature import SQLTransformer
    from pyspark.ml import PipelineModel

    model = PipelineModel(stages=[SQLTransformer(
        statement="SELECT *, CoursePrice * 2.0 - 7.9 AS prediction FROM __THIS__")])
    rows = spark.createDataFrame([(1, 0.0), (2, 3.0), (3, 100.0)], "scenario_id long, CoursePrice double")
    got = {r[0]: (r[1], r[2]) for r in
           scenarios.score_scenarios(rows, model, ["CoursePrice"], model, ["CoursePrice"]).collect()}
    assert got == {1: (-7, 0), 2: (-1, -1), 3: (192, 192)}
    assert math.isclose(rows.select(F.lit(1.0)).first()[0], 1.0)
