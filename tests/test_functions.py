"""Column functions on small hand-made rows, including edge and junk values."""

from pyspark.sql import functions as F

from coursecast.functions import bins
from coursecast.functions.numbers import parse_number_text, truncate_toward_zero


def test_bands_are_right_closed(spark):
    prices = [-1.0, -0.5, 0.0, 50.0, 50.01, 150.0, 150.5, 500.0, 500.01, None]
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    got = [r[0] for r in df.select(bins.price_band(F.col("p"))).collect()]
    assert got == [None, "Low", "Low", "Low", "Medium", "Medium", "High", "High", None, None]
    filled = [r[0] for r in df.select(bins.price_band(F.col("p"), "Medium")).collect()]
    assert filled[0] == "Medium" and filled[-2] == "Medium" and filled[-1] == "Medium"


def test_rating_and_experience_edges(spark):
    df = spark.createDataFrame([(0.0, 0.0), (3.0, 2.0), (4.5, 5.0), (5.0, 20.0), (5.01, 25.0)], "r double, y double")
    rows = df.select(bins.rating_tier(F.col("r")), bins.experience_bucket(F.col("y"))).collect()
    assert [tuple(r) for r in rows] == [(None, None), ("Poor", "Junior"), ("Good", "Mid"),
                                        ("Excellent", "Expert"), (None, None)]


def test_level_code_is_exact(spark):
    levels = ["Beginner", "beginner", " Intermediate", "Advanced", "Expert", None]
    df = spark.createDataFrame([(v,) for v in levels], "l string")
    assert [r[0] for r in df.select(bins.level_code(F.col("l"))).collect()] == [1, None, None, 3, None, None]
    assert [r[0] for r in df.select(bins.level_code(F.col("l"), 0)).collect()] == [1, 0, 0, 3, 0, 0]


def test_number_text_parsing(spark):
    # Made-up planner input, including junk typed into numeric fields.
    texts = ["120", "120.00", " 75.5 ", "1.200000e+02", "", "n/a", "NaN", "abc", "1,200", "--", "inf", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number_text(F.col("t"))).collect()]
    assert got == [120.0, 120.0, 75.5, 120.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_value_score_and_truncation(spark):
    df = spark.createDataFrame([(4.0, 1.0), (4.0, -1.0), (None, 3.0), (-3.9, 0.0)], "r double, p double")
    rows = df.select(bins.value_score(F.col("r"), F.col("p")), truncate_toward_zero(F.col("r"))).collect()
    assert [r[0] for r in rows] == [2.0, None, None, -3.9]
    assert [r[1] for r in rows] == [4, 4, None, -3]
