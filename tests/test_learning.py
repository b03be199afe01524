"""Returning learners and prediction ranges against their rules."""

import datetime as dt
import math
import random

import pytest

from coursecast.operators import learning, scenarios
from coursecast.sources.schemas import COURSE_FACTS
from coursecast.sources.tables import read_table

QUARTER = dt.date(2025, 10, 1)


def test_only_the_past_decides_the_chance_to_return(spark, small_dir):
    ledger = read_table(spark, small_dir, "enrollments")
    found = {r["UserID"]: r for r in learning.returning_learners(ledger, QUARTER).collect()}
    past = ledger.where("TransactionDate < '2025-10-01' AND RecordedAt < '2025-10-01' AND UserID IS NOT NULL").distinct()
    assert {u: r["PastEnrollments"] for u, r in found.items()} == dict(past.groupBy("UserID").count().collect())
    alone = {r["UserID"]: r for r in learning.returning_learners(past, QUARTER).collect()}
    assert {u: r["return_probability"] for u, r in alone.items()} == {u: r["return_probability"] for u, r in found.items()}
    assert not any(r["returned"] for r in alone.values())
    came = [float(r["returned"]) for r in found.values()]
    share = sum(came) / len(came)
    error = sum((r["return_probability"] - c) ** 2 for r, c in zip(found.values(), came, strict=True)) / len(came)
    assert error < 0.9 * share * (1 - share)


def test_without_two_outcomes_everyone_has_the_same_chance(spark):
    rows = [(k, f"U{k % 3}", dt.datetime(2025, 1 + k, 3), dt.datetime(2025, 1 + k, 3)) for k in range(5)]
    schema = "TransactionID bigint, UserID string, TransactionDate timestamp_ntz, RecordedAt timestamp_ntz"
    found = learning.returning_learners(spark.createDataFrame(rows, schema), QUARTER).collect()
    assert {(r["return_probability"], r["returned"]) for r in found} == {(0.0, False)} and len(found) == 3
    assert learning.returning_learners(spark.createDataFrame([], schema), QUARTER).count() == 0


def test_ranges_hold_nine_tenths_of_the_test_courses(spark):
    rng = random.Random(6)
    courses = [(f"C{k}", rng.choice(["Low", "Low", "High"]), rng.choice([0.0, 20.0, None])) for k in range(60)]
    tested = [(t, "m", c, float(rng.randrange(100)), 50.0) for c, _, _ in courses for t in ("EnrollmentCount", "CourseRevenue")]
    facts = spark.createDataFrame([tuple((dict.fromkeys(COURSE_FACTS.names) | {"CourseID": c, "PriceBand": b, "CoursePrice": p}).values())
                                   for c, b, p in courses], COURSE_FACTS)
    rows = spark.createDataFrame([(1, "Low", 20.0), (2, "High", 300.0), (3, "Low", 0.0), (4, "Medium", 60.0)],
                                 "scenario_id bigint, PriceBand string, CoursePrice double")
    scores = spark.createDataFrame([(k, 10 * k, 100 * k) for k in range(1, 5)], "scenario_id bigint, predicted_enrollment bigint, predicted_revenue bigint")
    got = scenarios.prediction_ranges(rows, scores, spark.createDataFrame(
        tested, "target string, model string, CourseID string, label double, prediction double"), facts).collect()

    def margin(target, band):
        known = {c: (b, p) for c, b, p in courses}
        errors = sorted(abs(y - p) for t, _, c, y, p in tested if t == target and known[c][0] == band and (t == "EnrollmentCount" or known[c][1] != 0))
        return errors[min(math.ceil(9 * (len(errors) + 1) / 10), len(errors)) - 1] if errors else None

    for key, band, price in ((1, "Low", 20.0), (2, "High", 300.0), (3, "Low", 0.0), (4, "Medium", 60.0)):
        row = next(tuple(r)[1:] for r in got if r[0] == key)
        people, money = margin("EnrollmentCount", band), margin("CourseRevenue", band)
        want = (None,) * 4 if people is None else (10 * key - people, 10 * key + people, 100 * key - money, 100 * key + money)
        assert row == pytest.approx((*want[:2], 0.0, 0.0) if price == 0 else want)
