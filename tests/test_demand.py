"""Courses taken together, the demand forecast and peers of scenarios, against plain Python."""

import collections
import datetime as dt
import itertools
import random

import pytest

from coursecast.operators import demand, scenarios
from coursecast.sources.schemas import COURSE_FACTS

MONTH = dt.date(2026, 1, 1)


@pytest.mark.parametrize("wide", [1000, 4])
def test_companions_by_counting_every_pair(spark, monkeypatch, wide):
    monkeypatch.setattr(demand, "WIDE_LEARNER", wide)
    rng = random.Random(4)
    rows = [(f"U{rng.randrange(40)}", f"C{min(rng.randrange(30), rng.randrange(30))}") for _ in range(500)]
    rows += [("U-all", f"C{k}") for k in range(30)] + [(None, "C1"), ("U1", None), ("U-one", "C-alone")]
    learners = collections.defaultdict(set)
    for user, course in rows:
        if user and course:
            learners[course].add(user)
    want = []
    for course in learners:
        others = [(-len(learners[course] & who) / len(learners[course] | who), -len(learners[course] & who), other)
                  for other, who in learners.items() if other != course and learners[course] & who]
        want += [(course, k, other, -n, -overlap) for k, (overlap, n, other) in enumerate(sorted(others)[:10], 1)]
    got = demand.courses_taken_together(spark.createDataFrame(rows, "UserID string, CourseID string"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


@pytest.mark.parametrize("popular", [1, 20, 40])
def test_companions_of_popular_and_other_courses(spark, monkeypatch, popular):
    monkeypatch.setattr(demand, "POPULAR", popular)
    monkeypatch.setattr(demand, "PAIRS_PER_TASK", 500)
    test_companions_by_counting_every_pair(spark, monkeypatch, 4)


def test_each_pair_of_courses_travels_once_as_numbers(spark, monkeypatch):
    monkeypatch.setattr(demand, "POPULAR", 20)
    rows = spark.range(200).selectExpr("concat('U', id % 20) UserID", "concat('C', id % 37) CourseID")
    plan = demand.courses_taken_together(rows)._jdf.queryExecution().optimizedPlan().toString()
    pairs = [line for line in plan.splitlines() if "RepartitionByExpression" in line]
    assert len(pairs) == 1 and "course" in pairs[0] and "CourseID" not in pairs[0]


@pytest.mark.parametrize("pairs", [4_000_000, 40])
def test_next_courses_by_adding_up_overlaps(spark, monkeypatch, pairs):
    monkeypatch.setattr(demand, "PAIRS_PER_TASK", pairs)
    rng = random.Random(5)
    rows = [(f"U{rng.randrange(30)}", f"C{rng.randrange(25)}") for _ in range(150)] + [(None, "C1"), ("U1", None), ("U-new", "C-alone")]
    listed = [(f"C{a}", f"C{b}", rng.choice([0.1, 0.2, 0.5])) for a in range(20) for b in rng.sample(range(25), 6) if a != b]
    taken, scores = collections.defaultdict(set), collections.defaultdict(list)
    for user, course in rows:
        if user and course:
            taken[user].add(course)
    for user, (course, other, overlap) in itertools.product(taken, listed):
        if course in taken[user] and other not in taken[user] and other != "C3":
            scores[user, other].append((-overlap, course))
    want = []
    for user in taken:
        best = sorted((round(sum(o for o, _ in found), 9), other, min(found)[1]) for (who, other), found in scores.items() if who == user)
        want += [(user, k, other, pytest.approx(-score), because) for k, (score, other, because) in enumerate(best[:5], 1)]
    got = demand.next_courses(spark.createDataFrame(rows, "UserID string, CourseID string"),
                              spark.createDataFrame([(f"C{k}",) for k in range(25) if k != 3] * 2, "CourseID string"),
                              spark.createDataFrame(listed, "CourseID string, OtherCourseID string, overlap double"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want, key=lambda r: r[:2])


def _ends(first, last):
    return [dt.date(y, m, 28) for y, m in itertools.product(range(2023, 2027), range(1, 13)) if first <= (y, m) <= last]


def _monthly(spark, seed=1):
    rng = random.Random(seed)
    rows = []
    for course in range(25):
        level = rng.choice([2, 8, 40])
        rows += [(f"C{course}", month, n) for month in _ends((2023, 1 + course % 12), (2025, 12))
                 if (n := int(rng.gauss(level, level ** 0.5))) > 0]
    return rows


def _forecast(spark, rows, month=MONTH):
    monthly = spark.createDataFrame(rows, "CourseID string, MonthEnd date, Enrollments bigint")
    return {r["CourseID"]: r for r in demand.forecast_demand(monthly, month).collect()}


def test_forecasts_look_back_only_and_beat_last_month(spark):
    rows = _monthly(spark)
    found = _forecast(spark, rows)
    assert all(r["forecast"] >= 0 and r["MonthEnd"] == dt.date(2026, 1, 31) for r in found.values())
    assert sum(r["backtest_mae"] for r in found.values()) <= sum(r["naive_mae"] for r in found.values())
    later = [(f"C{k}", dt.date(2026, month, 28), 10_000) for k in range(25) for month in (1, 2)]
    again = _forecast(spark, rows + later)
    assert {c: r["forecast"] for c, r in again.items()} == {c: r["forecast"] for c, r in found.items()}
    assert all(again[c]["backtest_mae"] == pytest.approx(r["backtest_mae"]) for c, r in found.items())


def test_backtests_are_the_forecasts_made_at_the_time(spark):
    rows = _monthly(spark)
    sold = collections.defaultdict(int, {(c, (m.year, m.month)): n for c, m, n in rows})
    months = [(2025, m) for m in range(7, 13)]
    made = {m: _forecast(spark, rows, dt.date(*m, 1)) for m in months}
    for course, row in _forecast(spark, rows).items():
        errors = [abs(made[m][course]["forecast"] - sold[course, m]) for m in months]
        naive = [abs(sold[course, (y, m)] - sold[course, (y, m - 1)]) for y, m in months]
        assert row["backtest_mae"] == pytest.approx(sum(errors) / 6) and row["naive_mae"] == pytest.approx(sum(naive) / 6)


def test_forecast_of_steady_new_and_finished_courses(spark):
    steady = [("steady", m, 10) for m in _ends((2023, 1), (2025, 12))]
    found = _forecast(spark, [*steady, ("new", dt.date(2025, 12, 28), 4), ("old", dt.date(2023, 1, 28), 50)])
    assert found["steady"]["forecast"] == pytest.approx(10, rel=0.05) and found["steady"]["naive_mae"] == 0
    assert found["new"]["forecast"] == pytest.approx(4, rel=0.05)
    assert found["new"]["backtest_mae"] == found["new"]["naive_mae"] == pytest.approx(4 / 6)
    assert found["old"]["forecast"] < 2
    assert _forecast(spark, []) == {}


def test_peers_share_category_level_and_band(spark):
    def fact(course, category, level, band, revenue, n):
        row = dict.fromkeys(COURSE_FACTS.names) | {"CourseID": course, "CourseCategory": category, "CourseLevel": level, "PriceBand": band,
                                                   "CourseRevenue": revenue, "EnrollmentCount": n}
        return tuple(row.values())

    facts = spark.createDataFrame([
        fact("C3", "Data", "Beginner", "Low", 10.001, 1), fact("C2", "Data", "Beginner", "Low", 10.004, 4), fact("C1", "Data", "Beginner", "Low", 2.0, 4),
        fact("C4", None, "Beginner", "Low", 99.0, 9), fact("C5", "data", "Beginner", "Low", 99.0, 9)], COURSE_FACTS)
    rows = spark.createDataFrame([(1, "Data", "Beginner", "Low"), (2, "None", "Beginner", "Low"), (3, "Data", "Beginner", "High")],
                                 "scenario_id bigint, CourseCategory string, CourseLevel string, PriceBand string")
    got = {r[0]: tuple(r)[1:] for r in scenarios.peer_benchmark(rows, facts).collect()}
    assert got[1] == (3, 3.0, pytest.approx(22.005 / 3), "C2")
    assert got[2] == got[3] == (0, None, None, None)
