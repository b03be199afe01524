"""Which courses sell together, and how much each will sell next month."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursecast.session import new_work_dir

WIDE_LEARNER = 1000  # courses of one learner that a single task pairs with all the others
POPULAR = 2000  # a course is popular if it has more than one in so many of all enrollments, so fewer courses than this are
PAIRS_PER_TASK = 4_000_000


def _kept(rows: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _numbered(courses: DataFrame, *order: str) -> DataFrame:
    """``courses`` with ``_number`` from 0 upwards in the given order: four bytes in place of a CourseID, and compared as quickly."""
    placed = _kept(courses.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()), "course-numbers")
    part = F.shiftright("_place", 33).cast("int")  # the place is a partition and a row in it
    rows = dict(placed.groupBy(part).count().collect())
    before = [sum(n for p, n in rows.items() if p < k) for k in range(max(rows, default=0) + 1)]
    number = F.lit(before)[part] + F.col("_place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("_number", number.cast("int")).drop("_place")


def _first_of_each(group: np.ndarray, *order: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the first ``n`` entries of each group stand, and their ranks from 1; equal ones keep their order."""
    at = np.lexsort((*reversed(order), group))
    starts = np.flatnonzero(np.diff(group[at], prepend=-1))
    rank = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at))) + 1
    return at[rank <= n], rank[rank <= n]


def _lists(batches: list[pa.RecordBatch], name: str) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of a list column and all its values."""
    columns = [b.column(name) for b in batches]
    return (np.concatenate([c.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) for c in columns]),
            np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in columns]))


def courses_taken_together(enrollments: DataFrame, companions: int = 10) -> DataFrame:
    """For each course, the other courses that share most of its learners.

    ``overlap`` is the number of learners who took both courses over those who
    took at least one.  Companions are ranked by overlap, then shared learners,
    then CourseID.  Rows without a learner or course say nothing; a learner who
    enrolled twice in a course counts once.

    Every course that is not popular meets the whole baskets of its learners in
    one task, which counts its companions and passes on only the best; for each
    popular course among them it also passes on the best it has seen.  Pairs of
    popular courses are few and are counted by Spark.  So the pairs themselves
    travel once, as numbers.  A learner with very many courses is cut into
    groups of ``WIDE_LEARNER``, each paired with the whole basket on its own.
    """
    taken = _kept(enrollments.select("UserID", "CourseID").dropna().distinct(), "courses-taken")
    # By number of learners, so that a few steps tell a course's learners from its number; equal ones by CourseID.
    courses = _numbered(taken.groupBy("CourseID").agg(F.count("*").alias("_size")), "_size", "CourseID")
    # The courses have n learners between them, so fewer than the square root of 2n different sizes.
    steps = np.array(sorted(courses.groupBy("_size").agg(F.min("_number"), F.count("*")).collect()), "int64").reshape(-1, 3)
    sizes, firsts = steps[:, 0], steps[:, 1]
    common = sizes * POPULAR > (sizes * steps[:, 2]).sum()
    popular = int(firsts[common].min(initial=np.iinfo("int32").max))

    basket = (taken.join(courses, "CourseID").groupBy("UserID").agg(F.sort_array(F.collect_list("_number")).alias("basket"))
              .where(F.size("basket") > 1).withColumn("rare", F.size(F.filter("basket", lambda c: c < popular))))
    groups = F.explode(F.sequence(F.lit(0), F.greatest(F.col("rare") - 1, F.lit(0)), F.lit(WIDE_LEARNER)))
    baskets = _kept(basket.withColumn("start", groups).repartition("UserID", "start").drop("UserID"), "baskets")
    group = F.least(F.lit(WIDE_LEARNER), F.col("rare") - F.col("start"))
    pairs = baskets.agg(F.sum(group.cast("bigint") * F.size("basket"))).first()[0] or 0

    def overlap(a: np.ndarray, b: np.ndarray, both: np.ndarray) -> np.ndarray:
        a, b = (sizes[np.searchsorted(firsts, x, "right") - 1] for x in (a, b))
        return both / (a + b - both)

    def best(batches):
        if not (batches := [b for b in batches if b.num_rows]):
            return
        lengths, others = _lists(batches, "basket")
        course = np.repeat(np.concatenate([b.column("course").to_numpy() for b in batches]), lengths)
        found, both = np.unique((course.astype("int64") << 32 | others)[course != others], return_counts=True)
        course, other = found >> 32, found & 0xFFFFFFFF
        shared = overlap(course, other, both)
        for a, b, use in ((course, other, slice(None)), (other, course, other >= popular)):
            a, b, n, share = a[use], b[use], both[use], shared[use]
            at, _ = _first_of_each(a, -share, -n, n=companions)
            yield pa.RecordBatch.from_arrays([pa.array(x[at]) for x in (a.astype("int32"), b.astype("int32"), n, share)],
                                             names=["course", "other", "Learners", "overlap"])

    counted = (baskets.select(F.explode(F.slice("basket", F.col("start") + 1, group)).alias("course"), "basket")
               .repartition(math.ceil(pairs / PAIRS_PER_TASK) or 1, "course")
               .mapInArrow(best, "course int, other int, Learners bigint, overlap double"))
    # Fewer than POPULAR courses, so their pairs are added up before they travel.
    well_known = baskets.where("start = 0").select(F.slice("basket", F.col("rare") + 1, F.size("basket")).alias("basket"))
    both_popular = (well_known.select("basket", F.posexplode("basket").alias("at", "course"))
                    .select("course", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("other"))
                    .groupBy("course", "other").agg(F.count("*").alias("Learners")))
    size = F.broadcast(courses.where(F.col("_number") >= popular).select("_number", "_size"))
    both_popular = (both_popular.join(size.toDF("course", "_a"), "course").join(size.toDF("other", "_b"), "other")
                    .withColumn("overlap", F.col("Learners") / (F.col("_a") + F.col("_b") - F.col("Learners")))
                    .select("Learners", "overlap", F.inline(F.array(F.struct("course", "other"), F.struct(F.col("other").alias("course"), F.col("course").alias("other"))))))
    order = Window.partitionBy("course").orderBy(F.desc("overlap"), F.desc("Learners"), "other")
    ranked = counted.unionByName(both_popular).withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= companions)
    return (ranked.join(courses.select(F.col("_number").alias("course"), "CourseID"), "course")
            .join(courses.select(F.col("_number").alias("other"), F.col("CourseID").alias("OtherCourseID")), "other")
            .select("CourseID", "rank", "OtherCourseID", "Learners", "overlap"))


def next_courses(enrollments: DataFrame, courses: DataFrame, companions: DataFrame, wanted: int = 5) -> DataFrame:
    """For each learner, the courses not yet taken that are the strongest companions of those taken.

    ``companions`` comes from ``courses_taken_together``.  A course's score adds
    up its overlap with every taken course that lists it; ``BecauseOf`` is the
    one with the largest.  Ties go to the lowest CourseID.

    Each taken course travels to its learner once, with its companions as
    numbers, and the learner's scores are added up where they meet.
    """
    taken = _kept(enrollments.select("UserID", "CourseID").dropna().distinct(), "courses-taken")
    numbers = _numbered(companions.select(F.explode(F.array("CourseID", "OtherCourseID")).alias("CourseID")).distinct(), "CourseID")
    on_offer = numbers.join(courses, "CourseID", "left_semi").select(F.col("CourseID").alias("OtherCourseID"), F.col("_number").alias("_other"))
    listed = companions.join(on_offer, "OtherCourseID").groupBy("CourseID").agg(F.collect_list(F.struct("_other", "overlap")).alias("_list"))
    # Stored, so that Spark can split the join of a course that very many learners took.
    known = _kept(numbers.join(listed, "CourseID", "left").select(
        "CourseID", "_number", F.col("_list._other").alias("others"), F.col("_list.overlap").alias("overlaps")), "companion-lists")

    def recommend(batches):
        if not (batches := [b for b in batches if b.num_rows]):
            return
        learners = pa.concat_arrays([b.column("UserID") for b in batches]).dictionary_encode()
        learner = learners.indices.to_numpy().astype("int64") << 32
        course = np.concatenate([b.column("_number").to_numpy() for b in batches])
        (lengths, others), (_, overlaps) = _lists(batches, "others"), _lists(batches, "overlaps")
        candidate, because = np.repeat(learner, lengths) | others, np.repeat(course, lengths)
        new = ~np.isin(candidate, learner | course)
        candidate, because, overlaps = candidate[new], because[new], overlaps[new]
        at = np.lexsort((because, -overlaps, candidate))
        candidate, because, overlaps = candidate[at], because[at], overlaps[at]
        starts = np.flatnonzero(np.diff(candidate, prepend=-1))
        if not len(starts):
            return
        score = np.add.reduceat(overlaps, starts)
        candidate, because = candidate[starts], because[starts]
        at, rank = _first_of_each(candidate >> 32, -np.round(score, 9), n=wanted)
        yield pa.RecordBatch.from_arrays(
            [learners.dictionary.take(pa.array(candidate[at] >> 32)), pa.array(rank), pa.array((candidate[at] & 0xFFFFFFFF).astype("int32")),
             pa.array(score[at]), pa.array(because[at])], names=["UserID", "rank", "_course", "score", "_because"])

    tasks = math.ceil(taken.count() * 10 / PAIRS_PER_TASK) or 1  # a course has about ten companions
    found = taken.join(known, "CourseID").drop("CourseID").repartition(tasks, "UserID").mapInArrow(
        recommend, "UserID string, rank bigint, _course int, score double, _because int")
    return (found.join(numbers.select("CourseID", F.col("_number").alias("_course")), "_course")
            .join(numbers.select(F.col("CourseID").alias("BecauseOf"), F.col("_number").alias("_because")), "_because")
            .select("UserID", "rank", "CourseID", "score", "BecauseOf"))


MEMORIES = (0.5, 0.7, 0.85, 0.95)  # how much a month counts compared with the month after it
BACKTEST_MONTHS = 6


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def forecast_demand(monthly: DataFrame, month: dt.date) -> DataFrame:
    """Expected enrollments of every course in the month of ``month``, and how well the method did lately.

    ``monthly`` has CourseID, MonthEnd and Enrollments; a month without a row had
    none.  A forecast is a mean over all earlier months since the course first
    sold in which recent months count more, scaled so that the forecasts of the
    six months before would have met the total demand for courses already
    selling.  How fast older months fade is the choice of ``MEMORIES`` with the
    least error over those six months.

    The six months before ``month`` are forecast in the same way, each from
    earlier months alone: ``backtest_mae`` is the mean absolute error,
    ``naive_mae`` that of expecting the same as in the month before.
    """
    target = month.year * 12 + month.month - 1
    known = monthly.select("CourseID", _month_number(F.col("MonthEnd")).alias("_month"), F.col("Enrollments").cast("double").alias("_n")).where(
        F.col("_month") < target)
    # Every month is forecast once per memory, back to the first that a backtest learns from.
    first = target - 2 * BACKTEST_MONTHS
    ahead = F.explode(F.sequence(F.greatest(F.col("_month"), F.lit(first)), F.lit(target)))
    spread = known.select("CourseID", "_month", "_n", ahead.alias("_target"))
    age, earlier = F.col("_target") - F.col("_month"), F.col("_month") < F.col("_target")
    sums = [F.sum(F.when(earlier, F.col("_n") * F.pow(F.lit(w), age - 1)).otherwise(0.0)).alias(f"_sum{k}") for k, w in enumerate(MEMORIES)]
    actual = F.sum(F.when(age == 0, F.col("_n")).otherwise(0.0)).alias("_actual")
    before = F.sum(F.when(age == 1, F.col("_n")).otherwise(0.0)).alias("_before")
    totals = spread.groupBy("CourseID", "_target").agg(F.min("_month").alias("_first"), actual, before, *sums)
    months = F.col("_target") - F.col("_first")
    levels = [F.when(months > 0, F.col(f"_sum{k}") * (1 - w) / (1 - F.pow(F.lit(w), months))).otherwise(0.0).alias(f"_level{k}")
              for k, w in enumerate(MEMORIES)]
    levelled = totals.select("CourseID", "_target", "_actual", "_before", (months > 0).alias("_sold_before"), *levels)
    tuning = _tuning(levelled.where("_sold_before"), target)
    memory = F.array(*[F.col(f"_level{k}") for k in range(len(MEMORIES))])
    forecast = levelled.where(F.col("_target") >= target - BACKTEST_MONTHS).join(F.broadcast(tuning), "_target", "left").withColumn(
        "_forecast", F.round(memory[F.coalesce("_memory", F.lit(0))] * F.coalesce("_scale", F.lit(1.0)), 9))  # the order of sums does not show
    tested = F.col("_target") < target

    def mean_error(of: Column) -> Column:
        return F.sum(F.when(tested, F.abs(F.col("_actual") - of)).otherwise(0.0)) / BACKTEST_MONTHS

    return forecast.groupBy("CourseID").agg(
        F.lit(month).alias("_any"), F.sum(F.when(~tested, F.col("_forecast")).otherwise(0.0)).alias("forecast"),
        mean_error(F.col("_forecast")).alias("backtest_mae"), mean_error(F.col("_before")).alias("naive_mae")).select(
        "CourseID", F.last_day("_any").alias("MonthEnd"), "forecast", "backtest_mae", "naive_mae")


def _tuning(levelled: DataFrame, target: int) -> DataFrame:
    """For each of the last months and ``target``: the best memory and its scale, from the six months before it (seven rows)."""
    aims = F.explode(F.sequence(F.greatest(F.col("_target") + 1, F.lit(target - BACKTEST_MONTHS)),
                                F.least(F.col("_target") + BACKTEST_MONTHS, F.lit(target))))
    past = levelled.where(F.col("_target") < target)
    totals = past.groupBy("_target").agg(F.sum("_actual").alias("_demand"), *[
        F.sum(f"_level{k}").alias(f"_expected{k}") for k in range(len(MEMORIES))], *[
        F.sum(F.abs(F.col(f"_level{k}") - F.col("_actual"))).alias(f"_error{k}") for k in range(len(MEMORIES))])
    choices = F.array(*[F.struct(F.sum(f"_error{k}").alias("error"), F.lit(k).alias("memory"),
                                 F.coalesce(F.try_divide(F.sum("_demand"), F.sum(f"_expected{k}")), F.lit(1.0)).alias("scale"))
                        for k in range(len(MEMORIES))])
    best = totals.withColumn("_aim", aims).groupBy("_aim").agg(F.array_min(choices).alias("_best"))
    return best.select(F.col("_aim").alias("_target"), F.col("_best.memory").alias("_memory"), F.col("_best.scale").alias("_scale"))
