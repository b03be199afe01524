"""A stored table of course facts that new enrollments are merged into.

The table keeps, per course, its own facts and the monthly totals they come
from.  Totals of two batches add, so a batch is aggregated alone and merged by
CourseID.  Courses are dealt into buckets, and only buckets with changed courses
are written anew.  Category totals and filled-in teacher means depend on all
courses; they are added as the table is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.operators.prepare import completed_facts, course_teacher_month_totals, own_facts
from coursecast.sources.versions import Version, VersionedTable

STATE_KEYS = ["CourseID", "MonthEnd"]
STATE_MEASURES = ["rows", "amount_units", "amount_n", "rating_sum", "rating_n",
                  "experience_sum", "experience_n", "teacher_rows"]


def merge_states(*states: DataFrame) -> DataFrame:
    """Add states key by key (NULL measures stay NULL only if NULL on every side)."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy(*STATE_KEYS).agg(*[F.sum(m).alias(m) for m in STATE_MEASURES])


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("CourseID"), F.lit(buckets)).cast("int")


def merge_enrollments(spark: SparkSession, path: str, batch: DataFrame, courses: DataFrame, teachers: DataFrame,
                      source: str, number: int, buckets: int = 32) -> bool:
    """Merge a batch into the fact table at ``path``, which the first batch creates; false if it was merged before.

    Batches of a ``source`` are numbered upwards, and one with a number that is
    not above the last is skipped, so a repeated batch changes nothing.  Courses
    in changed buckets take their attributes from ``courses`` as it is now.  Set
    ``buckets`` on the first merge, so that a bucket's courses fit one task.
    """
    table = VersionedTable(spark, path)
    while True:
        now = table.current()
        applied, buckets = now.notes.get("applied", {}), now.notes.get("buckets", buckets)
        if applied.get(source, -1) >= number:
            return False
        staged = table.new_folder()
        course_teacher_month_totals(batch, teachers).write.parquet(staged)
        new = spark.read.parquet(staged)
        changed = sorted(r[0] for r in new.select(_bucket(buckets)).distinct().collect())  # at most one row per bucket
        states = [new]
        if now.parts:
            states.append(table.read(now, [str(b) for b in changed]).select("CourseID", F.inline("months")))
        months = merge_states(*states)
        history = months.groupBy("CourseID").agg(F.collect_list(F.struct("MonthEnd", *STATE_MEASURES)).alias("months"))
        rows = own_facts(months, courses).join(history, "CourseID")
        folder = table.new_folder()
        rows.withColumn("_bucket", _bucket(buckets)).repartition("_bucket").write.partitionBy("_bucket").parquet(folder)
        parts = now.parts | {str(b): f"{folder}/_bucket={b}" for b in changed}
        notes = {"schema": rows.schema.json(), "buckets": buckets, "applied": applied | {source: number}}
        if table.publish(Version(now.number + 1, parts, notes)):
            return True


def stored_facts(spark: SparkSession, path: str) -> DataFrame:
    """The course facts of everything merged so far."""
    return completed_facts(VersionedTable(spark, path).read())
