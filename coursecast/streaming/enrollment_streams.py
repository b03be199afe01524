"""Structured Streaming jobs over the enrollment ledger and the scenario inbox.

The ledger arrives as Parquet files in a landing folder (in arrival order);
courses and teachers are static tables.  No watermark is used: the tables keep
every (course, month) key, so rows arriving weeks late still update their own
month, and repeated deliveries count exactly as in the batch jobs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions.numbers import units_to_money
from coursecast.operators import prepare, quality, refresh, scenarios
from coursecast.sources.schemas import ENROLLMENTS, SCENARIOS
from coursecast.sources.tables import nan_as_null
from coursecast.sources.versions import Version, VersionedTable
from coursecast.streaming.latest_totals import compact_totals, follow_totals, run_available


def read_stream(spark: SparkSession, landing: str, schema=ENROLLMENTS, files_per_batch: int = 1) -> DataFrame:
    """A file stream with a declared schema; NaN in floating columns reads as NULL."""
    return nan_as_null(spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                       .parquet(landing))


STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that first start inside keep their state on disk, with a fixed share of an executor's memory.

    A setting that the session has already is left alone, and a stream resumed
    from a checkpoint goes on with the kind of store it began with.
    """
    added = [key for key in STATE_ON_DISK if spark.conf.get(key, None) is None]
    for key in added:
        spark.conf.set(key, STATE_ON_DISK[key])
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def _month_totals(spark: SparkSession, landing: str, root: str, teachers: DataFrame, files_per_batch: int) -> DataFrame:
    return follow_totals(spark, read_stream(spark, landing, ENROLLMENTS, files_per_batch), lambda batch: (
        prepare.course_teacher_month_totals(batch.where(F.col("TransactionDate").isNotNull()), teachers)), root, ["CourseID", "MonthEnd"])


def _course_money(spark: SparkSession, landing: str, root: str, files_per_batch: int) -> DataFrame:
    return follow_totals(spark, read_stream(spark, landing, ENROLLMENTS, files_per_batch), prepare.course_money, root, ["CourseID"])


def follow_course_facts(spark: SparkSession, landing: str, root: str, courses: DataFrame, teachers: DataFrame,
                        files_per_batch: int = 1, buckets: int = 32) -> DataFrame:
    """Merge everything that has landed into a fact table by CourseID; returns the facts.

    A micro-batch replayed after a stop carries a number that the table has seen, and is skipped.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        refresh.merge_enrollments(spark, f"{root}/facts", batch, courses, teachers, "stream", batch_id + 1, buckets)

    if not VersionedTable(spark, f"{root}/facts").current().number:
        sink(spark.createDataFrame([], ENROLLMENTS), -1)
    run_available(read_stream(spark, landing, ENROLLMENTS, files_per_batch), root, sink)
    return refresh.stored_facts(spark, f"{root}/facts")


def follow_monthly_enrollments(spark: SparkSession, landing: str, root: str, courses: DataFrame, teachers: DataFrame,
                               files_per_batch: int = 1) -> DataFrame:
    """Enrollment rows per course and month; late rows update old months."""
    return prepare.monthly_enrollments_from_totals(_month_totals(spark, landing, root, teachers, files_per_batch), courses)


def follow_course_sales(spark: SparkSession, landing: str, root: str, courses: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """Revenue, mean paid amount and paid enrollments per course."""
    return prepare.course_sales_from_totals(_course_money(spark, landing, root, files_per_batch),
                                            prepare.course_dimension(courses, []))


def follow_category_revenue(spark: SparkSession, landing: str, root: str, courses: DataFrame,
                            files_per_batch: int = 1) -> DataFrame:
    """Revenue and sold courses per category."""
    money = _course_money(spark, landing, root, files_per_batch)
    units = F.coalesce(F.sum(F.col("amount_units") * F.coalesce(F.col("copies"), F.lit(1))), F.lit(0))
    return (money.join(prepare.course_dimension(courses, ["CourseCategory"]), "CourseID")
            .where(F.col("CourseCategory").isNotNull()).groupBy("CourseCategory")
            .agg(units_to_money(units).alias("CategoryRevenue"), F.count_distinct("CourseID").alias("Courses")))


COMPACTED = {"stream_course_sales": ["CourseID"], "stream_monthly_enrollments": ["CourseID", "MonthEnd"]}


def compact_stream_tables(spark: SparkSession, roots: dict[str, str]) -> DataFrame:
    """Fold outdated changes out of the tables behind course sales and monthly enrollments.

    ``roots`` gives the folder that each stream in ``COMPACTED`` keeps its table
    in.  The streams may go on meanwhile.
    """
    return spark.createDataFrame([(name, *compact_totals(spark, roots[name], keys)) for name, keys in COMPACTED.items()],
                                 "table_name string, keys bigint, stored_before bigint, stored_after bigint")


def run_scenario_scoring_stream(spark: SparkSession, inbox: str, root: str,
                                enrollment_bundle, revenue_bundle, files_per_batch: int = 1) -> DataFrame:
    """Score submitted scenarios with the saved models, appending each batch once.

    Each micro-batch writes its own folder named by batch id (overwritten if
    the batch is replayed), so a restart never drops or repeats a scenario.
    """
    e, r = enrollment_bundle, revenue_bundle

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = scenarios.build_scenarios(batch)
        scored = scenarios.score_scenarios(rows, e.model, e.features, r.model, r.features)
        scored.write.mode("overwrite").parquet(f"{root}/scored/batch_id={batch_id}")

    run_available(read_stream(spark, inbox, SCENARIOS, files_per_batch), root, sink)
    return spark.read.parquet(f"{root}/scored").select("scenario_id", "predicted_enrollment", "predicted_revenue")


def follow_unique_enrollments(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """The ledger without repeated deliveries: each TransactionID is written once, as it first arrives.

    Spark's state keeps every TransactionID for good, so a repeat is recognised
    however late it comes, and the file sink commits each micro-batch once.  The
    state lies on disk, since it grows with the ledger.
    """
    arrivals = spark.readStream.schema(ENROLLMENTS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    with state_on_disk(spark):
        query = (arrivals.dropDuplicates(["TransactionID"]).writeStream.format("parquet").option("path", f"{root}/ledger")
                 .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(ENROLLMENTS).parquet(f"{root}/ledger")


def follow_enrollment_quality(spark: SparkSession, landing: str, root: str, courses: DataFrame, teachers: DataFrame,
                              files_per_batch: int = 1) -> DataFrame:
    """Failures per check over everything that has landed, brought up to date after each micro-batch.

    Every micro-batch is read once with all its rows and once with the first
    deliveries only, which Spark's state on disk tells apart; the difference is the
    repeats.  A batch's counts are added to those stored, under the batch's
    number, so a replayed batch adds nothing.
    """
    table = VersionedTable(spark, f"{root}/counts")
    known_courses, known_teachers = courses.select("CourseID").distinct(), teachers.select("TeacherID").distinct()
    checks = quality.row_checks()
    seen = ["CourseID", "TeacherID", "TransactionDate", "Amount", "RecordedAt"]
    arrivals = read_stream(spark, landing, ENROLLMENTS, files_per_batch)
    first = arrivals.dropDuplicates(["TransactionID"]).select(F.lit(True).alias("_first"), *[
        F.lit(None).cast(ENROLLMENTS[c].dataType).alias(c) for c in seen])
    marked = arrivals.select(F.lit(False).alias("_first"), *seen).unionByName(first)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Equal failures of a course and teacher become one row before the joins.
        flags = {name: failed for name, failed in checks.items() if not name.startswith("unknown")}
        alike = batch.groupBy("_first", "CourseID", "TeacherID", *[failed.alias(name) for name, failed in flags.items()]).agg(
            F.count("*").alias("_rows"))
        matched = quality.with_known_ids(alike, known_courses, known_teachers)

        def rows(condition):
            return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))

        every = ~F.col("_first")
        counts = matched.agg(rows(every).alias("rows"), rows(F.col("_first")).alias("first"), *[
            rows(every & (F.col(name) if name in flags else failed)).alias(name) for name, failed in checks.items()]).first().asDict()
        found = {"rows": counts["rows"], quality.REPEATED: counts["rows"] - counts["first"]} | {name: counts[name] for name in checks}
        table.change(lambda now: None if now.notes.get("batch", -1) >= batch_id else Version(notes={
            "batch": batch_id, "counts": {name: n + now.notes.get("counts", {}).get(name, 0) for name, n in found.items()}}))

    with state_on_disk(spark):
        run_available(marked, root, sink)
    return quality_counts(spark, root)


def quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts after the last finished micro-batch: a row for each check."""
    counts = VersionedTable(spark, f"{root}/counts").current().notes.get("counts", {})
    total = counts.get("rows", 0)
    return spark.createDataFrame([(name, counts.get(name, 0), counts[name] / total if total else None)
                                  for name in (*quality.row_checks(), quality.REPEATED)], "check_name string, failing bigint, share double")
