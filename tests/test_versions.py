"""Tables that change as a whole: replacing, readers of older versions, two writers, and merging by course."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from coursecast.operators import prepare, refresh
from coursecast.plans import queries
from coursecast.sources import files
from coursecast.sources.schemas import COURSES, ENROLLMENTS, TEACHERS
from coursecast.sources.versions import Version, VersionedTable


def _ids(df):
    return sorted(r[0] for r in df.collect())


def test_a_new_version_replaces_the_table_and_leaves_open_readers_alone(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.replace(spark.range(3))
    reader = table.read()
    table.replace(spark.range(10, 12))
    assert _ids(table.read()) == [10, 11] and _ids(reader) == [0, 1, 2]
    assert table.current().number == 2


def test_data_without_a_version_file_does_not_count(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    with pytest.raises(AnalysisException):
        table.read()
    table.replace(spark.range(3))

    def dies(rows, folder):
        rows.write.parquet(folder)
        raise RuntimeError("stopped halfway")

    with pytest.raises(RuntimeError):
        table.replace(spark.range(9), dies)
    assert _ids(table.read()) == [0, 1, 2]


def test_of_two_writers_the_second_starts_from_the_first(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    seen = []

    def edit(now):
        seen.append(now.number)
        if len(seen) == 1:  # another writer is faster
            assert table.publish(Version(1, {"a": "first"}))
        return Version(parts=now.parts | {"b": "second"})

    assert table.change(edit).parts == {"a": "first", "b": "second"}
    assert seen == [0, 1]
    assert not table.publish(Version(2, {})) and table.current().number == 2


def test_csv_keeps_text_that_looks_like_its_null(spark, tmp_path):
    rows = [("\\N",), ("\\\\N",), ("\\",), ("",), (None,), ("a\\N",), ("N",), ('"\\N"',)]
    df = spark.createDataFrame(rows, "s string")
    assert sorted(map(repr, files.replace_csv(spark, df, str(tmp_path / "c")).collect())) == sorted(map(repr, df.collect()))
    assert files.replace_csv(spark, df.limit(1), str(tmp_path / "c")).count() == 1


def test_a_second_run_replaces_the_written_facts(spark, small_dir):
    first = queries.prepare_course_facts(spark, small_dir)
    table = VersionedTable(spark, queries.output_dir(spark, "course-facts-csv", small_dir))
    version = table.current()
    again = queries.prepare_course_facts(spark, small_dir)
    assert table.current().number == version.number + 1 and len(table.current().parts) == 1
    assert sorted(first.collect()) == sorted(again.collect())


def _ledger(spark, ids):
    """A made-up ledger: course k sells on day k, and to every third learner again later."""
    rows = [(k, f"U{k}", f"C{k % 40}", f"T{k % 3}", dt.datetime(2024, 1 + k % 12, 5), float(k % 7) or None, dt.datetime(2024, 12, 31)) for k in ids]
    return spark.createDataFrame(rows, ENROLLMENTS)


def test_merged_facts_equal_a_rebuild_and_leave_other_buckets_alone(spark, tmp_path):
    courses = spark.createDataFrame([(f"C{k}", "n", "Data" if k % 2 else "Music", "Paid", "Beginner", 10.0, 5.0, 4.0) for k in range(39)], COURSES)
    teachers = spark.createDataFrame([("T0", 4.5, 3.0), ("T1", None, 12.0)], TEACHERS)
    path = str(tmp_path / "facts")
    table = VersionedTable(spark, path)

    def merge(ids, number):
        return refresh.merge_enrollments(spark, path, _ledger(spark, ids), courses, teachers, "ledger", number, buckets=8)

    def same_as(ids):
        built = prepare.course_facts(_ledger(spark, ids), courses, teachers)
        return sorted(refresh.stored_facts(spark, path).collect()) == sorted(built.collect())

    assert merge(range(200), 1) and same_as(range(200))
    before = table.current().parts
    assert merge([200, 240], 2)  # both of course C0
    assert same_as([*range(200), 200, 240])
    after = table.current().parts
    assert sum(before[b] != after[b] for b in before) == 1 and before.keys() == after.keys()
    assert not merge([200, 240], 2) and table.current().parts == after
    assert merge([], 3) and merge([45], 4) and same_as([*range(200), 200, 240, 45])
