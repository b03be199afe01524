"""Stream jobs on small built ledgers: resume after a stop, replayed batches, late rows."""

import datetime as dt

from coursecast.operators import prepare, quality
from coursecast.sources.schemas import COURSES, ENROLLMENTS, TEACHERS
from coursecast.sources.versions import VersionedTable
from coursecast.streaming import enrollment_streams as es
from coursecast.streaming import latest_totals


def _tables(spark):
    courses = spark.createDataFrame([
        ("C1", "One", "Data", "Paid", "Beginner", 10.0, 5.0, 4.0),
        ("C1", "One", "Data", "Paid", "Beginner", 10.0, 5.0, 4.0),  # delivered twice
        ("C2", "Two", "Music", "Free", "Expert", 0.0, 40.0, 3.0)], COURSES)
    teachers = spark.createDataFrame([("T1", 4.5, 3.0), ("T2", None, 12.0)], TEACHERS)
    d = dt.datetime
    ledger = [
        (1, "U1", "C1", "T1", d(2024, 1, 5), 10.0, d(2024, 1, 5, 0, 1)),
        (2, "U2", "C1", "T2", d(2024, 1, 31, 23, 59, 59, 999999), None, d(2024, 2, 1)),
        (3, "U3", "C2", "T9", d(2024, 2, 2), 0.0, d(2024, 2, 2)),
        (1, "U1", "C1", "T1", d(2024, 1, 5), 10.0, d(2024, 1, 5, 0, 1)),  # replayed delivery
        (4, "U4", "C9", None, None, -5.0, d(2024, 3, 1)),
        (5, "U5", None, "T1", d(2024, 3, 1), 7.0, d(2024, 3, 1)),
        (6, "U6", "C2", "T1", d(2024, 1, 10), 3.0, d(2024, 3, 20)),  # arrives weeks late
    ]
    return courses, teachers, spark.createDataFrame(ledger, ENROLLMENTS)


def _land(df, path, ids):
    df.where(df.TransactionID.isin(ids)).coalesce(1).write.mode("append").parquet(path)


def test_streams_resume_to_the_batch_result(spark, tmp_path):
    courses, teachers, ledger = _tables(spark)
    land, root = str(tmp_path / "landing"), str(tmp_path)
    for wave in ([1, 2], [3, 4, 5, 6]):
        _land(ledger, land, wave)
        sales = es.follow_course_sales(spark, land, f"{root}/sales", courses)
        facts = es.follow_course_facts(spark, land, f"{root}/facts", courses, teachers)
        monthly = es.follow_monthly_enrollments(spark, land, f"{root}/monthly", courses, teachers)
    assert sorted(sales.collect()) == sorted(prepare.course_sales(ledger, courses).collect())
    assert sorted(facts.collect()) == sorted(prepare.course_facts(ledger, courses, teachers).collect())
    assert sorted(monthly.collect()) == sorted(prepare.monthly_course_enrollments(ledger, courses, teachers).collect())
    c1 = {r["CourseID"]: r for r in sales.collect()}["C1"]
    assert c1["EnrollmentCount"] == 4 and c1["CourseRevenue"] == 40.0


def test_a_batch_replayed_after_a_crash_is_not_counted_twice(spark, tmp_path):
    courses, _, ledger = _tables(spark)
    land, root = str(tmp_path / "landing"), str(tmp_path / "sales")
    _land(ledger, land, [1, 2])
    es.follow_course_sales(spark, land, root, courses).collect()
    _land(ledger, land, [3, 6])
    first = sorted(es.follow_course_sales(spark, land, root, courses).collect())
    # As if the job had died after writing the batch and before committing it.
    for name in ("1", ".1.crc"):
        (tmp_path / "sales" / "checkpoint" / "commits" / name).unlink(missing_ok=True)
    assert sorted(es.follow_course_sales(spark, land, root, courses).collect()) == first


def test_a_batch_writes_only_the_keys_it_changed(spark, tmp_path):
    courses, _, ledger = _tables(spark)
    land, root = str(tmp_path / "landing"), str(tmp_path / "sales")
    for wave in ([1, 2], [3]):
        _land(ledger, land, wave)
        es.follow_course_sales(spark, land, root, courses)
    changed = VersionedTable(spark, f"{root}/totals").read(parts=["batch-1"])
    assert [r["CourseID"] for r in changed.collect()] == ["C2"]


def test_totals_are_kept_in_their_table_alone(spark, tmp_path):
    """Otherwise each micro-batch also pays for state of every shuffle partition."""
    courses, teachers, ledger = _tables(spark)
    land = str(tmp_path / "landing")
    _land(ledger, land, [1, 2, 3, 4, 5, 6])
    es.follow_course_sales(spark, land, str(tmp_path / "sales"), courses)
    es.follow_monthly_enrollments(spark, land, str(tmp_path / "monthly"), courses, teachers)
    for name in ("sales", "monthly"):
        assert (tmp_path / name / "checkpoint" / "commits" / "0").exists()
        assert not (tmp_path / name / "checkpoint" / "state").exists()


def test_stream_without_input_is_empty(spark, tmp_path):
    courses, _, _ = _tables(spark)
    (tmp_path / "landing").mkdir()
    assert es.follow_course_sales(spark, str(tmp_path / "landing"), str(tmp_path / "sales"), courses).count() == 0


def _forget_last_commit(root):
    """As if the job had died after writing a batch and before committing it."""
    last = max(int(p.name) for p in (root / "checkpoint" / "commits").iterdir() if p.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (root / "checkpoint" / "commits" / name).unlink(missing_ok=True)


def test_facts_merged_from_a_stream_survive_a_replayed_batch(spark, tmp_path):
    courses, teachers, ledger = _tables(spark)
    land, root = str(tmp_path / "landing"), tmp_path / "facts"
    for wave in ([1, 2], [3, 4, 5, 6]):
        _land(ledger, land, wave)
        es.follow_course_facts(spark, land, str(root), courses, teachers)
        _forget_last_commit(root)
        facts = es.follow_course_facts(spark, land, str(root), courses, teachers)
    assert sorted(facts.collect()) == sorted(prepare.course_facts(ledger, courses, teachers).collect())


def test_unique_ledger_knows_late_repeats_and_survives_a_replay(spark, tmp_path):
    _, _, ledger = _tables(spark)
    land, root = str(tmp_path / "landing"), tmp_path / "unique"
    (tmp_path / "landing").mkdir()
    assert es.follow_unique_enrollments(spark, land, str(root)).count() == 0
    for wave in ([1, 2], [3, 5], [1, 4, 6]):  # delivery 1 comes again much later
        _land(ledger, land, wave)
        es.follow_unique_enrollments(spark, land, str(root))
        _forget_last_commit(root)
        found = es.follow_unique_enrollments(spark, land, str(root))
    key = repr
    assert sorted(found.collect(), key=key) == sorted(ledger.distinct().collect(), key=key)


def test_quality_counts_match_the_report_after_every_batch(spark, tmp_path):
    courses, teachers, ledger = _tables(spark)
    land, root = str(tmp_path / "landing"), tmp_path / "quality"
    (tmp_path / "landing").mkdir()
    empty = es.follow_enrollment_quality(spark, land, str(root), courses, teachers).collect()
    assert len(empty) == 9 and all(r["failing"] == 0 and r["share"] is None for r in empty)
    for wave in ([1, 2], [3, 5], [1, 4, 6]):
        _land(ledger, land, wave)
        es.follow_enrollment_quality(spark, land, str(root), courses, teachers)
        _forget_last_commit(root)
        found = es.follow_enrollment_quality(spark, land, str(root), courses, teachers)
        landed = spark.read.schema(ENROLLMENTS).parquet(land)
        flagged, checks = quality.enrollment_check_flags(landed, courses.select("CourseID").distinct(), teachers.select("TeacherID"))
        report = quality.quality_report(quality.quarantine_rows(flagged, checks, ["TransactionID"]), checks, landed.count())
        assert sorted(found.collect()) == sorted(report.collect())


def test_compaction_changes_storage_and_not_the_rows(spark, tmp_path, monkeypatch):
    courses, teachers, ledger = _tables(spark)
    land, roots = str(tmp_path / "landing"), {name: str(tmp_path / name) for name in es.COMPACTED}

    def follow():
        return [es.follow_course_sales(spark, land, roots["stream_course_sales"], courses),
                es.follow_monthly_enrollments(spark, land, roots["stream_monthly_enrollments"], courses, teachers)]

    for wave in ([1, 2], [3], [1]):
        _land(ledger, land, wave)
        follow()
    # A batch arrives while the first compaction is at work.
    inner = latest_totals._newest
    arrived = []

    def slow(changes, keys):
        if not arrived:
            arrived.append(True)
            _land(ledger, land, [6])
            follow()
        return inner(changes, keys)

    monkeypatch.setattr(latest_totals, "_newest", slow)
    es.compact_stream_tables(spark, roots)
    before = [sorted(rows.collect()) for rows in follow()]
    final = {r["table_name"]: tuple(r)[1:] for r in es.compact_stream_tables(spark, roots).collect()}
    again = {r["table_name"]: tuple(r)[1:] for r in es.compact_stream_tables(spark, roots).collect()}
    after = [sorted(rows.collect()) for rows in follow()]
    landed = spark.read.schema(ENROLLMENTS).parquet(land)
    assert before == after == [sorted(prepare.course_sales(landed, courses).collect()),
                               sorted(prepare.monthly_course_enrollments(landed, courses, teachers).collect())]
    for name, (keys, stored_before, stored_after) in final.items():
        assert keys == stored_after <= stored_before and again[name] == (keys, keys, keys)
    _land(ledger, land, [4])
    assert {r["CourseID"] for r in follow()[0].collect()} == {"C1", "C2", "C9"}


def _kinds_of_state(checkpoint):
    return {f.suffix for f in (checkpoint / "state").rglob("[0-9]*.*")}


def test_the_unique_ledger_keeps_its_state_on_disk(spark, tmp_path):
    """Every TransactionID is remembered for good, which executor memory cannot hold."""
    ledger = _tables(spark)[2]
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    _land(ledger, str(tmp_path / "landing"), [1, 2, 3])
    assert es.follow_unique_enrollments(spark, str(tmp_path / "landing"), str(tmp_path / "unique")).count() == 3
    assert ".changelog" in (kinds := _kinds_of_state(tmp_path / "unique" / "checkpoint")) and ".delta" not in kinds
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_quality_counts_keep_their_state_on_disk(spark, tmp_path):
    courses, teachers, ledger = _tables(spark)
    _land(ledger, str(tmp_path / "landing"), [1, 2, 3])
    es.follow_enrollment_quality(spark, str(tmp_path / "landing"), str(tmp_path / "quality"), courses, teachers)
    assert ".changelog" in (kinds := _kinds_of_state(tmp_path / "quality" / "checkpoint")) and ".delta" not in kinds
