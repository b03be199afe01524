"""Totals per key kept current by a stream, in a table that micro-batches are merged into by key.

A micro-batch is added up by key, so that it writes one row for each key it has,
to a folder of its own, which then joins the versioned table.  The rows of a key
add up to its newest totals.  So a micro-batch costs what it brings, however much
came before, and no state is kept outside the table.  A micro-batch replayed after
a restart finds its number taken and adds nothing.  Compaction folds the rows of
a key into one, also while the stream goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.sources.versions import Version, VersionedTable


def run_available(stream: DataFrame, root: str, sink: Callable[[DataFrame, int], None]) -> None:
    """Process everything that has arrived, in micro-batches, then stop.

    The checkpoint lies under ``root``, next to what ``sink`` writes there, so a
    later run resumes after the last finished batch and never meets output of
    another checkpoint.
    """
    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def _table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/totals")


def follow_totals(spark: SparkSession, arrivals: DataFrame, totals: Callable[[DataFrame], DataFrame], root: str,
                  keys: Sequence[str]) -> DataFrame:
    """Bring the table under ``root`` up to date with a stream; returns its current rows.

    ``totals`` makes one row per ``keys`` of the rows it is given, with measures that may be added.
    """
    table = _table(spark, root)
    schema = totals(spark.createDataFrame([], arrivals.schema)).schema.json()
    # A table without rows, so that a stream without input has a result too.
    table.change(lambda now: None if now.number else Version(notes={"schema": schema, "batch": -1}))

    def sink(batch: DataFrame, batch_id: int) -> None:
        if table.current().notes["batch"] >= batch_id:
            return
        folder = table.new_folder()
        totals(batch).write.parquet(folder)
        table.change(lambda now: None if now.notes["batch"] >= batch_id else Version(
            parts=now.parts | {f"batch-{batch_id}": folder}, notes={"schema": schema, "batch": batch_id}))

    run_available(arrivals, root, sink)
    return current_totals(spark, root, keys)


def _newest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return changes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in changes.columns if c not in keys])


def current_totals(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The newest totals of every key."""
    return _newest(_table(spark, root).read(), keys)


def compact_totals(spark: SparkSession, root: str, keys: Sequence[str]) -> tuple[int, int, int]:
    """Replace the changes stored so far by one row for each key; returns keys, rows before and rows after.

    Batches that arrive meanwhile stay as they are and are added to it.
    Readers see the same rows throughout.  Without outdated rows nothing changes.
    """
    table = _table(spark, root)
    now = table.current()
    changes = table.read(now)
    before, newest = changes.count(), _newest(changes, keys)
    if len(now.parts) < 2:
        return before, before, before
    folder = table.new_folder()
    newest.write.parquet(folder)
    kept = spark.read.schema(newest.schema).parquet(folder).count()

    def fold(latest: Version) -> Version | None:
        if not now.parts.items() <= latest.parts.items():  # another compaction was faster
            return None
        later = {name: part for name, part in latest.parts.items() if name not in now.parts}
        return Version(parts={f"upto-{now.notes['batch']}": folder} | later, notes=latest.notes)

    table.change(fold)
    return kept, before, kept
