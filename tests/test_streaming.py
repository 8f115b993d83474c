"""Streams resume from their checkpoint without losing or repeating input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.operators import files, history, runs
from fieldwork.sources import sinks
from fieldwork.sources.tables import Tables
from fieldwork.streaming import ingest, progress, runlog, state
from tests.compare import multiset


def split_into(df, folder: str, column: str, parts: int, first: int) -> None:
    """Write ``df`` as ``parts`` files cut by ``column``; only the first ``first`` now."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column)))
    for i in range(1, parts + 1):
        target = os.path.join(folder, f"pending-{i}") if i > first else os.path.join(folder, "live")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(target)


def release(folder: str) -> None:
    """Move the pending files into the watched folder, one part at a time."""
    pending = sorted(p for p in os.listdir(folder) if p.startswith("pending-"))
    part = os.path.join(folder, pending[0])
    for name in os.listdir(part):
        if name.endswith(".parquet"):
            os.rename(os.path.join(part, name), os.path.join(folder, "live", f"{pending[0]}-{name}"))
    os.rename(part, os.path.join(folder, "released-" + pending[0]))


def test_run_log_state_resumes(spark, sf001):
    t = Tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="runlog-")
    split_into(t.task_log, work, "event_no", 3, first=2)
    live, state_root, ckpt = os.path.join(work, "live"), os.path.join(work, "state"), os.path.join(work, "ckpt")
    runlog.stream_run_log_state(spark, live, state_root, ckpt, max_files_per_trigger=1).collect()
    release(work)
    resumed = runlog.stream_run_log_state(spark, live, state_root, ckpt, max_files_per_trigger=1)
    assert multiset(resumed.collect()) == multiset(runs.run_log_state(t.task_log).collect())
    batches = [spark.read.parquet(f"{state_root}/batch={i}") for i in range(len(os.listdir(state_root)))]
    again = runlog.stream_run_log_state(spark, live, state_root, ckpt)
    assert len(os.listdir(state_root)) == len(batches) == 3
    assert multiset(again.collect()) == multiset(resumed.collect())
    # Each micro-batch wrote the runs of its own events and no others.
    parts = sorted((spark.read.parquet(os.path.join(live, n)) for n in os.listdir(live) if n.endswith(".parquet")), key=lambda p: p.agg(F.min("event_no")).first()[0])
    assert [sorted(r[0] for r in b.select("log_id").collect()) for b in batches] == [
        sorted(r[0] for r in p.select("log_id").distinct().collect()) for p in parts
    ]


def test_old_versions_of_the_same_run_go(spark, tmp_path):
    def one(value):
        return spark.createDataFrame([(value,)], "v int")

    root = str(tmp_path / "state")
    state.VersionedState(spark, root).write(one(0), 0)
    later = state.VersionedState(spark, root)
    for batch in range(1, 8):
        assert later.before(batch).first().v == batch - 1
        later.write(one(batch), batch)
        later.write(one(batch), batch)  # a replay
    assert sinks.list_versions(spark, root) == [1, 6, 7, 8]  # the first is another run's
    assert later.current().first().v == 7


def test_task_outcomes_resume(spark, sf001):
    t = Tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="outcomes-")
    split_into(t.task_log, work, "event_no", 2, first=1)
    live = os.path.join(work, "live")
    args = (os.path.join(work, "state"), os.path.join(work, "out"), os.path.join(work, "ckpt"))
    runlog.stream_task_daily_outcomes(spark, live, *args).collect()
    release(work)
    final = runlog.stream_task_daily_outcomes(spark, live, *args)
    assert multiset(final.collect()) == multiset(runs.daily_outcomes(runs.run_log_state(t.task_log)).collect())


def test_progress_resumes(spark, sf001):
    t = Tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="progress-")
    split_into(t.export_rows, work, "path", 3, first=1)
    live, counts, ckpt = os.path.join(work, "live"), os.path.join(work, "counts"), os.path.join(work, "ckpt")
    progress.stream_fieldwork_progress(spark, live, t.export_files, counts, ckpt).collect()
    release(work)
    release(work)
    final = progress.stream_fieldwork_progress(spark, live, t.export_files, counts, ckpt, max_files_per_trigger=1)
    expected = history.progress(files.daily_files(t.export_files), t.export_rows)
    assert multiset(final.collect()) == multiset(expected.select(*final.columns).collect())


def test_ingest_applies_each_file_once(spark, sf001):
    t = Tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="ingest-")
    t.export_files.coalesce(1).write.parquet(os.path.join(work, "live"))
    live = os.path.join(work, "live")
    roots = dict(ledger_root=os.path.join(work, "ledger"), archive_root=os.path.join(work, "archive"), checkpoint=os.path.join(work, "ckpt"))

    def clock():
        return dt.datetime(2024, 3, 2, 6, 0)

    first = ingest.incremental_status_ingest(
        spark, live, t.export_rows, t.sample_sheet, t.invite_list, t.wave_ledger, clock=clock, **roots
    )
    from fieldwork.operators import ledger
    from fieldwork.plans.common import status_batch

    reference = ledger.upsert_status(t.wave_ledger, status_batch(t), settings.CURRENT_WAVE, settings.RUN_TS)
    assert multiset(first.collect()) == multiset(reference.select(*first.columns).collect())
    versions = sinks.list_versions(spark, roots["ledger_root"])
    second = ingest.incremental_status_ingest(
        spark, live, t.export_rows, t.sample_sheet, t.invite_list, t.wave_ledger, clock=clock, **roots
    )
    assert sinks.list_versions(spark, roots["ledger_root"]) == versions
    assert multiset(second.collect()) == multiset(first.collect())


def test_table_folders_and_old_files_are_read(spark, sf001):
    """A table stored as a folder of several files, one of them a month older than the rest."""
    t = Tables(spark, sf001)
    table = os.path.join(tempfile.mkdtemp(prefix="folder-"), "task_log.parquet")
    t.task_log.repartition(3).write.parquet(table)
    old = sorted(n for n in os.listdir(table) if n.endswith(".parquet"))[1]
    month_ago = dt.datetime.now().timestamp() - 30 * 86400
    os.utime(os.path.join(table, old), (month_ago, month_ago))
    seen = []
    state.run_available(state.file_stream(spark, table, 1), lambda batch, _: seen.append(batch.count()), tempfile.mkdtemp(prefix="seen-"))
    assert len(seen) == 3 and sum(seen) == t.task_log.count()
