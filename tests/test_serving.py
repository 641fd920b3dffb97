"""Serving tables: layout, replacement at once, partition pruning and the
incremental refresh streams (restart, replay, late rows, spam)."""

import glob
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from deskpulse.operators import staging
from deskpulse.plans import company_queries
from deskpulse.sources import keys, parts, sinks, versions
from deskpulse.sources.readers import read_source, source_path
from deskpulse.sources.sinks import planned_partitions, read_serving_table, write_serving_table
from deskpulse.streaming import serving
from tests.builders import rows, ts
from tests.conftest import _sort_key, data_dir, rows_of_spark


def same(a, b):
    assert a.columns == b.columns
    assert sorted(rows_of_spark(a), key=_sort_key) == sorted(rows_of_spark(b), key=_sort_key)


@pytest.fixture(scope="module")
def threads(spark):
    folder = data_dir("odd")
    return read_source(spark, source_path(folder, "threads"), "threads")


def test_export_layout(spark, threads, tmp_path):
    path = str(tmp_path / "threads")
    stored = write_serving_table(staging.stg_threads(threads), path, "created_at", "thread_id")
    same(stored, staging.stg_threads(threads).withColumn(
        "ym", (F.year("created_at") * 100 + F.month("created_at")).cast("int")))
    parts = sorted(os.path.basename(p) for p in glob.glob(f"{path}/data/*/ym=*"))
    assert parts and all(p.startswith("ym=") for p in parts)
    for f in glob.glob(f"{path}/data/*/ym=*/*.parquet"):
        t = pq.read_table(f, columns=["company_id", "created_at", "thread_id"]).to_pylist()
        keys = [(r["company_id"] is not None, r["company_id"] or "", r["created_at"],
                 r["thread_id"]) for r in t]
        assert keys == sorted(keys), f"{f} is not sorted by company, time and id"


def test_large_tables_are_sorted_by_many_tasks(spark):
    # Rows that take 256 MB by Spark's estimate.
    assert planned_partitions(spark.range(2 ** 25)) >= 4


class Stopped(Exception):
    pass


def stop_at(monkeypatch, step):
    """Make the next write end as if the job had been stopped there."""
    commit, write = versions.commit, serving.write_months

    def stopped(*args):
        monkeypatch.undo()
        if step == "after the commit":
            commit(*args)
        raise Stopped

    def half_written(*args):
        monkeypatch.undo()
        write(*args)
        raise Stopped
    if step == "after the data":
        monkeypatch.setattr(serving, "write_months", half_written)
    else:
        monkeypatch.setattr(versions, "commit", stopped)


STEPS = ("after the data", "before the commit", "after the commit")


def test_readers_find_the_old_table_until_the_new_one_is_whole(spark, threads, tmp_path,
                                                               monkeypatch):
    path = str(tmp_path / "threads")
    old = staging.stg_threads(threads).limit(10)
    before = write_serving_table(old, path, "created_at", "thread_id")
    stop_at(monkeypatch, "before the commit")
    with pytest.raises(Stopped):
        write_serving_table(staging.stg_threads(threads), path, "created_at", "thread_id")
    assert read_serving_table(spark, path).count() == 10
    after = write_serving_table(staging.stg_threads(threads), path, "created_at", "thread_id")
    assert after.count() == staging.stg_threads(threads).count()
    assert before.count() == 10, "a reader keeps the version it started with"
    # The stopped write's folder is in no version; the first table still is.
    assert len(versions.unused_folders(spark, path)) == 1
    assert len(versions.unused_folders(spark, path, keep=1)) == 2


def test_company_query_prunes_serving_partitions(spark, threads, tmp_path):
    path = str(tmp_path / "threads")
    write_serving_table(staging.stg_threads(threads), path, "created_at", "thread_id")
    table = read_serving_table(spark, path)
    q = company_queries.thread_metrics(table, ["x"], "2026-01-01", "2026-02-15")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ym" in plan and "202601" in plan
    assert "PushedFilters" in plan and "company_id" in plan


def _land(spark, df, folder, files):
    df.repartition(files, F.xxhash64(*df.columns)).write.mode("append").parquet(folder)


def test_thread_refresh_equals_export_after_restart_and_replay(spark, threads, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "serving", "ck"))
    half = threads.filter(F.xxhash64("id", "updated_at") % 2 == 0)
    rest = threads.exceptAll(half)
    _land(spark, half, landing, 3)
    serving.refresh_serving_threads(spark, landing, out, ck)
    _land(spark, rest, landing, 3)
    serving.refresh_serving_threads(spark, landing, out, ck)
    want = staging.stg_threads(threads).withColumn(
        "ym", (F.year("created_at") * 100 + F.month("created_at")).cast("int"))
    same(read_serving_table(spark, out), want)
    # The same rows from another stream change nothing either.
    serving.merge_latest_versions(staging.shape_threads(rest), 0, "again", out, "thread_id",
                                  "created_at")
    same(read_serving_table(spark, out), want)


REFRESHES = {
    "threads": (serving.refresh_serving_threads, staging.stg_threads, "created_at"),
    "customers": (serving.refresh_serving_customers, staging.stg_customers, "created_at"),
    "sla_breaches": (serving.refresh_serving_breaches, staging.stg_sla_breaches, "breached_at"),
}


@pytest.mark.parametrize("step", STEPS)
@pytest.mark.parametrize("name", REFRESHES)
def test_a_stopped_refresh_goes_on_without_loss_or_repeats(spark, tmp_path, monkeypatch, name,
                                                           step):
    refresh, stage, time_col = REFRESHES[name]
    source = read_source(spark, source_path(data_dir("odd"), name), name)
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "serving", "ck"))
    source.repartition(2, F.xxhash64(*source.columns)).write.parquet(landing)
    refresh(spark, landing, out, ck)
    source.limit(0).write.mode("append").parquet(landing)
    more = source.filter(F.xxhash64(*source.columns) % 3 == 0)
    more.write.mode("append").parquet(landing)
    stop_at(monkeypatch, step)
    with pytest.raises(StreamingQueryException):
        refresh(spark, landing, out, ck)
    refresh(spark, landing, out, ck)
    arrived = source.unionByName(more)
    same(read_serving_table(spark, out), stage(arrived).withColumn(
        "ym", (F.year(time_col) * 100 + F.month(time_col)).cast("int")))


def test_many_small_files_arrive_in_one_batch(spark, threads, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "serving", "ck"))
    threads.repartition(50).write.parquet(landing)
    query = serving.refresh_serving_threads(spark, landing, out, ck)
    assert query.lastProgress["batchId"] == 0
    files = glob.glob(f"{out}/data/*/ym=*/*.parquet")
    assert len(files) == len(glob.glob(f"{out}/data/*/ym=*"))


def test_months_with_many_batches_are_written_as_one_again(spark, tmp_path):
    out = str(tmp_path / "serving")
    one = staging.stg_sla_breaches(rows(spark, "sla_breaches", {}))
    for epoch in range(serving.MAX_FOLDERS + 2):
        serving.append_log_rows(one, epoch, "log", out, "breached_at", "breach_id")
    assert read_serving_table(spark, out).count() == serving.MAX_FOLDERS + 2
    assert [len(f) for f in versions.current(spark, out)["months"].values()] == [2]


def test_refresh_goes_on_from_an_exported_customer_table(spark, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "serving", "ck"))
    flagged = rows(spark, "customers", dict(id="u1"),
                   dict(id="u2", is_spam=True, updated_at=ts("2024-05-01 00:00:00")))
    newest = staging.shape_customers(flagged)
    write_serving_table(staging.not_spam(newest), out, "created_at", "customer_id",
                        removed=newest.filter("is_spam"))
    rows(spark, "customers", dict(id="u2", updated_at=ts("2024-04-01 00:00:00"))
         ).write.parquet(landing)
    serving.refresh_serving_customers(spark, landing, out, ck)
    assert [r.customer_id for r in read_serving_table(spark, out).collect()] == ["u1"]
    stored = glob.glob(f"{out}/data/version=*/ym=*/*.parquet")
    assert {i for f in stored for i in pq.read_table(f)["customer_id"].to_pylist()} == {"u1"}


def test_a_batch_reads_only_the_buckets_of_its_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keys, "BUCKET_KEYS", 10)
    out = str(tmp_path / "serving")
    merge = lambda made, epoch: serving.merge_latest_versions(
        staging.shape_threads(rows(spark, "threads", *made)), epoch, "s", out, "thread_id", "created_at")
    merge([dict(id=f"t{i}") for i in range(100)], 0)
    merge([dict(id=f"n{i}") for i in range(100)], 1)
    read, seen = parts.PartStore.read, []

    def noted(self, name, wanted=None):
        seen.append(len(self.parts(name)) if wanted is None else len(wanted))
        return read(self, name, wanted)

    monkeypatch.setattr(parts.PartStore, "read", noted)
    before = versions.current(spark, out)["keys"]["keys"]["parts"]
    merge([dict(id="t7", updated_at=ts("2026-10-01 00:00:00"), created_at=ts("2026-08-01 00:00:00"))], 2)
    after = versions.current(spark, out)["keys"]["keys"]["parts"]
    assert len(before) > 10 and seen == [1, 1]
    assert sum(before[b] != after[b] for b in before) == 1
    got = read_serving_table(spark, out)
    assert got.count() == 200 and got.where("ym = 202608").count() == 1


def test_a_batch_exchanges_stored_rows_once(spark, tmp_path, monkeypatch, capsys):
    out, layout, seen = str(tmp_path / "serving"), sinks.serving_layout, []
    merge = lambda made, epoch: serving.merge_latest_versions(
        staging.shape_threads(rows(spark, "threads", *made)), epoch, "s", out, "thread_id", "created_at")
    merge([dict(id=f"t{i}") for i in range(9)], 0)

    def noted(*args):
        seen.append(layout(*args))
        return seen[-1]

    monkeypatch.setattr(sinks, "serving_layout", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        later = ts("2026-10-01 00:00:00")
        # One thread stays in its place, one goes to another account, one is new.
        merge([dict(id="t1", title="same place", updated_at=later),
               dict(id="t2", company_id="c0", updated_at=later), dict(id="t9")], 1)
        capsys.readouterr()
        seen[-1].explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert len([columns for columns in moved if "title" in columns]) == 1
    got = {r.thread_id: (r.company_id, r.title) for r in read_serving_table(spark, out).collect()}
    want = {f"t{i}": ("c1", "Login fails") for i in range(10)}
    assert got == want | {"t1": ("c1", "same place"), "t2": ("c0", "Login fails")}
    assert read_serving_table(spark, out).count() == 10


def test_late_older_version_does_not_replace_newer(spark, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "serving", "ck"))
    new = rows(spark, "threads", dict(status="done", updated_at=ts("2026-09-03 00:00:00")))
    old = rows(spark, "threads", dict(status="todo", updated_at=ts("2026-09-01 00:00:00")))
    new.write.mode("append").parquet(landing)
    serving.refresh_serving_threads(spark, landing, out, ck)
    old.write.mode("append").parquet(landing)
    serving.refresh_serving_threads(spark, landing, out, ck)
    assert [r.status for r in read_serving_table(spark, out).collect()] == ["done"]


def test_customer_refresh_drops_newly_flagged_spam(spark, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "serving", "ck"))
    rows(spark, "customers", dict(id="u1"), dict(id="u2", created_at=ts("2024-03-01 00:00:00"))
         ).write.mode("append").parquet(landing)
    serving.refresh_serving_customers(spark, landing, out, ck)
    assert read_serving_table(spark, out).count() == 2
    rows(spark, "customers", dict(id="u2", is_spam=True, created_at=ts("2024-03-01 00:00:00"),
                                  updated_at=ts("2024-05-01 00:00:00"))
         ).write.mode("append").parquet(landing)
    serving.refresh_serving_customers(spark, landing, out, ck)
    # A clean but older version arriving late must not bring the user back.
    rows(spark, "customers", dict(id="u2", created_at=ts("2024-03-01 00:00:00"),
                                  updated_at=ts("2024-04-01 00:00:00"))
         ).write.mode("append").parquet(landing)
    serving.refresh_serving_customers(spark, landing, out, ck)
    assert [r.customer_id for r in read_serving_table(spark, out).collect()] == ["u1"]


def test_breach_refresh_lands_each_row_once(spark, tmp_path):
    folder = data_dir("odd")
    breaches = read_source(spark, source_path(folder, "sla_breaches"), "sla_breaches")
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "serving", "ck"))
    _land(spark, breaches, landing, 3)
    serving.refresh_serving_breaches(spark, landing, out, ck)
    serving.refresh_serving_breaches(spark, landing, out, ck)
    got = read_serving_table(spark, out)
    want = staging.stg_sla_breaches(breaches).withColumn(
        "ym", (F.year("breached_at") * 100 + F.month("breached_at")).cast("int"))
    same(got, want)


def test_a_version_that_moves_month_leaves_its_old_partition(spark, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "serving", "ck"))
    rows(spark, "threads", dict(created_at=ts("2026-08-31 23:00:00"),
                                updated_at=ts("2026-09-01 00:00:00"))
         ).write.mode("append").parquet(landing)
    serving.refresh_serving_threads(spark, landing, out, ck)
    rows(spark, "threads", dict(created_at=ts("2026-09-01 01:00:00"),
                                updated_at=ts("2026-09-02 00:00:00"))
         ).write.mode("append").parquet(landing)
    serving.refresh_serving_threads(spark, landing, out, ck)
    got = [(r.thread_id, r.ym) for r in read_serving_table(spark, out).collect()]
    assert got == [("t1", 202609)]
