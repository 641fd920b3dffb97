"""Metrics, per-account queries, quality checks, builds and history against
their reference SQL over the shipped tables."""

import pytest
from pyspark.sql import functions as F

from deskpulse import jobs
from deskpulse.operators import history, quality
from deskpulse.plans import build_sql, company_queries, metrics
from deskpulse.plans.models import Models
from tests.conftest import _sort_key, assert_same_rows, data_dir, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


METRIC_JOBS = sorted(metrics.STANDARD_METRIC_SQL)


@pytest.mark.parametrize("name", METRIC_JOBS)
def test_metric_requests_match_sql(spark, duck_cache, folder, name):
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_cache(folder),
                     metrics.STANDARD_METRIC_SQL[name])


def test_default_metric_request(spark, duck_cache, folder):
    assert_same_rows(jobs.metrics_request(spark, folder), duck_cache(folder),
                     metrics.DEFAULT_REQUEST_SQL)


def test_metric_requests_are_checked(spark, folder):
    fact = Models.from_folder(spark, folder).fact_mrr_monthly
    with pytest.raises(ValueError):
        metrics.metrics(fact, ["active_mrr"], grain="day")
    with pytest.raises(ValueError):
        metrics.metrics(fact, ["active_mrr"], ["channel"])
    with pytest.raises(ValueError):
        metrics.metrics(fact, ["active_mrr", "thread_volume"])
    q = metrics.metrics(fact, ["active_mrr", "avg_mrr_per_company"], ["company_tier"], "quarter")
    assert q.columns == ["quarter", "company_tier", "active_mrr", "avg_mrr_per_company"]


def test_ratio_is_divided_after_aggregating(spark, folder):
    fact = Models.from_folder(spark, folder).fact_threads
    by_year = metrics.metrics(fact, ["threads_resolved", "thread_volume", "resolution_rate"],
                              grain="year").collect()
    for r in by_year:
        assert r.resolution_rate == pytest.approx(r.threads_resolved / r.thread_volume)


@pytest.mark.parametrize("name,sql", [
    ("thread_metrics_api", company_queries.THREAD_METRICS_SQL),
    ("sla_performance_api", company_queries.SLA_PERFORMANCE_SQL),
    ("customer_health_api", company_queries.CUSTOMER_HEALTH_SQL),
])
def test_company_queries_match_sql(spark, duck_cache, folder, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_cache(folder), sql, ordered=True)


def test_company_query_filters(spark, duck_cache, folder):
    threads = Models.from_folder(spark, folder).stg_threads
    some = [r.company_id for r in threads.select("company_id").distinct().limit(3).collect()
            if r.company_id]
    got = company_queries.thread_metrics(threads, some, "2026-01-01", "2026-03-31", "email",
                                         "normal")
    where = (f"company_id IN ({', '.join(repr(c) for c in some)}) "
             "AND created_at >= TIMESTAMP '2026-01-01' AND created_at <= TIMESTAMP '2026-03-31' "
             "AND channel = 'email' AND priority = 'normal'")
    sql = company_queries.THREAD_METRICS_SQL.replace(
        "WHERE company_id IS NOT NULL", f"WHERE company_id IS NOT NULL AND {where}")
    assert_same_rows(got, duck_cache(folder), sql)


def test_approximate_quantiles_are_group_values_within_one_percent(spark, folder):
    threads = Models.from_folder(spark, folder).stg_threads
    approx = company_queries.thread_metrics(threads, approximate=True)
    keys = ["company_id", "date", "channel", "priority"]
    values = (threads.filter(F.col("company_id").isNotNull()
                             & F.col("first_response_time_mins").isNotNull())
              .groupBy("company_id", F.to_date("created_at").alias("date"), "channel", "priority")
              .agg(F.sort_array(F.collect_list("first_response_time_mins")).alias("v")))
    checked = 0
    for r in approx.join(values, keys).collect():
        v = r.v
        n = len(v)
        for p, got in ((0.5, r.median_frt_mins), (0.9, r.p90_frt_mins)):
            exact_rank = p * (n - 1)
            ranks = [i for i, x in enumerate(v) if x == got]
            assert ranks, "approximate quantile is not a value of the group"
            assert min(abs(i - exact_rank) for i in ranks) <= max(1.0, 0.01 * n)
            checked += 1
    assert checked > 0


@pytest.mark.parametrize("name,sql", [
    ("check_unique", quality.CHECK_UNIQUE_THREAD_IDS_SQL),
    ("check_not_null", quality.CHECK_NOT_NULL_CUSTOMER_COMPANY_SQL),
    ("check_accepted_values", quality.CHECK_ACCEPTED_CHANNELS_SQL),
])
def test_checks_match_sql(spark, duck_cache, folder, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_cache(folder), sql)


def test_quality_report_matches_sql(spark, duck_cache, folder):
    report = jobs.quality_report(spark, folder)
    assert report.count() == 34
    assert_same_rows(report, duck_cache(folder), build_sql.QUALITY_REPORT_SQL)


def test_quality_report_sees_broken_input(spark, folder):
    m = Models.from_folder(spark, folder)
    broken = m.dim_customer.unionByName(m.dim_customer.limit(1)).withColumn(
        "customer_status", F.when(F.col("customer_status") == "idle", "IDLE")
        .otherwise(F.col("customer_status")))
    checks = [c for c in quality.WAREHOUSE_CHECKS if c.model == "dim_customer"]
    got = {(r.column_name, r.check_name): r.failures
           for r in quality.quality_report({"dim_customer": broken}, checks).collect()}
    assert got[("customer_id", "unique")] == 1
    assert got[("customer_status", "accepted_values")] == 1
    assert got[("company_id", "not_null")] > 0


@pytest.mark.parametrize("name,sql", [
    ("load_sources", build_sql.LOAD_SOURCES_SQL),
    ("stage_sources", build_sql.STAGE_SOURCES_SQL),
])
def test_build_counts_match_sql(spark, duck_cache, folder, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_cache(folder), sql)


def test_warehouse_build_publishes_every_layer(spark, folder):
    summary = {r.table_name: r for r in jobs.warehouse_build(spark, folder).collect()}
    assert len(summary) == 22
    assert summary["time_spine"].row_count == 4018
    assert {r.layer for r in summary.values()} == {"staging", "warehouse", "mart"}
    assert summary["stg_threads"].row_count > 0


def test_monthly_status_matches_brute_force_sql(spark, duck_cache, folder):
    assert_same_rows(jobs.company_monthly_status_build(spark, folder), duck_cache(folder),
                     history.MONTHLY_STATUS_FROM_HISTORY_SQL)


def test_revenue_from_history_matches_sql(spark, duck_cache, folder):
    assert_same_rows(jobs.revenue_from_history(spark, folder), duck_cache(folder),
                     build_sql.REVENUE_FROM_HISTORY_SQL)


def test_snapshot_runs_match_closed_form_and_resume(spark, duck_cache, folder, tmp_path):
    from deskpulse.plans.snapshots import finished_runs, snapshot_companies
    from deskpulse.sources.readers import read_source, source_path
    companies = read_source(spark, source_path(folder, "companies"), "companies")
    store = str(tmp_path / "history")
    runs = history.monthly_runs()
    snapshot_companies(spark, companies, store, runs[:10])
    assert max(finished_runs(spark, store)) == runs[9]
    final = snapshot_companies(spark, companies, store, runs)
    assert max(finished_runs(spark, store)) == runs[-1]
    assert_same_rows(final, duck_cache(folder), history.COMPANY_SNAPSHOT_SQL)
    again = snapshot_companies(spark, companies, store, runs)
    assert sorted(finished_runs(spark, store)) == runs
    assert sorted(rows_of_spark(again), key=_sort_key) == sorted(rows_of_spark(final), key=_sort_key)
    overlaps = (final.alias("a").join(final.alias("b"), "company_id")
                .filter((F.col("a.valid_from") < F.col("b.valid_from"))
                        & (F.col("a.valid_to").isNull()
                           | (F.col("a.valid_to") > F.col("b.valid_from")))))
    assert overlaps.count() == 0


def test_runs_apart_and_together_give_the_same_history(spark, folder, tmp_path):
    from deskpulse.plans.snapshots import snapshot_companies
    from deskpulse.sources.readers import read_source, source_path
    companies = read_source(spark, source_path(folder, "companies"), "companies")
    runs = history.monthly_runs()[::3]
    snapshot_companies(spark, companies, str(tmp_path / "a"), runs[:4])
    apart = snapshot_companies(spark, companies, str(tmp_path / "a"), runs)
    together = snapshot_companies(spark, companies, str(tmp_path / "b"), runs)
    assert sorted(rows_of_spark(apart), key=_sort_key) == sorted(rows_of_spark(together),
                                                                 key=_sort_key)


def test_snapshots_close_vanished_and_reopen_returning_keys(spark, tmp_path):
    from deskpulse.plans.snapshots import snapshot_companies
    from tests.builders import rows, ts
    store = str(tmp_path)
    runs = ["2024-02-01 00:00:00", "2024-03-01 00:00:00", "2024-04-01 00:00:00"]
    c = rows(spark, "companies", dict(id="a", updated_at=ts("2024-01-10 00:00:00")),
             dict(id="b", updated_at=ts("2024-01-12 00:00:00")))
    snapshot_companies(spark, c, store, runs[:1])
    only_b = c.filter(F.col("id") == "b")
    a = snapshot_companies(spark, only_b, store, runs[:2]).filter("company_id = 'a'").collect()
    assert len(a) == 1 and str(a[0].valid_to) == "2024-03-01 00:00:00"
    back = rows(spark, "companies", dict(id="a", updated_at=ts("2024-02-20 00:00:00")))
    h = snapshot_companies(spark, only_b.unionByName(back), store, runs)
    a = sorted(h.filter("company_id = 'a'").collect(), key=lambda r: r.valid_from)
    assert len(a) == 2 and str(a[1].valid_from) == "2024-03-01 00:00:00" and a[1].valid_to is None


def test_a_run_writes_only_rows_that_it_opens_or_closes(spark, tmp_path):
    from deskpulse.plans.snapshots import finished_runs, snapshot_companies
    from tests.builders import rows, ts
    store = str(tmp_path)
    c = rows(spark, "companies", *[dict(id=i, updated_at=ts("2024-01-10 00:00:00")) for i in "abc"],
             dict(id="b", updated_at=ts("2024-02-12 00:00:00"), mrr_usd=7))
    runs = ["2024-02-01 00:00:00", "2024-03-01 00:00:00", "2024-04-01 00:00:00"]
    final = snapshot_companies(spark, c, store, runs)
    written = [[(r.company_id, r.part) for r in spark.read.schema("company_id string, part string")
                .parquet(folder).orderBy("company_id", "part").collect()]
               for _, folder in sorted(finished_runs(spark, store).items())]
    assert written == [[(i, "newest") for i in "abc"], [("b", "closed"), ("b", "newest")], []]
    assert final.count() == 4


def test_replaced_source_begins_a_new_history(spark, tmp_path):
    from deskpulse.plans.snapshots import snapshot_companies
    from tests.builders import rows, ts
    runs = ["2024-02-01 00:00:00", "2024-03-01 00:00:00"]
    for name in "abb":
        source = rows(spark, "companies", dict(id=name, updated_at=ts("2024-01-10 00:00:00")))
        found = snapshot_companies(spark, source, str(tmp_path), runs).collect()
        assert [(r.company_id, r.valid_to) for r in found] == [(name, None)]
    assert len(list(tmp_path.glob("series=*"))) == 2


def test_snapshot_changes_insert_update_repeat_delete(spark):
    from tests.builders import rows, ts
    from deskpulse.operators.staging import stg_companies
    v1 = stg_companies(rows(spark, "companies", dict(updated_at=ts("2024-01-10 00:00:00"))))
    v2 = stg_companies(rows(spark, "companies", dict(updated_at=ts("2024-02-10 00:00:00"),
                                                     mrr_usd=2000)))
    newest, closed, counts = history.empty_history(spark), 0, []
    for current, month in [(v1, 2), (v2, 3), (v2, 4), (v1.limit(0), 5), (v2, 6)]:
        changes = history.snapshot_changes(newest, current, f"2024-0{month}-01 00:00:00")
        closed += changes.where("part = 'closed'").count()
        newest = history.newest_rows(newest.unionByName(
            changes.where("part = 'newest'").drop("part")))
        counts.append((closed, newest.where("valid_to is null").count()))
    assert counts == [(0, 1), (1, 1), (1, 1), (2, 0), (2, 1)]
    assert str(newest.first().valid_from) == "2024-05-01 00:00:00"


def test_reports_run_off_a_published_build(spark, duck_cache, folder, tmp_path):
    from deskpulse.plans import analyses
    from deskpulse.plans.build import build_warehouse, published_models
    out = str(tmp_path / "wh")
    build_warehouse(spark, folder, out)
    stored = published_models(spark, folder, out)
    assert_same_rows(analyses.intervention_list(stored.dim_company), duck_cache(folder),
                     analyses.INTERVENTION_LIST_SQL)
    plan = stored.dim_company._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    # A second build replaces the first when it is complete; readers keep theirs.
    build_warehouse(spark, folder, out)
    again = published_models(spark, folder, out)
    assert again.folder != stored.folder
    assert again.dim_company.count() == stored.dim_company.count()


def test_status_from_snapshot_history_agrees_on_completed_months(spark, folder, tmp_path):
    from deskpulse.plans.snapshots import snapshot_companies
    from deskpulse.sources.readers import read_source, source_path
    companies = read_source(spark, source_path(folder, "companies"), "companies")
    stored = snapshot_companies(spark, companies, str(tmp_path / "h"))
    done = F.col("snapshot_month") < F.lit("2026-09-01").cast("date")
    a = history.monthly_status_from_snapshots(stored, "2026-09-30 23:59:59.999999").filter(done)
    b = history.monthly_status_from_history(companies, "2026-09-30 23:59:59.999999").filter(done)
    got, want = set(rows_of_spark(a)), set(rows_of_spark(b))
    assert want and got == want


def test_snapshot_job_goes_on_after_a_stop(spark):
    from deskpulse.plans.snapshots import finished_runs, snapshot_companies
    from deskpulse.session import stored_folder
    from deskpulse.sources.readers import read_source, source_path

    root = data_dir("sf0.001")
    store, runs = stored_folder(spark, "company_snapshot", root), history.monthly_runs()
    companies = read_source(spark, source_path(root, "companies"), "companies")
    snapshot_companies(spark, companies, store, runs[:40])
    before = finished_runs(spark, store)
    assert sorted(before) == runs[:40]
    jobs.company_snapshot(spark, root)
    after = finished_runs(spark, store)
    assert sorted(after) == runs and before.items() <= after.items()


def test_a_model_opens_only_its_own_sources(spark, tmp_path):
    source = data_dir("sf0.001")
    (tmp_path / "companies.parquet").symlink_to(f"{source}/companies.parquet")
    assert Models.from_folder(spark, str(tmp_path)).stg_companies.count() > 0
