"""Invariants across models: every model is unique on its key, and totals
agree between the thread fact, the daily measures and the monthly mart."""

import pytest
from pyspark.sql import functions as F

from deskpulse.plans.metrics import metrics
from deskpulse.plans.models import Models
from tests.conftest import data_dir

KEYS = {
    "stg_companies": ["company_id"], "stg_tenants": ["tenant_id"],
    "stg_customers": ["customer_id"], "stg_threads": ["thread_id"],
    "fact_threads": ["thread_id"], "dim_thread": ["thread_id"],
    "dim_customer": ["customer_id"], "dim_company": ["company_id"],
    "fact_thread_measures": ["created_date", "channel", "priority", "company_tier"],
    "fact_sla_performance": ["breach_month", "company_id", "company_tier", "sla_type"],
    "fact_agent_daily": ["activity_date", "agent_id", "agent_name"],
    "dim_agent_workload": ["agent_id", "agent_name"],
    "fact_mrr_monthly": ["snapshot_month", "company_tier"],
    "fact_company_cohorts": ["cohort_month", "period_month", "company_tier"],
    "mart_support_monthly": ["report_month", "company_id", "company_name", "company_tier",
                             "region"],
    "mart_revenue_monthly": ["report_month", "company_tier"],
    "mart_sla_monthly": ["report_month", "company_tier"],
    "mart_customer_health": ["company_tier"],
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def models(request, spark):
    return Models.from_folder(spark, data_dir(request.param))


@pytest.mark.parametrize("name", sorted(KEYS))
def test_grain_is_unique(models, name):
    df = getattr(models, name)
    keys = [F.coalesce(F.col(k).cast("string"), F.lit("\u0000null")) for k in KEYS[name]]
    assert df.groupBy(*keys).count().filter("count > 1").count() == 0


def test_thread_totals_agree(models):
    n = models.fact_threads.count()
    assert models.fact_thread_measures.agg(F.sum("total_threads")).first()[0] == n
    assert models.mart_support_monthly.agg(F.sum("thread_volume")).first()[0] == n
    assert models.dim_company.agg(F.sum("total_threads")).first()[0] == (
        models.fact_threads.join(models.stg_companies.select("company_id"), "company_id").count())


def test_resolution_rate_matches_summed_measures(models):
    by_month = {r.month: r.resolution_rate for r in metrics(
        models.fact_threads, ["resolution_rate"], grain="month").collect()}
    summed = (models.fact_thread_measures
              .groupBy(F.trunc("created_date", "month").alias("month"))
              .agg((F.sum("resolved_threads") / F.sum("total_threads")).alias("rate")).collect())
    assert by_month and all(by_month[r.month] == pytest.approx(r.rate) for r in summed)


def test_agent_days_add_up_to_assigned_threads(models):
    assigned = models.stg_threads.filter(F.col("is_assigned")).count()
    assert models.fact_agent_daily.agg(F.sum("threads_assigned")).first()[0] == assigned
    assert models.dim_agent_workload.agg(F.sum("total_threads")).first()[0] == assigned
