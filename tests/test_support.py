import pytest

from deskpulse.operators import agents, customers, sla, staging, support
from deskpulse.plans.models import Models
from tests.conftest import assert_same_rows, data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, duck_cache):
    folder = data_dir(request.param)
    return Models.from_folder(spark, folder), duck_cache(folder)


@pytest.mark.parametrize("name,sql", [
    ("stg_companies", staging.STG_COMPANIES_SQL),
    ("stg_tenants", staging.STG_TENANTS_SQL),
    ("stg_customers", staging.STG_CUSTOMERS_SQL),
    ("stg_threads", staging.STG_THREADS_SQL),
    ("stg_thread_events", staging.STG_THREAD_EVENTS_SQL),
    ("stg_sla_breaches", staging.STG_SLA_BREACHES_SQL),
    ("stg_company_snapshots", staging.STG_COMPANY_SNAPSHOTS_SQL),
    ("fact_threads", support.FACT_THREADS_SQL),
    ("dim_thread", support.DIM_THREAD_SQL),
    ("fact_thread_measures", support.FACT_THREAD_MEASURES_SQL),
    ("mart_support_monthly", support.MART_SUPPORT_MONTHLY_SQL),
])
def test_model_matches_sql(case, name, sql):
    models, con = case
    assert_same_rows(getattr(models, name), con, sql)



@pytest.mark.parametrize("name,sql", [
    ("dim_customer", customers.DIM_CUSTOMER_SQL),
    ("dim_company", customers.DIM_COMPANY_SQL),
    ("mart_customer_health", customers.MART_CUSTOMER_HEALTH_SQL),
    ("fact_sla_performance", sla.FACT_SLA_PERFORMANCE_SQL),
    ("mart_sla_monthly", sla.MART_SLA_MONTHLY_SQL),
    ("detected_sla_breaches", sla.DETECT_SLA_BREACHES_SQL),
    ("fact_agent_daily", agents.FACT_AGENT_DAILY_SQL),
    ("dim_agent_workload", agents.DIM_AGENT_WORKLOAD_SQL),
])
def test_warehouse_model_matches_sql(case, name, sql):
    models, con = case
    assert_same_rows(getattr(models, name), con, sql)
