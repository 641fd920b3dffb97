import re

import pytest

from deskpulse.plans import analyses as A
from deskpulse.plans.models import Models
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, duck_cache):
    folder = data_dir(request.param)
    return Models.from_folder(spark, folder), duck_cache(folder)


CASES = [
    ("customers_at_risk", lambda m: A.customers_at_risk(m.dim_customer), A.CUSTOMERS_AT_RISK_SQL),
    ("slowest_customers", lambda m: A.slowest_customers(m.dim_customer), A.SLOWEST_CUSTOMERS_SQL),
    ("active_customers_by_tier", lambda m: A.active_customers_by_tier(m.dim_customer),
     A.ACTIVE_CUSTOMERS_BY_TIER_SQL),
    ("intervention_list", lambda m: A.intervention_list(m.dim_company), A.INTERVENTION_LIST_SQL),
    ("account_overview", lambda m: A.account_overview(m.dim_company), A.ACCOUNT_OVERVIEW_SQL),
    ("account_speed", lambda m: A.account_speed(m.dim_company), A.ACCOUNT_SPEED_SQL),
    ("revenue_at_risk", lambda m: A.revenue_at_risk(m.dim_company), A.REVENUE_AT_RISK_SQL),
    ("open_priority_threads", lambda m: A.open_priority_threads(m.thread_detail),
     A.OPEN_PRIORITY_THREADS_SQL),
    ("resolution_distribution", lambda m: A.resolution_distribution(m.dim_thread),
     A.RESOLUTION_DISTRIBUTION_SQL),
    ("weekly_frt_by_channel", lambda m: A.weekly_frt_by_channel(m.fact_thread_measures),
     A.WEEKLY_FRT_BY_CHANNEL_SQL),
    ("resolution_rate_by_tier", lambda m: A.resolution_rate_by_tier(m.fact_thread_measures),
     A.RESOLUTION_RATE_BY_TIER_SQL),
    ("current_arr", lambda m: A.current_arr(m.fact_mrr_monthly), A.CURRENT_ARR_SQL),
    ("mrr_trend", lambda m: A.mrr_trend(m.fact_mrr_monthly), A.MRR_TREND_SQL),
    ("net_new_mrr_trend", lambda m: A.net_new_mrr_trend(m.fact_mrr_monthly),
     A.NET_NEW_MRR_TREND_SQL),
    ("critical_sla_accounts", lambda m: A.critical_sla_accounts(m.fact_sla_performance),
     A.CRITICAL_SLA_ACCOUNTS_SQL),
    ("company_sla_trend", lambda m: A.company_sla_trend(m.fact_sla_performance),
     A.COMPANY_SLA_TREND_SQL),
    ("overloaded_agents", lambda m: A.overloaded_agents(m.dim_agent_workload),
     A.OVERLOADED_AGENTS_SQL),
    ("agent_comparison", lambda m: A.agent_comparison(m.dim_agent_workload),
     A.AGENT_COMPARISON_SQL),
    ("agent_weekly_frt", lambda m: A.agent_weekly_frt(m.fact_agent_daily), A.AGENT_WEEKLY_FRT_SQL),
    ("agent_rolling_frt", lambda m: A.agent_rolling_frt(m.fact_agent_daily),
     A.AGENT_ROLLING_FRT_SQL),
    ("team_weekly_resolution", lambda m: A.team_weekly_resolution(m.fact_agent_daily),
     A.TEAM_WEEKLY_RESOLUTION_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_analysis_matches_sql(case, name, build, sql):
    models, con = case
    assert_same_rows(build(models), con, sql)


def test_sorted_reports_keep_their_order(case):
    models, con = case
    assert_same_rows(A.mrr_trend(models.fact_mrr_monthly), con, A.MRR_TREND_SQL, ordered=True)
    assert_same_rows(A.net_new_mrr_trend(models.fact_mrr_monthly), con, A.NET_NEW_MRR_TREND_SQL,
                     ordered=True)


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_sorted_reports_match_sql_order(case, name, build, sql):
    models, con = case
    if re.search(r"ORDER BY [^)]*$", sql.strip()):
        assert_same_rows(build(models), con, sql, ordered=True)
