"""Entry points: one job per report or table, each taking a Spark session
and the folder holding the seven source tables, and returning a DataFrame.

Jobs that publish tables write them into a new folder under the session's
shared work folder (see ``deskpulse.session.work_root``) and return what was
stored. Every job reads the whole source tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse import DEFAULT_AS_OF
from deskpulse.functions.exprs import as_of_literal
from deskpulse.operators import (agents, conversations, customers, distributions, hindsight,
                                 history, quality, revenue, speed, staging, support)
from deskpulse.plans import analyses as A
from deskpulse.plans import build, company_queries, metrics, timeline
from deskpulse.plans.models import Models
from deskpulse.plans.snapshots import snapshot_companies
from deskpulse.session import run_folder, stored_folder, use_utc
from deskpulse.sources.readers import read_source, source_path
from deskpulse.sources.sinks import write_serving_table, write_table


def models(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> Models:
    use_utc(spark)
    return Models.from_folder(spark, root, as_of)


def with_stored(m: Models, spark: SparkSession, **tables: tuple[str, ...]) -> Models:
    """The models with some staged tables (and only the columns named) written
    to the work folder first.

    Spark splits a very large account in a join only if the other side is a
    plain scan, and a table that two parts of a model read is staged once."""
    folder = run_folder(spark, "staged")
    for name, columns in tables.items():
        staged = getattr(m, name)
        setattr(m, name, write_table(staged.select(*columns) if columns else staged,
                                     f"{folder}/{name}"))
    return m


# What account roll-ups and user health read of a thread.
SIGNAL_COLUMNS = ("thread_id", "customer_id", "company_id", "is_resolved", "is_escalated",
                  "is_high_priority", "first_response_time_mins", "resolution_time_mins",
                  "created_at")


def with_accounts(m: Models) -> Models:
    """The models for reports on user health, with the accounts stored first."""
    return with_stored(m, m.sources.spark, stg_companies=())


def accounts(spark: SparkSession, root: str) -> DataFrame:
    """The account dimension; threads and accounts, which it reads twice, are staged once."""
    return with_stored(models(spark, root), spark, stg_companies=(),
                       stg_threads=SIGNAL_COLUMNS).dim_company


# Staging
def stg_companies(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_companies


def stg_tenants(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_tenants


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_customers


def stg_threads(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_threads


def stg_thread_events(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_thread_events


def stg_sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_sla_breaches


def stg_company_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_company_snapshots


def detect_sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    """First-response breaches derived from thread timings and tier targets."""
    return models(spark, root).detected_sla_breaches


def mask_customer_pii(spark: SparkSession, root: str) -> DataFrame:
    """Staged users with e-mail addresses replaced by their SHA-256 digest."""
    return staging.mask_pii(models(spark, root).stg_customers, ("email",))


# Warehouse and marts
def fact_threads(spark: SparkSession, root: str) -> DataFrame:
    return with_stored(models(spark, root), spark, stg_companies=()).fact_threads


def dim_thread(spark: SparkSession, root: str) -> DataFrame:
    return with_stored(models(spark, root), spark, stg_companies=()).dim_thread


def fact_thread_measures(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).fact_thread_measures


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return with_accounts(models(spark, root)).dim_customer


def dim_company(spark: SparkSession, root: str) -> DataFrame:
    return accounts(spark, root)


def fact_sla_performance(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).fact_sla_performance


def fact_agent_daily(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).fact_agent_daily


def dim_agent_workload(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_agent_workload


def fact_mrr_monthly(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).fact_mrr_monthly


def fact_company_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).fact_company_cohorts


def mart_support_monthly(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).mart_support_monthly


def mart_customer_health(spark: SparkSession, root: str) -> DataFrame:
    """The health mart, best tier first."""
    return customers.by_tier_rank(with_accounts(models(spark, root)).mart_customer_health)


def mart_sla_monthly(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).mart_sla_monthly


def mart_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).mart_revenue_monthly


# Documented analyses
def customers_at_risk(spark: SparkSession, root: str) -> DataFrame:
    return A.customers_at_risk(with_accounts(models(spark, root)).customer_health)


def slowest_customers(spark: SparkSession, root: str) -> DataFrame:
    return A.slowest_customers(with_accounts(models(spark, root)).customer_health)


def active_customers_by_tier(spark: SparkSession, root: str) -> DataFrame:
    return A.active_customers_by_tier(with_accounts(models(spark, root)).customer_health)


def intervention_list(spark: SparkSession, root: str) -> DataFrame:
    return A.intervention_list(accounts(spark, root))


def account_overview(spark: SparkSession, root: str) -> DataFrame:
    return A.account_overview(accounts(spark, root))


def account_speed(spark: SparkSession, root: str) -> DataFrame:
    return A.account_speed(accounts(spark, root))


def revenue_at_risk(spark: SparkSession, root: str) -> DataFrame:
    return A.revenue_at_risk(accounts(spark, root))


def open_priority_threads(spark: SparkSession, root: str) -> DataFrame:
    m = with_stored(models(spark, root), spark, stg_companies=())
    return A.open_priority_threads(m.thread_detail)


def resolution_distribution(spark: SparkSession, root: str) -> DataFrame:
    days = models(spark, root).thread_days
    return A.resolution_distribution(days.withColumn("resolution_bucket",
                                                     support.resolution_bucket()))


def weekly_frt_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return A.weekly_frt_by_channel(models(spark, root).fact_thread_measures)


def resolution_rate_by_tier(spark: SparkSession, root: str) -> DataFrame:
    return A.resolution_rate_by_tier(models(spark, root).fact_thread_measures)


def retention_triangle(spark: SparkSession, root: str) -> DataFrame:
    return A.retention_triangle(models(spark, root).fact_company_cohorts)


def early_dropoff(spark: SparkSession, root: str) -> DataFrame:
    return A.early_dropoff(models(spark, root).fact_company_cohorts)


def cohort_mrr_at_age(spark: SparkSession, root: str) -> DataFrame:
    return A.cohort_mrr_at_age(models(spark, root).fact_company_cohorts)


def worst_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return A.worst_cohorts(models(spark, root).fact_company_cohorts)


def current_arr(spark: SparkSession, root: str) -> DataFrame:
    return A.current_arr(models(spark, root).fact_mrr_monthly)


def mrr_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.mrr_trend(models(spark, root).fact_mrr_monthly)


def net_new_mrr_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.net_new_mrr_trend(models(spark, root).fact_mrr_monthly)


def critical_sla_accounts(spark: SparkSession, root: str) -> DataFrame:
    return A.critical_sla_accounts(models(spark, root).fact_sla_performance)


def company_sla_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.company_sla_trend(models(spark, root).fact_sla_performance)


def overloaded_agents(spark: SparkSession, root: str) -> DataFrame:
    return A.overloaded_agents(models(spark, root).dim_agent_workload)


def agent_comparison(spark: SparkSession, root: str) -> DataFrame:
    return A.agent_comparison(models(spark, root).dim_agent_workload)


def agent_weekly_frt(spark: SparkSession, root: str) -> DataFrame:
    return A.agent_weekly_frt(models(spark, root).fact_agent_daily)


def agent_rolling_frt(spark: SparkSession, root: str) -> DataFrame:
    return A.agent_rolling_frt(models(spark, root).fact_agent_daily)


def team_weekly_resolution(spark: SparkSession, root: str) -> DataFrame:
    return A.team_weekly_resolution(models(spark, root).fact_agent_daily)


# Named metrics
def metric_thread_volume(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics(models(spark, root).thread_days, ["thread_volume"], ["channel"], "month")


def metric_threads_resolved(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics(models(spark, root).thread_days, ["threads_resolved"], ["channel"],
                           "month")


def metric_resolution_rate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics(models(spark, root).thread_days,
                           ["threads_resolved", "thread_volume", "resolution_rate"], ["channel"],
                           "month")


def metric_avg_first_response_time(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics(models(spark, root).thread_days,
                           ["total_frt_mins", "first_response_volume", "avg_first_response_time"],
                           ["priority"], "month")


def metric_avg_resolution_time(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics(models(spark, root).thread_days,
                           ["total_ttr_mins", "resolutions_recorded", "avg_resolution_time"],
                           ["priority"], "month")


def metric_escalated_threads(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics(models(spark, root).thread_days, ["escalated_thread_count"],
                           ["company_tier"], "month")


def metric_sla_breach_count(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics(models(spark, root).fact_sla_performance, ["sla_breach_count"],
                           ["company_tier"], "month")


def metric_sla_compliance_rate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics(models(spark, root).fact_sla_performance, ["sla_compliance_rate"],
                           ["company_tier"], "month")


def metric_threads_breached(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics(models(spark, root).fact_sla_performance, ["threads_breached"],
                           ["sla_type"], "month")


def metric_at_risk_customers(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics(with_accounts(models(spark, root)).customer_health, ["at_risk_customers"],
                           ["company_tier"], "month")


def metric_new_customer_acquisitions(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics(with_accounts(models(spark, root)).customer_health, ["new_customer_acquisitions"],
                           ["company_tier"], "month")


def metric_active_churned_customers(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics(with_accounts(models(spark, root)).customer_health,
                           ["active_customer_count", "churned_customer_count"], ["company_tier"])


def metric_mrr_movements(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics(models(spark, root).fact_mrr_monthly,
                           ["active_mrr", "new_mrr", "churned_mrr", "net_new_mrr"], [], "month")


def metric_logo_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics(models(spark, root).fact_mrr_monthly,
                           ["active_company_count", "new_logo_count", "logo_churn_count"], [],
                           "month")


def metric_logo_churn_rate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics(models(spark, root).fact_mrr_monthly,
                           ["logo_churn_count", "active_company_count", "logo_churn_rate"],
                           ["company_tier"], "month")


def metric_avg_mrr_per_company(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics(models(spark, root).fact_mrr_monthly,
                           ["active_mrr", "active_company_count", "avg_mrr_per_company"],
                           ["company_tier"], "month")


def metrics_request(spark: SparkSession, root: str, fact: str = "fact_threads",
                    names: tuple[str, ...] = ("thread_volume", "resolution_rate",
                                              "avg_first_response_time"),
                    by: tuple[str, ...] = ("channel", "company_tier"), grain: str = "week",
                    where: str | None = "priority IN ('urgent', 'high')") -> DataFrame:
    """Answer one named-metric request. The default asks for weekly volume,
    resolution rate and first response time of urgent and high-priority
    threads per channel and tier. Accounts are only read when ``region`` is
    asked for."""
    if fact == "fact_threads" and "region" not in [*by, *re.findall(r"\w+", where or "")]:
        fact = "thread_days"
    return metrics.metrics(getattr(models(spark, root), fact), list(names), list(by), grain, where)


def metrics_across_facts(spark: SparkSession, root: str,
                         names: tuple[str, ...] = (
                             "thread_volume", "resolution_rate", "avg_first_response_time",
                             "sla_breach_count", "new_customer_acquisitions", "active_mrr",
                             "net_new_mrr", "logo_churn_rate"),
                         by: tuple[str, ...] = ("company_tier",), grain: str = "month") -> DataFrame:
    """Any named metrics of several facts side by side, by dimensions and a
    grain that all of them have; others are refused."""
    m = with_accounts(models(spark, root))
    facts = {"threads": m.thread_days if "region" not in by else m.fact_threads,
             "sla": m.fact_sla_performance, "customers": m.customer_health,
             "mrr": m.fact_mrr_monthly}
    return metrics.combined_metrics(facts, names, by, grain)


def business_review(spark: SparkSession, root: str) -> DataFrame:
    """Support load, SLA breaches, new users and revenue side by side, per
    month and account tier."""
    return metrics_across_facts(spark, root, (
        "thread_volume", "resolution_rate", "avg_first_response_time", "sla_breach_count",
        "new_customer_acquisitions", "active_mrr", "net_new_mrr"))


# Per-account queries
def thread_metrics_api(spark: SparkSession, root: str) -> DataFrame:
    return company_queries.thread_metrics(models(spark, root).stg_threads)


def thread_metrics_api_approx(spark: SparkSession, root: str) -> DataFrame:
    return company_queries.thread_metrics(models(spark, root).stg_threads, approximate=True)


def sla_performance_api(spark: SparkSession, root: str) -> DataFrame:
    return company_queries.sla_performance(models(spark, root).stg_sla_breaches)


def customer_health_api(spark: SparkSession, root: str) -> DataFrame:
    return company_queries.customer_health(models(spark, root).stg_customers)


# Data quality
def check_unique(spark: SparkSession, root: str, table: str = "threads",
                 column: str = "id") -> DataFrame:
    return quality.check_unique(read_source(spark, source_path(root, table), table), column)


def check_not_null(spark: SparkSession, root: str, table: str = "customers",
                   column: str = "company_id") -> DataFrame:
    return quality.check_not_null(read_source(spark, source_path(root, table), table), column)


def check_accepted_values(spark: SparkSession, root: str, table: str = "threads",
                          column: str = "channel",
                          values: tuple[str, ...] = ("email", "slack", "chat", "api")) -> DataFrame:
    return quality.check_accepted_values(read_source(spark, source_path(root, table), table),
                                         column, values)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish every checked model, then report each column check."""
    _, report = build.build_warehouse(spark, root, run_folder(spark, "quality_report"))
    return report


def relationship_report(spark: SparkSession, root: str) -> DataFrame:
    """Stage every table once, then count broken references between them."""
    m = models(spark, root)
    build.publish_group(m, build.STAGING, run_folder(spark, "relationships"))
    return quality.relationship_report({name: getattr(m, name) for name in build.STAGING})


# Builds and publication
def load_sources(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return build.load_sources(spark, root, run_folder(spark, "load_sources"))


def stage_sources(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return build.stage_sources(spark, root, run_folder(spark, "stage_sources"))


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return build.warehouse_build(spark, root, run_folder(spark, "warehouse_build"))


def serving_export_threads(spark: SparkSession, root: str) -> DataFrame:
    path = f"{run_folder(spark, 'serving')}/threads"
    return write_serving_table(models(spark, root).stg_threads, path, "created_at", "thread_id")


def serving_export_customers(spark: SparkSession, root: str) -> DataFrame:
    path = f"{run_folder(spark, 'serving')}/customers"
    newest = staging.latest_by_key(staging.shape_customers(models(spark, root).sources["customers"]),
                                   "customer_id", "updated_at")
    # Of users flagged as spam only id and time are kept, so that a refresh can go on from here.
    return write_serving_table(staging.not_spam(newest), path, "created_at", "customer_id",
                               removed=newest.filter(~staging.known_clean()))


def serving_export_breaches(spark: SparkSession, root: str) -> DataFrame:
    path = f"{run_folder(spark, 'serving')}/sla_breaches"
    return write_serving_table(models(spark, root).stg_sla_breaches, path, "breached_at",
                               "breach_id")


# History
def customer_health_history(spark: SparkSession, root: str) -> DataFrame:
    """Month-end health of every user, to follow users at risk over time."""
    sources = models(spark, root).sources
    return customers.customer_health_history(staging.shape_customers(sources["customers"]),
                                             staging.shape_threads(sources["threads"]))


def company_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Monthly type-2 snapshot runs from 2023-02-01 to 2026-10-01.

    Every run is merged into the history that the run before it stored. The
    history of a data folder has a fixed place, so after a stop the next call
    goes on with the first run that isn't finished."""
    use_utc(spark)
    companies = read_source(spark, source_path(root, "companies"), "companies")
    return snapshot_companies(spark, companies, stored_folder(spark, "company_snapshot", root))


def company_monthly_status_build(spark: SparkSession, root: str,
                                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Month-end account status derived from version history, written as a table."""
    use_utc(spark)
    companies = read_source(spark, source_path(root, "companies"), "companies")
    status = history.monthly_status_from_history(companies, as_of)
    return write_table(status, f"{run_folder(spark, 'monthly_status')}/company_monthly_status")


def cohort_revenue_retention(spark: SparkSession, root: str) -> DataFrame:
    """How much of its MRR at signup each cohort still pays."""
    m = models(spark, root)
    return revenue.cohort_revenue_retention(m.stg_companies, m.stg_company_snapshots)


def agent_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    """Open threads per agent at the end of each day."""
    return agents.agent_backlog_daily(
        staging.shape_threads(models(spark, root).sources["threads"]))


def expansion_contraction_mrr(spark: SparkSession, root: str) -> DataFrame:
    """MRR gained and lost by accounts that stayed active in their tier."""
    return revenue.expansion_contraction_mrr(models(spark, root).stg_company_snapshots)


def revenue_from_history(spark: SparkSession, root: str) -> DataFrame:
    """The monthly MRR waterfall computed from version history."""
    status = company_monthly_status_build(spark, root)
    return revenue.mart_revenue_monthly(
        revenue.fact_mrr_monthly(staging.stg_company_snapshots(status)))


# Event log
def event_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity per account from the unique events of the log."""
    from deskpulse.operators import events
    return events.event_activity_daily(models(spark, root).stg_thread_events)


def event_response_times(spark: SparkSession, root: str) -> DataFrame:
    """First-reply times derived from events beside the reported ones."""
    from deskpulse.operators import events
    m = models(spark, root)
    return events.event_response_times(m.stg_thread_events, m.stg_threads)


def agent_event_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily actions per agent from the unique events of the log."""
    from deskpulse.operators import events
    return events.agent_event_activity(models(spark, root).stg_thread_events)


def breach_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported against derived first-response breaches per account and month."""
    from deskpulse.operators import sla
    m = models(spark, root)
    return sla.breach_reconciliation(m.stg_threads, m.stg_sla_breaches)


def agent_response_sla(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of each agent's threads answered within the tier's target."""
    from deskpulse.operators import sla
    return sla.agent_response_sla(models(spark, root).stg_threads)


def tier_migrations(spark: SparkSession, root: str) -> DataFrame:
    """Accounts moving between tiers per month, with MRR before and after."""
    return revenue.tier_migrations(models(spark, root).stg_company_snapshots)


# Looking back
def thread_account_at_creation(spark: SparkSession, root: str) -> DataFrame:
    """Each thread with its account's state at the time it was created."""
    m = models(spark, root)
    return hindsight.thread_account_at_creation(m.stg_threads,
                                                staging.shape_companies(m.sources["companies"]))


def support_figures_restated(spark: SparkSession, root: str) -> DataFrame:
    """Each month's support figures when it closed, beside today's."""
    return hindsight.support_figures_restated(
        staging.shape_threads(models(spark, root).sources["threads"]))


# Speed and conversations
def speed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact weekly, monthly and quarterly percentiles from stored daily counts."""
    counts = write_table(speed.daily_speed_counts(models(spark, root).thread_days),
                         f"{run_folder(spark, 'speed')}/daily_speed_counts")
    return speed.speed_percentiles(counts)


def time_to_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Time to resolve per tier and channel, with open threads counted."""
    return speed.time_to_resolve(models(spark, root).stg_threads)


def agent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Agents' working sessions from the event log."""
    return conversations.agent_sessions(models(spark, root).stg_thread_events)


def thread_reply_waits(spark: SparkSession, root: str) -> DataFrame:
    """How long customers wait for answers within each thread."""
    return conversations.thread_reply_waits(models(spark, root).stg_thread_events)


def product_friction_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Growing support topics and the most widespread problem of each."""
    return support.product_friction_monthly(models(spark, root).thread_days)


def customer_timeline(spark: SparkSession, root: str, customer_id: str | None = None) -> DataFrame:
    """Everything on record about one customer, by default the one with the most threads."""
    m = models(spark, root)
    folder = run_folder(spark, "timelines")
    buckets = timeline.store_timelines(timeline.customer_records(m.sources), folder)
    wanted = customer_id or timeline.busiest_customer(m.stg_threads) or ""
    return timeline.customer_timeline(spark, folder, buckets, wanted)


def build_shift_report(spark: SparkSession, root: str, old: str = "2026-09-01 00:00:00",
                       new: str = DEFAULT_AS_OF, limit: float = 0.1) -> DataFrame:
    """Columns of the dimensions whose values are spread differently than in an older build.

    Each build knows only rows dated before its instant, and stores how its columns
    are distributed. The report compares these and reads no dimension."""
    sources = models(spark, root).sources
    folder = run_folder(spark, "distributions")

    def build_of(as_of: str) -> DataFrame:
        known = {name: sources[name].filter(F.col(time) < as_of_literal(as_of)) for name, time in (
            ("companies", "updated_at"), ("tenants", "updated_at"), ("customers", "updated_at"),
            ("threads", "updated_at"), ("sla_breaches", "breached_at"))}
        m = with_stored(Models(known, as_of), spark, stg_companies=(), stg_threads=(), stg_customers=())
        m.customer_health = m.dim_customer = write_table(m.dim_customer, f"{folder}/{as_of[:10]}/dim_customer")
        return write_table(distributions.column_distributions(
            {name: getattr(m, name) for name in ("dim_company", "dim_customer", "dim_thread")}),
            f"{folder}/{as_of[:10]}/distributions")

    return distributions.distribution_shifts(build_of(old), build_of(new), limit)
