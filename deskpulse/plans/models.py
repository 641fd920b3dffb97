"""The model graph: every staged table, dimension, fact and mart as a lazy
DataFrame built from the seven sources on first use."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from deskpulse import DEFAULT_AS_OF
from deskpulse.operators import agents, customers, revenue, sla, staging, support
from deskpulse.sources.readers import Sources


class Models:
    """Lazily built models over one set of sources and one ``as_of`` instant.

    Each attribute is a DataFrame; nothing runs until an action. Models that
    several others read (staged threads, the thread fact, the customer
    dimension, agent days) are shared, so a full build can persist or write
    them once.
    """

    def __init__(self, sources: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF):
        self.sources = sources
        self.as_of = as_of

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> "Models":
        return cls(Sources(spark, root), as_of)

    # staging
    @cached_property
    def stg_companies(self) -> DataFrame:
        return staging.stg_companies(self.sources["companies"])

    @cached_property
    def stg_tenants(self) -> DataFrame:
        return staging.stg_tenants(self.sources["tenants"])

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.sources["customers"])

    @cached_property
    def stg_threads(self) -> DataFrame:
        return staging.stg_threads(self.sources["threads"])

    @cached_property
    def stg_thread_events(self) -> DataFrame:
        return staging.stg_thread_events(self.sources["thread_events"])

    @cached_property
    def stg_sla_breaches(self) -> DataFrame:
        return staging.stg_sla_breaches(self.sources["sla_breaches"])

    @cached_property
    def stg_company_snapshots(self) -> DataFrame:
        return staging.stg_company_snapshots(self.sources["company_monthly_status"])

    # thread facts
    @cached_property
    def fact_threads(self) -> DataFrame:
        return support.fact_threads(self.stg_threads, self.stg_companies)

    @cached_property
    def dim_thread(self) -> DataFrame:
        return support.dim_thread(self.fact_threads, self.stg_customers, self.as_of)

    @cached_property
    def thread_days(self) -> DataFrame:
        """Staged threads with creation and resolution dates, without the
        account join; for reports that use only the thread's own columns."""
        return support.thread_days(self.stg_threads)

    @cached_property
    def fact_thread_measures(self) -> DataFrame:
        return support.fact_thread_measures(self.thread_days)

    @cached_property
    def mart_support_monthly(self) -> DataFrame:
        return support.mart_support_monthly(self.thread_days, self.stg_companies)

    # customers and accounts
    @cached_property
    def dim_customer(self) -> DataFrame:
        return customers.dim_customer(self.stg_customers, self.stg_companies, self.stg_tenants,
                                      self.stg_threads, self.as_of)

    @cached_property
    def customer_health(self) -> DataFrame:
        """The customer dimension without the workspace join; a full build
        points this at the stored dimension instead."""
        return customers.customer_health(self.stg_customers, self.stg_companies,
                                         self.stg_threads, self.as_of)

    @cached_property
    def dim_company(self) -> DataFrame:
        return customers.dim_company(self.stg_companies, self.customer_health,
                                     self.stg_tenants, self.stg_threads, self.stg_sla_breaches)

    @cached_property
    def mart_customer_health(self) -> DataFrame:
        return customers.mart_customer_health(self.customer_health)

    # SLA
    @cached_property
    def fact_sla_performance(self) -> DataFrame:
        return sla.fact_sla_performance(self.stg_sla_breaches, self.stg_threads)

    @cached_property
    def mart_sla_monthly(self) -> DataFrame:
        return sla.mart_sla_monthly(self.fact_sla_performance)

    @cached_property
    def detected_sla_breaches(self) -> DataFrame:
        return sla.detect_sla_breaches(self.stg_threads)

    # agents
    @cached_property
    def fact_agent_daily(self) -> DataFrame:
        return agents.fact_agent_daily(self.stg_threads, self.stg_sla_breaches)

    @cached_property
    def dim_agent_workload(self) -> DataFrame:
        return agents.dim_agent_workload(self.fact_agent_daily)

    # revenue
    @cached_property
    def fact_mrr_monthly(self) -> DataFrame:
        return revenue.fact_mrr_monthly(self.stg_company_snapshots)

    @cached_property
    def mart_revenue_monthly(self) -> DataFrame:
        return revenue.mart_revenue_monthly(self.fact_mrr_monthly)

    @cached_property
    def fact_company_cohorts(self) -> DataFrame:
        return revenue.fact_company_cohorts(self.stg_companies, self.stg_company_snapshots)

    @cached_property
    def thread_detail(self) -> DataFrame:
        """The thread fact plus each thread's title, agent name and hours
        open; the thread dimension's columns a queue report needs, without
        joining users."""
        fact = support.fact_threads(self.stg_threads, self.stg_companies,
                                    ("title", "assigned_agent_name"))
        return fact.withColumn("age_hours_open", support.open_age(self.as_of))
