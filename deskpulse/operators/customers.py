"""Customer and account health: the customer dimension, the account
dimension and the health mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import DEFAULT_AS_OF
from deskpulse.functions.exprs import (as_of_literal, count_if, exact_quantile, mean_of_tenths,
                                       pct, r1)
from deskpulse.operators.staging import (latest_by_key, not_spam, STG_COMPANIES_SQL, STG_CUSTOMERS_SQL,
                                         STG_SLA_BREACHES_SQL, STG_TENANTS_SQL, STG_THREADS_SQL)

TIERS = ("enterprise", "pro", "starter", "free")
HEALTH_STATUSES = ("churned", "at_risk", "needs_attention", "idle", "healthy", "new")


def customer_thread_signals(threads: DataFrame) -> DataFrame:
    """Per user: thread counts, first and last thread, mean and p90 FRT and TTR.

    Aggregated before any join, so a user's threads never fan out the spine."""
    resolved = F.col("is_resolved")
    return (threads.groupBy("customer_id")
                   .agg(F.count(F.lit(1)).alias("total_threads"),
                        count_if(~resolved).alias("open_threads"),
                        count_if(resolved).alias("resolved_threads"),
                        count_if(F.col("is_escalated")).alias("escalated_threads"),
                        count_if(F.col("is_high_priority")).alias("high_priority_threads"),
                        r1(F.avg("first_response_time_mins")).alias("avg_first_response_time_mins"),
                        r1(F.avg("resolution_time_mins")).alias("avg_resolution_time_mins"),
                        r1(exact_quantile("first_response_time_mins", 0.9))
                        .alias("p90_first_response_time_mins"),
                        r1(exact_quantile("resolution_time_mins", 0.9))
                        .alias("p90_resolution_time_mins"),
                        F.max("created_at").alias("last_thread_at"),
                        F.min("created_at").alias("first_thread_at")))


def health_status(as_of: str | Column, idle_days: int = 60, escalation_limit: int = 2,
                  open_limit: int = 5):
    """Six-way health, first match wins: churned, at_risk (more than
    ``escalation_limit`` escalations), needs_attention (more than ``open_limit``
    open threads), idle (last thread before ``as_of - idle_days``), healthy
    (active), otherwise new."""
    now = as_of_literal(as_of) if isinstance(as_of, str) else as_of
    cutoff = now - F.expr(f"INTERVAL {int(idle_days)} DAYS")
    return (F.when(F.col("is_churned"), "churned")
             .when(F.col("escalated_threads") > escalation_limit, "at_risk")
             .when(F.col("open_threads") > open_limit, "needs_attention")
             .when(F.col("last_thread_at") < cutoff, "idle")
             .when(F.col("is_active"), "healthy")
             .otherwise("new"))


THREAD_COUNTS = ("total_threads", "open_threads", "resolved_threads", "escalated_threads",
                 "high_priority_threads")


def customer_health(customers: DataFrame, companies: DataFrame, threads: DataFrame,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every column of the customer dimension except the workspace's, plus
    the user's own workspace reference as ``tenant_ref``.

    Account roll-ups, the health mart and the customer metrics read this
    instead of the dimension, so they never join workspaces they do not use.
    Account ids come from the joined account row, so a dangling reference
    gives NULLs; the tier is the account's current tier."""
    acct = companies.select(
        F.col("company_id").alias("_company_id"), "company_id", "company_name", "domain_name",
        "company_tier", "is_enterprise", "is_paying", "mrr_usd", "region",
        F.col("is_active").alias("company_is_active"))
    users = customers.select(
        "customer_id", F.col("full_name").alias("customer_name"), "short_name", "email",
        "cohort_month", F.col("company_id").alias("_company_id"),
        F.col("tenant_id").alias("tenant_ref"), F.col("status").alias("customer_status"),
        "is_active", "is_churned", "created_at", "updated_at")
    signals = customer_thread_signals(threads)
    # The signals are already partitioned by user after their aggregation,
    # so joining them first costs one shuffle of the users; accounts follow
    # and are broadcast whenever Spark measures them small.
    j = (users.join(signals, "customer_id", "left")
              .join(acct, "_company_id", "left"))
    j = j.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in THREAD_COUNTS})
    return j.select(
        "customer_id", "customer_name", "short_name", "email", "cohort_month", "company_id",
        "company_name", "domain_name", "company_tier", "is_enterprise", "is_paying", "mrr_usd",
        "region", "company_is_active", "customer_status", "is_active", "is_churned",
        *THREAD_COUNTS,
        "avg_first_response_time_mins", "avg_resolution_time_mins",
        "p90_first_response_time_mins", "p90_resolution_time_mins",
        "last_thread_at", "first_thread_at",
        health_status(as_of).alias("health_status"),
        "created_at", "updated_at", "tenant_ref")


def customer_health_history(customers: DataFrame, threads: DataFrame,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Health of every current user at the end of each month, from the user's
    first month to the last one that ended by ``as_of``.

    Both inputs are shaped rows with all their versions. The newest version
    before a month's end says how a user or thread stood then; before its first
    version a thread is open, and a user has the status of the first one. Each
    thread version adds its counts in its first month and takes them off in the
    next version's, so the history is a running sum over a user's months. Only
    threads that leave a user are spread over the months in which they counted."""
    def month(time) -> Column:
        """The first month that ends after an instant."""
        return F.trunc(F.to_date(time), "month")

    last = F.add_months(month(as_of_literal(as_of)), -1)
    months = (not_spam(latest_by_key(customers, "customer_id", "updated_at"))
              .filter(month("created_at") <= last)
              .select("customer_id", F.lit(True).alias("shown"),
                      F.explode(F.sequence(month("created_at"), last, F.expr("INTERVAL 1 MONTH")))
                      .alias("month")))
    statuses = customers.select(
        "customer_id", month("updated_at").alias("month"),
        F.struct("updated_at", "status", "is_churned", "is_active").alias("status"))

    w = Window.partitionBy("thread_id").orderBy("updated_at")
    first = F.lag("updated_at").over(w).isNull()
    created, since = month("created_at"), month("updated_at")
    versions = (threads.select("thread_id", "customer_id", "created_at", "updated_at", "is_resolved",
                               "is_escalated")
                .dropDuplicates(["thread_id", "updated_at"])
                .withColumns({"from": F.when(first, created).otherwise(F.greatest(created, since)),
                              "known": F.greatest(created, since),
                              "until": month(F.lead("updated_at").over(w))})
                .filter("until is null or from < until"))

    def counted(start: str, end: str, open_threads: Column, escalated: Column) -> list[Column]:
        def change(at: str, sign: int) -> Column:
            return F.struct(F.col(at).alias("month"), F.lit(sign).alias("total"),
                            (sign * open_threads.cast("int")).alias("open"),
                            (sign * escalated.cast("int")).alias("escalated"))
        return [F.when(F.coalesce(F.col(start) < F.col(end), F.lit(True)), c)
                for c in (change(start, 1), change(end, -1))]

    changes = (versions.withColumn("unseen_until", F.least("known", "until"))
               .select("customer_id", F.explode(F.array(
                   # Until its first version is known, a thread counts as open.
                   *[F.when(F.col("from") < F.col("unseen_until"), c) for c in
                     counted("from", "unseen_until", F.lit(True), F.lit(False))],
                   *counted("known", "until", ~F.col("is_resolved"), F.col("is_escalated"))))
                   .alias("change"))
               .filter("change.month is not null").select("customer_id", "change.*"))
    staying = versions.filter("until is null").select("customer_id", F.col("from").alias("month"),
                                                      F.col("created_at").alias("staying_at"))
    leaving = (versions.filter("until is not null")
               .select("customer_id", F.explode(F.sequence(
                   "from", F.add_months("until", -1), F.expr("INTERVAL 1 MONTH"))).alias("month"),
                   F.col("created_at").alias("leaving_at")))
    monthly = (reduce(lambda a, b: a.unionByName(b, True), [months, statuses, changes, staying, leaving])
               .groupBy("customer_id", "month")
               .agg(F.max("shown").alias("shown"), F.sum("total").alias("total"),
                    F.sum("open").alias("open"), F.sum("escalated").alias("escalated"),
                    F.max("staying_at").alias("staying_at"), F.max("leaving_at").alias("leaving_at"),
                    F.max("status").alias("newest"), F.min("status").alias("oldest")))
    user = Window.partitionBy("customer_id")
    so_far = user.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.coalesce(F.max("newest").over(so_far), F.min("oldest").over(user))
    return (monthly.select(
                "month", "customer_id", "shown", state.alias("state"),
                *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(f"{c}_threads")
                  for c in ("total", "open", "escalated")],
                F.greatest(F.max("staying_at").over(so_far), "leaving_at").alias("last_thread_at"))
            .filter("shown")
            .select("*", "state.is_active", "state.is_churned")
            .select("month", "customer_id", F.col("state.status").alias("customer_status"),
                    "total_threads", "open_threads", "escalated_threads", "last_thread_at",
                    health_status(F.add_months("month", 1).cast("timestamp")).alias("health_status")))


def dim_customer(customers: DataFrame, companies: DataFrame, tenants: DataFrame,
                 threads: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per current user with account, workspace, thread signals and health.

    Workspace id and name come from the joined workspace row, so a dangling
    reference gives NULLs."""
    base = customer_health(customers, companies, threads, as_of)
    ws = tenants.select(F.col("tenant_id").alias("tenant_ref"), "tenant_id", "tenant_name")
    j = base.join(ws, "tenant_ref", "left")
    return j.select(
        "customer_id", "customer_name", "short_name", "email", "cohort_month", "company_id",
        "company_name", "domain_name", "company_tier", "is_enterprise", "is_paying", "mrr_usd",
        "region", "company_is_active", "tenant_id", "tenant_name", "customer_status",
        "is_active", "is_churned", *THREAD_COUNTS,
        "avg_first_response_time_mins", "avg_resolution_time_mins",
        "p90_first_response_time_mins", "p90_resolution_time_mins",
        "last_thread_at", "first_thread_at", "health_status", "created_at", "updated_at")


def dim_company(companies: DataFrame, customers_dim: DataFrame, tenants: DataFrame,
                threads: DataFrame, breaches: DataFrame) -> DataFrame:
    """One row per current account with customer health, speed, tenants,
    threads and SLA breaches.

    The four inputs are reduced to one row per account before they are
    joined to the spine. Speeds are plain means of the users' rounded values."""
    hs = F.col("health_status")
    users = (customers_dim.groupBy("company_id")
             .agg(F.count(F.lit(1)).alias("total_customers"),
                  count_if(F.col("is_active")).alias("active_customers"),
                  count_if(F.col("is_churned")).alias("churned_customers"),
                  count_if(hs == "healthy").alias("healthy_customers"),
                  count_if(hs == "new").alias("new_customers"),
                  count_if(hs == "idle").alias("idle_customers"),
                  count_if(hs == "needs_attention").alias("needs_attention_customers"),
                  count_if(hs == "at_risk").alias("at_risk_customers"),
                  mean_of_tenths("avg_first_response_time_mins").alias("avg_frt_mins"),
                  mean_of_tenths("p90_first_response_time_mins").alias("p90_frt_mins"),
                  mean_of_tenths("avg_resolution_time_mins").alias("avg_ttr_mins"),
                  mean_of_tenths("p90_resolution_time_mins").alias("p90_ttr_mins")))
    ws = tenants.groupBy("company_id").agg(F.countDistinct("tenant_id").alias("tenant_count"))
    th = (threads.groupBy("company_id")
                 .agg(F.count(F.lit(1)).alias("total_threads"),
                      count_if(~F.col("is_resolved")).alias("open_threads"),
                      count_if(F.col("is_high_priority")).alias("high_priority_threads")))
    br = breaches.groupBy("company_id").agg(F.count(F.lit(1)).alias("sla_breach_count"))
    j = (companies.join(users, "company_id", "left").join(ws, "company_id", "left")
                  .join(th, "company_id", "left").join(br, "company_id", "left"))
    zero = ["total_customers", "active_customers", "churned_customers", "healthy_customers",
            "new_customers", "idle_customers", "needs_attention_customers", "at_risk_customers",
            "tenant_count", "total_threads", "open_threads", "high_priority_threads",
            "sla_breach_count"]
    j = j.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in zero})
    return j.select(
        "company_id", "company_name", "domain_name", "company_tier", "region", "is_active",
        "mrr_usd", "is_paying", "is_enterprise", "created_at", "updated_at",
        "total_customers", "active_customers", "churned_customers",
        pct("churned_customers", "total_customers").alias("customer_churn_rate_pct"),
        "healthy_customers", "new_customers", "idle_customers", "needs_attention_customers",
        "at_risk_customers",
        pct(F.col("at_risk_customers") + F.col("needs_attention_customers"), "total_customers")
        .alias("pct_customers_needing_attention"),
        "avg_frt_mins", "p90_frt_mins", "avg_ttr_mins", "p90_ttr_mins",
        "tenant_count", "total_threads", "open_threads", "high_priority_threads",
        "sla_breach_count")


def mart_customer_health(customers_dim: DataFrame) -> DataFrame:
    """Health distribution and intervention queue per account tier.

    ``at_risk_pct_of_active`` counts every user in the queue, active or not,
    over active users, so it can exceed 100."""
    hs = F.col("health_status")
    g = (customers_dim.groupBy("company_tier")
         .agg(F.count(F.lit(1)).alias("total_customers"),
              count_if(F.col("is_active")).alias("active_customers"),
              count_if(F.col("is_churned")).alias("churned_customers"),
              count_if(hs == "healthy").alias("healthy"),
              count_if(hs == "idle").alias("idle"),
              count_if(hs == "needs_attention").alias("needs_attention"),
              count_if(hs == "at_risk").alias("at_risk"),
              count_if(hs == "new").alias("new_customers"),
              count_if(hs == "churned").alias("health_churned")))
    g = g.withColumn("intervention_queue", F.col("at_risk") + F.col("needs_attention"))
    return g.select(
        "company_tier", "total_customers", "active_customers", "churned_customers", "healthy",
        "idle", "needs_attention", "at_risk", "new_customers", "health_churned",
        "intervention_queue",
        pct("churned_customers", "total_customers").alias("churn_pct"),
        pct("intervention_queue", "active_customers").alias("at_risk_pct_of_active"),
        pct("healthy", "active_customers").alias("healthy_pct_of_active"))


def by_tier_rank(df: DataFrame) -> DataFrame:
    """Rows from the highest account tier to the lowest, unknown tiers last."""
    rank = F.array_position(F.array(*map(F.lit, TIERS)), F.col("company_tier"))
    return df.orderBy(F.nullif(rank, F.lit(0)).asc_nulls_last(), "company_tier")


# Reference SQL (DuckDB), used by the tests: every user's and thread's version
# looked up for every month end.
CUSTOMER_HEALTH_HISTORY_SQL = f"""
WITH u AS (SELECT DISTINCT id, status, updated_at AT TIME ZONE 'UTC' AS updated_at FROM customers),
t AS (SELECT DISTINCT id, customer_id, status, is_escalated, created_at AT TIME ZONE 'UTC' AS created_at,
             updated_at AT TIME ZONE 'UTC' AS updated_at FROM threads),
e AS (SELECT g.generate_series AS start, g.generate_series + INTERVAL 1 MONTH AS ended
      FROM generate_series((SELECT date_trunc('month', min(created_at AT TIME ZONE 'UTC')) FROM customers),
                           TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 1 MONTH, INTERVAL 1 MONTH) g),
s AS (SELECT start, ended, customer_id, u.status,
             row_number() OVER (PARTITION BY start, customer_id ORDER BY u.updated_at < ended DESC,
               CASE WHEN u.updated_at < ended THEN -epoch_us(u.updated_at) ELSE epoch_us(u.updated_at) END) AS rn
      FROM ({STG_CUSTOMERS_SQL}) c JOIN e ON e.ended > c.created_at JOIN u ON u.id = c.customer_id),
v AS (SELECT start, ended, t.*, t.updated_at < ended AS known,
             row_number() OVER (PARTITION BY start, t.id ORDER BY t.updated_at < ended DESC,
               CASE WHEN t.updated_at < ended THEN -epoch_us(t.updated_at) ELSE epoch_us(t.updated_at) END) AS rn
      FROM e JOIN t ON true),
n AS (SELECT start, customer_id, count(*) AS total, count(*) FILTER (WHERE status <> 'done' OR NOT known) AS open,
             count(*) FILTER (WHERE is_escalated AND known) AS escalated, max(created_at) AS last_at
      FROM v WHERE rn = 1 AND created_at < ended GROUP BY ALL)
SELECT CAST(s.start AS DATE) AS month, s.customer_id, s.status AS customer_status,
       coalesce(total, 0) AS total_threads, coalesce(open, 0) AS open_threads,
       coalesce(escalated, 0) AS escalated_threads, last_at AS last_thread_at,
       CASE WHEN s.status = 'churned' THEN 'churned' WHEN escalated > 2 THEN 'at_risk'
            WHEN open > 5 THEN 'needs_attention' WHEN last_at < ended - INTERVAL 60 DAY THEN 'idle'
            WHEN s.status = 'active' THEN 'healthy' ELSE 'new' END AS health_status
FROM s LEFT JOIN n ON n.start = s.start AND n.customer_id = s.customer_id WHERE rn = 1
"""


# Reference SQL (DuckDB), used by the tests.
def dim_customer_sql(as_of: str = DEFAULT_AS_OF) -> str:
    return f"""
WITH sig AS (
  SELECT customer_id, count(*) AS total_threads,
         count(*) FILTER (WHERE NOT is_resolved) AS open_threads,
         count(*) FILTER (WHERE is_resolved) AS resolved_threads,
         count(*) FILTER (WHERE is_escalated) AS escalated_threads,
         count(*) FILTER (WHERE is_high_priority) AS high_priority_threads,
         round(avg(first_response_time_mins), 1) AS avg_first_response_time_mins,
         round(avg(resolution_time_mins), 1) AS avg_resolution_time_mins,
         round(quantile_cont(first_response_time_mins, 0.9), 1) AS p90_first_response_time_mins,
         round(quantile_cont(resolution_time_mins, 0.9), 1) AS p90_resolution_time_mins,
         max(created_at) AS last_thread_at, min(created_at) AS first_thread_at
  FROM ({STG_THREADS_SQL}) GROUP BY customer_id)
SELECT u.customer_id, u.full_name AS customer_name, u.short_name, u.email, u.cohort_month,
       c.company_id, c.company_name, c.domain_name, c.company_tier, c.is_enterprise, c.is_paying,
       c.mrr_usd, c.region, c.is_active AS company_is_active, t.tenant_id, t.tenant_name,
       u.status AS customer_status, u.is_active, u.is_churned,
       coalesce(s.total_threads, 0) AS total_threads, coalesce(s.open_threads, 0) AS open_threads,
       coalesce(s.resolved_threads, 0) AS resolved_threads,
       coalesce(s.escalated_threads, 0) AS escalated_threads,
       coalesce(s.high_priority_threads, 0) AS high_priority_threads,
       s.avg_first_response_time_mins, s.avg_resolution_time_mins,
       s.p90_first_response_time_mins, s.p90_resolution_time_mins,
       s.last_thread_at, s.first_thread_at,
       CASE WHEN u.is_churned THEN 'churned'
            WHEN coalesce(s.escalated_threads, 0) > 2 THEN 'at_risk'
            WHEN coalesce(s.open_threads, 0) > 5 THEN 'needs_attention'
            WHEN s.last_thread_at < TIMESTAMP '{as_of}' - INTERVAL 60 DAY THEN 'idle'
            WHEN u.is_active THEN 'healthy'
            ELSE 'new' END AS health_status,
       u.created_at, u.updated_at
FROM ({STG_CUSTOMERS_SQL}) u
LEFT JOIN ({STG_COMPANIES_SQL}) c ON u.company_id = c.company_id
LEFT JOIN ({STG_TENANTS_SQL}) t ON u.tenant_id = t.tenant_id
LEFT JOIN sig s ON u.customer_id = s.customer_id
"""


DIM_CUSTOMER_SQL = dim_customer_sql()


def _tenths_mean_sql(c: str) -> str:
    return (f"round(CAST(sum(CAST(round({c} * 10) AS BIGINT)) AS DOUBLE)"
            f" / nullif(count({c}), 0)) / 10")


def dim_company_sql(as_of: str = DEFAULT_AS_OF) -> str:
    return f"""
WITH u AS (
  SELECT company_id, count(*) AS total_customers,
         count(*) FILTER (WHERE is_active) AS active_customers,
         count(*) FILTER (WHERE is_churned) AS churned_customers,
         count(*) FILTER (WHERE health_status = 'healthy') AS healthy_customers,
         count(*) FILTER (WHERE health_status = 'new') AS new_customers,
         count(*) FILTER (WHERE health_status = 'idle') AS idle_customers,
         count(*) FILTER (WHERE health_status = 'needs_attention') AS needs_attention_customers,
         count(*) FILTER (WHERE health_status = 'at_risk') AS at_risk_customers,
         {_tenths_mean_sql('avg_first_response_time_mins')} AS avg_frt_mins,
         {_tenths_mean_sql('p90_first_response_time_mins')} AS p90_frt_mins,
         {_tenths_mean_sql('avg_resolution_time_mins')} AS avg_ttr_mins,
         {_tenths_mean_sql('p90_resolution_time_mins')} AS p90_ttr_mins
  FROM ({dim_customer_sql(as_of)}) GROUP BY company_id),
w AS (SELECT company_id, count(DISTINCT tenant_id) AS tenant_count
      FROM ({STG_TENANTS_SQL}) GROUP BY company_id),
th AS (SELECT company_id, count(*) AS total_threads,
              count(*) FILTER (WHERE NOT is_resolved) AS open_threads,
              count(*) FILTER (WHERE is_high_priority) AS high_priority_threads
       FROM ({STG_THREADS_SQL}) GROUP BY company_id),
b AS (SELECT company_id, count(*) AS sla_breach_count FROM ({STG_SLA_BREACHES_SQL}) GROUP BY company_id)
SELECT c.company_id, c.company_name, c.domain_name, c.company_tier, c.region, c.is_active,
       c.mrr_usd, c.is_paying, c.is_enterprise, c.created_at, c.updated_at,
       coalesce(u.total_customers, 0) AS total_customers,
       coalesce(u.active_customers, 0) AS active_customers,
       coalesce(u.churned_customers, 0) AS churned_customers,
       round(100.0 * u.churned_customers / nullif(u.total_customers, 0), 1) AS customer_churn_rate_pct,
       coalesce(u.healthy_customers, 0) AS healthy_customers,
       coalesce(u.new_customers, 0) AS new_customers,
       coalesce(u.idle_customers, 0) AS idle_customers,
       coalesce(u.needs_attention_customers, 0) AS needs_attention_customers,
       coalesce(u.at_risk_customers, 0) AS at_risk_customers,
       round(100.0 * (u.at_risk_customers + u.needs_attention_customers)
             / nullif(u.total_customers, 0), 1) AS pct_customers_needing_attention,
       u.avg_frt_mins, u.p90_frt_mins, u.avg_ttr_mins, u.p90_ttr_mins,
       coalesce(w.tenant_count, 0) AS tenant_count,
       coalesce(th.total_threads, 0) AS total_threads,
       coalesce(th.open_threads, 0) AS open_threads,
       coalesce(th.high_priority_threads, 0) AS high_priority_threads,
       coalesce(b.sla_breach_count, 0) AS sla_breach_count
FROM ({STG_COMPANIES_SQL}) c
LEFT JOIN u ON c.company_id = u.company_id
LEFT JOIN w ON c.company_id = w.company_id
LEFT JOIN th ON c.company_id = th.company_id
LEFT JOIN b ON c.company_id = b.company_id
"""


DIM_COMPANY_SQL = dim_company_sql()


def mart_customer_health_sql(as_of: str = DEFAULT_AS_OF) -> str:
    return f"""
WITH g AS (
  SELECT company_tier, count(*) AS total_customers,
         count(*) FILTER (WHERE is_active) AS active_customers,
         count(*) FILTER (WHERE is_churned) AS churned_customers,
         count(*) FILTER (WHERE health_status = 'healthy') AS healthy,
         count(*) FILTER (WHERE health_status = 'idle') AS idle,
         count(*) FILTER (WHERE health_status = 'needs_attention') AS needs_attention,
         count(*) FILTER (WHERE health_status = 'at_risk') AS at_risk,
         count(*) FILTER (WHERE health_status = 'new') AS new_customers,
         count(*) FILTER (WHERE health_status = 'churned') AS health_churned
  FROM ({dim_customer_sql(as_of)}) GROUP BY company_tier)
SELECT *, at_risk + needs_attention AS intervention_queue,
       round(100.0 * churned_customers / nullif(total_customers, 0), 1) AS churn_pct,
       round(100.0 * (at_risk + needs_attention) / nullif(active_customers, 0), 1) AS at_risk_pct_of_active,
       round(100.0 * healthy / nullif(active_customers, 0), 1) AS healthy_pct_of_active
FROM g
"""


MART_CUSTOMER_HEALTH_SQL = mart_customer_health_sql()
