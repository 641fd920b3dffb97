"""SLA: breach detection from thread timings, the monthly SLA fact and mart."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.exprs import count_if, mean_of_tenths, pct, r1
from deskpulse.operators.staging import STG_SLA_BREACHES_SQL, STG_THREADS_SQL

# First-response targets in minutes per account tier; the free tier has no SLA.
FIRST_RESPONSE_TARGETS = {"enterprise": 60, "pro": 240, "starter": 1440}

BREACH_COLUMNS = (
    "breach_id", "thread_id", "customer_id", "company_id", "company_tier", "sla_type",
    "target_minutes", "actual_minutes", "breach_by_minutes", "priority", "channel",
    "assigned_agent_id", "assigned_agent_name", "breached_at")


def target_minutes(targets: Mapping[str, int] = FIRST_RESPONSE_TARGETS) -> Column:
    """The first-response target of a thread's tier; NULL where it has none."""
    return F.coalesce(*[F.when(F.col("company_tier") == tier, F.lit(int(minutes)))
                        for tier, minutes in targets.items()])


def detect_sla_breaches(threads: DataFrame,
                        targets: Mapping[str, int] = FIRST_RESPONSE_TARGETS) -> DataFrame:
    """One first-response breach per staged thread whose FRT is strictly above
    its tier's target.

    The targets become a ``CASE`` expression evaluated row by row, so the job
    is a single filtered scan with no join. The breach id is derived from the
    thread id and SLA type, so reruns give the same ids."""
    frt = F.col("first_response_time_mins")
    return (threads.withColumn("target_minutes", target_minutes(targets))
                   .filter(frt > F.col("target_minutes"))
                   .select(F.sha2(F.concat_ws(":", F.col("thread_id"),
                                              F.lit("first_response_time")), 256)
                           .alias("breach_id"),
                           "thread_id", "customer_id", "company_id", "company_tier",
                           F.lit("first_response_time").alias("sla_type"),
                           "target_minutes", frt.alias("actual_minutes"),
                           (frt - F.col("target_minutes")).alias("breach_by_minutes"),
                           "priority", "channel", "assigned_agent_id", "assigned_agent_name",
                           F.col("created_at").alias("breached_at")))


def risk_flag():
    """critical: enterprise with more than one breach; warning: enterprise with
    exactly one, or pro with more than three; otherwise ok."""
    tier, n = F.col("company_tier"), F.col("breach_count")
    return (F.when((tier == "enterprise") & (n > 1), "critical")
             .when(((tier == "enterprise") & (n == 1)) | ((tier == "pro") & (n > 3)), "warning")
             .otherwise("ok"))


def fact_sla_performance(breaches: DataFrame, threads: DataFrame) -> DataFrame:
    """Breaches per month, account, tier and SLA type, with compliance against
    the account's non-free threads created that month and a risk flag.

    Compliance is not clamped: more breached threads than created threads
    gives a negative value."""
    b = (breaches.groupBy("breach_month", "company_id", "company_tier", "sla_type")
                 .agg(F.count(F.lit(1)).alias("breach_count"),
                      F.countDistinct("thread_id").alias("threads_breached"),
                      r1(F.avg("breach_by_minutes")).alias("avg_breach_by_mins"),
                      F.max("breach_by_minutes").alias("worst_breach_mins"),
                      F.countDistinct("assigned_agent_id").alias("agents_involved")))
    volume = (threads.filter(F.col("company_tier") != "free")
                     .groupBy("company_id", F.col("created_month").alias("breach_month"))
                     .agg(F.count(F.lit(1)).alias("total_threads")))
    j = b.join(volume, ["company_id", "breach_month"], "left")
    compliance = 100 * (1 - F.col("threads_breached").cast("double") / F.col("total_threads"))
    return j.select(
        "breach_month", "company_id", "company_tier", "sla_type", "breach_count",
        "threads_breached", "avg_breach_by_mins", "worst_breach_mins", "agents_involved",
        "total_threads", r1(compliance).alias("sla_compliance_pct"),
        risk_flag().alias("risk_flag"))


def mart_sla_monthly(sla: DataFrame) -> DataFrame:
    """Monthly SLA summary per tier. An account can count under several flags
    when its SLA types carry different flags."""
    cid, flag = F.col("company_id"), F.col("risk_flag")
    return (sla.groupBy(F.col("breach_month").alias("report_month"), "company_tier")
               .agg(F.countDistinct(cid).alias("companies_with_breaches"),
                    F.sum("breach_count").alias("total_breach_events"),
                    F.sum("threads_breached").alias("threads_breached"),
                    F.countDistinct(F.when(flag == "critical", cid)).alias("critical_accounts"),
                    F.countDistinct(F.when(flag == "warning", cid)).alias("warning_accounts"),
                    F.countDistinct(F.when(flag == "ok", cid)).alias("ok_accounts"),
                    mean_of_tenths("sla_compliance_pct").alias("avg_compliance_pct"),
                    r1(F.min("sla_compliance_pct")).alias("worst_compliance_pct"),
                    mean_of_tenths("avg_breach_by_mins").alias("avg_breach_severity_mins"),
                    r1(F.max("worst_breach_mins")).alias("worst_single_breach_mins")))


# Reference SQL (DuckDB), used by the tests.
DETECT_SLA_BREACHES_SQL = f"""
WITH t AS (
  SELECT *, CASE company_tier WHEN 'enterprise' THEN 60 WHEN 'pro' THEN 240
                              WHEN 'starter' THEN 1440 END AS target_minutes
  FROM ({STG_THREADS_SQL}))
SELECT sha256(thread_id || ':first_response_time') AS breach_id, thread_id, customer_id,
       company_id, company_tier, 'first_response_time' AS sla_type,
       CAST(target_minutes AS INTEGER) AS target_minutes,
       first_response_time_mins AS actual_minutes,
       CAST(first_response_time_mins - target_minutes AS INTEGER) AS breach_by_minutes,
       priority, channel, assigned_agent_id, assigned_agent_name, created_at AS breached_at
FROM t WHERE first_response_time_mins > target_minutes
"""

FACT_SLA_PERFORMANCE_SQL = f"""
WITH b AS (
  SELECT breach_month, company_id, company_tier, sla_type, count(*) AS breach_count,
         count(DISTINCT thread_id) AS threads_breached,
         round(avg(breach_by_minutes), 1) AS avg_breach_by_mins,
         max(breach_by_minutes) AS worst_breach_mins,
         count(DISTINCT assigned_agent_id) AS agents_involved
  FROM ({STG_SLA_BREACHES_SQL}) GROUP BY ALL),
v AS (
  SELECT company_id, created_month, count(*) AS total_threads
  FROM ({STG_THREADS_SQL}) WHERE company_tier != 'free' GROUP BY ALL)
SELECT b.breach_month, b.company_id, b.company_tier, b.sla_type, b.breach_count,
       b.threads_breached, b.avg_breach_by_mins, b.worst_breach_mins, b.agents_involved,
       v.total_threads,
       round(100 * (1 - CAST(b.threads_breached AS DOUBLE) / v.total_threads), 1) AS sla_compliance_pct,
       CASE WHEN b.company_tier = 'enterprise' AND b.breach_count > 1 THEN 'critical'
            WHEN (b.company_tier = 'enterprise' AND b.breach_count = 1)
              OR (b.company_tier = 'pro' AND b.breach_count > 3) THEN 'warning'
            ELSE 'ok' END AS risk_flag
FROM b LEFT JOIN v ON b.company_id = v.company_id AND b.breach_month = v.created_month
"""


def _tenths_mean_sql(c: str) -> str:
    return (f"round(CAST(sum(CAST(round({c} * 10) AS BIGINT)) AS DOUBLE)"
            f" / nullif(count({c}), 0)) / 10")


MART_SLA_MONTHLY_SQL = f"""
SELECT breach_month AS report_month, company_tier,
       count(DISTINCT company_id) AS companies_with_breaches,
       CAST(sum(breach_count) AS BIGINT) AS total_breach_events,
       CAST(sum(threads_breached) AS BIGINT) AS threads_breached,
       count(DISTINCT CASE WHEN risk_flag = 'critical' THEN company_id END) AS critical_accounts,
       count(DISTINCT CASE WHEN risk_flag = 'warning' THEN company_id END) AS warning_accounts,
       count(DISTINCT CASE WHEN risk_flag = 'ok' THEN company_id END) AS ok_accounts,
       {_tenths_mean_sql('sla_compliance_pct')} AS avg_compliance_pct,
       round(min(sla_compliance_pct), 1) AS worst_compliance_pct,
       {_tenths_mean_sql('avg_breach_by_mins')} AS avg_breach_severity_mins,
       CAST(round(max(worst_breach_mins), 1) AS DOUBLE) AS worst_single_breach_mins
FROM ({FACT_SLA_PERFORMANCE_SQL}) GROUP BY ALL
"""


def breach_reconciliation(threads: DataFrame, breaches: DataFrame,
                          targets: Mapping[str, int] = FIRST_RESPONSE_TARGETS) -> DataFrame:
    """Reported against derived first-response breaches per account and
    creation month of the thread.

    A thread is *derived* as breached when its FRT is above its tier's
    target, and *reported* when the platform logged a first-response breach
    for it. Reported breaches of threads that are not in the staged threads
    are left out. The reported side is reduced to distinct thread ids before
    it is joined, so repeated rows cannot multiply threads."""
    reported = (breaches.filter(F.col("sla_type") == "first_response_time")
                        .select("thread_id").distinct().withColumn("_reported", F.lit(True)))
    late = F.col("first_response_time_mins") > target_minutes(targets)
    t = (threads.select("thread_id", "company_id", "created_month",
                        F.coalesce(late, F.lit(False)).alias("_derived"))
                .join(reported, "thread_id", "left"))
    d, r = F.col("_derived"), F.coalesce(F.col("_reported"), F.lit(False))
    return (t.groupBy("company_id", F.to_date("created_month").alias("month"))
             .agg(F.count(F.lit(1)).alias("threads"),
                  count_if(d).alias("derived_breaches"),
                  count_if(r).alias("reported_breaches"),
                  count_if(d & r).alias("both"),
                  count_if(d & ~r).alias("only_derived"),
                  count_if(r & ~d).alias("only_reported")))


BREACH_RECONCILIATION_SQL = f"""
WITH t AS ({STG_THREADS_SQL}),
d AS (SELECT thread_id FROM ({DETECT_SLA_BREACHES_SQL})),
r AS (SELECT DISTINCT thread_id FROM ({STG_SLA_BREACHES_SQL})
      WHERE sla_type = 'first_response_time'),
j AS (SELECT t.thread_id, t.company_id, t.created_month,
             d.thread_id IS NOT NULL AS derived, r.thread_id IS NOT NULL AS reported
      FROM t LEFT JOIN d ON t.thread_id = d.thread_id LEFT JOIN r ON t.thread_id = r.thread_id)
SELECT company_id, CAST(created_month AS DATE) AS month, count(*) AS threads,
       count(*) FILTER (WHERE derived) AS derived_breaches,
       count(*) FILTER (WHERE reported) AS reported_breaches,
       count(*) FILTER (WHERE derived AND reported) AS both,
       count(*) FILTER (WHERE derived AND NOT reported) AS only_derived,
       count(*) FILTER (WHERE reported AND NOT derived) AS only_reported
FROM j GROUP BY 1, 2
"""


def agent_response_sla(threads: DataFrame,
                       targets: Mapping[str, int] = FIRST_RESPONSE_TARGETS) -> DataFrame:
    """Per agent id and name and week of creation: assigned threads, threads
    with a first response, those of them whose tier has a target, and how
    many were answered within it (FRT at most the target), with that share
    in percent (NULL when no responded thread has a target).

    Threads are reduced straight to agent-weeks, so the busiest agents are
    combined map-side before the shuffle."""
    frt, target = F.col("first_response_time_mins"), target_minutes(targets)
    with_target = frt.isNotNull() & target.isNotNull()
    g = (threads.filter(F.col("assigned_agent_id").isNotNull())
                .groupBy(F.col("assigned_agent_id").alias("agent_id"),
                         F.col("assigned_agent_name").alias("agent_name"),
                         F.trunc(F.to_date("created_at"), "week").alias("week"))
                .agg(F.count(F.lit(1)).alias("threads_assigned"),
                     F.count(frt).alias("threads_responded"),
                     count_if(with_target).alias("threads_with_target"),
                     count_if(with_target & (frt <= target)).alias("within_target")))
    return g.withColumn("within_target_pct", pct("within_target", "threads_with_target"))


AGENT_RESPONSE_SLA_SQL = f"""
WITH t AS (
  SELECT *, CASE company_tier WHEN 'enterprise' THEN 60 WHEN 'pro' THEN 240
                              WHEN 'starter' THEN 1440 END AS target
  FROM ({STG_THREADS_SQL}) WHERE assigned_agent_id IS NOT NULL)
SELECT assigned_agent_id AS agent_id, assigned_agent_name AS agent_name,
       CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS week,
       count(*) AS threads_assigned, count(first_response_time_mins) AS threads_responded,
       count(*) FILTER (WHERE first_response_time_mins IS NOT NULL AND target IS NOT NULL)
         AS threads_with_target,
       count(*) FILTER (WHERE first_response_time_mins <= target) AS within_target,
       round(100.0 * count(*) FILTER (WHERE first_response_time_mins <= target)
             / nullif(count(*) FILTER (WHERE first_response_time_mins IS NOT NULL
                                         AND target IS NOT NULL), 0), 1) AS within_target_pct
FROM t GROUP BY 1, 2, 3
"""
