"""Agent workload: the agent-day fact with seven-active-day rolling sums and
the per-agent workload dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import DEFAULT_AS_OF
from deskpulse.functions.exprs import as_of_literal, count_if, monday, month_first_day, r1, ratio
from deskpulse.operators.staging import STG_SLA_BREACHES_SQL, STG_THREADS_SQL
from deskpulse.operators.support import quantile_block, speed_block

ROLLED = ("threads_assigned", "threads_resolved", "frt_response_count", "sum_frt_mins",
          "ttr_resolved_count", "sum_ttr_mins", "sla_breaches")


def fact_agent_daily(threads: DataFrame, breaches: DataFrame, window_rows: int = 7) -> DataFrame:
    """Per agent and UTC creation day: throughput, speed, channel mix, SLA
    breaches and rolling sums over the agent's last ``window_rows`` active days.

    Threads are reduced to one row per agent-day before the window, so the
    window sorts days, not threads, even for the busiest agents."""
    return with_rolling_sums(agent_days(threads, breaches), window_rows)


def agent_days(threads: DataFrame, breaches: DataFrame) -> DataFrame:
    """The agent-day fact without its rolling sums; each day stands alone.

    Breaches are matched on agent id and breach day; those on a day without a
    row for the agent are not counted. Statuses are the threads' current ones,
    attributed to their creation day."""
    resolved, hp = F.col("is_resolved"), F.col("is_high_priority")
    channel = F.col("channel")
    daily = (threads.filter(F.col("assigned_agent_id").isNotNull())
             .groupBy(F.to_date("created_at").alias("activity_date"),
                      F.col("assigned_agent_id").alias("agent_id"),
                      F.col("assigned_agent_name").alias("agent_name"))
             .agg(F.count(F.lit(1)).alias("threads_assigned"),
                  count_if(resolved).alias("threads_resolved"),
                  count_if(~resolved).alias("threads_open_eod"),
                  count_if(F.col("is_escalated")).alias("threads_escalated"),
                  count_if(hp).alias("high_priority_threads"),
                  count_if(hp & ~resolved).alias("high_priority_open_eod"),
                  *speed_block(), *quantile_block(),
                  count_if(channel == "slack").alias("slack_threads"),
                  count_if(channel == "email").alias("email_threads"),
                  count_if(channel == "chat").alias("chat_threads"),
                  count_if(channel == "api").alias("api_threads")))
    daily_breaches = (breaches.filter(F.col("assigned_agent_id").isNotNull())
                      .groupBy(F.col("assigned_agent_id").alias("agent_id"),
                               F.to_date("breached_at").alias("activity_date"))
                      .agg(F.count(F.lit(1)).alias("sla_breaches"),
                           F.countDistinct("company_id").alias("companies_breached")))
    return (daily.join(daily_breaches, ["agent_id", "activity_date"], "left")
                 .withColumns({"sla_breaches": F.coalesce("sla_breaches", F.lit(0)),
                               "companies_breached": F.coalesce("companies_breached", F.lit(0))}))


def with_rolling_sums(days: DataFrame, window_rows: int = 7) -> DataFrame:
    """Add sums over each agent's last ``window_rows`` rows to agent days."""
    w = (Window.partitionBy("agent_id")
               .orderBy("activity_date", F.col("agent_name").asc_nulls_last())
               .rowsBetween(-(window_rows - 1), Window.currentRow))
    rolling = {f"rolling_7d_{c}": F.sum(c).over(w) for c in ROLLED}
    return days.withColumns(rolling).select(
        "activity_date", monday("activity_date").alias("activity_week"),
        month_first_day("activity_date").alias("activity_month"), "agent_id", "agent_name",
        "threads_assigned", "threads_resolved", "threads_open_eod", "threads_escalated",
        "high_priority_threads", "high_priority_open_eod", "frt_response_count",
        "sum_frt_mins", "ttr_resolved_count", "sum_ttr_mins", "median_frt_mins",
        "p90_frt_mins", "median_ttr_mins", "p90_ttr_mins", "slack_threads", "email_threads",
        "chat_threads", "api_threads", "sla_breaches", "companies_breached",
        *rolling,
        r1(ratio("rolling_7d_sum_frt_mins", "rolling_7d_frt_response_count"))
        .alias("rolling_7d_avg_frt_mins"),
        r1(ratio("rolling_7d_sum_ttr_mins", "rolling_7d_ttr_resolved_count"))
        .alias("rolling_7d_avg_ttr_mins"))


def agent_backlog_daily(versions: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open threads per agent at the end of every UTC day, from thread versions.

    ``versions`` holds every staged version of the threads. The newest version
    of a day gives the thread's state at its end; before its first version a
    thread counts as open. Each version becomes one span of days. Equal spans
    of an agent are summed before they are spread over their days, so the work
    doesn't grow with threads times days."""
    last_day = F.date_sub(F.to_date(as_of_literal(as_of)), 1)
    w = Window.partitionBy("thread_id").orderBy(F.col("updated_at").asc_nulls_last())
    created, updated = F.to_date("created_at"), F.to_date("updated_at")

    def span(cond, start, until):
        end = F.least(F.coalesce(F.date_sub(until, 1), last_day), last_day)
        return F.when(cond, F.struct(start.alias("start"), end.alias("end")))

    spans = (versions.select("thread_id", "assigned_agent_id", "is_resolved", "is_high_priority",
                             "created_at", "updated_at")
             .withColumns({"_first": F.row_number().over(w) == 1,
                           "_next": F.to_date(F.lead("updated_at").over(w))})
             .withColumn("span", F.explode(F.array(
                 span(F.col("_first"), created, updated),
                 span(~F.coalesce("is_resolved", F.lit(False)), F.when(updated.isNotNull(), F.greatest(created, updated)),
                      F.col("_next")))))
             .filter(F.col("span.start") <= F.col("span.end"))
             .groupBy(F.col("assigned_agent_id").alias("agent_id"), "span")
             .agg(F.count(F.lit(1)).alias("n"), count_if(F.col("is_high_priority")).alias("high"),
                  F.min("created_at").alias("oldest")))
    return (spans.withColumn("activity_date", F.explode(F.sequence("span.start", "span.end")))
            .groupBy("activity_date", "agent_id")
            .agg(F.sum("n").alias("open_threads"), F.sum("high").alias("high_priority_open"),
                 F.min("oldest").alias("oldest_created_at")))


def workload_status(open_threads: str = "open_threads"):
    """Workload class by open threads: overloaded > 20, busy > 12, normal > 5, else light."""
    o = F.col(open_threads)
    return (F.when(o > 20, "overloaded").when(o > 12, "busy").when(o > 5, "normal")
             .otherwise("light"))


def dim_agent_workload(agent_daily: DataFrame) -> DataFrame:
    """One row per agent id and name: all-time totals, weighted speed, the
    rolling values of the agent's latest day and a workload class.

    Agent days are read once: each id and name keeps its totals and its latest
    day, and the id's latest is picked among its few names. When an id has two
    names on its latest day, the row that closes that day's window wins."""
    order = F.struct("activity_date", F.col("agent_name").isNull(), "agent_name")
    totals = (agent_daily.groupBy("agent_id", "agent_name")
              .agg(F.sum("threads_assigned").alias("total_threads"),
                   F.sum("threads_open_eod").alias("open_threads"),
                   F.sum("threads_resolved").alias("resolved_threads"),
                   F.sum("threads_escalated").alias("escalated_threads"),
                   F.sum("high_priority_open_eod").alias("open_high_priority"),
                   F.sum("sum_frt_mins").alias("_sum_frt"),
                   F.sum("frt_response_count").alias("_n_frt"),
                   F.sum("sum_ttr_mins").alias("_sum_ttr"),
                   F.sum("ttr_resolved_count").alias("_n_ttr"),
                   F.sum("slack_threads").alias("slack_threads"),
                   F.sum("email_threads").alias("email_threads"),
                   F.sum("chat_threads").alias("chat_threads"),
                   F.sum("api_threads").alias("api_threads"),
                   F.sum("sla_breaches").alias("sla_breaches"),
                   F.sum("companies_breached").alias("companies_breached_on_sla"),
                   F.max(F.struct(order.alias("day"),
                                  F.col("rolling_7d_threads_assigned").alias("t"),
                                  F.col("rolling_7d_avg_frt_mins").alias("f"))).alias("_last")))
    latest = F.max("_last").over(Window.partitionBy("agent_id"))
    return totals.withColumn("_latest", latest).select(
        "agent_id", "agent_name", "total_threads", "open_threads", "resolved_threads",
        "escalated_threads", "open_high_priority",
        r1(ratio("_sum_frt", "_n_frt")).alias("avg_frt_mins"),
        r1(ratio("_sum_ttr", "_n_ttr")).alias("avg_ttr_mins"),
        "slack_threads", "email_threads", "chat_threads", "api_threads", "sla_breaches",
        "companies_breached_on_sla",
        F.col("_latest.t").alias("last_7d_threads"),
        F.col("_latest.f").alias("last_7d_avg_frt_mins"),
        workload_status().alias("workload_status"),
        F.col("_latest.day.activity_date").alias("last_active_date"))


# Reference SQL (DuckDB), used by the tests.
FACT_AGENT_DAILY_SQL = f"""
WITH d AS (
  SELECT CAST(created_at AS DATE) AS activity_date, assigned_agent_id AS agent_id,
         assigned_agent_name AS agent_name, count(*) AS threads_assigned,
         count(*) FILTER (WHERE is_resolved) AS threads_resolved,
         count(*) FILTER (WHERE NOT is_resolved) AS threads_open_eod,
         count(*) FILTER (WHERE is_escalated) AS threads_escalated,
         count(*) FILTER (WHERE is_high_priority) AS high_priority_threads,
         count(*) FILTER (WHERE is_high_priority AND NOT is_resolved) AS high_priority_open_eod,
         count(first_response_time_mins) AS frt_response_count,
         CAST(sum(first_response_time_mins) AS BIGINT) AS sum_frt_mins,
         count(*) FILTER (WHERE is_resolved AND resolution_time_mins IS NOT NULL) AS ttr_resolved_count,
         CAST(sum(resolution_time_mins) FILTER (WHERE is_resolved) AS BIGINT) AS sum_ttr_mins,
         round(quantile_cont(first_response_time_mins, 0.5), 1) AS median_frt_mins,
         round(quantile_cont(first_response_time_mins, 0.9), 1) AS p90_frt_mins,
         round(quantile_cont(resolution_time_mins, 0.5), 1) AS median_ttr_mins,
         round(quantile_cont(resolution_time_mins, 0.9), 1) AS p90_ttr_mins,
         count(*) FILTER (WHERE channel = 'slack') AS slack_threads,
         count(*) FILTER (WHERE channel = 'email') AS email_threads,
         count(*) FILTER (WHERE channel = 'chat') AS chat_threads,
         count(*) FILTER (WHERE channel = 'api') AS api_threads
  FROM ({STG_THREADS_SQL}) WHERE assigned_agent_id IS NOT NULL GROUP BY 1, 2, 3),
b AS (
  SELECT assigned_agent_id AS agent_id, CAST(breached_at AS DATE) AS activity_date,
         count(*) AS sla_breaches, count(DISTINCT company_id) AS companies_breached
  FROM ({STG_SLA_BREACHES_SQL}) WHERE assigned_agent_id IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT d.*, coalesce(b.sla_breaches, 0) AS sla_breaches,
         coalesce(b.companies_breached, 0) AS companies_breached
  FROM d LEFT JOIN b ON d.agent_id = b.agent_id AND d.activity_date = b.activity_date)
SELECT activity_date, CAST(date_trunc('week', activity_date) AS DATE) AS activity_week,
       CAST(date_trunc('month', activity_date) AS DATE) AS activity_month, agent_id, agent_name,
       threads_assigned, threads_resolved, threads_open_eod, threads_escalated,
       high_priority_threads, high_priority_open_eod, frt_response_count, sum_frt_mins,
       ttr_resolved_count, sum_ttr_mins, median_frt_mins, p90_frt_mins, median_ttr_mins,
       p90_ttr_mins, slack_threads, email_threads, chat_threads, api_threads, sla_breaches,
       companies_breached,
       CAST(sum(threads_assigned) OVER w AS BIGINT) AS rolling_7d_threads_assigned,
       CAST(sum(threads_resolved) OVER w AS BIGINT) AS rolling_7d_threads_resolved,
       CAST(sum(frt_response_count) OVER w AS BIGINT) AS rolling_7d_frt_response_count,
       CAST(sum(sum_frt_mins) OVER w AS BIGINT) AS rolling_7d_sum_frt_mins,
       CAST(sum(ttr_resolved_count) OVER w AS BIGINT) AS rolling_7d_ttr_resolved_count,
       CAST(sum(sum_ttr_mins) OVER w AS BIGINT) AS rolling_7d_sum_ttr_mins,
       CAST(sum(sla_breaches) OVER w AS BIGINT) AS rolling_7d_sla_breaches,
       round(sum(sum_frt_mins) OVER w / nullif(sum(frt_response_count) OVER w, 0), 1)
         AS rolling_7d_avg_frt_mins,
       round(sum(sum_ttr_mins) OVER w / nullif(sum(ttr_resolved_count) OVER w, 0), 1)
         AS rolling_7d_avg_ttr_mins
FROM j
WINDOW w AS (PARTITION BY agent_id ORDER BY activity_date, agent_name ASC NULLS LAST
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

DIM_AGENT_WORKLOAD_SQL = f"""
WITH a AS ({FACT_AGENT_DAILY_SQL}),
t AS (
  SELECT agent_id, agent_name, CAST(sum(threads_assigned) AS BIGINT) AS total_threads,
         CAST(sum(threads_open_eod) AS BIGINT) AS open_threads,
         CAST(sum(threads_resolved) AS BIGINT) AS resolved_threads,
         CAST(sum(threads_escalated) AS BIGINT) AS escalated_threads,
         CAST(sum(high_priority_open_eod) AS BIGINT) AS open_high_priority,
         round(sum(sum_frt_mins) / nullif(sum(frt_response_count), 0), 1) AS avg_frt_mins,
         round(sum(sum_ttr_mins) / nullif(sum(ttr_resolved_count), 0), 1) AS avg_ttr_mins,
         CAST(sum(slack_threads) AS BIGINT) AS slack_threads,
         CAST(sum(email_threads) AS BIGINT) AS email_threads,
         CAST(sum(chat_threads) AS BIGINT) AS chat_threads,
         CAST(sum(api_threads) AS BIGINT) AS api_threads,
         CAST(sum(sla_breaches) AS BIGINT) AS sla_breaches,
         CAST(sum(companies_breached) AS BIGINT) AS companies_breached_on_sla
  FROM a GROUP BY 1, 2),
l AS (
  SELECT agent_id, activity_date AS last_active_date,
         rolling_7d_threads_assigned AS last_7d_threads,
         rolling_7d_avg_frt_mins AS last_7d_avg_frt_mins
  FROM (SELECT *, row_number() OVER (PARTITION BY agent_id
                                     ORDER BY activity_date DESC, agent_name DESC NULLS FIRST) AS rn
        FROM a)
  WHERE rn = 1)
SELECT t.agent_id, t.agent_name, total_threads, open_threads, resolved_threads,
       escalated_threads, open_high_priority, avg_frt_mins, avg_ttr_mins, slack_threads,
       email_threads, chat_threads, api_threads, sla_breaches, companies_breached_on_sla,
       last_7d_threads, last_7d_avg_frt_mins,
       CASE WHEN open_threads > 20 THEN 'overloaded' WHEN open_threads > 12 THEN 'busy'
            WHEN open_threads > 5 THEN 'normal' ELSE 'light' END AS workload_status,
       last_active_date
FROM t LEFT JOIN l ON t.agent_id = l.agent_id
"""

# The state of every thread on every day, one by one.
AGENT_BACKLOG_DAILY_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(CAST(min(created_at) AS DATE), DATE '2026-09-30',
                                     INTERVAL 1 DAY)) AS DATE) AS d FROM threads),
states AS (
  SELECT d, t.*, updated_at < d + INTERVAL 1 DAY AS known
  FROM days JOIN threads t ON created_at < d + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY d, id ORDER BY known DESC,
    CASE WHEN known THEN updated_at END DESC, updated_at) = 1)
SELECT d AS activity_date, assigned_agent_id AS agent_id, count(*) AS open_threads,
       count(*) FILTER (WHERE priority IN ('urgent', 'high')) AS high_priority_open,
       min(created_at) AS oldest_created_at
FROM states WHERE NOT known OR status IS DISTINCT FROM 'done'
GROUP BY 1, 2
"""
