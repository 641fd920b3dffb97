"""Thread event log: daily account activity and first-reply times derived
from events, to set beside the platform's reported timings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.exprs import count_if
from deskpulse.operators.staging import STG_THREAD_EVENTS_SQL, STG_THREADS_SQL

# Event types counted per account and day, with their output column.
ACTIVITY_TYPES = {
    "message_sent": "messages_sent",
    "message_received": "messages_received",
    "thread_escalated": "escalations",
    "thread_status_transitioned": "status_changes",
    "thread_assignment_transitioned": "assignments",
    "note_created": "notes",
}


def unique_events(events: DataFrame) -> DataFrame:
    """The staged log with exact repeats (rows sharing an event id) collapsed.

    Repeats belong to the same thread, so rows are sent to their thread's
    partition once. Sums per thread then need no further shuffle."""
    return events.repartition("thread_id").dropDuplicates(["thread_id", "event_id"])


def event_activity_daily(events: DataFrame) -> DataFrame:
    """Per account (NULL is its own group) and UTC day: unique events, active
    threads, automated events and counts per event type.

    Events are first reduced to one row per account, day and thread, so the
    number of active threads is a plain count and the largest account's
    events are spread over its threads."""
    ev = unique_events(events)
    et = F.col("event_type")
    per_thread = (ev.groupBy("company_id", F.to_date("occurred_at").alias("activity_date"),
                             "thread_id")
                    .agg(F.count(F.lit(1)).alias("events"),
                         count_if(F.col("actor_type") == "machine").alias("automated_events"),
                         *[count_if(et == t).alias(c) for t, c in ACTIVITY_TYPES.items()]))
    counts = ["events", "automated_events", *ACTIVITY_TYPES.values()]
    return (per_thread.groupBy("company_id", "activity_date")
            .agg(F.count(F.lit(1)).alias("active_threads"),
                 *[F.sum(c).alias(c) for c in counts])
            .select("company_id", "activity_date", "events", "active_threads", *counts[1:]))


def event_response_times(events: DataFrame, threads: DataFrame) -> DataFrame:
    """Per current thread: when its creation event and first agent message
    occurred, the minutes between them, and the first response time the
    platform reported. NULL where an event is missing. Repeated events don't
    change a minimum, so they stay in."""
    first = (events.groupBy("thread_id")
               .agg(F.min(F.when(F.col("event_type") == "thread_created", F.col("occurred_at")))
                    .alias("created_event_at"),
                    F.min(F.when((F.col("event_type") == "message_sent")
                                 & (F.col("actor_type") == "user"), F.col("occurred_at")))
                    .alias("first_agent_reply_at")))
    gap = (F.unix_micros("first_agent_reply_at") - F.unix_micros("created_event_at")) / 60e6
    return (threads.select("thread_id", "company_id", "company_tier", "created_at",
                           F.col("first_response_time_mins").alias("reported_frt_mins"))
                   .join(first, "thread_id", "left")
                   .select("thread_id", "company_id", "company_tier", "created_at",
                           "created_event_at", "first_agent_reply_at",
                           F.round(gap, 3).alias("event_frt_mins"), "reported_frt_mins"))


# Reference SQL (DuckDB), used by the tests.
EVENT_ACTIVITY_DAILY_SQL = f"""
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn
                          FROM ({STG_THREAD_EVENTS_SQL})) WHERE rn = 1)
SELECT company_id, CAST(occurred_at AS DATE) AS activity_date, count(*) AS events,
       count(DISTINCT thread_id) AS active_threads,
       count(*) FILTER (WHERE actor_type = 'machine') AS automated_events,
       {", ".join(f"count(*) FILTER (WHERE event_type = '{t}') AS {c}"
                  for t, c in ACTIVITY_TYPES.items())}
FROM e GROUP BY 1, 2
"""

EVENT_RESPONSE_TIMES_SQL = f"""
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn
                          FROM ({STG_THREAD_EVENTS_SQL})) WHERE rn = 1),
f AS (SELECT thread_id,
             min(occurred_at) FILTER (WHERE event_type = 'thread_created') AS created_event_at,
             min(occurred_at) FILTER (WHERE event_type = 'message_sent' AND actor_type = 'user')
               AS first_agent_reply_at
      FROM e GROUP BY thread_id)
SELECT t.thread_id, t.company_id, t.company_tier, t.created_at, f.created_event_at,
       f.first_agent_reply_at,
       round((epoch_us(f.first_agent_reply_at) - epoch_us(f.created_event_at)) / 60e6, 3)
         AS event_frt_mins,
       t.first_response_time_mins AS reported_frt_mins
FROM ({STG_THREADS_SQL}) t LEFT JOIN f ON t.thread_id = f.thread_id
"""


def agent_event_activity(events: DataFrame) -> DataFrame:
    """Per agent (actor of ``user`` events) and UTC day: unique events,
    threads touched and counts per event type.

    As for account activity, events are first reduced per agent, day and
    thread, so the busiest agents are spread over their threads."""
    ev = unique_events(events.filter(F.col("actor_type") == "user"))
    et = F.col("event_type")
    per_thread = (ev.groupBy(F.col("actor_id").alias("agent_id"),
                             F.to_date("occurred_at").alias("activity_date"), "thread_id")
                    .agg(F.count(F.lit(1)).alias("events"),
                         *[count_if(et == t).alias(c) for t, c in ACTIVITY_TYPES.items()]))
    counts = ["events", *ACTIVITY_TYPES.values()]
    return (per_thread.groupBy("agent_id", "activity_date")
            .agg(F.count(F.lit(1)).alias("threads_touched"),
                 *[F.sum(c).alias(c) for c in counts])
            .select("agent_id", "activity_date", "events", "threads_touched", *counts[1:]))


AGENT_EVENT_ACTIVITY_SQL = f"""
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn
                          FROM ({STG_THREAD_EVENTS_SQL})) WHERE rn = 1)
SELECT actor_id AS agent_id, CAST(occurred_at AS DATE) AS activity_date, count(*) AS events,
       count(DISTINCT thread_id) AS threads_touched,
       {", ".join(f"count(*) FILTER (WHERE event_type = '{t}') AS {c}"
                  for t, c in ACTIVITY_TYPES.items())}
FROM e WHERE actor_type = 'user' GROUP BY 1, 2
"""
