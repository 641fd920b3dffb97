"""What the event log says about conversations: agents' working sessions and how
long customers wait for answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.operators.staging import STG_THREAD_EVENTS_SQL


def _with_runs(spans: DataFrame, gap: str, run: str, *of: str) -> DataFrame:
    """Number the runs of spans, from ``start`` to ``end``, that begin at most ``gap``
    after the end of the one before."""
    w = Window.partitionBy(*of).orderBy("start", "end")
    new = F.col("start") > F.lag("end").over(w) + F.expr(f"INTERVAL {gap}")
    return (spans.withColumn("_new", F.coalesce(new, F.lit(True)).cast("int"))
            .withColumn(run, F.sum("_new").over(w)).drop("_new"))


def agent_sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Runs of an agent's actions with at most ``gap`` between one and the next.

    Sessions are found within each day first and then joined across midnight,
    so that even the busiest agent's actions are spread over their days."""
    def summed(df: DataFrame, *by: str) -> DataFrame:
        return df.groupBy(*by).agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                   F.sum("actions").alias("actions"))

    actions = (events.where("actor_type = 'user'").dropDuplicates(["event_id"])
               .select(F.col("actor_id").alias("agent_id"), "thread_id",
                       F.to_date("occurred_at").alias("day"), F.col("occurred_at").alias("start"),
                       F.col("occurred_at").alias("end"), F.lit(1).alias("actions")))
    run = ["agent_id", "day", "run"]
    threads = summed(_with_runs(actions, gap, "run", "agent_id", "day"), *run, "thread_id")
    sessions = _with_runs(summed(threads, *run), gap, "session", "agent_id").select(*run, "session")
    return (summed(threads.join(sessions, run), "agent_id", "session", "thread_id")
            .groupBy("agent_id", "session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("actions").alias("actions"), F.count(F.lit(1)).alias("threads"))
            .drop("session"))


def _turns(messages: DataFrame, *of: str) -> DataFrame:
    """The messages at which the speaker changes, numbered, with the time of the next
    change. At the same instant the customer speaks first."""
    w = Window.partitionBy(*of).orderBy("occurred_at", "by_agent")
    changed = F.coalesce(F.lag("by_agent").over(w) != F.col("by_agent"), F.lit(True))
    return (messages.withColumn("changed", changed).where("changed").drop("changed")
            .withColumns({"turn": F.row_number().over(w), "next_at": F.lead("occurred_at").over(w)}))


def thread_reply_waits(events: DataFrame) -> DataFrame:
    """Answered waits of each thread, their mean and longest, and since when its
    customer waits now.

    A wait lasts from a customer's first message after an answer to the next
    message of an agent. Waits that begin and end on one day are settled within
    it. Only the turns at a day's borders are then followed from day to day, so a
    thread with very many messages is spread over its days."""
    kind = F.col("event_type")
    by_agent = F.when(kind == "message_received", False).when(
        (kind == "message_sent") & (F.col("actor_type") == "user"), True)
    messages = (events.select("thread_id", "occurred_at", by_agent.alias("by_agent"))
                .where("by_agent is not null").distinct()
                .withColumn("day", F.to_date("occurred_at")))
    within = _turns(messages, "thread_id", "day")
    # A wait that began on an earlier day ends with a day's first answer, and the last
    # turn may open a wait for later days. All between is settled within the day.
    border = within.where("turn = 1 or (turn = 2 and by_agent) or (next_at is null and not by_agent)")
    settled = within.where("turn > 1 and next_at is not null")
    waits = (settled.select("thread_id", "by_agent", "occurred_at", "next_at")
             .union(_turns(border.select("thread_id", "occurred_at", "by_agent"), "thread_id")
                    .select("thread_id", "by_agent", "occurred_at", "next_at"))
             .where("not by_agent"))
    micros = F.unix_micros("next_at") - F.unix_micros("occurred_at")
    minute = 60_000_000
    return waits.groupBy("thread_id").agg(
        F.count("next_at").alias("answered_waits"),
        F.try_divide(F.sum(micros), F.count("next_at") * F.lit(minute)).alias("mean_wait_mins"),
        (F.max(micros) / minute).alias("longest_wait_mins"),
        F.max(F.when(F.col("next_at").isNull(), F.col("occurred_at"))).alias("waiting_since"))


# Reference SQL (DuckDB), used by the tests.
AGENT_SESSIONS_SQL = f"""
WITH a AS (SELECT DISTINCT event_id, actor_id, thread_id, occurred_at FROM ({STG_THREAD_EVENTS_SQL})
           WHERE actor_type = 'user'),
n AS (SELECT *, coalesce(occurred_at > lag(occurred_at) OVER w + INTERVAL 30 MINUTE, true) AS new
      FROM a WINDOW w AS (PARTITION BY actor_id ORDER BY occurred_at)),
s AS (SELECT *, sum(new::INT) OVER (PARTITION BY actor_id ORDER BY occurred_at) AS session FROM n)
SELECT actor_id AS agent_id, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
       count(*) AS actions, count(DISTINCT thread_id) AS threads
FROM s GROUP BY actor_id, session
"""

# Reference SQL (DuckDB), used by the tests: the next answer looked up per message.
THREAD_REPLY_WAITS_SQL = f"""
WITH m AS (SELECT DISTINCT event_id, thread_id, occurred_at, event_type = 'message_sent' AS agent
           FROM ({STG_THREAD_EVENTS_SQL})
           WHERE event_type = 'message_received' OR (event_type = 'message_sent' AND actor_type = 'user')),
w AS (SELECT c.thread_id, c.occurred_at, min(a.occurred_at) AS answered
      FROM m c LEFT JOIN m a ON a.agent AND a.thread_id = c.thread_id AND a.occurred_at >= c.occurred_at
      WHERE NOT c.agent GROUP BY c.thread_id, c.event_id, c.occurred_at),
f AS (SELECT thread_id, answered, min(occurred_at) AS since FROM w GROUP BY thread_id, answered)
SELECT thread_id, count(answered) AS answered_waits,
       sum(epoch_us(answered) - epoch_us(since)) / (count(answered) * 60000000.0) AS mean_wait_mins,
       max(epoch_us(answered) - epoch_us(since)) / 60000000.0 AS longest_wait_mins,
       max(since) FILTER (WHERE answered IS NULL) AS waiting_since
FROM f GROUP BY thread_id
"""
