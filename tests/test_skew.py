"""Results stay whole when one account holds a third of all threads. The
rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskpulse import jobs
from deskpulse.plans.models import Models
from tests.builders import sources


def test_hot_account_keeps_every_thread(spark):
    start = dt.datetime(2026, 6, 1)
    threads = []
    for i in range(900):
        hot = i % 3 == 0
        threads.append(dict(
            id=f"t{i}", company_id="hot" if hot else f"c{i % 40}",
            customer_id="u_hot" if hot else f"u{i % 40}",
            assigned_agent_id="a_hot" if hot else f"a{i % 5}",
            first_response_time_mins=1 + i % 300, resolution_time_mins=10 + i % 900,
            status="done" if i % 4 else "todo", created_at=start + dt.timedelta(hours=i),
            updated_at=start + dt.timedelta(hours=i, minutes=5)))
    companies = [dict(id="hot")] + [dict(id=f"c{k}", name=f"Co {k}") for k in range(40)]
    customers = [dict(id="u_hot", company_id="hot")] + [
        dict(id=f"u{k}", company_id=f"c{k}") for k in range(40)]
    src = sources(spark, threads=threads, companies=companies, customers=customers,
                  tenants=[{}])
    # Force sort-merge joins so the hot key goes through a shuffle.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        m = Models(src)
        monthly = m.mart_support_monthly
        assert monthly.agg(F.sum("thread_volume")).first()[0] == 900
        hot = monthly.filter(F.col("company_id") == "hot").agg(F.sum("thread_volume")).first()[0]
        assert hot == 300
        company = {r.company_id: r.total_threads for r in m.dim_company.collect()}
        assert company["hot"] == 300 and sum(company.values()) == 900
        user = {r.customer_id: r.total_threads for r in m.dim_customer.collect()}
        assert user["u_hot"] == 300
        agents = {r.agent_id: r.total_threads for r in m.dim_agent_workload.collect()}
        assert agents["a_hot"] == 300 and sum(agents.values()) == 900
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", [
    jobs.fact_threads, jobs.dim_customer, jobs.customers_at_risk, jobs.slowest_customers,
    jobs.active_customers_by_tier, jobs.mart_customer_health, jobs.metric_at_risk_customers,
    jobs.metric_new_customer_acquisitions, jobs.metric_active_churned_customers,
    jobs.metrics_across_facts, jobs.business_review])
def test_largest_account_is_split_in_the_join(spark, tmp_path, job):
    """Thresholds are lowered so that a few thousand rows count as very large."""
    root = str(tmp_path)
    made = sources(spark, companies=[dict(id=f"c{i}") for i in range(50)], tenants=[{}],
                   customers=[{}], threads=[{}])
    number = F.col("id").cast("string")
    account = F.when(F.col("id") % 3 == 0, "c0").otherwise(
        F.concat(F.lit("c"), (F.col("id") % 50).cast("string")))
    for name in made.keys() - {"threads", "customers"}:
        made[name].write.parquet(f"{root}/{name}.parquet")
    for name in ("threads", "customers"):
        # Three escalated threads put a user at risk.
        row = made[name].drop("id", "company_id", "customer_id", "is_escalated")
        (spark.range(0, 60000, 1, 8)
              .withColumns({"company_id": account, "is_escalated": F.lit(True),
                            "customer_id": (F.col("id") % 20000).cast("string")})
              .withColumn("id", number).join(F.broadcast(row)).select(*made[name].columns)
              .write.parquet(f"{root}/{name}.parquet"))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB"}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        joined = job(spark, root)
        found = len(joined.collect())
        assert found == 60000 or job not in (jobs.fact_threads, jobs.dim_customer)
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in conf:
            spark.conf.unset(key)
