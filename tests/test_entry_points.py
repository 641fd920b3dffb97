"""The command line, the shared work folder and pruning of SLA serving reads."""

import os
import subprocess
import sys

import pytest

from deskpulse import session
from deskpulse.operators import staging
from deskpulse.plans import company_queries
from deskpulse.sources.readers import read_source, source_path
from deskpulse.sources.sinks import read_serving_table, write_serving_table
from tests.conftest import data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_command_line_lists_jobs():
    out = subprocess.run([sys.executable, "-m", "deskpulse", "list"], cwd=REPO,
                         capture_output=True, text=True, timeout=120, check=True).stdout
    names = {line.split()[0] for line in out.splitlines() if line.strip()}
    assert {"warehouse_build", "mart_support_monthly", "thread_metrics_api"} <= names


class _Context:
    """Stands in for a SparkContext without a checkpoint folder on a cluster."""

    master = "spark://cluster:7077"

    def getCheckpointDir(self):
        return None

    def getConf(self):
        return self

    def get(self, key, default=None):
        return default


class _Session:
    sparkContext = _Context()


def test_work_root_needs_a_shared_folder_on_a_cluster():
    with pytest.raises(RuntimeError):
        session.work_root(_Session())


def test_work_root_uses_the_sessions_folder(spark):
    root = session.work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    assert session.run_folder(spark, "x").startswith(root.rstrip("/") + "/x-")


def test_sla_query_prunes_serving_partitions(spark, tmp_path):
    folder = data_dir("odd")
    breaches = staging.stg_sla_breaches(
        read_source(spark, source_path(folder, "sla_breaches"), "sla_breaches"))
    path = str(tmp_path / "breaches")
    write_serving_table(breaches, path, "breached_at", "breach_id")
    q = company_queries.sla_performance(read_serving_table(spark, path), ["x"], "2026-06-01")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ym" in plan and "202606" in plan
