"""Plan checks: no Python in the plans, no cartesian products, pruned scans;
and the readers' schema checks."""

import inspect

import pytest
from pyspark.sql import functions as F

from deskpulse import jobs
from deskpulse.sources.readers import (SchemaMismatch, read_csv_source, read_source,
                                       source_path, time_spine)
from deskpulse.sources.schemas import SOURCE_SCHEMAS
from tests.builders import rows
from tests.conftest import data_dir

WRITING = {"quality_report", "load_sources", "stage_sources", "warehouse_build",
           "serving_export_threads", "serving_export_customers", "serving_export_breaches",
           "company_snapshot", "company_monthly_status_build", "revenue_from_history"}
HELPERS = {"models", "with_stored", "with_accounts", "accounts"}
LAZY = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and name not in WRITING | HELPERS)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_stays_in_the_jvm(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(jobs.fact_thread_measures(spark, data_dir("sf0.001")))
    assert "ReadSchema" in plan and "title" not in plan and "payload" not in plan
    events = plan_of(jobs.stg_thread_events(spark, data_dir("sf0.001")))
    assert "payload_summary" not in events


def test_newest_version_is_limited_before_the_shuffle(spark):
    plan = plan_of(jobs.stg_threads(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_type_mismatch_fails(spark, tmp_path):
    bad = rows(spark, "companies", {}).withColumn("mrr_usd", F.col("mrr_usd").cast("string"))
    bad.write.parquet(str(tmp_path / "companies.parquet"))
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(tmp_path / "companies.parquet"), "companies")


def test_missing_column_fails(spark, tmp_path):
    rows(spark, "tenants", {}).drop("external_id").write.parquet(str(tmp_path / "t.parquet"))
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(tmp_path / "t.parquet"), "tenants")


def test_raw_read_keeps_every_row(spark):
    folder = data_dir("odd")
    df = read_source(spark, source_path(folder, "threads"), "threads")
    assert df.columns == SOURCE_SCHEMAS["threads"].fieldNames()
    assert df.count() == spark.read.parquet(source_path(folder, "threads")).count()


def test_csv_export_round_trip(spark, tmp_path):
    path = tmp_path / "companies.csv"
    path.write_text(
        "id,name,tier,domain_name,region,is_active,mrr_usd,created_at,updated_at\r\n"
        "c1,Acme ,pro,acme.test,,True,500,2024-01-05T08:00:00Z,2024-02-01T00:00:00Z\r\n")
    got = read_csv_source(spark, str(path), "companies").collect()[0]
    assert got.name == "Acme " and got.region is None and got.is_active is True
    assert got.mrr_usd == 500 and str(got.created_at) == "2024-01-05 08:00:00"


@pytest.mark.parametrize("text", [
    "id,name,tier,domain_name,region,is_active,mrr_usd,created_at\r\nc1,A,pro,,,True,5,2024-01-05T08:00:00Z\r\n",
    "id,name,tier,domain_name,region,is_active,mrr_usd,created_at,updated_at\r\n"
    "c1,A,pro,,,True,five,2024-01-05T08:00:00Z,2024-02-01T00:00:00.5Z\r\n"])
def test_csv_with_missing_column_or_wrong_type_fails(spark, tmp_path, text):
    (tmp_path / "companies.csv").write_text(text)
    with pytest.raises(Exception, match="(?i)csv|malformed"):
        read_csv_source(spark, str(tmp_path / "companies.csv"), "companies").collect()


def test_time_spine_covers_both_ends(spark):
    spine = time_spine(spark)
    assert spine.count() == 4018
    got = spine.agg(F.min("date_day"), F.max("date_day")).collect()[0]
    assert (str(got[0]), str(got[1])) == ("2020-01-01", "2030-12-31")
