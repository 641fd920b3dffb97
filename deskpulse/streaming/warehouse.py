"""Keep every dimension, fact and mart current as source rows arrive.

The six sources are read as one stream. Each batch is folded in three steps:

1. The newest version per id is found with a key index, which says in which
   month an id is stored and how new that version is. Versions that change
   something are noted together with the ones they replace.
2. These pairs tell which months, customers and accounts are affected, on the
   old side as well as on the new one. Only they are computed again, with the
   same operators as in a full build.
3. One commit makes all new parts current and records the batch. A stop before
   it leaves the warehouse as it was, and a batch that comes again is skipped.

Months that no arrived row affects are neither written nor, for thread tables,
read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskpulse import DEFAULT_AS_OF
from deskpulse.operators import agents, revenue, staging
from deskpulse.plans.models import Models
from deskpulse.session import storing_tasks
from deskpulse.sources import versions
from deskpulse.sources.keys import KeyIndex
from deskpulse.sources.parts import PART, WHOLE, PartStore, month_part, parts_of
from deskpulse.sources.schemas import SOURCE_SCHEMAS

# Sources with versions per id, as staged rows; the newest of each is kept.
VERSIONED = {
    "companies": ("company_id", staging.shape_companies),
    "tenants": ("tenant_id", staging.shape_tenants),
    "customers": ("customer_id", staging.shape_customers),
    "threads": ("thread_id", staging.shape_threads),
}
# Logs, whose rows all count, with their time.
LOGS = {
    "sla_breaches": ("breached_at", staging.stg_sla_breaches),
    "company_monthly_status": ("snapshot_month", staging.stg_company_snapshots),
}
FOLDED = (*VERSIONED, *LOGS)

# The date that puts a row of a model into its month; None for tables without months.
MODEL_MONTHS = {
    "fact_threads": "created_at", "dim_thread": "created_at",
    "fact_thread_measures": "created_date", "mart_support_monthly": "report_month",
    "fact_sla_performance": "breach_month", "mart_sla_monthly": "report_month",
    "fact_agent_daily": "activity_date", "dim_agent_workload": None,
    "dim_customer": "created_at", "dim_company": "created_at", "mart_customer_health": None,
    "fact_mrr_monthly": "snapshot_month", "mart_revenue_monthly": "report_month",
    "fact_company_cohorts": "cohort_month",
}

# Files of each source that one batch takes at most.
BATCH_FILES = 1000


def _all_at_once(steps: list[Callable[[], None]]) -> None:
    """Run steps that don't depend on each other; their small jobs share the executors."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for done in [pool.submit(step) for step in steps]:
            done.result()


class Fold:
    """One batch on its way into the warehouse."""

    def __init__(self, store: PartStore, arrived: dict[str, DataFrame], as_of: str):
        self.store, self.arrived, self.as_of = store, arrived, as_of
        self.folder = f"{store.path}/data/changes/version={versions.new_folder()}"
        # Per versioned source: the new row and the stored one that it replaces, if any.
        self.changes: dict[str, DataFrame] = {}
        self.log_months: dict[str, set[str]] = {}

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.store.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    # Step 1: staged tables
    def stage(self) -> None:
        _all_at_once([*(partial(self._stage_versions, name) for name in VERSIONED),
                      *(partial(self._stage_log, name) for name in LOGS)])

    def _stage_log(self, name: str) -> None:
        time, shape = LOGS[name]
        written = self.store.write(name, shape(self.arrived[name])
                                   .withColumn(PART, month_part(time)))
        self.log_months[name] = set(written[1]["parts"])
        self.store.append(written)

    def _stage_versions(self, name: str) -> None:
        """Replace stored versions by newer ones and note both."""
        key, shape = VERSIONED[name]
        store, index = self.store, KeyIndex(self.store, f"{name}_keys", key)
        newest = (staging.latest_by_key(shape(self.arrived[name]), key, "updated_at")
                  .withColumn(PART, month_part("created_at")))
        entry = [key, "updated_at", F.col(PART).alias("home")]
        if not index.exists:
            store.replace(store.write(name, newest.limit(0)))
            index.start(newest.limit(0).select(*entry))
        news = self.stored(f"{name}-new", index.news(newest))
        old_months = parts_of(news, "home")
        old = (store.read(name, old_months).join(news.select(key), key, "left_semi")
               .select(key, F.struct(*newest.columns).alias("old")))
        self.changes[name] = changes = self.stored(
            name, news.select(key, F.struct(*newest.columns).alias("new")).join(old, key, "left"))
        touched = old_months | parts_of(news)
        if not touched:
            return
        kept = store.read(name, touched).join(changes.select(key), key, "left_anti")
        store.replace(store.write(name, kept.select(*newest.columns).unionByName(
            changes.select("new.*"))), touched)
        index.update(news.select(*entry), news.where("is_known is null").count())

    # Step 2: what is affected
    def both(self, name: str, *columns: str) -> DataFrame:
        """Columns of the changed rows before and after the change."""
        sides = [self.changes[name].where(f"{side} is not null")
                 .select(*[F.col(f"{side}.{c}").alias(c) for c in columns]) for side in ("old", "new")]
        return sides[0].union(sides[1]).distinct()

    def altered(self, name: str, key: str, *columns: str) -> DataFrame:
        """Ids whose values in some columns are new or other than before."""
        same = reduce(Column.__and__, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
                                       for c in columns])
        return self.changes[name].where(F.col("old").isNull() | ~same).select(key)

    def months_with(self, ids: DataFrame, key: str) -> set[str]:
        """Months of the stored threads that have one of the ids."""
        if ids.isEmpty():
            return set()
        return parts_of(self.store.read("threads").select(key, PART).join(ids, key, "left_semi"))

    # Step 3: models
    def models(self, months: Iterable[str] | None = None) -> Models:
        """The model graph over the staged tables; threads and breaches of some months only."""
        m, read = Models({}, self.as_of), self.store.read
        m.stg_companies = read("companies").drop(PART)
        m.stg_tenants = read("tenants").drop(PART)
        m.stg_customers = staging.not_spam(read("customers").drop(PART))
        m.stg_threads = read("threads", months).drop(PART)
        m.stg_sla_breaches = read("sla_breaches", months).drop(PART)
        m.stg_company_snapshots = read("company_monthly_status").drop(PART)
        return m

    def replace_models(self, rows: dict[str, DataFrame], parts: Iterable[str] | None) -> None:
        """Write models, several at a time, and let them take the place of some months."""
        def write(item):
            name, df = item
            month = MODEL_MONTHS[name]
            return self.store.write(name, df.withColumn(
                PART, month_part(month) if month else F.lit(WHOLE)))

        with ThreadPoolExecutor(max_workers=len(rows)) as pool:
            for written in list(pool.map(write, rows.items())):
                self.store.replace(written, parts)

    def replace_changed(self, name: str, rows: DataFrame) -> bool:
        """Replace only those months of a model in which some row is different now."""
        def marks(df):
            mark = F.xxhash64(*sorted(c for c in df.columns if c != PART))
            return df.groupBy(PART).agg(F.count("*").alias("n"),
                                        F.sum(mark.cast("decimal(20,0)")).alias("mark"))

        now = {r[0]: tuple(r)[1:] for r in marks(
            rows.withColumn(PART, month_part(MODEL_MONTHS[name]))).collect()}
        before = {} if name not in self.store.state["tables"] else {
            r[0]: tuple(r)[1:] for r in marks(self.store.read(name)).collect()}
        changed = {m for m in now.keys() | before.keys() if now.get(m) != before.get(m)}
        if changed or name not in self.store.state["tables"]:
            month = month_part(MODEL_MONTHS[name])
            self.replace_models({name: rows.where(month.isin(*changed))}, changed)
        return bool(changed)

    def refresh_models(self) -> None:
        threads = parts_of(self.both("threads", "created_at"), month_part("created_at"))
        named = threads | self.months_with(
            self.altered("companies", "company_id", "company_name", "region"), "company_id")
        known = named | self.months_with(
            self.altered("customers", "customer_id", "full_name", "email", "is_spam"), "customer_id")
        breached = threads | self.log_months["sla_breaches"]
        _all_at_once([
            self._refresh_accounts, self._refresh_revenue, partial(self._refresh_agents, breached),
            partial(self._refresh_months, ("fact_sla_performance", "mart_sla_monthly"), breached),
            partial(self._refresh_months, ("fact_threads", "mart_support_monthly"), named),
            partial(self._refresh_months, ("dim_thread",), known),
            partial(self._refresh_months, ("fact_thread_measures",), threads)])

    def _refresh_months(self, names: Iterable[str], months: set[str]) -> None:
        m = self.models(months)
        self.replace_models({name: getattr(m, name) for name in names}, months)

    def _refresh_agents(self, months: set[str]) -> None:
        """Compute the days of the affected months again. Rolling sums may reach into
        later months, so they are taken over all agent days."""
        m = self.models(months)
        days = agents.agent_days(m.stg_threads, m.stg_sla_breaches)
        name = "fact_agent_daily"
        if name in self.store.state["tables"]:
            others = self.store.read(name, self.store.parts(name) - months)
            days = days.unionByName(others.select(*days.columns))
        days = self.stored("agent_days", days)
        if self.replace_changed(name, agents.with_rolling_sums(days)):
            self.replace_models({"dim_agent_workload": agents.dim_agent_workload(
                self.store.read(name).drop(PART))}, None)

    def _refresh_accounts(self) -> None:
        """Compute the affected customers and accounts again and keep the others."""
        customers = self.store.read("customers")
        affected = self.stored("affected_customers", reduce(DataFrame.union, [
            self.changes["customers"].select("customer_id"),
            self.both("threads", "customer_id"),
            customers.join(self.changes["companies"].select("company_id"), "company_id", "left_semi")
            .select("customer_id"),
            customers.join(self.changes["tenants"].select("tenant_id"), "tenant_id", "left_semi")
            .select("customer_id")]).distinct())
        m = self.models()
        m.stg_customers = m.stg_customers.join(affected, "customer_id", "left_semi")
        m.stg_threads = m.stg_threads.join(affected, "customer_id", "left_semi")
        fresh = self.stored("fresh_customers", m.dim_customer)
        before = self._keep_others("dim_customer", "customer_id", affected, fresh)
        health = self.store.read("dim_customer").drop(PART)

        companies = self.stored("affected_companies", reduce(DataFrame.union, [
            self.changes["companies"].select("company_id"), before.select("company_id"),
            fresh.select("company_id"), self.both("tenants", "company_id"),
            self.both("threads", "company_id"),
            staging.stg_sla_breaches(self.arrived["sla_breaches"]).select("company_id")]).distinct())
        m = self.models()
        m.customer_health = health
        for name in ("stg_companies", "customer_health", "stg_tenants", "stg_threads",
                     "stg_sla_breaches"):
            setattr(m, name, getattr(m, name).join(companies, "company_id", "left_semi"))
        self._keep_others("dim_company", "company_id", companies,
                          self.stored("fresh_companies", m.dim_company))
        if not affected.isEmpty() or "mart_customer_health" not in self.store.state["tables"]:
            m = self.models()
            m.customer_health = health
            self.replace_models({"mart_customer_health": m.mart_customer_health}, None)

    def _keep_others(self, name: str, key: str, affected: DataFrame, fresh: DataFrame) -> DataFrame:
        """Put fresh rows in place of the affected ids' rows, which are returned."""
        if name not in self.store.state["tables"]:
            self.replace_models({name: fresh}, None)
            return fresh.limit(0)
        before = self.stored(f"{name}-before", self.store.read(name).join(affected, key, "left_semi"))
        months = parts_of(before) | parts_of(fresh, month_part(MODEL_MONTHS[name]))
        if months:
            others = self.store.read(name, months).join(affected, key, "left_anti")
            self.replace_models({name: others.drop(PART).unionByName(fresh)}, months)
        return before

    def _refresh_revenue(self) -> None:
        """Revenue is computed from one row per account and month, and only changed
        months are written."""
        m = self.models()
        new_status = bool(self.log_months["company_monthly_status"])
        if new_status or "fact_mrr_monthly" not in self.store.state["tables"]:
            mrr = self.stored("mrr", m.fact_mrr_monthly)
            self.replace_changed("fact_mrr_monthly", mrr)
            self.replace_changed("mart_revenue_monthly", revenue.mart_revenue_monthly(mrr))
        moved = self.altered("companies", "company_id", "company_tier", "created_at")
        if (new_status or "fact_company_cohorts" not in self.store.state["tables"]
                or not moved.isEmpty()):
            self.replace_changed("fact_company_cohorts",
                                 self.stored("cohorts", m.fact_company_cohorts))


def fold_in(spark: SparkSession, path: str, arrived: dict[str, DataFrame],
            as_of: str = DEFAULT_AS_OF, batch: tuple[str, int] | None = None) -> None:
    """Fold source rows into the warehouse at ``path``, or start one there.

    ``arrived`` has the new rows of each of the six sources. ``batch`` names the
    stream and the number of the batch; one that is already in changes nothing.
    A warehouse keeps the ``as_of`` that it was started with.
    """
    store = PartStore(spark, path)
    if store.state.setdefault("as_of", as_of) != as_of:
        raise ValueError(f"the warehouse at {path} is kept as of {store.state['as_of']}")
    applied = store.state.setdefault("applied", {})
    if batch and applied.get(batch[0], -1) >= batch[1]:
        return
    fold = Fold(store, arrived, as_of)
    fold.stage()
    fold.refresh_models()
    if batch:
        applied[batch[0]] = batch[1]
    store.commit()


def read_model(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A dimension, fact or mart as of the last folded batch."""
    return PartStore(spark, path).read(name).drop(PART)


def refresh_warehouse(spark: SparkSession, source_dirs: dict[str, str], path: str,
                      checkpoint_path: str, as_of: str = DEFAULT_AS_OF,
                      batch_files: int = BATCH_FILES) -> StreamingQuery:
    """Fold everything that has arrived in the six source folders into the warehouse."""
    def one(name: str) -> DataFrame:
        rows = (spark.readStream.schema(SOURCE_SCHEMAS[name])
                .option("maxFilesPerTrigger", batch_files).parquet(source_dirs[name]))
        return rows.select(F.lit(name).alias("source"), F.struct("*").alias(name))

    def on_batch(batch: DataFrame, epoch: int) -> None:
        stream = json.loads(versions.read_text(spark, f"{checkpoint_path}/metadata"))["id"]
        # The batch is written once, so that its many readers don't read the source files again.
        landed = f"{path}/data/arrived/version={versions.new_folder()}"
        batch.write.partitionBy("source").parquet(landed)
        rows = spark.read.schema(batch.schema).parquet(landed)
        fold_in(spark, path, {name: rows.where(F.col("source") == name).select(f"{name}.*")
                              for name in FOLDED}, as_of, (stream, epoch))

    arrivals = reduce(lambda a, b: a.unionByName(b, True), map(one, FOLDED))
    with storing_tasks(spark):
        query = (arrivals.writeStream.foreachBatch(on_batch)
                 .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
        query.awaitTermination()
    return query
