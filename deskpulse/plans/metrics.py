"""Named metrics over four semantic models.

Each semantic model is a fact table with a time column, the dimensions it
can be sliced by and its measures (aggregate expressions). A metric is a
measure (simple) or the ratio of two measures, divided after aggregating so
that rates are never averages of averages. A request names metrics of one
model, dimensions, an optional time grain and an optional filter, and is
answered with a single ``groupBy().agg()``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.exprs import count_if, ratio

GRAINS = ("day", "week", "month", "quarter", "year")


@dataclass(frozen=True)
class SemanticModel:
    name: str
    time_column: str
    finest_grain: str
    dimensions: tuple[str, ...]
    measures: dict[str, Callable[[], Column]] = field(default_factory=dict)


@dataclass(frozen=True)
class Ratio:
    numerator: str
    denominator: str


def _money(c: str) -> Callable[[], Column]:
    return lambda: F.sum(c).cast("decimal(38,3)")


def _total(c: str) -> Callable[[], Column]:
    return lambda: F.sum(c)


THREADS = SemanticModel(
    "threads", "created_date", "day", ("channel", "priority", "company_tier", "region", "label"),
    {
        "thread_volume": lambda: F.countDistinct("thread_id"),
        "threads_resolved": lambda: count_if(F.col("is_resolved")),
        "escalated_thread_count": lambda: count_if(F.col("is_escalated")),
        "total_frt_mins": _total("first_response_time_mins"),
        "first_response_volume": lambda: F.count("first_response_time_mins"),
        "total_ttr_mins": _total("resolution_time_mins"),
        "resolutions_recorded": lambda: count_if(
            F.col("is_resolved") & F.col("resolution_time_mins").isNotNull()),
    })

SLA = SemanticModel(
    "sla", "breach_month", "month", ("company_tier", "sla_type", "risk_flag"),
    {
        "sla_breach_count": _total("breach_count"),
        "threads_breached": _total("threads_breached"),
        "sla_compliance_rate": lambda: F.avg("sla_compliance_pct"),
    })

CUSTOMERS = SemanticModel(
    "customers", "created_at", "day", ("company_tier", "health_status", "customer_status"),
    {
        "new_customer_acquisitions": lambda: F.countDistinct("customer_id"),
        "at_risk_customers": lambda: count_if(
            F.col("health_status").isin("at_risk", "needs_attention")),
        "active_customer_count": lambda: count_if(F.col("is_active")),
        "churned_customer_count": lambda: count_if(F.col("is_churned")),
    })

MRR = SemanticModel(
    "mrr", "snapshot_month", "month", ("company_tier",),
    {
        "active_mrr": _money("active_mrr"),
        "new_mrr": _money("new_mrr"),
        "churned_mrr": _money("churned_mrr"),
        "net_new_mrr": _money("net_new_mrr"),
        "active_company_count": _total("active_companies"),
        "new_logo_count": _total("new_companies"),
        "logo_churn_count": _total("churned_companies"),
    })

SEMANTIC_MODELS = {m.name: m for m in (THREADS, SLA, CUSTOMERS, MRR)}

# Ratio metrics: numerator and denominator are measures of the same model.
RATIOS = {
    "resolution_rate": Ratio("threads_resolved", "thread_volume"),
    "avg_first_response_time": Ratio("total_frt_mins", "first_response_volume"),
    "avg_resolution_time": Ratio("total_ttr_mins", "resolutions_recorded"),
    "logo_churn_rate": Ratio("logo_churn_count", "active_company_count"),
    "avg_mrr_per_company": Ratio("active_mrr", "active_company_count"),
}


def model_of(metric: str) -> SemanticModel:
    """The semantic model that defines a metric or measure."""
    if metric in RATIOS:
        return model_of(RATIOS[metric].numerator)
    for model in SEMANTIC_MODELS.values():
        if metric in model.measures:
            return model
    raise KeyError(f"unknown metric {metric!r}")


def metrics(fact: DataFrame, names: Sequence[str], by: Sequence[str] = (),
            grain: str | None = None, where: Column | str | None = None) -> DataFrame:
    """Aggregate named metrics of one fact by its dimensions.

    With a ``grain`` the first output column, named after the grain, is the
    first day of the period holding the fact's time column (a date). A grain
    finer than the model's time column, a dimension the model lacks or
    metrics of two models are rejected."""
    models = {model_of(n).name for n in names}
    if len(models) != 1:
        raise ValueError(f"metrics {list(names)} span models {sorted(models)}")
    model = SEMANTIC_MODELS[models.pop()]
    for d in by:
        if d not in model.dimensions:
            raise ValueError(f"{model.name} cannot be sliced by {d!r}")
    keys: list[Column] = []
    if grain is not None:
        if grain not in GRAINS:
            raise ValueError(f"unknown grain {grain!r}")
        if GRAINS.index(grain) < GRAINS.index(model.finest_grain):
            raise ValueError(f"{model.name} has no grain finer than {model.finest_grain}")
        keys.append(F.trunc(F.to_date(model.time_column), grain).alias(grain)
                    if grain != "day" else F.to_date(model.time_column).alias(grain))
    keys.extend(F.col(d) for d in by)
    needed: list[str] = []
    for n in names:
        parts = [RATIOS[n].numerator, RATIOS[n].denominator] if n in RATIOS else [n]
        needed.extend(p for p in parts if p not in needed)
    df = fact if where is None else fact.filter(where)
    g = df.groupBy(*keys).agg(*[model.measures[m]().alias(m) for m in needed])
    outputs = [ratio(RATIOS[n].numerator, RATIOS[n].denominator).alias(n) if n in RATIOS
               else F.col(n) for n in names]
    return g.select(*([grain] if grain else []), *by, *outputs)


def combined_metrics(facts: Mapping[str, DataFrame], names: Sequence[str],
                     by: Sequence[str] = (), grain: str | None = None) -> DataFrame:
    """Metrics of several models side by side, for dimensions and a grain that
    all of them have. ``facts`` holds the fact of each model by its name.

    Every fact is aggregated first; only those small results meet. Periods and
    dimension values that one model lacks are kept, with NULL for its metrics."""
    keys = [*([grain] if grain else []), *by]
    parts = []
    for model in dict.fromkeys(model_of(n).name for n in names):
        own = [n for n in names if model_of(n).name == model]
        parts.append(metrics(facts[model], own, by, grain))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy(*keys).agg(*[F.max(n).alias(n) for n in names])


def metric_sql(fact_sql: str, time_column: str, grain: str | None, by: Sequence[str],
               outputs: Sequence[tuple[str, str]], where: str | None = None) -> str:
    """Reference SQL (DuckDB) for one metric request, used by the tests."""
    keys = []
    if grain:
        keys.append(f"CAST(date_trunc('{grain}', CAST({time_column} AS DATE)) AS DATE) AS {grain}")
    keys.extend(by)
    cols = ", ".join(keys + [f"{expr} AS {name}" for name, expr in outputs])
    group = ", ".join(str(i + 1) for i in range(len(keys)))
    filt = f" WHERE {where}" if where else ""
    return f"SELECT {cols} FROM ({fact_sql}){filt}" + (f" GROUP BY {group}" if group else "")


# Reference SQL (DuckDB) for the standard metric requests, used by the tests.
def _standard_requests() -> dict[str, str]:
    from deskpulse.operators.customers import DIM_CUSTOMER_SQL
    from deskpulse.operators.revenue import FACT_MRR_MONTHLY_SQL
    from deskpulse.operators.sla import FACT_SLA_PERFORMANCE_SQL
    from deskpulse.operators.support import FACT_THREADS_SQL

    ft, sla, cust, mrr = FACT_THREADS_SQL, FACT_SLA_PERFORMANCE_SQL, DIM_CUSTOMER_SQL, FACT_MRR_MONTHLY_SQL
    resolved = "count(*) FILTER (WHERE is_resolved)"
    recorded = "count(*) FILTER (WHERE is_resolved AND resolution_time_mins IS NOT NULL)"
    money = "CAST(sum({}) AS DECIMAL(38, 3))"
    big = "CAST(sum({}) AS BIGINT)"

    def div(a: str, b: str) -> str:
        return f"CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0)"

    return {
        "metric_thread_volume": metric_sql(ft, "created_date", "month", ["channel"], [
            ("thread_volume", "count(DISTINCT thread_id)")]),
        "metric_threads_resolved": metric_sql(ft, "created_date", "month", ["channel"], [
            ("threads_resolved", resolved)]),
        "metric_resolution_rate": metric_sql(ft, "created_date", "month", ["channel"], [
            ("threads_resolved", resolved), ("thread_volume", "count(DISTINCT thread_id)"),
            ("resolution_rate", div(resolved, "count(DISTINCT thread_id)"))]),
        "metric_avg_first_response_time": metric_sql(ft, "created_date", "month", ["priority"], [
            ("total_frt_mins", big.format("first_response_time_mins")),
            ("first_response_volume", "count(first_response_time_mins)"),
            ("avg_first_response_time",
             div("sum(first_response_time_mins)", "count(first_response_time_mins)"))]),
        "metric_avg_resolution_time": metric_sql(ft, "created_date", "month", ["priority"], [
            ("total_ttr_mins", big.format("resolution_time_mins")),
            ("resolutions_recorded", recorded),
            ("avg_resolution_time", div("sum(resolution_time_mins)", recorded))]),
        "metric_escalated_threads": metric_sql(ft, "created_date", "month", ["company_tier"], [
            ("escalated_thread_count", "count(*) FILTER (WHERE is_escalated)")]),
        "metric_sla_breach_count": metric_sql(sla, "breach_month", "month", ["company_tier"], [
            ("sla_breach_count", big.format("breach_count"))]),
        "metric_sla_compliance_rate": metric_sql(sla, "breach_month", "month", ["company_tier"], [
            ("sla_compliance_rate", "avg(sla_compliance_pct)")]),
        "metric_threads_breached": metric_sql(sla, "breach_month", "month", ["sla_type"], [
            ("threads_breached", big.format("threads_breached"))]),
        "metric_at_risk_customers": metric_sql(cust, "created_at", "month", ["company_tier"], [
            ("at_risk_customers",
             "count(*) FILTER (WHERE health_status IN ('at_risk', 'needs_attention'))")]),
        "metric_new_customer_acquisitions": metric_sql(cust, "created_at", "month",
                                                       ["company_tier"], [
            ("new_customer_acquisitions", "count(DISTINCT customer_id)")]),
        "metric_active_churned_customers": metric_sql(cust, "created_at", None, ["company_tier"], [
            ("active_customer_count", "count(*) FILTER (WHERE is_active)"),
            ("churned_customer_count", "count(*) FILTER (WHERE is_churned)")]),
        "metric_mrr_movements": metric_sql(mrr, "snapshot_month", "month", [], [
            ("active_mrr", money.format("active_mrr")), ("new_mrr", money.format("new_mrr")),
            ("churned_mrr", money.format("churned_mrr")),
            ("net_new_mrr", money.format("net_new_mrr"))]),
        "metric_logo_counts": metric_sql(mrr, "snapshot_month", "month", [], [
            ("active_company_count", big.format("active_companies")),
            ("new_logo_count", big.format("new_companies")),
            ("logo_churn_count", big.format("churned_companies"))]),
        "metric_logo_churn_rate": metric_sql(mrr, "snapshot_month", "month", ["company_tier"], [
            ("logo_churn_count", big.format("churned_companies")),
            ("active_company_count", big.format("active_companies")),
            ("logo_churn_rate", div("sum(churned_companies)", "sum(active_companies)"))]),
        "metric_avg_mrr_per_company": metric_sql(mrr, "snapshot_month", "month",
                                                 ["company_tier"], [
            ("active_mrr", money.format("active_mrr")),
            ("active_company_count", big.format("active_companies")),
            ("avg_mrr_per_company", div("sum(active_mrr)", "sum(active_companies)"))]),
    }


STANDARD_METRIC_SQL = _standard_requests()


def _default_request_sql() -> str:
    from deskpulse.operators.support import FACT_THREADS_SQL
    resolved = "count(*) FILTER (WHERE is_resolved)"
    return metric_sql(FACT_THREADS_SQL, "created_date", "week", ["channel", "company_tier"], [
        ("thread_volume", "count(DISTINCT thread_id)"),
        ("resolution_rate",
         f"CAST({resolved} AS DOUBLE) / nullif(CAST(count(DISTINCT thread_id) AS DOUBLE), 0)"),
        ("avg_first_response_time",
         "CAST(sum(first_response_time_mins) AS DOUBLE)"
         " / nullif(CAST(count(first_response_time_mins) AS DOUBLE), 0)")],
        where="priority IN ('urgent', 'high')")


# Weekly volume, resolution rate and first response time of urgent and
# high-priority threads per channel and tier.
DEFAULT_REQUEST_SQL = _default_request_sql()
