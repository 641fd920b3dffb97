"""deskpulse: support and subscription-revenue analytics on Spark.

The package turns the seven raw exports of a B2B support platform (accounts,
workspaces, end users, threads, thread events, SLA breaches and monthly
account status) into staged tables, dimensions, facts, marts, named metrics,
per-account queries, type-2 history, serving tables and data-quality checks.
Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst plans the whole chain at once.
"""

DEFAULT_AS_OF = "2026-10-01 00:00:00"

__all__ = ["DEFAULT_AS_OF"]
