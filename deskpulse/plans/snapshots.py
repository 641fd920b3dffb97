"""Monthly type-2 snapshot runs of account state, stored as versioned history.

Each run compares the accounts as staged at the run instant with the newest
stored row of each account and writes a new folder with two parts: ``closed``,
the rows that the run closed for good, and ``newest``, the newest row of each
account that changed. Closed rows are never read or written by later runs.
Every twelfth run writes the newest rows of all accounts, so that a run reads
few folders however long the history is.

A run counts as finished once Spark has committed its folder (the ``_SUCCESS``
marker), so a stopped job resumes after the last finished run, a half-written
folder is ignored, and a finished run is never applied again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from deskpulse.functions.exprs import as_of_literal
from deskpulse.operators.history import (HISTORY_COLUMNS, HISTORY_SCHEMA, empty_history,
                                         monthly_runs, newest_rows, snapshot_changes)
from deskpulse.operators.staging import stg_companies

STORED_SCHEMA = StructType([*HISTORY_SCHEMA.fields, StructField("part", StringType())])
# A run in this many writes the newest rows of all accounts.
WHOLE_EVERY = 12


def _run_folder_name(run: str, whole: bool) -> str:
    stamp = run.replace(" ", "T").replace(":", "")
    return f"run={stamp}-{'whole' if whole else 'changes'}-{uuid.uuid4().hex[:8]}"


def _run_of(folder: str) -> str:
    stamp = folder[len("run="):].split("-", 3)
    date = "-".join(stamp[:3])
    day, clock = date.split("T")
    return f"{day} {clock[:2]}:{clock[2:4]}:{clock[4:6]}"


def _folders(spark: SparkSession, path: str, prefix: str, holding: str = "") -> list[str]:
    """Folders in ``path`` whose names start with ``prefix`` and that hold the named file."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(root) if fs.exists(root) else []
    return sorted(f.getPath().toString() for f in found
                  if f.getPath().getName().startswith(prefix)
                  and (not holding or fs.exists(jvm.org.apache.hadoop.fs.Path(f.getPath(), holding))))


def _series(spark: SparkSession, store: str) -> list[str]:
    """One folder for each source whose runs the store holds, the current one last."""
    return _folders(spark, store, "series=")


def finished_runs(spark: SparkSession, store: str) -> dict[str, str]:
    """Committed runs over the store's current source: run instant -> folder."""
    series = _series(spark, store)
    done = _folders(spark, series[-1], "run=", "_SUCCESS") if series else []
    return {_run_of(folder.rsplit("/", 1)[1]): folder for folder in done}


def _part(spark: SparkSession, folders: list[str], part: str) -> DataFrame:
    if not folders:
        return empty_history(spark)
    return (spark.read.schema(STORED_SCHEMA)
            .option("basePath", folders[0].rsplit("/", 1)[0]).parquet(*folders)
            .where(F.col("part") == part).select(*HISTORY_COLUMNS))


def _newest(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The newest row of each account after the last of these runs."""
    whole = max((i for i, f in enumerate(folders) if "-whole-" in f), default=0)
    return newest_rows(_part(spark, folders[whole:], "newest"))


def snapshot_history(spark: SparkSession, store: str) -> DataFrame:
    """The type-2 history as of the last finished run."""
    folders = [folder for _, folder in sorted(finished_runs(spark, store).items())]
    return _part(spark, folders, "closed").unionByName(
        _newest(spark, folders).where("valid_to is null"))


def _is_other_source(newest: DataFrame, companies: DataFrame) -> bool:
    """Whether the source has accounts, but none of the stored versions."""
    versions = companies.select(F.col("id").alias("company_id"), "updated_at")
    return (not newest.isEmpty() and not versions.isEmpty()
            and newest.join(versions, ["company_id", "updated_at"], "left_semi").isEmpty())


def snapshot_companies(spark: SparkSession, companies: DataFrame, store: str,
                       runs: Sequence[str] | None = None) -> DataFrame:
    """Merge the pending monthly runs one by one and return the history.

    A run's input is the staged accounts built only from versions updated
    before the run instant. If the source has none of the account versions
    stored before, its data were replaced: a new history begins, and the old
    one stays in its folder."""
    runs = sorted(runs or monthly_runs())
    series, done = _series(spark, store), finished_runs(spark, store)
    folders = [folder for _, folder in sorted(done.items())]
    if folders and _is_other_source(_newest(spark, folders), companies):
        done, folders = {}, []
        series.append("")
    number = max(len(series), 1)
    for run in runs:
        if done and run <= max(done):
            continue
        whole = not any("-whole-" in f for f in folders[1 - WHOLE_EVERY:])
        current = stg_companies(companies.where(F.col("updated_at") < as_of_literal(run)))
        path = f"{store.rstrip('/')}/series={number:06}/{_run_folder_name(run, whole)}"
        (snapshot_changes(_newest(spark, folders), current, run, whole)
         .write.partitionBy("part").parquet(path))
        folders.append(path)
    return snapshot_history(spark, store)
