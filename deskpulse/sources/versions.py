"""Versions of stored tables and builds.

Data is written to a new folder that never changes afterwards. A small numbered
file under ``_versions`` then says which folders are current. Readers take the
file with the highest number, so they find the old state or the new one, never
a part of either. A job that stops before its file is written leaves a folder
that nobody reads, and running it again does no harm.

One writer at a time may commit to a path. Nothing is deleted here:
``unused_folders`` names what can go.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

VERSIONS = "_versions"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it knows it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = file_system(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none if it doesn't exist."""
    fs, p = file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def _numbers(spark: SparkSession, path: str) -> list[int]:
    return [int(n[:-len(".json")]) for n in children(spark, f"{path}/{VERSIONS}")
            if n.endswith(".json") and not n.startswith((".", "_"))]


def _read(spark: SparkSession, path: str, number: int) -> dict:
    return json.loads(read_text(spark, f"{path}/{VERSIONS}/{number:012d}.json"))


def current(spark: SparkSession, path: str) -> dict | None:
    """What the last commit to ``path`` recorded; None before the first."""
    numbers = _numbers(spark, path)
    return _read(spark, path, numbers[-1]) if numbers else None


def new_folder() -> str:
    """A name for a folder of data that no other run uses."""
    return uuid.uuid4().hex[:16]


def commit(spark: SparkSession, path: str, state: dict) -> None:
    """Make ``state`` the current one in a single rename."""
    numbers = _numbers(spark, path)
    fs, folder = file_system(spark, f"{path}/{VERSIONS}")
    fs.mkdirs(folder)
    _, written = file_system(spark, f"{path}/{VERSIONS}/_{new_folder()}")
    _, target = file_system(
        spark, f"{path}/{VERSIONS}/{(numbers[-1] if numbers else 0) + 1:012d}.json")
    stream = fs.create(written, False)
    try:
        stream.write(bytearray(json.dumps(state).encode()))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(written, target):
        raise OSError(f"another writer committed to {path} at the same time")


def unused_folders(spark: SparkSession, path: str, keep: int = 2) -> list[str]:
    """Folders of data under ``path`` that none of the last ``keep`` commits
    use: replaced ones and leftovers of stopped runs. Remove them while no job
    writes and no reader still uses an older version."""
    used = "".join(json.dumps(_read(spark, path, n)) for n in _numbers(spark, path)[-keep:])
    found = []
    for name in children(spark, f"{path}/data"):
        # A table of its own has its versions one level below.
        inner = [c for c in children(spark, f"{path}/data/{name}") if c.startswith("version=")]
        found += [f"{name}/{c}" for c in inner] or [name]
    return [f"{path}/data/{name}" for name in found if name.split("=")[-1] not in used]
