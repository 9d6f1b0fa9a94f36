"""Atomic publishing of tables as immutable versions.

A table root holds one folder per version, named so that names sort by time.
Spark's output committer writes ``_SUCCESS`` into a version only after every
task has committed, so a reader that picks the newest version carrying
``_SUCCESS`` never sees a partial write: replacing a table is atomic, and a
stopped job leaves the previous version in place.  File listing goes through
Hadoop's FileSystem API, so the same code works on local disks, HDFS and
object stores.

Publishing removes the versions that the same run published before, but for the newest
``KEPT_VERSIONS``, so a long-running stream does not fill the disk.  Versions of earlier
runs stay; they are the operator's to delete.
"""

from __future__ import annotations

import datetime
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"
KEPT_VERSIONS = 20
# The versions that this run has published and not removed, oldest first, by table root.
_OWN: dict[str, list[str]] = {}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """Changes when a file under ``paths`` is added, removed, or written again."""
    found = []
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()}\t{f.getLen()}\t{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def new_version() -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete versions under ``root``, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v"):
            if fs.exists(status.getPath().suffix("/" + SUCCESS)):
                names.append(name)
    return sorted(names)


def latest_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return os.path.join(root, versions[-1]) if versions else None


def remove_own_versions(spark: SparkSession, root: str, upto: str) -> None:
    """Remove the versions of the table at ``root`` that this run published, up to the one named."""
    own = _OWN.get(root, [])
    while own and own[0] <= upto:
        fs, p = _fs(spark, os.path.join(root, own.pop(0)))
        fs.delete(p, True)


def publish(
    df: DataFrame,
    root: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    name: str | None = None,
    keep: int | None = KEPT_VERSIONS,
) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path.

    Of this run's versions, the newest ``keep`` stay (all of them for None).
    """
    name = name or new_version()
    target = os.path.join(root, name)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    own = _OWN.setdefault(root, [])
    own.append(name)
    if keep is not None and len(own) > keep:
        remove_own_versions(df.sparkSession, root, own[-keep - 1])
    return target


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    path = latest_path(spark, root)
    return spark.read.format(fmt).load(path) if path else None
