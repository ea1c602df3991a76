"""Listing job output folders through the cluster's file system.

Jobs never delete or overwrite: a rerun writes a new attempt (or version)
folder, and readers take the newest one that Spark committed, which it marks
with a `_SUCCESS` file.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hp, hp.getFileSystem(spark._jsc.hadoopConfiguration())


def child_dirs(spark: SparkSession, path: str, prefix: str = "") -> dict[str, str]:
    """Sub-folder name to full path, for sub-folders of `path` whose name starts with `prefix`."""
    _, hp, fs = _fs(spark, path)
    if not fs.exists(hp):
        return {}
    return {
        st.getPath().getName(): st.getPath().toString()
        for st in fs.listStatus(hp)
        if st.isDirectory() and st.getPath().getName().startswith(prefix)
    }


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether any data file lies under `path`."""
    _, hp, fs = _fs(spark, path)
    files = fs.listFiles(hp, True) if fs.exists(hp) else None
    while files is not None and files.hasNext():
        if not files.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def is_committed(spark: SparkSession, path: str) -> bool:
    jvm, hp, fs = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hp, "_SUCCESS")))


def new_attempt_name(prefix: str = "attempt") -> str:
    """A sub-folder name that sorts after every earlier attempt."""
    return f"{prefix}={time.time_ns():020d}"


def newest_committed(spark: SparkSession, path: str, prefix: str = "attempt", marker: str = "") -> str | None:
    """Path of the newest committed attempt under `path` (checking `marker` inside it if given)."""
    for name, full in sorted(child_dirs(spark, path, prefix + "=").items(), reverse=True):
        if is_committed(spark, f"{full}/{marker}" if marker else full):
            return full
    return None
