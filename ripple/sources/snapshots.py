"""Tables kept as numbered snapshots that are either complete or invisible.

A snapshot folder ``<folder>/v=<number>.<attempt>`` is written by one Spark
job; the job's commit writes ``_SUCCESS`` last, so a snapshot without that
marker (a writer stopped part-way) is ignored by every reader.  A retry of the
same number writes a new attempt beside it instead of deleting anything, and
readers take the last attempt of the highest complete number.  Jobs that keep a
small, bounded table current (a per-date or per-state report) write one
snapshot per update; readers always see one whole version.

Folders are listed with the Hadoop file system of the session, so the same
code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose writing job committed."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty if it does not exist)."""
    fs, p = filesystem(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def files_under(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every file at or under ``folder``, by path."""
    fs, p = filesystem(spark, folder)
    found, listed = [], fs.listFiles(p, True)
    while listed.hasNext():
        status = listed.next()
        found.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
    return sorted(found)


def _parse(name: str) -> tuple[int, str] | None:
    if not name.startswith("v="):
        return None
    number, _, attempt = name[2:].partition(".")
    return (int(number), attempt) if number.isdigit() else None


def _latest(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """Number and path of the newest committed snapshot, found from the newest down."""
    names = child_names(spark, folder)
    for (number, _), name in sorted(((p, n) for n in names if (p := _parse(n))), reverse=True):
        path = f"{folder.rstrip('/')}/{name}"
        if is_complete(spark, path):
            return number, path
    return None


def latest_path(spark: SparkSession, folder: str) -> str | None:
    found = _latest(spark, folder)
    return found[1] if found else None


def latest_number(spark: SparkSession, folder: str) -> int | None:
    found = _latest(spark, folder)
    return found[0] if found else None


def read_latest(spark: SparkSession, folder: str, schema=None) -> DataFrame | None:
    """The newest complete snapshot, or ``None`` when there is none yet."""
    path = latest_path(spark, folder)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_latest_or_empty(spark: SparkSession, folder: str, schema) -> DataFrame:
    df = read_latest(spark, folder, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def write_snapshot(df: DataFrame, folder: str, number: int) -> str:
    """Write ``df`` as snapshot ``number`` (a fresh attempt folder); returns its path."""
    attempt = f"{time.time_ns():020d}"
    path = f"{folder.rstrip('/')}/v={number:012d}.{attempt}"
    df.write.mode("errorifexists").parquet(path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's checkpoint folder and read back, for results that are used several times.

    Unlike a checkpoint, the written table tells the planner its true size.
    """
    context = df.sparkSession.sparkContext
    base = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
