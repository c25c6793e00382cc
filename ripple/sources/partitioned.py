"""Partitioned Parquet tables updated one partition at a time.

A merge reads only the partitions it touches (partition pruning), combines
them with the incoming rows and writes them back with Spark's *dynamic*
partition overwrite: the new files are staged and swapped in per partition at
job commit, and every partition the job did not write is left as it is.  A
lost executor only re-runs tasks before the commit, and a merge that is
re-applied produces the same partitions again, so a failed merge is retried by
running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.sources import snapshots


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path`` with the given schema; an empty table if it does not exist yet."""
    if not snapshots.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column in ``df``.

    Used only for years, so the list is bounded whatever the row count.
    """
    return [r[0] for r in df.select(column).distinct().collect()]


def read_partitions(spark: SparkSession, path: str, schema, column: str, values: list) -> DataFrame:
    """Rows of the partitions ``column IN values``; the scan lists only those folders."""
    table = read_or_empty(spark, path, schema)
    if not values:
        return table.limit(0)
    return table.where(F.col(column).isin(values))


def overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace exactly the partitions of ``column`` present in ``df``.

    A partition that ``df`` has no row for stays as it is.  Rows are first
    shuffled on the partition value and adaptive execution then splits or joins
    the shuffled partitions to its advisory size, so how many tasks and files a
    partition gets follows from how large it is.
    """
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
