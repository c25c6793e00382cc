"""Pieces shared by the streaming jobs: stream readers, pinned static sides, sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ripple.sources import snapshots
from ripple.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of raw table ``table`` arriving in ``folder``, as a stream.

    The declared raw schema is applied (a stream never infers one).  Files are
    taken oldest first; ``files_per_batch`` bounds how many files one
    micro-batch reads, so a backlog is worked off in steps of bounded size.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


#: Tasks and state files of a micro-batch's aggregation: it has one row per date, month or state, so few are enough.
STATE_PARTITIONS = 8


def pin(df: DataFrame) -> DataFrame:
    """Materialise a small static side once in the checkpoint folder.

    The result no longer depends on the tables it was computed from, so each
    micro-batch joins against the stored rows instead of recomputing them.
    """
    return df.checkpoint(eager=True)


def _with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    return writer.trigger(**trigger) if trigger else writer


def start_snapshot_query(
    aggregated: DataFrame,
    finish: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation, writing ``finish(result)`` after each batch.

    The aggregation runs in complete mode: each micro-batch sees the whole
    current result (one row per key) and writes it as snapshot ``batch_id``.
    A batch replayed after a stop writes a newer attempt of the same number,
    which readers prefer, so an uncommitted batch's output is replaced.

    Each batch opens and commits every state partition, however few rows came,
    so a new query gets at most ``STATE_PARTITIONS`` of them; a restarted one
    keeps those of its checkpoint.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_snapshot(finish(batch), output, batch_id)

    writer = aggregated.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    conf, shuffled = aggregated.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(shuffled)
    conf.set(shuffled, min(int(usual), STATE_PARTITIONS))  # the query copies the session's settings when it starts
    try:
        return _with_trigger(writer.foreachBatch(write_batch), trigger).start()
    finally:
        conf.set(shuffled, usual)


def start_append_query(
    rows: DataFrame, checkpoint: str, output: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Append rows to a Parquet table through the exactly-once file sink."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _with_trigger(writer, trigger).start(output)


def read_snapshot_table(spark: SparkSession, output: str, schema) -> DataFrame:
    """The newest complete snapshot written by :func:`start_snapshot_query` (empty if none)."""
    return snapshots.read_latest_or_empty(spark, output, schema)
