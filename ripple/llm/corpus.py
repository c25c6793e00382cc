"""What the corpus operations share: reading, staging, words and hash splits."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the checkpoint folder that all executors share."""
    context = spark.sparkContext
    base = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    What follows starts from the written table, so a lost executor costs a
    re-read and not the work before it, and later branches do not repeat that
    work.  The files stay until the checkpoint folder is cleaned.
    """
    path = shared_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number of each row in column ``name``, the same whenever the table is read.

    Rows of a table just read from Parquet files are told apart by file and
    position.  Any other table is stored first.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at")]
    try:
        rows = docs.select("*", *place)
    except AnalysisException:  # not just read from files
        docs = staged(docs, "documents")
        rows = docs.select("*", *place)
    paths = docs.select(place[0]).distinct().coalesce(1)
    files = staged(paths.withColumn("_number", F.monotonically_increasing_id()), "file-numbers")
    number = F.shiftleft("_number", 40) + F.col("_at")
    return rows.join(F.broadcast(files), "_file").withColumn(name, number).drop("_file", "_at", "_number")


def hash_split(doc_id: Column | str, parts: int) -> Column:
    """Part ``0..parts-1`` of a document: the CRC-32 of its id's decimal text, modulo ``parts``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string")) % parts


def text_bytes(text: Column | str = "text") -> Column:
    """The text as UTF-8 bytes; a null text is empty.

    On bytes, Python's ``lower()`` changes A-Z alone and ``split()`` splits at
    the space and the characters 9 to 13, which is how the operations here
    define case and words.
    """
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit("")).cast("binary")


def join_dealt(rows: DataFrame, few: DataFrame, keys: list[str], by: Column | str, turns: int = 32) -> DataFrame:
    """Inner join of ``rows`` with ``few``, which has one row per key, for keys that hold many of the rows.

    The rows of a key are dealt over ``turns`` tasks by the hash of ``by``,
    and its row of ``few`` goes to each of them.
    """
    rows = rows.withColumn("_turn", F.pmod(F.xxhash64(by), F.lit(turns)))
    few = few.withColumn("_turn", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(turns - 1).cast("long"))))
    return rows.join(few, [*keys, "_turn"]).drop("_turn")
