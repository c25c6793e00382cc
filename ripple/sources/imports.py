"""Raw comma-separated exports stored once as the tables that every job reads."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ripple.sources import csv
from ripple.sources.tables import table_path

READERS = {
    "incidents": csv.read_incidents,
    "price_bars": csv.read_price_files,
    "listings": csv.read_listings,
    "reviews": csv.read_reviews,
}


def import_exports(
    spark: SparkSession, exports: dict[str, str], tables_dir: str, line_breaks: bool = True, encoding: str | None = None
) -> None:
    """Store each export, given by table name and path, in ``tables_dir``; an existing table is an error.

    The path of ``price_bars`` is the folder of price files.  With
    ``line_breaks=False``, for exports without line breaks inside quoted
    fields, a single large file is read by many tasks.  ``encoding`` replaces
    each export's usual one.
    """
    for name, path in exports.items():
        how = {} if name == "price_bars" else {"multi_line": line_breaks}
        if encoding and how:
            how["encoding"] = encoding
        READERS[name](spark, path, **how).write.parquet(table_path(tables_dir, name))
