"""From raw exports to reports on the command line.

``python -m ripple import TABLES_DIR --incidents FILE --price-bars FOLDER ...``
stores the given comma-separated exports as tables in ``TABLES_DIR``.

``python -m ripple NAME TABLES_DIR OUTPUT`` runs one report over those tables
and writes it to the folder ``OUTPUT``.

The session is taken from the environment (``spark-submit`` settings or local
defaults).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ripple.plans import jobs
from ripple.plans.publish import publish
from ripple.sources.imports import READERS, import_exports


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m ripple", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    commands = parser.add_subparsers(dest="name", required=True, metavar="import | NAME")
    importing = commands.add_parser("import", help="store raw exports as tables")
    importing.add_argument("tables_dir", help="folder for the tables")
    for table in READERS:
        importing.add_argument(f"--{table.replace('_', '-')}", metavar="PATH")
    importing.add_argument(
        "--no-line-breaks", action="store_true", help="no field holds a line break: read each file with many tasks"
    )
    for name in report_names():
        report = commands.add_parser(name)
        report.add_argument("tables_dir", help="folder of the tables")
        report.add_argument("output", help="output folder")
    args = parser.parse_args(argv)
    exports = {table: path for table in READERS if (path := getattr(args, table, None))}
    if args.name == "import" and not exports:
        importing.error("name at least one export")
    spark = SparkSession.builder.appName(f"ripple-{args.name}").getOrCreate()
    if args.name == "import":
        import_exports(spark, exports, args.tables_dir, line_breaks=not args.no_line_breaks)
    else:
        publish(spark, args.name, args.tables_dir, args.output)


if __name__ == "__main__":
    main()
