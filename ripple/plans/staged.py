"""The market report run as stages written to tables, resumable after a stop.

Stages, in order, each a table under ``<stage_dir>/<stage name>``:

1. ``clean_us_incidents``   - cleaned United States incidents
2. ``merge_price_files``    - every price-file line as a merged bar
3. ``bars_on_incident_days`` - merged bars on incident days
4. ``bars_with_pct_change`` - those bars with their percentage change
5. ``incident_day_returns`` - mean change per incident day
6. ``report``               - each cleaned incident with its day's mean change

A stage is written as a snapshot (:mod:`ripple.sources.snapshots`): it either
committed and carries ``_SUCCESS``, or readers do not see it, so a stage is
never half old and half new.  A run reuses every completely written stage up
to the first missing or incomplete one, rebuilds that one and every later
stage, and reads each stage back **by column name**, so the next stage never
depends on column order.  Stages are kept apart by the files they were made
from: a run over changed tables starts anew.  Writing a stage also cuts the lineage: a later stage
that fails is recomputed from the stored table, not from the raw files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ripple.operators import incidents as inc
from ripple.operators import markets
from ripple.sources import snapshots
from ripple.sources.tables import Tables, table_path

STAGES = [
    "clean_us_incidents",
    "merge_price_files",
    "bars_on_incident_days",
    "bars_with_pct_change",
    "incident_day_returns",
    "report",
]

STAGE_COLUMNS = {
    "clean_us_incidents": inc.CLEAN_COLUMNS,
    "merge_price_files": markets.MERGED_COLUMNS,
    "bars_on_incident_days": markets.MERGED_COLUMNS,
    "bars_with_pct_change": markets.MERGED_COLUMNS + ["pct_difference"],
    "incident_day_returns": ["date", "avg_pct_difference"],
    "report": inc.CLEAN_COLUMNS + ["avg_pct_difference"],
}


def input_folder(spark: SparkSession, tables_dir: str, stage_dir: str) -> str:
    """Where the stages made from the tables in ``tables_dir``, as they are now, are kept.

    The folder's name is a digest of the tables' files: their paths, sizes and times.
    """
    digest = hashlib.sha256()
    for table in ("incidents", "price_bars"):
        for file in snapshots.files_under(spark, table_path(tables_dir, table)):
            digest.update(repr(file).encode())
    return f"{stage_dir.rstrip('/')}/input={digest.hexdigest()[:32]}"


def stage_folder(stage_dir: str, stage: str) -> str:
    return f"{stage_dir.rstrip('/')}/{stage}"


def complete_stages(spark: SparkSession, stage_dir: str) -> list[str]:
    """The leading stages that are completely written (the ones a restart reuses)."""
    done = []
    for stage in STAGES:
        if snapshots.latest_path(spark, stage_folder(stage_dir, stage)) is None:
            break
        done.append(stage)
    return done


def _builders(t: Tables, read: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    return {
        "clean_us_incidents": lambda: inc.clean_us_incidents(t.incidents),
        "merge_price_files": lambda: markets.merge_price_bars(t.price_bars, "zero"),
        "bars_on_incident_days": lambda: markets.bars_on_days(
            read("merge_price_files"), inc.incident_days(read("clean_us_incidents"))
        ),
        "bars_with_pct_change": lambda: markets.with_pct_change(read("bars_on_incident_days")),
        "incident_day_returns": lambda: markets.daily_mean_change(read("bars_with_pct_change")),
        "report": lambda: markets.attach_daily_change(read("clean_us_incidents"), read("incident_day_returns")),
    }


def run_market_report(
    spark: SparkSession, tables_dir: str, stage_dir: str, stop_after: str | None = None
) -> DataFrame | None:
    """Run (or resume) the staged market report; returns the report, most severe first.

    ``stop_after`` names a stage after which the run ends (returning ``None``),
    for running the first part of the chain on its own.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}")
    t = Tables(spark, tables_dir)
    stage_dir = input_folder(spark, tables_dir, stage_dir)
    reuse = set(complete_stages(spark, stage_dir))

    def read(stage: str) -> DataFrame:
        path = snapshots.latest_path(spark, stage_folder(stage_dir, stage))
        return spark.read.parquet(path).select(*STAGE_COLUMNS[stage])

    builders = _builders(t, read)
    for stage in STAGES:
        if stage not in reuse:
            folder = stage_folder(stage_dir, stage)
            previous = snapshots.latest_number(spark, folder)
            built = builders[stage]().select(*STAGE_COLUMNS[stage])
            snapshots.write_snapshot(built, folder, 0 if previous is None else previous + 1)
        if stage == stop_after:
            return None
    return inc.sort_by_severity(read("report"))
