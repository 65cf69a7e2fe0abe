"""The end-to-end job: read the feeds, build the tables, load them, check them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtline.operators.quality import enforce_gate, quality_report
from courtline.plans import loads
from courtline.plans.warehouse import Warehouse, new_load_id
from courtline.session import configure, scratch_path
from courtline.sources.feeds import FeedPaths, Feeds

LOAD_MODES = ("UPSERT", "FULL_REFRESH")


def load_all(spark: SparkSession, feeds: Feeds, wh: Warehouse, mode: str = "UPSERT") -> DataFrame:
    """Load a batch: UPSERT merges it into the warehouse, FULL_REFRESH replaces every table.

    Both quarantine repeated keys and faulty rows.  Any other mode is an error.
    """
    mode = mode.upper()
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
    wh.create_schema()
    if mode == "UPSERT":
        return loads.upsert_load(spark, feeds, wh, run_checks=False)
    return loads.load_first_wins(spark, feeds, wh, run_checks=False).select("table_name", "row_count")


@dataclass
class PipelineResult:
    load_report: DataFrame
    row_counts: DataFrame
    quality_report: DataFrame | None


def run_pipeline(spark: SparkSession, paths: FeedPaths | str, target: str, mode: str = "UPSERT",
                 validate: bool = True, gate: bool = False) -> PipelineResult:
    """Extract, transform and load into ``target``, then validate the loaded tables.

    ``paths`` is a FeedPaths or a delivery folder.  The quality report is
    returned and written to a new folder under ``target/reports``; with ``gate``
    the job fails after writing it when a check failed with ERROR.
    """
    configure(spark)
    feeds = Feeds(spark, FeedPaths.in_folder(paths) if isinstance(paths, str) else paths)
    wh = Warehouse(spark, target)
    load_report = load_all(spark, feeds, wh, mode)
    report = None
    if validate:
        path = f"{target}/reports/v={new_load_id()}"
        quality_report(wh.tables()).coalesce(1).write.parquet(path)
        report = spark.read.parquet(path).orderBy("check_order")
        if gate:
            enforce_gate(report)
    return PipelineResult(load_report, wh.row_counts(), report)


def load_and_validate(spark: SparkSession, folder: str, mode: str = "UPSERT") -> DataFrame:
    """Load a delivery into a new warehouse; the fifteen checks over the tables just loaded."""
    return run_pipeline(spark, folder, scratch_path(spark, "warehouse"), mode).quality_report
